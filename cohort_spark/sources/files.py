"""File sources and sinks: CSV exports, landed JSON, gzip TSV matrices, XML articles,
manifests, per-subject CSVs, graph CSVs; CSV and catalogue-table writers.

Every reader declares its schema (or derives it from a header without inference), so
missing optional fields become NULL instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohort_spark.sources.articles import ARTICLE, article_columns
from cohort_spark.sources.tables import SCHEMAS

S = T.StringType()


def read_ctms_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A CTMS export (sites or subjects) with a header line; a leading byte-order mark is
    dropped by the reader. Dates stay text ('M/d/yyyy') for the queries to parse."""
    return spark.read.schema(SCHEMAS[table]).option("header", True).option("mode", "PERMISSIVE").csv(path)


_REPORT = SCHEMAS["safety_reports"]


def read_safety_json(spark: SparkSession, path: str, pages: bool = True) -> DataFrame:
    """Landed adverse-event reports: pages ({"results": [report, ...]}) or JSON lines."""
    if not pages:
        return spark.read.schema(_REPORT).json(path)
    page = T.StructType([T.StructField("results", T.ArrayType(_REPORT))])
    return spark.read.schema(page).option("multiLine", True).json(path).select(F.explode("results").alias("r")).select("r.*")


_CANDIDATE = T.StructType([T.StructField(n, T.BooleanType() if n == "lead_indication" else S) for n in (
    "name", "code", "brand_name", "indication", "therapy_area", "phase", "description", "mechanism",
    "compound_type", "designations", "filing_date", "submission_type", "lead_indication", "status")])
_LAYOUT_KEY = {"by_phase": "pipeline_candidates", "sample_map": "sample_pipeline_candidates", "flat_list": "pipeline_candidates"}


def read_company_json(spark: SparkSession, path: str, company_code: str, layout: str) -> DataFrame:
    """One company's pipeline file as candidate rows (drug_candidates shape). Layouts:
    'by_phase' and 'sample_map' hold lists under raw phase keys, 'flat_list' one list.
    An absent file gives no rows."""
    key = _LAYOUT_KEY[layout]
    if layout == "flat_list":
        schema = T.StructType([T.StructField(key, T.ArrayType(_CANDIDATE))])
    else:
        schema = T.StructType([T.StructField(key, T.MapType(S, T.ArrayType(_CANDIDATE)))])
    try:
        doc = spark.read.schema(schema).option("multiLine", True).json(path)
    except Exception as exc:  # a missing source file is tolerated
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], SCHEMAS["drug_candidates"])
        raise
    if layout == "flat_list":
        lists = doc.select(F.lit(0).alias("_li"), F.lit("candidates").alias("list_key"), F.col(key).alias("_items"))
    else:
        lists = doc.select(F.posexplode(F.map_entries(key)).alias("_li", "_e")).select(
            "_li", F.col("_e.key").alias("list_key"), F.col("_e.value").alias("_items"))
    rows = lists.select("_li", "list_key", F.size("_items").alias("declared_phase_count"),
                        F.posexplode("_items").alias("_pos", "c"))
    w = Window.orderBy("_li", "_pos")
    return rows.select(
        F.lit(company_code).alias("company_code"), F.lit(layout).alias("layout"), "list_key",
        (F.col("_pos") + 1).cast("int").alias("position"), "c.*",
        F.col("declared_phase_count").cast("int"), F.row_number().over(w).cast("int").alias("file_order"),
    ).select(*SCHEMAS["drug_candidates"].fieldNames())


def read_expression_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Gzip (or plain) tab-separated genes x cases matrix as long rows (gene_symbol,
    case_id, value). Gzip is not splittable, so the rows are repartitioned after reading."""
    wide = spark.read.option("header", True).option("sep", "\t").csv(path)
    gene_col, cases = wide.columns[0], wide.columns[1:]
    long = wide.unpivot([gene_col], cases, "case_id", "value_text")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return long.select(F.col(gene_col).alias("gene_symbol"), "case_id",
                       F.expr("try_cast(value_text as double)").alias("value")).repartition(n, "case_id")


def read_pubmed_xml(spark: SparkSession, path: str) -> DataFrame:
    """Article XML (one PubmedArticle element per article) as id, title, abstract (parts
    joined), authors, journal, year, doi, pmc and reference ids; empty articles dropped."""
    rows = spark.read.format("xml").schema(ARTICLE).option("rowTag", "PubmedArticle").load(path)
    return rows.select(*article_columns()).where("title is not null or abstract is not null")


MANIFEST_SCHEMA = "id string, filename string, md5 string, size long, state string"


def read_manifest_tsv(spark: SparkSession, path: str) -> DataFrame:
    """File manifests (id, filename, md5, size, state), tab-separated with a header."""
    return spark.read.schema(MANIFEST_SCHEMA).option("header", True).option("sep", "\t").csv(path)


def manifest_size_by_state(manifest: DataFrame) -> DataFrame:
    return manifest.groupBy("state").agg(F.count(F.lit(1)).alias("files"), F.sum("size").alias("total_size"))


def read_subject_csvs(spark: SparkSession, folder: str, subjects: list[str]) -> DataFrame:
    """One CSV per requested subject (<folder>/<subject>.csv) appended, with subject_id
    from the file name; subjects without a file are skipped."""
    import posixpath

    from cohort_spark import fs

    paths = [posixpath.join(folder, f"{s}.csv") for s in subjects if fs.exists(spark, posixpath.join(folder, f"{s}.csv"))]
    if not paths:
        return spark.createDataFrame([], "subject_id string")
    df = spark.read.option("header", True).csv(paths)
    return df.select(F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)\.csv$", 1).alias("subject_id"), "*")


def read_graph_csv(spark: SparkSession, nodes_path: str, edges_path: str) -> tuple[DataFrame, DataFrame]:
    """Bulk-load node (id, label, name) and edge (src, dst, type) CSV files."""
    nodes = spark.read.schema("id string, label string, name string").option("header", True).csv(nodes_path)
    edges = spark.read.schema("src string, dst string, type string").option("header", True).csv(edges_path)
    return nodes, edges


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header line, into a new folder."""
    df.write.option("header", True).csv(path)


def save_table_with_comments(df: DataFrame, name: str, comments: dict[str, str], path: str | None = None) -> None:
    """Create a catalogue table whose columns carry the given comments (one
    parallel write instead of row-by-row inserts); ``path`` makes it an external table."""
    cols = [F.col(c).alias(c, metadata={"comment": comments[c]}) if c in comments else F.col(c) for c in df.columns]
    w = df.select(*cols).write.format("parquet")
    if path:
        w = w.option("path", path)
    w.saveAsTable(name)
