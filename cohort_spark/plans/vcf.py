"""Annotated VCF parsing and consequence roll-ups.

Input is one row per landed line (file_name, line_number, line). The parse is a pure
per-line projection except for one per-file fact - the line number of the file's
'#CHROM' header - which is a small aggregate joined back on file_name. Lines of one file
are never gathered into one task, so arbitrarily long files parse in parallel.

CSQ entries become rows with ``posexplode``; the 23 entry fields are named below in the
order of the annotation header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_spark.sources import read_table
from cohort_spark.sources.snapshots import read_snapshot, write_snapshot

# Names of the 23 '|'-separated fields of one CSQ entry, in header order.
CSQ_FIELDS = [
    "allele", "consequence", "impact", "symbol", "gene", "feature_type", "feature", "biotype",
    "exon", "intron", "hgvsc", "hgvsp", "cdna_position", "cds_position", "protein_position",
    "amino_acids", "codons", "existing_variation", "distance", "strand", "flags",
    "symbol_source", "hgnc_id",
]

_LEAD = ["chrom", "pos", "id", "ref", "alt", "qual", "filter"]


def headers(lines: DataFrame) -> DataFrame:
    """Per file: line number of its first '#CHROM' line and the sample named last on it."""
    h = lines.where(F.col("line").startswith("#CHROM"))
    first = h.groupBy("file_name").agg(
        F.min_by(F.struct("line_number", "line"), "line_number").alias("_h")
    )
    return first.select(
        "file_name",
        F.col("_h.line_number").alias("header_line"),
        F.try_element_at(F.split(F.col("_h.line"), "\t"), F.lit(-1)).alias("sample_id"),
    )


def _info_entries(info):
    """INFO items with '=' as (k, v) split at the first '='; bare flags dropped."""
    items = F.filter(F.split(info, ";"), lambda x: x.contains("="))
    return F.transform(
        items,
        lambda x: F.named_struct(
            F.lit("k"), F.substring_index(x, "=", 1),
            F.lit("v"), F.substring(x, F.instr(x, "=") + 1, 1 << 30),
        ),
    )


def _last_wins(entries, key):
    """Keep only the last entry of each key (order preserved)."""
    return F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, F.lit(1 << 30)), lambda x: key(x) == key(e)),
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after their file's header, non-blank, not comments; with fields and a reason
    column that is NULL for lines that parse and names the rule otherwise."""
    h = headers(lines).select("file_name", "header_line")
    body = lines.join(h, "file_name").where(
        (F.col("line_number") > F.col("header_line"))
        & (F.trim("line") != "")
        & ~F.col("line").startswith("#")
    )
    f = F.split("line", "\t")
    body = body.select("file_name", "line_number", f.alias("_f"))
    entries = _last_wins(_info_entries(F.col("_f")[7]), lambda e: e["k"])
    body = body.withColumn("_kv", F.when(F.size("_f") >= 8, entries))
    csq = F.try_element_at(F.filter("_kv", lambda e: e["k"] == "CSQ"), F.lit(-1))["v"]
    body = body.withColumn("_csq", F.when(F.size("_kv") > 0, csq))
    return body.withColumn(
        "reason",
        F.when(F.size("_f") < 8, "too_few_fields").when(F.col("_csq").isNull(), "no_csq"),
    )


def _entries(lines: DataFrame) -> DataFrame:
    ok = data_lines(lines).where(F.col("reason").isNull())
    others = F.filter("_kv", lambda e: e["k"] != "CSQ")
    lowered = F.transform(others, lambda e: F.named_struct(F.lit("k"), F.lower(e["k"]), F.lit("v"), e["v"]))
    info = F.map_from_entries(_last_wins(lowered, lambda e: e["k"]))
    ok = ok.select(
        "file_name", "line_number",
        *[F.col("_f")[i].alias(n) for i, n in enumerate(_LEAD)],
        info.alias("info"),
        F.posexplode(F.split("_csq", ",")).alias("_pos", "_entry"),
    )
    return ok.withColumn("_ef", F.split("_entry", "\\|", -1)).withColumn(
        "entry_index", (F.col("_pos") + 1).cast("int")
    )


def vcf_csq_parse_lines(lines: DataFrame) -> DataFrame:
    """One row per data line and well-formed CSQ entry (exactly 23 fields)."""
    e = _entries(lines).where(F.size("_ef") == len(CSQ_FIELDS))
    return e.select(
        "file_name", "line_number", "entry_index", "chrom",
        F.expr("try_cast(pos as bigint)").alias("pos"),
        "id", "ref", "alt", "qual", "filter",
        *[F.nullif(F.col("_ef")[i], F.lit("")).alias(n) for i, n in enumerate(CSQ_FIELDS)],
        "info",
    )


def vcf_quarantine_lines(lines: DataFrame) -> DataFrame:
    """Skipped data lines and skipped CSQ entries with the reason."""
    bad_lines = data_lines(lines).where(F.col("reason").isNotNull()).select(
        "file_name", "line_number", F.lit(None).cast("int").alias("entry_index"), "reason"
    )
    bad_entries = _entries(lines).where(F.size("_ef") != len(CSQ_FIELDS)).select(
        "file_name", "line_number", "entry_index",
        F.concat(F.lit("csq_fields_"), F.size("_ef").cast("string")).alias("reason"),
    )
    return bad_lines.unionByName(bad_entries)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vcf_lines")


def vcf_csq_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed consequence entries of all landed annotated VCF lines."""
    return vcf_csq_parse_lines(_lines(spark, data_dir))


def write_vcf_parsed(spark: SparkSession, data_dir: str, out_dir: str, quarantine_dir: str) -> None:
    """Write the parsed table and the quarantine of skipped lines and entries."""
    lines = _lines(spark, data_dir)
    vcf_csq_parse_lines(lines).write.parquet(out_dir)
    vcf_quarantine_lines(lines).write.parquet(quarantine_dir)


def _terms(df: DataFrame) -> DataFrame:
    """Consequence terms ('&'-split, empty dropped) with their effect class."""
    t = df.select("*", F.explode(F.split("consequence", "&")).alias("term")).where(F.col("term") != "")
    low = F.lower("term")
    cls = (
        F.when(low.contains("missense") | low.contains("nonsense") | low.contains("frameshift")
               | low.contains("inframe"), "coding")
        .when(low.contains("splice"), "splice")
        .when(low.contains("regulatory"), "regulatory")
        .when(low.contains("non_coding"), "non_coding")
    )
    return t.withColumn("effect_class", cls)


def _dv(dimension: str, value):
    return F.struct(F.lit(dimension).alias("dimension"), value.cast("string").alias("value"))


def csq_consequence_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry counts by chromosome, impact, biotype, consequence term and effect class."""
    p = vcf_csq_parse(spark, data_dir).select("chrom", "impact", "biotype", "consequence")
    per_entry = p.select(F.inline(F.array(
        _dv("chromosome", F.col("chrom")),
        _dv("impact", F.coalesce("impact", F.lit("UNKNOWN"))),
        _dv("biotype", F.col("biotype")),
    )))
    per_term = _terms(p).select(F.inline(F.array(
        _dv("consequence", F.col("term")), _dv("effect_class", F.col("effect_class")),
    )))
    return (
        per_entry.unionByName(per_term).where(F.col("value").isNotNull())
        .groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n"))
    )


def csq_gene_impacts(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Top genes by high, moderate and total consequence entries (a top-k report)."""
    p = vcf_csq_parse(spark, data_dir).where(F.col("symbol").isNotNull())
    imp = F.col("impact")
    g = p.groupBy("symbol").agg(
        F.count_if(imp == "HIGH").alias("high_impact"),
        F.count_if(imp == "MODERATE").alias("moderate_impact"),
        F.count_if(imp == "LOW").alias("low_impact"),
        F.count_if(imp == "MODIFIER").alias("modifier_impact"),
        F.count(F.lit(1)).alias("total_variants"),
    )
    order = [F.col("high_impact").desc(), F.col("moderate_impact").desc(),
             F.col("total_variants").desc(), F.col("symbol").asc()]
    top = g.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "symbol", "high_impact", "moderate_impact", "low_impact", "modifier_impact", "total_variants",
    )


def csq_variants_per_gene(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """First n consequence entries per gene in file and line order (drill-down sample).

    A hot gene is cut to n rows by a per-partition top-n before the shuffle, so no task
    ever holds all entries of one gene.
    """
    p = vcf_csq_parse(spark, data_dir).where(F.col("symbol").isNotNull()).select(
        "symbol", "file_name", "line_number", "entry_index", "chrom", "pos", "consequence",
        "hgvsc", "hgvsp",
    )
    w = Window.partitionBy("symbol").orderBy("file_name", "line_number", "entry_index")
    ranked = p.withColumn("seq", F.row_number().over(w)).where(F.col("seq") <= n)
    return ranked.select(
        "symbol", F.col("seq").cast("int").alias("seq"),
        F.concat(F.col("chrom"), F.lit(":"), F.col("pos").cast("string")).alias("location"),
        F.nullif(F.substring_index("consequence", "&", 1), F.lit("")).alias("consequence"),
        "hgvsc", "hgvsp", "file_name", "line_number", "entry_index",
    )


def vcf_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: entry totals, impact and effect-class counts, most affected gene."""
    lines = _lines(spark, data_dir)
    p = vcf_csq_parse_lines(lines)
    base = p.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("total_entries"),
        F.count_distinct("line_number").alias("variant_lines"),
        F.count_if(F.col("impact") == "HIGH").alias("high_impact"),
        F.count_if(F.col("impact") == "MODERATE").alias("moderate_impact"),
    )
    terms = _terms(p.select("file_name", "consequence")).groupBy("file_name").agg(
        F.count_if(F.col("effect_class") == "coding").alias("coding_terms"),
        F.count_if(F.col("effect_class") == "splice").alias("splice_terms"),
    )
    genes = p.where(F.col("symbol").isNotNull()).groupBy("file_name", "symbol").agg(
        F.count(F.lit(1)).alias("_n")
    )
    top = genes.groupBy("file_name").agg(
        F.min_by("symbol", F.struct((-F.col("_n")).alias("a"), F.col("symbol").alias("b"))).alias("top_gene")
    )
    files = lines.select("file_name").distinct().join(headers(lines).select("file_name", "sample_id"), "file_name", "left")
    out = files.join(base, "file_name", "left").join(terms, "file_name", "left").join(top, "file_name", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "file_name", "sample_id",
        *[F.coalesce(c, zero).alias(c) for c in
          ("total_entries", "variant_lines", "high_impact", "moderate_impact", "coding_terms", "splice_terms")],
        "top_gene",
    )


def upsert_file_summary(spark: SparkSession, data_dir: str, results_dir: str) -> DataFrame:
    """Upsert one summary per (sample_id, file_name) into a versioned results table.

    Each run writes a new snapshot holding the previous one's rows for other files plus the
    fresh summaries. A rerun gives the same content.
    """
    fresh = vcf_file_summary(spark, data_dir)
    current = read_snapshot(spark, results_dir)
    if current is not None:
        fresh = current.join(fresh.select("sample_id", "file_name"), ["sample_id", "file_name"], "left_anti").unionByName(fresh)
    return write_snapshot(fresh, results_dir)
