"""Variant-store queries: gene panels, chromosome queries, rarity, per-sample comparison,
clinical-significance joins and interval joins over called variants.

Calls and clinical-significance records meet on (contig without lower-case 'chr', start,
reference allele, first alternate allele). The normalised keys are computed as columns
before the join so Spark plans a hash-partitioned equi-join (sort-merge at scale, with
AQE splitting hot sites) instead of a join on expressions. Only the four record
attributes the queries need are projected before the shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_spark.functions.columns import (
    chrom_key,
    drop_lower_chr,
    first_item,
    map_value,
    text_before,
)
from cohort_spark.operators.intervals import k_nearest, overlap_join
from cohort_spark.sources import read_table
from cohort_spark.sources.snapshots import write_snapshot

# Example gene panel used when a caller gives none.
DEFAULT_GENE_PANEL = ("MGE8", "RWHW1", "BFR4", "ZWLZ4", "PXMV7")


def _clean_list(values) -> list[str]:
    if values is None:
        return []
    if isinstance(values, str):
        values = values.split(",")
    return [v.strip() for v in values if v is not None and v.strip()]


def _calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "variant_calls")


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clinical-significance records keyed for the site join, attributes pre-extracted."""
    a = read_table(spark, data_dir, "variant_annotations")
    return a.select(
        drop_lower_chr("contig_name").alias("_jcontig"),
        F.col("start").alias("_jstart"),
        F.col("reference_allele").alias("_jref"),
        first_item("alternate_alleles").alias("_jalt"),
        map_value("attributes", "CLNSIG").alias("clnsig"),
        map_value("attributes", "CLNDN").alias("clndn"),
        map_value("attributes", "GENEINFO").alias("geneinfo"),
        map_value("attributes", "ALLELEID").alias("alleleid"),
    )


def passing(calls: DataFrame) -> DataFrame:
    """qual > 30 and 'PASS' among the filters (nulls fail)."""
    return calls.where((F.col("qual") > 30) & F.array_contains("filters", "PASS"))


def with_samples(calls: DataFrame, samples) -> DataFrame:
    samples = _clean_list(samples)
    return calls.where(F.col("sample_id").isin(samples)) if samples else calls


def annotate(calls: DataFrame, records: DataFrame) -> DataFrame:
    """Left join of calls to every matching record; first vep fields extracted."""
    vep0 = first_item("annotations.vep")
    keyed = calls.select(
        "*",
        drop_lower_chr("contig_name").alias("_ccontig"),
        first_item("alternate_alleles").alias("alternate_allele"),
        vep0.getField("symbol").alias("vep_gene"),
        vep0.getField("impact").alias("vep_impact"),
        first_item(vep0.getField("consequence")).alias("vep_consequence"),
    )
    cond = (
        (F.col("_ccontig") == F.col("_jcontig"))
        & (F.col("start") == F.col("_jstart"))
        & (F.col("reference_allele") == F.col("_jref"))
        & (F.col("alternate_allele") == F.col("_jalt"))
    )
    return (
        keyed.join(records, cond, "left")
        .drop("_ccontig", "_jcontig", "_jstart", "_jref", "_jalt")
        .withColumn("clinvar_gene", text_before("geneinfo", ":"))
    )


def variant_annotation_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every call with its matching clinical-significance records and first vep fields."""
    j = annotate(_calls(spark, data_dir), _records(spark, data_dir))
    return j.select(
        "sample_id", "contig_name", "start", "reference_allele", "alternate_allele", "qual",
        "depth", first_item("filters").alias("filter_status"), "vep_gene", "vep_impact",
        "vep_consequence", F.col("clnsig").alias("clinical_significance"),
        F.col("clndn").alias("associated_disease"), "clinvar_gene",
    )


def priority_score(significance, impact):
    """10-level priority from clinical significance and predicted impact (case-sensitive)."""
    return (
        F.when((significance == "Pathogenic") & (impact == "HIGH"), 10)
        .when((significance == "Pathogenic") & (impact == "MODERATE"), 9)
        .when((significance == "Likely_pathogenic") & (impact == "HIGH"), 8)
        .when((significance == "Likely_pathogenic") & (impact == "MODERATE"), 7)
        .when((significance == "Uncertain_significance") & (impact == "HIGH"), 6)
        .when(impact == "HIGH", 5)
        .when((significance == "Uncertain_significance") & (impact == "MODERATE"), 4)
        .otherwise(1)
        .cast("int")
    )


def gene_panel_rows(spark: SparkSession, data_dir: str, genes=DEFAULT_GENE_PANEL, samples=None) -> DataFrame:
    genes = [g.upper() for g in _clean_list(genes)]
    if not genes:
        raise ValueError("the gene list is empty")
    calls = with_samples(passing(_calls(spark, data_dir)), samples)
    j = annotate(calls, _records(spark, data_dir))
    j = j.where(F.upper("vep_gene").isin(genes) | F.upper("clinvar_gene").isin(genes))
    return j.select(
        "sample_id",
        F.concat(
            "contig_name", F.lit(":"), F.col("start").cast("string"), F.lit(":"),
            "reference_allele", F.lit(">"), "alternate_allele",
        ).alias("variant_id"),
        F.coalesce("clinvar_gene", "vep_gene").alias("gene_symbol"),
        F.col("vep_consequence").alias("consequence"),
        F.col("vep_impact").alias("impact"),
        F.col("clnsig").alias("clinvar_significance"),
        F.col("clndn").alias("associated_disease"),
        "qual",
        "depth",
        F.expr("try_cast(try_element_at(information, 'af') as double)").alias("allele_frequency"),
        priority_score(F.col("clnsig"), F.col("vep_impact")).alias("priority_score"),
    )


def top_priority_variants(spark: SparkSession, data_dir: str, genes=DEFAULT_GENE_PANEL, samples=None) -> DataFrame:
    """Gene-panel query: passing calls in the genes, ordered by priority then quality."""
    rows = gene_panel_rows(spark, data_dir, genes, samples)
    return rows.orderBy(F.col("priority_score").desc(), F.col("qual").desc())


def _long_counts(df: DataFrame, dims: list[tuple[str, str]], keep_null: bool = False) -> DataFrame:
    """(dimension, value, n) over several columns in one pass and one shuffle."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c).cast("string").alias("value")) for d, c in dims])
    exploded = df.select(F.inline(pairs))
    if not keep_null:
        exploded = exploded.where(F.col("value").isNotNull())
    return exploded.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n"))


def gene_variant_summary(spark: SparkSession, data_dir: str, genes=DEFAULT_GENE_PANEL, samples=None) -> DataFrame:
    """Counts of gene-panel rows by gene, impact and clinical significance."""
    rows = gene_panel_rows(spark, data_dir, genes, samples)
    return _long_counts(
        rows, [("gene", "gene_symbol"), ("impact", "impact"), ("significance", "clinvar_significance")]
    )


_RANGE = re.compile(r"^\s*(\d+)\s*-\s*(\d+)\s*$")


def chromosome_variant_query(
    spark: SparkSession, data_dir: str, chromosome: str = "chr1", region: str | None = None, samples=None
) -> DataFrame:
    """Passing calls on one chromosome (optionally a start range 'a-b'), annotated."""
    chrom = chromosome.replace("chr", "").upper()
    calls = _calls(spark, data_dir)
    # endswith is pushed into the Parquet scan; the exact test follows.
    calls = calls.where(F.col("contig_name").endswith(chrom) & (drop_lower_chr("contig_name") == chrom))
    if region:
        m = _RANGE.match(region)
        if not m:
            raise ValueError(f"malformed range {region!r}; expected 'start-end'")
        calls = calls.where(F.col("start").between(int(m.group(1)), int(m.group(2))))
    calls = with_samples(passing(calls), samples)
    j = annotate(calls, _records(spark, data_dir))
    return j.select(
        "sample_id", "contig_name", "start", "reference_allele", "alternate_allele", "qual", "depth",
        map_value("information", "af").alias("allele_frequency_1000g"),
        F.col("vep_gene").alias("gene_symbol"), F.col("vep_impact").alias("impact"),
        F.col("vep_consequence").alias("consequence"),
        F.col("clnsig").alias("clinical_significance"), F.col("clndn").alias("associated_disease"),
    )


def chromosome_top_genes(rows: DataFrame, n: int = 10) -> DataFrame:
    """Side output of the chromosome query: top genes by row count, ties by name."""
    return (
        rows.where(F.col("gene_symbol").isNotNull())
        .groupBy("gene_symbol").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), "gene_symbol").limit(n)
    )


def chromosome_impact_counts(rows: DataFrame) -> DataFrame:
    """Side output of the chromosome query: rows per impact."""
    return rows.groupBy("impact").agg(F.count(F.lit(1)).alias("n"))


def rare_variant_analysis(
    spark: SparkSession, data_dir: str, frequency_threshold: float = 0.01, samples=None
) -> DataFrame:
    """Rarity class, score, expected heterozygosity and quality tier per passing call."""
    af = F.expr("try_cast(try_element_at(information, 'af') as double)")
    calls = with_samples(passing(_calls(spark, data_dir)), samples).withColumn("_af", af)
    calls = calls.where(F.col("_af").isNotNull())
    j = annotate(calls, _records(spark, data_dir))
    q, d, a = F.col("qual"), F.col("depth"), F.col("_af")
    return j.select(
        "sample_id",
        F.coalesce("clinvar_gene", "vep_gene").alias("gene_symbol"),
        "contig_name", "start", "reference_allele", "alternate_allele", "qual", "depth",
        a.alias("allele_frequency"),
        F.expr("try_cast(try_element_at(information, 'dp') as int)").alias("total_depth"),
        F.expr("try_cast(try_element_at(information, 'mq') as double)").alias("mapping_quality"),
        F.col("clnsig").alias("clinical_significance"),
        "vep_impact",
        F.col("vep_consequence").alias("consequence"),
        F.when((q > 100) & (d > 20), "High Quality")
        .when((q > 50) & (d > 10), "Medium Quality")
        .otherwise("Low Quality").alias("quality_tier"),
        F.when(a < 0.001, "Very Rare")
        .when(a < F.lit(frequency_threshold), "Rare")
        .when(a < 0.05, "Uncommon")
        .otherwise("Common").alias("rarity_category"),
        F.when(a > 0, F.round(-F.log10(a), 2)).alias("rarity_score"),
        F.when((a > 0) & (a < 1), F.round(2 * a * (1 - a), 4)).alias("expected_het_frequency"),
    )


def rarity_class_counts(spark: SparkSession, data_dir: str, frequency_threshold: float = 0.01, samples=None) -> DataFrame:
    """Rows of the rarity analysis per rarity class and per quality tier."""
    rows = rare_variant_analysis(spark, data_dir, frequency_threshold, samples)
    return _long_counts(rows, [("rarity", "rarity_category"), ("quality", "quality_tier")])


def rare_variants_top(spark: SparkSession, data_dir: str, frequency_threshold: float = 0.01, samples=None, n: int = 50) -> DataFrame:
    """The n rarest passing calls classed Very Rare or Rare (a top-k report)."""
    rows = rare_variant_analysis(spark, data_dir, frequency_threshold, samples).where(
        F.col("rarity_category").isin("Very Rare", "Rare")
    )
    order = [
        F.col("allele_frequency").asc(), F.col("qual").desc(),
        *[F.col(c).asc_nulls_first() for c in (
            "sample_id", "contig_name", "start", "reference_allele", "alternate_allele",
            "clinical_significance", "gene_symbol")],
    ]
    top = rows.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "sample_id", "contig_name", "start", "reference_allele", "alternate_allele",
        "gene_symbol", "allele_frequency", "qual", "clinical_significance", "rarity_category",
    )


def sample_comparison(spark: SparkSession, data_dir: str, samples=None) -> DataFrame:
    """Per-sample totals, significance/impact counts, quality, genes and variant classes."""
    calls = with_samples(_calls(spark, data_dir), samples).where(first_item("filters") == "PASS")
    j = annotate(calls, _records(spark, data_dir))
    sig, imp = F.col("clnsig"), F.col("vep_impact")
    ref_len, alt_len = F.length("reference_allele"), F.length("alternate_allele")

    def n_if(cond):
        return F.count_if(F.coalesce(cond, F.lit(False)))

    agg = j.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("total_variants"),
        n_if(sig == "Pathogenic").alias("pathogenic_count"),
        n_if(sig == "Likely_pathogenic").alias("likely_pathogenic_count"),
        n_if(sig == "Uncertain_significance").alias("vus_count"),
        n_if(sig.isin("Benign", "Likely_benign")).alias("benign_count"),
        n_if(imp == "HIGH").alias("high_impact_count"),
        n_if(imp == "MODERATE").alias("moderate_impact_count"),
        n_if(imp == "LOW").alias("low_impact_count"),
        n_if(imp == "MODIFIER").alias("modifier_impact_count"),
        F.round(F.avg("qual"), 2).alias("avg_quality"),
        F.round(F.avg("depth"), 2).alias("avg_depth"),
        F.min("qual").alias("min_quality"),
        F.max("qual").alias("max_quality"),
        F.count_distinct(F.coalesce("clinvar_gene", "vep_gene")).alias("unique_genes_affected"),
        n_if((ref_len == 1) & (alt_len == 1)).alias("snv_count"),
        n_if(ref_len > alt_len).alias("deletion_count"),
        n_if(ref_len < alt_len).alias("insertion_count"),
    )
    return agg.withColumn(
        "pathogenic_percentage",
        F.round(100.0 * (F.col("pathogenic_count") + F.col("likely_pathogenic_count")) / F.col("total_variants"), 2),
    )


def variants_per_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples in the store with their number of variant rows."""
    return _calls(spark, data_dir).groupBy("sample_id").agg(F.count(F.lit(1)).alias("variant_count"))


_SIG_LABEL = [
    ("Pathogenic", "Pathogenic"),
    ("Likely_pathogenic", "Likely Pathogenic"),
    ("Uncertain_significance", "Uncertain Significance"),
    ("Likely_benign", "Likely Benign"),
    ("Benign", "Benign"),
]


def significance_label(c):
    """Underscore significance codes relabelled in words; anything else 'Unknown'."""
    out = None
    for code, label in _SIG_LABEL:
        out = F.when(c == code, label) if out is None else out.when(c == code, label)
    return out.otherwise("Unknown")


def clinvar_exact_allele_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls whose whole alternate-allele list equals a record's, relabelled."""
    calls = _calls(spark, data_dir).select(
        "sample_id", "contig_name", "start", "reference_allele", "alternate_alleles",
        drop_lower_chr("contig_name").alias("_c"),
    )
    rec = read_table(spark, data_dir, "variant_annotations").select(
        F.col("contig_name").alias("_c"),
        F.col("start").alias("_s"),
        F.col("reference_allele").alias("_r"),
        F.col("alternate_alleles").alias("_a"),
        map_value("attributes", "CLNSIG").alias("_sig"),
        map_value("attributes", "ALLELEID").alias("allele_id"),
        map_value("attributes", "GENEINFO").alias("full_gene_info"),
    ).where(F.col("_sig").isNotNull())
    j = calls.join(
        rec,
        (calls["_c"] == rec["_c"]) & (F.col("start") == F.col("_s"))
        & (F.col("reference_allele") == F.col("_r")) & (F.col("alternate_alleles") == F.col("_a")),
    )
    return j.select(
        "sample_id", "contig_name", "start", "reference_allele", "alternate_alleles", "allele_id",
        significance_label(F.col("_sig")).alias("clinical_significance"),
        text_before("full_gene_info", ":").alias("gene_name"),
        "full_gene_info",
    )


def annotation_site_overlaps(spark: SparkSession, data_dir: str, bin_width: int = 2000) -> DataFrame:
    """Range join of call spans with record spans on the same chromosome."""
    calls = _calls(spark, data_dir).select(
        "sample_id", chrom_key("contig_name", merge_mito=True).alias("chrom"), "start", "end",
        F.col("reference_allele").alias("ref"), first_item("alternate_alleles").alias("alt"),
    )
    recs = read_table(spark, data_dir, "variant_annotations").select(
        chrom_key("contig_name", merge_mito=True).alias("chrom"), "start", "end",
        F.col("reference_allele").alias("ref"), first_item("alternate_alleles").alias("alt"),
        map_value("attributes", "ALLELEID").alias("allele_id"),
    )
    j = overlap_join(calls, recs, width=bin_width, left_prefix="c_", right_prefix="r_")
    same = F.coalesce((F.col("c_ref") == F.col("r_ref")) & (F.col("c_alt") == F.col("r_alt")), F.lit(False))
    return j.select(
        F.col("c_sample_id").alias("sample_id"), F.col("c_chrom").alias("chrom"),
        F.col("c_start").alias("call_start"), F.col("c_end").alias("call_end"),
        F.col("r_start").alias("record_start"), F.col("r_end").alias("record_end"),
        F.col("r_allele_id").alias("allele_id"), same.alias("same_allele"),
    )


def nearest_annotation_records(spark: SparkSession, data_dir: str, k: int = 10, bin_width: int = 1_000_000) -> DataFrame:
    """For each distinct called site, the k nearest records on the same chromosome."""
    sites = _calls(spark, data_dir).select(
        chrom_key("contig_name", merge_mito=True).alias("chrom"), "start"
    ).where(F.col("start").isNotNull()).distinct()
    recs = read_table(spark, data_dir, "variant_annotations").select(
        chrom_key("contig_name", merge_mito=True).alias("chrom"), "start",
        F.expr("try_cast(try_element_at(attributes, 'ALLELEID') as bigint)").alias("rid"),
    ).where(F.col("rid").isNotNull() & F.col("start").isNotNull()).distinct()
    out = k_nearest(sites, recs, k, width=bin_width)
    return out.select(
        "chrom", "start", F.col("rank").cast("int").alias("rank"), F.col("rid").alias("allele_id"),
        "record_start", "distance",
    )


_STORE_RULES = [
    ("empty_sample_id", "coalesce(trim(sample_id), '') = ''"),
    ("empty_contig_name", "coalesce(trim(contig_name), '') = ''"),
    ("empty_reference_allele", "coalesce(trim(reference_allele), '') = ''"),
    ("negative_start", "coalesce(start < 0, true)"),
    ("end_before_start", "coalesce(`end` < start, true)"),
    ("no_alternate_allele",
     "not coalesce(exists(alternate_alleles, x -> x is not null and x != ''), false)"),
]


def _store_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    calls = _calls(spark, data_dir)
    rule = None
    for name, cond in _STORE_RULES:
        rule = F.when(F.expr(cond), name) if rule is None else rule.when(F.expr(cond), name)
    return calls.withColumn("failed_rule", rule)


def variant_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid calls, exact repeats once, plus the normalised contig used for partitioning."""
    checked = _store_checked(spark, data_dir).where(F.col("failed_rule").isNull()).drop("failed_rule")
    # Maps are not comparable in Spark: de-duplicate on a sorted entry list instead.
    keyed = checked.withColumn("_info", F.array_sort(F.map_entries("information")))
    subset = [c for c in checked.columns if c != "information"] + ["_info"]
    distinct = keyed.dropDuplicates(subset).drop("_info")
    return distinct.withColumn("contig", chrom_key("contig_name"))


def variant_store_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid calls with the first rule they fail."""
    return _store_checked(spark, data_dir).where(F.col("failed_rule").isNotNull())


def write_variant_store(spark: SparkSession, data_dir: str, store_dir: str, quarantine_dir: str) -> None:
    """Write the store, partitioned by contig, and the quarantine table as new snapshots: a rerun
    replaces what readers see and never adds to it."""
    # Spread each contig over several writers by position so one large chromosome
    # is not written by a single task.
    store = variant_store_load(spark, data_dir)
    write_snapshot(store.repartition("contig", F.floor(F.col("start") / 10_000_000)), store_dir, ["contig"])
    write_snapshot(variant_store_quarantine(spark, data_dir), quarantine_dir)


def cohort_variant_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many samples of the cohort carry each variant, against the share of carriers that
    its frequency in the reference population lets expect.

    Every alternate allele of a passing call is a variant of its own and takes its own part of
    the call's frequencies. A sample counts once per variant, however often it was called."""
    calls = _calls(spark, data_dir)
    samples = calls.agg(F.count_distinct("sample_id").alias("cohort_samples"))
    site = ["contig", "start", "reference_allele", "alternate_allele"]
    alleles = passing(calls).select(
        "sample_id", chrom_key("contig_name").alias("contig"), "start", "reference_allele",
        F.split(map_value("information", "af"), ",").alias("frequencies"), F.posexplode("alternate_alleles").alias("place", "alternate_allele"))
    number = F.expr("try_cast(try_element_at(frequencies, place + 1) as double)")
    known = alleles.where("alternate_allele IS NOT NULL").withColumn("frequency", F.when(number.between(0, 1), number))
    # Repeated calls of a sample are reduced before samples are counted.
    carriers = known.groupBy(*site, "sample_id").agg(F.max("frequency").alias("frequency"))
    found = carriers.groupBy(*site).agg(F.count(F.lit(1)).alias("carriers"), F.max("frequency").alias("population_frequency"))
    absent = 1 - F.col("population_frequency")
    return found.crossJoin(F.broadcast(samples)).select(
        *site, "carriers", "cohort_samples", (F.col("carriers") / F.col("cohort_samples")).alias("cohort_frequency"), "population_frequency",
        (F.col("cohort_samples") * (1 - absent * absent)).alias("expected_carriers"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what each query returns, used by tests.
# Tables are registered as views under their own names.

_ANNOTATED_CTE = """
calls AS (SELECT * FROM variant_calls {where}),
rec AS (
  SELECT replace(contig_name, 'chr', '') AS jc, start AS js, reference_allele AS jr,
         alternate_alleles[1] AS ja, attributes['CLNSIG'] AS clnsig, attributes['CLNDN'] AS clndn,
         attributes['GENEINFO'] AS geneinfo
  FROM variant_annotations),
j AS (
  SELECT c.*, c.alternate_alleles[1] AS alternate_allele,
         c.annotations.vep[1].symbol AS vep_gene, c.annotations.vep[1].impact AS vep_impact,
         c.annotations.vep[1].consequence[1] AS vep_consequence,
         r.clnsig, r.clndn, split_part(r.geneinfo, ':', 1) AS clinvar_gene
  FROM calls c LEFT JOIN rec r
    ON replace(c.contig_name, 'chr', '') = r.jc AND c.start = r.js
   AND c.reference_allele = r.jr AND c.alternate_alleles[1] = r.ja)
"""

VARIANT_ANNOTATION_JOIN_SQL = "WITH " + _ANNOTATED_CTE.format(where="") + """
SELECT sample_id, contig_name, start, reference_allele, alternate_allele, qual, depth,
       filters[1] AS filter_status, vep_gene, vep_impact, vep_consequence,
       clnsig AS clinical_significance, clndn AS associated_disease, clinvar_gene
FROM j
"""

_PANEL_SQL = "WITH " + _ANNOTATED_CTE.format(
    where="WHERE qual > 30 AND list_contains(filters, 'PASS')") + """,
panel AS (
  SELECT sample_id,
         contig_name || ':' || CAST(start AS VARCHAR) || ':' || reference_allele || '>' || alternate_allele AS variant_id,
         coalesce(clinvar_gene, vep_gene) AS gene_symbol, vep_consequence AS consequence,
         vep_impact AS impact, clnsig AS clinvar_significance, clndn AS associated_disease,
         qual, depth, TRY_CAST(information['af'] AS DOUBLE) AS allele_frequency,
         CAST(CASE
           WHEN clnsig = 'Pathogenic' AND vep_impact = 'HIGH' THEN 10
           WHEN clnsig = 'Pathogenic' AND vep_impact = 'MODERATE' THEN 9
           WHEN clnsig = 'Likely_pathogenic' AND vep_impact = 'HIGH' THEN 8
           WHEN clnsig = 'Likely_pathogenic' AND vep_impact = 'MODERATE' THEN 7
           WHEN clnsig = 'Uncertain_significance' AND vep_impact = 'HIGH' THEN 6
           WHEN vep_impact = 'HIGH' THEN 5
           WHEN clnsig = 'Uncertain_significance' AND vep_impact = 'MODERATE' THEN 4
           ELSE 1 END AS INTEGER) AS priority_score
  FROM j
  WHERE upper(vep_gene) IN ('MGE8', 'RWHW1', 'BFR4', 'ZWLZ4', 'PXMV7')
     OR upper(clinvar_gene) IN ('MGE8', 'RWHW1', 'BFR4', 'ZWLZ4', 'PXMV7'))
"""

TOP_PRIORITY_VARIANTS_SQL = _PANEL_SQL + """
SELECT * FROM panel ORDER BY priority_score DESC, qual DESC
"""

GENE_VARIANT_SUMMARY_SQL = _PANEL_SQL + """
SELECT 'gene' AS dimension, gene_symbol AS value, count(*) AS n FROM panel WHERE gene_symbol IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'impact', impact, count(*) FROM panel WHERE impact IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'significance', clinvar_significance, count(*) FROM panel WHERE clinvar_significance IS NOT NULL GROUP BY 2
"""

CHROMOSOME_VARIANT_QUERY_SQL = "WITH " + _ANNOTATED_CTE.format(
    where="WHERE qual > 30 AND list_contains(filters, 'PASS') AND replace(contig_name, 'chr', '') = '1'") + """
SELECT sample_id, contig_name, start, reference_allele, alternate_allele, qual, depth,
       information['af'] AS allele_frequency_1000g, vep_gene AS gene_symbol, vep_impact AS impact,
       vep_consequence AS consequence, clnsig AS clinical_significance, clndn AS associated_disease
FROM j
"""

_RARE_SQL = "WITH " + _ANNOTATED_CTE.format(
    where="WHERE qual > 30 AND list_contains(filters, 'PASS') AND TRY_CAST(information['af'] AS DOUBLE) IS NOT NULL") + """,
rare AS (
  SELECT sample_id, coalesce(clinvar_gene, vep_gene) AS gene_symbol, contig_name, start,
         reference_allele, alternate_allele, qual, depth,
         TRY_CAST(information['af'] AS DOUBLE) AS allele_frequency,
         TRY_CAST(information['dp'] AS INTEGER) AS total_depth,
         TRY_CAST(information['mq'] AS DOUBLE) AS mapping_quality,
         clnsig AS clinical_significance, vep_impact, vep_consequence AS consequence
  FROM j),
classed AS (
  SELECT *,
    CASE WHEN qual > 100 AND depth > 20 THEN 'High Quality'
         WHEN qual > 50 AND depth > 10 THEN 'Medium Quality' ELSE 'Low Quality' END AS quality_tier,
    CASE WHEN allele_frequency < 0.001 THEN 'Very Rare' WHEN allele_frequency < 0.01 THEN 'Rare'
         WHEN allele_frequency < 0.05 THEN 'Uncommon' ELSE 'Common' END AS rarity_category,
    CASE WHEN allele_frequency > 0 THEN round(-log10(allele_frequency), 2) END AS rarity_score,
    CASE WHEN allele_frequency > 0 AND allele_frequency < 1
         THEN round(2 * allele_frequency * (1 - allele_frequency), 4) END AS expected_het_frequency
  FROM rare)
"""

RARE_VARIANT_ANALYSIS_SQL = _RARE_SQL + "SELECT * FROM classed"

RARITY_CLASS_COUNTS_SQL = _RARE_SQL + """
SELECT 'rarity' AS dimension, rarity_category AS value, count(*) AS n FROM classed GROUP BY 2
UNION ALL
SELECT 'quality', quality_tier, count(*) FROM classed GROUP BY 2
"""

RARE_VARIANTS_TOP_SQL = _RARE_SQL + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY allele_frequency ASC, qual DESC, sample_id ASC NULLS FIRST,
           contig_name ASC NULLS FIRST, start ASC NULLS FIRST, reference_allele ASC NULLS FIRST,
           alternate_allele ASC NULLS FIRST, clinical_significance ASC NULLS FIRST,
           gene_symbol ASC NULLS FIRST) AS INTEGER) AS rank,
         sample_id, contig_name, start, reference_allele, alternate_allele, gene_symbol,
         allele_frequency, qual, clinical_significance, rarity_category
  FROM classed WHERE rarity_category IN ('Very Rare', 'Rare'))
WHERE rank <= 50
"""

SAMPLE_COMPARISON_SQL = "WITH " + _ANNOTATED_CTE.format(where="WHERE filters[1] = 'PASS'") + """
SELECT sample_id, count(*) AS total_variants,
  count(*) FILTER (WHERE clnsig = 'Pathogenic') AS pathogenic_count,
  count(*) FILTER (WHERE clnsig = 'Likely_pathogenic') AS likely_pathogenic_count,
  count(*) FILTER (WHERE clnsig = 'Uncertain_significance') AS vus_count,
  count(*) FILTER (WHERE clnsig IN ('Benign', 'Likely_benign')) AS benign_count,
  count(*) FILTER (WHERE vep_impact = 'HIGH') AS high_impact_count,
  count(*) FILTER (WHERE vep_impact = 'MODERATE') AS moderate_impact_count,
  count(*) FILTER (WHERE vep_impact = 'LOW') AS low_impact_count,
  count(*) FILTER (WHERE vep_impact = 'MODIFIER') AS modifier_impact_count,
  round(avg(qual), 2) AS avg_quality, round(avg(depth), 2) AS avg_depth,
  min(qual) AS min_quality, max(qual) AS max_quality,
  count(DISTINCT coalesce(clinvar_gene, vep_gene)) AS unique_genes_affected,
  count(*) FILTER (WHERE length(reference_allele) = 1 AND length(alternate_allele) = 1) AS snv_count,
  count(*) FILTER (WHERE length(reference_allele) > length(alternate_allele)) AS deletion_count,
  count(*) FILTER (WHERE length(reference_allele) < length(alternate_allele)) AS insertion_count,
  round(100.0 * (count(*) FILTER (WHERE clnsig = 'Pathogenic') + count(*) FILTER (WHERE clnsig = 'Likely_pathogenic')) / count(*), 2) AS pathogenic_percentage
FROM j GROUP BY sample_id
"""

VARIANTS_PER_SAMPLE_SQL = """
SELECT sample_id, count(*) AS variant_count FROM variant_calls GROUP BY sample_id
"""

CLINVAR_EXACT_ALLELE_MATCH_SQL = """
SELECT c.sample_id, c.contig_name, c.start, c.reference_allele, c.alternate_alleles,
       a.attributes['ALLELEID'] AS allele_id,
       CASE a.attributes['CLNSIG'] WHEN 'Pathogenic' THEN 'Pathogenic'
            WHEN 'Likely_pathogenic' THEN 'Likely Pathogenic'
            WHEN 'Uncertain_significance' THEN 'Uncertain Significance'
            WHEN 'Likely_benign' THEN 'Likely Benign' WHEN 'Benign' THEN 'Benign'
            ELSE 'Unknown' END AS clinical_significance,
       split_part(a.attributes['GENEINFO'], ':', 1) AS gene_name,
       a.attributes['GENEINFO'] AS full_gene_info
FROM variant_calls c JOIN variant_annotations a
  ON replace(c.contig_name, 'chr', '') = a.contig_name AND c.start = a.start
 AND c.reference_allele = a.reference_allele AND c.alternate_alleles = a.alternate_alleles
WHERE a.attributes['CLNSIG'] IS NOT NULL
"""

_CHROM_SQL = "CASE WHEN upper(regexp_replace({c}, '^chr', '', 'i')) = 'MT' THEN 'M' ELSE upper(regexp_replace({c}, '^chr', '', 'i')) END"

ANNOTATION_SITE_OVERLAPS_SQL = f"""
WITH c AS (SELECT sample_id, {_CHROM_SQL.format(c='contig_name')} AS chrom, start, "end",
                  reference_allele AS ref, alternate_alleles[1] AS alt FROM variant_calls
           WHERE start IS NOT NULL AND "end" IS NOT NULL),
r AS (SELECT {_CHROM_SQL.format(c='contig_name')} AS chrom, start, "end", reference_allele AS ref,
             alternate_alleles[1] AS alt, attributes['ALLELEID'] AS allele_id FROM variant_annotations
      WHERE start IS NOT NULL AND "end" IS NOT NULL)
SELECT c.sample_id, c.chrom, c.start AS call_start, c."end" AS call_end, r.start AS record_start,
       r."end" AS record_end, r.allele_id, coalesce(c.ref = r.ref AND c.alt = r.alt, false) AS same_allele
FROM c JOIN r ON c.chrom = r.chrom AND c.start < r."end" AND r.start < c."end"
"""

NEAREST_ANNOTATION_RECORDS_SQL = f"""
WITH s AS (SELECT DISTINCT {_CHROM_SQL.format(c='contig_name')} AS chrom, start FROM variant_calls),
r AS (SELECT DISTINCT {_CHROM_SQL.format(c='contig_name')} AS chrom, start,
             TRY_CAST(attributes['ALLELEID'] AS BIGINT) AS allele_id FROM variant_annotations
      WHERE TRY_CAST(attributes['ALLELEID'] AS BIGINT) IS NOT NULL),
p AS (SELECT s.chrom, s.start, r.allele_id, r.start AS record_start, abs(s.start - r.start) AS distance,
             row_number() OVER (PARTITION BY s.chrom, s.start ORDER BY abs(s.start - r.start), r.allele_id, r.start) AS rank
      FROM s JOIN r ON s.chrom = r.chrom)
SELECT chrom, start, CAST(rank AS INTEGER) AS rank, allele_id, record_start, distance FROM p WHERE rank <= 10
"""

VARIANT_STORE_LOAD_SQL = """
SELECT DISTINCT *, upper(regexp_replace(contig_name, '^chr', '', 'i')) AS contig
FROM variant_calls
WHERE coalesce(trim(sample_id), '') <> '' AND coalesce(trim(contig_name), '') <> ''
  AND coalesce(trim(reference_allele), '') <> '' AND start >= 0 AND "end" >= start
  AND len(list_filter(alternate_alleles, lambda x: x IS NOT NULL AND x <> '')) > 0
"""


# ---------------------------------------------------------------------------
# Join-ready (bucketed) tables: calls and records stored bucketed and sorted on the
# same four site keys, so repeated site joins run as sort-merge joins without a shuffle.

JOIN_KEYS = ["site_contig", "start", "reference_allele", "first_alt"]


def _keyed_calls(calls: DataFrame) -> DataFrame:
    return calls.withColumn("site_contig", drop_lower_chr("contig_name")).withColumn(
        "first_alt", first_item("alternate_alleles"))


def _keyed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    a = read_table(spark, data_dir, "variant_annotations")
    return a.select(
        drop_lower_chr("contig_name").alias("site_contig"), "start", "reference_allele",
        first_item("alternate_alleles").alias("first_alt"),
        map_value("attributes", "CLNSIG").alias("clnsig"), map_value("attributes", "CLNDN").alias("clndn"),
        map_value("attributes", "GENEINFO").alias("geneinfo"), map_value("attributes", "ALLELEID").alias("alleleid"),
    )


def write_join_ready_tables(spark: SparkSession, data_dir: str, calls_table: str, records_table: str,
                            buckets: int = 64, location: str | None = None) -> None:
    """Save calls and clinical-significance records as catalogue tables bucketed and
    sorted by the site keys (same bucket count on both sides)."""
    import posixpath

    for name, df in ((calls_table, _keyed_calls(_calls(spark, data_dir))), (records_table, _keyed_records(spark, data_dir))):
        w = df.write.format("parquet").bucketBy(buckets, *JOIN_KEYS).sortBy(*JOIN_KEYS)
        if location:
            w = w.option("path", posixpath.join(location, name))
        w.saveAsTable(name)


def annotate_bucketed(spark: SparkSession, calls_table: str, records_table: str) -> DataFrame:
    """variant_annotation_join over the bucketed tables: the plan has no exchange."""
    c = spark.table(calls_table)
    r = spark.table(records_table)
    j = c.join(r, JOIN_KEYS, "left")
    vep0 = first_item("annotations.vep")
    return j.select(
        "sample_id", "contig_name", "start", "reference_allele", F.col("first_alt").alias("alternate_allele"), "qual",
        "depth", first_item("filters").alias("filter_status"), vep0.getField("symbol").alias("vep_gene"),
        vep0.getField("impact").alias("vep_impact"), first_item(vep0.getField("consequence")).alias("vep_consequence"),
        F.col("clnsig").alias("clinical_significance"), F.col("clndn").alias("associated_disease"),
        text_before("geneinfo", ":").alias("clinvar_gene"),
    )

COHORT_VARIANT_FREQUENCIES_SQL = """
WITH n AS (SELECT count(DISTINCT sample_id) AS cohort_samples FROM variant_calls),
calls AS (SELECT sample_id, regexp_replace(upper(contig_name), '^CHR', '') AS contig, start, reference_allele, alternate_alleles,
                 string_split(information['af'], ',') AS af
          FROM variant_calls WHERE qual > 30 AND list_contains(filters, 'PASS')),
alleles AS (SELECT *, unnest(range(1, len(alternate_alleles) + 1)) AS i FROM calls),
f AS (SELECT sample_id, contig, start, reference_allele, alternate_alleles[i] AS alternate_allele, try_cast(af[i] AS DOUBLE) AS af FROM alleles),
g AS (SELECT contig, start, reference_allele, alternate_allele, count(DISTINCT sample_id) AS carriers,
             max(af) FILTER (WHERE af BETWEEN 0 AND 1) AS pf
      FROM f WHERE alternate_allele IS NOT NULL GROUP BY ALL)
SELECT contig, start, reference_allele, alternate_allele, carriers, cohort_samples, carriers / cohort_samples AS cohort_frequency,
       pf AS population_frequency, cohort_samples * (1 - (1 - pf) * (1 - pf)) AS expected_carriers
FROM g, n
"""
