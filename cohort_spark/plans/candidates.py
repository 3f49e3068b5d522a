"""Drug-development candidates: harmonise three company record layouts into one schema,
enrich them with a controlled vocabulary, and validate the result.

Each layout has its own mapper; the three outputs are combined with ``unionByName``.
Vocabulary look-ups are equi-joins at any size of the vocabulary, containment included:
a text that contains a term also contains the term's first letters. First-match rules (containment, keywords) pick the lowest ordinal with ``min_by``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_spark.operators.phrases import phrases_in_texts
from cohort_spark.operators.ranking import global_rank
from cohort_spark.session import ensure_checkpoint_dir
from cohort_spark.sources import read_table

# Raw phase key (lower-cased, spaces as '_') -> development phase; other keys keep their text.
PHASE_MAP = {
    "phase_1": "Phase 1",
    "phase_2": "Phase 2",
    "phase_3": "Phase 3",
    "filed": "Registration/Filed",
    "registration": "Registration/Filed",
}
# Lower-cased company therapy-area names -> common therapeutic area; others unchanged.
AREA_MAP = {
    "inflammation & immunology": "Immunology",
    "internal medicine": "Cardiovascular/Metabolic",
    "cardiovascular disease": "Cardiovascular/Metabolic",
    "oncology: solid tumors": "Oncology",
    "oncology: hematology": "Oncology",
    "emerging therapy areas": "Other/Emerging",
    "in-market brands and global health": "Other/Emerging",
    "rare blood disorders": "Rare Diseases",
    "rare endocrine disorders": "Rare Diseases",
    "neuroscience": "Neuroscience",
    "vaccines": "Vaccines",
}
# Keyword rules for the compound type, first rule with a contained keyword wins.
COMPOUND_TYPE_RULES = [
    (["radioligand"], "Radioligand"),
    (["monoclonal antibody", "insulin", "peptide", "protein", "antibody"], "Biologic"),
    (["small molecule", "oral"], "Small Molecule"),
    (["cell therapy"], "Cell Therapy"),
    (["sirna"], "RNA Therapy"),
]
# Compound-code patterns tried in order on the compound name.
# A code doesn't begin within another word or number.
CODE_PATTERNS = [r"(?:^|[^A-Z0-9])([A-Z]{2}-[0-9]+)", r"(?:^|[^A-Z0-9])([A-Z]{3}[0-9]+)"]
CODE_IN_PARENS = r"\(([A-Z0-9-]+)\)"
# Upper-case designation markers -> designation label, in output order.
DESIGNATIONS = [("FAST TRACK", "Fast Track"), ("BREAKTHROUGH", "Breakthrough Designation"), ("ORPHAN", "Orphan Drug")]
VALID_PHASES = ["Phase 1", "Phase 2", "Phase 3", "Registration/Filed"]
VALID_STATUSES = ["Current", "Discontinued", "Advanced"]
CATEGORIES = ["therapeutic_area", "development_phase", "compound_type", "indication", "mechanism", "regulatory"]
COMPLETENESS_FIELDS = [
    "compound_name", "compound_code", "indication", "therapeutic_area", "development_phase",
    "compound_type", "mechanism_of_action",
]
CRITICAL_FIELDS = ["compound_name", "indication", "therapeutic_area", "development_phase"]

HARMONISED_COLUMNS = [
    "candidate_id", "company_code", "file_order", "compound_name", "compound_code", "indication",
    "therapeutic_area", "development_phase", "compound_type", "mechanism_of_action",
    "regulatory_designations", "lead_indication", "status",
]


def _lookup(value: Column, mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])[value]


def normalise_phase(raw: Column) -> Column:
    return F.coalesce(_lookup(F.regexp_replace(F.lower(raw), " ", "_"), PHASE_MAP), raw)


def normalise_area(raw: Column) -> Column:
    return F.coalesce(_lookup(F.lower(raw), AREA_MAP), raw)


def compound_type_from_text(text: Column) -> Column:
    low = F.lower(text)
    out = None
    for words, label in COMPOUND_TYPE_RULES:
        cond = F.lit(False)
        for w in words:
            cond = cond | F.coalesce(low.contains(w), F.lit(False))
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise("Unknown")


def compound_code(code: Column, name: Column) -> Column:
    found = [F.nullif(F.regexp_extract(name, p, 1), F.lit("")) for p in CODE_PATTERNS]
    found.append(F.nullif(F.regexp_extract(name, CODE_IN_PARENS, 1), F.lit("")))
    return F.coalesce(F.when(F.trim(code) != "", F.trim(code)), *found)


def designations(text: Column) -> Column:
    return F.filter(
        F.array(*[F.when(F.coalesce(text.contains(k), F.lit(False)), F.lit(v)) for k, v in DESIGNATIONS]),
        lambda x: x.isNotNull(),
    )


def _common(df: DataFrame, phase_key: Column, ctype: Column, mechanism: Column, desig: Column) -> DataFrame:
    return df.select(
        "company_code", "file_order",
        F.col("name").alias("compound_name"),
        compound_code(F.col("code"), F.col("name")).alias("compound_code"),
        F.coalesce("indication", F.lit("")).alias("indication"),
        normalise_area(F.col("therapy_area")).alias("therapeutic_area"),
        normalise_phase(phase_key).alias("development_phase"),
        ctype.alias("compound_type"),
        mechanism.alias("mechanism_of_action"),
        desig.alias("regulatory_designations"),
        F.coalesce("lead_indication", F.lit(False)).alias("lead_indication"),
        F.coalesce("status", F.lit("Current")).alias("status"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("source_data"),
    )


def harmonised_records(raw: DataFrame) -> DataFrame:
    """Three layouts mapped by their own rules, then unioned by column name."""
    empty = F.array().cast("array<string>")
    by_phase = _common(
        raw.where(F.col("layout") == "by_phase"), F.col("list_key"),
        compound_type_from_text(F.col("description")), F.col("description"), empty,
    )
    sample_map = _common(
        raw.where(F.col("layout") == "sample_map"), F.col("list_key"),
        F.coalesce("compound_type", F.lit("Unknown")), F.lit(None).cast("string"), designations(F.col("designations")),
    )
    flat = _common(
        raw.where(F.col("layout") == "flat_list"), F.col("phase"),
        compound_type_from_text(F.col("mechanism")), F.col("mechanism"), empty,
    )
    unioned = by_phase.unionByName(sample_map).unionByName(flat)
    # Sequence numbers: dense rank of file order within the company (copies share one).
    # Dense rank of file order within the company: a global rank over the distinct
    # (company, file order) pairs minus the company's first rank, so no single task
    # sorts a large company's records.
    orders = unioned.select("company_code", "file_order").distinct()
    orders = global_rank(orders, [F.col("company_code").asc(), F.col("file_order").asc_nulls_first()], name="_g")
    first = orders.groupBy("company_code").agg(F.min("_g").alias("_s"))
    orders = orders.join(first, "company_code").select("company_code", "file_order", (F.col("_g") - F.col("_s") + 1).alias("_seq"))
    out = unioned.join(orders, ["company_code", "file_order"])
    return out.withColumn(
        "candidate_id", F.concat("company_code", F.lit("_"), F.format_string("%03d", F.col("_seq")))
    ).drop("_seq")


def _harmonised(spark: SparkSession, data_dir: str) -> DataFrame:
    return harmonised_records(read_table(spark, data_dir, "drug_candidates"))


def candidate_harmonise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company pipeline records in one candidate schema with sequential ids."""
    return _harmonised(spark, data_dir).select(*HARMONISED_COLUMNS)


def write_harmonised_json(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Harmonised records, each with its source record, written as JSON lines."""
    _harmonised(spark, data_dir).select(*HARMONISED_COLUMNS, "source_data").write.json(out_dir)


METADATA_FIELDS = ["total_candidates", "companies", "company_codes", "phase_distribution"]


def write_harmonised_document(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """The harmonised output as a document: ``candidates/`` (JSON lines, one record each)
    and ``metadata/`` (one JSON record with totals and the phase distribution, computed
    by aggregation)."""
    import posixpath

    h = _harmonised(spark, data_dir)
    h.select(*HARMONISED_COLUMNS, "source_data").write.json(posixpath.join(out_dir, "candidates"))
    phases = h.groupBy("development_phase").agg(F.count(F.lit(1)).alias("n"))
    meta = h.agg(
        F.count(F.lit(1)).alias("total_candidates"),
        F.count_distinct("company_code").alias("companies"),
        F.array_sort(F.collect_set("company_code")).alias("company_codes"),
    ).crossJoin(phases.agg(F.map_from_entries(F.collect_list(F.struct(
        F.coalesce("development_phase", F.lit("")), "n"))).alias("phase_distribution")))
    meta.write.json(posixpath.join(out_dir, "metadata"))


def structure_checks(spark: SparkSession, doc_dir: str) -> DataFrame:
    """Checks of a written harmonised document: both parts present, metadata fields
    present, company count and total equal to the candidate records."""
    import posixpath

    from cohort_spark import fs

    parts = {n: fs.exists(spark, posixpath.join(doc_dir, n)) for n in ("candidates", "metadata")}
    rows = [("root:" + n, ok, None if ok else "missing") for n, ok in parts.items()]
    out = spark.createDataFrame(rows, "check string, passed boolean, detail string")
    if not all(parts.values()):
        return out
    meta = spark.read.json(posixpath.join(doc_dir, "metadata"))
    cand = spark.read.json(posixpath.join(doc_dir, "candidates"))
    field_rows = spark.createDataFrame([("metadata:" + f, f in meta.columns, None if f in meta.columns else "missing")
                                        for f in METADATA_FIELDS], "check string, passed boolean, detail string")
    actual = cand.agg(F.count(F.lit(1)).alias("_n"), F.count_distinct("company_code").alias("_c"))
    j = meta.select("total_candidates", "companies").crossJoin(actual)
    counts = j.select(F.inline(F.array(
        F.struct(F.lit("total_equals_records").alias("check"), (F.col("total_candidates") == F.col("_n")).alias("passed"),
                 F.concat_ws(" vs ", F.col("total_candidates").cast("string"), F.col("_n").cast("string")).alias("detail")),
        F.struct(F.lit("companies_equal_sources").alias("check"), (F.col("companies") == F.col("_c")).alias("passed"),
                 F.concat_ws(" vs ", F.col("companies").cast("string"), F.col("_c").cast("string")).alias("detail")),
    )))
    return out.unionByName(field_rows).unionByName(counts)


def therapy_area_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw therapy-area names with their common therapeutic area."""
    raw = read_table(spark, data_dir, "drug_candidates").select(F.col("therapy_area").alias("raw_area"))
    return raw.where(F.col("raw_area").isNotNull()).distinct().select(
        "raw_area", normalise_area(F.col("raw_area")).alias("therapeutic_area")
    )


def candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by company, phase, area and compound type, plus the total, in long form."""
    h = _harmonised(spark, data_dir)
    pairs = F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(c).alias("value"))
        for d, c in (("company", "company_code"), ("phase", "development_phase"),
                     ("area", "therapeutic_area"), ("type", "compound_type"))
    ], F.struct(F.lit("total").alias("dimension"), F.lit("all").alias("value")))
    return h.select(F.inline(pairs)).groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n"))


def company_phase_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company x phase candidate counts (zero cells included) with share of the company."""
    h = _harmonised(spark, data_dir).select("company_code", "development_phase")
    counts = h.groupBy("company_code", "development_phase").agg(F.count(F.lit(1)).alias("n"))
    companies = counts.groupBy("company_code").agg(F.sum("n").alias("_total"))
    phases = counts.select("development_phase").distinct()
    grid = companies.crossJoin(phases)
    c2 = counts.select(F.col("company_code").alias("_c"), F.col("development_phase").alias("_p"), "n")
    j = grid.join(
        c2, (F.col("company_code") == F.col("_c")) & F.col("development_phase").eqNullSafe(F.col("_p")), "left"
    )
    n = F.coalesce("n", F.lit(0).cast("long"))
    return j.select("company_code", "development_phase", n.alias("n"),
                    F.round(100.0 * n / F.col("_total"), 1).alias("pct"))


def company_area_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area x company presence matrix: 1 where the company has a candidate in the area."""
    h = _harmonised(spark, data_dir).where(F.coalesce(F.col("therapeutic_area"), F.lit("")) != "")
    have = h.select("therapeutic_area", "company_code").distinct().withColumn("_p", F.lit(1))
    grid = h.select("therapeutic_area").distinct().crossJoin(h.select("company_code").distinct())
    return grid.join(have, ["therapeutic_area", "company_code"], "left").select(
        "therapeutic_area", "company_code", F.coalesce("_p", F.lit(0)).cast("int").alias("present")
    )


def candidate_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct non-empty areas, compound types and mechanisms."""
    h = _harmonised(spark, data_dir)
    v = h.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(c).alias("value"))
        for c in ("therapeutic_area", "compound_type", "mechanism_of_action")
    ]))).where(F.col("value").isNotNull() & (F.col("value") != "")).distinct()
    # Rank inside each field = global rank over (field, value) minus the field's start;
    # no single task sorts a whole field.
    r = global_rank(v, [F.col("field").asc(), F.col("value").asc()], name="_g")
    start = r.groupBy("field").agg(F.min("_g").alias("_s"))
    return r.join(F.broadcast(start), "field").select("field", "value", (F.col("_g") - F.col("_s") + 1).cast("int").alias("rank"))


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The controlled vocabulary."""
    return read_table(spark, data_dir, "term_vocabulary")


def containing(longer: DataFrame, text: str, shorter: DataFrame, part: str) -> DataFrame:
    """Rows of ``longer`` whose ``text`` contains the ``part`` of a row of ``shorter``, joined
    on the part's first three letters (all, if it has fewer)."""
    t = F.col(text)

    def pieces_of(length: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(t)), lambda start: F.substr(t, start, F.lit(length)))

    pieces = F.array_distinct(F.concat(F.array(F.lit("")), pieces_of(1), pieces_of(2), pieces_of(3)))
    pieces = F.when(F.length(t) > 0, pieces).otherwise(F.array(F.lit("")))
    keyed = shorter.withColumn("piece", F.substring(part, 1, 3))
    return longer.withColumn("piece", F.explode(pieces)).join(keyed, "piece").where(t.contains(F.col(part))).drop("piece")


def enrich(h: DataFrame, vocab: DataFrame) -> DataFrame:
    """One row per candidate row and matched category (see module docstring)."""
    ids = ["candidate_id", "file_order"]
    # Five look-ups read the candidates: harmonise them once.
    ensure_checkpoint_dir(h.sparkSession)
    h = h.select(*ids, "therapeutic_area", "development_phase", "compound_type", "indication", "mechanism_of_action",
                 "regulatory_designations").checkpoint()
    cols = ["category", "term", "preferred_label", "mesh_id", "snomed_id", "other_id"]
    out = []
    for category, field in (("therapeutic_area", "therapeutic_area"), ("development_phase", "development_phase"),
                            ("compound_type", "compound_type")):
        v = vocab.where(F.col("category") == category)
        out.append(h.select(*ids, F.col(field).alias("_value")).join(v, F.col("_value") == F.col("term")).select(*ids, *cols))
    # Indication: exact term, else the first by ordinal that contains the text or lies in it.
    # Distinct texts are matched once; rows get their match back by an equi-join.
    ind = h.select(F.col("indication").alias("_value"), F.lower("indication").alias("_low")).where("_value <> ''").distinct()
    v = vocab.where(F.col("category") == "indication").withColumn("_term", F.lower("term"))
    m = containing(ind, "_low", v, "_term").unionByName(containing(v, "_term", ind, "_low"))
    best = m.groupBy("_value").agg(
        F.min_by(F.struct(*cols), F.struct((F.col("_value") != F.col("term")).alias("a"), F.col("ordinal").alias("b"))).alias("_m")
    )
    out.append(h.join(best, h["indication"] == best["_value"]).select(*ids, "_m.*"))
    # Mechanism: first keyword by ordinal contained in the lower-cased text.
    mech = h.select(F.lower("mechanism_of_action").alias("_value")).where(
        F.col("_value").isNotNull() & (F.col("_value") != "")
    ).distinct()
    v = vocab.where(F.col("category") == "mechanism")
    m = containing(mech, "_value", v, "term")
    best = m.groupBy("_value").agg(F.min_by(F.struct(*cols), "ordinal").alias("_m"))
    out.append(h.join(best, F.lower(h["mechanism_of_action"]) == best["_value"]).select(*ids, "_m.*"))
    # Regulatory: one row per designation equal to a term.
    reg = h.select(*ids, F.explode("regulatory_designations").alias("_value"))
    v = vocab.where(F.col("category") == "regulatory")
    out.append(reg.join(v, F.col("_value") == F.col("term")).select(*ids, *cols))
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    return res


def candidate_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates annotated with vocabulary terms and identifiers."""
    return enrich(_harmonised(spark, data_dir), vocabulary(spark, data_dir))


def vocabulary_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """First annotation per distinct (category, term) over enriched candidates (in
    candidate order), with the number of distinct terms of each category."""
    e = candidate_enrich(spark, data_dir)
    first = e.groupBy("category", "term").agg(
        F.min_by(F.struct("candidate_id", "preferred_label", "mesh_id", "snomed_id", "other_id"),
                 F.struct("candidate_id", "file_order")).alias("_f"),
        F.count(F.lit(1)).alias("annotations"),
    )
    first = first.select("category", "term", "annotations", "_f.*").withColumnRenamed("candidate_id", "first_candidate_id")
    return first.withColumn("distinct_terms_in_category", F.count(F.lit(1)).over(Window.partitionBy("category")))


def write_enriched_json(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    candidate_enrich(spark, data_dir).write.json(out_dir)


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per enriched category: candidate rows enriched, total rows and percentage."""
    h = _harmonised(spark, data_dir)
    mult = h.groupBy("candidate_id", "file_order").agg(F.count(F.lit(1)).alias("_m"))
    e = enrich(h, vocabulary(spark, data_dir)).select("candidate_id", "file_order", "category").distinct()
    per = e.join(mult, ["candidate_id", "file_order"]).groupBy("category").agg(F.sum("_m").alias("enriched"))
    cats = h.sparkSession.createDataFrame([(c,) for c in CATEGORIES], "category string")
    total = h.agg(F.count(F.lit(1)).alias("total"))
    j = cats.join(per, "category", "left").crossJoin(total)
    enriched = F.coalesce("enriched", F.lit(0)).cast("long")
    return j.select("category", enriched.alias("enriched"), "total",
                    F.when(F.col("total") > 0, F.round(100.0 * enriched / F.col("total"), 1)).otherwise(0.0).alias("pct"))


def vocabulary_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifier annotations per identifier system (designations not counted)."""
    e = candidate_enrich(spark, data_dir).where(F.col("category") != "regulatory")
    a = e.agg(*[F.count(c).alias(s) for s, c in (("mesh", "mesh_id"), ("snomed", "snomed_id"), ("other", "other_id"))])
    return a.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("system"), F.col(s).alias("annotations")) for s in ("mesh", "snomed", "other")
    ])))


def _completeness(h: DataFrame) -> DataFrame:
    a = h.agg(F.count(F.lit(1)).alias("_total"), *[
        F.count_if(F.col(c).isNotNull() & (F.col(c) != "")).alias(c) for c in COMPLETENESS_FIELDS
    ])
    rows = a.select("_total", F.inline(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(c).alias("count")) for c in COMPLETENESS_FIELDS
    ])))
    return rows.select("field", "count", F.when(F.col("_total") > 0, F.round(100.0 * F.col("count") / F.col("_total"), 1))
                       .otherwise(0.0).alias("pct"))


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per harmonised field: count and percentage of non-empty values."""
    return _completeness(_harmonised(spark, data_dir))


RECORD_RULES = [("empty:compound_name", "error"), ("empty:indication", "error"), ("empty:therapeutic_area", "error"), ("duplicate_id", "error"),
                ("bad_id_format", "error"), ("invalid_phase", "error"), ("code_mismatch", "error"), ("unusual_status", "warning")]


def _record_checks(h: DataFrame) -> DataFrame:
    w = Window.partitionBy("candidate_id").orderBy("company_code", "file_order")
    h = h.withColumn("_occ", F.row_number().over(w))

    def empty(c):
        return F.coalesce(F.col(c), F.lit("")) == ""

    rules = [
        F.when(empty("compound_name"), F.struct(F.lit("empty:compound_name").alias("rule"), F.lit("error").alias("severity"))),
        F.when(empty("indication"), F.struct(F.lit("empty:indication").alias("rule"), F.lit("error").alias("severity"))),
        F.when(empty("therapeutic_area"), F.struct(F.lit("empty:therapeutic_area").alias("rule"), F.lit("error").alias("severity"))),
        F.when(F.col("_occ") > 1, F.struct(F.lit("duplicate_id").alias("rule"), F.lit("error").alias("severity"))),
        F.when(~F.coalesce(F.col("candidate_id").rlike(r"^[A-Z0-9]{5}_[0-9]{3}$"), F.lit(False)),
               F.struct(F.lit("bad_id_format").alias("rule"), F.lit("error").alias("severity"))),
        F.when(~F.coalesce(F.col("development_phase").isin(VALID_PHASES), F.lit(False)),
               F.struct(F.lit("invalid_phase").alias("rule"), F.lit("error").alias("severity"))),
        F.when(~F.coalesce(F.substring_index("candidate_id", "_", 1) == F.col("company_code"), F.lit(False)),
               F.struct(F.lit("code_mismatch").alias("rule"), F.lit("error").alias("severity"))),
        F.when(~F.coalesce(F.col("status").isin(VALID_STATUSES), F.lit(False)),
               F.struct(F.lit("unusual_status").alias("rule"), F.lit("warning").alias("severity"))),
    ]
    return h.select("candidate_id", "file_order", F.inline(F.filter(F.array(*rules), lambda x: x.isNotNull())))


def candidate_record_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failed validation rule per harmonised record, with severity."""
    return _record_checks(_harmonised(spark, data_dir))


def _declared_checks(raw: DataFrame, h: DataFrame) -> DataFrame:
    key = F.when(F.col("layout") == "flat_list", F.col("phase")).otherwise(F.col("list_key"))
    per_key = raw.select("company_code", key.alias("_key"), "declared_phase_count").groupBy("company_code", "_key").agg(
        F.max("declared_phase_count").alias("_d")
    )
    declared = per_key.groupBy("company_code", normalise_phase(F.col("_key")).alias("development_phase")).agg(
        F.sum("_d").alias("declared")
    )
    actual = h.groupBy("company_code", "development_phase").agg(F.count(F.lit(1)).alias("actual"))
    d2 = declared.select(F.col("company_code").alias("_dc"), F.col("development_phase").alias("_dp"), "declared")
    a2 = actual.select(F.col("company_code").alias("_ac"), F.col("development_phase").alias("_ap"), "actual")
    j = d2.join(a2, (F.col("_dc") == F.col("_ac")) & F.col("_dp").eqNullSafe(F.col("_ap")), "full").select(
        F.coalesce("_dc", "_ac").alias("company_code"),
        F.coalesce("_dp", "_ap").alias("development_phase"),
        F.coalesce("declared", F.lit(0)).cast("long").alias("declared"),
        F.coalesce("actual", F.lit(0)).cast("long").alias("actual"),
    )
    totals = j.groupBy("company_code").agg(F.sum("declared").alias("declared"), F.sum("actual").alias("actual")).select(
        "company_code", F.lit("*ALL").alias("development_phase"), "declared", "actual"
    )
    rows = j.unionByName(totals)
    return rows.withColumn("matches", F.col("declared") == F.col("actual"))


def declared_count_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared vs harmonised candidate counts per company and phase, plus totals."""
    raw = read_table(spark, data_dir, "drug_candidates")
    return _declared_checks(raw, harmonised_records(raw))


def _gaps(h: DataFrame, vocab: DataFrame) -> DataFrame:
    used = h.select("therapeutic_area").where(F.coalesce(F.col("therapeutic_area"), F.lit("")) != "").distinct()
    listed = vocab.where(F.col("category") == "therapeutic_area").select(F.col("term").alias("therapeutic_area")).distinct()
    return used.join(listed, "therapeutic_area", "left_anti").withColumn("gap", F.lit("not_listed")).unionByName(
        listed.join(used, "therapeutic_area", "left_anti").withColumn("gap", F.lit("unused"))
    )


def vocabulary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas used but not in the vocabulary, and vocabulary areas nobody uses."""
    return _gaps(_harmonised(spark, data_dir), vocabulary(spark, data_dir))


def harmonised_quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quality score: critical completeness minus capped error/warning penalties."""
    raw = read_table(spark, data_dir, "drug_candidates")
    h = harmonised_records(raw)
    comp = _completeness(h).where(F.col("field").isin(CRITICAL_FIELDS)).agg(
        F.avg("pct").alias("critical_completeness")
    )
    checks = _record_checks(h).agg(
        F.count_if(F.col("severity") == "error").alias("_e"), F.count_if(F.col("severity") == "warning").alias("_w")
    )
    decl = _declared_checks(raw, h).where(~F.col("development_phase").eqNullSafe("*ALL")).agg(
        F.count_if(~F.col("matches")).alias("_d")
    )
    gaps = _gaps(h, vocabulary(spark, data_dir)).agg(
        F.max(F.when(F.col("gap") == "not_listed", 1).otherwise(0)).alias("_nl"),
        F.max(F.when(F.col("gap") == "unused", 1).otherwise(0)).alias("_un"),
    )
    j = comp.crossJoin(checks).crossJoin(decl).crossJoin(gaps)
    errors = F.least(F.lit(20), F.col("_e")) + F.col("_d")
    warnings = F.least(F.lit(10), F.col("_w")) + F.coalesce("_nl", F.lit(0)) + F.coalesce("_un", F.lit(0))
    j = j.select("critical_completeness", errors.cast("long").alias("errors"), warnings.cast("long").alias("warnings"))
    score = F.greatest(
        F.lit(0.0),
        F.col("critical_completeness") - F.least(F.lit(50), 5 * F.col("errors")) - F.least(F.lit(20), 2 * F.col("warnings")),
    )
    return j.withColumn("score", score.cast("double"))


def write_validation_report(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Validation report as JSON: one row per check with pass/fail and failures."""
    raw = read_table(spark, data_dir, "drug_candidates")
    h = harmonised_records(raw)
    failed = _record_checks(h).groupBy("rule").agg(F.count(F.lit(1)).alias("failures"))
    rules = spark.createDataFrame(RECORD_RULES, "rule string, severity string").join(failed, "rule", "left").select(
        "rule", "severity", F.coalesce("failures", F.lit(0)).alias("failures"))
    decl = _declared_checks(raw, h).where(~F.col("development_phase").eqNullSafe("*ALL")).agg(
        F.count_if(~F.col("matches")).alias("failures")
    ).select(F.lit("declared_counts").alias("rule"), F.lit("error").alias("severity"), "failures")
    report = rules.unionByName(decl).withColumn("passed", F.col("failures") == 0)
    report.write.json(out_dir)


def candidate_trial_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which registered trials test each pipeline candidate: their number, how many recruit,
    who runs them, and how far their highest phase is from the phase that the company states.

    A trial tests a candidate if one of its interventions is named in the compound's name."""
    candidates = _harmonised(spark, data_dir).select("candidate_id", "compound_name", "development_phase").distinct()
    registered = read_table(spark, data_dir, "trial_registry")
    named = F.filter(F.split("interventions", r"\|"), lambda part: part.contains(":"))
    names = F.array_distinct(F.transform(named, lambda part: F.lower(F.trim(F.substr(part, F.instr(part, ":") + 1)))))
    phases = F.split("phases", r"\|")
    phase = F.greatest(*[F.when(F.array_contains(phases, f"PHASE{n}"), n) for n in range(1, 5)])
    tested = registered.select("nct_number", "sponsor", (F.upper(F.trim("study_status")) == "RECRUITING").alias("recruits"), phase.alias("phase"),
                               F.explode(names).alias("name")).where("name <> ''")
    # Distinct names meet distinct compounds, so no repeated row is compared twice.
    compounds = candidates.select("compound_name").distinct()
    pairs = phrases_in_texts(compounds, "compound_name", tested.select("name").distinct(), "name")
    # Compounds that hold the same names are tested by the same trials, which are counted once.
    pairs = pairs.groupBy("compound_name").agg(F.sort_array(F.collect_set("name")).alias("names"))
    counts = pairs.select("names").distinct().withColumn("name", F.explode("names")).join(tested, "name").groupBy("names").agg(
        F.count_distinct("nct_number").alias("trials"), F.count_distinct(F.when(F.col("recruits"), F.col("nct_number"))).alias("recruiting"),
        F.count_distinct("sponsor").alias("sponsors"), F.max("phase").alias("trial_phase"))
    found = pairs.join(counts, "names").drop("names")
    stated = F.expr("try_cast(regexp_extract(development_phase, '^Phase ([123])$', 1) as int)")
    none = F.lit(0).cast("long")
    return candidates.join(found, "compound_name", "left").select(
        "candidate_id", "compound_name", "development_phase", *[F.coalesce(c, none).alias(c) for c in ("trials", "recruiting", "sponsors")],
        "trial_phase", (F.col("trial_phase") - stated).alias("phase_gap"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), used by tests.

_AREA_CASE = "CASE lower(therapy_area) " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in AREA_MAP.items()) + " END"
_PHASE_CASE = "CASE replace(lower(pk), ' ', '_') " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in PHASE_MAP.items()) + " END"
_TYPE_CASE = "CASE " + " ".join(
    "WHEN " + " OR ".join(f"contains(lower(tt), '{w}')" for w in words) + f" THEN '{label}'"
    for words, label in COMPOUND_TYPE_RULES
) + " ELSE 'Unknown' END"

_HARM = f"""
src AS (SELECT *, CASE WHEN layout = 'flat_list' THEN phase ELSE list_key END AS pk,
               CASE layout WHEN 'by_phase' THEN description WHEN 'flat_list' THEN mechanism END AS tt
        FROM drug_candidates),
m AS (
  SELECT company_code, file_order, name AS compound_name,
    coalesce(CASE WHEN trim(code) <> '' THEN trim(code) END,
             nullif(regexp_extract(name, '(?:^|[^A-Z0-9])([A-Z]{{2}}-[0-9]+)', 1), ''),
             nullif(regexp_extract(name, '(?:^|[^A-Z0-9])([A-Z]{{3}}[0-9]+)', 1), ''),
             nullif(regexp_extract(name, '\\(([A-Z0-9-]+)\\)', 1), '')) AS compound_code,
    coalesce(indication, '') AS indication,
    coalesce({_AREA_CASE}, therapy_area) AS therapeutic_area,
    coalesce({_PHASE_CASE}, pk) AS development_phase,
    CASE WHEN layout = 'sample_map' THEN coalesce(compound_type, 'Unknown') ELSE {_TYPE_CASE} END AS compound_type,
    tt AS mechanism_of_action,
    CASE WHEN layout = 'sample_map' THEN list_filter([
      CASE WHEN contains(designations, 'FAST TRACK') THEN 'Fast Track' END,
      CASE WHEN contains(designations, 'BREAKTHROUGH') THEN 'Breakthrough Designation' END,
      CASE WHEN contains(designations, 'ORPHAN') THEN 'Orphan Drug' END], lambda x: x IS NOT NULL)
      ELSE CAST([] AS VARCHAR[]) END AS regulatory_designations,
    coalesce(lead_indication, false) AS lead_indication, coalesce(status, 'Current') AS status
  FROM src),
h AS (
  SELECT company_code || '_' || printf('%03d', dense_rank() OVER (PARTITION BY company_code ORDER BY file_order)) AS candidate_id, *
  FROM m)
"""

CANDIDATE_HARMONISE_SQL = "WITH " + _HARM + """
SELECT candidate_id, company_code, file_order, compound_name, compound_code, indication, therapeutic_area,
       development_phase, compound_type, mechanism_of_action, regulatory_designations, lead_indication, status
FROM h
"""

THERAPY_AREA_NORMALISE_SQL = f"""
SELECT therapy_area AS raw_area, coalesce({_AREA_CASE}, therapy_area) AS therapeutic_area
FROM (SELECT DISTINCT therapy_area FROM drug_candidates WHERE therapy_area IS NOT NULL)
"""

CANDIDATE_COUNTS_SQL = "WITH " + _HARM + """
SELECT 'company' AS dimension, company_code AS value, count(*) AS n FROM h GROUP BY 2
UNION ALL SELECT 'phase', development_phase, count(*) FROM h GROUP BY 2
UNION ALL SELECT 'area', therapeutic_area, count(*) FROM h GROUP BY 2
UNION ALL SELECT 'type', compound_type, count(*) FROM h GROUP BY 2
UNION ALL SELECT 'total', 'all', count(*) FROM h
"""

COMPANY_PHASE_MATRIX_SQL = "WITH " + _HARM + """,
c AS (SELECT company_code, development_phase, count(*) AS n FROM h GROUP BY 1, 2),
co AS (SELECT company_code, sum(n) AS total FROM c GROUP BY 1),
ph AS (SELECT DISTINCT development_phase FROM c)
SELECT co.company_code, ph.development_phase, coalesce(c.n, 0) AS n, round(100.0 * coalesce(c.n, 0) / co.total, 1) AS pct
FROM co CROSS JOIN ph
LEFT JOIN c ON c.company_code = co.company_code AND c.development_phase IS NOT DISTINCT FROM ph.development_phase
"""

COMPANY_AREA_PRESENCE_SQL = "WITH " + _HARM + """,
x AS (SELECT * FROM h WHERE coalesce(therapeutic_area, '') <> ''),
hv AS (SELECT DISTINCT therapeutic_area, company_code FROM x)
SELECT a.therapeutic_area, c.company_code, CAST(CASE WHEN hv.company_code IS NULL THEN 0 ELSE 1 END AS INTEGER) AS present
FROM (SELECT DISTINCT therapeutic_area FROM x) a CROSS JOIN (SELECT DISTINCT company_code FROM x) c
LEFT JOIN hv ON hv.therapeutic_area = a.therapeutic_area AND hv.company_code = c.company_code
"""

CANDIDATE_DISTINCT_VALUES_SQL = "WITH " + _HARM + """,
v AS (
  SELECT DISTINCT 'therapeutic_area' AS field, therapeutic_area AS value FROM h
  UNION SELECT 'compound_type', compound_type FROM h
  UNION SELECT 'mechanism_of_action', mechanism_of_action FROM h)
SELECT field, value, CAST(row_number() OVER (PARTITION BY field ORDER BY value) AS INTEGER) AS rank
FROM v WHERE value IS NOT NULL AND value <> ''
"""

_ENRICH = _HARM + """,
v AS (SELECT * FROM term_vocabulary),
ind AS (SELECT DISTINCT indication AS val FROM h WHERE indication IS NOT NULL AND indication <> ''),
indm AS (
  SELECT ind.val, v.category, v.term, v.preferred_label, v.mesh_id, v.snomed_id, v.other_id,
         row_number() OVER (PARTITION BY ind.val ORDER BY (ind.val <> v.term), v.ordinal) AS rn
  FROM ind JOIN v ON v.category = 'indication'
   AND (ind.val = v.term OR contains(lower(ind.val), lower(v.term)) OR contains(lower(v.term), lower(ind.val)))),
mech AS (SELECT DISTINCT lower(mechanism_of_action) AS val FROM h WHERE mechanism_of_action IS NOT NULL AND mechanism_of_action <> ''),
mechm AS (
  SELECT mech.val, v.category, v.term, v.preferred_label, v.mesh_id, v.snomed_id, v.other_id,
         row_number() OVER (PARTITION BY mech.val ORDER BY v.ordinal) AS rn
  FROM mech JOIN v ON v.category = 'mechanism' AND contains(mech.val, v.term)),
e AS (
  SELECT h.candidate_id, h.file_order, v.category, v.term, v.preferred_label, v.mesh_id, v.snomed_id, v.other_id
  FROM h JOIN v ON v.category = 'therapeutic_area' AND v.term = h.therapeutic_area
  UNION ALL
  SELECT h.candidate_id, h.file_order, v.category, v.term, v.preferred_label, v.mesh_id, v.snomed_id, v.other_id
  FROM h JOIN v ON v.category = 'development_phase' AND v.term = h.development_phase
  UNION ALL
  SELECT h.candidate_id, h.file_order, v.category, v.term, v.preferred_label, v.mesh_id, v.snomed_id, v.other_id
  FROM h JOIN v ON v.category = 'compound_type' AND v.term = h.compound_type
  UNION ALL
  SELECT h.candidate_id, h.file_order, i.category, i.term, i.preferred_label, i.mesh_id, i.snomed_id, i.other_id
  FROM h JOIN indm i ON h.indication = i.val AND i.rn = 1
  UNION ALL
  SELECT h.candidate_id, h.file_order, i.category, i.term, i.preferred_label, i.mesh_id, i.snomed_id, i.other_id
  FROM h JOIN mechm i ON lower(h.mechanism_of_action) = i.val AND i.rn = 1
  UNION ALL
  SELECT r.candidate_id, r.file_order, v.category, v.term, v.preferred_label, v.mesh_id, v.snomed_id, v.other_id
  FROM (SELECT candidate_id, file_order, unnest(regulatory_designations) AS d FROM h) r
  JOIN v ON v.category = 'regulatory' AND v.term = r.d)
"""

CANDIDATE_ENRICH_SQL = "WITH " + _ENRICH + " SELECT * FROM e"

ENRICHMENT_COVERAGE_SQL = "WITH " + _ENRICH + """,
mult AS (SELECT candidate_id, file_order, count(*) AS m FROM h GROUP BY 1, 2),
per AS (SELECT k.category, sum(mult.m) AS enriched
        FROM (SELECT DISTINCT candidate_id, file_order, category FROM e) k JOIN mult USING (candidate_id, file_order)
        GROUP BY 1),
cats AS (SELECT unnest(['therapeutic_area', 'development_phase', 'compound_type', 'indication', 'mechanism', 'regulatory']) AS category),
t AS (SELECT count(*) AS total FROM h)
SELECT cats.category, CAST(coalesce(per.enriched, 0) AS BIGINT) AS enriched, t.total,
       CASE WHEN t.total > 0 THEN round(100.0 * coalesce(per.enriched, 0) / t.total, 1) ELSE 0.0 END AS pct
FROM cats LEFT JOIN per USING (category), t
"""

VOCABULARY_USAGE_SQL = "WITH " + _ENRICH + """
SELECT 'mesh' AS system, count(mesh_id) AS annotations FROM e WHERE category <> 'regulatory'
UNION ALL SELECT 'snomed', count(snomed_id) FROM e WHERE category <> 'regulatory'
UNION ALL SELECT 'other', count(other_id) FROM e WHERE category <> 'regulatory'
"""

_COMPLETE = _HARM + """,
t AS (SELECT count(*) AS total FROM h),
fc AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT '{c}' AS field, count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> '') AS count FROM h"
    for c in COMPLETENESS_FIELDS
) + """),
comp AS (SELECT field, count, CASE WHEN total > 0 THEN round(100.0 * count / total, 1) ELSE 0.0 END AS pct FROM fc, t)
"""

FIELD_COMPLETENESS_SQL = "WITH " + _COMPLETE + " SELECT * FROM comp"

_CHECKS = _HARM + """,
hc AS (SELECT *, row_number() OVER (PARTITION BY candidate_id ORDER BY company_code, file_order) AS occ FROM h),
chk AS (
  SELECT candidate_id, file_order, unnest(list_filter([
    CASE WHEN coalesce(compound_name, '') = '' THEN {'rule': 'empty:compound_name', 'severity': 'error'} END,
    CASE WHEN coalesce(indication, '') = '' THEN {'rule': 'empty:indication', 'severity': 'error'} END,
    CASE WHEN coalesce(therapeutic_area, '') = '' THEN {'rule': 'empty:therapeutic_area', 'severity': 'error'} END,
    CASE WHEN occ > 1 THEN {'rule': 'duplicate_id', 'severity': 'error'} END,
    CASE WHEN NOT coalesce(regexp_full_match(candidate_id, '[A-Z0-9]{5}_[0-9]{3}'), false) THEN {'rule': 'bad_id_format', 'severity': 'error'} END,
    CASE WHEN NOT coalesce(development_phase IN ('Phase 1', 'Phase 2', 'Phase 3', 'Registration/Filed'), false) THEN {'rule': 'invalid_phase', 'severity': 'error'} END,
    CASE WHEN NOT coalesce(split_part(candidate_id, '_', 1) = company_code, false) THEN {'rule': 'code_mismatch', 'severity': 'error'} END,
    CASE WHEN NOT coalesce(status IN ('Current', 'Discontinued', 'Advanced'), false) THEN {'rule': 'unusual_status', 'severity': 'warning'} END
  ], lambda x: x IS NOT NULL), recursive := true)
  FROM hc)
"""

CANDIDATE_RECORD_CHECKS_SQL = "WITH " + _CHECKS + " SELECT candidate_id, file_order, rule, severity FROM chk"

_DECL = _HARM + f""",
pk AS (
  SELECT company_code, pk, max(declared_phase_count) AS d
  FROM src GROUP BY company_code, pk),
dc AS (SELECT company_code, coalesce({_PHASE_CASE}, pk) AS development_phase, sum(d) AS declared FROM pk GROUP BY 1, 2),
ac AS (SELECT company_code, development_phase, count(*) AS actual FROM h GROUP BY 1, 2),
j AS (
  SELECT coalesce(dc.company_code, ac.company_code) AS company_code,
         coalesce(dc.development_phase, ac.development_phase) AS development_phase,
         CAST(coalesce(dc.declared, 0) AS BIGINT) AS declared, CAST(coalesce(ac.actual, 0) AS BIGINT) AS actual
  FROM dc FULL JOIN ac ON dc.company_code = ac.company_code AND dc.development_phase IS NOT DISTINCT FROM ac.development_phase),
decl AS (
  SELECT *, declared = actual AS matches FROM (
    SELECT * FROM j
    UNION ALL
    SELECT company_code, '*ALL', CAST(sum(declared) AS BIGINT), CAST(sum(actual) AS BIGINT) FROM j GROUP BY company_code))
"""

DECLARED_COUNT_CHECKS_SQL = "WITH " + _DECL + " SELECT * FROM decl"

_GAPS = """,
used AS (SELECT DISTINCT therapeutic_area FROM h WHERE coalesce(therapeutic_area, '') <> ''),
listed AS (SELECT DISTINCT term AS therapeutic_area FROM term_vocabulary WHERE category = 'therapeutic_area'),
gaps AS (
  SELECT therapeutic_area, 'not_listed' AS gap FROM used WHERE therapeutic_area NOT IN (SELECT therapeutic_area FROM listed)
  UNION ALL
  SELECT therapeutic_area, 'unused' FROM listed WHERE therapeutic_area NOT IN (SELECT therapeutic_area FROM used))
"""

VOCABULARY_GAPS_SQL = "WITH " + _HARM + _GAPS + " SELECT * FROM gaps"

HARMONISED_QUALITY_SCORE_SQL = "WITH " + _DECL + _GAPS + """,
t AS (SELECT count(*) AS total FROM h),
fc AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT '{c}' AS field, count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> '') AS count FROM h"
    for c in CRITICAL_FIELDS
) + """),
cc AS (SELECT avg(CASE WHEN total > 0 THEN round(100.0 * count / total, 1) ELSE 0.0 END) AS critical_completeness FROM fc, t),
hc AS (SELECT *, row_number() OVER (PARTITION BY candidate_id ORDER BY company_code, file_order) AS occ FROM h),
ck AS (
  SELECT
    sum((coalesce(compound_name, '') = '')::INT + (coalesce(indication, '') = '')::INT + (coalesce(therapeutic_area, '') = '')::INT
        + (occ > 1)::INT + (NOT coalesce(regexp_full_match(candidate_id, '[A-Z0-9]{5}_[0-9]{3}'), false))::INT
        + (NOT coalesce(development_phase IN ('Phase 1', 'Phase 2', 'Phase 3', 'Registration/Filed'), false))::INT
        + (NOT coalesce(split_part(candidate_id, '_', 1) = company_code, false))::INT) AS e,
    sum((NOT coalesce(status IN ('Current', 'Discontinued', 'Advanced'), false))::INT) AS w
  FROM hc),
dd AS (SELECT count(*) FILTER (WHERE NOT matches) AS d FROM decl WHERE development_phase <> '*ALL'),
gg AS (SELECT coalesce(max(CASE WHEN gap = 'not_listed' THEN 1 ELSE 0 END), 0) AS nl,
              coalesce(max(CASE WHEN gap = 'unused' THEN 1 ELSE 0 END), 0) AS un FROM gaps),
x AS (SELECT cc.critical_completeness, CAST(least(20, ck.e) + dd.d AS BIGINT) AS errors,
             CAST(least(10, ck.w) + gg.nl + gg.un AS BIGINT) AS warnings FROM cc, ck, dd, gg)
SELECT critical_completeness, errors, warnings,
       CAST(greatest(0.0, critical_completeness - least(50, 5 * errors) - least(20, 2 * warnings)) AS DOUBLE) AS score
FROM x
"""

VOCABULARY_INDEX_SQL = "WITH " + _ENRICH + """,
g AS (
  SELECT category, term, count(*) AS annotations,
         arg_min(struct_pack(candidate_id, preferred_label, mesh_id, snomed_id, other_id), struct_pack(candidate_id, file_order)) AS f
  FROM e GROUP BY category, term)
SELECT category, term, annotations, f.candidate_id AS first_candidate_id, f.preferred_label, f.mesh_id, f.snomed_id, f.other_id,
       count(*) OVER (PARTITION BY category) AS distinct_terms_in_category
FROM g
"""

CANDIDATE_TRIAL_EVIDENCE_SQL = "WITH " + _HARM + """,
c AS (SELECT DISTINCT candidate_id, compound_name, development_phase FROM h),
t AS (SELECT nct_number, sponsor, upper(trim(study_status)) = 'RECRUITING' AS recruits, string_split(phases, '|') AS phases,
             unnest(string_split(interventions, '|')) AS part FROM trial_registry),
n AS (SELECT DISTINCT *, trim(part[position(':' IN part) + 1:]) AS name FROM t WHERE contains(part, ':')),
f AS (
  SELECT compound_name, count(DISTINCT nct_number) AS trials, count(DISTINCT nct_number) FILTER (WHERE recruits) AS recruiting,
         count(DISTINCT sponsor) AS sponsors,
         max(CASE WHEN list_contains(phases, 'PHASE4') THEN 4 WHEN list_contains(phases, 'PHASE3') THEN 3
                  WHEN list_contains(phases, 'PHASE2') THEN 2 WHEN list_contains(phases, 'PHASE1') THEN 1 END) AS trial_phase
  FROM (SELECT DISTINCT compound_name FROM c) JOIN n ON name <> ''
    AND CASE WHEN contains(lower(compound_name), lower(name))
             THEN regexp_matches(lower(compound_name), '(^|[^\\p{L}\\p{N}])' || regexp_escape(lower(name)) || '($|[^\\p{L}\\p{N}])') END
  GROUP BY compound_name)
SELECT candidate_id, compound_name, development_phase, coalesce(trials, 0) AS trials, coalesce(recruiting, 0) AS recruiting,
       coalesce(sponsors, 0) AS sponsors, trial_phase,
       trial_phase - CASE development_phase WHEN 'Phase 1' THEN 1 WHEN 'Phase 2' THEN 2 WHEN 'Phase 3' THEN 3 END AS phase_gap
FROM c LEFT JOIN f USING (compound_name)
"""
