"""Jobs that write tables: outputs are complete, and nothing that exists is removed."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from cohort_spark.plans import candidates, clinical, enrollment, safety, text, trials, variants, vcf
from cohort_spark.sources.snapshots import read_snapshot


def _count(spark, path, fmt="parquet"):
    return spark.read.format(fmt).load(path).count()


def test_writers_fill_new_folders(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.001")
    out = str(tmp_path)
    variants.write_variant_store(spark, d, os.path.join(out, "store"), os.path.join(out, "store_q"))
    vcf.write_vcf_parsed(spark, d, os.path.join(out, "csq"), os.path.join(out, "csq_q"))
    safety.write_report_table(spark, d, os.path.join(out, "reports"), os.path.join(out, "reports_q"))
    enrollment.write_ctms_tables(spark, d, os.path.join(out, "ctms"))
    trials.write_trial_features(spark, d, os.path.join(out, "trials"))
    candidates.write_harmonised_json(spark, d, os.path.join(out, "harm"))
    candidates.write_enriched_json(spark, d, os.path.join(out, "enriched"))
    candidates.write_validation_report(spark, d, os.path.join(out, "report"))
    clinical.write_clinical_tables(spark, d, os.path.join(out, "clinical"))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        trials.write_trial_features(spark, d, os.path.join(out, "trials"))
    for _ in range(2):
        # A rerun replaces the tables and adds nothing to them.
        assert read_snapshot(spark, os.path.join(out, "store")).count() == variants.variant_store_load(spark, d).count()
        assert read_snapshot(spark, os.path.join(out, "store_q")).count() == variants.variant_store_quarantine(spark, d).count()
        assert read_snapshot(spark, os.path.join(out, "reports")).count() == safety.safety_report_load(spark, d).count()
        variants.write_variant_store(spark, d, os.path.join(out, "store"), os.path.join(out, "store_q"))
        safety.write_report_table(spark, d, os.path.join(out, "reports"), os.path.join(out, "reports_q"))
    assert "contig=1" in os.listdir(os.path.join(out, "store", "version=2"))
    assert _count(spark, os.path.join(out, "csq")) == vcf.vcf_csq_parse(spark, d).count()
    subj = _count(spark, os.path.join(out, "ctms", "subjects")) + _count(spark, os.path.join(out, "ctms", "subject_quarantine"))
    assert subj == enrollment.ctms_load_validate(spark, d).count()
    assert _count(spark, os.path.join(out, "trials")) == trials.trial_features(spark, d).count()
    h = spark.read.json(os.path.join(out, "harm"))
    assert h.count() == candidates.candidate_harmonise(spark, d).count() and "source_data" in h.columns
    assert _count(spark, os.path.join(out, "enriched"), "json") == candidates.candidate_enrich(spark, d).count()
    rep = spark.read.json(os.path.join(out, "report")).collect()
    assert {"rule", "severity", "failures", "passed"} <= set(rep[0].asDict())
    merged = spark.read.parquet(os.path.join(out, "clinical", "merged"))
    assert merged.schema["expression"].metadata.get("comment")
    assert merged.count() == clinical.clinical_expression_merge(spark, d).count()
    assert text.log_tag_rejects(spark, d) >= 0


def test_file_summary_upsert(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.001")
    res = str(tmp_path / "summary")
    first = vcf.upsert_file_summary(spark, d, res).count()
    second = vcf.upsert_file_summary(spark, d, res).count()
    assert first == second == vcf.vcf_file_summary(spark, d).count()


def test_bucketed_site_join_has_no_shuffle(spark, data_root, tmp_path):
    import contextlib
    import io

    from pyspark.sql import functions as F

    d = os.path.join(data_root, "sf0.01")
    variants.write_join_ready_tables(spark, d, "calls_bucketed_test", "records_bucketed_test", buckets=8,
                                     location=str(tmp_path))
    prev = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = variants.annotate_bucketed(spark, "calls_bucketed_test", "records_bucketed_test")
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            df.explain()
        plan = buf.getvalue()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        cols = variants.variant_annotation_join(spark, d).columns
        got = df.select(*cols).groupBy().agg(F.count(F.lit(1)), F.count("clinical_significance")).first()
        exp = variants.variant_annotation_join(spark, d).groupBy().agg(F.count(F.lit(1)), F.count("clinical_significance")).first()
        assert tuple(got) == tuple(exp)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", prev)
        spark.sql("DROP TABLE IF EXISTS calls_bucketed_test")
        spark.sql("DROP TABLE IF EXISTS records_bucketed_test")


def test_harmonised_document_structure(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.01")
    doc = str(tmp_path / "doc")
    candidates.write_harmonised_document(spark, d, doc)
    checks = {r["check"]: r["passed"] for r in candidates.structure_checks(spark, doc).collect()}
    assert checks and all(checks.values())
    assert {"root:candidates", "root:metadata", "total_equals_records", "companies_equal_sources"} <= set(checks)
    missing = {r["check"]: r["passed"] for r in candidates.structure_checks(spark, str(tmp_path / "none")).collect()}
    assert missing == {"root:candidates": False, "root:metadata": False}
