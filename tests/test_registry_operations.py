"""Written tables of the nested registry and of the trial-operations exports."""

from __future__ import annotations

import os

from cohort_spark.plans import operations, registry


def test_newer_studies_replace_older_ones(spark, sf001, tmp_path):
    flat = registry.registry_nested_load(spark, sf001)
    ids = sorted(r[0] for r in flat.select("nct_id").collect())
    # A made-up earlier table: one study that was fetched again and one that was not.
    known = flat.where(flat["nct_id"] == ids[0]).replace(ids[0], "NCT-EARLIER", "nct_id").unionByName(
        flat.where(flat["nct_id"] == ids[1]).na.fill("").replace("RECRUITING", "OLD", "status"))
    known.write.parquet(str(tmp_path / "known"))
    registry.write_registry_studies(spark, sf001, str(tmp_path / "next"), str(tmp_path / "known"))
    written = spark.read.parquet(str(tmp_path / "next"))
    assert sorted(r[0] for r in written.select("nct_id").collect()) == sorted([*ids, "NCT-EARLIER"])
    assert written.where("status = 'OLD'").count() == 0


def test_exports_are_split_and_faulty_records_set_aside(spark, sf001, tmp_path):
    out = str(tmp_path / "operations")
    operations.write_operations_tables(spark, sf001, out)
    checked = operations.operations_exports_load(spark, sf001)
    valid = {r["export"]: r["count"] for r in checked.where("valid").groupBy("export").count().collect()}
    assert valid
    for export, n in valid.items():
        table = spark.read.parquet(os.path.join(out, export))
        assert table.count() == n and table.columns == ["id", *operations.LAYOUTS[export]]
        assert all(kind == "date" for name, kind in table.dtypes if name.endswith("_date"))
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == checked.where("NOT valid").count()
