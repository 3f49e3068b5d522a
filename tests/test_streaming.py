"""Streaming state on made-up landings: restarts, repeated deliveries, late and repeated batches."""

from __future__ import annotations

import datetime as dt

from cohort_spark.streaming import run_status, safety_daily

EVENTS = "event_id long, sample_id string, job_kind string, job_id string, status string, event_time timestamp, received_at timestamp, detail string"


def event(number, sample, status, hour):
    return number, sample, "annotation_run", f"j{number}", status, dt.datetime(2025, 1, 1, hour), dt.datetime(2025, 1, 2), None


# The second landing repeats an event, brings one that is older than the first's, and one for a new sample.
LANDINGS = [[event(1, "a", "PENDING", 1), event(3, "a", "COMPLETED", 5), event(4, "b", "RUNNING", 2)],
            [event(3, "a", "COMPLETED", 5), event(2, "a", "RUNNING", 3), event(5, "c", "FAILED", 1), event(6, "b", "FAILED", 2)]]


def run(spark, tmp_path, runner, landings, schema):
    """Land the files one by one and restart the job after each."""
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    for rows in landings:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        runner(spark, landing, out, checkpoint)
    return out


def test_tracking_table_holds_the_latest_event(spark, tmp_path):
    out = run(spark, tmp_path, run_status.run_sample_stage_upsert, LANDINGS, EVENTS)
    expected = {("a", "annotation_run:COMPLETED", 3), ("b", "annotation_run:FAILED", 6), ("c", "annotation_run:FAILED", 5)}
    # A batch that is written again after a failure must change nothing.
    for _ in range(2):
        table = run_status.read_tracking(spark, out)
        assert {(r["sample_id"], r["processing_stage"], r["last_event_id"]) for r in table.collect()} == expected and table.count() == 3
        spark.read.parquet(out).coalesce(1).write.mode("append").parquet(out)
    assert {r["sample_id"] for r in run_status.read_tracking(spark, out, stage="annotation_run:FAILED").collect()} == {"b", "c"}


def test_late_events_take_their_place_in_the_change_feed(spark, tmp_path):
    out = run(spark, tmp_path, run_status.run_sample_stage_changes, LANDINGS, EVENTS)
    stage = "annotation_run:".__add__
    expected = [("a", 1, None, stage("PENDING")), ("a", 2, stage("PENDING"), stage("RUNNING")), ("a", 3, stage("RUNNING"), stage("COMPLETED"))]
    got = run_status.read_changes(spark, out, sample="a").orderBy("event_id").collect()
    assert [(r["sample_id"], r["event_id"], r["old_stage"], r["new_stage"]) for r in got] == expected
    assert run_status.read_changes(spark, out).count() == 6


def test_follow_up_versions_move_their_report(spark, tmp_path):
    schema = "safetyreportid long, safetyreportversion int, receivedate string, serious string"
    landings = [[(1, 1, "20250101", "1"), (2, 1, "20250101", "2"), (3, 2, "20250102", "1"), (4, 1, "soon", "1")],
                [(1, 2, "20250103", "2"), (3, 1, "20250101", "1"), (2, 1, "20250101", "2")]]
    out = run(spark, tmp_path, safety_daily.run_ae_daily_stream, landings, schema)
    for _ in range(2):
        got = {(str(r["day"]), r["total"], r["serious"]) for r in safety_daily.read_daily(spark, out).collect()}
        assert got == {("2025-01-01", 1, 0), ("2025-01-02", 1, 1), ("2025-01-03", 1, 0)}
        spark.read.parquet(out).coalesce(1).write.mode("append").parquet(out)


def test_small_vcf_files_share_a_batch(spark, tmp_path):
    from cohort_spark.streaming import vcf_ingest

    # Made-up files of one variant each.
    entry = "|".join(["A", "missense", "HIGH", "GENE", *[""] * 19])
    landing = tmp_path / "landing"
    for n in range(12):
        folder = landing / f"file_name=f{n}.vcf"
        folder.mkdir(parents=True)
        (folder / "part.txt").write_text(f"#CHROM\tPOS\n1\t{n}\t.\tC\tA\t9\tPASS\tCSQ={entry}\n")
    for limit, batches in ((1 << 30, 1), (1, 12)):
        out = tmp_path / f"out{limit}"
        vcf_ingest.run_vcf_ingest(spark, str(landing), str(out), str(tmp_path / f"checkpoint{limit}"), max_bytes_per_trigger=limit)
        assert len(list(out.glob("batch_id=*"))) == batches
        assert {r["pos"] for r in vcf_ingest.read_parsed(spark, str(out)).collect()} == set(range(12))
