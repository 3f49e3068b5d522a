"""File sources, sinks and field validators on small files the tests write."""

from __future__ import annotations

import gzip
import json

from pyspark.sql import functions as F

from cohort_spark.functions import validators as V
from cohort_spark.plans.candidates import harmonised_records
from cohort_spark.plans.safety import latest_reports, shape_reports
from cohort_spark.sources import files


def test_ctms_csv_with_bom(spark, tmp_path):
    # Made-up site export: byte-order mark, M/d/yyyy dates, a missing target.
    header = ("id,name,site_number,site_name,institution,study,status,address_line_1,city,state_province,postal_code,"
              "country,greenlight_date,site_activated_date,screening_start_date,expected_enrollment_end_date,"
              "enrollment_target,enrollment_to_date,percent_enrolled,monitor_id,monitor_name")
    rows = ["S1,Site 1,007,One,Inst,ST,Active,1 Road,Town,NY,10001,USA,1/2/2024,1/5/2024,2/1/2024,12/31/2025,30,27,90.0,M1,Mon",
            "S2,Site 2,2,Two,Inst,ST,Closed ,2 Road,Town,CA,90001,United States,,,,6/30/2026,,0,0.0,,"]
    p = tmp_path / "site.csv"
    p.write_bytes(("﻿" + header + "\n" + "\n".join(rows) + "\n").encode("utf-8"))
    df = files.read_ctms_csv(spark, str(p), "study_sites")
    got = {r["id"]: r for r in df.collect()}
    assert set(got) == {"S1", "S2"}
    assert got["S1"]["site_activated_date"] == "1/5/2024" and got["S1"]["enrollment_target"] == 30
    assert got["S2"]["enrollment_target"] is None


def test_safety_pages(spark, tmp_path):
    # Made-up landed page with a follow-up version and a report without patient data.
    page = {"meta": {}, "results": [
        {"safetyreportid": 1, "safetyreportversion": 1, "receivedate": "20240101", "serious": "1",
         "patient": {"reaction": [{"reactionmeddrapt": "Nausea"}], "drug": [{"medicinalproduct": " drugx ", "openfda": {"brand_name": ["DRUGX"]}}]}},
        {"safetyreportid": 1, "safetyreportversion": 2, "receivedate": "20240105", "serious": "2",
         "patient": {"reaction": [{"reactionmeddrapt": "Rash"}, {"reactionmeddrapt": ""}], "drug": [{"medicinalproduct": "DrugX"}]}},
        {"safetyreportid": 2, "safetyreportversion": 1, "receivedate": "bad"}]}
    (tmp_path / "p1.json").write_text(json.dumps(page))
    raw = files.read_safety_json(spark, str(tmp_path / "p1.json"))
    got = {r["safetyreportid"]: r for r in shape_reports(latest_reports(raw)).collect()}
    assert got[1]["safetyreportversion"] == 2 and got[1]["reactions"] == ["Rash"] and got[1]["products"] == ["DRUGX"]
    assert got[1]["is_serious"] is False and str(got[1]["receive_date"]) == "2024-01-05"
    assert got[2]["receive_date"] is None and got[2]["reactions"] == [] and got[2]["products"] == []


def test_company_json_layouts(spark, tmp_path):
    # Made-up pipeline files in the three layouts; the fourth path does not exist.
    by_phase = {"pipeline_candidates": {"Phase 1": [{"name": "Alpha (AB-12)", "description": "oral small molecule"}],
                                        "phase 3": [{"name": "Beta", "description": "insulin analogue"}, {"name": "Gamma"}]}}
    sample = {"sample_pipeline_candidates": {"Filed": [{"name": "Delta", "compound_type": "Biologic", "designations": "FAST TRACK; ORPHAN"}]}}
    flat = {"pipeline_candidates": [{"name": "Eps", "phase": "Registration", "mechanism": "sirna therapy"}]}
    for n, doc in (("a.json", by_phase), ("b.json", sample), ("c.json", flat)):
        (tmp_path / n).write_text(json.dumps(doc))
    raw = files.read_company_json(spark, str(tmp_path / "a.json"), "AAA01", "by_phase").unionByName(
        files.read_company_json(spark, str(tmp_path / "b.json"), "BBB02", "sample_map")).unionByName(
        files.read_company_json(spark, str(tmp_path / "c.json"), "CCC03", "flat_list")).unionByName(
        files.read_company_json(spark, str(tmp_path / "missing.json"), "DDD04", "flat_list"))
    h = {r["candidate_id"]: r for r in harmonised_records(raw).collect()}
    assert set(h) == {"AAA01_001", "AAA01_002", "AAA01_003", "BBB02_001", "CCC03_001"}
    assert h["AAA01_001"]["development_phase"] == "Phase 1" and h["AAA01_001"]["compound_type"] == "Small Molecule"
    assert h["AAA01_001"]["compound_code"] == "AB-12"
    assert h["AAA01_002"]["development_phase"] == "Phase 3" and h["AAA01_002"]["compound_type"] == "Biologic"
    assert h["BBB02_001"]["regulatory_designations"] == ["Fast Track", "Orphan Drug"]
    assert h["CCC03_001"]["development_phase"] == "Registration/Filed" and h["CCC03_001"]["compound_type"] == "RNA Therapy"


def test_expression_tsv_gz(spark, tmp_path):
    # Made-up gzip matrix: genes by cases, one missing value.
    p = tmp_path / "m.tsv.gz"
    with gzip.open(p, "wt") as f:
        f.write("gene\tC1\tC2\nG1\t1.5\t\nG2\t3\t4\n")
    got = {(r["gene_symbol"], r["case_id"]): r["value"] for r in files.read_expression_tsv(spark, str(p)).collect()}
    assert got == {("G1", "C1"): 1.5, ("G1", "C2"): None, ("G2", "C1"): 3.0, ("G2", "C2"): 4.0}


def test_pubmed_xml(spark, tmp_path):
    # Made-up article set: one full article and one empty article.
    xml = """<PubmedArticleSet>
<PubmedArticle><MedlineCitation><PMID Version="1">111</PMID><Article><Journal><Title>J Test</Title>
<JournalIssue><PubDate><Year>2020</Year></PubDate></JournalIssue></Journal><ArticleTitle>A title</ArticleTitle>
<Abstract><AbstractText>Part one.</AbstractText><AbstractText>Part two.</AbstractText></Abstract>
<AuthorList><Author><LastName>Doe</LastName><ForeName>Jo</ForeName></Author><Author><LastName>Roe</LastName><ForeName>Al</ForeName></Author></AuthorList>
</Article></MedlineCitation><PubmedData><ArticleIdList><ArticleId IdType="pubmed">111</ArticleId><ArticleId IdType="doi">10.1/x</ArticleId>
<ArticleId IdType="pmc">PMC9</ArticleId></ArticleIdList></PubmedData></PubmedArticle>
<PubmedArticle><MedlineCitation><PMID Version="1">222</PMID><Article><Journal><Title>J</Title></Journal></Article></MedlineCitation></PubmedArticle>
</PubmedArticleSet>"""
    (tmp_path / "a.xml").write_text(xml)
    rows = files.read_pubmed_xml(spark, str(tmp_path / "a.xml")).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["pmid"], r["title"], r["abstract"], r["journal"], r["year"], r["doi"], r["pmc"]) == (
        "111", "A title", "Part one. Part two.", "J Test", "2020", "10.1/x", "PMC9")
    assert r["authors"] == ["Jo Doe", "Al Roe"]


def test_manifest_subjects_graph_and_sinks(spark, tmp_path):
    # Made-up manifest, per-subject feature files and graph files.
    (tmp_path / "m.tsv").write_text("id\tfilename\tmd5\tsize\tstate\n1\ta.svs\tx\t10\tlive\n2\tb.svs\ty\t5\tlive\n3\tc\tz\t1\tgone\n")
    by_state = {r["state"]: (r["files"], r["total_size"]) for r in files.manifest_size_by_state(files.read_manifest_tsv(spark, str(tmp_path / "m.tsv"))).collect()}
    assert by_state == {"live": (2, 15), "gone": (1, 1)}
    sub = tmp_path / "subjects"
    sub.mkdir()
    (sub / "R01.csv").write_text("f1,f2\n1,2\n")
    (sub / "R02.csv").write_text("f1,f2\n3,4\n5,6\n")
    got = files.read_subject_csvs(spark, str(sub), ["R01", "R02", "R99"]).groupBy("subject_id").count().collect()
    assert {r["subject_id"]: r["count"] for r in got} == {"R01": 1, "R02": 2}
    (tmp_path / "n.csv").write_text("id,label,name\nA,Pathway,a\n")
    (tmp_path / "e.csv").write_text("src,dst,type\nA,B,hasEvent\n")
    n, e = files.read_graph_csv(spark, str(tmp_path / "n.csv"), str(tmp_path / "e.csv"))
    assert n.count() == 1 and e.first()["type"] == "hasEvent"
    df = spark.createDataFrame([(1, "x")], "a int, b string")
    files.write_csv(df, str(tmp_path / "out_csv"))
    assert spark.read.option("header", True).csv(str(tmp_path / "out_csv")).first()["b"] == "x"
    files.save_table_with_comments(df, "comment_test_table", {"a": "the a column"}, path=str(tmp_path / "tbl"))
    cols = {c.name: c.description for c in spark.catalog.listColumns("comment_test_table")}
    assert cols["a"] == "the a column"
    spark.sql("DROP TABLE IF EXISTS comment_test_table")


def test_validators(spark):
    # Made-up numbers and dates for the test.
    good_phone = ["(212) 555-0147", "212.555.0147", "2125550147", "+1 212 555 0147"]
    bad_phone = ["555-014", "call me", None]
    good_dates = ["02/29/1984", "7/4/1976"]
    bad_dates = ["02/30/1984", "00/10/1990", "soon", None, "03/03/1790", "08/01/2026"]
    df = spark.createDataFrame([(x,) for x in good_phone + bad_phone], "v string")
    got = [r[0] for r in df.select(V.is_valid_phone(F.col("v"))).collect()]
    assert got == [True] * len(good_phone) + [False] * len(bad_phone)
    assert df.select(V.format_phone(F.col("v"))).first()[0] == "(212) 555-0147"
    dd = spark.createDataFrame([(x,) for x in good_dates + bad_dates], "v string")
    got = [r[0] for r in dd.select(V.is_valid_birth_date(F.col("v"), "2025-06-30")).collect()]
    assert got == [True] * len(good_dates) + [False] * len(bad_dates)
    sx = spark.createDataFrame([("m",), ("FEMALE",), ("other",), (None,)], "v string")
    assert [r[0] for r in sx.select(V.normalise_sex(F.col("v"))).collect()] == ["Male", "Female", "Other", ""]


def test_read_vcf_text_numbers_lines(spark, tmp_path):
    from cohort_spark.sources.vcf_text import read_vcf_text

    # Made-up VCF text, once plain and once gzip-compressed.
    lines = ["##fileformat=VCFv4.2", "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tS1",
             "chr1\t10\t.\tA\tG\t50\tPASS\tCSQ=x", "", "chr2\t20\t.\tC\tT\t.\tPASS\tDP=3"]
    (tmp_path / "a.vcf").write_text("\n".join(lines) + "\n")
    with gzip.open(tmp_path / "b.vcf.gz", "wt") as f:
        f.write("\n".join(lines) + "\n")
    got = read_vcf_text(spark, [str(tmp_path / "a.vcf"), str(tmp_path / "b.vcf.gz")]).collect()
    by_file = {}
    for r in got:
        by_file.setdefault(r["file_name"].rsplit("/", 1)[-1], {})[r["line_number"]] = r["line"]
    for name in ("a.vcf", "b.vcf.gz"):
        assert by_file[name] == {i + 1: line for i, line in enumerate(lines)}
