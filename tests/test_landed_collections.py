"""Articles, labels, filings, proteins and file manifests, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import re


from pyspark.sql import functions as F

from cohort_spark.plans import case_files, filings, literature, products, proteins
from cohort_spark.plans.candidates import compound_code


def article(pmid, title="A title", abstract=("Part one.", "Part two."), version=1, references=()):
    parts = "".join(f"<AbstractText Label='L'>{a}</AbstractText>" for a in abstract)
    cited = "".join(f"<Reference><ArticleIdList><ArticleId IdType='doi'>10.9/{r}</ArticleId><ArticleId IdType='pubmed'>{r}</ArticleId></ArticleIdList></Reference>" for r in references)
    return (f"<PubmedArticle><MedlineCitation><PMID Version='{version}'>{pmid}</PMID><Article><Journal><Title>J &amp; K</Title><JournalIssue><PubDate>"
            f"<Year>2020</Year></PubDate></JournalIssue></Journal><ArticleTitle>{title}</ArticleTitle><Abstract>{parts}</Abstract><AuthorList>"
            "<Author><LastName>Doe</LastName><ForeName>Jo</ForeName></Author><Author><LastName>Roe</LastName></Author><Author><CollectiveName>All</CollectiveName></Author>"
            f"</AuthorList></Article></MedlineCitation><PubmedData><ArticleIdList><ArticleId IdType='pmc'>PMC{pmid}</ArticleId></ArticleIdList>"
            f"<ReferenceList>{cited}<Reference><Citation>A book</Citation></Reference></ReferenceList></PubmedData></PubmedArticle>")


def test_articles_load_in_their_latest_version(spark, tmp_path):
    rows = [(article(1, "On CO<sub>2</sub> &lt;in vivo&gt;", references=(5, 6)), "CC BY 4.0"), (article(2, "Old"), "cc-by-nc"),
            (article(2, "New", version=2), "CC BY-NC"), (article(2, "New", version=2), "CC BY-NC"), (article(3, "", ("",)), "CC0"),
            (article(4)[:200], "CC0"), ("no xml", None), ("", "CC0"), (None, None), ("<PubmedArticle/>", "CC0"), (article(5, abstract=()), " CC0 ")]
    landed = spark.createDataFrame(rows, "xml string, licence string")
    got = {r["pmid"]: r for r in literature.literature_load(landed).collect()}
    assert set(got) == {"1", "2", "5"} and got["2"]["title"] == "New" and got["5"]["abstract"] is None
    first = got["1"]
    assert (first["title"], first["abstract"], first["journal"], first["year"], first["doi"], first["pmc"]) == (
        "On CO2 <in vivo>", "Part one. Part two.", "J & K", 2020, None, "PMC1")
    assert (first["authors"], first["references"]) == (["Jo Doe", "Roe"], ["5", "6"])
    assert {r["pmid"] for r in literature.literature_load(landed, commercial_only=True).collect()} == {"1", "5"}
    literature.write_literature(landed, str(tmp_path / "out"))
    problems = [r["problem"] for r in spark.read.parquet(os.path.join(tmp_path, "out", "quarantine")).collect()]
    assert sorted(problems) == ["broken_xml"] * 4 + ["empty", "no_id"]


def words(text):
    return " ".join(re.findall(r"[^\W_]+", text.upper()))


def test_mentions_equal_a_search_for_every_name(spark):
    rng = random.Random(8)
    syllables = ["ace", "bro", "cin", "dol", "10", "mg"]
    names = sorted({" ".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(40)} | {"Acé-bro", "--", "never here"})
    texts = [(i, "".join(rng.choice(syllables).title() + rng.choice([" ", ", ", "-", "\n"]) for _ in range(rng.randint(0, 30)))) for i in range(60)]
    texts += [(60, None), (61, ""), (62, "ACÉ (bro)")]
    found = literature.name_mentions(spark.createDataFrame(texts, "article long, text string"), spark.createDataFrame([(n,) for n in [*names, None]], "name string"))
    expected = {(i, n) for i, text in texts for n in names if words(n) and f" {words(n)} " in f" {words(text or '')} "}
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == expected and (62, "Acé-bro") in expected


def test_evidence_levels(spark):
    reports = spark.createDataFrame([(["ALPHA"], ["Rash", "RASH", "Fever"]), (["ALPHA", "BETA"], ["Rash"]), (["GAMMA"], ["Fever"]), ([], ["Fever"]), (["DELTA"], ["Rash"])],
                                    "products array<string>, reactions array<string>")
    texts = [(i, "Rash after alpha.") for i in range(5)] + [(i, "beta; rash") for i in (5, 6)] + [(7, "gamma and rash"), (8, "alphabeta rash")]
    labels = spark.createDataFrame([("ALPHA", None, None, "itching"), ("ALPHA", " ", "stop if ill", ""), ("GAMMA", "deadly", None, None)],
                                   "product string, boxed_warning string, warnings string, adverse_reactions string")
    got = products.product_event_evidence(reports, spark.createDataFrame(texts, "article long, text string"), labels)
    assert {tuple(r) for r in got.collect()} == {
        ("ALPHA", "RASH", 3, 5, "warnings", 4, "Moderate"), ("ALPHA", "FEVER", 1, 0, "warnings", 2, "Moderate"), ("BETA", "RASH", 1, 2, None, 1, "Moderate"),
        ("GAMMA", "FEVER", 1, 0, "boxed_warning", 3, "Strong"), ("DELTA", "RASH", 1, 0, None, 0, "Insufficient")}


def test_routes(spark):
    rows = [("A", "ORAL"), ("A", "ORAL "), ("B", "ORAL"), (None, "ORAL"), ("A", "TOPICAL"), ("C", None), (" ", "")]
    got = products.drug_route_summary(spark.createDataFrame(rows, "brand_name string, route string"))
    assert {tuple(r) for r in got.collect()} == {("ORAL", 4, 2), ("TOPICAL", 1, 1), (None, 2, 1)}


def test_annual_facts_of_documents_with_unknown_keys(spark):
    def entry(end, val=None, form="10-K", frame="CY", filed="2021-01-01"):
        return {"end": end, "form": form, "filed": filed} | ({"val": val} if val is not None else {}) | ({"frame": frame} if frame else {})

    docs = [{"entityName": "Acme", "more": [1], "facts": {
        "us-gaap": {"Revenue": {"label": "Sales", "units": {"USD": [entry("2020-12-31", 5), entry("2020-12-31", 7.5, filed="2022-01-01"), entry("2019-12-31"),
                                                                    entry("2018-12-31", 3, form="10-Q"), entry("2018-12-31", 3, frame=None), entry("soon", 1)]}}},
        "new taxonomy": {"Staff": {"units": {"people": [entry("2020-06-30", 12)], "teams": [entry("2020-06-30", 2)]}}, "Odd": 3, "None": {"units": None}}}}]
    texts = [json.dumps(d) for d in docs] + ['{"entityName": "Cut", "facts": {', "[1, 2]", '{"facts": 3}', "", None]
    frame = spark.createDataFrame([(t,) for t in texts], "document string")
    day = dt.date
    assert {tuple(r) for r in filings.annual_filing_facts(frame).collect()} == {
        ("Acme", "us-gaap", "Revenue", "Sales", "USD", 2020, day(2020, 12, 31), 7.5), ("Acme", "us-gaap", "Revenue", "Sales", "USD", 2019, day(2019, 12, 31), 0.0),
        ("Acme", "new taxonomy", "Staff", None, "people", 2020, day(2020, 6, 30), 12.0), ("Acme", "new taxonomy", "Staff", None, "teams", 2020, day(2020, 6, 30), 2.0)}
    assert filings.broken_filings(frame).count() == 5


def test_any_page_is_the_same_slice_of_the_full_order(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["Red lamp", "RED rose", "blue", None]), rng.choice([None, *(dt.date(2001, 7, d) for d in (1, 1, 1, 9, 30))]), "a", "b", "c") for i in range(300)]
    frame = spark.createDataFrame(rows, "application_number long, invention_title string, effective_filing_date date, application_type string, "
                                        "first_inventor_name string, first_applicant_name string")
    kept = [r for r in rows if r[1] and "red" in r[1].lower()]
    kept.sort(key=lambda r: (r[2] is None, -(r[2] or dt.date.min).toordinal(), r[0]))
    expected = [(i + 1, i // 25 + 1, r[0]) for i, r in enumerate(kept)]

    def pages(**parameters):
        return sorted(tuple(r)[:3] for r in filings.patent_result_pages(frame, **parameters).collect())

    assert pages() == expected
    last = expected[-1][1]
    for page in (1, 3, last, last + 1):
        assert pages(page=page) == [r for r in expected if r[1] == page]
    assert len(pages(query="")) == 300 and len(pages(query="rose red")) == sum(r[1] == "RED rose" for r in rows)
    assert len(pages(days=2)) == sum(r[2] == dt.date(2001, 7, 30) for r in kept)


def test_protein_parts(spark):
    comment = {"commentType": "FUNCTION", "texts": [], "disease": None, "subcellularLocations": None}
    full = {"primaryAccession": "P1", "uniProtkbId": "ONE", "comments": [
        comment, comment | {"texts": [{"value": "Binds."}]}, {"commentType": "SUBCELLULAR_LOCATION", "subcellularLocations": [
            {"location": {"value": "Nucleus"}}, {"location": None}, {"location": {"value": "Cytoplasm"}}]},
        {"commentType": "DISEASE", "disease": {"diseaseId": "D"}, "texts": [{"value": "x" * 201}]}, {"commentType": "DISEASE"}],
        "features": [{"type": t, "description": f"d{i}", "location": {"start": {"value": i}, "end": {"value": 9}} if i else None} for i, t in enumerate(["B", "A", "B", None, "B", "B"] + ["C"] * 9)],
        "uniProtKBCrossReferences": [{"database": "GO", "id": "g"}] + [{"database": "PDB", "id": str(i)} for i in range(7)]}
    one, two = proteins.protein_summary(spark.createDataFrame([full, {"primaryAccession": "P2"}], proteins.PROTEIN)).orderBy("accession").collect()
    assert (one["function"], one["locations"], one["structures"], one["n_features"]) == ("Binds.", "Nucleus, Cytoplasm", list("01234"), 15)
    assert [tuple(d) for d in one["diseases"]] == [("D", "x" * 200 + "...")]
    assert [(f["type"], f["count"], f["features"]) for f in one["features"]] == [
        ("B", 4, ["Unknown: d0", "2-9: d2", "4-9: d4"]), ("A", 1, ["1-9: d1"]), ("Unknown", 1, ["3-9: d3"]), ("C", 4, ["6-9: d6", "7-9: d7", "8-9: d8"])]
    assert tuple(two) == ("P2", None, None, None, [], [], [], 0)


def test_cases_name_what_they_lack(spark):
    schema = "id string, filename string, md5 string, size long, state string"
    slides = [("1", "AA-B1-0001-01Z.x.svs", "m1", 5, "released"), ("2", "AA-B1-0001-02Z.y.svs", "m2", 7, "released"), ("2", "AA-B1-0001-02Z.y.svs", "m2", 7, "released"),
              ("3", "aa-b1-0002.z.svs", "m1", 5, "released"), ("4", "stray.svs", "m1", 1, "released"), ("5", None, None, None, None)]
    reports = [("8", "AA-B1-0001.r.pdf", None, 1, "released"), ("9", "AA-B1-0003.r.pdf", "", 2, "released")]
    files = spark.createDataFrame(slides, schema), spark.createDataFrame(reports, schema)
    assert {tuple(map(str, r)) for r in case_files.case_file_inventory(*files).collect()} == {
        ("AA-B1-0001", "2", "1", "13", "None", "0", "[]"), ("AA-B1-0002", "1", "0", "5", "report", "1", "['AA-B1-0001']"), ("AA-B1-0003", "0", "1", "2", "slide", "0", "[]")}
    copies = case_files.duplicate_files(case_files.manifest_files(*files)).select("id", "first_id").collect()
    assert {tuple(r) for r in copies} == {("3", "1"), ("4", "1")}


def test_candidate_codes_begin_on_their_own(spark):
    # Made-up names: a code inside a longer one is not taken from the middle.
    cases = [(None, "Pelromab (LCC-26I)", "LCC-26I"), (None, "AB-12 tablets", "AB-12"), ("", "oral XABC123 (Z-9)", "Z-9"), (None, "new ABC123", "ABC123"),
             (" K-1 ", "AB-12", "K-1"), (None, "9AB-12", None), (None, None, None)]
    frame = spark.createDataFrame(cases, "code string, name string, expected string")
    for row in frame.select("expected", compound_code(F.col("code"), F.col("name")).alias("got")).collect():
        assert row["got"] == row["expected"]
