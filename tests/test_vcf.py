"""VCF parsing and roll-ups against a plain-Python reading of the same lines."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from cohort_spark.plans import vcf as V
from tests.compare import norm, spark_rows


def python_parse(path):
    t = pq.read_table(os.path.join(path, "vcf_lines.parquet")).to_pylist()
    by_file = defaultdict(list)
    for r in t:
        by_file[r["file_name"]].append(r)
    out = []
    headers = {}
    for fname, rows in by_file.items():
        rows.sort(key=lambda r: r["line_number"])
        header = None
        for r in rows:
            line = r["line"]
            if header is None:
                if line.startswith("#CHROM"):
                    header = r["line_number"]
                    headers[fname] = line.split("\t")[-1]
                continue
            if not line.strip() or line.startswith("#"):
                continue
            f = line.split("\t")
            if len(f) < 8:
                continue
            kv = {}
            for item in f[7].split(";"):
                if "=" in item:
                    k, v = item.split("=", 1)
                    kv.pop(k, None)
                    kv[k] = v
            if "CSQ" not in kv:
                continue
            info = {}
            for k, v in kv.items():
                if k != "CSQ":
                    info[k.lower()] = v
            for idx, entry in enumerate(kv["CSQ"].split(","), start=1):
                parts = entry.split("|")
                if len(parts) != 23:
                    continue
                try:
                    pos = int(f[1])
                except ValueError:
                    pos = None
                out.append(
                    (fname, r["line_number"], idx, f[0], pos, *f[2:7], *[p if p != "" else None for p in parts], info)
                )
    return out, headers


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def parsed(request, data_root):
    path = os.path.join(data_root, request.param)
    rows, headers = python_parse(path)
    return path, rows, headers


def test_parse_matches_python(spark, parsed):
    path, rows, _ = parsed
    got = Counter(map(repr, spark_rows(V.vcf_csq_parse(spark, path))))
    exp = Counter(repr(tuple(norm(x) for x in r)) for r in rows)
    assert got == exp


def test_rollup_matches_python(spark, parsed):
    path, rows, _ = parsed
    exp = Counter()
    for r in rows:
        chrom, consequence, impact, biotype = r[3], r[11], r[12], r[17]
        exp[("chromosome", chrom)] += 1
        exp[("impact", impact if impact is not None else "UNKNOWN")] += 1
        if biotype is not None:
            exp[("biotype", biotype)] += 1
        for term in (consequence or "").split("&"):
            if not term:
                continue
            exp[("consequence", term)] += 1
            low = term.lower()
            cls = None
            if any(k in low for k in ("missense", "nonsense", "frameshift", "inframe")):
                cls = "coding"
            elif "splice" in low:
                cls = "splice"
            elif "regulatory" in low:
                cls = "regulatory"
            elif "non_coding" in low:
                cls = "non_coding"
            if cls:
                exp[("effect_class", cls)] += 1
    got = {(d, v): n for d, v, n in V.csq_consequence_rollup(spark, path).collect()}
    assert got == dict(exp)


def test_gene_impacts_and_examples(spark, parsed):
    path, rows, _ = parsed
    per = defaultdict(Counter)
    for r in rows:
        if r[13] is not None:
            per[r[13]][r[12]] += 1
            per[r[13]]["*"] += 1
    ranked = sorted(per, key=lambda s: (-per[s]["HIGH"], -per[s]["MODERATE"], -per[s]["*"], s))[:100]
    got = [(r["symbol"], r["total_variants"]) for r in V.csq_gene_impacts(spark, path).orderBy("rank").collect()]
    assert got == [(s, per[s]["*"]) for s in ranked]
    ex = V.csq_variants_per_gene(spark, path).collect()
    counts = Counter(r["symbol"] for r in ex)
    assert all(counts[s] == min(50, per[s]["*"]) for s in per)


def test_file_summary(spark, parsed):
    path, rows, headers = parsed
    got = {r["file_name"]: r for r in V.vcf_file_summary(spark, path).collect()}
    assert set(got) == set(headers)
    per = Counter(r[0] for r in rows)
    for f, r in got.items():
        assert r["sample_id"] == headers[f]
        assert r["total_entries"] == per.get(f, 0)
