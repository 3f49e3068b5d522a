"""Language identification, source mixing and page archives on small made-up rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from cohort_spark.llm import language, mixing, warc


def test_held_out_documents_get_their_language(spark, sf001):
    found = language.document_languages(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    held = found.where("held_out and lang_pred != 'und'").join(docs, "doc_id")
    right, kept = held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg((~F.col("rejected")).cast("int"))).collect()[0]
    assert right > 0.95 and kept > 0.97
    assert found.count() == docs.count()


def test_texts_in_no_learnt_language_are_rejected(spark, sf001):
    model = language.fit_languages(spark.read.parquet(f"{sf001}/documents.parquet"))
    foreign = ["Съешь же ещё этих мягких французских булок да выпей чаю", "いろはにほへと ちりぬるを わかよたれそ", "זה כיף סתם לשמוע איך תנצח קרפד עץ טוב בגן"]
    got = language.identify_languages(spark.createDataFrame([(t,) for t in foreign], "text string"), model, ["text"]).collect()
    assert [r["rejected"] for r in got] == [True] * 3, got


def test_language_of_odd_rows(spark):
    teach = spark.createDataFrame([(i, t, l) for i in range(40) for t, l in (("the cat and the dog", "en"), ("le chat et le chien", "fr"))] + [(1, None, "en"), (2, "x", None)],
                                  "doc_id long, text string, lang string")
    model = language.fit_languages(teach)
    rows = [(1, "The dog"), (2, "LE CHIEN"), (3, None), (4, ""), (5, "12 !"), (6, "жук Ω 日本"), (6, "the " * 50000), (None, "et le chat")]
    got = language.identify_languages(spark.createDataFrame(rows, "score long, text string"), model, []).collect()
    assert [r["lang_pred"] for r in got][:5] == ["en", "fr", "und", "und", "und"]
    assert [r["lang_pred"] for r in got][6:] == ["en", "fr"] and not got[6]["rejected"]
    assert all(0 <= r["score"] <= 1 for r in got)
    untaught = language.fit_languages(teach.limit(0))
    assert {r["lang_pred"] for r in language.identify_languages(teach, untaught, ["doc_id"]).collect()} == {"und"}
    assert language.identify_languages(teach.limit(0), model, ["doc_id"]).collect() == []


def water_filled(sizes, weights, epochs):
    """Redistribute step by step until no source is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = {}, sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in full]
        level = (total - sum(full.values())) / max(1e-9, sum(weight[s] for s in open_))
        over = [s for s in open_ if weight[s] * level > epochs * sizes[s]]
        if not over:
            return full | {s: weight[s] * level for s in open_}
        full |= {s: epochs * sizes[s] for s in over}


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_mix_meets_its_targets(spark, seed):
    rng = random.Random(seed)
    rows = [(i, " ".join(["w"] * rng.randrange(60)), rng.choice(["a", "b", "B", "é", None] if rng.random() < 0.1 else ["a", "b"]), 1) for i in range(1500)]
    rows += [(None, None, "a", 1), (-1, " \n", "empty", 1), (7000, "w " * 3, "tiny", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    mixed = mixing.mix_sources(df)
    got = mixed.select("doc.*", F.col("repeats"), "target", "source_size", mixed["size"].alias("words")).collect()
    assert len(got) == len(rows)
    sizes, taken = {}, {}
    for r in got:
        assert r["words"] == len((r["text"] or "").split()) and 0 <= r["repeats"] <= 3
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["words"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["words"] * r["repeats"]
    want = water_filled(sizes, mixing.WEIGHTS, 3)
    for r in got:
        assert r["target"] == pytest.approx(want[r["source"]]) and r["source_size"] == sizes[r["source"]]
        assert abs(taken[r["source"]] - r["target"]) <= 30
    again = mixing.mix_sources(df.repartition(5)).select("doc.doc_id", "repeats").collect()
    assert {(r[0], r[1]) for r in again} == {(r["doc_id"], r["repeats"]) for r in got}
    assert mixing.mix_sources(df.limit(0)).collect() == []


def test_archives_are_read_back(spark, tmp_path):
    big, other = "é<p>" * 400, "x" * 999
    rows = [(1, "http://a/ b\n", big, 0), (5, None, big, 0), (3, "http://c", big, 0), (4, "u", other, 0), (6, "u", other, 0), (7, "u", None, 0), (None, "u", big, 0), (8, "http://d/é", "\r\n\r\nContent-Length: 5" * 90, 0)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, size int")
    folder = str(tmp_path / "warc")
    assert warc.write_archives(df, folder).agg(F.sum("records")).collect()[0][0] == len(rows)
    got = {r["page_id"]: r for r in warc.read_archives(spark, folder).collect()}
    for page_id, _, html, _ in rows:
        raw = (html or "").encode()
        r = got[page_id]
        again = html == big and page_id != 5
        assert (r["payload_bytes"], r["payload_digest"]) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", 5) if again else ("response", None))


def test_any_record_is_its_own_frame():
    import struct

    import zstandard

    records = [warc.record(i, f"http://a/{i}", b"payload %d " % i * 50, 600, "00" * 20, None, "2020-01-01T00:00:00Z") for i in range(200)]
    content = warc.archive(records)
    assert [fields["WARC-Record-ID"] for fields, _ in warc.read_archive(content)] == [f"<urn:page:{i}>" for i in range(200)]
    size = struct.unpack("<I", content[4:8])[0]
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content[8:8 + size])).decompressobj()
    assert reader.decompress(content[8 + size:]) == records[0]
