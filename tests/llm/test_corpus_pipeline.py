"""The corpus pipeline, stage by stage, on the smallest tables and on made-up odd rows."""

import os

import corpus_pipeline
from cohort_spark.sources.tables import read_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_the_columns_and_take_effect(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = read_table(spark, folder, "documents")
    before, counts = docs.count(), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder).cache()
        assert after.columns == docs.columns
        counts.append(after.count())
        docs = after
    assert before * 0.98 < counts[0] <= before and counts[1] < counts[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.where("start = 0").count() == counts[2]


def test_odd_rows_pass_all_stages(spark, data_root):
    text = "the cat sat on the mat and looked at the dog "
    rows = [(i, text + f"again{i} " * (i % 7), "en", "a", None) for i in range(40)]
    rows += [(1, text, "en", None, 3), (1, text, "en", None, 3), (None, text * 3, None, "b", None), (99, None, None, None, None), (98, "", "fr", "b", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for frame in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            frame = stage(spark, frame, data_root)
        frame.collect()


def test_extra_columns_and_null_ids(spark, data_root):
    # Made-up rows with columns named like those that stages compute; near copies under null and repeated ids.
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(i, f"{text} other{i} " * 2, "en", "a", 1, 0.5, "x", True) for i in (None, None, 7, 7)]
    rows += [(i, " ".join(f"own{i}x{k} the" for k in range(30)), "en", "a", 1, 0.5, "x", True) for i in range(20, 40)]
    docs = spark.createDataFrame(rows, SCHEMA + ", score double, lang_pred string, rejected boolean")
    near = [(None, f"{text} tail", "en", "a", 1, 0.5, "x", True), (3, text, "en", "a", 1, 0.5, "x", True), (3, f"{text} end", "en", "a", 1, 0.5, "x", True)]
    kept = corpus_pipeline.one_of_each_group(spark, docs.unionByName(spark.createDataFrame(near, docs.schema)), data_root)
    assert kept.where("text like 'word0 %' and text not like '%other%'").count() == 1 and kept.where("text like 'own%'").count() == 20
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_root)
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")] + ["score", "lang_pred", "rejected"]
    assert corpus_pipeline.packed_sequences(spark, docs, data_root).count() > 0
