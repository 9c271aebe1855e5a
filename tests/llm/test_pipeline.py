"""The five stages on a small table with copies and blanks."""

from __future__ import annotations

import corpus_pipeline

TEXT = "the quick brown fox jumps over the lazy dog and runs into the old forest behind the quiet town "


def test_stages_keep_clean_documents(spark, scratch):
    rows = [(i, TEXT + " ".join(f"{a}{i}" for a in "abcdefghijklmnopqrstuvwxyz"), "en", f"s{i % 2}", 10) for i in range(20)]
    rows += [(100, rows[0][1], "en", "s0", 10), (101, None, None, None, None), (102, "123 456", None, "s1", 7)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(
        f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns = docs.columns
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == columns
        left[name] = {r.doc_id for r in docs.collect()}
    assert left["language"] == {*range(20), 100}
    assert left["exact copies"] == set(range(20))
    assert 0 in left["near copies"]
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.collect()} <= left["near copies"]
