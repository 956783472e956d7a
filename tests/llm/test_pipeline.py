"""The whole corpus pipeline over a few documents made up for the test."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.corpus import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def tables(spark, folder, docs):
    spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in docs], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1), (None, 0)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(500, 40)), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_keep_clean_documents_in_the_order_of_the_mixture(spark, scratch_dir):
    good = [(i, prose(i, 120), "small" if i % 10 == 0 else "large") for i in range(1, 41)]
    bad = [(50, None, None), (51, "", "large"), (52, "too short", "large"), (53, prose(53, 60) + " " + prose(500, 40), "large"), *good[:3], (60, good[5][1], "large")]
    out = corpus_pipeline.run(spark, tables(spark, f"{scratch_dir}/a", good + bad)).orderBy("start").collect()
    ids = [r["doc_id"] for r in out]
    assert set(ids) - {60} | {6} == {i for i, *_ in good} and len({6, 60} & set(ids)) == 1
    assert all(n < 3 for n in map(ids.count, ids)) and ids != sorted(ids)
    assert [r["place"] for r in out] == sorted(r["place"] for r in out)
    assert all(a["start"] + a["n_tokens"] == b["start"] for a, b in zip(out, out[1:], strict=False))


def test_no_documents(spark, scratch_dir):
    assert corpus_pipeline.run(spark, tables(spark, f"{scratch_dir}/b", [])).count() == 0
