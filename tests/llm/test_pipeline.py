"""The whole chain over a small corpus made up for the test, with an answer worked out by hand."""

from __future__ import annotations

import numpy as np

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _words(n, seed):
    random = np.random.default_rng(seed)
    return " ".join("".join(random.choice(list("abcdefghij"), 6)) for _ in range(n))


def _tables(spark, folder, docs, labels, items):
    spark.createDataFrame([(i, text, "en", "web", 0) for i, text in docs], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_only_clean_new_documents_are_encoded(spark, scratch):
    toxic = [(100 + i, f"{_words(40, i)}. You are a worthless idiot, you scum. {_words(20, 500 + i)}") for i in range(30)]
    clean = [(200 + i, _words(60, 1000 + i)) for i in range(60)]
    item, long = _words(30, 7), _words(40_000, 8)
    leak, copy = f"{_words(50, 9)} {item} {_words(50, 10)}", _words(80, 11)
    odd = [(1, copy), (2, copy), (1, copy), (3, _words(70, 12)), (3, f"{leak} again"), (None, leak), (None, _words(70, 13)), (4, None), (5, ""), (6, long)]
    labels = [(i, 1, 1) for i, _ in toxic[:20]] + [(i, 1, 0) for i, _ in clean]
    _tables(spark, scratch, toxic + clean + odd, labels, [(0, item), (1, None)])
    found = corpus_pipeline.run(spark, scratch).collect()
    assert sorted(r.doc_id or 0 for r in found) == [0, 1, 3, 6, *(i for i, _ in clean)]
    assert sum(r.n_tokens for r in found) == max(r.start + r.n_tokens for r in found)


def test_empty_tables(spark, scratch):
    _tables(spark, scratch, [], [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
