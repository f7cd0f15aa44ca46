"""Stages of the corpus pipeline on rows made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_documents_loaded_twice_leave_one_copy(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice("abcdefghijklmnop") * 3 + str(rng.randrange(50)) for _ in range(40)) for _ in range(20)]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    unnamed = [(None, texts[3], "x"), (None, texts[0] + " more words", "y"), (None, "a text of its own without any id", "z"), (None, "a text of its own without any id", "z")]
    docs = spark.createDataFrame([*rows, *rows, *unnamed, (99, None, "n")], "doc_id long, text string, key string")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert kept.columns == docs.columns
    found = [(r.doc_id, r.text) for r in kept.collect()]
    assert sorted(found, key=str) == sorted([*((i, t) for i, t, _ in rows), (99, None), (None, "a text of its own without any id")], key=str)
