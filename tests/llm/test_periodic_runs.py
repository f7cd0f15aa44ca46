"""Runs of repeated words against a search of every period at every place."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from churnwise.llm.periodic_runs import periodic_runs, runs
from churnwise.llm.words import split_words


def all_runs(words: list[str], exponent: int, length: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // exponent + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            size = end + period - start
            smaller = any(all(words[start + k] == words[start + k + p] for k in range(size - p)) for p in range(1, period))
            if end > start and size >= max(length, exponent * period) and not smaller:
                found.append((start, size, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rng: random.Random) -> list[str]:
    words: list[str] = []
    while len(words) < rng.randrange(1, 60):
        phrase = [rng.choice("abc"[: rng.randrange(1, 4)]) for _ in range(rng.randrange(1, 7))]
        words += (phrase * rng.randrange(1, 7))[: rng.randrange(1, 40)]
    return words


@pytest.mark.parametrize("exponent, length", [(4, 6), (3, 6), (3, 1), (5, 20)])
def test_runs_equal_brute_force(exponent, length):
    rng = random.Random(exponent * length)
    for _ in range(300):
        rows = [repetitive(rng) for _ in range(rng.randrange(1, 4))]
        words = split_words(pa.array([" ".join(r) for r in rows]))
        wanted = [[start + int(words.rows[k]), size, period] for k, r in enumerate(rows) for start, size, period in all_runs(r, exponent, length)]
        assert runs(words, exponent, length).tolist() == wanted


def test_texts_without_their_repeats(spark):
    rng = random.Random(5)
    texts = [" ".join(repetitive(rng)) for _ in range(60)]
    texts += [None, "", " \t\n", "one", "x " * 50_000, "a\nb\x0ba  b " * 4, "\u00e9\u00a0b " * 9, texts[0], texts[0]]
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "id long, text string, runs string").repartition(3)
    found = {r.id: r.found for r in docs.select("id", periodic_runs(F.col("text")).alias("found")).collect()}
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        wanted = all_runs(words, 4, 6) if len(words) < 1000 else [(0, 50_000, 1)]
        repeats = {k for start, size, period in wanted for k in range(start + period, start + size)}
        assert [tuple(r) for r in found[i].runs] == wanted
        assert found[i].kept_text == " ".join(w for k, w in enumerate(words) if k not in repeats)
    assert docs.where("id < 0").select(periodic_runs(F.col("text"))).count() == 0


def test_too_small_an_exponent_is_refused():
    with pytest.raises(ValueError, match="exponent"):
        periodic_runs("text", exponent=2)
