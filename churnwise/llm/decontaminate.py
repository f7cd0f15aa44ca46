"""Benchmark decontamination: find test passages in training texts by their word n-grams.

The benchmark's windows of ``size`` words are broadcast as a sorted hash table.
One scan over the texts looks up every window of words, compares the words of
each hit with the benchmark's, and reports the words covered and the items found.
A benchmark over ``BROADCAST_BYTES`` is dealt into several tables of at most that
size, each with a scan of its own, so the result doesn't depend on its size.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.words import NOT_ALPHANUMERIC, slices, split_words, window_hashes
from churnwise.session import freeze, ship_package

WINDOW = 10
BROADCAST_BYTES = 64_000_000
FOUND = "struct<n_words: bigint, n_hit: bigint, items: array<string>, spans: array<struct<first: bigint, last: bigint>>>"


def window_table(items: list[tuple[str | None, str]], size: int = WINDOW) -> dict[int, tuple[np.ndarray, list[dict[bytes, list[str]]]]]:
    """For each window length its sorted hashes and, for each hash, the items by their words.

    An item shorter than ``size`` words, but not empty, is one window of its own length.
    """
    tables: dict[int, dict[int, dict[bytes, set[str]]]] = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
    for item, text in items:
        words = split_words(pa.array([text], pa.string()), NOT_ALPHANUMERIC, lower=True)
        length = min(size, len(words.hashes))
        if length:
            for h, first in zip(*window_hashes(words, length)):
                tables[length][int(h)][words.text(first, first + length)].add(item)
    return {
        length: (np.array(sorted(table), np.uint64), [{k: list(v) for k, v in table[h].items()} for h in sorted(table)])
        for length, table in tables.items()
    }


def scan(texts: pa.Array, tables: dict) -> list[dict]:
    """Words, covered words, items and covered spans of words for each text."""
    out = []
    for _, part in slices(texts):
        words = split_words(part, NOT_ALPHANUMERIC, lower=True)
        cover = np.zeros(len(words.hashes) + 1, np.int64)
        items: dict[int, set[str]] = defaultdict(set)
        for length, (known, entries) in tables.items():
            hashes, first = window_hashes(words, length)
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            for k in np.flatnonzero(known[at] == hashes):
                found = entries[at[k]].get(words.text(first[k], first[k] + length))
                if found:
                    cover[first[k]] += 1
                    cover[first[k] + length] -= 1
                    items[int(np.searchsorted(words.rows, first[k], "right")) - 1].update(found)
        hit = np.cumsum(cover)[:-1] > 0
        for row in range(len(part)):
            begin, end = words.rows[row], words.rows[row + 1]
            own = np.flatnonzero(np.diff(np.concatenate([[False], hit[begin:end], [False]]).astype(np.int8))) if row in items else []
            spans = [{"first": int(a), "last": int(b) - 1} for a, b in zip(own[::2], own[1::2])]
            out.append({"n_words": int(end - begin), "n_hit": int(hit[begin:end].sum()), "items": sorted(i for i in items.get(row, ()) if i is not None), "spans": spans})
    return out


def _found_in(text: Column, items: list[tuple[str | None, str]], size: int) -> Column:
    tables = window_table(items, size)
    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))])

    @F.arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        return pa.array(scan(texts, tables), kind)

    return found.asNondeterministic()(text)


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, table_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``docs`` with a column ``benchmark_text``: what each text shares with ``benchmark`` (item_id, text).

    Its fields are ``n_words``, ``n_hit`` (words covered by an item's window),
    ``items`` (ids as sorted strings) and ``spans`` (covered runs of words, ends
    included). Letters A-Z match in either case; all but ASCII letters, digits and
    non-ASCII characters separates words. A null or empty text has no words; null
    and empty items are never found. An item without an id covers words but is not listed. A column that is
    already called ``benchmark_text`` is replaced.
    """
    ship_package(docs.sparkSession)
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("string").alias("item"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + total // table_bytes
    if parts == 1:
        return docs.withColumn("benchmark_text", _found_in(F.col("text"), [tuple(r) for r in items.collect()], size))
    own = [c for c in docs.columns if c.lower() != "benchmark_text"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("own"))
    for part in range(parts):
        items_of_part = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()]
        rows = rows.withColumn("found", _found_in(F.col("own.text"), items_of_part, size))
        rows = freeze(rows.select("own", (_merged(F.col("all"), F.col("found")) if part else F.col("found")).alias("all")))
    return rows.select(*[F.col("own")[c].alias(c) for c in own], F.col("all").alias("benchmark_text"))


def _merged(a: Column, b: Column) -> Column:
    """Both findings as one: overlapping spans joined, items listed once."""
    spans = F.aggregate(
        F.array_sort(F.concat(a["spans"], b["spans"])),
        F.array().cast("array<struct<first: bigint, last: bigint>>"),
        lambda done, x: F.when(
            (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["last"] + 1 >= x["first"]),
            F.concat(
                F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))),
                F.array(F.struct(F.try_element_at(done, F.lit(-1))["first"].alias("first"), F.greatest(F.try_element_at(done, F.lit(-1))["last"], x["last"]).alias("last"))),
            ),
        ).otherwise(F.concat(done, F.array(x))),
    )
    hit = F.aggregate(spans, F.lit(0).cast("long"), lambda n, x: n + x["last"] - x["first"] + 1)
    items = F.array_sort(F.array_union(a["items"], b["items"]))
    return F.struct(a["n_words"].alias("n_words"), hit.alias("n_hit"), items.alias("items"), spans.alias("spans"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` whose text shares no window of words with the benchmark."""
    return find_benchmark_text(docs, benchmark, size).where(F.col("benchmark_text.n_hit") == 0).select(*[F.col(f"`{c}`") for c in docs.columns])
