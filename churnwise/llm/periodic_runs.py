"""Runs of words that repeat with a period, such as a phrase written over and over, found in each text.

Suffixes of a text that begin alike form classes: at a common prefix (LCP) of ``k`` words two suffixes
share a class when their first ``k`` words are equal. Classes are united from the longest common prefix down, as Kruskal's
algorithm takes edges by weight. A union-find structure names each class, which keeps its positions in order. When a
union makes two positions neighbours, and they lie no further apart than their common prefix is long, the
words between them repeat: they are the start of a run. Positions of one run are neighbours first at its smallest period, so no run is
reported with a multiple of it.

A run of ``exponent`` periods needs a long common prefix, so only suffixes whose first few words occur
again in the same text are sorted at all. That leaves nearly nothing of ordinary prose.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.words import Words, mix, slices, split_words, window_hashes
from churnwise.session import ship_package

EXPONENT = 4
LENGTH = 6
SLICE = 1_000_000  # bytes of text whose suffixes are sorted together
_ROW = np.uint64(0xD6E8FEB86659FD93)


def shared_suffixes(words: Words, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes whose first ``least`` words start another suffix of their row too, and their common prefixes.

    The suffixes come in an order that keeps equal beginnings together. The second array has one entry for each
    two neighbours: how many words they share, or 0 if fewer than ``least``.
    """
    hashes, at = window_hashes(words, least)
    keys = mix(hashes + _ROW * (np.searchsorted(words.rows, at, "right")).astype(np.uint64))
    ordered = np.sort(keys)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(again):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    group = np.minimum(np.searchsorted(again, keys), len(again) - 1)
    tied = again[group] == keys
    active, group = at[tied], group[tied]

    # Prefix doubling: rank[i] orders suffixes by their first 1, 2, 4... windows; a window seen once has a rank of its own.
    rank = np.arange(len(words.hashes), dtype=np.int64) + len(active)
    first = np.cumsum(np.bincount(group)) - np.bincount(group)
    rank[active] = first[group]
    ranks, step, suffixes = [rank], 1, active
    while len(active):
        now, then = rank[active], rank[active + step]
        order = np.lexsort((then, now))
        active, now, then = active[order], now[order], then[order]
        new_class = np.concatenate([[True], now[1:] != now[:-1]])
        new_rank = new_class | np.concatenate([[True], then[1:] != then[:-1]])
        place = np.arange(len(active))
        value = now + np.maximum.accumulate(np.where(new_rank, place, 0)) - np.maximum.accumulate(np.where(new_class, place, 0))
        rank = rank.copy()
        rank[active] = value
        ranks.append(rank)
        step *= 2
        alone = new_rank & np.append(new_rank[1:], True)
        active = active[~alone]
    ordered = np.empty_like(suffixes)
    ordered[rank[suffixes]] = suffixes

    left, right = ordered[:-1], ordered[1:]
    shared = np.zeros(len(left), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        shared += (ranks[level][left + shared] == ranks[level][right + shared]).astype(np.int64) << level
    return ordered, np.where(shared > 0, shared + least - 1, 0)


def new_neighbours(large: list[int], small: list[int]) -> list[tuple[int, int]]:
    """Merge the ordered positions ``small`` into ``large``; the pairs that are neighbours only now."""
    pairs = []
    places = [bisect_left(large, x) for x in small]
    for k, (x, i) in enumerate(zip(small, places)):
        if i and (k == 0 or places[k - 1] != i):
            pairs.append((large[i - 1], x))
        if i < len(large) and (k + 1 == len(small) or places[k + 1] != i):
            pairs.append((x, large[i]))
    if len(small) * 8 > len(large):
        large += small
        large.sort()
    else:
        for x, i in zip(reversed(small), reversed(places)):
            large.insert(i, x)
    return pairs


def runs(words: Words, exponent: int = EXPONENT, length: int = LENGTH) -> np.ndarray:
    """Start, length and period of all runs, ordered by start and period; starts count the words of all rows together."""
    least = min(max(length, exponent * q) - q for q in range(1, length + 1))
    suffixes, shared = shared_suffixes(words, least)
    edges = np.argsort(-shared, kind="stable")[: np.count_nonzero(shared)]
    parent = list(range(len(suffixes)))
    positions = [[p] for p in suffixes.tolist()]
    found = []
    for edge, common in zip(edges.tolist(), shared[edges].tolist()):
        a, b = edge, edge + 1
        while parent[a] != a:
            parent[a] = a = parent[parent[a]]
        while parent[b] != b:
            parent[b] = b = parent[parent[b]]
        if len(positions[a]) < len(positions[b]):
            a, b = b, a
        parent[b] = a
        for i, j in new_neighbours(positions[a], positions[b]):
            if common >= (exponent - 1) * (j - i) and common + j - i >= length:
                found.append((i, common + j - i, j - i))
        positions[b] = []
    found = np.array(found, np.int64).reshape(-1, 3)
    start, period = found[:, 0], found[:, 2]
    row_start = words.rows[np.searchsorted(words.rows, start, "right") - 1]
    whole = (start == row_start) | (words.hashes[start - 1] != words.hashes[start - 1 + period])
    found = found[whole]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _without_repeats(text: bytes, own: np.ndarray) -> str:
    words = text.split()
    if len(own):
        cover = np.zeros(len(words) + 1, np.int64)
        np.add.at(cover, own[:, 0] + own[:, 2], 1)
        np.add.at(cover, own[:, 0] + own[:, 1], -1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(cover)[:-1] == 0)]
    return b" ".join(words).decode()


def periodic_runs(text: Column, exponent: int = EXPONENT, length: int = LENGTH) -> Column:
    """A struct of ``runs`` and ``kept_text`` for each text.

    ``runs`` lists (start, length, period) of every longest stretch of words in which words a period apart are
    equal, of at least ``length`` words and ``exponent`` (3 or more) periods, by start and period. ``kept_text`` has
    the words joined by one space, each run cut down to its first period. Words are separated by ASCII white space. A null text is
    an empty one: it has no runs and an empty ``kept_text``. Each text counts as a whole and by itself, so repeated rows
    don't matter.
    """
    if exponent < 3 or length < 1:
        raise ValueError("runs need an exponent of at least 3 and a length of at least 1")
    ship_package(SparkSession.active())

    @F.arrow_udf("struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, kept_text: string>")
    def find(texts: pa.Array) -> pa.Array:
        parts, counts, kept = [np.empty((0, 3), np.int64)], [0], []
        for _, part in slices(texts, SLICE):
            words = split_words(part)
            found = runs(words, exponent, length)
            bounds = np.searchsorted(found[:, 0], words.rows)
            found[:, 0] -= np.repeat(words.rows[:-1], np.diff(bounds))
            parts.append(found)
            counts.extend(np.diff(bounds).tolist())
            for k, value in enumerate(part.cast(pa.binary()).to_pylist()):
                kept.append(_without_repeats(value or b"", found[bounds[k] : bounds[k + 1]]))
        fields = pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(parts).T], ["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), fields)
        return pa.StructArray.from_arrays([lists, pa.array(kept, pa.string())], ["runs", "kept_text"])

    return find.asNondeterministic()(text)
