"""Find and remove word passages that occur more than once, with a compacted de Bruijn graph.

Every window of ``size`` words holds ``size - ANCHOR + 1`` runs of ``ANCHOR`` words; the one with
the smallest hash, the first of equals, is the window's anchor. Successive windows with one anchor are a path
without branches and are stored as one edge: its anchor, the hash of its words and where it lies. Equal
windows have equal anchors, so only anchors that occur twice matter:

* a path that occurs twice as a whole repeats all its windows;
* where paths with one anchor differ, they branch inside, and only their windows are
  fetched from the texts by their coordinates and compared one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.storage import packed, saved, unpacked, unpacked_slices
from churnwise.llm.words import Words, slices, span_hashes, split_words, window_hashes
from churnwise.session import ship_package

SIZE = 35
ANCHOR = 12
PLACES = "array<struct<first: int, windows: int>>"


def paths(words: Words, size: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Row, first word in the row, number of windows, anchor and hash of each path."""
    first = window_hashes(words, size)[1]
    if not len(first):
        return (np.empty(0, np.int64),) * 5
    low = np.full(len(words.hashes), 2**64 - 1, np.uint64)
    hashes, at = window_hashes(words, anchor)
    low[at] = hashes
    place = np.arange(len(low))
    reach, wanted = 1, size - anchor + 1
    while reach < wanted:  # smallest hash of the next ``reach`` runs of words, and where it comes first
        step = min(reach, wanted - reach)
        ahead = np.flatnonzero(low[step:] < low[:-step])
        low_ahead, place_ahead = low[ahead + step], place[ahead + step]
        low[ahead], place[ahead] = low_ahead, place_ahead
        reach += step
    low, place = low[first], place[first]
    begin = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (first[1:] != first[:-1] + 1)]))
    end = np.append(begin[1:], len(first))
    row = np.searchsorted(words.rows, first[begin], "right") - 1
    return row, first[begin] - words.rows[row], end - begin, low[begin].view(np.int64), span_hashes(words.hashes, first[begin], first[end - 1] + size).view(np.int64)


def _paths(size: int, anchor: int):
    def run(batches):
        for batch in batches:
            for at, texts in slices(batch.column("text")):
                row, first, windows, low, path = paths(split_words(texts), size, anchor)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").take(pa.array(row + at)), "first": first.astype(np.int32), "windows": windows.astype(np.int32), "anchor": low, "path": path,
                })

    return run


def _windows(size: int):
    """Windows of the paths listed in ``places``: (doc_id, first, anchor, window, known)."""

    def run(batches):
        for batch in batches:
            for at, texts in unpacked_slices(batch.column("text")):
                words = split_words(texts)
                places = batch.column("places").slice(at, len(texts))
                flat, row = places.flatten(), np.repeat(np.arange(len(texts)), places.value_lengths().to_numpy())
                begin, count = flat.field("first").to_numpy(), flat.field("windows").to_numpy()
                path = np.repeat(np.arange(len(row)), count)
                first = begin[path] + np.arange(len(path)) - np.repeat(np.cumsum(count) - count, count)
                start = words.rows[row[path]] + first
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").take(pa.array(row[path] + at)), "first": first.astype(np.int32), "anchor": flat.field("anchor").take(pa.array(path)),
                    "window": span_hashes(words.hashes, start, start + size).view(np.int64), "known": flat.field("known").take(pa.array(path)),
                })

    return run


def repeated_places(docs: DataFrame, size: int = SIZE, anchor: int = ANCHOR) -> DataFrame:
    """(doc_id, places) for the texts with a window of ``size`` words that also starts elsewhere.

    ``places`` lists runs of such windows: the word that the first begins at, and their
    number. ``docs`` has (doc_id, text); ids should be unique. Copies of a row count as other
    places. Null texts and texts of fewer than ``size`` words have no windows.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text").where(F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    kind = docs.schema["doc_id"].dataType.simpleString()
    edges = docs.mapInArrow(_paths(size, min(anchor, size)), f"doc_id {kind}, first int, windows int, anchor long, path long")
    twice = edges.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    edges = saved(edges.join(twice, "anchor"), "passages")
    counted = saved(edges.groupBy("anchor", "path").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "first", "windows")).alias("at")), "passages")
    whole = edges.join(counted.where("n > 1").select("anchor", "path"), ["anchor", "path"]).select("doc_id", "first", "windows")

    branching = counted.groupBy("anchor").agg(F.count(F.lit(1)).alias("paths")).where("paths > 1").select("anchor")
    open_paths = counted.join(branching, "anchor").select("at.doc_id", F.struct("at.first", "at.windows", "anchor", (F.col("n") > 1).alias("known")).alias("place"))
    texts = docs.select("doc_id", packed("text").alias("text")).join(open_paths.groupBy("doc_id").agg(F.collect_list("place").alias("places")), "doc_id")
    windows = saved(texts.mapInArrow(_windows(size), f"doc_id {kind}, first int, anchor long, window long, known boolean"), "passages")
    again = windows.groupBy("anchor", "window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor", "window")
    single = windows.where(~F.col("known")).join(again, ["anchor", "window"]).select("doc_id", "first", F.lit(1).alias("windows"))
    return whole.unionAll(single).groupBy("doc_id").agg(F.collect_list(F.struct("first", "windows")).alias("places"))


def drop_repeats(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_words`` and ``n_removed``.

    Every word of a window of ``size`` words that also starts elsewhere is removed, in
    all its places; the other words are joined by one space. A null text has no words and an
    empty ``kept_text``. Columns with these names are replaced.
    """
    found = repeated_places(docs, size)

    @F.arrow_udf("struct<kept_text: string, n_words: bigint, n_removed: bigint>")
    def keep(texts: pa.Array, places: pa.Array) -> pa.Array:
        kept, total, removed = [], [], []
        for at, part in unpacked_slices(texts):
            words = split_words(part)
            for row, own in enumerate(places.slice(at, len(part))):
                begin, end = words.rows[row], words.rows[row + 1]
                cover = np.zeros(end - begin + 1, np.int64)
                if own.is_valid:
                    first, windows = own.values.field("first").to_numpy(), own.values.field("windows").to_numpy()
                    np.add.at(cover, first, 1)
                    np.add.at(cover, first + windows - 1 + size, -1)
                stay = begin + np.flatnonzero(np.cumsum(cover)[:-1] == 0)
                kept.append(b" ".join([words.data[a:b].tobytes() for a, b in zip(words.starts[stay], words.ends[stay])]).decode())
                total.append(end - begin)
                removed.append(end - begin - len(stay))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())], ["kept_text", "n_words", "n_removed"])

    added = {"kept_text", "n_words", "n_removed"}
    own = [c for c in docs.columns if c.lower() not in added]
    # Texts go through the join packed, and are unpacked again only for those who read them.
    others = F.struct(*[F.col(f"`{c}`") for c in own if c.lower() != "text"]).alias("own")
    joined = docs.select("doc_id", packed("text").alias("text"), others).join(found, "doc_id", "left")
    kept = joined.withColumn("kept", keep.asNondeterministic()("text", "places"))
    return kept.select(*[unpacked(F.col("text")).alias(c) if c.lower() == "text" else F.col("own")[c].alias(c) for c in own], "kept.*")
