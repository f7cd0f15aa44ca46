"""Jaccard join of texts on word n-grams, by prefix trees over globally ordered sets.

A text's set is its distinct n-grams as hashes. Texts that begin alike under some of many random orders are brought
together: a band holds the first n-grams of a few orders of its own, and there are so many bands
that a linked pair hardly ever (at most about once in 10**9) differs in all of them. Each such
group is then joined exactly in a prefix tree, whose n-grams are ordered from rare to common: the overlap with a shared path is counted once
for all sets below it, and a subtree is left when the n-grams that remain can't make up the
required overlap.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.components import connected_components
from churnwise.llm.storage import packed, saved, unpacked_slices
from churnwise.llm.words import WHITESPACE, mix, slices, span_hashes, split_words, window_hashes
from churnwise.session import freeze, ship_package

NGRAM = 5
SIMILARITY = (80, 100)
BUCKET_BYTES = 64_000_000  # text bytes for each bucket of bands
GROUP_ROWS = 4000  # sets that one task joins at a time
PIVOTS = 32
MISS = 1e-9


def ngram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Each text's distinct n-gram hashes in order; of fewer than ``n`` words, all of them are one n-gram."""
    for _, part in slices(texts):
        words = split_words(part, WHITESPACE, lower=True)
        hashes, first = window_hashes(words, n)
        at = np.searchsorted(first, words.rows)
        for row in range(len(part)):
            begin, end = words.rows[row], words.rows[row + 1]
            if 0 < end - begin < n:
                yield span_hashes(words.hashes[begin:end], np.array([0]), np.array([end - begin]))
            else:
                own = np.sort(hashes[at[row] : at[row + 1]])
                yield own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own


def band_shape(num: int, den: int) -> tuple[int, int]:
    """Bands, and orders in each, for a similarity of ``num / den``."""
    orders = max(1, min(12, round(math.log(0.3) / math.log(min(num / den, 0.99)))))
    return math.ceil(math.log(MISS) / math.log(1 - min(num / den, 0.99) ** orders)), orders


def band_hashes(sets: list[np.ndarray], bands: int, orders: int) -> np.ndarray:
    """A row for each set, with one hash for each band: of the first n-gram in each of the band's orders."""
    factors, shifts = _orders(bands * orders)
    first = np.full((len(sets), bands * orders), 2**32 - 1, np.uint32)
    for row, grams in zip(first, sets):
        low = (grams & np.uint64(0xFFFFFFFF)).astype(np.uint32)[:, None]
        for at in range(0, len(low), 64):
            block = low[at : at + 64] ^ shifts
            block *= factors
            np.minimum(row, block.min(axis=0), out=row)
    out = np.repeat(np.arange(1, bands + 1, dtype=np.uint64)[None], len(sets), axis=0)
    for own in range(orders):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + mix(first[:, own::orders].astype(np.uint64)))
    return out


@functools.cache
def _orders(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and shifts that make ``n`` random orders."""
    random = np.random.default_rng(99)
    return (random.integers(0, 2**31, n) * 2 + 1).astype(np.uint32), random.integers(0, 2**32, n, dtype=np.uint32)


def _planes(values: np.ndarray, width: int = 8) -> bytes:
    """The values' bytes, all first bytes first: equal high bytes then compress well."""
    return values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _from_planes(data: bytes, width: int = 8) -> np.ndarray:
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return out.view(np.int64).ravel()


def _bands(n: int, num: int, den: int, buckets: int):
    """Map (doc_id, text) to rows (bucket, bands, ids), one id for each band hash that a slice of texts has."""
    shape = band_shape(num, den)

    def run(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for at, texts in slices(batch.column("text")):
                sets = list(ngram_sets(texts, n))
                full = np.array([len(s) > 0 for s in sets])
                found = band_hashes([s for s in sets if len(s)], *shape).ravel()
                doc = np.repeat(ids[at : at + len(sets)][full], shape[0])
                order = np.lexsort((doc, found))
                found, doc = found[order], doc[order]
                lead = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])) if len(found) else np.empty(0, np.int64)
                # Texts of this slice that share a band are linked here; only one of them goes on.
                leader = np.repeat(doc[lead], np.diff(np.append(lead, len(doc))))
                pairs = np.unique(np.stack([doc, leader], axis=1)[doc != leader], axis=0)
                if len(pairs):
                    yield _rows([-1 - int(pairs[0, 0] % buckets)], [pairs[:, 0]], [pairs[:, 1]], 8)
                found, doc = found[lead], doc[lead]
                bucket = (found >> np.uint64(48)).astype(np.int64) * buckets >> 16
                cuts = np.flatnonzero(np.diff(bucket)) + 1
                if len(found):
                    yield _rows(bucket[np.append(0, cuts)], np.split(found.view(np.int64), cuts), np.split(doc, cuts), 6)

    return run


def _rows(bucket, left, right, width: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "bucket": pa.array(bucket, pa.int32()),
        "a": pa.array([_planes(np.ascontiguousarray(x), width) for x in left], pa.binary()),
        "b": pa.array([_planes(np.ascontiguousarray(x)) for x in right], pa.binary()),
    })


def _share_band(table: pa.Table) -> pa.Table:
    """Pairs (a, b) that connect all texts of one bucket with an equal band; buckets below 0 hold such pairs."""
    if table.column("bucket")[0].as_py() < 0:
        return pa.table({c: np.concatenate([_from_planes(x.as_py()) for x in table.column(c)]) for c in ("a", "b")})
    found = np.concatenate([_from_planes(x.as_py(), 6) for x in table.column("a")])
    doc = np.concatenate([_from_planes(x.as_py()) for x in table.column("b")])
    order = np.lexsort((doc, found))
    found, doc = found[order], doc[order]
    lead = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
    leader = np.repeat(doc[lead], np.diff(np.append(lead, len(doc))))  # links to the smallest id need few rounds to connect
    pairs = np.unique(np.stack([doc, leader], axis=1)[doc != leader], axis=0)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


class PrefixTree:
    """Sets of n-grams, rare ones first, as a tree whose shared beginnings are stored once.

    Sets that differ do so early in this order, so most searches end near the root. Node ``i`` stands for the sets ``lo[i]`` to ``hi[i]`` (exclusive) and their shared n-grams from
    ``above[i]`` to ``below[i]``; ``first_child[i]`` and ``n_children[i]`` name the nodes that go on from there.
    """

    def __init__(self, sets: list[np.ndarray]):
        """``sets`` may have any order, none empty; ``order`` has the place in ``sets`` of each set of the tree."""
        grams, counts = np.unique(np.concatenate(sets), return_counts=True)
        rank = np.empty(len(grams), np.int32)
        rank[np.argsort(counts, kind="stable")] = np.arange(len(grams))
        ranked = [np.sort(rank[np.searchsorted(grams, s)]) for s in sets]
        self.order = np.array(sorted(range(len(sets)), key=lambda i: ranked[i].astype(">i4").tobytes()))
        self.sets = [ranked[i] for i in self.order]
        self.sizes = np.array([len(s) for s in self.sets])
        self.flat = np.concatenate(self.sets)
        self.begin = np.cumsum(self.sizes) - self.sizes
        self.has = np.zeros(len(grams), bool)
        common = np.array([self._shared(a, b) for a, b in zip(self.sets, self.sets[1:])], np.int64)
        nodes, children = self._children(common, 0, len(sets), 0), []
        self.roots = np.arange(len(nodes))
        for lo, hi, _, below in nodes:  # grows meanwhile
            own = [] if hi - lo == 1 and below == self.sizes[lo] else self._children(common, lo, hi, below)
            children.append((len(nodes), len(own)))
            nodes += own
        self.lo, self.hi, self.above, self.below = np.array(nodes).T
        self.first_child, self.n_children = np.array(children).T
        self.smallest = np.array([self.sizes[lo:hi].min() for lo, hi, *_ in nodes])
        self.largest = np.array([self.sizes[lo:hi].max() for lo, hi, *_ in nodes])

    @staticmethod
    def _shared(a: np.ndarray, b: np.ndarray) -> int:
        n = min(len(a), len(b))
        differ = np.flatnonzero(a[:n] != b[:n])
        return int(differ[0]) if len(differ) else n

    def _children(self, common: np.ndarray, lo: int, hi: int, depth: int) -> list[tuple[int, int, int, int]]:
        """Nodes (lo, hi, above, below) under a path; long ones are cut, so that a search can leave them halfway."""
        cuts = [lo, *(lo + 1 + np.flatnonzero(common[lo : hi - 1] <= depth)).tolist(), hi]
        ends = [int(common[a : b - 1].min()) if b - a > 1 else int(self.sizes[a]) for a, b in zip(cuts, cuts[1:])]
        return [(a, b, depth, min(end, depth + max(16, depth))) for a, b, end in zip(cuts, cuts[1:], ends)]

    def linked(self, x: int, num: int, den: int, wanted: np.ndarray) -> np.ndarray:
        """The sets marked in ``wanted`` that are linked with set ``x``, found level by level."""
        own, total = self.sets[x], num + den
        self.has[own] = True
        left = np.concatenate([[0], np.cumsum(wanted)])
        nodes, overlap, found = self.roots, np.zeros(len(self.roots), np.int64), []
        while len(nodes):
            need = -(-num * (len(own) + self.smallest[nodes]) // total)
            room = np.minimum(self.largest[nodes] - self.above[nodes], len(own))
            open_ = (left[self.hi[nodes]] > left[self.lo[nodes]]) & (overlap + room >= need)
            nodes, overlap, need = nodes[open_], overlap[open_], need[open_]
            start, length = self.begin[self.lo[nodes]] + self.above[nodes], self.below[nodes] - self.above[nodes]
            ends = np.cumsum(length)
            path = np.repeat(start - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)
            hits = np.concatenate([[0], np.cumsum(self.has[self.flat[path]])])
            overlap = overlap + hits[ends] - hits[ends - length]
            passed = np.searchsorted(own, self.flat[start + length - 1], "right")
            open_ = overlap + np.minimum(self.largest[nodes] - self.below[nodes], len(own) - passed) >= need
            nodes, overlap = nodes[open_], overlap[open_]
            count = self.n_children[nodes]
            found.append(self.lo[nodes[count == 0]])  # nothing remains here, so the overlap itself suffices
            ends = np.cumsum(count)
            nodes = np.repeat(self.first_child[nodes] - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)
            overlap = np.repeat(overlap, count)
        self.has[own] = False
        return np.concatenate(found)


def join_group(ids: np.ndarray, sets: list[np.ndarray], num: int, den: int, late: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links to the smallest id of each part of a group that similar pairs connect.

    With ``late``, only pairs that hold a marked text are tried. Sets of common n-grams come
    first: they have the most links, and connected sets needn't be compared again.
    """
    tree = PrefixTree(sets)
    order, part = tree.order, np.arange(len(sets))
    late = np.ones(len(order), bool) if late is None else late[order]
    common = np.add.reduceat(np.bincount(tree.flat)[tree.flat], tree.begin) / tree.sizes
    waiting = np.ones(len(order), bool)
    for x in np.argsort(-common, kind="stable"):
        waiting[x] = False
        wanted = waiting & (part != part[x])
        found = tree.linked(x, num, den, wanted if late[x] else wanted & late)
        part[np.isin(part, part[found])] = part[x]
    least = np.full(len(order), np.iinfo(np.int64).max)
    np.minimum.at(least, part, ids[order])
    return [(int(a), int(b)) for a, b in zip(ids[order], least[part]) if a != b]


def _summaries(n: int):
    def run(batches):
        for batch in batches:
            sets = list(ngram_sets(batch.column("text"), n))
            whole = [int(span_hashes(s, np.array([0]), np.array([len(s)]))[0].view(np.int64)) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()), "same": pa.array(whole, pa.int64())})

    return run


def _join(n: int, num: int, den: int):
    """Join the texts of one group; rows are (group, part, doc_id, text, late), late null or whether the row came late."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        late = table.column("late").to_numpy()
        links = join_group(table.column("doc_id").to_numpy(), [own for _, part in unpacked_slices(table.column("text").chunk(0)) for own in ngram_sets(part, n)], num, den, late if late.any() else None)
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def similar_texts(docs: DataFrame, n: int = NGRAM, similarity: tuple[int, int] = SIMILARITY) -> DataFrame:
    """(doc_id, n_shingles, component_id) for ``docs`` (doc_id, text).

    Texts are linked when the Jaccard similarity of their sets of ``n``-word shingles is at least
    ``similarity``, a fraction; A-Z match in either case. ``component_id`` is the smallest
    id reachable by links. Null texts and texts without words have no shingles and no links. Ids are
    longs; rows that share an id count as linked, and rows without an id are left out.

    Equal sets are joined by their hash first. A group of more than ``GROUP_ROWS`` other sets is dealt into parts, each
    with the same few pivots; then only sets that aren't in their group's largest component
    are compared with the other parts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    num, den = similarity
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = saved(docs.mapInArrow(_summaries(n), "doc_id long, n_shingles long, same long"), "similar_texts")
    same = sets.where(F.col("same").isNotNull()).groupBy("same").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
    copies = sets.join(same.where("n > 1"), "same").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = min(1 << 16, 8 + size // BUCKET_BYTES)
    bands = docs.mapInArrow(_bands(n, num, den, buckets), "bucket int, a binary, b binary")
    met = bands.groupBy("bucket").applyInArrow(_share_band, "a long, b long")
    groups = connected_components(met.unionAll(copies))
    others = groups.join(copies.where("a != b").select(F.col("a").alias("node")).distinct(), "node", "left_anti")
    links = _join_groups(docs, freeze(others.select(F.col("node").alias("doc_id"), F.col("component").alias("group"))), n, num, den)
    found = connected_components(links.unionAll(copies))
    return sets.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _join_groups(docs: DataFrame, members: DataFrame, n: int, num: int, den: int) -> DataFrame:
    """Links within groups; ``members`` has (doc_id, group)."""
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    parts = F.ceil(F.col("rows") / GROUP_ROWS).cast("int")
    place = F.xxhash64("doc_id")
    dealt = members.join(sizes, "group").select("doc_id", "group", parts.alias("parts"), F.pmod(place, parts).alias("own"), (F.pmod(F.xxhash64(place), F.col("rows")) < PIVOTS).alias("pivot"))
    everywhere = F.sequence(F.lit(0), F.col("parts") - 1)
    first = dealt.select("doc_id", "group", F.explode(F.when(F.col("pivot"), everywhere).otherwise(F.array(F.col("own").cast("int")))).alias("part"), F.lit(False).alias("late"))

    def join(rows: DataFrame) -> DataFrame:
        texts = docs.select("doc_id", packed("text").alias("text")).join(rows, "doc_id").select("group", "part", "doc_id", "text", "late")
        return freeze(texts.groupBy("group", "part").applyInArrow(_join(n, num, den), "a long, b long"))

    links = join(first)
    split = freeze(dealt.where("parts > 1"))
    if split.isEmpty():
        return links
    found = connected_components(links).withColumnRenamed("node", "doc_id")
    placed = split.join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    largest = placed.groupBy("group", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("group").agg(F.max(F.struct("n", "component")).alias("most"))
    placed = placed.join(largest, "group").withColumn("late", F.col("component") != F.col("most.component"))
    # Late sets meet every part in chunks of their own, so that no task holds them all.
    late = placed.where("late")
    chunks = late.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / GROUP_ROWS).cast("int").alias("chunks"))
    chunk = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("chunks")).cast("int")
    late = late.join(chunks, "group").select("doc_id", "group", F.explode(everywhere).alias("own"), chunk.alias("chunk"), "late")
    rest = placed.join(chunks, "group").select("doc_id", "group", F.col("own").cast("int").alias("own"), F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"), F.lit(False).alias("late"))
    both = rest.unionAll(late).groupBy("doc_id", "group", F.struct("own", "chunk").alias("part")).agg(F.max("late").alias("late"))
    return links.unionAll(join(both))
