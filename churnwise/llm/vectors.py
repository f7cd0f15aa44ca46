"""Near-duplicate vectors by neighbour descent.

A first neighbour graph links vectors that stand next to each other when sorted by the
signs of random projections. Joins of neighbours with each other's neighbours then refine it until no
new links turn up. An audit compares a sample of vectors with all others; while links are
missing, more orders are sorted and refined, with longer lists for vectors whose list is full of
near-duplicates. One vector stands for its exact copies, so that they don't fill the lists. Links are counted
over whole components, block by block, and never listed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.components import connected_components
from churnwise.session import freeze, ship_package

COSINE = 0.98
NEIGHBOURS = 10
ORDERS = 24
AHEAD = 3  # rows that a row is compared with in each order
AUDIT = 3000  # vectors compared with all others
RECALL = 0.999
ROUNDING = 1e-9  # the audit leaves out links that rounding alone decides
BLOCK = 1000

LINKS = "a long, b long, cosine double"


def unit_rows(column: pa.Array) -> np.ndarray:
    """Vectors of length one, in double precision, padded with zeros to the longest."""
    size = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(size), max(size, default=0)))
    row = np.repeat(np.arange(len(size)), size)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)] = column.flatten().to_numpy(zero_copy_only=False)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _signs(seed: int):
    """Each vector once for every order, with the signs of its projections as one number."""

    def run(batches):
        for batch in batches:
            rows = unit_rows(batch.column("v"))
            for order in range(ORDERS):
                random = np.random.default_rng([seed, order]).standard_normal((4096, 62))
                across = np.concatenate([random] * -(-rows.shape[1] // 4096))[: rows.shape[1]]
                key = ((rows @ across > 0) @ (1 << np.arange(62, dtype=np.int64))).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"order": np.full(len(key), order, np.int32), "signs": key, **{c: batch.column(c) for c in ("space", "vec_id", "v")}})

    return run


def _pairs(a, b, cosine) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"a": a, "b": b, "cosine": cosine})


def _adjacent(limit: float):
    """Links between rows that follow each other, and each row's best partner."""

    def run(batches):
        for batch in batches:
            rows, ids = unit_rows(batch.column("v")), batch.column("vec_id").to_numpy()
            place = np.stack([batch.column("order").to_numpy(), batch.column("space").to_numpy()])
            found = []
            for step in range(1, min(AHEAD, len(ids) - 1) + 1):
                cosine = np.einsum("ij,ij->i", rows[:-step], rows[step:])
                same = (place[:, step:] == place[:, :-step]).all(axis=0)
                found.append(np.where(same, cosine, -2.0))
            if not found:
                continue
            best = np.max([np.pad(f, (0, len(ids) - 1 - len(f)), constant_values=-2.0) for f in found], axis=0)
            for step, cosine in enumerate(found, 1):
                at = np.flatnonzero((cosine > -2) & ((cosine >= limit) | (cosine == best[: len(cosine)])))
                yield _pairs(ids[at], ids[at + step], cosine[at])

    return run


def _neighbours_meet(limit: float):
    """Links among one vector's neighbours, and each neighbour's best partner there."""

    def run(batches):
        for batch in batches:
            lists = batch.column("near")
            rows, ids = unit_rows(lists.flatten().field("v")), lists.flatten().field("vec_id").to_numpy()
            ends = np.cumsum(lists.value_lengths().to_numpy())
            out = []
            for begin, end in zip(np.append(0, ends[:-1]), ends):
                cosine = rows[begin:end] @ rows[begin:end].T
                np.fill_diagonal(cosine, -2.0)
                a, b = np.nonzero((cosine >= limit) | (cosine == cosine.max(axis=1, keepdims=True)))
                out.append((ids[begin + a], ids[begin + b], cosine[a, b]))
            if out:
                yield _pairs(*[np.concatenate(x) for x in zip(*out)])

    return run


def _count_links(limit: float):
    """Links of each vector of one block's left part with its right part."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        rows, ids, left = unit_rows(table.column("v").chunk(0)), table.column("vec_id").to_numpy(), table.column("left").to_numpy()
        n = (rows[left] @ rows[~left].T >= limit).sum(axis=1) - np.isin(ids[left], ids[~left])
        return pa.table({"vec_id": ids[left], "n": n})

    return run


def near_duplicates(vectors: DataFrame, limit: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for ``vectors`` (vec_id long, embedding, label).

    Two vectors are linked when their labels are equal and their cosine is at least ``limit``.
    Null, empty and zero vectors, those with null or non-finite components, and rows without a label
    link with nothing; nor do vectors of different lengths. ``component_id`` is the smallest id reachable by
    links, and ``kept`` marks the vector that has it. Ids should be unique; rows without an id are left out.
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.where(F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("v"), "label")
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("label").isNotNull() & F.coalesce(finite & F.exists("v", lambda x: x != 0), F.lit(False)))
    usable = usable.select("vec_id", F.xxhash64("label", F.size("v")).alias("space"), "v")
    copied = usable.groupBy("space", "v").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    usable = freeze(usable.join(copied, ["space", "v"], "left").select("vec_id", "space", "v", F.coalesce("first", "vec_id").alias("first")))
    single = freeze(usable.where("vec_id = first").drop("first"))

    links, turn, recall = None, 0, 0.0
    while recall < RECALL:
        found = _descend(single, limit, turn)
        links = found if links is None else links.unionAll(found)
        groups = freeze(connected_components(links))
        recall = _recall(single, groups, limit, turn)
        turn += 1
    placed = usable.select("vec_id", "first").join(groups.withColumnRenamed("node", "first"), "first", "left")
    groups = freeze(placed.select(F.col("vec_id").alias("node"), F.coalesce("component", "first").alias("component")))
    counted = _link_counts(usable, groups, limit)
    out = vectors.select("vec_id").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left").join(counted, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def _descend(usable: DataFrame, limit: float, turn: int) -> DataFrame:
    """Links (a, b) found from the turn's own orders and the joins that follow. Each turn doubles the lists that near-duplicates fill."""
    key = ["order", "space", "signs", "vec_id"]
    ordered = usable.mapInArrow(_signs(turn), f"order int, signs long, space long, vec_id long, v {usable.schema['v'].dataType.simpleString()}")
    pairs = freeze(ordered.repartitionByRange(*key).sortWithinPartitions(*key).mapInArrow(_adjacent(limit), LINKS))
    count = -1
    while True:
        links = pairs.where(F.col("cosine") >= limit).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        now = links.count()
        if now == count:
            return freeze(links)
        count = now
        # Each vector's list: its nearest known neighbours, from either side of a pair.
        both = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine")).groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
        near = both.groupBy("a").agg(F.sort_array(F.collect_list(F.struct("cosine", "b")), asc=False).alias("near"))
        full = F.get("near", F.lit(NEIGHBOURS - 1))["cosine"] >= limit
        near = near.select("a", F.slice("near", 1, F.when(full, NEIGHBOURS << turn).otherwise(NEIGHBOURS)).alias("near"))
        near = near.select("a", F.explode(F.concat("near.b", F.array("a"))).alias("vec_id")).join(usable, "vec_id")
        lists = near.groupBy("a").agg(F.collect_list(F.struct("vec_id", "v")).alias("near")).select("near")
        pairs = freeze(pairs.unionAll(lists.mapInArrow(_neighbours_meet(limit), LINKS)).distinct())


def _recall(usable: DataFrame, groups: DataFrame, limit: float, seed: int = 0) -> float:
    """Share of a vector's links whose ends are in one component, on average over those of ``AUDIT`` vectors that have links.

    Every vector counts the same, however many links it has.
    """
    placed = usable.join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left").select("vec_id", "space", "v", F.coalesce("component", "vec_id").alias("component"))
    asked = placed.orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id").limit(AUDIT).toArrow().combine_chunks()
    if not len(asked):
        return 1.0
    queries = unit_rows(asked.column("v").chunk(0))
    ids, spaces, components = (asked.column(c).to_numpy() for c in ("vec_id", "space", "component"))

    def compare(batches):
        true, found = np.zeros((2, len(ids)), np.int64)
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(at, BLOCK)
                rows = unit_rows(batch.column("v"))
                own, space, component = (batch.column(c).to_numpy()[:, None] for c in ("vec_id", "space", "component"))
                width = min(rows.shape[1], queries.shape[1])
                near = (rows[:, :width] @ queries[:, :width].T >= limit + ROUNDING) & (space == spaces) & (own != ids)
                true += near.sum(axis=0)
                found += (near & (component == components)).sum(axis=0)
        at = np.flatnonzero(true)
        yield pa.RecordBatch.from_pydict({"vec_id": ids[at], "true": true[at], "found": found[at]})

    each = placed.mapInArrow(compare, "vec_id long, true long, found long").groupBy("vec_id").agg((F.sum("found") / F.sum("true")).alias("share"))
    return each.agg(F.coalesce(F.avg("share"), F.lit(1.0))).first()[0]


def _link_counts(usable: DataFrame, groups: DataFrame, limit: float) -> DataFrame:
    """(vec_id, n_links): each component is cut into parts, and each part compared with every part."""
    parts = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"), F.count(F.lit(1)).alias("rows")).where("rows > 1").drop("rows")
    members = groups.withColumnRenamed("node", "vec_id").join(parts, "component").withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    left = members.select("vec_id", "component", F.col("own").alias("i"), every.alias("j"), F.lit(True).alias("left"))
    right = members.select("vec_id", "component", every.alias("i"), F.col("own").alias("j"), F.lit(False).alias("left"))
    blocks = left.unionAll(right).join(usable, "vec_id").groupBy("component", "i", "j")
    return blocks.applyInArrow(_count_links(limit), "vec_id long, n long").groupBy("vec_id").agg(F.sum("n").alias("n_links"))
