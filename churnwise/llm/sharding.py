"""Deal rows into shards of near equal size without splitting groups.

The groups' hashes put them in an order and into ``UNITS`` ranges of it, so the
table of sizes that the search works on is bounded however many groups there are;
with fewer groups than that, nearly every group is a range of its own. The
smallest shard capacity that the wanted number can do with is found by bisection. It is the upper
limit; within it, each shard is closed near the even share of what remains, so that a very
large group doesn't leave other shards empty.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from churnwise.session import freeze

UNIT_BITS = 16
SLICES = 1024


def even_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """Places in ``sizes`` that the shards begin at; none is empty if there are enough units."""
    n, ends = len(sizes), np.cumsum(sizes)

    def fits(capacity: int) -> bool:
        at = used = 0
        while at < n and used < shards:
            at, used = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + capacity, "right")), used + 1
        return at == n

    low = max(int(sizes.max()), -(-int(ends[-1]) // shards))
    high = low + int(sizes.max())
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)

    # Shards that the units from each one on need at least.
    need, used, count = [0] * n, 0, 1
    for i in range(n - 1, -1, -1):
        used, count = (used + int(sizes[i]), count) if used + sizes[i] <= low else (int(sizes[i]), count + 1)
        need[i] = count

    # Units above the even share of the others are shards of their own, as far as possible.
    large = np.zeros(n, bool)
    while (more := sizes * (shards - large.sum()) > sizes[~large].sum()).sum() > large.sum():
        large = more
    small_from, large_from = (np.cumsum(x[::-1])[::-1] for x in (np.where(large, 0, sizes), large))

    cuts, used, share = [0], 0, small_from[0] / (shards - large_from[0])
    for i, size in enumerate(sizes.tolist()):
        left = shards - len(cuts)
        full = used >= share / 2 if large[i] else large[i - 1] or used + size / 2 > share
        if i > cuts[-1] and (used + size > low or n - i <= left or full and need[i] <= left):
            cuts.append(i)
            used, share = 0, small_from[i] / max(1, left - large_from[i])
        used += size
    return cuts


def shard_cuts(df: DataFrame, unit: Column, size: Column, shards: int) -> list[int]:
    """First unit of each shard."""
    sizes = df.select(unit.alias("unit"), size.cast("long").alias("bytes")).groupBy("unit").agg(F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"))
    units = sizes.toArrow().sort_by("unit")
    if not len(units):
        return [-1]
    first = units.column("unit").to_numpy()
    return [-1, *first[even_cuts(units.column("bytes").to_numpy(), shards)[1:]].tolist()]


def add_shards(df: DataFrame, shards: int, group: Column, size: Column, order: Column) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards - 1``) and ``slot``, the row's place in its shard.

    Rows with an equal ``group`` value share a shard; nulls are one group. The shards'
    sizes differ by no more than the largest unit, of which there are up to 65,536.
    Slots run from 0 without gaps, by slices of ``order``'s hash and then by ``order``;
    rows with equal ``order`` come in any order. The slices keep a shard's rows from
    meeting in one task. Columns already called ``shard`` or ``slot`` are replaced. ``df`` is read three times.
    """
    unit = F.shiftrightunsigned(F.xxhash64(group), 64 - UNIT_BITS)
    cuts = shard_cuts(df, unit, size, shards)
    shard = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c <= unit)) - 1
    own = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    dealt = df.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("_own"), shard.alias("shard"), F.pmod(F.xxhash64(order), F.lit(SLICES)).cast("int").alias("_slice"), order.alias("_order"))
    before = W.partitionBy("shard").orderBy("_slice").rowsBetween(W.unboundedPreceding, -1)
    counts = freeze(dealt.groupBy("shard", "_slice").agg(F.count(F.lit(1)).alias("_rows")))
    offsets = counts.select("shard", "_slice", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(W.partitionBy("shard", "_slice").orderBy("_order"))
    return dealt.join(offsets, ["shard", "_slice"]).withColumn("slot", F.col("_before") + place - 1).select(
        *[F.col("_own")[c].alias(c) for c in own], "shard", "slot"
    )
