"""Exact ranks and running sums within groups, without sending a group to one task.

A window partitioned only by a few groups (five models, two labels) puts each
group in a single task. When the input is small that is the fastest plan and
is used as is. Above ``max_rows_per_task`` rows the work is split by range:

1. ``repartitionByRange`` on (group, order keys) cuts the rows into ordered
   slices; Spark samples the boundaries and splits even a heavily tied score
   value across slices because the tie-break key is part of the range key;
2. the slices are checkpointed, so every later step (and any retry) sees the
   same boundaries and partition numbers;
3. each slice's row count and sums are totalled, prefix-summed per group over
   the few slices, and broadcast back as offsets;
4. a window within each slice adds its local rank and running sums to the
   offsets.

Both paths give identical results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import join_on_groups
from churnwise.session import freeze

DEFAULT_MAX_ROWS_PER_TASK = 250_000  # whole table rows may be sorted


def ranked(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    rank_col: str = "rank",
    running: dict[str, Column] | None = None,
    max_rows_per_task: int = DEFAULT_MAX_ROWS_PER_TASK,
    total_rows: int | None = None,
    totals: dict[str, Column] | None = None,
) -> DataFrame:
    """Add a 1-based ``rank_col`` and running sums in ``order`` within ``group_cols``.

    ``order`` must be a total order within a group (end it with a unique key)
    for the ranks to be repeatable. ``running`` maps output names to the
    column whose running sum (inclusive of the current row) is wanted;
    ``totals`` maps output names to columns summed over the whole group.
    ``total_rows`` is a known bound on the rows of any one group; without it
    the rows are counted to choose between the two plans.
    """
    running = dict(running or {})
    totals = dict(totals or {})
    group_cols = list(group_cols)
    n = df.count() if total_rows is None else total_rows
    if n <= max_rows_per_task:
        return _ranked_by_window(df, group_cols, order, rank_col, running, totals)
    slices = max(2, -(-n // max_rows_per_task))
    return _ranked_by_range(df, group_cols, order, rank_col, running, totals, slices)


def _ranked_by_window(df, group_cols, order, rank_col, running, totals):
    w = Window.partitionBy(*group_cols).orderBy(*order) if group_cols else Window.orderBy(*order)
    frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()
    exprs = {rank_col: F.row_number().over(w).cast("long")}
    for name, value in running.items():
        exprs[name] = F.sum(value).over(frame)
    for name, value in totals.items():
        exprs[name] = F.sum(value).over(whole)
    return df.withColumns(exprs)


def _ranked_by_range(df, group_cols, order, rank_col, running, totals, slices):
    wanted = {**{f"r:{k}": v for k, v in running.items()}, **{f"t:{k}": v for k, v in totals.items()}}
    sums = {f"_v_{i}": value for i, value in enumerate(wanted.values())}
    names = dict(zip(sums, wanted))
    keyed = df.withColumns(sums) if sums else df
    keys = [F.col(c).asc() for c in group_cols] + list(order)
    cut = keyed.repartitionByRange(slices, *keys).withColumn("_slice", F.spark_partition_id())
    cut = freeze(cut)

    per_slice = cut.groupBy(*group_cols, "_slice").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_t{c}") for c in sums]
    )
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1) if group_cols \
        else Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()
    offsets = per_slice.select(
        *group_cols, "_slice",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_t{c}").over(before), F.lit(0)).alias(f"_off{c}") for c in sums],
        *[F.sum(f"_t{c}").over(whole).alias(f"_all{c}") for c in sums],
    )
    # One row per (group, slice): bounded by the slice count, safe to broadcast.
    joined = join_on_groups(cut, F.broadcast(offsets), [*group_cols, "_slice"])
    local = Window.partitionBy(*group_cols, "_slice").orderBy(*order)
    frame = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    exprs = {rank_col: (F.row_number().over(local) + F.col("_off_n")).cast("long")}
    for c, label in names.items():
        kind, name = label.split(":", 1)
        exprs[name] = F.sum(c).over(frame) + F.col(f"_off{c}") if kind == "r" else F.col(f"_all{c}")
    out = joined.withColumns(exprs)
    return out.drop("_slice", "_off_n", *sums, *[f"_off{c}" for c in sums], *[f"_all{c}" for c in sums])


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value: str, qs: Sequence[float]) -> DataFrame:
    """Linearly interpolated quantiles ``(group..., q, value)`` of non-null ``value`` per group.

    Position ``q (n - 1)`` in the sorted values, interpolated between its two neighbours. They are found by
    counting twice. Rounded to single precision, values keep their order and fall into blocks; the blocks' sizes
    tell which of them hold the neighbours. Then only the values of those blocks are counted. Equal values are counted
    before any shuffle, so a value that most rows share costs no more than another.
    """
    group_cols = list(group_cols)
    rows = df.select(*group_cols, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull()).withColumn("_block", F.col("_x").cast("float"))

    def before(*within: str, order: str) -> Column:
        """Rows of the same group with a smaller ``order``."""
        window = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_n").over(window), F.lit(0))

    blocks = rows.groupBy(*group_cols, "_block").agg(F.count(F.lit(1)).alias("_n"))
    blocks = blocks.withColumns({"_before": before(*group_cols, order="_block"), "_all": F.sum("_n").over(Window.partitionBy(*group_cols))})
    position = [F.lit(float(q)) * (F.col("_all") - 1) for q in qs]
    ends = F.array(*[F.struct(F.lit(float(q)).alias("q"), pos.alias("_pos"), end(pos).alias("_at")) for q, pos in zip(qs, position) for end in (F.floor, F.ceil)])

    def here(end: Column) -> Column:
        return (end["_at"] >= F.col("_before")) & (end["_at"] < F.col("_before") + F.col("_n"))

    # Up to two blocks per group and quantile: a small table to broadcast. Only numbers go into the count, so that Spark hashes instead of sorting.
    keys = [*group_cols, "_block"]
    wanted = blocks.where(F.exists(ends, here)).select(*keys, F.col("_before").alias("_start"), "_all")
    inside = join_on_groups(rows, F.broadcast(wanted), keys).groupBy(*keys, "_x").agg(
        F.count(F.lit(1)).alias("_n"), F.first("_start").alias("_start"), F.first("_all").alias("_all"))
    inside = inside.withColumn("_before", F.col("_start") + before(*keys, order="_x"))
    found = inside.select(*group_cols, "_x", F.inline(F.filter(ends, here)))
    low, high, pos = F.min("_x"), F.max("_x"), F.first("_pos")
    interpolated = F.when(low == high, low).otherwise((F.ceil(pos) - pos) * low + (pos - F.floor(pos)) * high)
    return found.groupBy(*group_cols, "q").agg(interpolated.alias("value"))
