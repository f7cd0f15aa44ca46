"""Profiling aggregates: missing cells, class balance, rates, histograms, box plots, correlations.

Each profile is one or two aggregates over the table; per-group statistics
that feed a second pass (histogram ranges, quartiles) hold one row per group
and are broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import join_on_groups, trim_all
from churnwise.operators.ordering import exact_quantiles


def missing_counts(df: DataFrame, blank_as_missing: Sequence[str] = ()) -> DataFrame:
    """``(column_name, missing)`` for every column, in one aggregate.

    Columns in ``blank_as_missing`` also count text that is empty after
    trimming white space.
    """
    exprs = []
    for c in df.columns:
        miss = F.col(c).isNull()
        if c in blank_as_missing:
            miss = miss | (trim_all(F.col(c).cast("string")) == "")
        exprs.append(F.struct(F.lit(c).alias("column_name"), F.count_if(miss).alias("missing")))
    return df.agg(F.array(*exprs).alias("_m")).select(F.inline("_m"))


def missing_profile(raw: DataFrame, clean: DataFrame, blank_as_missing: Sequence[str] = ("TotalCharges",)) -> DataFrame:
    """Missing cells per raw column before and after cleaning, largest first.

    Only raw columns with at least one missing cell get a row; a column the
    clean table lacks counts 0 there.
    """
    before = missing_counts(raw, blank_as_missing).where(F.col("missing") > 0).withColumnRenamed("missing", "missing_raw")
    after = missing_counts(clean).withColumnRenamed("missing", "missing_clean")
    out = before.join(after, "column_name", "left").select(
        "column_name", "missing_raw", F.coalesce("missing_clean", F.lit(0)).cast("long").alias("missing_clean")
    )
    w = Window.orderBy(F.col("missing_raw").desc(), F.col("column_name").asc())
    # At most one row per column of the table: a single-partition window is fine.
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def class_balance(df: DataFrame, label: str = "churn") -> DataFrame:
    """Count and share of each outcome."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("customers"))
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    out = counts.crossJoin(F.broadcast(total))
    return out.select(
        label,
        F.when(F.col(label) == 1, "Churned").when(F.col(label) == 0, "Stayed").alias("outcome"),
        "customers",
        (F.col("customers") / F.col("_n")).alias("share"),
    )


def rate_by_group(df: DataFrame, by: str, label: str = "churn") -> DataFrame:
    """Rows and mean label per segment."""
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("customers"), F.avg(F.col(label).cast("double")).alias("churn_rate"))


def equal_width_bin(x: Column, lo: Column, w: Column, bins: int) -> Column:
    """Bin ``i`` with ``lo + i w <= x < lo + (i + 1) w``; the top edge falls in the last bin.

    The division gives a candidate that is corrected against the exact edges.
    """
    c = F.floor((x - lo) / w).cast("long")
    c = c + F.when(x >= lo + (c + 1) * w, 1).otherwise(0) - F.when(x < lo + c * w, 1).otherwise(0)
    return F.least(F.greatest(c, F.lit(0)), F.lit(bins - 1)).cast("int")


def histogram(df: DataFrame, value: str, by: Sequence[str], bins: int, range_by: Sequence[str] | None = None,
              density: bool = False) -> DataFrame:
    """Equal-width histogram per group, every bin present.

    The range is the min and max of ``value`` over ``range_by`` groups
    (defaults to ``by``), widened by 0.5 each side when they are equal.
    """
    by = list(by)
    range_by = list(by if range_by is None else range_by)
    x = F.col(value).cast("double")
    ranges = df.groupBy(*range_by).agg(F.min(x).alias("_lo0"), F.max(x).alias("_hi0")).select(
        *range_by,
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    joined = df.join(F.broadcast(ranges), range_by) if range_by else df.crossJoin(F.broadcast(ranges))
    counts = joined.where(x.isNotNull()).groupBy(*by, equal_width_bin(x, F.col("_lo"), F.col("_w"), bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    totals = df.where(x.isNotNull()).groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    grid = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    full = totals.crossJoin(F.broadcast(grid))
    full = full.join(F.broadcast(ranges), range_by) if range_by else full.crossJoin(F.broadcast(ranges))
    full = full.join(counts, [*by, "bin"], "left")
    n_rows = F.coalesce("_rows", F.lit(0)).cast("long")
    cols = [
        *by, "bin",
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_start"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("bin_end"),
        n_rows.alias("rows"),
    ]
    if density:
        cols.append((n_rows / (F.col("_n") * F.col("_w"))).alias("density"))
    return full.select(*cols)


def box_stats(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and the outlier count per group."""
    by = list(by)
    x = F.col(value).cast("double")
    q = exact_quantiles(df, by, value, [0.25, 0.5, 0.75])
    pivot = q.groupBy(*by).agg(
        F.max(F.when(F.col("q") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("q") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("q") == 0.75, F.col("value"))).alias("q3"),
    )
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias("customers"))
    quart = join_on_groups(counts, pivot, by)
    fences = quart.withColumns({
        "_low_fence": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
        "_high_fence": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")),
    })
    joined = df.join(F.broadcast(fences), by)
    whiskers = joined.groupBy(*by).agg(
        F.min(F.when(x >= F.col("_low_fence"), x)).alias("whisker_low"),
        F.max(F.when(x <= F.col("_high_fence"), x)).alias("whisker_high"),
    )
    flagged = joined.join(F.broadcast(whiskers), by).groupBy(*by).agg(
        F.count_if((x < F.col("whisker_low")) | (x > F.col("whisker_high"))).alias("outliers")
    )
    return quart.join(whiskers, by).join(flagged, by).select(
        *by, "customers", "q1", "median", "q3", "whisker_low", "whisker_high", F.col("outliers").cast("long")
    )


def _pair_stats(x: Column, y: Column, name: str) -> list[Column]:
    both = x.isNotNull() & y.isNotNull()
    xx, yy = F.when(both, x), F.when(both, y)
    return [
        F.count_if(both).alias(f"n_{name}"),
        F.covar_pop(xx, yy).alias(f"c_{name}"),
        F.stddev_pop(xx).alias(f"sx_{name}"),
        F.stddev_pop(yy).alias(f"sy_{name}"),
    ]


def correlation_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Pearson correlation of each column pair over rows where both are non-null.

    Null when fewer than two such rows remain or either column is constant over
    them. All pairs come from one aggregate.
    """
    stats = []
    for i, (a, b) in enumerate(pairs):
        stats += _pair_stats(F.col(f"`{a}`").cast("double"), F.col(f"`{b}`").cast("double"), str(i))
    row = df.agg(*stats)
    entries = []
    for i, (a, b) in enumerate(pairs):
        n, c, sx, sy = (F.col(f"{k}_{i}") for k in ("n", "c", "sx", "sy"))
        ok = (n >= 2) & (sx > 0) & (sy > 0)
        value = F.when(ok, F.lit(1.0) if a == b else c / (sx * sy))
        entries.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), value.alias("correlation")))
    return row.select(F.inline(F.array(*entries)))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """All ordered pairs of ``cols``, the diagonal included; symmetric by construction."""
    half = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    upper = correlation_pairs(df, half)
    lower = upper.where(F.col("column_a") != F.col("column_b")).select(
        F.col("column_b").alias("column_a"), F.col("column_a").alias("column_b"), "correlation"
    )
    return upper.unionByName(lower)


def top_correlations(df: DataFrame, label: str, features: Sequence[str], k: int = 12) -> DataFrame:
    """The ``k`` features with the largest absolute correlation to ``label``; nulls never rank."""
    pairs = correlation_pairs(df, [(f, label) for f in features])
    ranked = pairs.where(F.col("correlation").isNotNull()).select(F.col("column_a").alias("feature"), "correlation")
    w = Window.orderBy(F.abs("correlation").desc(), F.col("feature").asc())
    # One row per feature: a single-partition window over a handful of rows.
    return ranked.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def table_summary(df: DataFrame, label: str, by: str | None = None, ids: Sequence[str] = ("customerID", "msno")) -> DataFrame:
    """Rows, feature count and label rate, overall or per value of ``by``."""
    features = len([c for c in df.columns if c not in (label, by, *ids)])
    groups = [by] if by else []
    return df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(features).alias("features"),
        F.avg(F.col(label).cast("double")).alias("label_rate"),
    )
