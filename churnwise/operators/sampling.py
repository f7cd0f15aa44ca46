"""Repeatable splits, folds, samples and class weights.

Random draws are replaced by a portable hash of (seed, purpose, key): the
order it gives does not depend on partitioning or row order, and any SQL
engine can compute it, so splits can be audited outside Spark.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import SEED, portable_hash
from churnwise.operators.ordering import ranked


def class_counts(df: DataFrame, label: str) -> dict[int, int]:
    """Rows per class; the result holds one entry per class."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def holdout_quotas(counts: dict[int, int], test_size: float) -> dict[int, int]:
    """Test rows per class: ceil(n x test_size) in all, split by largest remainder.

    Class c first gets floor(t n_c / n); the rows left go one each to the
    classes with the largest fractional part, ties to the larger class value.
    Integer arithmetic keeps the split exact.
    """
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    t = math.ceil(round(n * test_size, 9))
    base = {c: (t * k) // n for c, k in counts.items()}
    left = t - sum(base.values())
    order = sorted(counts, key=lambda c: (-((t * counts[c]) % n), -c))
    for c in order[:left]:
        base[c] += 1
    return base


def stratified_split(df: DataFrame, key: str, label: str, test_size: float = 0.2, seed: int = SEED,
                     tag: str = "split") -> DataFrame:
    """Add ``split`` = 'test' or 'train', keeping class shares to within one row.

    Within each class the test rows are those with the smallest hash, ties by key.
    """
    counts = class_counts(df, label)
    quotas = holdout_quotas(counts, test_size)
    quota_df = df.sparkSession.createDataFrame([(int(c), int(q)) for c, q in quotas.items()], f"{label} int, _quota bigint")
    h = portable_hash(tag, key, seed)
    largest = max(counts.values(), default=0)
    r = ranked(df.withColumn("_h", h), [label], [F.col("_h").asc(), F.col(key).asc()], rank_col="_pos", total_rows=largest)
    # One row per class: broadcast.
    r = r.join(F.broadcast(quota_df), label)
    return r.withColumn("split", F.when(F.col("_pos") <= F.col("_quota"), "test").otherwise("train")).drop("_h", "_pos", "_quota")


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 5, seed: int = SEED, tag: str = "fold") -> DataFrame:
    """Add ``fold`` 1..k: within each class, hash order position mod k, so fold sizes differ by at most one."""
    h = portable_hash(tag, key, seed)
    r = ranked(df.withColumn("_h", h), [label], [F.col("_h").asc(), F.col(key).asc()], rank_col="_pos")
    return r.withColumn("fold", (((F.col("_pos") - 1) % k) + 1).cast("int")).drop("_h", "_pos")


def _dealt_groups(df: DataFrame, key: str, label: str, tag: str, seed: int) -> DataFrame:
    """(key, _pos): every key once, keys with the same number of rows of each class side by side, in hash order."""
    classes = df.groupBy(key, label).agg(F.count(F.lit(1)).alias("_n"))
    groups = classes.groupBy(key).agg(F.array_join(F.array_sort(F.collect_list(F.concat_ws(":", F.coalesce(F.col(label).cast("string"), F.lit("")), "_n"))), ",").alias("_classes"))
    groups = groups.withColumn("_h", portable_hash(tag, key, seed))
    return ranked(groups, [], [F.col("_classes").asc(), F.col("_h").asc(), F.col(key).asc()], rank_col="_pos").select(key, "_pos")


def _join_groups(df: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    named = groups.withColumnRenamed(key, "_key")
    return df.join(named, df[key].eqNullSafe(named["_key"])).drop("_key")


def group_split(df: DataFrame, key: str, label: str, test_size: float = 0.2, seed: int = SEED) -> DataFrame:
    """Add ``split`` = 'test' or 'train' so that all rows of a key share it.

    Keys with the same number of rows of each class are dealt evenly, so both parts keep the class shares. Rows
    with a null key are one group.
    """
    groups = _dealt_groups(df, key, label, "split", seed)
    due = F.floor(F.col("_pos") * test_size + 1e-9) > F.floor((F.col("_pos") - 1) * test_size + 1e-9)
    return _join_groups(df, groups.select(key, F.when(due, "test").otherwise("train").alias("split")), key)


def group_folds(df: DataFrame, key: str, label: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Add ``fold`` 1..k so that all rows of a key share it, keys dealt as in :func:`group_split`."""
    groups = _dealt_groups(df, key, label, "fold", seed)
    return _join_groups(df, groups.select(key, ((F.col("_pos") - 1) % k + 1).cast("int").alias("fold")), key)


def sample_n(df: DataFrame, key: str, n: int, seed: int = SEED, tag: str = "sample") -> DataFrame:
    """The ``n`` rows with the smallest hash (ties by key), with ``sample_rank``.

    A top-n: each partition keeps its best n rows, so no full sort happens.
    """
    h = portable_hash(tag, key, seed)
    top = df.withColumn("_h", h).orderBy(F.col("_h").asc(), F.col(key).asc()).limit(n)
    w = Window.orderBy(F.col("_h").asc(), F.col(key).asc())
    # At most n rows remain: a single-partition window is bounded by n.
    return top.withColumn("sample_rank", F.row_number().over(w).cast("int")).drop("_h")


def balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """Per class: rows and the weight n / (2 x class rows)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("customers"))
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    return counts.crossJoin(F.broadcast(total)).select(
        label, "customers", (F.col("_n") / (F.lit(2.0) * F.col("customers"))).alias("weight")
    )


def with_balanced_weight(df: DataFrame, label: str, weight_col: str = "weight") -> DataFrame:
    """Attach each row's class-balancing weight (a join with one row per class)."""
    w = balanced_weights(df, label).select(label, F.col("weight").alias(weight_col))
    return df.join(F.broadcast(w), label)


def attach_labels(rows: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """Align outcomes with sampled or scored rows by key (an inner equi-join)."""
    return rows.join(labels, key, "inner")


__all__: Sequence[str] = (
    "attach_labels",
    "class_counts", "holdout_quotas", "stratified_split", "stratified_folds", "group_split", "group_folds", "sample_n", "balanced_weights",
    "with_balanced_weight",
)
