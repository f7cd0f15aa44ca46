"""Explanations of the fixed churn model: additive and Shapley attributions,
permutation importance, individual conditional expectation and partial dependence.

The model has four inputs, so every explanation is a handful of column
expressions per row: exact Shapley values enumerate the 16 input subsets and
a small broadcast background inline as literals, and partial dependence is one
aggregate with a column per grid value. Nothing is cross-joined with the
customer table.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions import fixed_model as FM
from churnwise.functions.columns import SEED, portable_hash, sigmoid
from churnwise.operators.metrics import ranking_metrics
from churnwise.operators.ordering import exact_quantiles, ranked

# Encoded model inputs and their coefficients, in model order.
ENCODED_FEATURES = ("contract_month_to_month", "fiber_optic", "tenure", "MonthlyCharges")
# Raw inputs as the customer table names them, in the same order.
RAW_INPUTS = ("Contract", "InternetService", "tenure", "MonthlyCharges")


def encoded_inputs(df: DataFrame) -> dict[str, Column]:
    """The four encoded inputs as double columns, keyed by feature name."""
    return {
        "contract_month_to_month": FM.month_to_month("Contract"),
        "fiber_optic": FM.fiber_optic("InternetService"),
        "tenure": F.col("tenure").cast("double"),
        "MonthlyCharges": F.col("MonthlyCharges").cast("double"),
    }


def linear_attributions(df: DataFrame, key: str = "customerID") -> DataFrame:
    """Coefficient x (value - background mean) per customer and feature, in log-odds.

    The background is every row; its means are one aggregate, applied as
    literals. base_value is z at the means, so a customer's attributions plus
    base_value equal its z.
    """
    enc = df.select(key, *[c.alias(n) for n, c in encoded_inputs(df).items()])
    # An empty table has no means; its attribution table is empty anyway.
    means = {k: (0.0 if v is None else v) for k, v in enc.agg(*[F.avg(n).alias(n) for n in ENCODED_FEATURES]).first().asDict().items()}
    base = FM.INTERCEPT + sum(FM.COEFFICIENTS[n] * means[n] for n in ENCODED_FEATURES)
    rows = F.array(*[
        F.struct(
            F.lit(n).alias("feature"),
            F.col(n).alias("feature_value"),
            (F.lit(FM.COEFFICIENTS[n]) * (F.col(n) - F.lit(means[n]))).alias("attribution"),
        )
        for n in ENCODED_FEATURES
    ])
    return enc.select(key, F.inline(rows), F.lit(float(base)).alias("base_value"), F.lit("log_odds").alias("output_scale"))


def attribution_importance(attributions: DataFrame, k: int = 20) -> DataFrame:
    """Mean absolute attribution per feature, largest first, ties by name; at most ``k`` rows."""
    per_feature = attributions.groupBy("feature").agg(F.avg(F.abs("attribution")).alias("mean_abs_attribution"))
    top = per_feature.orderBy(F.col("mean_abs_attribution").desc(), F.col("feature").asc()).limit(k)
    w = Window.orderBy(F.col("mean_abs_attribution").desc(), F.col("feature").asc())
    # At most k rows: a single-partition window is bounded.
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def background_rows(df: DataFrame, key: str = "customerID", n: int = 5, seed: int = SEED) -> list[dict[str, float]]:
    """Encoded inputs of the ``n`` customers with the smallest background hash, ties by key."""
    h = portable_hash("background", key, seed)
    enc = encoded_inputs(df)
    picked = df.select(key, h.alias("_h"), *[c.alias(n) for n, c in enc.items()]).orderBy("_h", key).limit(n)
    return [{f: float(r[f]) for f in ENCODED_FEATURES} for r in picked.collect()]


def _log_odds(values: dict[str, Column]) -> Column:
    z = F.lit(FM.INTERCEPT)
    for n in ENCODED_FEATURES:
        z = z + F.lit(FM.COEFFICIENTS[n]) * values[n]
    return z


def coalition_values(df: DataFrame, background: Sequence[dict[str, float]]) -> dict[frozenset, Column]:
    """v(S) for every subset S of the inputs: mean model probability over the
    background with the inputs in S taken from the customer."""
    enc = encoded_inputs(df)
    out = {}
    for size in range(len(ENCODED_FEATURES) + 1):
        for subset in itertools.combinations(ENCODED_FEATURES, size):
            s = frozenset(subset)
            total = None
            for r in background:
                values = {n: (enc[n] if n in s else F.lit(r[n])) for n in ENCODED_FEATURES}
                p = sigmoid(_log_odds(values))
                total = p if total is None else total + p
            out[s] = total / F.lit(float(len(background)))
    return out


def _coalition_name(s: frozenset) -> str:
    return "_v_" + "_".join(sorted(str(ENCODED_FEATURES.index(n)) for n in s))


def with_shapley(df: DataFrame, background: Sequence[dict[str, float]], keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus ``shap_<input>`` for each encoded input and ``shap_base``.

    The 16 coalition values are computed in one projection and combined in a
    second, which keeps each generated code block small. Each input's value
    weighs the 8 subsets without it by |S|! (3 - |S|)! / 4!.
    """
    m = len(ENCODED_FEATURES)
    values = coalition_values(df, background)
    stage = df.select(*[F.col(c) for c in keep], *[v.alias(_coalition_name(s)) for s, v in values.items()])
    cols = []
    for j in ENCODED_FEATURES:
        others = [n for n in ENCODED_FEATURES if n != j]
        acc = None
        for size in range(m):
            weight = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
            for s in itertools.combinations(others, size):
                s = frozenset(s)
                term = F.lit(weight) * (F.col(_coalition_name(s | {j})) - F.col(_coalition_name(s)))
                acc = term if acc is None else acc + term
        cols.append(acc.alias(f"shap_{j}"))
    return stage.select(*[F.col(c) for c in keep], *cols, F.col(_coalition_name(frozenset())).alias("shap_base"))


def probability_shapley(df: DataFrame, key: str = "customerID", background_size: int = 5, seed: int = SEED) -> DataFrame:
    """Long table ``(key, feature, shapley_value, base_value)`` named by raw input."""
    background = background_rows(df, key, background_size, seed)
    wide = with_shapley(df, background, [key])
    rows = F.array(*[
        F.struct(F.lit(raw).alias("feature"), F.col(f"shap_{enc}").alias("shapley_value"))
        for enc, raw in zip(ENCODED_FEATURES, RAW_INPUTS)
    ])
    return wide.select(key, F.inline(rows), F.col("shap_base").alias("base_value"))


def dependence_rows(df: DataFrame, pairs: Sequence[tuple[str, str]] = (("tenure", "MonthlyCharges"), ("MonthlyCharges", "tenure")),
                    key: str = "customerID", background_size: int = 5, seed: int = SEED) -> DataFrame:
    """Per customer and pair: the feature's value and Shapley value, and the colouring feature's value."""
    background = background_rows(df, key, background_size, seed)
    by_raw = dict(zip(RAW_INPUTS, ENCODED_FEATURES))
    wide = with_shapley(df, background, [key, "tenure", "MonthlyCharges"])
    rows = F.array(*[
        F.struct(
            F.lit(f).alias("feature"),
            F.col(f).cast("double").alias("feature_value"),
            F.col(f"shap_{by_raw[f]}").alias("attribution"),
            F.lit(c).alias("color_feature"),
            F.col(c).cast("double").alias("color_value"),
        )
        for f, c in pairs
    ])
    return wide.select(key, F.inline(rows))


def permutation_importance(df: DataFrame, label: Column, key: str = "customerID", inputs: Sequence[str] = RAW_INPUTS,
                           seed: int = SEED, repeats: int = 1) -> DataFrame:
    """Fall in ROC-AUC when one input is shuffled by a hash permutation, per input.

    The row at position r in key order takes the input from the row at
    position r in hash order: two exact global ranks and an equi-join on the
    position, so the shuffle is distributed and repeatable. Repeat 0 orders by
    ``perm:<input>``, repeat k > 0 by ``perm:<input>:<k>``; the mean and
    population deviation of the falls are reported (0 for one repeat) and
    ``permuted_auc`` is the mean permuted AUC.
    """
    base = df.select(key, label.alias("_y"), *[F.col(c) for c in RAW_INPUTS])
    n = base.count()
    by_key = ranked(base, [], [F.col(key).asc()], rank_col="_pos", total_rows=n)
    scored_parts = []
    for c in inputs:
        for k in range(repeats):
            tag = f"perm:{c}" if k == 0 else f"perm:{c}:{k}"
            donors = ranked(
                base.select(key, F.col(c).alias("_donor"), portable_hash(tag, key, seed).alias("_h")),
                [], [F.col("_h").asc(), F.col(key).asc()], rank_col="_pos", total_rows=n,
            ).select("_pos", "_donor")
            permuted = by_key.join(donors, "_pos").withColumn(c, F.col("_donor"))
            scored_parts.append(permuted.select(F.lit(c).alias("feature"), F.lit(k).alias("_rep"), "_y", FM.probability().alias("_p")))
    baseline = base.select(F.lit("__baseline__").alias("feature"), F.lit(0).alias("_rep"), "_y", FM.probability().alias("_p"))
    all_scores = baseline
    for part in scored_parts:
        all_scores = all_scores.unionByName(part)
    aucs = ranking_metrics(all_scores, ["feature", "_rep"], y="_y", p="_p", group_rows=n).select("feature", "_rep", "roc_auc")
    first = aucs.where(F.col("feature") == "__baseline__").first()
    base_auc = None if first is None or first["roc_auc"] is None else float(first["roc_auc"])
    falls = aucs.where(F.col("feature") != "__baseline__").withColumn("_fall", F.lit(base_auc).cast("double") - F.col("roc_auc"))
    out = falls.groupBy("feature").agg(
        F.avg("roc_auc").alias("permuted_auc"), F.avg("_fall").alias("importance_mean"),
        F.coalesce(F.stddev_pop("_fall"), F.lit(0.0)).alias("importance_std"),
    ).select("feature", F.lit(base_auc).cast("double").alias("baseline_auc"), "permuted_auc", "importance_mean", "importance_std")
    w = Window.orderBy(F.col("importance_mean").desc(), F.col("feature").asc())
    # One row per input: a single-partition window over four rows.
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def tenure_grid(df: DataFrame, column: str = "tenure", max_distinct: int = 100, lo_q: float = 0.05, hi_q: float = 0.95,
                points: int = 100) -> list[float]:
    """The distinct values when fewer than ``max_distinct``, else evenly spaced between two percentiles."""
    x = F.col(column).cast("double")
    # At most max_distinct values are collected, so a continuous column is never pulled whole.
    few = df.select(x.alias("v")).where(F.col("v").isNotNull()).distinct().limit(max_distinct).collect()
    if len(few) < max_distinct:
        return sorted(float(r["v"]) for r in few)
    q = {r["q"]: r["value"] for r in exact_quantiles(df, [], column, [lo_q, hi_q]).collect()}
    lo, hi = float(q[lo_q]), float(q[hi_q])
    return [lo + i * (hi - lo) / (points - 1) for i in range(points)]


def ice(df: DataFrame, feature: str, grid: Sequence[float], key: str = "customerID") -> DataFrame:
    """Each customer's probability with ``feature`` forced to every grid value.

    The grid is a literal array exploded per row, not a joined table.
    """
    values = F.explode(F.array(*[F.lit(float(g)) for g in grid])).alias("grid_value")
    expanded = df.select(key, "Contract", "InternetService", "tenure", "MonthlyCharges", values)
    inputs = {"Contract": "Contract", "InternetService": "InternetService", "tenure": "tenure", "charges": "MonthlyCharges"}
    if feature == "tenure":
        inputs["tenure"] = F.col("grid_value")
    elif feature == "MonthlyCharges":
        inputs["charges"] = F.col("grid_value")
    else:
        raise ValueError(f"no grid for input {feature}")
    p = FM.probability(inputs["Contract"], inputs["InternetService"], inputs["tenure"], inputs["charges"])
    return expanded.select(key, "grid_value", p.alias("probability"))


def partial_dependence(df: DataFrame, features: Sequence[str] = ("tenure", "MonthlyCharges"), points: int = 18,
                       lo_q: float = 0.02, hi_q: float = 0.98) -> DataFrame:
    """Mean probability over all customers with a feature forced to each grid value.

    Grids span two exact percentiles; the means for every (feature, grid value)
    are one aggregate with one column each, so the table is read twice in all.
    """
    bounds = {}
    for f in features:
        q = {r["q"]: r["value"] for r in exact_quantiles(df, [], f, [lo_q, hi_q]).collect()}
        if q.get(lo_q) is not None and q.get(hi_q) is not None:
            bounds[f] = (q[lo_q], q[hi_q])
    if not bounds:
        return df.sparkSession.createDataFrame([], "feature string, grid_index int, grid_value double, mean_probability double")
    entries, aggs = [], []
    for f in bounds:
        lo, hi = (float(v) for v in bounds[f])
        for k in range(points):
            g = lo + k * (hi - lo) / (points - 1)
            tenure = F.lit(g) if f == "tenure" else F.col("tenure")
            charges = F.lit(g) if f == "MonthlyCharges" else F.col("MonthlyCharges")
            name = f"_pd_{len(aggs)}"
            aggs.append(F.avg(FM.probability("Contract", "InternetService", tenure, charges)).alias(name))
            entries.append(F.struct(F.lit(f).alias("feature"), F.lit(k).alias("grid_index"), F.lit(g).alias("grid_value"), F.col(name).alias("mean_probability")))
    return df.agg(*aggs).select(F.inline(F.array(*entries)))
