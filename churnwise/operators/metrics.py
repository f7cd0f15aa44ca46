"""Evaluation of scored rows: confusion counts, threshold metrics, curves and losses.

Every operator takes grouping columns (model, split, fold, bootstrap replicate
...) so one implementation serves them all. Ranking metrics share a *score
table*: one row per group and distinct score with its positive and negative
counts and their running totals from the highest score down, so tied scores
always move together.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.columns import clipped_log_loss, join_on_groups, ratio_or_zero
from churnwise.operators.ordering import exact_quantiles, ranked
from churnwise.session import freeze, ship_package

Y = "actual_churn"
P = "predicted_churn_probability"


def _flag(p: str, t: float | Column) -> Column:
    t = F.lit(float(t)) if not isinstance(t, Column) else t
    return F.col(p) >= t


def confusion(scored: DataFrame, t: float, by: Sequence[str], y: str = Y, p: str = P, weight: str | None = None) -> DataFrame:
    """TN, FP, FN, TP per group; a row is flagged when ``p >= t``."""
    flagged = _flag(p, t)
    pos = F.col(y) == 1
    w = F.col(weight) if weight else F.lit(1)

    def count(cond):
        return F.coalesce(F.sum(F.when(cond, w).otherwise(0)), F.lit(0)).cast("long")

    return scored.groupBy(*by).agg(
        count(~pos & ~flagged).alias("tn"),
        count(~pos & flagged).alias("fp"),
        count(pos & ~flagged).alias("fn"),
        count(pos & flagged).alias("tp"),
    )


def rates_from_counts(tn: Column, fp: Column, fn: Column, tp: Column) -> dict[str, Column]:
    """Threshold metrics from the four counts; any ratio with a zero denominator is 0."""
    n = tn + fp + fn + tp
    recall = ratio_or_zero(tp, tp + fn)
    specificity = ratio_or_zero(tn, tn + fp)
    return {
        "accuracy": ratio_or_zero(tp + tn, n),
        "balanced_accuracy": (recall + specificity) / F.lit(2.0),
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": recall,
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        "specificity": specificity,
        "npv": ratio_or_zero(tn, tn + fn),
        "flagged_rate": ratio_or_zero(tp + fp, n),
    }


THRESHOLD_METRICS = ("accuracy", "balanced_accuracy", "precision", "recall", "f1", "specificity", "npv", "flagged_rate")


def threshold_metrics(scored: DataFrame, t: float, by: Sequence[str], y: str = Y, p: str = P) -> DataFrame:
    counts = confusion(scored, t, by, y, p)
    rates = rates_from_counts(F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp"))
    return counts.select(*by, *[rates[m].alias(m) for m in THRESHOLD_METRICS])


def classification_report(scored: DataFrame, t: float, by: Sequence[str], y: str = Y, p: str = P) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted averages."""
    c = confusion(scored, t, by, y, p)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    p1, r1, f1 = ratio_or_zero(tp, tp + fp), ratio_or_zero(tp, tp + fn), ratio_or_zero(2 * tp, 2 * tp + fp + fn)
    p0, r0, f0 = ratio_or_zero(tn, tn + fn), ratio_or_zero(tn, tn + fp), ratio_or_zero(2 * tn, 2 * tn + fn + fp)
    s1, s0 = tp + fn, tn + fp
    def row(label, precision, recall, f1_score, support):
        return F.struct(
            label.alias("label"), precision.alias("precision"), recall.alias("recall"),
            f1_score.alias("f1"), support.alias("support"),
        )

    rows = F.array(
        row(F.lit("0"), p0, r0, f0, s0.cast("long")),
        row(F.lit("1"), p1, r1, f1, s1.cast("long")),
        row(F.lit("accuracy"), F.lit(None).cast("double"), F.lit(None).cast("double"), ratio_or_zero(tp + tn, n), n.cast("long")),
        row(F.lit("macro avg"), (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n.cast("long")),
        row(
            F.lit("weighted avg"),
            ratio_or_zero(p0 * s0 + p1 * s1, n),
            ratio_or_zero(r0 * s0 + r1 * s1, n),
            ratio_or_zero(f0 * s0 + f1 * s1, n),
            n.cast("long"),
        ),
    )
    return c.select(*by, F.inline(rows))


def score_table(scored: DataFrame, by: Sequence[str], y: str = Y, p: str = P, weight: str | None = None,
                group_rows: int | None = None) -> DataFrame:
    """One row per group and distinct score, highest first, with running totals.

    Columns: ``by``, ``score``, ``pos``, ``neg``, ``cum_pos``, ``cum_neg``
    (counts at scores >= ``score``), ``total_pos``, ``total_neg`` and
    ``score_rank`` (1 for the highest score). ``group_rows`` is a known
    bound on the rows of one group, which saves counting them.
    """
    kind = "double" if weight else "long"
    w = F.col(weight).cast(kind) if weight else F.lit(1).cast(kind)
    zero = F.lit(0).cast(kind)
    grouped = scored.groupBy(*by, F.col(p).alias("score")).agg(
        F.sum(F.when(F.col(y) == 1, w).otherwise(zero)).alias("pos"),
        F.sum(F.when(F.col(y) == 1, zero).otherwise(w)).alias("neg"),
    )
    return ranked(
        grouped, by, [F.col("score").desc()], rank_col="score_rank",
        running={"cum_pos": F.col("pos"), "cum_neg": F.col("neg")},
        totals={"total_pos": F.col("pos"), "total_neg": F.col("neg")},
        total_rows=group_rows,
    )


def roc_curve(scored: DataFrame, by: Sequence[str], y: str = Y, p: str = P, group_rows: int | None = None) -> DataFrame:
    """False and true positive rates at every distinct score, plus the (0, 0) start."""
    st = score_table(scored, by, y, p, group_rows=group_rows)
    pts = st.select(
        *by,
        F.col("score").alias("threshold"),
        F.try_divide(F.col("cum_neg").cast("double"), F.col("total_neg")).alias("fpr"),
        F.try_divide(F.col("cum_pos").cast("double"), F.col("total_pos")).alias("tpr"),
    )
    start = st.select(*by, "total_pos", "total_neg").distinct().select(
        *by,
        F.lit(float("inf")).alias("threshold"),
        F.when(F.col("total_neg") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("total_pos") > 0, F.lit(0.0)).alias("tpr"),
    )
    return start.unionByName(pts)


def pr_curve(scored: DataFrame, by: Sequence[str], y: str = Y, p: str = P, group_rows: int | None = None) -> DataFrame:
    """Precision and recall at every distinct score, the (recall 0, precision 1) end point, prevalence."""
    st = score_table(scored, by, y, p, group_rows=group_rows)
    prevalence = F.try_divide(F.col("total_pos").cast("double"), (F.col("total_pos") + F.col("total_neg")).cast("double"))
    pts = st.select(
        *by,
        F.col("score").alias("threshold"),
        F.try_divide(F.col("cum_pos").cast("double"), (F.col("cum_pos") + F.col("cum_neg")).cast("double")).alias("precision"),
        F.try_divide(F.col("cum_pos").cast("double"), F.col("total_pos").cast("double")).alias("recall"),
        prevalence.alias("prevalence"),
    )
    end = st.select(*by, "total_pos", "total_neg").distinct().select(
        *by,
        F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"),
        prevalence.alias("prevalence"),
    )
    return pts.unionByName(end)


def ranking_metrics(scored: DataFrame, by: Sequence[str], y: str = Y, p: str = P, weight: str | None = None,
                    with_brier: bool = False, group_rows: int | None = None) -> DataFrame:
    """ROC-AUC (ties count one half) and average precision (a step sum) per group.

    ROC-AUC = sum over scores of neg x (positives above + pos / 2) / (P N);
    average precision = sum over scores of (pos / P) x precision at that score.
    With ``with_brier`` the Brier score comes from the same score table:
    each score contributes pos (s - 1)^2 + neg s^2.
    """
    st = score_table(scored, by, y, p, weight, group_rows)
    above = F.col("cum_pos") - F.col("pos")
    auc_term = F.col("neg").cast("double") * (above.cast("double") + F.col("pos").cast("double") / 2.0)
    ap_term = F.col("pos").cast("double") * F.try_divide(F.col("cum_pos").cast("double"), (F.col("cum_pos") + F.col("cum_neg")).cast("double"))
    brier_term = F.col("pos") * F.pow(F.col("score") - 1.0, 2) + F.col("neg") * F.pow(F.col("score"), 2)
    agg = st.groupBy(*by).agg(
        F.sum(auc_term).alias("_auc"),
        F.sum(ap_term).alias("_ap"),
        F.sum(brier_term).alias("_brier"),
        F.first("total_pos").alias("_P"),
        F.first("total_neg").alias("_N"),
    )
    cols = [
        *by,
        F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_auc") / (F.col("_P").cast("double") * F.col("_N").cast("double"))).alias("roc_auc"),
        F.when(F.col("_P") > 0, F.col("_ap") / F.col("_P").cast("double")).alias("average_precision"),
    ]
    if with_brier:
        cols.append((F.col("_brier") / (F.col("_P") + F.col("_N")).cast("double")).alias("brier_score"))
    return agg.select(*cols)


def probability_losses(scored: DataFrame, by: Sequence[str], y: str = Y, p: str = P) -> DataFrame:
    """Row count, Brier score and clipped log loss per group."""
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.pow(F.col(p) - F.col(y), 2)).alias("brier_score"),
        F.avg(clipped_log_loss(y, p)).alias("log_loss"),
    )


def reliability_curve(scored: DataFrame, by: Sequence[str], bins: int = 10, y: str = Y, p: str = P,
                      merge_duplicates: bool = False) -> DataFrame:
    """Mean score and observed rate per quantile bin.

    Edges are exact interpolated percentiles of each group's scores
    (``ordering.exact_quantiles``), gathered into one small row per group and
    broadcast back. A row's bin is the number of inner edges strictly below
    its score, so a value on an edge goes to the lower bin; empty bins have no
    row. ``merge_duplicates`` drops repeated edges first, which renumbers the
    bins when many scores tie.
    """
    qs = [i / bins for i in range(1, bins)]
    q = exact_quantiles(scored, by, p, qs)
    edges = q.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("q", "value"))).alias("_qv"))
    values = F.transform("_qv", lambda e: e["value"])
    edges = edges.select(*by, (F.array_distinct(values) if merge_duplicates else values).alias("_edges"))
    binned = join_on_groups(scored, F.broadcast(edges), by)
    binned = binned.withColumn("bin", F.size(F.filter("_edges", lambda e: e < F.col(p))).cast("int"))
    return binned.groupBy(*by, "bin").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(p).alias("mean_predicted"),
        F.avg(F.col(y).cast("double")).alias("observed_rate"),
    )


def threshold_grid(lo: int = 5, hi: int = 95, scale: int = 100) -> list[float]:
    """Thresholds ``i / scale`` for integer ``i`` in ``[lo, hi]``, as doubles."""
    return [i / scale for i in range(lo, hi + 1)]


def grid_position(p: str | Column, lo: int = 5, hi: int = 95, scale: int = 100) -> Column:
    """Largest ``i`` in ``[lo, hi]`` with ``p >= i / scale``, or ``lo - 1`` when none.

    ``floor(p * scale)`` can be off by one in floating point, so the candidate
    is checked against the exact double thresholds on both sides.
    """
    x = F.col(p) if isinstance(p, str) else p
    c = F.floor(x * F.lit(float(scale))).cast("long")
    c = c + F.when((c + 1) / F.lit(float(scale)) <= x, 1).otherwise(0) - F.when(c / F.lit(float(scale)) > x, 1).otherwise(0)
    return F.least(F.greatest(c, F.lit(lo - 1)), F.lit(hi)).cast("int")


def threshold_sweep(scored: DataFrame, by: Sequence[str], lo: int = 5, hi: int = 95, scale: int = 100, y: str = Y, p: str = P) -> DataFrame:
    """Accuracy, balanced accuracy, precision, recall and F1 at each grid threshold.

    Rows are first counted per grid position (one small row per group and
    position), then a running sum over positions from the top gives the
    flagged counts at every threshold; the rows are read once.
    """
    pos_counts = scored.groupBy(*by, grid_position(p, lo, hi, scale).alias("_g")).agg(
        F.sum(F.when(F.col(y) == 1, 1).otherwise(0)).cast("long").alias("_pos"),
        F.sum(F.when(F.col(y) == 1, 0).otherwise(1)).cast("long").alias("_neg"),
    )
    spark = scored.sparkSession
    grid = spark.range(lo, hi + 1).select(F.col("id").cast("int").alias("_g"))
    groups = pos_counts.select(*by).distinct()
    full = join_on_groups(groups.crossJoin(F.broadcast(grid)), pos_counts, [*by, "_g"], "left").fillna(0, ["_pos", "_neg"])
    totals = pos_counts.groupBy(*by).agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    w = (Window.partitionBy(*by) if by else Window.partitionBy()).orderBy(F.col("_g").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = join_on_groups(full, F.broadcast(totals), by)
    swept = swept.withColumns({"tp": F.sum("_pos").over(w), "fp": F.sum("_neg").over(w)})
    tp, fp = F.col("tp"), F.col("fp")
    fn, tn = F.col("_P") - tp, F.col("_N") - fp
    rates = rates_from_counts(tn, fp, fn, tp)
    return swept.select(
        *by,
        (F.col("_g") / F.lit(float(scale))).alias("threshold"),
        *[rates[m].alias(m) for m in ("accuracy", "balanced_accuracy", "precision", "recall", "f1")],
    )


def _score_runs(batches, rows: int = 1000):
    """(group, frame) for consecutive rows of one group, at most ``rows`` at a time."""
    for pdf in batches:
        groups = pdf["_group"].to_numpy()
        ends = [*(np.flatnonzero(groups[1:] != groups[:-1]) + 1), len(pdf)]
        start = 0
        for end in ends:
            for at in range(start, end, rows):
                yield groups[at], pdf.iloc[at:min(end, at + rows)]
            start = end


def _resampled(pdf, repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Poisson weights (scores x repeats) of the positive and of the negative rows with each score."""
    drawn = np.empty((2, len(pdf), repeats))
    for i, (key, pos, neg) in enumerate(zip(pdf["_key"].to_numpy(), pdf["_pos"].to_numpy(), pdf["_neg"].to_numpy())):
        drawn[:, i] = np.random.Generator(np.random.Philox(key=int(key) & (2 ** 64 - 1))).poisson([[pos], [neg]], (2, repeats))
    return drawn[0], drawn[1]


def bootstrap_std(scored: DataFrame, by: Sequence[str], repeats: int = 400, seed: int = 42, y: str = Y, p: str = P) -> DataFrame:
    """Sample standard deviation of ROC-AUC, average precision and Brier over resamples.

    Resampling with replacement is replaced by independent Poisson(1) weights per row (the distributed bootstrap). Rows
    of a group with equal scores and labels get the sum of their weights in one draw. Draws depend on
    seed, group and score alone, so results repeat.

    Scores are sorted once, into slices that tasks walk through twice with an array of weights per score: first for the totals of
    each slice, then for the metrics, which need the weights above each score. Only totals travel
    in between: ``2 x repeats`` numbers for every slice and group. Resamples of one class only are skipped.
    """
    by = list(by)
    spark = scored.sparkSession
    ship_package(spark)
    one = F.col(y) == 1
    scores = scored.groupBy(F.to_json(F.struct(*by)).alias("_group"), F.col(p).cast("double").alias("_score")).agg(
        F.count_if(one).alias("_pos"), F.count_if(~F.coalesce(one, F.lit(False))).alias("_neg"),
    ).withColumn("_key", F.xxhash64(F.lit(seed), "_group", "_score"))
    order = [F.col("_group").asc(), F.col("_score").desc()]
    slices = freeze(scores.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_slice", F.spark_partition_id()))

    def totals(batches):
        found = {}
        for group, pdf in _score_runs(batches):
            weights = np.stack([w.sum(axis=0) for w in _resampled(pdf, repeats)])
            key = (int(pdf["_slice"].iloc[0]), group)
            found[key] = found.get(key, 0) + weights
        for (at, group), weights in found.items():
            yield pd.DataFrame({"_slice": [at], "_group": [group], "_weights": [weights.ravel()]})

    above, before = {}, {}
    for r in sorted(slices.mapInPandas(totals, "_slice int, _group string, _weights array<double>").collect(), key=lambda r: r["_slice"]):
        if r["_group"] in above:
            before[r["_slice"], r["_group"]] = above[r["_group"]]
        above[r["_group"]] = above.get(r["_group"], 0) + np.array(r["_weights"]).reshape(2, repeats)
    shared = spark.sparkContext.broadcast(before)

    def metrics(batches):
        running, sums = {}, {}
        for group, pdf in _score_runs(batches):
            pos, neg = _resampled(pdf, repeats)
            if group not in running:
                running[group] = shared.value.get((int(pdf["_slice"].iloc[0]), group), np.zeros((2, repeats)))
                sums[group] = np.zeros((5, repeats))
            cum_pos, cum_neg = running[group][0] + pos.cumsum(axis=0), running[group][1] + neg.cumsum(axis=0)
            score = pdf["_score"].to_numpy()[:, None]
            sums[group] += [
                pos.sum(axis=0), neg.sum(axis=0), (neg * (cum_pos - pos / 2)).sum(axis=0),
                (pos * cum_pos / np.maximum(cum_pos + cum_neg, 1)).sum(axis=0), (pos * (score - 1) ** 2 + neg * score ** 2).sum(axis=0),
            ]
            running[group] = np.stack([cum_pos[-1], cum_neg[-1]])
        for group, values in sums.items():
            yield pd.DataFrame({"_group": group, "_replicate": range(repeats), **dict(zip(("_p", "_n", "_auc", "_ap", "_brier"), values))})

    parts = slices.mapInPandas(metrics, "_group string, _replicate int, _p double, _n double, _auc double, _ap double, _brier double")
    whole = parts.groupBy("_group", "_replicate").agg(*[F.sum(c).alias(c) for c in ("_p", "_n", "_auc", "_ap", "_brier")])
    spread = whole.where("_p > 0 AND _n > 0").groupBy("_group").agg(
        F.stddev_samp(F.expr("_auc / (_p * _n)")).alias("roc_auc_std"),
        F.stddev_samp(F.expr("_ap / _p")).alias("average_precision_std"),
        F.stddev_samp(F.expr("_brier / (_p + _n)")).alias("brier_score_std"),
        F.count(F.lit(1)).alias("resamples_used"),
    )
    named = F.from_json("_group", scored.select(*by).schema)
    return spread.select(*[named[c].alias(c) for c in by], "roc_auc_std", "average_precision_std", "brier_score_std", "resamples_used")


def evaluate(scored: DataFrame, t: float, by: Sequence[str], y: str = Y, p: str = P, group_rows: int | None = None) -> DataFrame:
    """One row of sixteen metrics per group: counts, threshold metrics, ranking metrics, losses."""
    counts = confusion(scored, t, by, y, p)
    rates = rates_from_counts(F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp"))
    plain = counts.select(*by, "tn", "fp", "fn", "tp", *[rates[m].alias(m) for m in THRESHOLD_METRICS])
    ranks = ranking_metrics(scored, by, y, p, group_rows=group_rows)
    losses = probability_losses(scored, by, y, p).drop("rows")
    return join_on_groups(join_on_groups(plain, ranks, by), losses, by)


def log_loss_by_split(scored: DataFrame, by: Sequence[str], split: str = "split", train_value: str = "oof",
                      test_value: str = "test", y: str = Y, p: str = P) -> DataFrame:
    """Training against held-out log loss per group, and their gap."""
    loss = clipped_log_loss(y, p)
    out = scored.groupBy(*by).agg(
        F.avg(F.when(F.col(split) == train_value, loss)).alias("train_log_loss"),
        F.avg(F.when(F.col(split) == test_value, loss)).alias("test_log_loss"),
    )
    return out.withColumn("gap", F.col("test_log_loss") - F.col("train_log_loss"))


def format_mean_std(mean: Column, std: Column, decimals: int = 3) -> Column:
    """``'m +/- s'`` with each number correctly rounded (ties to even) to ``decimals`` places.

    Rounding must follow the exact binary value of each double, which Python's
    formatter does; the helper only runs over small report tables.
    """
    spec = f".{decimals}f"
    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)

    @F.pandas_udf(T.StringType())
    def _fmt(m, s):
        import pandas as pd

        return pd.Series([
            None if (pd.isna(a) or pd.isna(b)) else f"{format(float(a), spec)} +/- {format(float(b), spec)}"
            for a, b in zip(m, s)
        ], dtype=object)

    return _fmt(mean, std)
