"""Evaluation jobs over the scored candidate models (``holdout_predictions``).

Each row of the input is one customer scored by one model, in the training
part (``split = 'oof'``, out-of-fold scores with their fold) or the held-out
part (``split = 'test'``). Jobs group by model and split.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import join_on_groups, ratio_or_zero
from churnwise.ml.calibration import fit_sigmoid, sigmoid_table
from churnwise.operators import metrics as M
from churnwise.session import job_folder
from churnwise.sources.tables import read_table, write_table

CAMPAIGN_THRESHOLD = 0.30
REPORT_THRESHOLD = 0.5
MODEL_SPLIT = ["model_name", "split"]


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_predictions")


def row_bound(spark: SparkSession, data_dir: str) -> int:
    """Rows of the scored table: a bound on any group, read from Parquet metadata."""
    return predictions(spark, data_dir).count()


def test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions(spark, data_dir).where(F.col("split") == "test")


def oof_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions(spark, data_dir).where(F.col("split") == "oof")


def confusion_matrix(spark: SparkSession, data_dir: str, threshold: float = CAMPAIGN_THRESHOLD) -> DataFrame:
    """TN, FP, FN, TP per model and split at the campaign threshold."""
    c = M.confusion(predictions(spark, data_dir), threshold, MODEL_SPLIT)
    return c.select(*MODEL_SPLIT, F.lit(float(threshold)).alias("threshold"), "tn", "fp", "fn", "tp")


def threshold_metrics(spark: SparkSession, data_dir: str, threshold: float = CAMPAIGN_THRESHOLD) -> DataFrame:
    """Accuracy, balanced accuracy, precision, recall, F1, specificity, NPV, flagged share."""
    return M.threshold_metrics(predictions(spark, data_dir), threshold, MODEL_SPLIT)


def classification_report(spark: SparkSession, data_dir: str, threshold: float = REPORT_THRESHOLD) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and averages."""
    return M.classification_report(predictions(spark, data_dir), threshold, MODEL_SPLIT)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points per model and split at every distinct score."""
    return M.roc_curve(predictions(spark, data_dir), MODEL_SPLIT, group_rows=row_bound(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall points per model and split, end point and prevalence."""
    return M.pr_curve(predictions(spark, data_dir), MODEL_SPLIT, group_rows=row_bound(spark, data_dir))


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC-AUC and average precision per model and split."""
    return M.ranking_metrics(predictions(spark, data_dir), MODEL_SPLIT, group_rows=row_bound(spark, data_dir))


def probability_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brier score and log loss per model and split."""
    return M.probability_losses(predictions(spark, data_dir), MODEL_SPLIT)


def reliability_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted probability against observed rate in ten quantile bins."""
    return M.reliability_curve(predictions(spark, data_dir), MODEL_SPLIT, bins=10)


def bootstrap_std(spark: SparkSession, data_dir: str, repeats: int = 400, seed: int = 42) -> DataFrame:
    """Bootstrap standard deviation of held-out ROC-AUC, average precision and Brier score."""
    return M.bootstrap_std(test_rows(spark, data_dir), ["model_name"], repeats=repeats, seed=seed)


def loss_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training (out-of-fold) against held-out log loss per model."""
    return M.log_loss_by_split(predictions(spark, data_dir), ["model_name"])


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold metrics at 91 thresholds 0.05 .. 0.95 per model and split."""
    return M.threshold_sweep(predictions(spark, data_dir), MODEL_SPLIT)


def best_thresholds(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten out-of-fold thresholds with the best F1 per model, lowest threshold first on ties."""
    sweep = M.threshold_sweep(oof_rows(spark, data_dir), ["model_name"])
    w = Window.partitionBy("model_name").orderBy(F.col("f1").desc(), F.col("threshold").asc())
    top = sweep.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return top.select("model_name", "rank", "threshold", "f1", "precision", "recall")


def model_evaluation(spark: SparkSession, data_dir: str, threshold: float = CAMPAIGN_THRESHOLD) -> DataFrame:
    """Sixteen quality metrics per model and split at the campaign threshold."""
    return M.evaluate(predictions(spark, data_dir), threshold, MODEL_SPLIT, group_rows=row_bound(spark, data_dir))


def fold_average_precision(oof: DataFrame, group_rows: int | None = None) -> DataFrame:
    """Average precision of each model in each validation fold."""
    return M.ranking_metrics(oof, ["model_name", "fold"], group_rows=group_rows).select("model_name", "fold", "average_precision")


def champion_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models ranked by mean validation average precision across folds; rank 1 is champion.

    Only out-of-fold rows are read, so test rows play no part.
    """
    folds = fold_average_precision(oof_rows(spark, data_dir), row_bound(spark, data_dir))
    per_model = folds.groupBy("model_name").agg(
        F.avg("average_precision").alias("validation_pr_auc_mean"),
        F.stddev_pop("average_precision").alias("validation_pr_auc_std"),
    )
    w = Window.orderBy(F.col("validation_pr_auc_mean").desc_nulls_last(), F.col("model_name").asc())
    ranked_models = per_model.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked_models.withColumn("is_champion", F.col("rank") == 1)


def leaderboard_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation average precision as ``'mean +/- std'`` text with three decimals."""
    champ = champion_selection(spark, data_dir)
    return champ.select(
        "model_name",
        M.format_mean_std(F.col("validation_pr_auc_mean"), F.col("validation_pr_auc_std")).alias("validation_pr_auc_text"),
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, churners and churn rate in training, held-out and overall."""
    customers = predictions(spark, data_dir).groupBy("customerID").agg(
        F.min("split").alias("split"), F.max("actual_churn").alias("actual_churn")
    )
    per_split = customers.groupBy("split").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("actual_churn").cast("long").alias("churners")
    )
    overall = customers.agg(
        F.lit("all").alias("split"), F.count(F.lit(1)).alias("customers"), F.sum("actual_churn").cast("long").alias("churners")
    )
    out = per_split.unionByName(overall)
    return out.withColumn("churn_rate", F.col("churners") / F.col("customers"))


def probability_histogram(spark: SparkSession, data_dir: str, bins: int = 25) -> DataFrame:
    """Held-out probabilities per model and outcome in equal bins over [0, 1], empty bins included."""
    t = test_rows(spark, data_dir)
    b = F.least(F.lit(bins - 1), F.floor(F.lit(float(bins)) * F.col("predicted_churn_probability")).cast("int"))
    counts = t.groupBy("model_name", "actual_churn", b.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    groups = t.select("model_name", "actual_churn").distinct()
    full = groups.crossJoin(F.broadcast(grid)).join(counts, ["model_name", "actual_churn", "bin"], "left")
    return full.select(
        "model_name", "actual_churn", "bin",
        (F.col("bin") / F.lit(float(bins))).alias("bin_start"),
        ((F.col("bin") + 1) / F.lit(float(bins))).alias("bin_end"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
    )


def equal_width_bin(x: F.Column, lo: F.Column, w: F.Column, bins: int) -> F.Column:
    """Bin ``i`` with ``lo + i w <= x < lo + (i + 1) w``; the top edge falls in the last bin.

    The division gives a candidate that is corrected against the exact edges.
    """
    c = F.floor((x - lo) / w).cast("long")
    c = c + F.when(x >= lo + (c + 1) * w, 1).otherwise(0) - F.when(x < lo + c * w, 1).otherwise(0)
    return F.least(F.greatest(c, F.lit(0)), F.lit(bins - 1)).cast("int")


def probability_density(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Per-outcome density of held-out probabilities over bins shared by both outcomes."""
    t = test_rows(spark, data_dir)
    p = F.col("predicted_churn_probability")
    ranges = t.groupBy("model_name").agg(F.min(p).alias("_lo0"), F.max(p).alias("_hi0"))
    ranges = ranges.select(
        "model_name",
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    # One row per model: broadcast.
    rows = t.join(F.broadcast(ranges), "model_name")
    rows = rows.withColumn("bin", equal_width_bin(p, F.col("_lo"), F.col("_w"), bins))
    counts = rows.groupBy("model_name", "actual_churn", "bin").agg(F.count(F.lit(1)).alias("rows"))
    totals = t.groupBy("model_name", "actual_churn").agg(F.count(F.lit(1)).alias("_n"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    full = totals.crossJoin(F.broadcast(grid)).join(F.broadcast(ranges), "model_name").join(
        counts, ["model_name", "actual_churn", "bin"], "left"
    )
    n_rows = F.coalesce("rows", F.lit(0)).cast("long")
    return full.select(
        "model_name", "actual_churn", "bin",
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_start"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("bin_end"),
        n_rows.alias("rows"),
        (n_rows / (F.col("_n") * F.col("_w"))).alias("density"),
    )


def calibration_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Held-out ROC-AUC, Brier score and log loss per model.

    The report and the ten-bin reliability curve per model are written to ``output_dir`` (a fresh job folder by
    default), replacing earlier copies.
    """
    t = test_rows(spark, data_dir)
    by = ["model_name"]
    losses = M.probability_losses(t, by)
    ranks = M.ranking_metrics(t, by, group_rows=row_bound(spark, data_dir)).select("model_name", "roc_auc")
    report = losses.join(ranks, by).select(
        "model_name", F.col("rows").alias("test_rows"), "roc_auc", "brier_score", "log_loss"
    )
    output_dir = output_dir or job_folder(spark, "calibration_report")
    write_table(report, os.path.join(output_dir, "calibration_report"))
    write_table(M.reliability_curve(t, by, bins=10), os.path.join(output_dir, "reliability_curve"))
    return spark.read.parquet(os.path.join(output_dir, "calibration_report"))


def platt_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-model sigmoid mapping out-of-fold scores to calibrated probabilities."""
    oof = oof_rows(spark, data_dir)
    fitted = fit_sigmoid(oof, ["model_name"], "predicted_churn_probability", "actual_churn")
    return sigmoid_table(spark, fitted, ["model_name"])


# Customer columns whose groups a model should serve equally well.
SUBGROUPS = ("gender", "SeniorCitizen", "Partner", "Dependents")


def subgroup_performance(spark: SparkSession, data_dir: str, threshold: float = CAMPAIGN_THRESHOLD) -> DataFrame:
    """Held-out quality of each model among men and women, seniors, and customers with partners or dependents.

    Scored rows are read once and stacked, one row per attribute, so that all groups are measured together.
    """
    customers = read_table(spark, data_dir, "telco_customers").select("customerID", F.array(*[
        F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("group_value")) for c in SUBGROUPS
    ]).alias("_groups"))
    rows = test_rows(spark, data_dir).join(customers, "customerID").select("model_name", M.Y, M.P, F.inline("_groups"))
    by = ["model_name", "attribute", "group_value"]
    quality = M.evaluate(rows, threshold, by, group_rows=row_bound(spark, data_dir))
    sizes = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("customers"), F.sum(M.Y).cast("long").alias("churners"), F.avg(M.Y).alias("churn_rate"), F.avg(M.P).alias("mean_probability"),
    )
    return join_on_groups(sizes, quality, by).select(
        *by, "customers", "churners", "churn_rate", "mean_probability", "brier_score", "roc_auc", "flagged_rate", "recall", "precision",
        ratio_or_zero(F.col("fp"), F.col("fp") + F.col("tn")).alias("false_positive_rate"),
    )
