"""Chart-ready report tables.

Each report is one long table with a fixed schema, one row per plotted mark:
``chart`` names the chart, ``series`` the line or bar group, ``label`` the
mark's category or text, and ``x`` / ``y`` its coordinates. The champion
model is the one with the best mean validation average precision; only its
rows feed the model charts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import metrics as M
from churnwise.operators import retention as R
from churnwise.plans import evaluation, telco

REPORT_SCHEMA = "chart string, series string, label string, x double, y double"


def _rows(df: DataFrame, chart: str, series: Column | str, label: Column | str | None, x: Column | None, y: Column | None) -> DataFrame:
    def as_col(v, kind):
        if v is None:
            return F.lit(None).cast(kind)
        return (F.lit(v) if isinstance(v, str) else v).cast(kind)

    return df.select(
        F.lit(chart).alias("chart"), as_col(series, "string").alias("series"), as_col(label, "string").alias("label"),
        as_col(x, "double").alias("x"), as_col(y, "double").alias("y"),
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def champion_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows of the champion model only (a join with its one-row name table)."""
    champ = evaluation.champion_selection(spark, data_dir).where(F.col("is_champion")).select("model_name")
    return evaluation.predictions(spark, data_dir).join(F.broadcast(champ), "model_name")


def evaluation_report(spark: SparkSession, data_dir: str, threshold: float = evaluation.CAMPAIGN_THRESHOLD) -> DataFrame:
    """Class balance, label correlations, train and test loss, confusion counts, ROC, PR and reliability of the champion."""
    champ = champion_rows(spark, data_dir)
    test = champ.where(F.col("split") == "test")
    balance = telco.class_balance(spark, data_dir)
    corr = telco.top_label_correlations(spark, data_dir)
    losses = M.probability_losses(champ, ["model_name", "split"])
    conf = M.confusion(test, threshold, ["model_name"])
    counts = conf.select("model_name", F.inline(F.array(*[
        F.struct(F.lit(k).alias("k"), F.col(k).cast("double").alias("v")) for k in ("tn", "fp", "fn", "tp")
    ])))
    roc = M.roc_curve(test, ["model_name"])
    pr = M.pr_curve(test, ["model_name"])
    rel = M.reliability_curve(test, ["model_name"])
    return _union([
        _rows(balance, "class_balance", "all", F.col("outcome"), F.col("customers"), F.col("share")),
        _rows(corr, "label_correlation", "Churn", F.col("feature"), F.col("rank"), F.col("correlation")),
        _rows(losses, "log_loss", F.col("split"), F.col("model_name"), None, F.col("log_loss")),
        _rows(counts, "confusion", F.col("model_name"), F.col("k"), F.lit(threshold), F.col("v")),
        _rows(roc, "roc", F.col("model_name"), F.col("threshold").cast("string"), F.col("fpr"), F.col("tpr")),
        _rows(pr, "precision_recall", F.col("model_name"), F.col("threshold").cast("string"), F.col("recall"), F.col("precision")),
        _rows(rel, "reliability", F.col("model_name"), F.col("bin").cast("string"), F.col("mean_predicted"), F.col("observed_rate")),
    ])


def decision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer profiles, champion risk scores and tiers, attributions and value across contact budgets."""
    champ_test = champion_rows(spark, data_dir).where(F.col("split") == "test")
    by_contract = telco.churn_rate_by_contract(spark, data_dir)
    tenure = telco.tenure_histogram(spark, data_dir)
    box = telco.charge_box_stats(spark, data_dir)
    box_long = box.select("churn", F.inline(F.array(*[
        F.struct(F.lit(k).alias("k"), F.col(k).cast("double").alias("v"))
        for k in ("q1", "median", "q3", "whisker_low", "whisker_high", "outliers")
    ])))
    histogram = evaluation.probability_histogram(spark, data_dir).join(
        F.broadcast(champ_test.select("model_name").distinct()), "model_name")
    tiers = R.risk_tiers(champ_test, ["model_name"])
    attributions = telco.attribution_summary(spark, data_dir)
    budgets = R.budget_curve(champ_test, ["model_name"])
    return _union([
        _rows(by_contract, "churn_by_contract", "all", F.col("Contract"), F.col("customers"), F.col("churn_rate")),
        _rows(tenure, "tenure_histogram", F.col("churn"), F.col("bin"), F.col("bin_start"), F.col("customers")),
        _rows(box_long, "monthly_charges_box", F.col("churn"), F.col("k"), None, F.col("v")),
        _rows(histogram, "risk_histogram", F.col("actual_churn"), F.col("bin"), F.col("bin_start"), F.col("rows")),
        _rows(tiers, "risk_tiers", F.col("model_name"), F.col("tier"), None, F.col("customers")),
        _rows(attributions, "attribution_importance", "log_odds", F.col("feature"), F.col("rank"), F.col("mean_abs_attribution")),
        _rows(budgets, "budget_curve", F.col("model_name"), F.col("targeted_customers").cast("string"), F.col("budget_percent"),
              F.col("expected_net_value")),
    ])
