"""Retention decision jobs over the held-out scores of each candidate model."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import SEED
from churnwise.operators import metrics as M
from churnwise.operators import retention as R
from churnwise.plans.evaluation import oof_rows, row_bound, test_rows
from churnwise.session import job_folder

BY_MODEL = ["model_name"]
CONTACT_BUDGET = 0.20


def risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's held-out customers ranked by predicted risk, highest first."""
    r = R.rank_by_risk(test_rows(spark, data_dir), BY_MODEL, group_rows=row_bound(spark, data_dir))
    return r.select("model_name", "customerID", "predicted_churn_probability", "risk_rank")


def expected_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected net value of contacting each held-out customer."""
    ev = R.expected_value(test_rows(spark, data_dir))
    return ev.select("model_name", "customerID", "predicted_churn_probability", "expected_value")


def contact_list(spark: SparkSession, data_dir: str, budget: float = CONTACT_BUDGET) -> DataFrame:
    """The highest-risk share of held-out customers per model, at least one."""
    return R.contact_list(test_rows(spark, data_dir), BY_MODEL, budget, group_rows=row_bound(spark, data_dir))


def budget_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign value per model at contact budgets of 1% to 80%."""
    return R.budget_curve(test_rows(spark, data_dir), BY_MODEL, group_rows=row_bound(spark, data_dir))


def risk_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative predicted risk against the share of held-out customers contacted."""
    return R.risk_concentration(test_rows(spark, data_dir), BY_MODEL, group_rows=row_bound(spark, data_dir))


def risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out customers per action tier and model, with the suggested action."""
    return R.risk_tiers(test_rows(spark, data_dir), BY_MODEL)


def retention_campaign(spark: SparkSession, data_dir: str, budget: float = CONTACT_BUDGET) -> DataFrame:
    """Per model: contact the highest-risk 20% of test customers and value the campaign."""
    return R.campaign_value(test_rows(spark, data_dir), BY_MODEL, budget, group_rows=row_bound(spark, data_dir))


def threshold_policy(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Per model, the threshold with the best out-of-fold F1 and its held-out metrics.

    The policy (model, threshold, selection metric, seed) is also written to ``output_path`` (a fresh job folder by default)
    as JSON lines, replacing any earlier one.
    """
    sweep = M.threshold_sweep(oof_rows(spark, data_dir), BY_MODEL)
    w = Window.partitionBy("model_name").orderBy(F.col("f1").desc(), F.col("threshold").asc())
    best = sweep.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(
        "model_name", F.col("threshold").alias("decision_threshold"), F.col("f1").alias("oof_f1")
    )
    t = test_rows(spark, data_dir).join(F.broadcast(best), "model_name")
    counts = M.confusion(t, F.col("decision_threshold"), ["model_name"]).select("model_name", "tn", "fp", "fn", "tp")
    # A model without held-out rows keeps its threshold, with counts of 0.
    counts = best.join(counts, "model_name", "left").fillna(0, ["tn", "fp", "fn", "tp"])
    rates = M.rates_from_counts(F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp"))
    policy = counts.select(
        "model_name", "decision_threshold", F.lit("f1").alias("selection_metric"), F.lit(SEED).cast("int").alias("seed"),
        "oof_f1", *[rates[m].alias(m) for m in M.THRESHOLD_METRICS],
    )
    output_path = output_path or job_folder(spark, "threshold_policy")
    policy.select("model_name", "decision_threshold", "selection_metric", "seed").write.mode("overwrite").json(output_path)
    return policy


def policy_json(policy_row) -> str:
    """One policy row as a JSON document."""
    return json.dumps({k: policy_row[k] for k in ("model_name", "decision_threshold", "selection_metric", "seed")})



def lift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, held-out churn rate, lift and cumulative churner capture by risk decile."""
    return R.lift_by_decile(test_rows(spark, data_dir), BY_MODEL, group_rows=row_bound(spark, data_dir))
