"""Jobs around a saved churn model: score a delivered customer file with it, and explain what it learned."""

from __future__ import annotations

import math
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.columns import blank_to_null_double
from churnwise.ml.attribution import linear_attributions, mean_probability, permutation_auc
from churnwise.ml.calibrated import fit_calibrated, load_bundle, save_bundle
from churnwise.ml.learners import LogisticLearner
from churnwise.ml.treeshap import explain_leaf_table
from churnwise.operators import metrics as M
from churnwise.operators.clean import member_dedupe
from churnwise.operators.events import subscriber_features, transactions_as_of
from churnwise.operators.retention import expected_value, rank_by_risk
from churnwise.operators.sampling import group_folds, stratified_folds
from churnwise.plans.telco import raw_customers
from churnwise.plans.training import KEY, P, SEED, train_baseline, train_subscriber_model
from churnwise.session import job_folder
from churnwise.sources.tables import TELCO_CUSTOMERS, read_path, read_table, write_table

SCORED = [T.StructField("predicted_churn_probability", T.DoubleType()), T.StructField("predicted_churn", T.IntegerType())]


def score_file(spark: SparkSession, model_path: str, customers_path: str, output_path: str) -> DataFrame:
    """Score a headed CSV file of customers with a saved model and write the result as headed CSV.

    Only the files at ``model_path`` say what the model is. All columns of the customer file are kept as they are; the label and
    the customers' ids aren't needed. Fails before scoring if predictors are missing, naming them. An earlier
    file at ``output_path`` is replaced; the written table is returned in the declared types.
    """
    model, _, _ = load_bundle(spark, model_path)
    write_table(model.score_table(read_path(spark, customers_path, T.StructType([]), "csv")), output_path, "csv")
    return read_path(spark, output_path, T.StructType([*TELCO_CUSTOMERS.fields, *SCORED]), "csv")


def trained_model_explanation(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Which columns the trained baseline relies on, over its held-out customers: one row per predictor.

    ``importance_mean`` is the fall in ROC-AUC when a column is shuffled; ``mean_abs_attribution`` is how far it moves a customer's
    log-odds on average. The attributions of every customer and the mean probability over a grid of
    tenure and charges are written beside the model.
    """
    home = output_path or job_folder(spark, "trained_model_explanation")
    train_baseline(spark, data_dir, os.path.join(home, "model"))
    model, held_out, _ = load_bundle(spark, os.path.join(home, "model"))
    attributions = os.path.join(home, "attributions")
    write_table(linear_attributions(model, held_out, KEY), attributions)
    write_table(mean_probability(model, held_out, ["tenure", "MonthlyCharges"]), os.path.join(home, "mean_probability"))

    moved = spark.read.parquet(attributions).groupBy("feature").agg(F.avg(F.abs("attribution")).alias("mean_abs_attribution"))
    found = permutation_auc(model, held_out, KEY, "Churn").join(moved, "feature", "left").fillna(0.0, ["mean_abs_attribution"])
    found = found.withColumn("importance_mean", F.col("baseline_auc") - F.col("permuted_auc"))
    rank = {c: F.row_number().over(Window.orderBy(F.col(c).desc(), "feature")) for c in ("importance_mean", "mean_abs_attribution")}  # one row per predictor
    return found.select(
        "feature", "baseline_auc", "permuted_auc", "importance_mean", rank["importance_mean"].alias("importance_rank"),
        "mean_abs_attribution", rank["mean_abs_attribution"].alias("attribution_rank"),
    )


SNAPSHOTS = {"train": "2016-12-01", "test": "2017-02-01"}
GRACE_DAYS = 30  # after a membership's end in which a payment still counts as a renewal
LEAST_OF_CLASS = 5  # training rows of each outcome that a model needs
HISTORY_DATES = ("first_transaction_date", "last_transaction_date", "latest_membership_expire_date")


def ending_memberships(members: DataFrame, transactions: DataFrame, snapshots: dict[str, str]) -> DataFrame:
    """Memberships that end in the month of a snapshot, as known at the snapshot, and whether they were renewed.

    Subscribers without a profile stay. Dates become days from the snapshot, so that the months compare.
    """
    history = transactions_as_of(transactions, snapshots)
    expiry = F.col("latest_membership_expire_date")
    ending = history.where((expiry >= F.col("snapshot")) & (expiry <= F.last_day("snapshot")))
    churned = F.when(F.col("next_payment") <= F.date_add(expiry, GRACE_DAYS), 0).otherwise(1)
    days = {f"{c}_days": F.datediff(c, "snapshot") for c in HISTORY_DATES}
    rows = ending.withColumns({"expire_date": expiry, "churned": churned, **days}).drop("snapshot", "next_payment", *HISTORY_DATES)
    return rows.join(member_dedupe(members).select("msno", "city", "bd", "gender", "registered_via"), "msno", "left")


def time_holdout_validation(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Learn churn from memberships that ended in one month and predict those that end two months later.

    Each row sees only the transactions dated before its snapshot, so the result shows how the model would have done at that time. The
    rows, the model with its predictions and their ROC-AUC, average precision and Brier score (``report``) are written to
    ``output_path``, a fresh folder by default. Without enough training rows of both outcomes there are no predictions.
    """
    home = output_path or job_folder(spark, "time_holdout_validation")
    write_table(ending_memberships(read_table(spark, data_dir, "member_profiles"), read_table(spark, data_dir, "payment_transactions"), SNAPSHOTS), os.path.join(home, "memberships"))
    rows = spark.read.parquet(os.path.join(home, "memberships"))
    train, test = rows.where("part = 'train'"), rows.where("part = 'test'")
    columns = ["part", "msno", "expire_date", "transaction_count", "churned"]
    outcomes = {r.churned: r["count"] for r in train.groupBy("churned").count().collect()}
    if min(outcomes.get(0, 0), outcomes.get(1, 0)) < LEAST_OF_CLASS:
        return rows.select(*columns, F.lit(None).cast("double").alias(P))
    numeric = [c for c in rows.columns if c not in ("part", "msno", "expire_date", "churned", "gender")]
    model = fit_calibrated(LogisticLearner(), stratified_folds(train, "msno", "churned", 5, SEED), numeric, ["gender"], "churned", "fold")
    save_bundle(model, model.predict(test).select(*columns, P), os.path.join(home, "model"), {"seed": SEED, "snapshots": SNAPSHOTS})
    predicted = spark.read.parquet(os.path.join(home, "model", "holdout"))
    write_table(M.ranking_metrics(predicted, ["part"], y="churned", p=P, with_brier=True), os.path.join(home, "report"))
    return train.select(*columns, F.lit(None).cast("double").alias(P)).unionByName(predicted)


def tree_attribution_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each input adds to every customer's log-odds of churn under the saved boosted trees (``boosted_tree_leaves``)."""
    customers = raw_customers(spark, data_dir).withColumn("TotalCharges", F.coalesce(blank_to_null_double("TotalCharges"), F.lit(0.0)))
    return explain_leaf_table(customers, read_table(spark, data_dir, "boosted_tree_leaves"), KEY)


def unlabelled_subscriber_outreach(spark: SparkSession, data_dir: str, output_path: str | None = None, budget: float = 0.20) -> DataFrame:
    """Score the subscribers whose outcome isn't known yet and mark the share with the highest risk for contact.

    The model learns from the labelled subscribers. It is saved with the contact list (``contacts``) at ``output_path``, a fresh folder by
    default, replacing earlier ones. Subscribers without payments or listening logs are scored too.
    """
    home = output_path or job_folder(spark, "unlabelled_subscriber_outreach")
    train_subscriber_model(spark, data_dir, os.path.join(home, "model"))
    model, _, _ = load_bundle(spark, os.path.join(home, "model"))
    tables = [read_table(spark, data_dir, t) for t in ("subscriber_labels", "member_profiles", "payment_transactions", "user_logs")]
    unknown = tables[1].where(F.col("msno").isNotNull()).select("msno").distinct().join(tables[0], "msno", "left_anti")
    rows = subscriber_features(unknown.withColumn("is_churn", F.lit(None).cast("int")), *tables[1:])
    scored = model.predict(rows).select("msno", "transaction_count", "log_row_count", P)
    write_table(scored, os.path.join(home, "scores"))
    scored = spark.read.parquet(os.path.join(home, "scores"))
    contacts = max(1, math.floor(budget * scored.count()))
    ranked = expected_value(rank_by_risk(scored, [], key="msno")).withColumn("is_contacted", F.col("risk_rank") <= contacts)
    write_table(ranked.select("msno", "transaction_count", "log_row_count", P, "risk_rank", F.col("expected_value").alias("expected_net_value"), "is_contacted"), os.path.join(home, "contacts"))
    return spark.read.parquet(os.path.join(home, "contacts"))


FROZEN_ON = "2016-11-01"
LEARNED_MONTHS = ("2015-07-01", "2016-09-01")
WATCHED_MONTHS = ("2016-11-01", "2017-02-01")


def _months(first: str, last: str) -> dict[str, str]:
    return {str(d.date()): str(d.date()) for d in pd.date_range(first, last, freq="MS")}


def calibration_monitoring(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Does the churn that a frozen model predicts for music subscribers still match what happens, month by month?

    The model learns from memberships that ended in earlier months and is saved; each later month is scored with the saved one. The
    scored subscribers (``scored``), the model and a reliability curve per month (``reliability``) are written to
    ``output_path``, a fresh folder by default. Every watched month has a row. Without enough subscribers of both
    outcomes to learn from, all that needs a probability is null.
    """
    home = output_path or job_folder(spark, "calibration_monitoring")
    members, payments = read_table(spark, data_dir, "member_profiles"), read_table(spark, data_dir, "payment_transactions")
    learned, watched = _months(*LEARNED_MONTHS), _months(*WATCHED_MONTHS)
    write_table(ending_memberships(members, payments, learned | watched), os.path.join(home, "memberships"))
    rows = spark.read.parquet(os.path.join(home, "memberships"))
    train, test = rows.where(F.col("part").isin(*learned)), rows.where(F.col("part").isin(*watched))
    outcomes = {r.churned: r["count"] for r in train.groupBy("churned").count().collect()}
    if min(outcomes.get(0, 0), outcomes.get(1, 0)) < LEAST_OF_CLASS:
        scored = test.select("part", "msno", "churned", F.lit(None).cast("double").alias(P))
    else:
        numeric = [c for c in rows.columns if c not in ("part", "msno", "expire_date", "churned", "gender")]
        fitted = fit_calibrated(LogisticLearner(), group_folds(train, "msno", "churned", 5, SEED), numeric, ["gender"], "churned", "fold")
        save_bundle(fitted, test.select("part", "msno", "churned"), os.path.join(home, "model"), {"seed": SEED, "frozen_on": FROZEN_ON})
        model, _, _ = load_bundle(spark, os.path.join(home, "model"))
        scored = model.predict(test).select("part", "msno", "churned", P)
    write_table(scored, os.path.join(home, "scored"))
    scored = spark.read.parquet(os.path.join(home, "scored"))
    known = scored.where(F.col(P).isNotNull())
    write_table(M.reliability_curve(known, ["part"], y="churned", p=P), os.path.join(home, "reliability"))

    months = spark.createDataFrame([(m,) for m in watched], "part string")
    counts = scored.groupBy("part").agg(
        F.count(F.lit(1)).alias("subscribers"), F.sum("churned").alias("churners"), F.avg("churned").alias("observed_churn_rate"),
        F.avg(P).alias("mean_probability"), F.avg(F.pow(F.col(P) - F.col("churned"), 2)).alias("brier_score"),
    )
    auc = M.ranking_metrics(known, ["part"], y="churned", p=P).select("part", "roc_auc")
    return months.join(counts, "part", "left").join(auc, "part", "left").select(
        F.col("part").cast("date").alias("snapshot"), F.coalesce("subscribers", F.lit(0)).alias("subscribers"), F.coalesce("churners", F.lit(0)).alias("churners"),
        "observed_churn_rate", "mean_probability", (F.col("mean_probability") - F.col("observed_churn_rate")).alias("calibration_gap"), "brier_score", "roc_auc",
    )
