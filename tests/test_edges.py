"""Jobs on tables stored as folders, and on tables that lack a category or a model's held-out rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from churnwise.operators.features import customer_features
from churnwise.plans import decisions, streams, telco


def test_stream_reads_a_folder_of_part_files(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/score_requests.parquet").repartition(3).write.parquet(f"{tmp_path}/score_requests.parquet")
    found = streams.request_scoring_stream(spark, str(tmp_path)).count()
    assert found == streams.request_scoring_stream(spark, sf0001).count() > 0


def test_card_payers_are_marked_when_nobody_pays_by_transfer(spark, sf0001):
    customers = telco.customer_load(spark, sf0001).where("PaymentMethod != 'Bank transfer (automatic)'")
    cards = customers.where("PaymentMethod = 'Credit card (automatic)'").count()
    assert customer_features(customers).agg(F.sum("`PaymentMethod_Credit card (automatic)`")).first()[0] == cards > 0


def test_policy_keeps_a_model_without_test_rows(spark, sf0001, tmp_path):
    scores = spark.read.parquet(f"{sf0001}/holdout_predictions.parquet")
    scores.where("model_name != 'rbf_svm' or split = 'oof'").write.parquet(f"{tmp_path}/holdout_predictions.parquet")
    policy = {r.model_name: r for r in decisions.threshold_policy(spark, str(tmp_path)).collect()}
    assert len(policy) == 5 and policy["rbf_svm"].precision == 0
