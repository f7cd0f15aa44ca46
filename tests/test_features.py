"""Telco cleaning and feature engineering edge cases."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from churnwise.functions.columns import churn_label
from churnwise.operators import features as FE
from churnwise.operators.ordering import exact_quantiles
from churnwise.plans import telco


def test_label_mapping(spark):
    ok = spark.createDataFrame([(" Yes ",), ("No",), ("1",), ("0 ",)], "Churn string")
    assert [r[0] for r in ok.select(churn_label("Churn")).collect()] == [1, 0, 1, 0]
    for bad in ("yes", "1.0", None):
        df = spark.createDataFrame([(bad,)], "Churn string")
        with pytest.raises(Exception):
            df.select(churn_label("Churn")).collect()


def test_tenure_bins(spark):
    df = spark.createDataFrame([(t,) for t in (0, 6, 7, 12, 36, 37)], "tenure int")
    assert [r[0] for r in df.select(FE.bin_right_closed("tenure", FE.TENURE_EDGES)).collect()] == [0, 0, 1, 1, 3, 4]


def test_median_and_quantile(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    assert FE.impute_median(df, ["x"])["x"] == 2.5
    flags = FE.above_quantile(df, "x", 0.75, "hi").orderBy("x").collect()
    assert [r["hi"] for r in flags] == [0, 0, 0, 1]


def test_unseen_level_is_all_zeros(spark):
    train = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("b", None)], "c string, x double")
    prep = FE.fit_preprocessor(train, ["x"], ["c"])
    assert prep.feature_names == ["num__x", "cat__c_a", "cat__c_b"]
    row = prep.transform(spark.createDataFrame([("z", 1.5)], "c string, x double")).first()
    assert (row["cat__c_a"], row["cat__c_b"]) == (0.0, 0.0)
    filled = prep.transform(spark.createDataFrame([(None, None)], "c string, x double")).first()
    assert filled["cat__c_b"] == 1.0 and filled["num__x"] == pytest.approx((1.5 - 1.5) / 0.408248290463863)


def test_customer_features_has_32_numeric_predictors(spark, sf0001):
    df = telco.customer_features(spark, sf0001)
    predictors = [c for c in df.columns if c not in ("customerID", "Churn")]
    assert len(predictors) == 32
    check = {r["check"]: r["passed"] for r in telco.model_ready_check(spark, sf0001).collect()}
    assert check == {"null_cells": True, "non_numeric_predictors": True, "predictor_count": True}


def test_unknown_category_fails(spark):
    df = spark.createDataFrame([("Maybe",)], "Partner string")
    with pytest.raises(PySparkException, match="Maybe"):
        FE.encode_yes_no(df, ["Partner"]).collect()


def test_scoring_contract_names_missing_columns(spark):
    df = spark.createDataFrame([(1, 2.0)], "tenure int, MonthlyCharges double")
    with pytest.raises(ValueError, match="Contract, InternetService"):
        telco.score(df)


def test_split_and_folds_are_balanced(spark, sf001):
    split = telco.stratified_holdout(spark, sf001)
    n = split.count()
    test = split.where(F.col("split") == "test").count()
    assert test == -(-n * 2 // 10)
    folds = telco.stratified_folds(spark, sf001).groupBy("churn", "fold").count().collect()
    for churn in (0, 1):
        sizes = [r["count"] for r in folds if r["churn"] == churn]
        assert max(sizes) - min(sizes) <= 1



def test_a_column_may_have_any_number_of_levels(spark):
    from churnwise.operators.features import long_design

    rows = [(f"k{i}", float(i % 7), None if i == 5 else f"v{i // 2:04}", None) for i in range(3000)]
    df = spark.createDataFrame(rows, "key string, x double, wide string, nothing string").repartition(3)
    found = long_design(df, "key", ["x"], ["wide", "nothing"])
    assert found.count() == 3000 * 1501
    ones = {r.key: (r.feature, r.feature_index) for r in found.where("value = 1 AND feature LIKE 'cat%'").collect()}
    assert ones == {k: (f"cat__wide_{v or 'v0000'}", 1 + int((v or "v0000")[1:])) for k, _, v, _ in rows}


def test_quantiles_are_counted_without_sorting_rows(spark):
    rows = spark.range(1_000).selectExpr("id % 3 AS g", "CAST(id % 50 AS double) AS v")
    plan = exact_quantiles(rows, ["g"], "v", [0.25, 0.5])._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan
