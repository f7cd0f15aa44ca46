"""Jobs over the telco customer table: loading, profiling, splitting, scoring, explaining."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions import fixed_model as FM
from churnwise.functions.columns import blank_to_null_double, churn_label
from churnwise.operators import clean, explain, features, profile, sampling
from churnwise.operators.drift import column_drift
from churnwise.operators.survival import survival_curve
from churnwise.session import job_folder
from churnwise.sources.requests import unpack_records
from churnwise.sources.tables import read_table, write_table

KEY = "customerID"
# Numeric inputs of the core correlation matrix, with the label.
CORE_COLUMNS = ("tenure", "MonthlyCharges", "TotalCharges", "NumServices", "Churn")


def raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "telco_customers")


def labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw customers with a 0/1 ``churn`` column from the trimmed ``Churn`` text."""
    return raw_customers(spark, data_dir).withColumn("churn", churn_label("Churn"))


def customer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw telco customers with a 0/1 label and numeric total charges; unknown labels fail."""
    return clean.customer_load(raw_customers(spark, data_dir))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The engineered table: key, 32 numeric predictors and the label."""
    return features.customer_features(raw_customers(spark, data_dir))


def feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each predictor of the loaded table with its 1-based position and role."""
    loaded = customer_load(spark, data_dir)
    roles = clean.feature_roles(loaded, "Churn", ids=("customerID", "msno"))
    rows = [(name, i + 1, role) for i, (name, role) in enumerate(roles)]
    return spark.createDataFrame(rows, "column_name string, position int, role string")


def model_ready_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """No nulls, numeric predictors only, exactly 32 predictors in the engineered table."""
    return clean.model_ready_violations(customer_features(spark, data_dir), "Churn", ids=(KEY,), expected_predictors=32)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per customer column before and after cleaning."""
    return profile.missing_profile(raw_customers(spark, data_dir), customer_features(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of churned and retained customers."""
    return profile.class_balance(labelled_customers(spark, data_dir), "churn")


def churn_rate_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per contract type."""
    return profile.rate_by_group(labelled_customers(spark, data_dir), "Contract", "churn")


def tenure_histogram(spark: SparkSession, data_dir: str, bins: int = 24) -> DataFrame:
    """Tenure counts per outcome in equal-width bins over each outcome's own range."""
    h = profile.histogram(labelled_customers(spark, data_dir), "tenure", ["churn"], bins)
    return h.select("churn", "bin", "bin_start", "bin_end", F.col("rows").alias("customers"))


def charge_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of monthly charges per outcome."""
    return profile.box_stats(labelled_customers(spark, data_dir), "MonthlyCharges", ["churn"])


def core_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among tenure, charges, number of services and churn."""
    return profile.correlation_matrix(customer_features(spark, data_dir), list(CORE_COLUMNS))


def top_label_correlations(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """The engineered predictors most correlated with churn."""
    return profile.top_correlations(customer_features(spark, data_dir), "Churn", list(features.CUSTOMER_PREDICTORS), k)


def stratified_holdout(spark: SparkSession, data_dir: str, test_size: float = 0.2) -> DataFrame:
    """Each customer assigned to a class-balanced test holdout or to training."""
    split = sampling.stratified_split(labelled_customers(spark, data_dir).select(KEY, "churn"), KEY, "churn", test_size)
    return split.select(KEY, "churn", "split")


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each customer assigned to one of k class-balanced validation folds."""
    folds = sampling.stratified_folds(labelled_customers(spark, data_dir).select(KEY, "churn"), KEY, "churn", k)
    return folds.select(KEY, "churn", "fold")


def row_sample(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """A repeatable sample of n customers for explanation work."""
    return sampling.sample_n(raw_customers(spark, data_dir).select(KEY), KEY, n).select(KEY, "sample_rank")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balancing weights: rows over twice the class count."""
    return sampling.balanced_weights(labelled_customers(spark, data_dir), "churn")


def baseline_roles(loaded: DataFrame) -> tuple[list[str], list[str]]:
    roles = clean.feature_roles(loaded, "Churn", ids=(KEY, "msno"))
    numeric = [c for c, r in roles if r == "numeric"]
    categorical = [c for c, r in roles if r == "categorical"]
    return numeric, categorical


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's preprocessed feature values in long form (fitted on all rows)."""
    loaded = customer_load(spark, data_dir)
    return features.long_design(loaded, KEY, *baseline_roles(loaded))


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers not held out for testing, all columns unchanged."""
    held = read_table(spark, data_dir, "holdout_predictions").where(F.col("split") == "test").select(KEY)
    return raw_customers(spark, data_dir).join(held, KEY, "left_anti")


def batch_scoring(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Every customer scored by the fixed model: input columns plus probability and 0/1 flag.

    The feature contract is checked first. The scored table is written to ``output_path`` (a fresh job
    folder by default), replacing any earlier one, and the written copy is returned.
    """
    output_path = output_path or job_folder(spark, "batch_scoring")
    write_table(score(raw_customers(spark, data_dir)), output_path)
    return spark.read.parquet(output_path)


def apply_threshold(p: F.Column, threshold: float) -> F.Column:
    """1 when ``p >= threshold`` (a score on the threshold is flagged), else 0."""
    return (p >= F.lit(float(threshold))).cast("int")


def score(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Append ``predicted_churn_probability`` and ``predicted_churn`` (p >= threshold)."""
    df = clean.enforce_contract(df, FM.REQUIRED_COLUMNS)
    p = FM.probability()
    return df.withColumns({
        "predicted_churn_probability": p,
        "predicted_churn": apply_threshold(p, threshold),
    })


def attribution_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive log-odds attribution of each model input for every customer."""
    return explain.linear_attributions(raw_customers(spark, data_dir), KEY)


def attribution_summary(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Model inputs ranked by mean absolute attribution; per-customer rows written alongside."""
    output_dir = output_dir or job_folder(spark, "attribution_summary")
    rows, summary = os.path.join(output_dir, "attribution_rows"), os.path.join(output_dir, "attribution_summary")
    write_table(explain.linear_attributions(raw_customers(spark, data_dir), KEY), rows)
    write_table(explain.attribution_importance(spark.read.parquet(rows)), summary)
    return spark.read.parquet(summary)


def probability_shapley(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Shapley attribution of the model probability against a five-customer background."""
    return explain.probability_shapley(raw_customers(spark, data_dir), KEY)


def dependence_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature value, attribution and colouring feature per customer: dependence-plot data."""
    return explain.dependence_rows(raw_customers(spark, data_dir), key=KEY)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fall in ROC-AUC of the fixed model when one input is shuffled."""
    return explain.permutation_importance(raw_customers(spark, data_dir), churn_label("Churn"), KEY)


def ice_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's probability with tenure forced to each grid value."""
    customers = raw_customers(spark, data_dir)
    grid = explain.tenure_grid(customers, "tenure")
    return explain.ice(customers, "tenure", grid, KEY)


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean probability with tenure or monthly charges forced to each of 18 grid values."""
    return explain.partial_dependence(raw_customers(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Expected revenue of every customer who has not left over the next twelve months.

    It rests on how long customers with the same type of contract stayed. Their survival curves are written to ``output_path``
    (a fresh job folder by default), replacing any earlier ones.
    """
    customers = labelled_customers(spark, data_dir).select(KEY, "Contract", "tenure", "MonthlyCharges", F.col("churn").alias("_left"))
    curve = survival_curve(customers, "Contract", "tenure", "_left")
    output_path = output_path or job_folder(spark, "customer_lifetime_value")
    write_table(curve, output_path)
    ahead = spark.read.parquet(output_path).select("Contract", F.col("month").alias("tenure"), "survival_ahead", "expected_months")
    return customers.where("_left = 0").join(ahead, ["Contract", "tenure"]).select(
        KEY, "Contract", "tenure", "MonthlyCharges", F.col("survival_ahead").alias("survival_12m"), "expected_months",
        (F.col("expected_months") * F.col("MonthlyCharges")).alias("expected_revenue"),
    )


NUMERIC_INPUTS = ("SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges")


def input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the customers in scoring requests differ from the known customers, input by input."""
    known = raw_customers(spark, data_dir)
    inputs = [c for c in known.columns if c not in (KEY, "Churn")]
    incoming = unpack_records(read_table(spark, data_dir, "score_requests").dropDuplicates(["request_id"]))
    sides = [df.withColumn("TotalCharges", blank_to_null_double(F.col("TotalCharges").cast("string"))) for df in (known, incoming)]
    return column_drift(*sides, [c for c in inputs if c in NUMERIC_INPUTS], [c for c in inputs if c not in NUMERIC_INPUTS])
