"""Model training jobs: the calibrated logistic baseline and the benchmark learners.

Fits run on Spark ML over cached training rows; the driver only loops over
folds. Preprocessing, class weights and calibration are always fitted on
training rows, so held-out labels never influence a fit.
"""

from __future__ import annotations

import os
import statistics
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.ml.boosting import BoostedModel
from churnwise.ml.calibrated import design, fit_calibrated, fit_plain, save_bundle
from churnwise.ml.learners import (
    BoostedTreesLearner,
    KernelSvmLearner,
    Learner,
    LogisticLearner,
    RandomForestLearner,
)
from churnwise.ml.mlp import MlpLearner
from churnwise.ml.treeshap import boosted_trees, explain
from churnwise.operators import metrics as M
from churnwise.operators.features import CUSTOMER_PREDICTORS, customer_features
from churnwise.operators.sampling import group_folds, stratified_folds, stratified_split
from churnwise.plans import subscriber as subscriber_jobs
from churnwise.plans import telco
from churnwise.session import job_folder
from churnwise.sources.tables import read_table

KEY = "customerID"
SEED = 42
P = "predicted_churn_probability"


def _assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored customer's split and validation fold (the same for every model)."""
    preds = read_table(spark, data_dir, "holdout_predictions")
    return preds.groupBy(KEY).agg(F.min("split").alias("split"), F.min("fold").alias("fold"))


def engineered_with_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The engineered telco table with each customer's split and fold from the scored candidates."""
    feats = customer_features(telco.raw_customers(spark, data_dir))
    return feats.join(_assignments(spark, data_dir), KEY, "inner")


def logistic_fit(spark: SparkSession, data_dir: str, C: float = 1.0) -> DataFrame:
    """Coefficients of the class-balanced L2 logistic regression on the baseline design matrix."""
    loaded = telco.customer_load(spark, data_dir)
    numeric, categorical = telco.baseline_roles(loaded)
    learner = LogisticLearner(C=C, tol=1e-11)
    prep, model = fit_plain(learner, loaded, numeric, categorical, "Churn")
    rows = [(name, float(c)) for name, c in zip(prep.feature_names, model.coefficients.toArray())]
    rows.append(("(intercept)", float(model.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def _holdout_metrics(scored: DataFrame, label: str, threshold: float = 0.5) -> DataFrame:
    y = F.col(label)
    p = F.col(P)
    base = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sum(y).cast("long").alias("test_churners"),
        F.avg(F.pow(p - y, 2)).alias("brier_score"),
        F.avg(((p >= threshold).cast("int") == y).cast("double")).alias("accuracy"),
    )
    auc = M.ranking_metrics(scored.withColumn("_g", F.lit(1)), ["_g"], y=label, p=P).select("roc_auc")
    return base.crossJoin(auc).select("test_rows", "test_churners", "roc_auc", "brier_score", "accuracy")


def train_baseline(spark: SparkSession, data_dir: str, output_path: str, test_size: float = 0.2, folds: int = 5) -> DataFrame:
    """Train the calibrated, class-balanced logistic baseline and save it with its scored holdout rows, which are returned.

    Holdout: a stratified part by portable hash. Calibration folds: stratified folds of the training rows. Model, predictors,
    threshold, seed and holdout are saved together at ``output_path``, replacing any earlier ones.
    """
    loaded = telco.customer_load(spark, data_dir)
    numeric, categorical = telco.baseline_roles(loaded)
    split = stratified_split(loaded, KEY, "Churn", test_size, SEED)
    train = stratified_folds(split.where(F.col("split") == "train").drop("split"), KEY, "Churn", folds, SEED)
    test = split.where(F.col("split") == "test").drop("split")
    model = fit_calibrated(LogisticLearner(C=1.0), train, numeric, categorical, "Churn", "fold")
    save_bundle(model, model.predict(test), output_path, {"seed": SEED, "test_size": test_size, "calibration_folds": folds})
    return spark.read.parquet(os.path.join(output_path, "holdout"))


def baseline_training(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Train and save the logistic baseline and report the quality of its saved holdout predictions."""
    return _holdout_metrics(train_baseline(spark, data_dir, output_path or job_folder(spark, "baseline_training")), "Churn")


def _given_folds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = engineered_with_folds(spark, data_dir)
    return rows.where(F.col("split") == "oof"), rows.where(F.col("split") == "test")


def fit_on_given_folds(spark: SparkSession, data_dir: str, learner: Learner, output_path: str) -> DataFrame:
    """Fit ``learner`` with five-fold sigmoid calibration on the training customers and score the test customers.

    Training and test customers and the folds come from the scored candidates'
    table; features are the 32 engineered predictors. The model and the scored rows are saved at ``output_path``.
    """
    train, test = _given_folds(spark, data_dir)
    model = fit_calibrated(learner, train, list(CUSTOMER_PREDICTORS), [], "Churn", "fold")
    scored = model.predict(test).select(KEY, F.least(F.greatest(F.col(P), F.lit(0.0)), F.lit(1.0)).alias(P))
    save_bundle(model, scored, output_path, {"seed": SEED})
    return spark.read.parquet(os.path.join(output_path, "holdout"))


def rbf_svm_fit(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Class-balanced RBF-kernel SVM with sigmoid calibration; held-out customers scored."""
    return fit_on_given_folds(spark, data_dir, KernelSvmLearner(C=300.0, gamma=0.01), output_path or job_folder(spark, "rbf_svm_fit"))


def random_forest_fit(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Class-balanced random forest with sigmoid calibration; held-out customers scored."""
    return fit_on_given_folds(spark, data_dir, RandomForestLearner(num_trees=300, max_depth=8, min_rows=5), output_path or job_folder(spark, "random_forest_fit"))


def boosted_trees_fit(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Gradient-boosted trees with sigmoid calibration; held-out customers scored."""
    return fit_on_given_folds(spark, data_dir, BoostedTreesLearner(num_trees=200, step=0.05, max_depth=3, min_rows=5), output_path or job_folder(spark, "boosted_trees_fit"))


def mlp_fit(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """ReLU network with early stopping and sigmoid calibration; held-out customers scored."""
    learner = MlpLearner(hidden=(128,), alpha=1e-4, learning_rate=1e-3)
    return fit_on_given_folds(spark, data_dir, learner, output_path or job_folder(spark, "mlp_fit"))


def sigmoid_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrated (mean of five sigmoid-calibrated fold models) and uncalibrated test probabilities."""
    loaded = telco.customer_load(spark, data_dir)
    numeric, categorical = telco.baseline_roles(loaded)
    rows = loaded.join(_assignments(spark, data_dir), KEY, "inner")
    train, test = rows.where(F.col("split") == "oof"), rows.where(F.col("split") == "test")
    learner = LogisticLearner(C=1.0)
    calibrated = fit_calibrated(learner, train, numeric, categorical, "Churn", "fold")
    prep, plain = fit_plain(learner, train, numeric, categorical, "Churn")
    scored = calibrated.predict(test, "calibrated_probability")
    scored = learner.probability(plain, design(scored, prep, None, keep=[KEY, "calibrated_probability"]), "uncalibrated_probability")
    return scored.select(KEY, "calibrated_probability", "uncalibrated_probability")


def out_of_fold_scores(spark: SparkSession, data_dir: str, inner_folds: int = 5, parallelism: int = 3) -> DataFrame:
    """Each training customer scored by a calibrated baseline refitted without its fold.

    The outer folds are independent fits and run concurrently; each is itself
    a five-fold calibrated baseline on the other folds' customers.
    """
    loaded = telco.customer_load(spark, data_dir)
    numeric, categorical = telco.baseline_roles(loaded)
    rows = loaded.join(_assignments(spark, data_dir), KEY, "inner").where(F.col("split") == "oof")
    rows = rows.cache()
    folds = sorted(r[0] for r in rows.select("fold").distinct().collect())

    def score_fold(f):
        fit_rows = rows.where(F.col("fold") != f).drop("fold")
        fit_rows = stratified_folds(fit_rows, KEY, "Churn", inner_folds, SEED, tag="calibration").withColumnRenamed("fold", "_inner")
        model = fit_calibrated(LogisticLearner(C=1.0), fit_rows, numeric, categorical, "Churn", "_inner")
        held = model.predict(rows.where(F.col("fold") == f), "oof_probability")
        return held.select(KEY, "fold", "oof_probability")

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        parts = list(pool.map(score_fold, folds))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def train_subscriber_model(spark: SparkSession, data_dir: str, output_path: str, features_path: str | None = None) -> DataFrame:
    """Train the calibrated logistic baseline on subscriber features and save it with its scored holdout rows, which are returned.

    The feature table is first written to ``features_path`` (a fresh folder by default). All rows of a subscriber share a calibration fold.
    """
    feats = subscriber_jobs.subscriber_features(spark, data_dir, output_path=features_path)
    numeric = [c for c in feats.columns if c not in ("msno", "Churn", "gender")]
    split = stratified_split(feats, "msno", "Churn", 0.2, SEED)
    train = group_folds(split.where(F.col("split") == "train").drop("split"), "msno", "Churn", 5, SEED)
    test = split.where(F.col("split") == "test").drop("split")
    model = fit_calibrated(LogisticLearner(C=1.0), train, numeric, ["gender"], "Churn", "fold")
    save_bundle(model, model.predict(test).select("msno", "Churn", P), output_path, {"seed": SEED})
    return spark.read.parquet(os.path.join(output_path, "holdout"))


def subscriber_model_training(spark: SparkSession, data_dir: str, output_path: str | None = None,
                              features_path: str | None = None) -> DataFrame:
    """Calibrated logistic baseline on subscriber features; per-class report over the saved holdout.

    Model and holdout rows are saved together at ``output_path``, a fresh folder by default.
    """
    home = output_path or job_folder(spark, "subscriber_model_training")
    scored = train_subscriber_model(spark, data_dir, home, features_path)
    report = M.classification_report(scored.withColumn("_g", F.lit(1)), 0.5, ["_g"], y="Churn", p=P)
    return report.select("label", "precision", "recall", "f1", "support")


BENCHMARK_LEARNERS = (
    LogisticLearner(C=1.0),
    KernelSvmLearner(C=300.0, gamma=0.01),
    RandomForestLearner(num_trees=300, max_depth=8, min_rows=5),
    BoostedTreesLearner(num_trees=200, step=0.05, max_depth=3, min_rows=5),
    MlpLearner(hidden=(128,), alpha=1e-4, learning_rate=1e-3),
)


def _settings(learner: Learner) -> dict[str, str]:
    return {k: str(v) for k, v in learner.__dict__.items() if k not in ("name", "params", "dim") and isinstance(v, (int, float, str, bool, tuple))}


def model_benchmark(spark: SparkSession, data_dir: str, threshold: float = 0.30, repeats: int = 400,
                    parallel_models: int = 5) -> DataFrame:
    """Calibrate and compare the five learners on the engineered telco table; one row per model.

    A stratified 20% holdout is scored by every model. Validation average
    precision (mean and population deviation) comes from each calibration
    fold's held-out rows, so test rows play no part in picking the champion.
    Test metrics are at the campaign threshold, with bootstrap deviations.
    """
    feats = customer_features(telco.raw_customers(spark, data_dir))
    split = stratified_split(feats, KEY, "Churn", 0.2, SEED)
    train = stratified_folds(split.where(F.col("split") == "train").drop("split"), KEY, "Churn", 5, SEED).cache()
    test = split.where(F.col("split") == "test").drop("split").cache()

    def run(learner):
        model = fit_calibrated(learner, train, list(CUSTOMER_PREDICTORS), [], "Churn", "fold")
        scored = model.predict(test).select(F.lit(learner.name).alias("model_name"), KEY, F.col("Churn").alias("actual_churn"), P)
        return learner, model, scored.cache()

    with ThreadPoolExecutor(max_workers=parallel_models) as pool:
        results = list(pool.map(run, BENCHMARK_LEARNERS))
    summary_rows = []
    for learner, model, _ in results:
        aps = [v for v in model.fold_average_precision.values() if v is not None]
        summary_rows.append((learner.name, statistics.fmean(aps), statistics.pstdev(aps), _settings(learner)))
    summary = spark.createDataFrame(summary_rows, "model_name string, validation_pr_auc_mean double, validation_pr_auc_std double, best_parameters map<string,string>")
    scored = results[0][2]
    for _, _, s in results[1:]:
        scored = scored.unionByName(s)
    quality = M.evaluate(scored, threshold, ["model_name"]).select(
        "model_name", F.col("roc_auc").alias("test_roc_auc"), F.col("average_precision").alias("test_pr_auc"),
        F.col("brier_score").alias("test_brier"), F.col("log_loss").alias("test_log_loss"), "accuracy",
        "balanced_accuracy", "precision", "recall", "f1", "flagged_rate",
    )
    spread = M.bootstrap_std(scored, ["model_name"], repeats=repeats).select(
        "model_name", F.col("roc_auc_std").alias("test_roc_auc_std"), F.col("average_precision_std").alias("test_pr_auc_std"),
        F.col("brier_score_std").alias("test_brier_std"),
    )
    board = summary.join(quality, "model_name").join(spread, "model_name")
    w = Window.orderBy(F.col("validation_pr_auc_mean").desc(), F.col("model_name").asc())
    # One row per model: a single-partition window over five rows.
    board = board.withColumn("rank", F.row_number().over(w).cast("int")).withColumn("is_champion", F.col("rank") == 1)
    return board.withColumn("threshold", F.lit(float(threshold)))


def tree_attribution(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Path-dependent Shapley attributions (log-odds) of the fitted boosted trees for every customer.

    The model is fitted on a stratified 80% of customers and explains all of
    them; a customer's attributions plus ``base_value`` equal its log-odds.
    The fitted model is saved under ``output_path`` (or a fresh job folder).
    """
    feats = customer_features(telco.raw_customers(spark, data_dir))
    split = stratified_split(feats, KEY, "Churn", 0.2, SEED)
    train = split.where(F.col("split") == "train")
    learner = BoostedTreesLearner(num_trees=200, step=0.05, max_depth=3, min_rows=5)
    prep, model = fit_plain(learner, train, list(CUSTOMER_PREDICTORS), [], "Churn")
    folder = os.path.join(output_path or job_folder(spark, "tree_attribution"), "model")
    model.save_to(spark, folder)
    trees = boosted_trees(BoostedModel.load_from(spark, folder))
    rows = feats.select(KEY, F.array(*prep.feature_columns()).alias("x"))
    return explain(rows, trees, [n[len("num__"):] for n in prep.feature_names], KEY)


SEARCH_FAMILIES = ("logistic_regression", "rbf_svm", "random_forest", "boosted_trees", "neural_network")


def hyperparameter_search(spark: SparkSession, data_dir: str, n_iter: int = 20, families=SEARCH_FAMILIES,
                          parallelism: int = 4) -> DataFrame:
    """Random search per model family over the training customers' five given folds.

    Each family draws ``n_iter`` settings (seed 42); every setting is fitted on
    four folds and scored by average precision on the fifth, for all folds.
    """
    from churnwise.ml.search import random_search

    train, _ = _given_folds(spark, data_dir)
    parts = [random_search(spark, train, list(CUSTOMER_PREDICTORS), [], "Churn", "fold", f, n_iter, SEED, parallelism)
             for f in families]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
