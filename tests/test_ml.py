"""Fitted operators: optimality of the logistic and sigmoid fits, calibration, bundles."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from churnwise.ml.calibrated import cached_design, design, fit_calibrated, fit_plain, load_bundle, save_bundle
from churnwise.ml.learners import KernelSvmLearner, LogisticLearner
from churnwise.operators import metrics as M


def planted(spark, n=600, seed=1):
    """Rows with a planted signal: churn is likelier with high x1 and low x2."""
    rng = np.random.default_rng(seed)
    x1, x2 = rng.normal(size=n), rng.normal(size=n)
    cat = rng.choice(["a", "b", "c"], size=n)
    z = -1.0 + 1.5 * x1 - 1.0 * x2 + (cat == "c") * 0.8
    y = (rng.random(n) < 1 / (1 + np.exp(-z))).astype(int)
    rows = [(f"k{i}", float(x1[i]), float(x2[i]), str(cat[i]), int(y[i]), int(i % 5) + 1) for i in range(n)]
    return spark.createDataFrame(rows, "key string, x1 double, x2 double, cat string, y int, fold int")


def newton_logistic(X, y, w, lam):
    """Minimise sum(w * logloss) + lam / 2 * |beta|^2 (intercept unpenalised) by Newton's method."""
    Xa = np.hstack([X, np.ones((len(y), 1))])
    beta = np.zeros(Xa.shape[1])
    pen = np.full(Xa.shape[1], lam)
    pen[-1] = 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-Xa @ beta))
        g = Xa.T @ (w * (p - y)) + pen * beta
        H = (Xa * (w * p * (1 - p))[:, None]).T @ Xa + np.diag(pen)
        beta -= np.linalg.solve(H, g)
    return beta


def test_logistic_reaches_the_optimum(spark):
    df = planted(spark)
    learner = LogisticLearner(C=1.0, tol=1e-11)
    prep, model = fit_plain(learner, df, ["x1", "x2"], ["cat"], "y")
    d = design(df, prep, "y", weighted=True).collect()
    X = np.array([r["features"].toArray() for r in d])
    y = np.array([r["label"] for r in d])
    w = np.array([r["weight"] for r in d])
    beta = newton_logistic(X, y, w, 1.0)
    got = np.append(model.coefficients.toArray(), model.intercept)
    assert np.allclose(got, beta, atol=1e-4, rtol=1e-4)


def test_calibrated_model_beats_chance_and_round_trips(spark, tmp_path):
    df = planted(spark, n=800)
    train, test = df.where(F.col("fold") != 5), df.where(F.col("fold") == 5)
    train = train.withColumn("fold", (F.col("fold") % 4) + 1)
    model = fit_calibrated(LogisticLearner(), train, ["x1", "x2"], ["cat"], "y", "fold")
    scored = model.predict(test).select("key", "y", "predicted_churn_probability").withColumn("g", F.lit(1))
    auc = M.ranking_metrics(scored, ["g"], y="y").first()["roc_auc"]
    assert auc > 0.75
    path = str(tmp_path / "bundle")
    save_bundle(model, scored, path, {"seed": 42})
    loaded, holdout, meta = load_bundle(spark, path)
    again = {r["key"]: r["predicted_churn_probability"] for r in loaded.predict(test).collect()}
    first = {r["key"]: r["predicted_churn_probability"] for r in scored.collect()}
    assert again.keys() == first.keys()
    assert all(again[k] == pytest.approx(first[k], abs=1e-12) for k in first)
    assert meta["seed"] == 42 and holdout.count() == scored.count()


def test_holdout_labels_do_not_change_fit(spark):
    df = planted(spark, n=500)
    train = df.where(F.col("fold") != 5).withColumn("fold", (F.col("fold") % 4) + 1)
    test = df.where(F.col("fold") == 5)
    flipped = test.withColumn("y", 1 - F.col("y"))
    a = fit_calibrated(LogisticLearner(), train, ["x1", "x2"], ["cat"], "y", "fold").predict(test)
    b = fit_calibrated(LogisticLearner(), train, ["x1", "x2"], ["cat"], "y", "fold").predict(flipped)
    pa = sorted(r["predicted_churn_probability"] for r in a.collect())
    pb = sorted(r["predicted_churn_probability"] for r in b.collect())
    assert np.allclose(pa, pb)


def test_random_search_ranks_by_mean_fold_precision(spark):
    from churnwise.ml.search import random_search, sample_settings

    df = planted(spark, n=400)
    out = random_search(spark, df, ["x1", "x2"], ["cat"], "y", "fold", "logistic_regression", n_iter=3).collect()
    assert len(out) == 3
    best = max(out, key=lambda r: r["mean_average_precision"])
    assert best["rank"] == 1 and all(0 <= r["std_average_precision"] < 0.3 for r in out)
    assert sample_settings("random_forest", 5) == sample_settings("random_forest", 5)
    assert all(s["max_depth"] <= 30 for s in sample_settings("random_forest", 50))


def test_training_rows_are_spread_evenly(spark):
    """A table read as one partition, as a small file is."""
    rows = spark.range(10_000).selectExpr("id", "array(id / 10000D, 1D) AS x", "CAST(id % 2 AS double) AS label").coalesce(1)
    sizes = [r["count"] for r in cached_design(rows, 10_000, 2_500).groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 4 and max(sizes) < 3_000


def test_few_training_rows_are_still_computed_in_several_tasks(spark):
    rows = spark.range(0, 1_000, 1, 8).withColumn("task", F.spark_partition_id())
    packed = cached_design(rows, 1_000, 2_500)
    assert packed.rdd.getNumPartitions() == 1 and packed.select("task").distinct().count() == 8


def test_kernel_svm_scores_without_passing_mapped_rows_on(spark):
    rng = np.random.default_rng(6)
    x = rng.uniform(-1, 1, (1_500, 2))
    y = (x ** 2).sum(axis=1) < 0.6
    rows = spark.createDataFrame([(a.tolist(), float(b), 1.0) for a, b in zip(x, y)], "x array<double>, label double, weight double")
    rows = rows.withColumn("features", array_to_vector("x")).coalesce(1).cache()
    learner = KernelSvmLearner(gamma=1.0, components=50, max_iter=30)
    model = learner.fit(learner.prepare(rows))
    scored = learner.score(model, learner.prepare(rows), "margin")
    found = scored.collect()
    assert np.mean([(r["margin"] > 0) == r["label"] for r in found]) > 0.95
    assert len(found[0]["features"]) == 2
