"""Operators without reference SQL, checked against brute-force calculations."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from churnwise.operators import metrics as M
from churnwise.plans import evaluation, reports


def conditional_expectation(t, x, subset):
    def go(n):
        if t.feature[n] < 0:
            return t.value[n]
        f = t.feature[n]
        if f in subset:
            return go(t.left[n] if x[f] <= t.threshold[n] else t.right[n])
        return (t.cover[t.left[n]] * go(t.left[n]) + t.cover[t.right[n]] * go(t.right[n])) / t.cover[n]
    return go(0)


def test_bootstrap_std_close_to_resampling(spark):
    rng = random.Random(4)
    rows = []
    for i in range(400):
        y = 1 if rng.random() < 0.3 else 0
        rows.append(("m", f"c{i}", min(1.0, max(0.0, 0.35 * y + rng.random() * 0.65)), y))
    df = spark.createDataFrame(rows, "g string, customerID string, predicted_churn_probability double, actual_churn int")
    got = M.bootstrap_std(df, ["g"], repeats=400).first()
    p = np.array([r[2] for r in rows])
    y = np.array([r[3] for r in rows])
    gen = np.random.default_rng(0)
    aucs, briers = [], []
    for _ in range(2000):
        idx = gen.integers(0, len(y), len(y))
        pp, yy = p[idx], y[idx]
        pos, neg = pp[yy == 1], pp[yy == 0]
        greater = (pos[:, None] > neg[None, :]).mean() + 0.5 * (pos[:, None] == neg[None, :]).mean()
        aucs.append(greater)
        briers.append(np.mean((pp - yy) ** 2))
    assert got["roc_auc_std"] == pytest.approx(np.std(aucs, ddof=1), rel=0.2)
    assert got["brier_score_std"] == pytest.approx(np.std(briers, ddof=1), rel=0.2)


def test_evaluation_report_carries_the_champion_curves(spark, sf001):
    report = reports.evaluation_report(spark, sf001).cache()
    champion = evaluation.champion_selection(spark, sf001).where("is_champion").first()["model_name"]
    roc = report.where(F.col("chart") == "roc").select("series", "x", "y").collect()
    assert {r["series"] for r in roc} == {champion}
    test = evaluation.test_rows(spark, sf001).where(F.col("model_name") == champion)
    expected = M.roc_curve(test, ["model_name"]).count()
    assert len(roc) == expected
    charts = {r["chart"] for r in report.select("chart").distinct().collect()}
    assert charts == {"class_balance", "label_correlation", "log_loss", "confusion", "roc", "precision_recall", "reliability"}
    shares = [r["y"] for r in report.where(F.col("chart") == "class_balance").collect()]
    assert sum(shares) == pytest.approx(1.0)


def test_decision_report_budget_rows(spark, sf001):
    report = reports.decision_report(spark, sf001)
    budgets = report.where(F.col("chart") == "budget_curve").collect()
    assert len(budgets) == 80
    tiers = report.where(F.col("chart") == "risk_tiers").collect()
    assert len(tiers) == 3


def test_bootstrap_does_not_depend_on_the_slices(spark):
    rng = random.Random(6)
    rows = [(g, rng.choice([rng.random(), 0.5]), int(rng.random() < 0.4)) for g in (None, "a", "b") for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, predicted_churn_probability double, actual_churn int")
    found, before = [], spark.conf.get("spark.sql.shuffle.partitions")
    for partitions in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        found.append({r["g"]: r[1:] for r in M.bootstrap_std(df, ["g"], repeats=50).collect()})
    spark.conf.set("spark.sql.shuffle.partitions", before)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert found[0].keys() == found[1].keys() == {None, "a", "b"}
    assert all(found[0][g] == pytest.approx(found[1][g]) for g in found[0])


def test_bootstrap_of_average_precision(spark):
    rng = np.random.default_rng(7)
    y = (rng.random(500) < 0.3).astype(int)
    p = np.round(np.clip(0.3 * y + 0.7 * rng.random(500), 0, 1), 2)
    df = spark.createDataFrame([("m", float(a), int(b)) for a, b in zip(p, y)], "g string, predicted_churn_probability double, actual_churn int")

    def average_precision(pp, yy):
        scores, total = np.unique(pp)[::-1], 0.0
        for s in scores:
            total += (yy[pp == s].sum() / yy.sum()) * yy[pp >= s].mean()
        return total

    draws = [rng.integers(0, 500, 500) for _ in range(1000)]
    wanted = np.std([average_precision(p[i], y[i]) for i in draws], ddof=1)
    assert M.bootstrap_std(df, ["g"]).first()["average_precision_std"] == pytest.approx(wanted, rel=0.15)


def test_bootstrap_with_heavy_ties(spark):
    rng = random.Random(8)
    rows = []
    for i in range(1500):
        y = 1 if rng.random() < 0.3 else 0
        level = min(8, max(0, int(rng.gauss(5 if y else 3, 2))))
        rows.append(("m", f"c{i}", (level + 1) / 10, y))
    df = spark.createDataFrame(rows, "g string, customerID string, predicted_churn_probability double, actual_churn int")
    got = M.bootstrap_std(df, ["g"], repeats=400).first()
    p = np.array([r[2] for r in rows])
    y = np.array([r[3] for r in rows])
    gen = np.random.default_rng(1)
    aucs = []
    for _ in range(1000):
        idx = gen.integers(0, len(y), len(y))
        pp, yy = p[idx], y[idx]
        pos, neg = pp[yy == 1], pp[yy == 0]
        aucs.append((pos[:, None] > neg[None, :]).mean() + 0.5 * (pos[:, None] == neg[None, :]).mean())
    assert got["roc_auc_std"] == pytest.approx(np.std(aucs, ddof=1), rel=0.2)


def test_permutation_repeats_and_merged_reliability_edges(spark, sf001):
    from churnwise.functions.columns import churn_label
    from churnwise.operators import explain
    from churnwise.plans import telco

    raw = telco.raw_customers(spark, sf001)
    once = {r["feature"]: r for r in explain.permutation_importance(raw, churn_label("Churn")).collect()}
    twice = {r["feature"]: r for r in explain.permutation_importance(raw, churn_label("Churn"), repeats=3).collect()}
    assert once.keys() == twice.keys() and all(r["importance_std"] == 0.0 for r in once.values())
    assert all(r["importance_std"] >= 0.0 for r in twice.values())
    # Many made-up rows tie at the lowest score, so several quantile edges coincide.
    rows = [("m", f"c{i}", 0.05 if i < 60 else i / 100, int(i % 3 == 0)) for i in range(100)]
    df = spark.createDataFrame(rows, "g string, customerID string, predicted_churn_probability double, actual_churn int")
    plain = M.reliability_curve(df, ["g"]).count()
    merged = M.reliability_curve(df, ["g"], merge_duplicates=True).collect()
    assert sum(r["rows"] for r in merged) == 100 and len(merged) <= plain
