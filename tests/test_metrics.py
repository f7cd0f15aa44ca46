"""Evaluation and retention operators against brute-force calculations."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from churnwise.operators import metrics as M
from churnwise.operators import retention as R
from churnwise.operators.ordering import ranked


def scored(spark, rows):
    return spark.createDataFrame(rows, "g string, customerID string, predicted_churn_probability double, actual_churn int")


def brute_auc_ap(ps, ys):
    pos = [p for p, y in zip(ps, ys) if y == 1]
    neg = [p for p, y in zip(ps, ys) if y == 0]
    auc = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg)) / (len(pos) * len(neg))
    ap, prev = 0.0, 0.0
    for t in sorted(set(ps), reverse=True):
        flagged = [y for p, y in zip(ps, ys) if p >= t]
        recall = sum(flagged) / len(pos)
        ap += (recall - prev) * sum(flagged) / len(flagged)
        prev = recall
    return auc, ap


def test_small_ranking_case(spark):
    df = scored(spark, [("m", str(i), p, y) for i, (p, y) in enumerate([(0.1, 0), (0.2, 1), (0.3, 0), (0.9, 1)])])
    r = M.ranking_metrics(df, ["g"]).first()
    assert r["roc_auc"] == pytest.approx(0.75)
    assert r["average_precision"] == pytest.approx(0.8333333333)


def test_ranking_metrics_with_ties_match_brute_force(spark):
    rng = random.Random(7)
    rows = [("m", f"c{i}", rng.choice([0.1, 0.2, 0.3, 0.35, 0.5, 0.9]), rng.randint(0, 1)) for i in range(300)]
    r = M.ranking_metrics(scored(spark, rows), ["g"]).first()
    auc, ap = brute_auc_ap([x[2] for x in rows], [x[3] for x in rows])
    assert r["roc_auc"] == pytest.approx(auc)
    assert r["average_precision"] == pytest.approx(ap)


def test_one_class_gives_null_auc(spark):
    r = M.ranking_metrics(scored(spark, [("m", "a", 0.2, 0), ("m", "b", 0.4, 0)]), ["g"]).first()
    assert r["roc_auc"] is None and r["average_precision"] is None


def test_ranked_range_path_equals_window_path(spark):
    rng = random.Random(3)
    # A third of the rows share one score: the hot tie must still be ranked exactly.
    rows = [("m" if i % 4 else "n", f"c{i:04d}", 0.5 if i % 3 == 0 else rng.random(), 0) for i in range(2000)]
    df = scored(spark, rows)
    order = [F.col("predicted_churn_probability").desc(), F.col("customerID").asc()]
    run = {"cum": F.col("predicted_churn_probability")}
    tot = {"tot": F.col("predicted_churn_probability")}
    small = ranked(df, ["g"], order, "rk", run, max_rows_per_task=10**9, totals=tot).collect()
    split = ranked(df, ["g"], order, "rk", run, max_rows_per_task=150, totals=tot).collect()
    a = {r["customerID"]: (r["rk"], round(r["cum"], 9), round(r["tot"], 9)) for r in small}
    b = {r["customerID"]: (r["rk"], round(r["cum"], 9), round(r["tot"], 9)) for r in split}
    assert a == b


def test_threshold_sweep_matches_direct_counts(spark):
    rng = random.Random(11)
    grid_values = [i / 100 for i in range(0, 101)]
    rows = [("m", f"c{i}", rng.choice(grid_values + [rng.random()]), rng.randint(0, 1)) for i in range(400)]
    sweep = {round(r["threshold"], 2): r for r in M.threshold_sweep(scored(spark, rows), ["g"]).collect()}
    assert len(sweep) == 91
    for i in (5, 29, 30, 57, 95):
        t = i / 100
        tp = sum(1 for _, _, p, y in rows if p >= t and y == 1)
        fp = sum(1 for _, _, p, y in rows if p >= t and y == 0)
        fn = sum(1 for _, _, p, y in rows if p < t and y == 1)
        assert sweep[t]["recall"] == pytest.approx(tp / (tp + fn))
        assert sweep[t]["precision"] == pytest.approx(tp / (tp + fp) if tp + fp else 0.0)


@pytest.mark.parametrize("tp,fp,fn,tn,acc,bal,prec,rec,f1", [
    (142, 49, 232, 986, 0.800568, 0.666168, 0.743455, 0.379679, 0.502655),
    (135, 51, 239, 984, 0.794180, 0.655844, 0.725806, 0.360963, 0.482143),
    (158, 67, 216, 968, 0.799148, 0.678863, 0.702222, 0.422460, 0.527546),
    (143, 58, 231, 977, 0.794890, 0.663157, 0.711443, 0.382353, 0.497391),
    (143, 61, 231, 974, 0.792761, 0.661708, 0.700980, 0.382353, 0.494810),
])
def test_published_confusion_matrices(spark, tp, fp, fn, tn, acc, bal, prec, rec, f1):
    df = spark.createDataFrame([(tn, fp, fn, tp)], "tn long, fp long, fn long, tp long")
    rates = M.rates_from_counts(F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp"))
    r = df.select(*[rates[k].alias(k) for k in ("accuracy", "balanced_accuracy", "precision", "recall", "f1")]).first()
    assert [round(r[k], 6) for k in ("accuracy", "balanced_accuracy", "precision", "recall", "f1")] == [acc, bal, prec, rec, f1]


def test_budget_sizes(spark):
    df = spark.createDataFrame([(3, 0.2), (1409, 0.2), (100, 0.29)], "n long, b double")
    assert [r[0] for r in df.select(R.budget_k(F.col("n"), F.col("b"))).collect()] == [1, 281, 28]


def test_tier_edges(spark):
    df = scored(spark, [("m", "a", 0.30, 0), ("m", "b", 0.50, 1), ("m", "c", 0.2999, 0)])
    got = {r["tier"]: r["customers"] for r in R.risk_tiers(df, ["g"]).collect()}
    assert got == {"Immediate intervention": 1, "Nurture sequence": 1, "Monitor": 1}


def test_contact_list_and_campaign(spark):
    rows = [("m", f"c{i}", p, 0) for i, p in enumerate([0.9, 0.8, 0.8, 0.1, 0.05])]
    listed = R.contact_list(scored(spark, rows), ["g"], 0.2).collect()
    assert [(r["customerID"], r["risk_rank"]) for r in listed] == [("c0", 1)]
    value = R.campaign_value(scored(spark, rows), ["g"], 0.4).first()
    assert value["targeted"] == 2 and value["expected_net_value"] == pytest.approx(1.7 * 0.25 * 200 - 10)


def test_bootstrap_close_to_resampling_spread(spark):
    rng = random.Random(5)
    rows = [("m", f"c{i}", rng.random(), 1 if rng.random() < 0.3 else 0) for i in range(500)]
    rows = [(g, c, min(1.0, p * 0.6 + 0.4 * y), y) for g, c, p, y in rows]
    r = M.bootstrap_std(scored(spark, rows), ["g"], repeats=200).first()
    assert 150 <= r["resamples_used"] <= 200
    assert 0.005 < r["roc_auc_std"] < 0.05 and 0.001 < r["brier_score_std"] < 0.05


def test_exact_quantiles_match_sorted_values(spark):
    """With heavy ties, values that single precision can't tell apart, odd numbers and a null group."""
    import numpy as np

    from churnwise.operators.ordering import exact_quantiles

    rng = np.random.default_rng(3)
    groups = {
        "ties": np.repeat([0.1, 0.30000000000000004, 5.0], [700, 2, 298]), "close": 1e6 + rng.random(501) * 1e-4, "one": np.array([-2.5]),
        None: np.concatenate([rng.normal(size=300), [0.0, -0.0, 1e300, -1e300, 1e-320]]), "two": np.array([1.0, 2.0]),
    }
    rows = [(g, float(x)) for g, values in groups.items() for x in values] + [("ties", None), ("none", None)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(7)
    qs = [0.0, 0.1, 0.25, 0.5, 0.7, 0.75, 0.9, 1.0]
    found = {(r.g, r.q): r.value for r in exact_quantiles(df, ["g"], "x", qs).collect()}
    assert found.keys() == {(g, q) for g in groups for q in qs}
    for (g, q), value in found.items():
        assert value == pytest.approx(np.quantile(groups[g], q), rel=1e-12, abs=1e-300)
    whole = [x for _, x in rows if x is not None]
    assert exact_quantiles(df, [], "x", [0.5]).first()["value"] == pytest.approx(np.median(whole), rel=1e-12)


def test_ranks_of_a_large_group_are_shared_out(spark):
    rows = spark.range(700_000).withColumn("g", F.lit(1))
    name = "spark.sql.adaptive.coalescePartitions.enabled"  # else these narrow rows are put together again
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        ranks = ranked(rows, ["g"], [F.col("id").asc()], "rk")
        found = ranks.groupBy(F.spark_partition_id()).agg(F.count("id").alias("n"), F.count_if(F.col("rk") != F.col("id") + 1).alias("wrong")).collect()
    finally:
        spark.conf.set(name, before)
    assert sum(r.n for r in found) == 700_000 and max(r.n for r in found) < 700_000
    assert sum(r.wrong for r in found) == 0
