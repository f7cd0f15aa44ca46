"""Saved models: scoring files with them, explaining them, and splits that keep a key's rows together."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnwise.ml.attribution import linear_attributions, permutation_auc, shuffled
from churnwise.ml.calibrated import load_bundle
from churnwise.operators.sampling import group_folds, group_split
from churnwise.plans import models, telco
from churnwise.plans.training import train_baseline
from churnwise.sources.tables import read_path, read_table, write_table


@pytest.fixture(scope="module")
def trained(spark, sf0001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model") / "baseline")
    train_baseline(spark, sf0001, path)
    return path


def test_a_file_is_scored_by_the_saved_model_alone(spark, sf0001, trained, tmp_path):
    customers = telco.raw_customers(spark, sf0001)
    held_out = {r.customerID: r.predicted_churn_probability for r in load_bundle(spark, trained)[1].collect()}
    # Made up for the test: unknown levels, a clashing column, and neither the label nor the usual order of columns.
    odd = customers.drop("Churn").withColumn("note", F.lit(' a "b", \\')).withColumn("predicted_churn", F.lit("old")).withColumn("empty", F.lit("")).withColumn("null", F.lit(None).cast("string"))
    odd = odd.select(*reversed(odd.columns))
    write_table(odd, f"{tmp_path}/in.csv", "csv")
    assert models.score_file(spark, trained, f"{tmp_path}/in.csv", f"{tmp_path}/out.csv").count() == customers.count()
    again = models.score_file(spark, trained, f"{tmp_path}/in.csv", f"{tmp_path}/out.csv")
    rows = {r.customerID: r for r in again.collect()}
    assert len(rows) == customers.count()
    assert all(rows[k].predicted_churn_probability == pytest.approx(p, abs=1e-12) for k, p in held_out.items())
    assert all(r.predicted_churn == (r.predicted_churn_probability >= 0.5) for r in rows.values())
    kept = customers.columns[:-1]
    assert again.select(*kept).exceptAll(customers.select(*kept)).isEmpty()
    assert {(r.note, r["empty"], r["null"]) for r in rows.values()} == {(' a "b", \\', "", None)}


def test_missing_predictors_are_named_and_new_levels_scored(spark, sf0001, trained):
    model, _, meta = load_bundle(spark, trained)
    customers = telco.raw_customers(spark, sf0001)
    with pytest.raises(ValueError, match="scoring: Contract, tenure$"):
        model.score_table(customers.drop("tenure", "Contract", "customerID"))
    assert meta["types"]["tenure"] == "int" and meta["threshold"] == 0.5 and meta["seed"] == 42
    new = customers.withColumn("Contract", F.lit("Five years")).withColumn("tenure", F.lit("soon"))
    assert model.score_table(new).where("predicted_churn_probability BETWEEN 0 AND 1").count() == customers.count()


def test_attributions_add_up_to_the_log_odds(spark, trained):
    model, rows, _ = load_bundle(spark, trained)
    from churnwise.ml.calibrated import design

    first = model.members[0]
    scored = model.learner.score(first.model, design(rows, first.prep, None, keep=["customerID"]), "margin")
    mean = scored.agg(F.avg("margin")).first()[0]
    total = linear_attributions(model, rows, "customerID").groupBy("customerID").agg(F.sum("attribution").alias("total"))
    for r in total.join(scored, "customerID").collect():
        assert r.total == pytest.approx(r.margin - mean, abs=1e-9)


def test_shuffling_permutes_one_column(spark, trained):
    model, rows, _ = load_bundle(spark, trained)
    rows = rows.withColumn("Partner", F.lit("Yes"))
    plain = {r.customerID: r for r in rows.collect()}
    moved = shuffled(rows, ["tenure", "MonthlyCharges"], "customerID").collect()
    assert len(moved) == 2 * len(plain)
    for column, other in (("tenure", "MonthlyCharges"), ("MonthlyCharges", "tenure")):
        own = [r for r in moved if r["_feature"] == column]
        assert sorted(r[column] for r in own) == sorted(r[column] for r in plain.values())
        assert any(r[column] != plain[r.customerID][column] for r in own) and all(r[other] == plain[r.customerID][other] for r in own)
    found = {r.feature: r for r in permutation_auc(model, rows, "customerID", "Churn").collect()}
    assert found["Partner"].permuted_auc == found["Partner"].baseline_auc


def test_explanation_ranks_every_predictor(spark, sf0001, tmp_path):
    found = models.trained_model_explanation(spark, sf0001, str(tmp_path)).collect()
    assert sorted(r.importance_rank for r in found) == sorted(r.attribution_rank for r in found) == list(range(1, 20))
    grid = spark.read.parquet(f"{tmp_path}/mean_probability")
    assert grid.where("mean_probability BETWEEN 0 AND 1").count() == 36
    assert spark.read.parquet(f"{tmp_path}/attributions").count() == 19 * load_bundle(spark, f"{tmp_path}/model")[1].count()


def test_rows_of_a_key_stay_together(spark):
    rows = [(f"k{i}", int(i % 4 == 0)) for i in range(400) for _ in range(1 + i % 3)] + [(None, 1), (None, 0), ("mixed", 0), ("mixed", 1)]
    df = spark.createDataFrame(rows, "key string, y int")
    for dealt, part, sizes in ((group_split(df, "key", "y"), "split", {"test": 0.2, "train": 0.8}), (group_folds(df, "key", "y"), "fold", dict.fromkeys(range(1, 6), 0.2))):
        assert dealt.count() == len(rows)
        assert dealt.groupBy("key").agg(F.countDistinct(part).alias("n")).where("n > 1").isEmpty()
        for r in dealt.groupBy(part, "y").count().collect():
            whole = sum(y == r.y for _, y in rows)
            assert abs(r["count"] - whole * sizes[r[part]]) <= 8


def test_csv_tells_null_from_empty_text(spark, tmp_path):
    rows = [(1, None), (2, ""), (3, " x "), (4, '"'), (5, "a,\\"), (6, "null"), (7, " ")]
    write_table(spark.createDataFrame(rows, "id int, text string"), f"{tmp_path}/t", "csv")
    from pyspark.sql import types as T

    again = read_path(spark, f"{tmp_path}/t", T.StructType([T.StructField("id", T.IntegerType())]), "csv")
    assert sorted(map(tuple, again.collect())) == rows


def test_memberships_are_judged_by_what_was_known(spark, sf001, tmp_path):
    """Rows against a plain count over all transactions, and the same predictions when later transactions change."""
    import datetime as dt

    def day(number):
        try:
            return dt.datetime.strptime(str(number), "%Y%m%d").date()
        except ValueError:
            return None

    paid = read_table(spark, sf001, "payment_transactions")
    history: dict[str, list] = {}
    for r in paid.collect():
        if r.msno is not None and day(r.transaction_date):
            history.setdefault(r.msno, []).append((day(r.transaction_date), day(r.membership_expire_date), r.is_cancel))
    wanted = {}
    for part, start, end in (("train", dt.date(2016, 12, 1), dt.date(2016, 12, 31)), ("test", dt.date(2017, 2, 1), dt.date(2017, 2, 28))):
        for msno, rows in history.items():
            known = [r for r in rows if r[0] < start]
            expiry = max((r[1] for r in known if r[1]), default=None)
            if expiry and start <= expiry <= end:
                renewed = any(start <= d <= expiry + dt.timedelta(30) and c != 1 for d, _, c in rows)
                wanted[part, msno] = (expiry, len(known), int(not renewed))
    found = models.time_holdout_validation(spark, sf001, f"{tmp_path}/one").collect()
    assert {(r.part, r.msno): (r.expire_date, r.transaction_count, r.churned) for r in found} == wanted and len(found) == len(wanted)
    assert all((r.predicted_churn_probability is None) == (r.part == "train") for r in found)
    assert spark.read.parquet(f"{tmp_path}/one/report").count() == 1

    read_table(spark, sf001, "member_profiles").write.parquet(f"{tmp_path}/member_profiles.parquet")
    late = F.col("transaction_date") >= 20170201
    paid.where(~late | F.col("transaction_date").isNull()).union(paid.where(late).withColumn("is_cancel", F.lit(1)).limit(50)).write.parquet(f"{tmp_path}/payment_transactions.parquet")
    again = {r.msno: r.predicted_churn_probability for r in models.time_holdout_validation(spark, str(tmp_path)).where("part = 'test'").collect()}
    first = {r.msno: r.predicted_churn_probability for r in found if r.part == "test"}
    assert again.keys() == first.keys() and all(again[k] == pytest.approx(p, abs=1e-9) for k, p in first.items())


def test_only_subscribers_without_outcome_are_contacted(spark, sf001, tmp_path):
    found = models.unlabelled_subscriber_outreach(spark, sf001, str(tmp_path)).collect()
    labelled = {r.msno for r in read_table(spark, sf001, "subscriber_labels").collect()}
    profiles = {r.msno for r in read_table(spark, sf001, "member_profiles").collect()}
    assert sorted(r.msno for r in found) == sorted(profiles - labelled)
    found.sort(key=lambda r: r.risk_rank)
    assert [r.risk_rank for r in found] == list(range(1, len(found) + 1))
    assert [r.msno for r in found] == [r.msno for r in sorted(found, key=lambda r: (-r.predicted_churn_probability, r.msno))]
    assert sum(r.is_contacted for r in found) == max(1, len(found) // 5) and found[0].is_contacted
    assert all(r.expected_net_value == pytest.approx(50 * r.predicted_churn_probability - 5) for r in found)


def test_a_frozen_model_is_watched_month_by_month(spark, sf001, tmp_path):
    found = {str(r.snapshot): r for r in models.calibration_monitoring(spark, sf001, f"{tmp_path}/all").collect()}
    assert sorted(found) == ["2016-11-01", "2016-12-01", "2017-01-01", "2017-02-01"]
    scored = spark.read.parquet(f"{tmp_path}/all/scored").toPandas()
    for month, rows in scored.groupby("part"):
        r, p, y = found[month], rows["predicted_churn_probability"], rows["churned"]
        assert (r.subscribers, r.churners) == (len(rows), y.sum())
        assert (r.calibration_gap, r.brier_score) == pytest.approx((p.mean() - y.mean(), ((p - y) ** 2).mean()))

    # What is paid after the model was frozen changes neither the model nor the first month's probabilities.
    read_table(spark, sf001, "member_profiles").write.parquet(f"{tmp_path}/member_profiles.parquet")
    read_table(spark, sf001, "payment_transactions").where("transaction_date < 20161101").write.parquet(f"{tmp_path}/payment_transactions.parquet")
    models.calibration_monitoring(spark, str(tmp_path), f"{tmp_path}/early")
    first = [spark.read.parquet(f"{tmp_path}/{run}/scored").where("part = '2016-11-01'").toPandas().set_index("msno")["predicted_churn_probability"] for run in ("all", "early")]
    assert len(first[0]) == len(first[1]) and (first[0] - first[1]).abs().max() < 1e-9


def test_months_without_subscribers_are_shown(spark, sf0001, tmp_path):
    read_table(spark, sf0001, "member_profiles").write.parquet(f"{tmp_path}/member_profiles.parquet")
    read_table(spark, sf0001, "payment_transactions").limit(0).write.parquet(f"{tmp_path}/payment_transactions.parquet")
    found = models.calibration_monitoring(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert [tuple(r[1:]) for r in found] == [(0, 0, None, None, None, None, None)] * 4
