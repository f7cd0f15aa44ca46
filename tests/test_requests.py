"""JSON scoring requests: parsing, validity checks, streaming scoring and resume."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from churnwise.sources.requests import unpack_records
from churnwise.sources.tables import SCORE_REQUESTS
from churnwise.streaming import jobs

GOOD = {"customerID": "0001-AAAAA", "Contract": "Month-to-month", "InternetService": "Fiber optic", "tenure": 12, "MonthlyCharges": 70.5}


def requests_df(spark, bodies, start=1):
    when = dt.datetime(2025, 3, 1, 12, 0, 0)
    rows = [(start + i, when, "web-retention", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, SCORE_REQUESTS)


def body(records, key="records"):
    return json.dumps({key: records})


# Request bodies below are made up for the tests.
CASES = [
    ("{bad json", "malformed_json", None),
    ("[1, 2]", "malformed_json", None),
    (body([GOOD], key="rows"), "no_records", None),
    (json.dumps({"records": {"a": 1}}), "no_records", None),
    (body([]), "empty_records", None),
    (body([GOOD] * 10_001), "too_many_records", None),
    (body([GOOD, {k: v for k, v in GOOD.items() if k != "tenure"}]), "missing_field", 1),
    (body([GOOD, 5]), "missing_field", 1),
    (body([GOOD, GOOD, dict(GOOD, tenure="twelve")]), "wrong_type", 2),
    (body([dict(GOOD, tenure=12.0)]), "wrong_type", 0),
    (body([dict(GOOD, MonthlyCharges=None)]), "wrong_type", 0),
    (body([GOOD, dict(GOOD, agent_note="café ✓")]), None, None),
]


def test_quarantine_reasons(spark):
    df = requests_df(spark, [c[0] for c in CASES])
    got = {r["request_id"]: (r["reason"], r["bad_record_index"]) for r in jobs.quarantine_rows(df).collect()}
    for i, (_, reason, index) in enumerate(CASES, start=1):
        if reason is None:
            assert i not in got
        else:
            assert got[i] == (reason, index), (i, got.get(i))


def test_records_are_typed_and_text_kept_exactly(spark):
    rec = dict(GOOD, gender="  Female ", SeniorCitizen=1.0, TotalCharges="12.5", PaymentMethod="électronique")
    df = requests_df(spark, [body([rec, "not an object"]), body([])])
    rows = unpack_records(df).orderBy("request_id", "record_index").collect()
    assert len(rows) == 2
    first, second = rows
    assert (first["gender"], first["SeniorCitizen"], first["tenure"], first["TotalCharges"]) == ("  Female ", None, 12, "12.5")
    assert first["PaymentMethod"] == "électronique" and first["MonthlyCharges"] == 70.5
    assert second["record_index"] == 1 and second["customerID"] is None


def test_scored_rows_and_invalid_rows(spark):
    df = requests_df(spark, [body([GOOD, dict(GOOD, customerID=7)]), "{bad"])
    rows = jobs.scored_rows(df).orderBy("request_id", "record_index").collect()
    assert sorted((r["request_id"], r["status"]) for r in rows) == [(1, "ok"), (1, "ok"), (2, "invalid")]
    ok = [r for r in rows if r["status"] == "ok"]
    assert ok[1]["customerID"] is None and 0 < ok[0]["predicted_churn_probability"] < 1


def test_stream_resumes_without_repeats(spark, tmp_path):
    src = tmp_path / "landing"
    os.makedirs(src)
    first = requests_df(spark, [body([GOOD]), "{bad"], start=1)
    first.unionByName(first.limit(1)).coalesce(1).write.parquet(str(src / "part1.parquet"))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    jobs.start_request_scoring(spark, str(src / "part1.parquet"), out, ckpt, pattern="part-*").awaitTermination()
    assert spark.read.parquet(out).count() == 2
    # A redelivery of request 1 and a new request arrive in a second file.
    second = requests_df(spark, [body([GOOD])], start=1).unionByName(requests_df(spark, [body([GOOD, GOOD])], start=3))
    second.coalesce(1).write.mode("append").parquet(str(src / "part1.parquet"))
    jobs.start_request_scoring(spark, str(src / "part1.parquet"), out, ckpt, pattern="part-*").awaitTermination()
    final = spark.read.parquet(out)
    assert final.count() == 4
    assert final.groupBy("request_id", "record_index").count().where(F.col("count") > 1).count() == 0


def test_stream_and_batch_scoring_agree(spark, sf0001):
    from churnwise.plans import streams
    from churnwise.sources.tables import read_table
    from compare import diff

    batch = jobs.scored_rows(read_table(spark, sf0001, "score_requests").dropDuplicates(["request_id"]))
    live = streams.request_scoring_stream(spark, sf0001).select(batch.columns)
    assert diff([tuple(r) for r in live.collect()], [tuple(r) for r in batch.collect()]) is None
