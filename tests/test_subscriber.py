"""Subscriber roll-ups and the feature join on small hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest

from churnwise.operators import clean
from churnwise.sources.tables import MEMBER_PROFILES, PAYMENT_TRANSACTIONS, SUBSCRIBER_LABELS, USER_LOGS


def tables(spark):
    # Subscribers made up for the test: repeated rows, a null key, bad dates and one who never listened.
    labels = spark.createDataFrame([("kim", 0), ("lou", 1), ("pat", 1)], SUBSCRIBER_LABELS)
    members = spark.createDataFrame([
        ("kim", 13, 0, None, 3, 20150412, 8), ("kim", 5, 27, "female", 4, 20150412, 9), ("lou", None, 61, "male", 9, None, 3),
    ], MEMBER_PROFILES)
    trans = spark.createDataFrame([
        ("kim", 41, 30, 149, 149, 1, 20161231, 20170130, 0),
        ("kim", 41, 30, 149, 149, 1, 20161231, 20170130, 0),
        ("kim", 36, 90, 450, 0, 0, 20170130, 20170231, 1),
        ("lou", 38, None, 99, 129, None, None, 20170102, 1),
        (None, 38, 7, 0, 0, 0, 20170101, 20170108, 0),
    ], PAYMENT_TRANSACTIONS)
    logs = spark.createDataFrame([
        ("kim", 20170103, 7, None, 1, 0, 20, 18, 1200.5),
        ("kim", 20170103, 7, None, 1, 0, 20, 18, 1200.5),
        ("kim", 20171301, 0, 3, 0, 2, 1, 6, None),
        ("pat", 20170110, 4, 0, 0, 0, 0, 3, 61.0),
    ], USER_LOGS)
    return labels, members, trans, logs


def test_dates_and_ages(spark):
    df = spark.createDataFrame([(20170230,), (0,), (99999999,), (20170228,), (None,)], "d bigint")
    got = [r["d"] for r in clean.parse_dates(df, ["d"]).collect()]
    assert got == [None, None, None, dt.date(2017, 2, 28), None]
    ages = spark.createDataFrame([(0,), (1,), (100,), (101,)], "bd int")
    assert [r["bd"] for r in clean.null_outside(ages, "bd").collect()] == [None, 1, 100, None]


def test_first_loaded_profile_wins(spark):
    rows = [("x", 1, 30, None, 4, None, 7), ("x", 2, 50, "male", 3, None, 3), ("y", None, 0, None, 1, None, 5)]
    out = {r["msno"]: r for r in clean.member_dedupe(spark.createDataFrame(rows, MEMBER_PROFILES)).collect()}
    assert (out["x"]["city"], out["x"]["bd"], out["x"]["gender"]) == (2, 50, "male")
    assert out["y"]["bd"] is None and out["y"]["city"] is None
