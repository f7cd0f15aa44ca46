"""Failing rows are set aside unchanged, and survival curves keep leavers and gaps."""

from __future__ import annotations

import pytest

from churnwise.operators.audit import failing_rows, subscriber_checks
from churnwise.operators.survival import survival_curve


def test_all_but_one_of_equal_rows_are_repeats(spark):
    # Made-up rows.
    logs = spark.createDataFrame([("a", 20170101, 5.0)] * 3 + [(None, 20170230, -1.0)] * 2 + [("b", None, None)], "msno string, date int, total_secs double")
    ids = logs.select("msno")
    tables = {
        "subscriber_labels": ids, "payment_transactions": logs, "user_logs": logs,
        "member_profiles": ids.selectExpr("msno", "1 AS load_seq", "20 AS bd", "20170101 AS registration_init_time"),
    }
    rows, checks = subscriber_checks(tables)["user_logs"]
    found = sorted((r.msno or "", sorted(r.failed_checks)) for r in failing_rows(rows, logs.columns, checks).collect())
    broken = ["bad_date", "missing_id", "negative_seconds"]
    assert found == [("", broken), ("", [*broken, "repeated_row"]), ("a", ["repeated_row"]), ("a", ["repeated_row"])]


def test_survival_after_everyone_left(spark):
    # Made-up customers: one leaves in month 0 of four, two in month 2 of three.
    rows = [("x", 0, 1), ("x", 2, 1), ("x", 2, 1), ("x", 1, 0), ("y", 3, 1)]
    curve = {(r["g"], r["month"]): r for r in survival_curve(spark.createDataFrame(rows, "g string, t int, left int"), "g", "t", "left", ahead=3).collect()}
    assert [curve["x", m].survival for m in range(6)] == pytest.approx([0.75, 0.75, 0, 0, 0, 0])
    assert (curve["x", 0].expected_months, curve["x", 0].survival_ahead) == pytest.approx((1.0, 0.0))
    assert curve["x", 1].at_risk == 3 and curve["x", 2].expected_months is None
    assert curve["y", 3].survival == 0
