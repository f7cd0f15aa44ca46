"""Live roll-ups over file streams equal the batch roll-ups, also across restarts."""

from __future__ import annotations

import os

import pytest
from churnwise.plans import streams
from churnwise.sources.tables import SCORE_REQUESTS
from churnwise.streaming import jobs
from compare import diff


def test_a_very_long_tenure_is_scored(spark):
    # A made-up request.
    body = '{"records": [{"customerID": "x", "Contract": "One year", "InternetService": "DSL", "tenure": 3000000000, "MonthlyCharges": 20}]}'
    row = jobs.scored_rows(spark.createDataFrame([(1, None, "web", body)], SCORE_REQUESTS)).first()
    assert row.status == "ok" and row.predicted_churn_probability == 0.0
