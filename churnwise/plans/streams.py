"""Jobs over arriving data: scoring requests and live subscriber roll-ups.

The stream jobs here run their query to completion over the files present
(``availableNow``) into a fresh folder under the shared checkpoint folder and
return the resulting table; long-running deployments call the ``start_*``
functions of ``churnwise.streaming.jobs`` with their own folders instead.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from churnwise.operators import events
from churnwise.sources.requests import unpack_records
from churnwise.sources.tables import PAYMENT_TRANSACTIONS, SCORE_REQUESTS, USER_LOGS, read_table
from churnwise.streaming import jobs


def request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per customer record of each JSON scoring request (redeliveries read once)."""
    requests = read_table(spark, data_dir, "score_requests").dropDuplicates(["request_id"])
    return unpack_records(requests)


def _read_output(spark: SparkSession, path: str, empty: DataFrame) -> DataFrame:
    """The stream's output table; ``empty`` (its schema, no rows) when nothing was written."""
    try:
        return spark.read.schema(empty.schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in jobs.NO_FILES:
            raise
        return empty


def _current_or_empty(spark: SparkSession, path: str, columns, empty: DataFrame) -> DataFrame:
    """The newest row per subscriber from an upsert log; ``empty`` when no micro-batch wrote one."""
    try:
        return jobs.current_rollup(spark, path, "msno", columns)
    except AnalysisException as error:
        if error.getCondition() not in jobs.NO_FILES:
            raise
        return empty.select("msno", *columns)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def request_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the scoring requests as a stream: one row per record, one error row per invalid request."""
    home = jobs.workspace(spark, "request_scoring")
    out, ckpt = os.path.join(home, "scored"), os.path.join(home, "checkpoint")
    _run(jobs.start_request_scoring(spark, data_dir, out, ckpt))
    empty = jobs.scored_rows(spark.createDataFrame([], SCORE_REQUESTS))
    return _read_output(spark, out, empty)


def request_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid scoring requests, once per request id, with the first reason each fails."""
    home = jobs.workspace(spark, "request_quarantine")
    out, ckpt = os.path.join(home, "quarantine"), os.path.join(home, "checkpoint")
    _run(jobs.start_request_quarantine(spark, data_dir, out, ckpt))
    empty = jobs.quarantine_rows(spark.createDataFrame([], SCORE_REQUESTS))
    return _read_output(spark, out, empty)


USAGE_COLUMNS = (
    "log_row_count", "log_days", "num_25_sum", "num_50_sum", "num_75_sum", "num_985_sum", "num_100_sum",
    "num_unq_sum", "total_secs_sum", "total_secs_mean", "last_log_date",
)
TRANSACTION_COLUMNS = (
    "transaction_count", "payment_method_nunique", "payment_plan_days_mean", "plan_list_price_mean",
    "actual_amount_paid_mean", "auto_renew_rate", "cancel_rate", "first_transaction_date", "last_transaction_date",
    "latest_membership_expire_date",
)


def usage_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-subscriber listening totals kept current over the logs read as a stream."""
    home = jobs.workspace(spark, "usage_rollup")
    out, ckpt = os.path.join(home, "rollup"), os.path.join(home, "checkpoint")
    _run(jobs.start_usage_rollup(spark, data_dir, out, ckpt))
    return _current_or_empty(spark, out, USAGE_COLUMNS, events.aggregate_usage(spark.createDataFrame([], USER_LOGS)))


def transaction_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-subscriber payment summaries kept current over transactions read as a stream."""
    home = jobs.workspace(spark, "transaction_rollup")
    out, ckpt = os.path.join(home, "rollup"), os.path.join(home, "checkpoint")
    _run(jobs.start_transaction_rollup(spark, data_dir, out, ckpt))
    empty = events.aggregate_transactions(spark.createDataFrame([], PAYMENT_TRANSACTIONS))
    return _current_or_empty(spark, out, TRANSACTION_COLUMNS, empty)
