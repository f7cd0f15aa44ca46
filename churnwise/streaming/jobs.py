"""Structured Streaming jobs: request scoring, request quarantine and live roll-ups.

Sources are folders of Parquet files read as file streams (a file pattern
picks the table's files). Every job keeps its progress in a checkpoint folder,
so a stopped job resumes where it left off without losing or repeating rows:

* request jobs drop redelivered requests with keyed de-duplication state and
  append to a Parquet table through the exactly-once file sink;
* roll-up jobs keep per-subscriber aggregates in the state store and write
  each micro-batch's changed subscribers as one ``batch_id=<n>`` partition of
  an upsert log; ``current_rollup`` reads the newest row per subscriber. A
  replayed micro-batch rewrites its own partition, so replays are idempotent.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnwise.functions import fixed_model as FM
from churnwise.operators.clean import transaction_cleaning, usage_cleaning
from churnwise.operators.events import transaction_aggregates, usage_aggregates
from churnwise.session import job_folder
from churnwise.sources.requests import parsed, records, request_checks, typed_member
from churnwise.sources.tables import SCHEMAS, as_declared

# What Spark reports where nothing has been written yet.
NO_FILES = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_stream(spark: SparkSession, folder: str, table: str, pattern: str | None = None, max_files: int | None = None) -> DataFrame:
    """A file stream over ``folder``, its columns in their declared names and types.

    The columns are those of the files that are there when the stream starts. Without ``pattern`` it reads ``<table>.parquet`` there, a single file or a folder of part
    files, and fails if there is none; ``pattern`` selects files of ``folder`` itself, which may still be empty.
    """
    stored = SCHEMAS[table]
    try:
        stored = spark.read.options(**({"pathGlobFilter": pattern} if pattern else {})).parquet(folder if pattern else f"{folder}/{table}.parquet").schema
    except AnalysisException as error:
        if not pattern or error.getCondition() not in NO_FILES:
            raise
    reader = spark.readStream.schema(stored)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    else:
        folder = f"{folder}/{{{table}.parquet}}"  # a stream takes a single file only by a glob
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return as_declared(reader.parquet(folder), SCHEMAS[table])


def workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for a job's output and checkpoint under the shared checkpoint folder."""
    return job_folder(spark, job)


# ---------------------------------------------------------------------------
# Scoring requests


def quarantine_rows(requests: DataFrame) -> DataFrame:
    """Invalid requests with the first failing check; valid requests give no row."""
    checks = request_checks("body")
    flagged = requests.select("request_id", "received_at", "client", "body", checks["reason"].alias("reason"),
                              checks["bad_record_index"].alias("bad_record_index"))
    return flagged.where(F.col("reason").isNotNull())


def scored_rows(requests: DataFrame, model_name: str = FM.MODEL_NAME, model_version: str = FM.MODEL_VERSION) -> DataFrame:
    """One scored row per record of a valid request; one 'invalid' row per invalid request."""
    checks = request_checks("body")
    staged = requests.select(
        "request_id", "received_at",
        F.when(checks["reason"].isNull(), records(parsed("body"))).alias("_records"),
    )
    rows = staged.select("request_id", "received_at", F.posexplode_outer("_records").alias("record_index", "_e"))
    e = F.col("_e")
    p = FM.probability(
        typed_member(e, "Contract", "text"), typed_member(e, "InternetService", "text"),
        typed_member(e, "tenure", "number"), typed_member(e, "MonthlyCharges", "number"),
    )
    ok = F.col("record_index").isNotNull()
    return rows.select(
        "request_id", "received_at",
        F.col("record_index").cast("int").alias("record_index"),
        F.when(ok, typed_member(e, "customerID", "text")).alias("customerID"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("invalid")).alias("status"),
        F.when(ok, p).alias("predicted_churn_probability"),
        F.when(ok, (p >= 0.5).cast("int")).alias("predicted_churn"),
        F.lit(model_name).alias("model_name"),
        F.lit(model_version).alias("model_version"),
    )


def start_append(df: DataFrame, output: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def unique_requests(requests: DataFrame, dedupe_within: str | None = None) -> DataFrame:
    """Drop redelivered requests by id.

    By default every id seen is kept in the state store (exact, state grows
    with the number of requests; use the RocksDB state store on a cluster).
    With ``dedupe_within`` (such as ``"1 day"``) ids are remembered only that
    long past the event-time watermark on ``received_at``, which bounds the
    state; rows later than the watermark are then dropped.
    """
    if dedupe_within is None:
        return requests.dropDuplicates(["request_id"])
    return requests.withWatermark("received_at", dedupe_within).dropDuplicatesWithinWatermark(["request_id"])


def start_request_scoring(spark: SparkSession, folder: str, output: str, checkpoint: str, once: bool = True,
                          pattern: str | None = None, dedupe_within: str | None = None) -> StreamingQuery:
    """Score requests as they arrive; redelivered request ids are dropped by keyed state."""
    requests = unique_requests(read_stream(spark, folder, "score_requests", pattern), dedupe_within)
    return start_append(scored_rows(requests), output, checkpoint, once)


def start_request_quarantine(spark: SparkSession, folder: str, output: str, checkpoint: str, once: bool = True,
                             pattern: str | None = None, dedupe_within: str | None = None) -> StreamingQuery:
    """Append every invalid request, once per request id, to a quarantine table."""
    requests = unique_requests(read_stream(spark, folder, "score_requests", pattern), dedupe_within)
    return start_append(quarantine_rows(requests), output, checkpoint, once)


# ---------------------------------------------------------------------------
# Live roll-ups


def live_usage_rollup(logs: DataFrame) -> DataFrame:
    """Streaming listening summary per subscriber.

    Distinct days are kept as a per-subscriber set of dates in the state
    store (bounded by the calendar), since streaming aggregation has no
    distinct count.
    """
    out = usage_cleaning(logs).groupBy("msno").agg(*usage_aggregates(distinct_days=False), F.collect_set("date").alias("_days"))
    return out.withColumn("log_days", F.size("_days").cast("long")).drop("_days")


def live_transaction_rollup(transactions: DataFrame) -> DataFrame:
    """Streaming payment summary per subscriber; distinct methods kept as a small set."""
    out = transaction_cleaning(transactions).groupBy("msno").agg(
        *transaction_aggregates(distinct_methods=False), F.collect_set("payment_method_id").alias("_methods")
    )
    return out.withColumn("payment_method_nunique", F.size("_methods").cast("long")).drop("_methods")


def start_upsert(df: DataFrame, output: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Write each micro-batch's changed keys as partition ``batch_id=<n>`` of ``output``."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(output, f"batch_id={batch_id}"))

    writer = df.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint).outputMode("update")
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_rollup(spark: SparkSession, output: str, key: str, columns) -> DataFrame:
    """The newest row per key from an upsert log."""
    log = spark.read.parquet(output)
    newest = log.groupBy(key).agg(F.max_by(F.struct(*columns), "batch_id").alias("_row"))
    return newest.select(key, *[F.col(f"_row.{c}").alias(c) for c in columns])


def start_usage_rollup(spark: SparkSession, folder: str, output: str, checkpoint: str, once: bool = True,
                       pattern: str | None = None, max_files: int | None = None) -> StreamingQuery:
    logs = read_stream(spark, folder, "user_logs", pattern, max_files)
    return start_upsert(live_usage_rollup(logs), output, checkpoint, once)


def start_transaction_rollup(spark: SparkSession, folder: str, output: str, checkpoint: str, once: bool = True,
                             pattern: str | None = None, max_files: int | None = None) -> StreamingQuery:
    pays = read_stream(spark, folder, "payment_transactions", pattern, max_files)
    return start_upsert(live_transaction_rollup(pays), output, checkpoint, once)
