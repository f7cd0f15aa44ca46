"""Declared schemas, readers and writers for the churn tables.

Every reader takes the folder or file path as an argument. Parquet is the
primary format; headed CSV is read the same way, with column names trimmed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUBSCRIBER_LABELS = T.StructType([
    T.StructField("msno", T.StringType()),
    T.StructField("is_churn", T.IntegerType()),
])

MEMBER_PROFILES = T.StructType([
    T.StructField("msno", T.StringType()),
    T.StructField("city", T.IntegerType()),
    T.StructField("bd", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("registered_via", T.IntegerType()),
    T.StructField("registration_init_time", T.LongType()),
    T.StructField("load_seq", T.LongType()),
])

PAYMENT_TRANSACTIONS = T.StructType([
    T.StructField("msno", T.StringType()),
    T.StructField("payment_method_id", T.IntegerType()),
    T.StructField("payment_plan_days", T.IntegerType()),
    T.StructField("plan_list_price", T.IntegerType()),
    T.StructField("actual_amount_paid", T.IntegerType()),
    T.StructField("is_auto_renew", T.IntegerType()),
    T.StructField("transaction_date", T.LongType()),
    T.StructField("membership_expire_date", T.LongType()),
    T.StructField("is_cancel", T.IntegerType()),
])

USER_LOGS = T.StructType([
    T.StructField("msno", T.StringType()),
    T.StructField("date", T.LongType()),
    T.StructField("num_25", T.IntegerType()),
    T.StructField("num_50", T.IntegerType()),
    T.StructField("num_75", T.IntegerType()),
    T.StructField("num_985", T.IntegerType()),
    T.StructField("num_100", T.IntegerType()),
    T.StructField("num_unq", T.IntegerType()),
    T.StructField("total_secs", T.DoubleType()),
])

TELCO_TEXT = [
    "gender", "Partner", "Dependents", "PhoneService", "MultipleLines", "InternetService",
    "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
    "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod",
]

TELCO_CUSTOMERS = T.StructType([
    T.StructField("customerID", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("SeniorCitizen", T.IntegerType()),
    T.StructField("Partner", T.StringType()),
    T.StructField("Dependents", T.StringType()),
    T.StructField("tenure", T.IntegerType()),
    T.StructField("PhoneService", T.StringType()),
    T.StructField("MultipleLines", T.StringType()),
    T.StructField("InternetService", T.StringType()),
    T.StructField("OnlineSecurity", T.StringType()),
    T.StructField("OnlineBackup", T.StringType()),
    T.StructField("DeviceProtection", T.StringType()),
    T.StructField("TechSupport", T.StringType()),
    T.StructField("StreamingTV", T.StringType()),
    T.StructField("StreamingMovies", T.StringType()),
    T.StructField("Contract", T.StringType()),
    T.StructField("PaperlessBilling", T.StringType()),
    T.StructField("PaymentMethod", T.StringType()),
    T.StructField("MonthlyCharges", T.DoubleType()),
    T.StructField("TotalCharges", T.StringType()),
    T.StructField("Churn", T.StringType()),
])

HOLDOUT_PREDICTIONS = T.StructType([
    T.StructField("customerID", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("predicted_churn_probability", T.DoubleType()),
    T.StructField("actual_churn", T.IntegerType()),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("client", T.StringType()),
    T.StructField("body", T.StringType()),
])

SCHEMAS = {
    "subscriber_labels": SUBSCRIBER_LABELS,
    "member_profiles": MEMBER_PROFILES,
    "payment_transactions": PAYMENT_TRANSACTIONS,
    "user_logs": USER_LOGS,
    "telco_customers": TELCO_CUSTOMERS,
    "holdout_predictions": HOLDOUT_PREDICTIONS,
    "score_requests": SCORE_REQUESTS,
}

# Older exports name a table with a version suffix; the newest version wins
# and versions are never unioned.
VERSION_SUFFIXES = ("_v3", "_v2", "")


# A null is an empty field and empty text a quoted one, as other tools write them. Reading looks for nulls by a
# marker that no text holds, since Spark otherwise takes both for a null. White space is part of a value.
NULL_MARKER = "\x00null"
CSV_READ = {"header": True, "quote": '"', "escape": '"', "nullValue": NULL_MARKER, "emptyValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
CSV_WRITE = {**CSV_READ, "nullValue": "", "emptyValue": '""'}


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(data_dir, f"{name}.{fmt}")


# Older listening exports spell the distinct-songs counter differently.
EVENT_ALIASES = {"num_uniq": "num_unq"}


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one named table from ``data_dir``, its declared columns in their declared types."""
    return read_path(spark, table_path(data_dir, name, fmt), SCHEMAS.get(name), fmt)


def read_path(spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Read the columns that a Parquet or headed CSV file or folder really holds, names trimmed.

    Columns that ``schema`` declares get its types: text that doesn't fit becomes null, a number that
    doesn't fit fails. Other columns stay as stored, and absent ones stay absent, so that a job that needs them
    fails by their name.
    """
    if fmt == "csv":
        df = spark.read.options(**CSV_READ).csv(path, inferSchema=schema is None)
    else:
        df = spark.read.parquet(path)
    df = df.toDF(*[c.strip() for c in df.columns])
    return df if schema is None else as_declared(df, schema)


def as_declared(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df``, a table or a stream, with declared names and types as :func:`read_path` gives them."""
    df = rename_aliases(df, {old: new for old, new in EVENT_ALIASES.items() if new in schema.names})
    types = {f.name: f.dataType for f in schema}
    stored = {f.name: f.dataType for f in df.schema}
    columns = []
    for name, kind in stored.items():
        column, wanted = F.col(f"`{name}`"), types.get(name, kind)
        if wanted != kind:
            column = (column.try_cast(wanted) if isinstance(kind, T.StringType) else column.cast(wanted)).alias(name)
        columns.append(column)
    return df.select(*columns)


def rename_aliases(df: DataFrame, aliases: dict[str, str]) -> DataFrame:
    """Rename each alias whose target is absent."""
    return df.withColumnsRenamed({old: new for old, new in aliases.items() if old in df.columns and new not in df.columns})


def find_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet", search_subfolders: bool = False) -> str | None:
    """Path of the newest version of a table in ``data_dir``, on any storage Spark can read, or None.

    With ``search_subfolders`` the first folder below ``data_dir`` (in sorted
    order, outer ones first) that holds the table is used when ``data_dir`` itself does not.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    folder = path(data_dir)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    for suffix in VERSION_SUFFIXES:
        candidate = table_path(data_dir, f"{name}{suffix}", fmt)
        if files.exists(path(candidate)):
            return candidate
    if search_subfolders and files.exists(folder):
        below = sorted(x.getPath().toString() for x in files.listStatus(folder) if x.isDirectory())
        for subfolder in below:
            if not subfolder.endswith(f".{fmt}") and (found := find_table(spark, subfolder, name, fmt, True)):
                return found
    return None


def read_required(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet", schema_name: str | None = None,
                  search_subfolders: bool = False) -> DataFrame:
    """Read the newest version of a table, failing with its name when it is missing."""
    path = find_table(spark, data_dir, name, fmt, search_subfolders)
    if path is None:
        raise FileNotFoundError(f"required table '{name}' not found in {data_dir}")
    return read_path(spark, path, SCHEMAS.get(schema_name or name), fmt)


def read_events(spark: SparkSession, path: str, columns, aliases: dict[str, str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Read only ``columns`` of an event table, renaming an alias when its target is absent.

    Everything is read as stored; column pruning reaches the scan.
    """
    aliases = EVENT_ALIASES if aliases is None else aliases
    df = rename_aliases(read_path(spark, path, None, fmt), aliases)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"event table {path} lacks columns: {', '.join(missing)}")
    return df.select(*columns)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a table, replacing any earlier one at ``path``."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**CSV_WRITE).csv(path)
    else:
        writer.parquet(path)
