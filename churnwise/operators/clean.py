"""Cleaning operators: labels, numeric and date coercion, de-duplication, contracts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.columns import blank_to_null_double, churn_label, finite_or_zero, yyyymmdd_to_date

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def trim_column_names(df: DataFrame) -> DataFrame:
    """Strip white space around column names, as headed text files often carry it."""
    return df.toDF(*[c.strip() for c in df.columns])


def normalize_label(df: DataFrame, label: str = "Churn", fallback: str = "is_churn") -> DataFrame:
    """Turn the label into 0/1, using ``fallback`` when ``label`` is absent.

    Values are trimmed, then ``Yes``/``1`` give 1 and ``No``/``0`` give 0;
    anything else, or having no label column at all, fails the job.
    """
    if label in df.columns:
        source = label
    elif fallback and fallback in df.columns:
        source = fallback
    else:
        raise ValueError(f"no label column: expected '{label}' or '{fallback}'")
    out = df.withColumn(label, churn_label(F.col(source), label))
    if source != label:
        out = out.drop(source)
    return out


def coerce_numeric(df: DataFrame, cols: Iterable[str], on_error: str = "null") -> DataFrame:
    """Text to double. Bad or blank values become null, become 0.0, or fail."""
    exprs = {}
    for c in cols:
        value = blank_to_null_double(F.col(c))
        if on_error == "zero":
            value = F.coalesce(value, F.lit(0.0))
        elif on_error == "raise":
            value = F.when(value.isNotNull() | F.col(c).isNull(), value).otherwise(
                F.raise_error(F.concat(F.lit(f"not a number in {c}: '"), F.col(c).cast("string"), F.lit("'")))
            )
        elif on_error != "null":
            raise ValueError(f"on_error must be null, zero or raise, not {on_error!r}")
        exprs[c] = value
    return df.withColumns(exprs)


def parse_dates(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Parse ``yyyyMMdd`` columns into dates; invalid values become null, absent columns are skipped."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: yyyymmdd_to_date(c) for c in present})


def null_outside(df: DataFrame, column: str, lo: int | float = 1, hi: int | float = 100) -> DataFrame:
    """Keep ``column`` inside the inclusive range ``[lo, hi]``, null otherwise; rows stay."""
    return df.withColumn(column, F.when(F.col(column).between(lo, hi), F.col(column)))


def dedupe_first(df: DataFrame, key: str, order_by: str, cols: Sequence[str]) -> DataFrame:
    """One row per ``key``: the values of ``cols`` from the row with the smallest ``order_by``.

    ``min_by`` aggregates partially on the map side, so a key repeated many
    times never gathers its rows in one task.
    """
    picked = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(order_by)).alias("_first")
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(picked).select(key, *[F.col(f"_first.{c}").alias(c) for c in cols])


def feature_roles(df: DataFrame, label: str = "Churn", ids: Sequence[str] = ("customerID", "msno"), drop: Sequence[str] = ()) -> list[tuple[str, str]]:
    """Predictor columns in table order with their role, numeric or categorical.

    Text and boolean columns are categorical; every other type is numeric.
    """
    skip = {label, *ids, *drop}
    roles = []
    for field in df.schema.fields:
        if field.name in skip:
            continue
        categorical = isinstance(field.dataType, (T.StringType, T.BooleanType))
        roles.append((field.name, "categorical" if categorical else "numeric"))
    return roles


def fill_non_finite(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Replace null, NaN and plus or minus infinity by 0 in numeric columns."""
    return df.withColumns({c: finite_or_zero(c) for c in cols})


def model_ready_violations(df: DataFrame, label: str = "Churn", ids: Sequence[str] = ("customerID",), expected_predictors: int = 32) -> DataFrame:
    """Three checks of a training table: null cells, non-numeric predictors, predictor count.

    The null count is one aggregate over all columns, so the table is read once.
    """
    predictors = [f for f in df.schema.fields if f.name not in {label, *ids}]
    non_numeric = sum(1 for f in predictors if not isinstance(f.dataType, NUMERIC_TYPES))
    checked = [f.name for f in predictors] + ([label] if label in df.columns else [])
    null_cells = sum((F.col(c).isNull().cast("long") for c in checked), F.lit(0).cast("long"))
    nulls = df.agg(F.coalesce(F.sum(null_cells), F.lit(0)).cast("long").alias("observed"))
    spark = df.sparkSession
    fixed = spark.createDataFrame(
        [("non_numeric_predictors", non_numeric, 0), ("predictor_count", len(predictors), expected_predictors)],
        "check string, observed bigint, expected bigint",
    )
    null_row = nulls.select(F.lit("null_cells").alias("check"), "observed", F.lit(0).cast("long").alias("expected"))
    return null_row.unionByName(fixed).withColumn("passed", F.col("observed") == F.col("expected"))


def enforce_contract(df: DataFrame, feature_columns: Sequence[str], keep_extra: bool = True) -> DataFrame:
    """Check that every feature the model needs is present.

    Fails naming the missing columns in sorted order. Extra columns are kept
    but ignored when ``keep_extra``; otherwise the features come out in
    training order.
    """
    missing = sorted(set(feature_columns) - set(df.columns))
    if missing:
        raise ValueError(f"missing feature columns: {', '.join(missing)}")
    if keep_extra:
        return df
    return df.select(*feature_columns)


def customer_load(df: DataFrame) -> DataFrame:
    """Raw telco customers with a 0/1 ``Churn`` and numeric ``TotalCharges``.

    Column names are trimmed; blank or non-numeric total charges become null.
    """
    df = trim_column_names(df)
    if "Churn" not in df.columns:
        raise ValueError("no label column: expected 'Churn'")
    df = normalize_label(df, "Churn", fallback="")
    return coerce_numeric(df, ["TotalCharges"], on_error="null")


def transaction_cleaning(df: DataFrame) -> DataFrame:
    """Payment transactions with a key and real dates; repeated rows stay repeated."""
    return parse_dates(df.where(F.col("msno").isNotNull()), ["transaction_date", "membership_expire_date"])


def usage_cleaning(df: DataFrame) -> DataFrame:
    """Listening logs with a key and real dates; repeated and late rows stay."""
    return parse_dates(df.where(F.col("msno").isNotNull()), ["date"])


def member_dedupe(df: DataFrame) -> DataFrame:
    """One profile per subscriber: the first loaded row, ages outside 1..100 set to null."""
    first = dedupe_first(df, "msno", "load_seq", ["city", "bd", "gender", "registered_via"])
    return null_outside(first, "bd", 1, 100)
