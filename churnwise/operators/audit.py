"""Rules that delivered subscriber tables should keep, and the rows that break them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions.columns import yyyymmdd_to_date

KEY = "msno"
PLACEHOLDER_DATE = 19000101


def _bad_date(*columns: str) -> Column:
    """A value that is no real yyyyMMdd date, or the placeholder, in any of the columns; nulls pass."""
    bad = F.lit(False)
    for c in columns:
        bad = bad | (F.col(c).isNotNull() & (yyyymmdd_to_date(c).isNull() | (F.col(c) == PLACEHOLDER_DATE)))
    return bad


def subscriber_checks(tables: dict[str, DataFrame]) -> dict[str, tuple[DataFrame, dict[str, Column]]]:
    """Per table, its rows with what the checks need beside them, and the checks: true for a row that fails.

    ``tables`` holds ``subscriber_labels``, ``member_profiles``, ``payment_transactions`` and ``user_logs``.
    """
    labels, members = tables["subscriber_labels"], tables["member_profiles"]
    absent = {}
    for check, other in (("no_profile", "member_profiles"), ("no_transactions", "payment_transactions"), ("no_logs", "user_logs")):
        known = tables[other].select(KEY).distinct().withColumn(f"_{check}", F.lit(False))
        labels = labels.join(known, KEY, "left")
        absent[check] = F.col(KEY).isNotNull() & F.col(f"_{check}").isNull()
    first = members.groupBy(KEY).agg(F.min("load_seq").alias("_first"))
    return {
        "subscriber_labels": (labels, absent),
        "member_profiles": (members.join(first, KEY, "left"), {
            "repeated_id": F.col("load_seq") > F.col("_first"),
            "age_out_of_range": ~F.col("bd").between(1, 100),
            "bad_date": _bad_date("registration_init_time"),
        }),
        "payment_transactions": (tables["payment_transactions"], {"bad_date": _bad_date("transaction_date", "membership_expire_date")}),
        "user_logs": (tables["user_logs"], {"bad_date": _bad_date("date"), "negative_seconds": F.col("total_secs") < 0}),
    }


def failing_rows(rows: DataFrame, columns: list[str], checks: dict[str, Column]) -> DataFrame:
    """Every row that fails a check, with its ``columns`` unchanged and the names of the failed ``checks``.

    Beside the given checks, a row fails ``missing_id`` without a key, and ``repeated_row`` if it equals an earlier
    row in all columns. Equal rows are counted first, so many copies of a row don't meet in one task.
    """
    every = {"missing_id": F.col(KEY).isNull(), **checks}
    failed = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in every.items()]))
    counted = rows.select(*columns, failed.alias("failed_checks")).groupBy(*columns, "failed_checks").agg(F.count(F.lit(1)).alias("_copies"))
    copies = counted.where((F.size("failed_checks") > 0) | (F.col("_copies") > 1)).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    again = F.when(F.col("_copy") > 1, F.array_append("failed_checks", F.lit("repeated_row"))).otherwise(F.col("failed_checks"))
    return copies.select(*columns, again.alias("failed_checks")).where(F.size("failed_checks") > 0)
