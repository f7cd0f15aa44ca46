"""Membership of subscriber cohorts from month to month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.operators.clean import transaction_cleaning

# Date that stands for "none" in the payment data.
PLACEHOLDER_DATE = "1900-01-01"


def _month_index(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Active, lost and returned subscribers per cohort and month since its start.

    A subscriber's cohort is the month of the first transaction. At a month's end they are active if their newest transaction so far
    has an expiry date that isn't over; of several on its day, the latest expiry decides. Rows without a key or two real dates don't count.

    The newest transaction of a month holds until the next month with one, so a subscriber's membership is a few spans of months. Only
    the starts and ends of spans are counted and summed up over time; no row is made for a month in which nothing changes.
    """
    real = transaction_cleaning(transactions).where(
        (F.col("transaction_date") != PLACEHOLDER_DATE) & (F.col("membership_expire_date") != PLACEHOLDER_DATE)
    )
    newest = F.max(F.struct("transaction_date", "membership_expire_date"))["membership_expire_date"]
    months = real.groupBy("msno", _month_index(F.col("transaction_date")).alias("_from")).agg(newest.alias("_expiry"))

    own = Window.partitionBy("msno").orderBy("_from")  # one row per month of a subscriber
    last_active = _month_index(F.date_add("_expiry", 1)) - 1
    spans = months.withColumns({"_cohort": F.min("_from").over(Window.partitionBy("msno")), "_next": F.lead("_from").over(own)})
    spans = spans.withColumn("_to", F.least(last_active, F.col("_next") - 1)).withColumn("_active", F.col("_to") >= F.col("_from"))
    follows = F.coalesce(F.lag("_active").over(own) & (F.lag("_to").over(own) == F.col("_from") - 1), F.lit(False))
    goes_on = F.coalesce(F.lead("_active").over(own) & (F.col("_next") == F.col("_to") + 1), F.lit(False))
    spans = spans.withColumns({"_joins": (F.col("_active") & ~follows).cast("int"), "_leaves": (F.col("_active") & ~goes_on).cast("int")})
    changes = spans.select("_cohort", F.inline(F.array(
        F.struct(F.col("_from").alias("_month"), F.col("_joins"), F.lit(0).alias("_leaves")),
        F.struct((F.col("_to") + 1).alias("_month"), F.lit(0).alias("_joins"), F.col("_leaves")),
    ))).groupBy("_cohort", "_month").agg(F.sum("_joins").alias("_joined"), F.sum("_leaves").alias("_lost"))

    last = months.agg(F.max("_from").alias("_last"))  # one row
    sizes = spans.where("_from = _cohort").groupBy("_cohort").agg(F.count(F.lit(1)).alias("subscribers"))
    grid = sizes.crossJoin(F.broadcast(last)).select("_cohort", "subscribers", F.explode(F.sequence("_cohort", "_last")).alias("_month"))
    history = Window.partitionBy("_cohort").orderBy("_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = grid.join(changes, ["_cohort", "_month"], "left").fillna(0, ["_joined", "_lost"])
    rows = rows.withColumn("active_subscribers", F.sum(F.col("_joined") - F.col("_lost")).over(history))
    return rows.select(
        F.make_date(F.floor(F.col("_cohort") / 12).cast("int"), (F.col("_cohort") % 12 + 1).cast("int"), F.lit(1)).alias("cohort"),
        (F.col("_month") - F.col("_cohort")).cast("int").alias("month_number"),
        "subscribers", "active_subscribers", (F.col("active_subscribers") / F.col("subscribers")).alias("retention_rate"),
        F.col("_lost").alias("lost_subscribers"),
        F.when(F.col("_month") > F.col("_cohort"), F.col("_joined")).otherwise(0).alias("returned_subscribers"),
    )
