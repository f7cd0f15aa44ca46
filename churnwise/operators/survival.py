"""Survival of customers by tenure, and what it says about the months ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def survival_curve(customers: DataFrame, group: str, tenure: str, left: str, ahead: int = 12) -> DataFrame:
    """Kaplan-Meier survival per group and month, from the first tenure to ``ahead`` months after the longest.

    ``at_risk`` customers had at least that tenure, ``leavers`` left with it, and ``survival`` multiplies the shares that stayed,
    up to that month. Months after the longest tenure keep the last survival and have nobody at risk. ``expected_months`` is the sum of the
    survivals of the next ``ahead`` months and ``survival_ahead`` the last of them, both as shares of the month's own survival. Customers who have not left
    count until their tenure. The curve has one row per group and month, so its windows stay small.
    """
    counts = customers.groupBy(group, F.col(tenure).alias("month")).agg(F.count(F.lit(1)).alias("_n"), F.sum(left).alias("leavers"))
    months = counts.groupBy(group).agg(F.explode(F.sequence(F.min("month"), F.max("month") + ahead)).alias("month"))
    w = Window.partitionBy(group).orderBy("month")
    curve = months.join(counts, [group, "month"], "left").fillna(0, ["_n", "leavers"])
    curve = curve.withColumn("at_risk", F.sum("_n").over(w.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    stayed = F.when(F.col("leavers") > 0, 1 - F.col("leavers") / F.col("at_risk")).otherwise(1.0)
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A product as a sum of logarithms; from a month in which all left, it is 0.
    curve = curve.withColumn("survival", F.when(F.min(stayed).over(so_far) > 0, F.exp(F.sum(F.log(stayed)).over(so_far))).otherwise(0.0))
    own = F.when(F.col("survival") > 0, F.col("survival"))
    return curve.select(
        group, "month", "at_risk", "leavers", "survival",
        (F.sum("survival").over(w.rowsBetween(1, ahead)) / own).alias("expected_months"),
        (F.lead("survival", ahead).over(w) / own).alias("survival_ahead"),
    )
