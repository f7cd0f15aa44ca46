"""How far the values of two tables' columns lie apart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.operators.ordering import ranked


def column_drift(base: DataFrame, incoming: DataFrame, numeric: Sequence[str], text: Sequence[str]) -> DataFrame:
    """One row per column: non-null values on both sides, share missing among the incoming rows, and drift between 0 and 1.

    For numbers, drift is the largest difference between the two sides' shares of values up to some x (Kolmogorov-Smirnov); for texts, half the sum of
    the differences between the shares of each value (total variation). It is null if a side has no value.
    Equal values are counted before any are sorted.
    """
    def cells(df: DataFrame, side: int) -> DataFrame:
        columns = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("_x"), F.lit(None).cast("string").alias("_text")) for c in numeric]
        columns += [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("_x"), F.col(c).cast("string").alias("_text")) for c in text]
        return df.select(F.lit(side).alias("_side"), F.inline(F.array(*columns)))

    sides = cells(base, 0).unionByName(cells(incoming, 1))
    values = sides.groupBy("feature", "_x", "_text").agg(F.count_if(F.col("_side") == 0).alias("_b"), F.count_if(F.col("_side") == 1).alias("_i"))
    known = F.col("_x").isNotNull() | F.col("_text").isNotNull()
    ordered = ranked(
        values.where(known), ["feature"], [F.col("_x").asc(), F.col("_text").asc()], rank_col="_rank",
        running={"_b_up_to": F.col("_b"), "_i_up_to": F.col("_i")}, totals={"_b_all": F.col("_b"), "_i_all": F.col("_i")},
    )

    def gap(b: str, i: str):
        return F.abs(F.try_divide(F.col(b), F.col("_b_all")) - F.try_divide(F.col(i), F.col("_i_all")))

    drift = ordered.groupBy("feature").agg(F.coalesce(F.max(F.when(F.col("_x").isNotNull(), gap("_b_up_to", "_i_up_to"))), F.sum(gap("_b", "_i")) / 2).alias("drift"))
    counts = values.groupBy("feature").agg(
        F.sum(F.when(known, F.col("_b")).otherwise(0)).alias("base_rows"),
        F.sum(F.when(known, F.col("_i")).otherwise(0)).alias("incoming_rows"), F.sum("_i").alias("_all"),
    )
    features = base.sparkSession.createDataFrame([(c,) for c in [*numeric, *text]], "feature string")
    return features.join(counts, "feature", "left").join(drift, "feature", "left").select(
        "feature", F.coalesce("base_rows", F.lit(0)).alias("base_rows"), F.coalesce("incoming_rows", F.lit(0)).alias("incoming_rows"),
        F.try_divide(F.col("_all") - F.col("incoming_rows"), F.col("_all")).alias("incoming_missing_share"), "drift",
    )
