"""Explain a fitted, calibrated model through its preprocessing, in terms of the table's own columns."""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions.columns import SEED, portable_hash
from churnwise.ml.calibrated import CalibratedModel
from churnwise.operators.metrics import ranking_metrics
from churnwise.operators.ordering import ranked

_P = "_probability"


def source_terms(model: CalibratedModel) -> dict[str, Column]:
    """What each table column adds to the log-odds of the first fold's linear model, all its model inputs together."""
    first = model.members[0]
    terms = {c: F.lit(0.0) for c in [*model.numeric, *model.categorical]}
    owners = first.prep.numeric_kept + [c for c in first.prep.categorical for _ in first.prep.levels[c]]
    for owner, value, weight in zip(owners, first.prep.feature_columns(), first.model.coefficients.toArray()):
        terms[owner] = terms[owner] + F.lit(float(weight)) * value
    return terms


def linear_attributions(model: CalibratedModel, rows: DataFrame, key: str) -> DataFrame:
    """(key, feature, attribution): how far each column moves a row's log-odds from their mean over ``rows``.

    A row's attributions add up to its log-odds less the mean log-odds.
    """
    terms = source_terms(model)
    names = {c: f"_t{i}" for i, c in enumerate(terms)}
    valued = rows.select(key, *[term.alias(names[c]) for c, term in terms.items()])
    means = valued.agg(*[F.avg(n).alias(n) for n in names.values()]).first()
    moves = [F.struct(F.lit(c).alias("feature"), (F.col(n) - F.lit(means[n])).alias("attribution")) for c, n in names.items()]
    return valued.select(key, F.inline(F.array(*moves)))


def shuffled(rows: DataFrame, columns: Sequence[str], key: str, seed: int = SEED) -> DataFrame:
    """A copy of ``rows`` for each of ``columns``, in which that column (named in ``_feature``) is shuffled among the rows.

    Rows are numbered once in hash order. For each column, row i takes the value of row (a i + b) mod n with a prime to n,
    which is a permutation; one join fetches the values of all columns.
    """
    n = rows.count()
    numbered = ranked(rows.withColumn("_h", portable_hash("shuffle", key, seed)), [], [F.col("_h").asc(), F.col(key).asc()], rank_col="_row", total_rows=n).drop("_h")
    rng = np.random.default_rng(seed)
    taken = []
    for c in columns:
        a, b = int(rng.integers(1, max(n, 2))), int(rng.integers(0, max(n, 1)))
        while gcd(a, n) > 1:
            a = a % n + 1
        taken.append(F.struct(F.lit(c).alias("_feature"), F.lit(a).cast("decimal(38,0)").alias("_a"), F.lit(b).alias("_b")))
    copies = numbered.select("*", F.inline(F.array(*taken)))
    copies = copies.withColumn("_from", ((F.col("_a") * F.col("_row") + F.col("_b")) % n + 1).cast("long")).drop("_a", "_b", "_row")
    donors = numbered.select(F.col("_row").alias("_from"), F.struct(*columns).alias("_donor"))
    replaced = {c: F.when(F.col("_feature") == c, F.col("_donor")[c]).otherwise(F.col(c)) for c in columns}
    return copies.join(donors, "_from").withColumns(replaced).drop("_from", "_donor")


def permutation_auc(model: CalibratedModel, rows: DataFrame, key: str, label: str) -> DataFrame:
    """(feature, baseline_auc, permuted_auc): ROC-AUC of the calibrated probability with each column as it is and shuffled."""
    columns = [*model.numeric, *model.categorical]
    plain = model.predict(rows, _P).withColumn("_feature", F.lit(""))
    moved = model.predict(shuffled(rows, columns, key), _P)
    scored = plain.select("_feature", label, _P).unionByName(moved.select("_feature", label, _P))
    found = {r["_feature"]: r["roc_auc"] for r in ranking_metrics(scored, ["_feature"], y=label, p=_P).collect()}
    aucs = [(c, found.get(""), found.get(c)) for c in columns]
    return rows.sparkSession.createDataFrame(aucs, "feature string, baseline_auc double, permuted_auc double")


def mean_probability(model: CalibratedModel, rows: DataFrame, columns: Sequence[str], points: int = 18) -> DataFrame:
    """(feature, grid_value, mean_probability) with a numeric column forced to evenly spaced values from its least to its largest."""
    ends = rows.agg(*[f(F.col(c).cast("double")).alias(f"{f.__name__}_{c}") for c in columns for f in (F.min, F.max)]).first()
    grid = [(c, float(v)) for c in columns if ends[f"min_{c}"] is not None for v in np.linspace(ends[f"min_{c}"], ends[f"max_{c}"], points)]
    if not grid:
        return rows.sparkSession.createDataFrame([], "feature string, grid_value double, mean_probability double")
    forced = rows.select("*", F.inline(F.array(*[F.struct(F.lit(c).alias("_feature"), F.lit(v).alias("_value")) for c, v in grid])))
    forced = forced.withColumns({c: F.when(F.col("_feature") == c, F.col("_value")).otherwise(F.col(c)) for c in columns})
    return model.predict(forced, _P).groupBy(F.col("_feature").alias("feature"), F.col("_value").alias("grid_value")).agg(F.avg(_P).alias("mean_probability"))
