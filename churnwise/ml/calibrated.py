"""Cross-validated sigmoid calibration around any learner, and model bundles.

For each validation fold the learner is fitted on the other folds (its
preprocessing too), and a sigmoid is fitted to its scores on the held-out fold.
A prediction is the mean of the calibrated fold models. Preprocessing is fitted
on each fold's training rows only, so held-out rows never influence a fit.
"""

from __future__ import annotations

import json
import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.ml.classification import (
    GBTClassificationModel,
    LinearSVCModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.ml.boosting import BoostedModel
from churnwise.ml.calibration import apply_sigmoid, fit_sigmoid
from churnwise.ml.forest import ForestModel
from churnwise.ml.learners import (
    FEATURES,
    LABEL,
    WEIGHT,
    BoostedTreesLearner,
    KernelSvmLearner,
    Learner,
    LogisticLearner,
    RandomForestLearner,
)
from churnwise.ml.mlp import MlpLearner, MlpModel
from churnwise.operators.features import Preprocessor, fit_preprocessor
from churnwise.operators.metrics import ranking_metrics
from churnwise.operators.sampling import with_balanced_weight

MODEL_CLASSES = {
    "LogisticRegressionModel": LogisticRegressionModel,
    "RandomForestClassificationModel": RandomForestClassificationModel,
    "GBTClassificationModel": GBTClassificationModel,
    "LinearSVCModel": LinearSVCModel,
}

OWN_MODELS = {"MlpModel": MlpModel, "ForestModel": ForestModel, "BoostedModel": BoostedModel}

LEARNER_CLASSES = {c.__name__: c for c in (LogisticLearner, KernelSvmLearner, RandomForestLearner, BoostedTreesLearner, MlpLearner)}


def cached_design(df: DataFrame, rows: int, rows_per_task: int) -> DataFrame:
    """Cache a design matrix of ``rows`` rows in even partitions of at most about ``rows_per_task``.

    Iterative solvers launch one task per partition and iteration: tiny partitions only add overhead, and large ones
    leave cores idle and take much memory. Rows are always dealt out anew: merged into one partition instead, those before it would
    all be computed in one task, which holds the memory of each until it ends.
    """
    parts = max(1, -(-rows // rows_per_task))
    packed = df.repartition(parts).cache()
    packed.count()
    return packed


@contextmanager
def kept(df: DataFrame):
    """``df`` cached while in use. What the caller has cached stays so."""
    level = df.storageLevel
    own = not (level.useMemory or level.useDisk)
    if own:
        df.cache()
    try:
        yield df
    finally:
        if own:
            df.unpersist()


def design(df: DataFrame, prep: Preprocessor, label: str | None, keep=(), weighted: bool = False) -> DataFrame:
    """``keep`` columns, the ``features`` vector and, with a label, ``label`` and ``weight``."""
    cols = [F.col(c) for c in keep] + [array_to_vector(F.array(*prep.feature_columns())).alias(FEATURES)]
    if label is not None:
        cols.append(F.col(label).cast("double").alias(LABEL))
    out = df.select(*cols)
    if label is not None:
        out = with_balanced_weight(out, LABEL, WEIGHT) if weighted else out.withColumn(WEIGHT, F.lit(1.0))
    return out


@dataclass
class Member:
    prep: Preprocessor
    model: object
    slope: float
    intercept: float


@dataclass
class CalibratedModel:
    """The calibrated fold models of one learner."""

    learner: Learner
    members: list[Member]
    numeric: list[str]
    categorical: list[str]
    threshold: float = 0.5
    types: dict[str, str] = field(default_factory=dict)  # of the predictor columns, as in the training table
    fold_average_precision: dict = field(default_factory=dict)

    @property
    def feature_names(self) -> list[str]:
        return self.members[0].prep.feature_names if self.members else []

    def predict(self, df: DataFrame, out: str = "predicted_churn_probability") -> DataFrame:
        """``df`` plus the mean calibrated probability of the fold models, in one pass."""
        cur = df
        probs = []
        for k, m in enumerate(self.members):
            fcol, scol = f"_f{k}", f"_s{k}"
            cur = cur.withColumn(fcol, array_to_vector(F.array(*m.prep.feature_columns())))
            cur = self.learner.prepare(cur, fcol)
            cur = self.learner.score(m.model, cur, scol, fcol)
            cur = cur.withColumn(f"_p{k}", apply_sigmoid(F.col(scol), m.slope, m.intercept)).drop(fcol, scol)
            probs.append(F.col(f"_p{k}"))
        mean = sum(probs[1:], probs[0]) / F.lit(float(len(probs)))
        return cur.withColumn(out, mean).drop(*[f"_p{k}" for k in range(len(self.members))])

    def score_table(self, df: DataFrame, out: str = "predicted_churn_probability", flag: str = "predicted_churn") -> DataFrame:
        """``df``, its values unchanged, plus the probability and a 0/1 flag for those at or above ``threshold``.

        Predictors are read in the types they had in training, so a table of texts from a CSV file will do; text that
        doesn't fit its type counts as missing. Fails if predictors are absent, naming all of them. Other columns
        play no part, and ones named like the output are replaced.
        """
        predictors = [*self.numeric, *self.categorical]
        missing = sorted(set(predictors) - set(df.columns))
        if missing:
            raise ValueError(f"columns missing for scoring: {', '.join(missing)}")
        typed = [_as_type(F.col(f"`{c}`"), df.schema[c].dataType.simpleString(), self.types[c]).alias(c) for c in predictors]
        scored = self.predict(df.select(F.struct("*").alias("_input"), *typed), "_probability")
        own = [F.col("_input")[c].alias(c) for c in df.columns if c not in (out, flag)]
        return scored.select(*own, F.col("_probability").alias(out), (F.col("_probability") >= self.threshold).cast("int").alias(flag))


def _as_type(column: Column, stored: str, wanted: str) -> Column:
    return column if stored == wanted else column.try_cast(wanted)


def fit_calibrated(learner: Learner, train: DataFrame, numeric, categorical, label: str, fold: str,
                   parallelism: int = 5) -> CalibratedModel:
    """Fit ``learner`` with k-fold sigmoid calibration over the folds in column ``fold``.

    The fold fits are independent Spark jobs and run concurrently (up to
    ``parallelism`` at a time), as cross-validation in Spark ML does; each
    fit's design matrix is cached while its iterations run. Fits that fill the
    cluster on their own run fewer at a time, so that fewer matrices are held.
    """
    with kept(train):
        sizes = {r[fold]: r["count"] for r in train.groupBy(fold).count().collect()}
        folds, rows = sorted(sizes), sum(sizes.values())

        def fit_one(k):
            fit_rows = train.where(F.col(fold) != k)
            cal_rows = train.where(F.col(fold) == k)
            prep = fit_preprocessor(fit_rows, numeric, categorical, scale_numeric=learner.scale)
            fit_df = cached_design(design(fit_rows, prep, label, weighted=learner.weighted), rows - sizes[k], learner.rows_per_task)
            model = learner.fit(learner.prepare(fit_df))
            fit_df.unpersist()
            cal_df = learner.prepare(design(cal_rows, prep, label, keep=[fold]))
            return Member(prep, model, 0.0, 0.0), learner.score(model, cal_df, "_score").select(fold, "_score", LABEL)

        filling = -(-2 * train.sparkSession.sparkContext.defaultParallelism * learner.rows_per_task // max(rows, 1))
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(folds), filling))) as pool:
            results = list(pool.map(fit_one, folds))
        members = [m for m, _ in results]
        scores = results[0][1]
        for _, s in results[1:]:
            scores = scores.unionByName(s)
        with kept(scores):
            sigmoids = fit_sigmoid(scores, [fold], "_score", LABEL)
            for k, m in zip(folds, members):
                a, b, _ = sigmoids[(k,)]
                m.slope, m.intercept = a, b
            # Validation average precision of each fold's model on its held-out fold.
            per_fold = ranking_metrics(scores, [fold], y=LABEL, p="_score").collect()
    types = {c: train.schema[c].dataType.simpleString() for c in [*numeric, *categorical]}
    model = CalibratedModel(learner, members, list(numeric), list(categorical), types=types)
    model.fold_average_precision = {r[fold]: r["average_precision"] for r in per_fold}
    return model


def fit_plain(learner: Learner, train: DataFrame, numeric, categorical, label: str):
    """Fit ``learner`` once on all of ``train``; returns (preprocessing, model)."""
    with kept(train):
        prep = fit_preprocessor(train, numeric, categorical, scale_numeric=learner.scale)
        fit_df = cached_design(design(train, prep, label, weighted=learner.weighted), train.count(), learner.rows_per_task)
    model = learner.fit(learner.prepare(fit_df))
    fit_df.unpersist()
    return prep, model


def save_bundle(model: CalibratedModel, holdout: DataFrame, path: str, extra: dict | None = None) -> None:
    """Save all that :func:`load_bundle` needs, and the holdout rows, replacing an earlier bundle at ``path``.

    ``metadata`` names the learner with its settings, the predictors with their types, preprocessing, sigmoids and threshold,
    and holds ``extra``. Each fold model has a folder of its own.
    """
    spark = holdout.sparkSession
    meta = {
        "learner": model.learner.name,
        "learner_class": type(model.learner).__name__,
        "learner_settings": {k: v for k, v in model.learner.__dict__.items() if isinstance(v, (int, float, str, bool, tuple))},
        "numeric": model.numeric,
        "categorical": model.categorical,
        "types": model.types,
        "feature_columns": model.feature_names,
        "threshold": model.threshold,
        "members": [],
        **(extra or {}),
    }
    for k, m in enumerate(model.members):
        target = os.path.join(path, f"member_{k}")
        if hasattr(m.model, "write"):
            m.model.write().overwrite().save(target)
        else:
            m.model.save_to(spark, target)
        meta["members"].append({
            "model_class": type(m.model).__name__, "prep": json.loads(m.prep.to_json()),
            "slope": m.slope, "intercept": m.intercept,
        })
    spark.createDataFrame([(json.dumps(meta),)], "metadata string").coalesce(1).write.mode("overwrite").json(os.path.join(path, "metadata"))
    holdout.write.mode("overwrite").parquet(os.path.join(path, "holdout"))


def load_bundle(spark: SparkSession, path: str) -> tuple[CalibratedModel, DataFrame, dict]:
    """The saved model, its holdout rows and its metadata, from the files at ``path`` alone."""
    meta = json.loads(spark.read.json(os.path.join(path, "metadata")).first()["metadata"])
    members = []
    for k, m in enumerate(meta["members"]):
        target = os.path.join(path, f"member_{k}")
        if m["model_class"] in OWN_MODELS:
            fitted = OWN_MODELS[m["model_class"]].load_from(spark, target)
        else:
            fitted = MODEL_CLASSES[m["model_class"]].load(target)
        members.append(Member(Preprocessor(**m["prep"]), fitted, m["slope"], m["intercept"]))
    settings = {k: tuple(v) if isinstance(v, list) else v for k, v in meta["learner_settings"].items()}
    learner = LEARNER_CLASSES[meta["learner_class"]](**settings)
    model = CalibratedModel(learner, members, meta["numeric"], meta["categorical"], meta["threshold"], meta["types"])
    return model, spark.read.parquet(os.path.join(path, "holdout")), meta
