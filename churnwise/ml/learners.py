"""Churn learners as Spark ML fits over a vector column.

Each learner knows whether its inputs are standardised, whether rows carry
class-balancing weights, how to fit on a DataFrame of ``features``, ``label``
and ``weight`` columns, and which score its sigmoid calibration reads: the
margin where the model has one, otherwise the churn probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.columns import SEED
from churnwise.ml.boosting import BoostedModel, boost_trees
from churnwise.ml.forest import ForestModel, grow_forest
from churnwise.session import ship_package

FEATURES = "features"
LABEL = "label"
WEIGHT = "weight"


@dataclass
class Learner:
    """A model family with fixed settings."""

    name: str
    scale: bool = True
    weighted: bool = True
    params: dict = field(default_factory=dict)

    rows_per_task = 100_000  # of the training rows; not a setting of the model

    def fit(self, train: DataFrame):
        raise NotImplementedError

    def score(self, model, df: DataFrame, out: str, features: str = FEATURES) -> DataFrame:
        """``df`` plus the calibration score column ``out``."""
        raise NotImplementedError

    def probability(self, model, df: DataFrame, out: str, features: str = FEATURES) -> DataFrame:
        """``df`` plus the model's own churn probability ``out``."""
        return _spark_score(model, df, out, use_margin=False, features=features)

    def prepare(self, df: DataFrame, features: str = FEATURES) -> DataFrame:
        """Extra feature mapping applied before fitting and scoring (none by default)."""
        return df


def _unique(prefix: str) -> str:
    return f"_{prefix}_{np.random.default_rng().integers(1 << 30)}"


def _spark_score(model, df: DataFrame, out: str, use_margin: bool, features: str = FEATURES) -> DataFrame:
    raw, prob, pred = _unique("raw"), _unique("prob"), _unique("pred")
    model = model.copy()
    model.setFeaturesCol(features)
    for setter, col in (("setRawPredictionCol", raw), ("setProbabilityCol", prob), ("setPredictionCol", pred)):
        if hasattr(model, setter):
            getattr(model, setter)(col)
    scored = model.transform(df)
    value = vector_to_array(F.col(raw))[1] if use_margin else vector_to_array(F.col(prob))[1]
    return scored.withColumn(out, value).drop(*[c for c in (raw, prob, pred) if c in scored.columns])


@dataclass
class LogisticLearner(Learner):
    """Class-balanced logistic regression; C scales the data term as in the usual
    ``C * sum(w * loss) + penalty`` form, so Spark's regParam is 1 / (C * sum(w))."""

    name: str = "logistic_regression"
    C: float = 1.0
    l1_ratio: float = 0.0
    max_iter: int = 1000
    tol: float = 1e-8

    def fit(self, train: DataFrame):
        total = train.agg(F.sum(WEIGHT if self.weighted else F.lit(1.0))).first()[0]
        lr = LogisticRegression(
            featuresCol=FEATURES, labelCol=LABEL, regParam=1.0 / (self.C * float(total)), elasticNetParam=self.l1_ratio,
            standardization=False, maxIter=self.max_iter, tol=self.tol, family="binomial",
        )
        if self.weighted:
            lr.setWeightCol(WEIGHT)
        return lr.fit(train)

    def score(self, model, df, out, features=FEATURES):
        return _spark_score(model, df, out, use_margin=True, features=features)


@dataclass
class RandomForestLearner(Learner):
    """Class-balanced random forest on unscaled inputs, sqrt(features) tried per split."""

    name: str = "random_forest"
    scale: bool = False
    num_trees: int = 300
    max_depth: int = 8
    min_rows: int = 5

    def fit(self, train):
        ship_package(train.sparkSession)
        weights = {r[LABEL]: r["w"] for r in train.groupBy(LABEL).agg(F.avg(WEIGHT).alias("w")).collect()}  # the same for all rows of a class
        return grow_forest(train, FEATURES, LABEL, (weights.get(0.0, 1.0), weights.get(1.0, 1.0)), self.num_trees, self.max_depth, self.min_rows, SEED)

    def score(self, model, df, out, features=FEATURES):
        if not isinstance(model, ForestModel):  # saved by an earlier version
            return _spark_score(model, df, out, use_margin=False, features=features)
        ship_package(df.sparkSession)
        return df.withColumn(out, model.probability_column(features))

    def probability(self, model, df, out, features=FEATURES):
        return self.score(model, df, out, features)


@dataclass
class BoostedTreesLearner(Learner):
    """Gradient-boosted trees with logistic loss; rows unweighted."""

    name: str = "boosted_trees"
    scale: bool = False
    weighted: bool = False
    num_trees: int = 200
    step: float = 0.05
    max_depth: int = 3
    min_rows: int = 5

    rows_per_task = 500_000  # a task for each level of each tree, in which starting takes longer than counting fewer rows

    def fit(self, train):
        ship_package(train.sparkSession)
        return boost_trees(train, FEATURES, LABEL, self.num_trees, self.step, self.max_depth, self.min_rows)

    def score(self, model, df, out, features=FEATURES):
        if not isinstance(model, BoostedModel):  # saved by an earlier version
            return _spark_score(model, df, out, use_margin=False, features=features)
        ship_package(df.sparkSession)
        return df.withColumn(out, model.probability_column(features))

    def probability(self, model, df, out, features=FEATURES):
        return self.score(model, df, out, features)


@dataclass
class KernelSvmLearner(Learner):
    """Class-balanced support vector machine with an RBF kernel.

    The kernel is approximated by random Fourier features
    z(x) = sqrt(2 / D) cos(W x + b), W ~ N(0, 2 gamma), b ~ U[0, 2 pi]
    (Rahimi and Recht, 2007), followed by a linear SVM whose regParam is
    1 / (C * sum(w)). The feature map is a vectorised pandas UDF.
    """

    name: str = "rbf_svm"
    C: float = 300.0
    gamma: float = 0.01
    components: int = 300
    max_iter: int = 200

    rows_per_task = 25_000  # a row has ``components`` values, which the solver keeps

    def kernel_map(self, x: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(SEED)  # the same map for every batch of this width
        w = rng.normal(0.0, math.sqrt(2.0 * self.gamma), size=(self.components, x.shape[1]))
        b = rng.uniform(0.0, 2.0 * math.pi, size=self.components)
        return math.sqrt(2.0 / self.components) * np.cos(x @ w.T + b)

    def fit(self, train):
        ship_package(train.sparkSession)
        total = train.agg(F.sum(WEIGHT)).first()[0]

        @F.pandas_udf(T.ArrayType(T.DoubleType()))
        def mapped(x: pd.Series) -> pd.Series:
            return pd.Series(list(self.kernel_map(np.stack(x.to_numpy()))))

        train = train.withColumn(FEATURES, array_to_vector(mapped(vector_to_array(F.col(FEATURES)))))
        svc = LinearSVC(featuresCol=FEATURES, labelCol=LABEL, weightCol=WEIGHT, regParam=1.0 / (self.C * float(total)),
                        maxIter=self.max_iter, standardization=False)
        return svc.fit(train)

    def score(self, model, df, out, features=FEATURES):
        """The margin. Rows are mapped and scored in one step, so the ``components`` values of a row never leave it."""
        ship_package(df.sparkSession)
        coefficients, intercept = model.coefficients.toArray(), model.intercept

        @F.pandas_udf(T.DoubleType())
        def margin(x: pd.Series) -> pd.Series:
            return pd.Series(self.kernel_map(np.stack(x.to_numpy())) @ coefficients + intercept)

        return df.withColumn(out, margin(vector_to_array(F.col(features))))
