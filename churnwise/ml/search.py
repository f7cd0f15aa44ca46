"""Random search over a learner family's settings, scored by fold average precision.

Settings are drawn from each family's space with a seeded generator. Every
(setting, fold) pair is an independent Spark fit on the other folds, scored by
average precision on the held-out fold; fits run concurrently from a thread
pool, as Spark ML's cross-validation does with ``parallelism``.
"""

from __future__ import annotations

import math
import statistics
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.ml.calibrated import cached_design, design
from churnwise.ml.learners import (
    LABEL,
    BoostedTreesLearner,
    KernelSvmLearner,
    Learner,
    LogisticLearner,
    RandomForestLearner,
)
from churnwise.ml.mlp import MlpLearner
from churnwise.operators.features import fit_preprocessor
from churnwise.operators.metrics import ranking_metrics

# Spark's trees accept depths up to 30.
MAX_TREE_DEPTH = 30


def _log_uniform(rng, lo, hi):
    return float(math.exp(rng.uniform(math.log(lo), math.log(hi))))


def sample_settings(family: str, n: int, seed: int = 42) -> list[dict]:
    """``n`` settings of a family's search space."""
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(n):
        if family == "logistic_regression":
            out.append({"C": _log_uniform(rng, 1e-4, 1e4), "l1_ratio": float(rng.uniform(0, 1))})
        elif family == "rbf_svm":
            out.append({"C": _log_uniform(rng, 1e2, 1e3), "gamma": _log_uniform(rng, 1e-4, 1.0)})
        elif family == "random_forest":
            out.append({"num_trees": int(rng.integers(300, 501)), "max_depth": min(MAX_TREE_DEPTH, int(rng.integers(5, 41))),
                        "min_rows": int(rng.integers(1, 11))})
        elif family == "boosted_trees":
            out.append({"num_trees": int(rng.integers(200, 301)), "step": _log_uniform(rng, 0.01, 0.3),
                        "max_depth": int(rng.integers(3, 11)), "min_rows": int(rng.integers(1, 11))})
        elif family == "neural_network":
            hidden = [(128,), (256,), (128, 64)][int(rng.integers(0, 3))]
            out.append({"hidden": hidden, "alpha": _log_uniform(rng, 1e-5, 1e-2), "learning_rate": _log_uniform(rng, 1e-4, 1e-2)})
        else:
            raise ValueError(f"unknown family {family}")
    return out


BASE_LEARNERS = {
    "logistic_regression": LogisticLearner(max_iter=300, tol=1e-6),
    "rbf_svm": KernelSvmLearner(),
    "random_forest": RandomForestLearner(),
    "boosted_trees": BoostedTreesLearner(),
    "neural_network": MlpLearner(),
}


def learner_for(family: str, settings: dict) -> Learner:
    return replace(BASE_LEARNERS[family], **settings)


def random_search(spark: SparkSession, train: DataFrame, numeric, categorical, label: str, fold: str, family: str,
                  n_iter: int = 20, seed: int = 42, parallelism: int = 4) -> DataFrame:
    """One row per candidate: its settings, mean and population deviation of fold average precision, rank."""
    folds = sorted(r[0] for r in train.select(fold).distinct().collect())
    settings = sample_settings(family, n_iter, seed)
    train = train.cache()
    preps = {k: None for k in folds}
    for k in folds:
        learner = BASE_LEARNERS[family]
        preps[k] = fit_preprocessor(train.where(F.col(fold) != k), numeric, categorical, scale_numeric=learner.scale)
    designs = {}
    for k in folds:
        learner, fit_rows, held_rows = BASE_LEARNERS[family], train.where(F.col(fold) != k), train.where(F.col(fold) == k)
        fit_df = cached_design(design(fit_rows, preps[k], label, weighted=learner.weighted), fit_rows.count(), learner.rows_per_task)
        held = cached_design(design(held_rows, preps[k], label), held_rows.count(), learner.rows_per_task)
        designs[k] = (fit_df, held)

    def run(task):
        i, k = task
        learner = learner_for(family, settings[i])
        fit_df, held = designs[k]
        model = learner.fit(learner.prepare(fit_df))
        scored = learner.score(model, learner.prepare(held), "_s").withColumn("_g", F.lit(1))
        ap = ranking_metrics(scored, ["_g"], y=LABEL, p="_s").first()["average_precision"]
        return i, k, ap

    tasks = [(i, k) for i in range(len(settings)) for k in folds]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(run, tasks))
    for fit_df, held in designs.values():
        fit_df.unpersist()
        held.unpersist()
    train.unpersist()
    rows = []
    for i, s in enumerate(settings):
        aps = [ap for j, _, ap in results if j == i and ap is not None]
        rows.append((family, i + 1, {k: str(v) for k, v in s.items()}, statistics.fmean(aps) if aps else None,
                     statistics.pstdev(aps) if aps else None))
    order = sorted(range(len(rows)), key=lambda j: (-(rows[j][3] if rows[j][3] is not None else -math.inf), rows[j][1]))
    rank = {j: r + 1 for r, j in enumerate(order)}
    out = [(*row, rank[j]) for j, row in enumerate(rows)]
    return spark.createDataFrame(out, "model_name string, candidate int, params map<string,string>, "
                                      "mean_average_precision double, std_average_precision double, rank int")
