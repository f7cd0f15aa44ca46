"""Fit a small model on a bounded sample of labelled texts, in parallel parts whose weights are averaged."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 4


def fit_on_sample(docs: DataFrame, labels: DataFrame, fit: Callable, size: int, sample_rows: int) -> np.ndarray:
    """Mean of the ``size`` weights that ``fit`` learns in each part, by its rows.

    ``labels`` has (doc_id, label). At most ``sample_rows`` labelled rows are used, those with the smallest hashes of
    their ids; rows without a label or an id are left out. ``fit`` maps Arrow batches of (text, label) to
    at most one batch of (n, weights). Without any labelled row all weights are 0.
    """
    labels = labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "label")
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label")
    fitted = rows.repartition(PARTS).mapInArrow(fit, "n long, weights binary").collect()
    total = np.zeros(size, np.float32)
    for row in fitted:
        total += np.frombuffer(row.weights, np.float32) * np.float32(row.n / sum(r.n for r in fitted))
    return total
