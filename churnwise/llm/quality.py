"""Text quality classifier: hashed word n-grams, logistic regression fitted by FTRL-proximal updates.

Every word gives two features: the word itself and the pair it forms with the
word before it, hashed into ``2**BITS`` weights. A pair of equal words is one
feature whatever the word, so runs of one word look alike in any vocabulary.
A text's score is the logistic function of the mean weight of its features.

Training takes a bounded sample of labelled rows. Each partition of the sample
runs its own pass of follow-the-regularised-leader updates, and the weights are
averaged; a lost executor only repeats its partition.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.fitting import fit_on_sample
from churnwise.llm.words import Words, mix, slices, split_words
from churnwise.session import ship_package

BITS = 18
SAMPLE_ROWS = 20_000
EPOCHS = 2
ALPHA, BETA, L1, L2 = 2.0, 0.05, 2e-4, 1e-3
SCALE = 20.0  # of the mean of a text's feature weights

_PAIR = np.uint64(0xD6E8FEB86659FD93)
_FIRST, _SAME = np.uint64(1), np.uint64(2)


def features(words: Words) -> np.ndarray:
    """Feature numbers, one row of two for each word."""
    h = words.hashes
    before = np.empty_like(h)
    before[1:] = h[:-1]
    before[words.rows[:-1][np.diff(words.rows) > 0]] = _FIRST
    pairs = np.where(before == h, _SAME, mix(before * _PAIR + h))
    return (np.stack([h, pairs], axis=1) >> np.uint64(64 - BITS)).astype(np.int64)


def mean_weights(words: Words, weights: np.ndarray) -> np.ndarray:
    """Mean weight of each row's features; 0 for a row without words."""
    total = np.zeros(len(words.hashes) + 1)
    np.cumsum(weights[features(words)].sum(axis=1), out=total[1:])
    n = np.diff(words.rows)
    return (total[words.rows[1:]] - total[words.rows[:-1]]) / np.maximum(2 * n, 1)


def ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = EPOCHS) -> np.ndarray:
    """Weights, the intercept last, after FTRL-proximal updates over ``(features, values, label)`` rows."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(i):
        zi = z[i]
        return np.where(np.abs(zi) <= L1, 0.0, (np.sign(zi) * L1 - zi) / ((BETA + np.sqrt(n[i])) / ALPHA + L2))

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            i, x, label = rows[k]
            w = weights(i)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            step = (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / ALPHA
            z[i] += g - step * w
            n[i] += g * g
    return weights(np.arange(len(z)))


def _fit_partition(batches):
    rows = []
    for batch in batches:
        labels = batch.column("label").to_pylist()
        for at, texts in slices(batch.column("text")):
            words = split_words(texts)
            found = features(words)
            for k in range(len(texts)):
                own = found[words.rows[k] : words.rows[k + 1]].ravel()
                i, count = np.unique(own, return_counts=True)
                rows.append((np.append(i, 1 << BITS), np.append(SCALE * count / max(len(own), 1), 1.0), labels[at + k]))
    if rows:
        yield pa.RecordBatch.from_pydict({"n": [len(rows)], "weights": [ftrl(rows).astype(np.float32).tobytes()]})


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Weights learned from ``docs`` (doc_id, text) and ``labels`` (doc_id, label 0 or 1).

    See :func:`fit_on_sample` for the sample.
    """
    ship_package(docs.sparkSession)
    labels = labels.select("doc_id", F.col("label").cast("int").alias("label"))
    return fit_on_sample(docs, labels, _fit_partition, (1 << BITS) + 1, sample_rows)


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """Probability that a text is of good quality.

    The whole text counts. A null text or one without words gets the share of good
    texts that the intercept stands for.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [mean_weights(split_words(part), weights[:-1]) for _, part in slices(texts)]
        return pa.array(1 / (1 + np.exp(-(SCALE * np.concatenate([*found, np.empty(0)]) + weights[-1]))))

    return score.asNondeterministic()(text)
