"""Language identification, word by word, with a linear-chain conditional random field.

A word's features are its first and last one to three bytes, its runs of three bytes, and the word
itself (a lexicon learned from the sample), hashed into ``2**BITS`` rows of weights.
Learned transitions between languages tie neighbouring words together, so a text that
switches languages gets the language of each stretch. The forward-backward
recursion runs over chains of up to ``CHAIN`` words, all chains of a slice of texts at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.fitting import fit_on_sample
from churnwise.llm.words import BYTE_VALUES, Words, mix, slices, span_hashes, split_words
from churnwise.session import ship_package

BITS = 16
CHAIN = 64
STRETCH = 16  # words of one text in a row while training; stretches of many texts are shuffled
SAMPLE_ROWS = 4_000
RATE, BATCH = 0.3, 256


def word_features(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and, for each, the position in ``chosen`` of the word that has it."""
    size = words.ends[chosen] - words.starts[chosen]
    end = np.cumsum(size)
    start = end - size
    take = np.arange(end[-1] if len(end) else 0) + np.repeat(words.starts[chosen] - start, size)
    values, owner = BYTE_VALUES[words.data[take]], np.arange(len(chosen))
    spans = [(start, end, owner)]
    for k in (1, 2, 3):
        spans += [(start, np.minimum(start + k, end), owner), (np.maximum(end - k, start), end, owner)]
    inner = np.flatnonzero(np.arange(len(take)) + 3 <= np.repeat(end, size))
    spans.append((inner, inner + 3, np.repeat(owner, size)[inner]))
    found = [(mix(span_hashes(values, a, b) + np.uint64(kind)) >> np.uint64(64 - BITS)).astype(np.int64) for kind, (a, b, _) in enumerate(spans)]
    return np.concatenate(found), np.concatenate([o for _, _, o in spans])


def _sum_by(owner: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    return np.stack([np.bincount(owner, values[:, k], n) for k in range(values.shape[1])], axis=1)


def forward_backward(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, ...]:
    """Probability of each language at each word for ``scores`` (step, chain, language), and what it is made of."""
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(moves - moves.max())
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    ahead[0] = emit[0] / emit[0].sum(axis=1, keepdims=True)
    for t in range(1, len(emit)):
        now = ahead[t - 1] @ step * emit[t]
        ahead[t] = now / now.sum(axis=1, keepdims=True)
    for t in range(len(emit) - 2, -1, -1):
        now = (emit[t + 1] * back[t + 1]) @ step.T
        back[t] = now / now.sum(axis=1, keepdims=True)
    both = ahead * back
    return both / both.sum(axis=2, keepdims=True), ahead, back, emit, step


def expected_moves(ahead: np.ndarray, back: np.ndarray, emit: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Expected number of moves from each language to each other one."""
    pairs = np.zeros_like(step)
    for t in range(1, len(emit)):
        a, b = ahead[t - 1], emit[t] * back[t]
        pairs += (a / ((a @ step) * b).sum(axis=1, keepdims=True)).T @ b * step
    return pairs


def _fit(n_languages: int):
    def run(batches):
        features, label = [], []
        vocabulary: dict[int, int] = {}
        word_ids = []
        for batch in batches:
            labels = batch.column("label").to_numpy()
            for at, texts in slices(batch.column("text")):
                words = split_words(texts, lower=True)
                unique, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
                known = np.array([h in vocabulary for h in unique.tolist()], bool)
                found, owner = word_features(words, first[~known])
                base = len(vocabulary)
                vocabulary.update(zip(unique[~known].tolist(), range(base, base + int((~known).sum()))))
                features.append(np.stack([found, owner + base]))
                word_ids.append(np.array([vocabulary[h] for h in unique.tolist()], np.int64)[inverse])
                label.append(np.repeat(labels[at : at + len(texts)], np.diff(words.rows)))
        if not word_ids or sum(map(len, word_ids)) < CHAIN:
            return
        word, label, (feature, owner) = np.concatenate(word_ids), np.concatenate(label), np.concatenate(features, axis=1)
        order = np.argsort(owner, kind="stable")
        feature, bounds = feature[order], np.searchsorted(owner[order], np.arange(len(vocabulary) + 1))
        random = np.random.default_rng(5)
        stretches = random.permutation(len(word) // STRETCH)
        places = (stretches[: len(stretches) // (CHAIN // STRETCH) * (CHAIN // STRETCH), None] * STRETCH + np.arange(STRETCH)).reshape(-1, CHAIN)
        weights, moves = np.zeros((1 << BITS, n_languages)), np.zeros((n_languages, n_languages))
        seen, moves_seen = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
        for at in range(0, len(places), BATCH):
            chains = places[at : at + BATCH].T
            used, inverse = np.unique(word[chains], return_inverse=True)
            size = bounds[used + 1] - bounds[used]
            own = np.repeat(np.arange(len(used)), size)
            active = feature[np.repeat(bounds[used] - np.cumsum(size) + size, size) + np.arange(size.sum())]
            scores = _sum_by(own, weights[active], len(used))[inverse.reshape(chains.shape)]
            truth = np.eye(n_languages)[label[chains]]
            found, *parts = forward_backward(scores, moves)
            pairs = expected_moves(*parts)
            error = _sum_by(inverse.ravel(), (found - truth).reshape(-1, n_languages), len(used)) / chains.shape[1]
            slope = _sum_by(active, error[own], 1 << BITS)
            seen += slope**2
            weights -= RATE * slope / np.sqrt(seen)
            slope = (pairs - np.einsum("tci,tcj->ij", truth[:-1], truth[1:])) / chains.shape[1]
            moves_seen += slope**2
            moves -= RATE * slope / np.sqrt(moves_seen)
        flat = np.concatenate([weights.ravel(), moves.ravel()]).astype(np.float32)
        yield pa.RecordBatch.from_pydict({"n": [len(word)], "weights": [flat.tobytes()]})

    return run


def fit_languages(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[list[str], np.ndarray]:
    """Languages and weights learned from ``docs`` (doc_id, text) and ``labels`` (doc_id, label).

    See :func:`fit_on_sample` for the sample. The languages are all labels, a short list by nature.
    """
    ship_package(docs.sparkSession)
    languages = sorted(r[0] for r in labels.select("label").where(F.col("label").isNotNull()).distinct().collect())
    number = F.array_position(F.array(*[F.lit(x) for x in languages]).cast("array<string>"), F.col("label")) - 1
    size = (1 << BITS) * len(languages) + len(languages) ** 2
    return languages, fit_on_sample(docs, labels.select("doc_id", F.when(F.col("label").isNotNull(), number).alias("label")), _fit(len(languages)), size, sample_rows)


def language_shares(texts: pa.Array, weights: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Expected share of each language in each text's words."""
    words = split_words(texts, lower=True)
    n = len(moves)
    if not len(words.hashes):
        return np.zeros((len(texts), n))
    _, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
    feature, owner = word_features(words, first)
    scores = _sum_by(owner, weights[feature], len(first))
    count = np.diff(words.rows)
    chains = -(-count // CHAIN)
    row = np.repeat(np.arange(len(texts)), count)
    within = np.arange(len(row)) - words.rows[row]
    chain = (np.cumsum(chains) - chains)[row] + within // CHAIN
    laid = np.zeros((CHAIN, chains.sum(), n))  # steps after a chain's end say nothing
    laid[within % CHAIN, chain] = scores[inverse]
    found = forward_backward(laid, moves)[0][within % CHAIN, chain]
    return _sum_by(row, found, len(texts)) / np.maximum(count, 1)[:, None]


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def text_language(text: Column, languages: list[str], weights: np.ndarray) -> Column:
    """Struct of ``lang``, the language that most words of the whole text are in, and ``score``, its expected share.

    A null text or one without letters is ``und`` with score 0, as is any text without a
    language to choose from. Of equal shares the first language by name wins.
    """
    n = len(languages)
    if not n:
        return F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    table, moves = weights[: n << BITS].reshape(-1, n), weights[n << BITS :].reshape(n, n)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        lang, score = [], []
        for _, part in slices(texts):
            shares = language_shares(part, table, moves)
            for row, text in enumerate(part):
                known = has_letter(text.as_py())
                best = int(shares[row].argmax()) if known else -1
                lang.append(languages[best] if known else "und")
                score.append(min(1.0, float(shares[row][best])) if known else 0.0)
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    return predict.asNondeterministic()(text)
