"""Align the tokens that two tokenizers cut one text into, with sparse incidence matrices.

Both tokenizers cut the same bytes, so each token owns a range of them. A sparse matrix says which tokens touch which bytes;
the product of one tokenizer's matrix with the other's transposed has an entry for every two tokens that share a byte. With
each token's last byte alone, the product holds the tokens that end together. The places where both end cut the text into groups, and a
product over groups instead of bytes links all tokens of a group.

Matrices are in compressed rows (CSR) and multiplied row by row, after Gustavson: a row of the product adds up the rows of the right
matrix that the left row's entries name.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from churnwise.llm.storage import saved
from churnwise.llm.words import slices
from churnwise.session import ship_package

SLICE = 300_000  # bytes of text aligned together
BROADCAST_PAIRS = 2_000_000  # pairs of ids, some 50 MB
LINKS = ("end", "overlap", "group")


class Csr(NamedTuple):
    """A matrix of zeros and ones: row ``i`` has its ones in columns ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int


def incidence(columns: np.ndarray, per_row: np.ndarray, width: int) -> Csr:
    return Csr(np.concatenate([[0], np.cumsum(per_row)]), columns, width)


def transposed(m: Csr) -> Csr:
    rows = np.repeat(np.arange(len(m.starts) - 1), np.diff(m.starts))
    return incidence(rows[np.argsort(m.columns, kind="stable")], np.bincount(m.columns, minlength=m.width), len(m.starts) - 1)


def product(a: Csr, b: Csr) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and values of the entries of ``a @ b``, in row order."""
    per_one = np.diff(b.starts)[a.columns]
    rows = np.repeat(np.repeat(np.arange(len(a.starts) - 1), np.diff(a.starts)), per_one)
    before = np.cumsum(per_one) - per_one
    picked = np.arange(len(rows)) + np.repeat(b.starts[a.columns] - before, per_one)
    cells, values = np.unique(rows * max(b.width, 1) + b.columns[picked], return_counts=True)
    return cells // max(b.width, 1), cells % max(b.width, 1), values


def linked(a_ends: np.ndarray, b_ends: np.ndarray, by: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked tokens of two cuts of the same bytes, given where each token ends, and how many columns each two share.

    ``by`` is "end" for tokens that end together, "overlap" for those that share a byte, or "group" for those between the
    same two common ends.
    """
    size = int(a_ends[-1]) if len(a_ends) else 0
    if by == "overlap":
        matrices = [incidence(np.arange(size), np.diff(ends, prepend=0), size) for ends in (a_ends, b_ends)]
    elif by == "end":
        matrices = [incidence(ends - 1, np.ones(len(ends), np.int64), size) for ends in (a_ends, b_ends)]
    else:
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        matrices = [incidence(np.searchsorted(common, ends), np.ones(len(ends), np.int64), len(common)) for ends in (a_ends, b_ends)]
    return product(matrices[0], transposed(matrices[1]))


# How byte-level BPE vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_vocabulary(content: bytes) -> dict[bytes, int]:
    """Ids of a byte-level BPE's entries, without special tokens.

    The file writes a byte as its Latin-1 character if that is printable, and the others as characters from 256 on. Its ids
    must follow the order of its merges.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
    model = json.loads(content)["model"]
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    ids = [model["vocab"][m] for m in merged]
    if ids != list(range(256, 256 + len(ids))):
        raise ValueError("the ids of a byte-level BPE must follow the order of its merges")
    return {bytes(byte[c] for c in entry): i for entry, i in model["vocab"].items()}


class Tokenizer:
    """Token ids of texts, and the bytes that each id stands for.

    ``name`` tells the kind: ``.json`` is a byte-level BPE (:func:`byte_vocabulary`), ``.model`` a sentencepiece model that
    puts a space before the text. The other kind gets that space here, so both cut the same bytes.
    """

    def __init__(self, name: str, content: bytes):
        if name.endswith(".json"):
            import tiktoken

            ids = byte_vocabulary(content)
            model = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ids, special_tokens={})
            entries = {i: entry for entry, i in ids.items()}
            self.encode = lambda texts: [model.encode_ordinary(" " + t) for t in texts]
        elif name.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_proto=content)
            entries = {i: bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())}
            self.encode = lambda texts: model.encode(texts, num_threads=1)
        else:
            raise ValueError(f"{name} is neither a .json nor a .model tokenizer")
        self.bytes = [entries.get(i, b"") for i in range(max(entries) + 1)]
        self.lengths = np.array([len(b) for b in self.bytes])
        self.names = {close: np.array([f"{i}{close}" for i in range(len(self.bytes))], object) for close in ",|;"}


@lru_cache(maxsize=4)
def loaded(name: str, content: bytes) -> Tokenizer:
    """The tokenizer, read once in each Python worker."""
    return Tokenizer(name, content)


def read_tokenizer(path: str) -> tuple[str, bytes]:
    """Name and content of a tokenizer's file; a name alone is looked up in the folder TOKENIZER_DIR."""
    if not os.path.dirname(path):
        path = os.path.join(os.environ["TOKENIZER_DIR"], path)
    with open(path, "rb") as file:
        return os.path.basename(path), file.read()


def _align(texts: list[str | None], a: Tokenizer, b: Tokenizer, by: str) -> dict[str, pa.Array]:
    size = len(texts)
    filled = [t or "" for t in texts]
    ids = [list(model.encode(filled)) for model in (a, b)]
    for k, text in enumerate(filled):
        whole = b" " + text.encode()
        if not text or any(b"".join(map(model.bytes.__getitem__, own[k])) != whole for model, own in zip((a, b), ids)):
            ids[0][k] = ids[1][k] = []
    counts = [np.array([len(x) for x in own], np.int64) for own in ids]
    flat = [np.fromiter(chain.from_iterable(own), np.int64, int(n.sum())) for own, n in zip(ids, counts)]
    ends = [np.cumsum(model.lengths[own]) for model, own in zip((a, b), flat)]
    row = [np.repeat(np.arange(size), n) for n in counts]

    common = np.intersect1d(*ends, assume_unique=True)
    group = [np.searchsorted(common, e) for e in ends]
    n_groups = np.bincount(row[0][np.searchsorted(ends[0], common)], minlength=size)

    # Groups as text: ids of one side joined by commas, a bar between the sides, a semicolon between groups.
    last = [np.append(g[1:] != g[:-1], True)[: len(g)] for g in group]
    order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
    written = np.concatenate([np.where(end, model.names[close][own], model.names[","][own]) for model, own, end, close in zip((a, b), flat, last, "|;")])[order].tolist()
    cuts = np.concatenate([[0], np.cumsum(counts[0] + counts[1])]).tolist()
    groups = ["".join(written[i:j])[:-1] for i, j in zip(cuts, cuts[1:])]

    i, j, _ = linked(*ends, by)
    width = len(b.bytes)
    pair_row, pairs = row[0][i], flat[0][i] * width + flat[1][j]
    order = np.lexsort((pairs, pair_row))
    pairs, pair_row = pairs[order], pair_row[order]
    new = np.flatnonzero(np.concatenate([[True], (pairs[1:] != pairs[:-1]) | (pair_row[1:] != pair_row[:-1])])[: len(pairs)])
    times = np.diff(np.append(new, len(pairs)))
    links = pa.StructArray.from_arrays([pa.array((pairs[new] // width).astype(np.int32)), pa.array((pairs[new] % width).astype(np.int32)), pa.array(times.astype(np.int32))], ["a", "b", "times"])
    bounds = np.searchsorted(pair_row[new], np.arange(size + 1)).astype(np.int32)
    return {
        "n_a": pa.array(counts[0]), "n_b": pa.array(counts[1]), "n_groups": pa.array(n_groups.astype(np.int64)),
        "groups": pa.array(groups, pa.string()), "links": pa.ListArray.from_arrays(pa.array(bounds), links),
    }


ALIGNED = "n_a bigint, n_b bigint, n_groups bigint, groups string, links array<struct<a: int, b: int, times: int>>"


def align_tokens(docs: DataFrame, a: str, b: str, by: str = "end") -> DataFrame:
    """``docs`` with how the tokens of two tokenizers line up in its ``text``.

    ``a`` and ``b`` name tokenizer files (:func:`read_tokenizer`), which travel to the tasks. ``n_a`` and ``n_b`` count
    tokens, ``n_groups`` the groups between common ends; ``groups`` lists their ids as ``a1,a2|b1;a3|b2,b3``; ``links`` has each pair of
    ids linked by ``by`` (:func:`linked`) and how many times. A text that is null or empty, or that a
    tokenizer doesn't give back byte for byte, has no tokens: zeros and empty lists. Columns with these names are replaced.
    """
    if by not in LINKS:
        raise ValueError(f"links go by one of {LINKS}, not {by}")
    ship_package(docs.sparkSession)
    files = docs.sparkSession.sparkContext.broadcast([read_tokenizer(a), read_tokenizer(b)])
    added = StructType.fromDDL(ALIGNED)
    own = [c for c in docs.columns if c.lower() not in added.names]

    def align(batches):
        models = [loaded(*file) for file in files.value]
        for batch in batches:
            for at, texts in slices(batch.column("text"), SLICE):
                found = _align(texts.to_pylist(), *models, by)
                rows = batch.slice(at, len(texts))
                yield pa.RecordBatch.from_arrays([*[rows.column(c) for c in own], *found.values()], [*own, *found])

    docs = docs.select(*[F.col(f"`{c}`") for c in own])
    return docs.mapInArrow(align, StructType([*docs.schema.fields, *added.fields]))


def link_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, count, best) for each linked pair of ids: its links in all rows of ``links``, and whether no other ``a`` has more with this ``b``.

    One row for each pair of ids, so its size follows the vocabularies, not the texts.
    """
    pairs = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.sum("times").alias("count"))
    return pairs.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def with_link_strength(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` in place of ``links``.

    ``n_links`` counts a text's links, ``n_best`` those whose pair is the most frequent one of its ``b`` in all
    texts, ties included, and ``count_sum`` adds up the frequencies of all its links. Rows without links get zeros.
    The other columns are kept, but for ones with these names.
    """
    added = ("links", "n_links", "n_best", "count_sum")
    own = [c for c in aligned.columns if c.lower() not in added]
    rows = saved(aligned.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("own"), "links", F.monotonically_increasing_id().alias("row")), "token_alignment")
    counts = saved(link_counts(rows), "token_alignment")
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    each = rows.select("row", F.inline("links")).join(counts, ["a", "b"])
    total = each.groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")
    )
    joined = rows.select("row", "own").join(total, "row", "left")
    return joined.select("own.*", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in added[1:]])
