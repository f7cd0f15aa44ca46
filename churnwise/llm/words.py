"""Words of whole texts as 64-bit hashes, computed on Arrow string columns with NumPy.

Separators are ASCII, so a text's UTF-8 bytes split exactly as its characters do:
every byte of a longer character counts as part of a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = bytes([32, *range(9, 14)])
NOT_ALPHANUMERIC = bytes([*range(0, 48), *range(58, 97), *range(123, 128)])

# Texts are taken in slices of this many bytes, so that a task's memory does not
# grow with the size of its Arrow batches. A longer text is a slice of its own.
SLICE_BYTES = 4_000_000
PIECE_BYTES = 1 << 20

BYTE_VALUES = np.random.default_rng(2024).integers(1, 2**63, 256).astype(np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of some rows: row ``i`` has words ``rows[i]`` to ``rows[i + 1]``."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray  # byte positions in ``data``
    ends: np.ndarray
    data: np.ndarray  # the rows' UTF-8 bytes, lower-cased if asked for

    def text(self, first: int, last: int) -> bytes:
        """The words ``first`` to ``last`` (exclusive), joined by one space."""
        return b" ".join(self.data[s:e].tobytes() for s, e in zip(self.starts[first:last], self.ends[first:last]))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to at least ``n - 1``, modulo 2**64."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        size = 1 << max(12, int(n - 1).bit_length())
        have = np.full(size, base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _powers[int(base)] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each span ``values[start:end]``; equal spans have equal hashes anywhere."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=total[1:])
    sums = (total[ends] - total[starts]) * powers(_BASE_INVERSE, len(values) + 1)[starts]
    return mix(sums + (ends - starts).astype(np.uint64) * _BASE)


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one row, and the word each begins at."""
    n = len(words.hashes)
    if n < size:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    first = np.arange(n - size + 1)
    last_row = np.repeat(words.rows[1:], np.diff(words.rows))[: len(first)]
    first = first[first + size <= last_row]
    return span_hashes(words.hashes, first, first + size), first


def split_words(texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False) -> Words:
    """Words of every text; a null text has none."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    bounds = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.empty(0, np.uint8)
    bounds = bounds - bounds[0]
    if lower:
        data = _LOWER[data]
    in_word = np.ones(256, bool)
    in_word[list(separators)] = False
    inside = in_word[data]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    first[cuts] = inside[cuts]
    last[:-1] &= ~inside[1:]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + PIECE_BYTES, "right")))
        begin = starts[at]
        hashes[at:to] = span_hashes(BYTE_VALUES[data[begin : ends[to - 1]]], starts[at:to] - begin, ends[at:to] - begin)
        at = to
    return Words(hashes, np.searchsorted(starts, bounds), starts, ends, data)


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Runs of texts of about ``size`` bytes together, each with the row it begins at."""
    total = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + size, "right")))
        yield at, texts.slice(at, to - at)
        at = to
