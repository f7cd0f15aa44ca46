"""Compact forms of what the corpus jobs shuffle and store: packed texts and saved tables."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.words import SLICE_BYTES, slices
from churnwise.session import job_folder


def packed(text: str) -> Column:
    """The text column, each value compressed by itself; null stays null."""

    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor().compress
        return pa.array([None if x is None else compress(x) for x in texts.cast(pa.binary()).to_pylist()], pa.binary())

    return pack(text)


def unpack(data: pa.Array) -> pa.Array:
    decompress = zstandard.ZstdDecompressor().decompress
    return pa.array([None if x is None else decompress(x) for x in data.to_pylist()], pa.binary()).cast(pa.string())


def unpacked(text: Column) -> Column:
    """The texts of a column made by ``packed``."""

    @F.arrow_udf("string")
    def plain(data: pa.Array) -> pa.Array:
        return unpack(data)

    return plain(text)


def unpacked_slices(data: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Runs of packed texts as plain ones, each with the row it begins at."""
    for at, part in slices(data, SLICE_BYTES // 4):
        yield at, unpack(part)


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read again.

    It cuts lineage like a checkpoint; rows of numbers take a fraction of the space.
    """
    folder = job_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
