"""Remove blocks of lines that other texts already have.

Every two neighbouring lines of a text are a block, and so is a text's only line. Longer blocks
are made of these, so wherever a copied block stands and whatever surrounds it, all of its lines are found.
Blocks are compared over all texts by a 128-bit digest of their bytes.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.storage import saved
from churnwise.llm.words import slices, split_words
from churnwise.session import ship_package


def _blocks(batches):
    """Map (doc_id, text) to the number of each block's first line, and its digest as two longs."""
    for batch in batches:
        for at, texts in slices(batch.column("text")):
            lines = split_words(texts, b"\n")
            total = np.diff(lines.rows)
            count = np.maximum(total - 1, np.minimum(total, 1))
            row = np.repeat(np.arange(len(total)), count)
            line = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            first = lines.rows[row] + line
            last = np.minimum(first + 1, lines.rows[row + 1] - 1)
            data = memoryview(lines.data)
            digests = b"".join(blake2b(data[a:b], digest_size=16).digest() for a, b in zip(lines.starts[first].tolist(), lines.ends[last].tolist()))
            high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").take(pa.array(at + row)), "line": line.astype(np.int32), "high": high.copy(), "low": low.copy()})


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_lines`` and ``n_removed_lines``.

    A line is removed when it and a neighbour also stand together earlier: in a row with a smaller doc_id, or
    further up in the same text. The only line of a text is removed when an earlier text is that line alone. So
    the first copy of every line stays. Blank lines aren't counted; between two lines they are compared like all bytes.
    A null text has no lines and stays null. Rows with one id should be one row; rows without an id keep their
    lines. Columns with these names are replaced.
    """
    ship_package(docs.sparkSession)
    known = docs.select("doc_id", "text").where(F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    kind = docs.schema["doc_id"].dataType.simpleString()
    blocks = known.mapInArrow(_blocks, f"doc_id {kind}, line int, high long, low long")
    at = F.struct("doc_id", "line")
    groups = blocks.groupBy("high", "low").agg(F.count(F.lit(1)).alias("n"), F.min(at).alias("first"))
    # Saved, the join shuffles both sides itself and can split a very common block over several tasks.
    repeated = saved(groups.where("n > 1").select("high", "low", "first"), "repeated_lines")
    drop = blocks.join(repeated, ["high", "low"]).where(at != F.col("first"))
    drop = drop.groupBy("doc_id").agg(F.collect_list("line").alias("drop"))

    @F.arrow_udf("struct<kept_text: string, n_lines: bigint, n_removed_lines: bigint>")
    def keep(texts: pa.Array, drop: pa.Array) -> pa.Array:
        out = []
        for start, part in slices(texts):
            lines = split_words(part, b"\n")
            for row in range(len(part)):
                own, begin, total = drop[start + row], int(lines.rows[row]), int(lines.rows[row + 1] - lines.rows[row])
                if not own.is_valid:
                    out.append({"kept_text": part[row].as_py(), "n_lines": total, "n_removed_lines": 0})
                    continue
                stays = np.ones(total + 2, bool)
                blocks = np.array(own.as_py())
                stays[blocks] = stays[blocks + 1] = False
                stays[total:] = False
                edges = begin + np.flatnonzero(np.diff(stays, prepend=False))
                runs = [lines.data[lines.starts[a] : lines.ends[b - 1]].tobytes() for a, b in zip(edges[::2], edges[1::2])]
                out.append({"kept_text": b"\n".join(runs).decode(), "n_lines": total, "n_removed_lines": total - int(stays.sum())})
        return pa.array(out, pa.struct([("kept_text", pa.string()), ("n_lines", pa.int64()), ("n_removed_lines", pa.int64())]))

    added = {"kept_text", "n_lines", "n_removed_lines"}
    own = [c for c in docs.columns if c.lower() not in added]
    others = F.struct(*[F.col(f"`{c}`") for c in own if c.lower() != "text"]).alias("own")
    joined = docs.select("doc_id", "text", others).join(drop, "doc_id", "left").withColumn("kept", keep.asNondeterministic()("text", "drop"))
    return joined.select(*[F.col("text").alias(c) if c.lower() == "text" else F.col("own")[c].alias(c) for c in own], "kept.*")
