"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Smallest double step used to clip probabilities before taking logs
# (the machine epsilon of IEEE 754 double precision).
EPSILON = 2.220446049250313e-16

# Seed that keys every portable hash, so splits and samples repeat across runs
# and engines.
SEED = 42


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def yyyymmdd_to_date(c: str | Column) -> Column:
    """Parse an integer or text ``yyyyMMdd`` value; impossible dates become null."""
    return F.try_to_date(col(c).cast("string"), "yyyyMMdd")


def trim_all(c: str | Column) -> Column:
    """Strip white space (spaces, tabs, new lines) at both ends."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def blank_to_null_double(c: str | Column) -> Column:
    """Text to double; blank, white-space-only or non-numeric text gives null.

    NaN and infinity spellings are not decimal numbers and also give null.
    """
    text = trim_all(c)
    is_decimal = text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    return F.when(is_decimal, text.try_cast("double"))


def churn_label(c: str | Column, name: str = "Churn") -> Column:
    """Map trimmed ``Yes``/``1`` to 1 and ``No``/``0`` to 0, case-sensitively.

    Any other value stops the job with an error that names the bad value.
    """
    text = trim_all(c)
    return (
        F.when(text.isin("Yes", "1"), F.lit(1))
        .when(text.isin("No", "0"), F.lit(0))
        .otherwise(
            F.raise_error(
                F.concat(
                    F.lit(f"unknown {name} label: '"),
                    F.coalesce(col(c).cast("string"), F.lit("NULL")),
                    F.lit("' (expected Yes, No, 1 or 0)"),
                )
            )
        )
        .cast("int")
    )


def portable_hash(tag: str, key: str | Column, seed: int = SEED) -> Column:
    """First 32 bits of ``md5('<seed>:<tag>:<key>')`` as a non-negative integer.

    The same value is easy to compute in any SQL engine, so hash-driven splits
    and samples can be checked outside Spark.
    """
    text = F.concat(F.lit(f"{seed}:{tag}:"), col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def ratio_or_zero(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def clipped_log_loss(y: str | Column, p: str | Column) -> Column:
    """Per-row cross-entropy with ``p`` clipped to ``[eps, 1 - eps]``."""
    q = F.least(F.greatest(col(p).cast("double"), F.lit(EPSILON)), F.lit(1.0 - EPSILON))
    yy = col(y).cast("double")
    return -(yy * F.log(q) + (F.lit(1.0) - yy) * F.log(F.lit(1.0) - q))


def finite_or_zero(c: str | Column) -> Column:
    """Replace null, NaN and plus or minus infinity by 0.0."""
    x = col(c).cast("double")
    bad = x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    return F.when(bad, F.lit(0.0)).otherwise(x)


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def join_on_groups(left, right, keys, how: str = "inner"):
    """Join on ``keys`` treating null as a value, so a null group key still finds its row.

    Plain equi-joins never match nulls; group tables built by ``groupBy`` do
    keep a null group, and joining them back must not lose it.
    """
    keys = list(keys)
    if not keys:
        return left.crossJoin(right) if how == "inner" else left.join(right, how=how)
    l, r = left.alias("_l"), right.alias("_r")
    cond = None
    for k in keys:
        c = F.col(f"_l.`{k}`").eqNullSafe(F.col(f"_r.`{k}`"))
        cond = c if cond is None else cond & c
    extra = [c for c in right.columns if c not in keys]
    joined = l.join(r, cond, how)
    return joined.select(*[F.col(f"_l.`{c}`").alias(c) for c in left.columns], *[F.col(f"_r.`{c}`").alias(c) for c in extra])
