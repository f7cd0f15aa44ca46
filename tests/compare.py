"""Order-insensitive comparison of Spark results with DuckDB results.

Doubles are compared with a relative tolerance: the engines add floating
point numbers in different orders.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "subscriber_labels", "member_profiles", "payment_transactions", "user_logs", "telco_customers",
    "holdout_predictions", "score_requests",
)


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "" if math.isinf(v) else f"{v:.4g}", float(v) if math.isinf(v) else 0.0))
        elif v is None:
            out.append((0, "", 0.0))
        else:
            out.append((2, repr(v), 0.0))
    return out


def same(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def diff(spark_rows, duck_rows, rel: float = 1e-9, show: int = 5) -> str | None:
    a = sorted((tuple(norm(v) for v in r) for r in spark_rows), key=sort_key)
    b = sorted((tuple(norm(v) for v in r) for r in duck_rows), key=sort_key)
    if len(a) != len(b):
        return f"rows spark={len(a)} duckdb={len(b)}\nspark: {a[:show]}\nduckdb: {b[:show]}"
    bad = [(x, y) for x, y in zip(a, b) if not same(x, y, rel)]
    if not bad:
        return None
    return f"{len(bad)} of {len(a)} rows differ, e.g.\n" + "\n".join(f"spark:  {x}\nduckdb: {y}" for x, y in bad[:show])
