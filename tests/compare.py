"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("reviews", "product_meta", "review_labels", "store_aliases", "feed_lines", "new_reviews")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict)):
        return norm(v.item())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    try:
        import numpy as np

        if isinstance(v, np.ndarray):
            return tuple(norm(x) for x in v.tolist())
    except ImportError:
        pass
    return v


def _sort_key(row):
    def k(x):
        if x is None:
            return (0, "")
        if isinstance(x, float):
            return (1, f"{x:.5e}")
        return (1, repr(x))
    return tuple(k(x) for x in row)


def close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark_df, con, sql: str, max_report: int = 5):
    cols = spark_df.columns
    got = [tuple(norm(r[c]) for c in cols) for r in spark_df.collect()]
    ref = con.execute(sql).fetchall()
    ref = [tuple(norm(x) for x in r) for r in ref]
    problems = []
    if len(got) != len(ref):
        problems.append(f"row count {len(got)} != {len(ref)}")
    got.sort(key=_sort_key)
    ref.sort(key=_sort_key)
    for g, r in zip(got, ref):
        if len(g) != len(r) or not all(close(x, y) for x, y in zip(g, r)):
            problems.append(f"spark {g!r}\n  sql {r!r}")
            if len(problems) >= max_report:
                break
    return problems
