"""Compare a Spark job's result with its DuckDB reference SQL.

Both results are turned into lists of plain Python rows, sorted on a
normalised key, and compared row by row; doubles agree within a relative
tolerance, lists element by element, and timestamps in UTC.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb

PLANS = Path(__file__).resolve().parent.parent / "playerpulse" / "plans"
TABLES = ("players", "score_requests", "batch_requests", "segment_catalog")


def reference_sql(name: str) -> str:
    return (PLANS / f"{name}.sql").read_text()


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return v
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return float(v)
    except ImportError:
        pass
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        if math.isinf(v):
            return (1, "inf" if v > 0 else "-inf")
        return (2, f"{v:.8e}")
    if isinstance(v, bool):
        return (3, str(v))
    if isinstance(v, int):
        return (2, f"{float(v):.8e}")
    if isinstance(v, tuple):
        return (4, tuple(_key(x) for x in v))
    return (5, str(v))


def _close(a, b, rel=1e-9, abs_tol=1e-12) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare(spark_df, sql: str, data_dir: str, rel: float = 1e-9) -> list[str]:
    """Differences between the job's rows and the reference rows (empty when equal)."""
    cols = spark_df.columns
    ref_cols, ref_rows = duckdb_rows(sql, data_dir)
    problems = []
    if [c.lower() for c in ref_cols] != [c.lower() for c in cols]:
        problems.append(f"columns differ: {cols} vs {ref_cols}")
        return problems
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in ref_rows]
    if len(got) != len(want):
        problems.append(f"row count {len(got)} vs reference {len(want)}")
    got.sort(key=lambda r: tuple(_key(v) for v in r))
    want.sort(key=lambda r: tuple(_key(v) for v in r))
    for i, (g, w) in enumerate(zip(got, want)):
        if not _close(g, w, rel):
            problems.append(f"row {i}: {g} vs {w}")
            if len(problems) > 5:
                break
    return problems
