"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["movies", "tags", "tag_relevance", "movie_links", "kg_triples", "viewers", "ratings",
          "prediction_events", "feedback", "slate_log", "trajectory_log"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        return f
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is None:
            v = v.tz_localize("UTC")
        return v.tz_convert("UTC").isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _sort_key(row):
    def k(x):
        if x is None:
            return (0, "")
        if isinstance(x, float):
            return (1, f"{round(x, 4):+.4f}")
        if isinstance(x, tuple):
            return (2, tuple(k(y) for y in x))
        return (3, str(x))
    return tuple(k(x) for x in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    collected = df.collect()
    return df.columns, [tuple(_norm(v) for v in r) for r in collected]


def compare(df, sql: str, data_dir: str, rel: float = 1e-6, abs_tol: float = 1e-6) -> list[str]:
    """Differences between the Spark rows of ``df`` and the rows of ``sql``; empty when equal as multisets."""
    cur = duck(data_dir).execute(sql)
    exp_cols = [d[0] for d in cur.description]
    exp = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    cols, got = spark_rows(df)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in exp_cols]:
        problems.append(f"columns differ: {cols} vs {exp_cols}")
        return problems
    if len(got) != len(exp):
        problems.append(f"row counts differ: {len(got)} vs {len(exp)}")
    got_s = sorted(got, key=_sort_key)
    exp_s = sorted(exp, key=_sort_key)
    for g, e in zip(got_s, exp_s):
        if not _close(g, e, rel, abs_tol):
            problems.append(f"first differing row: {g} vs {e}")
            break
    return problems
