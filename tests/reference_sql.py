"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("passengers", "passengers_new", "score_requests", "model_versions", "run_metrics", "run_params")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if hasattr(v, "isoformat"):
        t = pd.Timestamp(v)
        if t.tzinfo is not None:
            t = t.tz_convert("UTC").tz_localize(None)
        return t.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in rec) for rec in records), key=repr)


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    result = con.execute(sql)
    right_cols = [d[0] for d in result.description]
    right = result.fetchall()
    if spark_df.columns != right_cols:
        return False, f"columns {spark_df.columns} vs {right_cols}"
    a, b = rows(tuple(r) for r in spark_df.collect()), rows(right)
    if a == b:
        return True, f"{len(a)} rows"
    diff_a = [r for r in a if r not in set(b)][:3]
    diff_b = [r for r in b if r not in set(a)][:3]
    return False, f"{len(a)} vs {len(b)} rows; spark-only {diff_a}; sql-only {diff_b}"
