"""Run reference SQL in DuckDB over the same Parquet tables and compare row sets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("billing_export", "project_budgets", "vm_inventory", "action_grants",
          "action_requests", "step_results", "action_audit")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}") if abs(v) >= 1e-9 else 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of_spark(df) -> list[tuple]:
    out = []
    for r in df.collect():
        out.append(tuple(_norm(v.asDict(recursive=True) if hasattr(v, "asDict") else
                               [x.asDict() if hasattr(x, "asDict") else x for x in v] if isinstance(v, list) else v)
                         for v in r))
    return sorted(out, key=_key)


def rows_of_sql(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def diff(spark_rows, sql_rows, limit: int = 5) -> list[str]:
    """Human-readable differences between two sorted row lists (empty when equal)."""
    problems = []
    if len(spark_rows) != len(sql_rows):
        problems.append(f"row counts differ: spark {len(spark_rows)} vs sql {len(sql_rows)}")
    for a, b in zip(spark_rows, sql_rows):
        if not close(a, b):
            problems.append(f"spark {a}\n    sql   {b}")
            if len(problems) >= limit:
                break
    return problems
