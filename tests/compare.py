"""Compare a Spark result with rows computed by reference SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["weather_locations", "api_responses", "archive_requests", "landed_observations", "hourly_fact"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict, str)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return str([_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v)])
    if isinstance(v, dict):
        return str({k: _norm(x) for k, x in sorted(v.items())})
    return v


def _rows(table, columns: list[str]) -> list[tuple]:
    if hasattr(table, "read_all"):
        table = table.read_all()
    data = table.select(columns).to_pylist()
    return [tuple(_norm(rec[c]) for c in columns) for rec in data]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, sql: str, tables_dir: str, ordered: bool = False, tol: float = 1e-6) -> int:
    """Assert the Spark frame and the SQL give the same multiset of rows
    (doubles within ``tol``); returns the row count."""
    got = spark_df.toArrow()
    want = duckdb_rows(sql, tables_dir)
    if hasattr(want, "read_all"):
        want = want.read_all()
    columns = list(spark_df.columns)
    assert list(want.column_names) == columns, f"columns differ: {list(want.column_names)} vs {columns}"
    g, w = _rows(got, columns), _rows(want, columns)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs sql {len(w)}"
    if not ordered:
        g, w = sorted(g, key=_key), sorted(w, key=_key)
    for a, b in zip(g, w):
        for x, y, c in zip(a, b, columns):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= tol * max(1.0, abs(y)), f"{c}: {x} != {y} in {a} vs {b}"
            else:
                assert x == y, f"{c}: {x!r} != {y!r} in {a} vs {b}"
    return len(g)
