"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import json
import math

import duckdb

from patrolstat.sources.tables import TABLE_NAMES, table_path


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    return con


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "timestamp"):
        # Naive values from Spark are local wall-clock; aware ones from DuckDB
        # carry their zone.  Both map to the same epoch seconds.
        return v.timestamp()
    return v


def _sort_key(row):
    return json.dumps(row, sort_keys=True, default=str)


def _close(a, b, rel):
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if a == b:
            return True
        return abs(a - b) <= rel * max(abs(a), abs(b), 1e-300)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel) for k in a)
    return a == b


def spark_rows(df):
    return [_norm(list(r)) for r in df.collect()]


def duck_rows(con, sql):
    return [_norm(list(r)) for r in con.execute(sql).fetchall()]


def _round_floats(v):
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, list):
        return [_round_floats(x) for x in v]
    if isinstance(v, dict):
        return {k: _round_floats(x) for k, x in v.items()}
    return v


def assert_same_rows(got, want, rel=1e-9):
    """Bag equality of two row lists with a relative tolerance on numbers."""
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    got_s = sorted(got, key=lambda r: _sort_key(_round_floats(r)))
    want_s = sorted(want, key=lambda r: _sort_key(_round_floats(r)))
    for g, w in zip(got_s, want_s):
        assert _close(g, w, rel), f"row differs:\n spark  {g}\n oracle {w}"


def check_against_sql(df, data_dir, sql, rel=1e-9):
    got = spark_rows(df)
    want = duck_rows(duck(data_dir), sql)
    assert_same_rows(got, want, rel)
    return got
