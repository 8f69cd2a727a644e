"""Comparing a Spark result with a DuckDB reference over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = [
    "labelled_readings",
    "reading_messages",
    "stream_runs",
    "batch_log",
    "resource_samples",
    "routed_outputs",
    "scaler_lines",
    "mlp_layers",
    "alert_messages",
    "live_outputs",
]


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(root) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    """Plain Python values: null stays None, NaN becomes 'nan', instants become naive UTC."""
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo is not None else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(raw, n_cols: int) -> list[tuple]:
    return sorted((tuple(_norm(r[i]) for i in range(n_cols)) for r in raw), key=repr)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, sql: str, root: str, rel: float = 1e-9) -> None:
    """The Spark frame and the DuckDB query hold the same rows (order ignored)."""
    cols = list(spark_df.columns)
    rel_sql = duckdb_over(root).sql(sql)
    ref_cols = list(rel_sql.columns)
    assert sorted(cols) == sorted(ref_cols), (cols, ref_cols)
    got = _rows(spark_df.collect(), len(cols))
    order = [ref_cols.index(c) for c in cols]
    want = _rows([tuple(r[i] for i in order) for r in rel_sql.fetchall()], len(cols))
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from DuckDB"
    bad = [(x, y) for x, y in zip(got, want) if not _close(x, y, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
