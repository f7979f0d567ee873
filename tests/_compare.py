"""Helpers to compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "submissions", "buildings", "rooms", "courses", "person_records", "landing_files",
    "approvals", "building_registry", "institutions", "code_lists", "rule_catalog",
    "column_manifest",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.7g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.7g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of_spark(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def rows_of_duck(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    return Counter(tuple(norm(r[i]) for i in idx) for r in rel.fetchall())


def assert_same(df, con, sql, cols=None):
    cols = cols or df.columns
    got = rows_of_spark(df, cols)
    want = rows_of_duck(con, sql, cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
