"""Order-insensitive comparison of a Spark result with a DuckDB reference statement."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("heartbeat_raw", "geo_grid", "road_grid", "road_grid_fine", "engine_registry",
          "engine_build", "vin_rule_lines", "trim_snapshot")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    # Tagged, so that a time never compares equal to its text.
    if isinstance(v, dt.datetime):
        return ("timestamp", v.replace(tzinfo=None).isoformat(sep=" "))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalised_rows(rows) -> list:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: repr(r))


def spark_rows(df) -> list:
    return normalised_rows(df.collect())


def duck_rows(root: str, sql: str) -> list:
    return normalised_rows(duck(root).execute(sql).fetchall())


def assert_same(df, root: str, sql: str) -> None:
    got = spark_rows(df)
    want = duck_rows(root, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: spark={g} duckdb={w}"
