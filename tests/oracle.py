"""Compare a Spark job with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or (pd.api.types.is_scalar(v) and pd.isna(v)):
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(x) if not (isinstance(x, float) and math.isnan(x)) else None for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    rows = []
    for r in df.collect():
        rows.append(tuple(_norm(x.replace(tzinfo=None) if hasattr(x, "tzinfo") and x.tzinfo else x) for x in r))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = []
    for r in cur.fetchall():
        rows.append(tuple(_norm(x.astimezone(dt.timezone.utc).replace(tzinfo=None)
                                if isinstance(x, dt.datetime) and x.tzinfo else x) for x in r))
    return names, sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_matches(spark_df, sql: str, base: str, con=None) -> int:
    con = con or duck(base)
    names, want = duck_rows(con, sql)
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    got = spark_rows(spark_df)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\n got  {g}\n want {w}"
    return len(got)
