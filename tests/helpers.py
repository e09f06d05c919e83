"""Comparison helpers for the tests."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["landed_files", "feeds", "country_names", "deals", "file_ledger", "monthly_facts",
          "daily_facts", "subscriber_links"]


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).tz_localize(None).isoformat() if getattr(v, "tzinfo", None) is None \
            else pd.Timestamp(v).tz_convert("UTC").tz_localize(None).isoformat()
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False):
        out.append(tuple(_norm(x) if not (isinstance(x, float) and math.isnan(x)) else None for x in rec))
    return sorted(out, key=lambda r: tuple("" if x is None else str(x) for x in r))


def same_rows(spark_df, expected: pd.DataFrame) -> tuple[list, list]:
    cols = spark_df.columns
    got = rows_of(spark_df.toPandas(), cols)
    exp = rows_of(expected, cols)
    return got, exp
