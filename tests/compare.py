"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["slowlog_snapshots", "upgrade_snapshots", "slow_log", "archive_lines", "cluster_configs", "exporter_state", "pages"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if type(v) is dt.date:
        v = pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None).to_datetime64()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm_value(v.item())
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return int(v)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def spark_rows(df) -> list[tuple]:
    out = []
    for r in df.collect():
        out.append(tuple(_norm_value(pd.Timestamp(v) if hasattr(v, "year") and hasattr(v, "hour") else v) for v in r))
    return out


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str, ordered: bool = False) -> None:
    """Same columns and the same rows (as multisets, or in order when ``ordered``)."""
    expected_pdf = con.execute(sql).df()
    assert list(spark_df.columns) == list(expected_pdf.columns), (spark_df.columns, list(expected_pdf.columns))
    got = spark_rows(spark_df)
    exp = rows_of(expected_pdf)
    if not ordered:
        got = sorted(got, key=_key)
        exp = sorted(exp, key=_key)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    for i, (g, e) in enumerate(zip(got, exp)):
        assert g == e, f"row {i}: {g} != {e}"
