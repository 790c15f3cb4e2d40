"""Helpers to compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime
import os

import duckdb
import pandas as pd


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    return con


def _canonical(df: pd.DataFrame) -> list[str]:
    out = df.copy()
    for c in out.columns:
        col = out[c]
        if col.dtype == object:
            col = col.map(lambda v: float(v) if hasattr(v, "as_tuple") else v)
            # Spark returns DATE as datetime.date, DuckDB as a timestamp at midnight.
            col = col.map(lambda v: pd.Timestamp(v) if type(v) is datetime.date else v)
        if pd.api.types.is_float_dtype(col) or col.dtype == object:
            col = col.map(lambda v: round(v, 6) if isinstance(v, float) and v == v else v)
        out[c] = col.map(lambda v: "NULL" if v is None or (isinstance(v, float) and v != v) or v is pd.NaT else str(v))
    return sorted("|".join(r) for r in out.itertuples(index=False, name=None))


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    got = spark_df.toPandas()
    ref = con.execute(sql).df()
    assert list(got.columns) == list(ref.columns)
    for c in got.columns:
        if pd.api.types.is_integer_dtype(ref[c].dtype) or str(ref[c].dtype).startswith("Int"):
            ref[c] = ref[c].astype("Int64")
            got[c] = got[c].astype("Int64")
    assert _canonical(got) == _canonical(ref)
