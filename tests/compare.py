"""Run a query in Spark and its reference SQL in DuckDB, and compare rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "business_index", "paye_returns", "vat_returns", "postcode_regions",
    "outward_regions", "enterprise_cells", "link_cells", "local_unit_cells",
    "reporting_unit_cells", "register_changes",
]


def run_sql(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _cell(x)) for k, x in v.items()))
    if isinstance(v, (np.bool_, bool)):
        return bool(v)
    if isinstance(v, (np.integer, int)):
        return int(v)
    if isinstance(v, (np.floating, float)):
        f = float(v)
        return int(f) if f.is_integer() else round(f, 9)
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> Counter:
    df = df[columns]
    return Counter(tuple(_cell(v) for v in r) for r in df.itertuples(index=False, name=None))


def compare(spark_df, sql: str, folder: str) -> tuple[Counter, Counter]:
    """Rows only in Spark's result and rows only in DuckDB's, as multisets."""
    columns = spark_df.columns
    got = rows(spark_df.toPandas(), columns)
    want = rows(run_sql(sql, folder), columns)
    return got - want, want - got
