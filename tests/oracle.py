"""Compare Spark results with DuckDB results as multisets of normalised rows."""

import datetime
import math

import duckdb
import numpy as np
import pandas as pd

from tests.conftest import TABLES


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and all(isinstance(x, tuple) for x in v):
            return tuple(sorted((k, norm(x)) for k, x in v))
        return tuple(norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=datetime.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    return v


def rows(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def spark_rows(df):
    return rows(tuple(r) for r in df.collect())


def sql_rows(tables_dir, sql):
    return rows(duck(tables_dir).execute(sql).fetchall())


def assert_same(df, tables_dir, sql):
    got, want = spark_rows(df), sql_rows(tables_dir, sql)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want, (sorted(set(got) - set(want))[:3], sorted(set(want) - set(got))[:3])
