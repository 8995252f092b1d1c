"""Helpers to compare a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd


def duck_connection(sf_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``sf_dir``."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(sf_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT:
        return None
    if isinstance(value, Decimal):
        return str(value.normalize()) if value == value else None
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().isoformat()
    if hasattr(value, "isoformat"):
        return value.isoformat()
    if isinstance(value, bool):
        return bool(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, float) and value.is_integer():
        return int(value)
    return value


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def assert_same_rows(spark_df, con, sql: str) -> None:
    """The Spark result equals the SQL result as a multiset of rows, columns in order."""
    names, expected = rows_of_duck(con, sql)
    assert spark_df.columns == names, (spark_df.columns, names)
    got = rows_of_spark(spark_df)
    got_sorted = sorted(got, key=_key)
    exp_sorted = sorted(expected, key=_key)
    if got_sorted != exp_sorted:
        extra = [r for r in got_sorted if r not in exp_sorted][:5]
        missing = [r for r in exp_sorted if r not in got_sorted][:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; "
                             f"unexpected {extra}; missing {missing}")
