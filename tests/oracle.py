"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb

from stockbook.schema import BUSINESS_TABLES, COMMAND_TABLES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in [*BUSINESS_TABLES, *COMMAND_TABLES, "embeddings"]:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.isdir(path):
            path += "/*.parquet"
        if glob.glob(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01")) if v == v else v
    if isinstance(v, dt.datetime):
        return v.date()
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in records]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same(spark_df, sql: str, root: str, ordered: bool = False):
    got = rows_of(spark_df.collect())
    exp = rows_of(duck(root).execute(sql).fetchall())
    if not ordered:
        got = sorted(got, key=_key)
        exp = sorted(exp, key=_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for i, (g, e) in enumerate(zip(got, exp)):
        assert g == e, f"row {i}: {g} != {e}"
