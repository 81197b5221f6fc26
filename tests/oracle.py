"""Compare a Spark result with a reference SQL statement run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from regnet.schemas import TABLES


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits):
    if value is None:
        return ("null",)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", round(value, digits))
    if isinstance(value, dict):
        return ("map", tuple(sorted((k, _norm(v, digits)) for k, v in value.items())))
    if isinstance(value, (list, tuple)):
        return ("seq", tuple(_norm(v, digits) for v in value))
    if hasattr(value, "item"):
        return _norm(value.item(), digits)
    return ("val", value)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(r) for r in rel.fetchall()]


def assert_same_rows(spark_df, con, sql: str, digits: int = 6, columns=None):
    cols_sql, sql_rows = rows_of_sql(con, sql)
    cols = columns or spark_df.columns
    assert [c.lower() for c in cols] == [c.lower() for c in cols_sql[:len(cols)]], (cols, cols_sql)
    got = sorted((tuple(_norm(v, digits) for v in r) for r in rows_of_spark(spark_df.select(*cols))), key=repr)
    want = sorted((tuple(_norm(v, digits) for v in r[:len(cols)]) for r in sql_rows), key=repr)
    if got != want:
        gs, ws = set(got), set(want)
        only_got = [r for r in got if r not in ws][:5]
        only_want = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs sql {len(want)}; "
            f"only in spark {only_got}; only in sql {only_want}")
    return len(got)


def to_pandas(df) -> pd.DataFrame:
    return df.toPandas()
