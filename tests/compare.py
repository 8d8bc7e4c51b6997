"""Comparing a Spark result with the same result stated in SQL on DuckDB."""

from __future__ import annotations

import datetime as _dt
import math
from collections import Counter

import duckdb

TABLES = ("students", "provinces", "card_txns", "loans", "gate_swipes", "gate_lines")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "toArray"):
        return tuple(_norm(float(v)) for v in value.toArray())
    if isinstance(value, _dt.datetime):
        return value.replace(tzinfo=None)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, data_dir: str, sql: str, ordered: bool = False) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(data_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    s_norm = [tuple(_norm(v) for v in r) for r in s_rows]
    d_norm = [tuple(_norm(v) for v in r) for r in d_rows]
    if ordered:
        assert s_norm == d_norm
        return
    s_count, d_count = Counter(s_norm), Counter(d_norm)
    if s_count != d_count:
        only_s = list((s_count - d_count).items())[:5]
        only_d = list((d_count - s_count).items())[:5]
        raise AssertionError(f"{len(s_rows)} vs {len(d_rows)} rows; only in Spark: {only_s}; "
                             f"only in SQL: {only_d}")
