"""Compare a Spark result with DuckDB over the same Parquet input tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

INPUT_TABLES = ("event_lines", "landed_files", "repo_daily_store", "user_daily_store", "published_files", "delta_log_lines")

_DUCK_TYPES = {
    "bigint": {"BIGINT"},
    "int": {"INTEGER"},
    "string": {"VARCHAR"},
    "date": {"DATE"},
    "boolean": {"BOOLEAN"},
    "timestamp_ntz": {"TIMESTAMP"},
}


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def duck_result(sql: str, tables_dir: str):
    con = duck(tables_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    types = [str(d[1]) for d in cur.description]
    rows = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    return names, types, rows


def spark_rows(df: DataFrame):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df: DataFrame, sql: str, tables_dir: str, ordered: bool = False) -> int:
    """Same column names, compatible types and the same multiset (or sequence) of rows."""
    names, types, expected = duck_result(sql, tables_dir)
    assert df.columns == names, (df.columns, names)
    for field, duck_type in zip(df.schema.fields, types):
        allowed = _DUCK_TYPES.get(field.dataType.simpleString())
        assert allowed is None or duck_type in allowed, (field.name, field.dataType, duck_type)
    got = spark_rows(df)
    if ordered:
        assert got == expected
    else:
        missing = Counter(expected) - Counter(got)
        extra = Counter(got) - Counter(expected)
        assert not missing and not extra, (
            f"{len(got)} rows vs {len(expected)}; missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}"
        )
    return len(got)
