"""Helpers to compare a Spark job with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("sheet_rows", "sheet_registry", "header_map", "alias_rows", "person_sheet", "person_merges",
          "person_edits", "alias_requests", "staffing_requests", "run_log", "legacy_docs")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with a view per table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    if v is None:
        return None
    if isinstance(v, dict):
        return tuple(sorted((str(k), canon(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return canon(v.asDict(recursive=True))
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    return v


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return [tuple(canon(r[c]) for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(canon(row[i]) for i in idx) for row in rel.fetchall()]


def diff(spark_side, duck_side, limit=5):
    a, b = Counter(spark_side), Counter(duck_side)
    only_spark = list((a - b).elements())[:limit]
    only_duck = list((b - a).elements())[:limit]
    return only_spark, only_duck


def assert_same(df, con, sql, columns=None):
    cols = columns or df.columns
    s = spark_rows(df, cols)
    d = duck_rows(con, sql, cols)
    only_spark, only_duck = diff(s, d)
    assert not only_spark and not only_duck, (
        f"{len(s)} spark rows vs {len(d)} sql rows\nonly in spark: {only_spark}\nonly in sql: {only_duck}")
