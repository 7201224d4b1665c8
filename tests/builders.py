"""Small tables built inside the tests. All names and ids are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from rotaflow.sources.tables import SHEET_ROWS_SCHEMA

T0 = dt.datetime(2025, 11, 1, 9, 0, 0)


def sheet_rows(spark, exports):
    """``exports``: list of (snapshot_id, sheet_id, exported_at, landed_at, rows)
    where rows are lists of cells (row 1 first)."""
    data = []
    for snapshot_id, sheet_id, exported_at, landed_at, rows in exports:
        for i, cells in enumerate(rows, start=1):
            data.append((snapshot_id, sheet_id, i, cells, exported_at, landed_at))
    return spark.createDataFrame(data, SHEET_ROWS_SCHEMA)


def registry(spark, sheets):
    """``sheets``: list of (sheet_id, header_rows)."""
    schema = "sheet_id bigint, sheet_name string, cell_range string, header_rows int, registered_at timestamp"
    return spark.createDataFrame([(s, f"sheet {s}", "A1:AE", h, T0) for s, h in sheets], schema)


def aliases(spark, rows):
    """``rows``: list of (alias_row, alias, person_id, display_name)."""
    schema = "alias_row bigint, alias string, person_id string, display_name string, edited_at timestamp"
    return spark.createDataFrame([(*r, T0) for r in rows], schema)


def person_sheet(spark, rows):
    """``rows``: list of (meta_row, person_id, person_name, family_group, start, end, reason, notes)."""
    schema = T.StructType([T.StructField(n, t) for n, t in (
        ("meta_row", T.LongType()), ("person_id", T.StringType()), ("person_name", T.StringType()),
        ("family_group", T.StringType()), ("unavailable_start", T.StringType()),
        ("unavailable_end", T.StringType()), ("unavailable_reason", T.StringType()),
        ("notes", T.StringType()), ("updated_at", T.StringType()))])
    return spark.createDataFrame([(*r, "2025-01-01") for r in rows], schema)
