"""Access to the roster tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ROSTER_TABLES = (
    "sheet_rows", "sheet_registry", "header_map", "alias_rows", "person_sheet",
    "person_merges", "person_edits", "alias_requests", "staffing_requests",
    "run_log", "legacy_docs", "rollover_rows",
)


# Sheet exports are read with this fixed schema, never an inferred one.
SHEET_ROWS_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("sheet_id", T.LongType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
])

FIXED_SCHEMAS = {"sheet_rows": SHEET_ROWS_SCHEMA, "rollover_rows": SHEET_ROWS_SCHEMA}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir/name.parquet``."""
    reader = spark.read
    if name in FIXED_SCHEMAS:
        reader = reader.schema(FIXED_SCHEMAS[name])
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor: ``Tables(spark, base).sheet_rows`` reads that table once."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in ROSTER_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]
