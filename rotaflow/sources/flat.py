"""Reading exported clean rosters back into typed rows.

Exports are read with a fixed all-text schema (no inference), then typed.
List columns are parsed leniently: valid JSON lists are kept, other valid
JSON gives an empty list, and text that is not JSON is split on commas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rotaflow import config

EXPORT_COLUMNS = (("sheet_id", "source_row", "service_date", "service_date_text", "service_week", "year",
                   "service_slot", "series", "sermon_title", "scripture", "catechism", "songs")
                  + tuple(f"{s}_{p}" for s in config.SLOTS for p in ("id", "name", "department")))

EXPORT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS])


def _blank_nulls(df: DataFrame) -> DataFrame:
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in df.columns])


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """A clean-roster CSV export as text columns (NULL read as '')."""
    df = (spark.read.schema(EXPORT_SCHEMA).option("header", True).option("multiLine", True)
          .option("escape", '"').csv(path))
    return _blank_nulls(df)


def read_export_json(spark: SparkSession, path: str) -> DataFrame:
    """A clean-roster JSON-records export as text columns (NULL read as '')."""
    return _blank_nulls(spark.read.schema(EXPORT_SCHEMA).json(path))


def parse_list(text: Column) -> Column:
    """Lenient list parsing of a text column (see module docstring)."""
    t = F.coalesce(text, F.lit(""))
    v = F.try_parse_json(t)
    as_list = F.try_variant_get(v, "$", "array<string>")
    split = F.filter(F.transform(F.split(t, ","), lambda p: F.regexp_replace(p, r"(?U)^\s+|\s+$", "")),
                     lambda p: p != "")
    empty = F.array().cast("array<string>")
    return (F.when(t == "", empty)
            .when(v.isNull(), split)
            .otherwise(F.coalesce(as_list, empty)))


def typed_clean(text: DataFrame) -> DataFrame:
    """Typed clean-roster columns from an all-text export."""
    def num(c: str, t: str) -> Column:
        return F.when(F.col(c) != "", F.col(c).try_cast(t))

    return text.select(num("sheet_id", "bigint").alias("sheet_id"), num("source_row", "int").alias("source_row"),
                       F.when(F.col("service_date") != "", F.try_to_date("service_date", "yyyy-MM-dd")).alias("service_date"),
                       num("service_week", "int").alias("service_week"), "service_slot", "series", "sermon_title",
                       "scripture", "catechism", parse_list(F.col("songs")).alias("songs"))
