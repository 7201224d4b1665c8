"""A starter alias table for rosters that have none, mined from their cells.

Nobody has to say which columns hold people: people serve in several roles, so
their names turn up in several columns of a sheet, while titles, songs and
scriptures keep to one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotaflow import config
from rotaflow.functions.text import clean_text, display_name, match_key
from rotaflow.sources.sheets import current_rows, sheet_cells

SHARED = 0.5               # of a people column's cells have a name that other columns have too
LONGEST = 40               # characters of a name


def _undated(part: Column) -> Column:
    undated = part
    for pattern in config.NAME_DATE_PATTERNS:
        undated = F.regexp_replace(undated, "(?U)" + pattern, " ")
    return F.when(part.rlike(r"(?U)\d"), undated).otherwise(part)


def written_names(sheet_rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Texts that may be names in the current exports, with their number by sheet and column.

    Cells are split where they hold several names. Dates beside a name, bracketed
    parts and numbers after it go; what is left needs letters and no digits.
    Placeholders are nobody.
    """
    cells = sheet_cells(current_rows(sheet_rows), registry)
    texts = cells.groupBy("sheet_id", "header", "value").agg(F.count(F.lit(1)).alias("n"))  # most are written many times
    parts = F.split(clean_text("value"), f"[{''.join(config.NAME_SEPARATORS)}]")
    # Made within the array, each name is made once, however often the conditions below use it.
    names = texts.select("sheet_id", "header", "n", F.explode(F.transform(F.transform(parts, _undated), display_name)).alias("name"))
    nobody = [text.lower() for text in (*config.PLACEHOLDERS, *config.UNDECIDED)]
    return (names.where(F.col("name").rlike(r"^[^0-9]*\p{L}[^0-9]*$") & F.length("name").between(2, LONGEST) & ~F.lower("name").isin(nobody))
            .groupBy("sheet_id", "header", "name").agg(F.sum("n").alias("n")))


def seed_aliases(names: DataFrame) -> DataFrame:
    """A starter alias table: one row for each person found, most frequent first.

    Spellings with the same match key are one person, under the most frequent one.
    The id is that which rosters give to names without an alias, so no two people share it.
    """
    keyed = names.withColumn("match_key", match_key("name"))
    columns = keyed.groupBy("sheet_id", "match_key").agg(F.count_distinct("header").alias("columns"))
    spread = keyed.join(columns, ["sheet_id", "match_key"])
    people_columns = (spread.groupBy("sheet_id", "header")
                      .agg((F.sum(F.when(F.col("columns") > 1, F.col("n")).otherwise(0)) / F.sum("n")).alias("shared"))
                      .where(F.col("shared") >= SHARED))
    people = keyed.join(people_columns, ["sheet_id", "header"], "left_semi").groupBy("match_key", "name").agg(F.sum("n").alias("n"))
    best = (people.groupBy("match_key").agg(F.min_by("name", F.struct(-F.col("n"), F.col("name"))).alias("alias"), F.sum("n").alias("occurrences")))
    return (best.select("alias", F.concat(F.lit("person_"), "match_key").alias("person_id"), F.col("alias").alias("display_name"), "occurrences")
            .orderBy(F.desc("occurrences"), "alias"))
