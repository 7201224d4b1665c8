"""Person metadata: the latest entry per person, availability, families and edits.

The metadata sheet is hand-kept: ids may be padded or repeated, and dates are
typed text. A repeated id keeps its last sheet row (largest ``meta_row``).
An unavailable interval exists only when both bounds are strict yyyy-MM-dd
dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotaflow.functions.text import blank_trim, strict_date

META_FIELDS = ("person_name", "family_group", "unavailable_start", "unavailable_end",
               "unavailable_reason", "notes", "updated_at")


def person_metadata(person_sheet: DataFrame) -> DataFrame:
    """One row per trimmed non-blank person_id: its last metadata row.

    Adds parsed columns: ``family`` (trimmed group, '' = none), ``start`` and
    ``end`` (strict dates), ``has_interval`` and ``reason`` (trimmed, '' if NULL).
    The raw texts are kept unchanged.
    """
    rows = (person_sheet.withColumn("person_id", blank_trim("person_id"))
            .filter(F.col("person_id") != ""))
    latest = (rows.groupBy("person_id")
              .agg(F.max_by(F.struct("meta_row", *META_FIELDS), F.col("meta_row")).alias("m"))
              .select("person_id", "m.*"))
    start = strict_date("unavailable_start")
    end = strict_date("unavailable_end")
    return (latest.withColumn("family", blank_trim("family_group"))
            .withColumn("start", start)
            .withColumn("end", end)
            .withColumn("has_interval", F.col("start").isNotNull() & F.col("end").isNotNull())
            .withColumn("reason", blank_trim("unavailable_reason")))


def unavailable_on(day) -> F.Column:
    """True when ``day`` lies inside the person's interval (inclusive)."""
    day = F.lit(day) if not isinstance(day, F.Column) else day
    return F.coalesce(F.col("has_interval") & day.between(F.col("start"), F.col("end")), F.lit(False))


def availability(person_sheet: DataFrame, as_of) -> DataFrame:
    """Whether each person with metadata is available on ``as_of``."""
    meta = person_metadata(person_sheet)
    return meta.select("person_id", "person_name",
                       F.col("start").alias("unavailable_start"),
                       F.col("end").alias("unavailable_end"),
                       (~unavailable_on(F.lit(as_of).cast("date"))).alias("is_available"),
                       "reason")


def family_groups(person_sheet: DataFrame) -> DataFrame:
    """Member ids of every non-blank family group, in metadata row order."""
    meta = person_metadata(person_sheet).filter(F.col("family") != "")
    return (meta.groupBy(F.col("family").alias("family_group"))
            .agg(F.array_sort(F.collect_list(F.struct("meta_row", "person_id"))).alias("m"))
            .select("family_group", F.transform("m", lambda x: x["person_id"]).alias("members"),
                    F.size("m").cast("int").alias("member_count")))


def metadata_refresh(persons: DataFrame, person_sheet: DataFrame, as_of) -> DataFrame:
    """The metadata sheet rebuilt for the current people (``distinct_persons``).

    Hand-entered fields are kept from the person's last metadata row; new
    people get ''. People only in the metadata sheet are dropped.
    """
    meta = person_metadata(person_sheet)
    kept = ("family_group", "unavailable_start", "unavailable_end", "unavailable_reason", "notes")
    j = persons.join(meta.select("person_id", *kept), "person_id", "left")
    return j.select("person_id", F.col("display_name").alias("person_name"),
                    *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in kept],
                    F.date_format(F.lit(as_of).cast("date"), "yyyy-MM-dd").alias("updated_at"))


def metadata_upsert(person_sheet: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply form edits in (edited_at, edit_id) order.

    A field given non-blank (after trimming) replaces the current value; blank
    fields leave it. Unknown ids are inserted. updated_at becomes the date of
    the person's last edit. Each field's winner is the last non-blank edit,
    found with one partial aggregate per person.
    """
    editable = META_FIELDS[:-1]
    order = F.struct("edited_at", "edit_id")
    e = edits.withColumn("person_id", blank_trim("person_id")).filter(F.col("person_id") != "")
    aggs = []
    for c in editable:
        given = blank_trim(c)
        aggs.append(F.max_by(F.when(given != "", given), F.when(given != "", order)).alias("new_" + c))
    aggs.append(F.date_format(F.max("edited_at"), "yyyy-MM-dd").alias("new_updated_at"))
    latest_edit = e.groupBy("person_id").agg(*aggs)
    meta = person_metadata(person_sheet).select("person_id", *META_FIELDS)
    j = meta.join(latest_edit, "person_id", "full")
    return j.select("person_id",
                    *[F.coalesce(F.col("new_" + c), F.col(c), F.lit("")).alias(c) for c in META_FIELDS])
