"""The clean roster and the assignment fact table.

``roster_rows`` joins each data row of every sheet's current export to its
export layout once. ``clean_roster`` projects the typed content columns from
it; ``assignments`` unnests the role slots, resolves each written name through
the alias table with one join, and is the fact table that every statistic,
scheduling and history job reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotaflow.functions.text import clean_text, match_key, scripture_text, single_spaced, split_list, with_service_date
from rotaflow import config
from rotaflow.config import CONTENT_FIELDS
from rotaflow.operators.identity import alias_dim
from rotaflow.sources.sheets import (content_value, current_rows, data_rows, field_layouts, header_layouts,
                                     trimmed_value)

CLEAN_COLUMNS = ("sheet_id", "snapshot_id", "source_row", "service_date", "service_date_text",
                 "service_week", "year", "service_slot", "series", "sermon_title", "scripture",
                 "catechism", "songs")

ASSIGNMENT_COLUMNS = ("sheet_id", "source_row", "service_date", "year", "slot", "slot_order", "role",
                      "department", "person_id", "person_name", "in_core", "in_all")

SLOT_COLUMNS = ("slot", "slot_order", "role", "department", "in_core", "in_all")


def roster_rows(sheet_rows: DataFrame, registry: DataFrame, header_map: DataFrame) -> DataFrame:
    """Data rows of each sheet's current export with their raw content values.

    Carries the filled role ``slots`` for unnesting assignments, plus
    ``raw_<field>`` for each content field and the parsed service date.
    """
    rows = decoded_rows(current_rows(sheet_rows), registry, header_map)
    return rows.drop("exported_at")


def decoded_rows(sheet_rows: DataFrame, registry: DataFrame, header_map: DataFrame, once: bool = True) -> DataFrame:
    """The same for the data rows of all exports in ``sheet_rows``, with ``exported_at``.

    ``once=False`` keeps repeated deliveries, for results that they can't change.
    """
    layouts = field_layouts(header_layouts(sheet_rows, registry), header_map)
    rows = data_rows(sheet_rows, layouts, restrict=False, once=once)
    rows = rows.select("sheet_id", "snapshot_id", "exported_at", (F.col("data_row") + 1).cast("int").alias("source_row"),
                       filled_slots().alias("slots"),
                       *[content_value(f).alias("raw_" + f) for f in CONTENT_FIELDS])
    return with_service_date(rows, "raw_service_date")


def clean_roster(rows: DataFrame) -> DataFrame:
    """One typed, cleaned roster row per data row of the current export; none dropped."""
    return (rows.select(
        "sheet_id", "snapshot_id", "source_row", "service_date", "service_date_text",
        clean_text("raw_series").alias("series"),
        clean_text("raw_sermon_title").alias("sermon_title"),
        scripture_text("raw_scripture").alias("scripture"),
        clean_text("raw_catechism").alias("catechism"),
        split_list("raw_songs").alias("songs"))
        .withColumn("service_week", F.weekofyear("service_date"))
        .withColumn("year", F.year("service_date"))
        .withColumn("service_slot", F.lit("morning"))
        .select(*CLEAN_COLUMNS))


def filled_slots() -> Column:
    """The role slots of a data row that name somebody, with the trimmed text in ``written``.

    Most places of an export are vacant in most rows, so a row doesn't carry its export's whole layout.
    """
    named = F.transform(F.coalesce("slots", F.array()),
                        lambda s: F.struct(*[s[c].alias(c) for c in SLOT_COLUMNS], trimmed_value(s["cols"]).alias("written")))
    return F.filter(named, lambda s: ~s["written"].isin("", *config.PLACEHOLDERS))


def slot_values(rows: DataFrame, keep: tuple[str, ...] = (), slots: tuple[str, ...] | None = None) -> DataFrame:
    """One row per data row and filled role slot, with the cleaned written name and the columns in ``keep``.

    ``slots`` names the slots wanted (default: all).
    """
    wanted = F.col("slots") if slots is None else F.filter("slots", lambda s: s["slot"].isin(*slots))
    return (rows.select("sheet_id", "source_row", "service_date", *keep, F.inline(wanted))
            .withColumn("written", single_spaced("written")))


def resolve_written(slots: DataFrame, aliases: DataFrame) -> DataFrame:
    """Attach person_id and person_name to each written name.

    Hit: the alias's person and display name. Miss: 'person_' + match key and
    the written name. One left join on the match key; Spark picks broadcast or
    a skew-aware sort-merge join from the alias table's size.
    """
    dim = alias_dim(aliases).select("match_key", F.col("person_id").alias("a_id"),
                                    F.col("display_name").alias("a_name"))
    keyed = slots.withColumn("match_key", match_key("written"))
    return (keyed.join(dim, "match_key", "left")
            .withColumn("person_id", F.coalesce("a_id", F.concat(F.lit("person_"), F.col("match_key"))))
            .withColumn("person_name", F.coalesce("a_name", F.col("written"))))


def assignments(rows: DataFrame, aliases: DataFrame, slots: tuple[str, ...] | None = None) -> DataFrame:
    """The assignment fact table: one row per roster row and filled role slot, of some ``slots`` or all."""
    resolved = resolve_written(slot_values(rows, slots=slots), aliases)
    return (resolved.withColumn("year", F.year("service_date"))
            .select(*ASSIGNMENT_COLUMNS))


def role_labels(header_map: DataFrame) -> DataFrame:
    """The name that each role goes by: the configured header of its first slot, without trailing digits.

    Of several headers for that slot the last in code-point order counts. Slots
    without a role share one label, for a NULL role.
    """
    first = F.min_by("header", "slot_order")
    headers = (header_map.where("slot_order is not null").groupBy("role", "slot_order")
               .agg(F.max("source_header").alias("header")))
    return headers.groupBy("role").agg(F.regexp_replace(first, r"[0-9]+$", "").alias("label"))


def field_labels(header_map: DataFrame) -> DataFrame:
    """``name`` and ``label`` of every role, and of every field that isn't a role slot: its last configured header."""
    content = header_map.where("slot_order is null").groupBy(F.col("field").alias("name")).agg(F.max("source_header").alias("label"))
    return role_labels(header_map).where("role is not null").withColumnRenamed("role", "name").unionByName(content)


def split_names(slots: DataFrame) -> DataFrame:
    """``slots`` with a row for each name in a cell that holds several, and its ``place`` there."""
    separators = "[" + "".join(config.NAME_SEPARATORS) + "]"
    parts = slots.select("*", F.posexplode(F.split("written", separators)).alias("place", "part"))
    return parts.withColumn("written", clean_text("part")).drop("part").where("written <> ''")


def duty_list(rows: DataFrame, aliases: DataFrame, header_map: DataFrame) -> DataFrame:
    """Who serves in each role of each roster row, telling apart several people in one cell.

    ``people`` follow the order of the slots, then that within a cell. A person
    named twice stays where they come first, under the name given there. Slots
    without a role form one group.
    """
    named = resolve_written(split_names(slot_values(rows)), aliases)
    order = F.struct("slot_order", "place", F.struct(F.col("person_id").alias("id"), F.col("person_name").alias("name")).alias("person"))
    people = F.transform("named", lambda n: n["person"])
    ids = F.transform("people", lambda p: p["id"])
    duties = (named.groupBy("sheet_id", "source_row", "service_date", "role").agg(F.array_sort(F.collect_list(order)).alias("named"))
              .withColumn("people", people)
              .withColumn("people", F.filter("people", lambda p, i: F.array_position(ids, p["id"]) == i + 1)))
    labels = F.broadcast(role_labels(header_map).withColumnRenamed("role", "labelled"))  # one row for each configured role
    return (duties.join(labels, F.col("role").eqNullSafe(F.col("labelled")), "left")
            .select("sheet_id", "source_row", "service_date", "role", "label", "people"))
