"""Nested datasets built from the clean roster and the assignment table.

Each clean row becomes one sermon record and one volunteer record; dated rows
also become a worship record. People are ``struct<id, name>``. The per-row
people map is built with one aggregate keyed by (sheet_id, source_row) and
joined to the clean roster on the same key, so both sides share partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rotaflow import config
from rotaflow.operators.identity import display_name_refresh

ROW_KEY = ["sheet_id", "source_row"]
SERMON_SLOTS = ("preacher", "reading")
PERSON = T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())])


def row_people(assignments: DataFrame, slots=None) -> DataFrame:
    """Per roster row: map slot -> struct<id, name> of its filled slots."""
    a = assignments if slots is None else assignments.filter(F.col("slot").isin(*slots))
    return (a.groupBy(*ROW_KEY)
            .agg(F.map_from_entries(F.collect_list(F.struct(
                F.col("slot"), F.struct(F.col("person_id").alias("id"), F.col("person_name").alias("name")))))
                .alias("people")))


def _person(slot: str) -> Column:
    return F.try_element_at(F.col("people"), F.lit(slot))


def _person_or_blank(slot: str) -> Column:
    p = _person(slot)
    return F.struct(F.coalesce(p["id"], F.lit("")).alias("id"), F.coalesce(p["name"], F.lit("")).alias("name"))


def sermon_domain(clean: DataFrame, assignments: DataFrame) -> DataFrame:
    """One sermon record per clean row: sermon details, preacher, reader, songs.

    Preacher and reading are objects even when vacant ('' id and name). A
    one-song list is split again on the full-width comma.
    """
    people = row_people(assignments, SERMON_SLOTS)
    j = clean.join(people, ROW_KEY, "left")
    resplit = F.transform(F.split(F.get(F.col("songs"), 0), config.SERMON_SONG_RESPLIT),
                          lambda s: F.regexp_replace(s, r"(?U)^\s+|\s+$", ""))
    songs = F.when(F.size("songs") == 1, resplit).otherwise(F.col("songs"))
    return j.select(
        "sheet_id", "source_row", "service_date", "service_week", "service_slot",
        F.struct(F.col("sermon_title").alias("title"), "series", "scripture", "catechism").alias("sermon"),
        _person_or_blank("preacher").alias("preacher"),
        _person_or_blank("reading").alias("reading"),
        songs.alias("songs"))


def volunteer_domain(clean: DataFrame, assignments: DataFrame) -> DataFrame:
    """One volunteer record per clean row: six department objects.

    A vacant person is NULL; lists (worship team, Sunday assistants) omit
    vacancies. Each department object carries its department key.
    """
    slots = [s for _, ss in config.VOLUNTEER_DEPARTMENTS for s in ss]
    j = clean.join(row_people(assignments, slots), ROW_KEY, "left")

    def plist(*names: str) -> Column:
        return F.filter(F.array(*[_person(n) for n in names]), lambda p: p.isNotNull())

    worship = F.struct(F.lit("worship").alias("department"), _person("worship_lead").alias("lead"),
                       plist("worship_team_1", "worship_team_2").alias("team"),
                       _person("pianist").alias("pianist"))
    technical = F.struct(F.lit("technical").alias("department"),
                         *[_person(s).alias(s) for s in ("audio", "video", "propresenter_play",
                                                         "propresenter_update", "video_editor")])
    education = F.struct(F.lit("education").alias("department"),
                         _person("friday_child_ministry").alias("friday_child_ministry"),
                         plist("sunday_child_assistant_1", "sunday_child_assistant_2",
                               "sunday_child_assistant_3").alias("sunday_child_assistants"))
    outreach = F.struct(F.lit("outreach").alias("department"),
                        _person("newcomer_reception_1").alias("newcomer_reception_1"),
                        _person("newcomer_reception_2").alias("newcomer_reception_2"))
    meal = F.struct(F.lit("meal").alias("department"), _person("friday_meal").alias("friday_meal"))
    prayer = F.struct(F.lit("prayer").alias("department"), _person("prayer_lead").alias("prayer_lead"))
    return j.select("sheet_id", "source_row", "service_date", "service_week", "service_slot",
                    worship.alias("worship"), technical.alias("technical"), education.alias("education"),
                    outreach.alias("outreach"), meal.alias("meal"), prayer.alias("prayer"))


def worship_domain(clean: DataFrame, assignments: DataFrame, aliases: DataFrame) -> DataFrame:
    """Dated clean rows with the worship team (lead, then vocalists), pianist
    and songs. Names are re-resolved through the alias table; ids stay."""
    slots = ("worship_lead", "worship_team_1", "worship_team_2", "pianist")
    fresh = display_name_refresh(assignments.filter(F.col("slot").isin(*slots)), aliases)
    j = clean.filter(F.col("service_date_text") != "").join(row_people(fresh), ROW_KEY, "left")

    def member(slot: str, role: str) -> Column:
        p = _person(slot)
        return F.when(p.isNotNull(), F.struct(p["id"].alias("id"), p["name"].alias("name"),
                                               F.lit(role).alias("role")))

    team = F.filter(F.array(member("worship_lead", "lead"), member("worship_team_1", "vocalist"),
                            member("worship_team_2", "vocalist")), lambda m: m.isNotNull())
    return j.select("sheet_id", "source_row", F.col("service_date_text").alias("date"),
                    team.alias("worship_team"), _person("pianist").alias("pianist"), "songs")


PEOPLE_OF = {"sermon": ("preacher", "reading"), "volunteer": tuple(d for d, _ in config.VOLUNTEER_DEPARTMENTS),
             "worship": ("worship_team", "pianist")}


def _people_in(col: Column, dtype: T.DataType) -> Column:
    """Everyone in a field of a record, as ``struct<id, name>``; a person may be an object, a name only or bare text."""
    nobody = F.array().cast(T.ArrayType(PERSON))
    if isinstance(dtype, T.ArrayType):
        return F.coalesce(F.flatten(F.transform(col, lambda x: _people_in(x, dtype.elementType))), nobody)
    if isinstance(dtype, T.StructType) and "name" not in dtype.names:
        return F.concat(*[_people_in(col[f.name], f.dataType) for f in dtype.fields if f.name != "department"])
    named = isinstance(dtype, T.StructType)
    name = col["name"] if named else col
    pid = col["id"] if named and "id" in dtype.names else F.lit(None).cast("string")
    return F.when(F.coalesce(name, F.lit("")) != "", F.array(F.struct(pid.alias("id"), name.alias("name")))).otherwise(nobody)


def dataset_people(records: DataFrame, domain: str) -> DataFrame:
    """Everyone that each record of a dataset names, in the order of the slots; vacant places are left out."""
    people = [_people_in(F.col(c), records.schema[c].dataType) for c in PEOPLE_OF[domain]]
    date = F.col("service_date") if "service_date" in records.columns else F.try_to_date("date", "yyyy-MM-dd")
    return records.select("sheet_id", "source_row", date.alias("service_date"), F.concat(*people).alias("people"))


def changed_years(before: DataFrame, after: DataFrame, domain: str) -> DataFrame:
    """Years of a dataset in which somebody got another id or name, by sheet (NULL: undated records).

    Both sides hold the same records. ``changed`` counts those that name people
    differently, ``gone_ids`` lists ids that no record of the year has any more.
    """
    old = dataset_people(before, domain).select(*ROW_KEY, F.col("people").alias("old"))
    ids = lambda people: F.flatten(F.collect_set(F.transform(people, lambda p: p["id"])))
    return (dataset_people(after, domain).join(old, ROW_KEY).groupBy("sheet_id", F.year("service_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("record_count"), F.count_if(F.col("people") != F.col("old")).alias("changed"),
                 F.array_sort(F.array_except(ids("old"), ids("people"))).alias("gone_ids"))
            .where("changed > 0").select(F.lit(domain).alias("domain"), "*"))


def domain_metadata(clean: DataFrame, sheets: DataFrame) -> DataFrame:
    """For each of ``sheets`` and each dataset: record count and first and last service date.

    Sermon and volunteer datasets hold one record per clean row, the worship
    dataset one per dated row, so one pass over the clean roster suffices.
    """
    dated = F.col("service_date_text") != ""

    def agg(domain: str, cond: Column) -> list[Column]:
        return [F.count_if(cond).alias(f"{domain}_n"),
                F.min(F.when(cond, F.col("service_date"))).alias(f"{domain}_first"),
                F.max(F.when(cond, F.col("service_date"))).alias(f"{domain}_last")]

    per_sheet = clean.groupBy("sheet_id").agg(*agg("sermon", F.lit(True)), *agg("volunteer", F.lit(True)),
                                              *agg("worship", dated))
    per_sheet = sheets.select("sheet_id").join(per_sheet, "sheet_id", "left")  # one with headers only has no records
    entries = F.array(*[F.struct(F.lit(d).alias("domain"), F.coalesce(f"{d}_n", F.lit(0)).alias("record_count"),
                                 F.col(f"{d}_first").alias("first_date"), F.col(f"{d}_last").alias("last_date"))
                        for d in ("sermon", "volunteer", "worship")])
    return (per_sheet.select("sheet_id", F.inline(entries))
            .select("sheet_id", "domain", F.lit(config.DATASET_VERSION).alias("version"),
                    F.col("record_count").cast("bigint").alias("record_count"), "first_date", "last_date"))


def _strip(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StructType):
        names = [f.name for f in dtype.fields]
        if set(names) == {"id", "name"}:
            return col["name"]
        kept = [f for f in dtype.fields if f.name != "id"]
        return F.when(col.isNotNull(), F.struct(*[_strip(col[f.name], f.dataType).alias(f.name) for f in kept]))
    if isinstance(dtype, T.ArrayType):
        return F.transform(col, lambda x: _strip(x, dtype.elementType))
    return col


def strip_ids(df: DataFrame) -> DataFrame:
    """Remove ``id`` at every depth; a person left with only a name becomes that string."""
    return df.select(*[_strip(F.col(f.name), f.dataType).alias(f.name)
                       for f in df.schema.fields if f.name != "id"])
