"""Documents published by the old system: one JSON envelope per sheet,
dataset and year, with people stored as ``{id, name}``, ``{name}``, a bare
string or null.

Bodies are parsed into Spark's VARIANT type with ``try_parse_json``, so a
cut-short document is simply NULL and every person shape is read by path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotaflow.functions.text import blank_trim, clean_text, match_key
from rotaflow.operators.roster import resolve_written

VOLUNTEER_GROUPS = ("worship", "technical", "education", "outreach", "meal", "prayer")


def parsed(docs: DataFrame) -> DataFrame:
    """Documents with their body parsed (``v`` is NULL for invalid JSON)."""
    return docs.withColumn("v", F.try_parse_json("body"))


def records(docs: DataFrame) -> DataFrame:
    """One row per record of every readable document, numbered from 1."""
    p = parsed(docs).filter(F.col("v").isNotNull())
    items = F.coalesce(F.try_variant_get("v", "$.sermons", "array<variant>"),
                       F.try_variant_get("v", "$.volunteers", "array<variant>"),
                       F.array().cast("array<variant>"))
    return (p.select("doc_id", "sheet_id", "domain", "year", F.posexplode(items).alias("pos", "r"))
            .select("doc_id", "sheet_id", "domain", "year", (F.col("pos") + 1).cast("int").alias("record_no"), "r",
                    blank_trim(F.try_variant_get("r", "$.service_date", "string")).alias("date_text")))


def _person_fields(p: Column) -> tuple[Column, Column]:
    is_text = F.schema_of_variant(p) == F.lit("STRING")
    name = F.when(is_text, F.try_variant_get(p, "$", "string")).otherwise(F.try_variant_get(p, "$.name", "string"))
    pid = F.when(~is_text, F.try_variant_get(p, "$.id", "string"))
    return pid, name


def person_references(docs: DataFrame) -> DataFrame:
    """One row per non-null person reference in a readable document's records."""
    r = records(docs)
    sermon = (r.filter(F.col("domain") == "sermon")
              .select("*", F.explode(F.array(
                  F.struct(F.lit("preacher").alias("path"), F.try_variant_get("r", "$.preacher", "variant").alias("p")),
                  F.struct(F.lit("reading").alias("path"), F.try_variant_get("r", "$.reading", "variant").alias("p")))
              ).alias("e")).select("*", "e.path", "e.p"))
    vol = r.filter(F.col("domain") == "volunteer")
    groups = F.array(*[F.struct(F.lit(g).alias("g"), F.try_variant_get("r", f"$.{g}", "map<string,variant>").alias("m"))
                       for g in VOLUNTEER_GROUPS])
    members = (vol.select("*", F.explode(groups).alias("grp"))
               .select("*", F.explode_outer(F.col("grp.m")).alias("k", "val"))
               .filter(F.col("k").isNotNull() & (F.col("k") != "department")))
    as_list = F.try_variant_get("val", "$", "array<variant>")
    listed = (members.filter(as_list.isNotNull())
              .select("*", F.posexplode(as_list).alias("i", "p"))
              .withColumn("path", F.concat(F.col("grp.g"), F.lit("."), F.col("k"), F.lit("["),
                                           (F.col("i") + 1).cast("string"), F.lit("]"))))
    single = (members.filter(as_list.isNull()).withColumn("p", F.col("val"))
              .withColumn("path", F.concat(F.col("grp.g"), F.lit("."), F.col("k"))))
    cols = ["doc_id", "sheet_id", "domain", "year", "record_no", "date_text", "path", "p"]
    refs = sermon.select(*cols).unionByName(listed.select(*cols)).unionByName(single.select(*cols))
    refs = refs.filter(F.col("p").isNotNull() & ~F.is_variant_null("p"))
    pid, name = _person_fields(F.col("p"))
    return refs.select("doc_id", "sheet_id", "domain", "year", "record_no",
                       F.when(F.col("date_text") != "", F.try_to_date("date_text", "yyyy-MM-dd")).alias("service_date"),
                       "path", pid.alias("person_id"), name.alias("person_name"))


def unreadable_documents(docs: DataFrame) -> DataFrame:
    """Documents whose body is not valid JSON, per sheet and dataset."""
    return (parsed(docs).filter(F.col("v").isNull()).groupBy("sheet_id", "domain")
            .agg(F.count(F.lit(1)).alias("unreadable")))


def missing_people(references: DataFrame, clean: DataFrame, assignments: DataFrame, aliases: DataFrame) -> DataFrame:
    """Named people of old documents whom the rosters no longer name on that date, in any role of the dataset.

    Somebody is still there under the id that the document states, the id that
    their name has in a roster today, or the name itself. One row for each sheet,
    dataset, date and name; ``reason`` tells whether the roster has that service at all.
    """
    service = ["sheet_id", "domain", "service_date"]
    named = (references.where("service_date is not null").select(*service, F.col("person_id").alias("stated_id"), clean_text("person_name").alias("written"))
             .where("written <> ''"))
    old = resolve_written(named, aliases)
    marks = lambda ids, keys: F.explode(F.array_compact(F.array(*[F.concat(F.lit("id "), i) for i in ids], F.concat(F.lit("name "), keys)))).alias("mark")
    domains = F.array_compact(F.array(F.when(F.col("slot").isin("preacher", "reading"), "sermon"), F.when(F.col("in_all"), "volunteer")))
    today = (assignments.where("service_date is not null").withColumn("domain", F.explode(domains))
             .select(*service, marks(["person_id"], match_key("person_name"))).distinct().withColumn("there", F.lit(True)))
    found = (old.select(*service, "match_key", "written", marks(["stated_id", "person_id"], "match_key")).join(today, [*service, "mark"], "left")
             .groupBy(*service, "match_key").agg(F.min("written").alias("name"), F.max("there").alias("there")).where("there is null"))
    services = clean.where("service_date is not null").select("sheet_id", "service_date").distinct().withColumn("listed", F.lit(True))
    return (found.join(services, ["sheet_id", "service_date"], "left")
            .select(*service, "match_key", "name", F.when(F.col("listed"), "not_named").otherwise("no_service").alias("reason")))


def merge_documents(docs: DataFrame) -> DataFrame:
    """Per sheet and dataset: readable and skipped files, records merged (no
    de-duplication, stated counts ignored), date range and years read."""
    p = parsed(docs)
    files = (p.groupBy("sheet_id", "domain")
             .agg(F.count_if(F.col("v").isNotNull()).alias("files_read"),
                  F.count_if(F.col("v").isNull()).alias("files_skipped"),
                  F.array_sort(F.collect_set(F.when(F.col("v").isNotNull(), F.col("year")))).alias("years")))
    r = records(docs).withColumn("d", F.when(F.col("date_text") != "", F.try_to_date("date_text", "yyyy-MM-dd")))
    counts = (r.groupBy("sheet_id", "domain")
              .agg(F.count(F.lit(1)).alias("record_count"), F.min("d").alias("first_date"),
                   F.max("d").alias("last_date")))
    z = F.lit(0).cast("bigint")
    return (files.join(counts, ["sheet_id", "domain"], "left")
            .select("sheet_id", "domain", "files_read", "files_skipped",
                    F.coalesce("record_count", z).alias("record_count"), "first_date", "last_date", "years"))


def _name_only(p: Column) -> Column:
    return _person_fields(p)[1]


def merged_records(docs: DataFrame) -> DataFrame:
    """The merged records of readable documents with every person reduced to
    its name (ids removed), as JSON text per record, in document order."""
    r = records(docs)

    def names_of(path: str) -> Column:
        return F.transform(F.coalesce(F.try_variant_get("r", path, "array<variant>"), F.array().cast("array<variant>")),
                           _name_only)

    def one(path: str) -> Column:
        v = F.try_variant_get("r", path, "variant")
        return F.when(v.isNotNull() & ~F.is_variant_null(v), _name_only(v))

    base = [F.try_variant_get("r", "$.service_date", "string").alias("service_date"),
            F.try_variant_get("r", "$.service_week", "int").alias("service_week"),
            F.try_variant_get("r", "$.service_slot", "string").alias("service_slot"),
            F.try_variant_get("r", "$.source_row", "int").alias("source_row")]
    sermon = F.struct(*base, F.try_variant_get("r", "$.sermon", "struct<title string, series string, scripture string, "
                                                               "catechism string>").alias("sermon"),
                      one("$.preacher").alias("preacher"), one("$.reading").alias("reading"),
                      F.try_variant_get("r", "$.songs", "array<string>").alias("songs"))
    volunteer = F.struct(
        *base,
        F.struct(one("$.worship.lead").alias("lead"), names_of("$.worship.team").alias("team"),
                 one("$.worship.pianist").alias("pianist")).alias("worship"),
        F.struct(*[one(f"$.technical.{k}").alias(k) for k in ("audio", "video", "propresenter_play",
                                                               "propresenter_update", "video_editor")]).alias("technical"),
        F.struct(one("$.education.friday_child_ministry").alias("friday_child_ministry"),
                 names_of("$.education.sunday_child_assistants").alias("sunday_child_assistants")).alias("education"),
        F.struct(one("$.outreach.newcomer_reception_1").alias("newcomer_reception_1"),
                 one("$.outreach.newcomer_reception_2").alias("newcomer_reception_2")).alias("outreach"),
        F.struct(one("$.meal.friday_meal").alias("friday_meal")).alias("meal"),
        F.struct(one("$.prayer.prayer_lead").alias("prayer_lead")).alias("prayer"))
    record = F.when(F.col("domain") == "sermon", F.to_json(sermon)).otherwise(F.to_json(volunteer))
    return r.select("sheet_id", "domain", "year", "doc_id", "record_no", record.alias("record"))


def write_merged(docs: DataFrame, path: str) -> None:
    """Write the merged, id-free records per sheet and dataset as JSON lines."""
    (merged_records(docs).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("sheet_id", "domain").json(path))
