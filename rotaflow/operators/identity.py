"""Identity resolution: the alias lookup, alias maintenance and person lists.

Aliases map written names to people. Edits (additions, merges, clean-ups,
sync of new roster names) return new tables; ``rotaflow.sinks.writers`` writes
them as a new snapshot so that a table is never overwritten while read.
Every "first" or "last" follows the alias sheet's row order (``alias_row``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotaflow import config
from rotaflow.functions.text import blank_trim, clean_text, display_name, match_key


def usable_aliases(aliases: DataFrame) -> DataFrame:
    """Trimmed alias rows with their ``match_key``; those with a blank alias, id or display name are left out."""
    rows = (aliases.select("alias_row",
                           blank_trim("alias").alias("alias"),
                           blank_trim("person_id").alias("person_id"),
                           blank_trim("display_name").alias("display_name"))
            .filter((F.col("alias") != "") & (F.col("person_id") != "") & (F.col("display_name") != "")))
    return rows.withColumn("match_key", match_key("alias"))


def alias_dim(aliases: DataFrame) -> DataFrame:
    """One entry per normalised alias key; the last sheet row wins.

    Alias, id and display name are trimmed with NULL as blank; rows with any
    blank are skipped. The aggregate is partial (map-side), so a hot key
    never gathers its rows in one task.
    """
    return (usable_aliases(aliases).groupBy("match_key")
            .agg(F.max_by(F.struct("person_id", "display_name", "alias_row"), F.col("alias_row")).alias("w"))
            .select("match_key", "w.person_id", "w.display_name", "w.alias_row"))


def alias_stats(aliases: DataFrame) -> DataFrame:
    """Number of alias keys and of distinct people in the alias lookup."""
    return alias_dim(aliases).agg(F.count(F.lit(1)).alias("alias_keys"),
                                  F.countDistinct("person_id").alias("people"))


def alias_slot_rows(assignments: DataFrame) -> DataFrame:
    """Assignments of the slots that feed the alias table (preacher, reading, ALL)."""
    return assignments.filter(~F.col("slot").isin(*config.ALIAS_SLOTS_EXCLUDED))


def name_frequencies(assignments: DataFrame) -> DataFrame:
    """Occurrences of each resolved display name over the alias slots, all sheets."""
    return (alias_slot_rows(assignments).groupBy("person_name")
            .agg(F.count(F.lit(1)).alias("occurrences")))


def new_names(assignments: DataFrame, aliases: DataFrame) -> DataFrame:
    """Name frequencies flagged with whether the name's match key is a known alias key."""
    keys = alias_dim(aliases).select("match_key", F.lit(True).alias("hit"))
    return (name_frequencies(assignments).withColumn("match_key", match_key("person_name"))
            .join(keys, "match_key", "left")
            .select("person_name", "occurrences", F.coalesce("hit", F.lit(False)).alias("known")))


def alias_sync(assignments: DataFrame, aliases: DataFrame) -> DataFrame:
    """Alias rows to append for roster names whose key the alias sheet lacks.

    One row per unknown match key: the spelling with most occurrences (ties:
    smallest text) as alias and display name, id 'person_' + key. After the
    rows are appended, a second run finds nothing new.
    """
    unknown = (new_names(assignments, aliases).filter(~F.col("known"))
               .withColumn("match_key", match_key("person_name")))
    best = (unknown.groupBy("match_key")
            .agg(F.min_by("person_name", F.struct(-F.col("occurrences"), F.col("person_name"))).alias("spelling")))
    return best.select("match_key", F.col("spelling").alias("alias"),
                       F.concat(F.lit("person_"), F.col("match_key")).alias("person_id"),
                       F.col("spelling").alias("display_name"))


def alias_add(aliases: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply alias requests in order: 'added' unless the exact alias text exists.

    A request whose text already exists in the sheet, or was added by an
    earlier request, reports the first such mapping (sheet rows before added
    ones). Result: one row per request with status, person_id and display_name.
    """
    existing = (aliases.filter(F.col("alias").isNotNull()).groupBy("alias")
                .agg(F.min_by(F.struct("person_id", "display_name"), F.col("alias_row")).alias("e")))
    order = F.struct("requested_at", "request_id")
    first_req = (requests.groupBy("alias")
                 .agg(F.min_by(F.struct("request_id", "person_id", "display_name"), order).alias("f")))
    j = requests.join(existing, "alias", "left").join(first_req, "alias", "left")
    exists_row = F.col("e").isNotNull()
    is_first = F.col("f.request_id") == F.col("request_id")
    return j.select(
        "request_id",
        F.when(exists_row | ~is_first, F.lit("exists")).otherwise(F.lit("added")).alias("status"),
        F.when(exists_row, F.col("e.person_id")).when(~is_first, F.col("f.person_id"))
        .otherwise(F.col("person_id")).alias("person_id"),
        F.when(exists_row, F.col("e.display_name")).when(~is_first, F.col("f.display_name"))
        .otherwise(F.col("display_name")).alias("display_name"))


def requested_alias_rows(requests: DataFrame, outcome: DataFrame) -> DataFrame:
    """The alias rows that the requests add, as they were written, with the time and id of the request."""
    added = outcome.filter(F.col("status") == "added").select("request_id")
    return (requests.join(added, "request_id", "left_semi")
            .select("alias", "person_id", "display_name", F.col("requested_at").alias("edited_at"), "request_id"))


def person_merge(aliases: DataFrame, merges: DataFrame) -> DataFrame:
    """Validate and describe a batch of person merges (one hop, no chains).

    Status: 'unknown_source' / 'unknown_target' when the id has no alias row,
    else 'conflict' when either id appears in another request of the batch,
    else 'applied'. Applied merges report the kept display name (first row of
    the chosen side) and how many alias rows move.
    """
    per_id = (aliases.filter(F.col("person_id").isNotNull()).groupBy("person_id")
              .agg(F.min_by("display_name", F.col("alias_row")).alias("first_name"),
                   F.count(F.lit(1)).alias("rows")))
    mentions = (merges.select("merge_id", F.col("source_person_id").alias("pid"))
                .unionByName(merges.select("merge_id", F.col("target_person_id").alias("pid")))
                .groupBy("pid").agg(F.countDistinct("merge_id").alias("requests")))
    src = per_id.select(F.col("person_id").alias("source_person_id"), F.col("first_name").alias("src_name"),
                        F.col("rows").alias("src_rows"))
    tgt = per_id.select(F.col("person_id").alias("target_person_id"), F.col("first_name").alias("tgt_name"),
                        F.lit(True).alias("tgt_known"))
    ms = mentions.select(F.col("pid").alias("source_person_id"), F.col("requests").alias("src_requests"))
    mt = mentions.select(F.col("pid").alias("target_person_id"), F.col("requests").alias("tgt_requests"))
    j = (merges.join(src, "source_person_id", "left").join(tgt, "target_person_id", "left")
         .join(ms, "source_person_id", "left").join(mt, "target_person_id", "left"))
    status = (F.when(F.col("src_rows").isNull(), F.lit("unknown_source"))
              .when(F.col("tgt_known").isNull(), F.lit("unknown_target"))
              .when((F.col("src_requests") > 1) | (F.col("tgt_requests") > 1), F.lit("conflict"))
              .otherwise(F.lit("applied")))
    applied = status == F.lit("applied")
    keep = F.when(F.col("keep_display_name") == F.lit("source"), F.col("src_name")).otherwise(F.col("tgt_name"))
    return j.select("merge_id", status.alias("status"),
                    F.when(applied, keep).alias("display_name"),
                    F.when(applied, F.col("src_rows")).alias("moved_aliases"))


def merged_alias_rows(aliases: DataFrame, merges: DataFrame, outcome: DataFrame) -> DataFrame:
    """The alias sheet after the applied merges: source rows repointed, target
    rows renamed (to NULL if the chosen name is), and only the first row kept
    per exact alias text. Rows without an alias all stay, and so do all rows
    if no merge was applied."""
    applied = (merges.join(outcome.filter(F.col("status") == "applied"), "merge_id")
               .select("source_person_id", "target_person_id", "display_name"))
    by_source = applied.select(F.col("source_person_id").alias("person_id"),
                               F.col("target_person_id").alias("new_id"))
    moved = (aliases.join(by_source, "person_id", "left")
             .withColumn("person_id", F.coalesce("new_id", "person_id")).drop("new_id"))
    by_target = applied.select(F.col("target_person_id").alias("person_id"),
                               F.struct("display_name").alias("kept"))
    renamed = (moved.join(by_target, "person_id", "left")
               .withColumn("display_name", F.when(F.col("kept").isNull(), F.col("display_name")).otherwise(F.col("kept.display_name")))
               .drop("kept"))
    first = renamed.groupBy("alias").agg(F.min("alias_row").alias("first_row"))
    merged = applied.agg(F.count(F.lit(1)) > 0).scalar()
    return (renamed.join(first, "alias", "left").where(F.col("alias").isNull() | (F.col("alias_row") == F.col("first_row")) | ~merged)
            .select(*aliases.columns))


def alias_cleanup(aliases: DataFrame) -> DataFrame:
    """De-duplicate the alias sheet: one row per case-blind alias.

    alias: the first spelling; person_id: the first non-blank trimmed id
    ('' if none); display_name: the longest cleaned display (earliest on a
    tie), falling back to the cleaned alias.
    """
    rows = (aliases.select("alias_row", clean_text("alias").alias("alias"),
                           blank_trim("person_id").alias("pid"),
                           display_name("display_name").alias("disp"))
            .filter(F.col("alias") != "")
            .withColumn("disp", F.when(F.col("disp") == "", F.col("alias")).otherwise(F.col("disp")))
            .withColumn("alias_lower", F.lower("alias")))
    return (rows.groupBy("alias_lower")
            .agg(F.min_by("alias", F.col("alias_row")).alias("alias"),
                 F.min_by("pid", F.when(F.col("pid") != "", F.col("alias_row"))).alias("person_id"),
                 F.max_by("disp", F.struct(F.length("disp"), -F.col("alias_row"))).alias("display_name"))
            .select("alias_lower", "alias", F.coalesce("person_id", F.lit("")).alias("person_id"),
                    "display_name"))


def distinct_persons(aliases: DataFrame) -> DataFrame:
    """Each person id once with its first display name; flags names shared by several ids."""
    rows = (aliases.select("alias_row", blank_trim("person_id").alias("person_id"),
                           blank_trim("display_name").alias("display_name"))
            .filter((F.col("person_id") != "") & (F.col("display_name") != "")))
    persons = rows.groupBy("person_id").agg(F.min_by("display_name", F.col("alias_row")).alias("display_name"))
    shared = (persons.groupBy("display_name").agg(F.count(F.lit(1)).alias("ids"))
              .select("display_name", (F.col("ids") > 1).alias("shared_name")))
    return persons.join(shared, "display_name").select("person_id", "display_name", "shared_name")


def display_name_refresh(assignments: DataFrame, aliases: DataFrame) -> DataFrame:
    """Re-resolve assignment names after alias edits; ids stay as they are."""
    dim = alias_dim(aliases).select("match_key", F.col("display_name").alias("fresh"))
    return (assignments.withColumn("match_key", match_key("person_name"))
            .join(dim, "match_key", "left")
            .withColumn("person_name", F.coalesce("fresh", "person_name"))
            .drop("match_key", "fresh"))


def alias_conflicts(slots: DataFrame, aliases: DataFrame) -> DataFrame:
    """Written names that the alias sheet gives to several people, with the use of each name.

    ``slots`` are the filled role slots of the rosters as written. Alias rows
    with a blank don't count, and neither do several rows for one person.
    ``winner_id`` is the person that the lookup gives, that of the last row.
    """
    shared = (usable_aliases(aliases).groupBy("match_key")
              .agg(F.array_sort(F.collect_set("person_id")).alias("person_ids"), F.max_by("person_id", "alias_row").alias("winner_id"))
              .where(F.size("person_ids") > 1))
    used = (slots.select(match_key("written").alias("match_key"), "sheet_id").groupBy("match_key", "sheet_id").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("match_key").agg(F.sum("n").alias("assignments"), F.count(F.lit(1)).alias("sheets")))
    return shared.join(used, "match_key", "left").fillna(0, ["assignments", "sheets"])
