"""How a roster was filled over time, read from all exports of its sheet.

Each export is a full version of the roster. Most of it repeats the version
before, so rows are compared under the keys of the names written there, and
only differences are resolved to people.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotaflow import config
from rotaflow.functions.text import match_key
from rotaflow.operators.identity import alias_dim
from rotaflow.operators.roster import slot_values


def _no_names() -> Column:
    return F.array().cast("array<string>")


def assignment_changes(rows: DataFrame, exports: DataFrame, aliases: DataFrame) -> DataFrame:
    """Who was put into or taken out of each slot of a service, from one export of a sheet to the next.

    ``rows`` are decoded rows of all exports, repeated ones allowed, and
    ``exports`` the numbered exports. A row for each export, date and slot whose
    people differ from those of the export before: ``before`` and ``after`` hold
    their ids, and ``kind`` is filled, vacated or replaced. Undated rows are left
    out; all rows of one date count together.
    """
    order = exports.select("snapshot_id", "nth", "of")
    written = (slot_values(rows.where("service_date is not null"), ("snapshot_id",))
               .select("sheet_id", "snapshot_id", "service_date", "slot", match_key("written").alias("name_key"))
               .join(order, "snapshot_id").drop("snapshot_id"))
    place = ["sheet_id", "service_date", "slot"]
    versions = (written.repartition(*place)  # serves the groups and the window below
                .groupBy(*place, "nth", "of").agg(F.array_sort(F.collect_set("name_key")).alias("names")))
    over = Window.partitionBy(*place).orderBy("nth")
    nth, names = F.col("nth"), F.col("names")
    before = F.when(F.lag("nth").over(over) == nth - 1, F.lag("names").over(over)).otherwise(_no_names())
    versions = versions.withColumns({"before": before, "next": F.lead("nth").over(over)})
    changed = F.when((nth > 1) & (F.col("before") != names), F.struct(nth.alias("nth"), F.col("before"), names.alias("after")))
    emptied = F.when((nth < F.col("of")) & (F.coalesce("next", F.lit(0)) != nth + 1),
                     F.struct((nth + 1).alias("nth"), names.alias("before"), _no_names().alias("after")))
    events = versions.select(*place, F.inline(F.array_compact(F.array(changed, emptied))))

    # Different names may still mean the same people.
    side = lambda name: F.transform(name, lambda key: F.struct(F.lit(name).alias("side"), key.alias("match_key")))
    people = alias_dim(aliases).select("match_key", "person_id")
    resolved = (events.select(*place, "nth", F.inline(F.concat(side("before"), side("after")))).join(people, "match_key", "left")
                .withColumn("person_id", F.coalesce("person_id", F.concat(F.lit("person_"), "match_key"))))
    ids = lambda name: F.array_sort(F.collect_set(F.when(F.col("side") == name, F.col("person_id")))).alias(name)
    kind = F.when(F.size("before") == 0, "filled").when(F.size("after") == 0, "vacated").otherwise("replaced")
    return (resolved.groupBy(*place, "nth").agg(ids("before"), ids("after")).where("before <> after")
            .join(exports.select("sheet_id", "nth", "snapshot_id"), ["sheet_id", "nth"])
            .select("snapshot_id", "sheet_id", "service_date", "slot", "before", "after", kind.alias("kind")))


def core_roles_filled(slots: Column) -> Column:
    """Whether every core role has somebody in one of its slots, given a decoded row's filled slots."""
    roles = F.transform(slots, lambda s: F.regexp_replace(s["slot"], r"_\d+$", ""))
    wanted = F.array(*[F.lit(role) for role in config.CORE_ROLES])
    return F.coalesce(F.size(F.array_except(wanted, roles)) == 0, F.lit(False))


def staffing_lead_time(rows: DataFrame) -> DataFrame:
    """How long before each service its core roles were all filled.

    ``rows`` are decoded rows of all exports, repeated ones allowed. For each
    sheet and date: ``first_listed`` and ``first_complete``, the earliest export
    with a row and with a complete row, and ``lead_days`` from the latter to the
    service; negative if it was complete only afterwards, NULL if never.
    """
    found = (rows.where("service_date is not null")
             .select("sheet_id", "service_date", "exported_at", core_roles_filled(F.col("slots")).alias("complete"))
             .groupBy("sheet_id", "service_date")
             .agg(F.min("exported_at").alias("first_listed"), F.min(F.when(F.col("complete"), F.col("exported_at"))).alias("first_complete")))
    return found.withColumn("lead_days", F.date_diff("service_date", F.to_date("first_complete")))
