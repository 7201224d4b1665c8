"""Scheduling: next week's roster, family and availability conflicts, and
ranked staffing suggestions.

Interval tests are equi-joins on person_id with a residual ``between``; the
"serving this week" window [d-6, d] is expanded to its seven dates so the
range test becomes an equi-join on (sheet_id, service_date) instead of a
theta join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotaflow import config
from rotaflow.operators.people import person_metadata, unavailable_on
from rotaflow.operators.stats import in_month, volunteer_stats


def next_sunday(day) -> F.Column:
    """The first Sunday strictly after ``day``."""
    return F.next_day(F.lit(day).cast("date"), "Sun")


def sunday_on_or_before(col: F.Column) -> F.Column:
    return F.date_sub(col, F.dayofweek(col) - 1)


def next_week_roster(assignments: DataFrame, person_sheet: DataFrame, as_of) -> DataFrame:
    """Next Sunday's core assignments with each person's availability (tested
    on ``as_of``) and family; people without metadata are available."""
    target = next_sunday(as_of)
    meta = person_metadata(person_sheet).select("person_id", "family", "has_interval", "start", "end")
    rows = assignments.filter(F.col("in_core") & (F.col("service_date") == target))
    j = rows.join(meta, "person_id", "left")
    return j.select("sheet_id", "source_row", "slot", "role", "service_date", "person_id", "person_name",
                    (~unavailable_on(F.lit(as_of).cast("date"))).alias("is_available"),
                    F.coalesce("family", F.lit("")).alias("family_group"))


def family_conflicts(assignments: DataFrame, person_sheet: DataFrame, year_month: str) -> DataFrame:
    """Warnings where two or more members of one family serve core roles on
    the same date of a roster."""
    meta = person_metadata(person_sheet).filter(F.col("family") != "").select("person_id", "family")
    rows = assignments.filter(F.col("in_core") & in_month("service_date", year_month))
    j = rows.join(meta, "person_id")
    return (j.groupBy("sheet_id", "service_date", F.col("family").alias("family_group"))
            .agg(F.array_sort(F.collect_set("person_id")).alias("members"),
                 F.count(F.lit(1)).alias("assignments"))
            .filter(F.size("members") >= 2)
            .withColumn("severity", F.lit("warning")))


def unavailability_conflicts(assignments: DataFrame, person_sheet: DataFrame, year_month: str) -> DataFrame:
    """Errors for core assignments inside the person's unavailable interval."""
    meta = (person_metadata(person_sheet).filter(F.col("has_interval"))
            .select("person_id", "start", "end", "has_interval", "reason"))
    rows = assignments.filter(F.col("in_core") & in_month("service_date", year_month))
    j = rows.join(meta, "person_id").filter(unavailable_on(F.col("service_date")))
    return j.select("sheet_id", "source_row", "slot", "service_date", "person_id", "reason",
                    F.lit("error").alias("severity"))


def conflict_report(assignments: DataFrame, person_sheet: DataFrame, year_month: str,
                    check_family: bool = True, check_availability: bool = True) -> DataFrame:
    """One conflict list from the enabled checks, typed and with severity."""
    parts = []
    if check_family:
        parts.append(family_conflicts(assignments, person_sheet, year_month)
                     .select("sheet_id", "service_date", F.lit("family_conflict").alias("type"), "severity",
                             F.col("members").alias("people")))
    if check_availability:
        parts.append(unavailability_conflicts(assignments, person_sheet, year_month)
                     .select("sheet_id", "service_date", F.lit("unavailable").alias("type"), "severity",
                             F.array("person_id").alias("people")))
    if not parts:
        return (assignments.select("sheet_id", "service_date", F.lit("").alias("type"), F.lit("").alias("severity"),
                                   F.array().cast("array<string>").alias("people")).filter(F.lit(False)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def staffing_suggestions(requests: DataFrame, assignments: DataFrame, person_sheet: DataFrame,
                         top: int = 5) -> DataFrame:
    """Rank up to ``top`` candidates of the request's roster by an additive score.

    Candidates are the roster's core volunteers (``volunteer_stats``). Score
    50, plus: unavailable at the date -100 else +10; with a family, any member
    serving that week -30 else +10; under 5 dates +20, under 10 +10, else -10;
    last served under 7 days before -20, under 14 -10, else +10; notes holding
    the role or the preferred mark +15; already serving that week -30. Scores
    above 0 are kept.

    Only the notes depend on the role asked for, so people are scored once for
    each roster and date, not for each request. As notes only add to a score,
    the best for a role are among the best of the date and those whose notes
    name the role.
    """
    stats = volunteer_stats(assignments).select("sheet_id", "person_id", "person_name", "slots", "dates",
                                                "last_date", "first_seen")
    meta = person_metadata(person_sheet).select("person_id", "family", "has_interval", "start", "end", "notes")
    people = stats.join(meta, "person_id", "left")
    asked = requests.select("request_id", "sheet_id", F.col("service_date").alias("d"), F.col("role").alias("req_role"))
    needs = asked.select("sheet_id", "d", "req_role").distinct()
    dates = needs.groupBy("sheet_id", "d").agg(F.bool_or(F.col("req_role") == "").alias("any_role"))  # any notes hold an empty role

    week = dates.select("sheet_id", "d", F.explode(F.sequence(F.date_sub("d", 6), F.col("d"))).alias("service_date"))
    on_duty = (assignments.filter(F.col("in_core")).select("sheet_id", "service_date", "person_id").distinct())
    serving = week.join(on_duty, ["sheet_id", "service_date"]).select("sheet_id", "d", "person_id").distinct()
    fam = meta.filter(F.col("family") != "").select("person_id", "family")
    families_serving = serving.join(fam, "person_id").select("sheet_id", "d", "family").distinct()

    pairs = (dates.join(people, "sheet_id")
             .join(serving.withColumn("serving", F.lit(True)), ["sheet_id", "d", "person_id"], "left")
             .join(families_serving.withColumn("family_serving", F.lit(True)), ["sheet_id", "d", "family"], "left"))
    inside = unavailable_on(F.col("d"))
    has_family = F.coalesce(F.col("family"), F.lit("")) != ""
    since = F.datediff("d", "last_date")
    notes = F.coalesce(F.col("notes"), F.lit(""))
    preferred = notes.contains(config.PREFERRED_NOTE)
    score = (F.lit(50)
             + F.when(inside, -100).otherwise(10)
             + F.when(has_family, F.when(F.coalesce("family_serving", F.lit(False)), -30).otherwise(10)).otherwise(0)
             + F.when(F.col("dates") < 5, 20).when(F.col("dates") < 10, 10).otherwise(-10)
             + F.when(F.col("last_date").isNull(), 0).when(since < 7, -20).when(since < 14, -10).otherwise(10)
             + F.when(preferred, 15).otherwise(0)
             + F.when(F.coalesce("serving", F.lit(False)), -30).otherwise(0))
    scored = pairs.select("sheet_id", "d", "person_id", "person_name", score.cast("int").alias("score"),
                          (~inside).alias("is_available"), "slots", "first_seen", notes.alias("notes"), preferred.alias("preferred"), "any_role")

    best_first = [F.desc("score"), F.desc("slots"), "first_seen", "person_id"]
    of_date = (scored.withColumn("date_rank", F.row_number().over(Window.partitionBy("sheet_id", "d").orderBy(*best_first)))
               .filter((F.col("date_rank") <= top) | (F.col("notes") != "") | F.col("any_role")))
    named = ~F.col("preferred") & F.col("notes").contains(F.col("req_role"))
    fitting = (needs.join(of_date, ["sheet_id", "d"]).filter((F.col("date_rank") <= top) | named)
               .withColumn("score", F.col("score") + F.when(named, 15).otherwise(0)).filter(F.col("score") > 0))
    w = Window.partitionBy("sheet_id", "d", "req_role").orderBy(*best_first)
    ranked = fitting.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return (asked.join(ranked, ["sheet_id", "d", "req_role"])
            .select("request_id", F.col("rank").cast("int").alias("rank"), "person_id", "person_name", "score",
                    "is_available"))
