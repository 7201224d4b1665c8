"""Roster statistics: per-sheet descriptions, sermon series, preachers,
volunteer loads, service counts and vacancies.

All aggregates are keyed by ``sheet_id`` plus the entity, so a large roster
spreads over many tasks and partial aggregation runs before every shuffle.
Ordered lists are built by sorting collected structs, never by relying on
the order rows arrive in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotaflow import config
from rotaflow.operators.roster import resolve_written


def _in_year(year) -> Column:
    return F.lit(True) if year is None else (F.year("service_date") == F.lit(int(year)))


def _sorted_values(collected: Column, field: str) -> Column:
    return F.transform(F.array_sort(collected), lambda x: x[field])


def dataset_stats(clean: DataFrame, assignments: DataFrame, current: DataFrame) -> DataFrame:
    """Per sheet with a current export: rows, date range, distinct preachers and worship leaders, export time."""
    rows = clean.groupBy("sheet_id").agg(F.count(F.lit(1)).alias("found"),
                                         F.min("service_date").alias("first_date"),
                                         F.max("service_date").alias("last_date"))
    people = (assignments.filter(F.col("slot").isin("preacher", "worship_lead") & (F.col("person_id") != ""))
              .groupBy("sheet_id")
              .agg(F.countDistinct(F.when(F.col("slot") == "preacher", F.col("person_id"))).alias("preachers"),
                   F.countDistinct(F.when(F.col("slot") == "worship_lead", F.col("person_id"))).alias("worship_leaders")))
    z = F.lit(0).cast("bigint")
    return (current.select("sheet_id", "exported_at").join(rows, "sheet_id", "left").join(people, "sheet_id", "left")
            .select("sheet_id", F.coalesce("found", z).alias("rows"), "first_date", "last_date",
                    F.coalesce("preachers", z).alias("preachers"),
                    F.coalesce("worship_leaders", z).alias("worship_leaders"), "exported_at"))


def _series_name() -> Column:
    return F.when(F.col("sermon.series") == "", F.lit(config.UNCATEGORISED_SERIES)).otherwise(F.col("sermon.series"))


def series_summary(sermons: DataFrame, year=None) -> DataFrame:
    """Per sheet and series ('' grouped as uncategorised): sermons, date range,
    preachers sorted, titles by date then row (undated last)."""
    s = sermons.filter(_in_year(year)).withColumn("series", _series_name())
    title = F.struct(F.col("service_date").isNull().alias("undated"), "service_date", "source_row",
                     F.col("sermon.title").alias("title"))
    return (s.groupBy("sheet_id", "series")
            .agg(F.count(F.lit(1)).alias("sermons"),
                 F.min("service_date").alias("first_date"), F.max("service_date").alias("last_date"),
                 F.array_sort(F.collect_set(F.when(F.col("preacher.name") != "", F.col("preacher.name"))))
                 .alias("preachers"),
                 _sorted_values(F.collect_list(title), "title").alias("titles")))


def preacher_stats(sermons: DataFrame, year=None) -> DataFrame:
    """Per sheet and preacher id (vacant = ''): name of the first record,
    sermons, distinct series, scriptures in row order with repeats, date range."""
    s = sermons.filter(_in_year(year))
    scripture = F.when(F.col("sermon.scripture") != "", F.struct("source_row", F.col("sermon.scripture").alias("v")))
    return (s.groupBy("sheet_id", F.col("preacher.id").alias("preacher_id"))
            .agg(F.min_by(F.col("preacher.name"), F.col("source_row")).alias("name"),
                 F.count(F.lit(1)).alias("sermons"),
                 F.countDistinct(F.when(F.col("sermon.series") != "", F.col("sermon.series"))).alias("series_count"),
                 _sorted_values(F.collect_list(scripture), "v").alias("scriptures"),
                 F.min("service_date").alias("first_date"), F.max("service_date").alias("last_date")))


def role_counts() -> Column:
    """Aggregate of (role, n) rows into a role -> count map; a slot configured
    without a role contributes no entry."""
    entries = F.filter(F.collect_list(F.struct("role", "n")), lambda x: x["role"].isNotNull())
    return F.map_from_entries(F.array_sort(entries))


def volunteer_stats(assignments: DataFrame, year=None) -> DataFrame:
    """Per sheet and person over core roles: name of the earliest row, slots,
    distinct dates, role counts, date range and first row seen.

    Names are picked by sorting, so a person's services are brought together
    first: then each task sorts a share of them, not all that it reads.
    """
    a = assignments.filter(F.col("in_core") & _in_year(year))
    key = ["sheet_id", "person_id"]
    roles = (a.groupBy(*key, "role").agg(F.count(F.lit(1)).alias("n"))
             .groupBy(*key).agg(role_counts().alias("roles")))
    main = (a.select(*key, "person_name", "source_row", "slot_order", "service_date").repartition(*key).groupBy(*key)
            .agg(F.min_by("person_name", F.struct("source_row", "slot_order")).alias("person_name"),
                 F.count(F.lit(1)).alias("slots"),
                 F.countDistinct("service_date").alias("dates"),
                 F.min("service_date").alias("first_date"), F.max("service_date").alias("last_date"),
                 F.min("source_row").alias("first_seen")))
    return (main.join(roles, key)
            .select("sheet_id", "person_id", "person_name", "slots", "dates", "roles",
                    "first_date", "last_date", "first_seen"))


def service_counts(assignments: DataFrame, year=None, role=None, min_count=None, max_count=None) -> DataFrame:
    """Slots filled per sheet and person name over the ALL roles, optionally for
    one year and folded role, within inclusive count bounds."""
    a = assignments.filter(F.col("in_all"))
    if year is not None:
        a = a.filter(F.col("year") == F.lit(int(year)))
    if role is not None:
        a = a.filter(F.col("role") == F.lit(role))
    counts = a.groupBy("sheet_id", "person_name").agg(F.count(F.lit(1)).alias("count"))
    if min_count is not None:
        counts = counts.filter(F.col("count") >= min_count)
    if max_count is not None:
        counts = counts.filter(F.col("count") <= max_count)
    return counts


def counted_names(slots: DataFrame, aliases: DataFrame) -> DataFrame:
    """``service_counts`` straight from filled slots: names are counted as written first, so each is looked up once a sheet."""
    written = slots.where("in_all").groupBy("sheet_id", "written").agg(F.count(F.lit(1)).alias("n"))
    return resolve_written(written, aliases).groupBy("sheet_id", "person_name").agg(F.sum("n").alias("count"))


def month_bounds(year_month: str) -> tuple[Column, Column]:
    start = F.to_date(F.lit(year_month + "-01"))
    return start, F.last_day(start)


def in_month(col: str, year_month: str) -> Column:
    start, end = month_bounds(year_month)
    return F.col(col).between(start, end)


def vacancies(clean: DataFrame, assignments: DataFrame, year_month: str) -> DataFrame:
    """Unfilled core roles of every service in the month, with urgency.

    A role is vacant when none of its slots is filled (the worship team only
    when both team slots are empty). Rows with no vacancy are left out.
    """
    rows = clean.filter(in_month("service_date", year_month)).select("sheet_id", "source_row", "service_date")
    filled = (assignments.filter(in_month("service_date", year_month))
              .groupBy("sheet_id", "source_row")
              .agg(F.collect_set(F.regexp_replace("slot", r"_\d+$", "")).alias("filled")))  # a slot may lack a role
    core = F.array(*[F.lit(r) for r in config.CORE_ROLES])
    j = rows.join(filled, ["sheet_id", "source_row"], "left")
    have = F.coalesce(F.col("filled"), F.array().cast("array<string>"))
    vacant = F.filter(core, lambda r: ~F.array_contains(have, r))
    out = (j.select("sheet_id", "source_row", "service_date", vacant.alias("vacant_roles"))
           .withColumn("gaps", F.size("vacant_roles").cast("int"))
           .filter(F.col("gaps") > 0))
    return out.withColumn("urgency", F.when(F.col("gaps") >= 3, "high").when(F.col("gaps") == 2, "medium")
                          .otherwise("low"))


def vacancy_summary(clean: DataFrame, vacancy_rows: DataFrame, year_month: str) -> DataFrame:
    """Per sheet with a service in the month: gaps per role plus a total row
    (role ''), with the month's services and services with gaps on every row."""
    services = (clean.filter(in_month("service_date", year_month)).groupBy("sheet_id")
                .agg(F.count(F.lit(1)).alias("services")))
    gaps = (vacancy_rows.groupBy("sheet_id")
            .agg(F.count(F.lit(1)).alias("services_with_gaps"), F.sum("gaps").cast("bigint").alias("total")))
    per_role = (vacancy_rows.select("sheet_id", F.explode("vacant_roles").alias("role"))
                .groupBy("sheet_id", "role").agg(F.count(F.lit(1)).alias("gaps")))
    base = services.join(gaps, "sheet_id", "left").select(
        "sheet_id", "services", F.coalesce("services_with_gaps", F.lit(0)).cast("bigint").alias("services_with_gaps"),
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"))
    totals = base.select("sheet_id", F.lit("").alias("role"), F.col("total").alias("gaps"),
                         "services", "services_with_gaps")
    roles = per_role.join(base, "sheet_id").select("sheet_id", "role", "gaps", "services", "services_with_gaps")
    return roles.unionByName(totals)


def distinct_people_approx(assignments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct people per sheet and year.

    Relative standard deviation ``rsd`` (1%) keeps estimates well inside 5%
    of the exact count; sketches merge across partitions, so the cost is one
    partial aggregate with fixed-size state per key.
    """
    a = assignments.filter(F.col("in_all") & F.col("service_date").isNotNull())
    return (a.groupBy("sheet_id", F.year("service_date").alias("year"))
            .agg(F.approx_count_distinct("person_id", rsd).cast("double").alias("people_estimate")))
