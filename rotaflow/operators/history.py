"""History and planning analytics over the assignment table and sermon records.

Most jobs read "service rows": assignments of the ALL roles with a real
service date. Windows only ever run over small per-entity tables (months of
one person, weeks of one person, preachers of one sheet) after an aggregate
has reduced the fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotaflow import config
from rotaflow.operators.scheduling import next_sunday, sunday_on_or_before
from rotaflow.operators.stats import role_counts


def service_rows(assignments: DataFrame) -> DataFrame:
    """Assignments of the ALL roles with a non-NULL service date."""
    return assignments.filter(F.col("in_all") & F.col("service_date").isNotNull())


def _sorted_roles() -> Column:
    return F.array_sort(F.collect_set("role"))


def frequency_trend(assignments: DataFrame) -> DataFrame:
    """Per person: totals, active months, mean per active month, the mean of
    the latest three active months, trend and load level."""
    a = service_rows(assignments).withColumn("month", F.trunc("service_date", "month"))
    key = ["sheet_id", "person_id"]
    monthly = a.groupBy(*key, "month").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*key).orderBy(F.desc("month"))
    recent = (monthly.withColumn("r", F.row_number().over(w)).filter(F.col("r") <= 3)
              .groupBy(*key).agg(F.avg("n").alias("recent_mean")))
    main = a.groupBy(*key).agg(F.count(F.lit(1)).alias("total"),
                               F.countDistinct("month").alias("active_months"),
                               _sorted_roles().alias("roles"))
    j = main.join(recent, key).withColumn("mean_per_month", F.col("total") / F.col("active_months"))
    trend = (F.when(F.col("recent_mean") > 1.2 * F.col("mean_per_month"), "increasing")
             .when(F.col("recent_mean") < 0.8 * F.col("mean_per_month"), "decreasing").otherwise("stable"))
    load = F.when(F.col("mean_per_month") > 3, "high").when(F.col("mean_per_month") > 1.5, "medium").otherwise("low")
    return j.select("sheet_id", "person_id", "total", "active_months", "mean_per_month",
                    F.col("recent_mean").cast("double").alias("recent_mean"), trend.alias("trend"),
                    load.alias("load"), "roles")


def team_rotation(assignments: DataFrame, sheets: DataFrame) -> DataFrame:
    """Distinct people per sheet for lead, audio, video and pianist (0 if none);
    good rotation at three or more."""
    roles = F.array(*[F.lit(r) for r in config.ROTATION_ROLES])
    grid = sheets.select("sheet_id", F.explode(roles).alias("role"))
    counts = (assignments.filter(F.col("role").isin(*config.ROTATION_ROLES))
              .groupBy("sheet_id", "role").agg(F.countDistinct("person_id").alias("people")))
    return (grid.join(counts, ["sheet_id", "role"], "left")
            .select("sheet_id", "role", F.coalesce("people", F.lit(0)).cast("bigint").alias("people"))
            .withColumn("good", F.col("people") >= 3))


def monthly_participation(assignments: DataFrame) -> DataFrame:
    """Per sheet and month: distinct names serving, slots and slots per person."""
    a = service_rows(assignments)
    return (a.groupBy("sheet_id", F.trunc("service_date", "month").alias("month"))
            .agg(F.countDistinct("person_name").alias("people"), F.count(F.lit(1)).alias("slots"))
            .withColumn("per_person", F.col("slots") / F.col("people")))


def _first_sorted(values: Column, n: int) -> Column:
    return F.slice(F.array_sort(F.collect_set(values)), 1, n)


def preacher_frequency(sermons: DataFrame) -> DataFrame:
    """Per named preacher: sermons, mean per active month, sample series and
    scriptures (sorted, first 3 and 5), and whether they preach most."""
    s = sermons.filter((F.col("preacher.name") != "") & F.col("service_date").isNotNull())
    per = (s.groupBy("sheet_id", F.col("preacher.name").alias("preacher_name"))
           .agg(F.count(F.lit(1)).alias("sermons"),
                F.countDistinct(F.trunc("service_date", "month")).alias("months"),
                _first_sorted(F.when(F.col("sermon.series") != "", F.col("sermon.series")), 3).alias("series"),
                _first_sorted(F.when(F.col("sermon.scripture") != "", F.col("sermon.scripture")), 5).alias("scriptures")))
    top = per.groupBy("sheet_id").agg(F.max("sermons").alias("top"))
    return (per.join(top, "sheet_id")
            .select("sheet_id", "preacher_name", "sermons", (F.col("sermons") / F.col("months")).alias("mean_per_month"),
                    "series", "scriptures", (F.col("sermons") == F.col("top")).alias("is_top")))


def series_progression(sermons: DataFrame) -> DataFrame:
    """Per series: start and end date, sermons, preachers and three scriptures;
    only the uncategorised group counts as ongoing."""
    s = sermons.filter(F.col("service_date").isNotNull()).withColumn(
        "series", F.when(F.col("sermon.series") == "", F.lit(config.UNCATEGORISED_SERIES)).otherwise(F.col("sermon.series")))
    return (s.groupBy("sheet_id", "series")
            .agg(F.min("service_date").alias("start_date"), F.max("service_date").alias("end_date"),
                 F.count(F.lit(1)).alias("sermons"),
                 F.array_sort(F.collect_set(F.when(F.col("preacher.name") != "", F.col("preacher.name")))).alias("preachers"),
                 _first_sorted(F.when(F.col("sermon.scripture") != "", F.col("sermon.scripture")), 3).alias("scriptures"))
            .withColumn("ongoing", F.col("series") == F.lit(config.UNCATEGORISED_SERIES)))


def role_participation(assignments: DataFrame, top: int = 3) -> DataFrame:
    """Per role: slots, people, the busiest person's share and the top three; slots without a role are one role, NULL."""
    a = service_rows(assignments)
    per_person = a.groupBy("sheet_id", "role", "person_id").agg(F.count(F.lit(1)).alias("count"))
    per_role = (per_person.groupBy("sheet_id", "role")
                .agg(F.sum("count").cast("bigint").alias("slots"), F.count(F.lit(1)).alias("people"),
                     F.max("count").alias("busiest")))
    w = Window.partitionBy("sheet_id", "role").orderBy(F.desc("count"), "person_id")
    tops = (per_person.withColumn("r", F.row_number().over(w)).filter(F.col("r") <= top)
            .groupBy(F.col("sheet_id").alias("top_sheet"), F.col("role").alias("top_role"))
            .agg(F.array_sort(F.collect_list(F.struct("r", "person_id", "count"))).alias("t")))
    return (per_role.join(tops, (F.col("sheet_id") == F.col("top_sheet")) & F.col("role").eqNullSafe(F.col("top_role")))
            .select("sheet_id", "role", "slots", "people", (F.col("busiest") / F.col("slots")).alias("concentration"),
                    F.transform("t", lambda x: F.struct(x["person_id"].alias("person_id"), x["count"].alias("count"),
                                                        (x["count"] / F.col("slots")).alias("share"))).alias("top"),
                    (F.col("people") >= 3).alias("good")))


def multi_role_people(assignments: DataFrame) -> DataFrame:
    """People holding more than one role in a roster; score = 3 x roles."""
    return (service_rows(assignments).groupBy("sheet_id", "person_id").agg(_sorted_roles().alias("roles"))
            .filter(F.size("roles") >= 2)
            .withColumn("score", (F.size("roles") * 3).cast("int")))


def workload_distribution(assignments: DataFrame) -> DataFrame:
    """Each person's slots against a band around the roster's mean."""
    per = service_rows(assignments).groupBy("sheet_id", "person_id").agg(F.count(F.lit(1)).alias("slots"))
    mean = per.groupBy("sheet_id").agg(F.avg("slots").alias("mean"))
    j = per.join(mean, "sheet_id")
    low = F.greatest(F.lit(1), F.floor(0.5 * F.col("mean"))).cast("bigint")
    high = F.floor(1.5 * F.col("mean")).cast("bigint")
    return (j.select("sheet_id", "person_id", "slots", low.alias("band_low"), high.alias("band_high"))
            .withColumn("status", F.when(F.col("slots") > F.col("band_high"), "over")
                        .when(F.col("slots") < F.col("band_low"), "under").otherwise("balanced")))


def week_readiness(clean: DataFrame, assignments: DataFrame, sheets: DataFrame, as_of) -> DataFrame:
    """Readiness of each roster for the Sunday on or before ``as_of``: filled
    single-person worship and technical slots of its first record, out of 8."""
    sunday = sunday_on_or_before(F.lit(as_of).cast("date"))
    first = (clean.filter(F.col("service_date") == sunday).groupBy("sheet_id")
             .agg(F.min("source_row").alias("source_row")))
    filled = (assignments.filter(F.col("slot").isin(*config.READINESS_SLOTS) & (F.col("service_date") == sunday))
              .join(first, ["sheet_id", "source_row"])
              .groupBy("sheet_id").agg(F.countDistinct("slot").alias("filled")))
    j = sheets.select("sheet_id").join(first, "sheet_id", "left").join(filled, "sheet_id", "left")
    f = F.coalesce("filled", F.lit(0)).cast("int")
    return j.select("sheet_id", sunday.alias("sunday"), F.col("source_row").isNotNull().alias("has_record"),
                    f.alias("filled"), (F.lit(config.READINESS_TOTAL) - f).cast("int").alias("vacant"),
                    (F.lit(100.0) * f / config.READINESS_TOTAL).alias("readiness"))


def status_snapshot(assignments: DataFrame, as_of) -> DataFrame:
    """Per person: last date, slots in ``as_of``'s month and year, total, load."""
    day = F.lit(as_of).cast("date")
    a = service_rows(assignments)
    same_year = F.year("service_date") == F.year(day)
    same_month = same_year & (F.month("service_date") == F.month(day))
    return (a.groupBy("sheet_id", "person_id")
            .agg(F.max("service_date").alias("last_date"), F.count(F.lit(1)).alias("total"),
                 F.count_if(same_month).alias("month_slots"), F.count_if(same_year).alias("year_slots"))
            .withColumn("load", F.when(F.col("total") > 20, "high").when(F.col("total") > 10, "medium")
                        .otherwise("low")))


def coming_sundays(day, weeks: int) -> Column:
    """The first Sunday strictly after ``day`` and the following weeks - 1 Sundays."""
    first = next_sunday(day)
    return F.array(*[F.date_add(first, 7 * k) for k in range(weeks)])


def unplanned_sundays(clean: DataFrame, sheets: DataFrame, as_of, weeks: int = 4) -> DataFrame:
    """Coming Sundays with no roster row yet; critical within seven days."""
    day = F.lit(as_of).cast("date")
    grid = sheets.select("sheet_id", F.explode(coming_sundays(as_of, weeks)).alias("sunday"))
    planned = clean.select("sheet_id", F.col("service_date").alias("sunday")).distinct()
    missing = grid.join(planned, ["sheet_id", "sunday"], "left_anti")
    days_left = F.datediff("sunday", day)
    return missing.select("sheet_id", "sunday", days_left.cast("int").alias("days_left"),
                          F.when(days_left <= 7, "critical").otherwise("medium").alias("level"))


def person_profile(assignments: DataFrame, person_id) -> DataFrame:
    """One person's total slots, last date and usual roles in each roster.

    ``person_id`` is an exact id, or a Column such as a scalar subquery.
    """
    target = person_id if isinstance(person_id, Column) else F.lit(person_id)
    a = service_rows(assignments).filter(F.col("person_id") == target)
    per_role = a.groupBy("sheet_id", "role").agg(F.count(F.lit(1)).alias("n"))
    roles = (per_role.groupBy("sheet_id")
             .agg(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("k"), "role"))).alias("r"))
             .select("sheet_id", F.transform("r", lambda x: x["role"]).alias("roles")))
    main = a.groupBy("sheet_id").agg(F.count(F.lit(1)).alias("total"), F.max("service_date").alias("last_date"))
    return main.join(roles, "sheet_id").select("sheet_id", target.alias("person_id"), "total",
                                               "last_date", "roles")


def upcoming_services(clean: DataFrame, assignments: DataFrame, sheets: DataFrame, as_of,
                      weeks: int = 12) -> DataFrame:
    """For the next twelve Sundays: 'full' (sermon and volunteers planned),
    'partial' (sermon only) or 'none', per roster."""
    grid = sheets.select("sheet_id", F.explode(coming_sundays(as_of, weeks)).alias("sunday"))
    rows = clean.select("sheet_id", "source_row", F.col("service_date").alias("sunday"), "sermon_title")
    per_row = (assignments.groupBy("sheet_id", "source_row")
               .agg(F.count_if(F.col("slot") == "preacher").alias("preachers"),
                    F.count_if(F.col("in_all")).alias("volunteers")))
    flags = (rows.join(grid.select("sheet_id", "sunday").distinct(), ["sheet_id", "sunday"], "left_semi")
             .join(per_row, ["sheet_id", "source_row"], "left")
             .groupBy("sheet_id", "sunday")
             .agg(F.max((F.col("sermon_title") != "") | (F.coalesce("preachers", F.lit(0)) > 0)).alias("sermon"),
                  F.max(F.coalesce("volunteers", F.lit(0)) > 0).alias("volunteers")))
    j = grid.join(flags, ["sheet_id", "sunday"], "left")
    sermon = F.coalesce("sermon", F.lit(False))
    vols = F.coalesce("volunteers", F.lit(False))
    return j.select("sheet_id", "sunday",
                    F.when(sermon & vols, "full").when(sermon, "partial").otherwise("none").alias("status"))


def active_series(sermons: DataFrame, as_of, planned: int = 45) -> DataFrame:
    """Each roster's current series (recently preached, first seen) and its
    progress against a planned length."""
    day = F.lit(as_of).cast("date")
    s = sermons.filter((F.col("sermon.series") != "") & F.col("service_date").isNotNull())
    per = (s.groupBy("sheet_id", F.col("sermon.series").alias("series"))
           .agg(F.max("service_date").alias("last"), F.min("source_row").alias("first_row"),
                F.count_if(F.col("service_date") <= day).alias("done")))
    cand = per.filter(F.col("last") > F.date_sub(day, 30))
    pick = (cand.groupBy("sheet_id")
            .agg(F.min_by(F.struct("series", "done"), F.struct("first_row", "series")).alias("c"))
            .select("sheet_id", "c.series", "c.done"))
    return pick.select("sheet_id", "series", F.col("done").cast("bigint").alias("done"),
                       F.greatest(F.lit(planned) - F.col("done"), F.lit(0)).cast("bigint").alias("remaining"),
                       (F.lit(100.0) * F.col("done") / planned).alias("percent"))


def staffing_needs(assignments: DataFrame, required: int = 13) -> DataFrame:
    """Per role: distinct people against the required number, with risk."""
    per = service_rows(assignments).groupBy("sheet_id", "role").agg(F.countDistinct("person_id").alias("people"))
    coverage = F.least(F.lit(100.0), F.lit(100.0) * F.col("people") / required)
    return (per.select("sheet_id", "role", "people", coverage.alias("coverage"),
                       F.greatest(F.lit(required) - F.col("people"), F.lit(0)).cast("bigint").alias("deficit"))
            .withColumn("risk", F.when(F.col("coverage") < 80, "high").when(F.col("coverage") < 95, "medium")
                        .otherwise("low")))


def preacher_rotation(sermons: DataFrame) -> DataFrame:
    """How much the top preacher dominates each roster's pulpit."""
    total = sermons.groupBy("sheet_id").agg(F.count(F.lit(1)).alias("all"))
    per = (sermons.filter(F.col("preacher.name") != "")
           .groupBy("sheet_id", F.col("preacher.name").alias("name")).agg(F.count(F.lit(1)).alias("n")))
    top = per.groupBy("sheet_id").agg(F.min_by(F.struct("name", "n"), F.struct(-F.col("n"), F.col("name"))).alias("t"))
    j = total.join(top, "sheet_id", "left")
    share = F.coalesce(F.col("t.n") / F.col("all"), F.lit(0.0))
    return j.select("sheet_id", F.col("t.name").alias("top_preacher"), share.alias("share"),
                    F.when(share > 0.7, "high").otherwise("medium").alias("level"))


def canonical_service_counts(assignments: DataFrame, persons: DataFrame, year=None,
                             min_count=None, max_count=None) -> DataFrame:
    """Slots per person under the id's current display name, with roles and
    date range; meal and prayer roles are left out."""
    a = service_rows(assignments).filter(~F.coalesce(F.col("role").isin(*config.NON_SERVICE_ROLES), F.lit(False)))
    if year is not None:
        a = a.filter(F.year("service_date") == F.lit(int(year)))
    named = (a.join(persons.select("person_id", F.col("display_name").alias("current")), "person_id", "left")
             .withColumn("name", F.coalesce("current", "person_name")))
    out = (named.groupBy("sheet_id", "name")
           .agg(F.count(F.lit(1)).alias("count"), _sorted_roles().alias("roles"),
                F.min("service_date").alias("first_date"), F.max("service_date").alias("last_date")))
    if min_count is not None:
        out = out.filter(F.col("count") >= min_count)
    if max_count is not None:
        out = out.filter(F.col("count") <= max_count)
    return out


def recent_role_mix(assignments: DataFrame, end, weeks: int = 4) -> DataFrame:
    """Roles and counts per person over the last ``weeks`` weeks up to ``end``."""
    day = F.lit(end).cast("date")
    a = service_rows(assignments).filter(F.col("service_date").between(F.date_sub(day, 7 * weeks), day))
    per = a.groupBy("sheet_id", "person_id", "role").agg(F.count(F.lit(1)).alias("n"))
    return (per.groupBy("sheet_id", "person_id")
            .agg(role_counts().alias("roles"))
            .select("sheet_id", "person_id", "roles",
                    F.when(F.size("roles") == 1, "fixed").otherwise("rotating").alias("pattern")))


def serving_streaks(assignments: DataFrame, as_of) -> DataFrame:
    """Longest run of consecutive serving weeks and days since the last service.

    Weeks are numbered by their Sunday; within a person, a run is a group of
    weeks whose number minus their rank is constant (gaps and islands).
    """
    a = service_rows(assignments).withColumn("week", sunday_on_or_before(F.col("service_date")))
    key = ["sheet_id", "person_id"]
    weeks = a.select(*key, "week").distinct().withColumn("wn", F.floor(F.datediff("week", F.lit("1970-01-04").cast("date")) / 7))
    w = Window.partitionBy(*key).orderBy("wn")
    runs = (weeks.withColumn("island", F.col("wn") - F.row_number().over(w))
            .groupBy(*key, "island").agg(F.count(F.lit(1)).alias("run"))
            .groupBy(*key).agg(F.max("run").alias("longest_streak"), F.sum("run").cast("bigint").alias("weeks")))
    last = a.groupBy(*key).agg(F.max("service_date").alias("last_date"))
    return (runs.join(last, key)
            .select("sheet_id", "person_id", "weeks", F.col("longest_streak").cast("bigint").alias("longest_streak"),
                    "last_date", F.datediff(F.lit(as_of).cast("date"), F.col("last_date")).cast("int").alias("days_since_last")))


def load_dispersion(assignments: DataFrame, year) -> DataFrame:
    """How evenly a year's load spreads, overall (scope '') and per role."""
    a = service_rows(assignments).filter(F.year("service_date") == F.lit(int(year)))
    months = a.groupBy("sheet_id").agg(F.countDistinct(F.trunc("service_date", "month")).alias("months"))
    scoped = a.select("sheet_id", "person_id", F.explode(F.array(F.lit(""), F.col("role"))).alias("scope"))
    per = scoped.groupBy("sheet_id", "scope", "person_id").agg(F.count(F.lit(1)).alias("slots"))
    j = per.join(months, "sheet_id")
    rate = F.col("slots") / F.col("months")
    return (j.groupBy("sheet_id", "scope", "months")
            .agg(F.count(F.lit(1)).alias("people"), F.avg("slots").alias("mean"),
                 F.stddev_pop("slots").alias("stddev"),
                 F.count_if(rate > 2).alias("heavy"), F.count_if(rate < 1).alias("light"))
            .select("sheet_id", "scope", "people", "mean", "stddev", "months", "heavy", "light"))


def double_bookings(assignments: DataFrame) -> DataFrame:
    """People holding several different roles on one date of a roster."""
    return (service_rows(assignments).groupBy("sheet_id", "service_date", "person_id")
            .agg(_sorted_roles().alias("roles"), F.count(F.lit(1)).alias("slots"))
            .filter(F.size("roles") >= 2))


def scripture_books(sermons: DataFrame, year=None) -> DataFrame:
    """Sermons per scripture book: the text up to the first digit after its
    first character, trimmed."""
    s = sermons.filter(F.col("sermon.scripture") != "")
    if year is not None:
        s = s.filter(F.year("service_date") == F.lit(int(year)))
    book = F.regexp_replace(F.regexp_extract(F.col("sermon.scripture"), r"^(?s)(.[^0-9]*)", 1), r"(?U)^\s+|\s+$", "")
    return s.groupBy("sheet_id", book.alias("book")).agg(F.count(F.lit(1)).alias("sermons"))


def volunteer_retention(assignments: DataFrame) -> DataFrame:
    """How each roster wins, keeps and loses people from quarter to quarter.

    ``kept`` served in the quarter before too, ``returned`` in an earlier one only,
    ``dormant`` have served before but not now. Quarters without service
    between a sheet's first and last one have a row too.
    """
    quarter = F.trunc("service_date", "quarter").alias("quarter")
    served = service_rows(assignments).select("sheet_id", "person_id", quarter).distinct()
    last = F.lag("quarter").over(Window.partitionBy("sheet_id", "person_id").orderBy("quarter"))
    counts = (served.withColumn("last", last).groupBy("sheet_id", "quarter")
              .agg(F.count(F.lit(1)).alias("active"), F.count_if(F.col("last").isNull()).alias("new_people"),
                   F.count_if(F.col("last") == F.add_months("quarter", -3)).alias("kept")))
    span = (counts.groupBy("sheet_id").agg(F.min("quarter").alias("first"), F.max("quarter").alias("end"))
            .select("sheet_id", F.explode(F.expr("sequence(first, end, interval 3 months)")).alias("quarter")))
    rows = span.join(counts, ["sheet_id", "quarter"], "left").fillna(0, ["active", "new_people", "kept"])
    by_quarter = Window.partitionBy("sheet_id").orderBy("quarter")
    before = F.lag("active").over(by_quarter)
    return rows.select("sheet_id", "quarter", "active", "new_people", "kept", (F.col("active") - F.col("new_people") - F.col("kept")).alias("returned"),
                       (F.sum("new_people").over(by_quarter) - F.col("active")).alias("dormant"),
                       F.when(before > 0, F.col("kept") / before).alias("retention"))
