"""Weekly and monthly reports that combine several jobs into one line or text.

Reports pick "the first record" of a date with ``min_by(..., source_row)``
inside an aggregate keyed by sheet, and render text with built-in string
functions, so rendering is distributed like any projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotaflow import config
from rotaflow.operators.scheduling import (family_conflicts, next_sunday, sunday_on_or_before,
                                           unavailability_conflicts)
from rotaflow.operators.stats import in_month, vacancies


def target_sunday(as_of, which: str) -> Column:
    if which == "current":
        return sunday_on_or_before(F.lit(as_of).cast("date"))
    if which == "next":
        return next_sunday(as_of)
    raise ValueError(f"unknown week: {which}")


def week_overview(sermons: DataFrame, sheets: DataFrame, as_of, which: str = "next") -> DataFrame:
    """Each roster's first record for the current or next Sunday (either may be missing)."""
    target = target_sunday(as_of, which)
    first = (sermons.filter(F.col("service_date") == target).groupBy("sheet_id")
             .agg(F.min_by(F.struct("source_row", F.col("sermon.title").alias("sermon_title"),
                                    F.col("preacher.name").alias("preacher_name")), F.col("source_row")).alias("r")))
    return (sheets.select("sheet_id").join(first, "sheet_id", "left")
            .select("sheet_id", target.alias("target_date"), F.col("r.source_row").alias("source_row"),
                    F.col("r.sermon_title").alias("sermon_title"), F.col("r.preacher_name").alias("preacher_name")))


def _escape_html(c: Column) -> Column:
    for a, b in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        c = F.replace(c, F.lit(a), F.lit(b))
    return c


def _names(c: Column) -> Column:
    return F.array_join(F.transform(c, lambda p: p["name"]), ", ")


def _item(label: str, value: Column, fmt: str) -> Column:
    v = F.when(F.coalesce(value, F.lit("")) != "", value)
    if fmt == "html":
        return F.when(v.isNotNull(), F.concat(F.lit(f"<li>{label}: "), _escape_html(v), F.lit("</li>")))
    if fmt == "markdown":
        return F.when(v.isNotNull(), F.concat(F.lit(f"- **{label}**: "), v))
    return F.when(v.isNotNull(), F.concat(F.lit(f"  {label}: "), v))


def _heading(text: Column, fmt: str, level: int) -> Column:
    if fmt == "html":
        return F.concat(F.lit(f"<h{level}>"), _escape_html(text), F.lit(f"</h{level}>"))
    if fmt == "markdown":
        return F.concat(F.lit("#" * level + " "), text)
    return text


def weekly_previews(sermons: DataFrame, volunteers: DataFrame, sheets: DataFrame, dates, labels: dict[str, str],
                    fmt: str = "text") -> DataFrame:
    """One preview per roster and date: the sermon, then the worship, technical,
    education and outreach departments. ``labels`` name fields and roles; those
    it lacks go by their key. Blank items are left out; a missing record reads as
    pending."""
    if fmt not in ("text", "markdown", "html"):
        raise ValueError(f"unknown format: {fmt}")
    grid = sheets.select("sheet_id", F.explode(F.array(*[F.lit(d).cast("date") for d in dates])).alias("service_date"))
    shown = F.col("service_date").isin(list(dates))
    s_first = (sermons.where(shown).groupBy("sheet_id", "service_date")
               .agg(F.min_by(F.struct("sermon", "preacher", "reading", "songs"), F.col("source_row")).alias("s")))
    v_first = (volunteers.where(shown).groupBy("sheet_id", "service_date")
               .agg(F.min_by(F.struct("worship", "technical", "education", "outreach"), F.col("source_row")).alias("v")))
    j = grid.join(s_first, ["sheet_id", "service_date"], "left").join(v_first, ["sheet_id", "service_date"], "left")
    named = lambda key: labels.get(key) or key.replace("_", " ").capitalize()
    pending = F.lit(config.PENDING_LABEL)

    def section(title: str, present: Column, items: list[Column]) -> Column:
        body = F.concat_ws("\n", *items)
        if fmt == "html":
            body = F.concat(F.lit("<ul>"), body, F.lit("</ul>"))
        return F.concat_ws("\n", _heading(F.lit(title), fmt, 3),
                           F.when(present, body).otherwise(_item(title, pending, fmt)))

    sermon = section(named("sermon"), F.col("s").isNotNull(), [
        _item(named("sermon_title"), F.col("s.sermon.title"), fmt), _item(named("series"), F.col("s.sermon.series"), fmt),
        _item(named("scripture"), F.col("s.sermon.scripture"), fmt),
        _item(named("preacher"), F.col("s.preacher.name"), fmt), _item(named("reading"), F.col("s.reading.name"), fmt),
        _item(named("songs"), F.array_join(F.col("s.songs"), ", "), fmt)])
    worship = section(named("worship"), F.col("v").isNotNull(), [
        _item(named("worship_lead"), F.col("v.worship.lead.name"), fmt),
        _item(named("worship_team"), _names(F.col("v.worship.team")), fmt),
        _item(named("pianist"), F.col("v.worship.pianist.name"), fmt)])
    technical = section(named("technical"), F.col("v").isNotNull(), [
        _item(named(r), F.col(f"v.technical.{r}.name"), fmt)
        for r in ("audio", "video", "propresenter_play", "propresenter_update", "video_editor")])
    education = section(named("education"), F.col("v").isNotNull(), [
        _item(named("friday_child_ministry"), F.col("v.education.friday_child_ministry.name"), fmt),
        _item(named("sunday_child_assistant"), _names(F.col("v.education.sunday_child_assistants")), fmt)])
    outreach = section(named("outreach"), F.col("v").isNotNull(), [
        _item(named("newcomer_reception"), F.concat_ws(", ", F.col("v.outreach.newcomer_reception_1.name"),
                                                   F.col("v.outreach.newcomer_reception_2.name")), fmt)])
    title = _heading(F.date_format("service_date", "yyyy-MM-dd"), fmt, 2)
    text = F.concat_ws("\n", title, sermon, worship, technical, education, outreach)
    return j.select("sheet_id", "service_date", F.lit(fmt).alias("format"), text.alias("preview"))


def month_planning_report(clean: DataFrame, assignments: DataFrame, person_sheet: DataFrame,
                          year_month: str) -> DataFrame:
    """Per roster and month: services, vacancies and conflicts in one line."""
    services = (clean.filter(in_month("service_date", year_month)).groupBy("sheet_id")
                .agg(F.count(F.lit(1)).alias("services")))
    gaps = (vacancies(clean, assignments, year_month).groupBy("sheet_id")
            .agg(F.count(F.lit(1)).alias("services_with_gaps"), F.sum("gaps").cast("bigint").alias("total_gaps")))
    fam = (family_conflicts(assignments, person_sheet, year_month).groupBy("sheet_id")
           .agg(F.count(F.lit(1)).alias("family_conflicts")))
    unav = (unavailability_conflicts(assignments, person_sheet, year_month).groupBy("sheet_id")
            .agg(F.count(F.lit(1)).alias("unavailable")))
    z = F.lit(0).cast("bigint")
    j = services.join(gaps, "sheet_id", "left").join(fam, "sheet_id", "left").join(unav, "sheet_id", "left")
    return j.select("sheet_id", "services", F.coalesce("services_with_gaps", z).alias("services_with_gaps"),
                    F.coalesce("total_gaps", z).alias("total_gaps"),
                    F.coalesce("family_conflicts", z).alias("family_conflicts"),
                    F.coalesce("unavailable", z).alias("unavailable"))


def sheet_quality_report(current: DataFrame, drift: DataFrame, changes: DataFrame, summary: DataFrame) -> DataFrame:
    """One quality line per roster for its current export: drift, change
    against the previous export and validation results."""
    j = (current.select("sheet_id", "snapshot_id")
         .join(drift.select("snapshot_id", "unmapped_columns", "strict_invalid"), "snapshot_id", "left")
         .join(changes.select("snapshot_id", "change", "row_delta"), "snapshot_id", "left")
         .join(summary.select("sheet_id", "total_rows", "error_rows", "warning_rows", "passed"), "sheet_id", "left"))
    return j.select("sheet_id", "snapshot_id", "unmapped_columns", "strict_invalid", "change", "row_delta",
                    "total_rows", "error_rows", "warning_rows", "passed")


def preview_dates(as_of, weeks: int = 2) -> list:
    """Dates previewed by default: the coming ``weeks`` Sundays after ``as_of``."""
    import datetime as dt
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    first = day + dt.timedelta(days=(6 - day.weekday()) or 7)
    return [first + dt.timedelta(days=7 * k) for k in range(weeks)]

