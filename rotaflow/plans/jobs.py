"""Named jobs over a folder of roster tables.

Each job takes ``(spark, base_dir)`` plus keyword parameters with documented
defaults, reads the tables it needs from ``base_dir`` and returns a DataFrame
without collecting it. Jobs that also write (exports, publishing, alias
snapshots) write under a fresh folder in the shared scratch root
(``spark.checkpoint.dir``) unless an output folder is given.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotaflow import config
from rotaflow.operators import (domains, filters, history, identity, people, planning, quality, reports, roster,
                                scheduling, stats, versions)
from rotaflow.operators.roster import CLEAN_COLUMNS
from rotaflow.plans.context import RosterContext
from rotaflow.sinks import writers
from rotaflow.sources import flat, legacy, mining
from rotaflow.sources.sheets import numbered_exports, recognised_header_rows
from rotaflow.sources.sheets import sheet_cells as _sheet_cells

AS_OF = config.DEFAULT_AS_OF
YEAR = config.DEFAULT_YEAR
YEAR_MONTH = config.DEFAULT_YEAR_MONTH


def _ctx(spark: SparkSession, base_dir: str, **options) -> RosterContext:
    return RosterContext(spark, base_dir, **options)


def _written(spark: SparkSession, table: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """``table`` written to ``out_dir``, or to a fresh shared folder, and read back."""
    path = writers.write_snapshot(table, out_dir or writers.new_run_dir(spark, name))
    return spark.read.schema(table.schema).parquet(path)


def busiest_person(assignments: DataFrame):
    """Scalar subquery: the person_id with most ALL-role slots (ties: smallest id)."""
    per = assignments.filter(F.col("in_all")).groupBy("person_id").agg(F.count(F.lit(1)).alias("n"))
    return per.agg(F.min_by("person_id", F.struct(-F.col("n"), F.col("person_id")))).scalar()


# ---- sheets, cleaning and the fact table -------------------------------------------------

def sheet_cells(spark, base_dir):
    """Every export's data-row cells with header and department (long form)."""
    t = _ctx(spark, base_dir).t
    return _sheet_cells(t.sheet_rows, t.sheet_registry)


def roster_clean(spark, base_dir, out_dir=None, run_ts=config.DEFAULT_RUN_TS):
    """Write the clean roster of each sheet's current export, stamped with the time of the run, and return it."""
    stamped = _ctx(spark, base_dir).clean.withColumn("updated_at", F.lit(run_ts).cast("timestamp"))
    return _written(spark, stamped, "clean", out_dir).select(*CLEAN_COLUMNS)


def roster_assignments(spark, base_dir, out_dir=None):
    """Write the assignment fact table, one row per filled role slot with its person resolved, and return it."""
    return _written(spark, _ctx(spark, base_dir).assignments, "assignments", out_dir)


def service_duty_list(spark, base_dir):
    """Who serves in each role of every service, under the configured role names."""
    c = _ctx(spark, base_dir)
    return roster.duty_list(c.rows, c.t.alias_rows, c.t.header_map)


def assignment_changes(spark, base_dir):
    """Who was put into or taken out of which slot, from one export of a roster to the next."""
    t = _ctx(spark, base_dir).t
    rows = roster.decoded_rows(t.sheet_rows, t.sheet_registry, t.header_map, once=False)
    return versions.assignment_changes(rows, numbered_exports(t.sheet_rows), t.alias_rows)


def staffing_lead_time(spark, base_dir):
    """How long before each service its core roles were all filled."""
    t = _ctx(spark, base_dir).t
    return versions.staffing_lead_time(roster.decoded_rows(t.sheet_rows, t.sheet_registry, t.header_map, once=False))


def roster_issues(spark, base_dir, out_dir=None):
    """Write the validation issues of the current rosters as a table and return it."""
    return _written(spark, quality.roster_issues(_ctx(spark, base_dir).clean), "issues", out_dir)


def _validation_summary(c):
    """Row counts by outcome of every sheet with a current export, zeros where it has only headers."""
    return quality.validation_summary_of_clean(c.clean, c.sheets)


def validation_summary(spark, base_dir):
    """Per-sheet validation summary."""
    return _validation_summary(_ctx(spark, base_dir))


def issue_samples(spark, base_dir, n: int = 10):
    """The first issues per sheet and field for review."""
    return quality.issue_samples(quality.roster_issues(_ctx(spark, base_dir).clean), n)


def schema_drift(spark, base_dir):
    """Mapped and unmapped headers per export."""
    t = _ctx(spark, base_dir).t
    return quality.schema_drift(t.sheet_rows, t.sheet_registry, t.header_map)


def mapping_suggestions(spark, base_dir):
    """Suggested fields for every unmapped header."""
    t = _ctx(spark, base_dir).t
    return quality.mapping_suggestions(t.sheet_rows, t.sheet_registry, t.header_map)


def snapshot_fingerprints(spark, base_dir):
    """Row count and fingerprint of every export."""
    t = _ctx(spark, base_dir).t
    return quality.snapshot_fingerprints(t.sheet_rows, t.sheet_registry)


def snapshot_changes(spark, base_dir):
    """Each export classified against the sheet's previous export."""
    t = _ctx(spark, base_dir).t
    return quality.snapshot_changes(quality.snapshot_fingerprints(t.sheet_rows, t.sheet_registry))


def landing_audit(spark, base_dir):
    """How each sheet's exports arrived."""
    return quality.landing_audit(_ctx(spark, base_dir).t.sheet_rows)


def run_status(spark, base_dir):
    """Refresh health per sheet from the run history."""
    return quality.run_status(_ctx(spark, base_dir).t.run_log)


def validation_history(spark, base_dir, last_n=10):
    """Validation results of each sheet's latest refresh runs, newest first."""
    return quality.validation_history(_ctx(spark, base_dir).t.run_log, last_n)


def sheet_intake(spark, base_dir, out_dir=None):
    """Take in sheets that nobody registered: write their clean rosters, and report what was recognised in each export."""
    t = _ctx(spark, base_dir).t
    recognised = recognised_header_rows(t.sheet_rows, t.header_map)
    _written(spark, roster.clean_roster(roster.roster_rows(t.sheet_rows, recognised, t.header_map)), "intake", out_dir)
    return quality.recognised_exports(t.sheet_rows, recognised, t.header_map, roster.decoded_rows(t.sheet_rows, recognised, t.header_map))


def role_whitelist_check(spark, base_dir, whitelist=config.CORE_ROLES):
    """Assignments whose role is outside the whitelist (default: the core roles)."""
    return quality.role_whitelist_check(_ctx(spark, base_dir).assignments, list(whitelist))


def sheet_quality_report(spark, base_dir):
    """One quality line per roster for its current export."""
    c = _ctx(spark, base_dir)
    t = c.t
    drift = quality.schema_drift(t.sheet_rows, t.sheet_registry, t.header_map)
    changes = quality.snapshot_changes(quality.snapshot_fingerprints(t.sheet_rows, t.sheet_registry))
    summary = _validation_summary(c)
    return reports.sheet_quality_report(c.current, drift, changes, summary)


# ---- identity ------------------------------------------------------------------------------

def alias_dim(spark, base_dir):
    """The alias lookup keyed by normalised alias."""
    return identity.alias_dim(_ctx(spark, base_dir).t.alias_rows)


def alias_stats(spark, base_dir):
    """Alias keys and distinct people."""
    return identity.alias_stats(_ctx(spark, base_dir).t.alias_rows)


def name_frequencies(spark, base_dir):
    """Occurrences of each resolved name over the alias slots."""
    return identity.name_frequencies(_ctx(spark, base_dir).assignments)


def new_names(spark, base_dir):
    """Roster names split into known and unknown to the alias lookup."""
    c = _ctx(spark, base_dir)
    return identity.new_names(c.assignments, c.t.alias_rows)


def alias_sync(spark, base_dir, out_dir=None, run_ts=config.DEFAULT_RUN_TS):
    """Append the roster names that the alias sheet lacks, write the new sheet, and return the rows appended."""
    c = _ctx(spark, base_dir)
    rows = identity.alias_sync(c.assignments, c.t.alias_rows)
    stamped = rows.withColumn("edited_at", F.lit(run_ts).cast("timestamp"))
    _written(spark, writers.appended(c.t.alias_rows, stamped, "alias_row", "match_key"), "aliases", out_dir)
    return rows


def alias_add(spark, base_dir, out_dir=None):
    """Append the requested aliases that don't exist yet, write the new sheet, and return the outcome of each request."""
    t = _ctx(spark, base_dir).t
    outcome = identity.alias_add(t.alias_rows, t.alias_requests)
    rows = identity.requested_alias_rows(t.alias_requests, outcome)
    _written(spark, writers.appended(t.alias_rows, rows, "alias_row", "edited_at", "request_id"), "aliases", out_dir)
    return outcome


def person_merge(spark, base_dir, out_dir=None):
    """Write the alias sheet after the person merge requests; return the outcome of each request."""
    t = _ctx(spark, base_dir).t
    outcome = identity.person_merge(t.alias_rows, t.person_merges)
    _written(spark, identity.merged_alias_rows(t.alias_rows, t.person_merges, outcome), "aliases", out_dir)
    return outcome


ALIAS_EDITS = {"alias_add": alias_add, "person_merge": person_merge, "alias_sync": alias_sync}


def alias_snapshot_write(spark, base_dir, out_dir=None, edits=tuple(ALIAS_EDITS)):
    """Write the alias sheet anew after each kind of edit, each made to the sheet as it is, and return all rows."""
    root = out_dir or writers.new_run_dir(spark, "alias-snapshots")
    for edit in edits:
        ALIAS_EDITS[edit](spark, base_dir, f"{root}/{edit}")
    sheets = (spark.read.parquet(f"{root}/{edit}").withColumn("job", F.lit(edit)) for edit in edits)
    return reduce(DataFrame.unionByName, sheets).select("job", "alias_row", "alias", "person_id", "display_name")


def alias_edit_republish(spark, base_dir, job="alias_add", out_dir=None, names=("sermon", "volunteer", "worship")):
    """After an edit of the alias sheet, publish anew only the years in which somebody changed, and return these.

    All rosters are published under the alias sheet as it was first, unless ``out_dir`` holds them already.
    """
    root = out_dir or writers.new_run_dir(spark, "publish")
    if any(writers.find_dataset(spark, (root,), name) is None for name in names):
        domain_publish_by_year(spark, base_dir, root, names)
    edited = writers.new_run_dir(spark, "aliases")
    ALIAS_EDITS[job](spark, base_dir, edited)
    c, changes = RosterContext(spark, base_dir, aliases=spark.read.parquet(edited)), []
    for name in names:
        now = _written(spark, c.domain(name), "edited", None)  # compared and published, but made once
        found = _written(spark, domains.changed_years(writers.read_records(spark, root, name), now, name), "changed-years", None)
        slices = found.select("sheet_id", F.col("year").alias("_year"))
        same = (now["sheet_id"] == slices["sheet_id"]) & writers.record_year(now).eqNullSafe(slices["_year"])
        writers.publish_by_year(spark, {name: now.join(slices, same, "left_semi")}, root, c.current, whole=False)
        changes.append(found)
    return reduce(DataFrame.unionByName, changes)


def alias_conflicts(spark, base_dir):
    """Written names that the alias sheet gives to several people, and how many assignments hang on each."""
    c = _ctx(spark, base_dir)
    return identity.alias_conflicts(roster.slot_values(c.rows), c.t.alias_rows)


def alias_cleanup(spark, base_dir, out_dir=None):
    """Write the de-duplicated alias sheet and return it."""
    return _written(spark, identity.alias_cleanup(_ctx(spark, base_dir).t.alias_rows), "clean-aliases", out_dir)


def alias_seed(spark, base_dir):
    """A starter alias table mined from raw sheet cells, ranked by frequency."""
    t = _ctx(spark, base_dir).t
    return mining.seed_aliases(mining.written_names(t.sheet_rows, t.sheet_registry))


def distinct_persons(spark, base_dir):
    """Each person id with its first display name."""
    return _ctx(spark, base_dir).persons


def display_name_refresh(spark, base_dir):
    """Assignment names re-resolved through the alias lookup."""
    c = _ctx(spark, base_dir, keep=False)
    return (identity.display_name_refresh(c.assignments, c.t.alias_rows)
            .select("sheet_id", "source_row", "slot", "person_id", "person_name"))


# ---- person metadata -----------------------------------------------------------------------

def availability(spark, base_dir, as_of=AS_OF):
    """Availability of every person with metadata on ``as_of``."""
    return people.availability(_ctx(spark, base_dir).t.person_sheet, as_of)


def family_groups(spark, base_dir):
    """Members of every family group."""
    return people.family_groups(_ctx(spark, base_dir).t.person_sheet)


def metadata_refresh(spark, base_dir, as_of=AS_OF, out_dir=None):
    """Write the metadata sheet rebuilt for the current people and return it."""
    c = _ctx(spark, base_dir)
    return _written(spark, people.metadata_refresh(c.persons, c.t.person_sheet, as_of), "metadata", out_dir)


def metadata_upsert(spark, base_dir, out_dir=None):
    """Write the person metadata after the form edits and return it."""
    t = _ctx(spark, base_dir).t
    return _written(spark, people.metadata_upsert(t.person_sheet, t.person_edits), "metadata", out_dir)


# ---- datasets ------------------------------------------------------------------------------

def sermon_domain(spark, base_dir):
    """The sermon dataset."""
    return _ctx(spark, base_dir).sermons


def volunteer_domain(spark, base_dir):
    """The volunteer dataset."""
    return _ctx(spark, base_dir).volunteers


def worship_domain(spark, base_dir):
    """The worship dataset."""
    return _ctx(spark, base_dir).worship


def domain_metadata(spark, base_dir):
    """Record counts and date ranges per sheet and dataset."""
    c = _ctx(spark, base_dir)
    return domains.domain_metadata(c.clean, c.sheets)


def domain_publish_by_year(spark, base_dir, out_dir=None, names=("sermon", "volunteer", "worship")):
    """Publish the datasets per sheet and year plus latest copies; return counts."""
    c = _ctx(spark, base_dir)
    root = out_dir or writers.new_run_dir(spark, "publish")
    return writers.publish_by_year(spark, {n: c.domain(n) for n in names}, root, c.current)


def publish_year_removal(spark, base_dir, out_dir=None, names=("sermon", "volunteer", "worship")):
    """Publish all rosters, then those anew whose old years were cleared out; return every slice that exists afterwards.

    Years without rows in the newer export stay published and are marked as outdated.
    """
    root = out_dir or writers.new_run_dir(spark, "publish")
    for exports in ("sheet_rows", "rollover_rows"):
        c = RosterContext(spark, base_dir, exports)
        writers.publish_by_year(spark, {n: c.domain(n) for n in names}, root, c.current)
    return reduce(DataFrame.unionByName, [writers.published_slices(spark, root, n) for n in names])


def published_dataset_read(spark, base_dir, domain="volunteer", version="latest", locations=None):
    """People named by each record of a published dataset, of one year or of the latest copy.

    ``locations`` are searched in order for the dataset; the first that has it
    is read. Without any, the dataset is published to an archive first, which
    stands second to a current location that is still empty.
    """
    if locations is None:
        root = writers.new_run_dir(spark, "published")
        locations = (f"{root}/current", f"{root}/archive")
        domain_publish_by_year(spark, base_dir, locations[1], (domain,))
    found = writers.find_dataset(spark, locations, domain)
    if found is None:
        raise FileNotFoundError(f"{domain} is not published in any of {locations}")
    return domains.dataset_people(writers.read_dataset(spark, found, domain, version), domain)


def envelope_export(spark, base_dir, out_dir=None, names=("sermon", "volunteer", "worship"), run_ts=config.DEFAULT_RUN_TS):
    """Write one JSON envelope per sheet, dataset and year; return the written documents."""
    c = _ctx(spark, base_dir)
    path = out_dir or writers.new_run_dir(spark, "envelopes")
    for name in names:
        writers.export_envelopes(writers.envelope_documents(c.domain(name), name, run_ts), f"{path}/domain={name}")
    return writers.read_envelopes(spark, path).select("sheet_id", "domain", "year", "document")


def clean_export(spark, base_dir, out_dir=None, dry_run=False):
    """Export the clean roster as CSV and JSON; return the CSV read back as text.

    A dry run writes short previews only and returns the rows that it would write.
    """
    c = _ctx(spark, base_dir)
    path = out_dir or writers.new_run_dir(spark, "clean-export")
    filled = c.assignments if dry_run else c.assigned(*config.SLOTS)  # a real export reads them once
    written = writers.clean_export(c.clean, filled, path, config.SLOTS, dry_run=dry_run)
    back = (writers.export_rows(c.clean, filled, config.SLOTS) if dry_run
            else flat.read_export_csv(spark, written["csv"]))
    return back.select(*[c for c in CLEAN_COLUMNS if c not in ("snapshot_id", "service_date_text", "year")])


def clean_table_reload(spark, base_dir, out_dir=None, fmt="csv"):
    """Read an exported clean roster back into typed rows."""
    c = _ctx(spark, base_dir)
    path = out_dir or writers.new_run_dir(spark, "clean-reload")
    writers.clean_export(c.clean, c.assigned(*config.SLOTS), path, config.SLOTS)
    text = flat.read_export_csv(spark, f"{path}/csv") if fmt == "csv" else flat.read_export_json(spark, f"{path}/json")
    return flat.typed_clean(text)


def grid_writeback(spark, base_dir, out_dir=None, mode="overwrite"):
    """Write the clean roster back as an all-text grid; return the grid rows."""
    c = _ctx(spark, base_dir)
    path = out_dir or writers.new_run_dir(spark, "grid")
    table = writers.wide_slots(c.clean.drop("snapshot_id"), c.assignments, config.SLOTS)
    existing = spark.read.parquet(path) if mode == "append" and out_dir else None
    writers.grid_writeback(table, path, mode, existing)
    return spark.read.parquet(path)


def legacy_domain_read(spark, base_dir, out_dir=None):
    """Person references of the old system's published documents; the number of unreadable ones is written as a table."""
    docs = _ctx(spark, base_dir).t.legacy_docs
    _written(spark, legacy.unreadable_documents(docs), "unreadable-documents", out_dir)
    return legacy.person_references(docs)


def legacy_cutover_check(spark, base_dir, out_dir=None):
    """Everyone whom the old system's documents name for a service and today's rosters don't; unreadable documents are counted in a table."""
    c = _ctx(spark, base_dir)
    references = legacy_domain_read(spark, base_dir, out_dir)
    return legacy.missing_people(references, c.clean, c.assignments, c.t.alias_rows)


def legacy_domain_merge(spark, base_dir, out_dir=None):
    """Write the merged legacy datasets without ids, and return their counts per sheet and dataset."""
    docs = _ctx(spark, base_dir).t.legacy_docs
    legacy.write_merged(docs, out_dir or writers.new_run_dir(spark, "legacy-datasets"))
    return legacy.merge_documents(docs)


# ---- filters and lookups -------------------------------------------------------------------

def roster_query(spark, base_dir, date_from=None, date_to=None, preacher=None, limit=100):
    """Roster rows by date range and preacher pattern, first rows per sheet."""
    c = _ctx(spark, base_dir)
    return filters.roster_query(c.clean, c.assigned("preacher"), date_from, date_to, preacher, limit)


def records_by_date(spark, base_dir, domain="sermon", prefix="2025-03"):
    """Dataset records of a year, month or day prefix."""
    return filters.records_by_date(_ctx(spark, base_dir).domain(domain), domain, prefix)


def date_range_records(spark, base_dir, start="2025-01-01", end="2025-06-30", which="both"):
    """Dataset records within an inclusive date range."""
    c = _ctx(spark, base_dir)
    names = ("sermon", "volunteer") if which == "both" else (which,)
    return filters.date_range_records({n: c.domain(n) for n in names}, start, end, which)


def sermons_by_preacher(spark, base_dir, name="a", mode="contains", year=None):
    """Sermons by preacher name."""
    return filters.sermons_by_preacher(_ctx(spark, base_dir).sermons, name, mode, year)


def roster_page(spark, base_dir, offset=0, limit=100):
    """One page of roster rows with the total."""
    return filters.roster_page(_ctx(spark, base_dir).clean, offset, limit)


def person_history(spark, base_dir, text="an", year=None):
    """Services of people matched by id or name text."""
    return filters.person_history(_ctx(spark, base_dir).assignments, text, year)


def person_records(spark, base_dir, who=None):
    """Every assignment of one person (default: the busiest person)."""
    c = _ctx(spark, base_dir)
    a = c.assignments
    if who is not None:
        return filters.person_records(a, who)
    target = busiest_person(a)
    return (a.filter(F.col("in_all") & (F.col("person_id") == target))
            .select("sheet_id", "source_row", "slot", "service_date", "role", "person_id", "person_name"))


def person_profile(spark, base_dir, person_id=None):
    """One person's slots, last date and usual roles (default: the busiest person)."""
    c = _ctx(spark, base_dir)
    target = person_id if person_id is not None else busiest_person(c.assignments)
    return history.person_profile(c.assignments, target)


# ---- statistics ----------------------------------------------------------------------------

def dataset_stats(spark, base_dir):
    """Per-roster description."""
    c = _ctx(spark, base_dir)
    return stats.dataset_stats(c.clean, c.assignments, c.current)


def series_summary(spark, base_dir, year=None):
    """Sermon series per roster."""
    return stats.series_summary(_ctx(spark, base_dir).sermons, year)


def preacher_stats(spark, base_dir, year=None):
    """Per roster and preacher id."""
    return stats.preacher_stats(_ctx(spark, base_dir).sermons, year)


def volunteer_stats(spark, base_dir, year=None):
    """Per roster and person over core roles."""
    return stats.volunteer_stats(_ctx(spark, base_dir).assignments, year)


def service_counts(spark, base_dir, year=None, role=None, min_count=None, max_count=None):
    """Slots per person name and roster."""
    return stats.service_counts(_ctx(spark, base_dir).assignments, year, role, min_count, max_count)


def vacancies(spark, base_dir, year_month=YEAR_MONTH):
    """Unfilled core roles of a month's services."""
    c = _ctx(spark, base_dir)
    return stats.vacancies(c.clean, c.assignments, year_month)


def vacancy_summary(spark, base_dir, year_month=YEAR_MONTH):
    """A month's vacancies per roster and role."""
    c = _ctx(spark, base_dir)
    return stats.vacancy_summary(c.clean, stats.vacancies(c.clean, c.assignments, year_month), year_month)


def distinct_people_approx(spark, base_dir):
    """Approximate distinct people per roster and year."""
    return stats.distinct_people_approx(_ctx(spark, base_dir).assignments)


# ---- scheduling ----------------------------------------------------------------------------

def next_week_roster(spark, base_dir, as_of=AS_OF):
    """Next Sunday's core assignments with availability and family."""
    c = _ctx(spark, base_dir)
    return scheduling.next_week_roster(c.assignments, c.t.person_sheet, as_of)


def family_conflicts(spark, base_dir, year_month=YEAR_MONTH):
    """Family members serving together."""
    c = _ctx(spark, base_dir)
    return scheduling.family_conflicts(c.assignments, c.t.person_sheet, year_month)


def unavailability_conflicts(spark, base_dir, year_month=YEAR_MONTH):
    """Assignments inside unavailable intervals."""
    c = _ctx(spark, base_dir)
    return scheduling.unavailability_conflicts(c.assignments, c.t.person_sheet, year_month)


def conflict_report(spark, base_dir, year_month=YEAR_MONTH, check_family=True, check_availability=True):
    """Combined conflict list of a month."""
    c = _ctx(spark, base_dir)
    return scheduling.conflict_report(c.assignments, c.t.person_sheet, year_month, check_family, check_availability)


def staffing_suggestions(spark, base_dir):
    """Top five candidates for each staffing request."""
    c = _ctx(spark, base_dir)
    return scheduling.staffing_suggestions(c.t.staffing_requests, c.assignments, c.t.person_sheet)


def month_staffing_plan(spark, base_dir, year_month=YEAR_MONTH):
    """One joint plan for a month's vacant core roles, which books nobody twice on a date."""
    c = _ctx(spark, base_dir)
    return planning.month_staffing_plan(c.clean, c.assignments, c.t.person_sheet, identity.alias_dim(c.aliases), year_month)


# ---- reports and history -------------------------------------------------------------------

def week_overview(spark, base_dir, as_of=AS_OF, which="next"):
    """First records of the current or next Sunday per roster."""
    c = _ctx(spark, base_dir)
    return reports.week_overview(c.sermons, c.sheets, as_of, which)


def weekly_previews(spark, base_dir, as_of=AS_OF, weeks=2, fmt="markdown"):
    """Rendered weekly previews for the coming Sundays, under the configured column names."""
    dates = reports.preview_dates(as_of, weeks)
    c = _ctx(spark, base_dir, dates=dates)
    labels = {r.name: r.label for r in roster.field_labels(c.t.header_map).collect()}  # fixed configuration
    return reports.weekly_previews(c.domain("sermon"), c.domain("volunteer"), c.sheets, dates, labels, fmt)


def month_planning_report(spark, base_dir, year_month=YEAR_MONTH):
    """Per roster: a month's services, vacancies and conflicts."""
    c = _ctx(spark, base_dir)
    return reports.month_planning_report(c.clean, c.assignments, c.t.person_sheet, year_month)


def frequency_trend(spark, base_dir):
    return history.frequency_trend(_ctx(spark, base_dir).assignments)


def team_rotation(spark, base_dir):
    c = _ctx(spark, base_dir)
    return history.team_rotation(c.assignments, c.sheets)


def monthly_participation(spark, base_dir):
    return history.monthly_participation(_ctx(spark, base_dir).assignments)


def preacher_frequency(spark, base_dir):
    return history.preacher_frequency(_ctx(spark, base_dir).sermons)


def series_progression(spark, base_dir):
    return history.series_progression(_ctx(spark, base_dir).sermons)


def role_participation(spark, base_dir):
    return history.role_participation(_ctx(spark, base_dir).assignments)


def multi_role_people(spark, base_dir):
    return history.multi_role_people(_ctx(spark, base_dir).assignments)


def workload_distribution(spark, base_dir):
    return history.workload_distribution(_ctx(spark, base_dir).assignments)


def week_readiness(spark, base_dir, as_of=AS_OF):
    c = _ctx(spark, base_dir)
    return history.week_readiness(c.clean, c.assignments, c.sheets, as_of)


def status_snapshot(spark, base_dir, as_of=AS_OF):
    return history.status_snapshot(_ctx(spark, base_dir, keep=False).assignments, as_of)


def unplanned_sundays(spark, base_dir, as_of=AS_OF, weeks=4):
    c = _ctx(spark, base_dir)
    return history.unplanned_sundays(c.clean, c.sheets, as_of, weeks)


def upcoming_services(spark, base_dir, as_of=AS_OF):
    c = _ctx(spark, base_dir)
    return history.upcoming_services(c.clean, c.assignments, c.sheets, as_of)


def active_series(spark, base_dir, as_of=AS_OF, planned=45):
    return history.active_series(_ctx(spark, base_dir).sermons, as_of, planned)


def staffing_needs(spark, base_dir, required=13):
    return history.staffing_needs(_ctx(spark, base_dir).assignments, required)


def preacher_rotation(spark, base_dir):
    return history.preacher_rotation(_ctx(spark, base_dir).sermons)


def canonical_service_counts(spark, base_dir, year=None, min_count=None, max_count=None):
    c = _ctx(spark, base_dir)
    return history.canonical_service_counts(c.assignments, c.persons, year, min_count, max_count)


def recent_role_mix(spark, base_dir, end=AS_OF, weeks=4):
    return history.recent_role_mix(_ctx(spark, base_dir).assignments, end, weeks)


def serving_streaks(spark, base_dir, as_of=AS_OF):
    return history.serving_streaks(_ctx(spark, base_dir).assignments, as_of)


def load_dispersion(spark, base_dir, year=YEAR):
    return history.load_dispersion(_ctx(spark, base_dir).assignments, year)


def double_bookings(spark, base_dir):
    return history.double_bookings(_ctx(spark, base_dir).assignments)


def volunteer_retention(spark, base_dir):
    """New, kept, returning and dormant people of each roster by quarter."""
    return history.volunteer_retention(_ctx(spark, base_dir).assignments)


def scripture_books(spark, base_dir, year=None):
    return history.scripture_books(_ctx(spark, base_dir).sermons, year)
