"""Refreshing into the same folder again leaves what a fresh refresh would. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from builders import T0, aliases, registry, sheet_rows

from rotaflow.operators import domains, quality, roster, stats
from rotaflow.plans import jobs
from rotaflow.sinks.writers import publish_by_year, published_slices, read_dataset
from rotaflow.sources.sheets import current_exports
from rotaflow.sources.tables import read_table

HEADER = ["主日日期", "音控"]
LATER = T0 + dt.timedelta(days=1)
OLD = (1, 3, T0, T0, [HEADER, ["2025-01-05", "Ann"], ["TBD", "Bo"]])
NEW = (2, 3, LATER, LATER, [HEADER, ["2025-01-05", "Ann"], ["2025-01-12", "Bo"], ["2025-01-19", "Cy"]])


def test_years_without_new_rows_stay_published(spark, scratch_dir):
    """Sheet 3 is published again without 2023 and without undated records, sheet 4 isn't."""
    records = lambda rows: spark.createDataFrame(rows, "sheet_id long, source_row int, service_date date, preacher struct<id: string, name: string>")
    shown = lambda *pairs: spark.createDataFrame(pairs, "sheet_id long, snapshot_id long")
    day, ann, bo = dt.date, ("p1", "Ann"), ("p2", "Bo")
    old = records([(3, 2, day(2023, 1, 1), ann), (3, 3, day(2024, 1, 7), ann), (3, 4, None, bo), (4, 2, day(2023, 1, 1), bo)])
    new = records([(3, 2, day(2024, 1, 7), bo), (3, 3, day(2025, 1, 5), bo)])
    publish_by_year(spark, {"sermon": old}, scratch_dir, shown((3, 30), (4, 40)))
    slices = lambda: sorted((tuple(r)[1:] for r in published_slices(spark, scratch_dir, "sermon").collect()), key=str)
    assert slices() == [(3, 2023, 30, 1, False), (3, 2024, 30, 1, False), (3, None, 30, 1, False), (4, 2023, 40, 1, False)]
    for _ in range(2):  # publishing again changes nothing
        publish_by_year(spark, {"sermon": new}, scratch_dir, shown((3, 31)))
        assert slices() == [(3, 2023, 30, 1, True), (3, 2024, 31, 1, False), (3, 2025, 31, 1, False), (4, 2023, 40, 1, False)]
        latest = read_dataset(spark, scratch_dir, "sermon").collect()
        assert sorted((r.sheet_id, r.service_date.year, r.preacher) for r in latest) == [(3, 2023, "Ann"), (3, 2024, "Bo"), (3, 2025, "Bo"), (4, 2023, "Bo")]
    assert [r.preacher.id for r in read_dataset(spark, scratch_dir, "sermon", "2024").collect()] == ["p2"]
    publish_by_year(spark, {"sermon": new.limit(0)}, scratch_dir, shown((4, 41)))
    assert slices()[-1] == (4, 2023, 40, 1, True), "a sheet without records keeps its years"


def test_sheets_with_headers_only_have_empty_datasets(spark, small_dir):
    rows = sheet_rows(spark, [NEW, (7, 4, T0, T0, [HEADER])])
    decoded = roster.roster_rows(rows, registry(spark, [(3, 1), (4, 1)]), read_table(spark, small_dir, "header_map"))
    found = domains.domain_metadata(roster.clean_roster(decoded), current_exports(rows)).collect()
    assert {(r.sheet_id, r.domain, r.record_count) for r in found} == {
        (s, d, n) for s, n in ((3, 3), (4, 0)) for d in ("sermon", "volunteer", "worship")}


def test_clean_roster_and_assignments_are_written(spark, small_dir, scratch_dir):
    clean, filled = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "assignments")
    assert jobs.roster_clean(spark, small_dir, out_dir=clean, run_ts=T0).count() == spark.read.parquet(clean).count() > 0
    assert [r.updated_at for r in spark.read.parquet(clean).select("updated_at").distinct().collect()] == [T0]
    assert jobs.roster_assignments(spark, small_dir, out_dir=filled).count() == spark.read.parquet(filled).count() > 0


def test_rows_without_copies_are_not_dealt_out_again_for_fingerprints(spark, capsys):
    rows, known = sheet_rows(spark, [OLD, NEW]), registry(spark, [(3, 1)])
    found = quality.snapshot_fingerprints(rows, known, once=False)
    assert sorted(found.collect()) == sorted(quality.snapshot_fingerprints(rows, known).collect())
    found.explain()
    assert "REPARTITION_BY_COL" not in capsys.readouterr().out


def test_names_are_counted_before_they_are_looked_up(spark, small_dir):
    written = [["2025-01-05", "Ann"], ["2025-01-12", "ANN"], ["2025-01-19", "Ann"], ["2025-01-26", "Cy"], ["2025-02-02", "-"]]
    rows, known = sheet_rows(spark, [(1, 3, T0, T0, [HEADER, *written])]), aliases(spark, [(1, "ann", "p1", "Ann Lee")])
    decoded = roster.roster_rows(rows, registry(spark, [(3, 1)]), read_table(spark, small_dir, "header_map"))
    found = stats.counted_names(roster.slot_values(decoded), known).collect()
    assert sorted(map(tuple, found)) == [(3, "Ann Lee", 3), (3, "Cy", 1)]
    assert sorted(found) == sorted(stats.service_counts(roster.assignments(decoded, known)).collect())
