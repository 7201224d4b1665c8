"""Alias sheets written after edits, and documents of the old system as written. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from builders import T0, aliases, registry, sheet_rows
from rotaflow.operators import identity, roster
from rotaflow.plans import jobs
from rotaflow.sinks import writers
from rotaflow.sources.tables import read_table

SHEET = [(3, "Ann", "p1", "Ann L"), (5, " ann", "p1", None), (7, "Bo", "p2", "Bo W"), (8, "Bo", "p3", "Bo Z"), (9, None, "p2", "?"), (9, None, "", "")]
NAMES = "alias_row", "alias", "person_id", "display_name"


@pytest.fixture()
def folder(spark, small_dir, scratch_dir):
    """One roster, the alias sheet above, and requests that arrive out of order."""
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    roster_rows = [["主日日期", "音控", "司琴"], ["2025-11-02", "ANN", "Zed"], ["2025-11-09", "cy", "Cy"], ["2025-11-16", "Cy", "bo"]]
    tables = {
        "sheet_rows": sheet_rows(spark, [(1, 7, T0, T0, roster_rows)]), "sheet_registry": registry(spark, [(7, 1)]),
        "header_map": read_table(spark, small_dir, "header_map"), "alias_rows": aliases(spark, SHEET),
        "alias_requests": spark.createDataFrame([
            (1, "late", "p9", "Late", at(9)), (2, "ann", "p9", "", at(2)), (3, "Bo", "p9", "x", at(1)), (4, "ann", "p8", "y", at(3)), (5, "first", "p7", "F", at(1))],
            "request_id long, alias string, person_id string, display_name string, requested_at timestamp"),
        "person_merges": spark.createDataFrame([(1, "p1", "p2", "source", T0), (2, "p2x", "p3", "target", T0)],
                                               "merge_id long, source_person_id string, target_person_id string, keep_display_name string, requested_at timestamp")}
    for name, table in tables.items():
        table.coalesce(1).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    return scratch_dir


def test_snapshots_after_each_edit(spark, folder):
    out = os.path.join(folder, "out")
    found: dict[str, list[tuple]] = {}
    for r in jobs.alias_snapshot_write(spark, folder, out).collect():
        found.setdefault(r.job, []).append(tuple(r)[1:])
    order = lambda rows: sorted(rows, key=str)
    assert order(found["alias_add"]) == order([*SHEET, (10, "first", "p7", "F"), (11, "ann", "p9", ""), (12, "late", "p9", "Late")])
    assert order(found["alias_sync"]) == order([*SHEET, (10, "Ann L", "person_annl", "Ann L"), (11, "Bo Z", "person_boz", "Bo Z"),
                                                (12, "Cy", "person_cy", "Cy"), (13, "Zed", "person_zed", "Zed")])
    assert order(found["person_merge"]) == order([(3, "Ann", "p2", "Ann L"), (5, " ann", "p2", "Ann L"), (7, "Bo", "p2", "Ann L"), (9, None, "p2", "Ann L"), (9, None, "", "")])
    assert set(spark.read.parquet(os.path.join(out, "alias_add")).columns) == {*NAMES, "edited_at"}


def test_syncing_the_written_sheet_adds_nothing(spark, folder):
    out = os.path.join(folder, "out")
    assert jobs.alias_sync(spark, folder, out).count() == 4
    rows = roster.roster_rows(*(read_table(spark, folder, t) for t in ("sheet_rows", "sheet_registry", "header_map")))
    synced = spark.read.parquet(out)
    assert identity.alias_sync(roster.assignments(rows, synced), synced).count() == 0


def test_without_an_applied_merge_all_rows_stay(spark):
    merges = spark.createDataFrame([(1, "nobody", "p2", "source")], "merge_id long, source_person_id string, target_person_id string, keep_display_name string")
    sheet = aliases(spark, SHEET)
    kept = identity.merged_alias_rows(sheet, merges, identity.person_merge(sheet, merges)).select(*NAMES).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(SHEET, key=str)


def test_numbers_have_no_gaps(spark):
    rows = spark.range(1000).selectExpr("id * 7919 % 1000 as v", "id").repartition(7)
    assert sorted((r.v, r.number) for r in writers.numbered(rows, "v").collect()) == [(i, i + 1) for i in range(1000)]
    assert writers.numbered(rows.where("id < 0"), "v").count() == 0
    empty = writers.appended(rows.where("id < 0"), rows.drop("id"), "id", "v")
    assert sorted(r.id for r in empty.collect()) == list(range(1, 1001))


def test_names_shared_by_several_people(spark, folder):
    found = {r.match_key: tuple(r)[1:] for r in jobs.alias_conflicts(spark, folder).collect()}
    assert found == {"bo": (["p2", "p3"], "p3", 1, 1)}


def test_old_documents_are_merged_and_counted(spark, small_dir, scratch_dir):
    merged, unread = (os.path.join(scratch_dir, n) for n in ("merged", "unread"))
    counts = {(r.sheet_id, r.domain): (r.record_count, r.files_skipped) for r in jobs.legacy_domain_merge(spark, small_dir, merged).collect()}
    written = spark.read.json(merged)
    assert {(r.sheet_id, r.domain): r["count"] for r in written.groupBy("sheet_id", "domain").count().collect()} == {k: n for k, (n, _) in counts.items() if n}
    assert '"id"' not in "".join(r.record for r in written.collect())
    assert jobs.legacy_domain_read(spark, small_dir, unread).count() > 0
    assert {(r.sheet_id, r.domain): r.unreadable for r in spark.read.parquet(unread).collect()} == {k: n for k, (_, n) in counts.items() if n}
