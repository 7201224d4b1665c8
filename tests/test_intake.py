"""Sheets nobody registered, suggestions for unknown columns, mined names, run history and retention. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

from builders import T0, aliases, registry, sheet_rows
from rotaflow.operators import domains, history, quality, reports, roster
from rotaflow.plans import jobs
from rotaflow.sources import mining
from rotaflow.sources.sheets import current_exports, recognised_header_rows
from rotaflow.sources.tables import Tables, read_table

ONE = ["主日日期", "音控", "Helper"]
TWO = [["Date", "媒体部", "音控"], [" 主日日期 ", "音控", "司琴"]]


def test_header_rows_are_told_by_content(spark, small_dir, scratch_dir):
    header_map = read_table(spark, small_dir, "header_map")
    exports = {1: [ONE, ["2025-11-02", "Ann"]], 2: [*TWO, ["2025-11-02", "Ann"], []], 3: [["x"], ["y"]], 4: [ONE], 5: [["音控"], ["音控"]], 6: [[], TWO[1]]}
    rows = sheet_rows(spark, [(k, k, T0, T0, cells) for k, cells in exports.items()] + [(1, 1, T0, T0, exports[1])])
    found = {r.snapshot_id: r.header_rows for r in recognised_header_rows(rows, header_map).collect()}
    assert found == {1: 1, 2: 2, 3: 1, 4: 1, 5: 1, 6: 2}
    rows.coalesce(1).write.parquet(os.path.join(scratch_dir, "sheet_rows.parquet"))
    header_map.coalesce(1).write.parquet(os.path.join(scratch_dir, "header_map.parquet"))
    report = {r.snapshot_id: tuple(r)[2:] for r in jobs.sheet_intake(spark, scratch_dir).collect()}
    assert report == {1: (1, 1, 1, ["audio", "service_date"]), 2: (2, 2, 1, ["audio", "pianist", "service_date"]), 3: (1, 1, 0, []),
                      4: (1, 0, 0, ["audio", "service_date"]), 5: (1, 1, 0, ["audio"]), 6: (2, 0, 0, ["audio", "pianist", "service_date"])}


def test_intake_reads_what_the_registry_states(spark, small_dir, scratch_dir):
    """Where both agree on the header rows, the written roster is the registered one."""
    out, t = os.path.join(scratch_dir, "intake"), Tables(spark, small_dir)
    guessed = {r.snapshot_id: r.header_rows for r in jobs.sheet_intake(spark, small_dir, out).collect()}
    stated = {r.sheet_id: r.header_rows for r in t.sheet_registry.collect()}
    agreed = {r.sheet_id for r in current_exports(t.sheet_rows).collect() if guessed[r.snapshot_id] == stated[r.sheet_id]}
    rows = lambda table: sorted(str(r) for r in table.select(*roster.CLEAN_COLUMNS).collect() if r.sheet_id in agreed)
    assert len(agreed) > len(stated) / 2 and rows(spark.read.parquet(out)) == rows(jobs.roster_clean(spark, small_dir))


def test_suggestions_follow_the_configured_names(spark):
    header_map = spark.createDataFrame([("敬拜同工1", "worship_team_1", 3, "worship_team"), ("敬拜", "worship_lead", 2, "worship_lead"), ("Songs", "songs", None, None)],
                                       "source_header string, field string, slot_order int, role string")
    headers = spark.createDataFrame([("敬拜同工3",), ("新敬拜",), ("敬拜 同工",), ("My Songs 2",), ("Coffee Team 2",), ("12",)], "header string")
    assert {r.header: r.suggested_field for r in quality.suggested_fields(headers, header_map).collect()} == {
        "敬拜同工3": "worship_team_3", "新敬拜": "worship_lead", "敬拜 同工": "worship_team_1", "My Songs 2": "songs", "Coffee Team 2": "coffee_team", "12": ""}


def test_mined_names_are_people_with_ids_of_their_own(spark, small_dir):
    header = ["When", "Sound", "Piano", "Talk", "Song"]
    rows = [header, ["2025-11-02", "Ann", "Bo Wu、Cy", "Hope", "Rise"], ["2025-11-09", "9/26 bo wu", "ann", "Hope", "Rise"],
            ["TBD", "TBD", "──", "Joy 2", "Rise"], ["2025-11-23", "Cy 2", "N/A", "None", "TBD"], ["", "(G) Ann", "待定", "", ""]]
    found = mining.seed_aliases(mining.written_names(sheet_rows(spark, [(1, 7, T0, T0, rows)]), registry(spark, [(7, 1)]))).collect()
    assert [(r.alias, r.person_id, r.occurrences) for r in found] == [("Ann", "person_ann", 3), ("Bo Wu", "person_bowu", 2), ("Cy", "person_cy", 2)]
    mined = jobs.alias_seed(spark, small_dir).collect()
    assert len({r.person_id for r in mined}) == len(mined) and not {"──", "null", "NA", "n/a", "N/A", "None", "TBD"} & {r.alias for r in mined}


def test_previews_use_the_configured_names(spark, small_dir):
    header_map = read_table(spark, small_dir, "header_map")
    rows = sheet_rows(spark, [(1, 7, T0, T0, [["主日日期", "讲道标题", "讲员", "音控"], ["2025-11-02", "Hope", "Ann", "Bo"], ["2025-11-09", "Joy", "Cy", ""]])])
    decoded = roster.roster_rows(rows, registry(spark, [(7, 1)]), header_map)
    clean, filled = roster.clean_roster(decoded), roster.assignments(decoded, aliases(spark, []))
    read = lambda labels: reports.weekly_previews(domains.sermon_domain(clean, filled), domains.volunteer_domain(clean, filled), clean.select("sheet_id").distinct(),
                                                  [dt.date(2025, 11, 2), dt.date(2025, 11, 30)], labels).orderBy("service_date").collect()
    first, second = read({"preacher": "Preaching", "audio": "Sound"})
    assert "Preaching: Ann" in first.preview and "Sound: Bo" in first.preview and "Sermon title: Hope" in first.preview and "Joy" not in first.preview
    assert second.preview.count("待定") == 5


def test_validation_history_compares_with_the_run_before(spark):
    at = lambda n: T0 + dt.timedelta(hours=n)
    runs = [(1, 7, at(1), True, "first_run", 9, 9, 0, 5), (2, 7, at(2), None, "reset", None, None, None, None), (3, 7, at(3), True, "forced", 9, 8, 1, 4),
            (4, 7, at(4), False, "timed out", None, None, None, None), (6, 7, at(5), True, "rows_added", 10, 9, None, 1), (5, 7, at(5), True, "no_change", 9, 9, 0, None),
            (7, 7, at(6), True, "rows_added", 12, 9, 0, 3), (8, 9, at(1), False, "timed out", None, None, None, None)]
    log = spark.createDataFrame(runs, "run_id long, sheet_id long, run_ts timestamp, success boolean, reason string, row_count long, success_rows long, "
                                      "warning_rows long, error_rows long")
    found = lambda n: [(r.sheet_id, r.recency, r.run_id, r.total_rows, r.error_rows, r.error_change) for r in quality.validation_history(log, n).orderBy("recency").collect()]
    assert found(10) == [(7, 1, 7, 12, 3, 2), (7, 2, 6, 10, 1, None), (7, 3, 5, 9, None, None), (7, 4, 3, 9, 4, None)]
    assert found(1) == [(7, 1, 7, 12, 3, 2)]


def test_retention_counts_everyone_once(spark, small_dir):
    """Against sets of people, quarter by quarter."""
    filled = jobs.roster_assignments(spark, small_dir)
    gap = filled.where("in_all and service_date is not null and quarter(service_date) <> 3")
    served = defaultdict(set)
    for r in gap.collect():
        served[r.sheet_id, 4 * r.service_date.year + (r.service_date.month - 1) // 3].add(r.person_id)
    found = {(r.sheet_id, 4 * r.quarter.year + (r.quarter.month - 1) // 3): tuple(r)[2:] for r in history.volunteer_retention(gap).collect()}
    for sheet in {s for s, _ in served}:
        seen, before, quarters = set(), set(), [q for s, q in served if s == sheet]
        for q in range(min(quarters), max(quarters) + 1):
            now = served.get((sheet, q), set())
            expected = (len(now), len(now - seen), len(now & before), len((now & seen) - before), len(seen - now), len(now & before) / len(before) if before else None)
            assert found.pop((sheet, q)) == expected
            seen, before = seen | now, now
    assert not found


def test_only_current_exports_are_cleaned(spark, small_dir, monkeypatch, capsys):
    written = []
    monkeypatch.setattr(jobs, "_written", lambda spark, table, name, out_dir: written.append(table))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for large tables
    try:
        jobs.sheet_intake(spark, small_dir)
        written[0].explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    joins = [line for line in capsys.readouterr().out.splitlines() if "LeftSemi" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)
