"""What grids and envelope documents hold once written. All records are made up for the tests."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from builders import T0, aliases, registry, sheet_rows
from rotaflow.operators import domains, filters, roster
from rotaflow.plans import jobs
from rotaflow.sinks import writers
from rotaflow.sources.mining import written_names
from rotaflow.sources.tables import Tables, read_table

ROWS = [["主日日期", "讲道标题", "詩歌", "讲员", "音控"], ["2025-11-02", "Hope", "Rise、Shine", "Ann", "Bo"], ["TBD", "-", "", "", "Cy"], ["2024-12-29", "Joy", "", "Ann", ""]]


@pytest.fixture(scope="module")
def worked(spark, small_dir):
    decoded = roster.roster_rows(sheet_rows(spark, [(1, 7, T0, T0, ROWS)]), registry(spark, [(7, 1)]), read_table(spark, small_dir, "header_map"))
    return roster.clean_roster(decoded), roster.assignments(decoded, aliases(spark, [(1, "Ann", "p_ann", "Ann Lee")]))


def test_envelopes_hold_each_years_records_in_sheet_order(spark, worked, scratch_dir):
    path = os.path.join(scratch_dir, "envelopes")
    writers.export_envelopes(writers.envelope_documents(domains.sermon_domain(*worked), "sermon", T0), path)
    found = {r.year: json.loads(r.value) for r in spark.read.text(path).collect()}
    assert set(found) == {2024, 2025, None}
    metadata, (record,) = found[2025]["metadata"], found[2025]["sermons"]
    assert (metadata["domain"], metadata["record_count"], metadata["date_range"]) == ("sermon", 1, {"start": "2025-11-02", "end": "2025-11-02"})
    assert record["preacher"] == {"id": "p_ann", "name": "Ann Lee"} and record["sermon"]["title"] == "Hope" and record["songs"] == ["Rise", "Shine"]
    undated = found[None]["sermons"][0]
    assert "service_date" in undated and undated["service_date"] is None and undated["reading"] == {"id": "", "name": ""}


def test_envelopes_of_many_sheets_share_their_files(spark, scratch_dir):
    path = os.path.join(scratch_dir, "envelopes")
    docs = spark.range(-3, 60).select(F.col("id").alias("sheet_id"), F.lit(2025).alias("year"), F.lit('{"metadata":{"sheet_id":1}}').alias("document"))
    writers.export_envelopes(docs.coalesce(2), path)
    found = writers.read_envelopes(spark, path)
    assert len(found.inputFiles()) <= 2
    assert sorted(map(tuple, found.select("sheet_id", "year", "document").collect())) == sorted(map(tuple, docs.collect()))


def test_rows_of_older_exports_are_dropped_where_they_are_read(spark, small_dir, capsys):
    t = Tables(spark, small_dir)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for large tables
    try:
        roster.roster_rows(t.sheet_rows, t.sheet_registry, t.header_map).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    joins = [line for line in capsys.readouterr().out.splitlines() if "LeftSemi" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)


def test_rosters_are_kept_as_tables_not_in_memory(spark, small_dir, capsys):
    jobs.series_progression(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert "InMemoryTableScan" not in plan and "rotaflow-kept" in plan


def test_rows_carry_only_their_filled_slots(spark, small_dir):
    decoded = roster.roster_rows(sheet_rows(spark, [(1, 7, T0, T0, ROWS)]), registry(spark, [(7, 1)]), read_table(spark, small_dir, "header_map"))
    found = {r.source_row: [(s.slot, s.written) for s in r.slots] for r in decoded.collect()}
    assert found == {2: [("preacher", "Ann"), ("audio", "Bo")], 3: [("audio", "Cy")], 4: [("preacher", "Ann")]}


def test_only_the_slots_asked_for_are_looked_up(spark, small_dir):
    decoded = roster.roster_rows(sheet_rows(spark, [(1, 7, T0, T0, ROWS)]), registry(spark, [(7, 1)]), read_table(spark, small_dir, "header_map"))
    found = roster.assignments(decoded, aliases(spark, [(1, "Ann", "p_ann", "Ann Lee")]), ("preacher",)).collect()
    assert [(r.source_row, r.slot, r.person_name) for r in sorted(found)] == [(2, "preacher", "Ann Lee"), (4, "preacher", "Ann Lee")]


def test_mined_names_are_cleaned_once_and_counted_as_often_as_written(spark, capsys):
    rows = [["Host", "Guest"], ["Ann 3/4/2025", "Bo、Ann"], ["Ann 3/4/2025", "-"], ["Bo (new)", "Cy 2"]]
    names = written_names(sheet_rows(spark, [(1, 7, T0, T0, rows)]), registry(spark, [(7, 1)]))
    assert {(r.header, r.name, r.n) for r in names.collect()} == {("Host", "Ann", 2), ("Host", "Bo", 1), ("Guest", "Bo", 1), ("Guest", "Ann", 1), ("Guest", "Cy", 1)}
    names.explain()
    assert not any("regexp_replace" in line for line in capsys.readouterr().out.splitlines() if "Filter" in line)


def test_pages_follow_the_order_of_all_rows(spark):
    rows = [(sheet, row, None) for sheet in (1, 3, 4, 9) for row in range(2, 2 + 5 * sheet)]
    clean = spark.createDataFrame(rows, "sheet_id long, source_row int, service_date date").repartition(5)
    for offset, limit in ((0, 7), (4, 2), (5, 15), (19, 40), (80, 10), (85, 5), (900, 5)):
        page = filters.roster_page(clean, offset, limit).collect()
        assert [tuple(r)[:3] for r in page] == rows[offset:offset + limit] and {r.total for r in page} <= {len(rows)}
