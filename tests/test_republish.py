"""Publishing after alias edits, and comparing old documents with today's rosters. Invented people and documents are made up for the tests."""

from __future__ import annotations

import json
import os

from builders import T0, aliases, registry, sheet_rows
from rotaflow.operators import domains, roster
from rotaflow.plans import jobs
from rotaflow.plans.context import RosterContext
from rotaflow.sinks import writers
from rotaflow.sources import legacy
from rotaflow.sources.tables import read_table


def test_only_years_with_changed_people_are_published_again(spark, small_dir, scratch_dir):
    root, edited = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "aliases")
    changed = jobs.alias_edit_republish(spark, small_dir, "person_merge", root, ("volunteer",)).collect()
    jobs.person_merge(spark, small_dir, edited)
    fresh = RosterContext(spark, small_dir, aliases=spark.read.parquet(edited)).volunteers
    text = lambda records: sorted(map(str, records.collect()))
    assert text(writers.read_records(spark, root, "volunteer").select(*fresh.columns)) == text(fresh)
    assert writers.read_dataset(spark, root, "volunteer").count() == fresh.count()
    slices = {(r.sheet_id, r.year): r for r in writers.published_slices(spark, root, "volunteer").collect()}
    assert 0 < len(changed) < len(slices) and not any(r.outdated or r.snapshot_id is None for r in slices.values())

    people = lambda records: {r[:2]: (r.service_date and r.service_date.year, r.people) for r in domains.dataset_people(records, "volunteer").collect()}
    before, after, expected = people(jobs.volunteer_domain(spark, small_dir)), people(fresh), {}
    for sheet, year in slices:
        rows = [k for k in after if k[0] == sheet and after[k][0] == year]
        ids = lambda side: {p.id for k in rows for p in side[k][1]}
        if n := sum(before[k] != after[k] for k in rows):
            expected[sheet, year] = (len(rows), n, sorted(ids(before) - ids(after)))
    assert {(r.sheet_id, r.year): (r.record_count, r.changed, r.gone_ids) for r in changed} == expected
    assert jobs.alias_edit_republish(spark, small_dir, "person_merge", root, ("volunteer",)).count() == 0


def test_people_missing_from_todays_rosters(spark, small_dir):
    rows = sheet_rows(spark, [(1, 7, T0, T0, [["主日日期", "讲员", "音控", "司琴"], ["2025-11-02", "Ann", "Bo", "Cy"], ["2025-11-09", "", "Dee", ""]])])
    decoded = roster.roster_rows(rows, registry(spark, [(7, 1)]), read_table(spark, small_dir, "header_map"))
    names = aliases(spark, [(1, "Bo", "p_bo", "Bo Wu"), (2, "Bobby", "p_bo", "Bo Wu"), (3, "Cy", "p_cy", "Cy Li")])
    volunteers = [
        {"service_date": "2025-11-02", "technical": {"audio": {"id": None, "name": "BOBBY"}, "video": {"id": "p_cy", "name": "Somebody"}},
         "worship": {"lead": "cy li", "team": ["Ann", "N/A", {"name": "Eve"}, " eve "], "pianist": None}},
        {"service_date": "2025-11-16", "technical": {"audio": "Bo"}}, {"service_date": "", "technical": {"audio": "Flo"}}]
    sermons = [{"service_date": "2025-11-02", "preacher": {"id": "x", "name": "ann"}, "reading": "Bo"}]
    docs = spark.createDataFrame([(1, 7, "volunteer", "2025", json.dumps({"volunteers": volunteers})), (2, 7, "sermon", "2025", json.dumps({"sermons": sermons})),
                                  (3, 7, "sermon", "2024", '{"sermons": [')], "doc_id long, sheet_id long, domain string, year string, body string")
    found = legacy.missing_people(legacy.person_references(docs), roster.clean_roster(decoded), roster.assignments(decoded, names), names).collect()
    assert sorted((r.domain, r.service_date.day, r.match_key, r.name, r.reason) for r in found) == [
        ("sermon", 2, "bo", "Bo", "not_named"), ("volunteer", 2, "ann", "Ann", "not_named"), ("volunteer", 2, "eve", "Eve", "not_named"),
        ("volunteer", 16, "bo", "Bo", "no_service")]
