"""The history of rosters over their exports, and lists of names, hand-worked and against every export read by itself.

All people are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from builders import T0, aliases, registry, sheet_rows
from rotaflow.operators import roster, versions
from rotaflow.sources.sheets import numbered_exports
from rotaflow.sources.tables import read_table

HEADER = ["主日日期", "敬拜带领", "音控"]


def _day(n: int) -> dt.datetime:
    return T0 + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def history(spark, small_dir):
    """Five exports of one sheet; the newest landed first, the third one twice, and months change in between."""
    versions_of_7 = [
        [["2025-11-02", "Ann", "Cy"], ["2025-11-09", "Bo", ""], ["TBD", "Dee", ""]],
        [["2025-11-09", "BO", "Cy"], ["2025-11-02", "ann lee", "Cy"], ["2025-11-02", "Ann", ""]],   # rows moved, names in other forms
        [["2025-11-02", "Ann", "Cy"], ["2025-11-09", "Dee", "Cy"]],
        [["2025-11-02", "Ann", "Cy"]],
        [["2025-11-02", "", "Cy"], ["2025-11-09", "Bo", "-"]],
    ]
    exports = [(10 + i, 7, _day(20 * i), _day(100 - i), [HEADER, *rows]) for i, rows in enumerate(versions_of_7)]
    rows = sheet_rows(spark, [*exports, exports[2]])
    names = aliases(spark, [(1, "Ann", "p_ann", "Ann Lee"), (2, "Ann Lee", "p_ann", "Ann Lee"), (3, "Bo", "p_bo", "Bo")])
    decoded = roster.decoded_rows(rows, registry(spark, [(7, 1)]), read_table(spark, small_dir, "header_map"), once=False)
    return rows, decoded, names


def test_exports_are_numbered_over_months(history):
    found = numbered_exports(history[0]).orderBy("nth").collect()
    assert [(r.snapshot_id, r.nth, r.of) for r in found] == [(10 + i, i + 1, 5) for i in range(5)]


def test_changes_of_a_worked_history(history):
    rows, decoded, names = history
    found = versions.assignment_changes(decoded, numbered_exports(rows), names).collect()
    assert sorted((r.snapshot_id, r.service_date.day, r.slot, r.before, r.after, r.kind) for r in found) == [
        (11, 9, "audio", [], ["person_cy"], "filled"),
        (12, 9, "worship_lead", ["p_bo"], ["person_dee"], "replaced"),
        (13, 9, "audio", ["person_cy"], [], "vacated"),
        (13, 9, "worship_lead", ["person_dee"], [], "vacated"),
        (14, 2, "worship_lead", ["p_ann"], [], "vacated"),
        (14, 9, "worship_lead", [], ["p_bo"], "filled")]


def test_lead_time_of_a_worked_history(spark, small_dir):
    header = ["主日日期", "敬拜带领", "敬拜同工2", "司琴", "音控", "导播/摄影", "ProPresenter播放", "ProPresenter更新"]
    full = ["Ann", "Bo", "Cy", "Dee", "Eve", "Flo", "Gus"]
    exports = [(1, 7, _day(0), _day(9), [header, ["2025-11-09", *full[:6], "-"], ["2025-10-26", *full]]),
               (2, 7, _day(3), _day(8), [header, ["2025-11-09"], ["2025-11-09", *full], ["2025-11-16", "Ann"]]),
               (3, 7, _day(4), _day(4), [header, ["2025-11-09", "Ann"]])]
    rows = roster.decoded_rows(sheet_rows(spark, exports), registry(spark, [(7, 1)]), read_table(spark, small_dir, "header_map"), once=False)
    found = {r.service_date.isoformat(): tuple(r)[2:] for r in versions.staffing_lead_time(rows).collect()}
    assert found == {"2025-11-09": (_day(0), _day(3), 5), "2025-10-26": (_day(0), _day(0), -6), "2025-11-16": (_day(3), None, None)}


def test_duties_tell_several_people_in_a_cell_apart(spark, small_dir):
    header_map = read_table(spark, small_dir, "header_map")
    rows = sheet_rows(spark, [(1, 7, T0, T0, [
        ["主日日期", "敬拜同工1", "敬拜同工2", "音控", "讲员"],
        ["2025-11-02", "Bo， ann ；N/A", "Cy、ANN LEE;9/26 Bo", " ,; - ", "Dee"],
        ["", "Cy", "", "", ""]])])
    names = aliases(spark, [(1, "Ann", "p_ann", "Ann Lee"), (2, "Ann Lee", "p_ann", "Ann Lee"), (3, "Bo", "p_bo", "Bo Wu")])
    decoded = roster.roster_rows(rows, registry(spark, [(7, 1)]), header_map)
    found = {(r.source_row, r.role): (r.label, [tuple(p) for p in r.people]) for r in roster.duty_list(decoded, names, header_map).collect()}
    labels = {r.role: r.label for r in roster.role_labels(header_map).collect()}
    assert found == {(2, "worship_team"): (labels["worship_team"], [("p_bo", "Bo Wu"), ("p_ann", "Ann Lee"), ("person_cy", "Cy")]),
                     (2, "preacher"): (labels["preacher"], [("person_dee", "Dee")]),
                     (3, "worship_team"): (labels["worship_team"], [("person_cy", "Cy")])}
    unnamed = header_map.withColumn("role", F.when(~F.col("role").isin("preacher", "worship_team"), F.col("role")))
    decoded = roster.roster_rows(rows, registry(spark, [(7, 1)]), unnamed)
    assert {r.source_row: len(r.people) for r in roster.duty_list(decoded, names, unnamed).collect()} == {2: 4, 3: 1}


def test_labels_follow_the_configured_headers(spark):
    rows = [("b12", "team_1", 3, "team"), ("z1", "team_2", 4, "team"), ("c12", "team_1", 3, "team"), ("date", "service_date", None, None),
            ("x9", "odd", 8, None), ("y", "odd_2", 9, None)]
    header_map = spark.createDataFrame(rows, "source_header string, field string, slot_order int, role string")
    assert {r.role: r.label for r in roster.role_labels(header_map).collect()} == {"team": "c", None: "x"}
