"""A hand-worked roster: five rows of one sheet with dirty dates, nicknames,
placeholders and two video columns. Expected values were worked out by hand.
All people are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import T0, aliases, person_sheet, registry, sheet_rows
from rotaflow.operators import identity, quality, roster, scheduling, stats
from rotaflow.sources.tables import read_table

HEADER = ["主日日期", "敬拜带领", "司琴", "音控", "导播/摄影", "导播"]
ROWS = [
    HEADER,
    ["2025/10/5", "ann", "Bo", "Cy", "", "Dee"],
    ["2025-10-12", "9/26 Ann", "-", "Cy", "-", "Dee"],
    ["2025年10月12日", "Bo", "", "", "", ""],
    ["2025-02-30", "Cy"],
    ["TBD"],
]


@pytest.fixture(scope="module")
def worked(spark, small_dir):
    rows = sheet_rows(spark, [(1, 7, T0, T0, ROWS)])
    reg = registry(spark, [(7, 1)])
    header_map = read_table(spark, small_dir, "header_map")
    alias_rows = aliases(spark, [(1, "Ann", "p_ann", "Ann Lee"), (2, "Ann Lee", "p_ann", "Ann Lee"),
                                 (3, "Bo", "p_bo", "Bo Lee"), (4, "Cy", "p_cy", "Cy Wu")])
    meta = person_sheet(spark, [(1, "p_ann", "Ann Lee", "lee", "", "", "", ""),
                                (2, "p_bo", "Bo Lee", "lee", "", "", "", ""),
                                (3, "p_cy", "Cy Wu", "", "2025-10-10", "2025-10-20", "travel", "")])
    decoded = roster.roster_rows(rows, reg, header_map)
    clean = roster.clean_roster(decoded)
    asg = roster.assignments(decoded, alias_rows)
    return {"clean": clean, "asg": asg, "aliases": alias_rows, "meta": meta}


def test_clean_dates(worked):
    got = {r.source_row: (r.service_date and r.service_date.isoformat(), r.service_date_text)
           for r in worked["clean"].collect()}
    assert got == {2: ("2025-10-05", "2025-10-05"), 3: ("2025-10-12", "2025-10-12"),
                   4: ("2025-10-12", "2025-10-12"), 5: (None, "2025-02-30"), 6: (None, "")}


def test_validation_summary(worked):
    clean = worked["clean"]
    for summary in (quality.validation_summary(clean, quality.roster_issues(clean)),
                    quality.validation_summary_of_clean(clean, clean.select("sheet_id").distinct())):
        r = summary.collect()[0]
        assert (r.total_rows, r.valid_rows, r.error_rows, r.warning_rows, r.duplicate_rows, r.passed) == \
            (5, 3, 2, 2, 2, False)
    issues = {(r.row_number, r.rule) for r in quality.roster_issues(clean).collect()}
    assert issues == {(5, "date"), (6, "required"), (3, "duplicate"), (4, "duplicate")}


def test_placeholder_wins_over_right_column(worked):
    video = {r.source_row: r.person_name for r in worked["asg"].filter("slot = 'video'").collect()}
    assert video == {2: "Dee"}


def test_service_counts(worked):
    got = {r.person_name: r["count"] for r in stats.service_counts(worked["asg"]).collect()}
    assert got == {"Cy Wu": 3, "Ann Lee": 2, "Bo Lee": 2, "Dee": 1}


def test_vacancies(worked):
    v = {r.source_row: (r.gaps, r.urgency) for r in stats.vacancies(worked["clean"], worked["asg"], "2025-10").collect()}
    assert v == {2: (3, "high"), 3: (5, "high"), 4: (6, "high")}
    s = stats.vacancy_summary(worked["clean"], stats.vacancies(worked["clean"], worked["asg"], "2025-10"), "2025-10")
    total = [r for r in s.collect() if r.role == ""][0]
    assert (total.gaps, total.services, total.services_with_gaps) == (14, 3, 3)


def test_family_and_availability_conflicts(worked):
    fam = scheduling.family_conflicts(worked["asg"], worked["meta"], "2025-10").collect()
    assert sorted(r.service_date.isoformat() for r in fam) == ["2025-10-05", "2025-10-12"]
    assert all(r.members == ["p_ann", "p_bo"] for r in fam)
    unav = scheduling.unavailability_conflicts(worked["asg"], worked["meta"], "2025-10").collect()
    assert [(r.person_id, r.service_date.isoformat(), r.reason) for r in unav] == [("p_cy", "2025-10-12", "travel")]


def test_alias_sync_adds_unknown_names(worked):
    added = {r.person_id for r in identity.alias_sync(worked["asg"], worked["aliases"]).collect()}
    assert added == {"person_bolee", "person_cywu", "person_dee"}


def test_result_does_not_depend_on_partitioning(spark, small_dir, worked):
    before = sorted(map(tuple, worked["asg"].collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        rows = sheet_rows(spark, [(1, 7, T0, T0, ROWS)]).repartition(5)
        decoded = roster.roster_rows(rows, registry(spark, [(7, 1)]), read_table(spark, small_dir, "header_map"))
        after = sorted(map(tuple, roster.assignments(decoded, worked["aliases"]).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_slot_without_role_fills_its_place(worked):
    """A worship team slot whose configured role is missing still fills the team."""
    asg = worked["asg"].withColumn("role", F.when(F.col("slot").startswith("worship_team"), None).otherwise(F.col("role")))
    found = lambda a: sorted(map(tuple, stats.vacancies(worked["clean"], a, "2025-10").select("source_row", "gaps").collect()))
    assert found(asg) == found(worked["asg"])
    outside = quality.role_whitelist_check(asg, ("preacher",)).where("role is null").count()
    assert outside == asg.where("role is null").count()


def test_sheet_with_headers_only_is_summarised(spark, worked):
    sheets = worked["clean"].select("sheet_id").distinct().union(spark.range(999, 1000).toDF("sheet_id"))
    row = quality.validation_summary_of_clean(worked["clean"], sheets).where("sheet_id = 999").first()
    assert (row.total_rows, row.error_rows, row.passed) == (0, 0, True)
