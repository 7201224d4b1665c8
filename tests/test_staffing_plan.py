"""The month's staffing plan against suggestions asked for one vacancy after the other.

All people and services are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from builders import person_sheet
from rotaflow.operators import  stats

ASSIGNED = ("sheet_id bigint, source_row int, service_date date, slot string, slot_order int, role string, "
            "person_id string, person_name string, in_core boolean")
SUNDAYS = [dt.date(2025, 4, 6) + dt.timedelta(7 * k) for k in range(8)]   # the last four lie in May
META = [(1, "p1", "", "fam", "", "", "", "audio"), (2, "p2", "", "fam", "", "", "", ""), (3, "p3", "", "", "2025-05-01", "2025-05-12", "trip", ""),
        (4, "p4", "", "other", "", "", "", "")]


def test_services_are_brought_together_before_they_are_sorted(spark, capsys):
    served = spark.createDataFrame([(1, 2, SUNDAYS[0], "audio", 6, "audio", "p1", "name 1", True), (1, 1, SUNDAYS[1], "video", 7, "video", "p1", "first", True)], ASSIGNED)
    found = stats.volunteer_stats(served)
    found.explain()
    plan = capsys.readouterr().out.split("REPARTITION_BY_COL")
    assert len(plan) == 2 and "SortAggregate" in plan[0] and "SortAggregate" not in plan[1]
    assert [(r.person_name, r.slots, r.dates, r.roles) for r in found.collect()] == [("first", 2, 2, {"audio": 1, "video": 1})]
