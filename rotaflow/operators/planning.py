"""A month's staffing plan: who could fill every vacant role, all roles taken together.

Suggestions for single requests don't know of each other and would name the
same free person again and again. Here every choice changes the load, the
week and the date that the next choice sees, so a roster's vacancies are
filled one after the other. Rosters are independent of each other.

Spark reduces the assignments to one short row for each person of a roster
before a roster goes to its task; how long its history is doesn't matter there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotaflow import config
from rotaflow.operators.people import person_metadata
from rotaflow.operators.stats import vacancies, volunteer_stats

WEEK = 7           # days up to the service that count as serving this week
PLAN = "sheet_id bigint, source_row int, service_date date, role string, person_id string, person_name string, score int"


def _days(lists: pd.Series, first: int, last: int) -> np.ndarray:
    """A row for each person and a column for each day from ``first`` to ``last``: whether the day is listed."""
    days = np.zeros((len(lists), last - first + 1), bool)
    for i, listed in enumerate(lists):
        for day in listed:
            if first <= day <= last:
                days[i, day - first] = True
    return days


def _filled(gaps: pd.DataFrame, people: pd.DataFrame) -> pd.DataFrame:
    """Fill one roster's vacancies in order, each by the best person still free.

    Scores follow ``scheduling.staffing_suggestions``, with earlier choices
    counted as services.
    """
    gaps = gaps.sort_values(["day", "source_row", "place"], ignore_index=True)
    people = people.sort_values("person_id", ignore_index=True)  # the last tie-break
    first, last = (gaps["day"].min() - WEEK + 1, gaps["day"].max()) if len(gaps) else (0, 0)
    serving_days, taken_days = _days(people["core_days"], first, last), _days(people["all_days"], first, last)
    slots, dates, first_seen = (people[c].to_numpy(np.int64, copy=True) for c in ("slots", "dates", "first_seen"))
    latest, away_from, away_to = (people[c].to_numpy(np.float64, copy=True) for c in ("last_day", "away_from", "away_to"))
    family, notes = people["family"].fillna("").to_numpy(object), people["notes"].fillna("")
    chosen, scores = [], []
    for day, role in zip(gaps["day"], gaps["role"]):
        at = day - first
        can = np.array([role in roles for roles in people["roles"]], bool) & people["known"].to_numpy(bool)
        free = np.flatnonzero(can & ~taken_days[:, at] & ~((away_from <= day) & (day <= away_to)))
        if not len(free):
            chosen.append(None)
            scores.append(None)
            continue
        serving = serving_days[:, at - WEEK + 1:at + 1].any(axis=1)
        family_serving = np.isin(family, list(set(family[serving])))
        since = day - latest
        score = (60 + np.where(family == "", 0, np.where(family_serving, -30, 10))
                 + np.select([dates < 5, dates < 10], [20, 10], -10)
                 + np.select([np.isnan(latest), since < 7, since < 14], [0, -20, -10], 10)
                 + np.where(notes.str.contains(role, regex=False) | notes.str.contains(config.PREFERRED_NOTE, regex=False), 15, 0)
                 + np.where(serving, -30, 0))
        best = free[np.lexsort((free, first_seen[free], -slots[free], -score[free]))[0]]
        chosen.append(best)
        scores.append(score[best])
        slots[best] += 1
        dates[best] += 1
        latest[best] = np.fmax(latest[best], day)
        first_seen[best] = min(first_seen[best], gaps["source_row"][len(chosen) - 1])
        serving_days[best, at] = taken_days[best, at] = True
    named = {c: [None if i is None else people[c][i] for i in chosen] for c in ("person_id", "person_name")}
    return gaps[["sheet_id", "source_row", "service_date", "role"]].assign(**named, score=pd.array(scores, "Int32"))


def month_staffing_plan(clean: DataFrame, assignments: DataFrame, person_sheet: DataFrame, known_people: DataFrame,
                        year_month: str) -> DataFrame:
    """One row for each vacant core role of the month's services, with the person proposed for it.

    Vacancies are filled in the order of date, row and role. Eligible are people
    of ``known_people`` (``person_id``) who have served in the role in this
    roster, aren't away, and neither serve nor are proposed on that date. Of
    these, the highest score wins; person and score are NULL where nobody is left.
    """
    gaps = vacancies(clean, assignments, year_month).select(
        "sheet_id", "source_row", "service_date", F.unix_date("service_date").alias("day"), F.posexplode("vacant_roles").alias("place", "role"))
    # One number a roster goes to every task, so the assignments aren't shuffled to find those of the rosters.
    here = assignments.join(F.broadcast(gaps.select("sheet_id").distinct()), "sheet_id", "left_semi")
    month = F.to_date(F.lit(f"{year_month}-01"))
    day = F.when(F.col("service_date").between(F.date_sub(month, WEEK), F.last_day(month)), F.unix_date("service_date"))
    served = here.select("sheet_id", "person_id", "in_core", "role", day.alias("day")).repartition("sheet_id", "person_id")
    days = served.groupBy("sheet_id", "person_id").agg(
        F.collect_set(F.when(F.col("in_core"), F.col("day"))).alias("core_days"), F.collect_set("day").alias("all_days"),
        F.collect_set(F.when(F.col("in_core"), F.col("role"))).alias("roles"))
    away = F.col("has_interval")
    meta = person_metadata(person_sheet).select(
        "person_id", "family", "notes", F.when(away, F.unix_date("start")).alias("away_from"), F.when(away, F.unix_date("end")).alias("away_to"))
    known = known_people.select("person_id").distinct().withColumn("known", F.lit(True))
    people = (volunteer_stats(here).select("sheet_id", "person_id", "person_name", "slots", "dates", "first_seen",
                                           F.unix_date("last_date").alias("last_day"))
              .join(days, ["sheet_id", "person_id"]).join(meta, "person_id", "left").join(known, "person_id", "left")
              .withColumn("known", F.coalesce("known", F.lit(False)))
              .withColumnRenamed("sheet_id", "roster"))  # both sides may stem from one table, whose columns must be told apart
    return gaps.groupBy("sheet_id").cogroup(people.groupBy("roster")).applyInPandas(_filled, PLAN)
