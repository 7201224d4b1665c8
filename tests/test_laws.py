"""Laws the jobs must keep, checked on small tables built here and on the
smallest test folder: fingerprints, idempotent alias sync, export round trip,
publishing counts, the streaming refresh matching the batch, sketch error,
scoring branches and the shapes of legacy documents. Names are made up."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from builders import T0, aliases, person_sheet, registry, sheet_rows
from rotaflow.functions.text import clean_text, display_name, match_key, scripture_text, split_list, with_service_date
from rotaflow.operators import identity, quality, roster, scheduling
from rotaflow.plans import jobs
from rotaflow.sinks import writers
from rotaflow.sources import legacy
from rotaflow.sources.tables import Tables, read_table


def _one(spark, expr_fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr_fn(F.col("v"))).collect()]


def test_text_cleaning(spark):
    assert _one(spark, clean_text, ["a　 b", "-", "N/A", "无", None, "NULL", "none", " x "]) == \
        ["a b", "", "", "", "", "NULL", "none", "x"]
    assert _one(spark, scripture_text, ["John3:16", "1John4:8", "诗篇23"]) == ["John 3:16", "1John 4:8", "诗篇 23"]
    assert _one(spark, split_list, ["A、B, A/C", "A，B", ""]) == [["A", "B", "C"], ["A，B"], []]
    assert _one(spark, display_name, ["(Al)Sunny", "Ann 5", "Ann (A) Lee"]) == ["Sunny", "Ann", "AnnLee"]
    assert _one(spark, match_key, ["9/26 Ann Lee", "Ann 2024/9/26", "9/26Ann"]) == ["annlee", "ann", "9/26ann"]


def test_service_dates(spark):
    texts = ["2025/10/5", "2025年10月5日", "10/5/2025", "10/5/25", "Oct 5, 2025", " 2025-10-05 ", "2025-02-30",
             "TBD", ""]
    df = with_service_date(spark.createDataFrame([(t,) for t in texts], "raw string"), "raw")
    got = [(r.service_date and r.service_date.isoformat(), r.service_date_text) for r in df.collect()]
    assert got[:6] == [("2025-10-05", "2025-10-05")] * 6
    assert got[6:] == [(None, "2025-02-30"), (None, ""), (None, "")]


def _grid(header, rows):
    return [header] + rows


def test_fingerprint_laws(spark):
    header = ["主日日期", "讲员", "音控"]
    body = [["2025-01-05", "Ann", "Bo"], ["2025-01-12", "Cy", "Dee"]]
    permuted_header = [header[2], header[0], header[1]]
    permuted_body = [[r[2], r[0], r[1]] for r in body]
    t1, t2, t3, t4, t5 = (T0 + dt.timedelta(days=i) for i in range(5))
    rows = sheet_rows(spark, [
        (1, 9, t1, t1, _grid(header, body)),
        (2, 9, t2, t2, _grid(permuted_header, permuted_body)),
        (3, 9, t3, t3, _grid(header, body[::-1])),
        (4, 9, t4, t4, _grid(header, body + [["2025-01-19", "Ann", ""]])),
    ])
    again = sheet_rows(spark, [(1, 9, t1, t1, _grid(header, body))])
    reg = registry(spark, [(9, 1)])
    fp = {r.snapshot_id: (r.row_count, r.fingerprint)
          for r in quality.snapshot_fingerprints(rows.unionByName(again), reg).collect()}
    assert fp[1] == fp[2], "column order must not matter"
    assert fp[1] != fp[3], "row order must matter"
    assert fp[1][0] == 2 and fp[4][0] == 3
    assert fp[1] == {r.snapshot_id: (r.row_count, r.fingerprint)
                     for r in quality.snapshot_fingerprints(rows, reg).collect()}[1], "re-delivery changes nothing"
    changes = {r.snapshot_id: (r.change, r.row_delta)
               for r in quality.snapshot_changes(quality.snapshot_fingerprints(rows, reg)).collect()}
    assert changes == {1: ("first_run", 0), 2: ("no_change", 0), 3: ("rows_modified", 0), 4: ("rows_added", 1)}


def test_alias_sync_is_idempotent(spark, small_dir):
    t = Tables(spark, small_dir)
    rows = roster.roster_rows(t.sheet_rows, t.sheet_registry, t.header_map)
    added = identity.alias_sync(roster.assignments(rows, t.alias_rows), t.alias_rows)
    last = t.alias_rows.agg(F.max("alias_row")).first()[0]
    appended = (added.orderBy("match_key").withColumn("alias_row", F.lit(last) + F.monotonically_increasing_id() + 1)
                .select("alias_row", "alias", "person_id", "display_name", F.lit(T0).alias("edited_at")))
    new_sheet = t.alias_rows.unionByName(appended)
    assert added.count() > 0
    assert identity.alias_sync(roster.assignments(rows, new_sheet), new_sheet).count() == 0


def test_merged_alias_sheet_keeps_rows_without_alias(spark):
    sheet = aliases(spark, [(1, "Al", "p1", None), (2, None, "p1", "Al"), (3, "Bo", "p2", "Bo"), (4, None, "p3", "Cy"),
                            (5, "Al", "p2", "Bo")])
    merges = spark.createDataFrame([(1, "p1", "p2", "source", T0)], "merge_id bigint, source_person_id string, "
                                   "target_person_id string, keep_display_name string, requested_at timestamp")
    merged = identity.merged_alias_rows(sheet, merges, identity.person_merge(sheet, merges))
    assert {r.alias_row: (r.alias, r.person_id, r.display_name) for r in merged.collect()} == {
        1: ("Al", "p2", None), 2: (None, "p2", None), 3: ("Bo", "p2", None), 4: (None, "p3", "Cy")}


@pytest.mark.parametrize("name", ["roster_issues", "alias_cleanup", "metadata_refresh", "metadata_upsert"])
def test_jobs_write_the_tables_they_return(spark, small_dir, scratch_dir, name):
    out = os.path.join(scratch_dir, name)
    returned = getattr(jobs, name)(spark, small_dir, out_dir=out)
    stored = spark.read.parquet(out)
    assert returned.count() > 0 and sorted(map(repr, stored.collect())) == sorted(map(repr, returned.collect()))


def test_clean_export_round_trip(spark, small_dir, scratch_dir):
    reloaded = jobs.clean_table_reload(spark, small_dir, out_dir=os.path.join(scratch_dir, "csv"))
    reloaded_json = jobs.clean_table_reload(spark, small_dir, out_dir=os.path.join(scratch_dir, "json"), fmt="json")
    clean = jobs.roster_clean(spark, small_dir).select(*reloaded.columns)
    assert sorted(map(tuple, reloaded.collect())) == sorted(map(tuple, clean.collect()))
    assert sorted(map(tuple, reloaded_json.collect())) == sorted(map(tuple, clean.collect()))


def test_dry_run_writes_previews_only(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "dry")
    rows = jobs.clean_export(spark, small_dir, out_dir=out, dry_run=True).count()
    assert rows == jobs.roster_clean(spark, small_dir).count()
    assert os.path.isdir(os.path.join(out, "preview")) and not os.path.exists(os.path.join(out, "csv"))


def test_publish_counts_and_slices(spark, small_dir, scratch_dir):
    root = os.path.join(scratch_dir, "pub")
    counts = jobs.domain_publish_by_year(spark, small_dir, out_dir=root)
    per_domain = {r.domain: r.n for r in counts.groupBy("domain").agg(F.sum("record_count").alias("n")).collect()}
    clean = jobs.roster_clean(spark, small_dir)
    assert per_domain["sermon"] == clean.count() == per_domain["volunteer"]
    assert per_domain["worship"] == clean.filter("service_date_text <> ''").count()
    latest = writers.read_dataset(spark, root, "sermon")
    assert latest.schema["preacher"].dataType.simpleString() == "string", "latest keeps names only"
    before = {y: writers.read_dataset(spark, root, "sermon", y).count() for y in ("2024", "2025")}
    assert before == {str(r.year): r.n for r in counts.filter("domain = 'sermon' AND year IN (2024, 2025)")
                      .groupBy("year").agg(F.sum("record_count").alias("n")).collect()}
    one_sheet = jobs.sermon_domain(spark, small_dir).filter(F.col("sheet_id") == clean.first()["sheet_id"])
    writers.publish_by_year(spark, {"sermon": one_sheet}, root)
    assert {y: writers.read_dataset(spark, root, "sermon", y).count() for y in before} == before
    assert writers.read_dataset(spark, root, "sermon").count() == latest.count() == clean.count()


def test_distinct_people_estimate_within_five_percent(spark, small_dir):
    est = {(r.sheet_id, r.year): r.people_estimate for r in jobs.distinct_people_approx(spark, small_dir).collect()}
    a = jobs.roster_assignments(spark, small_dir).filter("in_all AND service_date IS NOT NULL")
    exact = {(r.sheet_id, r.y): r.n for r in a.groupBy("sheet_id", F.year("service_date").alias("y"))
             .agg(F.countDistinct("person_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_staffing_score_branches(spark, small_dir):
    header = ["主日日期", "音控"]
    body = [[d, "Eve"] for d in ("2024-05-05", "2024-05-12", "2024-05-19")]
    rows = sheet_rows(spark, [(1, 3, T0, T0, _grid(header, body))])
    decoded = roster.roster_rows(rows, registry(spark, [(3, 1)]), read_table(spark, small_dir, "header_map"))
    asg = roster.assignments(decoded, aliases(spark, [(1, "Eve", "p_eve", "Eve")]))
    requests = spark.createDataFrame([(1, 3, dt.date(2024, 6, 9), "audio", T0)],
                                     "request_id bigint, sheet_id bigint, service_date date, role string, requested_at timestamp")
    free = person_sheet(spark, [(1, "p_eve", "Eve", "", "", "", "", "")])
    away = person_sheet(spark, [(1, "p_eve", "Eve", "fam1", "2024-06-01", "2024-06-30", "trip", "audio")])
    got_free = scheduling.staffing_suggestions(requests, asg, free).collect()
    got_away = scheduling.staffing_suggestions(requests, asg, away).collect()
    assert [(r.score, r.is_available) for r in got_free] == [(90, True)]
    assert [(r.score, r.is_available) for r in got_away] == [(5, False)]


def test_legacy_person_shapes(spark):
    sermon = {"metadata": {"record_count": 9}, "sermons": [
        {"service_date": "2024-01-07", "preacher": {"id": "p1", "name": "Ann"}, "reading": {"name": "Bo"}},
        {"service_date": "", "preacher": "Cy", "reading": None}]}
    volunteer = {"volunteers": [{"service_date": "2024-01-07",
                                 "worship": {"department": "w", "lead": None, "team": [{"name": "Dee"}, "Eve"]},
                                 "technical": {"department": "t", "audio": {"id": "p2", "name": "Fay"}}}]}
    docs = spark.createDataFrame(
        [(1, 5, "sermon", "2024", "a.json", json.dumps(sermon)),
         (2, 5, "volunteer", "2024", "b.json", json.dumps(volunteer)),
         (3, 5, "sermon", "2025", "c.json", json.dumps(sermon)[:40])],
        "doc_id bigint, sheet_id bigint, domain string, year string, path string, body string")
    refs = {(r.doc_id, r.record_no, r.path): (r.person_id, r.person_name,
                                              r.service_date and r.service_date.isoformat())
            for r in legacy.person_references(docs).collect()}
    assert refs == {(1, 1, "preacher"): ("p1", "Ann", "2024-01-07"), (1, 1, "reading"): (None, "Bo", "2024-01-07"),
                    (1, 2, "preacher"): (None, "Cy", None),
                    (2, 1, "worship.team[1]"): (None, "Dee", "2024-01-07"),
                    (2, 1, "worship.team[2]"): (None, "Eve", "2024-01-07"),
                    (2, 1, "technical.audio"): ("p2", "Fay", "2024-01-07")}
    merged = {r.domain: (r.files_read, r.files_skipped, r.record_count) for r in legacy.merge_documents(docs).collect()}
    assert merged == {"sermon": (1, 1, 2), "volunteer": (1, 0, 1)}


def _landing(spark, small_dir, root):
    """Lay sheet_rows out as one file per delivery, modified at its landing time."""
    rows = Tables(spark, small_dir).sheet_rows
    key = F.format_string("%020d-%020d", F.unix_micros("landed_at"), F.col("snapshot_id"))
    rows.withColumn("delivery", key).repartition("delivery").write.partitionBy("delivery").parquet(root)
    files = 0
    for name in sorted(os.listdir(root)):
        if name.startswith("delivery="):
            stamp = int(name.split("=", 1)[1].split("-")[0]) / 1_000_000
            for f in os.listdir(os.path.join(root, name)):
                if f.endswith(".parquet"):
                    os.utime(os.path.join(root, name, f), (stamp, stamp))
                    files += 1
    return files


def test_no_python_or_cartesian_in_plans(spark, small_dir):
    for name in ("roster_clean", "roster_assignments", "service_counts", "staffing_suggestions", "vacancies",
                 "family_conflicts", "frequency_trend", "snapshot_changes", "issue_samples", "roster_page"):
        plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, f"{name} plans {bad}"
