"""Reference SQL (DuckDB) for the statistics jobs, with their default parameters.

Each constant is a complete statement over the source tables stating what
the job of the same name in ``rotaflow.operators.stats`` returns; tests
compare the two.
"""

from rotaflow.operators.roster_sql import with_roster

SERVICE_COUNTS_SQL = with_roster("""
SELECT sheet_id, person_name, count(*) AS count FROM asg WHERE in_all GROUP BY sheet_id, person_name""")

DATASET_STATS_SQL = with_roster("""
SELECT ce.sheet_id, count(c.sheet_id) AS rows, min(c.service_date) AS first_date, max(c.service_date) AS last_date,
       coalesce(any_value(p.preachers), 0) AS preachers, coalesce(any_value(p.worship_leaders), 0) AS worship_leaders,
       any_value(ce.exported_at) AS exported_at
FROM current_exports ce
LEFT JOIN clean c ON c.sheet_id = ce.sheet_id
LEFT JOIN (SELECT sheet_id,
                  count(DISTINCT person_id) FILTER (WHERE slot = 'preacher') AS preachers,
                  count(DISTINCT person_id) FILTER (WHERE slot = 'worship_lead') AS worship_leaders
           FROM asg WHERE person_id <> '' GROUP BY sheet_id) p ON p.sheet_id = ce.sheet_id
GROUP BY ce.sheet_id""")

SERIES_SUMMARY_SQL = with_roster("""
SELECT sheet_id, CASE WHEN series = '' THEN '未分类' ELSE series END AS series, count(*) AS sermons,
       min(service_date) AS first_date, max(service_date) AS last_date,
       coalesce(list_sort(list_distinct(list(preacher_name) FILTER (WHERE preacher_name <> ''))), []) AS preachers,
       list(title ORDER BY service_date NULLS LAST, source_row) AS titles
FROM sermons GROUP BY 1, 2""")

PREACHER_STATS_SQL = with_roster("""
SELECT sheet_id, preacher_id, arg_min(preacher_name, source_row) AS name, count(*) AS sermons,
       count(DISTINCT series) FILTER (WHERE series <> '') AS series_count,
       coalesce(list(scripture ORDER BY source_row) FILTER (WHERE scripture <> ''), []) AS scriptures,
       min(service_date) AS first_date, max(service_date) AS last_date
FROM sermons GROUP BY sheet_id, preacher_id""")

VOLUNTEER_STATS_SQL = with_roster("""
SELECT a.sheet_id, a.person_id, arg_min(a.person_name, a.source_row * 100 + a.slot_order) AS person_name,
       count(*) AS slots, count(DISTINCT a.service_date) AS dates, any_value(r.roles) AS roles,
       min(a.service_date) AS first_date, max(a.service_date) AS last_date, min(a.source_row) AS first_seen
FROM asg a
JOIN (SELECT sheet_id, person_id, coalesce(map_from_entries(list((role, n)) FILTER (WHERE role IS NOT NULL)), MAP {}) AS roles
      FROM (SELECT sheet_id, person_id, role, count(*) AS n FROM asg WHERE in_core GROUP BY ALL)
      GROUP BY sheet_id, person_id) r ON r.sheet_id = a.sheet_id AND r.person_id = a.person_id
WHERE a.in_core GROUP BY a.sheet_id, a.person_id""")

CORE_ROLE_LIST = "['worship_lead', 'worship_team', 'pianist', 'audio', 'video', 'propresenter_play', 'propresenter_update']"

MONTH_VACANCY_CTES = f"""
month AS (SELECT * FROM clean WHERE service_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'),
svcs AS (SELECT sheet_id, count(*) AS services FROM month GROUP BY sheet_id),
vac AS (
  SELECT * FROM (
    SELECT m.sheet_id, m.source_row, m.service_date,
           list_filter({CORE_ROLE_LIST}, lambda r: NOT list_contains(coalesce(f.filled, []), r)) AS vacant_roles
    FROM month m
    LEFT JOIN (SELECT sheet_id, source_row, list(DISTINCT role) AS filled FROM asg GROUP BY ALL) f
      ON f.sheet_id = m.sheet_id AND f.source_row = m.source_row)
  WHERE len(vacant_roles) > 0)"""

VACANCIES_SQL = with_roster("""
SELECT sheet_id, source_row, service_date, vacant_roles, CAST(len(vacant_roles) AS INTEGER) AS gaps,
       CASE WHEN len(vacant_roles) >= 3 THEN 'high' WHEN len(vacant_roles) = 2 THEN 'medium' ELSE 'low' END AS urgency
FROM vac""", extra=MONTH_VACANCY_CTES)

VACANCY_SUMMARY_SQL = with_roster("""
SELECT x.sheet_id, x.role, x.gaps, s.services, coalesce(g.services_with_gaps, 0) AS services_with_gaps
FROM (
  SELECT v.sheet_id, r AS role, count(*) AS gaps FROM vac v, unnest(v.vacant_roles) AS t(r) GROUP BY ALL
  UNION ALL
  SELECT s.sheet_id, '' AS role, CAST(coalesce(sum(len(v.vacant_roles)), 0) AS BIGINT) AS gaps
  FROM svcs s LEFT JOIN vac v ON v.sheet_id = s.sheet_id GROUP BY s.sheet_id) x
JOIN svcs s ON s.sheet_id = x.sheet_id
LEFT JOIN (SELECT sheet_id, count(*) AS services_with_gaps FROM vac GROUP BY sheet_id) g ON g.sheet_id = x.sheet_id""",
                                  extra=MONTH_VACANCY_CTES)

DISTINCT_PEOPLE_EXACT_SQL = with_roster("""
SELECT sheet_id, CAST(year(service_date) AS INTEGER) AS year, CAST(count(DISTINCT person_id) AS DOUBLE) AS people_estimate
FROM svc GROUP BY ALL""")
