"""Reference SQL (DuckDB) for the history and planning jobs, with their
default parameters (as of 2025-06-25, year 2025)."""

from rotaflow.operators.roster_sql import with_roster

AS_OF = "DATE '2025-06-25'"

FREQUENCY_TREND_SQL = with_roster("""
SELECT sheet_id, person_id, total, active_months, mean_per_month, recent_mean,
       CASE WHEN recent_mean > 1.2 * mean_per_month THEN 'increasing'
            WHEN recent_mean < 0.8 * mean_per_month THEN 'decreasing' ELSE 'stable' END AS trend,
       CASE WHEN mean_per_month > 3 THEN 'high' WHEN mean_per_month > 1.5 THEN 'medium' ELSE 'low' END AS load,
       roles
FROM (
  SELECT m.sheet_id, m.person_id, sum(m.n) AS total, count(*) AS active_months, sum(m.n) / count(*) AS mean_per_month,
         avg(m.n) FILTER (WHERE m.rk <= 3) AS recent_mean, any_value(r.roles) AS roles
  FROM (SELECT *, row_number() OVER (PARTITION BY sheet_id, person_id ORDER BY month DESC) AS rk
        FROM (SELECT sheet_id, person_id, date_trunc('month', service_date) AS month, count(*) AS n FROM svc GROUP BY ALL)) m
  JOIN (SELECT sheet_id, person_id, coalesce(list_sort(list(DISTINCT role) FILTER (WHERE role IS NOT NULL)), []) AS roles FROM svc GROUP BY ALL) r
    ON r.sheet_id = m.sheet_id AND r.person_id = m.person_id
  GROUP BY m.sheet_id, m.person_id)""")

TEAM_ROTATION_SQL = with_roster("""
SELECT s.sheet_id, r.role, coalesce(c.people, 0) AS people, coalesce(c.people, 0) >= 3 AS good
FROM current_exports s
CROSS JOIN (VALUES ('worship_lead'), ('audio'), ('video'), ('pianist')) r(role)
LEFT JOIN (SELECT sheet_id, role, count(DISTINCT person_id) AS people FROM asg GROUP BY ALL) c
  ON c.sheet_id = s.sheet_id AND c.role = r.role""")

MONTHLY_PARTICIPATION_SQL = with_roster("""
SELECT sheet_id, CAST(date_trunc('month', service_date) AS DATE) AS month, count(DISTINCT person_name) AS people,
       count(*) AS slots, count(*) / count(DISTINCT person_name) AS per_person
FROM svc GROUP BY ALL""")

PREACHER_FREQUENCY_SQL = with_roster("""
SELECT sheet_id, preacher_name, sermons, sermons / months AS mean_per_month, series, scriptures,
       sermons = max(sermons) OVER (PARTITION BY sheet_id) AS is_top
FROM (
  SELECT sheet_id, preacher_name, count(*) AS sermons, count(DISTINCT date_trunc('month', service_date)) AS months,
         coalesce(list_sort(list(DISTINCT series) FILTER (WHERE series <> ''))[1:3], []) AS series,
         coalesce(list_sort(list(DISTINCT scripture) FILTER (WHERE scripture <> ''))[1:5], []) AS scriptures
  FROM sermons WHERE preacher_name <> '' AND service_date IS NOT NULL GROUP BY ALL)""")

SERIES_PROGRESSION_SQL = with_roster("""
SELECT sheet_id, series, min(service_date) AS start_date, max(service_date) AS end_date, count(*) AS sermons,
       coalesce(list_sort(list(DISTINCT preacher_name) FILTER (WHERE preacher_name <> '')), []) AS preachers,
       coalesce(list_sort(list(DISTINCT scripture) FILTER (WHERE scripture <> ''))[1:3], []) AS scriptures,
       series = '未分类' AS ongoing
FROM (SELECT * REPLACE (CASE WHEN series = '' THEN '未分类' ELSE series END AS series)
      FROM sermons WHERE service_date IS NOT NULL)
GROUP BY sheet_id, series""")

ROLE_PARTICIPATION_SQL = with_roster("""
SELECT r.sheet_id, r.role, r.slots, r.people, r.busiest / r.slots AS concentration,
       list({'person_id': p.person_id, 'count': p.count, 'share': p.count / r.slots} ORDER BY p.count DESC, p.person_id)
         FILTER (WHERE p.rk <= 3) AS top,
       r.people >= 3 AS good
FROM (SELECT sheet_id, role, sum(count) AS slots, count(*) AS people, max(count) AS busiest FROM pp GROUP BY ALL) r
JOIN (SELECT *, row_number() OVER (PARTITION BY sheet_id, role ORDER BY count DESC, person_id) AS rk FROM pp) p
  ON p.sheet_id = r.sheet_id AND p.role IS NOT DISTINCT FROM r.role
GROUP BY r.sheet_id, r.role, r.slots, r.people, r.busiest""",
                                     extra="pp AS (SELECT sheet_id, role, person_id, count(*) AS count FROM svc GROUP BY ALL)")

MULTI_ROLE_PEOPLE_SQL = with_roster("""
SELECT sheet_id, person_id, roles, CAST(3 * len(roles) AS INTEGER) AS score
FROM (SELECT sheet_id, person_id, coalesce(list_sort(list(DISTINCT role) FILTER (WHERE role IS NOT NULL)), []) AS roles FROM svc GROUP BY ALL)
WHERE len(roles) >= 2""")

WORKLOAD_DISTRIBUTION_SQL = with_roster("""
SELECT sheet_id, person_id, slots, band_low, band_high,
       CASE WHEN slots > band_high THEN 'over' WHEN slots < band_low THEN 'under' ELSE 'balanced' END AS status
FROM (SELECT *, CAST(greatest(1, floor(0.5 * avg(slots) OVER (PARTITION BY sheet_id))) AS BIGINT) AS band_low,
             CAST(floor(1.5 * avg(slots) OVER (PARTITION BY sheet_id)) AS BIGINT) AS band_high
      FROM (SELECT sheet_id, person_id, count(*) AS slots FROM svc GROUP BY ALL))""")

STATUS_SNAPSHOT_SQL = with_roster(f"""
SELECT sheet_id, person_id, max(service_date) AS last_date, count(*) AS total,
       count(*) FILTER (WHERE year(service_date) = year({AS_OF}) AND month(service_date) = month({AS_OF})) AS month_slots,
       count(*) FILTER (WHERE year(service_date) = year({AS_OF})) AS year_slots,
       CASE WHEN count(*) > 20 THEN 'high' WHEN count(*) > 10 THEN 'medium' ELSE 'low' END AS load
FROM svc GROUP BY ALL""")

SERVING_STREAKS_SQL = with_roster(f"""
SELECT sheet_id, person_id, sum(run) AS weeks, max(run) AS longest_streak, any_value(last_date) AS last_date,
       CAST(any_value({AS_OF} - last_date) AS INTEGER) AS days_since_last
FROM (
  SELECT sheet_id, person_id, island, count(*) AS run, any_value(last_date) AS last_date FROM (
    SELECT *, wn - row_number() OVER (PARTITION BY sheet_id, person_id ORDER BY wn) AS island FROM (
      SELECT DISTINCT w.sheet_id, w.person_id, w.wn, l.last_date FROM (
        SELECT sheet_id, person_id, (service_date - CAST(dayofweek(service_date) AS INTEGER) - DATE '1970-01-04') // 7 AS wn
        FROM svc) w
      JOIN (SELECT sheet_id, person_id, max(service_date) AS last_date FROM svc GROUP BY ALL) l
        ON l.sheet_id = w.sheet_id AND l.person_id = w.person_id))
  GROUP BY ALL)
GROUP BY sheet_id, person_id""")

LOAD_DISPERSION_SQL = with_roster("""
SELECT p.sheet_id, p.scope, count(*) AS people, avg(p.slots) AS mean, stddev_pop(p.slots) AS stddev, any_value(m.months) AS months,
       count(*) FILTER (WHERE p.slots / m.months > 2) AS heavy, count(*) FILTER (WHERE p.slots / m.months < 1) AS light
FROM (SELECT sheet_id, scope, person_id, count(*) AS slots
      FROM (SELECT sheet_id, person_id, '' AS scope FROM y UNION ALL SELECT sheet_id, person_id, role FROM y)
      GROUP BY ALL) p
JOIN (SELECT sheet_id, count(DISTINCT date_trunc('month', service_date)) AS months FROM y GROUP BY ALL) m
  ON m.sheet_id = p.sheet_id
GROUP BY p.sheet_id, p.scope""", extra="y AS (SELECT * FROM svc WHERE year(service_date) = 2025)")

DOUBLE_BOOKINGS_SQL = with_roster("""
SELECT * FROM (SELECT sheet_id, service_date, person_id, coalesce(list_sort(list(DISTINCT role) FILTER (WHERE role IS NOT NULL)), []) AS roles, count(*) AS slots
               FROM svc GROUP BY ALL) WHERE len(roles) >= 2""")

SCRIPTURE_BOOKS_SQL = with_roster(r"""
SELECT sheet_id, regexp_replace(regexp_extract(scripture, '^(?s)(.[^0-9]*)', 1), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS book,
       count(*) AS sermons
FROM sermons WHERE scripture <> '' GROUP BY ALL""")

STAFFING_NEEDS_SQL = with_roster("""
SELECT sheet_id, role, people, least(100.0, 100.0 * people / 13) AS coverage, CAST(greatest(13 - people, 0) AS BIGINT) AS deficit,
       CASE WHEN least(100.0, 100.0 * people / 13) < 80 THEN 'high'
            WHEN least(100.0, 100.0 * people / 13) < 95 THEN 'medium' ELSE 'low' END AS risk
FROM (SELECT sheet_id, role, count(DISTINCT person_id) AS people FROM svc GROUP BY ALL)""")

PREACHER_ROTATION_SQL = with_roster("""
SELECT a.sheet_id, t.name AS top_preacher, coalesce(t.n / a.total, 0.0) AS share,
       CASE WHEN coalesce(t.n / a.total, 0.0) > 0.7 THEN 'high' ELSE 'medium' END AS level
FROM (SELECT sheet_id, count(*) AS total FROM sermons GROUP BY ALL) a
LEFT JOIN (SELECT sheet_id, arg_min(preacher_name, (-n, preacher_name)) AS name, max(n) AS n
           FROM (SELECT sheet_id, preacher_name, count(*) AS n FROM sermons WHERE preacher_name <> '' GROUP BY ALL)
           GROUP BY sheet_id) t ON t.sheet_id = a.sheet_id""")

CANONICAL_SERVICE_COUNTS_SQL = with_roster("""
SELECT s.sheet_id, coalesce(p.display_name, s.person_name) AS name, count(*) AS count, coalesce(list_sort(list(DISTINCT s.role) FILTER (WHERE s.role IS NOT NULL)), []) AS roles,
       min(s.service_date) AS first_date, max(s.service_date) AS last_date
FROM svc s LEFT JOIN persons p ON p.person_id = s.person_id
WHERE coalesce(s.role, '') NOT IN ('friday_meal', 'prayer_lead') GROUP BY ALL""")

RECENT_ROLE_MIX_SQL = with_roster(f"""
SELECT sheet_id, person_id, coalesce(map_from_entries(list((role, n)) FILTER (WHERE role IS NOT NULL)), MAP {{}}) AS roles,
       CASE WHEN count(*) FILTER (WHERE role IS NOT NULL) = 1 THEN 'fixed' ELSE 'rotating' END AS pattern
FROM (SELECT sheet_id, person_id, role, count(*) AS n FROM svc
      WHERE service_date BETWEEN {AS_OF} - INTERVAL 28 DAY AND {AS_OF} GROUP BY ALL)
GROUP BY sheet_id, person_id""")

UNPLANNED_SUNDAYS_SQL = with_roster("""
SELECT s.sheet_id, CAST(d.sunday AS DATE) AS sunday, CAST(CAST(d.sunday AS DATE) - DATE '2025-06-25' AS INTEGER) AS days_left,
       CASE WHEN CAST(d.sunday AS DATE) - DATE '2025-06-25' <= 7 THEN 'critical' ELSE 'medium' END AS level
FROM current_exports s
CROSS JOIN (VALUES (DATE '2025-06-29'), (DATE '2025-07-06'), (DATE '2025-07-13'), (DATE '2025-07-20')) d(sunday)
WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.sheet_id = s.sheet_id AND c.service_date = d.sunday)""")

WEEK_READINESS_SQL = with_roster("""
SELECT s.sheet_id, DATE '2025-06-22' AS sunday, f.source_row IS NOT NULL AS has_record,
       CAST(coalesce(n.filled, 0) AS INTEGER) AS filled, CAST(8 - coalesce(n.filled, 0) AS INTEGER) AS vacant,
       100.0 * coalesce(n.filled, 0) / 8 AS readiness
FROM current_exports s
LEFT JOIN (SELECT sheet_id, min(source_row) AS source_row FROM clean WHERE service_date = DATE '2025-06-22' GROUP BY ALL) f
  ON f.sheet_id = s.sheet_id
LEFT JOIN (SELECT a.sheet_id, count(DISTINCT a.slot) AS filled FROM asg a
           JOIN (SELECT sheet_id, min(source_row) AS source_row FROM clean WHERE service_date = DATE '2025-06-22' GROUP BY ALL) f2
             ON f2.sheet_id = a.sheet_id AND f2.source_row = a.source_row
           WHERE a.slot IN ('worship_lead', 'pianist', 'audio', 'video', 'propresenter_play', 'propresenter_update', 'video_editor')
           GROUP BY a.sheet_id) n ON n.sheet_id = s.sheet_id""")

ACTIVE_SERIES_SQL = with_roster("""
SELECT sheet_id, arg_min(series, (first_row, series)) AS series, CAST(arg_min(done, (first_row, series)) AS BIGINT) AS done,
       CAST(greatest(45 - arg_min(done, (first_row, series)), 0) AS BIGINT) AS remaining,
       100.0 * arg_min(done, (first_row, series)) / 45 AS percent
FROM (SELECT sheet_id, series, max(service_date) AS last, min(source_row) AS first_row,
             count(*) FILTER (WHERE service_date <= DATE '2025-06-25') AS done
      FROM sermons WHERE series <> '' AND service_date IS NOT NULL GROUP BY ALL)
WHERE last > DATE '2025-06-25' - INTERVAL 30 DAY GROUP BY sheet_id""")

UPCOMING_SERVICES_SQL = with_roster("""
SELECT s.sheet_id, d.sunday,
       CASE WHEN coalesce(f.sermon, false) AND coalesce(f.volunteers, false) THEN 'full'
            WHEN coalesce(f.sermon, false) THEN 'partial' ELSE 'none' END AS status
FROM current_exports s
CROSS JOIN (SELECT CAST(unnest(generate_series(DATE '2025-06-29', DATE '2025-09-14', INTERVAL 7 DAY)) AS DATE) AS sunday) d
LEFT JOIN (
  SELECT c.sheet_id, c.service_date AS sunday,
         bool_or(c.sermon_title <> '' OR coalesce(r.preachers, 0) > 0) AS sermon,
         bool_or(coalesce(r.volunteers, 0) > 0) AS volunteers
  FROM clean c LEFT JOIN (SELECT sheet_id, source_row, count(*) FILTER (WHERE slot = 'preacher') AS preachers,
                                 count(*) FILTER (WHERE in_all) AS volunteers FROM asg GROUP BY ALL) r
    ON r.sheet_id = c.sheet_id AND r.source_row = c.source_row
  GROUP BY ALL) f ON f.sheet_id = s.sheet_id AND f.sunday = d.sunday""")

PERSON_HISTORY_SQL = with_roster("""
SELECT m.sheet_id, m.source_row, max(m.service_date) AS service_date,
       any_value(o.roles) AS roles, CAST(count(*) AS INTEGER) AS role_count
FROM m JOIN (SELECT sheet_id, source_row, list(role ORDER BY o, role) AS roles
             FROM (SELECT sheet_id, source_row, role, min(slot_order) AS o FROM m GROUP BY ALL) GROUP BY ALL) o
  ON o.sheet_id = m.sheet_id AND o.source_row = m.source_row
GROUP BY m.sheet_id, m.source_row""",
                                 extra="m AS (SELECT * FROM asg WHERE in_core AND (contains(lower(person_id), 'an') "
                                       "OR contains(lower(person_name), 'an')))")
