"""Reference SQL (DuckDB) for the scheduling jobs, with their default parameters
(as of 2025-06-25, month 2025-03)."""

from rotaflow.operators.roster_sql import with_roster

MONTH = "BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'"

NEXT_WEEK_ROSTER_SQL = with_roster("""
SELECT a.sheet_id, a.source_row, a.slot, a.role, a.service_date, a.person_id, a.person_name,
       NOT coalesce(m.d_start IS NOT NULL AND m.d_end IS NOT NULL AND DATE '2025-06-25' BETWEEN m.d_start AND m.d_end, false)
         AS is_available,
       coalesce(m.family, '') AS family_group
FROM asg a LEFT JOIN meta_p m ON m.person_id = a.person_id
WHERE a.in_core AND a.service_date = DATE '2025-06-29'""")

FAMILY_CONFLICTS_SQL = with_roster(f"""
SELECT * FROM (
  SELECT a.sheet_id, a.service_date, m.family AS family_group, list_sort(list(DISTINCT a.person_id)) AS members,
         count(*) AS assignments, 'warning' AS severity
  FROM asg a JOIN meta_p m ON m.person_id = a.person_id
  WHERE a.in_core AND a.service_date {MONTH} AND m.family <> ''
  GROUP BY a.sheet_id, a.service_date, m.family)
WHERE len(members) >= 2""")

UNAVAILABILITY_CONFLICTS_SQL = with_roster(f"""
SELECT a.sheet_id, a.source_row, a.slot, a.service_date, a.person_id, m.reason, 'error' AS severity
FROM asg a JOIN meta_p m ON m.person_id = a.person_id
WHERE a.in_core AND a.service_date {MONTH} AND m.d_start IS NOT NULL AND m.d_end IS NOT NULL
  AND a.service_date BETWEEN m.d_start AND m.d_end""")

CONFLICT_REPORT_SQL = with_roster(f"""
SELECT sheet_id, service_date, 'family_conflict' AS type, 'warning' AS severity, members AS people FROM (
  SELECT a.sheet_id, a.service_date, m.family, list_sort(list(DISTINCT a.person_id)) AS members
  FROM asg a JOIN meta_p m ON m.person_id = a.person_id
  WHERE a.in_core AND a.service_date {MONTH} AND m.family <> '' GROUP BY ALL) WHERE len(members) >= 2
UNION ALL
SELECT a.sheet_id, a.service_date, 'unavailable', 'error', [a.person_id]
FROM asg a JOIN meta_p m ON m.person_id = a.person_id
WHERE a.in_core AND a.service_date {MONTH} AND m.d_start IS NOT NULL AND m.d_end IS NOT NULL
  AND a.service_date BETWEEN m.d_start AND m.d_end""")

STAFFING_SUGGESTIONS_SQL = with_roster("""
SELECT request_id, CAST(rk AS INTEGER) AS rank, person_id, person_name, CAST(score AS INTEGER) AS score, is_available
FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, slots DESC, first_seen, person_id) AS rk
  FROM (
    SELECT q.request_id, v.person_id, v.person_name, v.slots, v.first_seen,
           NOT inside AS is_available,
           50 + CASE WHEN inside THEN -100 ELSE 10 END
              + CASE WHEN coalesce(m.family, '') <> '' THEN CASE WHEN fam_serving THEN -30 ELSE 10 END ELSE 0 END
              + CASE WHEN v.dates < 5 THEN 20 WHEN v.dates < 10 THEN 10 ELSE -10 END
              + CASE WHEN v.last_date IS NULL THEN 0 WHEN q.d - v.last_date < 7 THEN -20
                     WHEN q.d - v.last_date < 14 THEN -10 ELSE 10 END
              + CASE WHEN contains(coalesce(m.notes, ''), q.role) OR contains(coalesce(m.notes, ''), '优先') THEN 15 ELSE 0 END
              + CASE WHEN serving THEN -30 ELSE 0 END AS score
    FROM (SELECT request_id, sheet_id, service_date AS d, role FROM staffing_requests) q
    JOIN vstats v ON v.sheet_id = q.sheet_id
    LEFT JOIN meta_p m ON m.person_id = v.person_id,
    LATERAL (SELECT coalesce(m.d_start IS NOT NULL AND m.d_end IS NOT NULL AND q.d BETWEEN m.d_start AND m.d_end, false)
               AS inside,
             EXISTS (SELECT 1 FROM asg a WHERE a.in_core AND a.sheet_id = q.sheet_id AND a.person_id = v.person_id
                     AND a.service_date BETWEEN q.d - 6 AND q.d) AS serving,
             EXISTS (SELECT 1 FROM asg a JOIN meta_p f ON f.person_id = a.person_id
                     WHERE a.in_core AND a.sheet_id = q.sheet_id AND f.family = m.family AND coalesce(m.family, '') <> ''
                     AND a.service_date BETWEEN q.d - 6 AND q.d) AS fam_serving) x)
  WHERE score > 0)
WHERE rk <= 5""", extra="""
vstats AS (SELECT sheet_id, person_id, arg_min(person_name, source_row * 100 + slot_order) AS person_name, count(*) AS slots,
                  count(DISTINCT service_date) AS dates, max(service_date) AS last_date, min(source_row) AS first_seen
           FROM asg WHERE in_core GROUP BY sheet_id, person_id)""")
