"""Reference SQL (DuckDB) for validation, change detection and refresh health."""

from rotaflow.operators.roster_sql import ROSTER_CTES, with_roster

ISSUES_CTE = r"""
issues AS (
  SELECT sheet_id, source_row AS row_number, 'error' AS severity, 'service_date' AS field, 'required' AS rule,
         service_date_text AS value, 'service_date is required' AS message
  FROM clean WHERE service_date_text = ''
  UNION ALL
  SELECT sheet_id, source_row, 'error', 'service_date', 'date', service_date_text,
         CASE WHEN regexp_matches(service_date_text, '^\d{4}-\d{2}-\d{2}$') THEN 'impossible date'
              ELSE 'impossible date (not in yyyy-MM-dd form)' END
  FROM clean WHERE service_date_text <> '' AND service_date IS NULL
  UNION ALL
  SELECT sheet_id, source_row, 'warning', 'service_date', 'duplicate', service_date_text, 'duplicate service (date, slot)'
  FROM (SELECT *, count(*) OVER (PARTITION BY sheet_id, service_date_text, service_slot) AS n FROM clean) WHERE n > 1)"""

ROSTER_ISSUES_SQL = with_roster("SELECT * FROM issues", extra=ISSUES_CTE)

VALIDATION_SUMMARY_SQL = with_roster("""
SELECT t.sheet_id, t.total_rows, t.total_rows - coalesce(i.err_rows, 0) AS valid_rows, coalesce(i.error_rows, 0) AS error_rows,
       coalesce(i.warning_rows, 0) AS warning_rows, coalesce(i.dup_rows, 0) AS duplicate_rows,
       coalesce(i.error_rows, 0) = 0 AS passed
FROM (SELECT e.sheet_id, count(c.sheet_id) AS total_rows FROM current_exports e LEFT JOIN clean c ON c.sheet_id = e.sheet_id GROUP BY e.sheet_id) t
LEFT JOIN (SELECT sheet_id, count(*) FILTER (WHERE severity = 'error') AS error_rows,
                  count(*) FILTER (WHERE severity = 'warning') AS warning_rows,
                  count(DISTINCT row_number) FILTER (WHERE severity = 'error') AS err_rows,
                  count(DISTINCT row_number) FILTER (WHERE rule = 'duplicate') AS dup_rows
           FROM issues GROUP BY sheet_id) i ON i.sheet_id = t.sheet_id""", extra=ISSUES_CTE)

ISSUE_SAMPLES_SQL = with_roster("""
SELECT sheet_id, field, CAST(n AS INTEGER) AS n, row_number, rule, severity, CAST(greatest(total - 10, 0) AS BIGINT) AS omitted
FROM (SELECT *, row_number() OVER (PARTITION BY sheet_id, field ORDER BY row_number, rule) AS n,
             count(*) OVER (PARTITION BY sheet_id, field) AS total FROM issues)
WHERE n <= 10""", extra=ISSUES_CTE)

SCHEMA_DRIFT_SQL = "WITH " + ROSTER_CTES + r"""
SELECT h.snapshot_id, h.sheet_id, CAST(coalesce(w.width, 0) AS INTEGER) AS total_columns,
       CAST(coalesce(w.mapped, 0) AS INTEGER) AS mapped_columns, CAST(len(coalesce(n.nh, [])) AS INTEGER) AS unmapped_columns,
       coalesce(n.nh, []) AS new_headers, len(coalesce(n.nh, [])) > 0 AS strict_invalid
FROM hdr h
LEFT JOIN (SELECT c.snapshot_id, count(*) AS width,
                  count(*) FILTER (WHERE c.header IN (SELECT source_header FROM header_map)) AS mapped
           FROM cols c GROUP BY c.snapshot_id) w ON w.snapshot_id = h.snapshot_id
LEFT JOIN (SELECT snapshot_id, list(header ORDER BY pos) AS nh FROM (
             SELECT snapshot_id, header, min(i) AS pos FROM cols
             WHERE header NOT IN (SELECT source_header FROM header_map)
               AND NOT regexp_matches(header, '^Column\d+$') AND NOT starts_with(header, 'Unnamed') AND header <> ''
             GROUP BY ALL) GROUP BY snapshot_id) n ON n.snapshot_id = h.snapshot_id"""

# Exports compared by content: per data row, its sorted (header, value) pairs, in row order.
EXPORT_CONTENT_CTES = ROSTER_CTES + """,
all_data AS (
  SELECT d.snapshot_id, d.row_no, d.cells, h.hr FROM rows_d d JOIN hdr h ON h.snapshot_id = d.snapshot_id
  WHERE d.row_no > h.hr),
row_pairs AS (
  SELECT a.snapshot_id, a.row_no, list_sort(list(c.header || chr(1) || coalesce(a.cells[c.i], ''))) AS pairs
  FROM all_data a JOIN cols c ON c.snapshot_id = a.snapshot_id GROUP BY a.snapshot_id, a.row_no),
export_content AS (
  SELECT e.snapshot_id, e.sheet_id, e.exported_at,
         (SELECT count(*) FROM all_data a WHERE a.snapshot_id = e.snapshot_id) AS row_count,
         (SELECT list(p.pairs ORDER BY p.row_no) FROM row_pairs p WHERE p.snapshot_id = e.snapshot_id) AS body
  FROM exports e)"""

SNAPSHOT_CHANGES_SQL = "WITH " + EXPORT_CONTENT_CTES + """
SELECT snapshot_id, sheet_id, previous_snapshot_id,
       CASE WHEN previous_snapshot_id IS NULL THEN 'first_run'
            WHEN prev_count = row_count AND prev_body IS NOT DISTINCT FROM body THEN 'no_change'
            WHEN row_count > prev_count THEN 'rows_added' WHEN row_count < prev_count THEN 'rows_removed'
            ELSE 'rows_modified' END AS change,
       row_count, coalesce(row_count - prev_count, 0) AS row_delta
FROM (SELECT *, lag(snapshot_id) OVER w AS previous_snapshot_id, lag(body) OVER w AS prev_body,
             lag(row_count) OVER w AS prev_count
      FROM export_content WINDOW w AS (PARTITION BY sheet_id ORDER BY exported_at, snapshot_id))"""

LANDING_AUDIT_SQL = """
WITH ex AS (
  SELECT snapshot_id, any_value(sheet_id) AS sheet_id, max(exported_at) AS exported_at, min(landed_at) AS landed_at,
         max(floor((epoch_us(landed_at) - epoch_us(exported_at)) / 1000000)) AS lag,
         count(*) > count(DISTINCT row_no) AS duplicated
  FROM sheet_rows GROUP BY snapshot_id)
SELECT sheet_id, count(*) AS exports, count(*) FILTER (WHERE duplicated) AS duplicate_deliveries,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM ex o WHERE o.sheet_id = ex.sheet_id AND o.landed_at < ex.landed_at
                                      AND o.exported_at > ex.exported_at)) AS late_exports,
       arg_max(snapshot_id, (exported_at, snapshot_id)) AS current_snapshot_id, CAST(max(lag) AS BIGINT) AS max_lag_seconds
FROM ex GROUP BY sheet_id"""

RUN_STATUS_SQL = """
WITH resets AS (SELECT sheet_id, max((run_ts, run_id)) AS reset_at FROM run_log WHERE reason = 'reset' GROUP BY sheet_id),
counted AS (
  SELECT r.* FROM run_log r LEFT JOIN resets s ON s.sheet_id = r.sheet_id
  WHERE r.reason <> 'reset' AND (s.reset_at IS NULL OR (r.run_ts, r.run_id) > s.reset_at)),
agg AS (
  SELECT sheet_id, count(*) AS run_count, max(run_ts) AS last_run_ts,
         arg_max_null(run_ts, (run_ts, run_id)) FILTER (WHERE success) AS last_success_ts,
         arg_max_null(hash, (run_ts, run_id)) FILTER (WHERE success) AS last_hash,
         arg_max_null(row_count, (run_ts, run_id)) FILTER (WHERE success) AS last_row_count,
         count(*) FILTER (WHERE success = false) AS failures
  FROM counted GROUP BY sheet_id)
SELECT s.sheet_id, coalesce(a.run_count, 0) AS run_count, a.last_run_ts, a.last_success_ts, a.last_hash, a.last_row_count,
       coalesce(a.failures, 0) AS failures, coalesce(a.last_row_count > 0, false) AS healthy
FROM (SELECT DISTINCT sheet_id FROM run_log) s LEFT JOIN agg a ON a.sheet_id = s.sheet_id"""

ROLE_WHITELIST_CHECK_SQL = with_roster("""
SELECT sheet_id, source_row, slot, role, person_id FROM asg
WHERE coalesce(role, '') NOT IN ('worship_lead', 'worship_team', 'pianist', 'audio', 'video', 'propresenter_play', 'propresenter_update')""")

SHEET_CELLS_SQL = "WITH " + ROSTER_CTES + """
SELECT d.snapshot_id, d.sheet_id, d.row_no, CAST(d.row_no - h.hr AS INTEGER) AS data_row, CAST(c.i AS INTEGER) AS col_no,
       c.header, c.department, coalesce(d.cells[c.i], '') AS value
FROM rows_d d JOIN hdr h ON h.snapshot_id = d.snapshot_id JOIN cols c ON c.snapshot_id = d.snapshot_id
WHERE d.row_no > h.hr"""
