"""Reference SQL (DuckDB) for the filter, lookup and report jobs, with their
default parameters."""

from rotaflow.operators.roster_sql import match_key, with_roster
from rotaflow.operators.stats_sql import MONTH_VACANCY_CTES

ROSTER_QUERY_SQL = with_roster("""
SELECT sheet_id, source_row, service_date, preacher_name, sermon_title FROM (
  SELECT c.sheet_id, c.source_row, c.service_date, coalesce(p.person_name, '') AS preacher_name, c.sermon_title,
         row_number() OVER (PARTITION BY c.sheet_id ORDER BY c.source_row) AS n
  FROM clean c LEFT JOIN asg p ON p.sheet_id = c.sheet_id AND p.source_row = c.source_row AND p.slot = 'preacher')
WHERE n <= 100""")

RECORDS_BY_DATE_SQL = with_roster("""
SELECT 'sermon' AS domain, sheet_id, source_row, service_date FROM sermons
WHERE starts_with(strftime(service_date, '%Y-%m-%d'), '2025-03')""")

DATE_RANGE_RECORDS_SQL = with_roster("""
SELECT 'sermon' AS domain, sheet_id, source_row, service_date FROM clean
WHERE service_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
UNION ALL
SELECT 'volunteer', sheet_id, source_row, service_date FROM clean
WHERE service_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'""")

SERMONS_BY_PREACHER_SQL = with_roster("""
SELECT sheet_id, source_row, service_date, preacher_name, title AS sermon_title FROM sermons
WHERE preacher_name <> '' AND contains(lower(preacher_name), 'a')""")

ROSTER_PAGE_SQL = with_roster("""
SELECT sheet_id, source_row, service_date, (SELECT count(*) FROM clean) AS total
FROM clean ORDER BY sheet_id, source_row LIMIT 100""")

BUSIEST = """(SELECT arg_min(person_id, (-n, person_id)) FROM
  (SELECT person_id, count(*) AS n FROM asg WHERE in_all GROUP BY person_id))"""

PERSON_RECORDS_SQL = with_roster(f"""
SELECT sheet_id, source_row, slot, service_date, role, person_id, person_name FROM asg
WHERE in_all AND person_id = {BUSIEST}""")

PERSON_PROFILE_SQL = with_roster(f"""
SELECT sheet_id, any_value(person_id) AS person_id, sum(n) AS total, max(last_date) AS last_date,
       list(role ORDER BY n DESC, role) AS roles
FROM (SELECT sheet_id, person_id, role, count(*) AS n, max(service_date) AS last_date FROM svc
      WHERE person_id = {BUSIEST} GROUP BY ALL)
GROUP BY sheet_id""")

WEEK_OVERVIEW_SQL = with_roster("""
SELECT s.sheet_id, DATE '2025-06-29' AS target_date, f.source_row, f.title AS sermon_title, f.preacher_name
FROM current_exports s
LEFT JOIN (SELECT sheet_id, min(source_row) AS source_row, arg_min(title, source_row) AS title,
                  arg_min(preacher_name, source_row) AS preacher_name
           FROM sermons WHERE service_date = DATE '2025-06-29' GROUP BY sheet_id) f ON f.sheet_id = s.sheet_id""")

MONTH_PLANNING_REPORT_SQL = with_roster("""
SELECT s.sheet_id, s.services, coalesce(g.services_with_gaps, 0) AS services_with_gaps, coalesce(g.total_gaps, 0) AS total_gaps,
       coalesce(f.n, 0) AS family_conflicts, coalesce(u.n, 0) AS unavailable
FROM svcs s
LEFT JOIN (SELECT sheet_id, count(*) AS services_with_gaps, CAST(sum(len(vacant_roles)) AS BIGINT) AS total_gaps
           FROM vac GROUP BY sheet_id) g ON g.sheet_id = s.sheet_id
LEFT JOIN (SELECT sheet_id, count(*) AS n FROM (
             SELECT a.sheet_id, a.service_date, m.family FROM asg a JOIN meta_p m ON m.person_id = a.person_id
             WHERE a.in_core AND a.service_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31' AND m.family <> ''
             GROUP BY ALL HAVING count(DISTINCT a.person_id) >= 2) GROUP BY sheet_id) f ON f.sheet_id = s.sheet_id
LEFT JOIN (SELECT a.sheet_id, count(*) AS n FROM asg a JOIN meta_p m ON m.person_id = a.person_id
           WHERE a.in_core AND a.service_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
             AND m.d_start IS NOT NULL AND m.d_end IS NOT NULL AND a.service_date BETWEEN m.d_start AND m.d_end
           GROUP BY a.sheet_id) u ON u.sheet_id = s.sheet_id""", extra=MONTH_VACANCY_CTES)

DOMAIN_METADATA_SQL = with_roster("""
SELECT sheet_id, d.domain, '1.0' AS version,
       count(*) FILTER (WHERE d.domain <> 'worship' OR service_date_text <> '') AS record_count,
       min(service_date) FILTER (WHERE d.domain <> 'worship' OR service_date_text <> '') AS first_date,
       max(service_date) FILTER (WHERE d.domain <> 'worship' OR service_date_text <> '') AS last_date
FROM clean CROSS JOIN (VALUES ('sermon'), ('volunteer'), ('worship')) d(domain)
GROUP BY sheet_id, d.domain""")

SERMON_DOMAIN_SQL = with_roster(r"""
SELECT sheet_id, source_row, service_date, service_week, service_slot,
       {'title': title, 'series': series, 'scripture': scripture, 'catechism': catechism} AS sermon,
       {'id': preacher_id, 'name': preacher_name} AS preacher, {'id': reading_id, 'name': reading_name} AS reading,
       CASE WHEN len(songs) = 1
            THEN list_transform(string_split(songs[1], '，'), lambda s: regexp_replace(s, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
            ELSE songs END AS songs
FROM sermons""")


def _member(alias: str, role: str | None) -> str:
    name = f"coalesce(d_{alias}.display_name, {alias}.person_name)"
    fields = f"'id': {alias}.person_id, 'name': {name}" + (f", 'role': '{role}'" if role else "")
    return f"CASE WHEN {alias}.person_id IS NOT NULL THEN {{{fields}}} END"


def _slot_join(alias: str, slot: str) -> str:
    return (f"LEFT JOIN asg {alias} ON {alias}.sheet_id = c.sheet_id AND {alias}.source_row = c.source_row "
            f"AND {alias}.slot = '{slot}' "
            f"LEFT JOIN alias_dim d_{alias} ON d_{alias}.match_key = {match_key(alias + '.person_name')}")


WORSHIP_DOMAIN_SQL = with_roster(
    "SELECT c.sheet_id, c.source_row, c.service_date_text AS date, "
    f"list_filter([{_member('l', 'lead')}, {_member('t1', 'vocalist')}, {_member('t2', 'vocalist')}], "
    "lambda m: m IS NOT NULL) AS worship_team, "
    f"{_member('p', None)} AS pianist, c.songs "
    "FROM clean c "
    + " ".join(_slot_join(a, s) for a, s in (("l", "worship_lead"), ("t1", "worship_team_1"),
                                             ("t2", "worship_team_2"), ("p", "pianist")))
    + " WHERE c.service_date_text <> ''")

LEGACY_DOMAIN_MERGE_SQL = r"""
WITH d AS (SELECT *, json_valid(body) AS ok FROM legacy_docs),
recs AS (
  SELECT sheet_id, domain,
         unnest(CASE WHEN json_type(body, '$.sermons') = 'ARRAY' THEN json_extract(body, '$.sermons[*]')
                     WHEN json_type(body, '$.volunteers') = 'ARRAY' THEN json_extract(body, '$.volunteers[*]')
                     ELSE [] END) AS r
  FROM d WHERE ok),
dated AS (
  SELECT sheet_id, domain,
         try_cast(nullif(regexp_replace(coalesce(json_extract_string(r, '$.service_date'), ''),
                                        '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS DATE) AS d
  FROM recs)
SELECT f.sheet_id, f.domain, f.files_read, f.files_skipped, coalesce(c.record_count, 0) AS record_count,
       c.first_date, c.last_date, f.years
FROM (SELECT sheet_id, domain, count(*) FILTER (WHERE ok) AS files_read, count(*) FILTER (WHERE NOT ok) AS files_skipped,
             coalesce(list_sort(list(DISTINCT year) FILTER (WHERE ok)), []) AS years
      FROM d GROUP BY sheet_id, domain) f
LEFT JOIN (SELECT sheet_id, domain, count(*) AS record_count, min(d) AS first_date, max(d) AS last_date
           FROM dated GROUP BY sheet_id, domain) c ON c.sheet_id = f.sheet_id AND c.domain = f.domain"""
