"""Reference SQL (DuckDB) for the identity and person-metadata jobs."""

from rotaflow.operators.roster_sql import blank_trim, clean_text, match_key, trim_ws, with_roster

ALIAS_STATS_SQL = with_roster("SELECT count(*) AS alias_keys, count(DISTINCT person_id) AS people FROM alias_dim")

NAME_FREQUENCIES_SQL = with_roster("""
SELECT person_name, count(*) AS occurrences FROM asg
WHERE slot NOT IN ('trailer_transport', 'extra_venue_setup', 'sunday_teacher') GROUP BY person_name""")

NEW_NAMES_SQL = with_roster(f"""
SELECT f.person_name, f.occurrences, EXISTS (SELECT 1 FROM alias_dim a WHERE a.match_key = {match_key('f.person_name')}) AS known
FROM (SELECT person_name, count(*) AS occurrences FROM asg
      WHERE slot NOT IN ('trailer_transport', 'extra_venue_setup', 'sunday_teacher') GROUP BY person_name) f""")

ALIAS_SYNC_SQL = with_roster(f"""
SELECT match_key, arg_min(person_name, (-occurrences, person_name)) AS alias, 'person_' || match_key AS person_id,
       arg_min(person_name, (-occurrences, person_name)) AS display_name
FROM (SELECT f.*, {match_key('f.person_name')} AS match_key
      FROM (SELECT person_name, count(*) AS occurrences FROM asg
            WHERE slot NOT IN ('trailer_transport', 'extra_venue_setup', 'sunday_teacher') GROUP BY person_name) f)
WHERE match_key NOT IN (SELECT match_key FROM alias_dim)
GROUP BY match_key""")

DISTINCT_PERSONS_SQL = with_roster("""
SELECT person_id, display_name, count(*) OVER (PARTITION BY display_name) > 1 AS shared_name FROM persons""")

ALIAS_ADD_SQL = """
WITH ex AS (SELECT alias, arg_min_null(person_id, alias_row) AS person_id, arg_min_null(display_name, alias_row) AS display_name
            FROM alias_rows WHERE alias IS NOT NULL GROUP BY alias),
     fr AS (SELECT alias, arg_min(request_id, (requested_at, request_id)) AS rid,
                   arg_min_null(person_id, (requested_at, request_id)) AS pid,
                   arg_min_null(display_name, (requested_at, request_id)) AS dname
            FROM alias_requests GROUP BY alias)
SELECT r.request_id,
       CASE WHEN ex.alias IS NOT NULL OR fr.rid <> r.request_id THEN 'exists' ELSE 'added' END AS status,
       CASE WHEN ex.alias IS NOT NULL THEN ex.person_id WHEN fr.rid <> r.request_id THEN fr.pid ELSE r.person_id END AS person_id,
       CASE WHEN ex.alias IS NOT NULL THEN ex.display_name WHEN fr.rid <> r.request_id THEN fr.dname
            ELSE r.display_name END AS display_name
FROM alias_requests r LEFT JOIN ex ON ex.alias = r.alias LEFT JOIN fr ON fr.alias = r.alias"""

PERSON_MERGE_SQL = """
WITH ids AS (SELECT person_id, arg_min_null(display_name, alias_row) AS first_name, count(*) AS n
             FROM alias_rows WHERE person_id IS NOT NULL GROUP BY person_id),
     mentions AS (SELECT pid, count(DISTINCT merge_id) AS k FROM (
                    SELECT merge_id, source_person_id AS pid FROM person_merges
                    UNION ALL SELECT merge_id, target_person_id FROM person_merges) GROUP BY pid)
SELECT m.merge_id, s.status,
       CASE WHEN s.status = 'applied' THEN CASE WHEN m.keep_display_name = 'source' THEN si.first_name ELSE ti.first_name END END
         AS display_name,
       CASE WHEN s.status = 'applied' THEN si.n END AS moved_aliases
FROM person_merges m
LEFT JOIN ids si ON si.person_id = m.source_person_id
LEFT JOIN ids ti ON ti.person_id = m.target_person_id
LEFT JOIN mentions ms ON ms.pid = m.source_person_id
LEFT JOIN mentions mt ON mt.pid = m.target_person_id,
LATERAL (SELECT CASE WHEN si.person_id IS NULL THEN 'unknown_source' WHEN ti.person_id IS NULL THEN 'unknown_target'
                     WHEN ms.k > 1 OR mt.k > 1 THEN 'conflict' ELSE 'applied' END AS status) s"""

_DISPLAY = trim_ws(
    "regexp_replace(regexp_replace(regexp_replace(" + clean_text("display_name") +
    r", '[\s\p{Z}]*\([^)]+\)[\s\p{Z}]*', '', 'g'), '[\s\p{Z}]*（[^）]+）[\s\p{Z}]*', '', 'g'), '[\s\p{Z}]*\d+$', '', 'g')")

ALIAS_CLEANUP_SQL = f"""
WITH r AS (
  SELECT alias_row, {clean_text('alias')} AS alias, {blank_trim('person_id')} AS pid, {_DISPLAY} AS disp0 FROM alias_rows),
r2 AS (SELECT *, CASE WHEN disp0 = '' THEN alias ELSE disp0 END AS disp, lower(alias) AS alias_lower FROM r WHERE alias <> '')
SELECT alias_lower, arg_min(alias, alias_row) AS alias,
       coalesce(arg_min(pid, alias_row) FILTER (WHERE pid <> ''), '') AS person_id,
       arg_max(disp, (length(disp), -alias_row)) AS display_name
FROM r2 GROUP BY alias_lower"""

AVAILABILITY_SQL = with_roster("""
SELECT person_id, person_name, d_start AS unavailable_start, d_end AS unavailable_end,
       NOT coalesce(d_start IS NOT NULL AND d_end IS NOT NULL AND DATE '2025-06-25' BETWEEN d_start AND d_end, false)
         AS is_available,
       reason
FROM meta_p""")

FAMILY_GROUPS_SQL = with_roster("""
SELECT family AS family_group, list(person_id ORDER BY meta_row) AS members, CAST(count(*) AS INTEGER) AS member_count
FROM meta_p WHERE family <> '' GROUP BY family""")

METADATA_REFRESH_SQL = with_roster("""
SELECT p.person_id, p.display_name AS person_name, coalesce(m.family_group, '') AS family_group,
       coalesce(m.unavailable_start, '') AS unavailable_start, coalesce(m.unavailable_end, '') AS unavailable_end,
       coalesce(m.unavailable_reason, '') AS unavailable_reason, coalesce(m.notes, '') AS notes,
       '2025-06-25' AS updated_at
FROM persons p LEFT JOIN meta m ON m.person_id = p.person_id""")

_FIELDS = ("person_name", "family_group", "unavailable_start", "unavailable_end", "unavailable_reason", "notes")

METADATA_UPSERT_SQL = with_roster(
    "SELECT coalesce(m.person_id, e.person_id) AS person_id, "
    + ", ".join(f"coalesce(e.new_{c}, m.{c}, '') AS {c}" for c in _FIELDS)
    + ", coalesce(e.new_updated_at, m.updated_at, '') AS updated_at FROM meta m FULL OUTER JOIN e ON e.person_id = m.person_id",
    extra="e AS (SELECT person_id, "
          + ", ".join(f"arg_max({blank_trim(c)}, (edited_at, edit_id)) FILTER (WHERE {blank_trim(c)} <> '') AS new_{c}"
                      for c in _FIELDS)
          + ", strftime(max(edited_at), '%Y-%m-%d') AS new_updated_at "
          + f"FROM (SELECT * EXCLUDE (person_id), {blank_trim('person_id')} AS person_id FROM person_edits) "
          + "WHERE person_id <> '' GROUP BY person_id)")

DISPLAY_NAME_REFRESH_SQL = with_roster(f"""
SELECT a.sheet_id, a.source_row, a.slot, a.person_id, coalesce(d.display_name, a.person_name) AS person_name
FROM asg a LEFT JOIN alias_dim d ON d.match_key = {match_key('a.person_name')}""")
