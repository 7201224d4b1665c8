"""Reference SQL (DuckDB dialect) for the clean roster and the assignment table.

These statements restate, in plain SQL over the source tables, what
``rotaflow.operators.roster`` computes. Tests run both and compare results;
they are never used by the Spark jobs. ``ROSTER_CTES`` defines the shared
steps as common table expressions:

``clean``       the clean roster (same columns as ``clean_roster``)
``asg``         the assignment table (same columns as ``assignments``)
``alias_dim``   the alias lookup
``current_exports``  current export per sheet
"""

from __future__ import annotations

from rotaflow import config

# Unicode white space as in Java's (?U)\s: RE2's \s plus separators, VT and NEL.
WS = r"[\s\p{Z}\x{0B}\x{85}]"


def trim_ws(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def blank_trim(x: str) -> str:
    return trim_ws(f"coalesce({x}, '')")


def clean_text(x: str) -> str:
    placeholders = ", ".join("'" + p + "'" for p in config.PLACEHOLDERS)
    t = blank_trim(x)
    return f"(CASE WHEN {t} IN ({placeholders}) THEN '' ELSE regexp_replace({t}, '{WS}+', ' ', 'g') END)"


def match_key(x: str) -> str:
    k = f"coalesce({x}, '')"
    for p in config.NAME_DATE_PATTERNS:
        k = f"regexp_replace({k}, '{p.replace(chr(92) + 's', WS)}', ' ', 'g')"
    return f"lower(regexp_replace({k}, '{WS}+', '', 'g'))"


_MONTHS = "[" + ", ".join("'" + m + "'" for m in config.MONTH_ABBREVIATIONS) + "]"
_SHAPES = (
    (r"^(\d{4})-(\d{1,2})-(\d{1,2})$", (1, 2, 3), ""),
    (r"^(\d{4})/(\d{1,2})/(\d{1,2})$", (1, 2, 3), ""),
    (r"^(\d{4})年(\d{1,2})月(\d{1,2})日$", (1, 2, 3), ""),
    (r"^(\d{1,2})/(\d{1,2})/(\d{4})$", (3, 1, 2), ""),
    (r"^(\d{1,2})/(\d{1,2})/(\d{2})$", (3, 1, 2), "20"),
)
_MONTH_SHAPE = r"^(" + "|".join(config.MONTH_ABBREVIATIONS) + r") (\d{1,2}), (\d{4})$"


def _date_iso(t: str) -> str:
    parts = []
    for p, (yi, mi, di), century in _SHAPES:
        y = f"'{century}' || regexp_extract({t}, '{p}', {yi})"
        parts.append(f"WHEN regexp_matches({t}, '{p}') THEN {y} || '-' || lpad(regexp_extract({t}, '{p}', {mi}), 2, '0')"
                     f" || '-' || lpad(regexp_extract({t}, '{p}', {di}), 2, '0')")
    mon = f"CAST(list_position({_MONTHS}, regexp_extract({t}, '{_MONTH_SHAPE}', 1)) AS VARCHAR)"
    parts.append(f"WHEN regexp_matches({t}, '{_MONTH_SHAPE}') THEN regexp_extract({t}, '{_MONTH_SHAPE}', 3) || '-' || "
                 f"lpad({mon}, 2, '0') || '-' || lpad(regexp_extract({t}, '{_MONTH_SHAPE}', 2), 2, '0')")
    return "(CASE " + " ".join(parts) + " END)"


def split_songs(x: str) -> str:
    parts = f"list_filter(list_transform(string_split_regex({clean_text(x)}, '[、,/|]'), lambda s: {trim_ws('s')}), lambda s: s <> '')"
    return f"list_filter({parts}, lambda s, i: list_position({parts}, s) = i)"


ROSTER_CTES = f"""
rows_d AS (
  SELECT snapshot_id, any_value(sheet_id) AS sheet_id, row_no, any_value(cells) AS cells
  FROM sheet_rows GROUP BY snapshot_id, row_no),
exports AS (
  SELECT snapshot_id, any_value(sheet_id) AS sheet_id, max(exported_at) AS exported_at
  FROM sheet_rows GROUP BY snapshot_id),
current_exports AS (
  SELECT sheet_id, snapshot_id, exported_at FROM (
    SELECT *, row_number() OVER (PARTITION BY sheet_id ORDER BY exported_at DESC, snapshot_id DESC) AS rn
    FROM exports) WHERE rn = 1),
hdr0 AS (
  SELECT r.snapshot_id, any_value(r.sheet_id) AS sheet_id, coalesce(any_value(g.header_rows), 2) AS hr,
         any_value(r.cells) FILTER (WHERE r.row_no = 1) AS r1,
         any_value(r.cells) FILTER (WHERE r.row_no = 2) AS r2
  FROM rows_d r LEFT JOIN sheet_registry g ON g.sheet_id = r.sheet_id
  WHERE r.row_no <= coalesce(g.header_rows, 2)
  GROUP BY r.snapshot_id),
hdr AS (
  SELECT snapshot_id, sheet_id, hr,
         CASE WHEN hr = 2 THEN r1 END AS top_row,
         CASE WHEN hr = 2 THEN r2 ELSE r1 END AS name_row
  FROM hdr0),
cols AS (
  SELECT h.snapshot_id, h.sheet_id, g.i,
         CASE WHEN {blank_trim('h.name_row[g.i]')} <> '' THEN {blank_trim('h.name_row[g.i]')}
              WHEN {blank_trim('h.top_row[g.i]')} <> '' THEN {blank_trim('h.top_row[g.i]')}
              ELSE 'Column' || g.i END AS header,
         CASE WHEN {blank_trim('h.name_row[g.i]')} <> '' AND {blank_trim('h.top_row[g.i]')} <> ''
              THEN {blank_trim('h.top_row[g.i]')} ELSE '' END AS department
  FROM hdr h, LATERAL generate_series(1, greatest(coalesce(len(h.top_row), 0), coalesce(len(h.name_row), 0))) AS g(i)),
field_dim AS (
  SELECT field, min(slot_order) AS slot_order, min(role) AS role, min(department) AS cfg_department,
         bool_or(core_role) AS in_core, bool_or(all_role) AS in_all
  FROM header_map GROUP BY field),
located AS (
  SELECT c.snapshot_id, m.field, list(c.i ORDER BY c.i) AS col_list, arg_min(c.department, c.i) AS sheet_department
  FROM cols c JOIN header_map m ON m.source_header = c.header
  GROUP BY c.snapshot_id, m.field),
data AS (
  SELECT d.snapshot_id, d.sheet_id, CAST(d.row_no - h.hr + 1 AS INTEGER) AS source_row, d.cells
  FROM rows_d d JOIN current_exports ce ON ce.snapshot_id = d.snapshot_id
  JOIN hdr h ON h.snapshot_id = d.snapshot_id
  WHERE d.row_no > h.hr),
raw AS (
  SELECT d.snapshot_id, d.sheet_id, d.source_row, l.field,
         coalesce(list_filter(list_transform(l.col_list, lambda ci: d.cells[ci]),
                              lambda v: {blank_trim('v')} <> '')[1], '') AS raw
  FROM data d JOIN located l ON l.snapshot_id = d.snapshot_id),
content AS (
  SELECT snapshot_id, sheet_id, source_row,
         max(raw) FILTER (WHERE field = 'service_date') AS raw_service_date,
         max(raw) FILTER (WHERE field = 'series') AS raw_series,
         max(raw) FILTER (WHERE field = 'sermon_title') AS raw_sermon_title,
         max(raw) FILTER (WHERE field = 'scripture') AS raw_scripture,
         max(raw) FILTER (WHERE field = 'catechism') AS raw_catechism,
         max(raw) FILTER (WHERE field = 'songs') AS raw_songs
  FROM raw GROUP BY ALL),
clean0 AS (
  SELECT d.sheet_id, d.snapshot_id, d.source_row, {clean_text('c.raw_service_date')} AS date_clean,
         c.raw_series, c.raw_sermon_title, c.raw_scripture, c.raw_catechism, c.raw_songs
  FROM data d LEFT JOIN content c ON c.snapshot_id = d.snapshot_id AND c.source_row = d.source_row),
clean1 AS (
  SELECT *, {_date_iso('date_clean')} AS iso FROM clean0),
clean AS (
  SELECT sheet_id, snapshot_id, source_row,
         try_cast(iso AS DATE) AS service_date,
         CASE WHEN try_cast(iso AS DATE) IS NOT NULL THEN strftime(try_cast(iso AS DATE), '%Y-%m-%d')
              WHEN iso IS NOT NULL THEN date_clean ELSE '' END AS service_date_text,
         CAST(weekofyear(try_cast(iso AS DATE)) AS INTEGER) AS service_week,
         CAST(year(try_cast(iso AS DATE)) AS INTEGER) AS year,
         'morning' AS service_slot,
         {clean_text('raw_series')} AS series,
         {clean_text('raw_sermon_title')} AS sermon_title,
         regexp_replace({clean_text('raw_scripture')}, '(\\pL)(\\d)', '\\1 \\2', 'g') AS scripture,
         {clean_text('raw_catechism')} AS catechism,
         {split_songs('raw_songs')} AS songs
  FROM clean1),
alias_rows_t AS (
  SELECT alias_row, {blank_trim('alias')} AS alias, {blank_trim('person_id')} AS person_id,
         {blank_trim('display_name')} AS display_name
  FROM alias_rows),
alias_dim AS (
  SELECT match_key, arg_max(person_id, alias_row) AS person_id, arg_max(display_name, alias_row) AS display_name,
         max(alias_row) AS alias_row
  FROM (SELECT *, {match_key('alias')} AS match_key FROM alias_rows_t
        WHERE alias <> '' AND person_id <> '' AND display_name <> '')
  GROUP BY match_key),
written AS (
  SELECT r.sheet_id, r.source_row, r.field AS slot, f.slot_order, f.role,
         coalesce(f.cfg_department, l.sheet_department, '') AS department, f.in_core, f.in_all,
         {clean_text('r.raw')} AS written
  FROM raw r JOIN field_dim f ON f.field = r.field AND f.slot_order IS NOT NULL
  JOIN located l ON l.snapshot_id = r.snapshot_id AND l.field = r.field),
asg AS (
  SELECT w.sheet_id, w.source_row, c.service_date, c.year, w.slot, w.slot_order, w.role, w.department,
         coalesce(a.person_id, 'person_' || {match_key('w.written')}) AS person_id,
         coalesce(a.display_name, w.written) AS person_name, w.in_core, w.in_all
  FROM written w
  JOIN clean c ON c.sheet_id = w.sheet_id AND c.source_row = w.source_row
  LEFT JOIN alias_dim a ON a.match_key = {match_key('w.written')}
  WHERE w.written <> '')
"""

ROSTER_CLEAN_SQL = "WITH " + ROSTER_CTES + """
SELECT sheet_id, snapshot_id, source_row, service_date, service_date_text, service_week, year, service_slot,
       series, sermon_title, scripture, catechism, songs
FROM clean"""

ROSTER_ASSIGNMENTS_SQL = "WITH " + ROSTER_CTES + """
SELECT sheet_id, source_row, service_date, year, slot, slot_order, role, department, person_id, person_name,
       in_core, in_all
FROM asg"""

ALIAS_DIM_SQL = "WITH " + ROSTER_CTES + """
SELECT match_key, person_id, display_name, alias_row FROM alias_dim"""


def strict_date(x: str) -> str:
    t = blank_trim(x)
    return f"(CASE WHEN regexp_matches({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN try_cast({t} AS DATE) END)"


# Shared derived steps used by the statements of the other jobs.
DERIVED_CTES = f"""
sermons AS (
  SELECT c.sheet_id, c.source_row, c.service_date, c.service_week, c.service_slot,
         c.sermon_title AS title, c.series, c.scripture, c.catechism, c.songs,
         coalesce(p.person_id, '') AS preacher_id, coalesce(p.person_name, '') AS preacher_name,
         coalesce(r.person_id, '') AS reading_id, coalesce(r.person_name, '') AS reading_name
  FROM clean c
  LEFT JOIN asg p ON p.sheet_id = c.sheet_id AND p.source_row = c.source_row AND p.slot = 'preacher'
  LEFT JOIN asg r ON r.sheet_id = c.sheet_id AND r.source_row = c.source_row AND r.slot = 'reading'),
svc AS (SELECT * FROM asg WHERE in_all AND service_date IS NOT NULL),
meta AS (
  SELECT person_id, arg_max_null(person_name, meta_row) AS person_name,
         arg_max_null(family_group, meta_row) AS family_group, arg_max_null(unavailable_start, meta_row) AS unavailable_start,
         arg_max_null(unavailable_end, meta_row) AS unavailable_end,
         arg_max_null(unavailable_reason, meta_row) AS unavailable_reason, arg_max_null(notes, meta_row) AS notes,
         arg_max_null(updated_at, meta_row) AS updated_at, max(meta_row) AS meta_row
  FROM (SELECT * EXCLUDE (person_id), {blank_trim('person_id')} AS person_id FROM person_sheet)
  WHERE person_id <> '' GROUP BY person_id),
meta_p AS (
  SELECT *, {blank_trim('family_group')} AS family, {strict_date('unavailable_start')} AS d_start,
         {strict_date('unavailable_end')} AS d_end, {blank_trim('unavailable_reason')} AS reason
  FROM meta),
persons AS (
  SELECT person_id, arg_min(display_name, alias_row) AS display_name
  FROM (SELECT alias_row, {blank_trim('person_id')} AS person_id, {blank_trim('display_name')} AS display_name
        FROM alias_rows) WHERE person_id <> '' AND display_name <> ''
  GROUP BY person_id)
"""


def with_roster(select: str, extra: str = "") -> str:
    """A complete statement: the roster steps, shared steps, extra steps, then ``select``."""
    ctes = ROSTER_CTES + "," + DERIVED_CTES + ("," + extra if extra else "")
    return "WITH " + ctes + "\n" + select
