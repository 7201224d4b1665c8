"""Column expressions that clean roster text.

Every function takes and returns a ``Column`` built only from Spark's built-in
expressions, so cleaning runs inside the JVM and keeps whole-stage code
generation; no Python UDF is involved. ``(?U)`` makes ``\\s`` and ``\\d`` match
Unicode white space (U+3000, no-break space) and digits as hand-typed sheets need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotaflow import config

_LEADING_TRAILING_WS = r"(?U)^\s+|\s+$"
_WS_RUN = r"(?U)\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: Column | str) -> Column:
    """Trim Unicode white space from both ends; NULL stays NULL.

    ``btrim`` with the explicit white-space set is a character scan, not a
    regular expression, so it is cheap on every cell.
    """
    return F.btrim(_col(c), F.lit(config.WHITE_SPACE))


def blank_trim(c: Column | str) -> Column:
    """Trim Unicode white space, with NULL read as ''."""
    return utrim(F.coalesce(_col(c), F.lit("")))


def is_blank(c: Column | str) -> Column:
    """True for NULL, '' or white space only."""
    return blank_trim(c) == F.lit("")


def clean_text(c: Column | str) -> Column:
    """Roster cell cleaning: trim, placeholders to '', white-space runs to one space."""
    t = blank_trim(c)
    return F.when(t.isin(*config.PLACEHOLDERS), F.lit("")).otherwise(single_spaced(t))


def single_spaced(c: Column | str) -> Column:
    """White-space runs to one space."""
    return F.regexp_replace(_col(c), _WS_RUN, " ")


def match_key(c: Column | str) -> Column:
    """Key under which a written name is looked up in the alias table.

    Dates written before, between or after name parts are removed, then all
    white space, then the text is lower-cased.
    """
    text = F.coalesce(_col(c), F.lit(""))
    k = text
    for pattern in config.NAME_DATE_PATTERNS:
        k = F.regexp_replace(k, "(?U)" + pattern, " ")
    # Every date pattern needs a digit; most names have none and skip the chain.
    undated = F.when(text.rlike(r"(?U)\d"), k).otherwise(text)
    return F.lower(F.regexp_replace(undated, _WS_RUN, ""))


def display_name(c: Column | str) -> Column:
    """Display form of a name: bracketed parts (ASCII or full-width, with the
    spaces around them) and trailing digits removed."""
    s = clean_text(c)
    s = F.regexp_replace(s, r"(?U)\s*\([^)]+\)\s*", "")
    s = F.regexp_replace(s, r"(?U)\s*（[^）]+）\s*", "")
    s = F.regexp_replace(s, r"(?U)\s*\d+$", "")
    return utrim(s)


def scripture_text(c: Column | str) -> Column:
    """Cleaned scripture with a space between a letter and a following digit."""
    return F.regexp_replace(clean_text(c), r"(\p{L})(\d)", "$1 $2")


def split_list(c: Column | str, delimiters=config.SONG_DELIMITERS) -> Column:
    """Split cleaned text on the delimiters; parts trimmed, blanks dropped,
    first occurrences kept in order."""
    pattern = "[" + "".join("\\" + d if d in "|/\\^-[]" else d for d in delimiters) + "]"
    parts = F.split(clean_text(c), pattern)
    trimmed = F.transform(parts, lambda p: utrim(p))
    return F.array_distinct(F.filter(trimmed, lambda p: p != F.lit("")))


# Date shapes accepted in the service-date column, as (pattern, group order,
# century prefix). Group order names the capture groups holding year, month and
# day; a two-digit year gets the prefix "20".
_DATE_SHAPES = (
    (r"^(\d{4})-(\d{1,2})-(\d{1,2})$", (1, 2, 3), ""),
    (r"^(\d{4})/(\d{1,2})/(\d{1,2})$", (1, 2, 3), ""),
    (r"^(\d{4})年(\d{1,2})月(\d{1,2})日$", (1, 2, 3), ""),
    (r"^(\d{1,2})/(\d{1,2})/(\d{4})$", (3, 1, 2), ""),
    (r"^(\d{1,2})/(\d{1,2})/(\d{2})$", (3, 1, 2), "20"),
)
_MONTH_NAME_SHAPE = r"^(" + "|".join(config.MONTH_ABBREVIATIONS) + r") (\d{1,2}), (\d{4})$"


def _date_parts(t: Column):
    year = month = day = None
    shaped = F.lit(False)
    for pattern, (yi, mi, di), century in _DATE_SHAPES:
        hit = t.rlike(pattern)
        y = F.concat(F.lit(century), F.regexp_extract(t, pattern, yi))
        m = F.regexp_extract(t, pattern, mi)
        d = F.regexp_extract(t, pattern, di)
        year = F.when(hit, y) if year is None else year.when(hit, y)
        month = F.when(hit, m) if month is None else month.when(hit, m)
        day = F.when(hit, d) if day is None else day.when(hit, d)
        shaped = shaped | hit
    hit = t.rlike(_MONTH_NAME_SHAPE)
    month_no = F.array_position(F.array(*[F.lit(m) for m in config.MONTH_ABBREVIATIONS]),
                                F.regexp_extract(t, _MONTH_NAME_SHAPE, 1)).cast("string")
    year = year.when(hit, F.regexp_extract(t, _MONTH_NAME_SHAPE, 3))
    month = month.when(hit, month_no)
    day = day.when(hit, F.regexp_extract(t, _MONTH_NAME_SHAPE, 2))
    shaped = shaped | hit
    return year, month, day, shaped


def with_service_date(df: DataFrame, raw: str, date_col: str = "service_date",
                      text_col: str = "service_date_text") -> DataFrame:
    """Add (service_date DATE, service_date_text STRING) parsed from column ``raw``.

    The date is NULL for unknown shapes and impossible dates. The text is the
    ISO form when the date is real, the cleaned text when it has an accepted
    shape but no real date, else ''. Each stage is its own projection so the
    cleaned text is computed once per row, and the last one is an array of one
    element, so that filters on the date don't parse it again.
    """
    t = "_date_clean"
    staged = df.withColumn(t, clean_text(raw))
    year, month, day, shaped = _date_parts(F.col(t))
    staged = staged.withColumns({"_y": year, "_m": month, "_d": day, "_shaped": shaped})
    iso = F.concat_ws("-", F.col("_y"), F.lpad("_m", 2, "0"), F.lpad("_d", 2, "0"))
    staged = staged.withColumn(date_col, F.when(F.col("_shaped"), F.try_to_date(iso, "yyyy-MM-dd")))
    text = (F.when(F.col(date_col).isNotNull(), F.date_format(date_col, "yyyy-MM-dd"))
            .when(F.col("_shaped"), F.col(t))
            .otherwise(F.lit("")))
    parsed = F.inline(F.array(F.struct(F.col(date_col), text.alias(text_col))))
    return staged.select(*[c for c in df.columns if c not in (date_col, text_col)], parsed)


def strict_date(c: Column | str) -> Column:
    """Trimmed text read strictly as yyyy-MM-dd, else NULL."""
    t = blank_trim(c)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
