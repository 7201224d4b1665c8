"""Filters, lookups and paging over the roster, its datasets and assignments.

Per-sheet "first n rows" use ``row_number() <= n``, which Spark plans as a
window group limit so only n rows per sheet cross the shuffle. Global pages
use ``orderBy().offset().limit()``, a bounded top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def roster_query(clean: DataFrame, assignments: DataFrame, date_from=None, date_to=None,
                 preacher: str | None = None, limit: int = 100) -> DataFrame:
    """Roster rows within inclusive date bounds whose preacher matches a
    case-sensitive regular expression; the first ``limit`` rows per sheet."""
    rows = clean
    if date_from is not None:
        rows = rows.filter(F.col("service_date") >= F.lit(date_from).cast("date"))
    if date_to is not None:
        rows = rows.filter(F.col("service_date") <= F.lit(date_to).cast("date"))
    preachers = (assignments.filter(F.col("slot") == "preacher")
                 .select("sheet_id", "source_row", F.col("person_name").alias("preacher_name")))
    j = (rows.join(preachers, ["sheet_id", "source_row"], "left")
         .withColumn("preacher_name", F.coalesce("preacher_name", F.lit(""))))
    if preacher is not None:
        j = j.filter(F.col("preacher_name").rlike(preacher))
    w = Window.partitionBy("sheet_id").orderBy("source_row")
    return (j.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= limit)
            .select("sheet_id", "source_row", "service_date", "preacher_name", "sermon_title"))


def records_by_date(records: DataFrame, domain: str, prefix: str = "") -> DataFrame:
    """Dataset records whose ISO service date starts with a year, month or day prefix."""
    r = records
    if prefix:
        r = r.filter(F.date_format("service_date", "yyyy-MM-dd").startswith(prefix))
        if len(prefix) >= 4 and prefix[:4].isdigit():
            r = r.filter(F.year("service_date") == int(prefix[:4]))
    return r.select(F.lit(domain).alias("domain"), "sheet_id", "source_row", "service_date")


def date_range_records(domains: dict[str, DataFrame], start, end, which: str = "both") -> DataFrame:
    """Records of the chosen datasets within [start, end], tagged by dataset.

    ``which`` is 'sermon', 'volunteer', 'worship' or 'both' (sermon and volunteer).
    Worship records are dated by their row's service date.
    """
    chosen = ("sermon", "volunteer") if which == "both" else (which,)
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    out = None
    for name in chosen:
        df = domains[name]
        if "service_date" not in df.columns:
            df = df.withColumn("service_date", F.try_to_date(F.col("date"), "yyyy-MM-dd"))
        part = (df.filter(F.col("service_date").between(s, e))
                .select(F.lit(name).alias("domain"), "sheet_id", "source_row", "service_date"))
        out = part if out is None else out.unionByName(part)
    return out


def sermons_by_preacher(sermons: DataFrame, name: str, mode: str = "contains", year=None) -> DataFrame:
    """Sermons by preacher name: 'contains' and 'equals' ignore case, 'exact' does not."""
    s = sermons.filter(F.col("preacher.name") != "")
    pname = F.col("preacher.name")
    if mode == "contains":
        s = s.filter(F.lower(pname).contains(F.lower(F.lit(name))))
    elif mode == "equals":
        s = s.filter(F.lower(pname) == F.lower(F.lit(name)))
    elif mode == "exact":
        s = s.filter(pname == F.lit(name))
    else:
        raise ValueError(f"unknown match mode: {mode}")
    if year is not None:
        s = s.filter(F.year("service_date") == F.lit(int(year)))
    return s.select("sheet_id", "source_row", "service_date", pname.alias("preacher_name"),
                    F.col("sermon.title").alias("sermon_title"))


def roster_page(clean: DataFrame, offset: int = 0, limit: int = 100) -> DataFrame:
    """Rows offset+1 .. offset+limit in (sheet_id, source_row) order, each
    carrying the total row count before paging.

    Sheets are counted first, so only the rows of those that reach into the page
    are put in order, however far down it lies.
    """
    total = clean.agg(F.count(F.lit(1))).scalar()
    upto = F.sum("n").over(Window.orderBy("sheet_id"))
    sheets = (clean.groupBy("sheet_id").agg(F.count(F.lit(1)).alias("n")).select("sheet_id", "n", upto.alias("upto"))
              .select("sheet_id", (F.col("upto") - F.col("n")).alias("before"), "upto")
              .where((F.col("upto") > offset) & (F.col("before") < offset + limit)))
    within = F.row_number().over(Window.partitionBy("sheet_id").orderBy("source_row"))
    rows = clean.select("sheet_id", "source_row", "service_date").join(sheets, "sheet_id").withColumn("position", F.col("before") + within)
    return (rows.where((F.col("position") > offset) & (F.col("position") <= offset + limit))
            .select("sheet_id", "source_row", "service_date", total.alias("total")).orderBy("sheet_id", "source_row"))


def person_history(assignments: DataFrame, text: str, year=None) -> DataFrame:
    """Services where a person matched by id or name text (case-blind
    substring) served a core role, with the roles per service."""
    t = F.lower(F.lit(text))
    a = assignments.filter(F.col("in_core") & (F.lower("person_id").contains(t) | F.lower("person_name").contains(t)))
    if year is not None:
        a = a.filter(F.col("year") == F.lit(int(year)))
    roles = (a.groupBy("sheet_id", "source_row", "role").agg(F.min("slot_order").alias("o")))
    ordered = (roles.groupBy("sheet_id", "source_row")
               .agg(F.array_sort(F.collect_list(F.struct("o", "role"))).alias("r")))
    per_row = (a.groupBy("sheet_id", "source_row")
               .agg(F.max("service_date").alias("service_date"), F.count(F.lit(1)).cast("int").alias("role_count")))
    return (per_row.join(ordered, ["sheet_id", "source_row"])
            .select("sheet_id", "source_row", "service_date", F.transform("r", lambda x: x["role"]).alias("roles"),
                    "role_count"))


def person_records(assignments: DataFrame, who: str) -> DataFrame:
    """Every ALL-role assignment of a person given by exact id or case-blind name."""
    a = assignments.filter(F.col("in_all") & ((F.col("person_id") == F.lit(who))
                                              | (F.lower("person_name") == F.lower(F.lit(who)))))
    return a.select("sheet_id", "source_row", "slot", "service_date", "role", "person_id", "person_name")
