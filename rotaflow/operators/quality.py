"""Validation, schema drift, change detection and refresh health.

Issues are rows, not messages in a log: ``roster_issues`` yields one row per
(row, rule) so that summaries, samples and quality reports are aggregates
over a table. Fingerprints combine per-row hashes with an order-tagged XOR
aggregate, so an export of any size is fingerprinted with partial aggregates
and never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotaflow.sources.sheets import data_rows, exports, header_layouts

ISSUE_COLUMNS = ("sheet_id", "row_number", "severity", "field", "rule", "value", "message")


def roster_issues(clean: DataFrame) -> DataFrame:
    """Validation issues of the clean roster.

    'required' (error): no service date text. 'date' (error): a date-shaped
    text that is no real date. 'duplicate' (warning): every row whose
    (service_date_text, service_slot) is shared within its sheet; blank texts
    match each other. Duplicates are found by a keyed count joined back, which
    stays partial per key instead of sorting one hot key in a window.
    """
    base = clean.select("sheet_id", F.col("source_row").alias("row_number"), "service_date",
                        "service_date_text", "service_slot")
    required = (base.filter(F.col("service_date_text") == "")
                .select("sheet_id", "row_number", F.lit("error").alias("severity"),
                        F.lit("service_date").alias("field"), F.lit("required").alias("rule"),
                        F.col("service_date_text").alias("value"),
                        F.lit("service_date is required").alias("message")))
    bad_date = (base.filter((F.col("service_date_text") != "") & F.col("service_date").isNull())
                .select("sheet_id", "row_number", F.lit("error").alias("severity"),
                        F.lit("service_date").alias("field"), F.lit("date").alias("rule"),
                        F.col("service_date_text").alias("value"),
                        F.when(F.col("service_date_text").rlike(r"^\d{4}-\d{2}-\d{2}$"),
                               F.lit("impossible date"))
                        .otherwise(F.lit("impossible date (not in yyyy-MM-dd form)")).alias("message")))
    keys = ["sheet_id", "service_date_text", "service_slot"]
    shared = (base.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).drop("n"))
    dup = (base.join(shared, keys, "left_semi")
           .select("sheet_id", "row_number", F.lit("warning").alias("severity"),
                   F.lit("service_date").alias("field"), F.lit("duplicate").alias("rule"),
                   F.col("service_date_text").alias("value"),
                   F.lit("duplicate service (date, slot)").alias("message")))
    return required.unionByName(bad_date).unionByName(dup).select(*ISSUE_COLUMNS)


def validation_summary(clean: DataFrame, issues: DataFrame) -> DataFrame:
    """Per sheet: rows, rows without errors, error and warning issue counts,
    duplicate rows, and whether the run passes (no errors)."""
    totals = clean.groupBy("sheet_id").agg(F.count(F.lit(1)).alias("total_rows"))
    per_sheet = (issues.groupBy("sheet_id")
                 .agg(F.count_if(F.col("severity") == "error").alias("error_rows"),
                      F.count_if(F.col("severity") == "warning").alias("warning_rows"),
                      F.countDistinct(F.when(F.col("severity") == "error", F.col("row_number"))).alias("err_rows"),
                      F.countDistinct(F.when(F.col("rule") == "duplicate", F.col("row_number"))).alias("dup_rows")))
    j = totals.join(per_sheet, "sheet_id", "left")
    z = F.lit(0).cast("bigint")
    return j.select("sheet_id", "total_rows",
                    (F.col("total_rows") - F.coalesce("err_rows", z)).alias("valid_rows"),
                    F.coalesce("error_rows", z).alias("error_rows"),
                    F.coalesce("warning_rows", z).alias("warning_rows"),
                    F.coalesce("dup_rows", z).alias("duplicate_rows"),
                    (F.coalesce("error_rows", z) == 0).alias("passed"))


def validation_summary_of_clean(clean: DataFrame, sheets: DataFrame) -> DataFrame:
    """The same summary as ``validation_summary`` computed in one pass, for each of ``sheets``.

    A sheet without data rows has zeros and passes.

    A row has at most one error (no date text, or a date text that is no
    real date: both mean a NULL service date), and its duplicate warning
    depends only on its (date text, slot) group. So one partial aggregate by
    (sheet, date text, slot) and one by sheet give every count.
    """
    groups = (clean.groupBy("sheet_id", "service_date_text", "service_slot")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("service_date").isNull()).alias("errors")))
    dup = F.when(F.col("n") > 1, F.col("n")).otherwise(F.lit(0))
    per_sheet = (groups.groupBy("sheet_id")
                 .agg(F.sum("n").cast("bigint").alias("total_rows"), F.sum("errors").cast("bigint").alias("error_rows"),
                      F.sum(dup).cast("bigint").alias("warning_rows")))
    counts = ("total_rows", "error_rows", "warning_rows")
    per_sheet = sheets.select("sheet_id").join(per_sheet, "sheet_id", "left").fillna(0, counts)
    return per_sheet.select("sheet_id", "total_rows", (F.col("total_rows") - F.col("error_rows")).alias("valid_rows"),
                            "error_rows", "warning_rows", F.col("warning_rows").alias("duplicate_rows"),
                            (F.col("error_rows") == 0).alias("passed"))


def issue_samples(issues: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` issues per sheet and field (by row, then rule) and how
    many were left out. ``row_number() <= n`` lets Spark cut each group to n
    rows before the shuffle (window group limit)."""
    w = Window.partitionBy("sheet_id", "field").orderBy("row_number", "rule")
    top = (issues.withColumn("n", F.row_number().over(w)).filter(F.col("n") <= n))
    counts = issues.groupBy("sheet_id", "field").agg(F.count(F.lit(1)).alias("total"))
    return (top.join(counts, ["sheet_id", "field"])
            .select("sheet_id", "field", F.col("n").cast("int").alias("n"), "row_number", "rule", "severity",
                    F.greatest(F.col("total") - n, F.lit(0)).cast("bigint").alias("omitted")))


def _known_headers(header_map: DataFrame) -> DataFrame:
    return F.broadcast(header_map.select(F.col("source_header").alias("header")).distinct()
                       .withColumn("known", F.lit(True)))


def schema_drift(sheet_rows: DataFrame, registry: DataFrame, header_map: DataFrame) -> DataFrame:
    """Per export: mapped and unmapped headers and the new ones in column order.

    Blank headers, 'ColumnN' fillers and 'Unnamed*' headers are not new.
    A strict run rejects an export with any new header.
    """
    layouts = header_layouts(sheet_rows, registry)
    cols = (layouts.select("snapshot_id", "sheet_id", "width", F.posexplode("headers").alias("pos", "header"))
            .join(_known_headers(header_map), "header", "left"))
    filler = F.col("header").rlike(r"^Column\d+$") | F.col("header").startswith("Unnamed") | (F.col("header") == "")
    new_first = (cols.filter(F.col("known").isNull() & ~filler)
                 .groupBy("snapshot_id", "header").agg(F.min("pos").alias("pos"))
                 .groupBy("snapshot_id")
                 .agg(F.array_sort(F.collect_list(F.struct("pos", "header"))).alias("nh")))
    mapped = cols.groupBy("snapshot_id").agg(F.count_if(F.col("known").isNotNull()).alias("mapped"))
    j = (layouts.select("snapshot_id", "sheet_id", "width")
         .join(mapped, "snapshot_id", "left").join(new_first, "snapshot_id", "left"))
    new_headers = F.transform(F.coalesce("nh", F.array().cast("array<struct<pos:int,header:string>>")),
                              lambda x: x["header"])
    return (j.select("snapshot_id", "sheet_id", F.col("width").cast("int").alias("total_columns"),
                     F.coalesce("mapped", F.lit(0)).cast("int").alias("mapped_columns"),
                     new_headers.alias("new_headers"))
            .withColumn("unmapped_columns", F.size("new_headers").cast("int"))
            .withColumn("strict_invalid", F.col("unmapped_columns") > 0)
            .select("snapshot_id", "sheet_id", "total_columns", "mapped_columns", "unmapped_columns",
                    "new_headers", "strict_invalid"))


def _bare(header) -> F.Column:
    """A header without white space and trailing digits."""
    return F.regexp_replace(F.regexp_replace(header, r"(?U)\s+", ""), r"[0-9]+$", "")


def suggested_fields(headers: DataFrame, header_map: DataFrame) -> DataFrame:
    """``headers`` with a suggested standard field for each ``header`` that isn't configured.

    It is that of the longest configured column name which the header contains,
    or which contains the header, both without white space and trailing digits.
    A number names the slot of a role: with ``team1`` configured as ``team_1``,
    ``team3`` becomes ``team_3``. Without such a name the header itself serves, in
    lower case and with ``_`` for spaces.
    """
    known = F.broadcast(header_map.select(_bare("source_header").alias("name"), F.coalesce("role", "field").alias("role"), "field")
                        .where("name <> ''").distinct())  # fixed configuration
    bare = _bare(F.col("header"))
    alike = (bare != "") & (bare.contains(F.col("name")) | F.col("name").contains(bare))
    number = F.regexp_extract("header", r"([0-9]+)$", 1)
    field = F.when((number != "") & (F.col("k.role") != F.col("k.field")), F.concat_ws("_", "k.role", number)).otherwise(F.col("k.field"))
    plain = F.lower(F.regexp_replace(F.regexp_replace("header", r"\s*[0-9]+$", ""), " ", "_"))
    return (headers.join(known, alike, "left").groupBy(*headers.columns)
            .agg(F.min_by(F.struct("role", "field"), F.struct(-F.length("name"), "name", "field")).alias("k"))
            .withColumn("suggested_field", F.coalesce(field, plain)).drop("k"))


def mapping_suggestions(sheet_rows: DataFrame, registry: DataFrame, header_map: DataFrame) -> DataFrame:
    """A suggested field and department for every unmapped header of any export."""
    layouts = header_layouts(sheet_rows, registry)
    cols = (layouts.select("snapshot_id", "departments", F.posexplode("headers").alias("pos", "header"))
            .withColumn("department", F.get(F.col("departments"), F.col("pos")))
            .join(_known_headers(header_map), "header", "left")
            .filter(F.col("known").isNull() & ~F.col("header").rlike(r"^Column\d+$")
                    & ~F.col("header").startswith("Unnamed")))
    headers = cols.groupBy("header").agg(F.countDistinct("snapshot_id").alias("exports"),
                                         F.min(F.when(F.col("department") != "", F.col("department"))).alias("department"))
    return suggested_fields(headers, header_map).select("header", "suggested_field", F.coalesce("department", F.lit("")).alias("department"), "exports")


def snapshot_fingerprints(sheet_rows: DataFrame, registry: DataFrame, once: bool = True) -> DataFrame:
    """Row count and a SHA-256 fingerprint per export.

    Row hash: SHA-256 of the row's sorted (header, value) pairs, so column
    order never matters. Export hash: four XOR aggregates of 64-bit hashes of
    (row position, row hash), plus the row count, fed to SHA-256. Row order
    matters through the position; repeated deliveries are removed first, unless
    the caller did that (``once=False``).
    """
    layouts = header_layouts(sheet_rows, registry)
    rows = data_rows(sheet_rows, layouts, restrict=once, once=once)
    idx = F.when(F.col("width") > 0, F.sequence(F.lit(0), F.col("width") - 1)).otherwise(F.array().cast("array<int>"))
    pairs = F.transform(idx, lambda i: F.concat(F.get(F.col("headers"), i), F.lit("\u0001"),
                                                 F.coalesce(F.get(F.col("cells"), i), F.lit(""))))
    hashed = rows.select("snapshot_id", "sheet_id", "data_row",
                         F.sha2(F.concat_ws("\u0002", F.array_sort(pairs)), 256).alias("row_hash"))
    parts = [F.bit_xor(F.xxhash64(F.lit(k), F.col("data_row"), F.col("row_hash"))).alias(f"x{k}")
             for k in range(4)]
    agg = hashed.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("row_count"), *parts)
    fp = F.sha2(F.concat_ws(":", F.col("row_count").cast("string"),
                            *[F.col(f"x{k}").cast("string") for k in range(4)]), 256)
    ex = exports(sheet_rows).select("snapshot_id", "sheet_id", "exported_at")
    return (ex.join(agg, "snapshot_id", "left")
            .select("snapshot_id", "sheet_id", "exported_at",
                    F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                    F.when(F.col("row_count").isNull(), F.sha2(F.lit("0"), 256)).otherwise(fp).alias("fingerprint")))


def classify_change(prev_fp, fp, prev_count, count) -> F.Column:
    """first_run / no_change / rows_added / rows_removed / rows_modified."""
    return (F.when(prev_fp.isNull(), F.lit("first_run"))
            .when(prev_fp == fp, F.lit("no_change"))
            .when(count > prev_count, F.lit("rows_added"))
            .when(count < prev_count, F.lit("rows_removed"))
            .otherwise(F.lit("rows_modified")))


def snapshot_changes(fingerprints: DataFrame) -> DataFrame:
    """Each export against the sheet's previous export (by exported_at, then
    snapshot_id). The window runs over the small per-export table."""
    w = Window.partitionBy("sheet_id").orderBy("exported_at", "snapshot_id")
    f = (fingerprints.withColumn("previous_snapshot_id", F.lag("snapshot_id").over(w))
         .withColumn("prev_fp", F.lag("fingerprint").over(w))
         .withColumn("prev_count", F.lag("row_count").over(w)))
    return f.select("snapshot_id", "sheet_id", "previous_snapshot_id",
                    classify_change(F.col("prev_fp"), F.col("fingerprint"),
                                    F.col("prev_count"), F.col("row_count")).alias("change"),
                    "row_count",
                    F.coalesce(F.col("row_count") - F.col("prev_count"), F.lit(0)).cast("bigint").alias("row_delta"))


def landing_audit(sheet_rows: DataFrame) -> DataFrame:
    """How each sheet's exports arrived: exports, duplicate deliveries, late
    landings, the current export and the largest landing lag in seconds."""
    per_row = (sheet_rows.groupBy("snapshot_id", "row_no").agg(F.count(F.lit(1)).alias("copies")))
    dup = per_row.groupBy("snapshot_id").agg((F.max("copies") > 1).alias("duplicated"))
    lag_s = F.floor((F.unix_micros("landed_at") - F.unix_micros("exported_at")) / F.lit(1000000))
    ex = (sheet_rows.groupBy("snapshot_id", "sheet_id")
          .agg(F.max("exported_at").alias("exported_at"), F.min("landed_at").alias("landed_at"),
               F.max(lag_s).alias("lag")))
    earlier = (Window.partitionBy("sheet_id").orderBy(F.unix_micros("landed_at"))
               .rangeBetween(Window.unboundedPreceding, -1))
    ex = ex.withColumn("late", F.coalesce(F.max("exported_at").over(earlier) > F.col("exported_at"), F.lit(False)))
    j = ex.join(dup, "snapshot_id")
    return (j.groupBy("sheet_id")
            .agg(F.count(F.lit(1)).alias("exports"),
                 F.count_if("duplicated").alias("duplicate_deliveries"),
                 F.count_if("late").alias("late_exports"),
                 F.max_by("snapshot_id", F.struct("exported_at", "snapshot_id")).alias("current_snapshot_id"),
                 F.max("lag").cast("bigint").alias("max_lag_seconds")))


def run_status(run_log: DataFrame) -> DataFrame:
    """Refresh health per sheet from the run history since its last reset marker."""
    order = F.struct("run_ts", "run_id")
    resets = (run_log.filter(F.col("reason") == "reset").groupBy("sheet_id")
              .agg(F.max(order).alias("reset_at")))
    runs = run_log.join(resets, "sheet_id", "left")
    counted = runs.filter((F.col("reason") != "reset")
                          & (F.col("reset_at").isNull() | (order > F.col("reset_at"))))
    sheets = run_log.select("sheet_id").distinct()
    success = F.col("success") == F.lit(True)
    agg = (counted.groupBy("sheet_id")
           .agg(F.count(F.lit(1)).alias("run_count"),
                F.max("run_ts").alias("last_run_ts"),
                F.max_by(F.struct("run_ts", "hash", "row_count"), F.when(success, order)).alias("ok"),
                F.count_if(F.col("success") == F.lit(False)).alias("failures")))
    j = sheets.join(agg, "sheet_id", "left")
    return j.select("sheet_id", F.coalesce("run_count", F.lit(0)).cast("bigint").alias("run_count"),
                    "last_run_ts", F.col("ok.run_ts").alias("last_success_ts"),
                    F.col("ok.hash").alias("last_hash"), F.col("ok.row_count").alias("last_row_count"),
                    F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"),
                    F.coalesce(F.col("ok.row_count") > 0, F.lit(False)).alias("healthy"))


def role_whitelist_check(assignments: DataFrame, whitelist) -> DataFrame:
    """Assignments whose role is outside ``whitelist``, missing ones too; an empty list allows all."""
    cols = ["sheet_id", "source_row", "slot", "role", "person_id"]
    if not whitelist:
        return assignments.select(*cols).filter(F.lit(False))
    return assignments.filter(~F.coalesce(F.col("role").isin(*whitelist), F.lit(False))).select(*cols)


def validation_history(run_log: DataFrame, last_n: int = 10) -> DataFrame:
    """The newest ``last_n`` validated runs of each sheet since its last reset, and how errors changed.

    ``error_change`` compares a run with the validated one before it, even if that
    is too old to be listed. Failed runs in between don't count.
    """
    order = F.struct("run_ts", "run_id")
    resets = run_log.where("reason = 'reset'").groupBy("sheet_id").agg(F.max(order).alias("reset_at"))
    valid = (run_log.where("success").join(resets, "sheet_id", "left").where(F.col("reset_at").isNull() | (order > F.col("reset_at"))))
    newest = Window.partitionBy("sheet_id").orderBy(F.desc("run_ts"), F.desc("run_id"))
    counts = ("success_rows", "warning_rows", "error_rows")
    # One run more than asked for, to compare the oldest with; Spark cuts each sheet's runs before the shuffle.
    recent = valid.withColumn("recency", F.row_number().over(newest)).where(F.col("recency") <= last_n + 1)
    return (recent.withColumn("error_change", F.col("error_rows") - F.lead("error_rows").over(newest)).where(F.col("recency") <= last_n)
            .select("sheet_id", "recency", "run_id", "run_ts", F.col("row_count").alias("total_rows"), *counts, "error_change"))


def recognised_exports(sheet_rows: DataFrame, header_rows: DataFrame, header_map: DataFrame, rows: DataFrame) -> DataFrame:
    """What was recognised in each export: its header rows, data rows, rows with a date, and configured fields.

    ``rows`` are the decoded rows of all exports, read with these ``header_rows``.
    """
    counts = rows.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("data_rows"), F.count("service_date").alias("dated_rows"))
    known = F.broadcast(header_map.select(F.col("source_header").alias("header"), "field"))  # fixed configuration
    fields = (header_layouts(sheet_rows, header_rows).select("snapshot_id", F.explode("headers").alias("header")).join(known, "header")
              .groupBy("snapshot_id").agg(F.array_sort(F.collect_set("field")).alias("fields")))
    return (exports(sheet_rows).select("snapshot_id", "sheet_id").join(header_rows, "snapshot_id")
            .join(counts, "snapshot_id", "left").join(fields, "snapshot_id", "left").fillna(0, ["data_rows", "dated_rows"])
            .select("snapshot_id", "sheet_id", "header_rows", "data_rows", "dated_rows", F.coalesce("fields", F.array().cast("array<string>")).alias("fields")))
