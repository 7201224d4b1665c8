"""Writers for roster outputs.

Every writer targets a folder given by the caller and writes with Spark's
distributed writers; nothing is gathered on the driver. Tables are written as
new snapshots or as runs that replace sheets, so a path being read is
never overwritten by the job that reads it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rotaflow import config
from rotaflow.operators.domains import strip_ids
from rotaflow.sinks import runs

PREVIEW_ROWS = 20


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared scratch root."""
    return f"{scratch_root(spark)}/rotaflow-{name}-{uuid.uuid4().hex}"


def write_snapshot(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write ``df`` as a complete new table at ``path`` (which must not exist)."""
    df.write.mode("errorifexists").format(fmt).save(path)
    return path


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with gap-free numbers from 1 in ``number``, in the given order.

    Each task sorts one range of the rows, which are kept in the shared folder,
    as ranges are drawn anew whenever they are computed. The numbers of rows in
    the ranges before are then added. ``order`` must tell all rows apart.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    path = write_snapshot(ranged, new_run_dir(rows.sparkSession, "numbered"))
    # An increasing id holds its partition in the upper bits and the place there in the lower 33.
    kept = (rows.sparkSession.read.schema(ranged.schema).parquet(path)
            .withColumns({"_range": F.shiftright("_place", 33), "_place": F.col("_place").bitwiseAND((1 << 33) - 1)}))
    earlier = F.sum("n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = kept.groupBy("_range").agg(F.count(F.lit(1)).alias("n")).select("_range", F.coalesce(earlier, F.lit(0)).alias("_before"))
    return kept.join(ranges, "_range").withColumn("number", F.col("_before") + F.col("_place") + 1).drop("_range", "_place", "_before")


def appended(table: DataFrame, rows: DataFrame, position: str, *order: str) -> DataFrame:
    """``table`` and after it ``rows``, which take the positions after its last one, one by one in the given order."""
    last = F.coalesce(table.agg(F.max(position)).scalar(), F.lit(0))
    added = numbered(rows, *order).withColumn(position, (last + F.col("number")).cast("bigint"))
    return table.unionByName(added.select(*table.columns))


def _as_text(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.ArrayType, T.MapType)):
        return F.when(F.coalesce(F.size(col), F.lit(0)) <= 0, F.lit("")).otherwise(F.to_json(col))
    if isinstance(dtype, T.StructType):
        return F.when(col.isNull(), F.lit("")).otherwise(F.to_json(col))
    if isinstance(dtype, T.DateType):
        return F.coalesce(F.date_format(col, "yyyy-MM-dd"), F.lit(""))
    if isinstance(dtype, T.TimestampType):
        return F.coalesce(F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit(""))
    return F.coalesce(col.cast("string"), F.lit(""))


def as_text_table(df: DataFrame) -> DataFrame:
    """Every column rendered as text: NULL as '', dates ISO, lists as JSON."""
    return df.select(*[_as_text(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])


def wide_slots(clean: DataFrame, assignments: DataFrame, slots) -> DataFrame:
    """The clean roster with <slot>_id, <slot>_name, <slot>_department columns
    ('' when vacant), pivoted with an explicit slot list.

    The assignments of a roster row are brought together before they are pivoted:
    a pivoted row has a place for every slot, so it is larger than they are.
    """
    pivot = (assignments.filter(F.col("slot").isin(*slots))
             .select("sheet_id", "source_row", "slot", "person_id", "person_name", "department")
             .repartition("sheet_id", "source_row")
             .groupBy("sheet_id", "source_row")
             .pivot("slot", list(slots))
             .agg(F.first(F.struct("person_id", "person_name", "department"))))
    j = clean.join(pivot, ["sheet_id", "source_row"], "left")
    cols = [F.col(c) for c in clean.columns]
    for s in slots:
        for part, src in (("id", "person_id"), ("name", "person_name"), ("department", "department")):
            cols.append(F.coalesce(F.col(f"`{s}`.{src}"), F.lit("")).alias(f"{s}_{part}"))
    return j.select(*cols)


def export_rows(clean: DataFrame, assignments: DataFrame, slots) -> DataFrame:
    """The clean roster with its slots as the exports hold it: all text."""
    return as_text_table(wide_slots(clean.drop("snapshot_id"), assignments, slots))


def clean_export(clean: DataFrame, assignments: DataFrame, out_dir: str, slots, dry_run: bool = False) -> dict:
    """Export the clean roster as CSV (with header) and as JSON records.

    Files are compressed, as records repeat all column names and are mostly blank;
    Spark and most other readers open them like plain ones. The records are made
    once and kept in the shared folder, from which both exports are written. A dry
    run writes only previews of both, never the targets. Returns the written paths.
    """
    export = export_rows(clean, assignments, slots)
    if dry_run:
        preview = export.orderBy("sheet_id", "source_row").limit(PREVIEW_ROWS)
        preview.write.mode("overwrite").option("header", True).csv(f"{out_dir}/preview/csv")
        preview.write.mode("overwrite").json(f"{out_dir}/preview/json")
        return {"csv": None, "json": None, "preview": f"{out_dir}/preview"}
    kept = write_snapshot(export, new_run_dir(clean.sparkSession, "export"))
    export = clean.sparkSession.read.schema(export.schema).parquet(kept)
    export.write.mode("overwrite").option("header", True).option("escape", '"').option("compression", "gzip").csv(f"{out_dir}/csv")
    export.write.mode("overwrite").option("compression", "gzip").json(f"{out_dir}/json")
    return {"csv": f"{out_dir}/csv", "json": f"{out_dir}/json", "preview": None}


def grid_rows(table: DataFrame, order_cols=("sheet_id", "source_row")) -> DataFrame:
    """A table as sheet-shaped rows: per sheet a header row, then one row of
    text cells per record (NULL as '', lists as JSON)."""
    text = as_text_table(table)
    names = [c for c in text.columns]
    header = (text.select("sheet_id").distinct()
              .select("sheet_id", F.lit(1).alias("row_no"), F.array(*[F.lit(n) for n in names]).alias("cells")))
    body = text.select(F.col("sheet_id").cast("bigint").alias("sheet_id"),
                       F.col("source_row").cast("int").alias("row_no"),
                       F.array(*[F.col(n) for n in names]).alias("cells"))
    return header.select(F.col("sheet_id").cast("bigint"), "row_no", "cells").unionByName(body)


def grid_writeback(table: DataFrame, path: str, mode: str = "overwrite",
                   existing: DataFrame | None = None) -> DataFrame:
    """Write a table back as an all-text grid, overwriting or appending.

    Appended rows continue each sheet's row numbers after the rows already in
    ``existing`` (the grid as read before the append) and carry no header.
    """
    rows = grid_rows(table)
    if mode == "append":
        last = (existing.groupBy("sheet_id").agg(F.max("row_no").alias("last"))
                if existing is not None else None)
        body = rows.filter(F.col("row_no") > 1)
        if last is not None:
            body = (body.join(last, "sheet_id", "left")
                    .withColumn("row_no", (F.coalesce("last", F.lit(0)) + F.col("row_no") - 1).cast("int"))
                    .drop("last"))
        body.write.mode("append").parquet(path)
        return body
    if mode != "overwrite":
        raise ValueError(f"unknown mode: {mode}")
    rows.write.mode("overwrite").parquet(path)
    return rows


def record_year(records: DataFrame) -> Column:
    if "service_date" in records.columns:
        return F.year("service_date")
    return F.year(F.try_to_date(F.col("date"), "yyyy-MM-dd"))


SLICES = "sheet_id bigint, year int, run bigint, snapshot_id bigint, record_count bigint, outdated boolean"
UNDATED = 0                # the year of records without a date, in storage


def _slices(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    newest = runs.newest_run(spark, f"{path}/slices", before)
    return runs.no_rows(spark, SLICES) if newest is None else spark.read.schema(SLICES).parquet(f"{path}/slices/run={newest}")


def published_slices(spark: SparkSession, root: str, name: str) -> DataFrame:
    """What a published dataset consists of: a row for each sheet and year (NULL: undated records).

    ``snapshot_id`` is the export that the records come from. ``outdated`` tells
    that a newer export of the sheet was published and had no records of the year.
    """
    return (_slices(spark, f"{root}/{name}").withColumn("year", F.nullif("year", F.lit(UNDATED)))
            .select(F.lit(name).alias("domain"), "sheet_id", "year", "snapshot_id", "record_count", "outdated"))


def publish_by_year(spark: SparkSession, domains: dict[str, DataFrame], root: str,
                    sheets: DataFrame | None = None, run: int | None = None, whole: bool = True) -> DataFrame:
    """Publish each dataset by sheet and year, and a copy without ids for ``latest``.

    Replaces the years that a sheet has in the input, and its undated records;
    its other years stay and aren't touched. ``sheets`` names the sheets
    published, also those without records, with the ``snapshot_id`` shown
    (default: the sheets of the records). With ``whole=False`` the records are single
    years of these sheets, and all their other records stay. A list of all slices is written last;
    ``read_dataset`` reads what it names. Returns the record count per dataset,
    sheet and year.
    """
    run = runs.new_run() if run is None else run
    counts = []
    for name, records in domains.items():
        path = f"{root}/{name}"
        runs.write_run(records.withColumn("year", F.coalesce(record_year(records), F.lit(UNDATED))), f"{path}/yearly", run)
        written = spark.read.parquet(f"{path}/yearly/run={run}")
        runs.write_run(strip_ids(written), f"{path}/latest", run)
        replaced = (written if sheets is None else sheets).select("sheet_id").distinct().withColumn("replaced", F.lit(True))
        shown = (sheets if sheets is not None and "snapshot_id" in sheets.columns else replaced.withColumn("snapshot_id", F.lit(None)))
        new = (written.groupBy("sheet_id", "year").agg(F.count(F.lit(1)).alias("record_count"))
               .join(shown.select("sheet_id", F.col("snapshot_id").cast("bigint")), "sheet_id", "left"))
        kept = (_slices(spark, path, run).join(new, ["sheet_id", "year"], "left_anti").join(replaced.where(F.lit(whole)), "sheet_id", "left")
                .where(F.col("replaced").isNull() | (F.col("year") != UNDATED))
                .withColumn("outdated", F.col("outdated") | F.col("replaced").isNotNull()).drop("replaced"))
        runs.write_run(new.withColumns({"run": F.lit(run).cast("bigint"), "outdated": F.lit(False)}).unionByName(kept), f"{path}/slices", run)
        counts.append(new.select(F.lit(name).alias("domain"), "sheet_id", F.nullif("year", F.lit(UNDATED)).alias("year"), "record_count"))
    return reduce(DataFrame.unionByName, counts)


def find_dataset(spark: SparkSession, roots: Sequence[str], name: str) -> str | None:
    """The first of several locations where a dataset was published."""
    return next((root for root in roots if runs.exists(spark, f"{root}/{name}/slices")), None)


def _read_slices(spark: SparkSession, copy: str, slices: DataFrame) -> DataFrame:
    """The rows of some slices in one of the copies of a dataset; only the folders that hold them are opened."""
    live = [row.run for row in slices.select("run").distinct().collect()]  # numbers of runs only
    rows = runs.rows_of(spark, copy, live or [runs.newest_run(spark, copy)])
    return rows.join(slices.select("sheet_id", "year", "run"), ["sheet_id", "year", "run"], "left_semi")


def read_records(spark: SparkSession, root: str, name: str, year: int | None = None) -> DataFrame:
    """The records of a published dataset with ids, of all years or one."""
    slices = _slices(spark, f"{root}/{name}")
    rows = _read_slices(spark, f"{root}/{name}/yearly", slices if year is None else slices.where(F.col("year") == year))
    return (rows if year is None else rows.where(F.col("year") == year)).drop("year", "run")


def read_dataset(spark: SparkSession, root: str, name: str, version: str = "latest") -> DataFrame:
    """A published dataset: the records of one year with ids, or the latest copy of all years without ids."""
    if version != "latest":
        return read_records(spark, root, name, int(version))
    return _read_slices(spark, f"{root}/{name}/latest", _slices(spark, f"{root}/{name}")).drop("year", "run")


def envelope_documents(records: DataFrame, domain: str, run_ts) -> DataFrame:
    """One JSON envelope per sheet and year: metadata plus the records in
    sheet order, nulls kept."""
    key = "services" if domain == "worship" else domain + "s"
    data = records.withColumn("year", record_year(records))
    body_cols = [c for c in records.columns if c != "sheet_id"]
    date_col = F.col("service_date") if "service_date" in records.columns else F.try_to_date(F.col("date"), "yyyy-MM-dd")
    docs = (data.groupBy("sheet_id", "year")
            .agg(F.array_sort(F.collect_list(F.struct(F.col("source_row").alias("_o"), F.struct(*body_cols).alias("r"))))
                 .alias("rs"),
                 F.count(F.lit(1)).alias("n"), F.min(date_col).alias("start"), F.max(date_col).alias("end")))
    metadata = F.struct(F.lit(domain).alias("domain"), F.lit(config.DATASET_VERSION).alias("version"),
                        F.lit(run_ts).cast("timestamp").alias("generated_at"), F.col("n").alias("record_count"),
                        F.struct(F.col("start"), F.col("end")).alias("date_range"))
    envelope = F.struct(metadata.alias("metadata"), F.transform("rs", lambda x: x["r"]).alias(key))
    return docs.select("sheet_id", "year", F.to_json(envelope, {"ignoreNullFields": "false"}).alias("document"))


def export_envelopes(docs: DataFrame, path: str) -> None:
    """Write envelope documents as text, one a line, in a folder for each year; ``read_envelopes`` reads them.

    Each begins with its sheet's id, so the number of files doesn't grow with
    that of sheets. A year written before is replaced, so ``docs`` holds all sheets.
    """
    line = F.concat(F.lit('{"sheet_id":'), F.col("sheet_id").cast("string"), F.lit(","), F.substr("document", F.lit(2)))
    docs.select("year", line.alias("value")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("year").text(path)


def read_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """The exported documents as they were made, with ``sheet_id`` and the columns that their folders name."""
    head = r'^\{"sheet_id":(-?[0-9]+),'
    lines = spark.read.text(path)
    return lines.select(F.regexp_extract("value", head, 1).cast("bigint").alias("sheet_id"), *[c for c in lines.columns if c != "value"],
                        F.regexp_replace("value", head, "{").alias("document"))
