"""Sheet exports: deliveries, current exports, header layouts and long-form cells.

A sheet export arrives as rows of ``sheet_rows`` (one row per sheet row, cells
as an array). An export may be delivered twice with identical rows, and exports
may land out of order. The functions here give each export one set of rows,
pick the current export per sheet, and describe each export's header layout
once per export, so that per-row work needs one join and no pivot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotaflow.functions.text import blank_trim, is_blank, utrim



def _empty_ints() -> Column:
    return F.array().cast("array<int>")


def distinct_rows(sheet_rows: DataFrame) -> DataFrame:
    """One row per (snapshot_id, row_no).

    Rows sharing (snapshot_id, row_no) are identical copies of one delivery,
    so a plain ``distinct`` removes them: a hash aggregate on the whole row,
    partial before the shuffle, with no per-group buffer of the cells array
    (``dropDuplicates`` would keep a first() buffer and sort instead).
    """
    return sheet_rows.distinct()


def exports(sheet_rows: DataFrame) -> DataFrame:
    """One row per export: sheet, export time and first and last landing time."""
    return (sheet_rows.groupBy("snapshot_id", "sheet_id")
            .agg(F.max("exported_at").alias("exported_at"),
                 F.min("landed_at").alias("landed_at"),
                 F.max("landed_at").alias("last_landed_at")))


def current_exports(sheet_rows: DataFrame) -> DataFrame:
    """Per sheet the export with the latest exported_at, ties to the larger snapshot_id."""
    order = F.struct("exported_at", "snapshot_id")
    return (exports(sheet_rows).groupBy("sheet_id")
            .agg(F.max_by(F.struct("snapshot_id", "exported_at"), order).alias("c"))
            .select("sheet_id", "c.snapshot_id", "c.exported_at"))


def current_rows(sheet_rows: DataFrame) -> DataFrame:
    """The rows of each sheet's current export.

    Older exports are most of the table. The current ones are listed by one
    number a sheet, which every task gets, so rows of older exports are dropped
    where they are read and never shuffled.
    """
    current = current_exports(sheet_rows).select("snapshot_id")
    return sheet_rows.join(F.broadcast(current), "snapshot_id", "left_semi")


def _header_rows(sheet_rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Per export: header_rows and the raw top (department) and name rows.

    ``registry`` states the header rows of each sheet, or of each export if it has snapshot ids.
    """
    hr = F.coalesce(F.col("header_rows"), F.lit(2))
    known = "snapshot_id" if "snapshot_id" in registry.columns else "sheet_id"
    heads = (sheet_rows.filter(F.col("row_no") <= 2)
             .join(registry.select(known, "header_rows"), known, "left")
             .withColumn("header_rows", hr)
             .filter(F.col("row_no") <= F.col("header_rows"))
             .groupBy("snapshot_id", "sheet_id", "header_rows")
             .agg(F.collect_list(F.struct("row_no", "cells")).alias("hr_rows"))
             .withColumn("r1", F.get(F.filter("hr_rows", lambda r: r["row_no"] == 1), 0)["cells"])
             .withColumn("r2", F.get(F.filter("hr_rows", lambda r: r["row_no"] == 2), 0)["cells"]))
    two = F.col("header_rows") == 2
    return heads.select(
        "snapshot_id", "sheet_id", "header_rows",
        F.when(two, F.col("r1")).alias("top_row"),
        F.when(two, F.col("r2")).otherwise(F.col("r1")).alias("name_row"))


def recognised_header_rows(sheet_rows: DataFrame, header_map: DataFrame) -> DataFrame:
    """The header rows of each export by its own content, for sheets that nobody registered.

    There are two if more cells of row 2 than of row 1 are configured column
    names, trimmed but with their case; else one. A missing row has none.
    """
    names = F.broadcast(header_map.select("source_header").distinct())  # fixed configuration
    cells = sheet_rows.where("row_no <= 2").select("snapshot_id", "row_no", F.posexplode("cells").alias("pos", "cell"))
    known = lambda n: F.count_distinct(F.when(F.col("row_no") == n, F.col("pos")))
    found = cells.join(names, utrim("cell") == names["source_header"]).groupBy("snapshot_id").agg((known(2) > known(1)).alias("two"))
    return (sheet_rows.select("snapshot_id").distinct().join(found, "snapshot_id", "left")
            .select("snapshot_id", F.when(F.col("two"), 2).otherwise(1).alias("header_rows")))


def header_layouts(sheet_rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Per export: width, trimmed headers and departments, one entry per column.

    Header of column n: the name row's trimmed cell, else (two header rows) the
    top row's, else 'Column<n>'. Department: the top row's trimmed cell when
    both header cells are filled, else ''. No filling across merged cells.
    """
    heads = _header_rows(sheet_rows, registry)
    width = F.greatest(F.size(F.coalesce("top_row", F.array())),
                       F.size(F.coalesce("name_row", F.array())))
    idx = F.when(F.col("width") > 0, F.sequence(F.lit(0), F.col("width") - 1)).otherwise(_empty_ints())

    def header(i: Column) -> Column:
        name = utrim(F.get(F.col("name_row"), i))
        top = utrim(F.get(F.col("top_row"), i))
        return (F.when(~is_blank(name), name)
                .when(~is_blank(top), top)
                .otherwise(F.concat(F.lit("Column"), (i + 1).cast("string"))))

    def department(i: Column) -> Column:
        name = F.get(F.col("name_row"), i)
        top = F.get(F.col("top_row"), i)
        return F.when(~is_blank(name) & ~is_blank(top), utrim(top)).otherwise(F.lit(""))

    return (heads.withColumn("width", width)
            .select("snapshot_id", "sheet_id", "header_rows", "width",
                    F.transform(idx, header).alias("headers"),
                    F.transform(idx, department).alias("departments")))


def field_layouts(layouts: DataFrame, header_map: DataFrame) -> DataFrame:
    """Per export: where each configured field lives.

    ``content`` maps each content field to its column positions (0-based, left
    to right); ``slots`` lists the role slots present, ordered by slot_order,
    with role, department, role-set flags and column positions. header_map is
    a fixed configuration table, so it is broadcast.
    """
    hm = F.broadcast(header_map)
    slot_dim = F.broadcast(
        header_map.filter(F.col("slot_order").isNotNull())
        .groupBy("field")
        .agg(F.min("slot_order").alias("slot_order"), F.min("role").alias("role"),
             F.min("department").alias("cfg_department"),
             F.max("core_role").alias("in_core"), F.max("all_role").alias("in_all")))
    located = (layouts.select("snapshot_id", "departments",
                              F.posexplode("headers").alias("pos", "header"))
               .join(hm, F.col("header") == hm["source_header"])
               .groupBy("snapshot_id", "field")
               .agg(F.sort_array(F.collect_list("pos")).alias("cols"),
                    F.min_by(F.get(F.col("departments"), F.col("pos")), F.col("pos")).alias("sheet_department")))
    with_slots = located.join(slot_dim, "field", "left")
    department = F.coalesce(F.col("cfg_department"), F.col("sheet_department"), F.lit(""))
    slot = F.struct(F.col("slot_order"), F.col("field").alias("slot"), F.col("role"),
                    department.alias("department"), F.col("in_core"), F.col("in_all"), F.col("cols"))
    per_export = (with_slots.groupBy("snapshot_id")
                  .agg(F.map_from_entries(F.collect_list(
                          F.when(F.col("slot_order").isNull(), F.struct("field", "cols")))).alias("content"),
                       F.array_sort(F.collect_list(
                          F.when(F.col("slot_order").isNotNull(), slot))).alias("slots")))
    return layouts.join(per_export, "snapshot_id", "left")


def pick_value(cols: Column, cells: Column | None = None) -> Column:
    """The leftmost non-blank raw cell among ``cols`` (a placeholder counts), else ''."""
    cells = F.col("cells") if cells is None else cells
    values = F.transform(F.coalesce(cols, _empty_ints()), lambda i: F.get(cells, i))
    return F.coalesce(F.get(F.filter(values, lambda v: ~is_blank(v)), 0), F.lit(""))


def trimmed_value(cols: Column) -> Column:
    """The same without white space around it; each cell is trimmed once."""
    values = F.transform(cols, lambda i: blank_trim(F.get(F.col("cells"), i)))
    return F.coalesce(F.get(F.filter(values, lambda v: v != ""), 0), F.lit(""))


def content_value(field: str) -> Column:
    """Raw value of a content field in a row joined to its field layout."""
    return pick_value(F.try_element_at(F.col("content"), F.lit(field)))


def numbered_exports(sheet_rows: DataFrame) -> DataFrame:
    """``exports`` with each one's place among those of its sheet, ``nth`` from 1, and their number, ``of``.

    Exports are ordered by export time, then snapshot_id. Each month of a sheet
    is ordered by itself and starts after the months before it, so a sheet with
    many exports isn't sorted in one task.
    """
    dated = exports(sheet_rows).withColumn("month", F.trunc("exported_at", "month"))
    earlier = Window.partitionBy("sheet_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = (dated.groupBy("sheet_id", "month").agg(F.count(F.lit(1)).alias("n"))
              .select("sheet_id", "month", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                      F.sum("n").over(Window.partitionBy("sheet_id")).alias("of")))
    within = F.row_number().over(Window.partitionBy("sheet_id", "month").orderBy("exported_at", "snapshot_id"))
    return (dated.withColumn("within", within).join(months, ["sheet_id", "month"])
            .withColumn("nth", F.col("before") + F.col("within")).drop("month", "within", "before"))


def data_rows(sheet_rows: DataFrame, layouts: DataFrame, restrict: bool = True, once: bool = True) -> DataFrame:
    """Data rows of the exports in ``layouts``, each carrying its export's layout.

    data_row counts data rows from 1: exports are complete, so it is the sheet
    row number less the header rows. Wholly empty rows are kept. With
    ``restrict=False`` the caller has already limited ``sheet_rows`` to the
    exports of ``layouts``, and repeated deliveries are dropped directly. With
    ``once=False`` they stay, which saves a shuffle of all cells where repeated
    rows don't matter.
    """
    if restrict:
        sheet_rows = sheet_rows.join(layouts.select("snapshot_id"), "snapshot_id", "left_semi")
    rows = distinct_rows(sheet_rows.repartition("snapshot_id")) if once else sheet_rows  # one shuffle for this and the join
    return (rows.join(layouts.drop("sheet_id"), "snapshot_id")
            .filter(F.col("row_no") > F.col("header_rows"))
            .withColumn("data_row", (F.col("row_no") - F.col("header_rows")).cast("int")))


def sheet_cells(sheet_rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Every data-row cell of every export, with its column's header and department."""
    layouts = header_layouts(sheet_rows, registry)
    rows = data_rows(sheet_rows, layouts)
    idx = F.when(F.col("width") > 0, F.sequence(F.lit(0), F.col("width") - 1)).otherwise(_empty_ints())
    return (rows.select("snapshot_id", "sheet_id", "row_no", "data_row", "cells", "headers", "departments",
                        F.explode(idx).alias("i"))
            .select("snapshot_id", "sheet_id", F.col("row_no").cast("int").alias("row_no"), "data_row",
                    (F.col("i") + 1).cast("int").alias("col_no"),
                    F.get(F.col("headers"), F.col("i")).alias("header"),
                    F.get(F.col("departments"), F.col("i")).alias("department"),
                    F.coalesce(F.get(F.col("cells"), F.col("i")), F.lit("")).alias("value")))
