"""Month-per-column sheets to one long table, as one plan over many sheets.

A workbook sheet arrives as cell rows `(path, sheet_idx, row_idx, col_idx,
cell_type, text, number, date_value)`. Instead of reshaping each sheet on its
own (one job per file), every step below is a join or an aggregation keyed by
path, so thousands of sheets with different headers are reshaped by a single
Spark plan:

1. header cells are the cells of the header row; data cells lie below it;
2. live columns are the columns holding at least one present data cell;
3. the first two live columns identify the entity and the indicator, and a
   later column is a month column when its cleaned header looks like one;
4. kept rows are data rows with at least one present month cell;
5. each kept row is paired with every month column of its sheet, and the cell
   at that position (or nothing) supplies the value.

Keys are `(path, col_idx)` for columns and `(path, row_idx)` for rows. Cells are
shuffled once, by blocks of rows, so that a large sheet spreads over many tasks. What
belongs to a whole sheet (its columns and its listing) is one small record, which
follows to each of its blocks and meets the rows where they are gathered.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mensura.functions import expressions as E
from mensura.session import stored

HEADER_ROW = 8
DATA_SHEET = 0
BLOCK_ROWS = 4096
# Cells that one task gathers into rows: some 100 MB, which it can sort in memory.
PART_CELLS = 250_000

LONG_COLUMNS = ("file_ord", "path", "row_idx", "col_idx", "entity", "indicator", "service", "month", "value")
LONG_SCHEMA = (
    "file_ord bigint, path string, row_idx int, col_idx int, entity string, "
    "indicator string, service string, month date, value double"
)
REJECT_SCHEMA = "path string, row_idx int, col_idx int, raw string, reason string"


def data_sheet_cells(cells: DataFrame, sheet_idx: int = DATA_SHEET) -> DataFrame:
    """Cells of the data sheet with presence and shown text (copies not yet merged)."""
    c = F.col
    return (
        cells.filter(c("sheet_idx") == sheet_idx)
        .select("path", "row_idx", "col_idx", "cell_type", "text", "number", "date_value")
        .withColumn("present", ~E.is_missing_cell(c("cell_type"), c("text")))
        .withColumn("shown", E.cell_text(c("cell_type"), c("text"), c("date_value")))
    )


def one_per_position(cells: DataFrame) -> DataFrame:
    """Merge exact copies of a cell: one row per (path, row_idx, col_idx)."""
    return cells.dropDuplicates(["path", "row_idx", "col_idx"])


def listing_by_path(manifest: DataFrame) -> DataFrame:
    """One row per listed path: file_ord, service and year of its first listing."""
    first = F.min_by(F.struct("file_ord", "service", "year"), F.col("file_ord"))
    return (
        manifest.groupBy("path")
        .agg(first.alias("first"), F.count("*").alias("listings"))
        .select("path", "first.file_ord", "first.service", "first.year", "listings")
    )


def tag_source(cells: DataFrame, manifest: DataFrame) -> DataFrame:
    """Listed paths present in the cells, with their listing and distinct cell count."""
    counts = (
        cells.select("path", "sheet_idx", "row_idx", "col_idx")
        .dropDuplicates()
        .groupBy("path")
        .agg(F.count("*").alias("n_cells"))
    )
    return counts.join(listing_by_path(manifest), "path").select(
        "path", "file_ord", "service", "year", "n_cells"
    )


@dataclass
class SheetLayout:
    """The lazily built stages of reshaping a set of data-sheet cells.

    Aggregates over cells use only duplicate-insensitive functions (max of
    flags and texts, distinct month cells), so exact copies of a cell need no
    separate pass.
    """

    cells: DataFrame  # data-sheet cells, copies included
    headers: DataFrame  # (path, col_idx, header_raw, header)
    live: DataFrame  # (path, col_idx, header): columns with a present data cell
    roles: DataFrame  # (path, col_idx, position, header, role)
    months: DataFrame  # month columns with label, month, year, month_num, reason
    kept_rows: DataFrame  # (path, row_idx, entity, indicator, _readings, and file_ord and service if listed)
    header_row: int

    def unpivoted(self, valid_only: bool = False) -> DataFrame:
        """Each kept row with each month column of its sheet; missing cells are null."""
        c = F.col
        rows = self.kept_rows
        if valid_only:
            rows = rows.filter(c("entity").isNotNull() & c("indicator").isNotNull())
        kept = [k for k in rows.columns if k != "_readings"]
        grid = rows.select(*kept, F.inline("_readings"))
        if valid_only:
            grid = grid.filter(c("month").isNotNull())
        cell_type, text, number = c("cell.cell_type"), c("cell.text"), c("cell.number")
        return grid.select(
            *kept, "col_idx", "header", "month", cell_type.alias("cell_type"),
            E.cell_raw(cell_type, text, number, c("cell.date_value")).alias("raw"),
            E.round3(E.cell_number(cell_type, text, number)).alias("value"),
        )


def sheet_layout(
    cells: DataFrame, header_row: int = HEADER_ROW, checkpoint_roles: bool = False,
    listing: DataFrame | None = None, parts: int | None = None,
) -> SheetLayout:
    """Build every reshaping stage over the data-sheet cells of many workbooks.

    With a `listing` (path, file_ord, service), only its workbooks have columns and rows.

    With `checkpoint_roles`, the per-column roles (one row per live column, a
    small table) are computed once and stored in the session's checkpoint
    folder, so the stages that read them do not each scan the cells again, and
    Spark knows their size.

    Cells are gathered into rows in `parts` tasks, by default as many as Spark finds fit.
    """
    c = F.col
    sheet = data_sheet_cells(cells)
    # A text is grouped by first: its maximum is a sorted aggregation, which then sees few rows.
    columns = (
        sheet.filter(c("row_idx") >= header_row)
        .groupBy("path", "col_idx", F.when(c("row_idx") == header_row, c("shown")).alias("header_raw"))
        .agg(
            F.max((c("row_idx") > header_row) & c("present")).alias("live"),
            F.max(c("row_idx") == header_row).alias("has_header"),
            F.max("row_idx").alias("last_row"),
        )
        .groupBy("path", "col_idx")
        .agg(*[F.max(k).alias(k) for k in ("header_raw", "live", "has_header", "last_row")])
    )
    if listing is not None:
        columns = columns.join(listing.select("path"), "path", "left_semi")
    headers = columns.filter(c("has_header")).select(
        "path", "col_idx", "header_raw", E.clean_header(c("header_raw")).alias("header")
    )
    live = columns.filter(c("live")).select(
        "path", "col_idx", "header_raw", E.clean_header(c("header_raw")).alias("header"), "last_row"
    )
    position = F.row_number().over(Window.partitionBy("path").orderBy("col_idx"))
    roles = live.withColumn("position", position.cast("int")).withColumn(
        "role",
        F.when(c("position") == 1, "entity")
        .when(c("position") == 2, "indicator")
        .when(E.is_month_header(c("header")), "month")
        .otherwise("ignored"),
    ).select("path", "col_idx", "position", "header", "role", "last_row")
    if checkpoint_roles:
        roles = stored(roles, "roles")
    label = E.month_label(c("header"))
    months = (
        roles.filter(c("role") == "month")
        .withColumn("label", label)
        .withColumn("month", E.month_from_label(c("label")))
        .withColumn("reason", E.month_reason(c("label")))
        .select(
            "path", "col_idx", "header", "label", "month",
            F.year("month").alias("year"), F.month("month").alias("month_num"), "reason",
        )
    )
    # One row for each sheet, bounded by its width.
    month_column = F.struct("col_idx", "header", E.month_from_label(label).alias("month"))
    sheets = roles.groupBy("path").agg(
        F.max(F.when(c("role") == "entity", c("col_idx"))).alias("_entity_at"),
        F.max(F.when(c("role") == "indicator", c("col_idx"))).alias("_indicator_at"),
        F.collect_list(F.when(c("role") == "month", month_column)).alias("_months"),
        F.max("last_row").alias("_last_row"),
    ).filter(F.size("_months") > 0)
    if listing is not None:
        sheets = sheets.join(listing, "path")
    block = F.floor(c("row_idx") / BLOCK_ROWS).alias("_block")
    blocks = F.sequence(F.lit(0).cast("bigint"), F.floor(c("_last_row") / BLOCK_ROWS))
    sheets = sheets.withColumn("_block", F.explode(blocks))
    # Exact copies of a cell are equal structs and merge in array_distinct.
    cell = F.struct(
        c("col_idx").alias("key"),
        F.struct("cell_type", "text", "number", "date_value").alias("value"),
    )
    # Cells are dealt out before they are gathered: lists save nothing on the way, and
    # gathering them where they are read would sort all of them there.
    dealt = [*([] if parts is None else [parts]), "path", "_block"]
    rows = (
        sheet.filter((c("row_idx") > header_row) & c("present"))
        .select("path", block, "row_idx", "col_idx", "cell_type", "text", "number", "date_value")
        .repartition(*dealt)
        .groupBy("path", "_block", "row_idx")
        .agg(F.map_from_entries(F.array_distinct(F.collect_list(cell))).alias("_cells"))
    )
    readings = F.transform("_months", lambda m: F.struct(
        m["col_idx"].alias("col_idx"), m["header"].alias("header"), m["month"].alias("month"),
        c("_cells")[m["col_idx"]].alias("cell"),
    ))
    kept_rows = (
        rows.join(sheets.hint("shuffle_hash"), ["path", "_block"])
        .filter(F.exists("_months", lambda m: F.map_contains_key("_cells", m["col_idx"])))
        .select(
            "path", "row_idx", c("_cells")[c("_entity_at")]["text"].alias("entity"),
            c("_cells")[c("_indicator_at")]["text"].alias("indicator"), readings.alias("_readings"),
            *([] if listing is None else ["file_ord", "service"]),
        )
    )
    return SheetLayout(
        sheet, headers, live.drop("last_row"), roles.drop("last_row"), months, kept_rows, header_row
    )


# ---------------------------------------------------------------------------
# Single stages, each over all sheets of the cell table.


def drop_empty_columns(cells: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    c = F.col
    layout = sheet_layout(cells, header_row)
    counts = (
        layout.cells.filter((c("row_idx") > header_row) & c("present"))
        .groupBy("path", "col_idx")
        .agg(F.count_distinct("row_idx").alias("n_present"))
    )
    return layout.live.join(counts, ["path", "col_idx"]).select(
        "path", "col_idx", c("header_raw").alias("header"), "n_present"
    )


def clean_headers(cells: DataFrame) -> DataFrame:
    return sheet_layout(cells).headers


def select_month_columns(cells: DataFrame) -> DataFrame:
    return sheet_layout(cells).roles


def drop_empty_rows(cells: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    return sheet_layout(cells, header_row).kept_rows.select(
        "path", "row_idx", "entity", "indicator",
        F.size(F.filter("_readings", lambda r: r["cell"].isNotNull())).cast("int").alias("n_present_months"),
    )


def unpivot_months(cells: DataFrame) -> DataFrame:
    return sheet_layout(cells).unpivoted().select(
        "path", "row_idx", "col_idx", "entity", "indicator", "header", "cell_type", "raw"
    )


def parse_number(cells: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    c = F.col
    return (
        one_per_position(data_sheet_cells(cells).filter(c("row_idx") > header_row))
        .select(
            "path", "row_idx", "col_idx", "cell_type", "text",
            E.cell_number(c("cell_type"), c("text"), c("number")).alias("value"),
        )
    )


def round_measure(cells: DataFrame) -> DataFrame:
    return parse_number(cells).select(
        "path", "row_idx", "col_idx", "value", E.round3(F.col("value")).alias("rounded")
    )


def normalize_month_label(cells: DataFrame) -> DataFrame:
    return sheet_layout(cells).months.select("path", "col_idx", "header", "label")


def month_start_date(cells: DataFrame) -> DataFrame:
    return sheet_layout(cells).months.select(
        "path", "col_idx", "label", "month", "year", "month_num", "reason"
    )


def month_header_audit(cells: DataFrame) -> DataFrame:
    """Month columns whose selection and parsing disagree."""
    c = F.col
    roles = sheet_layout(cells).roles.filter(c("position") > 2)
    label = E.month_label(c("header"))
    checked = roles.withColumn("label", label).withColumn("month", E.month_from_label(c("label")))
    selected_unparsed = checked.filter((c("role") == "month") & c("month").isNull()).select(
        "path", "col_idx", "header", F.lit("selected_unparsed").alias("issue"),
        E.month_reason(c("label")).alias("reason"),
    )
    parsed_not_selected = checked.filter((c("role") == "ignored") & c("month").isNotNull()).select(
        "path", "col_idx", "header", F.lit("parsed_not_selected").alias("issue"),
        F.lit(None).cast("string").alias("reason"),
    )
    return selected_unparsed.unionByName(parsed_not_selected)


# ---------------------------------------------------------------------------
# The composite: listed sheets to the typed long table and its rejects.


@dataclass
class Normalized:
    long: DataFrame  # LONG_SCHEMA
    rejects: DataFrame  # REJECT_SCHEMA
    layout: SheetLayout
    listing: DataFrame  # listed paths present in the cells


def normalize(cells: DataFrame, manifest: DataFrame, both: bool = False) -> Normalized:
    """Reshape the listed sheets into the long table and record what is discarded.

    With `both`, for callers that read the long table and the rejects, the kept rows
    with their month cells are stored, so that the cells are reshaped once for both.

    Only paths listed in the manifest are read; each takes file_ord and service
    from its first listing. A long row is a kept row with a non-null entity and
    indicator under a month column with a valid month; its value is the rounded
    number of the cell, null when the cell is missing or not a number.

    The cells are counted first, as stored tables do from their metadata. Spark sizes its
    tasks by compressed bytes, and cells compress so well that such a task would sort
    millions of them, more than its memory holds.
    """
    c = F.col
    listing = listing_by_path(manifest).select("path", "file_ord", "service")
    parts = cells.count() // PART_CELLS + 1
    layout = sheet_layout(cells, checkpoint_roles=True, listing=listing, parts=parts)
    if both:
        layout.kept_rows = stored(layout.kept_rows, "kept_rows")
    valid = layout.unpivoted(valid_only=True)
    long = valid.select(
        c("file_ord").cast("bigint"), "path", "row_idx", "col_idx", "entity", "indicator",
        "service", "month", "value",
    )
    unparsed = layout.months.filter(c("month").isNull()).select(
        "path", F.lit(None).cast("int").alias("row_idx"), "col_idx",
        c("header").alias("raw"), F.lit("month_unparsed").alias("reason"),
    )
    null_id = layout.kept_rows.filter(c("entity").isNull() | c("indicator").isNull()).select(
        "path", "row_idx", F.lit(None).cast("int").alias("col_idx"),
        F.lit(None).cast("string").alias("raw"), F.lit("null_identifier").alias("reason"),
    )
    missing = valid.filter(c("value").isNull()).select(
        "path", "row_idx", "col_idx", "raw", F.lit("missing_value").alias("reason")
    )
    rejects = unparsed.unionByName(null_id).unionByName(missing)
    return Normalized(long, rejects, layout, listing)


def normalize_cells(cells: DataFrame, manifest: DataFrame) -> DataFrame:
    return normalize(cells, manifest).long


def ingest_rejects(cells: DataFrame, manifest: DataFrame) -> DataFrame:
    return normalize(cells, manifest).rejects


def recover_readings(cells: DataFrame, manifest: DataFrame) -> DataFrame:
    """The readings of the listed sheets, with those that normalizing loses or misscales.

    Any column after the first two counts whose header names a month, also one such as
    'mar/19', and numbers are read as the sheet shows them (`displayed_number`).
    `loaded_value` is the cell's value in the normalized long table, null where it has none.
    """
    c = F.col
    listing = listing_by_path(manifest).select("path", "file_ord", "service")
    layout = sheet_layout(cells, checkpoint_roles=True, listing=listing)
    labelled = E.month_from_label(E.month_label(c("header")))
    columns = layout.roles.select(
        "path", "col_idx", "position", F.coalesce(labelled, E.month_from_name(c("header"))).alias("month"),
        ((c("role") == "month") & labelled.isNotNull()).alias("loaded"),
    ).filter((c("position") <= 2) | c("month").isNotNull())
    data = layout.cells.filter((c("row_idx") > layout.header_row) & c("present")).join(columns, ["path", "col_idx"])
    value = E.round3(E.displayed_number(c("cell_type"), c("text"), c("number")))
    loaded = F.when(c("loaded"), E.round3(E.cell_number(c("cell_type"), c("text"), c("number"))))
    reading = F.struct("col_idx", "month", value.alias("value"), loaded.alias("loaded_value"))
    # A row's readings are bounded by the width of its sheet; copies of a cell are equal.
    rows = data.groupBy("path", "row_idx").agg(
        F.max(F.when(c("position") == 1, c("text"))).alias("entity"),
        F.max(F.when(c("position") == 2, c("text"))).alias("indicator"),
        F.collect_set(F.when((c("position") > 2) & value.isNotNull(), reading)).alias("_readings"),
    ).filter(c("entity").isNotNull() & c("indicator").isNotNull())
    return rows.select("path", "row_idx", "entity", "indicator", F.inline("_readings")).join(listing, "path").select(
        c("file_ord").cast("bigint"), "path", "row_idx", "col_idx", "entity", "indicator", "service", "month",
        "value", "loaded_value",
    )
