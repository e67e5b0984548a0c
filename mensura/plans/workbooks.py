"""Ingesting landed workbooks: reconcile with the manifest, decode, normalize.

Each landed workbook is screened by its bytes and decoded once; the decoded
cells and per-file statuses are written to the run's folder, and every later
step reads them from there, so no file is decoded twice and a lost executor
only costs the files of its task.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mensura.functions import expressions as E
from mensura.operators import reshape
from mensura.session import stored
from mensura.sources import ods


def source_manifest(manifest: DataFrame, landed: DataFrame, cells: DataFrame) -> DataFrame:
    """One row per listed path: first listing, number of listings and whether it arrived."""
    c = F.col
    listing = reshape.listing_by_path(manifest)
    arrived = landed.select("path").unionByName(cells.select("path")).distinct().withColumn("_p", F.lit(True))
    return listing.join(arrived, "path", "left").select(
        "path", c("file_ord").cast("bigint"), "service", "year",
        c("listings").cast("bigint"), c("_p").isNotNull().alias("present"),
    )


@dataclass
class WorkbookIngest:
    long: DataFrame
    rejects: DataFrame
    quarantine: DataFrame
    cells: DataFrame


def listed_landed(landed: DataFrame, manifest: DataFrame) -> DataFrame:
    return landed.join(manifest.select("path").distinct(), "path", "left_semi")


def ingest_workbooks(spark: SparkSession, landed: DataFrame, manifest: DataFrame, out: str,
                     held: DataFrame | None = None) -> WorkbookIngest:
    """Screen, decode and normalize the listed landed workbooks into folder `out`.

    Writes `cells`, `quarantine`, `long` and `rejects` under `out` and returns
    them read back. One bad file never stops the others. Paths of `held` have been
    delivered in another way: they are not quarantined.
    """
    decoded_path = os.path.join(out, "decoded")
    ods.decode_files(listed_landed(landed, manifest)).write.parquet(decoded_path)
    decoded = spark.read.parquet(decoded_path)
    cells = ods.cells_of(decoded)
    held = cells if held is None else held
    ods.scan_quarantine(manifest, landed, held, ods.file_status(decoded)).write.parquet(os.path.join(out, "quarantine"))
    norm = reshape.normalize(cells, manifest, both=True)
    norm.long.write.parquet(os.path.join(out, "long"))
    norm.rejects.write.parquet(os.path.join(out, "rejects"))
    read = spark.read.parquet
    return WorkbookIngest(
        read(os.path.join(out, "long")), read(os.path.join(out, "rejects")),
        read(os.path.join(out, "quarantine")), cells,
    )


def delivered(landed: DataFrame, manifest: DataFrame, cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(long table, quarantine) of all listed workbooks.

    A workbook's rows come from the cell table if that holds it, else from its landed file.
    """
    files = listed_landed(landed, manifest).join(cells.select("path").distinct(), "path", "left_anti")
    decoded = stored(ods.decode_files(files), "decoded")
    read = ods.cells_of(decoded)
    long = reshape.normalize_cells(cells.select(*read.columns).unionByName(read), manifest)
    return stored(long, "long"), ods.scan_quarantine(manifest, landed, cells, ods.file_status(decoded))


def preview_workbooks(landed: DataFrame, manifest: DataFrame, n: int = 5,
                      header_row: int = reshape.HEADER_ROW) -> DataFrame:
    """The first n non-empty rows below the header of each usable workbook's first sheet."""
    c = F.col
    decoded = ods.ods_scan(listed_landed(landed, manifest)).filter(c("sheet_idx") == reshape.DATA_SHEET)
    cells = stored(decoded, "cells")
    rows = cells.filter(c("row_idx") > header_row).select("path", "row_idx").distinct()
    ranked = rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy("path").orderBy("row_idx")).cast("int")
    ).filter(c("rank") <= n)
    headers = cells.filter(c("row_idx") == header_row).select(
        "path", "col_idx",
        E.clean_header(E.cell_text(c("cell_type"), c("text"), c("date_value"))).alias("header"),
    )
    return (
        cells.join(ranked, ["path", "row_idx"])
        .join(headers, ["path", "col_idx"], "left")
        .select("path", "rank", "row_idx", "col_idx", "header", "text")
    )


def ods_scan_typed(landed: DataFrame, header_row: int = reshape.HEADER_ROW) -> DataFrame:
    """Cells below the header of each first sheet, typed by a per-column inferred type.

    A column whose cells are all numeric is 'double', all dates 'timestamp',
    anything else 'string'; each cell carries its value in that type.
    """
    c = F.col
    decoded = ods.ods_scan(landed).filter((c("sheet_idx") == reshape.DATA_SHEET) & (c("row_idx") >= header_row))
    sheets = stored(decoded, "cells")
    cells = sheets.filter(c("row_idx") > header_row)
    numeric = c("cell_type").isin(*E.NUMERIC_CELL_TYPES)
    types = cells.groupBy("path", "col_idx").agg(
        F.min(numeric).alias("_all_numeric"), F.min(c("cell_type") == "date").alias("_all_date")
    ).withColumn(
        "inferred_type",
        F.when(c("_all_numeric"), "double").when(c("_all_date"), "timestamp").otherwise("string"),
    )
    headers = sheets.filter(c("row_idx") == header_row).select(
        "path", "col_idx", E.clean_header(E.cell_text(c("cell_type"), c("text"), c("date_value"))).alias("header")
    )
    return (
        cells.join(types, ["path", "col_idx"])
        .join(headers, ["path", "col_idx"], "left")
        .select(
            "path", "row_idx", "col_idx", "header", "inferred_type",
            F.when(c("inferred_type") == "double", c("number")).alias("value_double"),
            F.when(c("inferred_type") == "timestamp", c("date_value")).alias("value_timestamp"),
            F.when(c("inferred_type") == "string", c("text")).alias("value_string"),
        )
    )
