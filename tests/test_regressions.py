"""Loads that fail or repeat, unreadable files, and ranks over large tables."""

import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F
from mensura.functions import expressions as E
from mensura.functions.ranking import global_rank
from mensura.plans.warehouse import Warehouse
from mensura.sources import ods
from mensura.sources.tables import read_star


def test_ranks_of_a_large_table_are_contiguous(spark, workdir):
    rows = spark.range(200_000).select(
        F.xxhash64("id").alias("order"), F.concat(F.lit("member "), F.sha2(F.col("id").cast("string"), 256)).alias("name")
    )
    path = os.path.join(workdir, "ranked")
    global_rank(rows, ["order"], "rank").write.parquet(path)
    back = spark.read.parquet(path)
    first = back.agg(F.min("rank"), F.max("rank"), F.count_distinct("rank")).first()
    assert tuple(first) == (1, 200_000, 200_000)
    half = back.agg(F.max(F.when(F.col("rank") <= 100_000, F.col("order"))), F.min(F.when(F.col("rank") > 100_000, F.col("order")))).first()
    assert half[0] < half[1]


def test_a_damaged_member_makes_a_workbook_unreadable(spark, small):
    landed = spark.read.parquet(os.path.join(small, "landed_files.parquet"))
    kinds = ods.payload_screen(landed).filter("kind = 'ods'").select("path").limit(1)
    good = landed.join(kinds, "path").first()
    with zipfile.ZipFile(io.BytesIO(good.content)) as book:
        at = book.getinfo("content.xml").header_offset + 60
    # Made up for the test: bytes of the compressed sheet are overwritten.
    bad = bytes(good.content[:at]) + b"\xff" * 40 + bytes(good.content[at + 40 :])
    rows = [("good", good.content), ("bad", bytearray(bad))]
    decoded = ods.decode_files(spark.createDataFrame(rows, "path string, content binary"))
    assert [r.path for r in ods.file_status(decoded).filter("reason = 'unreadable'").collect()] == ["bad"]
    assert {r.path for r in ods.cells_of(decoded).select("path").distinct().collect()} == {"good"}


def test_numbers_are_written_without_exponent(spark):
    values = {12345678.5: "12345678.5", 0.00025: "0.00025", -0.0001: "-0.0001", 3.0: "3", 87.53: "87.53", 20000000.0: "20000000"}
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", E.number_text(F.col("v")).alias("t")).collect()
    assert {r.v: r.t for r in rows} == values
