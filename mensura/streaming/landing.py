"""Workbooks ingested continuously as files land.

Landed files stream in (modification_time order within the source); each
micro-batch skips files already processed with the same modification time,
decodes the rest once into a staging folder, appends their quarantine rows,
long rows and rejects, and records them as processed. Reshaping is keyed by
path, so normalizing a batch of files gives exactly their share of the long
table. Replaying a batch after a crash rewrites the same batch folders. A
workbook that lands again with a later modification time replaces its earlier
rows: the long table shows each path as of its newest version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mensura.operators import reshape
from mensura.sources import ods
from mensura.streaming.feed_stream import file_stream, folder_exists, run_stream

LANDED_SCHEMA = "path string, modification_time timestamp_ntz, length bigint, content binary"


def read_landed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed-file rows under `path` as a stream."""
    return file_stream(spark, LANDED_SCHEMA, path, max_files_per_trigger)


def stream_workbooks(spark: SparkSession, stream: DataFrame, manifest: DataFrame, out: str,
                     checkpoint: str, trigger: dict | None = None) -> DataFrame:
    """Keep the long table under `out/long` current as workbooks land; returns it."""
    processed_path = os.path.join(out, "processed")
    listing = manifest.select("path").distinct()

    def batch_dir(name: str, batch_id: int) -> str:
        return os.path.join(out, name, f"batch={batch_id}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = batch.join(listing, "path", "left_semi")
        if folder_exists(spark, processed_path):
            done = spark.read.parquet(processed_path).filter(F.col("batch") != batch_id)
            files = files.join(done.select("path", "modification_time"), ["path", "modification_time"], "left_anti")
        newest = files.groupBy("path").agg(F.max("modification_time").alias("modification_time"))
        files = files.join(newest, ["path", "modification_time"], "left_semi").dropDuplicates(["path"])
        decoded_path = batch_dir("_decoded", batch_id)
        ods.decode_files(files).write.mode("overwrite").parquet(decoded_path)
        decoded = spark.read.parquet(decoded_path)
        quarantine = ods.file_status(decoded).join(
            manifest.groupBy("path").agg(F.min("file_ord").alias("file_ord")), "path"
        ).select("path", "file_ord", "reason")
        quarantine.write.mode("overwrite").parquet(batch_dir("quarantine", batch_id))
        norm = reshape.normalize(ods.cells_of(decoded), manifest, both=True)
        norm.long.write.mode("overwrite").parquet(batch_dir("long", batch_id))
        norm.rejects.write.mode("overwrite").parquet(batch_dir("rejects", batch_id))
        files.select("path", "modification_time").write.mode("overwrite").parquet(
            batch_dir("processed", batch_id)
        )

    run_stream(stream, checkpoint, handle, trigger)
    long_path = os.path.join(out, "long")
    if not folder_exists(spark, long_path):
        return spark.createDataFrame([], reshape.LONG_SCHEMA)
    newest = spark.read.parquet(processed_path).groupBy("path").agg(
        F.max_by("batch", F.struct("modification_time", "batch")).alias("batch")
    )
    long = spark.read.parquet(long_path).join(newest, ["path", "batch"], "left_semi")
    return long.select(*reshape.LONG_COLUMNS)
