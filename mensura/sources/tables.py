"""Reading the input tables of a data folder.

Each table is one Parquet file or folder named `<table>.parquet` under a root
folder. Reads are lazy; Catalyst prunes columns and pushes filters into the
Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Input tables of the indicator domain.
SHEET_CELLS = "sheet_cells"
LANDED_FILES = "landed_files"
FILE_MANIFEST = "file_manifest"
INDICATOR_FEED = "indicator_feed"
WH_SERVICE = "wh_service"
WH_MONTH = "wh_month"
WH_INDICATOR = "wh_indicator"
WH_ENTITY = "wh_entity"
WH_FACT = "wh_fact"


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read table `name` from the data folder `root`."""
    return spark.read.parquet(table_path(root, name))


def read_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five warehouse tables keyed by their short names."""
    return {
        "fact": read_table(spark, root, WH_FACT),
        "entity": read_table(spark, root, WH_ENTITY),
        "indicator": read_table(spark, root, WH_INDICATOR),
        "service": read_table(spark, root, WH_SERVICE),
        "month": read_table(spark, root, WH_MONTH),
    }
