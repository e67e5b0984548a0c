"""A global 1-based rank that never funnels all rows through one task.

`row_number()` over an unpartitioned window sorts every row in a single task.
Here the rows are range-partitioned by the ordering, numbered within each
partition, and shifted by the running total of the partition sizes; only the
table of partition sizes (one row per partition) is ordered globally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mensura.session import stored


def global_rank(df: DataFrame, order_cols: list[str], name: str, partitions: int | None = None) -> DataFrame:
    """Add column `name`, the 1-based rank of each row by `order_cols`.

    The ordering must be unique for the rank to be deterministic. The ranges are
    stored with their numbers before they are counted: Spark samples the bounds
    of a range partitioning anew whenever it plans one, so sizes taken from a
    second plan would not fit the rows of the first.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(df.repartitionByRange(n, *order_cols).withColumn("_part", F.spark_partition_id()), "ranges")
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order_cols))
    )
    sizes = ranged.groupBy("_part").agg(F.count("*").alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: a bounded table, safe to broadcast.
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )
