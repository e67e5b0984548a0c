"""The star schema: dimensions, keyed facts and surrogate ids.

Dimension members are numbered in first-seen order, where the position of a
long row is `(file_ord, col_idx, row_idx)`: the order in which the sheets are
listed, then column by column, then row by row. Ids of existing members never
change; new members get ids after the current maximum.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mensura.functions.ranking import global_rank

POSITION = ("file_ord", "col_idx", "row_idx")
MEMBER_DIMENSIONS = ("entity", "indicator", "service")
FACT_COLUMNS = ("entity_id", "indicator_id", "service_id", "month_id", "value")


def first_seen(long: DataFrame, dimensions: tuple[str, ...] = (*MEMBER_DIMENSIONS, "month")) -> DataFrame:
    """The distinct non-null values of some key columns in first-seen order, months as text.

    The keys are stacked as (dimension, member), grouped once and ranked together by
    (dimension, position); a member's rank within its dimension is that rank less the
    dimension's first one, of which there are as many as dimensions.
    """
    c = F.col
    keys = F.array(*[F.struct(F.lit(d).alias("dimension"), c(d).cast("string").alias("member")) for d in dimensions])
    # The least number of each file is found by hashing, the least pair only by sorting: few rows are left for it.
    place = F.shiftleft(c("col_idx").cast("bigint"), 32) + c("row_idx")
    first = c("first.place")
    members = (
        long.select("file_ord", place.alias("place"), F.inline(keys)).filter(c("member").isNotNull())
        .groupBy("dimension", "member", "file_ord").agg(F.min("place").alias("place"))
        .groupBy("dimension", "member").agg(F.min(F.struct("file_ord", "place")).alias("first"))
        .select(
            "dimension", "member", c("first.file_ord").cast("bigint").alias("first_file_ord"),
            F.shiftright(first, 32).cast("int").alias("first_col_idx"),
            first.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("first_row_idx"),
        )
    )
    order = ["first_file_ord", "first_col_idx", "first_row_idx"]
    ranked = global_rank(members, ["dimension", *order], "_rank")
    starts = ranked.groupBy("dimension").agg(F.min("_rank").alias("_start"))
    return ranked.join(F.broadcast(starts), "dimension").select(
        "dimension", "member", *order, (c("_rank") - c("_start") + 1).alias("seen_order")
    )


def member_table(members: DataFrame, dim: str, id_col: str) -> DataFrame:
    """One dimension of `first_seen` as (id, key), months with their year and number."""
    rows = members.filter(F.col("dimension") == dim)
    if dim != "month":
        return rows.select(F.col("seen_order").alias(id_col), F.col("member").alias(dim))
    rows = rows.withColumn("month", F.to_date("member"))
    return rows.select(
        F.col("seen_order").alias(id_col), "month", F.year("month").alias("year"), F.month("month").alias("month_num")
    )


def new_members(members: DataFrame, current: dict[str, DataFrame]) -> DataFrame:
    """The members of `first_seen` that `current` lacks, with ids after the largest of their dimension as seen_order."""
    c = F.col
    held = reduce(DataFrame.union, [
        current[dim].select(F.lit(dim).alias("dimension"), c(dim).cast("string").alias("member"), c(f"{dim}_id").alias("id"))
        for dim in (*MEMBER_DIMENSIONS, "month")
    ])
    absent = members.join(held.select("dimension", "member"), ["dimension", "member"], "left_anti")
    ranked = global_rank(absent, ["dimension", "seen_order"], "_rank")
    # One row for each dimension.
    starts = ranked.groupBy("dimension").agg(F.min("_rank").alias("_start")).join(
        held.groupBy("dimension").agg(F.max("id").alias("_last")), "dimension", "left"
    )
    number = F.coalesce("_last", F.lit(0)) + c("_rank") - c("_start") + 1
    return ranked.join(F.broadcast(starts), "dimension").select("dimension", "member", number.alias("seen_order"))


def distinct_members(long: DataFrame) -> DataFrame:
    """Entities, indicators and services in first-seen order, per dimension."""
    return first_seen(long, MEMBER_DIMENSIONS)


def month_dimension(long: DataFrame) -> DataFrame:
    """Observed months numbered by first position, with year and month number."""
    return member_table(first_seen(long, ("month",)), "month", "month_id")


def build_dimensions(long: DataFrame) -> DataFrame:
    """The four dimensions of a fresh load, as (dimension, member_id, member)."""
    return first_seen(long).select("dimension", F.col("seen_order").alias("member_id"), "member")


def dimension_tables(long: DataFrame) -> dict[str, DataFrame]:
    """The four dimension tables of a fresh load, in warehouse column names."""
    members = first_seen(long)
    return {dim: member_table(members, dim, f"{dim}_id") for dim in (*MEMBER_DIMENSIONS, "month")}


def key_maps(dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Business key to id for each dimension; a name held by several ids uses the smallest."""
    out = {}
    for dim in ("entity", "indicator", "service", "month"):
        table = dims[dim]
        out[dim] = (
            table.filter(F.col(dim).isNotNull())
            .groupBy(dim)
            .agg(F.min(f"{dim}_id").alias(f"{dim}_id"))
        )
    return out


def lookup_keys(long: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Swap the four business keys of each long row for ids; a miss gives null."""
    maps = key_maps(dims)
    # Feeds can bring any text as a service: Spark broadcasts what it measures to be small.
    out = (
        long.join(maps["entity"], "entity", "left")
        .join(maps["indicator"], "indicator", "left")
        .join(maps["service"], "service", "left")
        .join(maps["month"], "month", "left")
    )
    return out.select(
        "path", "row_idx", "col_idx", "entity_id", "indicator_id", "service_id", "month_id", "value"
    )


def split_facts(keyed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keyed long rows to (facts with positions, rejects with a reason)."""
    c = F.col
    ids_ok = (
        c("entity_id").isNotNull() & c("indicator_id").isNotNull()
        & c("service_id").isNotNull() & c("month_id").isNotNull()
    )
    facts = keyed.filter(ids_ok & c("value").isNotNull())
    rejects = keyed.filter(~(ids_ok & c("value").isNotNull())).withColumn(
        "reason", F.when(~ids_ok, "unknown_member").otherwise("missing_value")
    )
    return facts, rejects


def build_fact(long: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    return split_facts(lookup_keys(long, dims))[0]


def max_id(table: DataFrame, id_col: str) -> int:
    """The current largest id of a dimension (0 when empty): one scalar to the driver."""
    value = table.agg(F.max(id_col)).first()[0]
    return int(value or 0)


def append_members(existing: DataFrame, batch: DataFrame, dim: str, order_cols: list[str]) -> DataFrame:
    """New members of `batch` (absent from `existing` by exact key) with ids after the max.

    `batch` holds column `dim` and the columns of `order_cols`; the result has
    `{dim}_id`, `dim` and the order columns.
    """
    id_col = f"{dim}_id"
    known = existing.filter(F.col(dim).isNotNull()).select(dim).distinct()
    new = batch.filter(F.col(dim).isNotNull()).join(known, dim, "left_anti")
    start = max_id(existing, id_col)
    ranked = global_rank(new, order_cols, "_k")
    return ranked.withColumn(id_col, (F.col("_k") + F.lit(start)).cast("bigint")).drop("_k")


def surrogate_keys(existing_entity: DataFrame, long: DataFrame) -> DataFrame:
    """The entity dimension after appending the batch's unseen entities."""
    members = distinct_members(long).filter(F.col("dimension") == "entity").select(
        F.col("member").alias("entity"), "seen_order"
    )
    new = append_members(existing_entity, members, "entity", ["seen_order"])
    old = existing_entity.select("entity_id", "entity", F.lit(False).alias("is_new"))
    return old.unionByName(new.select("entity_id", "entity", F.lit(True).alias("is_new")))


def star_join(star: dict[str, DataFrame]) -> DataFrame:
    """Every fact whose four ids all match a dimension row, with its names and month."""
    return (
        star["fact"]
        .join(star["entity"].select("entity_id", "entity"), "entity_id")
        .join(star["indicator"].select("indicator_id", "indicator"), "indicator_id")
        .join(star["service"].select("service_id", "service"), "service_id")
        .join(star["month"].select("month_id", "month"), "month_id")
        .select("entity_id", "entity", "indicator", "service", "month", "value")
    )
