"""Audits and profiles of the long table and the warehouse.

Each audit returns the violations or findings as rows instead of failing, so a
load can report every problem at once. All of them are aggregations keyed by
the rule's key; none collects a group into one task.
"""

from __future__ import annotations

import sys

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType
from pyspark import cloudpickle

# Functions of this module run in Python workers; ship them by value so the
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

from mensura.functions import expressions as E
from mensura.operators.star import distinct_members, star_join

READING_KEY = ["entity", "indicator", "service", "month"]
SERIES_KEY = ["entity", "indicator", "service"]

# Warehouse table names used in audit output.
TABLE_NAMES = {
    "entity": "wh_entity",
    "indicator": "wh_indicator",
    "service": "wh_service",
    "month": "wh_month",
    "fact": "wh_fact",
}

# Longest allowed business key, in Unicode code points.
KEY_LENGTH_LIMITS = {"entity": 100, "service": 10}


def _violation(df: DataFrame, table: str, rule: str, detail, n) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
        detail.cast("string").alias("detail"), n.cast("bigint").alias("n"),
    )


def check_constraints(star: dict[str, DataFrame], names: dict[str, str] = TABLE_NAMES) -> DataFrame:
    """Violations of keys, uniqueness, not-null and length rules, one row per group.

    `star` holds the four dimensions and, optionally, the fact table.
    """
    c = F.col
    parts = []
    for dim in ("entity", "indicator", "service", "month"):
        table, id_col = star[dim], f"{dim}_id"
        name = names[dim]
        key = F.date_format(c(dim), "yyyy-MM-dd") if dim == "month" else c(dim)
        ids = table.groupBy(id_col).agg(F.count("*").alias("n")).filter(c("n") > 1)
        parts.append(_violation(ids, name, "duplicate_id", c(id_col), c("n")))
        keys = (
            table.filter(c(dim).isNotNull()).groupBy(key.alias("key"))
            .agg(F.count("*").alias("n")).filter(c("n") > 1)
        )
        parts.append(_violation(keys, name, "duplicate_key", c("key"), c("n")))
        nulls = table.filter(c(dim).isNull()).agg(F.count("*").alias("n")).filter(c("n") > 0)
        parts.append(_violation(nulls, name, "null_key", F.lit("*"), c("n")))
        if dim in KEY_LENGTH_LIMITS:
            long_keys = (
                table.filter(F.length(c(dim)) > KEY_LENGTH_LIMITS[dim])
                .groupBy(id_col).agg(F.count("*").alias("n"))
            )
            parts.append(_violation(long_keys, name, "too_long", c(id_col), c("n")))
    if "fact" not in star:
        return _union_all(parts)
    fact = star["fact"]
    nulls = fact.filter(c("value").isNull()).agg(F.count("*").alias("n")).filter(c("n") > 0)
    parts.append(_violation(nulls, names["fact"], "null_value", F.lit("*"), c("n")))
    ids = ["entity_id", "indicator_id", "service_id", "month_id"]
    dups = fact.groupBy(*ids).agg(F.count("*").alias("n")).filter(c("n") > 1)
    parts.append(_violation(dups, names["fact"], "duplicate_fact", F.concat_ws("/", *ids), c("n")))
    return _union_all(parts)


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_keys(star: dict[str, DataFrame]) -> DataFrame:
    """Fact id values with no row in their dimension, with the number of fact rows."""
    parts = []
    for dim in ("entity", "indicator", "service", "month"):
        id_col = f"{dim}_id"
        counts = star["fact"].groupBy(id_col).agg(F.count("*").alias("n_rows"))
        known = star[dim].select(id_col).distinct()
        orphans = counts.join(known, id_col, "left_anti")
        parts.append(orphans.select(F.lit(id_col).alias("column_name"), F.col(id_col).alias("id"), "n_rows"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


PROFILED_COLUMNS = ("entity", "indicator", "service", "month", "value")


def profile_columns(long: DataFrame) -> DataFrame:
    """Count, distinct count, most frequent value and its frequency of each column."""
    c = F.col
    texts = long.select(
        c("entity"), c("indicator"), c("service"),
        F.date_format("month", "yyyy-MM-dd").alias("month"),
        E.float_text(c("value")).alias("value"),
    )
    stacked = texts.unpivot([], list(PROFILED_COLUMNS), "column_name", "text").filter(
        c("text").isNotNull()
    )
    counts = stacked.groupBy("column_name", "text").agg(F.count("*").alias("freq"))
    top_key = F.struct((-c("freq")).alias("neg"), c("text"))
    profile = counts.groupBy("column_name").agg(
        F.sum("freq").alias("count"),
        F.count("*").alias("unique"),
        F.min_by(c("text"), top_key).alias("top"),
        F.min_by(c("freq"), top_key).alias("freq"),
    )
    spark = long.sparkSession
    # The five profiled column names: a fixed, bounded table.
    all_cols = spark.createDataFrame([(n,) for n in PROFILED_COLUMNS], "column_name string")
    return all_cols.join(F.broadcast(profile), "column_name", "left").select(
        "column_name",
        F.coalesce(c("count"), F.lit(0)).cast("bigint").alias("count"),
        F.coalesce(c("unique"), F.lit(0)).cast("bigint").alias("unique"),
        "top", c("freq").cast("bigint").alias("freq"),
    )


def row_count(long: DataFrame) -> DataFrame:
    """Rows about to be loaded, the files they came from and rows with a value."""
    return long.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("path").alias("n_paths"),
        F.count("value").alias("n_with_value"),
    )


LOAD_ORDER = ["file_ord", "col_idx", "row_idx"]
LONG_OUT = ["file_ord", "path", "row_idx", "col_idx", "entity", "indicator", "service", "month", "value"]


def head_rows(long: DataFrame, n: int = 5) -> DataFrame:
    """The first n long rows in load order (a map-side top-n, then ranked)."""
    first = long.orderBy(*LOAD_ORDER).limit(n)
    rank = F.row_number().over(Window.orderBy(*LOAD_ORDER)).cast("int")
    return first.select(rank.alias("rank"), *LONG_OUT)


def tail_rows(long: DataFrame, n: int = 5) -> DataFrame:
    """The last n long rows in load order, ranked so they read in load order."""
    last = long.orderBy(*[F.col(k).desc() for k in LOAD_ORDER]).limit(n)
    rank = F.row_number().over(Window.orderBy(*LOAD_ORDER)).cast("int")
    return last.select(rank.alias("rank"), *LONG_OUT)


def load_reconciliation(long: DataFrame, rejects: DataFrame, paths: DataFrame) -> DataFrame:
    """Per workbook: long rows, facts and each kind of reject, zeros where none."""
    c = F.col
    longs = long.groupBy("path").agg(
        F.count("*").alias("n_long"), F.count("value").alias("n_facts")
    )
    rej = rejects.groupBy("path").agg(
        F.count_if(c("reason") == "missing_value").alias("n_missing_value"),
        F.count_if(c("reason") == "month_unparsed").alias("n_month_unparsed"),
        F.count_if(c("reason") == "null_identifier").alias("n_null_identifier"),
    )
    out = paths.select("path").join(longs, "path", "left").join(rej, "path", "left")
    counts = ["n_long", "n_facts", "n_missing_value", "n_month_unparsed", "n_null_identifier"]
    return out.select("path", *[F.coalesce(c(k), F.lit(0)).cast("bigint").alias(k) for k in counts])


def reject_summary(cell_rejects: DataFrame, file_rejects: DataFrame) -> DataFrame:
    """Rejected items and paths by source and reason."""
    both = cell_rejects.select(F.lit("cells").alias("source"), "reason", "path").unionByName(
        file_rejects.select(F.lit("files").alias("source"), "reason", "path")
    )
    return both.groupBy("source", "reason").agg(
        F.count("*").alias("n_items"), F.count_distinct("path").alias("n_paths")
    )


def duplicate_facts(long: DataFrame) -> DataFrame:
    """Reading keys reported more than once, and whether the copies disagree.

    Rows are shuffled once, by key. A path or value counts at the first of its rows
    there; counting distinct ones of both would triple the rows before the shuffle.
    """
    c = F.col
    rows = long.filter(c("value").isNotNull()).select(*READING_KEY, "path", "value").repartition(*READING_KEY)
    for k, other in (("path", "value"), ("value", "path")):
        first = F.row_number().over(Window.partitionBy(*READING_KEY, k).orderBy(other)) == 1
        rows = rows.withColumn(f"_first_{k}", first)
    return rows.groupBy(*READING_KEY).agg(
        F.count("*").alias("n_rows"),
        F.count_if("_first_path").alias("n_paths"),
        F.count_if("_first_value").alias("n_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ).filter(c("n_rows") > 1)


@pandas_udf(StringType())
def name_key(texts: pd.Series) -> pd.Series:
    """NFC, trimmed, inner white space collapsed, Unicode case-folded."""
    return texts.map(
        lambda t: None if t is None else " ".join(unicodedata.normalize("NFC", t).split()).casefold()
    )


@pandas_udf(StringType())
def clean_name(texts: pd.Series) -> pd.Series:
    """As name_key, in the case in which the name is written."""
    return texts.map(lambda t: None if t is None else " ".join(unicodedata.normalize("NFC", t).split()))


def name_variants(long: DataFrame) -> DataFrame:
    """Distinct spellings that differ only in case, spacing or Unicode form.

    The Python key function runs once per distinct text, not per row.
    """
    c = F.col
    parts = []
    for dim in ("entity", "indicator"):
        texts = (
            long.filter(c(dim).isNotNull())
            .groupBy(c(dim).alias("variant"))
            .agg(F.count("*").alias("n_rows"))
            .withColumn("dimension", F.lit(dim))
        )
        parts.append(texts)
    texts = parts[0].unionByName(parts[1]).withColumn("name_key", name_key(c("variant")))
    shared = Window.partitionBy("dimension", "name_key")
    return (
        texts.withColumn("n_variants", F.count("*").over(shared))
        .filter(c("n_variants") > 1)
        .select("dimension", "variant", "name_key", "n_rows", "n_variants")
    )


def dimension_drift(long: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Members new in the batch, and warehouse members absent from it."""
    c = F.col
    batch = distinct_members(long).select("dimension", "member", F.lit(True).alias("in_batch"))
    parts = []
    for dim in ("entity", "indicator", "service"):
        parts.append(
            dims[dim].filter(c(dim).isNotNull())
            .groupBy(c(dim).alias("member"))
            .agg(F.min(f"{dim}_id").alias("wh_id"))
            .withColumn("dimension", F.lit(dim))
        )
    warehouse = parts[0].unionByName(parts[1]).unionByName(parts[2])
    both = batch.join(warehouse, ["dimension", "member"], "full")
    return both.filter(c("in_batch").isNull() | c("wh_id").isNull()).select(
        "dimension", "member",
        F.when(c("in_batch").isNull(), "absent").otherwise("new").alias("status"),
        F.when(c("in_batch").isNull(), c("wh_id")).cast("bigint").alias("member_id"),
    )


def fact_diff(star: dict[str, DataFrame], long: DataFrame) -> DataFrame:
    """Keys whose multiset of values differs between the warehouse and a new batch.

    Multisets are compared by counting each (key, value) on both sides, so no
    key's values are ever gathered into a list.
    """
    c = F.col
    old = star_join(star).filter(c("value").isNotNull()).select(
        *READING_KEY, "value", F.lit(1).alias("o"), F.lit(0).alias("n")
    )
    new = long.filter(c("value").isNotNull()).select(
        *READING_KEY, "value", F.lit(0).alias("o"), F.lit(1).alias("n")
    )
    per_value = old.unionByName(new).groupBy(*READING_KEY, "value").agg(
        F.sum("o").alias("o"), F.sum("n").alias("n")
    )
    per_key = per_value.groupBy(*READING_KEY).agg(
        F.max(c("o") != c("n")).alias("differs"),
        F.sum("o").alias("old_n"), F.sum("n").alias("new_n"),
        F.min(F.when(c("o") > 0, c("value"))).alias("old_min"),
        F.min(F.when(c("n") > 0, c("value"))).alias("new_min"),
    )
    status = (
        F.when(c("old_n") == 0, "added").when(c("new_n") == 0, "removed").otherwise("changed")
    )
    return per_key.filter(c("differs")).select(
        *READING_KEY, status.alias("status"),
        c("old_n").cast("bigint").alias("old_n"), c("new_n").cast("bigint").alias("new_n"),
        "old_min", "new_min",
    )


def coverage_matrix(long: DataFrame) -> DataFrame:
    """Months with a value per series and year, with the first and last month."""
    c = F.col
    return (
        long.filter(c("value").isNotNull())
        .groupBy(*SERIES_KEY, F.year("month").alias("year"))
        .agg(
            F.count_distinct("month").cast("int").alias("n_months"),
            F.count("*").alias("n_rows"),
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
        )
    )


def calendar_gaps(long: DataFrame) -> DataFrame:
    """Months missing inside each series, with the length of their gap."""
    c = F.col
    months = long.filter(c("value").isNotNull()).select(*SERIES_KEY, "month").distinct()
    nxt = F.lead("month").over(Window.partitionBy(*SERIES_KEY).orderBy("month"))
    runs = months.withColumn("next", nxt).filter(
        c("next").isNotNull() & (c("next") > F.add_months(c("month"), 1))
    )
    runs = runs.withColumn(
        "gap_length", (F.months_between(c("next"), c("month")) - 1).cast("int")
    ).withColumn(
        "missing",
        F.explode(F.sequence(
            F.add_months(c("month"), 1), F.add_months(c("next"), -1), F.expr("INTERVAL 1 MONTH")
        )),
    )
    return runs.select(*SERIES_KEY, c("missing").alias("month"), "gap_length")


def workbook_state(path: Column) -> Column:
    """The first pair of capital letters that stands alone between underscores in the file name, else null."""
    return F.nullif(F.regexp_extract(F.substring_index(path, "/", -1), "_([A-Z]{2})_", 1), F.lit(""))


def coverage_by_state(listing: DataFrame, quarantine: DataFrame, long: DataFrame) -> DataFrame:
    """Per state, service and year: workbooks listed, missing and unusable, and what the others deliver.

    `listing` has one row per listed path. Every state gets a row for every service
    and year, so that files never listed show as zeros.
    """
    c = F.col
    group = ["state", "service", "year"]
    files = listing.select("path", workbook_state(c("path")).alias("state"), "service", "year")
    usable = F.lit(None).cast("date").alias("month"), F.lit(0).cast("bigint").alias("n_values")
    listed = files.join(quarantine.select("path", "reason"), "path", "left").select(
        *group, F.lit(1).alias("listed"), F.coalesce(c("reason") == "missing", F.lit(False)).cast("int").alias("missing"),
        F.coalesce(c("reason") != "missing", F.lit(False)).cast("int").alias("unusable"), *usable,
    )
    nothing = [F.lit(0).alias(k) for k in ("listed", "missing", "unusable")]
    values = long.filter(c("value").isNotNull()).groupBy("path", "month").agg(F.count("*").alias("n_values"))
    delivered = values.join(files, "path").select(*group, *nothing, "month", "n_values")
    # At most 26 * 26 pairs of letters, and null.
    states = F.array(*[F.lit(r[0]) for r in files.select("state").distinct().collect()]).cast("array<string>")
    every = files.select("service", "year").distinct().select(
        F.explode(states).alias("state"), "service", "year", *nothing, *usable
    )
    return listed.unionByName(delivered).unionByName(every).groupBy(*group).agg(
        F.sum("listed").alias("n_listed"), F.sum("missing").alias("n_missing"), F.sum("unusable").alias("n_unusable"),
        F.count_distinct("month").alias("n_months"), F.sum("n_values").alias("n_values"),
    )


def duplicate_workbooks(listing: DataFrame, long: DataFrame) -> DataFrame:
    """Workbooks that hold exactly the readings of another one, whatever their order, service or year.

    Contents are compared by their number of readings and two sums of 64-bit hashes,
    which do not depend on the order of rows and are added up before the shuffle.
    """
    c = F.col
    reading = ["entity", "indicator", "month", "value"]
    sums = [
        F.sum(F.xxhash64(F.lit(seed), *reading).cast("decimal(20,0)")).alias(f"_sum{seed}") for seed in (1, 2)
    ]
    contents = long.filter(c("value").isNotNull()).groupBy("path").agg(F.count("*").alias("n_values"), *sums)
    books = contents.join(listing.select("path", "file_ord", "service", "year"), "path")
    same = ["n_values", "_sum1", "_sum2"]
    copies = books.groupBy(*same).agg(
        F.count("*").alias("n_copies"), F.min_by("path", "file_ord").alias("original_path")
    ).filter(c("n_copies") > 1)
    return books.join(copies, same).select(
        "path", c("file_ord").cast("bigint"), "service", "year", "original_path", "n_copies", "n_values"
    )


MAD_SCALE = 1.4826


def value_outliers(long: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Values further than threshold robust deviations from their series' median.

    Rows are shuffled once, by series, for both medians.
    """
    c = F.col
    series = Window.partitionBy(*SERIES_KEY)
    rows = long.filter(c("value").isNotNull()).dropna(subset=SERIES_KEY).withColumn(
        "median", F.median("value").over(series)
    )
    scored = rows.withColumn("_dev", F.abs(c("value") - c("median"))).withColumn(
        "_mad", F.median("_dev").over(series)
    ).filter((c("_mad") > 0) & (c("_dev") > F.lit(threshold * MAD_SCALE) * c("_mad")))
    return scored.select(
        "path", "row_idx", "col_idx", *SERIES_KEY, "month", "value", "median",
        (c("_dev") / (F.lit(MAD_SCALE) * c("_mad"))).alias("score"),
    )


def yearly_summary(star: dict[str, DataFrame]) -> DataFrame:
    """Per series and year: rows, months, mean, lowest and highest value."""
    c = F.col
    rows = star_join(star).filter(c("value").isNotNull() & c("entity").isNotNull())
    return rows.groupBy(*SERIES_KEY, F.year("month").alias("year")).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("month").cast("int").alias("n_months"),
        F.avg("value").alias("avg_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def monthly_indicator_stats(star: dict[str, DataFrame]) -> DataFrame:
    """Per indicator, service and month: reporting entities and the spread of values."""
    c = F.col
    rows = star_join(star).filter(c("value").isNotNull())
    return rows.groupBy("indicator", "service", "month").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("entity_id").alias("n_entities"),
        F.avg("value").alias("avg_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.stddev_samp("value").alias("stddev_value"),
    )
