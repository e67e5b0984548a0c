"""Loading the star schema into a warehouse folder, and publishing the report view.

The five tables are Parquet folders. Every write makes a new folder; one row
appended to the `_versions` table then names the folders that hold the current
rows of all five tables. That row is the only step by which a load, a merge or a
repair takes effect, so one that stops at any point leaves every table as it was,
and can simply be run again. Facts are kept by indicator: a merge writes only the
indicators it touches and names the earlier folders for the others.

For SQL, the catalog holds a view of each table under its name, pointed to the
current folders after each change. A session that opens an existing warehouse
folder finds its tables there, whatever its catalog remembers. One job at a time
may write to a warehouse.

Key lengths (100 code points for entities, 10 for services) are audited by
check_constraints rather than enforced on writes, so an over-long name is loaded
and reported instead of failing the whole load. Loads only ever add members to
the dimensions: present ones keep their ids, unseen ones come after the maximum.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mensura import FLAGSHIP_INDICATOR
from mensura.functions.ranking import global_rank
from mensura.operators import feed as feed_ops
from mensura.operators import quality, report, star
from mensura.operators.report import sql_ident, sql_string
from mensura.operators.reshape import Normalized

TABLES = {
    "service": ("wh_service", "service_id BIGINT, service STRING", "Services (SCM, SMP, STFC)"),
    "month": ("wh_month", "month_id BIGINT, month DATE, year INT, month_num INT", "Reference months"),
    "entity": ("wh_entity", "entity_id BIGINT, entity STRING", "Economic groups"),
    "indicator": ("wh_indicator", "indicator_id BIGINT, indicator STRING", "Indicators"),
    "fact": (
        "wh_fact",
        "entity_id BIGINT, indicator_id BIGINT, service_id BIGINT, month_id BIGINT, value DOUBLE",
        "One indicator value per entity, service and month",
    ),
}
# A report reads one indicator: its filtered dimension prunes the other partitions.
PARTITION_COLUMNS = {"fact": "indicator_id"}
# Per table, the folder of each partition; ALL names that of every partition not listed.
VERSIONS_SCHEMA = "number bigint, tables map<string, map<string, string>>"
ALL = "*"
VIEW_NAME = "change_report_view"
VIEW_COMMENT = "Monthly change of the flagship indicator per economic group, with the mean and each group's deviation"


class EmptyBatchError(RuntimeError):
    """The long table is empty; nothing is written."""


class Warehouse:
    """The five star tables stored under `root`, and their views in the catalog."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root
        self.database = database or "wh_" + uuid.uuid5(uuid.NAMESPACE_URL, root).hex[:12]

    def name(self, key: str) -> str:
        return f"`{self.database}`.`{TABLES[key][0]}`"

    # --- versions

    def _latest(self) -> tuple[int, dict[str, dict[str, str]]]:
        nothing = 0, {key: {ALL: ""} for key in TABLES}
        try:
            log = self.spark.read.schema(VERSIONS_SCHEMA).json(os.path.join(self.root, "_versions"))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return nothing
        return log.orderBy(F.col("number").desc()).first() or nothing

    def folders(self) -> dict[str, dict[str, str]]:
        """Per table, the folder under `root` that holds each partition's current rows ('' for none)."""
        return self._latest()[1]

    def commit(self, changes: dict[str, dict[str, str]]) -> None:
        """Let the changed tables show the given folders, all in one step.

        Folders that are no longer named stay: readers that have begun go on.
        """
        number, folders = self._latest()
        row = self.spark.createDataFrame([(number + 1, folders | changes)], VERSIONS_SCHEMA)
        row.coalesce(1).write.mode("append").json(os.path.join(self.root, "_versions"))
        self._point_views(changes)

    def write(self, key: str, rows: DataFrame) -> str:
        """Write `rows` to a new folder that no table shows yet; returns it ('' when there are no rows)."""
        folder = os.path.join(TABLES[key][0], uuid.uuid4().hex[:12])
        path = os.path.join(self.root, folder)
        schema = self._schema(key)
        by = [PARTITION_COLUMNS[key]] if key in PARTITION_COLUMNS else []
        typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])
        if by:
            # Writing by partition sorts the rows of each task. One that reads a compact file
            # can hold very many, so they are dealt out in parts of even size.
            typed = typed.hint("rebalance", *[F.col(k) for k in by])
        typed.write.partitionBy(*by).parquet(path)
        return "" if self.spark.read.schema(schema).parquet(path).isEmpty() else folder

    def read(self, key: str, folders: dict[str, str]) -> DataFrame:
        """The rows of a table in the given folders, columns in their declared order."""
        return self.spark.sql(self._select(key, folders))

    def _schema(self, key: str) -> StructType:
        return StructType.fromDDL(TABLES[key][1])

    def _select(self, key: str, folders: dict[str, str]) -> str:
        schema = self._schema(key)
        columns = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
        held: dict[str, list[str]] = {}
        for part, folder in folders.items():
            held.setdefault(folder, []).append(part)
        part_column = f"coalesce(CAST({PARTITION_COLUMNS.get(key)} AS STRING), '')"
        selects = []
        for folder, parts in held.items():
            if not folder:
                continue
            path = sql_ident(os.path.join(self.root, folder))
            apart = sorted(set(folders) - set(parts)) if ALL in parts else sorted(parts)
            chosen = f" WHERE {part_column} {'NOT ' if ALL in parts else ''}IN ({', '.join(map(sql_string, apart))})"
            selects.append(f"SELECT {columns} FROM parquet.{path}{chosen if apart else ''}")
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
        return " UNION ALL ".join(selects) or f"SELECT {nothing} WHERE false"

    # --- tables

    def create_tables(self) -> None:
        """Create the database and the views of the five tables if absent, and point them to the current rows."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{os.path.join(self.root, '_database')}'"
        )
        self._point_views(TABLES)

    def _point_views(self, keys: Iterable[str]) -> None:
        folders = self.folders()
        for key in keys:
            rows = self._select(key, folders[key])
            self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.name(key)} COMMENT '{TABLES[key][2]}' AS {rows}")
            # Unlike CREATE OR REPLACE, which drops the view first, this is one step for readers.
            self.spark.sql(f"ALTER VIEW {self.name(key)} AS {rows}")

    def star(self) -> dict[str, DataFrame]:
        """The five tables, columns in their declared order."""
        folders = self.folders()
        return {key: self.read(key, folders[key]) for key in TABLES}

    def materialize(self, df: DataFrame, purpose: str) -> DataFrame:
        """Write `df` under the staging folder and read it back (cuts lineage)."""
        path = os.path.join(self.root, "_staging", f"{purpose}-{uuid.uuid4().hex[:12]}")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def set_aside(self, rows: DataFrame, kind: str) -> str:
        """Write rows that the tables can't keep to a new folder under `quarantine`; returns its path."""
        path = os.path.join(self.root, "quarantine", f"{kind}-{uuid.uuid4().hex[:12]}")
        rows.write.parquet(path)
        return path

    def replace(self, tables: dict[str, DataFrame]) -> None:
        """Replace every row of the given tables in one step; the new rows may be read from the tables themselves."""
        self.create_tables()
        self.commit({key: {ALL: self.write(key, rows)} for key, rows in tables.items()})


@dataclass
class StagedLoad:
    """The folders that a load has written and no table shows yet."""

    wh: Warehouse
    changes: dict[str, dict[str, str]]

    def tables(self) -> dict[str, DataFrame]:
        """The five tables as they will be after the load."""
        folders = self.wh.folders() | self.changes
        return {key: self.wh.read(key, folders[key]) for key in TABLES}

    def finish(self) -> DataFrame:
        self.wh.commit(self.changes)
        return self.wh.star()["fact"]


def _grown(wh: Warehouse, current: dict[str, DataFrame], new: dict[str, DataFrame]) -> dict[str, dict[str, str]]:
    """Write the dimensions that gain members."""
    return {
        dim: {ALL: wh.write(dim, current[dim].unionByName(rows))} for dim, rows in new.items() if not rows.isEmpty()
    }


def _stage_load(wh: Warehouse, long: DataFrame) -> StagedLoad:
    """Number the unseen members and key the facts, leaving the tables as they are."""
    long = wh.materialize(long, "long")
    if long.isEmpty():
        raise EmptyBatchError("the long table is empty; the warehouse is left unchanged")
    wh.create_tables()
    current = wh.star()
    new = wh.materialize(star.new_members(star.first_seen(long), current), "new_members")
    dimensions = {dim: star.member_table(new, dim, f"{dim}_id") for dim in (*star.MEMBER_DIMENSIONS, "month")}
    load = StagedLoad(wh, _grown(wh, current, dimensions))
    facts, _ = star.split_facts(star.lookup_keys(long, load.tables()))
    load.changes["fact"] = {ALL: wh.write("fact", facts)}
    return load


def reload_warehouse(wh: Warehouse, long: DataFrame) -> DataFrame:
    """Add unseen members, keep existing ids, and replace the facts.

    Refuses an empty batch. Running it twice gives the same tables.
    """
    return _stage_load(wh, long).finish()


def load_warehouse(wh: Warehouse, long: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Load a long table into an empty star schema; returns (facts, constraint audit).

    Dimensions and facts are audited before any table changes.
    """
    load = _stage_load(wh, long)
    audited = wh.materialize(quality.check_constraints(load.tables()), "audit_batch")
    return load.finish(), audited


def merge_name_variants(wh: Warehouse, indicator: str = FLAGSHIP_INDICATOR) -> DataFrame:
    """Merge entities, and indicators, whose names differ only in case, spacing or Unicode form.

    A merged member keeps its smallest id and the name stored under it, in clean
    spacing. Facts and dimensions change in one step. Republishes the report view and
    returns the facts with their names.
    """
    c = F.col
    current = wh.star()
    facts, merged = current["fact"], {}
    for dim in ("entity", "indicator"):
        id_col = f"{dim}_id"
        named = current[dim].withColumn("_key", quality.name_key(c(dim))).withColumn("_clean", quality.clean_name(c(dim)))
        kept = named.filter(c("_key").isNotNull()).groupBy("_key").agg(
            F.min(id_col).alias("_kept"), F.min_by("_clean", id_col).alias("_name")
        )
        moves = wh.materialize(
            named.join(kept, "_key", "left").select(id_col, F.coalesce("_kept", id_col).alias("_kept"), "_name"),
            f"merged_{dim}",
        )
        merged[dim] = moves.filter(c("_kept") == c(id_col)).select(id_col, c("_name").alias(dim))
        facts = facts.join(moves.select(id_col, "_kept"), id_col, "left").withColumn(
            id_col, F.coalesce("_kept", id_col)
        ).drop("_kept")
    wh.replace(dict(merged, fact=facts))
    write_report_view(wh, indicator)
    after = wh.star()
    return after["fact"].join(after["entity"], "entity_id", "left").join(after["indicator"], "indicator_id", "left").select(
        "entity_id", "entity", "indicator_id", "indicator", "service_id", "month_id", "value"
    )


def report_view_sql(wh: Warehouse, indicator: str, columns: list[tuple[str, str]]) -> str:
    """Spark SQL of the wide change report over the warehouse tables.

    As in the DataFrame report, equal rows travel as one with its number of copies,
    and the previous value is found in two levels: a window within each range of an
    entity's values, and a window over the last values of its ranges.
    """
    n = wh.name
    rounding = "CAST(round(CAST(format_number({x}, '0.00000000000000E0') AS DECIMAL(38,20)), 4) AS DECIMAL(18,4))"

    def mean(s: str, cnt: str) -> str:
        q = f"div(2 * abs({s}) + {cnt}, 2 * {cnt})"
        return (f"CASE WHEN {cnt} > 0 THEN CAST(CAST(CASE WHEN {s} < 0 THEN -{q} ELSE {q} END "
                f"AS DECIMAL(18,0)) / 10000 AS DECIMAL(18,4)) END")

    def total(value: str) -> str:
        return f"sum(CAST({value} * 10000 AS BIGINT) * copies)"

    def held(value: str) -> str:
        return f"sum(CASE WHEN {value} IS NOT NULL THEN copies ELSE 0 END)"

    pivot = report.entity_pivot(columns) if columns else ""
    shown = "*" if columns else "DISTINCT month, change_pct, mean_change"
    return f"""
WITH base AS (
  SELECT e.entity, s.service, m.month, f.value, f.value / 100.0 AS x, count(*) AS n,
    sign(f.value) * rint(sqrt(abs(f.value))) AS root
  FROM {n('fact')} f
  JOIN {n('entity')} e ON e.entity_id = f.entity_id
  JOIN {n('indicator')} i ON i.indicator_id = f.indicator_id
  JOIN {n('service')} s ON s.service_id = f.service_id
  JOIN {n('month')} m ON m.month_id = f.month_id
  WHERE i.indicator = {sql_string(indicator)} AND e.entity IS NOT NULL
  GROUP BY e.entity, s.service, m.month, f.value
), in_range AS (
  SELECT *,
    lag(x) OVER (PARTITION BY entity, month, service, root ORDER BY value) AS prev_in_range,
    row_number() OVER (PARTITION BY entity, month, service, root ORDER BY value) AS rn
  FROM base
), range_last AS (
  SELECT entity, month, service, root,
    lag(max_by(x, value)) OVER (
      PARTITION BY entity ORDER BY month ASC NULLS LAST, service ASC NULLS LAST, root ASC NULLS LAST
    ) AS prev_range_x
  FROM base GROUP BY entity, month, service, root
), lagged AS (
  SELECT i.*, CASE WHEN i.rn = 1 THEN l.prev_range_x ELSE i.prev_in_range END AS before
  FROM in_range i JOIN range_last l
    ON i.entity = l.entity AND i.month <=> l.month AND i.service <=> l.service AND i.root <=> l.root
), followed AS (
  SELECT month, entity, x, before AS previous, 1 AS copies FROM lagged
  UNION ALL
  SELECT month, entity, x, x, n - 1 FROM lagged WHERE n > 1
), changes AS (
  SELECT month, entity, copies, {rounding.format(x="CASE WHEN previous <> 0 THEN (x - previous) / previous END")} AS change
  FROM followed WHERE previous IS NOT NULL
), summary AS (
  SELECT month,
    {mean(f"100 * {total('change')}", held("change"))} AS change_pct,
    {mean(total("change"), held("change"))} AS mean_change
  FROM changes GROUP BY month
), long AS (
  SELECT c.month, s.change_pct, s.mean_change, c.entity,
    {mean(total("(c.change - s.mean_change)"), held("c.change - s.mean_change"))} AS deviation
  FROM changes c JOIN summary s ON c.month <=> s.month
  GROUP BY c.month, s.change_pct, s.mean_change, c.entity
)
SELECT {shown} FROM long {pivot} ORDER BY month
"""


def write_report_view(wh: Warehouse, indicator: str = FLAGSHIP_INDICATOR) -> str:
    """Replace the report view over the current tables, with fresh entity columns; returns its name.

    The view is not read: with a column for each entity, planning that takes much
    longer than publishing it.
    """
    columns = report.report_columns(wh.star())
    view = f"`{wh.database}`.`{VIEW_NAME}`"
    wh.spark.sql(
        f"CREATE OR REPLACE VIEW {view} COMMENT {sql_string(VIEW_COMMENT)} AS "
        + report_view_sql(wh, indicator, columns)
    )
    return view


def publish_report_view(wh: Warehouse, indicator: str = FLAGSHIP_INDICATOR) -> DataFrame:
    """Replace the report view over the current tables; returns its rows."""
    return wh.spark.table(write_report_view(wh, indicator))


def view_comment(wh: Warehouse) -> str | None:
    rows = wh.spark.sql(f"DESCRIBE TABLE EXTENDED `{wh.database}`.`{VIEW_NAME}`").collect()
    for r in rows:
        if r["col_name"] == "Comment":
            return r["data_type"]
    return None


def write_ingest(wh: Warehouse, norm: Normalized) -> tuple[DataFrame, DataFrame]:
    """Write the long table and its rejects under the warehouse folder; read them back."""
    long_path = os.path.join(wh.root, "long", uuid.uuid4().hex[:12])
    rejects_path = os.path.join(wh.root, "rejects", uuid.uuid4().hex[:12])
    norm.long.write.parquet(long_path)
    norm.rejects.write.parquet(rejects_path)
    return wh.spark.read.parquet(long_path), wh.spark.read.parquet(rejects_path)


def audit(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Constraint and foreign-key audits of the current tables, written and read back."""
    current = wh.star()
    constraints = wh.materialize(quality.check_constraints(current), "check_constraints")
    foreign = wh.materialize(quality.check_foreign_keys(current), "check_foreign_keys")
    return constraints, foreign


def full_refresh(wh: Warehouse, norm: Normalized, indicator: str = FLAGSHIP_INDICATOR) -> DataFrame:
    """Normalize, load a fresh star schema, audit, publish the view; return the long report."""
    long, _ = write_ingest(wh, norm)
    load_warehouse(wh, long)
    audit(wh)
    write_report_view(wh, indicator)
    return report.change_report_long(wh.star(), indicator)


def incremental_refresh(wh: Warehouse, norm: Normalized, indicator: str = FLAGSHIP_INDICATOR) -> DataFrame:
    """Normalize, reload into the existing warehouse, audit, republish; return the long report."""
    long, _ = write_ingest(wh, norm)
    reload_warehouse(wh, long)
    audit(wh)
    write_report_view(wh, indicator)
    return report.change_report_long(wh.star(), indicator)


def replay_loads(long: DataFrame, listing_dates: DataFrame, existing_entity: DataFrame) -> DataFrame:
    """The entity dimension after loading the batches one by one in date order.

    A batch is the set of paths whose first listing falls on one calendar date.
    An entity is added by the first batch holding it, after every member added
    by earlier batches, in first-seen order within that batch; so its id follows
    from (batch date, position in batch) in one ranking, with no loop.
    """
    c = F.col
    rows = long.join(listing_dates, "path").filter(c("entity").isNotNull())
    first = rows.groupBy("entity").agg(
        F.min(F.struct("batch_date", "file_ord", "col_idx", "row_idx")).alias("_f")
    ).select("entity", "_f.batch_date", "_f.file_ord", "_f.col_idx", "_f.row_idx")
    known = existing_entity.filter(c("entity").isNotNull()).select("entity").distinct()
    new = first.join(known, "entity", "left_anti")
    start = star.max_id(existing_entity, "entity_id")
    ranked = global_rank(new, ["batch_date", "file_ord", "col_idx", "row_idx"], "_k")
    added = ranked.select((c("_k") + F.lit(start)).cast("bigint").alias("entity_id"), "entity", "batch_date")
    old = existing_entity.select("entity_id", "entity", F.lit(None).cast("date").alias("batch_date"))
    return old.unionByName(added)


def first_listing_dates(manifest: DataFrame) -> DataFrame:
    """Per path, the calendar date of its first listing."""
    first = F.min_by(F.col("listed_at"), F.col("file_ord"))
    return manifest.groupBy("path").agg(F.to_date(first).alias("batch_date"))



def merge_feed(wh: Warehouse, feed: DataFrame, rejects_path: str | None = None) -> DataFrame:
    """Merge the feed's latest readings into the warehouse in place.

    New members are appended to the dimensions; every fact sharing the four ids
    of a feed key is replaced by that key's latest value. The messages that
    cannot become readings are written to `rejects_path` (default: under the
    warehouse folder). Merging the same feed twice changes nothing.
    """
    messages = wh.materialize(feed_ops.typed(feed), "messages")
    feed_ops.rejects_of(messages).write.parquet(
        rejects_path or os.path.join(wh.root, "feed_rejects", uuid.uuid4().hex[:12])
    )
    return merge_readings(wh, feed_ops.readings_of(messages))


def merge_readings(wh: Warehouse, readings: DataFrame) -> DataFrame:
    """Merge parsed readings (the latest per key wins) into the warehouse in place.

    Only the fact partitions (indicators) that the readings touch are read and
    rewritten.
    """
    wh.create_tables()
    current = wh.star()
    keys = wh.materialize(feed_ops.by_key(readings), "reading_keys")
    unseen = feed_ops.unseen_members(keys, current)
    changes = _grown(wh, current, {dim: wh.materialize(rows, f"new_{dim}") for dim, rows in unseen.items()})
    latest = wh.materialize(feed_ops.latest_facts(keys, StagedLoad(wh, changes).tables()), "feed_latest")
    # One id for each indicator: they name the partitions in the list of folders.
    touched = [r[0] for r in latest.select("indicator_id").distinct().collect()]
    before = current["fact"].filter(F.col("indicator_id").isin(touched))
    written = wh.write("fact", feed_ops.replace_facts(before, latest))
    changes["fact"] = wh.folders()["fact"] | {str(i): written for i in touched}
    return StagedLoad(wh, changes).finish()
