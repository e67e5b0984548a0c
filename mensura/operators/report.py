"""The monthly change report.

For one indicator, each entity's series of values (divided by 100) is ordered
by month, then service code, then value; each row is compared with the row
before it in the series, giving a relative change rounded to four places.
Per month, the report gives the mean change as a percentage and as a fraction,
and each entity's deviation from that mean. All averages are exact decimal
averages rounded half away from zero.

Skew: one entity may hold a large share of all rows, and one of its months too.
Equal rows are counted where they are read and travel as one row with its number of
copies, up to the final averages. The previous value is then found in two levels: a
window within each range of a series (part of the values of one month and service), and
a window over the last rows of its ranges. So no task holds all rows of an entity, nor
those of one of its months.

A reading without a month belongs to a month of its own, null, which comes last. Every
report shows it like the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mensura import FLAGSHIP_INDICATOR
from mensura.functions import expressions as E
from mensura.operators.star import star_join

REPORT_COLUMNS = ("month", "change_pct", "mean_change", "entity", "deviation")


def indicator_rows(star: dict[str, DataFrame], indicator: str | None) -> DataFrame:
    """star_join rows of one indicator (all indicators when None), named entities only."""
    if indicator is not None:
        wanted = star["indicator"].filter(F.col("indicator") == indicator)
        star = dict(star, indicator=wanted)
    rows = star_join(star).filter(F.col("entity").isNotNull())
    return rows.select("indicator", "entity", "service", "month", "value")


def with_preceding(rows: DataFrame, series: list[str], ties: list[str], carried: list[str]) -> DataFrame:
    """Add `_previous`, a struct of the `carried` columns of the preceding row of the series (null for the first).

    Order within a series: month, service, value, then the columns of `ties`, ascending,
    each with nulls last. `series` lists the columns that identify a series.

    A series is cut into ranges: a month and service, with the values whose square
    roots round to the same number. So n whole values make about sqrt(n) ranges of
    about sqrt(n) values. One shuffle by range feeds the window within it, its last row
    and the join back; only the table of last rows is shuffled again, by series, to
    carry each into the next range. The key is a struct, whose equality treats null
    fields as equal, so rows without a month still find their range.
    """
    c = F.col
    root = F.signum("value") * F.rint(F.sqrt(F.abs("value")))
    key = F.struct(F.struct(*series).alias("series"), "month", "service", root.alias("root"))
    rows = rows.withColumn("_key", key).withColumn("_row", F.struct(*carried))
    order = ["value", *ties]
    in_range = Window.partitionBy("_key").orderBy(*[c(k).asc_nulls_last() for k in order])
    ranked = rows.withColumn("_before", F.lag("_row").over(in_range)).withColumn(
        "_first_in_range", F.row_number().over(in_range) == 1
    )
    last = F.struct(*[part for k in order for part in (c(k).isNull().alias(f"{k}_null"), c(k))])
    range_last = ranked.groupBy("_key").agg(F.max_by("_row", last).alias("_last"))
    by_range = Window.partitionBy("_key.series").orderBy(
        *[c(f"_key.{k}").asc_nulls_last() for k in ("month", "service", "root")]
    )
    range_last = range_last.select("_key", F.lag("_last").over(by_range).alias("_earlier"))
    previous = F.when(c("_first_in_range"), c("_earlier")).otherwise(c("_before"))
    return ranked.join(range_last, "_key").withColumn("_previous", previous).drop(
        "_key", "_row", "_before", "_first_in_range", "_earlier"
    )


def previous_values(rows: DataFrame, series: list[str]) -> DataFrame:
    """Distinct rows with x = value / 100, the x of the preceding row as `previous`, and their number as `copies`.

    The order is that of month, service and value. Of equal rows, the first follows
    the row before them and the others follow their equals.
    """
    c = F.col
    counted = rows.groupBy(*rows.columns).agg(F.count("*").alias("_n")).withColumn("x", c("value") / F.lit(100.0))
    first = F.struct(c("_previous.x").alias("previous"), F.lit(1).cast("bigint").alias("copies"))
    others = F.struct(c("x").alias("previous"), (c("_n") - 1).alias("copies"))
    return with_preceding(counted, series, [], ["x"]).select(
        *rows.columns, "x", F.inline(F.filter(F.array(first, others), lambda part: part["copies"] > 0))
    )


def _one_by_one(rows: DataFrame) -> DataFrame:
    """Every row as often as its `copies` say."""
    return rows.withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies"))))


def _series(by_indicator: bool, per_service: bool) -> list[str]:
    keys = ["indicator"] if by_indicator else []
    keys.append("entity")
    if per_service:
        keys.append("service")
    return keys


def lag_previous(star, indicator: str = FLAGSHIP_INDICATOR, per_service: bool = False) -> DataFrame:
    rows = previous_values(indicator_rows(star, indicator), _series(False, per_service))
    return _one_by_one(rows).select("entity", "service", "month", "x", "previous")


def _changes(star, indicator, per_service, by_indicator=False) -> DataFrame:
    """Distinct rows with a predecessor, their rounded relative change and their number of copies."""
    return _changes_of(indicator_rows(star, indicator), _series(by_indicator, per_service))


def _changes_of(rows: DataFrame, series: list[str]) -> DataFrame:
    return previous_values(rows, series).filter(F.col("previous").isNotNull()).withColumn(
        "change", E.relative_change(F.col("x"), F.col("previous"))
    )


def relative_change(star, indicator: str = FLAGSHIP_INDICATOR, per_service: bool = False) -> DataFrame:
    return _one_by_one(_changes(star, indicator, per_service)).select("entity", "service", "month", "change")


def _copies_of(column: str) -> Column:
    """How many rows have a value in `column`, copies included."""
    return F.coalesce(F.sum(F.when(F.col(column).isNotNull(), F.col("copies"))), F.lit(0))


def _summary(changes: DataFrame, keys: list[str]) -> DataFrame:
    c = F.col
    agg = changes.groupBy(*keys).agg(
        F.sum("copies").alias("n_rows"),
        _copies_of("change").alias("n_changes"),
        E.scaled_sum(c("change"), c("copies")).alias("_s"),
    )
    return agg.select(
        *keys,
        E.rounded_mean(c("_s") * F.lit(100), c("n_changes")).alias("change_pct"),
        E.rounded_mean(c("_s"), c("n_changes")).alias("mean_change"),
        "n_rows", "n_changes",
    )


def monthly_mean(star, indicator: str = FLAGSHIP_INDICATOR, per_service: bool = False) -> DataFrame:
    return _summary(_changes(star, indicator, per_service), ["month"]).select(
        "month", "mean_change", "n_rows", "n_changes"
    )


def monthly_summary(star, indicator: str = FLAGSHIP_INDICATOR, per_service: bool = False) -> DataFrame:
    return _summary(_changes(star, indicator, per_service), ["month"]).select(
        "month", "change_pct", "mean_change"
    )


def _long_report(changes: DataFrame, keys: list[str], few_keys: bool = False) -> DataFrame:
    """Per (keys, entity): the month's summary and the entity's mean deviation.

    With `few_keys`, the summaries are sent to the changes, which stay where they are.
    """
    c = F.col
    # As fields of a struct, null keys are equal.
    key = F.struct(*keys).alias("_key")
    summary = _summary(changes, keys).select(key, "change_pct", "mean_change")
    if few_keys:
        summary = F.broadcast(summary)
    with_mean = changes.withColumn("_key", key).join(summary, "_key").withColumn("_diff", c("change") - c("mean_change"))
    agg = with_mean.groupBy(*keys, "change_pct", "mean_change", "entity").agg(
        E.scaled_sum(c("_diff"), c("copies")).alias("_s"), _copies_of("_diff").alias("_n")
    )
    return agg.select(
        *keys, "change_pct", "mean_change", "entity",
        E.rounded_mean(c("_s"), c("_n")).alias("deviation"),
    )


def change_report_long(star, indicator: str = FLAGSHIP_INDICATOR, per_service: bool = False) -> DataFrame:
    return _long_report(_changes(star, indicator, per_service), ["month"]).select(*REPORT_COLUMNS)


def change_report_all_indicators(star) -> DataFrame:
    """The long report of every indicator with facts, computed in one plan."""
    changes = _changes(star, None, False, by_indicator=True)
    return _long_report(changes, ["indicator", "month"]).select("indicator", *REPORT_COLUMNS)


def entities_with_facts(star) -> DataFrame:
    """Named entities having at least one fact, with fact count and smallest id."""
    per_id = star["fact"].groupBy("entity_id").agg(F.count("*").alias("n"))
    named = star["entity"].filter(F.col("entity").isNotNull()).select("entity_id", "entity")
    return (
        per_id.join(named, "entity_id")
        .groupBy("entity")
        .agg(F.sum("n").alias("n_facts"), F.min("entity_id").alias("min_entity_id"))
    )


FIXED_REPORT_COLUMNS = ("month", "change_pct", "mean_change")


def report_column_names(entities: list[tuple[str, int]]) -> list[tuple[str, str]]:
    """(entity, column name) in ascending binary order of name.

    A name equal, ignoring case, to another entity name or to a fixed column
    gets '_' and its smallest entity id appended.
    """
    ordered = sorted(entities, key=lambda e: e[0].encode("utf-8"))
    folded: dict[str, int] = {}
    for name, _ in ordered:
        folded[name.lower()] = folded.get(name.lower(), 0) + 1
    fixed = {f.lower() for f in FIXED_REPORT_COLUMNS}
    out = []
    for name, min_id in ordered:
        clash = folded[name.lower()] > 1 or name.lower() in fixed
        out.append((name, f"{name}_{min_id}" if clash else name))
    return out


def report_columns(star) -> list[tuple[str, str]]:
    """(entity, column name) of the wide report. Column names are part of a plan, so the driver holds them."""
    named = entities_with_facts(star).select("entity", "min_entity_id")
    return report_column_names([(r["entity"], r["min_entity_id"]) for r in named.collect()])


def sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def entity_pivot(columns: list[tuple[str, str]]) -> str:
    """The SQL clause that turns rows of the long report into one column for each (entity, column name)."""
    names = ", ".join(f"{sql_string(name)} AS {sql_ident(col)}" for name, col in columns)
    return f"PIVOT (max(deviation) FOR entity IN ({names}))"


def change_report(star, indicator: str = FLAGSHIP_INDICATOR, per_service: bool = False) -> DataFrame:
    """The wide report: one row per month, one deviation column per entity with facts.

    The entity columns depend on the data, so their names are collected first
    (one small job). They enter the plan as one piece of SQL: building thousands of
    columns one by one takes much longer than the report itself.
    """
    names = report_columns(star)
    long = change_report_long(star, indicator, per_service)
    if not names:
        return long.select("month", "change_pct", "mean_change").distinct().orderBy("month")
    # Braces in names would mark parameters of the query.
    pivot = entity_pivot(names).replace("{", "{{").replace("}", "}}")
    return long.sparkSession.sql("SELECT * FROM {long} " + pivot, long=long).orderBy("month")


def service_league_table(star, indicator: str = FLAGSHIP_INDICATOR) -> DataFrame:
    """Per service and month, the entities ranked by their value, with the places gained.

    An entity's score is the mean of its distinct values; equal scores share a
    rank. places_gained compares with the entity's latest earlier month in the
    service. Ranks come from the number of entities at each score, so that no
    task sorts all entities of a month.
    """
    c = F.col
    rows = indicator_rows(star, indicator).dropna(subset=["service", "month", "value"])
    scores = rows.groupBy("service", "month", "entity").agg(E.round3(F.expr("avg(DISTINCT value)")).alias("score"))
    higher = Window.partitionBy("service", "month").orderBy(c("score").desc())
    ranks = (
        scores.groupBy("service", "month", "score").agg(F.count("*").alias("_n"))
        .withColumn("rank", (F.sum("_n").over(higher) - c("_n") + 1).cast("int"))
        .withColumn("n_ranked", F.sum("_n").over(Window.partitionBy("service", "month")).cast("int"))
    )
    earlier = F.lag("rank").over(Window.partitionBy("service", "entity").orderBy("month"))
    return scores.join(ranks, ["service", "month", "score"]).select(
        "service", "month", "entity", "score", "rank", "n_ranked", (earlier - c("rank")).alias("places_gained")
    )


def report_history(readings: DataFrame, indicator: str = FLAGSHIP_INDICATOR) -> DataFrame:
    """The long report as each monthly load of the feed would have published it.

    `readings` are parsed messages. A load takes place in every month in which one
    arrived, and knows all that arrived until its end. `restated` marks a number
    that differs from the one the preceding load published. A value is carried
    from the load that brought it to the last one before its revision, so that the
    messages are grouped once and not once for every load.

    A load knows one value per entity, service and month, so an entity's series are
    short. Its values are dealt out by entity before they are repeated for each load,
    and every later step works within an entity: the repeated rows are never shuffled.
    """
    c = F.col
    arrived = readings.withColumn("_arrived", F.trunc(F.to_date("received_at"), "month"))
    # One date per calendar month.
    loads = F.array(*[F.lit(r[0]) for r in arrived.select("_arrived").distinct().collect()]).cast("array<date>")
    key = ["entity", "service", "month"]
    versions = arrived.filter(c("indicator") == indicator).groupBy(*key, "_arrived").agg(
        F.max_by("value", F.struct("received_at", "msg_id")).alias("value")
    )
    revised = F.lead("_arrived").over(Window.partitionBy(*key).orderBy("_arrived"))
    shown = F.filter(loads, lambda d: (d >= c("_arrived")) & (c("_revised").isNull() | (d < c("_revised"))))
    # A set number of parts: Spark would join them by their size before the values are repeated.
    parts = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = versions.withColumn("_revised", revised).repartition(parts, "entity").select(
        "entity", "service", "month", (c("value") / F.lit(100.0)).alias("x"), F.explode(shown).alias("load_month")
    )
    series = Window.partitionBy("entity", "load_month").orderBy(*[c(k).asc_nulls_last() for k in ("month", "service")])
    changes = known.withColumn("previous", F.lag("x").over(series)).filter(c("previous").isNotNull()).select(
        "load_month", "month", "entity", E.relative_change(c("x"), c("previous")).alias("change"),
        F.lit(1).cast("bigint").alias("copies"),
    )
    # One summary for each pair of calendar months.
    published = _long_report(changes, ["load_month", "month"], few_keys=True)
    numbers = F.struct("change_pct", "mean_change", "deviation")
    before = F.lag(numbers).over(Window.partitionBy("month", "entity").orderBy("load_month"))
    return published.withColumn("_before", before).select(
        "load_month", "month", "entity", "change_pct", "mean_change", "deviation",
        (c("_before").isNotNull() & ~c("_before").eqNullSafe(numbers)).alias("restated"),
    )


def report_lineage(long: DataFrame, indicator: str = FLAGSHIP_INDICATOR) -> DataFrame:
    """Every change behind the report with the two workbook cells it was computed from.

    Rows of one entity that are equal in month, service and value are put in the
    order of their place in the workbooks.
    """
    c = F.col
    place = ["path", "row_idx", "col_idx"]
    rows = long.filter((c("indicator") == indicator) & c("value").isNotNull()).select(
        *place, "file_ord", "entity", "service", "month", "value"
    )
    preceded = with_preceding(
        rows, ["entity"], ["file_ord", "row_idx", "col_idx"], [*place, "month", "value"]
    ).filter(c("_previous").isNotNull())
    changes = preceded.withColumn("change", E.relative_change(c("value") / 100.0, c("_previous.value") / 100.0))
    means = _summary(changes.withColumn("copies", F.lit(1)), ["month"]).select("month", "mean_change")
    return changes.join(means, "month").select(
        *place, "entity", "service", "month", "value",
        *[c(f"_previous.{k}").alias(f"previous_{k}") for k in (*place, "month", "value")],
        "change", (c("change") - c("mean_change")).cast("decimal(18,4)").alias("deviation"),
    )


def top_movers(star, k: int = 5) -> DataFrame:
    """Per month, the k entities with the largest absolute deviation."""
    c = F.col
    rows = change_report_long(star).filter(c("deviation").isNotNull())
    order = Window.partitionBy("month").orderBy(F.abs(c("deviation")).desc(), c("entity"))
    return (
        rows.withColumn("rank", F.row_number().over(order).cast("int"))
        .filter(c("rank") <= k)
        .select("month", "rank", "entity", "deviation", "mean_change")
    )


def chain_index(star) -> DataFrame:
    """Each entity's changes chained into an index starting at 100."""
    c = F.col
    per_month = (
        relative_change(star)
        .filter(c("change").isNotNull())
        .groupBy("entity", "month")
        .agg(E.scaled_sum(c("change")).alias("_s"), F.count("change").alias("_n"))
        # The scaled sum and the count are exact in double precision, so one
        # division gives the double nearest to the exact mean.
        .withColumn("avg_change", c("_s").cast("double") / (c("_n").cast("double") * F.lit(10000.0)))
    )
    running = Window.partitionBy("entity").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_month.select(
        "entity", "month", "avg_change",
        (F.lit(100.0) * F.product(F.lit(1.0) + c("avg_change")).over(running)).alias("index"),
    )


def approx_change_median(star, accuracy: int = 10000) -> DataFrame:
    """Per month, an approximate median of the non-null changes (rank error < 1/accuracy)."""
    c = F.col
    return (
        relative_change(star)
        .filter(c("change").isNotNull())
        .groupBy("month")
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx(c("change").cast("double"), 0.5, accuracy).alias("median_change"),
        )
    )
