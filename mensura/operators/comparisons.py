"""Fair comparisons of readings: between months, between entities and between states.

Monthly series mislead where they are read as they are: they have a yearly pattern, the
market's rate moves when complaints move between entities, and the warehouse mixes the
states that an entity serves. Each function here takes one of these effects apart.

Repeated readings never count twice: a month's value is the average of its distinct
values. That first aggregation is keyed by entity, service and month, so an entity with
a large share of all rows spreads over many tasks; what follows it works on at most one
row for each month, or state, of a series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mensura import FLAGSHIP_INDICATOR
from mensura.operators.quality import SERIES_KEY, workbook_state
from mensura.operators.star import star_join

VOLUME_INDICATOR = "Volume de Reclamações Recebidas"


def _readings(star: dict[str, DataFrame]) -> DataFrame:
    """Distinct readings with all their parts."""
    columns = [*SERIES_KEY, "month", "value"]
    return star_join(star).select(*columns).dropna().distinct()


def seasonal_adjustment(star: dict[str, DataFrame]) -> DataFrame:
    """Every series without its yearly pattern.

    `trend` is the centred average over a year: the 13 months around a month, of which
    the two outermost count half. `seasonal` is what a month of the year (say, every
    March) lies above or below the trend on average, less the average of all twelve, so
    that the adjustment moves no level. A series needs a trend in each of the twelve;
    others can't be adjusted and are left out.
    """
    c = F.col
    monthly = _readings(star).groupBy(*SERIES_KEY, "month").agg(F.avg("value").alias("value"))
    at = F.year("month") * 12 + F.month("month")
    series = Window.partitionBy(*SERIES_KEY)
    year_around = series.orderBy("_at").rangeBetween(-6, 6)
    half_year_before, half_year_after = series.orderBy("_at").rangeBetween(-6, -6), series.orderBy("_at").rangeBetween(6, 6)
    outermost = F.sum("value").over(half_year_before) + F.sum("value").over(half_year_after)
    trended = monthly.withColumn("_at", at).withColumn(
        "trend",
        F.when(F.count("*").over(year_around) == 13, (F.sum("value").over(year_around) - outermost / 2) / 12),
    )
    # All windows are within a series, so they share one shuffle.
    same_month = Window.partitionBy(*SERIES_KEY, "_of_year")
    patterned = trended.withColumn("_of_year", F.month("month")).withColumn(
        "_mean", F.avg(c("value") - c("trend")).over(same_month)
    ).withColumn("_first", F.row_number().over(same_month.orderBy("_at")) == 1)
    one_each = F.when(c("_first"), c("_mean"))
    whole = patterned.withColumn("_months", F.count(one_each).over(series)).withColumn(
        "_level", F.avg(one_each).over(series)
    ).filter(c("_months") == 12)
    seasonal = c("_mean") - c("_level")
    return whole.select(
        *SERIES_KEY, "month", "value", F.round("trend", 6).alias("trend"),
        F.round(seasonal, 6).alias("seasonal"), F.round(c("value") - seasonal, 6).alias("adjusted"),
    )


def market_rate_change(
    star: dict[str, DataFrame], rate: str = FLAGSHIP_INDICATOR, volume: str = VOLUME_INDICATOR
) -> DataFrame:
    """Why the market-wide rate of a service moved: entities changed, or volume moved between them.

    The market's rate is that of its entities, weighted by their share of the volume.
    Its change from the service's latest earlier month is split in two: `within_effect`
    is what the entities counted in both months changed, at their mean share of the two;
    `mix_effect` is the rest, from shares that shifted and entities that came or went.
    Entities count in a month with both a rate and a volume above 0.
    """
    c = F.col
    named = dict(star, indicator=star["indicator"].filter(c("indicator").isin(rate, volume)))
    counted = _readings(named).groupBy("service", "month", "entity").agg(
        F.avg(F.when(c("indicator") == rate, c("value"))).alias("rate"),
        F.avg(F.when(c("indicator") == volume, c("value"))).alias("volume"),
    ).filter(c("rate").isNotNull() & (c("volume") > 0))
    by_month = Window.partitionBy("service").orderBy("month")
    market = counted.groupBy("service", "month").agg(
        F.count("*").alias("n_entities"), F.sum("volume").alias("_total"),
        (F.sum(c("volume") * c("rate")) / F.sum("volume")).alias("market_rate"),
    ).withColumn("change", c("market_rate") - F.lag("market_rate").over(by_month)).withColumn(
        "_earlier", F.lag("month").over(by_month)
    )
    shares = counted.join(market, ["service", "month"]).withColumn("share", c("volume") / c("_total"))
    own = F.lag(F.struct("month", "share", "rate")).over(Window.partitionBy("service", "entity").orderBy("month"))
    improved = (c("share") + c("_own.share")) / 2 * (c("rate") - c("_own.rate"))
    within = F.coalesce(F.sum(F.when(c("_own.month") == c("_earlier"), improved)), F.lit(0.0))
    effects = shares.withColumn("_own", own).groupBy("service", "month", "n_entities", "market_rate", "change").agg(
        within.alias("_within")
    ).withColumn("_within", F.when(c("change").isNotNull(), c("_within")))
    return effects.select(
        "service", "month", "n_entities", F.round("market_rate", 6).alias("market_rate"),
        F.round("change", 6).alias("change"), F.round("_within", 6).alias("within_effect"),
        F.round(c("change") - c("_within"), 6).alias("mix_effect"),
    )


def regional_gaps(long: DataFrame, indicator: str = FLAGSHIP_INDICATOR) -> DataFrame:
    """How an entity's rate in one state differs from its other states, per service and year.

    The state comes from the workbook's name; readings without one are left out, and so
    are entities with a single state in the service and year. A negative gap means that
    the state is served worse than the others, each of which counts once.
    """
    c = F.col
    group = ["entity", "service", "year"]
    readings = long.filter(c("indicator") == indicator).select(
        "entity", "service", workbook_state(c("path")).alias("state"), "month", "value"
    )
    monthly = readings.dropna(subset=["state", "month", "value"]).distinct().groupBy(
        "entity", "service", "state", "month"
    ).agg(F.avg("value").alias("value"))
    rates = monthly.groupBy("entity", "service", F.year("month").alias("year"), "state").agg(
        F.count("*").cast("int").alias("n_months"), F.avg("value").alias("rate")
    )
    # At most one row for each state.
    all_states = Window.partitionBy(*group)
    compared = rates.withColumn("_n", F.count("*").over(all_states)).withColumn(
        "_sum", F.sum("rate").over(all_states)
    ).filter(c("_n") > 1).withColumn("other_rate", (c("_sum") - c("rate")) / (c("_n") - 1))
    return compared.select(
        *group, "state", "n_months", F.round("rate", 6).alias("rate"), F.round("other_rate", 6).alias("other_rate"),
        F.round(c("rate") - c("other_rate"), 6).alias("gap"),
    )
