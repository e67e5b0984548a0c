"""A training mix in which the weights of the sources change over time.

Every source has a weight schedule over the training run, which here drifts
linearly. Its integral is the source's weight in the whole mix and gives the words
to take from it. The schedule's running integral is the source's cumulative demand:
inverted, it turns a document's place among the words taken from its source into a
moment of the training run. Sorted by these moments, the documents of all sources
interleave in the wanted proportions at every time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mensura.functions.ranking import global_rank
from mensura.llm.tables import settle

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add `target`, the words to take from each source, to a table of (source, source_size).

    Sources in the order of their names, null last, take the weights in turn. They
    share `share` times the size of all sources by weight, but none gives more than
    `most` times its size: what is above goes to the others.
    """
    c = F.col
    named = global_rank(sizes.withColumn("_unnamed", c("source").isNull()), ["_unnamed", "source"], "_rank")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(c("_rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    weighed = settle(named.withColumn("_weight", weight.cast("double")), "sources")
    limit, level, full = c("source_size") * F.lit(float(most)), 0.0, -1
    # Each step fills further sources to their limit and raises the level of the others.
    while True:
        is_full = limit <= c("_weight") * F.lit(level)
        state = weighed.agg(
            F.count_if(is_full), F.sum(F.when(is_full, limit)), F.sum(F.when(~is_full, c("_weight"))),
            F.sum("source_size"),
        ).first()
        if state[0] == full or not state[2]:
            break
        full, level = state[0], (share * state[3] - (state[1] or 0.0)) / state[2]
    return weighed.select("source", "source_size", F.least(limit, c("_weight") * F.lit(level)).alias("target"), "_rank")


def moment(place: Column, drift: Column) -> Column:
    """When a source's demand reaches the share `place` of its total, as a share of the training run.

    The demand grows from 1 - drift to 1 + drift times its mean; its running integral
    t + drift * (t * t - t) is solved for t.
    """
    slow = 1 - drift
    # A drift of 1 starts without any demand: only the share 0 is reached at once there.
    return F.coalesce(F.try_divide(2 * place, slow + F.sqrt(slow * slow + 4 * drift * place)), F.lit(0.0))


def mix(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), drifts: Sequence[float] = (-0.5, 0.0, 0.5),
    share: float = 1.5, most: int = 2,
) -> DataFrame:
    """How often and when training takes each row of `docs`, which has columns doc_id, source and text.

    Returns doc_id, size (words, 0 for a null text), source_size, target (words to
    take from its source), taken (words taken of the row, repeats counted) and
    positions (the moments between 0 and 1 at which it is taken), sorted by its first
    position. Weights and drifts are dealt to the sources in turn.

    The words of a source are passed through in an order fixed by hashed ids, again
    from the start once all are taken, until the target is met; the last document is
    cut there. So a source's taken words equal its target but for rounding, a row is
    taken at most `most` times, and a second run gives the same mix. Rows without
    words are never taken and come last. Repeated rows take part one by one. Null
    sources are one source, and rows with a null doc_id take part like others.

    Running totals come from ranges of each source, so a source that holds most rows
    spreads over many tasks.
    """
    c = F.col
    if any(abs(d) > 1 for d in drifts):
        raise ValueError("a drift must lie between -1 and 1")
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"))
    order = ["_order", "doc_id", "size"]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Stored, since a second plan would draw other bounds for the ranges.
    ranged = settle(
        sized.withColumn("_order", F.xxhash64("doc_id")).repartitionByRange(parts, "source", *order)
        .withColumn("_part", F.spark_partition_id()),
        "ranges",
    )
    # One row for each source in each range.
    totals = settle(ranged.groupBy("source", "_part").agg(F.sum("size").alias("_words")), "totals")
    targets = source_targets(totals.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, share, most)
    earlier = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begins = totals.withColumn("_begin", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
    plan = begins.join(targets, begins["source"].eqNullSafe(targets["source"])).select(
        begins["source"].alias("_source"), c("_part").alias("_in"), "_begin", "source_size", "target", "_rank"
    )
    within = Window.partitionBy("_part", "source").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.withColumn("_before", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        plan, (c("_part") == c("_in")) & c("source").eqNullSafe(c("_source"))
    ).withColumn("_begin", c("_begin") + c("_before"))
    wanted = F.round("target").cast("bigint")
    drift = F.element_at(F.array(*map(F.lit, map(float, drifts))), (F.pmod(c("_rank") - 1, F.lit(len(drifts))) + 1).cast("int"))

    def taking(again: int) -> Column:
        begin = c("_begin") + c("source_size") * again
        return F.struct(
            F.greatest(F.least(wanted - begin, c("size")), F.lit(0)).alias("words"),
            moment(F.try_divide(begin, wanted), drift).alias("position"),
        )

    takings = F.filter(F.array(*map(taking, range(most))), lambda t: t["words"] > 0)
    return placed.withColumn("_takings", takings).select(
        "doc_id", "size", "source_size", "target",
        F.aggregate(c("_takings.words"), F.lit(0).cast("bigint"), lambda a, b: a + b).alias("taken"),
        c("_takings.position").alias("positions"),
    ).orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")
