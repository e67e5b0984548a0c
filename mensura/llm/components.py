"""Connected components of a graph given as a table of links.

Alternates two contractions until every node points at the smallest node of
its component: in one, each node's larger neighbours are linked to its smallest
neighbour; in the other, its smaller neighbours are. Each round is a grouped
minimum and one join, so no task and no driver ever holds a whole component,
and the number of rounds grows with the logarithm of the graph, not with the
length of its chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mensura.llm.tables import join_groups, settle


def _larger_to_least(links: DataFrame, size: int) -> DataFrame:
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"), F.count("*").alias("n"))
    return join_groups(both, least, "a", "n", 2 * size).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _smaller_to_least(links: DataFrame, size: int) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b")
    least = down.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n"))
    moved = join_groups(down, least, "a", "n", size).filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b")))


def _state(links: DataFrame) -> tuple:
    mark = F.xxhash64("a", "b").cast("decimal(20,0)")
    return tuple(links.agg(F.count("*"), F.sum(mark)).first())


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that has a link to another; root is its component's smallest node.

    `links` has columns a and b of one type; order and repeats do not matter,
    links with a null end or to the node itself are ignored.
    """
    now = settle(links.filter("a <> b").select("a", "b").distinct(), "links")
    state = _state(now)
    while state[0]:
        now = settle(_smaller_to_least(_larger_to_least(now, state[0]), state[0]).distinct(), "links")
        before, state = state, _state(now)
        if state == before:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
