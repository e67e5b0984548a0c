"""Bringing a stored warehouse in line with its declared rules.

Loads audit the rules on keys, lengths and references and report what breaks them; a
strict database refuses such rows. The repair merges members stored under several ids,
sets aside what can't be kept, and changes all tables in one step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mensura import FLAGSHIP_INDICATOR
from mensura.operators.quality import KEY_LENGTH_LIMITS
from mensura.plans.warehouse import Warehouse, publish_report_view

DIMENSIONS = ("entity", "indicator", "service", "month")


def _kept_ids(dimension: DataFrame, dim: str) -> DataFrame:
    """Per id: the smallest id with the same key, and whether the key is too long.

    A null key is nobody's name: such rows keep their own ids.
    """
    c = F.col
    id_col = f"{dim}_id"
    smallest = dimension.filter(c(dim).isNotNull()).groupBy(dim).agg(F.min(id_col).alias(f"_{dim}_kept"))
    limit = KEY_LENGTH_LIMITS.get(dim)
    too_long = F.coalesce(F.length(dim) > limit, F.lit(False)) if limit else F.lit(False)
    return dimension.select(id_col, dim).distinct().join(smallest, dim, "left").select(
        id_col, F.coalesce(f"_{dim}_kept", id_col).alias(f"_{dim}_kept"), too_long.alias(f"_{dim}_long")
    )


def judge_facts(star: dict[str, DataFrame], kept: dict[str, DataFrame]) -> DataFrame:
    """Every fact with the ids that its members keep, and why it can't stay (null if it can).

    The first reason that applies: 'unknown_member' (an id has no member), 'too_long' (its
    entity or service is too long), 'missing_value'.
    """
    c = F.col
    facts = reduce(lambda rows, dim: rows.join(kept[dim], f"{dim}_id", "left"), DIMENSIONS, star["fact"])
    unknown = reduce(lambda a, b: a | b, [c(f"_{dim}_kept").isNull() for dim in DIMENSIONS])
    too_long = reduce(lambda a, b: a | b, [c(f"_{dim}_long") for dim in KEY_LENGTH_LIMITS])
    return facts.select(
        *[F.coalesce(f"_{dim}_kept", f"{dim}_id").alias(f"{dim}_id") for dim in DIMENSIONS], "value",
        F.when(unknown, "unknown_member").when(too_long, "too_long").when(c("value").isNull(), "missing_value").alias("reason"),
    )


def repair_warehouse(wh: Warehouse, indicator: str = FLAGSHIP_INDICATOR) -> DataFrame:
    """Repair the warehouse in place; returns every earlier fact with its ids and the reason if it had to go.

    Members and facts that can't stay are written under the warehouse's `quarantine`
    folder before the tables change, in one step. Repairing twice changes nothing more.
    """
    c = F.col
    current = wh.star()
    kept = {dim: wh.materialize(_kept_ids(current[dim], dim), f"kept_{dim}") for dim in DIMENSIONS}
    judged = wh.materialize(judge_facts(current, kept), "judged_facts")
    tables = {"fact": judged.filter(c("reason").isNull())}
    long_members = []
    for dim in DIMENSIONS:
        members = current[dim].dropDuplicates([f"{dim}_id"]).join(kept[dim], f"{dim}_id")
        tables[dim] = members.filter((c(f"_{dim}_kept") == c(f"{dim}_id")) & ~c(f"_{dim}_long"))
        if dim in KEY_LENGTH_LIMITS:
            long_members.append(members.filter(c(f"_{dim}_long")).select(
                F.lit(dim).alias("dimension"), c(f"{dim}_id").alias("id"), c(dim).alias("member"), F.lit("too_long").alias("reason")
            ))
    wh.set_aside(reduce(DataFrame.unionByName, long_members), "members")
    wh.set_aside(judged.filter(c("reason").isNotNull()), "facts")
    wh.replace(tables)
    publish_report_view(wh, indicator)
    return judged
