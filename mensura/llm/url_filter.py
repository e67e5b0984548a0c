"""Judging page addresses: curated rules first, a learned classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and
path, fitted on a small labelled table of URLs. Everything runs as DataFrame
expressions and Spark ML stages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From the first :// to the next / ? or #, with A-Z lower-cased; empty without ://."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ? or #."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (host, then path prefix) that fits, or null.

    A rule fits its host and all its subdomains. `rules` maps each rule to its
    verdict; it is a curated list that goes into the plan as a whole.
    """
    def fits(rule: str) -> Column:
        domain, slash, start = rule.partition("/")
        return ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)

    longest_first = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in longest_first]) if rules else F.lit(None).cast("string")


def _grams(text: Column, size: int, mark: str) -> Column:
    chars = F.split(F.concat(F.lit("^"), text, F.lit("$")), "")
    at = F.sequence(F.lit(0), F.greatest(F.size(chars) - size, F.lit(0)))
    return F.transform(at, lambda i: F.concat(F.lit(mark), F.array_join(F.slice(chars, i + 1, size), "")))


def _features(urls: DataFrame, sizes: tuple[int, ...], buckets: int) -> DataFrame:
    """`urls` with columns host and path gets a vector column `features`."""
    grams = F.concat(*[_grams(F.col(c), n, c[0]) for c in ("host", "path") for n in sizes])
    hashing = HashingTF(numFeatures=buckets, binary=True, inputCol="grams", outputCol="features")
    return hashing.transform(urls.withColumn("grams", grams)).drop("grams")


def train(
    labelled: DataFrame, sizes: tuple[int, ...] = (3, 4, 5), buckets: int = 1 << 16, regularisation: float = 0.002
) -> LogisticRegressionModel:
    """Fit the classifier on (url, blocked 0/1). Rows with a null label are left out."""
    rows = labelled.filter("blocked IS NOT NULL").select(
        host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
        F.col("blocked").cast("double").alias("label"),
    )
    fit = LogisticRegression(regParam=regularisation, maxIter=50)
    return fit.fit(_features(rows, sizes, buckets))


def judge_urls(
    pages: DataFrame,
    labelled: DataFrame,
    rules: dict[str, str],
    sizes: tuple[int, ...] = (3, 4, 5),
    buckets: int = 1 << 16,
    threshold: float = 0.5,
) -> DataFrame:
    """page_id, host, path, rule, verdict ('allow' or 'block') and the classifier's score of every row.

    The verdict is that of the longest rule that fits, else 'block' if the
    classifier's probability reaches `threshold`. A null url, or one without
    ://, has an empty host and path and is judged by the classifier as such.
    """
    model = train(labelled, sizes, buckets)
    url = F.col("url")
    parts = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    scored = model.transform(_features(parts, sizes, buckets))
    score = vector_to_array("probability")[1]
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_rule = reduce(lambda c, r: c.when(F.col("rule") == r, F.lit(rules[r])), rules, F.when(F.lit(False), F.lit("")))
    by_score = F.when(F.col("score") >= threshold, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", rule.alias("rule"), score.alias("score")).select(
        "page_id", "host", "path", "rule", F.coalesce(by_rule, by_score).alias("verdict"), "score"
    )
