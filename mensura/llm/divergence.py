"""How the sources of each language differ in their use of words.

The smoothed frequencies of two sources are compared term by term with the exact
integer form of a triangular discrimination, (p - q)^2 / (p + q). Most terms are rare
and have the same few counts, so the vocabulary is put in an order that brings equal
counts together. A source's column of counts is then a list of runs; two columns are
compared once for each piece between the boundaries of their runs, and the result is
multiplied by the piece's length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mensura.llm.tables import settle, slices

SCALE = 1_000_000_000
# Bytes of UTF-8 that belong to terms: letters, A-Z lower-cased, and all beyond ASCII.
TERM_BYTES = bytes(
    b if b >= 0x80 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256)
)


def count_terms(docs: DataFrame, most: int = 300_000) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of terms, and documents that hold them.

    Counts are added up within each task and handed on whenever more than `most`
    of them are held.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def held() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, in_docs) in uses.items():
                columns = [[lang] * len(n), [source] * len(n), [t.decode() for t in n], list(n.values()), [in_docs[t] for t in n]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, [pa.string()] * 3 + [pa.int64()] * 2)],
                    ["lang", "source", "term", "n", "docs"],
                )
            uses.clear()

        for batch in batches:
            langs, sources = batch.column("lang").to_pylist(), batch.column("source").to_pylist()
            for begin, texts in slices(batch.column("text")):
                for row, text in enumerate(texts, begin):
                    n, in_docs = uses.setdefault((langs[row], sources[row]), (Counter(), Counter()))
                    found = Counter(text.translate(TERM_BYTES).split())
                    n.update(found)
                    in_docs.update(found.keys())
                if sum(len(n) for n, _ in uses.values()) > most:
                    yield from held()
        yield from held()

    found = docs.mapInArrow(run, "lang string, source string, term string, n bigint, docs bigint")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def frequency(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (n + 2) / (total + 2 * terms))."""
    return F.call_function("div", (n + 2).cast("decimal(19,0)") * SCALE, total + 2 * terms) + 1


def frequencies(n: np.ndarray, total: int, terms: int) -> np.ndarray:
    """The same for an array of counts, by long division, so that no step leaves 64 bits."""
    rest, out, whole = n + 2, np.zeros(len(n), np.int64), total + 2 * terms
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        out = out * 1000 + digits
    return out + 1


def runs(column: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(end, value) of every run of equal values in a column whose entries end at `ends`."""
    last = np.append(column[1:] != column[:-1], True)[: len(column)]
    return ends[last], column[last]


def compare_runs(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> int:
    """The sum of (p - q)^2 / (p + q), each rounded down, over two columns given as runs."""
    ends = np.union1d(a[0], b[0])
    p, q = (values[np.searchsorted(at, ends)] for at, values in (a, b))
    return int(((p - q) ** 2 // (p + q) * np.diff(ends, prepend=0)).sum())


def _pair_sums(key: tuple, block: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Compare all sources of a language over one block of its vocabulary."""
    groups = groups.sort_values("source", ignore_index=True)
    place = {source: i for i, source in enumerate(groups["source"])}
    counts = np.zeros((len(block), len(groups)), np.int64)
    for row, uses in enumerate(block["uses"]):
        for use in uses:
            counts[row, place[use["source"]]] = use["n"]
    # The emptiest columns lead the order: this makes for the fewest runs in all.
    order = np.lexsort(counts[:, np.argsort(-(counts > 0).sum(axis=0))].T)
    ends = block["terms"].to_numpy(np.int64)[order].cumsum()
    columns = []
    for i, (total, terms) in enumerate(zip(groups["total"], groups["vocabulary"])):
        at, n = runs(counts[order, i], ends)
        columns.append((at, frequencies(n, int(total), int(terms))))
    names = groups["source"]
    rows = [(key[0], names[i], names[j], compare_runs(columns[i], columns[j])) for i in range(len(names)) for j in range(i)]
    return pd.DataFrame(rows, columns=["lang", "source", "item", "value"])


def audit_sources(docs: DataFrame, least_docs: int = 10, top: int = 10, block: int = 4000) -> DataFrame:
    """Compare the sources of each language with each other, and name their typical terms.

    Terms are runs of letters, where every character beyond ASCII counts as one and
    A-Z are lower-cased. A language keeps the terms that at least `least_docs` of its
    documents hold. Returns lang, source, part, item, value and rank:

    - part 'pair': every other source of the language with its distance from the source,
      the largest first;
    - part 'term': the `top` terms that the source uses more than its language does.

    Equal values are ranked by item. A null lang, source or text counts as an empty one;
    sources without any term are compared like others, and a language without kept
    terms has distances of 0. Other columns of `docs` are ignored.
    """
    c = F.col
    docs = docs.select(*[F.coalesce(k, F.lit("")).alias(k) for k in ("lang", "source", "text")])
    kept = settle(
        count_terms(docs).groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.array_sort(F.collect_list(F.struct("source", "n"))).alias("uses"))
        .filter(c("docs") >= least_docs).select("lang", "term", "uses"),
        "terms",
    )
    uses = kept.select("lang", "term", F.inline("uses"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = kept.groupBy("lang").agg(F.count("*").alias("vocabulary"))
    groups = settle(
        docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
        .select("lang", "source", *[F.coalesce(k, F.lit(0)).alias(k) for k in ("total", "vocabulary")]),
        "groups",
    )

    # Terms with the same counts everywhere are one entry of the length `terms`.
    alike = kept.groupBy("lang", "uses").agg(F.count("*").alias("terms"))
    blocks = F.greatest(F.lit(1), F.ceil(c("vocabulary") / block))
    dealt = settle(
        alike.join(sizes, "lang").withColumn("block", F.pmod(F.xxhash64("uses"), blocks)).drop("vocabulary"), "alike"
    )
    # Every language has a first block, also without terms.
    held = dealt.select("lang", "block").union(groups.select("lang", F.lit(0).cast("bigint"))).distinct()
    compared = settle(held.join(groups, "lang"), "compared")
    sums = dealt.groupBy("lang", "block").cogroup(compared.groupBy("lang", "block")).applyInPandas(
        _pair_sums, "lang string, source string, item string, value bigint"
    ).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = sums.union(sums.select("lang", c("item"), c("source"), "value")).withColumn("part", F.lit("pair"))

    whole = groups.groupBy("lang").agg(F.sum("total").alias("all_total"))
    p = frequency(c("n"), c("total"), c("vocabulary"))
    q = frequency(c("all_n"), c("all_total"), c("vocabulary"))
    typical = (
        kept.withColumn("all_n", F.aggregate("uses.n", F.lit(0).cast("bigint"), lambda a, b: a + b))
        .select("lang", "term", "all_n", F.inline("uses"))
        .join(groups, ["lang", "source"]).join(whole, "lang")
        .select("lang", "source", F.lit("term").alias("part"), c("term").alias("item"), p.alias("p"), q.alias("q"))
        .filter("p > q").withColumn("value", F.expr("(p - q) * (p - q) div (p + q)")).drop("p", "q")
    )
    order = Window.partitionBy("lang", "source").orderBy(c("value").desc(), "item")
    ranked = [rows.withColumn("rank", F.row_number().over(order)) for rows in (pairs, typical)]
    return ranked[0].unionByName(ranked[1].filter(c("rank") <= top)).select(
        "lang", "source", "part", "item", "value", "rank"
    )
