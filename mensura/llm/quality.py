"""Quality rules for documents: repetition and length limits, and a likelihood ratio.

Every text is read as hashed runs of bytes. Two multinomials over the hash
buckets are counted, one from trusted documents and one from the whole corpus.
A document's score is the mean, over its runs, of the logarithm of the trusted
probability over the corpus probability. It is a fixed number for a document, and
one threshold decides for every document alike: no random draws.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mensura.llm.tables import column_types, slices

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
BUCKETS = 1 << 16
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _buckets(text: bytes) -> np.ndarray:
    """The hash bucket of every run of four bytes, line breaks and all."""
    b = np.frombuffer(text, np.uint8).astype(np.uint32)
    if len(b) < 4:
        return np.zeros(0, np.uint32)
    runs = b[:-3] | b[1:-2] << 8 | b[2:-1] << 16 | b[3:] << 24
    return (runs * np.uint32(2654435761)) >> np.uint32(16)


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found twice or more."""
    n = len(words) - 2
    if n < 2:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    if len(seen) == len(words):
        return 0
    # Pairs are numbered anew, so that a window's number stays below the square of the text's length.
    pairs = np.unique(ids[:-1] * len(seen) + ids[1:], return_inverse=True)[1]
    _, window, count = np.unique(pairs[:-1] * len(seen) + ids[2:], return_inverse=True, return_counts=True)
    often = count[window] > 1
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift : shift + n] |= often
    return int(inside.sum())


def measures(text: bytes) -> tuple[int, int, int, int, int]:
    """The values of MEASURES for one UTF-8 text."""
    words = text.split()
    n_chars = len(text.decode("utf-8", "replace")) - sum(text.count(c) for c in (SPACES[i : i + 1] for i in range(6)))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(words), n_chars, sum(text.count(SYMBOLS[i : i + 1]) for i in range(len(SYMBOLS))),
        len(lines) - len(set(lines)), _repeated_words(words),
    )


def trusted_ids(labels: DataFrame, most: int = 50_000) -> np.ndarray:
    """Up to `most` doc_ids labelled as of good quality and not toxic, chosen by a hash of the id."""
    good = labels.filter("quality = 1 AND coalesce(toxic, 0) = 0 AND doc_id IS NOT NULL").select("doc_id").distinct()
    rows = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).toPandas()
    return np.sort(rows["doc_id"].to_numpy(np.int64))


def log_ratios(docs: DataFrame, trusted: np.ndarray) -> np.ndarray:
    """For every bucket, the log of its trusted probability over its probability in all of `docs`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64())
            is_trusted = np.isin(ids.fill_null(0).to_numpy(zero_copy_only=False), trusted) & ids.is_valid().to_numpy(
                zero_copy_only=False
            )
            for begin, texts in slices(batch.column("text")):
                found = [_buckets(text) for text in texts]
                good = [f for f, is_good in zip(found, is_trusted[begin:]) if is_good]
                for side, parts in enumerate((found, good)):
                    if parts:
                        sums[side] += np.bincount(np.concatenate(parts), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(BUCKETS, dtype=np.int32)), pa.array(sums[0]), pa.array(sums[1])], ["bucket", "every", "good"]
        )

    counted = docs.select("doc_id", "text").mapInArrow(count, "bucket int, every bigint, good bigint")
    total = counted.groupBy("bucket").agg(F.sum("every").alias("every"), F.sum("good").alias("good")).toPandas()
    sums = np.zeros((2, BUCKETS))
    sums[:, total["bucket"]] = total["every"], total["good"]
    every, good = sums + 0.5
    if not sums[1].any():  # nothing is trusted: no document can be told from another
        return np.zeros(BUCKETS)
    return np.log(good / good.sum()) - np.log(every / every.sum())


def _judge(text: bytes, ratios: np.ndarray, min_score: float) -> tuple:
    found = measures(text)
    n_words, repeated = found[0], found[4]
    buckets = _buckets(text)
    score = float(ratios[buckets].mean()) if len(buckets) else 0.0
    failed = n_words < 50 or 100 * repeated > 50 * n_words
    return *found, failed, score, not failed and score >= min_score


def score_documents(docs: DataFrame, labels: DataFrame, min_score: float = -0.5) -> DataFrame:
    """doc_id, the measures, base_failed, score and kept of every row of `docs`.

    base_failed: under 50 words, or over half of the words in repeated windows.
    kept: not base_failed, and a score of `min_score` or more. Texts like the
    trusted ones score about 0 or more, whatever their share of the corpus; the
    default leaves room for rare languages and short texts. A null text
    has no words. Repeated rows and null doc_ids are judged like any other row;
    without any trusted document, every score is 0.
    """
    ratios = log_ratios(docs, trusted_ids(labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_judge(t, ratios, min_score) for _, part in slices(batch.column("text")) for t in part]
            columns = [pa.array(c) for c in zip(*rows)]
            names = ["doc_id", *MEASURES, "base_failed", "score", "kept"]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    kinds = ", ".join(f"{m} bigint" for m in MEASURES)
    schema = f"{column_types(docs, 'doc_id')}, {kinds}, base_failed boolean, score double, kept boolean"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def keep_good_documents(docs: DataFrame, labels: DataFrame, min_score: float = -0.5) -> DataFrame:
    """The rows of `docs` that `score_documents` keeps, with all their columns."""
    ratios = log_ratios(docs, trusted_ids(labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(batch.schema.get_field_index("text"))
            kept = [_judge(t, ratios, min_score)[-1] for _, part in slices(text) for t in part]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
