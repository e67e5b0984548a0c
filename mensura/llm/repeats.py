"""Passages that occur more than once in a corpus, by a sparse suffix array.

Only suffixes that begin at minimisers are kept: in every stretch of words the
position whose run of words has the smallest hash, which depends on the content
alone. A passage of the wanted length has its first minimiser early on, and the
same one wherever it occurs. The suffixes are sorted by the hash of their first
words, over all machines, and each is compared with its neighbours. Where they
agree, the match is extended left and right: all windows of the full length around
it are counted exactly, and a passage is a stretch of windows that occur twice or
more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mensura.llm.tables import column_types, settle, slices
from mensura.llm.wordhash import STEP, WordHashes, mixed, powers, runs

RUN = 8  # words whose hash selects a minimiser


def _minimisers(words: np.ndarray, window: int) -> np.ndarray:
    """Positions whose run has the smallest hash among `window` in a row."""
    hashes = runs(words, RUN)
    if len(hashes) < window:
        return np.zeros(0, np.int64)
    least = np.lib.stride_tricks.sliding_window_view(hashes, window).argmin(axis=1)
    return np.unique(least + np.arange(len(least)))


def _suffixes(docs: DataFrame, window: int, prefix: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for begin, texts in slices(batch.column("text"), 4_000_000):
                words, edges = hashes(texts)
                at = _minimisers(words, window)
                text = np.searchsorted(edges, at, "right") - 1
                inside = at + prefix <= edges[text + 1]
                at, text = at[inside], text[inside]
                keys = batch.column("key").take(pa.array(begin + text))
                columns = [runs(words, prefix, at).view(np.int64), at - edges[text], edges[text + 1] - edges[text]]
                yield pa.RecordBatch.from_arrays([keys, *map(pa.array, columns)], ["key", "prefix", "at", "n_words"])

    return docs.select("key", "text").mapInArrow(run, "key bigint, prefix bigint, at bigint, n_words bigint")


def _with_equal_neighbour(suffixes: DataFrame) -> DataFrame:
    """The suffixes that agree with the one before or after them in sorted order.

    A range's first and last suffix have a neighbour in another range; they are
    kept unseen, for the exact count to decide.
    """
    order = ["prefix", "key", "at"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            prefix = rows.column("prefix").to_numpy()
            same = prefix[1:] == prefix[:-1]
            keep = np.concatenate([[held is None], same]) | np.concatenate([same, [False]])
            if held is not None:
                keep[0] |= held_keep
            # The last row waits for its neighbour in the next batch.
            held, held_keep = rows.slice(len(rows) - 1).to_batches()[0], bool(keep[-1])
            keep[-1] = False
            yield from rows.filter(pa.array(keep)).select(["key", "at", "n_words"]).to_batches()
        if held is not None:
            yield held.select(["key", "at", "n_words"])

    ranges = suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
    return ranges.mapInArrow(run, "key bigint, at bigint, n_words bigint")


def _starts(anchors: np.ndarray, n_words: int, length: int, window: int) -> np.ndarray:
    """For each position, whether a window of `length` words there may have its first minimiser in `anchors`."""
    n = max(0, n_words - length + 1)
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, np.clip(anchors - window + 1, 0, n), 1)
    np.add.at(steps, np.clip(anchors + 1, 0, n), -1)
    return np.cumsum(steps[:-1]) > 0


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """doc_id, start_word and end_word of every passage of at least `min_words` words that occurs again.

    It may occur in another document or again in the same one; all its occurrences
    are returned. Passages that touch or overlap are one row. Words are split at
    ASCII white space, and compared as written; end_word is the first word after
    the passage. Null and short texts have no passages. Rows repeated in full
    repeat each other, and are returned as one; a null doc_id stays null.
    """
    if min_words < 2 * RUN:
        raise ValueError(f"min_words must be at least {2 * RUN}")
    window = (min_words - RUN + 1) * 5 // 9
    prefix = min_words - window + 1
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    suffixes = settle(_suffixes(keyed, window, prefix), "suffixes")
    matches = _with_equal_neighbour(suffixes)
    anchors = settle(matches.groupBy("key", "n_words").agg(F.collect_set("at").alias("anchors")), "matches")

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        back = pow(STEP, -1, 1 << 64)
        for batch in batches:
            for begin, texts in slices(batch.column("text"), 4_000_000):
                keys, ats, found = [], [], []
                for row, text in enumerate(texts, begin):
                    words = hashes([text])[0]
                    near = np.array(batch.column("anchors")[row].as_py(), np.int64)
                    at = np.flatnonzero(_starts(near, len(words), min_words, window))
                    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(len(words)))])
                    found.append(mixed((sums[at + min_words] - sums[at]) * powers(len(words) + 1, back)[at]))
                    ats.append(at)
                    keys.append(np.full(len(at), batch.column("key")[row].as_py()))
                columns = [np.concatenate(found).view(np.int64), np.concatenate(keys), np.concatenate(ats)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["window", "key", "at"])

    texts = keyed.join(anchors, "key").select("key", "text", "anchors")
    windows = texts.mapInArrow(extend, "window bigint, key bigint, at bigint")
    # Most windows here do occur again, so the others are the shorter list.
    single = (
        windows.groupBy("window").agg(F.count("*").alias("n"), F.min("key").alias("key"), F.min("at").alias("at"))
        .filter("n = 1").groupBy("key").agg(F.collect_list("at").alias("single"))
    )

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, begins, ends = [], [], []
            for row, (near, n_words, once) in enumerate(zip(*(batch.column(c) for c in ("anchors", "n_words", "single")))):
                again = _starts(np.array(near.as_py(), np.int64), n_words.as_py(), min_words, window)
                again[np.array(once.as_py() or [], np.int64)] = False
                at = np.flatnonzero(again)
                if len(at):
                    gaps = np.flatnonzero(np.diff(at) > min_words)
                    begins += at[np.concatenate([[0], gaps + 1])].tolist()
                    ends += (at[np.concatenate([gaps, [len(at) - 1]])] + min_words).tolist()
                    rows += [row] * (len(gaps) + 1)
            columns = [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(begins, pa.int64()), pa.array(ends, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start_word", "end_word"])

    named = keyed.select("key", "doc_id").distinct()
    joined = anchors.join(single, "key", "left").join(named, "key").select("doc_id", "anchors", "n_words", "single")
    return joined.mapInArrow(passages, column_types(docs, "doc_id") + ", start_word bigint, end_word bigint")
