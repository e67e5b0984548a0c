"""Shared helpers: settled tables, Arrow text batches and interned words.

`settle` writes a table to the shared checkpoint folder and reads it back: the
copy cuts the lineage, survives lost executors and is read by several later steps
without computing the table again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mensura.session import stored as settle

__all__ = ["Memo", "column_types", "join_groups", "settle", "slices"]


def slices(column: pa.Array, most_bytes: int = 8_000_000) -> Iterator[tuple[int, list[bytes]]]:
    """The UTF-8 texts of a string column in runs of about `most_bytes`, with the row where each begins.

    Nulls are empty. A longer text is a run of its own, so working memory follows
    the longest text and not the size of a batch.
    """
    run, size, begin = [], 0, 0
    for row, text in enumerate(column.cast(pa.large_binary())):
        text = text.as_py() or b""
        if run and size + len(text) > most_bytes:
            yield begin, run
            run, size, begin = [], 0, row
        run.append(text)
        size += len(text)
    if run:
        yield begin, run


class Memo(dict):
    """Values of a function of a word, kept between texts; emptied by `trim` when it holds too many."""

    def __init__(self, value: Callable[[bytes], object], most: int = 500_000) -> None:
        super().__init__()
        self.value, self.most = value, most

    def __missing__(self, word: bytes) -> object:
        found = self[word] = self.value(word)
        return found

    def trim(self) -> None:
        if len(self) > self.most:
            self.clear()


def column_types(df: DataFrame, *names: str) -> str:
    """The named columns of `df` as a schema string, for functions that return them unchanged."""
    return ", ".join(f"`{n}` {df.schema[n].dataType.simpleString()}" for n in names)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int, most: int = 1000) -> DataFrame:
    """Join `rows` with `groups`, which has one row for a `key`, without moving large groups into one task.

    Column `size` of `groups` is a group's share of `total`, and is left out of the
    result. Fewer than `most` groups can have more than 1/`most` of the total: these
    are broadcast, and their rows stay where they are. The others are shuffled.
    """
    is_large = F.col(size) * most > total
    large, small = F.broadcast(groups.filter(is_large).drop(size)), groups.filter(~is_large).drop(size)
    others = rows.join(large, key, "left_anti")
    return rows.join(large, key).unionByName(others.join(small, key))
