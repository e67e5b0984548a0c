"""Finding benchmark items in documents by SimHash windows.

Documents and items are sequences of five-word shingles. A window's SimHash is
the majority, bit by bit, of its shingles' hashes. Items are put into size
classes; each class has windows short enough that any passage similar enough to
the item holds one that the edits leave whole. Fingerprints of the item's windows
are indexed by four 16-bit blocks: two fingerprints that differ in at most three
bits agree in a block, so that the index finds all of them. Each place found is
then verified by the exact weighted similarity of the shingles, repeats counted.

Benchmarks are a set of queries against all documents. They are held by every
task, a bounded number of items at a time; further items take further passes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from mensura.llm.tables import column_types, slices
from mensura.llm.wordhash import WordHashes, runs

WORDS = 5  # in a shingle
STRIDE = 4  # between the windows of a document
SIZES = (4, 8, 16, 32, 64, 128)  # shingles in a window
BLOCKS = 4


def _fingerprints(bits: np.ndarray, size: int) -> np.ndarray:
    """From the number of shingles that have each bit set to the majority of `size` shingles."""
    return np.packbits(2 * bits.astype(np.uint16) > size, axis=1).reshape(-1, 8).view(">u8").ravel().astype(np.uint64)


def _bits(shingles: np.ndarray) -> np.ndarray:
    return np.unpackbits(shingles.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)


def window_size(shingles: int, similarity: float) -> int:
    """The size of the windows for an item, or 0 if it is too short for any.

    A passage of the given similarity has lost at most a share (1-s)/(1+s) of the
    shingles. An edit inside it takes at least four of them, so few edits fit in,
    and the longest run between them holds a whole window at any stride.
    """
    lost = shingles * (1 - similarity) / (1 + similarity)
    longest = (shingles - lost) / (1 + lost // (WORDS - 1))
    return max((size for size in SIZES if size + STRIDE - 1 <= longest), default=0)


class Items:
    """An index of benchmark items [(item_id, text)]."""

    def __init__(self, items: list[tuple[object, str]], similarity: float, radius: int) -> None:
        self.similarity, self.radius = similarity, radius
        hashes = WordHashes()
        self.ids = [item_id for item_id, _ in items]
        self.shingles = [runs(hashes([(text or "").encode().lower()])[0], WORDS) for _, text in items]
        found: dict[int, list[tuple[np.ndarray, int]]] = {}
        short: list[tuple[int, int, int]] = []
        for number, own in enumerate(self.shingles):
            size = window_size(len(own), similarity)
            if size:
                sums = np.cumsum(np.vstack([np.zeros((1, 64), np.int64), _bits(own)]), axis=0)
                found.setdefault(size, []).append((_fingerprints(sums[size:] - sums[:-size], size), number))
            else:
                short += [(int(h), number, at) for at, h in enumerate(own)]
        self.classes = {size: self._index(parts) for size, parts in found.items()}
        short.sort()
        self.short = tuple(np.array([s[i] for s in short], (np.uint64, np.int64, np.int64)[i]) for i in range(3))

    @staticmethod
    def _index(parts: list[tuple[np.ndarray, int]]) -> tuple:
        marks = np.concatenate([m for m, _ in parts])
        number = np.concatenate([np.full(len(m), n) for m, n in parts])
        offset = np.concatenate([np.arange(len(m)) for m, _ in parts])
        blocks = []
        for b in range(BLOCKS):
            value = (marks >> np.uint64(16 * b)) & np.uint64(0xFFFF)
            order = np.argsort(value, kind="stable")
            blocks.append((order, np.searchsorted(value[order], np.arange((1 << 16) + 1, dtype=np.uint64))))
        return marks, number, offset, blocks

    def places(self, shingles: np.ndarray) -> np.ndarray:
        """Rows (item, first shingle) where an item may begin."""
        out = [np.zeros((0, 2), np.int64)]
        if len(self.short[0]) and len(shingles):
            at = np.flatnonzero(np.isin(shingles, self.short[0]))
            begin, end = (np.searchsorted(self.short[0], shingles[at], side) for side in ("left", "right"))
            row, entry = _expand(begin, end)
            out.append(np.column_stack([self.short[1][entry], at[row] - self.short[2][entry]]))
        whole = len(shingles) // STRIDE * STRIDE
        if self.classes and whole:
            bits = _bits(shingles[:whole])
            sums = bits[0::STRIDE] + bits[1::STRIDE] + bits[2::STRIDE] + bits[3::STRIDE]
            for size in range(len(SIZES)):
                if size:
                    half = SIZES[size - 1] // STRIDE
                    sums = sums[:-half] + sums[half:]
                if SIZES[size] in self.classes and len(sums):
                    out.append(self._near(_fingerprints(sums, SIZES[size]), *self.classes[SIZES[size]]))
                if size >= max(map(SIZES.index, self.classes)):
                    break
        return np.unique(np.concatenate(out), axis=0)

    def _near(self, marks: np.ndarray, own: np.ndarray, number: np.ndarray, offset: np.ndarray, blocks: list) -> np.ndarray:
        out = []
        for b, (order, begins) in enumerate(blocks):
            value = ((marks >> np.uint64(16 * b)) & np.uint64(0xFFFF)).astype(np.int64)
            at = np.flatnonzero(begins[value + 1] > begins[value])
            for part in np.array_split(at, len(at) // 200_000 + 1):
                row, entry = _expand(begins[value[part]], begins[value[part] + 1])
                row, entry = part[row], order[entry]
                near = np.bitwise_count(marks[row] ^ own[entry]) <= self.radius
                out.append(np.column_stack([number[entry[near]], row[near] * STRIDE - offset[entry[near]]]))
        return np.unique(np.concatenate(out), axis=0)

    def alike(self, item: int, passage: np.ndarray) -> float:
        """The weighted similarity of an item and a passage, both as shingles with repeats."""
        a, b = Counter(self.shingles[item].tolist()), Counter(passage.tolist())
        return (a & b).total() / max(1, (a | b).total())

    def matches(self, words: np.ndarray, edges: np.ndarray) -> dict[tuple[int, int], tuple[float, int, int]]:
        """(text, item): (similarity, first word, words) of the best place of every item found."""
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        shingles = runs(words, WORDS)
        for item, start in self.places(shingles).tolist():
            size = len(self.shingles[item])
            text = int(np.searchsorted(edges, min(max(start + size // 2, 0), len(words) - 1), "right")) - 1
            begin, end = max(start, edges[text]), min(start + size, edges[text + 1] - WORDS + 1)
            if end > begin:
                found = (self.alike(item, shingles[begin:end]), int(edges[text] - begin), int(end - begin) + WORDS - 1)
                if found[0] >= self.similarity and found > best.get((text, item), (0.0, 0, 0)):
                    best[text, item] = found
        return {k: (s, -b, n) for k, (s, b, n) in best.items()}


def _expand(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and entries of all ranges begin..end."""
    sizes = end - begin
    row = np.repeat(np.arange(len(sizes)), sizes)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(begin, sizes)


def _passes(benchmark: DataFrame, items_per_pass: int) -> Iterator[list[tuple[object, str]]]:
    items = benchmark.select("item_id", "text")
    count = -(-items.count() // items_per_pass)
    for number in range(count):
        part = items.filter(F.pmod(F.xxhash64("text"), F.lit(count)) == number) if count > 1 else items
        yield [tuple(row) for row in part.collect()]


def _found(column: pa.Array, items: Items, hashes: WordHashes) -> Iterator[tuple[int, int, float, int, int]]:
    for begin, texts in slices(column, 4_000_000):
        for (text, item), place in items.matches(*hashes([t.lower() for t in texts])).items():
            yield begin + text, item, *place


def find_items(
    docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, radius: int = 3, items_per_pass: int = 5_000
) -> DataFrame:
    """doc_id, item_id, similarity, start_word and n_words of every benchmark item found in a document.

    A-Z count as a-z, and words are split at ASCII white space. Each item is
    reported once a row of `docs`, at its best place. Null and empty texts, and
    items of fewer than five words, match nothing. Repeated rows and items are
    reported each; a null doc_id or item_id stays null.
    """
    kinds = f"{column_types(docs, 'doc_id')}, {column_types(benchmark, 'item_id')}"
    names = ["doc_id", "item_id", "similarity", "start_word", "n_words"]
    id_type = to_arrow_type(benchmark.schema["item_id"].dataType)

    def search(items: Items) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hashes = WordHashes()
            for batch in batches:
                if rows := list(_found(batch.column("text"), items, hashes)):
                    at, item, *place = zip(*rows)
                    columns = [batch.column("doc_id").take(pa.array(at)), pa.array([items.ids[i] for i in item], id_type)]
                    yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, place)], names)

        return docs.select("doc_id", "text").mapInArrow(run, kinds + ", similarity double, start_word bigint, n_words bigint")

    parts = [search(Items(items, similarity, radius)) for items in _passes(benchmark, items_per_pass)]
    empty = docs.sparkSession.createDataFrame([], kinds + ", similarity double, start_word bigint, n_words bigint")
    return reduce(DataFrame.union, parts) if parts else empty


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, radius: int = 3, items_per_pass: int = 5_000
) -> DataFrame:
    """The rows of `docs` in which `find_items` finds nothing, with all their columns."""
    for part in _passes(benchmark, items_per_pass):
        items = Items(part, similarity, radius)

        def run(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            hashes = WordHashes()
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                text = batch.column(batch.schema.get_field_index("text"))
                clean[[row for row, *_ in _found(text, items, hashes)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
