"""Near-duplicate documents by SimHash fingerprints and a pigeonring filter.

A 64-bit fingerprint is cut into segments that form a ring. If two fingerprints
differ in at most `t` bits over `m` segments, then from some segment on every
chain of `l` consecutive segments differs in at most `l * t / m` bits. The first
segments of that chain have no difference at all: they are the index key. Longer
chains prune the candidates of a key before the full Hamming check.

Copies share one fingerprint and are linked through it, so only distinct
fingerprints are compared. A key shared by very many fingerprints is not paired
up: there, fingerprints meet at the values one bit away from them. Any two within
two bits share such a value, and no value has more than 65 fingerprints around it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mensura.llm.components import components
from mensura.llm.tables import column_types, join_groups, settle, slices

BITS = 64


def fingerprint(text: bytes, shingle_words: int = 3, run: int = 50_000) -> int:
    """The SimHash of a UTF-8 text, as an unsigned 64-bit number.

    A-Z are lower-cased, words are split at ASCII white space, and each run of
    `shingle_words` words counts as often as it occurs. A shorter text is one
    shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    begins = [0, *(end + 1 for end in ends)]
    last = ends[min(shingle_words, len(ends)) - 1 :]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, len(last), run):
        spans = zip(begins[at : at + run], last[at : at + run])
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(last)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, text_hash, fingerprint) of every row; the fingerprint is the signed form of the 64 bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t, shingle_words) for _, part in slices(batch.column("text")) for t in part]
            marks = pa.array(np.array(found, np.uint64).view(np.int64))
            columns = [batch.column("doc_id"), batch.column("text_hash"), marks]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "fingerprint"])

    schema = column_types(docs, "doc_id") + ", text_hash bigint, fingerprint bigint"
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(run, schema)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def ring_masks(segments: int) -> list[list[int]]:
    """For each segment of the ring, the masks of the chains of 1, 2, ... segments that begin there."""
    edges = [round(i * BITS / segments) for i in range(segments + 1)]
    single = [sum(1 << b for b in range(a, z)) for a, z in zip(edges, edges[1:])]
    return [
        [sum(single[(i + j) % segments] for j in range(length)) for length in range(1, segments + 1)]
        for i in range(segments)
    ]


def links(marks: DataFrame, radius: int = 2, most_pairs: int = 32) -> DataFrame:
    """Links (a, b) that connect the distinct values of `fingerprint` within `radius` bits.

    Every pair within the radius is connected, directly or through others that
    are within it as well. `radius` is 1 or 2. Keys with more than `most_pairs`
    fingerprints are linked through the values between them instead of in pairs.
    """
    if radius not in (1, 2):
        raise ValueError("radius must be 1 or 2")
    segments = 3 * radius + 1
    chains = ring_masks(segments)
    free = (segments - 1) // radius  # so many segments of the chain have no difference
    f = F.col("fingerprint")
    keys = marks.select(
        "fingerprint",
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("ring"), f.bitwiseAND(F.lit(_signed(c[free - 1]))).alias("key"))
            for i, c in enumerate(chains)
        ])).alias("k"),
    ).select("fingerprint", "k.*")
    sizes = keys.groupBy("ring", "key").agg(F.count("*").alias("n")).filter("n > 1")
    shared = settle(keys.join(sizes, ["ring", "key"]), "ring")

    few = shared.filter(F.col("n") <= most_pairs)
    a, b = few.alias("a"), few.alias("b")
    differ = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))

    def within(length: int) -> Column:
        masks = F.array(*[F.lit(_signed(c[length - 1])) for c in chains])
        return F.bit_count(differ.bitwiseAND(masks[F.col("a.ring")])) <= length * radius // segments

    near = (F.col("a.ring") == F.col("b.ring")) & (F.col("a.key") == F.col("b.key"))
    near &= F.col("a.fingerprint") < F.col("b.fingerprint")
    for length in range(free + 1, segments + 1):
        near &= within(length)
    pairs = a.join(b, near).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))

    many = shared.filter(F.col("n") > most_pairs)
    # Bits that all fingerprints of a key have in common cannot tell them apart.
    moving = many.groupBy("ring", "key").agg(
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("moving")
    )
    crowd = many.join(moving, ["ring", "key"]).groupBy("fingerprint").agg(F.bit_or("moving").alias("moving"))
    flips = F.filter(
        F.array(F.lit(0).cast("bigint"), *[F.lit(_signed(1 << i)) for i in range(BITS)]),
        lambda bit: bit.bitwiseAND(F.col("moving")) == bit,
    )
    around = crowd.select("fingerprint", F.explode(flips).alias("bit")).select(
        "fingerprint", f.bitwiseXOR(F.col("bit")).alias("between")
    )
    met = around.groupBy("between").agg(F.collect_list("fingerprint").alias("near")).filter(F.size("near") > 1)
    if radius == 1:  # two values around a third are two bits apart: only the value itself links
        met = met.filter(F.array_contains("near", F.col("between"))).withColumn("least", F.col("between"))
    else:
        met = met.withColumn("least", F.array_min("near"))
    bridged = met.select(F.explode("near").alias("a"), F.col("least").alias("b")).filter("a <> b")
    return pairs.union(bridged)


def _grouped(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """`fingerprints` with the least doc_id of each row's group, and the fingerprint `root` that names the group."""
    marks = settle(fingerprints(docs, shingle_words), "fingerprints")
    counted = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"), F.count("*").alias("copies"))
    distinct = settle(counted, "fingerprints")
    roots = components(links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    linked = distinct.join(roots, "fingerprint")
    # The root itself has no row in `roots`.
    tops = distinct.join(roots.select(F.col("root").alias("fingerprint")).distinct(), "fingerprint")
    members = settle(linked.union(tops.withColumn("root", F.col("fingerprint"))), "members")
    least = members.groupBy("root").agg(F.min("least_id").alias("component_id"), F.count("*").alias("members"))
    moved = join_groups(members, least, "root", "members", members.count()).select("fingerprint", "root", "component_id")
    group = distinct.join(moved, "fingerprint", "left").select(
        "fingerprint", "copies", F.coalesce("root", "fingerprint").alias("root"),
        F.coalesce("component_id", "least_id").alias("component_id"),
    )
    return join_groups(marks, settle(group, "groups"), "fingerprint", "copies", marks.count())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row of `docs`.

    Rows whose fingerprints differ in at most `radius` bits are linked;
    component_id is the smallest doc_id that can be reached over links, the
    row's own included. A null text has no words, and rows without words share
    fingerprint 0. Rows with a null doc_id take part; their component_id is null
    only if no row that they reach has a doc_id. Repeated rows stay repeated.
    """
    return _grouped(docs, shingle_words, radius).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """`docs` with one row of every group of near duplicates: that with the smallest doc_id.

    Rows are told apart by doc_id and text, so different texts under one doc_id all
    stay. Rows without a doc_id stay too.
    """
    first = _grouped(docs, shingle_words, radius).filter("doc_id = component_id").groupBy("root").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("first")
    )
    kept = first.select(F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash"))
    is_kept = (F.col("_row.doc_id") == F.col("_id")) & (F.xxhash64("_row.text") == F.col("_hash"))
    # Columns of `docs` travel in one struct: their names cannot clash with others here.
    named = docs.filter("doc_id IS NOT NULL").select(F.struct(*docs.columns).alias("_row"))
    chosen = named.join(kept, is_kept, "left_semi").withColumn("_id", F.col("_row.doc_id")).withColumn(
        "_hash", F.xxhash64("_row.text")
    ).dropDuplicates(["_id", "_hash"]).select("_row.*")
    return chosen.unionByName(docs.filter("doc_id IS NULL")).select(docs.columns)
