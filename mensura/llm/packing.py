"""Packing tokenised documents into training sequences.

Every piece has three sizes: tokens, segments (1) and loss-bearing tokens. A
sequence has a limit for each. It is filled by the piece whose sizes, each as a
share of its limit, have the largest dot product with the room that is left:
that piece uses what the sequence has most of. Where no piece fits whole, one
is cut, so that a sequence only stays short when it reaches a limit other than
tokens. At the end of a task the last tokens are laid out in sequences of powers
of two, which need no padding.

Documents are packed where they are tokenised: token ids never leave the task.
"""

from __future__ import annotations

import base64
import re
import zlib
from bisect import bisect_right, insort
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from mensura.llm.tables import Memo, column_types, slices

# How the byte-level vocabulary splits a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
ID_BYTES = 4
# Added tokens of the vocabulary: their text becomes one id wherever it stands.
ADDED = {b"<|endoftext|>": 50256}
_ADDED = re.compile(b"(" + b"|".join(map(re.escape, ADDED)) + b")")


def tokenizer(rank_file: str) -> Callable[[bytes], bytes]:
    """A function from a UTF-8 text to its token ids as little-endian 32-bit numbers.

    `rank_file` lists base64 tokens and their ids. A space before a visible
    character always begins a new token, so the parts between such spaces are
    encoded once and remembered.
    """
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoder = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(part: bytes) -> bytes:
        ids = encoder.encode_ordinary(part.decode("utf-8"))
        return b"".join([i.to_bytes(ID_BYTES, "little") for i in ids])

    known = Memo(encode)

    def run(text: bytes) -> bytes:
        if _ADDED.search(text):
            parts = _ADDED.split(text)
            return b"".join([ADDED[p].to_bytes(ID_BYTES, "little") if p in ADDED else run(p) for p in parts])
        # A space before more white space, or at the end, is left to the encoder.
        if text.endswith(b" ") or any(b" " + s in text for s in (b" ", b"\n", b"\t", b"\r", b"\v", b"\f")):
            return encode(text)
        if not text.isascii() and _odd_space(text):
            return encode(text)
        first, *rest = text.split(b" ")
        known.trim()
        return b"".join([known[first], *map(known.__getitem__, [b" " + part for part in rest])]) if text else b""

    return run


# White space that is not ASCII, as the split pattern knows it.
ODD_SPACES = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


def _odd_space(text: bytes) -> bool:
    """Whether a space is followed by white space that is not ASCII."""
    return any(b" " + s in text for s in ODD_SPACES)


class Packer:
    """Packs documents, given as numbers of tokens, into sequences.

    `room` is the limit of tokens, segments and loss-bearing tokens. `add` and
    `finish` yield placed pieces (document, start, length, sequence, offset).
    """

    def __init__(self, first_sequence: int, tokens: int, segments: int, loss_tokens: int, held: int) -> None:
        if min(tokens, segments, loss_tokens, held) < 1:
            raise ValueError("every limit must be at least 1")
        self.next, self.limits, self.held = first_sequence, (tokens, segments, loss_tokens), held
        self.waiting: list[tuple[int, int, int, int]] = []  # length, loss-bearing tokens, document, start
        self.size = 0
        self.first_waiting = 0  # of the document added last: its first token that was not placed at once

    def add(self, doc: int, length: int, loss: int) -> Iterator[tuple[int, int, int, int, int]]:
        """Queue a document of `length` tokens whose last `loss` tokens bear loss."""
        most, _, most_loss = self.limits
        start, self.first_waiting = 0, length
        while length - start > 0:
            size = min(most, length - start)
            bearing = max(0, start + size - max(start, length - loss))
            if bearing > most_loss:
                size -= bearing - most_loss
                bearing = most_loss
            if size == most:
                yield doc, start, size, self.next, 0
                self.next += 1
            else:
                insort(self.waiting, (size, bearing, doc, start))
                self.size += size
                self.first_waiting = min(self.first_waiting, start)
            start += size
        while len(self.waiting) >= self.held:
            yield from self._fill()

    def _pick(self, room: list[int]) -> int | None:
        """The waiting piece that fits and has the largest dot product with the room."""
        most = self.limits
        best, found = -1.0, None
        end = bisect_right(self.waiting, (room[0], most[2] + 1))
        # Pieces are sorted by tokens: the product of any shorter one is at most `bound`.
        for i in range(end - 1, -1, -1):
            size, loss, _, _ = self.waiting[i]
            bound = size * room[0] / most[0] ** 2 + room[1] / most[1] ** 2 + min(size, room[2]) * room[2] / most[2] ** 2
            if bound <= best:
                break
            if loss <= room[2]:
                score = size * room[0] / most[0] ** 2 + room[1] / most[1] ** 2 + loss * room[2] / most[2] ** 2
                if score > best:
                    best, found = score, i
        return found

    def _fill(self, most: int | None = None) -> Iterator[tuple[int, int, int, int, int]]:
        """Fill one sequence of `most` tokens from the waiting pieces."""
        room = [most or self.limits[0], *self.limits[1:]]
        offset = 0
        while room[0] and room[1] and self.waiting:
            at = self._pick(room)
            if at is None or (room[1] == 1 and self.waiting[at][0] < room[0] and self.waiting[-1][0] > room[0]):
                # Cut the longest piece: its first tokens end the sequence.
                size, loss, doc, start = self.waiting.pop()
                take = min(size, room[0])
                head = max(0, loss - (size - take))
                if head > room[2]:
                    take, head = take - (head - room[2]), room[2]
                if take <= 0:
                    insort(self.waiting, (size, loss, doc, start))
                    break
                if take < size:
                    insort(self.waiting, (size - take, loss - head, doc, start + take))
            else:
                take, head, doc, start = self.waiting.pop(at)
            yield doc, start, take, self.next, offset
            offset += take
            room = [room[0] - take, room[1] - 1, room[2] - head]
            self.size -= take
        self.next += 1

    def finish(self) -> Iterator[tuple[int, int, int, int, int]]:
        """Place all that waits; the last sequences have powers of two as lengths."""
        while self.size:
            yield from self._fill(min(self.limits[0], 1 << (self.size.bit_length() - 1)))


def pack_documents(
    docs: DataFrame,
    rank_file: str,
    max_tokens: int = 2048,
    max_segments: int = 512,
    max_loss_tokens: int = 2048,
    end_id: int = 1,
    prompt: str | None = None,
    held: int = 2048,
) -> DataFrame:
    """The pieces into which the texts of `docs` are cut, and their places in sequences.

    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset and
    loss_tokens of each piece. A text's ids are followed by `end_id`. With
    `prompt`, the name of a string column, that text comes first and bears no
    loss. Null texts are empty: their document is `end_id` alone. Repeated rows
    are packed as documents of their own. At most `held` pieces wait at a time.
    """
    ended = end_id.to_bytes(ID_BYTES, "little")
    names = ["doc_id", "text"] + ([prompt] if prompt else [])
    out = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "loss_tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(rank_file)
        packer = Packer(TaskContext.get().partitionId() << 40, max_tokens, max_segments, max_loss_tokens, held)
        open_docs: dict[int, list] = {}  # number: doc_id, ids, tokens, loss-bearing tokens, tokens to place, first id held
        rows: list[tuple] = []
        number = 0

        def place(pieces: Iterator[tuple[int, int, int, int, int]]) -> None:
            for doc, start, length, sequence, offset in pieces:
                own = open_docs[doc]
                at = ID_BYTES * (start - own[5])
                crc = zlib.crc32(memoryview(own[1])[at : at + ID_BYTES * length])
                bearing = max(0, start + length - max(start, own[2] - own[3]))
                rows.append((own[0], start, length, crc, own[2], sequence, offset, bearing))
                own[4] -= length
                if not own[4]:
                    del open_docs[doc]

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            ids, *rest = zip(*found)
            return pa.RecordBatch.from_arrays([pa.array(ids, kind), *(pa.array(c, pa.int64()) for c in rest)], ["doc_id", *out])

        kind = None
        for batch in batches:
            ids = batch.column("doc_id")
            kind = ids.type
            for begin, texts in slices(batch.column("text")):
                for row, text in enumerate(texts, begin):
                    body = encode(text) + ended
                    loss = len(body) // ID_BYTES
                    if prompt:
                        body = encode((batch.column(prompt)[row].as_py() or "").encode()) + body
                    size = len(body) // ID_BYTES
                    open_docs[number] = [ids[row].as_py(), body, size, loss, size, 0]
                    place(packer.add(number, size, loss))
                    if own := open_docs.get(number):  # let go of the ids placed so far
                        own[1], own[5] = body[ID_BYTES * packer.first_waiting :], packer.first_waiting
                    number += 1
                    if len(rows) > 20_000:
                        yield batch_of(rows)
                        rows.clear()
        place(packer.finish())
        if rows:
            yield batch_of(rows)

    schema = column_types(docs, "doc_id") + "".join(f", `{c}` bigint" for c in out)
    return docs.select(*names).mapInArrow(run, schema)
