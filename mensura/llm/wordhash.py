"""Texts as arrays of word hashes, and hashes of runs of words."""

from __future__ import annotations

import numpy as np
import xxhash

from mensura.llm.tables import Memo

# Odd multiplier of the rolling sums; all arithmetic is modulo 2**64.
STEP = 0x9E3779B97F4A7C15


class WordHashes:
    """The 64-bit hash of every word of some texts; words are remembered between calls."""

    def __init__(self) -> None:
        self.known = Memo(xxhash.xxh64_intdigest)

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All words' hashes in a row, and where each text begins in it (and the end)."""
        self.known.trim()
        split = [text.split() for text in texts]
        edges = np.cumsum([0, *map(len, split)])
        parts = [np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words)) for words in split]
        return np.concatenate([np.zeros(0, np.uint64), *parts]), edges


def powers(n: int, base: int = STEP) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole number."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def runs(words: np.ndarray, length: int, at: np.ndarray | None = None) -> np.ndarray:
    """The hash of the run of `length` words at every position, or at the positions `at`."""
    if at is None:
        at = slice(0, max(0, len(words) - length + 1))
        parts = (words[j : at.stop + j] for j in range(length))
    else:
        parts = (words[at + j] for j in range(length))
    total = np.zeros(at.stop if isinstance(at, slice) else len(at), np.uint64)
    for part, factor in zip(parts, powers(length)):
        total += part * factor
    return mixed(total)
