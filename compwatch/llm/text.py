"""Words and word hashes of document texts, shared by the text operators.

Texts reach Python as UTF-8 bytes. A word is a run of bytes other than the six
ASCII white-space characters, which is how ``bytes.split`` cuts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

#: One word: anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: How the vocabulary cuts a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK_BYTES = 4 << 20
CACHE_WORDS = 500_000
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def chunks(texts: list[bytes], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a batch into slices of about ``limit`` bytes, to bound memory; a longer text has its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


class Remembered(dict):
    """Values of a function by word, kept between batches; emptied when it grows too large."""

    def __init__(self, function: Callable[[bytes], int]):
        super().__init__()
        self.function = function

    def __missing__(self, word: bytes) -> int:
        value = self[word] = self.function(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > CACHE_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def word_hashes() -> Remembered:
    return Remembered(xxhash.xxh3_64_intdigest)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; of fewer words, of all of them as one."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    total = hashes[: len(hashes) - size + 1].copy()
    for i in range(1, size):
        total = total * _PRIME + hashes[i : len(hashes) - size + 1 + i]
    total = np.sort(mixed(total + np.uint64(size)))
    return total[np.concatenate(([True], total[1:] != total[:-1]))]
