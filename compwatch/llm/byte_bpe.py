"""Byte-level BPE token ids of texts, and back.

A text is cut into pre-tokens. Most of them are tokens of the vocabulary themselves and are
found through a minimal perfect hash; the others are merged byte by byte.
"""

from __future__ import annotations

import base64
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import count

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from compwatch.llm.text import CHUNK_BYTES, SPLIT_PATTERN, chunks, mixed

#: Unicode white space.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: No pre-token goes on after white space but for one leading blank, so these parts can be cut on their own.
PARTS = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
PRE_TOKENS = regex.compile(SPLIT_PATTERN)

#: Ids of parts up to this length are remembered, up to this many.
REMEMBERED_BYTES, REMEMBERED = 64, 200_000
#: Bytes of text that are encoded together.
ENCODED_BYTES = 1 << 20


class PerfectHash:
    """Numbers n distinct 64-bit keys from 0 to n - 1 without storing them.

    On every level the keys left over are hashed to twice as many bits. A key that has a bit
    to itself keeps it, the others go on to the next level. A key's number is the count of
    set bits before its own. Other keys get any number, or -1.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, self.taken = [], 0
        while len(keys):
            place = self._place(keys, len(self.levels), 2 * len(keys))
            alone = np.bincount(place, minlength=2 * len(keys)) == 1
            self.levels.append((alone, np.cumsum(alone) - 1 + self.taken))
            self.taken += int(alone.sum())
            keys = keys[~alone[place]]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(keys + np.uint64(level)) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (alone, number) in enumerate(self.levels):
            place = self._place(keys[left], level, len(alone))
            hit = alone[place]
            found[left[hit]] = number[place[hit]]
            left = left[~hit]
        return found


class ByteVocabulary:
    """Tokens by rank, from a file with one base64 token and its rank on every line."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        entries = list(self.ranks)
        keys = self._keys(entries)
        self.number = PerfectHash(keys)
        self.entries: list[bytes] = [b""] * len(entries)
        for place, token in zip(self.number(keys).tolist(), entries):
            self.entries[place] = token
        self.packed = [self.ranks[token].to_bytes(4, "little") for token in self.entries]
        self.known: dict[str, bytes] = {}

    @staticmethod
    def _keys(tokens: list[bytes]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a pre-token by merging, again and again, the neighbours of lowest rank, leftmost first.

        The parts are a linked list over the bytes, and a heap holds the merges that were possible
        at some time; those whose parts have changed since are passed over.
        """
        n, ranks = len(piece), self.ranks
        after, before = list(range(1, n + 2)), list(range(-1, n + 1))  # of a part that was merged away: 0
        heap = [(ranks[pair], i, i + 2) for i in range(n - 1) if (pair := piece[i : i + 2]) in ranks]
        heapify(heap)
        while heap:
            _, i, end = heappop(heap)
            middle = after[i]
            if not middle or middle >= n or after[middle] != end:
                continue
            after[middle] = 0
            after[i], before[end] = end, i
            if end < n and (pair := piece[i : after[end]]) in ranks:
                heappush(heap, (ranks[pair], i, after[end]))
            first = before[i]
            if first >= 0 and (pair := piece[first:end]) in ranks:
                heappush(heap, (ranks[pair], first, end))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i : after[i]]])
            i = after[i]
        return ids

    def encode(self, parts: list[str]) -> Iterator[bytes]:
        """Ids of each part of a text, packed."""
        cut = [[piece.encode("utf-8", "surrogateescape") for piece in PRE_TOKENS.findall(part)] for part in parts]
        flat = [piece for pieces in cut for piece in pieces]
        places = self.number(self._keys(flat)).tolist()
        ids = [
            self.packed[place] if place >= 0 and self.entries[place] == piece else np.array(self.merge(piece), "<u4").tobytes()
            for place, piece in zip(places, flat)
        ]
        start = 0
        for pieces in cut:
            yield ids[start] if len(pieces) == 1 else b"".join(ids[start : start + len(pieces)])
            start += len(pieces)


@lru_cache(2)
def load_byte_vocabulary(path: str) -> ByteVocabulary:
    """The vocabulary of a file, built once in every Python process."""
    return ByteVocabulary(path)


def encode_all(texts: list[bytes], vocabulary: ByteVocabulary) -> list[bytes]:
    """Ids of texts as little-endian unsigned 32-bit integers; every different part is looked up once."""
    numbers: defaultdict[str, int] = defaultdict(count().__next__)
    found = []
    for text in texts:
        whole = text.decode("utf-8", "surrogateescape")
        parts = PARTS.findall(whole) if len(whole) <= CHUNK_BYTES else (match[0] for match in PARTS.finditer(whole))
        found.append(np.fromiter(map(numbers.__getitem__, parts), np.int64))
    known = vocabulary.known
    new = [part for part in numbers if part not in known]
    ids = dict(zip(new, vocabulary.encode(new)))
    ids = [known[part] if part in known else ids[part] for part in numbers]
    if len(known) > REMEMBERED:
        known.clear()
    known.update((part, some) for part, some in zip(numbers, ids) if len(part) <= REMEMBERED_BYTES)
    lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    starts = np.cumsum(lengths) - lengths
    flat = np.frombuffer(b"".join(ids), "<u4")
    out = []
    for parts in found:
        many = lengths[parts]
        ends = np.cumsum(many)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[parts] - ends + many, many)
        out.append(flat[places].tobytes())
    return out


def _decoded(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def token_encoder(path: str) -> Callable[[Column], Column]:
    """A function of a text column that gives ``ids`` and the text ``decoded`` from them again, for checking.

    Ids are packed as little-endian unsigned 32-bit integers. ``path`` is the vocabulary's file of ranks,
    which every executor can read. Marks of special tokens are ordinary text. A null or empty text
    has no ids. Texts are encoded whole, however long, and bytes that aren't UTF-8 keep their
    values, so decoding gives back every text exactly.
    """

    @F.pandas_udf("ids binary, decoded binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocabulary = load_byte_vocabulary(path)
        for batch in batches:
            texts = [text or b"" for text in batch]
            for start, end in chunks(texts, ENCODED_BYTES):
                ids = encode_all(texts[start:end], vocabulary)
                yield pd.DataFrame({"ids": ids, "decoded": [_decoded(some, vocabulary.tokens) for some in ids]})

    return lambda text: encode(text.cast("binary"))


def token_decoder(path: str) -> Callable[[Column], Column]:
    """A function of a column of packed token ids that gives the bytes of their text.

    Null gives an empty text, and an id that the vocabulary doesn't hold fails.
    """

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = load_byte_vocabulary(path).tokens
        for batch in batches:
            yield pd.Series([_decoded(ids or b"", tokens) for ids in batch], dtype=object)

    return decode
