"""Pack tokenised documents into sequences of fixed length by bounded best-fit."""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from compwatch.llm.byte_bpe import encode_all, load_byte_vocabulary
from compwatch.llm.text import SPLIT_PATTERN

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
OPEN_BINS = 2048
#: Documents that one task packs, on average.
TASK_DOCUMENTS = 200_000
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Marks that are one token wherever they stand in a text; the file of ranks leaves them out.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
#: The fast library gives up on longer runs of white space.
LONG_SPACE = re.compile(r"\s{50000}")


def load_vocabulary(folder: str) -> tiktoken.Encoding:
    """The byte-level vocabulary in ``folder``, from its file of ranks."""
    with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(part): int(rank) for part, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


class OpenBins:
    """Online best-fit with a fixed number of open bins.

    Bit f of ``free`` is set while some open bin has f tokens of free space. A
    piece goes to the bin that it fills best; if none fits, a bin is opened, and
    the fullest one closes first when too many are open.
    """

    def __init__(self, capacity: int, most: int, first: int):
        self.capacity, self.most, self.next = capacity, most, first
        self.free, self.bins, self.open = 0, [[] for _ in range(capacity + 1)], 0

    def _take(self, least: int) -> tuple[int, int] | None:
        fits = self.free >> least
        if not fits:
            return None
        free = least + (fits & -fits).bit_length() - 1
        number = self.bins[free].pop()
        if not self.bins[free]:
            self.free ^= 1 << free
        self.open -= 1
        return free, number

    def place(self, length: int) -> tuple[int, int]:
        """Bin number and offset for a piece."""
        found = self._take(length)
        if found is None:
            if self.open >= self.most:
                self._take(0)
            found = self.capacity, self.next
            self.next += 1
        free, number = found
        if free > length:
            self.bins[free - length].append(number)
            self.free |= 1 << (free - length)
            self.open += 1
        return number, self.capacity - free


def token_ids(text: str, tokens: tiktoken.Encoding, ranks_file: str) -> np.ndarray:
    """Ids of a text, whatever its white space."""
    if len(text) < 50_000 or not LONG_SPACE.search(text):
        return tokens.encode_to_numpy(text, allowed_special="all")
    mark, number = next(iter(SPECIAL_TOKENS.items()))
    parts = encode_all([part.encode() for part in text.split(mark)], load_byte_vocabulary(ranks_file))
    return np.frombuffer(np.uint32(number).astype("<u4").tobytes().join(parts), "<u4")


def document_pieces(documents: DataFrame, vocabulary: str, capacity: int, end_token: int) -> DataFrame:
    """Token counts and checksums of the pieces of every document."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = load_vocabulary(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"]):
                ids = np.append(token_ids(text or "", tokens, os.path.join(vocabulary, RANKS_FILE)), end_token).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                rows += [(doc_id, i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(
    documents: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN,
    open_bins: int = OPEN_BINS, task_documents: int = TASK_DOCUMENTS, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    ``vocabulary`` is the folder of the byte-level vocabulary, which every executor
    can read; by default the one that ``TOKENIZER_DIR`` names. A document is its
    text's ids and ``end_token``; ``<|endoftext|>`` in a text is a single id. Only
    documents longer than a sequence are cut, into full pieces but for the first.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the
    document's ids before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset`` (place in the sequence, gapless from 0). A null or empty text is the
    end token alone. Repeated rows are packed as often as they occur, null ids like
    any other. Only the two named columns are read.

    Tasks pack about ``task_documents`` documents each, in order of id, and number
    their sequences in ranges of their own.
    """
    vocabulary = vocabulary or os.environ["TOKENIZER_DIR"]
    docs = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    tasks = max(1, round(docs.count() / task_documents))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bins = None
        for batch in batches:
            if bins is None and len(batch):
                bins = OpenBins(capacity, open_bins, int(batch["task"].iloc[0]) << 40)
            placed = np.array([bins.place(length) for length in batch["length"].tolist()], np.int64).reshape(-1, 2)
            yield batch.drop(columns="task").assign(sequence_id=placed[:, 0], offset=placed[:, 1])

    pieces = document_pieces(docs, vocabulary, capacity, end_token)
    dealt = pieces.repartition(tasks, F.xxhash64("doc_id", "piece")).withColumn("task", F.spark_partition_id())
    return dealt.sortWithinPartitions("doc_id", "piece", "ids_crc32").mapInPandas(
        pack, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
