"""Fingerprints that add up: one vector per document, the sum of its paragraphs' vectors.

A paragraph is a line that isn't empty. Its vector has two parts. Four 64-bit lanes
come from a hash of the whole paragraph and tell apart different collections of
paragraphs. 128 lanes of 16 bits hold its word pairs, each adding 1 or -1 to one lane,
and show how alike two documents are. Both parts are summed modulo their lane's power
of two, so the order of paragraphs doesn't matter, and a paragraph can be added to or
taken from a fingerprint without the rest of the text.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from compwatch.llm.text import Remembered, chunks, mixed, word_hashes

WHOLE_LANES = 4
PAIR_LANES = 128
_SALTS = mixed(np.arange(1, WHOLE_LANES + 2, dtype=np.uint64))


def fingerprint_vectors(texts: list[bytes], hashes: Remembered) -> tuple[np.ndarray, np.ndarray]:
    """Both parts of the fingerprints of several texts, one row each."""
    whole = np.zeros((len(texts), WHOLE_LANES), np.uint64)
    lines, owners = [], []
    for i, text in enumerate(texts):
        own = [line for line in text.split(b"\n") if line]
        if own:
            digests = np.fromiter((xxhash.xxh3_64_intdigest(line) for line in own), np.uint64, len(own))
            for lane in range(WHOLE_LANES):
                whole[i, lane] = mixed(digests + _SALTS[lane]).sum(dtype=np.uint64)
        lines += [line.split() for line in own]
        owners += [i] * len(own)
    counts = np.fromiter(map(len, lines), np.int64, len(lines))
    words = hashes.of([word for line in lines for word in line])
    follows = np.ones(len(words), bool)
    follows[(np.cumsum(counts) - counts)[counts > 0]] = False
    pairs = mixed(words + np.where(follows, mixed(np.roll(words, 1) + _SALTS[-1]), np.uint64(0)))
    slots = np.repeat(np.array(owners, np.int64), counts) * PAIR_LANES + (pairs >> np.uint64(57)).astype(np.int64)
    signs = 1.0 - 2.0 * (pairs & np.uint64(1)).astype(float)
    sums = np.bincount(slots, signs, len(texts) * PAIR_LANES).astype(np.int64).astype(np.uint16)
    return whole, sums.reshape(-1, PAIR_LANES)


def combine(a: str, b: str, take_away: bool = False) -> str:
    """Fingerprint of the paragraphs of ``a`` and ``b`` together, or of ``a`` without those of ``b``."""
    (whole_a, pairs_a), (whole_b, pairs_b) = decode(a), decode(b)
    return encode(whole_a - whole_b, pairs_a - pairs_b) if take_away else encode(whole_a + whole_b, pairs_a + pairs_b)


def encode(whole: np.ndarray, pairs: np.ndarray) -> str:
    return base64.b64encode(whole.astype("<u8").tobytes() + pairs.astype("<u2").tobytes()).decode()


def decode(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    data = base64.b64decode(fingerprint)
    return np.frombuffer(data[: 8 * WHOLE_LANES], "<u8"), np.frombuffer(data[8 * WHOLE_LANES :], "<u2")


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of the pair lanes, row by row, from 0 to 1; 1 for two empty texts, 0 if one is empty."""
    a, b = a.astype(np.int16).astype(float), b.astype(np.int16).astype(float)
    norms = np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
    alike = np.clip((a * b).sum(axis=1) / np.where(norms > 0, norms, 1), 0, 1)
    return np.where((a == b).all(axis=1), 1.0, alike)


def fingerprint_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint of every document: ``doc_id`` and ``fingerprint``.

    A null or empty text has the fingerprint of no paragraphs. Repeated rows and
    null ids each have their row; only the two named columns are read.
    """

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = word_hashes()
        for batch in batches:
            texts = [text or b"" for text in batch["text"]]
            for start, end in chunks(texts):
                vectors = zip(*fingerprint_vectors(texts[start:end], hashes))
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[start:end].array, "fingerprint": [encode(*v) for v in vectors]})

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInPandas(mark, "doc_id long, fingerprint string")


def with_follower(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal documents out in ranges of ids, each range ending with a copy of the row that follows it.

    Returns ``range``, ``guest`` (true for that copy), ``doc_id`` and ``text``, sorted so
    within partitions. The first document follows the last. Null ids come first, equal
    ids in order of text. Each text is shuffled once.
    """
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    order = F.coalesce(F.col("doc_id"), F.lit(-(2**63)))
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.select(F.percentile_approx(order, [i / parts for i in range(1, parts)] or [0.5])).first()[0] or []
    cuts = sorted(set(cuts))
    number = F.size(F.filter(F.array(*[F.lit(cut).cast("long") for cut in cuts]), lambda cut: cut < order)) if cuts else F.lit(0)
    firsts = sorted(rows.groupBy(number.alias("range")).agg(F.min(order)).collect())
    hosts = F.try_element_at(F.map_from_arrays(
        F.array(*[F.lit(first).cast("long") for _, first in firsts]), F.array(*[F.lit(firsts[i - 1][0]) for i in range(len(firsts))]),
    ), order) if firsts else F.lit(None).cast("int")
    places = F.array_compact(F.array(F.struct(number.alias("range"), F.lit(False).alias("guest")), F.when(
        hosts.isNotNull(), F.struct(hosts.alias("range"), F.lit(True).alias("guest")))))
    dealt = rows.select(F.explode(places).alias("place"), "doc_id", "text").select("place.*", "doc_id", "text")
    return dealt.repartitionById(len(cuts) + 1, "range").sortWithinPartitions("range", "guest", "doc_id", "text")


def edit_comparison(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Compare every document's fingerprint with that of an edited copy and of the next document.

    In the copy, the last quarter of the characters is replaced by as many from the
    start of the document with the next higher id (after the last, the first). Returns
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next`` (likeness from 0 to 1) for every row. A null text
    counts as empty.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, kept = word_hashes(), None
        for batch in batches:
            rows = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            texts, guests = rows["text"].tolist(), rows["guest"].tolist()
            for start, end in chunks(texts):
                end = min(end + 1, len(texts))  # with the text that follows
                own = texts[start:end]
                edited = []
                for text, after in zip(own, own[1:]):
                    tail = len(text) // 4
                    edited.append((text[: len(text) - tail] + after[:tail]).encode())
                if not edited:
                    continue
                whole, pairs = fingerprint_vectors([text.encode() for text in own], hashes)
                edited_whole, edited_pairs = fingerprint_vectors(edited, hashes)
                found = pd.DataFrame({
                    "doc_id": rows["doc_id"].iloc[start : end - 1].array, "n_chars": list(map(len, own[:-1])),
                    "edited_sha256": [hashlib.sha256(text).hexdigest() for text in edited],
                    "fingerprint": list(map(encode, whole[:-1], pairs[:-1])),
                    "edited_fingerprint": list(map(encode, edited_whole, edited_pairs)),
                    "near_edited": likeness(pairs[:-1], edited_pairs), "near_next": likeness(pairs[:-1], pairs[1:]),
                })
                yield found[[not guest for guest in guests[start : end - 1]]]
            kept = rows.iloc[-1:]

    return with_follower(documents, id_col, text_col).mapInPandas(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")
