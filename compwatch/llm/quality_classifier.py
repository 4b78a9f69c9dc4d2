"""Grade documents with an ordinal classifier trained on rated ones.

One weight per hashed word and word shape adds up to a text's score; ordered
thresholds on that score separate the grades. The model gives the expected grade and
the chance that a text reaches the grade asked for.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from compwatch.llm.text import CACHE_WORDS, chunks

SLOTS = 1 << 18
SAMPLE_DOCUMENTS = 20_000
#: Rated documents of the sample in which a slot must occur to get a weight.
LEAST_DOCUMENTS = 5
#: Price on the size of weights, divided by the square root of the number of rated texts.
PENALTY = 0.02
LEAST_CHANCE = 0.5

_SHAPES = ((re.compile(rb"[A-Z]+"), b"A"), (re.compile(rb"[a-z\x80-\xff]+"), b"a"), (re.compile(rb"[0-9]+"), b"9"))
_EDGES = b".,;:!?\"'()[]*#$%&|<>"


def word_slots(word: bytes) -> tuple[int, int]:
    """Slots of a word without case and edge signs, and of its shape (runs of capitals, letters and digits as one)."""
    shape = word
    for pattern, sign in _SHAPES:
        shape = pattern.sub(sign, shape)
    return (xxhash.xxh3_64_intdigest(word.strip(_EDGES).lower()) % SLOTS, xxhash.xxh3_64_intdigest(shape[:12], 1) % SLOTS)


def length_slots(words: int, distinct: int) -> list[int]:
    """Slots for a text's length and its share of distinct words."""
    return [words.bit_length(), 64 + 20 * distinct // max(words, 1)]


@dataclass
class GradeModel:
    """Weights by slot and increasing thresholds between the grades 0, 1, 2, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def reaches(self, scores: np.ndarray) -> np.ndarray:
        """Chance that a text has at least grade 1, 2, ...: one column each."""
        return 1 / (1 + np.exp(-np.clip(scores[:, None] - self.thresholds, -30, 30)))


def _fit(slots: np.ndarray, owners: np.ndarray, grades: np.ndarray, passes: int = 300, rate: float = 0.05) -> GradeModel:
    """Cumulative-link regression by Adam steps on all rated texts at once.

    ``owners`` has the text of each slot. A price on each weight's size clears the
    weights of chance words.
    """
    common = np.bincount(slots, minlength=SLOTS)[slots] >= LEAST_DOCUMENTS
    slots, owners = slots[common].astype(np.int64), owners[common].astype(np.int64)
    levels = int(grades.max())
    above = (grades[:, None] > np.arange(levels)).astype(float)
    shares = np.clip(above.mean(axis=0), 1e-3, 1 - 1e-3)
    theta = np.concatenate([np.zeros(SLOTS), np.maximum.accumulate(-np.log(shares / (1 - shares)))])
    first, second, price = np.zeros_like(theta), np.zeros_like(theta), PENALTY / np.sqrt(len(grades))
    for step in range(1, passes + 1):
        model = GradeModel(theta[:SLOTS], theta[SLOTS:])
        error = model.reaches(np.bincount(owners, model.weights[slots], len(grades))) - above
        slope = np.bincount(slots, error.sum(axis=1)[owners], SLOTS) / len(grades) + price * np.sign(theta[:SLOTS])
        slope = np.concatenate([slope, -error.mean(axis=0)])
        first += 0.1 * (slope - first)
        second += 0.001 * (slope * slope - second)
        theta -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        theta[SLOTS:] = np.maximum.accumulate(theta[SLOTS:])
    return GradeModel(theta[:SLOTS], theta[SLOTS:])


def train_grades(documents: DataFrame, ratings: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS,
                 id_col: str = "doc_id", text_col: str = "text") -> GradeModel:
    """Train on about ``sample_documents`` rated texts, chosen by a hash of their id and read whole.

    ``ratings`` has one row per rated document: ``rated`` (its id) and ``grade`` (0, 1,
    2, ...). The sample's ratings are sent to all executors, so no text is shuffled.
    Without two different grades, every text gets the only grade there is.
    """
    total = ratings.count()
    share = int(1e6 * min(1.0, sample_documents / max(total, 1)))
    sample = F.broadcast(ratings.dropna().where(F.pmod(F.xxhash64("rated"), F.lit(1_000_000)) < share))

    def slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                words = text.split()
                distinct = set(words)
                found.append(sorted({slot for word in distinct for slot in word_slots(word)} | set(length_slots(len(words), len(distinct)))))
            yield pd.DataFrame({"id": batch["id"], "grade": batch["grade"], "slots": found})

    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")).where(
        "text is not null").join(sample, F.col("id") == F.col("rated")).select("id", "text", "grade")
    rows = rows.mapInPandas(slots, "id long, grade int, slots array<int>").toPandas().sort_values("id", kind="stable")
    grades = rows["grade"].to_numpy()
    if len(set(grades)) < 2:
        return GradeModel(np.zeros(SLOTS), np.full(int(grades.max(initial=0)), -30.0))
    owners = np.repeat(np.arange(len(rows), dtype=np.int32), rows["slots"].map(len))
    return _fit(np.concatenate(rows.pop("slots").tolist()), owners, grades)


class Scores(dict):
    """Summed weights of each word's slots, kept between batches."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: bytes) -> tuple[int, int, float, float]:
        a, b = word_slots(word)
        value = self[word] = (a, b, float(self.weights[a]), float(self.weights[b]))
        return value

    def of(self, text: bytes) -> float:
        words = text.split()
        distinct = set(words)
        seen = {}
        for a, b, own, shape in map(self.__getitem__, distinct):
            seen[a], seen[b] = own, shape
        return sum(seen.values()) + sum(float(self.weights[slot]) for slot in set(length_slots(len(words), len(distinct))) - seen.keys())


def grade_documents(documents: DataFrame, model: GradeModel, wanted: int, least_chance: float = LEAST_CHANCE,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Grade every document.

    Returns ``doc_id``, ``expected_grade``, ``chance`` (of at least grade ``wanted``) and
    ``kept`` (``chance`` reaches ``least_chance``). A null or empty text has no words and
    isn't kept. Repeated rows and null ids each have their row; only the two named
    columns are read.
    """
    weights = documents.sparkSession.sparkContext.broadcast(model.weights)
    thresholds = model.thresholds

    def grade(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores, ready = Scores(weights.value), GradeModel(weights.value, thresholds)
        for batch in batches:
            if len(scores) > CACHE_WORDS:
                scores.clear()
            texts = [text or b"" for text in batch["text"]]
            for start, end in chunks(texts):
                reached = ready.reaches(np.array([scores.of(text) for text in texts[start:end]]))
                chance = reached[:, wanted - 1] if 0 < wanted <= len(thresholds) else np.full(end - start, float(wanted <= 0))
                kept = (chance >= least_chance) & [bool(text.strip()) for text in texts[start:end]]
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[start:end].array, "expected_grade": reached.sum(axis=1),
                                    "chance": chance, "kept": kept})

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInPandas(grade, "doc_id long, expected_grade double, chance double, kept boolean")
