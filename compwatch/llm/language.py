"""Language of documents and of the spans within them.

Each word is scored under every language by the letter triples it holds. The
script of its letters narrows which languages may claim it. The best sequence of
languages over a text, with a fixed price for every change, labels its spans. The
document's language is the one that it both begins and ends with, as a quotation may
be longer than the text around it, or else the one with the most letters.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from compwatch.llm.text import CACHE_WORDS, chunks

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 20_000
SWITCH_PRICE = 12.0
#: Least share of a language's training words that makes a script one of its own.
SCRIPT_SHARE = 0.002
#: Least share of the letters for a language that a text begins and ends with.
FRAME_SHARE = 0.1
TABLE_SIZE = 1 << 16

#: First code points of the blocks that tell scripts apart, and the script from there on.
SCRIPT_STARTS = [
    (0x0, "latin"), (0x370, "greek"), (0x400, "cyrillic"), (0x530, "armenian"), (0x590, "hebrew"), (0x600, "arabic"),
    (0x900, "devanagari"), (0x980, "other"), (0xE00, "thai"), (0xE80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"),
    (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"),
    (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"),
]
SCRIPTS = list(dict.fromkeys(name for _, name in SCRIPT_STARTS))
_STARTS = [start for start, _ in SCRIPT_STARTS]

#: Lower-cases A to Z and turns every other ASCII character that is no letter into a space.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def letter_words(text: bytes) -> list[bytes]:
    """Runs of letters, in lower case."""
    return text.translate(_LETTERS).split()


def has_letter(text: bytes, words: list[bytes]) -> bool:
    """Whether a text has a letter of any script."""
    return any(word.isascii() for word in words) or any(map(str.isalpha, text.decode("utf-8", "ignore")))


def word_script(word: bytes) -> int:
    """Number of the script of a word's first character beyond ASCII; Latin without one."""
    if word.isascii():
        return 0
    code = next(ord(c) for c in word.decode("utf-8", "replace") if ord(c) > 127)
    return SCRIPTS.index(SCRIPT_STARTS[bisect_right(_STARTS, code) - 1][1])


def letter_triples(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Table slots of the byte triples of all words, edges included, and where each word's begin."""
    text = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    slots = (text[:-2] * np.uint32(0x9E3779B1) + text[1:-1] * np.uint32(0x85EBCA77) + text[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(16)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths + 1) - lengths - 1
    inner = np.ones(len(slots), bool)
    inner[starts[1:] - 1] = False  # triples around the space between two words
    return slots[inner], starts - np.arange(len(words))


@dataclass
class LanguageModel:
    """Log shares of letter triples by language, and the scripts that each language uses."""

    languages: list[str]
    triples: np.ndarray
    scripts: np.ndarray

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """Score of each word under each language, less that under the best; the script's languages only."""
        slots, starts = letter_triples(words)
        scores = np.add.reduceat(self.triples[slots], starts, axis=0)
        allowed = self.scripts[np.fromiter(map(word_script, words), np.int64, len(words))]
        scores = np.where(allowed | ~allowed.any(axis=1, keepdims=True), scores, -1e3)
        return np.maximum(scores - scores.max(axis=1, keepdims=True), -20).astype(np.float32)


def train_languages(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Count letter triples and scripts by language over a sample of labelled texts.

    ``labelled`` has ``id``, ``text`` (binary) and ``lang``. About
    ``sample_documents`` of its rows are used, chosen by a hash of their id, and
    whole. Only counts reach the driver.
    """
    total = labelled.count()
    sample = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1e6 * min(1.0, sample_documents / max(total, 1))))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slots, seen = defaultdict(lambda: np.zeros(TABLE_SIZE + len(SCRIPTS), np.int64)), {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                if words := letter_words(text):
                    slots[lang] += np.bincount(letter_triples(words)[0], minlength=TABLE_SIZE + len(SCRIPTS))
                    for word in words:
                        script = seen[word] if word in seen else seen.setdefault(word, word_script(word))
                        slots[lang][TABLE_SIZE + script] += 1
        for lang, counts in slots.items():
            used = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "slot": used, "n": counts[used]})

    counts = sample.select("text", "lang").mapInPandas(count, "lang string, slot int, n long").groupBy("lang", "slot").agg(
        F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((TABLE_SIZE + len(SCRIPTS), len(languages)))
    table[counts["slot"], counts["lang"].map({lang: i for i, lang in enumerate(languages)})] = counts["n"]
    triples, scripts = table[:TABLE_SIZE] + 0.1, table[TABLE_SIZE:]
    return LanguageModel(languages, np.log(triples / triples.sum(axis=0)).astype(np.float32),
                         scripts > SCRIPT_SHARE * scripts.sum(axis=0))


def best_languages(scores: np.ndarray, lengths: np.ndarray, price: float = SWITCH_PRICE) -> np.ndarray:
    """Most likely language of every word: Viterbi over all texts at once.

    ``scores`` holds the words of the texts one after another. Step t handles word
    t of every text that is long enough.
    """
    by_length = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[by_length]
    steps = int(lengths.max(initial=0))
    live = np.searchsorted(-lengths[by_length], -np.arange(steps), side="left")
    came = np.empty(scores.shape, np.uint16)
    best = np.empty(len(scores), np.uint16)
    own = np.arange(scores.shape[1], dtype=np.uint16)
    value = scores[starts[: live[0]]] if steps else None
    last = np.empty((len(lengths), scores.shape[1]), np.float32)
    for t in range(1, steps):
        last[live[t] : live[t - 1]] = value[live[t] :]
        value = value[: live[t]]
        top = value.argmax(axis=1)
        switched = value[np.arange(len(value)), top][:, None] - price
        rows = starts[: live[t]] + t
        came[rows] = np.where(value >= switched, own, top[:, None])
        value = np.maximum(value, switched) + scores[rows]
    if steps:
        last[: live[-1]] = value
    now = last.argmax(axis=1)
    for t in range(steps - 1, -1, -1):
        rows = starts[: live[t]] + t
        best[rows] = now[: live[t]]
        if t:
            now[: live[t]] = came[rows, now[: live[t]]]
    return best


class Labeller:
    """Labels batches of texts; remembers the scores of words it has seen."""

    def __init__(self, model: LanguageModel, price: float):
        self.model, self.price = model, price
        self.rows: dict[bytes, int] = {}
        self.scores = np.zeros((0, len(model.languages)), np.float32)
        self.letters = np.zeros(0, np.int64)

    def _rows(self, words: list[bytes]) -> np.ndarray:
        if len(self.rows) > CACHE_WORDS:
            self.rows, self.scores, self.letters = {}, self.scores[:0], self.letters[:0]
        new = list(set(words).difference(self.rows))
        if new:
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            self.scores = np.concatenate([self.scores, self.model.word_scores(new)])
            self.letters = np.append(self.letters, [len(word.decode("utf-8", "replace")) for word in new])
        return np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))

    def label(self, texts: list[bytes]) -> list[tuple[str, float, list[dict]]]:
        """Language, its share of the letters, and spans (language, first word, words) of each text."""
        split = [letter_words(text) for text in texts]
        words = [word for one in split for word in one]
        lengths = np.fromiter(map(len, split), np.int64, len(split))
        rows = self._rows(words)
        best = best_languages(self.scores[rows], lengths, self.price) if len(rows) else np.zeros(0, np.uint16)
        letters = self.letters[rows]
        found, at = [], 0
        for text, one in zip(texts, split):
            if not one or not has_letter(text, one):
                found.append((UNDETERMINED, 0.0, []))
            else:
                labels = best[at : at + len(one)]
                totals = np.bincount(labels, letters[at : at + len(one)], len(self.model.languages))
                cuts = np.concatenate(([0], np.flatnonzero(np.diff(labels)) + 1, [len(labels)])).tolist()
                spans = [{"lang": self.model.languages[labels[a]], "first_word": a, "words": b - a} for a, b in zip(cuts, cuts[1:])]
                shares = totals / totals.sum()
                framed = labels[0] == labels[-1] and shares[labels[0]] >= FRAME_SHARE
                chosen = labels[0] if framed else shares.argmax()
                found.append((self.model.languages[chosen], float(shares[chosen]), spans))
            at += len(one)
        return found


def identify_languages(documents: DataFrame, model: LanguageModel, price: float = SWITCH_PRICE,
                       text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_spans`` to documents.

    ``lang_score`` is the predicted language's share of the letters. Spans are in
    runs of letters, counted from 0. A text that is null or has no letter gets
    ``und``, 0 and no spans, and so does every text if the model knows no language.
    Columns of these names are replaced; rows and other columns stay as they are.
    """
    plain = [c for c in documents.columns if c not in ("lang_pred", "lang_score", "lang_spans")]
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in plain]).alias("row"), F.col(text_col).cast("binary").alias("text"))

    def label(batches: Iterator) -> Iterator:
        import pyarrow as pa

        labeller = Labeller(model, price)
        for batch in batches:
            texts = [text or b"" for text in batch.column("text").to_pylist()]
            found = []
            for start, end in chunks(texts, 8 << 20):
                found += labeller.label(texts[start:end]) if model.languages else [(UNDETERMINED, 0.0, [])] * (end - start)
            yield pa.RecordBatch.from_arrays([
                batch.column("row"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()),
                pa.array([f[2] for f in found], spans_type)], ["row", "lang_pred", "lang_score", "lang_spans"])

    import pyarrow as pa

    spans_type = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("words", pa.int32())]))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, lang_score double, " \
             "lang_spans array<struct<lang:string,first_word:int,words:int>>"
    return rows.mapInArrow(label, schema).select("row.*", "lang_pred", "lang_score", "lang_spans")
