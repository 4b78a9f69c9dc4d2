"""Reject texts that repeat themselves, found with a suffix array over their words."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from compwatch.llm.text import chunks

LEAST_WORDS = 50
#: Percent of the words that may lie in repeated runs of three words.
MOST_REPEATED_PERCENT = 50
#: Words from which on a repeat counts for the two limits below.
REPEAT_WORDS = 8
MOST_COVERED = 0.3
LONGEST_REPEAT = 100

SYMBOLS = b"#*$%&|<>"
_NOT_IN_WORDS = b" \t\n\x0b\x0c\r" + bytes(range(128, 192))  # white space, and all but the first byte of a character


def longest_repeats(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest run from it on that its text holds elsewhere too.

    ``words`` are numbers of the words of several texts, one after another. Suffixes
    are sorted by their first 1, 2, 4, ... words, going on only with those that still
    tie. The ranks of all these steps then give the common prefix of neighbours in
    the suffix array, the larger of which is the suffix's innermost interval.
    """
    n = len(words)
    ends = np.repeat(np.cumsum(lengths), lengths)
    key = ends * (int(words.max(initial=0)) + 1) + words
    active, rank, levels, step = np.arange(n), np.zeros(n, np.int64), [], 0
    while len(active):
        order = np.argsort(key, kind="stable")
        active, key, before = active[order], key[order], rank[active[order]]
        at = np.arange(len(active))
        new = np.concatenate(([True], key[1:] != key[:-1]))
        group = np.concatenate(([True], before[1:] != before[:-1]))
        rank = rank.copy()
        rank[active] = before + np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
        levels.append(rank)
        active = active[~(new & np.concatenate((new[1:], [True])))]
        step = 2 * step or 1
        after = active + step
        key = rank[active] * (n + 1) + np.where(after < ends[active], rank[np.minimum(after, n - 1)] + 1, 0)
    suffixes = np.argsort(rank)
    a, b = suffixes[:-1], suffixes[1:]
    tied = levels[0][a] == levels[0][b] if n else np.zeros(0, bool)
    a, b = a[tied], b[tied]
    common = np.zeros(len(a), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        i, j = a + common, b + common
        inside = (i < ends[a]) & (j < ends[b])
        common += (inside & (levels[level][np.minimum(i, n - 1)] == levels[level][np.minimum(j, n - 1)])).astype(np.int64) << level
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest


def covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in a repeat of at least ``least`` words."""
    starts = np.flatnonzero(longest >= least)
    change = np.bincount(starts, minlength=len(longest) + 1) - np.bincount(starts + longest[starts], minlength=len(longest) + 1)
    return np.cumsum(change)[:-1] > 0


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def repetition_report(
    documents: DataFrame, least_words: int = LEAST_WORDS, most_repeated_percent: int = MOST_REPEATED_PERCENT,
    repeat_words: int = REPEAT_WORDS, most_covered: float = MOST_COVERED, longest_repeat: int = LONGEST_REPEAT,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Measure every text's repetition and decide whether to keep it.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` (words in runs of three that
    occur twice or more), ``base_failed`` (too few words, or too many repeated),
    ``covered_share`` and ``longest_repeat`` (of repeats of ``repeat_words`` or more)
    and ``kept``: neither failed nor over the limits of these two. A null or empty
    text has no words and fails. Repeated rows and null ids each have their row; only
    the two named columns are read.
    """

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [text or b"" for text in batch["text"]]
            for start, end in chunks(texts):
                split = [text.split() for text in texts[start:end]]
                numbers = defaultdict(count().__next__)
                lengths = np.fromiter(map(len, split), np.int64, len(split))
                words = np.fromiter((numbers[word] for one in split for word in one), np.int64, lengths.sum())
                longest = longest_repeats(words, lengths)
                threes, long = covered(longest, 3), covered(longest, repeat_words)
                cuts = np.concatenate(([0], np.cumsum(lengths)))
                total = lambda values: np.diff(np.concatenate(([0], np.cumsum(values)))[cuts])
                own = texts[start:end]
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[start:end].array, "n_words": lengths,
                    "word_chars": [len(text.translate(None, _NOT_IN_WORDS)) for text in own],
                    "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in own],
                    "n_dup_lines": [repeated_lines(text) for text in own],
                    "n_repeat_words": total(threes),
                    "covered_share": total(long) / np.maximum(lengths, 1),
                    "longest_repeat": [int(longest[a:b].max(initial=0)) for a, b in zip(cuts, cuts[1:])],
                })

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    found = rows.mapInPandas(measure, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                      "n_repeat_words long, covered_share double, longest_repeat long")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.col("covered_share") <= most_covered) & (F.col("longest_repeat") <= longest_repeat))
