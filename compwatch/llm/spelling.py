"""Group spelling variants: words one edit apart, each under its far more frequent neighbour."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from compwatch.llm.text import chunks

LETTERS = "a-zÀ-ÿ"
LEAST_LETTERS = 5
LEAST_COUNT = 3
#: How many times more frequent a word must be to be another's form.
FORM_FACTOR = 2
#: Words compared in one sorted list; longer lists are cut.
LIST_WORDS = 500
TASK_WORDS = 20_000
#: Text whose words are listed at once: a list takes many times as much memory as its text.
LISTED_BYTES = 1 << 20
#: Words that a task counts before it hands them on.
HELD_WORDS = 50_000


def count_words(documents: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, text_col: str = "text",
                edit: Callable[[pd.DataFrame], Iterable[bytes]] | None = None) -> DataFrame:
    """Words of ``documents`` with their number of occurrences: columns ``word`` and ``n``.

    A word is a whole run of Latin letters (a to z and U+00C0 to U+00FF) after lowering A to Z.
    Shorter and rarer ones are left out. Null texts have no words, repeated rows count each, and
    only the text is read, whole.

    ``edit`` changes texts just before they are counted, in the same Python process: it takes some whole rows of
    ``documents``, their text as UTF-8 bytes or None, and returns the texts to count.
    """
    runs = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def rows_of(total: Counter) -> pd.DataFrame:
        return pd.DataFrame({"word": pd.Series(list(total), dtype=object), "n": list(total.values())})

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = Counter()
        for batch in batches:
            texts = [text or b"" for text in batch[text_col]]
            for start, end in chunks(texts, LISTED_BYTES):
                listed = texts[start:end] if edit is None else edit(batch.iloc[start:end])
                total.update(runs.findall(b"\n".join(listed).lower().decode("utf-8", "replace")))
                if len(total) > HELD_WORDS:
                    yield rows_of(total)
                    total.clear()
        yield rows_of(total)

    text = F.col(text_col).cast("binary")
    read = documents.select(text.alias(text_col)) if edit is None else documents.withColumn(text_col, text)
    words = read.mapInPandas(counted, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _shared(letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of leading letters that words ``a`` and ``b`` share, pair by pair."""
    found, left = np.zeros(len(a), np.int64), np.arange(len(a))
    most = np.minimum(lengths[a], lengths[b])
    while len(left):
        left = left[found[left] < most[left]]
        left = left[letters[starts[a[left]] + found[left]] == letters[starts[b[left]] + found[left]]]
        found[left] += 1
    return found


def one_edit_pairs(words: list[str], groups: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pairs of words of the same group that are exactly one edit apart.

    ``words`` is sorted by group and word, and words of one group have the group's length, given in
    ``lengths``, or one letter more. Returns the indices of both words, the longer one second, and how
    many leading letters they share. Two words of the group's length come in both orders.

    Every word of the group's length is matched with the whole sorted list of its group. A letter
    more of the list adds a row to their edit matrix, of which only the three cells around the
    diagonal can hold one edit or less. Words of the list with a common prefix share its rows, and a
    prefix that is more than one edit away ends the match for all words that begin with it. All
    lists advance together, letter by letter.
    """
    size = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer(("\0" + "".join(words) + "\0\0").encode("utf-32-le"), "<u4")
    start = np.cumsum(size) - size + 1
    first = np.concatenate(([True], groups[1:] != groups[:-1]))
    inner = np.flatnonzero(~first)
    common = np.full(len(words), -1, np.int64)  # with the word before; -1: first of its group
    common[inner] = _shared(letters, start, size, inner - 1, inner)
    # Prefixes are named by the first word that has them. At first each list is one empty prefix.
    nodes = np.flatnonzero(first)
    asked = np.flatnonzero((size == lengths) & (np.diff(np.append(nodes, len(words)))[np.cumsum(first) - 1] > 1))
    at = nodes[np.cumsum(first) - 1][asked]
    low, middle, high = np.full(len(asked), 9, np.int8), np.zeros(len(asked), np.int8), np.ones(len(asked), np.int8)
    found, listed, depth = [], np.arange(len(words)), 0
    while len(asked):
        depth += 1
        listed = listed[size[listed] >= depth]
        longer = listed[common[listed] < depth]
        from_, to = np.searchsorted(longer, at), np.searchsorted(longer, np.append(nodes, len(words))[np.searchsorted(nodes, at) + 1])
        many = to - from_
        pick = np.repeat(np.arange(len(asked)), many)
        at = longer[np.arange(len(pick)) - np.repeat(np.cumsum(many) - many, many) + from_[pick]]
        asked, nodes = asked[pick], longer
        letter, own = letters[start[at] + depth - 1], np.minimum(start[asked] + depth - 1, len(letters) - 2)
        low, middle, high = low[pick], middle[pick], high[pick]
        low = np.minimum(low + (letters[own - 1] != letter), middle + 1)
        middle = np.minimum(np.minimum(middle + (letters[own] != letter), high + 1), low + 1)
        high = np.minimum(high + (letters[own + 1] != letter), middle + 1)
        ended = (size[at] == depth) & (np.where(size[asked] == depth, middle, low) == 1) & (size[asked] >= depth - 1)
        found.append((asked[ended], at[ended]))
        near = (np.minimum(np.minimum(low, middle), high) <= 1) & (size[asked] >= depth - 1)
        asked, at, low, middle, high = asked[near], at[near], low[near], middle[near], high[near]
    a, b = (np.concatenate([pair[i] for pair in found] or [np.zeros(0, np.int64)]) for i in (0, 1))
    return a, b, _shared(letters, start, size, a, b)


#: A list holds words that agree outside some letters: of pairs whose shorter word has ``length``
#: letters, those that first differ at a letter from ``low`` to before ``high``.
LIST = ["length", "low", "high", "head", "tail"]


def _with_ends(rows: DataFrame) -> DataFrame:
    """Add what all words of a list have in common: the letters before ``low`` and those behind ``high``."""
    return rows.select("word", "n", "length", "low", "high", F.left("word", F.col("low")).alias("head"),
                       F.right("word", F.greatest(F.col("length") - F.col("high"), F.lit(0))).alias("tail"))


def sorted_lists(words: DataFrame, most: int = LIST_WORDS) -> DataFrame:
    """Put every word into lists so that each pair one edit apart meets in exactly one.

    A list of over ``most`` words is cut into one for pairs that differ in the front half of its open
    letters and one for the others; each holds only words that agree in the other half. With
    one open letter, and a second one in longer words, an alphabet bounds the list.
    """
    size = F.length("word")
    rows = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("length"))
    rows = _with_ends(rows.select("*", F.lit(0).alias("low"), (F.col("length") + 1).alias("high"))).checkpoint()
    done = None
    while True:
        large = rows.groupBy(LIST).count().where((F.col("count") > most) & (F.col("high") - F.col("low") > 1)).select(LIST).checkpoint()
        kept = rows.join(large, LIST, "left_anti")
        done = kept if done is None else done.unionByName(kept)
        if large.isEmpty():
            return done
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        halves = F.explode(F.array(F.struct(F.col("low"), middle.alias("high")), F.struct(middle.alias("low"), F.col("high")))).alias("half")
        rows = _with_ends(rows.join(large, LIST, "left_semi").select("word", "n", "length", halves).select(
            "word", "n", "length", "half.low", "half.high")).checkpoint()


def _neighbours(rows: pd.DataFrame) -> pd.DataFrame:
    """For the words of whole lists: number of near words in the list, and the count and name of the best form."""
    groups = (rows[LIST] != rows[LIST].shift()).any(axis=1).cumsum().to_numpy()
    words, counts = rows["word"].to_numpy(), rows["n"].to_numpy()
    low, high, length = (rows[name].to_numpy() for name in ("low", "high", "length"))
    a, b, shared = one_edit_pairs(rows["core"].tolist(), groups, length - low - np.maximum(length - high, 0))
    own = low[a] + shared < high[a]
    a, b = a[own], b[own]
    back = rows["core"].str.len().to_numpy()[b] > rows["core"].str.len().to_numpy()[a]
    a, b = np.concatenate((a, b[back])), np.concatenate((b, a[back]))
    order = np.lexsort((np.argsort(np.argsort(words))[b], -counts[b], a))
    a, b = a[order], b[order]
    first = np.flatnonzero(np.concatenate(([True], a[1:] != a[:-1]))) if len(a) else a
    return pd.DataFrame({"word": words[a[first]], "near": np.diff(np.append(first, len(a))), "form_n": counts[b[first]], "form": words[b[first]]})


def spelling_variants(words: DataFrame, factor: int = FORM_FACTOR, most: int = LIST_WORDS, task_words: int = TASK_WORDS) -> DataFrame:
    """The more frequent form that each word is a variant of, if any.

    ``words`` has distinct words and their counts ``n``, as ``count_words`` returns them. Two words
    are near if one inserted, deleted or replaced letter turns one into the other. A word's
    ``form`` is its most frequent near word (of several, the first in code-point order), if that is at least
    ``factor`` times as frequent. Returns ``word``, ``form``, ``root`` (where following the forms ends; the
    word itself if it has none), ``n``, ``n_near`` and ``form_n``. Null words are left out, and an empty
    table gives no rows. Words of any length are compared whole.
    """
    words = words.select("word", "n").where("word is not null").checkpoint()
    lists = sorted_lists(words, most).checkpoint()
    tasks = lists.count() // task_words + 1

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            batch = batch if held is None else pd.concat((held, batch), ignore_index=True)
            # The last list of a batch may go on in the next one.
            last = int(np.flatnonzero((batch[LIST] != batch[LIST].shift()).any(axis=1))[-1]) if len(batch) else 0
            held = batch.iloc[last:]
            if last:
                yield _neighbours(batch.iloc[:last])
        if held is not None and len(held):
            yield _neighbours(held)

    behind = F.greatest(F.col("length") - F.col("high"), F.lit(0))
    core = F.substring("word", F.col("low") + 1, F.length("word") - F.col("low") - behind)
    met = lists.withColumn("core", core).repartition(tasks, *LIST).sortWithinPartitions(*LIST, "core").mapInPandas(
        compared, "word string, near long, form_n long, form string")
    near = met.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    has_form = -F.col("best.less") >= factor * F.col("n")
    variants = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(has_form, F.col("best.form")).alias("form"), F.when(has_form, -F.col("best.less")).alias("form_n")).checkpoint()
    roots = variants.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        # Every round follows twice as many forms.
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = roots.join(after, "root", "left").checkpoint()
        roots = followed.select("word", F.coalesce("next", "root").alias("root"))
        if followed.where("next is not null").isEmpty():
            break
    return variants.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
