"""Token ids, phrases and spelling variants, each against a plain version."""

import base64
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from compwatch.llm.byte_bpe import PerfectHash, load_byte_vocabulary, token_decoder, token_encoder
from compwatch.llm.packing import SPLIT_PATTERN
from compwatch.llm.phrases import blocks, collocations, frequent_phrases, listed_places, marked_places, phrase_place
from compwatch.llm.spelling import count_words, sorted_lists, spelling_variants


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(3).integers(0, 1 << 63, 5000).astype(np.uint64)
    assert sorted(PerfectHash(keys)(keys).tolist()) == list(range(5000))


def test_tokens_equal_the_library_and_decode_exactly(spark, make_docs, odd_docs, rank_file):
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    library = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    chance = random.Random(5)
    pick = lambda: chance.choice([chance.randrange(32, 127), chance.randrange(0x20, 0x2FFF), chance.randrange(0x1F300, 0x1F600), 32, 32, 10, 9])
    texts = ["".join(chr(pick()) for _ in range(chance.randrange(150))) for _ in range(400)]
    texts += ["<|endoftext|>", "it's they'LL  \n\n x", "ab" * 4000, " " * 300_000 + "end", "   x\x85y\x1cz"]
    docs = make_docs(list(enumerate(texts))).unionByName(odd_docs.where("doc_id is null"))
    encoded = docs.select("text", token_encoder(rank_file)(F.col("text")).alias("found")).select("text", "found.*")
    rows = encoded.select("*", token_decoder(rank_file)(F.col("ids")).alias("back")).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(row.text)
        assert row.back == row.decoded and row.back.decode() == row.text
    odd = odd_docs.select("text", token_encoder(rank_file)(F.col("text")).ids.alias("ids")).collect()
    assert all((len(row.ids) == 0) == (not row.text) for row in odd)
    assert make_docs([]).select(token_encoder(rank_file)(F.col("text"))).count() == 0


def test_merging_long_runs_takes_the_lowest_rank_first(rank_file):
    vocabulary = load_byte_vocabulary(rank_file)
    piece = b"aaaaabbbbbaaab" * 3
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while True:
        found = [(vocabulary.ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in vocabulary.ranks]
        if not found:
            break
        i = min(found)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    assert vocabulary.merge(piece) == [vocabulary.ranks[part] for part in parts]


def plain_phrases(rows, least, longest):
    """Counts of every phrase, by language and number of words."""
    counts = Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            counts[lang or "und", 0, ""] += len(words)
            counts.update((lang or "und", k, " ".join(words[i : i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    return {key: n for key, n in counts.items() if n >= least}


def plain_collocations(counts, top):
    f = {(lang, phrase): n for (lang, size, phrase), n in counts.items() if size}
    rows = defaultdict(list)
    for (lang, size, phrase), a in counts.items():
        if size < 2:
            continue
        words = phrase.split(" ")
        score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k in range(1, size) for l, r in [
            (f[lang, " ".join(words[:k])], f[lang, " ".join(words[k:])])])
        longer = [n for (other, many, text), n in counts.items() if other == lang and many > size and f" {phrase} " in f" {text} "]
        if not any(100 * n >= 50 * a for n in longer):
            rows[lang].append((-score, -a, phrase.encode(), l, r))
    return {(lang, rank, phrase.decode(), -a, l, r, counts[lang, 0, ""], -score)
            for lang, found in rows.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1)}


@pytest.mark.parametrize("longest, places", [(3, 1 << 16), (4, 8)])
def test_phrases_equal_counting_all(make_docs, longest, places):
    chance = random.Random(longest)
    names = ["the", "The", "über", "cat", "sat", "on", "mat", "x#", "ÉT", " y"]
    ends = [" ", " ", "  ", "\t", " ", ". ", ",", "\n", "\r\n"]
    make = lambda: "".join(chance.choice(names[: chance.randrange(2, 11)]) + chance.choice(ends) for _ in range(chance.randrange(60)))
    rows = [(i, make(), chance.choice(["en", "en", "de", None])) for i in range(120)]
    rows += [(1000, None, "en"), (1001, "", "fr"), (1002, "again and again " * 12, "en"), (1002, "again and again " * 12, "en")]
    found = frequent_phrases(make_docs(rows), least=6, longest=longest, places=places).cache()
    expected = plain_phrases([row[1:] for row in rows], 6, longest)
    assert {(row.lang, row.size, row.phrase): row.n for row in found.collect()} == expected
    best = collocations(found, top=25)
    assert {tuple(row) for row in best.collect()} == plain_collocations(expected, 25)


def test_phrases_are_counted_whole_where_others_share_their_places(make_docs):
    # "b" is frequent only after both shards, but "a b" and "b d" share the places of words that are so after one.
    place = lambda phrase: phrase_place("en", phrase.encode(), 64)
    shared = [next(word for word in map("w{}".format, range(9999)) if place(word) == place(pair)) for pair in ("a b", "b d")]
    assert place("b") not in map(place, ["a", "d", *shared])
    texts = ["a b d. " + ". ".join(["a", "d", *shared] * 2)] * 12
    rows = [(i, text, "en") for i, text in enumerate(texts)]
    found = frequent_phrases(make_docs(rows).coalesce(1), places=64)
    assert {(row.lang, row.size, row.phrase): row.n for row in found.collect()} == plain_phrases([row[1:] for row in rows], 10, 3)


def test_places_reach_the_driver_as_bitmaps(spark):
    marked = marked_places(spark.range(0, 200_000, 2).selectExpr("cast(id as int) as place")).cache()
    assert marked.count() == 7
    assert sorted(listed_places(marked).tolist()) == list(range(0, 200_000, 2))


def test_phrases_of_empty_tables_and_long_texts(make_docs):
    assert frequent_phrases(make_docs([])).count() == 0 == collocations(frequent_phrases(make_docs([(1, None), (2, "")]))).count()
    text = b"one two. three four! five"
    assert [words for limit in (1, 9, 99) for words in blocks([text, b"", b"six"], limit)][-1] == b"one two . three four . five . six".split()
    cut = list(blocks([text * 50], 40))
    assert len(cut) > 20 and Counter(word for words in cut for word in words if word != b".")[b"two"] == 50


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def plain_variants(counts):
    rows = {}
    for word, n in counts.items():
        near = [other for other in counts if one_edit(word, other)]
        best = min(near, key=lambda other: (-counts[other], other), default=None)
        form = best if best is not None and counts[best] >= 2 * n else None
        rows[word] = form, n, len(near), counts[form] if form else None
    root = lambda word: root(rows[word][0]) if rows[word][0] else word
    return {(word, form, root(word), *rest) for word, (form, *rest) in rows.items()}


@pytest.mark.parametrize("most", [3, 40, 5000])
def test_variants_equal_comparing_all_words(spark, most):
    chance = random.Random(most)
    words = {"".join(chance.choice("abéz"[: chance.randrange(2, 5)]) for _ in range(chance.randrange(5, 9))) for _ in range(500)}
    words |= {"w" * 300, "w" * 301, "w" * 302, "v" + "w" * 299}
    counts = {word: int(3 * 1.7 ** chance.randrange(14)) for word in words}
    found = spelling_variants(spark.createDataFrame([*counts.items(), (None, 9)], "word string, n long"), most=most, task_words=100)
    assert {tuple(row) for row in found.collect()} == plain_variants(counts)


def test_lists_stay_small(spark):
    words = spark.createDataFrame([(f"prefix{i:04d}suffix".translate(str.maketrans("0123456789", "abcdefghij")), 5) for i in range(3000)], "word string, n long")
    sizes = [row["count"] for row in sorted_lists(words, 50).groupBy("length", "low", "high", "head", "tail").count().collect()]
    assert max(sizes) <= 100  # two letters from ten


def test_words_of_odd_documents(make_docs, odd_docs):
    rows = make_docs([(1, "Straße STRASSE straße. naïve-naïve Ärger1ärger"), (1, "Straße naïve ÄRGER кириллица"), (None, None)])
    assert {tuple(row) for row in count_words(rows, least_count=1).collect()} == {
        ("straße", 3), ("strasse", 1), ("naïve", 3), ("Ärger", 2), ("ärger", 1)}
    assert count_words(odd_docs).count() == 0 == spelling_variants(count_words(make_docs([]))).count()


def test_texts_are_edited_where_they_are_counted(make_docs):
    rows = make_docs([(1, "Straße naïve"), (2, "straße"), (3, None)])
    edit = lambda some: [(text or b"nothing").replace(b"na", b"a") + b" number" * doc_id for doc_id, text in zip(some["doc_id"], some["text"])]
    assert {tuple(row) for row in count_words(rows, least_letters=4, least_count=1, edit=edit).collect()} == {
        ("straße", 2), ("aïve", 1), ("number", 6), ("nothing", 1)}
