"""Texts and settings at the edge of what the operators meet."""

import os
import time

import numpy as np
from tokenizers import Tokenizer

from compwatch.llm.fingerprints import edit_comparison
from compwatch.llm.language import Labeller, LanguageModel, best_languages
from compwatch.llm.packing import RANKS_FILE, load_vocabulary, token_ids
from compwatch.llm.secret_scan import candidates, rule_spans


def test_long_white_space_is_packed():
    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokens, ranks = load_vocabulary(folder), os.path.join(folder, RANKS_FILE)
    for text in (" " * 1_000_000, "a<|endoftext|>" + "\n" * 300_000 + "b <|endoftext|>", "word\t" * 30_000):
        assert token_ids(text, tokens, ranks).tolist() == library.encode(text, add_special_tokens=False).ids


def test_fingerprints_do_not_depend_on_partitions(spark, make_docs):
    docs = make_docs([(i, f"text number {i}\n" * (i % 7)) for i in range(3000)]).cache()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    found = []
    try:
        for partitions in ("8", "2000"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found.append(sorted(map(str, edit_comparison(docs).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] and len(found[0]) == 3000


def test_texts_full_of_keys_are_scanned_in_time():
    # Hashes and keys made up for the test.
    text = "\n".join(f"{i:040x} Key{i:010d}AbCdEfGhIjKl" for i in range(60_000))
    start = time.monotonic()
    rules = rule_spans(text)
    found = candidates(text, rules)
    assert len(rules) == 60_000 == len(found) and time.monotonic() - start < 20


def test_more_than_256_languages():
    scores = np.full((5, 300), -20, np.float32)
    scores[:, 290] = 0
    assert best_languages(scores, np.array([5])).tolist() == [290] * 5


def test_share_of_a_language_counts_letters():
    # One language of Latin, one of Cyrillic letters; the latter take two bytes each.
    model = LanguageModel(["latin", "cyrillic"], np.zeros((1 << 16, 2), np.float32), np.array([[True, False], [False, True]]))
    model.word_scores = lambda words: np.array([[0, -20] if word.isascii() else [-20, 0] for word in words], np.float32)
    text = " ".join(["letters"] * 30 + ["слова"] * 28).encode()
    assert Labeller(model, 1.0).label([text])[0][0] == "latin"
