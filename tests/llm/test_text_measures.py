"""Repetition limits and fingerprints."""

import random
from collections import Counter

from compwatch.llm.fingerprints import combine, edit_comparison, fingerprint_documents
from compwatch.llm.repetition import repetition_report


def repeated_words(text):
    words = text.split()
    runs = Counter(zip(words, words[1:], words[2:]))
    return len({i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)})


def test_repetition_matches_counting_runs(make_docs, odd_docs):
    chance = random.Random(6)
    texts = [" ".join(chance.choice("abcdefgh"[: chance.randrange(1, 9)]) for _ in range(chance.randrange(120))) for _ in range(200)]
    rows = {row.doc_id: row for row in repetition_report(make_docs(list(enumerate(texts)))).collect()}
    assert all(rows[i].n_repeat_words == repeated_words(text) and rows[i].n_words == len(text.split()) for i, text in enumerate(texts))
    odd = {row.doc_id: row for row in repetition_report(odd_docs).collect()}
    assert odd[8].longest_repeat == 119_998 and odd[8].base_failed and odd[10].n_dup_lines == 1 and odd[4].word_chars == 15
    assert odd[9].n_symbols == 6 and odd[0].base_failed
    assert repetition_report(make_docs([])).count() == 0


def test_long_repeat_is_rejected(make_docs):
    words = [f"w{i}" for i in range(1000)]
    rows = repetition_report(make_docs([(1, " ".join(words)), (2, " ".join(words + words[:150]))])).collect()
    assert {row.doc_id: (row.kept, row.base_failed) for row in rows} == {1: (True, False), 2: (False, False)}


def test_fingerprints_add_up(make_docs):
    texts = ["one two three\nfour five", "four five\none two three", "one two three", "four five", "one two three\nfour six"]
    rows = dict(fingerprint_documents(make_docs(list(enumerate(texts)))).collect())
    assert rows[0] == rows[1] == combine(rows[2], rows[3]) and rows[0] != rows[4]
    assert combine(rows[0], rows[3], take_away=True) == rows[2]


def test_edits_use_the_next_document(make_docs, odd_docs):
    chance = random.Random(1)
    texts = {i * 3: " ".join(f"é{chance.randrange(9999)}" for _ in range(chance.randrange(60))) for i in range(100)}
    rows = {row.doc_id: row for row in edit_comparison(make_docs(list(texts.items()))).collect()}
    import hashlib
    ids = sorted(texts)
    for doc_id, after in zip(ids, ids[1:] + ids[:1]):
        text, tail = texts[doc_id], len(texts[doc_id]) // 4
        edited = text[: len(text) - tail] + texts[after][:tail]
        assert rows[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and rows[doc_id].n_chars == len(text)
    assert edit_comparison(odd_docs).count() == odd_docs.count()
    assert edit_comparison(make_docs([(1, "alone in here")])).count() == 1
    assert edit_comparison(make_docs([])).count() == 0
