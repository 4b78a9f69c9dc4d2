"""Mixing, packing and sharding."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from compwatch.llm.mixing import mix_sources, mixed_documents
from compwatch.llm.packing import OpenBins, load_vocabulary, pack_documents
from compwatch.llm.sharding import balanced_shards


@pytest.fixture(scope="module")
def corpus(make_docs):
    chance = np.random.default_rng(4)
    return make_docs([(i, "some words of text " * int(chance.integers(1, 40)), "en", f"s{int(chance.integers(8)) % 5}") for i in range(600)])


def test_mix_meets_targets(corpus):
    rows = mix_sources(corpus).collect()
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for row in rows:
        sizes[row.source] += row.size
        taken[row.source] += row.taken
        targets[row.source] = row.target
        assert row.taken <= 2 * row.size
    level = {source: [3, 1, 2][i % 3] for i, source in enumerate(sorted(sizes))}
    expected, left, total = {}, dict(level), 1.5 * sum(sizes.values())
    while left:  # share out, stop those above their limit, share again
        unit = (total - sum(expected.values())) / sum(left.values())
        above = [source for source in left if left[source] * unit > 2 * sizes[source]]
        expected |= {source: 2 * sizes[source] for source in above} if above else {source: w * unit for source, w in left.items()}
        left = {source: w for source, w in left.items() if source not in above} if above else {}
    assert targets == pytest.approx(expected)
    assert all(abs(taken[source] - targets[source]) <= 160 for source in sizes)
    assert sorted(rows) == sorted(mix_sources(corpus.repartition(7)).collect())
    assert mixed_documents(corpus).count() == sum(row.copies for row in rows)


@pytest.mark.parametrize("ids", [[7] * 1000, [None] * 1000, range(1000)])
def test_the_budget_may_end_between_repeated_rows(make_docs, ids):
    docs = make_docs([(i, "four words of text", "en", "a") for i in ids])
    rows = mix_sources(docs, total_share=0.55).collect()
    assert abs(sum(row.taken for row in rows) - 2200) <= 4
    assert abs(mixed_documents(docs, total_share=1.55).count() - 1550) <= 1


def test_better_documents_are_taken_more_often(make_docs):
    docs = make_docs([(i, "plain words only here" if i % 2 else "#### **** $$$$ %%%%", "en", "b") for i in range(2000)])
    rows = mix_sources(docs, weights=(1.0,), total_share=0.3).collect()
    assert sum(row.copies for row in rows if row.doc_id % 2) > 5 * sum(row.copies for row in rows if not row.doc_id % 2)


def test_odd_documents_in_mix(odd_docs, make_docs):
    rows = mix_sources(odd_docs).collect()
    assert len(rows) == odd_docs.count() and all(row.taken == 0 for row in rows if row.size == 0)
    assert mixed_documents(odd_docs).columns == odd_docs.columns
    assert mix_sources(make_docs([])).count() == mixed_documents(make_docs([])).count() == 0


def check_packing(docs, rows, capacity):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {doc_id: np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4") for doc_id, text in docs}
    places = defaultdict(list)
    for row in rows:
        part = ids[row.doc_id][row.start : row.start + row.length]
        assert zlib.crc32(part.tobytes()) == row.ids_crc32 and len(part) == row.length
        assert row.length == capacity or row.piece == 0
        places[row.sequence_id].append((row.offset, row.length))
    assert sum(row.length for row in rows) == sum(map(len, ids.values()))
    for place in places.values():
        place.sort()
        assert [offset for offset, _ in place] == [sum(n for _, n in place[:i]) for i in range(len(place))]
        assert sum(n for _, n in place) <= capacity
    return len(places) / (sum(map(len, ids.values())) / capacity)


def test_packing_round_trip(make_docs, corpus, odd_docs):
    docs = corpus.select("doc_id", "text").collect()
    assert check_packing(docs, pack_documents(corpus, capacity=256).collect(), 256) < 1.05
    unique = odd_docs.dropDuplicates(["doc_id"])
    check_packing(unique.select("doc_id", "text").collect(), pack_documents(unique).collect(), 1024)
    marked = [(1, "one text<|endoftext|>another " * 300), (2, "<|endoftext|>")]
    check_packing(marked, pack_documents(make_docs(marked)).collect(), 1024)
    assert pack_documents(make_docs([])).count() == 0


def test_vocabulary_gives_the_same_ids():
    folder, chance = os.environ["TOKENIZER_DIR"], np.random.default_rng(1)
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    vocabulary = load_vocabulary(folder)
    texts = ["".join(chance.choice(list(" \n\ta'sé1.語<|>"), 40)) for _ in range(500)] + ["<|endoftext|> it's", "a  <|endoftext|>  b<|endoftext|><|endoftext|>\n"]
    for text in texts:
        assert tokenizer.encode(text, add_special_tokens=False).ids == vocabulary.encode(text, allowed_special="all")


def test_fullest_bin_closes_first():
    bins = OpenBins(10, 2, 0)
    assert [bins.place(n) for n in (6, 7, 8)] == [(0, 0), (1, 0), (2, 0)]  # opening the third closes the second
    assert [bins.place(n) for n in (3, 2)] == [(0, 6), (2, 8)]


def test_shards_are_even_and_keep_equal_texts(make_docs, corpus, odd_docs):
    docs = make_docs([(i, "a common text" if i < 900 else f"text {i} " * (i % 30 + 1)) for i in range(3000)])
    rows = balanced_shards(docs).collect()
    total, slots = defaultdict(int), defaultdict(list)
    for row in rows:
        total[row.shard] += row.size
        slots[row.shard].append(row.slot)
    mean = sum(total.values()) / 16
    assert len(total) == 16 and max(abs(size - mean) for size in total.values()) <= 300
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    texts = dict(docs.select("doc_id", "text").collect())
    assert all(row.text_crc32 == zlib.crc32(texts[row.doc_id].encode()) and row.size == len(texts[row.doc_id]) + 1 for row in rows)
    assert balanced_shards(odd_docs).count() == odd_docs.count()
    assert balanced_shards(make_docs([])).count() == 0
