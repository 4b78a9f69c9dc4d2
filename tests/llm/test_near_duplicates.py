import random

import numpy as np
import pytest

from compwatch.llm.components import connected_components
from compwatch.llm.near_duplicates import joining_links, near_duplicate_components, visiting_members


def brute_force(rows, size):
    """Shingle counts and smallest reachable ids from comparing all pairs."""
    sets = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        runs = zip(*[words[i:] for i in range(size)]) if len(words) >= size else [tuple(words)] * bool(words)
        sets[doc_id] = set(runs)
    label = {doc_id: doc_id for doc_id in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and label[a] < label[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[b], changed = label[a], True
                elif sets[a] and label[a] > label[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a], changed = label[b], True
    return {doc_id: (len(sets[doc_id]), label[doc_id]) for doc_id in sets}


@pytest.fixture(scope="module")
def copies():
    """Families of edited copies at every distance around the limit, and unrelated texts."""
    chance, rows = random.Random(3), []
    for family in range(12):
        base = [f"w{family}x{chance.randrange(500)}" for _ in range(60)]
        for _ in range(chance.randrange(1, 25)):
            words = [word if chance.random() > 0.06 else f"new{chance.random()}" for word in base]
            rows.append((len(rows), " ".join(words)))
    return rows


@pytest.mark.parametrize("size,block", [(2, 2_000_000), (2, 150), (5, 2_000_000)])
def test_components_match_comparing_all_pairs(make_docs, copies, size, block):
    found = near_duplicate_components(make_docs(copies), shingle_words=size, block_shingles=block).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == brute_force(copies, size)
    assert all(row.kept == (row.doc_id == row.component_id) for row in found)


def test_visitors_come_in_bounded_blocks(spark):
    # A cluster of 4000 documents of 10 shingles, of which only two are linked so far.
    own = spark.range(4000).selectExpr("id", "0L as cluster", "cast(id % 10 as int) as block", "10 as blocks", "10L as n_shingles")
    met = visiting_members(own, spark.createDataFrame([(0, 10)], "a long, b long"), 4000).collect()
    groups, pairs = {}, set()
    for row in met:
        groups.setdefault((row.block, row.visitors), ([], []))[row.visits].append(row.id)
    assert max(10 * (len(here) + len(come)) for here, come in groups.values()) <= 2 * 4000
    for here, come in groups.values():
        pairs.update((a, b) for a in come if a < 50 for b in here)
    assert len(pairs) == 48 * 4000


def test_one_link_joins_two_groups():
    same = np.arange(100, dtype=np.uint64)
    sets = [same] * 30 + [same + np.uint64(500)] * 5
    labels, visits = np.array([1] * 10 + [2] * 20 + [3] * 5), np.arange(35) % 2 == 0
    links = joining_links(sets, labels, visits)
    assert len(links) == 1 and {labels[i] for i in links[0]} == {1, 2}


def test_odd_documents(odd_docs, make_docs):
    found = near_duplicate_components(odd_docs).collect()
    assert len(found) == odd_docs.count()
    own = {row.doc_id: row for row in found}
    assert own[7].component_id == 6 and not own[7].kept
    assert own[0].n_shingles == own[1].n_shingles == own[2].n_shingles == 0 and own[1].kept and own[2].kept
    assert own[None].component_id is None and own[None].kept
    assert own[3].n_shingles == 1
    assert near_duplicate_components(make_docs([])).count() == 0


def test_chain_and_star_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 140)}}
