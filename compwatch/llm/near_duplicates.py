"""Near-duplicate documents: min-max hashing, banding, and exact confirmation.

Every document becomes its set of word shingles. Of each hash permutation both
the smallest and the largest value are kept, so a signature costs half the hash
evaluations of plain min-hashing. Documents that agree in a whole band of values
are candidates. The candidates' full sets are then compared, and linked documents
form components.

Only one document of each distinct set takes part. Candidates meet in clusters;
a cluster is searched as a growing tree, so a group of thousands of near copies
yields as many links as members, not all their pairs. Clusters too large for one
task are dealt out in blocks. Each block is searched on its own, with a few members
of the cluster in all of its blocks; these join the bulk of a dense group. Then the
members outside their cluster's largest component, few in such a group, visit every block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from compwatch.llm.components import connected_components
from compwatch.llm.text import chunks, mixed, shingle_set, word_hashes

SHINGLE_WORDS = 5
PERCENT = 80
BANDS = 36
BAND_VALUES = 6
#: Shingles of a cluster that one task compares.
BLOCK_SHINGLES = 2_000_000


def minmax_bands(sets: list[np.ndarray], bands: int, values: int) -> np.ndarray:
    """One 64-bit key per band for each non-empty set, from min-max signatures.

    Half of the bands hold minima and half maxima, so values within a band come
    from different permutations.
    """
    starts = np.cumsum([0, *map(len, sets[:-1])])
    flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    factors = np.random.default_rng(7).integers(0, 2**31, bands * values // 2 + values, np.uint32) * np.uint32(2) + np.uint32(1)
    half = (bands + 1) // 2
    keys = np.empty((len(sets), bands), np.uint64)
    for band in range(half):
        low = np.full(len(sets), band, np.uint64)
        high = np.full(len(sets), half + band, np.uint64)
        for factor in factors[band * values : (band + 1) * values]:
            permuted = flat * factor
            low = mixed(low + np.minimum.reduceat(permuted, starts))
            high = mixed(high + np.maximum.reduceat(permuted, starts))
        keys[:, band] = low
        if half + band < bands:
            keys[:, half + band] = high
    return keys.view(np.int64)


def shingle_profiles(docs: DataFrame, shingle_words: int, bands: int, values: int) -> DataFrame:
    """Per document: set size, set digest and band keys (both null for an empty set)."""

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = word_hashes()
        for batch in batches:
            texts = [text or b"" for text in batch["text"]]
            for start, end in chunks(texts):
                sets = [shingle_set(hashes.of(text.lower().split()), shingle_words) for text in texts[start:end]]
                full = [s for s in sets if len(s)]
                keys = iter(minmax_bands(full, bands, values) if full else ())
                yield pd.DataFrame({
                    "id": batch["id"].iloc[start:end],
                    "n_shingles": [len(s) for s in sets],
                    "digest": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                    "bands": [next(keys) if len(s) else None for s in sets],
                })

    return docs.mapInPandas(profile, "id long, n_shingles long, digest binary, bands array<long>")


class _Sets:
    """Shingle sets as rows of small integers."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.cumsum(self.sizes) - self.sizes
        values, self.codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.mark = np.zeros(len(values), bool)

    def row(self, i: int) -> np.ndarray:
        return self.codes[self.starts[i] : self.starts[i] + self.sizes[i]]

    def linked(self, i: int, rows: np.ndarray, flat: np.ndarray, percent: int) -> np.ndarray:
        """Which of ``rows``, whose codes are ``flat``, reach the similarity with set ``i``."""
        self.mark[self.row(i)] = True
        starts = np.cumsum(self.sizes[rows]) - self.sizes[rows]
        shared = np.add.reduceat(self.mark[flat], starts, dtype=np.int64)
        self.mark[self.row(i)] = False
        return 100 * shared >= percent * (self.sizes[i] + self.sizes[rows] - shared)


def spanning_links(sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that join all sets connected by ``percent`` similarity, one fewer than each group's members.

    Each set reached is compared with those not reached yet, which soon are few.
    """
    every, found = _Sets(sets), []
    left = np.arange(len(sets))
    while len(left):
        queue, left = [left[0]], left[1:]
        flat = np.concatenate([every.row(i) for i in left]) if len(left) else None
        while queue and len(left):
            i = queue.pop()
            near = every.linked(i, left, flat, percent)
            if near.any():
                found += [(i, j) for j in left[near]]
                queue += left[near].tolist()
                left = left[~near]
                flat = np.concatenate([every.row(j) for j in left]) if len(left) else None
    return found


def joining_links(sets: list[np.ndarray], labels: np.ndarray, visits: np.ndarray, percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links between visitors and the other sets that join groups of different labels, one for each joining."""
    every, rows, found = _Sets(sets), np.flatnonzero(~visits), []
    labels = np.unique(labels, return_inverse=True)[1]
    flat = np.concatenate([every.row(i) for i in rows]) if len(rows) else None
    for i in np.flatnonzero(visits):
        if (labels[rows] != labels[i]).any():
            for j in rows[every.linked(i, rows, flat, percent)]:
                if labels[j] != labels[i]:
                    found.append((i, j))
                    labels[labels == labels[j]] = labels[i]
    return found


def _links(docs: DataFrame, members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Confirmed links within each (cluster, block, visitors) of ``members``.

    Where some members are visitors, only these are compared with the others, and
    only links between different labels are given.
    """

    def search(group: pd.DataFrame) -> pd.DataFrame:
        hashes = word_hashes()
        group = group.sort_values("id")
        sets = [shingle_set(hashes.of(text.lower().split()), shingle_words) for text in group["text"]]
        ids, visits = group["id"].to_numpy(), group["visits"].to_numpy()
        found = joining_links(sets, group["label"].to_numpy(), visits, percent) if visits.any() else spanning_links(sets, percent)
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    return docs.join(members, "id").groupBy("cluster", "block", "visitors").applyInPandas(search, "a long, b long")


def visiting_members(own: DataFrame, links: DataFrame, block_shingles: int) -> DataFrame:
    """Who meets whom between the blocks of large clusters.

    ``own`` has each member once, in its own block. The members outside their
    cluster's largest component are dealt out in blocks of visitors, half as large
    as the others; each of these meets each block of the cluster on its own.
    """
    labels = connected_components(links)
    labelled = own.join(labels, own["id"] == labels["node"], "left").select(
        "id", "cluster", "block", "blocks", "n_shingles", F.coalesce("component", "id").alias("label")).checkpoint()
    sizes = labelled.groupBy("cluster", "label").count()
    core = sizes.groupBy("cluster").agg(F.max_by("label", F.struct("count", "label")).alias("core"))
    outside = labelled.join(core, "cluster").where("label <> core")
    parties = outside.groupBy("cluster").agg(
        F.ceil(2 * F.sum("n_shingles") / F.lit(block_shingles)).cast("int").alias("parties"))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    visitors = outside.join(parties, "cluster").select(
        "id", "cluster", every("blocks").alias("block"), F.pmod(F.xxhash64("id", F.lit(2)), F.col("parties")).cast("int").alias("visitors"),
        "label", F.lit(True).alias("visits"))
    residents = labelled.join(parties, "cluster").select(
        "id", "cluster", "block", every("parties").alias("visitors"), "label", F.lit(False).alias("visits"))
    return residents.union(visitors.select(residents.columns))


def near_duplicate_components(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
    percent: int = PERCENT, bands: int = BANDS, band_values: int = BAND_VALUES, block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (set size),
    ``component_id`` (smallest id reachable over links) and ``kept`` (the row's id
    is that smallest one). A to Z count as lower case. Texts that are null or have
    no word have no shingles and link with nothing. A text shorter than a shingle
    is one shingle. Repeated ids are one document; a null id is its own, with a
    null component, and kept. Other columns of ``documents`` are not read.

    With 36 bands of 6 values, a pair at exactly 0.8 is missed with a probability
    of about 2 in 100,000, a more similar one far less often.
    """
    docs = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    profiles = shingle_profiles(docs, shingle_words, bands, band_values).checkpoint()
    classes = profiles.where("digest is not null and id is not null").groupBy("digest").agg(F.min("id").alias("rep"))
    classes = classes.checkpoint()
    reps = profiles.join(classes, (profiles["id"] == classes["rep"]) & (profiles["digest"] == classes["digest"]), "left_semi")
    keyed = reps.select("id", F.explode("bands").alias("key"))
    hubs = keyed.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("last > hub")
    clusters = connected_components(keyed.join(hubs, "key").where("id <> hub").select(
        F.col("id").alias("a"), F.col("hub").alias("b")))
    hubs = clusters.select(F.col("component").alias("node"), "component").distinct()
    clusters = clusters.union(hubs).select(F.col("node").alias("id"), F.col("component").alias("cluster"))
    clusters = clusters.join(reps.select("id", "n_shingles"), "id")
    weights = clusters.groupBy("cluster").agg(
        F.ceil(F.sum("n_shingles") / F.lit(block_shingles)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    seed = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(64) * F.col("blocks")) == 0
    members = clusters.join(weights, "cluster").select(
        "id", "cluster", "blocks", "n_shingles", own.alias("own"), F.explode(F.when(
            seed & (F.col("blocks") > 1), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own))).alias("block"))
    members = members.withColumn("home", F.col("own") == F.col("block")).checkpoint()
    links = _links(docs, members.select("id", "cluster", "block", F.lit(0).alias("visitors"), F.col("id").alias("label"),
                                        F.lit(False).alias("visits")), shingle_words, percent).checkpoint()
    split = members.where("blocks > 1")
    if not split.isEmpty():
        links = links.union(_links(docs, visiting_members(split.where("home"), links, block_shingles), shingle_words, percent))
    components = connected_components(links)
    labels = classes.join(components, classes["rep"] == components["node"], "left").select(
        F.col("digest").alias("of"), F.coalesce("component", "rep").alias("component"))
    return profiles.join(labels, profiles["digest"] == labels["of"], "left").select(
        F.col("id").alias("doc_id"), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"))
