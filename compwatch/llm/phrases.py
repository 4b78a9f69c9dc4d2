"""Frequent phrases by dynamic itemset counting, and the collocations among them.

The texts are dealt into shards, which are scanned in turn, again and again. Words are counted
from the first scan on. A longer phrase is counted from the scan after which both phrases that
are one word shorter have reached the threshold, and until it has seen every shard once. So
different lengths are counted in the same scan, and most phrases are never counted at all.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from compwatch.llm.text import CHUNK_BYTES, mixed
from compwatch.session import new_work_dir

LEAST_COUNT = 10
LONGEST_PHRASE = 3
SHARDS = 2
#: Places of the table that says from which scan on a phrase allows longer ones.
STARTS = 1 << 24
_NEVER = 255
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

#: Ends of pieces, written as full stops; no word holds one.
_ENDS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(_ENDS + b"\t" + bytes(range(65, 91)), b"." * len(_ENDS) + b" " + bytes(range(97, 123)))


def blocks(texts: list[bytes], limit: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """Words of several texts with a full stop between pieces, in lists from about ``limit`` bytes.

    Long texts are cut between pieces; only a single longer piece makes a longer list.
    """
    held, size = [], 0
    for text in texts:
        text, start = text.translate(_PLAIN), 0
        while start < len(text):
            end = text.find(b".", start + limit - size) if len(text) - start > limit - size else -1
            end = len(text) if end < 0 else end
            held.append(text[start:end])
            size += end - start
            start = end + 1
            if size >= limit:
                yield b".".join(held).replace(b".", b" . ").split()
                held, size = [], 0
    if held:
        yield b".".join(held).replace(b".", b" . ").split()


def _extended(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases made one word longer."""
    return mixed(hashes * _FACTOR + words)


def phrase_place(lang: str, phrase: bytes, places: int) -> int:
    """Place of a phrase in the table of starts."""
    value = np.array([xxhash.xxh3_64_intdigest(lang)], np.uint64)
    for word in phrase.split(b" "):
        value = _extended(value, np.array([xxhash.xxh3_64_intdigest(word)], np.uint64))
    return int(value[0] % np.uint64(places))


def count_phrases(words: list[bytes], lang: str, starts: np.ndarray, scan: int, shards: int, longest: int) -> Iterator[dict]:
    """Count what ``scan`` has to count: columns ``size``, ``start`` (first scan), ``phrase`` and ``n``."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    numbers[b"."]
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    names = list(numbers)
    if scan < shards:
        counts = np.bincount(ids, minlength=len(names))
        yield {"size": [0], "start": 0, "phrase": [b""], "n": len(words) - counts[0]}
        yield {"size": 1, "start": 0, "phrase": names[1:], "n": counts[1:]}
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, names), np.uint64, len(names))[ids]
    # at: where the phrases of the present length begin; same: equal numbers for equal phrases.
    at = np.flatnonzero(ids)
    same, value = ids[at], _extended(np.full(len(at), xxhash.xxh3_64_intdigest(lang), np.uint64), hashes[at])
    first = np.zeros(len(at), np.int64)
    for size in range(2, longest + 1):
        # Another phrase may share the place, but none allows longer ones before it is counted itself.
        begun = np.maximum(starts[(value % np.uint64(len(starts))).astype(np.int64)], first)
        # A phrase of this length begins where two of the last length follow each other.
        pairs = np.flatnonzero((at[1:] == at[:-1] + 1) & (np.maximum(begun[1:], begun[:-1]) <= scan))
        first = np.maximum(begun[pairs], begun[pairs + 1])
        at, value = at[pairs], _extended(value[pairs], hashes[at[pairs] + size - 1])
        _, place, same, counts = np.unique(same[pairs] * len(names) + ids[at + size - 1], return_index=True, return_inverse=True, return_counts=True)
        wanted = first[place] + shards > scan
        yield {"size": size, "start": first[place[wanted]], "n": counts[wanted],
               "phrase": [b" ".join(words[i : i + size]) for i in at[place[wanted]].tolist()]}


def marked_places(places: DataFrame) -> DataFrame:
    """The distinct values of ``place`` as bitmaps, so that their size depends on the table of starts only."""
    place = F.col("place") + 1
    return places.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))


def listed_places(bitmaps: DataFrame) -> np.ndarray:
    """The places that ``marked_places`` marks."""
    found = [np.flatnonzero(np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little")) + (row.bucket - 1) * 8 * len(row.bits)
             for row in bitmaps.collect()]
    return np.concatenate([np.zeros(0, np.int64), *found])


def _delete(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this run has written and doesn't need any more."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def frequent_phrases(
    documents: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST_PHRASE, shards: int = SHARDS,
    places: int = STARTS, lang_col: str = "lang", text_col: str = "text",
) -> DataFrame:
    """Exact counts of all phrases that occur at least ``least`` times in a language.

    Returns ``lang``, ``size`` (words), ``phrase`` (words joined by blanks) and ``n``; the row of
    size 0 holds the language's number of words. Letters A to Z are lowered, and phrases don't
    cross punctuation or line ends. A null language is ``und``, a null text has no words, repeated
    rows count each, and an empty table gives no rows. Texts are read whole; long ones are counted
    in blocks. Other columns aren't read.

    Whether a phrase allows longer ones is looked up by hash in a table of ``places`` bytes, which
    every task gets. Two phrases in one place can only make a longer phrase be counted sooner, or
    in vain, so the counts stay exact at any size.
    """
    spark = documents.sparkSession
    path = new_work_dir(spark, "phrase-shards")
    documents.select(
        F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text"),
        (F.monotonically_increasing_id() % shards).cast("int").alias("shard"),
    ).where("text is not null").write.partitionBy("shard").parquet(f"{path}/texts", compression="zstd")
    texts = spark.read.schema("lang string, text binary, shard int").parquet(f"{path}/texts")
    counts = lambda folder: spark.read.schema(
        "lang string, size int, start int, phrase binary, n long, before long, open boolean").parquet(folder)
    starts, scan, last, state = np.full(places, _NEVER, np.uint8), 0, 0, None
    while scan < last + shards:
        known = spark.sparkContext.broadcast(zlib.compress(starts, 1))

        def scanned(batches: Iterator[pd.DataFrame], known=known, scan=scan) -> Iterator[pd.DataFrame]:
            starts = np.frombuffer(zlib.decompress(known.value), np.uint8)
            for batch in batches:
                for lang, rows in batch.groupby("lang"):
                    for words in blocks(rows["text"].tolist()):
                        for found in count_phrases(words, lang, starts, scan, shards, longest):
                            yield pd.DataFrame({**found, "lang": lang})

        counted = texts.where(F.col("shard") == scan % shards).select("lang", "text").mapInPandas(
            scanned, "size int, start int, phrase binary, n long, lang string").withColumn("before", F.lit(0).cast("long"))
        if state is not None:
            counted = counted.unionByName(counts(state).where("open").drop("open").withColumn("before", F.col("n")))
        totals = counted.groupBy("lang", "size", "start", "phrase").agg(F.sum("n").alias("n"), F.sum("before").alias("before"))
        scan += 1
        still = F.col("start") + shards > scan
        written = f"{path}/counts/scan={scan}"
        totals.where(still | (F.col("n") >= least)).withColumn("open", still).write.partitionBy("open").parquet(written, compression="zstd")
        known.destroy()
        if state is not None:
            _delete(spark, f"{state}/open=true")
        state = written

        def reached(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame({"place": [phrase_place(*row, places) for row in zip(batch["lang"], batch["phrase"])]}, dtype="int32")

        new = counts(state).where((F.col("n") >= least) & (F.col("before") < least) & F.col("size").between(1, longest - 1))
        found = listed_places(marked_places(new.select("lang", "phrase").mapInPandas(reached, "place int")))
        found = found[starts[found] == _NEVER]
        if len(found):
            starts = starts.copy()
            starts[found] = last = scan
    return counts(f"{path}/counts").where("not open").select("lang", "size", F.col("phrase").cast("string").alias("phrase"), "n")


def collocations(phrases: DataFrame, top: int = 2000, swallowed_percent: int = 50) -> DataFrame:
    """The phrases of each language whose words belong together most.

    ``phrases`` is what ``frequent_phrases`` returns. A phrase is cut in two where its parts explain
    it best, and scores a million times its squared count over the product of theirs, rounded down.
    Phrases inside a longer one that makes up ``swallowed_percent`` of their occurrences are left
    out. Returns ``lang``, ``rank``, ``phrase``, its count ``a``, those of its parts ``l`` and ``r``,
    the language's words ``n`` and ``score``, at most ``top`` rows a language.
    """
    words = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(words, start, size), " ")
    longer = phrases.where("size > 1")
    count_of = lambda name, as_name: phrases.where("size > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(as_name))
    cuts = longer.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "n", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    cuts = cuts.join(count_of("first", "l"), ["lang", "first"]).join(count_of("rest", "r"), ["lang", "rest"])
    exact = lambda name: f"cast({name} as decimal(14, 0))"
    score = F.expr(f"({exact('n')} * {exact('n')} * cast(1000000 as decimal(7, 0))) div ({exact('l')} * {exact('r')})")
    scored = cuts.groupBy("lang", "phrase").agg(F.first("n").alias("a"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inside = longer.where("size > 2").select(
        "lang", "n", "size", words.alias("words"), F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("many"),
    ).select("lang", "n", "words", "many", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("many") + 1)).alias("start")).groupBy(
        "lang", F.array_join(F.slice("words", F.col("start"), F.col("many")), " ").alias("phrase")).agg(F.max("n").alias("longer"))
    left = scored.join(inside, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < swallowed_percent * F.col("a")))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = phrases.where("size = 0").select("lang", F.col("n").alias("words"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("words").alias("n"), "cut.score")
