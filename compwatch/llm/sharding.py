"""Contiguous shards of near-equal bytes, cut from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from compwatch.llm.running import running_totals

SHARDS = 16
#: Part of a shard's bytes by which a cut may move to keep equal texts together.
TOLERANCE = 0.005


def balanced_shards(documents: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal documents into shards of near-equal bytes.

    Documents are ordered by a hash of their text, then by id, and the running
    byte total is cut at equal targets, so each shard is one stretch of that order
    and equal texts are neighbours. A cut inside a group of equal texts moves to
    the group's nearer end where that shifts at most ``tolerance`` of a shard;
    larger groups are split. A document lies on the side of a cut that holds more
    of it.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard``
    (from 0) and ``slot`` (place in the shard, gapless from 0) for every row.
    A null text counts as no bytes, with checksum 0; null ids come first among
    equal texts; repeated rows each have a place. An empty table gives an empty
    result. Other columns are not read.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = documents.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"), F.lit(1).alias("one")).checkpoint()
    placed = running_totals(rows, ["text_hash", "text_crc32", "doc_id"], "one", {"start": "size", "place": "one"}).checkpoint()
    total = rows.agg(F.sum("size")).first()[0] or 0
    cuts = [total * i / shards for i in range(1, shards)]
    end = F.col("start") + F.col("size")
    hit = [(F.col("start") < cut) & (end > cut) for cut in cuts]
    split = placed.where(F.exists(F.array(*hit), lambda x: x)).select("text_hash").distinct().collect() if cuts else []
    groups = placed.where(F.col("text_hash").isin([row[0] for row in split])).groupBy("text_hash").agg(
        F.min("start"), F.max(end)).collect() if split else []
    for i, cut in enumerate(cuts):
        for _, first, last in groups:
            nearer = first if cut - first < last - cut else last
            if first < cut < last and abs(nearer - cut) <= tolerance * total / shards:
                cuts[i] = nearer
    middle = F.col("start") + F.col("size") / 2
    shard = sum(((middle > cut).cast("int") for cut in cuts), F.lit(0))
    placed = placed.withColumn("shard", shard)
    firsts = dict(placed.groupBy("shard").agg(F.min("place")).collect())
    first = F.element_at(F.array(*[F.lit(firsts.get(i, 0)).cast("long") for i in range(shards)]), F.col("shard") + 1)
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("place") - first).alias("slot"))
