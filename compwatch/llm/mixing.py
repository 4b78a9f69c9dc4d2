"""Mix sources to target weights, taking better documents first more often.

Each source has a budget of words. Whole passes over a source come first; what is
left of the budget goes to documents in order of random exponential keys divided
by their quality weight, until the running word count reaches it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from compwatch.llm.running import running_totals, small
from compwatch.llm.text import word_count
from compwatch.session import new_work_dir

#: Weights of the sources in order of their name, repeated as often as needed.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MOST_PASSES = 2.0
SEED = 17


def quality_weight(text: Column) -> Column:
    """Weight from 0.05 to 1 that falls with the share of symbols, as in tables, markup and shouting."""
    symbols = F.regexp_count(text, F.lit(r"[#*$%&|<>!]")) / F.greatest(F.length(text), F.lit(1))
    return F.coalesce(F.greatest(1 - 5 * symbols, F.lit(0.05)), F.lit(0.05))


def sampling_key(doc_id: Column, text: Column, weight: Column, seed: int = SEED) -> Column:
    """Exponential variate with the weight as its rate, fixed by the seed and the id, or without an id the text."""
    drawn = F.when(doc_id.isNull(), F.xxhash64(text, F.lit(seed))).otherwise(F.xxhash64(doc_id, F.lit(seed)))
    uniform = (F.shiftrightunsigned(drawn, 11) + 0.5) / float(2**53)
    return -F.log(uniform) / weight


#: The order in which a part pass takes documents. ``row`` tells repeated documents apart.
ORDER = ("key", "doc_id", "size", "row")


def measures(doc_id: Column, source: Column, text: Column) -> list[Column]:
    """Id, source, size in words and sampling key of a document."""
    return [doc_id.cast("long").alias("doc_id"), source.alias("source"), word_count(text).alias("size"),
            sampling_key(doc_id, text, quality_weight(text)).alias("key")]


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, total_share: float = TOTAL_SHARE,
                   most_passes: float = MOST_PASSES) -> DataFrame:
    """Word budget per source; ``sizes`` has one row per source.

    Budgets are in proportion to the weights, but stop at ``most_passes`` times a
    source's size; the excess goes to the others by weight. So a source has the
    smaller of its limit and its weight times one common level, and the level
    follows from the running sums in the order in which sources reach their limit.
    """
    ranks = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("rank", F.row_number().over(ranks) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), F.col("rank") % len(weights) + 1)
    ranked = ranked.withColumn("weight", weight).withColumn("limit", F.col("source_size") * most_passes)
    reach = Window.orderBy(F.col("limit") / F.col("weight"), "rank")
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * total_share
             - F.coalesce(F.sum("limit").over(reach.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
             ) / F.sum("weight").over(reach.rowsBetween(0, Window.unboundedFollowing))
    level = ranked.withColumn("level", level)
    level = level.withColumn("level", F.max(F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.col("level"))).over(everything))
    target = F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return level.select("source", "rank", "source_size", target.alias("target"))


def source_plans(rows: DataFrame, **options) -> DataFrame:
    """Per source: budget, whole passes and the last place in ``ORDER`` that the part pass takes.

    ``rows`` have ``measures`` and a number ``row`` of their own, and are stored. A document at the edge of
    the budget is taken if at least half of it fits.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, **options)
    targets = targets.withColumn("passes", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))).checkpoint()
    ranked = rows.withColumnRenamed("source", "of").join(small(targets), F.col("of").eqNullSafe(F.col("source")))
    ranked = ranked.select("rank", *ORDER, (F.col("target") - F.col("passes") * F.col("source_size")).alias("rest"))
    summed = running_totals(ranked.checkpoint(), list(ORDER), "rank", {"before": "size"})
    taken = summed.where((F.col("rest") > 0) & (F.col("before") + F.col("size") / 2 <= F.col("rest")))
    last = taken.groupBy("rank").agg(F.max(F.struct(*ORDER)).alias("last"))
    return targets.join(last, "rank", "left").checkpoint()


def with_copies(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """Add how often the mix takes each row, and its source's figures.

    ``rows`` are those that the plans were made of, and may have more columns.
    """
    plans = plans.select(F.col("source").alias("_source"), "source_size", "target", "passes", "last")
    part = F.coalesce(F.struct(*ORDER) <= F.col("last"), F.lit(False)).cast("long")
    return rows.join(small(plans), F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "copies", F.col("passes") + part).drop("_source", "passes", "last")


def mix_sources(documents: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                **options) -> DataFrame:
    """Decide how often each document enters the mix.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``
    (words due from the source), ``copies`` and ``taken`` (words, repeats counted)
    for every row. Null sources form one source, ordered last. Null and empty texts
    have size 0 and take nothing. Repeated rows count as often as they occur, and the
    budget may end between them. Rows without an id are drawn by their text. Very long texts
    only count by their words. An empty table gives an empty result. Only the three
    named columns are read; reruns agree.
    """
    found = measures(F.col(id_col), F.col(source_col), F.col(text_col))
    rows = documents.select(*found, F.monotonically_increasing_id().alias("row")).checkpoint()
    return with_copies(rows, source_plans(rows, **options)).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as ``mix_sources`` takes it, with its own columns.

    Needs the columns ``doc_id``, ``source`` and ``text``; nulls in them count as in
    ``mix_sources``. The documents are written once with a number for each, so that repeated
    rows keep theirs while they are chosen.
    """
    spark, path = documents.sparkSession, new_work_dir(documents.sparkSession, "numbered-documents")
    documents.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")).write.parquet(path)
    stored = spark.read.parquet(path)
    found = measures(F.col("document.doc_id"), F.col("document.source"), F.col("document.text"))
    plans = source_plans(stored.select(*found, "row").checkpoint(), **options)
    copies = with_copies(stored.select("document", *found, "row"), plans).where("copies > 0")
    return copies.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")
