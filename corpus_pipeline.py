"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents so far and the folder of all tables, and
returns documents with the same columns; the last returns the places of tokens in
sequences. ``run`` writes what each stage returns as Parquet and goes on from there, so a
lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from compwatch.llm.language import UNDETERMINED, identify_languages, train_languages
from compwatch.llm.mixing import mixed_documents
from compwatch.llm.near_duplicates import near_duplicate_components
from compwatch.llm.packing import pack_documents
from compwatch.llm.secret_scan import mask_secrets, train_secret_model
from compwatch.session import ensure_checkpoint_dir, new_work_dir


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and give the others their language where it is missing.

    Without a single labelled document there is nothing to learn from, and the language stays null.
    Null texts have no letter. Very long texts are read whole.
    """
    labelled = docs.where("lang is not null and text is not null").select(
        F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("text"), "lang")
    model = train_languages(labelled)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # The user's columns are set aside in one, as the operator adds some of its own.
    aside = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document"), "text")
    found = identify_languages(aside, model).where(F.col("lang_pred") != UNDETERMINED)
    changed = {"text": F.col("text"), "lang": F.coalesce("document.lang", "lang_pred").alias("lang")}
    return found.select(*[changed.get(c, F.col(f"document.`{c}`")) for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its runs of five words.

    Rows with the same id and text are one document, and so are rows without an id and with the same text.
    """
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    rows = docs.select(F.struct("*").alias("document"), "doc_id", digest.alias("digest"), F.col("doc_id").alias("id"))
    keys = rows.where("doc_id is not null").select("doc_id", "digest")
    if not keys.groupBy("doc_id").agg(F.min("digest").alias("a"), F.max("digest").alias("b")).where("a <> b").isEmpty():
        # Different texts share an id: number them anew, in the order of their ids.
        numbers = keys.distinct().orderBy("doc_id", "digest").withColumn("id", F.monotonically_increasing_id()).checkpoint()
        rows = rows.drop("id").join(numbers, ["doc_id", "digest"], "left").checkpoint()
    groups = near_duplicate_components(rows.select("id", F.col("document.text").alias("text")), id_col="id")
    dropped = groups.where("not kept").select(F.col("doc_id").alias("dropped"))
    left = rows.join(dropped, F.col("id") == F.col("dropped"), "left_anti")
    same = F.when(F.col("id").isNull(), F.col("digest"))
    return left.withColumn("same", same).dropDuplicates(["id", "same"]).select("document.*")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask the secrets in every text; no document goes, and null texts stay null."""
    return mask_secrets(docs, train_secret_model(docs)).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target shares; a null source is one of them."""
    return mixed_documents(docs).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all tokens in sequences of 1024; a null text is an empty one."""
    return pack_documents(docs)


STAGES = [
    ("language", with_language),
    ("near duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    ensure_checkpoint_dir(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
