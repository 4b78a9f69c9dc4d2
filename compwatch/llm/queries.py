"""The text operators with their production settings, applied to the whole ``documents`` table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from compwatch.llm.byte_bpe import token_encoder
from compwatch.llm.fingerprints import edit_comparison
from compwatch.llm.language import identify_languages, train_languages
from compwatch.llm.mixing import mix_sources
from compwatch.llm.near_duplicates import near_duplicate_components
from compwatch.llm.packing import pack_documents
from compwatch.llm.phrases import collocations, frequent_phrases
from compwatch.llm.quality_classifier import grade_documents, train_grades
from compwatch.llm.repetition import repetition_report
from compwatch.llm.secret_scan import find_secrets, train_secret_model
from compwatch.llm.sharding import balanced_shards
from compwatch.llm.surrogates import replace_personal_data
from compwatch.session import ensure_checkpoint_dir


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{tables}/documents.parquet")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document enter a mix of one and a half times the corpus."""
    return mix_sources(_documents(spark, tables))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 1024 tokens."""
    return pack_documents(_documents(spark, tables))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicate_components(_documents(spark, tables), shingle_words=2)


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Sixteen shards of near-equal bytes."""
    return balanced_shards(_documents(spark, tables)).withColumn("law", F.lit("bytes")).withColumn(
        "grown_shard", F.lit(None).cast("int"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from three quarters of those with a label."""
    rows = _documents(spark, tables).select("doc_id", "text", "lang")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    labelled = rows.where(~held_out & F.col("lang").isNotNull() & F.col("text").isNotNull())
    model = train_languages(labelled.select(F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("text"), "lang"))
    return identify_languages(rows.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_spans").alias("spans"))


def text_repetition(spark: SparkSession, tables: str) -> DataFrame:
    """Repetition figures and verdict for every document."""
    return repetition_report(_documents(spark, tables))


def fingerprint_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and of a copy with a changed last quarter."""
    return edit_comparison(_documents(spark, tables))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document, with counts and a digest of what the fixed rules find."""
    documents = _documents(spark, tables)
    found = find_secrets(documents, train_secret_model(documents))
    written = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", span["kind"], span["start"], span["end"])), ",")
    ruled = F.filter("secrets", lambda span: span["kind"] != "model")
    count = lambda kind: F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(written(ruled), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))


def graded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Grade of every document: 0 harmful, 1 poor, 2 good, learned from the labelled ones."""
    documents = _documents(spark, tables)
    labels = spark.read.parquet(f"{tables}/labels.parquet").groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.min("quality").alias("quality"))
    grade = F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality") + 1).cast("int")
    ratings = labels.select(F.col("doc_id").alias("rated"), grade.alias("grade"))
    return grade_documents(documents, train_grades(documents, ratings), wanted=2)


def private_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates.

    ``spark.compwatch.surrogate.secret`` in the session sets the secret that the surrogates depend on.
    """
    secret = spark.conf.get("spark.compwatch.surrogate.secret", "compwatch")
    return replace_personal_data(_documents(spark, tables), secret)


def document_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return collocations(frequent_phrases(_documents(spark, tables)))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Number and digest of every document's tokens, and a digest of the text that they decode to.

    The vocabulary is that for many languages in the folder that ``TOKENIZER_DIR`` names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = _documents(spark, tables).select("doc_id", token_encoder(path)(F.col("text")).alias("found"))
    return encoded.select("doc_id", (F.length("found.ids") / 4).cast("long").alias("n_tokens"), F.sha2("found.ids", 256).alias("ids_sha256"),
                          F.sha2("found.decoded", 256).alias("decoded_sha256"))
