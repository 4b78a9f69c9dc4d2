"""Search of log messages by an index of letter triples.

Entries are stored in files of bounded size, and the index names the files in which each
run of three characters occurs. A text can only lie in files that hold all of its triples,
so a search reads those and no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENTRIES_PER_FILE = 1_000_000


def write_indexed(entries: DataFrame, folder: str, entries_per_file: int = ENTRIES_PER_FILE) -> None:
    """Add log entries with a ``message``, and the index of their triples, below ``folder``.

    Earlier entries stay; only the new files are indexed. Files that a failed run left without
    an index are indexed by the next call.
    """
    spark = entries.sparkSession
    entries.write.mode("append").option("maxRecordsPerFile", entries_per_file).parquet(f"{folder}/entries")
    stored = spark.read.parquet(f"{folder}/entries").select("message", F.col("_metadata.file_name").alias("file"))
    if _has_index(spark, folder):
        indexed = spark.read.parquet(f"{folder}/triples").where("triple = ''").select("file")
        stored = stored.join(indexed, "file", "left_anti")
    letters = F.split("message", "")
    starts = F.when(F.length("message") >= 3, F.sequence(F.lit(0), F.length("message") - 3)).otherwise(F.array())
    triples = F.transform(starts, lambda i: F.concat(F.get(letters, i), F.get(letters, i + 1), F.get(letters, i + 2)))
    # The empty triple stands for the file itself: it marks the file as indexed, and short texts look it up.
    found = stored.select("file", F.explode(F.array_union(F.array(F.lit("")), F.coalesce(triples, F.array()))).alias("triple")).distinct()
    found.repartitionByRange("triple", "file").sortWithinPartitions("triple", "file").write.mode("append").parquet(f"{folder}/triples")


def _has_index(spark: SparkSession, folder: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/triples/_SUCCESS")
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def candidate_files(spark: SparkSession, folder: str, text: str) -> list[str]:
    """Names of the stored files that hold every triple of ``text``; of a shorter text, all files."""
    wanted = sorted({text[i:i + 3] for i in range(len(text) - 2)}) or [""]
    hits = spark.read.parquet(f"{folder}/triples").where(F.col("triple").isin(wanted)).distinct()
    return [row.file for row in hits.groupBy("file").count().where(F.col("count") == len(wanted)).collect()]


def search(spark: SparkSession, folder: str, text: str) -> DataFrame:
    """Stored entries whose message contains ``text``, case-sensitive; reads only the candidate files."""
    schema = spark.read.parquet(f"{folder}/entries").schema
    files = [f"{folder}/entries/{name}" for name in candidate_files(spark, folder, text)]
    if not files:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*files).where(F.col("message").contains(text))
