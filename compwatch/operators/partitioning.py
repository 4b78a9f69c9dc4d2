"""Spreading narrow scans over cores."""

from __future__ import annotations

from pyspark.sql import DataFrame

SPREAD_KEY = "spark.compwatch.spread.partitions"


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Deal rows out evenly before CPU-heavy per-row work, if the session asks for it.

    Tables of many files are read by many tasks and need nothing. For tables
    of a few large files, set ``spark.compwatch.spread.partitions`` to the number of
    cores or more.
    """
    parts = df.sparkSession.conf.get(SPREAD_KEY, None)
    return df if parts is None or df.isStreaming else df.repartition(int(parts))
