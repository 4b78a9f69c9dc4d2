"""Writers and readers for the file datasets the jobs produce."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options that keep every value byte for byte: no trimming, RFC 4180
# quoting (a quote inside a value is doubled), and line breaks inside quoted
# values.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}

NORMALIZED_CSV_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in
       ("timestamp", "DV_pressure", "Oil_temperature", "Motor_current", "COMP", "unit")]
)


def write_csv(df: DataFrame, path: str) -> None:
    """Headered CSV without an index column, replacing earlier output."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` with a declared schema."""
    return spark.read.options(**CSV_OPTIONS).option("multiLine", "true") \
        .option("mode", "FAILFAST").schema(schema).csv(path)


def read_plain_csv(spark: SparkSession, path: str, line_breaks_in_values: bool = True) -> DataFrame:
    """Read headered CSV with every field as text and names from the header.

    With ``line_breaks_in_values`` off, a large file is split over many tasks; otherwise each file is read by one.
    """
    return spark.read.options(**CSV_OPTIONS).option("multiLine", line_breaks_in_values).csv(path)


def read_csv_inferred(spark: SparkSession, path: str, line_breaks_in_values: bool = True) -> DataFrame:
    """Read headered CSV with column types inferred from the values; ``line_breaks_in_values`` as in ``read_plain_csv``."""
    return spark.read.options(**CSV_OPTIONS).option("multiLine", line_breaks_in_values) \
        .option("inferSchema", "true").csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Parquet, replacing earlier output."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish_if_checked(df: DataFrame, base: str, violation: Column) -> tuple[int, int, bool]:
    """Publish ``df`` as a new version under ``base`` if it has rows and none is a violation.

    Returns the numbers of rows and violations, and whether the version was published. Both are counted
    while the rows are written. Readers follow ``current_version``, so they see the last
    published version whole until the new one has passed.
    """
    seen = Observation("delivery")
    counted = df.observe(seen, F.count(F.lit(1)).alias("rows"), F.count_if(F.coalesce(violation, F.lit(False))).alias("violations"))
    path = _write_version(counted, base)
    rows, violations = seen.get["rows"], seen.get["violations"]
    passed = rows > 0 and violations == 0
    if passed:
        _announce(df.sparkSession, base, path)
    return rows, violations, passed


def write_new_version(df: DataFrame, base: str) -> str:
    """Write ``df`` as a new version folder under ``base``; return its path.

    Readers keep using the previous version until the new one is complete:
    the folder name is fresh, and a line naming it is added to ``_versions``
    only after the data write has succeeded; earlier lines stay.
    """
    path = _write_version(df, base)
    _announce(df.sparkSession, base, path)
    return path


def _write_version(df: DataFrame, base: str) -> str:
    path = f"{base.rstrip('/')}/version-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def _announce(spark: SparkSession, base: str, path: str) -> None:
    spark.createDataFrame([(time.time_ns(), path)], "written long, path string").coalesce(1) \
        .write.mode("append").json(f"{base.rstrip('/')}/_versions")


def current_version(spark: SparkSession, base: str) -> str:
    """Path of the version completed last."""
    versions = spark.read.schema("written long, path string").json(f"{base.rstrip('/')}/_versions")
    return versions.agg(F.max_by("path", "written")).first()[0]
