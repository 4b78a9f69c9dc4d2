"""Ingest of landed files: zip archives holding ``readings.csv`` and plain CSV.

Files are decoded into lines on the executors (see
:mod:`compwatch.sources.archives`); header lookup, binding columns by name,
file checks and typing are Spark SQL over those lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from compwatch.config import RAW_REQUIRED
from compwatch.functions.parsing import null_if_token
from compwatch.operators.etl import typed_columns
from compwatch.session import ensure_utc, new_work_dir
from compwatch.sources import files
from compwatch.sources.archives import archive_lines
from compwatch.sources.tables import read_table

READINGS_MEMBER = "readings.csv"
INGEST_FIELDS = ("timestamp", "DV_pressure", "Oil_temperature", "Motor_current", "COMP", "unit")
_INGEST_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("line_no", T.LongType())]
                              + [T.StructField(c, T.StringType()) for c in INGEST_FIELDS])


def _landed(spark: SparkSession, tables: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables, "landed_files")


def member_lines(landed: DataFrame) -> DataFrame:
    """Every line of every ``.csv`` member that can be read; a narrow step without a shuffle."""
    lines = archive_lines(landed.filter(F.col("path").endswith(".zip")))
    return lines.filter(F.col("line_no").isNotNull()).select("path", "member", "line_no", "line")


def archive_member_scan(spark: SparkSession, tables: str) -> DataFrame:
    """One row per line of every CSV member of every readable archive."""
    return member_lines(_landed(spark, tables))


def _split(line: Column) -> Column:
    return F.split(line, ",", -1)


def landed_lines(landed: DataFrame) -> DataFrame:
    """Decoded lines and markers of every landed file; of an archive, those of its readings member."""
    return archive_lines(landed, wanted_member=READINGS_MEMBER)


def file_report(lines: DataFrame) -> DataFrame:
    """Status, counts and header of each file, from its decoded lines (see ``landed_lines``).

    Status is the first of unreadable, missing_member, other_type,
    missing_column, long_line, empty, ok that applies.  One partial
    aggregation per file finds everything it depends on.
    """
    data_line = (F.col("line_no") >= 1) & (F.col("line") != "")
    info = lines.groupBy("path").agg(
        F.max("kind").alias("kind"),
        F.max("members").alias("members"),
        F.max(F.when(F.col("problem").isNotNull(), 1)).alias("unreadable"),
        F.max(F.when(F.col("member") == READINGS_MEMBER, 1)).alias("has_member"),
        F.max(F.when(F.col("line_no") == 0, F.col("line"))).alias("header"),
        F.count(F.when(data_line, 1)).alias("data_lines"),
        F.max(F.when(data_line, F.size(_split(F.col("line"))))).alias("max_fields"),
    )
    header = _split(F.col("header"))
    lacks = F.lit(False)
    for c in RAW_REQUIRED:
        lacks = lacks | (F.array_position(header, c) == 0)
    lacks = F.col("header").isNull() | lacks
    status = (
        F.when((F.col("kind") == "zip") & (F.col("unreadable") == 1), "unreadable")
        .when((F.col("kind") == "zip") & F.col("has_member").isNull(), "missing_member")
        .when(F.col("kind") == "other", "other_type")
        .when(lacks, "missing_column")
        .when(F.col("max_fields") > F.size(header), "long_line")
        .when(F.col("data_lines") == 0, "empty")
        .otherwise("ok")
    )
    read_as_csv = status.isin("missing_column", "long_line", "empty", "ok")
    return info.select(
        "path", status.alias("status"),
        F.when(read_as_csv, F.col("data_lines")).alias("data_lines"),
        F.when((F.col("kind") == "zip") & F.col("unreadable").isNull(), F.col("members")).alias("members"),
        "header",
    )


def archive_status_report(spark: SparkSession, tables: str) -> DataFrame:
    """Each landed file classified as loadable or rejected, with data-line and member counts."""
    report = file_report(landed_lines(_landed(spark, tables)))
    return report.select("path", "status", "data_lines", "members")


def ingest_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of accepted files with the six text fields, rejected files with reasons).

    Columns bind by header name; a field absent on a short line or equal to a
    missing-value token is null.
    """
    report = file_report(lines)
    accepted = report.filter(F.col("status").isin("ok", "empty")).select("path", "header")
    rejected = report.filter(~F.col("status").isin("ok", "empty")).select("path", F.col("status").alias("reason"))
    data = lines.filter(F.col("data_no").isNotNull()) \
        .select("path", F.col("data_no").alias("line_no"), "line")
    joined = data.join(accepted, "path")
    header = _split(F.col("header"))
    fields = _split(F.col("line"))
    out = [F.col("path"), F.col("line_no")]
    for c in INGEST_FIELDS:
        pos = F.array_position(header, c)
        value = F.when(pos > 0, F.try_element_at(fields, pos.cast("int")))
        out.append(null_if_token(value).alias(c))
    return joined.select(*out), rejected


def ingest_archives(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Read every landed readings CSV, normalise missing values, write headered CSV.

    Rejected files are written to ``<output>/rejected`` with path and reason,
    the rows to ``<output>/rows`` as CSV without index (replacing earlier
    output); the job fails when no row is loaded.  Returns the rows read back.
    """
    return ingest_landed(spark, _landed(spark, tables), output or new_work_dir(spark, "ingest"))


def ingest_landed(spark: SparkSession, landed: DataFrame, base: str) -> DataFrame:
    """Ingest a DataFrame of landed files (``path``, ``content``) into ``base``.

    Files are decoded once, into ``<base>/lines``; all else reads those lines.
    """
    files.write_parquet(landed_lines(landed), f"{base}/lines")
    rows, rejected = ingest_rows(spark.read.parquet(f"{base}/lines"))
    files.write_parquet(rejected, f"{base}/rejected")
    files.write_csv(rows, f"{base}/rows")
    back = files.read_csv(spark, f"{base}/rows", _INGEST_SCHEMA)
    if back.isEmpty():
        raise RuntimeError("ingest loaded no rows")
    return back


def archives_to_readings(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Landed archives to the typed readings table in Parquet.

    Runs the ingest (rejects and normalised CSV), types the rows as the raw
    readings are typed, and writes Parquet, replacing earlier output.
    """
    base = output or new_work_dir(spark, "archives-to-readings")
    rows = ingest_archives(spark, tables, f"{base}/ingest")
    typed = rows.select("path", "line_no", *typed_columns())
    files.write_parquet(typed, f"{base}/readings")
    return spark.read.parquet(f"{base}/readings")


def csv_inferred_scan(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The normalised landed CSV read back with a header and inferred types."""
    base = output or new_work_dir(spark, "inferred-scan")
    ingest_archives(spark, tables, base)
    return files.read_csv_inferred(spark, f"{base}/rows")
