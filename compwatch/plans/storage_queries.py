"""Table I/O and table checks: Parquet round trips, publishing, schema and
row-count reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from compwatch.config import FEATURES, LABEL, RAW_REQUIRED
from compwatch.functions.parsing import utc_date
from compwatch.operators.clustering import cluster_by
from compwatch.session import ensure_utc, new_work_dir
from compwatch.sources import files
from compwatch.sources.tables import DOMAIN_TABLES, read_table, require_columns, table_path

READINGS_COLUMNS = ("reading_id", "unit_id", "timestamp", "pressure", "temperature", "motor_current", "air_intake")


def readings_parquet_write(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write readings as unpartitioned Parquet, replacing earlier output; read back."""
    ensure_utc(spark)
    path = output or new_work_dir(spark, "readings-parquet")
    files.write_parquet(read_table(spark, tables, "readings"), path)
    return spark.read.parquet(path)


READINGS_PARQUET_WRITE_SQL = "SELECT * FROM readings"


def scan_readings(spark: SparkSession, path: str) -> DataFrame:
    """Readings at ``path`` (any Hadoop URI) with the features and label.

    The schema comes from the Parquet footers, so a missing column fails
    before any row is read.
    """
    df = spark.read.parquet(path)
    require_columns(df, (*FEATURES, LABEL), f"readings at {path}")
    return df.select("reading_id", *FEATURES, LABEL)


def readings_scan(spark: SparkSession, tables: str) -> DataFrame:
    """The readings table's features and label, values unchanged."""
    ensure_utc(spark)
    return scan_readings(spark, table_path(tables, "readings"))


READINGS_SCAN_SQL = "SELECT reading_id, pressure, temperature, motor_current, air_intake FROM readings"


def readings_by_day_write(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write readings partitioned by UTC day so day filters prune files; read back.

    Rows are clustered by day before the write so each task writes few day
    folders; Spark splits days above its advisory partition size over several
    tasks. Null times land in the default null-partition folder.
    """
    ensure_utc(spark)
    path = output or new_work_dir(spark, "readings-by-day")
    readings = read_table(spark, tables, "readings").withColumn("day", utc_date("timestamp"))
    files.write_parquet(readings.hint("rebalance", "day"), path, partition_by=["day"])
    return spark.read.parquet(path).select(*READINGS_COLUMNS, F.col("day").cast("date"))


READINGS_BY_DAY_WRITE_SQL = "SELECT *, CAST(timezone('UTC', timestamp) AS DATE) AS day FROM readings"


def readings_clustered_write(spark: SparkSession, tables: str, output: str | None = None,
                             rows_per_file: int = 4_000_000, least_files: int = 32) -> DataFrame:
    """Write readings so that a filter on one compressor and a filter on one day both skip most files.

    Files follow a curve through compressor and time. One row per file: its name, readings, and the
    smallest and largest compressor and time in it, which is what a reader prunes by.
    """
    ensure_utc(spark)
    path = output or new_work_dir(spark, "readings-clustered")
    readings = read_table(spark, tables, "readings")
    count = max(least_files, -(-readings.count() // rows_per_file))
    files.write_parquet(cluster_by(readings, "unit_id", "timestamp", count), path)
    return spark.read.schema(readings.schema).parquet(path).groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.count(F.lit(1)).alias("readings"), F.min("unit_id").alias("min_unit_id"), F.max("unit_id").alias("max_unit_id"),
        F.min("timestamp").alias("min_timestamp"), F.max("timestamp").alias("max_timestamp"))


def publish_readings(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Publish raw readings as CSV and typed readings as Parquet under ``target``.

    ``target`` is any Hadoop filesystem URI prefix (``file://``, ``hdfs://``,
    ``s3a://`` where the connector is installed).  A failed write raises, so
    there is no partial success; the result counts the rows read back.
    """
    ensure_utc(spark)
    base = (target or new_work_dir(spark, "published")).rstrip("/")
    raw = read_table(spark, tables, "raw_readings")
    raw_text = raw.select(*[F.col(c).cast("string").alias(c) for c in raw.columns])
    files.write_csv(raw_text, f"{base}/raw_csv")
    files.write_parquet(read_table(spark, tables, "readings"), f"{base}/readings_parquet")
    raw_back = spark.read.options(**files.CSV_OPTIONS).option("multiLine", "true").csv(f"{base}/raw_csv")
    typed_back = spark.read.parquet(f"{base}/readings_parquet")
    return raw_back.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("raw_csv").alias("dataset"), "rows") \
        .unionByName(typed_back.agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit("readings_parquet").alias("dataset"), "rows"))


PUBLISH_READINGS_SQL = """
SELECT 'raw_csv' AS dataset, CAST(count(*) AS BIGINT) AS rows FROM raw_readings
UNION ALL SELECT 'readings_parquet', CAST(count(*) AS BIGINT) FROM readings
"""


def _type_name(dt) -> str:
    return dt.simpleString()


def schema_report(spark: SparkSession, tables: str) -> DataFrame:
    """Position, name and type of each stored column of raw_readings and readings."""
    ensure_utc(spark)
    rows = []
    for name in ("raw_readings", "readings"):
        for i, f in enumerate(read_table(spark, tables, name).schema.fields, start=1):
            rows.append((name, i, f.name, _type_name(f.dataType)))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


SCHEMA_REPORT_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(row_number() OVER () AS INTEGER) AS position, column_name, "
    "CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' "
    "WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' "
    f"ELSE lower(column_type) END AS data_type FROM (DESCRIBE {t})"
    for t in ("raw_readings", "readings"))


def required_columns_check(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each job's required columns exist; no data rows are read."""
    needs = {"raw_readings": RAW_REQUIRED, "readings": (*FEATURES, LABEL), "score_requests": FEATURES}
    rows = []
    for name, cols in needs.items():
        present = set(read_table(spark, tables, name).schema.fieldNames())
        rows += [(name, c, c in present) for c in cols]
    return spark.createDataFrame(rows, "table_name string, column_name string, present boolean")


REQUIRED_COLUMNS_CHECK_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"EXISTS (SELECT 1 FROM (DESCRIBE {t}) WHERE column_name = '{c}') AS present"
    for t, cols in (("raw_readings", RAW_REQUIRED), ("readings", (*FEATURES, LABEL)), ("score_requests", FEATURES))
    for c in cols)


def _count(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_table(spark, tables, name).agg(F.count(F.lit(1)).alias("rows")) \
        .select(F.lit(name).alias("table_name"), "rows")


def nonempty_check(spark: SparkSession, tables: str) -> DataFrame:
    """Row count of each main input table and whether it has any row."""
    ensure_utc(spark)
    out = None
    for name in ("raw_readings", "readings", "score_requests"):
        c = _count(spark, tables, name)
        out = c if out is None else out.unionByName(c)
    return out.withColumn("ok", F.col("rows") >= 1)


NONEMPTY_CHECK_SQL = """
SELECT 'raw_readings' AS table_name, CAST(count(*) AS BIGINT) AS rows, count(*) >= 1 AS ok FROM raw_readings
UNION ALL SELECT 'readings', count(*), count(*) >= 1 FROM readings
UNION ALL SELECT 'score_requests', count(*), count(*) >= 1 FROM score_requests
"""


def table_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and top-level columns of each domain table."""
    ensure_utc(spark)
    out = None
    for name in DOMAIN_TABLES:
        df = read_table(spark, tables, name)
        c = _count(spark, tables, name).withColumn("columns", F.lit(len(df.columns)).cast("int"))
        out = c if out is None else out.unionByName(c)
    return out


TABLE_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS columns FROM {t}"
    for t in DOMAIN_TABLES)
