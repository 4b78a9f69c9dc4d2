"""Raw-to-typed jobs over ``raw_readings``: normalising, typing, checking,
deduplicating and merging gateway rows.

Every function takes a session and the folder holding the tables; jobs that
write take an output folder, by default a fresh folder under the session's
working root (see :mod:`compwatch.session`).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from compwatch.functions import parsing as P
from compwatch.operators import etl as E
from compwatch.session import ensure_utc, new_work_dir
from compwatch.sources import files
from compwatch.sources.tables import read_table

log = logging.getLogger(__name__)


def _raw(spark: SparkSession, tables: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables, "raw_readings")


def csv_na_normalize(spark: SparkSession, tables: str) -> DataFrame:
    """Raw fields with missing-value tokens turned into nulls, row for row."""
    raw = _raw(spark, tables)
    return raw.select("batch_id", "line_no",
                      *[P.null_if_token(f).alias(f) for f in E.NORMALIZED_FIELDS], "overflow")


_TOKENS_SQL = ("('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
               "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')")

CSV_NA_NORMALIZE_SQL = f"""
SELECT batch_id, line_no,
  CASE WHEN timestamp IN {_TOKENS_SQL} THEN NULL ELSE timestamp END AS timestamp,
  CASE WHEN DV_pressure IN {_TOKENS_SQL} THEN NULL ELSE DV_pressure END AS DV_pressure,
  CASE WHEN Oil_temperature IN {_TOKENS_SQL} THEN NULL ELSE Oil_temperature END AS Oil_temperature,
  CASE WHEN Motor_current IN {_TOKENS_SQL} THEN NULL ELSE Motor_current END AS Motor_current,
  CASE WHEN COMP IN {_TOKENS_SQL} THEN NULL ELSE COMP END AS COMP,
  CASE WHEN unit IN {_TOKENS_SQL} THEN NULL ELSE unit END AS unit,
  overflow
FROM raw_readings
"""


def column_mapping_projection(spark: SparkSession, tables: str) -> DataFrame:
    """The five named raw fields, four renamed, still as text."""
    return E.project_named(_raw(spark, tables))


COLUMN_MAPPING_PROJECTION_SQL = """
SELECT timestamp, DV_pressure AS pressure, Oil_temperature AS temperature,
       Motor_current AS motor_current, COMP AS air_intake
FROM raw_readings
"""


def sensor_cast_lenient(spark: SparkSession, tables: str) -> DataFrame:
    """The three sensor fields as doubles; missing or malformed text is null."""
    return E.lenient_sensor_values(_raw(spark, tables))


def _num_sql(c: str) -> str:
    """DuckDB text of the lenient number rule for column ``c``."""
    return (f"CASE WHEN {c} IS NULL OR {c} IN {_TOKENS_SQL} THEN NULL "
            f"WHEN regexp_matches({c}, '^[ \\t\\n\\x0B\\f\\r]*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?"
            f"[ \\t\\n\\x0B\\f\\r]*$') "
            f"THEN CAST(trim({c}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) "
            f"WHEN regexp_matches({c}, '^[ \\t\\n\\x0B\\f\\r]*-(inf|infinity)[ \\t\\n\\x0B\\f\\r]*$', 'i') "
            f"THEN CAST('-inf' AS DOUBLE) "
            f"WHEN regexp_matches({c}, '^[ \\t\\n\\x0B\\f\\r]*[+]?(inf|infinity)[ \\t\\n\\x0B\\f\\r]*$', 'i') "
            f"THEN CAST('inf' AS DOUBLE) END")


SENSOR_CAST_LENIENT_SQL = f"""
SELECT batch_id, line_no, {_num_sql('DV_pressure')} AS pressure, {_num_sql('Oil_temperature')} AS temperature,
       {_num_sql('Motor_current')} AS motor_current
FROM raw_readings
"""


def _label_sql(c: str) -> str:
    d = _num_sql(c)
    return (f"CASE WHEN ({d}) > -2147483649.0 AND ({d}) < 2147483648.0 "
            f"THEN CAST(trunc({d}) AS INTEGER) END")


def comp_to_label(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct COMP text, the label it becomes, and its row count."""
    return E.comp_label_counts(_raw(spark, tables))


COMP_TO_LABEL_SQL = f"""
SELECT COMP, {_label_sql('COMP')} AS air_intake, CAST(count(*) AS BIGINT) AS rows
FROM raw_readings GROUP BY COMP
"""


def etl_readings(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Type raw rows into readings, write them as Parquet and read them back.

    The input schema is reported to the log, the typed table replaces any
    earlier output, and the row count out equals the row count in.
    """
    raw = _raw(spark, tables)
    log.info("raw_readings schema: %s", raw.schema.simpleString())
    typed = E.type_raw(raw)
    path = output or new_work_dir(spark, "typed-readings")
    files.write_parquet(typed, path)
    return spark.read.parquet(path)


def _time_sql(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"
            f"(\\.[0-9]{{1,6}})?$') THEN "
            f"try_strptime(replace({c}, 'T', ' ') || CASE WHEN length({c}) = 19 THEN '.0' ELSE '' END, "
            f"'%Y-%m-%d %H:%M:%S.%f') END")


_UNIT_SQL = ("CASE WHEN upper(trim(unit, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) <> '' "
             "THEN upper(trim(unit, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) END")

TYPED_RAW_SQL = f"""
SELECT batch_id, line_no, {_UNIT_SQL} AS unit,
       timezone('UTC', {_time_sql("CASE WHEN timestamp IN " + _TOKENS_SQL + " THEN NULL ELSE timestamp END")}) AS timestamp,
       {_num_sql('DV_pressure')} AS pressure, {_num_sql('Oil_temperature')} AS temperature,
       {_num_sql('Motor_current')} AS motor_current, {_label_sql('COMP')} AS air_intake
FROM raw_readings
"""

ETL_READINGS_SQL = TYPED_RAW_SQL


def malformed_value_report(spark: SparkSession, tables: str) -> DataFrame:
    """Raw values a strict cast would reject, per field, with row counts."""
    return E.malformed_values(_raw(spark, tables))


def _invalid_sql(c: str, label: bool = False) -> str:
    ws = "[ \\t\\n\\x0B\\f\\r]*"
    valid = (f"(regexp_matches({c}, '^{ws}[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?{ws}$') "
             f"OR regexp_matches({c}, '^{ws}[+-]?(inf|infinity){ws}$', 'i'))")
    bad = f"({c} IS NOT NULL AND {c} NOT IN {_TOKENS_SQL} AND NOT {valid})"
    if label:
        bad = f"({bad} OR ({c} IS NOT NULL AND {c} NOT IN {_TOKENS_SQL} AND {valid} AND ({_label_sql(c)}) IS NULL))"
    return bad


MALFORMED_VALUE_REPORT_SQL = "\nUNION ALL ".join(
    f"SELECT '{f}' AS field_name, {f} AS value, CAST(count(*) AS BIGINT) AS rows FROM raw_readings "
    f"WHERE {_invalid_sql(f, f == 'COMP')} GROUP BY {f}"
    for f in ("DV_pressure", "Oil_temperature", "Motor_current", "COMP"))


def quarantine_bad_rows(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Load good raw rows as typed readings and set bad ones aside with reasons.

    Good rows go to ``<output>/good`` as typed Parquet and bad rows to
    ``<output>/quarantine`` with every raw field plus ``reasons``; both come
    from one tagging projection, so good plus quarantined equals the input.
    The result is the quarantine read back.
    """
    raw = _raw(spark, tables)
    good, bad = E.split_quarantine(raw)
    base = output or new_work_dir(spark, "quarantine")
    files.write_parquet(good, f"{base}/good")
    files.write_parquet(bad, f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine").select("batch_id", "line_no", "reasons")


QUARANTINE_BAD_ROWS_SQL = f"""
WITH t AS (SELECT batch_id, line_no, unit, overflow, Motor_current, COMP,
                  {_time_sql("CASE WHEN timestamp IN " + _TOKENS_SQL + " THEN NULL ELSE timestamp END")} AS ts,
                  {_label_sql('COMP')} AS y,
                  {_invalid_sql('DV_pressure')} OR {_invalid_sql('Oil_temperature')} OR {_invalid_sql('Motor_current')}
                    OR {_invalid_sql('COMP', True)} AS malformed
           FROM raw_readings),
r AS (SELECT batch_id, line_no, list_sort(list_filter([
        CASE WHEN ts IS NULL THEN 'bad_timestamp' END,
        CASE WHEN malformed THEN 'malformed_value' END,
        CASE WHEN y IS NOT NULL AND y NOT IN (0, 1) THEN 'non_binary_label' END,
        CASE WHEN overflow IS NOT NULL THEN 'long_line' END,
        CASE WHEN Motor_current IS NULL OR COMP IS NULL THEN 'short_line' END,
        CASE WHEN unit IS NULL OR trim(unit, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = ''
             THEN 'missing_unit' END], lambda x: x IS NOT NULL)) AS reasons
      FROM t)
SELECT batch_id, line_no, reasons FROM r WHERE len(reasons) > 0
"""


def _typed_with_delivery(spark: SparkSession, tables: str) -> DataFrame:
    raw = _raw(spark, tables)
    return E.type_raw(raw, keep=("batch_id", "line_no", "arrived_at"))


def raw_readings_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """One row per distinct typed reading, from its earliest delivery.

    Grouping on the six typed values (nulls equal, NaN equal) with a
    ``min`` over (arrived_at, batch_id, line_no) is a partial aggregation, so
    a reading delivered very many times is reduced on the map side before
    the shuffle.
    """
    typed = _typed_with_delivery(spark, tables)
    first = typed.groupBy(*E.TYPED_COLUMNS).agg(
        F.min(F.struct("arrived_at", "batch_id", "line_no")).alias("d"))
    return first.select("d.batch_id", "d.line_no", "d.arrived_at", *E.TYPED_COLUMNS)


RAW_READINGS_DEDUP_SQL = TYPED_RAW_SQL.replace(
    "SELECT batch_id, line_no, ", "WITH t AS (SELECT batch_id, line_no, arrived_at, ").replace(
    "FROM raw_readings\n", "FROM raw_readings)\n") + """
SELECT batch_id, line_no, arrived_at, unit, timestamp, pressure, temperature, motor_current, air_intake FROM (
  SELECT *, row_number() OVER (PARTITION BY unit, timestamp, pressure, temperature, motor_current, air_intake
                               ORDER BY arrived_at, batch_id, line_no) AS rn FROM t) WHERE rn = 1
"""


def late_reading_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per delivered file: rows, timed rows, readings over an hour late, worst delay."""
    typed = _raw(spark, tables).select(
        "batch_id", "file_name", "arrived_at", P.parse_reading_time("timestamp").alias("ts"))
    delay = F.unix_micros("arrived_at") - F.unix_micros("ts")
    second = F.lit(1_000_000)
    whole_seconds = ((delay - F.pmod(delay, second)) / second).cast("bigint")
    return typed.groupBy("batch_id").agg(
        F.first("file_name").alias("file_name"),
        F.count(F.lit(1)).alias("rows"),
        F.count("ts").alias("timed_rows"),
        F.count(F.when(delay > F.lit(3_600_000_000), 1)).alias("late_rows"),
        F.max(whole_seconds).alias("max_delay_s"),
    )


LATE_READING_REPORT_SQL = f"""
WITH t AS (SELECT batch_id, file_name, arrived_at,
                  timezone('UTC', {_time_sql("CASE WHEN timestamp IN " + _TOKENS_SQL + " THEN NULL ELSE timestamp END")})
                    AS ts
           FROM raw_readings)
SELECT batch_id, any_value(file_name) AS file_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(ts) AS BIGINT) AS timed_rows,
       CAST(count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(ts) > 3600000000) AS BIGINT) AS late_rows,
       CAST(max(floor((epoch_us(arrived_at) - epoch_us(ts)) / 1000000)) AS BIGINT) AS max_delay_s
FROM t GROUP BY batch_id
"""


def unit_resolution(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct raw unit text, its normalised code and registered unit_id."""
    raw = _raw(spark, tables)
    units = read_table(spark, tables, "units").select("unit_code", "unit_id")
    texts = raw.groupBy(F.col("unit").alias("unit_text")).agg(F.count(F.lit(1)).alias("rows"))
    texts = texts.withColumn("unit_code", P.normalize_unit("unit_text"))
    joined = texts.join(units, "unit_code", "left")
    return joined.select("unit_text", "unit_code", "unit_id", "rows")


UNIT_RESOLUTION_SQL = f"""
SELECT t.unit_text, t.unit_code, u.unit_id, t.rows
FROM (SELECT unit AS unit_text, {_UNIT_SQL} AS unit_code, CAST(count(*) AS BIGINT) AS rows
      FROM raw_readings GROUP BY unit) t
LEFT JOIN units u ON u.unit_code = t.unit_code
"""


def distinct_units_per_day_approx(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Rows and an approximate count of distinct compressors per UTC day."""
    typed = E.type_raw(_raw(spark, tables)).filter(F.col("timestamp").isNotNull())
    per_day = typed.groupBy(P.utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("unit", rsd).alias("units_approx"),
    )
    return per_day.select("day", "rows", F.least("units_approx", "rows").cast("bigint").alias("units_approx"))


def normalized_csv_write(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write token-normalised raw rows as headered CSV and read them back."""
    normalized = csv_na_normalize(spark, tables).drop("overflow")
    path = output or new_work_dir(spark, "normalized-csv")
    files.write_csv(normalized, path)
    return files.read_csv(spark, path, files.NORMALIZED_CSV_SCHEMA)


NORMALIZED_CSV_WRITE_SQL = CSV_NA_NORMALIZE_SQL.replace("  overflow\n", "").replace(
    "ELSE unit END AS unit,", "ELSE unit END AS unit")


_SOURCE_SQL = TYPED_RAW_SQL.replace(
    "SELECT batch_id, line_no, ", "WITH t AS (SELECT batch_id, line_no, arrived_at, ").replace(
    "FROM raw_readings\n", "FROM raw_readings),\n") + """src AS (
  SELECT u.unit_id, t.* FROM t JOIN units u ON u.unit_code = t.unit WHERE t.timestamp IS NOT NULL)
"""

READINGS_UPSERT_SQL = _SOURCE_SQL + """
, latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY unit_id, timestamp
                                                         ORDER BY arrived_at DESC, batch_id DESC, line_no DESC) AS rn
                            FROM src) WHERE rn = 1),
repl AS (SELECT l.unit_id, l.timestamp, min(r.reading_id) AS reading_id
         FROM latest l JOIN readings r ON r.unit_id = l.unit_id AND r.timestamp = l.timestamp GROUP BY 1, 2)
SELECT reading_id, unit_id, timestamp, pressure, temperature, motor_current, air_intake, 'target' AS origin
FROM readings r WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.unit_id = r.unit_id AND l.timestamp = r.timestamp)
UNION ALL
SELECT p.reading_id, l.unit_id, l.timestamp, l.pressure, l.temperature, l.motor_current, l.air_intake, 'source'
FROM latest l LEFT JOIN repl p ON p.unit_id = l.unit_id AND p.timestamp = l.timestamp
"""

LATEST_STATE_SQL = _SOURCE_SQL + """
SELECT unit_id, timestamp, pressure, temperature, motor_current, air_intake, batch_id, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY unit_id
                               ORDER BY timestamp DESC, arrived_at DESC, batch_id DESC, line_no DESC) AS rn
  FROM src) WHERE rn = 1
"""


def readings_upsert(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Merge newly landed raw readings into the readings table.

    Source rows are typed raw rows whose unit is registered and whose time
    is known; per (unit_id, timestamp) the latest delivery wins.  Target rows
    with a source key are replaced by the source row, which keeps the
    smallest replaced reading_id.  The winning source rows are written first,
    so the raw table is read and typed once.  The merged table is written as a new
    version folder, so a failed run leaves the previous version in place and
    a rerun gives the same table.
    """
    raw = _raw(spark, tables)
    units = read_table(spark, tables, "units").select("unit_code", "unit_id")
    typed = E.type_raw(raw, keep=("batch_id", "line_no", "arrived_at"))
    source = typed.filter(F.col("timestamp").isNotNull()).join(
        units, typed["unit"] == units["unit_code"], "inner")
    latest = source.groupBy("unit_id", "timestamp").agg(
        F.max(F.struct("arrived_at", "batch_id", "line_no", "pressure", "temperature",
                       "motor_current", "air_intake")).alias("s"))
    winners = new_work_dir(spark, "upsert-source")
    latest.select("unit_id", "timestamp", "s.pressure", "s.temperature", "s.motor_current", "s.air_intake") \
        .write.parquet(winners)
    latest = spark.read.parquet(winners)
    target = read_table(spark, tables, "readings")
    keys = latest.select("unit_id", "timestamp")
    kept = target.join(keys, ["unit_id", "timestamp"], "left_anti").withColumn("origin", F.lit("target"))
    replaced = target.join(keys, ["unit_id", "timestamp"], "left_semi") \
        .groupBy("unit_id", "timestamp").agg(F.min("reading_id").alias("reading_id"))
    new_rows = latest.join(replaced, ["unit_id", "timestamp"], "left").withColumn("origin", F.lit("source"))
    cols = ["reading_id", "unit_id", "timestamp", "pressure", "temperature", "motor_current", "air_intake",
            "origin"]
    merged = kept.select(*cols).unionByName(new_rows.select(*cols))
    base = output or new_work_dir(spark, "readings-merged")
    path = files.write_new_version(merged, base)
    return spark.read.parquet(path)
