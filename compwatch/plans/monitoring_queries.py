"""Monitoring, reporting and feature-engineering jobs over typed readings,
alert logs and the unit registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from compwatch.functions.parsing import clean_double, utc_date
from compwatch.operators import alert_log as L
from compwatch.operators import timeseries as TS
from compwatch.operators.log_index import search, write_indexed
from compwatch.plans.scoring_queries import DEFAULT_MODEL, SCORE_FROM_NODE_TABLE_SQL, scored_readings
from compwatch.session import ensure_utc, new_work_dir
from compwatch.sources.tables import read_table


def _readings(spark: SparkSession, tables: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables, "readings")


# --- alert logs ---------------------------------------------------------------------------

def alert_log_table(spark: SparkSession, tables: str) -> DataFrame:
    """Alert log lines parsed into time, message and probability."""
    ensure_utc(spark)
    lines = read_table(spark, tables, "alert_lines")
    return L.parse_lines(lines).select("log_file", "line_no", "alert_ts", "message", "probability")


_PARSED_LOG = r"""
WITH s AS (SELECT log_file, line_no, regexp_replace(line, '[ \t\r]+$', '') AS s FROM alert_lines),
p AS (
  SELECT log_file, line_no,
    CASE WHEN regexp_matches(s, '^\[.{19}\] ', 's') AND regexp_matches(substr(s, 2, 19),
              '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
         THEN timezone('UTC', try_strptime(substr(s, 2, 19), '%Y-%m-%d %H:%M:%S')) END AS alert_ts,
    CASE WHEN regexp_matches(s, '^\[.{19}\] ', 's') THEN substr(s, 23) ELSE s END AS message
  FROM s WHERE s <> ''),
t AS (
  SELECT *, CASE WHEN regexp_matches(message, 'Probability: [0-9]+(\.[0-9]+)?$')
                 THEN CAST(regexp_extract(message, 'Probability: ([0-9]+(\.[0-9]+)?)$', 1) AS DOUBLE) END
              AS probability
  FROM p)
"""

ALERT_LOG_TABLE_SQL = _PARSED_LOG + "SELECT log_file, line_no, alert_ts, message, probability FROM t"


def alert_message_search(spark: SparkSession, tables: str, text: str = "Test alert message") -> DataFrame:
    """Parsed alert log entries whose message contains ``text`` (case-sensitive)."""
    parsed = alert_log_table(spark, tables)
    return parsed.filter(F.col("message").contains(text)).select("log_file", "line_no", "message")


ALERT_MESSAGE_SEARCH_SQL = _PARSED_LOG + \
    "SELECT log_file, line_no, message FROM t WHERE contains(message, 'Test alert message')"


def indexed_message_search(spark: SparkSession, tables: str, text: str = "Test alert message",
                           folder: str | None = None) -> DataFrame:
    """The entries of ``alert_message_search``, found through an index that is written first.

    Entries are stored by log file, so texts that only some logs hold are found without reading the others.
    """
    folder = folder or new_work_dir(spark, "alert-index")
    entries = alert_log_table(spark, tables).select("log_file", "line_no", "message")
    write_indexed(entries.repartitionByRange("log_file", "line_no"), folder)
    return search(spark, folder, text)


def alert_log_daily_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Daily alert counts and probability statistics from the parsed logs."""
    parsed = alert_log_table(spark, tables).filter(F.col("alert_ts").isNotNull())
    return parsed.groupBy(utc_date("alert_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count("probability").alias("with_probability"),
        F.avg("probability").alias("mean_probability"),
        F.max("probability").alias("max_probability"),
    )


ALERT_LOG_DAILY_COUNTS_SQL = _PARSED_LOG + """
SELECT CAST(timezone('UTC', alert_ts) AS DATE) AS day, CAST(count(*) AS BIGINT) AS alerts,
       CAST(count(probability) AS BIGINT) AS with_probability, avg(probability) AS mean_probability,
       max(probability) AS max_probability
FROM t WHERE alert_ts IS NOT NULL GROUP BY 1
"""


# --- scored readings ------------------------------------------------------------------------

def daily_alert_rate(spark: SparkSession, tables: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Readings, alerts and alert rate per compressor and UTC day."""
    scored = scored_readings(spark, tables, model_id, keep=["unit_id", "timestamp"]) \
        .filter(F.col("timestamp").isNotNull())
    agg = scored.groupBy("unit_id", utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("prediction") == 1, 1)).alias("alerts"))
    return agg.withColumn("alert_rate", F.col("alerts") / F.col("readings"))


_SCORED = SCORE_FROM_NODE_TABLE_SQL.replace(
    "SELECT reading_id, margin, 1 / (1 + exp(-margin)) AS probability,",
    ", s AS (SELECT reading_id, margin, 1 / (1 + exp(-margin)) AS probability,").replace(
    "AS INTEGER) AS prediction\nFROM margins\n",
    "AS INTEGER) AS prediction\nFROM margins),\n"
    "sc AS (SELECT s.probability, s.prediction, r.* FROM s JOIN readings r USING (reading_id))\n")

DAILY_ALERT_RATE_SQL = _SCORED + """
SELECT unit_id, CAST(timezone('UTC', timestamp) AS DATE) AS day, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE prediction = 1) AS BIGINT) AS alerts,
       count(*) FILTER (WHERE prediction = 1) / count(*) AS alert_rate
FROM sc WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""


def _positives(spark: SparkSession, tables: str, model_id: int) -> DataFrame:
    scored = scored_readings(spark, tables, model_id, keep=["reading_id", "unit_id", "timestamp"])
    return TS.timed(scored).filter(F.col("prediction") == 1) \
        .select("reading_id", "unit_id", "timestamp", "probability")


def alert_episodes(spark: SparkSession, tables: str, model_id: int = DEFAULT_MODEL,
                   gap_minutes: int = 10) -> DataFrame:
    """Each compressor's positive readings grouped into episodes split by quiet gaps."""
    return TS.episodes(_positives(spark, tables, model_id), gap_minutes * 60) \
        .select("unit_id", "start_ts", "end_ts", "alerts", "max_probability")


ALERT_EPISODES_SQL = _SCORED + """
, pos AS (SELECT reading_id, unit_id, timestamp, probability FROM sc
          WHERE unit_id IS NOT NULL AND timestamp IS NOT NULL AND prediction = 1),
m AS (SELECT *, CASE WHEN lag(timestamp) OVER w IS NULL
                       OR timestamp - lag(timestamp) OVER w > INTERVAL 10 MINUTE THEN 1 ELSE 0 END AS nw
      FROM pos WINDOW w AS (PARTITION BY unit_id ORDER BY timestamp, reading_id)),
e AS (SELECT *, sum(nw) OVER (PARTITION BY unit_id ORDER BY timestamp, reading_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep FROM m)
SELECT unit_id, min(timestamp) AS start_ts, max(timestamp) AS end_ts, CAST(count(*) AS BIGINT) AS alerts,
       max(probability) AS max_probability
FROM e GROUP BY unit_id, ep
"""


def alert_cooldown(spark: SparkSession, tables: str, model_id: int = DEFAULT_MODEL,
                   minutes: int = 5) -> DataFrame:
    """At most one alert per compressor per cooldown period."""
    return TS.cooldown(_positives(spark, tables, model_id), minutes)


ALERT_COOLDOWN_SQL = _SCORED + """
, pos AS (SELECT reading_id, unit_id, timestamp, probability FROM sc
          WHERE unit_id IS NOT NULL AND timestamp IS NOT NULL AND prediction = 1),
emitted AS (
  SELECT unit_id, reading_id, timestamp, probability FROM (
    SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY timestamp, reading_id) AS rn FROM pos) WHERE rn = 1
  UNION ALL
  SELECT nx.unit_id, nx.reading_id, nx.timestamp, nx.probability
  FROM emitted e, LATERAL (SELECT * FROM pos p WHERE p.unit_id = e.unit_id
                           AND p.timestamp >= e.timestamp + INTERVAL 5 MINUTE
                           ORDER BY p.timestamp, p.reading_id LIMIT 1) nx
)
SELECT unit_id, reading_id, timestamp, probability FROM emitted
"""


def unit_fleet_summary(spark: SparkSession, tables: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Readings and alert rate by site and compressor kind."""
    scored = scored_readings(spark, tables, model_id, keep=["unit_id"])
    units = read_table(spark, tables, "units").select("unit_id", "site", "kind")
    joined = scored.join(units, "unit_id", "left")
    agg = joined.groupBy("site", "kind").agg(
        F.countDistinct("unit_id").alias("units"),
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("prediction") == 1, 1)).alias("alerts"))
    return agg.withColumn("alert_rate", F.col("alerts") / F.col("readings"))


UNIT_FLEET_SUMMARY_SQL = _SCORED + """
SELECT u.site, u.kind, CAST(count(DISTINCT sc.unit_id) AS BIGINT) AS units, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE prediction = 1) AS BIGINT) AS alerts,
       count(*) FILTER (WHERE prediction = 1) / count(*) AS alert_rate
FROM sc LEFT JOIN units u ON u.unit_id = sc.unit_id GROUP BY 1, 2
"""


# --- readings and registry ---------------------------------------------------------------------

def retired_unit_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Readings reported for a compressor after its retirement."""
    readings = _readings(spark, tables)
    retired = read_table(spark, tables, "units").filter(F.col("retired_at").isNotNull()).select("unit_id", "retired_at")
    joined = readings.join(retired, "unit_id")
    return joined.filter(F.col("timestamp") > F.col("retired_at")) \
        .select("reading_id", "unit_id", "timestamp", "retired_at")


RETIRED_UNIT_READINGS_SQL = """
SELECT r.reading_id, r.unit_id, r.timestamp, u.retired_at
FROM readings r JOIN units u ON u.unit_id = r.unit_id
WHERE u.retired_at IS NOT NULL AND r.timestamp > u.retired_at
"""


def label_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Label balance per compressor, with unusable labels counted apart."""
    y = F.col("air_intake")
    return _readings(spark, tables).groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(y == 0, 1)).alias("label_0"),
        F.count(F.when(y == 1, 1)).alias("label_1"),
        F.count(F.when(y.isNull(), 1)).alias("label_null"),
        F.count(F.when(~y.isin(0, 1), 1)).alias("label_other"),
    )


LABEL_DISTRIBUTION_SQL = """
SELECT unit_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE air_intake = 0) AS BIGINT) AS label_0,
       CAST(count(*) FILTER (WHERE air_intake = 1) AS BIGINT) AS label_1,
       CAST(count(*) FILTER (WHERE air_intake IS NULL) AS BIGINT) AS label_null,
       CAST(count(*) FILTER (WHERE air_intake NOT IN (0, 1)) AS BIGINT) AS label_other
FROM readings GROUP BY unit_id
"""


def latest_reading_per_unit(spark: SparkSession, tables: str) -> DataFrame:
    """Each compressor's most recent reading."""
    return TS.latest_per_unit(_readings(spark, tables))


LATEST_READING_PER_UNIT_SQL = """
SELECT unit_id, reading_id, timestamp, pressure, temperature, motor_current, air_intake FROM (
  SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY timestamp DESC, reading_id DESC) AS rn
  FROM readings WHERE unit_id IS NOT NULL AND timestamp IS NOT NULL) WHERE rn = 1
"""


def sampling_gaps(spark: SparkSession, tables: str, seconds: float = 60.0) -> DataFrame:
    """Gaps longer than ``seconds`` between consecutive readings of a compressor."""
    return TS.gaps(_readings(spark, tables), seconds)


SAMPLING_GAPS_SQL = """
WITH t AS (SELECT DISTINCT unit_id, timestamp FROM readings WHERE unit_id IS NOT NULL AND timestamp IS NOT NULL),
p AS (SELECT unit_id, timestamp AS gap_start, lead(timestamp) OVER (PARTITION BY unit_id ORDER BY timestamp) AS gap_end
      FROM t)
SELECT unit_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM p WHERE gap_end IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 > 60
"""


def compressor_cycles(spark: SparkSession, tables: str) -> DataFrame:
    """Air-intake cycle starts per compressor and UTC day."""
    return TS.cycles(_readings(spark, tables))


COMPRESSOR_CYCLES_SQL = """
WITH r AS (SELECT unit_id, timestamp, air_intake,
                  lag(air_intake) OVER (PARTITION BY unit_id ORDER BY timestamp, reading_id) AS prev
           FROM readings WHERE unit_id IS NOT NULL AND timestamp IS NOT NULL AND air_intake IN (0, 1))
SELECT unit_id, CAST(timezone('UTC', timestamp) AS DATE) AS day, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE air_intake = 1 AND prev = 0) AS BIGINT) AS starts
FROM r GROUP BY 1, 2
"""


def duty_cycle(spark: SparkSession, tables: str) -> DataFrame:
    """Share of readings with air intake per compressor and UTC day."""
    return TS.duty(_readings(spark, tables))


DUTY_CYCLE_SQL = """
SELECT unit_id, CAST(timezone('UTC', timestamp) AS DATE) AS day, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE air_intake = 1) AS BIGINT) AS intake_readings,
       count(*) FILTER (WHERE air_intake = 1) / count(*) AS intake_share
FROM readings WHERE unit_id IS NOT NULL AND timestamp IS NOT NULL AND air_intake IN (0, 1) GROUP BY 1, 2
"""


def hourly_sensor_trends(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly sensor means and maximum temperature per compressor."""
    return TS.hourly_stats(_readings(spark, tables))


HOURLY_SENSOR_TRENDS_SQL = """
SELECT unit_id, time_bucket(INTERVAL 1 HOUR, timestamp) AS window_start, CAST(count(*) AS BIGINT) AS readings,
       avg(pressure) FILTER (WHERE NOT isnan(pressure)) AS avg_pressure,
       avg(temperature) FILTER (WHERE NOT isnan(temperature)) AS avg_temperature,
       avg(motor_current) FILTER (WHERE NOT isnan(motor_current)) AS avg_motor_current,
       max(temperature) FILTER (WHERE NOT isnan(temperature)) AS max_temperature
FROM readings WHERE unit_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2
"""


def sliding_sensor_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Sliding 15-minute sensor means per compressor, every 5 minutes."""
    return TS.sliding_stats(_readings(spark, tables))


SLIDING_SENSOR_WINDOWS_SQL = """
WITH r AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, timestamp) AS b FROM readings
           WHERE unit_id IS NOT NULL AND timestamp IS NOT NULL),
x AS (SELECT r.*, b - k * INTERVAL 5 MINUTE AS window_start FROM r, range(0, 3) t(k))
SELECT unit_id, window_start, CAST(count(*) AS BIGINT) AS readings,
       avg(temperature) FILTER (WHERE NOT isnan(temperature)) AS avg_temperature,
       avg(motor_current) FILTER (WHERE NOT isnan(motor_current)) AS avg_motor_current
FROM x GROUP BY 1, 2
"""


def rolling_features(spark: SparkSession, tables: str) -> DataFrame:
    """Lag, 6-row mean and change features per compressor."""
    return TS.rolling(_readings(spark, tables))


ROLLING_FEATURES_SQL = """
WITH r AS (SELECT reading_id, unit_id, timestamp,
                  CASE WHEN NOT isnan(temperature) THEN temperature END AS t,
                  CASE WHEN NOT isnan(motor_current) THEN motor_current END AS c
           FROM readings WHERE unit_id IS NOT NULL AND timestamp IS NOT NULL)
SELECT reading_id, unit_id, timestamp, lag(t) OVER w AS prev_temperature,
       avg(t) OVER (w ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS temp_mean_6,
       c - lag(c) OVER w AS motor_current_delta
FROM r WINDOW w AS (PARTITION BY unit_id ORDER BY timestamp, reading_id)
"""


def temperature_zscore_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Temperatures more than 4 deviations from the previous 60 readings' mean."""
    return TS.zscore_anomalies(_readings(spark, tables))


TEMPERATURE_ZSCORE_ANOMALIES_SQL = """
WITH r AS (SELECT reading_id, unit_id, timestamp, CASE WHEN NOT isnan(temperature) THEN temperature END AS temperature
           FROM readings WHERE unit_id IS NOT NULL AND timestamp IS NOT NULL),
s AS (SELECT *, count(temperature) OVER w AS n, avg(temperature) OVER w AS m, stddev_pop(temperature) OVER w AS sd
      FROM r WINDOW w AS (PARTITION BY unit_id ORDER BY timestamp, reading_id ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING))
SELECT reading_id, unit_id, timestamp, temperature, (temperature - m) / sd AS z
FROM s WHERE temperature IS NOT NULL AND n >= 30 AND sd > 0 AND abs((temperature - m) / sd) > 4
"""


def sensor_range_violations(spark: SparkSession, tables: str,
                            ranges: tuple[tuple[str, float, float], ...] = (
                                ("pressure", -0.1, 12.0), ("temperature", 0.0, 80.0),
                                ("motor_current", 0.0, 12.0))) -> DataFrame:
    """(reading, column) pairs whose value is outside its plausible range."""
    readings = _readings(spark, tables)
    cells = F.array(*[
        F.when(~F.isnan(c) & ((F.col(c) < lo) | (F.col(c) > hi)),
               F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c, lo, hi in ranges
    ])
    out = readings.select("reading_id", F.explode(cells).alias("v")).filter(F.col("v").isNotNull())
    return out.select("reading_id", "v.column_name", "v.value")


SENSOR_RANGE_VIOLATIONS_SQL = """
SELECT reading_id, 'pressure' AS column_name, pressure AS value FROM readings
  WHERE NOT isnan(pressure) AND (pressure < -0.1 OR pressure > 12)
UNION ALL SELECT reading_id, 'temperature', temperature FROM readings
  WHERE NOT isnan(temperature) AND (temperature < 0 OR temperature > 80)
UNION ALL SELECT reading_id, 'motor_current', motor_current FROM readings
  WHERE NOT isnan(motor_current) AND (motor_current < 0 OR motor_current > 12)
"""


def missing_value_report(spark: SparkSession, tables: str) -> DataFrame:
    """Null and NaN counts for every column of readings but reading_id."""
    readings = _readings(spark, tables)
    cols = [f for f in readings.schema.fields if f.name != "reading_id"]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in cols:
        aggs.append(F.count(F.when(F.col(f.name).isNull(), 1)).alias(f"n_{f.name}"))
        nan = F.count(F.when(F.isnan(f.name), 1)) if f.dataType.typeName() in ("double", "float") else F.lit(0)
        aggs.append(nan.cast("bigint").alias(f"x_{f.name}"))
    agg = readings.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col("rows").alias("rows"),
                              F.col(f"n_{f.name}").alias("nulls"), F.col(f"x_{f.name}").alias("nans"))
                     for f in cols])
    return agg.select(F.explode(rows).alias("r")).select("r.*")


MISSING_VALUE_REPORT_SQL = """
SELECT 'unit_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(unit_id) AS BIGINT) AS nulls,
       CAST(0 AS BIGINT) AS nans FROM readings
UNION ALL SELECT 'timestamp', count(*), count(*) - count(timestamp), 0 FROM readings
UNION ALL SELECT 'pressure', count(*), count(*) - count(pressure), count(*) FILTER (WHERE isnan(pressure)) FROM readings
UNION ALL SELECT 'temperature', count(*), count(*) - count(temperature), count(*) FILTER (WHERE isnan(temperature))
  FROM readings
UNION ALL SELECT 'motor_current', count(*), count(*) - count(motor_current),
  count(*) FILTER (WHERE isnan(motor_current)) FROM readings
UNION ALL SELECT 'air_intake', count(*), count(*) - count(air_intake), 0 FROM readings
"""


QUANTILE_STEPS = 200


def sensor_quantiles_approx(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of oil temperature per compressor.

    One mergeable sketch per unit answers all multiples of half a percent, so
    the work is one partial aggregation and a busy unit never sits in one
    task.  Of these answers each percentile takes the one that lies in the
    middle of its nearest rank: for small units that is exactly this rank, for
    large ones the percentile itself, within about n / accuracy ranks.
    """
    steps = [i / QUANTILE_STEPS for i in range(1, QUANTILE_STEPS + 1)]
    rows = _readings(spark, tables).select("unit_id", clean_double("temperature").alias("t")) \
        .filter(F.col("unit_id").isNotNull() & F.col("t").isNotNull())
    units = rows.groupBy("unit_id").agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("t", steps, accuracy).alias("q"))

    def at(phi: float) -> Column:
        rank = F.greatest(F.lit(1), F.round(F.col("n") * phi))
        return F.element_at("q", F.round((rank - 0.5) / F.col("n") * QUANTILE_STEPS).cast("int"))

    return units.select("unit_id", "n", at(0.05).alias("q05"), at(0.5).alias("q50"), at(0.95).alias("q95"))


def median_imputation_values(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and missing counts of each feature over training rows."""
    rows = _readings(spark, tables).filter(F.col("air_intake").isin(0, 1))
    feats = ("pressure", "temperature", "motor_current")
    aggs = []
    for f in feats:
        v = clean_double(f)
        aggs += [F.count(v).alias(f"k_{f}"), F.count(F.lit(1)).alias(f"n_{f}"),
                 F.percentile_approx(v, 0.5, accuracy).alias(f"m_{f}")]
    agg = rows.agg(*aggs)
    out = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"k_{f}").alias("non_missing"),
                             (F.col(f"n_{f}") - F.col(f"k_{f}")).alias("missing"),
                             F.col(f"m_{f}").alias("median")) for f in feats])
    return agg.select(F.explode(out).alias("r")).select("r.*")


# --- fleet health -----------------------------------------------------------------------------

def feature_drift_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Daily sensor statistics per site against the whole-table baseline.

    One row per (UTC day, site, feature): readings with a value, mean,
    population standard deviation, minimum, maximum, and ``shift_sd``, the
    day's mean minus the baseline mean in baseline standard deviations
    (null when the baseline does not vary).  The baseline is every reading's
    value, so the report shows which site and sensor moved away from normal
    before model accuracy drops.  Values that are null or NaN are missing;
    readings of unregistered units fall under a null site.
    """
    readings = _readings(spark, tables).filter(F.col("timestamp").isNotNull())
    units = read_table(spark, tables, "units").select("unit_id", "site")
    feats = ("pressure", "temperature", "motor_current")
    cells = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), clean_double(f).alias("v")) for f in feats]))
    long = readings.join(units, "unit_id", "left").select(
        utc_date("timestamp").alias("day"), "site", cells.alias("c")) \
        .select("day", "site", "c.feature", "c.v").filter(F.col("v").isNotNull())
    baseline = long.groupBy("feature").agg(F.avg("v").alias("base_mean"), F.stddev_pop("v").alias("base_sd"))
    daily = long.groupBy("day", "site", "feature").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("v").alias("mean"), F.stddev_pop("v").alias("sd"),
        F.min("v").alias("min_value"), F.max("v").alias("max_value"))
    # Three baseline rows, one per feature.
    joined = daily.join(F.broadcast(baseline), "feature")
    shift = F.when(F.col("base_sd") > 0, (F.col("mean") - F.col("base_mean")) / F.col("base_sd"))
    return joined.select("day", "site", "feature", "readings", "mean", "sd", "min_value", "max_value",
                         shift.alias("shift_sd"))


FEATURE_DRIFT_DAILY_SQL = """
WITH r AS (SELECT CAST(timezone('UTC', r.timestamp) AS DATE) AS day, u.site, r.pressure, r.temperature,
                  r.motor_current
           FROM readings r LEFT JOIN units u ON u.unit_id = r.unit_id WHERE r.timestamp IS NOT NULL),
l AS (SELECT day, site, 'pressure' AS feature, pressure AS v FROM r
      UNION ALL SELECT day, site, 'temperature', temperature FROM r
      UNION ALL SELECT day, site, 'motor_current', motor_current FROM r),
c AS (SELECT * FROM l WHERE v IS NOT NULL AND NOT isnan(v)),
b AS (SELECT feature, avg(v) AS base_mean, stddev_pop(v) AS base_sd FROM c GROUP BY feature),
d AS (SELECT day, site, feature, CAST(count(*) AS BIGINT) AS readings, avg(v) AS mean, stddev_pop(v) AS sd,
             min(v) AS min_value, max(v) AS max_value FROM c GROUP BY day, site, feature)
SELECT d.day, d.site, d.feature, d.readings, d.mean, d.sd, d.min_value, d.max_value,
       CASE WHEN b.base_sd > 0 THEN (d.mean - b.base_mean) / b.base_sd END AS shift_sd
FROM d JOIN b USING (feature)
"""


def unit_health_daily(spark: SparkSession, tables: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """One row per compressor and UTC day for the maintenance dashboard.

    Combines the day's readings, alerts and alert rate under a stored model,
    the share of time taking in air, sampling gaps over a minute (counted on
    the day the gap ends) and oil-temperature anomalies (|z| > 4 against the
    previous 60 readings).  Every part is an aggregate keyed by (unit, day),
    so the parts meet in equi-joins on that key.
    """
    scored = TS.timed(scored_readings(spark, tables, model_id,
                                      keep=["reading_id", "unit_id", "timestamp", "air_intake"]))
    base = scored.groupBy("unit_id", utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("prediction") == 1, 1)).alias("alerts"),
        F.avg(F.when(F.col("air_intake").isin(0, 1), F.col("air_intake").cast("double"))).alias("intake_share"),
    ).withColumn("alert_rate", F.col("alerts") / F.col("readings"))
    readings = _readings(spark, tables)
    gaps = TS.gaps(readings).groupBy("unit_id", utc_date("gap_end").alias("day")) \
        .agg(F.count(F.lit(1)).alias("gaps"))
    anomalies = TS.zscore_anomalies(readings).groupBy("unit_id", utc_date("timestamp").alias("day")) \
        .agg(F.count(F.lit(1)).alias("temperature_anomalies"))
    out = base.join(gaps, ["unit_id", "day"], "left").join(anomalies, ["unit_id", "day"], "left")
    return out.select("unit_id", "day", "readings", "alerts", "alert_rate", "intake_share",
                      F.coalesce("gaps", F.lit(0)).cast("bigint").alias("gaps"),
                      F.coalesce("temperature_anomalies", F.lit(0)).cast("bigint").alias("temperature_anomalies"))


UNIT_HEALTH_DAILY_SQL = _SCORED + """
, base AS (SELECT unit_id, CAST(timezone('UTC', timestamp) AS DATE) AS day, CAST(count(*) AS BIGINT) AS readings,
                  CAST(count(*) FILTER (WHERE prediction = 1) AS BIGINT) AS alerts,
                  count(*) FILTER (WHERE prediction = 1) / count(*) AS alert_rate,
                  avg(CASE WHEN air_intake IN (0, 1) THEN CAST(air_intake AS DOUBLE) END) AS intake_share
           FROM sc WHERE unit_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2),
tt AS (SELECT DISTINCT unit_id, timestamp FROM readings WHERE unit_id IS NOT NULL AND timestamp IS NOT NULL),
gp AS (SELECT unit_id, timestamp, lag(timestamp) OVER (PARTITION BY unit_id ORDER BY timestamp) AS prev FROM tt),
gaps AS (SELECT unit_id, CAST(timezone('UTC', timestamp) AS DATE) AS day, count(*) AS gaps FROM gp
         WHERE prev IS NOT NULL AND (epoch_us(timestamp) - epoch_us(prev)) / 1e6 > 60 GROUP BY 1, 2),
zr AS (SELECT reading_id, unit_id, timestamp,
              CASE WHEN NOT isnan(temperature) THEN temperature END AS temperature
       FROM readings WHERE unit_id IS NOT NULL AND timestamp IS NOT NULL),
zs AS (SELECT *, count(temperature) OVER w AS n, avg(temperature) OVER w AS m, stddev_pop(temperature) OVER w AS sd
       FROM zr WINDOW w AS (PARTITION BY unit_id ORDER BY timestamp, reading_id
                            ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)),
an AS (SELECT unit_id, CAST(timezone('UTC', timestamp) AS DATE) AS day, count(*) AS anomalies FROM zs
       WHERE temperature IS NOT NULL AND n >= 30 AND sd > 0 AND abs((temperature - m) / sd) > 4 GROUP BY 1, 2)
SELECT b.unit_id, b.day, b.readings, b.alerts, b.alert_rate, b.intake_share,
       CAST(COALESCE(g.gaps, 0) AS BIGINT) AS gaps, CAST(COALESCE(a.anomalies, 0) AS BIGINT) AS temperature_anomalies
FROM base b LEFT JOIN gaps g ON g.unit_id = b.unit_id AND g.day = b.day
            LEFT JOIN an a ON a.unit_id = b.unit_id AND a.day = b.day
"""
