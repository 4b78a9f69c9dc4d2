"""Scoring jobs over the registered models and their node tables.

Each function takes a session and the folder holding the tables
(``<dir>/<table>.parquet``) and returns a DataFrame; parameters have the
defaults of the production jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from compwatch.config import FEATURES
from compwatch.functions import text as T
from compwatch.functions.parsing import utc_date
from compwatch.operators import tree_scoring as S
from compwatch.operators.asof import as_of_join
from compwatch.session import ensure_utc, new_work_dir
from compwatch.sources import files
from compwatch.sources.tables import read_table, require_columns

DEFAULT_MODEL = 9103


def scored_readings(spark: SparkSession, tables: str, model_id: int = DEFAULT_MODEL,
                    keep: list[str] | None = None) -> DataFrame:
    """Readings with margin, probability and prediction under one model."""
    ensure_utc(spark)
    model = S.load_model(read_table(spark, tables, "models"), read_table(spark, tables, "model_nodes"), model_id)
    readings = read_table(spark, tables, "readings")
    return S.score(readings, model, keep=keep)


def requested_models(spark: SparkSession, tables: str, requests: DataFrame) -> dict[int, S.TreeModel]:
    """The registered models that any of the requests names."""
    named = read_table(spark, tables, "models").join(requests.select("model_id").distinct(), "model_id", "left_semi")
    return S.load_models(named, read_table(spark, tables, "model_nodes"))


def scored_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Every scoring request row scored with the model it names."""
    ensure_utc(spark)
    requests = read_table(spark, tables, "score_requests")
    require_columns(requests, FEATURES, "score_requests")
    models = requested_models(spark, tables, requests)
    scored = S.score_by_model_column(requests, models)
    return scored.select("request_id", "unit_id", "model_id", "requested_at", "status",
                         "probability", "prediction")


def score_with_live_model(spark: SparkSession, tables: str) -> DataFrame:
    """Every scoring request replayed with the newest model that existed when it was made.

    The model that a request names plays no part. Requests from before the first model get null scores.
    """
    ensure_utc(spark)
    models = read_table(spark, tables, "models")
    requests = read_table(spark, tables, "score_requests").withColumnRenamed("model_id", "requested_model_id")
    require_columns(requests, FEATURES, "score_requests")
    live = as_of_join(requests, "requested_at", models, "created_at", "model_id", "live_model_id").checkpoint()
    used = models.join(live.select(F.col("live_model_id").alias("model_id")).distinct(), "model_id", "left_semi")
    scored = S.score_by_model_column(live, S.load_models(used, read_table(spark, tables, "model_nodes")), "live_model_id")
    return scored.select("request_id", "requested_at", "requested_model_id", "live_model_id", "probability", "prediction")


def score_from_node_table(spark: SparkSession, tables: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Margin, probability of air_intake 1 and class of every reading."""
    return scored_readings(spark, tables, model_id, keep=["reading_id"]) \
        .select("reading_id", "margin", "probability", "prediction")


SCORE_FROM_NODE_TABLE_SQL = """
WITH RECURSIVE
n AS (SELECT DISTINCT tree_id, node_id, feature, threshold, left_id, right_id, missing_left, leaf
      FROM model_nodes WHERE model_id = 9103),
walk AS (
  SELECT r.reading_id, t.tree_id, 0 AS node_id, r.pressure, r.temperature, r.motor_current
  FROM readings r CROSS JOIN (SELECT DISTINCT tree_id FROM n) t
  UNION ALL
  SELECT w.reading_id, w.tree_id,
         CASE WHEN x IS NULL OR isnan(x) THEN CASE WHEN n.missing_left THEN n.left_id ELSE n.right_id END
              WHEN x <= n.threshold THEN n.left_id ELSE n.right_id END,
         w.pressure, w.temperature, w.motor_current
  FROM walk w JOIN n ON n.tree_id = w.tree_id AND n.node_id = w.node_id AND n.feature IS NOT NULL,
       LATERAL (SELECT CASE n.feature WHEN 'pressure' THEN w.pressure WHEN 'temperature' THEN w.temperature
                                      ELSE w.motor_current END AS x)
),
margins AS (
  SELECT w.reading_id, (SELECT base_margin FROM models WHERE model_id = 9103) + SUM(n.leaf ORDER BY w.tree_id) AS margin
  FROM walk w JOIN n ON n.tree_id = w.tree_id AND n.node_id = w.node_id AND n.feature IS NULL
  GROUP BY w.reading_id
)
SELECT reading_id, margin, 1 / (1 + exp(-margin)) AS probability,
       CAST(1 / (1 + exp(-margin)) > (SELECT threshold FROM models WHERE model_id = 9103) AS INTEGER) AS prediction
FROM margins
"""


def score_requests_table(spark: SparkSession, tables: str) -> DataFrame:
    """Each request scored with the model it names, retries included."""
    return scored_requests(spark, tables)


SCORED_REQUESTS_CTE = """
WITH RECURSIVE
n AS (SELECT DISTINCT model_id, tree_id, node_id, feature, threshold, left_id, right_id, missing_left, leaf
      FROM model_nodes),
req AS (SELECT row_number() OVER () AS rid, * FROM score_requests),
walk AS (
  SELECT q.rid, t.model_id, t.tree_id, 0 AS node_id, q.pressure, q.temperature, q.motor_current
  FROM req q JOIN (SELECT DISTINCT model_id, tree_id FROM n) t ON t.model_id = q.model_id
  UNION ALL
  SELECT w.rid, w.model_id, w.tree_id,
         CASE WHEN x IS NULL OR isnan(x) THEN CASE WHEN n.missing_left THEN n.left_id ELSE n.right_id END
              WHEN x <= n.threshold THEN n.left_id ELSE n.right_id END,
         w.pressure, w.temperature, w.motor_current
  FROM walk w JOIN n ON n.model_id = w.model_id AND n.tree_id = w.tree_id AND n.node_id = w.node_id
                     AND n.feature IS NOT NULL,
       LATERAL (SELECT CASE n.feature WHEN 'pressure' THEN w.pressure WHEN 'temperature' THEN w.temperature
                                      ELSE w.motor_current END AS x)
),
sums AS (
  SELECT w.rid, SUM(n.leaf ORDER BY w.tree_id) AS leaves
  FROM walk w JOIN n ON n.model_id = w.model_id AND n.tree_id = w.tree_id AND n.node_id = w.node_id
                     AND n.feature IS NULL
  GROUP BY w.rid
),
scored AS (
  SELECT q.request_id, q.unit_id, q.model_id, q.requested_at,
         CASE WHEN m.model_id IS NULL THEN 'unknown_model' ELSE 'ok' END AS status,
         CASE WHEN m.model_id IS NOT NULL THEN 1 / (1 + exp(-(m.base_margin + COALESCE(s.leaves, 0)))) END
           AS probability,
         m.threshold
  FROM req q LEFT JOIN models m ON m.model_id = q.model_id LEFT JOIN sums s ON s.rid = q.rid
)
"""

SCORE_REQUESTS_TABLE_SQL = SCORED_REQUESTS_CTE + """
SELECT request_id, unit_id, model_id, requested_at, status, probability,
       CAST(probability > threshold AS INTEGER) AS prediction
FROM scored
"""


def probability_text(spark: SparkSession, tables: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Each reading's probability with exactly two decimals, as alerts show it."""
    scored = scored_readings(spark, tables, model_id, keep=["reading_id"])
    return scored.select("reading_id", T.two_decimals("probability").alias("probability_text"))


PROBABILITY_TEXT_SQL = SCORE_FROM_NODE_TABLE_SQL.replace(
    "SELECT reading_id, margin, 1 / (1 + exp(-margin)) AS probability,\n"
    "       CAST(1 / (1 + exp(-margin)) > (SELECT threshold FROM models WHERE model_id = 9103) AS INTEGER)"
    " AS prediction\nFROM margins",
    "SELECT reading_id, printf('%.2f', 1 / (1 + exp(-margin))) AS probability_text FROM margins")


def prediction_text(spark: SparkSession, tables: str) -> DataFrame:
    """``Prediction: <class> (Probability: <p>)`` once per scored request."""
    scored = scored_requests(spark, tables).filter(F.col("status") == "ok")
    one = scored.groupBy("request_id").agg(F.first("prediction").alias("prediction"),
                                          F.first("probability").alias("probability"))
    return one.select("request_id", T.prediction_text("prediction", "probability").alias("text"))


PREDICTION_TEXT_SQL = SCORED_REQUESTS_CTE + """
SELECT request_id, any_value('Prediction: ' || CAST(probability > threshold AS INTEGER)
                             || ' (Probability: ' || printf('%.2f', probability) || ')') AS text
FROM scored WHERE status = 'ok' GROUP BY request_id
"""


def alert_timestamp_text(spark: SparkSession, tables: str) -> DataFrame:
    """The alert stamp text of each request's time, to the second."""
    ensure_utc(spark)
    requests = read_table(spark, tables, "score_requests")
    one = requests.groupBy("request_id").agg(F.min("requested_at").alias("requested_at"))
    return one.select("request_id", T.stamp_text("requested_at").alias("stamp"))


ALERT_TIMESTAMP_TEXT_SQL = """
SELECT request_id, strftime(timezone('UTC', min(requested_at)), '%Y-%m-%d %H:%M:%S') AS stamp
FROM score_requests GROUP BY request_id
"""


def request_dedup_scoring(spark: SparkSession, tables: str) -> DataFrame:
    """Score each request once, however many times it was delivered.

    Retries are exact copies, so the copies are collapsed before scoring:
    a partial aggregation per request id, then the narrow scoring projection
    over the distinct requests only.
    """
    ensure_utc(spark)
    requests = read_table(spark, tables, "score_requests")
    require_columns(requests, FEATURES, "score_requests")
    once = requests.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.first(c).alias(c) for c in ("model_id", "pressure", "temperature", "motor_current")],
    )
    models = requested_models(spark, tables, once)
    scored = S.score_by_model_column(once, models)
    return scored.select("request_id", "model_id", "copies", "status", "probability", "prediction")


REQUEST_DEDUP_SCORING_SQL = SCORED_REQUESTS_CTE + """
SELECT request_id, any_value(model_id) AS model_id, CAST(count(*) AS BIGINT) AS copies, any_value(status) AS status,
       any_value(probability) AS probability, any_value(CAST(probability > threshold AS INTEGER)) AS prediction
FROM scored GROUP BY request_id
"""


def score_range_check(spark: SparkSession, tables: str) -> DataFrame:
    """Count scores with a class outside {0, 1} or a probability outside [0, 1]."""
    scored = scored_requests(spark, tables)
    p, y = F.col("probability"), F.col("prediction")
    agg = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(p.isNull() | y.isNull(), 1)).cast("bigint").alias("null_scores"),
        F.count(F.when(y.isNotNull() & ~y.isin(0, 1), 1)).cast("bigint").alias("bad_prediction"),
        F.count(F.when(p.isNotNull() & (F.isnan(p) | (p < 0) | (p > 1)), 1)).cast("bigint").alias("bad_probability"),
    )
    return agg.withColumn("ok", (F.col("bad_prediction") == 0) & (F.col("bad_probability") == 0))


SCORE_RANGE_CHECK_SQL = SCORED_REQUESTS_CTE + """
, s AS (SELECT probability AS p, CAST(probability > threshold AS INTEGER) AS y FROM scored)
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE p IS NULL OR y IS NULL) AS BIGINT) AS null_scores,
       CAST(count(*) FILTER (WHERE y IS NOT NULL AND y NOT IN (0, 1)) AS BIGINT) AS bad_prediction,
       CAST(count(*) FILTER (WHERE p IS NOT NULL AND (isnan(p) OR p < 0 OR p > 1)) AS BIGINT) AS bad_probability,
       count(*) FILTER (WHERE y IS NOT NULL AND y NOT IN (0, 1)) = 0
         AND count(*) FILTER (WHERE p IS NOT NULL AND (isnan(p) OR p < 0 OR p > 1)) = 0 AS ok
FROM s
"""


def alert_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Every positive score, with no dedup or cooldown."""
    scored = scored_requests(spark, tables)
    return scored.filter(F.col("prediction") == 1) \
        .select("request_id", "unit_id", "requested_at", "probability")


ALERT_FILTER_SQL = SCORE_REQUESTS_TABLE_SQL.replace(
    "SELECT request_id, unit_id, model_id, requested_at, status, probability,\n"
    "       CAST(probability > threshold AS INTEGER) AS prediction\nFROM scored",
    "SELECT request_id, unit_id, requested_at, probability FROM scored WHERE probability > threshold")


def alert_rows(scored: DataFrame, time_col: str | None = "requested_at") -> DataFrame:
    """One alert line per positive score.

    Lines are stamped with ``time_col`` (the request's own time, so reruns
    give the same lines) or, when ``time_col`` is None, with the wall clock
    at the moment the job runs.
    """
    stamp = F.current_timestamp() if time_col is None else F.col(time_col)
    pos = scored.filter((F.col("prediction") == 1) & stamp.isNotNull())
    return pos.select("request_id", T.truncate_to_second(stamp).alias("alert_ts"),
                      T.alert_line(stamp, "probability").alias("line"))


BATCH_INFERENCE_ALERTS_SQL = SCORED_REQUESTS_CTE + """
SELECT request_id, date_trunc('second', requested_at) AS alert_ts,
       '[' || strftime(timezone('UTC', requested_at), '%Y-%m-%d %H:%M:%S') || '] '
         || 'High failure probability detected! Probability: ' || printf('%.2f', probability) AS line
FROM scored WHERE probability > threshold
"""


def score_drift_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Daily mean probability and positive rate per model, each request once."""
    scored = scored_requests(spark, tables).filter(F.col("status") == "ok")
    once = scored.groupBy("request_id").agg(
        F.first("model_id").alias("model_id"), F.first("requested_at").alias("requested_at"),
        F.first("probability").alias("probability"), F.first("prediction").alias("prediction"))
    return once.groupBy("model_id", utc_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.col("prediction").cast("double")).alias("positive_rate"),
    )


SCORE_DRIFT_DAILY_SQL = SCORED_REQUESTS_CTE + """
, once AS (
  SELECT request_id, any_value(model_id) AS model_id, any_value(requested_at) AS requested_at,
         any_value(probability) AS probability, any_value(CAST(probability > threshold AS INTEGER)) AS prediction
  FROM scored WHERE status = 'ok' GROUP BY request_id)
SELECT model_id, CAST(timezone('UTC', requested_at) AS DATE) AS day, CAST(count(*) AS BIGINT) AS requests,
       avg(probability) AS mean_probability, avg(CAST(prediction AS DOUBLE)) AS positive_rate
FROM once GROUP BY 1, 2
"""


def request_validation(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """Requests with an unknown model or unit, a missing feature, or retries.

    Requests naming no registered model cannot be scored; their rows are
    written to ``quarantine`` (by default a fresh working folder), apart from
    the scorable ones, before the problem list is returned.
    """
    ensure_utc(spark)
    requests = read_table(spark, tables, "score_requests")
    models = read_table(spark, tables, "models").select("model_id").distinct()
    units = read_table(spark, tables, "units").select("unit_id").distinct()
    once = requests.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.first(c).alias(c) for c in ("model_id", "unit_id", "pressure", "temperature", "motor_current")],
    )
    # Registries are small dimension tables; a left join lets Catalyst pick a
    # broadcast hash join when their size is known to be small.
    known = (once.join(models.withColumn("_model_ok", F.lit(True)), "model_id", "left")
             .join(units.withColumn("_unit_ok", F.lit(True)), "unit_id", "left"))
    missing = None
    for f in FEATURES:
        m = F.col(f).isNull() | F.isnan(F.col(f))
        missing = m if missing is None else missing | m
    problems = F.array_sort(F.array_compact(F.array(
        F.when(F.col("_model_ok").isNull(), F.lit("unknown_model")),
        F.when(F.col("_unit_ok").isNull(), F.lit("unknown_unit")),
        F.when(missing, F.lit("missing_feature")),
        F.when(F.col("copies") > 1, F.lit("retried")),
    )))
    held = requests.join(models, "model_id", "left_anti")
    files.write_parquet(held, quarantine or new_work_dir(spark, "request-quarantine"))
    return known.select("request_id", "copies", problems.alias("problems")).filter(F.size("problems") > 0)


def feature_split_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Per model and feature: split count, trees using it and threshold range."""
    nodes = read_table(spark, tables, "model_nodes").filter(F.col("feature").isNotNull())
    nodes = nodes.dropDuplicates(["model_id", "tree_id", "node_id"])
    return nodes.groupBy("model_id", "feature").agg(
        F.count(F.lit(1)).alias("splits"),
        F.countDistinct("tree_id").alias("trees_using"),
        F.min("threshold").alias("min_threshold"),
        F.max("threshold").alias("max_threshold"),
    )


FEATURE_SPLIT_USAGE_SQL = """
SELECT model_id, feature, CAST(count(*) AS BIGINT) AS splits, CAST(count(DISTINCT tree_id) AS BIGINT) AS trees_using,
       min(threshold) AS min_threshold, max(threshold) AS max_threshold
FROM (SELECT DISTINCT model_id, tree_id, node_id, feature, threshold FROM model_nodes WHERE feature IS NOT NULL)
GROUP BY model_id, feature
"""

REQUEST_VALIDATION_SQL = """
WITH once AS (
  SELECT request_id, count(*) AS copies, any_value(model_id) AS model_id, any_value(unit_id) AS unit_id,
         bool_or(pressure IS NULL OR isnan(pressure) OR temperature IS NULL OR isnan(temperature)
                 OR motor_current IS NULL OR isnan(motor_current)) AS missing
  FROM score_requests GROUP BY request_id),
p AS (
  SELECT request_id, CAST(copies AS BIGINT) AS copies,
         list_sort(list_filter([
           CASE WHEN model_id IS NULL OR model_id NOT IN (SELECT model_id FROM models) THEN 'unknown_model' END,
           CASE WHEN unit_id IS NULL OR unit_id NOT IN (SELECT unit_id FROM units) THEN 'unknown_unit' END,
           CASE WHEN missing THEN 'missing_feature' END,
           CASE WHEN copies > 1 THEN 'retried' END], lambda x: x IS NOT NULL)) AS problems
  FROM once)
SELECT * FROM p WHERE len(problems) > 0
"""


def alert_explanations(spark: SparkSession, tables: str) -> DataFrame:
    """How much each sensor value raised the score of every alerting request, and which one drove it.

    Retries collapse before scoring, and only positive requests are scored
    again with one sensor missing at a time.  ``driver`` is the sensor with the
    largest effect above 0 (ties: the first of pressure, temperature and motor
    current); null when no value raised the score.
    """
    ensure_utc(spark)
    requests = read_table(spark, tables, "score_requests")
    require_columns(requests, FEATURES, "score_requests")
    once = requests.select("request_id", "unit_id", "model_id", *FEATURES).dropDuplicates(["request_id"])
    models = requested_models(spark, tables, once)
    alerts = S.score_by_model_column(once, models).filter(F.col("prediction") == 1)
    effects = S.feature_effects(alerts, models)
    largest = F.greatest(*[F.col(f"effect_{f}") for f in FEATURES])
    driver = F.coalesce(*[F.when((largest > 0) & (F.col(f"effect_{f}") == largest), F.lit(f)) for f in FEATURES])
    return effects.select("request_id", "unit_id", "model_id", "probability",
                          *[f"effect_{f}" for f in FEATURES], driver.alias("driver"))


ALERT_EXPLANATIONS_SQL = SCORED_REQUESTS_CTE.replace("* FROM score_requests)", """* FROM (
  SELECT request_id, unit_id, model_id, requested_at, without,
         CASE WHEN without <> 'pressure' THEN pressure END AS pressure,
         CASE WHEN without <> 'temperature' THEN temperature END AS temperature,
         CASE WHEN without <> 'motor_current' THEN motor_current END AS motor_current
  FROM (SELECT DISTINCT ON (request_id) * FROM score_requests),
       (VALUES ('none'), ('pressure'), ('temperature'), ('motor_current')) v(without)))""") + """
, m AS (SELECT q.request_id, q.unit_id, q.model_id, q.without, m.threshold,
               m.base_margin + COALESCE(s.leaves, 0) AS margin
        FROM req q JOIN models m ON m.model_id = q.model_id LEFT JOIN sums s ON s.rid = q.rid),
e AS (SELECT a.request_id, a.unit_id, a.model_id, 1 / (1 + exp(-a.margin)) AS probability,
             round(a.margin - p.margin, 6) AS effect_pressure, round(a.margin - t.margin, 6) AS effect_temperature,
             round(a.margin - c.margin, 6) AS effect_motor_current
      FROM m a JOIN m p ON p.request_id IS NOT DISTINCT FROM a.request_id AND p.without = 'pressure'
               JOIN m t ON t.request_id IS NOT DISTINCT FROM a.request_id AND t.without = 'temperature'
               JOIN m c ON c.request_id IS NOT DISTINCT FROM a.request_id AND c.without = 'motor_current'
      WHERE a.without = 'none' AND 1 / (1 + exp(-a.margin)) > a.threshold),
g AS (SELECT *, greatest(effect_pressure, effect_temperature, effect_motor_current) AS top FROM e)
SELECT request_id, unit_id, model_id, probability, effect_pressure, effect_temperature, effect_motor_current,
       CASE WHEN top <= 0 THEN NULL WHEN effect_pressure = top THEN 'pressure'
            WHEN effect_temperature = top THEN 'temperature' ELSE 'motor_current' END AS driver
FROM g
"""
