"""Sensor profiles from small daily summaries that are stored and merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from compwatch.config import FEATURES
from compwatch.functions.parsing import clean_double, utc_date
from compwatch.session import ensure_utc, new_work_dir
from compwatch.sources.tables import read_table

#: Size of the quantile sketches (rank error about 0.4%) and of the distinct-count sketches (about 0.8%).
QUANTILE_SIZE, DISTINCT_BITS = 800, 14
STEPS = 1000
QUANTILES = {"q05": 0.05, "q50": 0.5, "q95": 0.95}


def daily_summaries(readings: DataFrame) -> DataFrame:
    """One mergeable summary per day and sensor; readings without a time have a null day."""
    sensors = F.explode(F.array(*[F.struct(F.lit(name).alias("sensor"), (clean_double(name) + 0.0).alias("value")) for name in FEATURES]))
    value = F.col("one.value")
    return readings.select(utc_date("timestamp").alias("day"), sensors.alias("one")).groupBy("day", F.col("one.sensor").alias("sensor")).agg(
        F.count(F.lit(1)).alias("readings"), F.count(value).alias("n"), F.min(value).alias("minimum"), F.max(value).alias("maximum"),
        F.hll_sketch_agg(value.cast("string"), DISTINCT_BITS).alias("distinct"), F.kll_sketch_agg_double(value, QUANTILE_SIZE).alias("quantiles"))


def renew_summaries(readings: DataFrame, store: str, days: list | None = None) -> None:
    """Write the summaries of ``readings`` to ``store``; with ``days``, only read and replace those.

    ``days`` are dates, or None for the readings without a time.
    """
    if days is not None:
        day = utc_date("timestamp")
        wanted = day.isin([one for one in days if one is not None])
        readings = readings.where(F.coalesce(wanted, F.lit(None in days)))
    daily_summaries(readings).repartition("day").write.partitionBy("day").mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").parquet(store)


def profile_by_month(summaries: DataFrame) -> DataFrame:
    """Monthly figures of each sensor, from its daily summaries alone."""
    merged = summaries.groupBy(F.trunc("day", "month").alias("month"), "sensor").agg(
        F.sum("readings").alias("readings"), F.sum("n").alias("n"), F.min("minimum").alias("minimum"), F.max("maximum").alias("maximum"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct")).alias("distinct_approx"), F.kll_merge_agg_double("quantiles").alias("quantiles"))
    # Sketches only give quantiles at fixed shares. The one nearest to the middle of the wanted rank is taken, so
    # that a sketch that holds all of a few values gives exactly this one.
    steps = F.kll_sketch_get_quantile_double("quantiles", F.array(*[F.lit((i + 0.5) / STEPS) for i in range(STEPS)]))
    merged = merged.withColumn("steps", F.when(F.col("n") > 0, steps))
    step = lambda share: F.floor((F.greatest(F.round(share * F.col("n")), F.lit(1)) - 0.5) / F.col("n") * STEPS).cast("int") + 1
    return merged.select("month", "sensor", "readings", (F.col("readings") - F.col("n")).alias("missing"), "minimum", "maximum", "distinct_approx", *[
        F.try_element_at("steps", step(share)).alias(name) for name, share in QUANTILES.items()])


def monthly_sensor_profile(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Profile of every sensor and month: stores daily summaries, then answers from them."""
    ensure_utc(spark)
    store = store or new_work_dir(spark, "daily-summaries")
    renew_summaries(read_table(spark, tables, "readings"), store)
    return profile_by_month(spark.read.parquet(store))
