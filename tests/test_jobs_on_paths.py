"""Shell commands, checked publishing and stored summaries."""

import io
import random
import zipfile

import pytest
from pyspark.sql import functions as F

from compwatch.__main__ import main
from compwatch.config import FEATURES
from compwatch.plans import profile_queries as P
from compwatch.sources import files
from compwatch.sources.tables import read_table


def made_up_csv(rows):
    """Sensor rows made up for the test: air is taken in whenever the pressure is high."""
    chance = random.Random(rows)
    lines = [",timestamp,DV_pressure,Oil_temperature,Motor_current,COMP"]
    for i in range(rows):
        pressure = chance.uniform(0, 10)
        lines.append(f"{i},2024-03-01 {i // 3600:02d}:{i // 60 % 60:02d}:{i % 60:02d},{pressure},{chance.uniform(40, 60)},{chance.choice(["NA", 1.5])},{float(pressure > 6)}")
    return "\n".join(lines) + "\n"


def test_every_command_runs_on_paths(spark, tmp_path):
    at = lambda name: str(tmp_path / name)
    (tmp_path / "landing").mkdir()
    (tmp_path / "plain.csv").write_text(made_up_csv(300))
    with zipfile.ZipFile(tmp_path / "landing" / "a.zip", "w") as archive:
        archive.writestr("readings.csv", made_up_csv(400))
    (tmp_path / "landing" / "b.zip").write_bytes(io.BytesIO(b"damaged on purpose").getvalue())
    main(["etl", at("plain.csv"), at("readings"), at("published")])
    assert spark.read.parquet(at("published")).count() == 300
    main(["train", at("readings"), at("model")])
    spark.read.parquet(at("readings")).select(
        F.monotonically_increasing_id().alias("request_id"), F.col("timestamp").alias("requested_at"), *FEATURES).write.parquet(at("requests"))
    main(["score", at("model"), at("requests"), at("results"), at("alerts")])
    positives = spark.read.parquet(at("results")).where("prediction = 1").count()
    assert positives > 50 and spark.read.text(at("alerts")).count() == positives
    main(["archives-to-alerts", at("landing"), at("run"), at("alerts")])
    scored = spark.read.parquet(at("run/scored"))
    assert scored.count() == 400 and scored.where("prediction = air_intake").count() > 380
    assert spark.read.text(at("alerts")).count() == positives + scored.where("alert_line is not null").count()
    assert spark.read.parquet(at("run/ingest/rejected")).count() == 1


def test_only_checked_deliveries_are_published(spark, tmp_path):
    base = str(tmp_path / "scores")
    good = spark.createDataFrame([(0.5,), (None,), (1.0,)], "probability double")
    bad = F.col("probability") > 1
    assert files.publish_if_checked(good, base, bad) == (3, 0, True)
    assert files.publish_if_checked(good.select((F.col("probability") + 1).alias("probability")), base, bad) == (3, 2, False)
    assert files.publish_if_checked(good.limit(0), base, bad) == (0, 0, False)
    assert spark.read.parquet(files.current_version(spark, base)).count() == 3


def test_profiles_come_from_the_summaries_of_days(spark, tiny, tmp_path):
    store = str(tmp_path / "store")
    readings = read_table(spark, tiny, "readings")
    rows = {(row.month, row.sensor): row for row in P.monthly_sensor_profile(spark, tiny, store).collect()}
    assert sum(row.readings for row in rows.values()) == 3 * readings.count()
    month = F.trunc("timestamp", "month")
    for one in readings.groupBy(month.alias("month")).agg(*[F.sort_array(F.collect_list(name)).alias(name) for name in FEATURES]).collect():
        for name in FEATURES:
            row, values = rows[one.month, name], [value for value in one[name] if value == value]
            n = len(values)
            if not n:
                assert row.distinct_approx == 0 and row.q50 is None and row.minimum is None
                continue
            assert (row.minimum, row.maximum, row.readings - row.missing) == (values[0], values[-1], n)
            assert abs(row.distinct_approx - len(set(values))) <= max(1, 0.05 * len(set(values)))
            for share, got in ((0.05, row.q05), (0.5, row.q50), (0.95, row.q95)):
                ranks = [i for i, value in enumerate(values, 1) if value == got]
                assert min(abs(i - share * n) for i in ranks) <= max(0.01 * n, min(abs(i - share * n) for i in range(1, n + 1))) + 1e-9
    # Renewing one day changes nothing else.
    day = readings.where("timestamp is not null").select(F.to_date("timestamp")).first()[0]
    P.renew_summaries(readings.where(F.to_date("timestamp") == day).unionByName(readings.limit(5).withColumn("timestamp", F.lit(None).cast("timestamp"))), store, [day])
    again = {(row.month, row.sensor): row for row in P.profile_by_month(spark.read.parquet(store)).collect()}
    assert {key: row.readings for key, row in again.items()} == {key: row.readings for key, row in rows.items()}
