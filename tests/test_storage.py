"""Day-partitioned readings prune by day; Parquet writes replace earlier output."""

import datetime as dt

from pyspark.sql import functions as F

from compwatch.functions.parsing import utc_date
from compwatch.plans import storage_queries
from compwatch.sources.tables import read_table


def test_day_partitions_prune_and_match(spark, tiny, tmp_path, capsys):
    path = str(tmp_path / "by-day")
    storage_queries.readings_by_day_write(spark, tiny, path)
    back = storage_queries.readings_by_day_write(spark, tiny, path)
    readings = read_table(spark, tiny, "readings")
    assert back.count() == readings.count()
    day = readings.filter(F.col("timestamp").isNotNull()).select(utc_date("timestamp")).first()[0]
    one = spark.read.parquet(path).filter(F.col("day") == F.lit(day))
    capsys.readouterr()
    one.explain()
    assert "PartitionFilters: [isnotnull(day" in capsys.readouterr().out
    want = readings.filter(utc_date("timestamp") == F.lit(day)).count()
    assert one.count() == want
    nulls = spark.read.parquet(path).filter(F.col("day").isNull()).count()
    assert nulls == readings.filter(F.col("timestamp").isNull()).count()


def test_parquet_write_replaces_earlier_content(spark, tiny, tmp_path):
    path = str(tmp_path / "readings")
    spark.createDataFrame([(1, dt.datetime(2024, 1, 1))], "reading_id long, stale timestamp") \
        .write.parquet(path)
    back = storage_queries.readings_parquet_write(spark, tiny, path)
    assert back.columns == list(read_table(spark, tiny, "readings").columns)
    assert back.exceptAll(read_table(spark, tiny, "readings")).count() == 0
    assert back.count() == read_table(spark, tiny, "readings").count()


def test_a_large_day_has_several_files(spark, tmp_path):
    rows = spark.range(200_000).selectExpr(
        "id reading_id", "id % 5 unit_id", "timestamp'2024-03-05' + make_interval(0, 0, 0, 0, 0, 0, id % 80000) timestamp",
        "rand(1) pressure", "rand(2) temperature", "rand(3) motor_current", "cast(id % 2 as int) air_intake")
    rows.write.parquet(f"{tmp_path}/readings.parquet")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "1m")
    try:
        storage_queries.readings_by_day_write(spark, str(tmp_path), f"{tmp_path}/out")
    finally:
        spark.conf.unset(size)
    assert len(list((tmp_path / "out" / "day=2024-03-05").glob("*.parquet"))) > 1
