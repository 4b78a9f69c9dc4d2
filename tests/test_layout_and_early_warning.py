"""Clustered files, the index of log messages, and the model that looks ahead."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from compwatch.operators import log_index
from compwatch.operators.clustering import cluster_by, hilbert_index
from compwatch.plans import monitoring_queries, storage_queries
from compwatch.sources.tables import read_table


def test_the_curve_visits_every_cell_once_by_steps_of_one(spark):
    cells = spark.range(64).selectExpr("cast(id % 8 as int) x", "cast(id div 8 as int) y")
    path = [(r.x, r.y) for r in cells.withColumn("place", hilbert_index(F.col("x"), F.col("y"), 3)).orderBy("place").collect()]
    assert len(set(path)) == 64
    assert all(abs(a - c) + abs(b - d) == 1 for (a, b), (c, d) in zip(path, path[1:]))


def test_unit_and_day_filters_skip_most_files(spark, sf001, tmp_path):
    path = str(tmp_path / "clustered")
    report = storage_queries.readings_clustered_write(spark, sf001, path).collect()
    readings = read_table(spark, sf001, "readings")
    back = spark.read.parquet(path)
    assert back.exceptAll(readings).isEmpty() and readings.exceptAll(back).isEmpty()
    total = sum(r.readings for r in report)
    assert total == readings.count() and len(report) >= 16 and max(r.readings for r in report) <= total / 8
    units = [r[0] for r in readings.where("unit_id is not null").select("unit_id").distinct().collect()]
    touched = [sum(r.min_unit_id is not None and r.min_unit_id <= u <= r.max_unit_id for r in report) for u in units]
    assert sum(touched) / len(units) <= len(report) / 3
    days = [r[0] for r in readings.where("timestamp is not null").select(F.to_date("timestamp")).distinct().collect()]
    touched = [sum(r.min_timestamp is not None and r.min_timestamp.date() <= d <= r.max_timestamp.date() for r in report) for d in days]
    assert sum(touched) / len(days) <= len(report) / 3


def test_clustering_spreads_a_hot_value_and_keeps_nulls(spark):
    rows = spark.range(4000).selectExpr("if(id % 2 = 0, 7, id) a", "if(id % 10 = 0, null, id % 1000) b")
    sizes = cluster_by(rows, "a", "b", 8).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 4000 and max(r["count"] for r in sizes) < 1200
    assert cluster_by(rows.limit(0), "a", "b", 8).count() == 0
    assert cluster_by(rows.selectExpr("cast(null as bigint) a", "b"), "a", "b", 8).count() == 4000


def test_indexed_search_equals_a_scan_and_reads_few_files(spark, tmp_path):
    folder = str(tmp_path)
    messages = ["valve öffnet", "Valve opens", "ok", "", None, "pump 12 failed", "pump 13 failed", "opens the 😀 valve"]
    for part in (messages[:4], messages[4:]):  # two deliveries; the second adds to the index
        entries = spark.createDataFrame([(i, m) for i, m in enumerate(part)], "line_no int, message string")
        log_index.write_indexed(entries.repartition(4, "line_no"), folder, 1)
    for text in ("valve", "Valve", "ö", "ok", "", "pump 12", "failed", "the 😀 v", "absent", "valve valve"):
        found = sorted(r.message for r in log_index.search(spark, folder, text).collect())
        assert found == sorted(m for m in messages if m is not None and text in m), text
    assert len(log_index.candidate_files(spark, folder, "pump 12")) == 1
    assert not log_index.candidate_files(spark, folder, "absent")


def test_indexed_search_of_the_alert_log(spark, tiny):
    want = monitoring_queries.alert_message_search(spark, tiny).collect()
    assert want and sorted(monitoring_queries.indexed_message_search(spark, tiny).collect()) == sorted(want)
