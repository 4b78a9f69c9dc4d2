"""Jobs fail loudly on missing columns, failed writes and empty loads."""

import pytest
from pyspark.sql import functions as F

from compwatch.plans import archive_queries, storage_queries
from compwatch.sources.tables import read_table


def test_scan_fails_before_reading_when_a_column_is_missing(spark, tiny, tmp_path):
    path = str(tmp_path / "readings")
    read_table(spark, tiny, "readings").drop("air_intake").write.parquet(path)
    with pytest.raises(ValueError, match="air_intake"):
        storage_queries.scan_readings(spark, path)


def test_required_columns_report_flags_missing(spark, tiny, tmp_path):
    folder = tmp_path / "tables"
    for name in ("raw_readings", "readings", "score_requests"):
        df = read_table(spark, tiny, name)
        if name == "readings":
            df = df.withColumnRenamed("pressure", "Pressure")
        df.write.parquet(str(folder / f"{name}.parquet"))
    got = {(r.table_name, r.column_name): r.present
           for r in storage_queries.required_columns_check(spark, str(folder)).collect()}
    assert got[("readings", "pressure")] is False
    assert sum(1 for v in got.values() if not v) == 1 and len(got) == 12


def test_publish_fails_when_the_target_cannot_be_written(spark, tiny, tmp_path):
    blocker = tmp_path / "not-a-folder"
    blocker.write_text("x")
    with pytest.raises(Exception):
        storage_queries.publish_readings(spark, tiny, str(blocker / "published")).collect()


def test_ingest_fails_when_no_row_loads(spark, tmp_path):
    # Made-up landed files: a truncated archive and a file of another type.
    landed = spark.createDataFrame([("x/bad.zip", b"PK\x03\x04broken"), ("x/notes.txt", b"hello")],
                                   "path string, content binary")
    with pytest.raises(RuntimeError, match="no rows"):
        archive_queries.ingest_landed(spark, landed, str(tmp_path / "ingest"))
    rejected = spark.read.parquet(str(tmp_path / "ingest" / "rejected"))
    assert sorted((r.path, r.reason) for r in rejected.collect()) == [("x/bad.zip", "unreadable"),
                                                                      ("x/notes.txt", "other_type")]
    assert rejected.filter(F.col("reason").isNull()).count() == 0
