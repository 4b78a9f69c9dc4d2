"""Parsing and text functions against hand-computed and Python results."""

import math
import random

from pyspark.sql import functions as F

from compwatch.functions import parsing as P


def test_lenient_double(spark):
    cases = {
        "1.5": 1.5, " 2 ": 2.0, "+3e2": 300.0, "-.5": -0.5, "5.": 5.0, "1e400": math.inf,
        "inf": math.inf, "-Infinity": -math.inf, " +INF ": math.inf, "NA": None, "": None,
        "nan": None, "NaN": None, " NA": None, "1,25": None, "0x1A": None, "12.5V": None,
        "１.５": None, "err": None, "١": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = dict(df.select("s", P.lenient_double("s").alias("d")).collect())
    for k, v in cases.items():
        assert got[k] == v, k
    assert got[None] is None


def test_lenient_label(spark):
    cases = {"1.0": 1, "0.0": 0, "0.97": 0, "-0.0": 0, "2.0": 2, "on": None, "TRUE": None,
             "0.9": 0, "inf": None, "3e9": None, "-2147483648.5": -2147483648, "1": 1}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = dict(df.select("s", P.lenient_label("s").alias("y")).collect())
    assert got == cases


def test_reading_time(spark):
    cases = ["2024-03-05 10:00:00", "2024-03-05T10:00:00", "2024-03-05 10:00:00.5",
             "2024-03-05 10:00:00.123456", "2024-02-30 10:00:00", "31/03/2024 10:00:00",
             "yesterday", " 2024-03-05 10:00:00", "2024-03-05 10:00:00.1234567", "NA"]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = dict(df.select("s", F.unix_micros(P.parse_reading_time("s")).alias("u")).collect())
    base = 1709632800 * 1_000_000
    assert got["2024-03-05 10:00:00"] == base
    assert got["2024-03-05T10:00:00"] == base
    assert got["2024-03-05 10:00:00.5"] == base + 500_000
    assert got["2024-03-05 10:00:00.123456"] == base + 123_456
    for bad in cases[4:]:
        assert got[bad] is None, bad


def test_unit_and_date(spark):
    df = spark.createDataFrame([(" cpr-0042 ",), ("   ",), (None,)], "u string")
    assert [r[0] for r in df.select(P.normalize_unit("u")).collect()] == ["CPR-0042", None, None]
    d = spark.createDataFrame([(1709683199,), (1709683200,)], "s long") \
        .select(P.utc_date(F.timestamp_seconds("s")).cast("string")).collect()
    assert [r[0] for r in d] == ["2024-03-05", "2024-03-06"]
