"""Typing raw sensor rows into readings, and the checks around it.

Everything here is a narrow projection or a partial aggregation: the typing
itself never shuffles, so it streams through the scan at any scale.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from compwatch.config import RAW_REQUIRED, RAW_SENSOR_FIELDS, RAW_TO_TYPED
from compwatch.functions import parsing as P
from compwatch.operators.partitioning import spread_for_cpu
from compwatch.sources.tables import require_columns

NORMALIZED_FIELDS = ("timestamp", "DV_pressure", "Oil_temperature", "Motor_current", "COMP", "unit")
TYPED_COLUMNS = ("unit", "timestamp", "pressure", "temperature", "motor_current", "air_intake")


def normalize_tokens(raw: DataFrame, fields=NORMALIZED_FIELDS, keep=("batch_id", "line_no")) -> DataFrame:
    """Turn missing-value tokens into nulls, field by field, row for row."""
    out = [F.col(k) for k in keep]
    out += [P.null_if_token(f).alias(f) for f in fields]
    return raw.select(*out)


def project_named(raw: DataFrame) -> DataFrame:
    """Keep the five named raw fields, renamed, without casting."""
    require_columns(raw, RAW_REQUIRED, "raw readings")
    return raw.select(*[F.col(src).alias(dst) for src, dst in RAW_TO_TYPED])


def sensor_columns() -> list[Column]:
    """Typed time, sensors and label of a raw row, without its compressor."""
    return typed_columns()[1:]


def typed_columns(prefix: str = "") -> list[Column]:
    """The typed reading columns computed from raw text fields."""
    def c(name: str) -> Column:
        return F.col(prefix + name)

    return [
        P.normalize_unit(c("unit")).alias("unit"),
        P.parse_reading_time(c("timestamp")).alias("timestamp"),
        P.lenient_double(c("DV_pressure")).alias("pressure"),
        P.lenient_double(c("Oil_temperature")).alias("temperature"),
        P.lenient_double(c("Motor_current")).alias("motor_current"),
        P.lenient_label(c("COMP")).alias("air_intake"),
    ]


def type_raw(raw: DataFrame, keep=("batch_id", "line_no")) -> DataFrame:
    """Typed readings from raw text: one row per raw row, nothing filtered."""
    require_columns(raw, RAW_REQUIRED, "raw readings")
    needed = list(dict.fromkeys([*keep, *RAW_REQUIRED, "unit"]))
    return spread_for_cpu(raw.select(*needed)).select(*[F.col(k) for k in keep], *typed_columns())


def lenient_sensor_values(raw: DataFrame) -> DataFrame:
    return raw.select("batch_id", "line_no",
                      P.lenient_double("DV_pressure").alias("pressure"),
                      P.lenient_double("Oil_temperature").alias("temperature"),
                      P.lenient_double("Motor_current").alias("motor_current"))


def comp_label_counts(raw: DataFrame) -> DataFrame:
    """Each distinct COMP text with the label it becomes and its row count."""
    counts = raw.groupBy("COMP").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("COMP", P.lenient_label("COMP").alias("air_intake"), "rows")


def _invalid(field: str) -> Column:
    c = F.col(field)
    bad = ~P.is_missing(c) & ~P.is_valid_number(c)
    if field == "COMP":
        bad = bad | (~P.is_missing(c) & P.is_valid_number(c) & P.lenient_label(c).isNull())
    return bad


def malformed_values(raw: DataFrame) -> DataFrame:
    """Every raw value a strict cast would reject, per field, with counts."""
    fields = list(RAW_SENSOR_FIELDS) + ["COMP"]
    stacked = raw.select(F.explode(F.array(*[
        F.when(_invalid(f), F.struct(F.lit(f).alias("field_name"), F.col(f).alias("value")))
        for f in fields
    ])).alias("bad")).filter(F.col("bad").isNotNull())
    return stacked.groupBy(F.col("bad.field_name").alias("field_name"),
                           F.col("bad.value").alias("value")).agg(F.count(F.lit(1)).alias("rows"))


def quarantine_reasons(raw: DataFrame) -> Column:
    """Sorted, distinct reasons why a raw row cannot be loaded as is."""
    ts = P.parse_reading_time("timestamp")
    label = P.lenient_label("COMP")
    malformed = reduce(lambda a, b: a | b, [_invalid(f) for f in list(RAW_SENSOR_FIELDS) + ["COMP"]])
    unit = P.trim_ascii("unit")
    reasons = F.array(
        F.when(ts.isNull(), F.lit("bad_timestamp")),
        F.when(malformed, F.lit("malformed_value")),
        F.when(label.isNotNull() & ~label.isin(0, 1), F.lit("non_binary_label")),
        F.when(F.col("overflow").isNotNull(), F.lit("long_line")),
        F.when(F.col("Motor_current").isNull() | F.col("COMP").isNull(), F.lit("short_line")),
        F.when(F.col("unit").isNull() | (unit == ""), F.lit("missing_unit")),
    )
    return F.array_sort(F.array_compact(reasons))


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good typed rows, quarantined raw rows with their reasons)."""
    require_columns(raw, RAW_REQUIRED, "raw readings")
    tagged = raw.withColumn("reasons", quarantine_reasons(raw))
    good = tagged.filter(F.size("reasons") == 0).select("batch_id", "line_no", *typed_columns())
    bad = tagged.filter(F.size("reasons") > 0)
    return good, bad
