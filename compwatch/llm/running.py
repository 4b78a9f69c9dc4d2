"""Running totals over a whole table in a given order, without one task seeing all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Most bytes, as JSON, of a table that is sent to every executor; larger ones are shuffled.
SMALL_BYTES = 16 << 20


def small(table: DataFrame, most: int = SMALL_BYTES) -> DataFrame:
    """Mark a table for broadcasting if its rows take at most ``most`` bytes."""
    size = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(table) if size <= most else table


def running_totals(rows: DataFrame, order: list[str], group: str, totals: dict[str, str]) -> DataFrame:
    """Add, for each of ``totals``, the sum of its source column over the earlier rows of the same group.

    Rows are dealt out in ranges of (group, ``order``); each range is summed on
    its own and the sums of the ranges before it are added. A group of any size
    so spreads over many tasks. ``rows`` must be cheap to read twice, for
    example checkpointed. ``group`` mustn't be null.
    """
    ranged = rows.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    sums = ranged.groupBy(group, "_range").agg(*[F.sum(column).alias(name) for name, column in totals.items()])
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(F.col(group).alias("_group"), F.col("_range").alias("_of"), *[
        F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_{name}") for name in totals])
    before = Window.partitionBy("_range", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select("*", *[F.coalesce(F.sum(column).over(before), F.lit(0)).alias(name) for name, column in totals.items()])
    joined = local.join(offsets, (F.col("_range") == F.col("_of")) & (F.col(group) == F.col("_group")))
    return joined.select(*rows.columns, *[(F.col(name) + F.col(f"_{name}")).alias(name) for name in totals])
