"""Layout of rows over files so that filters on either of two columns skip most files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a coordinate: each column is cut into up to 64 ranges of about equal row counts.
BITS = 6


def hilbert_index(x: Column, y: Column, bits: int = BITS) -> Column:
    """Place of the cell (x, y) on the Hilbert curve through a square of ``2**bits`` cells a side.

    Cells next to each other on the curve are neighbours in the square, so any stretch of
    the curve spans a short range of both coordinates.
    """

    def step(state: Column, side: Column) -> Column:
        right, upper = (state.x >= side).cast("int"), (state.y >= side).cast("int")
        inner_x, inner_y = state.x % side, state.y % side
        mirrored = (upper == 0) & (right == 1)
        turned_x = F.when(mirrored, side - 1 - inner_y).when(upper == 0, inner_y).otherwise(inner_x)
        turned_y = F.when(mirrored, side - 1 - inner_x).when(upper == 0, inner_x).otherwise(inner_y)
        quarter = F.when(right == 1, 3 - upper).otherwise(upper)
        return F.struct(turned_x.alias("x"), turned_y.alias("y"), (state.place * 4 + quarter).alias("place"))

    start = F.struct(x.cast("int").alias("x"), y.cast("int").alias("y"), F.lit(0).alias("place"))
    return F.aggregate(F.array(*[F.lit(1 << bit) for bit in reversed(range(bits))]), start, step, lambda state: state.place)


def cluster_by(rows: DataFrame, first: str, second: str, partitions: int) -> DataFrame:
    """Deal rows into ``partitions`` ranges of a curve through both columns, each sorted by them.

    The columns are numbers or timestamps. Their ranges come from approximate quantiles, so a
    value with a third of all rows is spread along the other column; equal pairs are
    spread by a hash of the row. Nulls come before the lowest value. All rows are kept.
    """
    values = {name: F.unix_micros(name) if rows.schema[name].dataType.typeName() == "timestamp" else F.col(name)
              for name in (first, second)}
    shares = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    bounds = rows.agg(*[F.percentile_approx(value, shares).alias(name) for name, value in values.items()]).first()
    cells = [F.coalesce(F.size(F.filter(F.array(*map(F.lit, sorted(set(bounds[name])))), lambda bound: bound <= value)), F.lit(0))
             if bounds[name] else F.lit(0) for name, value in values.items()]
    cells = [F.when(value.isNull(), 0).otherwise(cell) for cell, value in zip(cells, values.values())]
    curve = hilbert_index(*cells)
    return rows.repartitionByRange(partitions, curve, first, second, F.xxhash64(*rows.columns)).sortWithinPartitions(first, second)
