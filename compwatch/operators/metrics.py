"""Classification metrics over scored, labelled rows.

Every metric is one aggregation pass with partial (map-side) aggregation, so
only a handful of counters per task cross the shuffle whatever the row count.
Report rows are produced from the single aggregate row by ``explode`` inside
Spark; nothing is computed on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from compwatch.session import ensure_checkpoint_dir

EPS = 1e-15


def _count_if(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint"), F.lit(0).cast("bigint"))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def clipped_log_loss_term(label: Column, p: Column) -> Column:
    q = F.least(F.greatest(p, F.lit(EPS)), F.lit(1.0 - EPS))
    return label.cast("double") * F.log(q) + (F.lit(1.0) - label.cast("double")) * F.log(F.lit(1.0) - q)


def binary_labelled(df: DataFrame, label: str = "air_intake") -> DataFrame:
    """Rows whose label is 0 or 1, with the label as ``label``."""
    return df.filter(F.col(label).isin(0, 1)).withColumn("label", F.col(label).cast("int"))


def confusion_counts(scored: DataFrame) -> DataFrame:
    return scored.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("rows"))


def accuracy(scored: DataFrame) -> DataFrame:
    agg = scored.agg(F.count(F.lit(1)).alias("rows"),
                     _count_if(F.col("label") == F.col("prediction")).alias("correct"))
    return agg.select("rows", "correct", safe_ratio(F.col("correct"), F.col("rows")).alias("accuracy"))


#: Random draws behind an interval; its ends then lie within about one percent of the right quantiles.
DRAWS = 50_000


def bootstrap_intervals(counts: DataFrame, key: str, level: float = 0.95, draws: int = DRAWS, seed: int = 42) -> DataFrame:
    """Bootstrap intervals of accuracy and class-1 F1, two rows for each row of ``counts``.

    ``counts`` has ``key``, ``rows``, ``tp``, ``fp``, ``tn`` and ``fn``. Drawing n scored rows with replacement and
    counting their outcomes is the same as one multinomial draw from these counts, so the rows themselves
    are never drawn, and neither their order nor their partitioning matters. Without rows all values are null.
    """

    def intervals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tail = (1 - level) / 2
        for batch in batches:
            found = []
            for row in batch.itertuples(index=False):
                cells = np.array([[row.tp, row.fp, row.tn, row.fn]])
                drawn = np.random.default_rng(seed).multinomial(row.rows, cells[0] / row.rows, draws) if row.rows else cells
                for metric, values in (
                    ("accuracy", lambda tp, fp, tn, fn: ((tp + tn), (tp + fp + tn + fn))),
                    ("f1_1", lambda tp, fp, tn, fn: (2 * tp, 2 * tp + fp + fn)),
                ):
                    part, whole = values(*np.concatenate((cells, drawn)).T)
                    share = part / np.maximum(whole, 1)
                    ends = np.quantile(share[1:], [tail, 1 - tail], method="inverted_cdf") if row.rows else [None, None]
                    found.append((getattr(row, key), metric, share[0] if row.rows else None, *ends))
            yield pd.DataFrame(found, columns=[key, "metric", "value", "lower", "upper"])

    return counts.select(key, "rows", "tp", "fp", "tn", "fn").mapInPandas(
        intervals, f"{key} long, metric string, value double, lower double, upper double")


def log_loss(scored: DataFrame) -> DataFrame:
    agg = scored.agg(F.count(F.lit(1)).alias("rows"),
                     F.sum(clipped_log_loss_term(F.col("label"), F.col("probability"))).alias("s"))
    return agg.select("rows", F.when(F.col("rows") > 0, -F.col("s") / F.col("rows")).alias("log_loss"))


def _cells(prediction: Column | None = None) -> dict[str, Column]:
    pred = F.col("prediction") if prediction is None else prediction
    y = F.col("label")
    return {
        "tp": _count_if((y == 1) & (pred == 1)),
        "fp": _count_if((y == 0) & (pred == 1)),
        "tn": _count_if((y == 0) & (pred == 0)),
        "fn": _count_if((y == 1) & (pred == 0)),
    }


def binary_counts(scored: DataFrame, prediction: Column | None = None) -> list[Column]:
    """Aggregates ``rows``, ``tp``, ``fp``, ``tn`` and ``fn`` for class 1."""
    return [F.count(F.lit(1)).alias("rows")] + [c.alias(n) for n, c in _cells(prediction).items()]


def _class_struct(name: str, tp: Column, fp: Column, fn: Column, present: Column) -> Column:
    return F.when(present, F.struct(
        F.lit(name).alias("row_label"),
        safe_ratio(tp, tp + fp).alias("precision"),
        safe_ratio(tp, tp + fn).alias("recall"),
        safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        (tp + fn).cast("bigint").alias("support"),
    ))


def class_report_from_counts(counts: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1, support plus accuracy and averages.

    ``counts`` holds one row with ``rows``, ``tp``, ``fp``, ``tn``, ``fn`` for
    class 1.  Classes are those that occur as a label or a prediction.
    """
    tp, fp, tn, fn, rows = (F.col(c) for c in ("tp", "fp", "tn", "fn", "rows"))
    has1 = (tp + fp + fn) > 0
    has0 = (tn + fn + fp) > 0
    c1 = _class_struct("1", tp, fp, fn, has1)
    c0 = _class_struct("0", tn, fn, fp, has0)
    per = counts.select("rows", "tp", "tn", F.array_compact(F.array(c0, c1)).alias("classes"))
    k = F.size("classes")

    def mean(f: str) -> Column:
        return safe_ratio(F.aggregate("classes", F.lit(0.0), lambda a, x: a + x[f]), k)

    def wmean(f: str) -> Column:
        total = F.aggregate("classes", F.lit(0.0), lambda a, x: a + x[f] * x["support"])
        return safe_ratio(total, F.col("rows"))
    summary = per.select(
        F.concat(
            F.col("classes"),
            F.array(
                F.struct(F.lit("accuracy").alias("row_label"), F.lit(None).cast("double").alias("precision"),
                         F.lit(None).cast("double").alias("recall"),
                         safe_ratio(F.col("tp") + F.col("tn"), F.col("rows")).alias("f1"),
                         F.col("rows").cast("bigint").alias("support")),
                F.struct(F.lit("macro avg").alias("row_label"), mean("precision").alias("precision"),
                         mean("recall").alias("recall"), mean("f1").alias("f1"),
                         F.col("rows").cast("bigint").alias("support")),
                F.struct(F.lit("weighted avg").alias("row_label"), wmean("precision").alias("precision"),
                         wmean("recall").alias("recall"), wmean("f1").alias("f1"),
                         F.col("rows").cast("bigint").alias("support")),
            ),
        ).alias("r")
    )
    return summary.select(F.explode("r").alias("r")).select("r.*")


def class_report(scored: DataFrame) -> DataFrame:
    return class_report_from_counts(scored.agg(*binary_counts(scored)))


def sweep_thresholds(step_count: int = 19, step: float = 0.05) -> list[float]:
    """Decision thresholds 0.05, 0.10, ..., 0.95 as their nearest doubles."""
    return [float(f"{(i + 1) * step:.10f}") for i in range(step_count)]


def threshold_sweep(scored: DataFrame, thresholds: list[float]) -> DataFrame:
    """Confusion counts and metrics at each threshold, from one pass."""
    aggs = []
    for i, t in enumerate(thresholds):
        pred = (F.col("probability") > F.lit(t)).cast("int")
        aggs += [c.alias(f"{name}_{i}") for name, c in _cells(pred).items()]
    agg = scored.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    rows = []
    for i, t in enumerate(thresholds):
        tp, fp, tn, fn = (F.col(f"{n}_{i}") for n in ("tp", "fp", "tn", "fn"))
        rows.append(F.struct(
            F.lit(t).alias("threshold"), tp.alias("tp"), fp.alias("fp"), tn.alias("tn"), fn.alias("fn"),
            safe_ratio(tp, tp + fp).alias("precision"), safe_ratio(tp, tp + fn).alias("recall"),
            safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
            safe_ratio(tp + tn, F.col("rows")).alias("accuracy"),
        ))
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def calibration_bins(scored: DataFrame, bins: int = 10) -> DataFrame:
    b = F.least(F.floor(F.col("probability") * bins), F.lit(bins - 1)).cast("int")
    return scored.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.col("label").cast("double")).alias("positive_rate"),
    )


def roc_auc(scored: DataFrame, values_per_bucket: int = 1_000_000) -> DataFrame:
    """Exact area under the ROC curve (ties count one half).

    AUC = sum over positives of (negatives scored lower + half the negatives
    scored equal) / (positives x negatives).  Rows are first reduced to one
    row per distinct probability with positive and negative counts.  The
    negatives below each value are a running total over the sorted values,
    computed without a single-partition window: the values are
    range-partitioned into buckets, each bucket's total is a small aggregate
    whose running offsets (one row per bucket) are broadcast, and the running
    total inside a bucket is a window partitioned by bucket.
    """
    per_value = scored.groupBy(F.col("probability").alias("p")).agg(
        F.count(F.when(F.col("label") == 1, 1)).cast("long").alias("pos"),
        F.count(F.when(F.col("label") == 0, 1)).cast("long").alias("neg"),
    )
    # Written once to the shared checkpoint folder instead of re-scoring the
    # rows to count them, to sample the range bounds and to partition.
    spark = per_value.sparkSession
    ensure_checkpoint_dir(spark)
    per_value = per_value.checkpoint()
    buckets = max(spark.sparkContext.defaultParallelism, -(-per_value.count() // values_per_bucket))
    per_value = per_value.repartitionByRange(buckets, "p").withColumn("bucket", F.spark_partition_id()).checkpoint()
    totals = per_value.groupBy("bucket").agg(F.sum("neg").alias("bucket_neg"))
    offsets = totals.select(
        "bucket",
        F.coalesce(F.sum("bucket_neg").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("offset"),
    )
    in_bucket = Window.partitionBy("bucket").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_value.join(F.broadcast(offsets), "bucket").withColumn(
        "below", F.col("offset") + F.coalesce(F.sum("neg").over(in_bucket), F.lit(0)))
    dec = "decimal(38,0)"
    agg = ranked.agg(
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
        F.sum(F.col("pos").cast(dec) * (F.col("below").cast(dec) * 2 + F.col("neg").cast(dec))).alias("num2"),
    )
    out = agg.select(
        F.coalesce(F.col("positives"), F.lit(0).cast("bigint")).alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0).cast("bigint")).alias("negatives"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("num2").cast("double") / (F.lit(2.0) * F.col("positives").cast("double")
                                               * F.col("negatives").cast("double"))).alias("auc"),
    )
    return out


def staged_quality(staged: DataFrame) -> DataFrame:
    """Log loss and accuracy after each boosting round, from rows with ``label`` and the ``margins`` after each round."""
    pairs = staged.select("label", F.posexplode("margins").alias("k", "margin"))
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))
    agg = pairs.groupBy((F.col("k") + 1).cast("int").alias("rounds")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(clipped_log_loss_term(F.col("label"), p)).alias("ll"),
        F.count(F.when((p > 0.5).cast("int") == F.col("label"), 1)).alias("correct"),
    )
    return agg.select("rounds", (-F.col("ll") / F.col("rows")).alias("log_loss"),
                      (F.col("correct") / F.col("rows")).alias("accuracy"))
