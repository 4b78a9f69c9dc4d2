"""Session settings and working folders.

Every job in the library expects UTC as the session time zone: reading times
are stored in UTC and the day and hour buckets of the reports are UTC days and
hours. Jobs that write data take their folders from the caller or, when the
caller gives none, from a folder under the cluster's shared checkpoint
directory (``spark.checkpoint.dir``) or under ``compwatch.work.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_DIR_KEY = "compwatch.work.dir"


def build_session(master: str = "local[*]", app: str = "compwatch",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs rely on."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, which every job assumes."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the cluster, if one is configured."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf is None:
        try:
            conf = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            conf = None
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    return None


def _warehouse(spark: SparkSession) -> str:
    """Warehouse folder, the fallback of a session on one machine; on a cluster it may not be shared."""
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; when none is set, one below the warehouse.

    The fallback holds for sessions on one machine only; on a cluster without a
    shared folder this fails.
    """
    found = checkpoint_dir(spark)
    if found:
        return found
    spark.sparkContext.setCheckpointDir(f"{_warehouse(spark)}/compwatch-checkpoints")
    return spark.sparkContext.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Root folder for job outputs that the caller did not place.

    ``compwatch.work.dir`` if set, else the checkpoint folder, else a folder
    below the session's warehouse.
    """
    try:
        root = spark.conf.get(WORK_DIR_KEY)
    except Exception:
        root = None
    if not root:
        root = checkpoint_dir(spark)
    if not root:
        root = f"{_warehouse(spark)}/compwatch-work"
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
