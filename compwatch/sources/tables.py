"""Reading the domain tables from a folder of Parquet datasets."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

DOMAIN_TABLES = (
    "raw_readings",
    "readings",
    "score_requests",
    "alert_lines",
    "landed_files",
    "models",
    "model_nodes",
    "units",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Required names absent from ``df`` (exact, case-sensitive)."""
    present = set(df.schema.fieldNames())
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, required: Iterable[str], what: str) -> None:
    """Fail before any job runs when a required column is absent."""
    missing = missing_columns(df, required)
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")
