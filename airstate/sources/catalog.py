"""Source tables kept as ``<name>.parquet`` below one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table, e.g. ``state_vectors`` or ``polls``."""
    return spark.read.parquet(table_path(data_dir, name))
