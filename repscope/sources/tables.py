"""Reading input tables and sizing their partitions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir``: ``name.parquet`` or a ``name`` folder."""
    path = os.path.join(data_dir, f"{name}.parquet")
    if os.path.exists(path) or "://" in data_dir:
        return path
    alt = os.path.join(data_dir, name)
    return alt if os.path.exists(alt) else path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table; columns are pruned and filters pushed by Catalyst."""
    return spark.read.parquet(table_path(data_dir, name))
