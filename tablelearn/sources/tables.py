"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet``.

    Columns are pruned and filters pushed into the scan by the optimizer, so
    callers select only what they need after this call.
    """
    return spark.read.parquet(table_path(source_dir, name))
