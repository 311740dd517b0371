"""Intermediate results as Parquet in the cluster's shared work folder, so that no later step depends on an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import new_run_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """Writes the rows to a new folder and reads them from there."""
    path = new_run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
