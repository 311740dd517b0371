"""Parquet outputs: cleaned snapshots and the raw zone."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write Parquet parts and a ``_SUCCESS`` marker to ``path``.

    By default an existing folder is an error; ``mode="overwrite"`` replaces it, which
    the caller must ask for explicitly.
    """
    df.write.mode(mode).parquet(path)


def has_success_marker(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


@dataclass(frozen=True)
class LandResult:
    path: str
    written: bool
    message: str


def land_raw(spark: SparkSession, feed: DataFrame, raw_dir: str, mode: str = "skip") -> LandResult:
    """Keep an uncleaned copy of the feed in the raw zone, as splittable Parquet.

    ``skip`` (the default) leaves a complete copy untouched and says so, and fails on one without its
    success marker, which an interrupted run left; ``overwrite`` replaces an earlier copy, when the caller asks for it; ``new`` requires that no copy
    exists. Values are kept exactly: all columns stay text.
    """
    if mode not in ("overwrite", "skip", "new"):
        raise ValueError(f"unknown land mode {mode!r}")
    if mode == "skip" and has_success_marker(spark, raw_dir):
        return LandResult(raw_dir, False, f"raw copy already present at {raw_dir}; left untouched")
    feed.write.mode("overwrite" if mode == "overwrite" else "errorifexists").parquet(raw_dir)
    return LandResult(raw_dir, True, f"raw copy written to {raw_dir}")
