"""Where jobs keep their intermediate and output data, and how they read input tables.

Every job writes below one shared work root: the folder the cluster names in
``spark.checkpoint.dir``, so that written snapshots, tables and stream checkpoints
outlive any single executor. Only a local session without that setting gets a
private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate data."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder on shared storage for this cluster"
        )
    root = tempfile.mkdtemp(prefix="tidemark-work-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the work root, unique to one run of one job."""
    return f"{work_root(spark)}/tidemark/{label}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def unique_name(prefix: str) -> str:
    """A catalog-safe table name that no earlier run used."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
