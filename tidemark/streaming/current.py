"""A table that stays current: arriving files update each market observation instead of adding another copy of it.

Rows are dealt into buckets by market key, and a bucket's rows lie in one folder. A load merges its rows into the
buckets that its keys fall in, writes those anew and leaves all others where they are. A new version of the
table then names the folder of every bucket, and the view that readers use switches to it in one step. Merging the
same rows twice changes nothing, so replayed batches and rewritten files are harmless, in any order.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import tables
from tidemark.operators.quality import latest_per_market
from tidemark.schemas import MARKET_KEY, TABLE_COLUMNS, TABLE_SCHEMA
from tidemark.session import unique_name

VERSION, ROOT, BUCKETS, FOLDERS = (f"tidemark.current.{key}" for key in ("version", "root", "buckets", "folders"))


def _publish(spark: SparkSession, name: str, folders: dict[str, str], properties: dict[str, str]) -> None:
    """Describes a version of the table by its buckets' folders and points the view to it."""
    version = unique_name(f"{name}_version")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TABLE_SCHEMA.fields)
    spark.sql(f"CREATE TABLE {version} ({columns}, bucket INT) USING parquet PARTITIONED BY (bucket) LOCATION '{properties[ROOT]}/{version}'")
    if folders:
        partitions = " ".join(f"PARTITION (bucket = {bucket}) LOCATION '{folder}'" for bucket, folder in folders.items())
        spark.sql(f"ALTER TABLE {version} ADD {partitions}")
    properties = properties | {VERSION: version, FOLDERS: json.dumps(folders)}
    listed = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ({listed}) AS SELECT {', '.join(TABLE_COLUMNS)} FROM {version}")


def create_current_table(spark: SparkSession, name: str, root: str, buckets: int = 64) -> str:
    """Create (or reset) an empty current table; a bucket should fit a task. A reset starts a new stream checkpoint."""
    properties = {tables.EPOCH_PROPERTY: uuid.uuid4().hex, ROOT: root.rstrip("/"), BUCKETS: str(buckets)}
    _publish(spark, name, {}, properties)
    return name


def merge_rows(rows: DataFrame, name: str, load_id: str) -> None:
    """Merge ``rows`` into the current table ``name``: each market key keeps the rows with its latest ``last_updated``.

    Of equal rows one stays; different rows with the same time all stay; a null time is the oldest, and null keys are
    equal. Rows that an earlier merge brought in are never taken back.
    """
    spark = rows.sparkSession
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect() if r["key"] in (tables.EPOCH_PROPERTY, ROOT, BUCKETS, VERSION, FOLDERS)}
    folders, version = json.loads(properties.pop(FOLDERS)), properties.pop(VERSION)
    bucket = F.pmod(F.xxhash64(*MARKET_KEY), F.lit(int(properties[BUCKETS]))).cast("int").alias("bucket")
    touched = [r["bucket"] for r in rows.select(bucket).distinct().collect()]  # no more than there are buckets
    if not touched:
        return
    before = spark.table(version).filter(F.col("bucket").isin(touched)).select(*TABLE_COLUMNS)
    merged = latest_per_market(before.unionByName(rows.select(*TABLE_COLUMNS))).select(*TABLE_COLUMNS, bucket)
    path = f"{properties[ROOT]}/merged/{load_id}-{uuid.uuid4().hex[:8]}"
    merged.repartition("bucket").write.partitionBy("bucket").parquet(path)
    _publish(spark, name, folders | {str(b): f"{path}/bucket={b}" for b in touched}, properties)
