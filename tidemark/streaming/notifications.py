"""Object notifications for the stage prefix, handled as an at-least-once stream.

Notifications can be delivered twice (same object key and sequencer), arrive hours
late, or announce removals. Every job here keeps its streaming state bounded: by the
event-time lateness limit where it can, and by the number of distinct objects where
it must remember them for good.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import load
from tidemark.sources.stage import PARQUET_PATTERN
from tidemark.streaming.ingest import LISTING_SCHEMA, ingest_checkpoint, load_arrivals, read_if_written, stage_loader, with_clock

EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("object_key", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("etag", T.StringType()),
    T.StructField("sequencer", T.StringType()),
])

CREATED_PREFIX = "ObjectCreated"


def event_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Notifications as they land in ``landing`` (Parquet files, in order of receipt).

    ``max_files_per_trigger`` bounds a micro-batch, and with it the objects a batch loads.
    """
    reader = spark.readStream.schema(EVENT_SCHEMA).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def created_parquet(events: DataFrame, pattern: str = PARQUET_PATTERN) -> DataFrame:
    """Creation notifications for Parquet objects."""
    return events.filter(F.col("event_name").startswith(CREATED_PREFIX) & F.col("object_key").rlike(pattern))


def distinct_changes(events: DataFrame, lateness: str = "24 hours") -> DataFrame:
    """One notification per object change (object key and sequencer); redeliveries dropped.

    State for a change is kept until the event-time watermark passes it, so it is
    bounded by the lateness limit, not by the stream's length.
    """
    return events.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["object_key", "sequencer"])


def hourly_arrivals(events: DataFrame, lateness: str = "24 hours") -> DataFrame:
    """Parquet files created per hour of event time, each change counted once, with their bytes."""
    changes = distinct_changes(created_parquet(events), lateness)
    return changes.groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").alias("bytes"),
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "files", "bytes"
    )


def count_arrivals(spark: SparkSession, events: DataFrame, out_dir: str, checkpoint: str,
                   lateness: str = "24 hours", trigger: dict | None = None) -> StreamingQuery:
    """Keep hourly arrival counts up to date under ``out_dir``.

    Runs in update mode: every micro-batch writes the windows it changed into its own
    folder (replaced if the batch is replayed); ``arrival_counts`` reads the latest
    value of every window.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{out_dir}/batch={batch_id:012d}"
        )

    return (
        hourly_arrivals(events, lateness)
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def arrival_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest count of every hourly window written by ``count_arrivals``."""
    updates = spark.read.parquet(f"{out_dir}/batch=*")
    return updates.groupBy("window_start").agg(
        F.max_by(F.struct("window_end", "files", "bytes"), "batch_id").alias("v")
    ).select("window_start", "v.window_end", "v.files", "v.bytes")


def dedupe_notifications(events: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep one record per created object's change up to date under ``out_dir``; ``object_changes`` reads them.

    Deliveries count however late they come, so the state holds every change of the stream. A
    micro-batch writes the records it changed into its own folder, replaced if it is replayed.
    """
    created = events.filter(F.col("event_name").startswith(CREATED_PREFIX))
    changes = created.groupBy("object_key", "sequencer").agg(
        F.min("event_time").alias("event_time"), F.min("received_at").alias("first_received_at"),
        F.count(F.lit(1)).alias("deliveries"), F.max("size_bytes").alias("size_bytes"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{out_dir}/batch={batch_id:012d}"
        )

    return (
        changes.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def object_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest record of every change written by ``dedupe_notifications``."""
    values = F.struct("event_time", "first_received_at", "deliveries", "size_bytes")
    updates = spark.read.parquet(f"{out_dir}/batch=*")
    return updates.groupBy("object_key", "sequencer").agg(F.max_by(values, "batch_id").alias("v")).select("object_key", "sequencer", "v.*")


def ingest_from_notifications(spark: SparkSession, events: DataFrame, files: Callable[[], DataFrame],
                              records: Callable[[], DataFrame],
                              name: str, checkpoint_root: str, work_dir: str, mode: str = load.BY_NAME,
                              pattern: str = PARQUET_PATTERN, trigger: dict | None = None) -> StreamingQuery:
    """Load each created Parquet object once into the stream-fed table ``name``.

    Creation notifications are de-duplicated by object key in streaming state kept in
    the checkpoint, so a redelivery, or any later notification for an object already
    handled, loads nothing, also after a restart. Removals unload nothing. The state
    holds one entry per distinct object. ``files`` reads the stage listing,
    where a notified object's schema stands, and ``records`` the staged records; every micro-batch
    reads both anew. An object that isn't listed yet stays pending and is looked up again with the next batch; records that come
    late are loaded as in ``auto_ingest``.
    """
    checkpoint = ingest_checkpoint(spark, name, checkpoint_root)
    epoch = checkpoint.rstrip("/").rsplit("/", 1)[-1]
    load_files = stage_loader(spark, name, work_dir, mode, pattern)
    firsts = created_parquet(events, pattern).dropDuplicates(["object_key"]).select(F.col("object_key").alias("path"))

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        pending = f"{work_dir}/pending/{epoch}"
        keys = batch.unionByName(read_if_written(spark, f"{pending}-{batch_id - 1}", batch.schema)).distinct()
        # One look at the listing decides what is loaded and what stays pending.
        found = keys.join(files().select(*LISTING_SCHEMA.names), "path", "left")
        path = f"{work_dir}/notified/{epoch}-{batch_id}-{uuid.uuid4().hex[:8]}"
        found.write.parquet(path)
        found = spark.read.schema(found.schema).parquet(path)
        load_arrivals(found.filter("file_id is not null"), records(), load_files, work_dir, epoch, batch_id)
        found.filter("file_id is null").select("path").write.mode("overwrite").parquet(f"{pending}-{batch_id}")

    return (
        with_clock(firsts).writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
