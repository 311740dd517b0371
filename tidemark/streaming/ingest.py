"""Continuous loading of staged files into the destination table, across restarts.

The stream carries file *listings*, never file contents: each micro-batch hands the
files that arrived to the same batch loader as ``load_stage``, so streaming and batch
loads apply identical rules. A micro-batch overwrites its own ``load_id`` partition
of the table's store, so a batch replayed after a failure replaces its earlier
attempt instead of adding to it. Which files were loaded lives in
the stream checkpoint; the checkpoint is tied to the table's *epoch*, so recreating
the table starts a new checkpoint.

Records may come later than the listing that names their file, in one go or bit by bit. A *watch list* beside
the checkpoint therefore remembers how many records each recent file had. Every batch compares it with the
records there are now and loads what has changed again, in place. A clock stream makes a batch run
on every start and, in a stream that keeps running, on every trigger, so this needs no new file.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark import tables
from tidemark.operators import load
from tidemark.schemas import TABLE_COLUMNS, TABLE_SCHEMA
from tidemark.sources.stage import PARQUET_PATTERN, Stage

log = logging.getLogger(__name__)
# Skipped files named in the log of one load; the status folder has them all.
REPORTED_FILES = 100

LISTING_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("file_schema", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
    ]))),
])


def loads_table(name: str) -> str:
    return f"{name}_loads"


def create_ingest_table(spark: SparkSession, name: str, root: str) -> str:
    """Create (or reset) a stream-fed table: a ``load_id``-partitioned store and a 28-column view.

    Every reset draws a new epoch, so the next stream starts from a new checkpoint.
    """
    store = loads_table(name)
    schema = T.StructType(TABLE_SCHEMA.fields + [T.StructField("load_id", T.StringType())])
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"DROP VIEW IF EXISTS {name}")
    spark.sql(f"DROP TABLE IF EXISTS {store}")
    location = f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    spark.sql(
        f"CREATE TABLE {store} ({cols}) USING parquet PARTITIONED BY (load_id) LOCATION '{location}' "
        f"TBLPROPERTIES ('{tables.EPOCH_PROPERTY}' = '{uuid.uuid4().hex}')"
    )
    spark.sql(f"CREATE VIEW {name} AS SELECT {', '.join(TABLE_COLUMNS)} FROM {store}")
    return name


def ingest_checkpoint(spark: SparkSession, name: str, checkpoint_root: str) -> str:
    """The checkpoint folder of the table's current epoch."""
    epoch = tables.table_property(spark, name, tables.EPOCH_PROPERTY) or tables.table_property(spark, loads_table(name), tables.EPOCH_PROPERTY)
    return f"{checkpoint_root.rstrip('/')}/{name}/{epoch}"


def write_batch(rows: DataFrame, name: str, load_id: str) -> None:
    """Replace the ``load_id`` partition of the table's store with ``rows``; other loads stay."""
    view = f"_tidemark_batch_{uuid.uuid4().hex[:12]}"
    rows.select(*TABLE_COLUMNS).createOrReplaceTempView(view)
    try:
        rows.sparkSession.sql(
            f"INSERT OVERWRITE TABLE {loads_table(name)} PARTITION (load_id = '{load_id}') "
            f"SELECT {', '.join(TABLE_COLUMNS)} FROM {view}"
        )
    finally:
        rows.sparkSession.catalog.dropTempView(view)


def listing_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Stage listing rows as they land in ``landing`` (Parquet files, oldest first).

    ``max_files_per_trigger`` bounds a micro-batch, and with it the file ids a batch
    hands to its records scan.
    """
    reader = spark.readStream.schema(LISTING_SCHEMA).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


# The watch list: a file, the load that holds its rows (null: none yet), its records at the last look, and when it was first seen.
WATCH_SCHEMA = T.StructType([
    *LISTING_SCHEMA.fields,
    T.StructField("load_id", T.StringType()),
    T.StructField("records", T.LongType()),
    T.StructField("since", T.TimestampType()),
])
PATIENCE = dt.timedelta(days=7)


def with_clock(stream: DataFrame) -> DataFrame:
    """The stream, with a batch on every start and every trigger even when nothing arrived."""
    ticks = stream.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).load().filter(F.lit(False))
    return stream.unionByName(ticks.select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in stream.schema)))


def read_if_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def records_of(files: DataFrame, records: DataFrame) -> DataFrame:
    """The records of ``files``; the range of their ids reaches the scan, which skips all row groups outside it."""
    low, high = files.agg(F.min("file_id"), F.max("file_id")).first()
    return records.filter(F.col("file_id").between(low, high)).join(files.select("file_id").distinct(), "file_id", "left_semi")


def load_arrivals(files: DataFrame, records: DataFrame, load_files: Callable[[Stage, str], None], work_dir: str,
                  epoch: str, batch_id: int, patience: dt.timedelta = PATIENCE) -> None:
    """Load new ``files`` that have records, and load again what got more records since it was loaded.

    ``load_files`` puts a stage's rows in the place of those it loaded under the same load id before. A readable file without
    records waits until it has some. Loaded files are watched for ``patience``. A replayed batch starts from the same
    watch list and repeats the same loads.
    """
    spark = files.sparkSession
    watch, now = f"{work_dir}/watch/{epoch}", F.current_timestamp()
    new = files.select(*LISTING_SCHEMA.names, F.lit(None).cast("string").alias("load_id"), F.lit(0).cast("long").alias("records"), now.alias("since"))
    watched = read_if_written(spark, f"{watch}-{batch_id - 1}", WATCH_SCHEMA).unionByName(new)
    there = records_of(watched, records).groupBy("file_id").agg(F.count("*").alias("there"))
    looked = watched.join(there, "file_id", "left").withColumn("there", F.coalesce("there", F.lit(0).cast("long")))
    ready = F.col("load_id").isNull() & (F.col("file_schema").isNull() | (F.col("there") > 0))
    looked = looked.withColumn("changed", ready | (F.col("load_id").isNotNull() & (F.col("there") > F.col("records"))))
    looked = looked.withColumn("load_id", F.when(ready, f"{epoch}-{batch_id}").otherwise(F.col("load_id")))
    path = f"{work_dir}/looked/{epoch}-{batch_id}-{uuid.uuid4().hex[:8]}"
    looked.write.parquet(path)
    looked = spark.read.schema(looked.schema).parquet(path)

    # At most one load for each batch of the time that files are watched.
    for row in looked.filter("changed").select("load_id").distinct().orderBy("load_id").collect():
        own = looked.filter(F.col("load_id") == row["load_id"]).select(*LISTING_SCHEMA.names)
        load_files(Stage(own, records_of(own, records)), row["load_id"])
    open_ = F.col("load_id").isNull() | (F.col("since") > now - F.lit(patience))
    left = looked.filter(open_).withColumn("records", F.col("there")).select(*WATCH_SCHEMA.names)
    left.write.mode("overwrite").parquet(f"{watch}-{batch_id}")


def stage_loader(spark: SparkSession, name: str, work_dir: str, mode: str, pattern: str,
                 write: Callable[[DataFrame, str, str], None] = write_batch,
                 expressions: list[str] | None = None) -> Callable[[Stage, str], None]:
    """Loads a stage into ``name`` under a load id, keeps its per-file verdicts, and reports skipped files."""

    def load_files(stage: Stage, load_id: str) -> None:
        result = load.prepare_load(spark, stage, f"{work_dir}/batches/{load_id}-{uuid.uuid4().hex[:8]}", mode, pattern, expressions)
        write(result.loaded, name, load_id)
        # A repeated load rewrites only the folder that this stream wrote for it.
        result.status.write.mode("overwrite").parquet(f"{work_dir}/status/{load_id}")
        skipped = result.status.filter(F.col("status") == "skipped")
        for row in skipped.select("path", "errors").limit(REPORTED_FILES).collect():
            log.warning("skipped %s with %d errors", row["path"], row["errors"])

    return load_files


def auto_ingest(spark: SparkSession, listing: DataFrame, records: Callable[[], DataFrame], name: str,
                checkpoint_root: str, work_dir: str, mode: str = load.BY_NAME,
                pattern: str = PARQUET_PATTERN, trigger: dict | None = None, patience: dt.timedelta = PATIENCE,
                write: Callable[[DataFrame, str, str], None] = write_batch, expressions: list[str] | None = None) -> StreamingQuery:
    """Start loading every new staged file under the prefix into the stream-fed table ``name``.

    ``listing`` is a streaming DataFrame of stage listing rows; ``records`` reads the
    staged records; every micro-batch calls it, since records arrive while the stream runs. Each micro-batch keeps its per-file verdicts under
    ``work_dir/status`` so skipped files stay reported. Records that come up to ``patience`` after their file was
    first seen are loaded by the next batch. ``write`` puts a load's rows into the table: ``write_batch`` appends
    them, ``current.merge_rows`` updates a table made by ``current.create_current_table``. ``trigger`` defaults to ``availableNow`` (load what is there, then stop).
    The i-th of the caller's ``expressions`` over ``record`` fills the i-th table column, as in ``load.load_stage``.
    """
    checkpoint = ingest_checkpoint(spark, name, checkpoint_root)
    epoch = checkpoint.rstrip("/").rsplit("/", 1)[-1]
    load_files = stage_loader(spark, name, work_dir, mode, pattern, write, expressions)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        load_arrivals(batch, records(), load_files, work_dir, epoch, batch_id, patience)

    return (
        with_clock(listing.filter(F.col("path").rlike(pattern))).writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def directory_stream(spark: SparkSession, prefix: str, glob: str = "*.parquet",
                     max_files_per_trigger: int | None = 1000) -> DataFrame:
    """New objects below ``prefix`` as they appear: path, size and modification time only.

    Spark's ``binaryFile`` source lists files and never reads their contents unless the
    ``content`` column is selected; the checkpoint records which paths were seen.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .option("latestFirst", False)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(prefix).select(
        "path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at")
    )


def auto_ingest_directory(spark: SparkSession, prefix: str, name: str, checkpoint_root: str, work_dir: str,
                          mode: str = load.BY_NAME, pattern: str = PARQUET_PATTERN,
                          trigger: dict | None = None, expressions: list[str] | None = None) -> StreamingQuery:
    """Load every new Parquet object below ``prefix`` into the stream-fed table ``name``.

    Each micro-batch turns its new paths into a stage (footers read on executors, one
    native read per file schema) and runs the batch loader, so a file with errors is
    skipped and reported exactly as in a batch load.
    """
    from tidemark.sources.stage import stage_from_listing

    checkpoint = ingest_checkpoint(spark, name, checkpoint_root)
    epoch = checkpoint.rstrip("/").rsplit("/", 1)[-1]

    load_files = stage_loader(spark, name, work_dir, mode, pattern, expressions=expressions)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            load_files(stage_from_listing(spark, batch, pattern), f"{epoch}-{batch_id}")

    return (
        directory_stream(spark, prefix).writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def ingest_status(spark: SparkSession, work_dir: str) -> DataFrame:
    """Per-file verdicts of every micro-batch an ingest ran so far."""
    return spark.read.parquet(f"{work_dir}/status/*")
