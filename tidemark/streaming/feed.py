"""Cleaning feed files continuously as they land.

New tab-separated feed files in a landing folder are read as a stream, cleaned with
the batch cleaning, and written to a Parquet sink. The file source and the Parquet
sink both record their progress in the checkpoint, so each file's rows are written
exactly once across restarts, and a restart with nothing new writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.clean import clean_feed
from tidemark.schemas import RAW_FEED_SCHEMA


def feed_file_stream(spark: SparkSession, landing: str, schema: T.StructType = RAW_FEED_SCHEMA,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed rows from files landing in ``landing``, every column text.

    Header names are checked against ``schema`` rather than bound by position, so a
    file with reordered columns fails loudly instead of being misread.
    """
    reader = (
        spark.readStream.schema(schema)
        .option("header", True)
        .option("sep", "\t")
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("latestFirst", False)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(landing)


def clean_feed_stream(spark: SparkSession, feed: DataFrame, out_dir: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Start writing the cleaned rows of every new feed file to Parquet under ``out_dir``."""
    return (
        clean_feed(feed)
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
