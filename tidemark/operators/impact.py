"""What an append of staged files would do to a table, before it is done."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.keys import null_safe_equal
from tidemark.operators.load import prepare_load
from tidemark.schemas import MARKET_KEY, TABLE_COLUMNS
from tidemark.sources.stage import Stage


def append_impact(spark: SparkSession, stage: Stage, table: DataFrame, run_dir: str) -> DataFrame:
    """Per loadable staged file: its ``records``, split into ``repeats``, ``revisions`` and ``additions``.

    A repeat equals a row of ``table`` or of an earlier file in every column, a revision only in its market
    key, and an addition in neither. Nulls are equal; files are ordered by ``modified_at``, then path. The
    table is only read.
    """
    result = prepare_load(spark, stage, run_dir)
    files = result.status.filter("status = 'loaded'").select("file_id", "path", F.struct(F.lit(True).alias("staged"), "modified_at", "path").alias("origin"))
    staged = result.conformed.join(files, "file_id").select(*TABLE_COLUMNS, "origin")
    there = F.struct(F.lit(False).alias("staged"), F.lit(None).cast("timestamp").alias("modified_at"), F.lit(None).cast("string").alias("path"))
    there = there.cast(staged.schema["origin"].dataType)
    # Copies within one origin collapse before anything is compared, and a row then has one entry for each origin at most.
    rows = table.select(*TABLE_COLUMNS, there.alias("origin")).unionByName(staged).groupBy(*TABLE_COLUMNS, "origin").agg(F.count(F.lit(1)).alias("n"))
    rows = rows.groupBy(*TABLE_COLUMNS).agg(F.min("origin").alias("first_row"), F.collect_list(F.struct("origin", "n")).alias("origins"))
    keys = rows.groupBy(*MARKET_KEY).agg(F.min("first_row").alias("first_key"))
    counted = rows.filter(F.exists("origins", lambda o: o["origin"]["staged"])).join(keys, null_safe_equal(rows, keys, MARKET_KEY))
    counted = counted.select("first_row", "first_key", F.inline("origins")).filter("origin.staged")
    repeats, known = F.col("first_row") < F.col("origin"), F.col("first_key") < F.col("origin")
    counts = counted.groupBy(F.col("origin.path").alias("path")).agg(
        F.sum("n").alias("records"),
        F.sum(F.when(repeats, F.col("n"))).alias("repeats"),
        F.sum(F.when(~repeats & known, F.col("n"))).alias("revisions"),
        F.sum(F.when(~known, F.col("n"))).alias("additions"),
    )
    return files.select("path").join(counts, "path", "left").na.fill(0)
