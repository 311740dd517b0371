"""Feed-to-Parquet transforms: the production form, the notebook form, and one with a quarantine.

All of them are a narrow scan-clean-write over the feed; row counts are gathered with
``DataFrame.observe`` during the write instead of extra passes.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import tables
from tidemark.functions import sqltext as S
from tidemark.operators import clean, profile
from tidemark.schemas import TABLE_COLUMNS, TYPED_FEED_SCHEMA
from tidemark.sources.feed import read_feed_tsv
from tidemark.sources.files import write_parquet

log = logging.getLogger(__name__)


def write_snapshot(spark: SparkSession, cleaned: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the cleaned rows to ``path`` as Parquet parts and a ``_SUCCESS`` marker.

    The transforms replace the output folder the caller names, as the scheduled job
    always has; pass ``mode="errorifexists"`` to refuse an existing folder instead.
    """
    write_parquet(cleaned, path, mode=mode)


def clean_feed_inferred(spark: SparkSession, feed_path: str, out_dir: str) -> DataFrame:
    """The production transform: read the feed inferring types, clean, overwrite ``out_dir``.

    Spark's inference is a distributed pass over every input split before the read;
    a gzip file is one split, so a feed published as one file is typed and parsed by
    one task each time. Inference makes a NaN measure a double NaN, which the cleaning
    drops like a null. Returns the written rows.
    """
    feed = read_feed_tsv(spark, feed_path, infer=True)
    write_snapshot(spark, clean.clean_feed(feed), out_dir)
    return spark.read.parquet(out_dir)


@dataclass(frozen=True)
class Shapes:
    rows_before: int
    columns_before: int
    rows_after: int
    columns_after: int


@dataclass(frozen=True)
class CleanResult:
    cleaned: DataFrame
    shapes: Shapes


def clean_feed_strings(spark: SparkSession, feed: DataFrame, out_dir: str) -> CleanResult:
    """The notebook transform over an all-text feed: clean, write Parquet, report shapes.

    Rows before and after are counted while the Parquet is written, and printed.
    """
    before, after = Observation("before"), Observation("after")
    counted = feed.observe(before, F.count(F.lit(1)).alias("rows"))
    cleaned = clean.clean_feed(counted).observe(after, F.count(F.lit(1)).alias("rows"))
    write_snapshot(spark, cleaned, out_dir)
    shapes = Shapes(int(before.get["rows"]), len(feed.columns), int(after.get["rows"]), len(TABLE_COLUMNS))
    print(f"Rows before cleaning: {shapes.rows_before}, columns: {shapes.columns_before}")
    print(f"Rows after cleaning: {shapes.rows_after}, columns: {shapes.columns_after}")
    return CleanResult(spark.read.parquet(out_dir), shapes)


@dataclass(frozen=True)
class QuarantineResult:
    cleaned: DataFrame
    quarantine: DataFrame
    kept_rows: int
    quarantined_rows: int


def clean_with_quarantine(spark: SparkSession, feed: DataFrame, cleaned_dir: str, quarantine_dir: str) -> QuarantineResult:
    """Write the kept rows as the cleaned snapshot and every dropped row to a quarantine folder.

    A dropped row keeps its 24 selected cells as text and lists its missing columns.
    The two counts add up to the feed's rows.
    """
    kept_obs, quarantined_obs = Observation("kept"), Observation("quarantined")
    cleaned = clean.clean_feed(feed).observe(kept_obs, F.count(F.lit(1)).alias("rows"))
    write_snapshot(spark, cleaned, cleaned_dir)
    dropped = profile.quarantine(feed).observe(quarantined_obs, F.count(F.lit(1)).alias("rows"))
    write_parquet(dropped, quarantine_dir, mode="errorifexists")
    kept_n, quarantined_n = int(kept_obs.get["rows"]), int(quarantined_obs.get["rows"])
    log.info("kept %d rows, quarantined %d", kept_n, quarantined_n)
    return QuarantineResult(spark.read.parquet(cleaned_dir), spark.read.parquet(quarantine_dir), kept_n, quarantined_n)


# Decimal digits with an optional sign, point and exponent.
NUMBER_TEXT_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def load_typed_feed(spark: SparkSession, feed: DataFrame, table: str, root: str, schema: T.StructType = TYPED_FEED_SCHEMA) -> dict[str, int]:
    """Replace ``table`` with every row of a text feed, each column in its type of ``schema``.

    Missing cells and texts that do not convert are null. Returns for each column how many texts did not convert.
    """
    values, failed = [], []
    for field in schema.fields:
        text = f"nullif({S.quote(field.name)}, '')"
        value = S.from_text(text, field.dataType)
        if isinstance(field.dataType, T.DoubleType):
            value = f"CASE WHEN {text} RLIKE {S.literal(NUMBER_TEXT_PATTERN)} THEN try_cast({text} AS DOUBLE) END"
        values.append(f"{value} AS {S.quote(field.name)}")
        failed.append(f"{text} IS NOT NULL AND ({value}) IS NULL AS `_failed_{field.name}`")
    observation = Observation("typed feed")
    typed = feed.selectExpr(*values, *failed).observe(observation, *(F.count_if(f"_failed_{c}").alias(c) for c in schema.names))
    tables.replace_contents(spark, table, typed, root)
    return observation.get
