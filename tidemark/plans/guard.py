"""A refresh that refuses a feed whose figures look wrong, before the table changes.

The medians of the ten measures are compared with the table's. They come from quantile sketches, which take one pass
over ten columns and a few kilobytes for each task, however many rows there are.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import tables
from tidemark.plans.refresh import monthly_refresh
from tidemark.schemas import MEASURE_COLUMNS

log = logging.getLogger(__name__)
# Medians are then off by less than half a percent of the rows.
SKETCH_SIZE = 1000


def measure_medians(rows: DataFrame, name: str) -> DataFrame:
    """``measure`` and its median under ``name``, for each of the ten measures; nulls and NaN don't count."""
    sketches = rows.agg(*[F.expr(f"kll_sketch_agg_double(nanvl({c}, NULL), {SKETCH_SIZE})").alias(c) for c in MEASURE_COLUMNS])
    median = "CASE WHEN kll_sketch_get_n_double({c}) > 0 THEN kll_sketch_get_quantile_double({c}, 0.5D) END"
    pairs = ", ".join(f"'{c}', {median.format(c=c)}" for c in MEASURE_COLUMNS)
    return sketches.selectExpr(f"stack({len(MEASURE_COLUMNS)}, {pairs}) AS (measure, {name})")


def compare_measures(table: DataFrame, snapshot: DataFrame, low: float = 0.2, high: float = 5.0) -> DataFrame:
    """Per measure both medians, their ``ratio``, and ``accepted``: whether it lies from ``low`` to ``high``.

    Without a ratio (a median is missing, or the table's is 0) the measure isn't accepted.
    """
    both = measure_medians(table, "table_median").join(measure_medians(snapshot, "snapshot_median"), "measure")
    ratio = F.try_divide("snapshot_median", "table_median")
    return both.withColumn("ratio", ratio).withColumn("accepted", F.coalesce(F.col("ratio").between(low, high), F.lit(False)))


def guarded_refresh(spark: SparkSession, feed: DataFrame, work_dir: str, table: str, low: float = 0.2, high: float = 5.0) -> DataFrame:
    """Refresh ``table`` from ``feed`` if all measures are accepted, else leave it unchanged and log why.

    Returns the comparison of ``compare_measures``, made before the table changed.
    """

    def publish(rows: DataFrame) -> DataFrame:
        path = f"{work_dir}/measures"
        compare_measures(spark.table(table), rows, low, high).write.parquet(path)
        measures = spark.read.parquet(path)
        refused = measures.filter("NOT accepted").collect()  # ten measures at most
        for r in refused:
            log.warning("feed refused: median of %s is %s, in the table %s", r["measure"], r["snapshot_median"], r["table_median"])
        if not refused:
            tables.replace_contents(spark, table, rows, f"{work_dir}/table")
        return measures

    return monthly_refresh(spark, feed, work_dir, table, publish=publish).published
