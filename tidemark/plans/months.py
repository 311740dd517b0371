"""A refresh that rewrites only the months that changed.

The table is cut into parts, one for each state and calendar month of ``period_begin``. Each part has a fingerprint of its
rows, kept from the last refresh, so finding the changed parts reads the new rows only. Changed parts go to
new folders, all others stay where they are, and readers switch to the new set of parts in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import tables
from tidemark.schemas import TABLE_COLUMNS, TABLE_SCHEMA
from tidemark.session import unique_name

PARTS = "tidemark.months.parts"
_PART = "part bigint, state_code string, month date, row_count bigint, print_a decimal(38,0), print_b decimal(38,0), folder string"
# Equal for equal state and month; nulls count as a value of their own.
_PART_ID = "xxhash64(state_code IS NULL, state_code, trunc(period_begin, 'MM')) AS part"


def fingerprints(rows: DataFrame) -> DataFrame:
    """Each part's row count and two sums of row hashes: equal exactly if the rows are, in any order and with repeats."""
    cells = ", ".join(f"{c} IS NULL, {c}" for c in TABLE_COLUMNS)  # hashes skip nulls
    hashed = rows.selectExpr(
        _PART_ID, "state_code", "trunc(period_begin, 'MM') AS month", f"xxhash64({cells}) AS a", f"xxhash64('second', {cells}) AS b"
    )
    sums = [F.sum(F.col(h).cast("decimal(20,0)")).cast("decimal(38,0)").alias(f"print_{h}") for h in ("a", "b")]
    return hashed.groupBy("part", "state_code", "month").agg(F.count("*").alias("row_count"), *sums)


def refresh_changed_months(spark: SparkSession, rows: DataFrame, name: str, root: str) -> DataFrame:
    """Make the table ``name`` equal ``rows``, writing only the parts that differ below ``root``, a folder for this run.

    A missing table is created. Returns ``state_code``, ``month`` (null without a date), ``rows_before``, ``rows_after`` and ``rewritten``
    for each part before or after. ``rows`` are read twice and must not change in between.
    """
    before = spark.createDataFrame([], _PART)
    if spark.catalog.tableExists(name):
        before = spark.read.schema(_PART).parquet(tables.table_property(spark, name, PARTS))
    old = before.select("part", *[F.col(c).alias(f"old_{c}") for c in before.columns if c != "part"])
    same = F.struct("row_count", "print_a", "print_b").eqNullSafe(F.struct("old_row_count", "old_print_a", "old_print_b"))
    compared = f"{root}/compared"
    fingerprints(rows).join(old, "part", "full").withColumn("rewritten", ~same).write.parquet(compared)
    parts = spark.read.parquet(compared)

    changed = parts.filter("rewritten AND row_count > 0").select("part")
    written = f"{root}/rows"
    chosen = rows.selectExpr(*TABLE_COLUMNS, _PART_ID).join(changed, "part", "left_semi")
    chosen.hint("rebalance", "part").write.partitionBy("part").parquet(written)
    folder = F.when(F.col("rewritten"), F.concat(F.lit(f"{written}/part="), F.col("part").cast("string"))).otherwise(F.col("old_folder"))
    after = parts.filter("row_count > 0").withColumn("folder", folder).select(*before.columns)
    after.write.parquet(f"{root}/parts")
    _publish(spark, name, f"{root}/parts")
    zero = F.lit(0).cast("long")
    return parts.select(
        F.coalesce("state_code", "old_state_code").alias("state_code"), F.coalesce("month", "old_month").alias("month"),
        F.coalesce("old_row_count", zero).alias("rows_before"), F.coalesce("row_count", zero).alias("rows_after"), "rewritten",
    )


def _publish(spark: SparkSession, name: str, parts: str) -> None:
    """Name every part's folder in a new partitioned table, and point the view to it."""
    version = unique_name(f"{name}_parts")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TABLE_SCHEMA.fields)
    spark.sql(f"CREATE TABLE {version} ({columns}, part BIGINT) USING parquet PARTITIONED BY (part) LOCATION '{parts}-table'")
    # One entry for each state and month: the catalog needs them all, and their number doesn't grow with the rows.
    folders = spark.read.schema(_PART).parquet(parts).select("part", "folder").collect()
    for start in range(0, len(folders), 1000):
        listed = " ".join(f"PARTITION (part = {f['part']}) LOCATION '{f['folder']}'" for f in folders[start:start + 1000])
        spark.sql(f"ALTER TABLE {version} ADD {listed}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{PARTS}' = '{parts}') AS SELECT {', '.join(TABLE_COLUMNS)} FROM {version}")
