"""Data-quality operators for a table fed by repeated snapshots: repeats, versions, gaps, diffs.

Keys compare with nulls equal: grouping and windows treat nulls as one value, and
joins use null-safe equality, which Spark still plans as an equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.keys import null_safe_equal
from tidemark.schemas import MARKET_KEY, SERIES_KEY, TABLE_COLUMNS


def _oldest() -> Column:
    """Ordering value for a missing publication time: older than any real one."""
    return F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")


def dedupe_replayed_rows(df: DataFrame) -> DataFrame:
    """Distinct rows: exact repeats across all 28 columns collapse to one; revisions stay."""
    return df.select(*TABLE_COLUMNS).distinct()


def latest_per_market(df: DataFrame) -> DataFrame:
    """Per market key, the distinct rows carrying the key's greatest ``last_updated``.

    A missing publication time counts as the oldest; rows tying on the greatest time all stay.
    """
    version = F.coalesce(F.col("last_updated"), _oldest())
    w = Window.partitionBy(*MARKET_KEY)
    return (
        dedupe_replayed_rows(df)
        .withColumn("_latest", F.max(version).over(w))
        .filter(version == F.col("_latest"))
        .select(*TABLE_COLUMNS)
    )


def duplicate_key_report(df: DataFrame) -> DataFrame:
    """Market keys on two or more rows: row count, distinct versions, and whether all rows are equal."""
    distinct_rows = df.groupBy(*TABLE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct_rows.groupBy(*MARKET_KEY).agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        (F.count_distinct("last_updated") + F.max(F.col("last_updated").isNull().cast("int"))).alias("versions"),
    )
    return per_key.filter(F.col("rows") >= 2).select(
        *MARKET_KEY,
        F.col("rows").cast("bigint"),
        F.col("versions").cast("bigint"),
        (F.col("_distinct_rows") == 1).alias("identical"),
    )


def snapshot_diff(snapshot: DataFrame, table: DataFrame) -> DataFrame:
    """Market keys whose rows differ between a new snapshot and the table.

    'added': only in the snapshot; 'removed': only in the table; 'changed': in both
    with different sets of distinct rows. Each distinct row is tagged with the sides
    it occurs on, then tags are combined per key: two aggregations, no pairwise join.
    """
    tagged = snapshot.select(*TABLE_COLUMNS, F.lit(1).alias("_side")).unionByName(
        table.select(*TABLE_COLUMNS, F.lit(2).alias("_side"))
    )
    per_row = tagged.groupBy(*TABLE_COLUMNS).agg(F.bit_or("_side").alias("_sides"))
    per_key = per_row.groupBy(*MARKET_KEY).agg(
        F.bit_or("_sides").alias("_key_sides"),
        F.max((F.col("_sides") != 3).cast("int")).alias("_unmatched"),
    )
    change = (
        F.when(F.col("_key_sides") == 1, F.lit("added"))
        .when(F.col("_key_sides") == 2, F.lit("removed"))
        .when(F.col("_unmatched") == 1, F.lit("changed"))
    )
    return per_key.select(*MARKET_KEY, change.alias("change")).filter(F.col("change").isNotNull())


def upsert_snapshot(snapshot: DataFrame, table: DataFrame) -> DataFrame:
    """The table after merging a snapshot by market key: its rows replace the table's for each key it has."""
    snap = snapshot.select(*TABLE_COLUMNS)
    keys = snap.select(*MARKET_KEY).distinct()
    kept = table.select(*TABLE_COLUMNS).join(keys, null_safe_equal(table, keys, MARKET_KEY), "left_anti")
    return kept.unionByName(snap)


def _month_index(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def stale_markets(df: DataFrame) -> DataFrame:
    """Series whose last period begins before the latest period in the table, with months behind."""
    dated = df.filter(F.col("period_begin").isNotNull())
    latest = dated.select(F.max("period_begin")).scalar()
    last = dated.groupBy(*SERIES_KEY).agg(F.max("period_begin").alias("last_period_begin"))
    return last.filter(F.col("last_period_begin") < latest).select(
        *SERIES_KEY,
        "last_period_begin",
        (_month_index(latest) - _month_index(F.col("last_period_begin"))).cast("int").alias("months_behind"),
    )


def series_gaps(df: DataFrame) -> DataFrame:
    """First-of-month dates missing strictly inside each monthly series.

    Each series' distinct period starts are ordered with a window (a series holds at
    most one row per period, so its partition stays small); the months strictly
    between consecutive starts are the gaps.
    """
    series = ["table_id", "property_type_id", "is_seasonally_adjusted"]
    starts = (
        df.filter((F.col("period_duration") == 30) & F.col("period_begin").isNotNull())
        .select(*series, "period_begin")
        .distinct()
    )
    w = Window.partitionBy(*series).orderBy("period_begin")
    pairs = starts.withColumn("_next", F.lead("period_begin").over(w)).filter(F.col("_next").isNotNull())
    first_gap = F.add_months(F.trunc("period_begin", "month"), 1)
    last_gap = F.date_sub(F.col("_next"), 1)
    months = F.when(first_gap <= last_gap, F.sequence(first_gap, last_gap, F.expr("interval 1 month")))
    return pairs.select(*series, F.explode(months).alias("missing_period_begin"))


def city_directory(df: DataFrame) -> DataFrame:
    """One row per city (table_id): its latest name, state and metro code, and the periods it covers.

    The latest attributes come from the row with the greatest ``last_updated`` (missing
    counts as oldest; ties go to the greatest attribute values), taken as the maximum of a
    struct that leads with the publication time, so the choice is deterministic. A plain
    grouped aggregate with map-side partial aggregation.
    """
    latest = F.max(F.struct(
        F.coalesce(F.col("last_updated"), _oldest()).alias("v"),
        "city", "state", "state_code", "parent_metro_region_metro_code",
    ))
    return df.groupBy("table_id").agg(
        latest.alias("_l"),
        F.min("period_begin").alias("first_period_begin"),
        F.max("period_begin").alias("last_period_begin"),
        F.count(F.lit(1)).alias("rows"),
    ).select(
        "table_id", "_l.city", "_l.state", "_l.state_code", "_l.parent_metro_region_metro_code",
        "first_period_begin", "last_period_begin", "rows",
    )


def version_history(df: DataFrame) -> DataFrame:
    """Every distinct row with ``valid_to``, when a later version of its market observation replaced it, and ``is_current``.

    A missing publication time counts as the oldest. Different rows published at the same time share ``valid_to``.
    """
    newest_first = Window.partitionBy(*MARKET_KEY).orderBy(F.desc_nulls_last("last_updated"))
    newer = F.lag("last_updated").over(newest_first)
    # Set on the first row of each publication time only; the second window hands it to the others.
    marked = dedupe_replayed_rows(df).withColumn("_newer", F.when(~newer.eqNullSafe(F.col("last_updated")), newer))
    valid_to = F.last("_newer", ignorenulls=True).over(newest_first)
    return marked.select(*TABLE_COLUMNS, valid_to.alias("valid_to")).withColumn("is_current", F.col("valid_to").isNull())
