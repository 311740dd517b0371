"""Profiles of the raw feed that explain what the cleaning drops and why.

Each profile is one scan with partial (map-side) aggregation: the per-column counters
are computed as a single global aggregate and then unpivoted, so the work grows with
the feed while the shuffle carries one small row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import is_missing, is_present, lenient_date_from_text
from tidemark.functions import sqltext as S
from tidemark.schemas import FEED_COLUMNS, PERIOD_COLUMNS, TABLE_COLUMNS


def feed_null_profile(feed: DataFrame) -> DataFrame:
    """Per feed column: all rows, missing cells, 'NA' cells, 'NaN' cells and blank cells.

    The feed is unpivoted into (column, cell) pairs and counted per column, so the
    aggregate stays narrow (four counters) however wide the feed is, and partial
    aggregation leaves one row per column and task to shuffle.
    """
    names = feed.columns
    cells = feed.select(*[F.col(c).cast("string").alias(c) for c in names]).unpivot(
        [], names, "column_name", "cell"
    )
    cell = F.col("cell")
    counts = cells.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(is_missing(cell)).alias("missing_cells"),
        F.count_if(cell == F.lit("NA")).alias("na_cells"),
        F.count_if(cell == F.lit("NaN")).alias("nan_cells"),
        F.count_if(is_present(cell) & (F.regexp_replace(cell, r"\s", "") == F.lit(""))).alias("blank_cells"),
    )
    position = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("column_name")).cast("int")
    return _every_column(counts, names).select(position.alias("position"), "column_name", "total_rows", "missing_cells",
                                               "na_cells", "nan_cells", "blank_cells")


def _every_column(counts: DataFrame, names: list[str]) -> DataFrame:
    """Counts by ``column_name``, with zeros for columns of an empty feed."""
    columns = counts.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, names))).alias("column_name"))
    return columns.join(counts, "column_name", "left").fillna(0)


def drop_reason_counts(feed: DataFrame, columns: list[str] = FEED_COLUMNS) -> DataFrame:
    """Per selected column: rows where it is missing, and rows where it is the first missing cell.

    Each row is tagged with the position of its first missing cell, then the missing
    flags are unpivoted and counted per column. The first-missing counts partition the
    dropped rows, so they sum to the rows the cleaning drops.
    """
    flags = [f"{S.is_missing_text(f'CAST({S.quote(c)} AS STRING)')} AS `{c}`" for c in columns]
    first = "coalesce(" + ", ".join(
        f"CASE WHEN {S.is_missing_text(f'CAST({S.quote(c)} AS STRING)')} THEN {i} END" for i, c in enumerate(columns)
    ) + ", -1) AS _first"
    tagged = feed.selectExpr(*flags, first)
    cells = tagged.unpivot(["_first"], columns, "column_name", "missing")
    position = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name")) - 1
    per_column = cells.groupBy("column_name").agg(
        F.count_if(F.col("missing")).alias("rows_missing"),
        F.count_if(F.col("_first") == position).alias("first_missing"),
    )
    return _every_column(per_column, columns).select("column_name", "rows_missing", "first_missing")


def invalid_period_values(feed: DataFrame, columns: list[str] = PERIOD_COLUMNS) -> DataFrame:
    """Period texts that are present but do not name a valid date, with their row counts."""
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    )
    return (
        feed.select(cells.alias("e"))
        .select("e.*")
        .filter(is_present(F.col("value")) & lenient_date_from_text(F.col("value")).isNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def city_name_variants(feed: DataFrame) -> DataFrame:
    """Regions whose city is spelled in more than one way, with all spellings in code-point order.

    Spellings are first counted per (region, spelling), so the per-region step only
    sees distinct spellings, never the region's rows.
    """
    spellings = (
        feed.filter(F.col("table_id").isNotNull() & is_present(F.col("city")))
        .groupBy("table_id", "city")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        spellings.groupBy("table_id")
        .agg(
            F.array_sort(F.collect_list("city")).alias("spellings"),
            F.sum("n").alias("rows"),
        )
        .filter(F.size("spellings") >= 2)
    )


def quarantine(feed: DataFrame, columns: list[str] = FEED_COLUMNS) -> DataFrame:
    """Feed rows the cleaning drops, as their selected text plus the names of their missing cells."""
    selected = feed.select(*[F.col(c).cast("string").alias(c) for c in columns])
    any_missing = " OR ".join(S.is_missing_text(S.quote(c)) for c in columns)
    names = ", ".join(f"CASE WHEN {S.is_missing_text(S.quote(c))} THEN '{c}' END" for c in columns)
    return selected.filter(F.expr(any_missing)).selectExpr("*", f"array_compact(array({names})) AS missing_columns")


def dataset_shape(feed: DataFrame, columns: list[str] = FEED_COLUMNS) -> DataFrame:
    """Row and column counts before and after cleaning, in one pass over the feed."""
    kept = F.expr("NOT (" + " OR ".join(S.is_missing_text(f"CAST({S.quote(c)} AS STRING)") for c in columns) + ")")
    return feed.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.lit(len(feed.columns)).cast("int").alias("columns_before"),
        F.count_if(kept).alias("rows_after"),
        F.lit(len(TABLE_COLUMNS)).cast("int").alias("columns_after"),
    )
