"""The feed cleaning: 58 raw columns in, 28 analysis-ready columns out.

Every step is a narrow transformation (projection or filter), so the whole cleaning
runs as one scan-filter-project stage with no shuffle, whatever the feed's size.
Steps take and return DataFrames so they compose with ``DataFrame.transform``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import (
    calendar_year,
    is_missing,
    lenient_date,
    month_full_name,
    strip_commas,
)
from tidemark.functions import sqltext as S
from tidemark.schemas import DERIVED_COLUMNS, FEED_COLUMNS, MEASURE_COLUMNS, PERIOD_COLUMNS


def select_columns(df: DataFrame, columns: list[str] = FEED_COLUMNS) -> DataFrame:
    """Keep the named columns in the given order.

    Names resolve regardless of case and take the requested spelling; a name absent
    from the input raises an analysis error when the plan is built.
    """
    return df.select(*[F.col(c).alias(c) for c in columns])


def strip_city_commas(df: DataFrame, column: str = "city") -> DataFrame:
    """Remove every comma from the city name, without trimming."""
    return df.withColumn(column, strip_commas(F.col(column)))


def cell_missing(df: DataFrame, column: str) -> Column:
    """Missing cell test for one column, by its type.

    Text is missing when null or empty; a double is missing when null or NaN, as
    ``dropna`` treats it; any other type only when null.
    """
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, T.StringType):
        return is_missing(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def any_missing(df: DataFrame, columns: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [cell_missing(df, c) for c in columns])


def drop_null_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop every row with a missing cell among ``columns`` (default: all columns)."""
    columns = columns or df.columns
    return df.filter(~any_missing(df, columns))


def cast_dates(df: DataFrame, columns: list[str] = PERIOD_COLUMNS) -> DataFrame:
    """Turn the period bounds into dates; malformed text becomes a null date, the row stays."""
    return df.withColumns({c: lenient_date(F.col(c), df.schema[c].dataType) for c in columns})


def extract_year(df: DataFrame, columns: list[str] = PERIOD_COLUMNS) -> DataFrame:
    """Append ``<bound>_in_years``, the calendar year of each bound as an int."""
    return df.withColumns({f"{c}_in_years": calendar_year(F.col(c)) for c in columns})


def month_name(df: DataFrame, columns: list[str] = PERIOD_COLUMNS) -> DataFrame:
    """Append ``<bound>_in_months``, the full English month name of each bound."""
    return df.withColumns({f"{c}_in_months": month_full_name(F.col(c)) for c in columns})


def _kept_sql(df: DataFrame, drop_nan: bool) -> str:
    missing = " OR ".join(S.cell_missing(c, df.schema[c].dataType) for c in FEED_COLUMNS)
    kept = f"NOT ({missing})"
    if drop_nan:
        nan_any = " OR ".join(S.reads_nan(m) for m in MEASURE_COLUMNS)
        kept = f"{kept} AND NOT ({nan_any})"
    return kept


def _cleaned_projection(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Commas, lenient dates, years and month names over the 24 selected columns, as one projection."""
    exprs = []
    for c in FEED_COLUMNS:
        if c == "city":
            exprs.append("regexp_replace(`city`, ',', '') AS `city`")
        elif c in PERIOD_COLUMNS:
            exprs.append(f"{S.lenient_date_of(c, df.schema[c].dataType)} AS `{c}`")
        else:
            exprs.append(S.quote(c))
    dated = df.selectExpr(*exprs, *(extra or []))
    derived = [f"year(`{c}`) AS `{c}_in_years`" for c in PERIOD_COLUMNS] + [
        f"date_format(`{c}`, 'MMMM') AS `{c}_in_months`" for c in PERIOD_COLUMNS
    ]
    return dated.selectExpr("*", *derived)


def clean_feed(df: DataFrame, drop_nan: bool = False) -> DataFrame:
    """The whole cleaning, in order: select, drop incomplete rows, strip commas, dates, years, months.

    Missing cells are tested on the selected text before commas are removed, so a city
    of ',' becomes '' and stays while an originally empty city drops the row. With
    ``drop_nan`` a measure reading NaN also drops the row, as it does under type inference.
    The whole cleaning is one filter and one projection, both inside generated code.
    """
    selected = select_columns(df)
    kept = selected.filter(F.expr(_kept_sql(selected, drop_nan)))
    return _cleaned_projection(kept)


def cleaning_verdicts(feed: DataFrame, drop_nan: bool = True) -> DataFrame:
    """Every feed row after the cleaning's projections, with ``_kept`` saying whether it survives.

    Nothing is filtered, so one pass can count dropped rows alongside the kept ones.
    """
    selected = select_columns(feed)
    return _cleaned_projection(selected, extra=[f"{_kept_sql(selected, drop_nan)} AS `_kept`"]).select(
        *FEED_COLUMNS, *DERIVED_COLUMNS, "_kept"
    )
