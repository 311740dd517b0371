"""Lenient period dates and the calendar fields derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A period bound is a yyyy-MM-dd date, optionally followed by a space and a time of day.
PERIOD_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$"


def lenient_date_from_text(text: Column) -> Column:
    """The date a period text names, or null when the text is not a valid date.

    Impossible calendar dates (2024-02-30), other layouts (01/05/2024) and words give
    null rather than an error, so a malformed period never fails the job or drops the row.
    """
    return F.when(text.rlike(PERIOD_TEXT_PATTERN), F.substring(text, 1, 10).try_cast("date"))


def lenient_date(col: Column, dtype: T.DataType) -> Column:
    """Period bound as a date, whatever type the reader produced for it."""
    if isinstance(dtype, T.DateType):
        return col
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(col)
    return lenient_date_from_text(col.cast("string"))


def calendar_year(date: Column) -> Column:
    """Calendar year of a date as an int; null for a null date."""
    return F.year(date)


def month_full_name(date: Column) -> Column:
    """Full English month name ('January' .. 'December'); null for a null date."""
    return F.date_format(date, "MMMM")
