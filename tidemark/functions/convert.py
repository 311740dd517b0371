"""Strict text-to-type conversions used when feed text is loaded into the typed table.

Each function returns null when the text does not convert; callers compare with the
input to tell a failed conversion (non-null in, null out) from a genuinely empty cell.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.dates import lenient_date_from_text

INTEGER_TEXT_PATTERN = r"^[+-]?[0-9]+$"
TIMESTAMP_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def int_from_text(text: Column) -> Column:
    """A whole number within 32 bits; '30.0', '2.7' and words give null."""
    return F.when(text.rlike(INTEGER_TEXT_PATTERN), text.try_cast("int"))


def double_from_text(text: Column) -> Column:
    """Any number, including NaN and Infinity; 'NA' and words give null."""
    return F.when(~text.rlike("[0-9.][dDfF] *$"), text.try_cast("double"))


def timestamp_ntz_from_text(text: Column) -> Column:
    """A yyyy-MM-dd HH:mm:ss time without zone; other layouts give null."""
    return F.when(text.rlike(TIMESTAMP_TEXT_PATTERN), text.try_cast("timestamp_ntz"))


def from_text(text: Column, target: T.DataType) -> Column:
    """Convert feed text to a table type under the strict rules above."""
    if isinstance(target, T.IntegerType):
        return int_from_text(text)
    if isinstance(target, T.DoubleType):
        return double_from_text(text)
    if isinstance(target, T.TimestampNTZType):
        return timestamp_ntz_from_text(text)
    if isinstance(target, T.DateType):
        return lenient_date_from_text(text)
    return text.cast(target)


def failed(original: Column, converted: Column) -> Column:
    """True where a present value did not survive conversion."""
    return original.isNotNull() & converted.isNull()
