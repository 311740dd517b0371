"""The same column rules as SQL expression text, for projections with many columns.

Building hundreds of expressions through the Column API costs one JVM round trip per
node; a projection of SQL text is parsed on the JVM side in one call. These builders
take a column reference (name or expression text) and return expression text.
"""

from __future__ import annotations

from pyspark.sql import types as T

from tidemark.functions.convert import INTEGER_TEXT_PATTERN, TIMESTAMP_TEXT_PATTERN
from tidemark.functions.dates import PERIOD_TEXT_PATTERN


def quote(name: str) -> str:
    return f"`{name}`"


def literal(text: str) -> str:
    """A SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def lenient_date(text: str) -> str:
    return (f"CASE WHEN {text} RLIKE {literal(PERIOD_TEXT_PATTERN)} "
            f"THEN try_cast(substring({text}, 1, 10) AS DATE) END")


def lenient_date_of(name: str, dtype: T.DataType) -> str:
    """Period bound as a date, whatever type the reader produced for column ``name``."""
    col = quote(name)
    if isinstance(dtype, T.DateType):
        return col
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return f"to_date({col})"
    return lenient_date(f"CAST({col} AS STRING)")


def int_from_text(text: str) -> str:
    return f"CASE WHEN {text} RLIKE {literal(INTEGER_TEXT_PATTERN)} THEN try_cast({text} AS INT) END"


def double_from_text(text: str) -> str:
    # A cast alone would read Java literals such as 12d.
    return f"CASE WHEN NOT {text} RLIKE '[0-9.][dDfF] *$' THEN try_cast({text} AS DOUBLE) END"


def timestamp_ntz_from_text(text: str) -> str:
    return f"CASE WHEN {text} RLIKE {literal(TIMESTAMP_TEXT_PATTERN)} THEN try_cast({text} AS TIMESTAMP_NTZ) END"


def from_text(text: str, target: T.DataType) -> str:
    if isinstance(target, T.IntegerType):
        return int_from_text(text)
    if isinstance(target, T.DoubleType):
        return double_from_text(text)
    if isinstance(target, T.TimestampNTZType):
        return timestamp_ntz_from_text(text)
    if isinstance(target, T.DateType):
        return lenient_date(text)
    return f"CAST({text} AS {target.simpleString().upper()})"


def is_missing_text(text: str) -> str:
    return f"({text} IS NULL OR {text} = '')"


def cell_missing(name: str, dtype: T.DataType) -> str:
    """Missing cell by type: text null or empty, double null or NaN, other types null."""
    col = quote(name)
    if isinstance(dtype, T.StringType):
        return is_missing_text(col)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return f"({col} IS NULL OR isnan({col}))"
    return f"({col} IS NULL)"


def reads_nan(name: str) -> str:
    """True when a measure cell reads NaN, as text or as a double."""
    return f"coalesce(isnan({double_from_text(f'CAST({quote(name)} AS STRING)')}), false)"
