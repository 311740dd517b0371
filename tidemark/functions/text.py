"""Text helpers for raw feed cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_commas(text: Column) -> Column:
    """Remove every comma, keeping all other characters and white space."""
    return F.regexp_replace(text, ",", "")


def is_missing(cell: Column) -> Column:
    """A feed cell is missing when it is null or the empty string."""
    return cell.isNull() | (cell == F.lit(""))


def is_present(cell: Column) -> Column:
    return cell.isNotNull() & (cell != F.lit(""))
