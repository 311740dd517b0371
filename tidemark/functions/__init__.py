"""Column expressions shared by the operators: built-in Spark functions only."""

from tidemark.functions.convert import (
    double_from_text,
    failed,
    from_text,
    int_from_text,
    timestamp_ntz_from_text,
)
from tidemark.functions.dates import (
    calendar_year,
    lenient_date,
    lenient_date_from_text,
    month_full_name,
)
from tidemark.functions.text import is_missing, is_present, strip_commas

__all__ = [
    "calendar_year",
    "double_from_text",
    "failed",
    "from_text",
    "int_from_text",
    "is_missing",
    "is_present",
    "lenient_date",
    "lenient_date_from_text",
    "month_full_name",
    "strip_commas",
    "timestamp_ntz_from_text",
]
