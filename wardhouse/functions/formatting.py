"""Display formatting for reports. Output is in English regardless of the system locale."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, date_format, format_number, lit

NULL_PLACEHOLDER = "-"


def format_display_number(number: Column, decimals: int = 0) -> Column:
    """Format a number with thousands separators, e.g. ``12,345.60``. Nulls become ``NULL_PLACEHOLDER``."""
    return coalesce(format_number(number, decimals), lit(NULL_PLACEHOLDER))


def shown_date(day: Column) -> Column:
    """Format a date for display, e.g. ``5 Mar 2021``. Nulls become ``NULL_PLACEHOLDER``."""
    return coalesce(date_format(day, "d MMM yyyy"), lit(NULL_PLACEHOLDER))
