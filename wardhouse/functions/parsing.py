"""Parsing of trimmed strings into typed columns. Invalid input yields null instead of raising.

Spark's casts are too permissive for feed data (``12d`` casts to a double, ``2020`` to a date),
so each cast is guarded by a regex.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_replace,
    rint,
    timestamp_add,
    unix_micros,
    when,
)

from wardhouse.functions.text import trim

# Valid range of event dates, which bounds the length of every time series.
MIN_DATE = "1678-01-01"
MAX_DATE = "2261-12-31"

_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"
_NUMBER_PATTERN = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"
_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
)


def parse_date(text: Column) -> Column:
    """Parse a valid ``YYYY-MM-DD`` date between ``MIN_DATE`` and ``MAX_DATE`` inclusive."""
    return when(
        text.between(MIN_DATE, MAX_DATE) & text.rlike(_DATE_PATTERN),
        text.try_cast("date"),
    )


def parse_number(text: Column) -> Column:
    """Parse a finite number as a double. The sign, decimal point and exponent are optional."""
    number = when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))


def as_year(number: Column) -> Column:
    """Cast a whole number from 1 to 9999 to an integer; return null otherwise."""
    return when(
        number.between(1, 9999) & (number == rint(number)), number.try_cast("int")
    )


def parse_flag(text: Column) -> Column:
    """Return whether the string equals ``true``, ignoring case and surrounding whitespace. Null yields false."""
    return lower(trim(text)).eqNullSafe("true")


def parse_utc_moment(text: Column) -> Column:
    """Parse an ISO 8601 string with an offset into a UTC ``timestamp_ntz``, regardless of the session time zone."""
    with_seconds = regexp_replace(text, r"\A(.{16})(?!:)", "$1:00")
    micros = unix_micros(
        when(text.rlike(_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp"))
    )
    return timestamp_add("MICROSECOND", micros, lit("1970-01-01").cast("timestamp_ntz"))
