"""Column expressions for date keys, period labels and period start dates."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat,
    date_format,
    dayofmonth,
    extract,
    lit,
    lpad,
    make_date,
    month,
    substring,
    weekday,
    weekofyear,
    year,
)


def timestamp_literal(value: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def date_key(day: Column) -> Column:
    """Return the date as a YYYYMMDD integer key."""
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def year_month(day: Column) -> Column:
    """Return the year-month label, e.g. ``2022-01``."""
    return date_format(day, "yyyy-MM")


def quarter_label(day: Column) -> Column:
    """Return the quarter label, e.g. ``2022-Q1``."""
    return date_format(day, "yyyy-'Q'Q")


def iso_year(day: Column) -> Column:
    """Return the ISO week-numbering year."""
    return extract(lit("YEAROFWEEK"), day)


def iso_day_of_week(day: Column) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day) + 1


def iso_week_label(day: Column) -> Column:
    """Return the ISO week label, e.g. ``2022-W03``."""
    week = lpad(weekofyear(day).cast("string"), 2, "0")
    return concat(iso_year(day).cast("string"), lit("-W"), week)


def financial_year(day: Column) -> Column:
    """Return the calendar year in which the date's financial year (July to June) starts."""
    return year(add_months(day, -6))


def financial_year_start(day: Column) -> Column:
    """Return the first day (1 July) of the date's financial year."""
    return make_date(financial_year(day), lit(7), lit(1))


def financial_year_label(day: Column) -> Column:
    """Return the financial year label, e.g. ``2021-22``."""
    start_year = financial_year(day)
    return concat(
        start_year.cast("string"),
        lit("-"),
        substring((start_year + 1).cast("string"), -2, 2),
    )
