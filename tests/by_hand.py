"""Helpers for tests with hand-calculated expected results. All locations and figures are synthetic."""

from datetime import date

from tests.tables import line, add_line_numbers


def activity(*series) -> list[tuple]:
    """Build activity feed rows from (location code, indicator label, reports) tuples.

    ``reports`` maps a date (an integer means that day of March 2021) to a count or a (count, rate) tuple.
    """
    observations = [
        (
            (
                day
                if isinstance(day, str)
                else str(date.fromordinal(date(2021, 2, 28).toordinal() + day))
            ),
            value,
            indicator,
            code,
        )
        for code, label, reports in series
        for day, report in reports.items()
        for indicator, value in zip(
            [label, f"{label} per million"],
            report if isinstance(report, tuple) else [report],
        )
        if value is not None
    ]
    return [line(*observation) for observation in add_line_numbers(observations)]


def countries(*locations) -> list[tuple]:
    """Build country list rows from (code, name, region, sub-region) tuples."""
    return add_line_numbers(
        (name, code[:2], code, None, region, sub_region, None)
        for code, name, region, sub_region in locations
    )


def make_district_overrides(*districts) -> list[tuple]:
    """Build district override rows from (code, parent code) tuples."""
    return add_line_numbers(
        (code, "District", "Sub-national", parent, None, None, "false")
        for code, parent in districts
    )


def population(*estimates) -> list[tuple]:
    """Build population estimate rows from (code, year, population count) tuples."""
    return add_line_numbers(
        (code, code, str(year), str(count)) for code, year, count in estimates
    )


def shown(df, columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples (nulls last), with dates as strings and floats rounded to six decimals."""

    def normalize_value(value):
        return (
            str(value)
            if isinstance(value, date)
            else round(value, 6) if isinstance(value, float) else value
        )

    records = [
        tuple(map(normalize_value, row)) for row in df.select(columns.split()).collect()
    ]
    return sorted(records, key=lambda row: [(value is None, value) for value in row])
