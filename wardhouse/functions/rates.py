"""Population-adjusted rates and reconciliation of derived against published rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, nullifzero, try_divide, when

ALIGNED = "Aligned"
VINTAGE_DIFFERENCE = "Vintage difference"
DEFINITIONAL_MISMATCH = "Definitional mismatch"


def rate_per(rate_base: float, count: Column, population: Column) -> Column:
    """Return the count per ``rate_base`` people, or null if the population is not positive."""
    return when(population > 0, try_divide(count, population / rate_base))


def variance_pct(derived: Column, published: Column) -> Column:
    """Return the percentage difference of ``derived`` from ``published``, or null if the latter is not positive."""
    return when(published > 0, try_divide(100 * (derived - published), published))


def implied_population(count: Column, per_million: Column) -> Column:
    """Derive the publisher's population denominator from a count and its per-million rate."""
    return try_divide(count, per_million / 1e6)


def agreement_grade(median_variance: Column) -> Column:
    """Grade the variance: up to 2% is noise, up to 10% a population vintage difference, else a definition mismatch."""
    abs_pct = F.abs(median_variance)
    return (
        when(abs_pct <= 2, ALIGNED)
        .when(abs_pct <= 10, VINTAGE_DIFFERENCE)
        .otherwise(DEFINITIONAL_MISMATCH)
    )


def rounded_percentage(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts as a percentage, rounded half up to two decimal places.

    Uses integer arithmetic to avoid floating-point error when rounding ties.
    """
    numerator = numerator.cast("decimal(20)")
    denominator = denominator.cast("decimal(20)")
    return (
        call_function(
            "div", numerator * 20000 + denominator, nullifzero(denominator * 2)
        )
        / 100
    )
