"""Analyses of rate denominators: missing population estimates and unannounced population rebases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    lag,
    map_filter,
    map_keys,
    median,
    trunc,
    try_element_at,
)

from wardhouse.analytics.regions import get_country_regions
from wardhouse.functions.periods import year_month
from wardhouse.functions.rates import implied_population, rate_per, variance_pct
from wardhouse.models.facts import FACT_KEY, with_population_by_year

# A month-on-month change in implied population above this percentage counts as a rebase.
REBASE_THRESHOLD_PCT = 2


def compute_rates_from_prior_estimates(
    readings_df: DataFrame, locations_df: DataFrame, population_df: DataFrame
) -> DataFrame:
    """Check country rates in years with no population estimate against the latest prior estimate.

    The as-of lookup searches a per-location map of estimates, which avoids a range join.
    """
    year = F.year("event_date")
    country_readings_df = readings_df.join(
        get_country_regions(locations_df), "source_location_code"
    )
    missing_estimate_df = with_population_by_year(
        country_readings_df, population_df
    ).filter(try_element_at("population_by_year", year).isNull())
    prior_estimates = map_filter(
        "population_by_year",
        lambda pop_year, population: (pop_year < year) & (population > 0),
    )
    matched_df = missing_estimate_df.withColumn(
        "population_year", array_max(map_keys(prior_estimates))
    ).withColumn("population", try_element_at("population_by_year", "population_year"))
    derived_rate = rate_per(1e6, col("reported_value"), col("population"))
    return matched_df.select(
        *FACT_KEY,
        "population_year",
        "population",
        (year - col("population_year")).alias("years_old"),
        derived_rate.alias("derived_per_million"),
        variance_pct(derived_rate, col("reported_per_million")).alias(
            "rate_variance_pct"
        ),
    )


def detect_population_rebases(readings_df: DataFrame) -> DataFrame:
    """Return months where the population implied by a location's counts and rates shifts beyond the threshold."""
    count = col("reported_value")
    rate = col("reported_per_million")
    monthly_df = (
        readings_df.filter((count > 0) & (rate > 0))
        .groupBy("source_location_code", trunc("event_date", "month").alias("month"))
        .agg(
            median(implied_population(count, rate)).alias("implied_population"),
            F.count("*").alias("facts_used"),
        )
    )
    month_window = Window.partitionBy("source_location_code").orderBy("month")
    previous_population = lag("implied_population").over(month_window)
    return monthly_df.select(
        "source_location_code",
        year_month(col("month")).alias("year_month"),
        year_month(lag("month").over(month_window)).alias("previous_month"),
        "implied_population",
        previous_population.alias("previous_population"),
        variance_pct(col("implied_population"), previous_population).alias(
            "change_pct"
        ),
        "facts_used",
    ).filter(F.abs("change_pct") > REBASE_THRESHOLD_PCT)
