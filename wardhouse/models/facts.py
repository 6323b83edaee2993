"""Fact tables for daily hospital activity and annual population.

A *reading* is an activity fact before dimension lookups: one row per location code, date and
indicator, with the count and the published rate as separate columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    rint,
    struct,
    try_element_at,
    when,
    year,
)

from wardhouse.functions.labels import (
    COUNT_UNIT,
    RATE_UNIT,
    label_attributes,
    measure_no,
)
from wardhouse.functions.periods import date_key
from wardhouse.functions.rates import rate_per, variance_pct
from wardhouse.models.dimensions import UNKNOWN_KEY, with_location_key

FACT_KEY = ["source_location_code", "event_date", "indicator_code"]
FACT_SERIES = ["source_location_code", "indicator_code"]
DIMENSION_KEYS = ["date_key", "location_key", "indicator_key"]

# Estimates this large are implausible and come close to overflowing a bigint.
POPULATION_LIMIT = 1e18


def filter_valid_activity(staged: DataFrame) -> DataFrame:
    """Drop staged rows with a negative value, which marks a retracted figure."""
    return staged.filter(~col("is_negative_value"))


def get_series_endpoints(valid_activity: DataFrame) -> DataFrame:
    """Return the first and last date per location and label, which is all the dimensions need."""
    series = valid_activity.groupBy(
        "source_location_code", "source_indicator_label", "meaning_no"
    )
    endpoints = series.agg(
        explode(array(F.min("event_date"), F.max("event_date"))).alias("event_date")
    )
    attributes = label_attributes(col("meaning_no"))
    return endpoints.withColumns(
        {name: attributes[name] for name in ("base_indicator_code", "unit")}
    ).drop("meaning_no")


def filter_valid_population(staged: DataFrame) -> DataFrame:
    """Keep plausible country-level estimates. Aggregates are excluded to avoid double counting."""
    population = col("population")
    return staged.filter(
        ~col("is_aggregate") & (population > 0) & (population < POPULATION_LIMIT)
    )


def yearly_population(estimates: DataFrame) -> DataFrame:
    """Return the valid estimates by location code and year, rounded half to even to integers."""
    return estimates.select(
        col("iso_alpha_3").alias("source_location_code"),
        "calendar_year",
        rint("population").try_cast("bigint").alias("population"),
    )


def build_population_facts(population: DataFrame, locations: DataFrame) -> DataFrame:
    """Build the annual population snapshot fact, keyed to the location dimension."""
    return with_location_key(population, locations).select(
        "location_key",
        "calendar_year",
        "population",
        (col("population") / 1e6).alias("population_millions"),
        "source_location_code",
    )


def value_for_unit(unit: str, value_column: str = "metric_value") -> Column:
    """Return ``value_column`` for rows with the given unit, and null otherwise."""
    return when(col("unit") == unit, col(value_column))


def readings(activity: DataFrame) -> DataFrame:
    """Pivot valid activity rows into readings, taking the maximum value across variants of a label."""
    indicator_no = measure_no(col("meaning_no")).alias("indicator_code")
    pivoted = activity.groupBy("source_location_code", "event_date", indicator_no).agg(
        F.max(value_for_unit(COUNT_UNIT)).alias("reported_value"),
        F.max(value_for_unit(RATE_UNIT)).alias("reported_per_million"),
        bool_or("is_statistical_outlier").alias("is_statistical_outlier"),
        F.max("line_no").alias("last_line_no"),
    )
    indicator_code = label_attributes(col("indicator_code"))["base_indicator_code"]
    return pivoted.withColumns(
        {
            "indicator_code": indicator_code,
            "reported_per_100k": col("reported_per_million") / 10,
        }
    )


def with_population_by_year(df: DataFrame, population: DataFrame) -> DataFrame:
    """Add ``population_by_year``, a map from year to population for each row's location.

    With one row per location, the only join key is the location code, which the facts are already
    partitioned by. This avoids shuffling the facts even when the estimates are too large to broadcast.
    """
    population_lookup = population.groupBy("source_location_code").agg(
        map_from_entries(collect_list(struct("calendar_year", "population"))).alias(
            "population_by_year"
        )
    )
    return df.join(population_lookup, "source_location_code", "left")


def with_indicator_key(df: DataFrame, indicators: DataFrame) -> DataFrame:
    """Add ``indicator_key``, defaulting to Unknown."""
    key_lookup = indicators.groupBy("indicator_code").agg(
        F.min("indicator_key").alias("indicator_key")
    )
    keyed = df.join(broadcast(key_lookup), "indicator_code", "left")
    return keyed.withColumn(
        "indicator_key", coalesce("indicator_key", lit(UNKNOWN_KEY))
    )


def build_activity_facts(
    readings: DataFrame,
    locations: DataFrame,
    indicators: DataFrame,
    population: DataFrame,
) -> DataFrame:
    """Add dimension keys to the readings and recompute rates from the population to validate the published ones.

    Each lookup is unique on its join key, so Spark eliminates joins whose columns a query doesn't use.
    """
    value_col = col("reported_value")
    population_col = col("population")
    enriched = with_population_by_year(
        with_location_key(readings, locations), population
    ).withColumn("population", try_element_at("population_by_year", year("event_date")))
    return with_indicator_key(enriched, indicators).select(
        date_key(col("event_date")).alias("date_key"),
        "location_key",
        "indicator_key",
        "source_location_code",
        "indicator_code",
        "event_date",
        value_col,
        "reported_per_million",
        "reported_per_100k",
        population_col,
        rate_per(1e6, value_col, population_col).alias("derived_per_million"),
        rate_per(1e5, value_col, population_col).alias("derived_per_100k"),
        variance_pct(
            rate_per(1e6, value_col, population_col), col("reported_per_million")
        ).alias("rate_variance_pct"),
        "is_statistical_outlier",
        population_col.isNull().alias("is_population_unknown"),
    )
