"""Approximate aggregations. Each task shuffles one bounded-size sketch per group, regardless of the row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    trunc,
    xxhash64,
    year,
)

from wardhouse.functions.periods import year_month
from wardhouse.functions.rates import agreement_grade, implied_population
from wardhouse.models.dimensions import UNKNOWN
from wardhouse.staging.activity import OBSERVATION_KEY

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Distinct-count sketches retain 2**14 hashes: exact up to that cardinality, with a 0.8% standard error above it.
HLL_LG_CONFIG_K = 14

# Number of buckets for pre-aggregating each month's sketches, so that no single task merges them all.
MERGE_GROUPS = 256

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def grade_rate_agreement(facts: DataFrame) -> DataFrame:
    """Compute each location's median rate variance, implied population and agreement grade across all measures."""
    population = implied_population(col("reported_value"), col("reported_per_million"))
    return (
        facts.filter(isnotnull("rate_variance_pct"))
        .groupBy("location_key", "source_location_code")
        .agg(
            count("*").alias("rows_compared"),
            percentile_approx("rate_variance_pct", 0.5, QUANTILE_ACCURACY).alias(
                "median_variance_pct"
            ),
            percentile_approx(population, 0.5, QUANTILE_ACCURACY).alias(
                "implied_population"
            ),
        )
        .withColumn(
            "denominator_agreement", agreement_grade(col("median_variance_pct"))
        )
    )


def compute_rate_percentiles(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and the maximum of the published rate per measure, region and year."""
    rate_col = "reported_per_100k"
    quantiles = percentile_approx(
        rate_col, list(PERCENTILES.values()), QUANTILE_ACCURACY
    )
    return (
        readings.filter(isnotnull(rate_col))
        .join(
            locations.select("source_location_code", "region"),
            "source_location_code",
            "left",
        )
        .fillna(UNKNOWN, ["region"])
        .groupBy("indicator_code", "region", year("event_date").alias("calendar_year"))
        .agg(
            count("*").alias("fact_rows"),
            *(quantiles[index].alias(name) for index, name in enumerate(PERCENTILES)),
            F.max(rate_col).alias("max_per_100k"),
        )
    )


def estimate_feed_cardinality(records: DataFrame) -> DataFrame:
    """Count records and estimate distinct locations and observations per ingestion month, per year and overall.

    Sketches are built once per month and then merged into the longer periods. A theta sketch
    retains the smallest hashes, so duplicates and row order do not affect its estimate.
    """
    bucketed = records.withColumns(
        {
            "month": trunc(to_date("fetched_at"), "month"),
            "merger": spark_partition_id() % MERGE_GROUPS,
        }
    )
    partials = bucketed.groupBy("month", "merger").agg(
        count("*").alias("line_count"),
        theta_sketch_agg(xxhash64("source_location_code"), HLL_LG_CONFIG_K).alias(
            "places"
        ),
        theta_sketch_agg(xxhash64(*OBSERVATION_KEY), HLL_LG_CONFIG_K).alias("figures"),
    )
    sketch_cols = ["places", "figures"]
    aggs = [
        F.sum("line_count").alias("line_count"),
        *(theta_union_agg(name, HLL_LG_CONFIG_K).alias(name) for name in sketch_cols),
    ]
    labels = array(year_month(col("month")), date_format("month", "yyyy"), lit("all"))
    periods = (
        partials.groupBy("month")
        .agg(*aggs)
        .withColumn("period", explode(labels))
        .groupBy("period")
        .agg(*aggs)
    )
    return periods.withColumns(
        {name: theta_sketch_estimate(name) for name in sketch_cols}
    )
