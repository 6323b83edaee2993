"""Imputation of ICU occupancy from hospital occupancy.

ICU occupancy lags hospital occupancy by a few days, so the predictor is the trailing nine-day
median hospital rate, scaled by a per-location ratio. Locations that never reported ICU occupancy
fall back to the geometric mean ratio of their region, then to that of all locations.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    exp,
    expr,
    isnull,
    lit,
    log,
    median,
    month,
    sort_array,
    try_divide,
    unix_date,
    when,
)

from wardhouse.operators.parallelism import salted_join
from wardhouse.sources.scratch import materialize

TRAILING_DAYS = 9

# Months held out from training to evaluate the prediction error.
TEST_MONTHS = (3, 6, 9, 12)


def estimate_icu(daily_rates: DataFrame) -> DataFrame:
    """Estimate ``icu`` for every row with a location, ``region``, date and positive ``hospital`` rate."""
    trailing_window = (
        Window.partitionBy("source_location_code")
        .orderBy(unix_date("event_date"))
        .rangeBetween(1 - TRAILING_DAYS, 0)
    )
    split = (
        when(isnull("icu"), "missing")
        .when(month("event_date").isin(*TEST_MONTHS), "test")
        .otherwise("train")
    )
    samples = materialize(
        daily_rates.filter(col("hospital") > 0)
        .withColumns(
            {
                "split": split,
                "recent": sort_array(collect_list("hospital").over(trailing_window)),
            }
        )
        .withColumn("recent", expr("recent[int(size(recent) / 2)]"))
    )
    ratio = when(col("split") == "train", try_divide("icu", "recent"))
    by_location = materialize(
        samples.groupBy("source_location_code", "region").agg(
            median(ratio).alias("place_ratio")
        )
    )
    by_region = by_location.groupBy("region").agg(
        _geometric_mean("place_ratio").alias("region_ratio")
    )
    global_ratio = by_location.agg(_geometric_mean("place_ratio")).scalar()
    ratios = salted_join(
        by_location, by_region, "region", "source_location_code", "left"
    ).drop("region")
    return samples.join(ratios, "source_location_code").select(
        "source_location_code",
        "event_date",
        col("hospital").alias("hospital_per_100k"),
        col("icu").alias("actual_icu_per_100k"),
        "split",
        (
            col("recent")
            * coalesce("place_ratio", "region_ratio", global_ratio, lit(0.0))
        ).alias("estimated_icu_per_100k"),
    )


def _geometric_mean(col_name: str) -> Column:
    """Compute the geometric mean, summing logs as decimals so the result is independent of task completion order."""
    return exp(avg(log(col_name).try_cast("decimal(18, 12)")))
