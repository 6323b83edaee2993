"""Short-term forecasting for all locations in parallel.

Occupancy grows and decays exponentially, so the model is a damped trend on the log scale. Slope
and level are medians, which makes them robust to a single outlier. The model is fitted with window
functions over each location's series and needs no shuffle beyond the one that builds the facts.
"""

import sys

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    exp,
    greatest,
    lead,
    least,
    lit,
    log,
    median,
    unix_date,
    when,
)

HORIZON_DAYS = 14
BASELINE_REPORTS = 28

# The slope is the median of the last SLOPE_REPORTS rates of change, each over a lag of SLOPE_REPORTS reports.
SLOPE_REPORTS = 5
LEVEL_REPORTS = 3

# Fraction of the trend that carries over to the next day.
DAMPING = 0.9

# Added to rates before the log transform to avoid log(0).
_OFFSET = 0.1

# Maximum plausible daily growth or decay on the log scale.
_MAX_SLOPE = 0.3


def backtest(rates: DataFrame) -> DataFrame:
    """Forecast the last 14 days of each location's ``rate`` from prior history, alongside a naive mean baseline."""
    window = Window.partitionBy("source_location_code")
    desc_window = window.orderBy(desc("event_date"))
    day = unix_date("event_date")
    log_rate = log(col("rate") + _OFFSET)
    age = col("age")
    log_delta, day_delta = (
        value - lead(value, SLOPE_REPORTS).over(desc_window)
        for value in (log_rate, day)
    )

    # Age ranks the historical reports by recency, starting at 1; holdout reports have age 0.
    ranked = (
        rates.withColumn("is_history", day <= F.max(day).over(window) - HORIZON_DAYS)
        .withColumns(
            {
                "age": count_if("is_history").over(desc_window),
                "change": log_delta / day_delta,
            }
        )
        .filter(age <= BASELINE_REPORTS)
    )
    with_slope = ranked.withColumns(
        {
            "history": F.max(age).over(window),
            "days_ahead": day - F.max(when(age > 0, day)).over(window),
            "baseline_per_100k": avg(when(age > 0, col("rate"))).over(window),
            "slope": median(when(age.between(1, SLOPE_REPORTS), col("change"))).over(
                window
            ),
        }
    )
    slope = _clamp(col("slope"), -_MAX_SLOPE, _MAX_SLOPE)
    level = median(
        when(age.between(1, LEVEL_REPORTS), log_rate - slope * col("days_ahead"))
    ).over(window)
    damped_days = DAMPING * (1 - F.pow(DAMPING, "days_ahead")) / (1 - DAMPING)
    forecast_rate = exp(col("level") + slope * damped_days) - _OFFSET
    return (
        with_slope.withColumn("level", level)
        .filter((age == 0) & (col("history") == BASELINE_REPORTS))
        .select(
            "source_location_code",
            "event_date",
            col("rate").alias("actual_per_100k"),
            "baseline_per_100k",
            _clamp(forecast_rate, 0.0, sys.float_info.max).alias("forecast_per_100k"),
        )
    )


def _clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    return greatest(least(value, lit(upper_bound)), lit(lower_bound))
