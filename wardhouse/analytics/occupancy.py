"""Occupancy comparisons: ICU versus total hospital occupancy, and similarity between locations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    datediff,
    inline,
    isnotnull,
    stddev_pop,
    struct,
    trunc,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from wardhouse.functions.labels import HOSPITAL_OCCUPANCY, ICU_OCCUPANCY
from wardhouse.functions.periods import year_month
from wardhouse.models.dimensions import (
    UNKNOWN_KEY,
    with_location_key,
    with_location_attributes,
)
from wardhouse.operators.numbering import top_rows

MAX_LAG_DAYS = 14
PEER_COUNT = 10

# Minimum number of overlapping days required to compare two series.
MIN_COMMON_DAYS = 30


def get_hospital_rates(readings_df: DataFrame) -> DataFrame:
    """Return the reported hospital occupancy per 100,000 as ``rate``, by location and day."""
    rates_df = readings_df.filter(
        (col("indicator_code") == HOSPITAL_OCCUPANCY) & isnotnull("reported_per_100k")
    )
    return rates_df.select(
        "source_location_code", "event_date", col("reported_per_100k").alias("rate")
    )


def pivot_occupancy(readings_df: DataFrame, value_column: str) -> DataFrame:
    """Pivot ``value_column`` into ``hospital`` and ``icu`` columns per location and day; either may be null."""
    indicator = col("indicator_code")
    return (
        readings_df.filter(indicator.isin(HOSPITAL_OCCUPANCY, ICU_OCCUPANCY))
        .groupBy("source_location_code", "event_date")
        .agg(
            F.max(when(indicator == HOSPITAL_OCCUPANCY, col(value_column))).alias(
                "hospital"
            ),
            F.max(when(indicator == ICU_OCCUPANCY, col(value_column))).alias("icu"),
        )
    )


def compute_icu_share(readings_df: DataFrame) -> DataFrame:
    """Compute the ICU share of occupied beds by location and month, using only days that have both values."""
    monthly_df = (
        pivot_occupancy(readings_df, "reported_value")
        .dropna()
        .groupBy(
            "source_location_code", trunc("event_date", "month").alias("year_month")
        )
        .agg(
            count("*").alias("paired_days"),
            avg("icu").alias("mean_icu_beds"),
            avg("hospital").alias("mean_hospital_beds"),
            try_divide(100 * avg("icu"), avg("hospital")).alias("icu_share_pct"),
            count_if(col("icu") > col("hospital")).alias("impossible_days"),
        )
    )
    return monthly_df.withColumn("year_month", year_month(col("year_month")))


def compute_icu_lag_correlations(
    readings_df: DataFrame, max_lag_days: int = MAX_LAG_DAYS
) -> DataFrame:
    """Correlate ICU occupancy with hospital occupancy ``lag_days`` earlier, for each location and lag.

    A forward-looking window collects ICU values up to ``max_lag_days`` ahead, avoiding a self-join and its shuffle.
    """
    daily_df = pivot_occupancy(
        readings_df.filter(~col("is_statistical_outlier")), "reported_value"
    )
    window = (
        Window.partitionBy("source_location_code")
        .orderBy(unix_date("event_date"))
        .rangeBetween(0, max_lag_days)
    )
    icu_reading = when(
        isnotnull("icu"), struct(col("event_date").alias("icu_date"), "icu")
    )
    pairs_df = (
        daily_df.withColumn("later", collect_list(icu_reading).over(window))
        .filter(isnotnull("hospital"))
        .select("source_location_code", "event_date", "hospital", inline("later"))
    )
    covariance = covar_pop("icu", "hospital")
    return (
        pairs_df.groupBy(
            "source_location_code", datediff("icu_date", "event_date").alias("lag_days")
        )
        .agg(
            count("*").alias("pairs"),
            try_divide(covariance, stddev_pop("icu") * stddev_pop("hospital")).alias(
                "correlation"
            ),
            try_divide(covariance, var_pop("hospital")).alias("slope"),
            (
                (F.min("icu") < F.max("icu")) & (F.min("hospital") < F.max("hospital"))
            ).alias("both_vary"),
        )
        .filter(col("both_vary") & (col("pairs") >= MIN_COMMON_DAYS))
        .drop("both_vary")
    )


def find_most_similar_places(
    readings_df: DataFrame, locations_df: DataFrame, focus: str, top_n: int = PEER_COUNT
) -> DataFrame:
    """Return the known locations closest to a known focus location, by mean absolute difference in occupancy rate.

    The focus series has at most one row per calendar day (a few megabytes), so it is broadcast.
    """
    rates_df = with_location_key(get_hospital_rates(readings_df), locations_df).filter(
        col("location_key") != UNKNOWN_KEY
    )
    is_focus = col("source_location_code") == focus
    focus_rates_df = rates_df.filter(is_focus).select(
        "event_date", col("rate").alias("focus_rate")
    )
    distances_df = (
        rates_df.filter(~is_focus)
        .join(broadcast(focus_rates_df), "event_date")
        .groupBy("location_key", "source_location_code")
        .agg(
            count("*").alias("common_days"),
            avg(F.abs(col("rate") - col("focus_rate"))).alias("mean_abs_gap"),
            avg("rate").alias("mean_per_100k"),
            avg("focus_rate").alias("focus_mean_per_100k"),
        )
        .filter(col("common_days") >= MIN_COMMON_DAYS)
    )
    nearest_df = top_rows(
        distances_df, ["mean_abs_gap", "location_key"], top_n, "position"
    )
    key_columns = ["location_key", "source_location_code"]
    return with_location_attributes(nearest_df, locations_df, "location_name").select(
        "position",
        *key_columns,
        "location_name",
        *distances_df.drop(*key_columns).columns
    )
