"""Time series analyses per location and indicator.

A series has at most one fact per day, so window partitions stay bounded regardless of feed size.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    elt,
    explode,
    expr,
    floor,
    get,
    isnotnull,
    lag,
    lead,
    lit,
    map_from_entries,
    median,
    pmod,
    posexplode,
    sequence,
    struct,
    trunc,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from wardhouse.functions import periods
from wardhouse.functions.labels import (
    HOSPITAL_OCCUPANCY,
    ICU_OCCUPANCY,
    is_daily,
    aggregate_over_period,
)
from wardhouse.models.facts import FACT_SERIES
from wardhouse.models.marts import value_at_peak

DAYS_PER_WEEK = 7

# A surge is at least MIN_SURGE_REPORTS consecutive reports above SURGE_FACTOR times the series median.
MIN_SURGE_REPORTS = 3
SURGE_FACTOR = 1.5

# Maps each period type to the functions that derive its start date and label from any date in the period.
PERIODS = {
    "week": (lambda day: trunc(day, "week"), periods.iso_week_label),
    "quarter": (lambda day: trunc(day, "quarter"), periods.quarter_label),
    "financial_year": (periods.financial_year_start, periods.financial_year_label),
}


def aggregate_by_period(facts_df: DataFrame) -> DataFrame:
    """Aggregate facts by location, indicator and period, covering all period types in a single aggregation."""
    period_starts = array(
        *(start_fn(col("event_date")) for start_fn, _ in PERIODS.values())
    )
    totals_df = (
        facts_df.select("*", posexplode(period_starts).alias("kind", "period_start"))
        .groupBy("kind", "period_start", "location_key", "indicator_code")
        .agg(
            count("*").alias("days_observed"),
            aggregate_over_period("reported_value").alias("period_value"),
            aggregate_over_period("reported_per_100k").alias("period_per_100k"),
            F.max("reported_value").alias("max_value"),
        )
    )
    labels = [label_fn(col("period_start")) for _, label_fn in PERIODS.values()]
    return totals_df.select(
        get(lit(list(PERIODS)), "kind").alias("period_type"),
        elt(col("kind") + 1, *labels).alias("period_label"),
        *totals_df.drop("kind").columns,
    )


def find_reporting_gaps(readings_df: DataFrame) -> DataFrame:
    """Return pairs of consecutive reports that are further apart than the indicator's cadence."""
    intervals_df = readings_df.select(
        *FACT_SERIES,
        when(is_daily(col("indicator_code")), 1)
        .otherwise(DAYS_PER_WEEK)
        .alias("cadence_days"),
        lag("event_date").over(_series_window()).alias("last_report_date"),
        col("event_date").alias("next_report_date"),
        lag("reported_value").over(_series_window()).alias("value_before"),
        col("reported_value").alias("value_after"),
    ).withColumn("gap_days", datediff("next_report_date", "last_report_date"))
    return intervals_df.filter("gap_days > cadence_days").select(
        *FACT_SERIES,
        "cadence_days",
        "last_report_date",
        "next_report_date",
        "gap_days",
        expr("int((gap_days - 1) DIV cadence_days)").alias("missed_reports"),
        "value_before",
        "value_after",
    )


def compute_daily_trend(readings_df: DataFrame) -> DataFrame:
    """Resample occupancy to daily rows, forward-fill for up to six days and add a seven-day rolling mean.

    Each report is exploded into one row per day until the next report, which avoids a calendar join.
    """
    occupancy_df = readings_df.filter(
        col("indicator_code").isin(HOSPITAL_OCCUPANCY, ICU_OCCUPANCY)
        & isnotnull("reported_value")
    )
    missing_days = zeroifnull(
        datediff(lead("event_date").over(_series_window()), "event_date") - 1
    )
    days_since_report = col("days_since_report")
    daily_df = (
        occupancy_df.withColumn("hole", missing_days)
        .withColumn("days_since_report", explode(sequence(lit(0), "hole")))
        .select(
            *FACT_SERIES,
            date_add("event_date", days_since_report).alias("full_date"),
            days_since_report,
            when(days_since_report < DAYS_PER_WEEK, col("reported_value")).alias(
                "filled_value"
            ),
        )
    )
    window = _series_window("full_date")
    smoothed_df = daily_df.withColumn(
        "mean_7d", avg("filled_value").over(window.rowsBetween(1 - DAYS_PER_WEEK, 0))
    )
    return smoothed_df.withColumn(
        "week_change_ratio",
        try_divide("mean_7d", lag("mean_7d", DAYS_PER_WEEK).over(window)),
    )


def detect_surges(readings_df: DataFrame) -> DataFrame:
    """Find runs of consecutive reports above the series' surge threshold. A gap of over a week ends a run."""
    value = col("reported_value")
    is_above_threshold = value > col("threshold")
    gap_days = datediff("event_date", lag("event_date").over(_series_window()))
    continues_run = lag(is_above_threshold).over(_series_window()) & (
        gap_days <= DAYS_PER_WEEK
    )
    runs_df = (
        readings_df.filter(value.isNotNull())
        .withColumn(
            "threshold",
            SURGE_FACTOR * median(value).over(Window.partitionBy(*FACT_SERIES)),
        )
        .withColumn("begins", ~continues_run.eqNullSafe(True))
        .withColumn(
            "stretch",
            count_if("begins").over(
                _series_window().rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
    )
    return (
        runs_df.filter(is_above_threshold)
        .groupBy(*FACT_SERIES, "stretch")
        .agg(
            F.min("event_date").alias("start_date"),
            F.max("event_date").alias("end_date"),
            count("*").alias("reports"),
            F.max("threshold").alias("threshold"),
            F.max(value).alias("peak_value"),
            value_at_peak("reported_value").alias("peak_date"),
            avg(value).alias("mean_value"),
        )
        .filter(col("reports") >= MIN_SURGE_REPORTS)
        .drop("stretch")
    )


def compute_weekday_profile(readings_df: DataFrame) -> DataFrame:
    """Compare expected and reported day counts for each daily series and weekday."""
    weekday_df = (
        readings_df.filter(is_daily(col("indicator_code")))
        .groupBy(
            *FACT_SERIES, periods.iso_day_of_week(col("event_date")).alias("weekday")
        )
        .agg(
            F.min("event_date").alias("first"),
            F.max("event_date").alias("last"),
            struct(count("*").alias("days"), avg("reported_value").alias("mean")).alias(
                "seen"
            ),
        )
    )
    series_df = weekday_df.groupBy(*FACT_SERIES).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        map_from_entries(collect_list(struct("weekday", "seen"))).alias("seen"),
    )
    weekday = col("iso_day_of_week")
    weekday_stats = try_element_at("seen", weekday)
    offset_days = pmod(weekday - periods.iso_day_of_week(col("first")), DAYS_PER_WEEK)
    days_expected = floor((datediff("last", "first") - offset_days) / DAYS_PER_WEEK) + 1
    days_reported = zeroifnull(weekday_stats["days"])
    return series_df.withColumn(
        "iso_day_of_week", explode(sequence(lit(1), lit(DAYS_PER_WEEK)))
    ).select(
        *FACT_SERIES,
        weekday,
        (weekday >= 6).alias("is_weekend"),
        days_expected.alias("days_expected"),
        days_reported.alias("days_reported"),
        try_divide(100 * days_reported, days_expected).alias("completeness_pct"),
        weekday_stats["mean"].alias("mean_value"),
    )


def _series_window(date_column: str = "event_date") -> WindowSpec:
    return Window.partitionBy(*FACT_SERIES).orderBy(date_column)
