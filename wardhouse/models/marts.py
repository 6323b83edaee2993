"""Reporting marts.

Each mart aggregates the facts on narrow keys before joining dimension attributes. All unmatched
codes map to the Unknown location; partial aggregation keeps that hot key from overloading one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    get,
    max_by,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    trunc,
    unix_date,
    when,
    year,
)

from wardhouse.functions.periods import year_month
from wardhouse.functions.rates import (
    agreement_grade,
    implied_population,
    rounded_percentage,
)
from wardhouse.models.dimensions import (
    UNKNOWN_KEY,
    with_indicator_attributes,
    with_location_attributes,
)
from wardhouse.sources.scratch import materialize

# Minimum percentage of days reported for each coverage grade. Weekly reporting covers about 14%.
WEEKLY_COMPLETE_PCT = 12
DAILY_COMPLETE_PCT = 95
DAILY_PARTIAL_PCT = 70

_SERIES_KEY = ["location_key", "indicator_code"]
_INDICATOR_COLUMNS = ["indicator_key", "indicator_code", "indicator_name"]
_INDICATOR_DETAIL_COLUMNS = [
    *_INDICATOR_COLUMNS,
    "care_setting",
    "metric_type",
    "measure_semantics",
]


def monthly_activity(facts: DataFrame, places: DataFrame) -> DataFrame:
    """Aggregate facts by location, indicator and month. Flows are summed; stocks are averaged and have null totals."""
    monthly = facts.groupBy(
        *_SERIES_KEY, trunc("event_date", "month").alias("month_start_date")
    ).agg(
        _indicator_key(),
        count("*").alias("days_observed"),
        avg("reported_value").alias("avg_value"),
        F.max("reported_value").alias("max_value"),
        F.sum("reported_value").alias("sum_value"),
        avg("reported_per_100k").alias("avg_per_100k"),
        F.max("reported_per_100k").alias("max_per_100k"),
        F.sum("reported_per_100k").alias("sum_per_100k"),
        avg("derived_per_100k").alias("avg_derived_per_100k"),
        count_if("is_statistical_outlier").alias("outlier_days"),
    )
    location_columns = [
        "location_name",
        "source_location_code",
        "region",
        "sub_region",
        "location_type",
    ]
    total_value = when(col("is_additive_over_time"), col("sum_value"))
    total_per_100k = when(col("is_additive_over_time"), col("sum_per_100k"))
    return with_location_attributes(
        with_indicator_attributes(monthly), places, *location_columns
    ).select(
        year_month(col("month_start_date")).alias("year_month"),
        "month_start_date",
        year("month_start_date").alias("calendar_year"),
        "location_key",
        *location_columns,
        *_INDICATOR_DETAIL_COLUMNS,
        "is_additive_over_time",
        "days_observed",
        "avg_value",
        "max_value",
        total_value.alias("total_value"),
        "avg_per_100k",
        "max_per_100k",
        total_per_100k.alias("total_per_100k"),
        "avg_derived_per_100k",
        total_value.otherwise(col("avg_value")).alias("monthly_value"),
        total_per_100k.otherwise(col("avg_per_100k")).alias("monthly_per_100k"),
        "outlier_days",
    )


def value_at_peak(peak_column: str, value_column: str = "event_date") -> Column:
    """Aggregate to ``value_column`` at the maximum ``peak_column``. Nulls rank last; the earliest date breaks ties."""
    return max_by(value_column, struct(peak_column, -unix_date("event_date")))


def peak_pressure(facts: DataFrame, places: DataFrame) -> DataFrame:
    """Find the peak day by count and by rate for each location and indicator in a single aggregation."""
    peaks = facts.groupBy(*_SERIES_KEY).agg(
        _indicator_key(),
        count("*").alias("days_observed"),
        F.min("event_date").alias("first_observed_date"),
        F.max("event_date").alias("last_observed_date"),
        avg("reported_value").alias("mean_value"),
        avg("reported_per_100k").alias("mean_per_100k"),
        F.max("reported_value").alias("peak_value"),
        value_at_peak("reported_value").alias("peak_value_date"),
        F.max("reported_per_100k").alias("peak_per_100k"),
        value_at_peak("reported_per_100k").alias("peak_per_100k_date"),
        value_at_peak("reported_per_100k", "derived_per_100k").alias(
            "peak_derived_per_100k"
        ),
    )
    location_columns = [
        "location_name",
        "source_location_code",
        "iso_alpha_3",
        "region",
        "sub_region",
        "location_type",
    ]
    metric_columns = peaks.drop(*_SERIES_KEY, "indicator_key").columns
    return with_location_attributes(
        with_indicator_attributes(peaks), places, *location_columns
    ).select(
        "location_key", *location_columns, *_INDICATOR_DETAIL_COLUMNS, *metric_columns
    )


def location_coverage(facts: DataFrame, places: DataFrame) -> DataFrame:
    """Grade each series' completeness for its date range and frequency, and compute its lag behind the dataset."""
    # Only the Unknown location can have multiple facts per day, so only it needs a distinct count.
    is_unknown = col("location_key") == UNKNOWN_KEY
    days_reported = count_if(~is_unknown) + count_distinct(
        when(is_unknown, col("event_date"))
    )
    series_stats = materialize(
        facts.groupBy(*_SERIES_KEY).agg(
            _indicator_key(),
            F.min("event_date").alias("first_observed_date"),
            F.max("event_date").alias("last_observed_date"),
            days_reported.alias("days_reported"),
            count_if("is_population_unknown").alias("rows_without_population"),
        )
    )
    latest_date = series_stats.agg(F.max("last_observed_date")).scalar()
    days_in_span = (datediff("last_observed_date", "first_observed_date") + 1).cast(
        "long"
    )
    completeness = 100 * col("days_reported") / days_in_span
    is_weekly = col("reporting_frequency") == "Weekly"
    grade = (
        when(
            completeness
            >= when(is_weekly, WEEKLY_COMPLETE_PCT).otherwise(DAILY_COMPLETE_PCT),
            "Complete",
        )
        .when(completeness >= DAILY_PARTIAL_PCT, "Partial")
        .otherwise("Sparse")
    )
    location_columns = [
        "location_name",
        "source_location_code",
        "region",
        "location_type",
        "has_population_data",
    ]
    return with_location_attributes(
        with_indicator_attributes(series_stats), places, *location_columns
    ).select(
        "location_key",
        *location_columns,
        *_INDICATOR_COLUMNS,
        "reporting_frequency",
        "first_observed_date",
        "last_observed_date",
        "days_reported",
        days_in_span.alias("days_in_span"),
        rounded_percentage(col("days_reported"), days_in_span).alias(
            "reporting_completeness_pct"
        ),
        datediff(latest_date, "last_observed_date")
        .cast("long")
        .alias("days_behind_dataset"),
        "rows_without_population",
        grade.alias("coverage_grade"),
    )


def rate_reconciliation(facts: DataFrame, places: DataFrame) -> DataFrame:
    """Compare published and derived rates per series, and compute the population the published rates imply.

    Medians are exact. Only known locations have a rate variance, so each group has at most one row per day.
    """
    variance = col("rate_variance_pct")
    exceeds_tolerance = F.abs(variance) > 5
    publisher_population = implied_population(
        col("reported_value"), col("reported_per_million")
    )
    variance_stats = (
        facts.filter(variance.isNotNull())
        .groupBy("source_location_code", *_SERIES_KEY)
        .agg(
            _indicator_key(),
            count("*").alias("rows_compared"),
            avg(variance).alias("mean_variance_pct"),
            _median(variance).alias("median_variance_pct"),
            F.min(variance).alias("min_variance_pct"),
            F.max(variance).alias("max_variance_pct"),
            F.max(F.abs(variance)).alias("max_abs_variance_pct"),
            count_if(exceeds_tolerance).alias("rows_over_5pct"),
            rounded_percentage(count_if(~exceeds_tolerance), count("*")).alias(
                "pct_within_5pct"
            ),
            F.round(_median(publisher_population)).alias(
                "publisher_implied_population"
            ),
            F.round(_median(col("population"))).alias("reference_population"),
            agreement_grade(_median(variance)).alias("denominator_agreement"),
        )
    )
    metric_columns = variance_stats.drop(
        "source_location_code", *_SERIES_KEY, "indicator_key"
    ).columns
    return with_location_attributes(
        with_indicator_attributes(variance_stats), places, "location_name", "region"
    ).select(
        "location_key",
        "location_name",
        "source_location_code",
        "region",
        *_INDICATOR_COLUMNS,
        *metric_columns,
    )


def _median(values: Column) -> Column:
    """Compute the exact median of a bounded group. Sorting an array is cheaper than Spark's per-value counting."""

    def median_of_sorted(sorted_values: Column) -> Column:
        low, high = (
            get(sorted_values, shiftright(size(sorted_values) - offset, 1))
            for offset in (1, 0)
        )
        return when(low == high, low).otherwise(low / 2 + high / 2)

    return transform(
        array(sort_array(collect_list(values.cast("double")))), median_of_sorted
    )[0]


def _indicator_key() -> Column:
    """Return ``indicator_key`` as an aggregate so Spark can prune it if unused. The indicator code determines it."""
    return F.max("indicator_key").alias("indicator_key")
