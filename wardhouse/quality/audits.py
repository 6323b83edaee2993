"""Warehouse audits that identify the specific rows, codes and invariants that fail validation."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
)

from wardhouse import defaults
from wardhouse.functions.text import ascii_lower, trim
from wardhouse.models.dimensions import UNKNOWN, UNKNOWN_KEY
from wardhouse.models.facts import DIMENSION_KEYS, FACT_KEY
from wardhouse.plans.star import DIMENSIONS, Star


def find_fact_violations(
    facts_df: DataFrame, location_lookup_df: DataFrame, run_date: date
) -> DataFrame:
    """Return one row per fact and violated row-level rule, evaluating all rules in a single pass."""
    is_matched = col("location_key") != UNKNOWN_KEY
    rules = {
        "unknown_member": array_contains(array(*DIMENSION_KEYS), UNKNOWN_KEY),
        "implausible_date": ~col("event_date").between(
            defaults.FIRST_PLAUSIBLE_DATE, run_date
        ),
        "count_missing": isnull("reported_value"),
        "rate_off": F.abs("rate_variance_pct") > 5,
        "country_without_population": (col("location_type") == "Country")
        & isnull("population"),
        "place_without_region": is_matched
        & (isnull("region") | (col("region") == UNKNOWN)),
    }
    enriched_df = facts_df.join(
        location_lookup_df.select("source_location_code", "location_type", "region"),
        "source_location_code",
        "left",
    )
    return enriched_df.select(
        explode(
            array(*(when(is_violated, rule) for rule, is_violated in rules.items()))
        ).alias("rule"),
        *FACT_KEY,
        "location_key",
        "reported_value",
        "rate_variance_pct",
    ).filter(isnotnull("rule"))


def find_unmatched_codes(activity_df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Summarize activity per unmatched location code, suggesting a key if the trimmed, lowercased code matches."""
    known_locations_df = locations_df.filter(col("location_key") != UNKNOWN_KEY)
    named_line_no = when(isnotnull("location_name"), col("line_no"))
    unmatched_df = (
        activity_df.join(
            known_locations_df.select("source_location_code"),
            "source_location_code",
            "left_anti",
        )
        .groupBy("source_location_code")
        .agg(
            count("*").alias("staged_rows"),
            count_distinct("event_date", "base_indicator_code").alias("fact_rows"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            max_by("location_name", named_line_no).alias("latest_name"),
        )
    )
    normalized_code = ascii_lower(trim(col("source_location_code"))).alias("loose_code")
    suggestions_df = known_locations_df.groupBy(normalized_code).agg(
        F.min("location_key").alias("suggested_key")
    )
    return (
        unmatched_df.select("*", normalized_code)
        .join(suggestions_df, "loose_code", "left")
        .drop("loose_code")
    )


def evaluate_invariants(star: Star) -> DataFrame:
    """Evaluate nine star schema invariants, returning the expected and actual value of each."""
    facts_df = star.fct_hospital_activity
    monthly_df = star.mart_monthly_activity
    row_count = count("*")
    fact_counts_df = facts_df.select(*DIMENSION_KEYS, lit(1).alias("count"))
    matched_counts_df = (
        facts_df.filter(col("location_key") != UNKNOWN_KEY)
        .groupBy("source_location_code")
        .count()
    )
    dates_df, locations_df, indicators_df = (
        star[dimension].select(key)
        for dimension, key in zip(DIMENSIONS, DIMENSION_KEYS)
    )
    all_keys_df = dates_df.union(locations_df).union(indicators_df).toDF("key")
    non_additive_total_count = count_if(
        ~col("is_additive_over_time") & isnotnull("total_value")
    )
    expected_metrics = [
        _compute_metrics(
            facts_df,
            star_join=row_count,
            code_join=count_if(col("location_key") != UNKNOWN_KEY),
            fact_grain=row_count,
            monthly_days=row_count,
            unknown_members=lit(len(DIMENSIONS)),
        ),
        _compute_metrics(star.stg_hospital_activity, unit_pivot=row_count),
    ]
    actual_metrics = [
        _compute_metrics(
            reduce(
                _count_join_matches,
                [dates_df, indicators_df, locations_df],
                fact_counts_df,
            ),
            star_join=F.sum("count"),
        ),
        _compute_metrics(
            _count_join_matches(
                matched_counts_df, star.dim_location.select("source_location_code")
            ),
            code_join=F.sum("count"),
        ),
        _compute_metrics(
            facts_df.groupBy(*DIMENSION_KEYS).count(),
            fact_grain=row_count,
            unit_pivot=2 * F.sum("count"),
        ),
        _compute_metrics(
            monthly_df,
            monthly_days=F.sum("days_observed"),
            stock_totals=non_additive_total_count,
        ),
        _compute_metrics(
            all_keys_df, unknown_members=count_if(col("key") == UNKNOWN_KEY)
        ),
        _count_calendar_irregularities(star.dim_date),
        _compute_metrics(
            _find_peak_mismatches(star.mart_peak_pressure, facts_df),
            peaks_match=row_count,
        ),
    ]
    expected_df = reduce(DataFrame.union, expected_metrics).toDF(
        "invariant", "expected"
    )
    actual_df = reduce(DataFrame.union, actual_metrics).toDF("invariant", "actual")
    return (
        expected_df.join(actual_df, "invariant", "right")
        .fillna(0)
        .withColumn("holds", col("expected") == col("actual"))
    )


def _compute_metrics(df: DataFrame, **metrics: Column) -> DataFrame:
    metrics_df = df.agg(
        *(metric.cast("long").alias(name) for name, metric in metrics.items())
    )
    return metrics_df.unpivot([], list(metrics), "invariant", "figure")


def _count_join_matches(tally: DataFrame, dimension_key: DataFrame) -> DataFrame:
    """Compute post-join row counts by multiplying per-key counts instead of producing the joined rows."""
    [join_key] = dimension_key.columns
    joined_df = tally.join(
        dimension_key.groupBy(join_key).agg(count("*").alias("copies")), join_key
    )
    remaining_keys = tally.drop("count", join_key).columns
    return joined_df.groupBy(*remaining_keys).agg(
        F.sum(col("count") * col("copies")).alias("count")
    )


def _count_calendar_irregularities(dates_df: DataFrame) -> DataFrame:
    """Count date gaps and duplicates: every row but the last should be a distinct date whose next day is present."""
    date_counts_df = (
        dates_df.filter(isnotnull("full_date")).groupBy("full_date").count()
    )
    previous_dates_df = date_counts_df.select(
        date_sub("full_date", 1).alias("full_date"), lit(True).alias("has_next")
    )
    return _compute_metrics(
        date_counts_df.join(previous_dates_df, "full_date", "left"),
        calendar_steps=F.sum("count") - 1 - count("has_next"),
    )


def _find_peak_mismatches(peaks_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    series_key = ["location_key", "indicator_key"]
    max_values_df = facts_df.groupBy(*series_key).agg(
        F.max("reported_value").alias("greatest")
    )
    return peaks_df.join(max_values_df, series_key, "left").filter(
        ~col("peak_value").eqNullSafe(col("greatest"))
    )
