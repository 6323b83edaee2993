"""Analytics jobs. ``data_dir`` points to raw feeds or to a built workspace, in which case stored facts are read."""

from pyspark.sql import DataFrame, SparkSession

from wardhouse import defaults
from wardhouse.analytics import denominators, occupancy, regions, series, sketches
from wardhouse.plans.star import Star
from wardhouse.staging.activity import read_raw_activity, usable_lines


def period_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the facts by ISO week, quarter and July-to-June financial year."""
    return series.aggregate_by_period(Star.open(spark, data_dir).fct_hospital_activity)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reporting gaps in each series, based on its daily or weekly cadence."""
    return series.find_reporting_gaps(Star.open(spark, data_dir).readings)


def filled_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forward-filled daily occupancy with its seven-day rolling mean and week-on-week ratio."""
    return series.compute_daily_trend(Star.open(spark, data_dir).readings)


def pressure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' sustained surges, with start, end and peak."""
    return series.detect_surges(Star.open(spark, data_dir).readings)


def weekday_reporting_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each daily series' completeness by weekday, to distinguish reporting schedules from outages."""
    return series.compute_weekday_profile(Star.open(spark, data_dir).readings)


def region_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly country values to sub-region, region and world level."""
    star = Star.open(spark, data_dir)
    return regions.rollup_monthly_by_region(
        star.readings, star.places_by_code, star.population
    )


def population_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's population by year and the share covered by the activity feed."""
    star = Star.open(spark, data_dir)
    return regions.compute_regional_population(
        star.population, star.places_by_code, star.readings
    )


def subnational_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile district totals with the values reported by their parent location."""
    star = Star.open(spark, data_dir)
    return regions.reconcile_districts_with_parents(star.readings, star.places_by_code)


def location_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each location override to its root country, flagging dangling parent references and cycles."""
    star = Star.open(spark, data_dir)
    return regions.resolve_root_countries(star.staged_overrides, star.staged_countries)


def rates_with_latest_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check rates in years with no population estimate against the latest prior estimate."""
    star = Star.open(spark, data_dir)
    return denominators.compute_rates_from_prior_estimates(
        star.readings, star.places_by_code, star.population
    )


def denominator_rebases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when a publisher changed the population denominator of its rates."""
    return denominators.detect_population_rebases(Star.open(spark, data_dir).readings)


def icu_share_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ICU share of occupied beds by location and month."""
    return occupancy.compute_icu_share(Star.open(spark, data_dir).readings)


def icu_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lagged correlations between hospital and ICU occupancy for each location."""
    return occupancy.compute_icu_lag_correlations(Star.open(spark, data_dir).readings)


def places_like_focus(
    spark: SparkSession, data_dir: str, focus: str = defaults.FOCUS_PLACE
) -> DataFrame:
    """Find the ten locations whose occupancy series are most similar to the focus location's."""
    star = Star.open(spark, data_dir)
    return occupancy.find_most_similar_places(star.readings, star.places, focus)


def approx_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each location's population denominator using approximate medians."""
    return sketches.grade_rate_agreement(
        Star.open(spark, data_dir).fct_hospital_activity
    )


def approx_rate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rate percentiles by indicator, region and year, as benchmarks for individual locations."""
    star = Star.open(spark, data_dir)
    return sketches.compute_rate_percentiles(star.readings, star.places_by_code)


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct locations and observations per period in the raw feed, as a data volume check."""
    return sketches.estimate_feed_cardinality(
        usable_lines(read_raw_activity(spark, data_dir))
    )
