"""Report jobs. ``data_dir`` holds either raw feeds or a built workspace, in which case its stored marts are read."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardhouse import defaults
from wardhouse.functions.labels import (
    HOSPITAL_OCCUPANCY,
    ICU_OCCUPANCY,
    WEEKLY_ADMISSIONS,
)
from wardhouse.plans.star import Star
from wardhouse.reports import explorer, page
from wardhouse.sources.scratch import materialize
from wardhouse.sources.workspace import Workspace


def publish_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    focus: str = defaults.FOCUS_PLACE,
) -> DataFrame:
    """Replace the published report with one for the focus location, and return its text cells."""
    star = (
        Star.open(spark, data_dir)
        .pin("fct_hospital_activity")
        .pin("mart_peak_pressure")
    )
    return page.publish_page(star, Workspace(spark, out_dir).report, focus).read(
        page.CELLS_TABLE
    )


def report_headline(
    spark: SparkSession,
    data_dir: str,
    focus_codes: Sequence[str] = defaults.HEADLINE_PLACES,
) -> DataFrame:
    """Return the report's headline counts and date range, with the name of each focus location."""
    star = Star.open(spark, data_dir)
    return page.headline_metrics(star.fct_hospital_activity, star.places, focus_codes)


def report_focus_series(
    spark: SparkSession, data_dir: str, focus: str = defaults.FOCUS_PLACE
) -> DataFrame:
    """Return monthly ICU and hospital occupancy for the focus location."""
    return page.focus_series(
        Star.open(spark, data_dir).of_places("mart_monthly_activity", [focus]), focus
    )


def report_focus_peaks(
    spark: SparkSession, data_dir: str, focus: str = defaults.FOCUS_PLACE
) -> DataFrame:
    """Return the focus location's peaks for each measure as unformatted numbers and dates."""
    return page.focus_peaks(
        Star.open(spark, data_dir).of_places("mart_peak_pressure", [focus]), focus
    )


def report_peak_ranking(
    spark: SparkSession, data_dir: str, focus: str = defaults.FOCUS_PLACE
) -> DataFrame:
    """Return the top locations by peak ICU occupancy per 100,000 people, plus the focus location's rank."""
    return page.peak_ranking(
        materialize(
            page.icu_peaks_with_rates(Star.open(spark, data_dir).mart_peak_pressure)
        ),
        focus,
    )


def report_variance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of the variance between published and derived rates."""
    return page.variance_bands(Star.open(spark, data_dir).fct_hospital_activity)


def report_denominator_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations with the largest gaps between publisher-implied and reference populations."""
    return page.denominator_gaps(Star.open(spark, data_dir).mart_rate_reconciliation)


def explorer_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measures and locations available as explorer filters."""
    return explorer.filter_options(Star.open(spark, data_dir).mart_peak_pressure)


def explorer_monthly_trend(
    spark: SparkSession,
    data_dir: str,
    measure: str = WEEKLY_ADMISSIONS,
    places: Sequence[str] = defaults.COMPARED_PLACES,
    scales: Sequence[str] = tuple(explorer.SCALES),
) -> DataFrame:
    """Compare the monthly trend of one measure across locations."""
    monthly_df = Star.open(spark, data_dir).of_places("mart_monthly_activity", places)
    return explorer.monthly_trend(monthly_df, measure, places, scales)


def explorer_peaks(
    spark: SparkSession,
    data_dir: str,
    measure: str = HOSPITAL_OCCUPANCY,
    places: Sequence[str] = defaults.COMPARED_PLACES,
) -> DataFrame:
    """Rank all locations by peak rate for one measure, flagging the selected ones."""
    return explorer.ranked_peaks(
        Star.open(spark, data_dir).mart_peak_pressure, measure, places
    )


def explorer_rate_exceptions(
    spark: SparkSession,
    data_dir: str,
    known_mismatches: Sequence[str] = defaults.KNOWN_MISMATCHES,
) -> DataFrame:
    """List the series whose published and derived rates disagree."""
    return explorer.rate_exceptions(
        Star.open(spark, data_dir).mart_rate_reconciliation, known_mismatches
    )


def explorer_coverage(
    spark: SparkSession, data_dir: str, measure: str = ICU_OCCUPANCY
) -> DataFrame:
    """Return each location's reporting completeness for one measure."""
    return explorer.coverage_table(
        Star.open(spark, data_dir).mart_location_coverage, measure
    )
