"""Staging jobs. Each reads its tables from ``data_dir`` and writes to the workspace ``out_dir``."""

from pyspark.sql import DataFrame, SparkSession

from wardhouse.operators.outliers import THRESHOLD, remove_outliers_iteratively
from wardhouse.sources.tables import read_table
from wardhouse.sources.workspace import Workspace
from wardhouse.staging import activity, geography, review
from wardhouse.staging.run import (
    reconcile_row_counts,
    read_feeds,
    stage_feeds,
    store_activity,
)
from wardhouse.staging.volume import Volume


def stage_all_feeds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Stage the four feeds together and return a row count reconciliation for each."""
    feeds = read_feeds(spark, data_dir)
    return reconcile_row_counts(
        feeds, stage_feeds(Workspace(spark, out_dir).staged, feeds, strict)
    )


def stage_hospital_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Stage the latest value of each observation, typed, decoded and flagged for outliers."""
    draft = Workspace(spark, out_dir).staged.draft()
    store_activity(draft, read_table(spark, data_dir, "hospital_activity"), strict)
    return draft.publish().read("staged_activity").select(*activity.STAGED_COLUMNS)


def stage_country_codes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the country list, deduplicated by code and with a default for missing regions."""
    countries_df = geography.stage_countries(
        read_table(spark, data_dir, "country_codes")
    )
    return Workspace(spark, out_dir).staged.replace("staged_countries", countries_df)


def stage_population(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the latest population per code and year, flagging multi-country aggregates."""
    countries_df = geography.stage_countries(
        read_table(spark, data_dir, "country_codes")
    )
    estimates_df = geography.stage_estimates(
        read_table(spark, data_dir, "population_estimates"), countries_df
    )
    return Workspace(spark, out_dir).staged.replace("staged_population", estimates_df)


def stage_location_overrides(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the manually maintained locations that are missing from the country list."""
    overrides_df = geography.stage_overrides(
        read_table(spark, data_dir, "location_overrides")
    )
    return Workspace(spark, out_dir).staged.replace("staged_overrides", overrides_df)


def parse_indicator_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each label in the activity feed with its parsed attributes and whether it is recognised."""
    return review.label_inventory(read_table(spark, data_dir, "hospital_activity"))


def activity_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the activity records excluded from the warehouse, each with its rejection reason."""
    rejected_df = review.find_rejected_records(
        activity.read_raw_activity(spark, data_dir)
    )
    return Workspace(spark, out_dir).audit.replace("activity_rejects", rejected_df)


def outlier_review_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List outliers with their series context for analyst review."""
    return review.outliers_in_context(activity.read_raw_activity(spark, data_dir))


def repeated_outlier_screen(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Repeat outlier detection on each series until none remain, to find outliers masked by more extreme ones."""
    raw_df = activity.read_raw_activity(spark, data_dir)
    latest_df = activity.partition_current_observations(
        activity.filter_recognised_records(raw_df), Volume.of(raw_df)
    )
    return remove_outliers_iteratively(
        latest_df, activity.SERIES_KEY, "metric_value", threshold
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the text columns of the four raw feeds, as a basis for their contracts."""
    return review.profile_text_columns(read_feeds(spark, data_dir))
