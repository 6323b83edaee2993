"""Jobs that replay a stored log through a flow. To stream from a live input directory, use ``runner.start``."""

from pyspark.sql import DataFrame, SparkSession

from wardhouse.plans.star import Star
from wardhouse.sources.folder import Folder
from wardhouse.sources.scratch import materialize
from wardhouse.sources.tables import read_table
from wardhouse.sources.workspace import Workspace
from wardhouse.streaming import flows
from wardhouse.streaming.runner import Flow, replay


def stream_latest_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest value of each observation and quarantine invalid rows."""
    return _replay(spark, data_dir, out_dir, flows.latest_values())


def stream_monthly_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain monthly aggregates and peaks, with corrections superseding earlier values."""
    return _replay(spark, data_dir, out_dir, flows.monthly_activity()).drop(
        "monthly_per_100k", "was_refreshed"
    )


def stream_feed_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count unusable, unrecognised, negative, late and unmatched rows per week."""
    known_codes_df = materialize(
        Star.open(spark, data_dir).places_by_code.select("source_location_code")
    )
    return _replay(spark, data_dir, out_dir, flows.feed_health(known_codes_df))


def stream_rate_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert for each delivered report whose rate differs from the derived rate by more than 10%."""
    population_df = materialize(Star.open(spark, data_dir).population)
    return _replay(spark, data_dir, out_dir, flows.rate_alerts(population_df))


def stream_delivery_spells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group each location's deliveries into sessions separated by gaps of more than ten days."""
    return _replay(spark, data_dir, out_dir, flows.delivery_spells())


def stream_source_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each source's latest checksum and fetch time, skipping malformed log records."""
    return _replay(spark, data_dir, out_dir, flows.source_state(), "ingestion_manifest")


def _replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    flow: Flow,
    source_table: str = "hospital_activity",
) -> DataFrame:
    store = Workspace(spark, out_dir).store(f"streams/{flow.table}")
    return replay(
        flow,
        read_table(spark, data_dir, source_table),
        store,
        Folder(spark, data_dir).path(f"{source_table}.parquet"),
    )
