"""Jobs for the landing zone and its provenance log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from wardhouse import defaults
from wardhouse.functions.parsing import parse_flag
from wardhouse.landing import drift, ingest, payloads, provenance, registry
from wardhouse.operators.parallelism import repartition_if_needed
from wardhouse.sources.scratch import materialize
from wardhouse.sources.tables import read_table, require_columns
from wardhouse.sources.workspace import Workspace
from wardhouse.staging import activity, geography
from wardhouse.status import mark_failed


def ingest_landing_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land the fetched payloads, log them to the manifest, and report whether each one changed."""
    workspace = Workspace(spark, out_dir)
    manifest = provenance.Manifest(workspace, data_dir)
    receipts = ingest.land_files(
        workspace.landing, manifest, *_read_files_and_registry(spark, data_dir)
    )
    return receipts.select(
        "file_id",
        "run_id",
        "source_name",
        "status",
        "bytes_downloaded",
        "sha256",
        "content_changed",
    )


def ingest_offline(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record a run from previously fetched or landed files. The run fails if an enabled source has no file."""
    workspace, (files, sources) = Workspace(spark, out_dir), _read_files_and_registry(
        spark, data_dir
    )
    available_files = ingest.with_landed_files(files, workspace.landing)
    receipts = ingest.reuse_files(
        workspace.landing,
        provenance.Manifest(workspace, data_dir),
        available_files,
        sources,
    )
    if missing_count := workspace.landing.current().notes["missing_sources"]:
        mark_failed(
            f"offline ingestion failed: {missing_count:,} enabled sources have no landed file"
        )
    return receipts


def validate_source_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate source definitions and apply defaults. The run fails if any is malformed or the registry is empty."""
    sources = read_table(spark, data_dir, "source_registry")
    validated = registry.audit(
        require_columns(
            sources, "source_registry", ["publisher", "format", "landing_file"]
        )
    )
    source_count, invalid_count = validated.agg(count("*"), count("problem")).first()
    if invalid_count or not source_count:
        mark_failed(
            f"the registry has {source_count:,} sources, of which {invalid_count:,} are malformed"
        )
    return validated


def stage_landing_zone(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage each activity source's latest file if it passes contract validation, and record the rejected files."""
    workspace, (files, sources) = Workspace(spark, out_dir), _read_files_and_registry(
        spark, data_dir
    )
    available_files = ingest.with_landed_files(
        repartition_if_needed(files, "file_id"), workspace.landing
    )
    latest_files = payloads.get_latest_files_with_config(
        available_files, sources.filter("enabled AND feed = 'activity'")
    )
    validated = materialize(
        payloads.with_contract_validation(latest_files).withColumn(
            "sha256", ingest.checksum()
        )
    )
    draft = workspace.staged.draft()
    draft.replace(
        "refused_files",
        payloads.select_validation_results(validated.filter("verdict <> 'ok'")),
    )
    staged = draft.replace(
        "staged_landing_activity",
        payloads.stage_activity_files(validated.filter("verdict = 'ok'")),
    )
    draft.publish()
    return staged


def read_activity_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all landed activity files as string columns, matched by header."""
    files = payloads.with_headers(
        _read_source_files(spark, data_dir, "feed = 'activity'")
    )
    return payloads.read_records(
        files, list(activity.STAGED_COLUMN_MAPPING), ["file_id", "source_name"]
    )


def read_commented_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all landed override files, skipping comment lines."""
    files = payloads.with_headers(
        _read_source_files(spark, data_dir, "feed = 'overrides'")
    )
    records = payloads.read_records(files, geography.OVERRIDE_COLUMNS, ["file_id"])
    return records.withColumn(
        "has_population_data", parse_flag(col("has_population_data"))
    )


def landing_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each enabled source's files against its expected columns and minimum row count."""
    return payloads.select_validation_results(
        payloads.with_contract_validation(
            _read_source_files(spark, data_dir, "enabled")
        )
    )


def normalise_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map publishers' raw headers to staged column names."""
    return drift.get_header_mappings(_read_source_files(spark, data_dir, "enabled"))


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the columns that a publisher added, removed or moved between fetches."""
    return drift.detect_header_changes(_read_source_files(spark, data_dir, "enabled"))


def landing_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each activity source's full snapshots to produce inserts, updates and deletes."""
    return drift.detect_record_changes(
        _read_source_files(spark, data_dir, "enabled AND feed = 'activity'")
    )


def meta_ingestion_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the provenance log as a typed table, dropping malformed lines."""
    return Workspace(spark, out_dir).audit.replace(
        provenance.INGESTION_RUNS, _read_ingestion_runs(spark, data_dir)
    )


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    checked_at: datetime = defaults.FRESHNESS_CHECKED_AT,
) -> DataFrame:
    """Report which sources were never fetched, or not fetched in the week before ``checked_at`` (UTC)."""
    return provenance.check_freshness(
        _read_ingestion_runs(spark, data_dir),
        read_table(spark, data_dir, "source_registry"),
        checked_at,
    )


def ingestion_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each source's fetches: changes, retries, cache use, duration and sudden drops in size."""
    return provenance.summarize_fetch_health(_read_ingestion_runs(spark, data_dir))


def _read_ingestion_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return provenance.parse_manifest(
        repartition_if_needed(
            read_table(spark, data_dir, "ingestion_manifest"), "line_no"
        )
    )


def _read_files_and_registry(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "landing_files"), read_table(
        spark, data_dir, "source_registry"
    )


def _read_source_files(
    spark: SparkSession, data_dir: str, source_condition: str
) -> DataFrame:
    files, sources = _read_files_and_registry(spark, data_dir)
    return payloads.with_source_config(
        repartition_if_needed(files, "file_id"), sources.filter(source_condition)
    )
