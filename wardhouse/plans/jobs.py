"""Jobs that build the whole warehouse in the workspace ``out_dir`` from the tables in ``data_dir``."""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardhouse import defaults
from wardhouse.errors import ConfigurationError, ContractError
from wardhouse.functions.periods import timestamp_literal
from wardhouse.landing import assembly, ingest, payloads
from wardhouse.landing.feeds import land_feeds, stage_landed_feeds
from wardhouse.landing.provenance import Manifest
from wardhouse.operators.parallelism import repartition_if_needed
from wardhouse.plans.build import WarehouseBuild, build_from_folder, stage_and_build
from wardhouse.plans.refresh import RefreshResult, RefreshPipeline
from wardhouse.plans.star import TABLES, VIEWS
from wardhouse.session import run_concurrently
from wardhouse.sources.literals import create_local_dataframe
from wardhouse.sources.scratch import materialize
from wardhouse.sources.store import count_rows
from wardhouse.sources.tables import EXPECTED_COLUMNS, read_table
from wardhouse.sources.workspace import Workspace
from wardhouse.staging.contracts import FeedContract, load_contracts
from wardhouse.staging.run import MIN_ROW_COUNTS, STAGED_TABLES, read_feeds, stage_feeds
from wardhouse.status import Status

log = logging.getLogger(__name__)


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    focus: str = defaults.FOCUS_PLACE,
) -> DataFrame:
    """Ingest, stage, build and validate, then publish unless a blocking check fails. Return each step's metrics."""
    result = RefreshPipeline(
        Workspace(spark, out_dir), data_dir, focus, fail_fast=False
    ).run()
    _raise_unless_suite_rejected(result)
    step_metrics = {
        **result.figures,
        "publish": {"exit_code": int(result.figures["quality"]["blocking"] > 0)},
    }
    rows = [
        (step, *metric)
        for step, metrics in step_metrics.items()
        for metric in metrics.items()
    ]
    return create_local_dataframe(
        spark, rows, "step string, item string, figure bigint"
    )


def rebuild_from_landing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    reuse_landed: bool = True,
    stop_on_refusals: bool = False,
) -> DataFrame:
    """Rebuild, validate and publish the warehouse from the latest source files, and return facts with file lineage.

    Nothing is fetched. With ``reuse_landed``, payloads landed by earlier runs are also considered.
    Sources with a missing file or a contract violation are recorded in an audit table with the reason
    and skipped. With ``stop_on_refusals``, they fail the run instead of being skipped.
    """
    workspace = Workspace(spark, out_dir)
    manifest = Manifest(workspace, data_dir)
    sources_df = read_table(spark, data_dir, "source_registry")
    files_df = repartition_if_needed(
        read_table(spark, data_dir, "landing_files"), "file_id"
    )
    files_df = (
        ingest.with_landed_files(files_df, workspace.landing)
        if reuse_landed
        else files_df
    )
    ingest_results_df, validated_df = run_concurrently(
        spark,
        lambda: ingest.reuse_files(workspace.landing, manifest, files_df, sources_df),
        lambda: materialize(
            payloads.with_contract_validation(
                payloads.get_latest_files_with_config(
                    files_df, sources_df.filter("enabled")
                )
            )
        ),
    )
    missing_df = ingest_results_df.filter("status = 'missing'").selectExpr(
        "source_name", "status AS verdict"
    )
    rejected_df = payloads.select_validation_results(
        validated_df.filter("verdict <> 'ok'")
    ).unionByName(missing_df, allowMissingColumns=True)
    rejected_df = workspace.audit.replace("refused_sources", rejected_df)
    if stop_on_refusals and (count := rejected_df.count()):
        raise ContractError(
            f"{count:,} sources are missing or refused; the audit table refused_sources lists them"
        )

    ranked_files_df = assembly.rank_files(ingest_results_df)
    stage_feeds(
        workspace.staged,
        assembly.build_raw_tables(
            validated_df.filter("verdict = 'ok'"), ranked_files_df
        ),
        floors={},
    )
    star = WarehouseBuild(workspace).finish(manifest.lines())
    _raise_unless_suite_rejected(
        RefreshPipeline(workspace, data_dir, full_volume=False, fail_fast=False).run(
            "quality", "publish"
        )
    )
    return assembly.with_fact_lineage(
        star.fct_hospital_activity,
        star.stg_hospital_activity,
        star.places_by_code,
        ranked_files_df,
    )


def enforce_feed_contracts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    floors: Mapping[str, int] = MIN_ROW_COUNTS,
) -> DataFrame:
    """Land and stage three downloads with minimum row counts, and report how each affects the staged tables.

    The first must meet the minimums in ``floors``. The second loads the republished activity feed and needs at
    least as many rows as the first. The third reloads it with no minimums, simulating a manual override.
    """
    workspace = Workspace(spark, out_dir)
    republished = {"hospital_activity": "republished_activity"}
    rows = []
    base_contracts = {
        feed: FeedContract(EXPECTED_COLUMNS[feed]) for feed in STAGED_TABLES
    }
    base_contracts |= load_contracts(spark, data_dir)
    for run_no, table_overrides in enumerate([{}, republished, republished], 1):
        landed_feeds = land_feeds(workspace, data_dir, tables=table_overrides)
        contracts = {
            feed: contract._replace(min_rows=floors.get(feed, 0))
            for feed, contract in base_contracts.items()
        }
        try:
            staged, status = stage_landed_feeds(workspace, contracts), Status.FINE
        except ContractError as error:
            log.error("download %d is refused: %s", run_no, error)
            staged, status = workspace.staged.current(), Status.BROKEN
        row_counts = staged.row_counts(
            name for name in STAGED_TABLES.values() if name in staged
        )
        for feed, metadata in landed_feeds.items():
            record_count = metadata["records"]
            min_rows = contracts[feed].min_rows
            result = (
                metadata["content_changed"],
                status.value,
                row_counts.get(STAGED_TABLES[feed]),
            )
            rows.append(
                (
                    run_no,
                    feed,
                    record_count,
                    min_rows,
                    record_count >= min_rows,
                    *result,
                )
            )
        floors = {
            feed: metadata["records"]
            for feed, metadata in landed_feeds.items()
            if run_no == 1
        }
    return create_local_dataframe(
        spark,
        rows,
        "run_no int, feed string, record_count bigint, min_rows bigint, meets_floor boolean, "
        "content_changed boolean, exit_code int, staged_rows bigint",
    )


def build_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the feeds, build the views, star schema and marts, and return each model's row count."""
    star = build_from_folder(Workspace(spark, out_dir), data_dir)
    counts = count_rows({name: star[name] for name in [*VIEWS, *TABLES]})
    rows = [
        (order, "staging" if name in VIEWS else "marts", name, counts[name])
        for order, name in enumerate(counts, 1)
    ]
    return create_local_dataframe(
        spark, rows, "build_order int, layer string, model string, row_count bigint"
    )


def resume_stopped_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = defaults.EARLIER_CUTOFF,
) -> DataFrame:
    """Simulate a build recovery, and return the published row counts before, during and after the interruption.

    The first build covers records fetched before ``cutoff``. The second covers all records, is interrupted
    before writing its marts, and is then completed by a new build using only the persisted state.
    """
    workspace = Workspace(spark, out_dir)
    feeds = read_feeds(spark, data_dir)
    before_cutoff_df = feeds["hospital_activity"].filter(
        col("fetched_at") < timestamp_literal(cutoff)
    )
    stage_and_build(workspace, {**feeds, "hospital_activity": before_cutoff_df})
    counts_before = workspace.warehouse.current().row_counts(TABLES)

    stage_feeds(workspace.staged, feeds)
    WarehouseBuild(workspace).store_star()
    counts_while_stopped = workspace.warehouse.current().row_counts(TABLES)

    WarehouseBuild(workspace).finish()
    counts_after = workspace.warehouse.current().row_counts(TABLES)
    return create_local_dataframe(
        spark,
        [
            (name, counts_before[name], counts_while_stopped[name], counts_after[name])
            for name in TABLES
        ],
        "model string, rows_before bigint, rows_while_stopped bigint, rows_after bigint",
    )


def _raise_unless_suite_rejected(result: RefreshResult) -> None:
    """Re-raise the run's error unless its suite was invalid; that run is already marked failed and has its metrics."""
    if result.error and not (
        isinstance(result.error, ConfigurationError) and "quality" in result.figures
    ):
        raise result.error
