"""End-to-end refresh pipeline: ingest, stage, build, validate and publish. Each step can also run independently."""

import logging
from dataclasses import dataclass, field
from functools import cached_property

from wardhouse import defaults
from wardhouse.errors import ConfigurationError
from wardhouse.landing.feeds import land_feeds, stage_landed_feeds
from wardhouse.landing.provenance import Manifest
from wardhouse.plans.build import WarehouseBuild
from wardhouse.plans.star import TABLES, Star
from wardhouse.quality.declarations import Check, load_suite
from wardhouse.quality.history import record_results
from wardhouse.quality.runner import run_checks, summarise
from wardhouse.quality.subjects import Subjects
from wardhouse.reports.page import publish_page
from wardhouse.sources.tables import read_table
from wardhouse.sources.workspace import Workspace
from wardhouse.staging.contracts import FeedContract, load_contracts
from wardhouse.staging.run import MIN_ROW_COUNTS, STAGED_TABLES
from wardhouse.status import Status, mark_failed

log = logging.getLogger(__name__)

STEPS = ("ingest", "stage", "transform", "quality", "publish")
ALL_STEPS = "all"


@dataclass
class RefreshResult:
    """A run's status, the metrics of each completed step, and the error that caused it to fail, if any."""

    status: Status = Status.FINE
    figures: dict[str, dict[str, int]] = field(default_factory=dict)
    error: Exception | None = None


@dataclass
class RefreshPipeline:
    """Refresh a workspace from the tables in ``data_dir``. Steps share data only through the workspace.

    Declared feed contracts are always enforced. ``strict`` applies the default minimum row counts to feeds
    without a contract and fails on unknown labels. An empty or malformed check suite fails the run before
    ingestion, or just before the report is published if ``fail_fast`` is disabled.
    """

    workspace: Workspace
    data_dir: str
    focus: str = defaults.FOCUS_PLACE
    strict: bool = False
    full_volume: bool = True
    offline: bool = False
    fail_fast: bool = True

    def run(self, *steps: str) -> RefreshResult:
        """Run the given steps (all by default) in order, stopping at the first error or blocking check failure."""
        if unknown_steps := set(steps) - {*STEPS, ALL_STEPS}:
            raise ConfigurationError(
                f"{', '.join(unknown_steps)} is no step of a refresh"
            )
        steps = STEPS if ALL_STEPS in steps or not steps else steps
        result = RefreshResult()
        try:
            if "quality" in steps and self.fail_fast and self._suite[1]:
                raise self._suite[1]
            for step in steps:
                metrics = result.figures[step] = getattr(self, step)()
                log.info("step %s: %s", step, metrics)
                if step == "quality" and self._suite[1]:
                    raise self._suite[1]
                if metrics.get("blocking"):
                    mark_failed(
                        f"{metrics['blocking']} blocking checks failed; the earlier report stays"
                    )
                    result.status = Status.BLOCKED
                    break
        except Exception as error:
            log.exception(
                "the refresh broke after these steps: %s",
                ", ".join(result.figures) or "none",
            )
            result.status, result.error = Status.BROKEN, error
        return result

    def ingest(self) -> dict[str, int]:
        """Land the feeds as CSV, or reuse landed files in offline mode, and log each feed's size and checksum."""
        landed_feeds = land_feeds(self.workspace, self.data_dir, self.offline)
        return {feed: metadata["records"] for feed, metadata in landed_feeds.items()}

    def stage(self) -> dict[str, int]:
        """Validate and clean the landed feeds."""
        default_contracts = {
            feed: FeedContract(min_rows=min_rows)
            for feed, min_rows in MIN_ROW_COUNTS.items()
            if self.strict
        }
        contracts = default_contracts | load_contracts(
            self.workspace.spark, self.data_dir
        )
        staged = stage_landed_feeds(self.workspace, contracts, self.strict)
        return dict(
            zip(STAGED_TABLES, staged.row_counts(STAGED_TABLES.values()).values())
        )

    def transform(self) -> dict[str, int]:
        """Build and publish the star schema and the marts."""
        WarehouseBuild(self.workspace).finish(
            Manifest(self.workspace, self.data_dir).lines()
        )
        return self.workspace.warehouse.current().row_counts(TABLES)

    def quality(self) -> dict[str, int]:
        """Run the warehouse data quality suite and append its results to the check history."""
        check_targets = (
            Subjects(self.workspace.spark)
            .with_folder(self.data_dir)
            .with_star(Star.published(self.workspace))
        )
        results = run_checks(self._suite[0], check_targets)
        record_results(self.workspace, results)
        return summarise(results)

    def publish(self) -> dict[str, int]:
        """Publish the report, replacing the previous one."""
        publish_page(Star.published(self.workspace), self.workspace.report, self.focus)
        return {}

    @cached_property
    def _suite(self) -> tuple[list[Check], ConfigurationError | None]:
        """Return the warehouse checks and the suite's validation error, if any."""
        check_definitions_df = read_table(
            self.workspace.spark, self.data_dir, "quality_checks"
        )
        try:
            return (
                load_suite(
                    check_definitions_df, "warehouse", self.full_volume, strict=True
                ),
                None,
            )
        except ConfigurationError as error:
            return (
                load_suite(check_definitions_df, "warehouse", self.full_volume),
                error,
            )
