"""Build the warehouse from the staged tables."""

import logging
import time
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from wardhouse.errors import MissingTableError
from wardhouse.landing.provenance import (
    INGESTION_RUNS,
    read_input_manifest,
    parse_manifest,
)
from wardhouse.operators.parallelism import use_small_splits
from wardhouse.plans.star import (
    BUILD_TIMESTAMP_COLUMN,
    DIMENSIONS,
    FACTS,
    MARTS,
    VIEWS,
    Star,
)
from wardhouse.session import map_concurrently, run_concurrently
from wardhouse.sources.store import Draft
from wardhouse.sources.tables import fingerprint_tables, table_names
from wardhouse.sources.workspace import Workspace
from wardhouse.staging.run import (
    STAGED_TABLES,
    WAREHOUSE_INPUTS,
    read_feeds,
    stage_feeds,
)

log = logging.getLogger(__name__)


def write_model(draft: Draft, star: Star, name: str) -> DataFrame:
    """Write one model to a draft and return the stored rows.

    Activity facts get a build timestamp and are sorted within each file to enable data
    skipping for queries that filter by indicator or location.
    """
    df = star[name]
    if name == "fct_hospital_activity":
        df = df.sortWithinPartitions(
            "indicator_key", "source_location_code", "event_date"
        )
        df = df.withColumn(BUILD_TIMESTAMP_COLUMN, current_timestamp())
    return draft.replace(name, df).drop(BUILD_TIMESTAMP_COLUMN)


class WarehouseBuild:
    """A single build from the current staged tables. Nothing is visible to readers until ``finish`` publishes it.

    If an earlier build from the same staged tables was interrupted, its completed models are reused.
    """

    def __init__(self, workspace: Workspace):
        self._spark = workspace.spark
        self._staged = workspace.staged.current()
        missing = [name for name in STAGED_TABLES.values() if name not in self._staged]
        if missing:
            raise MissingTableError(
                f"stage the feeds before building; missing: {', '.join(missing)}"
            )
        self._draft = workspace.warehouse.draft(f"from-staged-{self._staged.version}")
        self.resumed: list[str] = []

    def store_star(self, and_marts: bool = False) -> None:
        """Assign location keys, then write dimensions and facts concurrently. Optional marts follow the activity facts."""
        missing = self._missing([*FACTS, *DIMENSIONS])
        star = self._star()
        if missing:
            map_concurrently(self._spark, star.__getitem__, ["readings", "places"])

        def write_facts_then_marts() -> None:
            self._store(
                star, [name for name in missing if name == "fct_hospital_activity"]
            )
            if and_marts:
                star_with_facts = self._star()
                star_with_facts.places = star.places
                with use_small_splits(self._spark):
                    self._store(star_with_facts, self._missing(MARTS))

        other_models = [name for name in missing if name != "fct_hospital_activity"]
        run_concurrently(
            self._spark, write_facts_then_marts, lambda: self._store(star, other_models)
        )

    def finish(self, manifest_df: DataFrame | None = None) -> Star:
        """Write any remaining models, load the ingestion manifest if provided, and publish the build."""

        def write_provenance() -> None:
            if manifest_df is not None and not self._draft.resume(INGESTION_RUNS):
                self._draft.replace(INGESTION_RUNS, parse_manifest(manifest_df))

        run_concurrently(
            self._spark, lambda: self.store_star(and_marts=True), write_provenance
        )
        lineage = {
            "staged_version": self._staged.version,
            "inputs": self._staged.notes.get("inputs"),
        }
        star = Star(
            self._spark,
            [
                self._draft.publish(**lineage, built_at=datetime.now(UTC).isoformat()),
                self._staged,
            ],
        )
        map_concurrently(
            self._spark, lambda view: star[view].createOrReplaceTempView(view), VIEWS
        )
        return star

    def _star(self) -> Star:
        return Star(self._spark, [self._draft, self._staged])

    def _missing(self, names: Sequence[str]) -> list[str]:
        for name in names:
            if name not in self._draft and self._draft.resume(name):
                self.resumed.append(name)
                log.info("%s: kept from the stopped build", name)
        return [name for name in names if name not in self._draft]

    def _store(self, star: Star, names: Sequence[str]) -> None:
        def write_and_log(name: str) -> None:
            start_time = time.perf_counter()
            stored_df = write_model(self._draft, star, name)
            if log.isEnabledFor(logging.INFO):
                log.info(
                    "%s: %d rows in %.2f s",
                    name,
                    stored_df.count(),
                    time.perf_counter() - start_time,
                )

        map_concurrently(self._spark, write_and_log, names)


def stage_and_build(
    workspace: Workspace,
    feeds: Mapping[str, DataFrame],
    manifest_df: DataFrame | None = None,
    fingerprint: str | None = None,
) -> Star:
    """Stage raw feeds and build the warehouse from them."""
    stage_feeds(workspace.staged, feeds, inputs=fingerprint)
    return WarehouseBuild(workspace).finish(manifest_df)


def build_from_folder(workspace: Workspace, data_dir: str) -> Star:
    """Build the warehouse from the feeds and manifest in ``data_dir``, and record the input files' fingerprint."""
    spark = workspace.spark
    feeds, manifest_df, fingerprint = run_concurrently(
        spark,
        lambda: read_feeds(spark, data_dir),
        lambda: read_input_manifest(spark, data_dir),
        lambda: fingerprint_tables(spark, data_dir, WAREHOUSE_INPUTS),
    )
    return stage_and_build(workspace, feeds, manifest_df, fingerprint)


def get_or_build_workspace(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> Workspace:
    """Return a workspace whose warehouse is up to date with the feeds in ``data_dir``.

    The workspace at ``out_dir`` is rebuilt unless its input fingerprint matches. If ``data_dir``
    has no feeds, it must itself be a built workspace and is returned instead.
    """
    workspace = Workspace(spark, out_dir)
    input_workspace = Workspace(spark, data_dir)
    if (
        input_workspace.warehouse.current().version
        and "hospital_activity" not in table_names(spark, data_dir)
    ):
        return input_workspace
    stored_fingerprint = workspace.warehouse.current().notes.get("inputs")
    if stored_fingerprint is None or stored_fingerprint != fingerprint_tables(
        spark, data_dir, WAREHOUSE_INPUTS
    ):
        build_from_folder(workspace, data_dir)
    return workspace
