"""Jobs for incremental batch loading and revision analysis."""

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from wardhouse import defaults
from wardhouse.functions.periods import timestamp_literal
from wardhouse.incremental import maintenance, revisions
from wardhouse.models.dimensions import deduplicate_locations
from wardhouse.plans.star import Star
from wardhouse.sources.store import Draft, Store
from wardhouse.sources.workspace import Workspace
from wardhouse.staging.activity import (
    read_raw_activity,
    filter_recognised_records,
    usable_lines,
)
from wardhouse.staging.volume import Volume


def merge_fact_increments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: Sequence[date] = defaults.MERGE_CUTOFFS,
) -> DataFrame:
    """Merge the feed into a stored fact table, one batch per interval between cutoffs.

    The last batch is replayed to simulate a scheduler retry; the merge is idempotent.
    """
    store = Workspace(spark, out_dir).store("merged_facts")
    batches = _split_into_batches(read_raw_activity(spark, data_dir), cutoffs)
    _apply_batches(store, maintenance.merge_facts, [*batches, batches[-1]])
    return store.read(maintenance.FACTS)


def refresh_changed_months(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = defaults.REFRESH_CUTOFF,
) -> DataFrame:
    """Write monthly aggregates as of a cutoff, then refresh only those affected by later records."""
    store = Workspace(spark, out_dir).store("refreshed_months")
    _apply_batches(
        store,
        maintenance.refresh_months,
        _split_into_batches(read_raw_activity(spark, data_dir), [cutoff]),
    )
    return store.read(maintenance.MONTHS).drop("peak_value", "peak_date")


def upsert_locations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert manually maintained locations, then countries, and show that surrogate keys remain stable."""
    store = Workspace(spark, out_dir).store("upserted_places")
    conformed = Star.open(spark, data_dir).stg_location
    is_country = isnotnull("iso_alpha_3")
    attributes = ["location_name", "location_type", "region"]
    manual_locations = deduplicate_locations(
        conformed.filter(~is_country), [col("line_no")]
    )

    _apply_batches(
        store,
        maintenance.upsert_places,
        [manual_locations.select("source_location_code", *attributes)],
    )
    initial = store.current()
    _apply_batches(
        store,
        maintenance.upsert_places,
        [conformed.filter(is_country).select("source_location_code", *attributes)],
    )

    initial_keys = initial.read(maintenance.PLACES).selectExpr(
        "source_location_code", "location_key AS first_load_key"
    )
    action = when(isnull("first_load_key"), "inserted").when(
        col("written_in") > initial.version, "updated"
    )
    return (
        store.read(maintenance.PLACES)
        .join(initial_keys, "source_location_code", "left")
        .withColumn("last_action", action.otherwise("kept"))
        .select(
            "source_location_code",
            "location_key",
            "first_load_key",
            *attributes,
            "last_action"
        )
    )


def revision_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every version of each observation with its validity interval."""
    history = revisions.build_version_history(
        usable_lines(read_raw_activity(spark, data_dir))
    )
    return Workspace(spark, out_dir).audit.replace("revision_history", history)


def restated_facts(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.EARLIER_CUTOFF
) -> DataFrame:
    """List the facts that were added, corrected or withdrawn since the cutoff date."""
    return revisions.find_restatements(
        filter_recognised_records(read_raw_activity(spark, data_dir)), cutoff
    )


def reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each location's reporting lag and corrections to assess the reliability of its recent data."""
    raw = read_raw_activity(spark, data_dir)
    return Volume.of(raw).per_place(usable_lines(raw), revisions.delays)


def _split_into_batches(raw: DataFrame, cutoffs: Sequence[date]) -> list[DataFrame]:
    """Split all records into batches by ingestion time."""
    is_before = [
        lit(False),
        *(col("fetched_at") < timestamp_literal(cutoff) for cutoff in sorted(cutoffs)),
        lit(True),
    ]
    return [
        raw.filter(~before_start & before_end)
        for before_start, before_end in pairwise(is_before)
    ]


def _apply_batches(
    store: Store,
    apply_batch: Callable[[Draft, DataFrame], None],
    batches: Iterable[DataFrame],
) -> None:
    for batch in batches:
        draft = store.draft()
        apply_batch(draft, batch)
        draft.publish()
