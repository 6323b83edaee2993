"""Write the raw feeds to staging tables and reconcile input and output row counts."""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from wardhouse.errors import ContractError
from wardhouse.functions.labels import label_attributes_sql
from wardhouse.operators.parallelism import use_small_splits, repartition_if_needed
from wardhouse.operators.series import use_row_based_batches
from wardhouse.session import map_concurrently, run_concurrently
from wardhouse.sources.store import Draft, Release, Store
from wardhouse.sources.tables import EXPECTED_COLUMNS, read_table, require_columns
from wardhouse.staging import activity, geography
from wardhouse.staging.volume import Volume

log = logging.getLogger(__name__)

# Maps each feed to its staging table.
STAGED_TABLES = {
    "hospital_activity": "staged_activity",
    "country_codes": "staged_countries",
    "population_estimates": "staged_population",
    "location_overrides": "staged_overrides",
}
UNRECOGNISED_TABLE = "unrecognised_activity"

# The input tables that a built warehouse depends on.
WAREHOUSE_INPUTS = [*STAGED_TABLES, "ingestion_manifest"]

# Minimum row count expected in a complete download of each feed.
MIN_ROW_COUNTS = {
    "hospital_activity": 100_000,
    "country_codes": 200,
    "population_estimates": 15_000,
    "location_overrides": 0,
}


def read_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the four raw feeds, keyed by feed name."""
    return dict(
        map_concurrently(
            spark, lambda feed: (feed, read_table(spark, data_dir, feed)), STAGED_TABLES
        )
    )


def store_activity(draft: Draft, raw_df: DataFrame, strict: bool = False) -> None:
    """Stage the activity feed and quarantine observations with unrecognised labels in a single pass."""
    volume = Volume.of(raw_df)
    labels = activity.UsualLabels.of(raw_df, volume)
    observations = activity.flag_current_observations(
        labels.usable_lines(repartition_if_needed(raw_df, "line_no")), volume
    )
    staged_table = STAGED_TABLES["hospital_activity"]
    with use_small_splits(raw_df.sparkSession), use_row_based_batches(
        raw_df.sparkSession
    ):
        draft.replace_split(
            [staged_table, UNRECOGNISED_TABLE],
            labels.restore(observations).select(
                *activity.STAGED_COLUMNS, "times_sent", "meaning_no"
            ),
            when(isnull("meaning_no"), UNRECOGNISED_TABLE).otherwise(staged_table),
            label_attributes_sql("meaning_no"),
        )
    if draft.tables[UNRECOGNISED_TABLE].folders:
        labels = (
            draft.read(UNRECOGNISED_TABLE).groupBy("source_indicator_label").count()
        )
        most_common = min_by(
            "source_indicator_label", struct(-col("count"), "source_indicator_label")
        )
        label_count, observations, example = labels.agg(
            F.count("*"), F.sum("count"), most_common
        ).first()
        _raise_or_warn(
            f"hospital_activity has {label_count:,} unrecognised labels on {observations:,} figures, most often {example!r}; "
            f"all are in {draft.store.folder.path(draft.tables[UNRECOGNISED_TABLE].folders[0])}",
            strict,
        )


def stage_feeds(
    store: Store,
    feeds: Mapping[str, DataFrame],
    strict: bool = False,
    floors: Mapping[str, int] = MIN_ROW_COUNTS,
    inputs: str | None = None,
) -> Release:
    """Stage the four feeds and publish them as a single release.

    A missing column always fails the run. A feed below its minimum row count in ``floors``, or an
    unrecognised label, fails it in strict mode and is logged otherwise. A failed run publishes nothing.
    ``inputs`` is recorded in the release metadata so that later runs can detect a stale release.
    """
    for feed in STAGED_TABLES:
        require_columns(feeds[feed], feed, EXPECTED_COLUMNS[feed])
    draft = store.draft()

    def check_min_row_count(feed: str) -> None:
        min_rows = floors.get(feed, 0)
        # Probing for a row at the threshold avoids scanning every file for a full count.
        if min_rows and feeds[feed].offset(min_rows - 1).isEmpty():
            _raise_or_warn(
                f"{feed} has {feeds[feed].count():,} lines, fewer than its floor of {min_rows:,}",
                strict,
            )

    def store_countries_then_population() -> None:
        countries_df = draft.replace(
            "staged_countries", geography.stage_countries(feeds["country_codes"])
        )
        with use_small_splits(store.spark):
            draft.replace(
                "staged_population",
                geography.stage_estimates(feeds["population_estimates"], countries_df),
            )

    run_concurrently(
        store.spark,
        lambda: map_concurrently(store.spark, check_min_row_count, STAGED_TABLES),
        lambda: store_activity(draft, feeds["hospital_activity"], strict),
        store_countries_then_population,
        lambda: draft.replace(
            "staged_overrides", geography.stage_overrides(feeds["location_overrides"])
        ),
    )
    return draft.publish(inputs=inputs)


def reconcile_row_counts(
    feeds: Mapping[str, DataFrame],
    staged: Release,
    floors: Mapping[str, int] = MIN_ROW_COUNTS,
) -> DataFrame:
    """Return each feed's input and output row counts, with dropped rows broken down by reason.

    Counts are computed from the tables. Metrics observed during staging would double-count
    any rows that Spark recomputes after losing an executor.
    """
    row_count = F.count("*")
    sent_count = F.sum("times_sent")
    outlier_count = count_if("is_statistical_outlier")
    count_dfs = [
        *(
            _aggregate_feed_counts(
                feeds[feed], feed, rows_in=row_count, floor=lit(floors.get(feed, 0))
            )
            for feed in STAGED_TABLES
        ),
        _aggregate_feed_counts(
            staged.read("staged_activity"),
            "hospital_activity",
            usable=sent_count,
            rows_out=row_count,
            flagged=outlier_count,
        ),
        _aggregate_feed_counts(
            staged.read(UNRECOGNISED_TABLE),
            "hospital_activity",
            usable=sent_count,
            labels_rejected=row_count,
        ),
        _aggregate_feed_counts(
            geography.clean_countries(feeds["country_codes"]),
            "country_codes",
            usable=row_count,
        ),
        _aggregate_feed_counts(
            staged.read("staged_countries"), "country_codes", rows_out=row_count
        ),
        _aggregate_feed_counts(
            geography.clean_estimates(feeds["population_estimates"]),
            "population_estimates",
            usable=row_count,
        ),
        _aggregate_feed_counts(
            staged.read("staged_population"), "population_estimates", rows_out=row_count
        ),
        _aggregate_feed_counts(
            staged.read("staged_overrides"),
            "location_overrides",
            usable=row_count,
            rows_out=row_count,
        ),
    ]
    counts_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), count_dfs
    )
    totals_df = counts_df.groupBy("feed").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in counts_df.columns[1:])
    )
    return totals_df.selectExpr(
        "feed",
        "rows_in",
        "rows_in - usable AS nulls_dropped",
        "usable - labels_rejected - rows_out AS duplicates_dropped",
        "labels_rejected",
        "rows_out",
        "rows_in - rows_out AS rows_rejected",
        "flagged AS outliers_flagged",
        "rows_in >= floor AS meets_floor",
    )


def _aggregate_feed_counts(df: DataFrame, feed: str, **counts: Column) -> DataFrame:
    return df.agg(
        lit(feed).alias("feed"), *(count.alias(name) for name, count in counts.items())
    )


def _raise_or_warn(message: str, strict: bool) -> None:
    if strict:
        raise ContractError(message)
    log.warning(message)
