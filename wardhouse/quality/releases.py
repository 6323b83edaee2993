"""Compare two releases of the activity fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    struct,
    when,
)

from wardhouse.models.facts import FACT_KEY, FACT_SERIES
from wardhouse.operators.parallelism import gather
from wardhouse.sources.store import Release, Store
from wardhouse.status import mark_failed

FACT_TABLE = "fct_hospital_activity"
COMPARISON_TABLE = "release_comparison"

# These statuses mean a series has lost historical data, which blocks the new release.
BLOCKING_CHANGES = ("dropped", "shortened")


def audit_release(
    old_release: Release, new_release: Release, audit_store: Store
) -> DataFrame:
    """Write a comparison of two releases' facts to the audit store, recording whether the new release is blocked."""
    draft = audit_store.draft()
    changes_df = draft.replace(
        COMPARISON_TABLE,
        series_changes(old_release.read(FACT_TABLE), new_release.read(FACT_TABLE)),
    )
    blocking_count = changes_df.filter(col("status").isin(*BLOCKING_CHANGES)).count()
    old_name, new_name = (
        f"{release.store.folder.root}@{release.version}"
        for release in (old_release, new_release)
    )
    draft.publish(
        comparison={"old": old_name, "new": new_name, "is_blocked": blocking_count > 0}
    )
    if blocking_count:
        mark_failed(
            f"release {new_name} is blocked: {blocking_count:,} series are dropped or shortened"
        )
    return changes_df


def series_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare row counts and date ranges per location code and indicator, and count added, removed and restated facts.

    Facts are matched on their natural key, since each build regenerates surrogate keys. Series size is bounded
    by the date range, so both releases are partitioned by series, then matched and aggregated with that single shuffle.
    """
    measures = struct("reported_value", "reported_per_million")
    old_values_df = old_df.select(*FACT_KEY, measures.alias("old"))
    new_values_df = new_df.select(*FACT_KEY, measures.alias("new"))
    combined_df = gather(
        old_values_df.unionByName(new_values_df, allowMissingColumns=True),
        old_df.count() + new_df.count(),
        *FACT_SERIES,
    )
    matched_df = combined_df.groupBy(*FACT_KEY).agg(
        *(any_value(side, True).alias(side) for side in ("old", "new"))
    )
    event_dates = {
        side: when(isnotnull(side), col("event_date")) for side in ("old", "new")
    }
    bound_aggs = {"first": F.min, "last": F.max}
    series_df = matched_df.groupBy(*FACT_SERIES).agg(
        *(
            count(event_date).alias(f"{side}_facts")
            for side, event_date in event_dates.items()
        ),
        *(
            bound_aggs[bound](event_dates[side]).alias(f"{side}_{bound}_date")
            for side in event_dates
            for bound in bound_aggs
        ),
        count_if(isnull("old")).alias("added_facts"),
        count_if(isnull("new")).alias("lost_facts"),
        count_if(col("old") != col("new")).alias("restated_facts"),
    )
    status = (
        when(col("old_facts") == 0, "new")
        .when(col("new_facts") == 0, "dropped")
        .when(
            expr("new_first_date > old_first_date OR new_last_date < old_last_date"),
            "shortened",
        )
        .when(col("lost_facts") > 0, "thinned")
        .when(col("restated_facts") > 0, "restated")
        .when(col("added_facts") > 0, "extended")
        .otherwise("unchanged")
    )
    return series_df.withColumn("status", status)
