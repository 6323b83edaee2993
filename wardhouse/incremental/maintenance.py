"""Incremental table maintenance. Each function applies one batch to a draft, which the caller publishes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    shiftrightunsigned,
    trunc,
    when,
    xxhash64,
)

from wardhouse.errors import ConflictError
from wardhouse.functions.labels import aggregate_over_period
from wardhouse.functions.periods import year_month
from wardhouse.incremental.ledger import (
    LEDGER,
    get_current_figures,
    record_load,
    filter_affected_rows,
)
from wardhouse.models.facts import (
    FACT_KEY,
    FACT_SERIES,
    filter_valid_activity,
    readings,
)
from wardhouse.models.marts import value_at_peak
from wardhouse.operators.changes import DELETED, compute_changes
from wardhouse.operators.parallelism import COPARTITIONED_JOIN_SETTINGS, gather
from wardhouse.session import default_settings
from wardhouse.sources.scratch import delete_materialized, materialize
from wardhouse.sources.store import Draft
from wardhouse.staging.activity import (
    SERIES_KEY,
    has_low_label_cardinality,
    score_observations,
)
from wardhouse.staging.volume import LOCATION_COLUMN

FACTS = "facts"
MONTHS = "months"
PLACES = "places"

MONTH_KEY = [*FACT_SERIES, "year_month"]


def merge_facts(draft: Draft, raw: DataFrame) -> None:
    """Insert, update and delete the facts affected by a batch of raw records.

    A new value shifts its series' median, which can flip the outlier flag of any older fact.
    Affected series are therefore fully recomputed, and only the facts that changed are written.
    """
    batch = record_load(draft, raw)
    if FACTS not in draft:
        draft.replace(FACTS, _facts(_partition_by_place(batch)))
        return
    affected_keys = materialize(
        batch.select("source_location_code", "base_indicator_code").distinct()
    )
    ledger = draft.read(LEDGER)
    row_count = ledger.count()
    recomputed = _facts(get_current_figures(ledger, affected_keys, row_count))
    # Filter before applying pending changes so that only the affected rows are shuffled, and only once.
    existing = draft.read(
        FACTS,
        lambda df: filter_affected_rows(
            df, affected_keys.toDF(*FACT_SERIES), row_count
        ),
    )
    with default_settings(draft.store.spark, COPARTITIONED_JOIN_SETTINGS):
        draft.merge(FACTS, compute_changes(existing, recomputed, FACT_KEY), FACT_KEY)
    delete_materialized(affected_keys)


def refresh_months(draft: Draft, raw: DataFrame) -> None:
    """Recompute the monthly aggregates affected by a batch of raw records, deleting those with no facts left."""
    batch = record_load(draft, raw)
    if MONTHS not in draft:
        draft.replace(
            MONTHS,
            _with_year_month(_aggregate_monthly(_partition_by_place(batch))).withColumn(
                "was_refreshed", lit(False)
            ),
        )
        return
    # Distinct months are few enough to collect, and a literal filter is pushed down to the ledger scan.
    months = [row.month for row in batch.select("month").distinct().collect()]
    affected_keys = materialize(
        batch.select("source_location_code", "base_indicator_code", "month").distinct()
    )
    ledger = draft.read(LEDGER).filter(col("month").isin(months))
    row_count = ledger.count()
    observations = get_current_figures(ledger, affected_keys, row_count)
    join_keys = [*FACT_SERIES, "month"]
    recomputed = _with_year_month(
        gather(affected_keys.toDF(*join_keys), row_count, LOCATION_COLUMN).join(
            _aggregate_monthly(observations).hint("merge"), join_keys, "left"
        )
    )
    changes = recomputed.withColumns(
        {"was_refreshed": lit(True), DELETED: isnull("days_observed")}
    )
    with default_settings(draft.store.spark, COPARTITIONED_JOIN_SETTINGS):
        draft.merge(MONTHS, changes, MONTH_KEY)
    delete_materialized(affected_keys)


def place_key(location_code: Column) -> Column:
    """Hash a location code to a 63-bit surrogate key, which can never equal the Unknown member's -1."""
    return shiftrightunsigned(xxhash64(location_code), 1)


def upsert_places(draft: Draft, places: DataFrame) -> None:
    """Upsert locations by their unique code, recording the release that last wrote each row."""
    updates = places.withColumns(
        {
            "location_key": place_key(col("source_location_code")),
            "written_in": lit(draft.version),
        }
    )
    draft.merge(PLACES, updates, ["source_location_code"])
    collision = (
        draft.read(PLACES).groupBy("location_key").count().filter("count > 1").first()
    )
    if collision:
        raise ConflictError(
            f"{collision['count']} codes share the key {collision.location_key}"
        )


def _partition_by_place(observations: DataFrame) -> DataFrame:
    return (
        gather(observations, observations.count(), LOCATION_COLUMN)
        if has_low_label_cardinality(observations, *SERIES_KEY)
        else observations
    )


def _facts(observations: DataFrame) -> DataFrame:
    return readings(filter_valid_activity(score_observations(observations))).drop(
        "reported_per_100k"
    )


def _aggregate_monthly(observations: DataFrame) -> DataFrame:
    peak = F.max("reported_value")
    return (
        readings(filter_valid_activity(score_observations(observations)))
        .groupBy(*FACT_SERIES, trunc("event_date", "month").alias("month"))
        .agg(
            count("*").alias("days_observed"),
            aggregate_over_period("reported_value").alias("monthly_value"),
            aggregate_over_period("reported_per_100k").alias("monthly_per_100k"),
            peak.alias("peak_value"),
            when(peak.isNotNull(), value_at_peak("reported_value")).alias("peak_date"),
        )
    )


def _with_year_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", year_month(col("month"))).withColumnRenamed(
        "month", "year_month"
    )
