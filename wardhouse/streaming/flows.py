"""Streaming flow definitions.

No flow uses a watermark, since corrections arrive months late and must still be applied. All
aggregates are sums, minima and maxima, so results are independent of arrival order and batch
size. Rows with potentially skewed keys are pre-aggregated before the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_and,
    col,
    count_if,
    datediff,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    to_date,
    trunc,
    when,
    year,
)

from wardhouse.errors import ConflictError
from wardhouse.functions.labels import (
    COUNT_UNIT,
    INDICATOR_CODES,
    RATE_UNIT,
    label_attributes,
    measure_no,
)
from wardhouse.functions.rates import rate_per, variance_pct
from wardhouse.functions.text import trim_to_null
from wardhouse.incremental.maintenance import MONTHS, refresh_months
from wardhouse.landing.provenance import MANIFEST_SCHEMA, parse_manifest
from wardhouse.models.facts import FACT_KEY, value_for_unit
from wardhouse.operators.changes import DELETED, compute_changes
from wardhouse.operators.dedupe import keep_last
from wardhouse.operators.parallelism import prefilter_by_keys, use_small_splits
from wardhouse.sources.scratch import delete_materialized, materialize
from wardhouse.sources.store import MAX_CHANGE_SETS, Draft
from wardhouse.staging import activity
from wardhouse.staging.volume import Volume
from wardhouse.streaming.runner import Flow
from wardhouse.streaming.totals import IS_NEW, compute_updated_aggregates

ACTIVITY_SCHEMA = (
    "line_no bigint, entity string, iso_code string, date string, indicator string, value string, "
    "fetched_at timestamp_ntz"
)

REPORT_LINES_TABLE = "report_lines"

ALERT_VARIANCE_PCT = 10
SESSION_GAP = "240 hours"


def latest_values() -> Flow:
    """Build a flow that upserts each observation's latest value and quarantines unusable or unrecognised rows."""
    table = "latest_values"
    key = activity.OBSERVATION_KEY
    value_columns = ["line_no", "metric_value", "fetched_at", "times_sent"]

    def select_rejected_records(raw_df: DataFrame) -> DataFrame:
        reason = when(~activity.is_usable(), "unusable").when(
            isnull("meaning_no"), "unknown_label"
        )
        return (
            activity.parse_activity_records(raw_df)
            .filter(reason.isNotNull())
            .select(*raw_df.columns, reason.alias("reason"))
        )

    def apply_batch(draft: Draft, raw_df: DataFrame) -> None:
        volume = Volume.of(raw_df)
        labels = activity.UsualLabels.of(raw_df, volume)

        def to_batch_schema(stored_df: DataFrame) -> DataFrame:
            position = array_position(lit(INDICATOR_CODES), col("indicator_code"))
            return labels.omit(
                stored_df.withColumn("meaning_no", position.cast("int") - 1)
            )

        recognised_df = activity.filter_recognised_records(raw_df, labels).withColumn(
            "times_sent", lit(1).cast("long")
        )
        batch_df = recognised_df.select(*key, "meaning_no", *value_columns)
        observations_df = labels.restore(
            compute_updated_aggregates(
                draft,
                table,
                raw_df,
                volume,
                batch_df,
                activity.current_figures,
                activity.SERIES_KEY,
                to_batch_schema,
            )
        )
        indicator_code = label_attributes(col("meaning_no"))["indicator_code"].alias(
            "indicator_code"
        )
        draft.upsert(
            table,
            observations_df.select(*key, indicator_code, *value_columns, IS_NEW),
            key,
            IS_NEW,
        )

    return Flow(
        table,
        ACTIVITY_SCHEMA,
        lambda raw_df: raw_df,
        apply_batch,
        rejects=select_rejected_records,
    )


def monthly_activity() -> Flow:
    """Build a flow that maintains monthly aggregates and peaks.

    A correction can lower a peak, so affected months are recomputed from the ledger.
    """
    return Flow(MONTHS, ACTIVITY_SCHEMA, lambda raw_df: raw_df, refresh_months)


def feed_health(known_codes_df: DataFrame) -> Flow:
    """Build a flow that counts data quality issues per delivery week. ``known_codes_df`` must have unique codes."""
    table = "feed_health"

    def prepare(raw_df: DataFrame) -> DataFrame:
        is_usable = activity.is_usable()
        delivery_date = to_date("fetched_at")
        return activity.parse_activity_records(raw_df).select(
            trunc(delivery_date, "week").alias("week_start"),
            when(is_usable, col("source_location_code")).alias("source_location_code"),
            lit(True).alias("line_count"),
            (~is_usable).alias("unusable_lines"),
            (is_usable & isnull("meaning_no")).alias("unknown_label_lines"),
            (is_usable & (col("metric_value") < 0)).alias("negative_lines"),
            (
                is_usable
                & (datediff(delivery_date, "event_date") > activity.LATE_AFTER_DAYS)
            ).alias("late_lines"),
        )

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        # Aggregate by code before the lookup, so a skewed location adds only one row per week to the join.
        group_key = ["week_start", "source_location_code"]
        count_columns = batch_df.drop(*group_key).columns
        counts_df = batch_df.groupBy(*group_key).agg(
            *(count_if(name).alias(name) for name in count_columns)
        )
        lookup_df = known_codes_df.select(
            "source_location_code", lit(True).alias("is_known")
        )
        unmatched_count = when(col("is_known"), 0).otherwise(
            col("line_count") - col("unusable_lines")
        )
        weekly_df = counts_df.join(lookup_df, "source_location_code", "left").select(
            "week_start", *count_columns, unmatched_count.alias("unmatched_lines")
        )
        if table in draft:
            weekly_df = weekly_df.union(draft.read(table))
        draft.replace(
            table,
            weekly_df.groupBy("week_start").agg(
                *(F.sum(name).alias(name) for name in weekly_df.columns[1:])
            ),
        )

    return Flow(table, ACTIVITY_SCHEMA, prepare, apply_batch)


def rate_alerts(population: DataFrame) -> Flow:
    """Build a flow that flags reports whose published rate deviates too far from the derived rate.

    Counts are buffered in a stored table until their rates arrive. Nearly every report is a new key,
    which a state store would look up and write individually. Instead, each batch is appended in
    bulk and matched against only the earlier rows that it may complete.
    """
    table = "rate_alerts"
    key = [*FACT_KEY, "fetched_at"]
    dedupe_key = ["source_location_code", "event_date", "fetched_at", "meaning_no"]
    location_year_key = ["source_location_code", "calendar_year"]

    def prepare(raw_df: DataFrame) -> DataFrame:
        return activity.filter_recognised_records(raw_df).select(
            *dedupe_key, "line_no", "metric_value"
        )

    def add_calendar_year(df: DataFrame) -> DataFrame:
        return df.withColumn("calendar_year", year("event_date"))

    def append_and_load_history(
        draft: Draft, batch_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Append a batch. Return its union with the earlier rows it may affect, and its distinct delivery keys."""
        if table in draft and REPORT_LINES_TABLE not in draft:
            raise ConflictError(
                f"{draft.store.folder.root} has alerts without their lines; replay into an empty store"
            )
        history_df = (
            draft.read(REPORT_LINES_TABLE) if REPORT_LINES_TABLE in draft else None
        )
        records_df = draft.append(REPORT_LINES_TABLE, batch_df).withColumn(
            "is_earlier", lit(False)
        )
        # There are far fewer monthly delivery keys than reports, which keeps the prefilter bitmap sparse.
        fetch_month = trunc(to_date("fetched_at"), "month").alias("fetched_in")
        delivery_keys_df = materialize(
            add_calendar_year(records_df)
            .select(*location_year_key, fetch_month)
            .distinct()
        )
        if history_df is not None:
            affected_df = prefilter_by_keys(
                add_calendar_year(history_df).select("*", fetch_month), delivery_keys_df
            )
            records_df = records_df.union(
                affected_df.select(*batch_df.columns, lit(True))
            )
        return records_df, delivery_keys_df

    def get_latest_value(unit: str) -> Column:
        return max_by("metric_value", value_for_unit(unit, "line_no"))

    def aggregate_changed_reports(records_df: DataFrame) -> DataFrame:
        meaning_no = col("meaning_no")
        return (
            records_df.withColumns(
                {
                    "indicator_code": measure_no(meaning_no),
                    "unit": label_attributes(meaning_no)["unit"],
                }
            )
            .groupBy(*key)
            .agg(
                get_latest_value(COUNT_UNIT).alias("reported_value"),
                get_latest_value(RATE_UNIT).alias("reported_per_million"),
                # An alert requires at least two rows: a count and a rate.
                (count_if("is_earlier") >= 2).alias("may_have_alerted"),
                bool_and("is_earlier").alias("is_untouched"),
            )
            .filter(~col("is_untouched"))
            .withColumn(
                "indicator_code",
                label_attributes(col("indicator_code"))["base_indicator_code"],
            )
        )

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        count = col("reported_value")
        rate = col("reported_per_million")
        variance = when(
            count >= 0, variance_pct(rate_per(1e6, count, col("population")), rate)
        )
        is_alert = (F.abs(variance) > ALERT_VARIANCE_PCT).eqNullSafe(True)
        records_df, delivery_keys_df = append_and_load_history(draft, batch_df)
        estimates_df = prefilter_by_keys(
            population, delivery_keys_df.select(*location_year_key)
        )
        reports_df = add_calendar_year(aggregate_changed_reports(records_df)).join(
            estimates_df, location_year_key, "left"
        )
        changes_df = reports_df.filter(is_alert | col("may_have_alerted")).select(
            *key,
            count,
            rate,
            "population",
            variance.alias("rate_variance_pct"),
            (~is_alert).alias(DELETED),
        )
        with use_small_splits(draft.store.spark):
            draft.merge(table, changes_df, key)
            if len(draft.tables[REPORT_LINES_TABLE].folders) > MAX_CHANGE_SETS:
                draft.replace(
                    REPORT_LINES_TABLE,
                    keep_last(draft.read(REPORT_LINES_TABLE), dedupe_key, ["line_no"]),
                )
        delete_materialized(delivery_keys_df)

    return Flow(table, ACTIVITY_SCHEMA, prepare, apply_batch, "append")


def delivery_spells() -> Flow:
    """Build a flow that sessionizes deliveries by location.

    Each batch is merged with the stored sessions (spells) of only the locations it contains.
    """
    table = "delivery_spells"
    location_column = "source_location_code"
    key = [location_column, "first_fetched_at"]

    def prepare(raw_df: DataFrame) -> DataFrame:
        return raw_df.select(
            trim_to_null(col("iso_code")).alias(location_column), "fetched_at"
        ).filter(isnotnull(location_column))

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        # A location's rows for one day always share a session, so aggregating by day bounds each window partition.
        daily_df = batch_df.groupBy(
            location_column, to_date("fetched_at").alias("day")
        ).agg(
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.count("*").alias("line_count"),
        )
        incoming_df = materialize(daily_df.drop("day"))
        stored_df = draft.read(table) if table in draft else incoming_df.limit(0)
        affected_df = stored_df.join(
            incoming_df.select(location_column).distinct(), location_column, "left_semi"
        )
        window = Window.partitionBy(location_column).orderBy("first_fetched_at")
        previous_end = F.max("last_fetched_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        sessions_df = (
            affected_df.union(incoming_df)
            .withColumn(
                "is_new",
                col("first_fetched_at")
                > previous_end + expr(f"INTERVAL {SESSION_GAP}"),
            )
            .withColumn("spell", count_if("is_new").over(window))
            .groupBy(location_column, "spell")
            .agg(
                *(
                    agg_fn(name).alias(name)
                    for agg_fn, name in zip(
                        (F.min, F.max, F.sum), incoming_df.columns[1:]
                    )
                )
            )
        )
        draft.merge(
            table, compute_changes(affected_df, sessions_df.drop("spell"), key), key
        )
        delete_materialized(incoming_df)

    return Flow(table, ACTIVITY_SCHEMA, prepare, apply_batch, "append")


def source_state() -> Flow:
    """Build a flow that tracks each source's latest checksum and fetch time from the provenance log."""

    def prepare(raw_df: DataFrame) -> DataFrame:
        return (
            parse_manifest(raw_df)
            .filter(isnotnull("source_name"))
            .groupBy("source_name")
            .agg(
                F.count("*").alias("line_count"),
                F.max("line_no").alias("last_line_no"),
                max_by("run_id", "line_no").alias("last_run_id"),
                max_by("sha256", "line_no").alias("last_sha256"),
                F.max("fetched_at_utc").alias("newest_fetched_at"),
                count_if("content_changed").alias("changed_lines"),
            )
        )

    return _build_upsert_flow("source_state", MANIFEST_SCHEMA, prepare, ["source_name"])


def _build_upsert_flow(
    table: str,
    schema: str,
    prepare: Callable[[DataFrame], DataFrame],
    key: Sequence[str],
) -> Flow:
    return Flow(
        table,
        schema,
        prepare,
        lambda draft, updates_df: draft.merge(table, updates_df, key),
    )
