"""Staging diagnostics: labels, rejected records, outliers and column profiles."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    length,
    lit,
    struct,
    when,
)

from wardhouse.functions.labels import label_attributes, meaning_no
from wardhouse.functions.text import trim_to_null
from wardhouse.operators.parallelism import join_group_value
from wardhouse.sources.literals import create_local_dataframe
from wardhouse.sources.scratch import materialize
from wardhouse.staging.activity import (
    OBSERVATION_KEY,
    SERIES_KEY,
    partition_current_observations,
    is_usable,
    filter_recognised_records,
    score_observations,
    parse_activity_records,
)
from wardhouse.staging.volume import Volume


def label_inventory(raw_df: DataFrame) -> DataFrame:
    """Return each distinct label with its record count and attributes. Labels are aggregated before parsing."""
    counts_df = raw_df.groupBy("indicator").count()
    labels_df = (
        counts_df.groupBy(
            trim_to_null(col("indicator")).alias("source_indicator_label")
        )
        .agg(F.sum("count").alias("line_count"))
        .filter(isnotnull("source_indicator_label"))
        .withColumn("meaning_no", meaning_no(col("source_indicator_label")))
    )
    indicator_id = col("meaning_no")
    return labels_df.withColumns(
        {"is_recognised": indicator_id.isNotNull(), **label_attributes(indicator_id)}
    ).drop("meaning_no")


def find_rejected_records(raw_df: DataFrame) -> DataFrame:
    """Return the raw records excluded from the warehouse, each with the first matching rejection reason."""

    def add_latest_by_join(df: DataFrame) -> DataFrame:
        usable_df = df.filter(is_usable())
        latest_df = usable_df.groupBy(*OBSERVATION_KEY).agg(
            F.max("line_no").alias("winner"), count("*").alias("size")
        )
        # Only observations with duplicates can have superseded records.
        return join_group_value(
            df,
            materialize(latest_df.filter("size > 1")),
            OBSERVATION_KEY,
            "winner",
            "line_no",
        )

    def add_latest_by_window(df: DataFrame) -> DataFrame:
        latest_line_no = F.max(when(is_usable(), col("line_no")))
        return df.withColumn(
            "winner", latest_line_no.over(Window.partitionBy(*OBSERVATION_KEY))
        )

    records_df = Volume.of(raw_df).per_place(
        parse_activity_records(raw_df), add_latest_by_join, add_latest_by_window
    )
    reason = (
        when(isnull("source_location_code"), "missing_code")
        .when(isnull("event_date"), "bad_date")
        .when(isnull("source_indicator_label"), "missing_label")
        .when(isnull("metric_value"), "bad_value")
        .when(col("winner") > col("line_no"), "superseded")
        .when(isnull("meaning_no"), "unknown_label")
        .when(col("metric_value") < 0, "negative_value")
    )
    classified_df = records_df.withColumn("reason", reason)
    return classified_df.filter(isnotnull("reason")).select(
        "line_no",
        "reason",
        when(col("reason") == "superseded", col("winner")).alias("superseded_by"),
        "iso_code",
        "date",
        "indicator",
        "value",
    )


def outliers_in_context(raw_df: DataFrame) -> DataFrame:
    """Return each outlier with its modified z-score, series statistics and the previous and next values."""
    series_window = Window.partitionBy(*SERIES_KEY)
    ordered_window = series_window.orderBy("event_date")
    scored_df = score_observations(
        partition_current_observations(
            filter_recognised_records(raw_df), Volume.of(raw_df)
        )
    )
    return (
        scored_df.select(
            "line_no",
            *SERIES_KEY,
            "event_date",
            "metric_value",
            count("*").over(series_window).alias("series_rows"),
            "series_median",
            "series_mad",
            "modified_z",
            lag("metric_value").over(ordered_window).alias("previous_value"),
            lead("metric_value").over(ordered_window).alias("next_value"),
            "is_statistical_outlier",
        )
        .filter("is_statistical_outlier")
        .drop("is_statistical_outlier")
    )


def profile_text_columns(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each string column: nulls, blanks, padding, cardinality, maximum length and most frequent value.

    Each feed is scanned once. Values are aggregated first, so string checks run once per distinct value.
    """
    columns = [
        (feed, name)
        for feed, df in feeds.items()
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    spark = next(iter(feeds.values())).sparkSession

    def unpivot_feed(feed: str) -> DataFrame:
        feed_columns = [
            (i, name)
            for i, (source_feed, name) in enumerate(columns)
            if source_feed == feed
        ]
        pairs = [
            struct(lit(i).alias("column_no"), col(f"`{name}`").alias("text"))
            for i, name in feed_columns
        ]
        return feeds[feed].select(inline(array(*pairs)))

    value_counts_df = (
        reduce(DataFrame.union, map(unpivot_feed, feeds))
        .groupBy("column_no", "text")
        .count()
    )
    text = col("text")
    frequency = col("count")
    trimmed = trim_to_null(col("text"))
    profiles_df = value_counts_df.groupBy("column_no").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(when(text.isNull(), frequency)).alias("null_count"),
        F.sum(when(text.isNotNull() & trimmed.isNull(), frequency)).alias(
            "blank_count"
        ),
        F.sum(when(trimmed != text, frequency)).alias("padded_count"),
        count(text).alias("distinct_count"),
        F.max(length(text)).alias("max_length"),
        F.min(when(text.isNotNull(), struct(-frequency, text)))["text"].alias(
            "top_value"
        ),
        F.max(when(text.isNotNull(), frequency)).alias("top_count"),
    )
    indexed_columns = [(i, *column) for i, column in enumerate(columns)]
    columns_df = create_local_dataframe(
        spark, indexed_columns, "column_no int, feed string, column_name string"
    )
    count_columns = [name for name in profiles_df.columns if name.endswith("_count")]
    return (
        columns_df.join(profiles_df, "column_no", "left")
        .drop("column_no")
        .fillna(0, count_columns)
    )
