"""Parsing, deduplication and outlier flagging for the activity feed.

A *record* is a row of the feed. An *observation* is what a location reports for one date and label;
it may be sent any number of times, and the usable record with the highest ``line_no`` is its current
value. A *series* is the observations of one location and label.

Only records can cause key skew. When they do, they are aggregated into observations before any
repartitioning by location; a series has at most one observation per calendar day.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    get,
    isnotnull,
    lit,
    max_by,
    when,
)

from wardhouse.functions.labels import (
    LABEL_ATTRIBUTES,
    INDICATOR_CODES,
    label_attributes,
    meaning_no,
)
from wardhouse.functions.parsing import parse_date, parse_number
from wardhouse.functions.text import trim_to_null
from wardhouse.operators.columns import evaluate_once
from wardhouse.operators.dedupe import keep_last
from wardhouse.operators.outliers import score_outliers
from wardhouse.operators.parallelism import repartition_if_needed
from wardhouse.operators.series import deduplicate_and_flag_outliers
from wardhouse.sources.tables import read_table
from wardhouse.staging.volume import Step, Volume

# Maps raw column names to staged column names.
STAGED_COLUMN_MAPPING = {
    "entity": "location_name",
    "iso_code": "source_location_code",
    "date": "event_date",
    "indicator": "source_indicator_label",
    "value": "metric_value",
}

OBSERVATION_KEY = ["source_location_code", "event_date", "source_indicator_label"]
SERIES_KEY = ["source_location_code", "source_indicator_label"]
# meaning_no is derived from the label. Including it lets Spark push measure filters below aggregations and windows.
_SERIES = ["source_location_code", "meaning_no", "source_indicator_label"]
STAGED_COLUMNS = [
    "line_no",
    "source_location_code",
    "location_name",
    "event_date",
    "source_indicator_label",
    *LABEL_ATTRIBUTES,
    "metric_value",
    "is_statistical_outlier",
    "is_negative_value",
]

# A record is late if it arrives more than this many days after its event date.
LATE_AFTER_DAYS = 14

MAX_LABELS_PER_LOCATION = 1000


@dataclass(frozen=True)
class UsualLabels:
    """Dictionary encoding for the most frequent label of each indicator in a feed, indexed by ``meaning_no``.

    The label is a record's widest field, so its most frequent spelling is represented by ``meaning_no``
    alone during shuffles and sorts. Other spellings are preserved, so distinct series are never merged.
    """

    spellings: Sequence[str | None] = ()

    @classmethod
    def of(cls, raw_df: DataFrame, volume: Volume) -> "UsualLabels":
        """Build the dictionary in one scan of the labels. Small feeds don't justify the scan and get an empty one."""
        if volume.is_small:
            return cls()
        counts_df = (
            raw_df.groupBy("indicator")
            .count()
            .withColumn("label", trim_to_null(col("indicator")))
        )
        top_labels = dict(
            counts_df.groupBy(meaning_no(col("label")))
            .agg(max_by("label", "count"))
            .collect()
        )
        return cls([top_labels.get(index) for index in range(len(INDICATOR_CODES))])

    def usable_lines(self, raw_df: DataFrame) -> DataFrame:
        """Return the parsed, usable records with ``meaning_no``. Labels in the dictionary become empty strings."""
        if not self.spellings:
            return parse_activity_records(raw_df).filter(is_usable())
        label = col("_label")
        position = col("_position")
        indexed_df = (
            raw_df.withColumn("_label", trim_to_null(col("indicator")))
            .withColumn("_position", array_position(self._array(), label).cast("int"))
            .withColumn("_label", when(position == 0, label))
        )
        decoded_df = evaluate_once(
            indexed_df,
            meaning_no=coalesce(meaning_no(label), when(position > 0, position - 1)),
            _label=when(position > 0, "").otherwise(label),
        )
        records_df = parse_activity_records(decoded_df, decode_labels=False).withColumn(
            "source_indicator_label", label
        )
        return records_df.filter(is_usable()).drop("_label", "_position")

    def omit(self, df: DataFrame) -> DataFrame:
        """Replace the labels of parsed rows with empty strings where they match the dictionary."""
        if not self.spellings:
            return df
        label = col("source_indicator_label")
        top_label = get(self._array(), col("meaning_no"))
        return df.withColumn(
            "source_indicator_label", when(label == top_label, "").otherwise(label)
        )

    def restore(self, df: DataFrame) -> DataFrame:
        """Restore empty labels from the dictionary."""
        if not self.spellings:
            return df
        label = col("source_indicator_label")
        top_label = get(self._array(), col("meaning_no"))
        return df.withColumn(
            "source_indicator_label", when(label == "", top_label).otherwise(label)
        )

    def _array(self) -> Column:
        return lit(list(self.spellings)).cast("array<string>")


def read_raw_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw activity feed, repartitioning if needed so that parsing uses all cores."""
    return repartition_if_needed(
        read_table(spark, data_dir, "hospital_activity"), "line_no"
    )


def parse_activity_records(raw_df: DataFrame, decode_labels: bool = True) -> DataFrame:
    """Add the trimmed, typed columns and optionally ``meaning_no``. Unparseable values become null.

    The label is decoded first, so that records excluded by a measure filter are never parsed.
    """
    df = raw_df.withColumns(
        {
            target: trim_to_null(col(source))
            for source, target in STAGED_COLUMN_MAPPING.items()
        }
    )
    if decode_labels:
        df = evaluate_once(df, meaning_no=meaning_no(col("source_indicator_label")))
    return evaluate_once(
        df,
        event_date=parse_date(col("event_date")),
        metric_value=parse_number(col("metric_value")),
    )


def is_usable() -> Column:
    """Return a predicate for parsed records with a non-null location code, date, label and value."""
    return expr(
        " AND ".join(
            f"{name} IS NOT NULL" for name in [*OBSERVATION_KEY, "metric_value"]
        )
    )


def usable_lines(raw_df: DataFrame) -> DataFrame:
    """Return the parsed, usable records, including those with unrecognised labels."""
    return parse_activity_records(raw_df, decode_labels=False).filter(is_usable())


def filter_recognised_records(
    raw_df: DataFrame, labels: UsualLabels | None = None
) -> DataFrame:
    """Return the usable records with a recognised label. Labels found in ``labels`` become empty strings."""
    return (
        (labels or UsualLabels()).usable_lines(raw_df).filter(isnotnull("meaning_no"))
    )


def select_location_dates(raw_df: DataFrame) -> DataFrame:
    """Select each record's location code and event date without reading other columns."""
    event_date = parse_date(trim_to_null(col("date")))
    return raw_df.select(
        trim_to_null(col("iso_code")).alias("source_location_code"),
        event_date.alias("event_date"),
    )


def current_figures(
    lines: DataFrame, scope: Sequence[str] = (), **totals: Column
) -> DataFrame:
    """Return the latest record per observation, with ``times_sent``. Each ``scope`` group is treated separately."""
    return keep_last(
        lines,
        [*scope, *OBSERVATION_KEY, "meaning_no"],
        ["line_no"],
        count_as="times_sent",
        **totals,
    )


def partition_current_observations(
    lines: DataFrame, volume: Volume, key: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return ``current_figures`` partitioned by series or location. Most records are shuffled only once."""
    if volume.is_small:
        return current_figures(lines).repartition(*key)
    return _get_latest_records(
        _repartition_records(lines, volume, _get_latest_records, key)
    ).select(*lines.columns, "times_sent")


def flag_current_observations(lines: DataFrame, volume: Volume) -> DataFrame:
    """Deduplicate and enrich observations and flag outliers per series, for callers that need every staged column.

    Large feeds use a vectorised path that avoids a row sort, an aggregation and two windows.
    It blocks predicate pushdown, so other callers should prefer ``score_observations``.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        # With location_name in the key only numeric columns are aggregated, so duplicates are dropped without a sort.
        return _get_latest_records(
            keep_last(
                df,
                [*_SERIES, "event_date", "location_name"],
                ["line_no"],
                count_as="times_sent",
            )
        )

    lines = lines.select("line_no", *STAGED_COLUMN_MAPPING.values(), "meaning_no")
    if volume.is_small:
        return score_observations(partition_current_observations(lines, volume))
    partitioned_df = _repartition_records(lines, volume, deduplicate, SERIES_KEY)
    return enrich_observations(
        deduplicate_and_flag_outliers(
            partitioned_df,
            _SERIES,
            "event_date",
            "line_no",
            "metric_value",
            "times_sent",
        )
    )


def enrich_observations(observations_df: DataFrame) -> DataFrame:
    """Add the label attribute columns and flag negative values."""
    return observations_df.withColumns(
        {
            **label_attributes(col("meaning_no")),
            "is_negative_value": col("metric_value") < 0,
        }
    )


def score_observations(
    observations_df: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Enrich observations and compute outlier scores within each series.

    Existing partitioning by location is preserved, so the fact pivot, location lookups and series
    windows reuse it without another shuffle. That partitioning requires ``has_low_label_cardinality``.
    """
    return enrich_observations(
        score_outliers(observations_df, [*scope, *_SERIES], "metric_value")
    )


def has_low_label_cardinality(
    df: DataFrame, code_col: str = "iso_code", label_col: str = "indicator"
) -> bool:
    """Check that each location has few enough series to fit in one task. Labels are free text, so unbounded."""
    label_counts_df = (
        df.select(code_col, label_col)
        .distinct()
        .groupBy(trim_to_null(col(code_col)))
        .count()
    )
    return label_counts_df.filter(col("count") > MAX_LABELS_PER_LOCATION).isEmpty()


def _get_latest_records(lines: DataFrame) -> DataFrame:
    # This key order lets the series windows reuse the aggregation's sort.
    return keep_last(
        lines, [*_SERIES, "event_date"], ["line_no"], count_as="times_sent"
    )


def _repartition_records(
    lines: DataFrame, volume: Volume, deduplicate: Step, key: Sequence[str]
) -> DataFrame:
    # Shuffle data compresses better when the columns that vary between consecutive records are adjacent.
    varying_cols = ["event_date", "meaning_no", "metric_value", "line_no"]
    df = lines.select(
        lit(1).cast("long").alias("times_sent"),
        *lines.drop(*varying_cols).columns,
        *varying_cols,
    )
    return volume.gather(df, deduplicate, *key)
