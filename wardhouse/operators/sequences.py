"""Skew-tolerant window functions for groups of any size.

A standard window sorts each group in a single task. That works for a time series, whose length is
bounded by its date range, but not for unbounded groups such as a source's fetches or a value's revisions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wardhouse.sources.scratch import materialize

# Groups up to this size are never worth splitting.
SMALL_GROUP_ROWS = 100_000

_BUCKETS_PER_TASK = 64
_UNSPLIT_RANGE = -1


class OrderedGroups:
    """Window operations over groups sorted in ascending order, nulls first. The ordering must have no ties.

    Group sizes are checked on construction. Groups larger than the average partition are split
    into evenly sized ranges. Windows then run on each range of a group, and the results are
    combined using boundary values. At most two groups per range cross a boundary, so the
    number of shuffle partitions bounds the data that is collected and broadcast.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str]):
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._order = list(order)
        bucket = pmod(xxhash64(*keys), lit(num_partitions * _BUCKETS_PER_TASK))
        skewed_buckets = _find_skewed_buckets(df, bucket, num_partitions)
        self._is_cut = bool(skewed_buckets)
        if self._is_cut:
            ranges_df = materialize(
                df.filter(bucket.isin(skewed_buckets))
            ).repartitionByRange(num_partitions, *keys, *order)
            split_df = materialize(
                _with_range_key(ranges_df, keys, spark_partition_id())
            )
            self._rows = split_df.union(
                _with_range_key(
                    df.filter(~bucket.isin(skewed_buckets)), keys, lit(_UNSPLIT_RANGE)
                )
            )
            self._within = Window.partitionBy("_piece").orderBy(*order)
        else:
            self._rows = df
            self._within = Window.partitionBy(*keys).orderBy(*order)
        self._across = Window.partitionBy("_piece.group").orderBy("_piece.range_no")

    def with_neighbours(self, *columns: str) -> DataFrame:
        """Add ``previous`` and ``following`` structs with the lag and lead of ``columns``, null at group edges."""
        return self._neighbours(columns).drop("_piece")

    def with_runs(self, column: str, *other_columns: str) -> DataFrame:
        """Add the lag and lead structs and ``run_no``, which starts at 1 and increments when ``column`` changes."""
        lag_lead_df = self._neighbours([column, *other_columns])
        is_run_start = isnull("previous") | ~col(column).eqNullSafe(
            col("previous")[column]
        )
        totals_df = self._totals(lag_lead_df, is_run_start.cast("long"))
        return totals_df.withColumnRenamed("running_total", "run_no").drop(
            "group_total", "_piece"
        )

    def with_totals(self, amount: Column) -> DataFrame:
        """Add ``running_total``, the cumulative sum of ``amount`` including the current row, and ``group_total``."""
        return self._totals(self._rows, amount).drop("_piece")

    def _neighbours(self, columns: Sequence[str]) -> DataFrame:
        values = struct(*columns)
        lag_lead_df = self._rows.withColumns(
            {
                "previous": lag(values).over(self._within),
                "following": lead(values).over(self._within),
            }
        )
        if not self._is_cut:
            return lag_lead_df
        sort_key = struct(*self._order)
        endpoints_df = _group_split_ranges(self._rows).agg(
            min_by(values, sort_key).alias("head"),
            max_by(values, sort_key).alias("tail"),
        )
        boundaries_df = endpoints_df.select(
            "_piece",
            lag("tail").over(self._across).alias("_before"),
            lead("head").over(self._across).alias("_after"),
        ).filter(isnotnull("_before") | isnotnull("_after"))
        return (
            lag_lead_df.join(broadcast(boundaries_df), "_piece", "left")
            .withColumn("previous", coalesce("previous", "_before"))
            .withColumn("following", coalesce("following", "_after"))
            .drop("_before", "_after")
        )

    def _totals(self, df: DataFrame, amount: Column) -> DataFrame:
        start = Window.unboundedPreceding
        end = Window.unboundedFollowing
        totals_df = df.withColumns(
            {
                "running_total": F.sum(amount).over(self._within.rowsBetween(start, 0)),
                "group_total": F.sum(amount).over(self._within.rowsBetween(start, end)),
            }
        )
        if not self._is_cut:
            return totals_df
        offsets_df = (
            _group_split_ranges(df)
            .agg(F.sum(amount).alias("total"))
            .select(
                "_piece",
                F.sum("total")
                .over(self._across.rowsBetween(start, -1))
                .alias("_before"),
                F.sum("total").over(self._across.rowsBetween(1, end)).alias("_after"),
            )
            .filter(isnotnull("_before") | isnotnull("_after"))
        )
        total_before = zeroifnull("_before")
        total_after = zeroifnull("_after")
        return (
            totals_df.join(broadcast(offsets_df), "_piece", "left")
            .withColumn("running_total", col("running_total") + total_before)
            .withColumn("group_total", col("group_total") + total_before + total_after)
            .drop("_before", "_after")
        )


def exact_medians(
    df: DataFrame, keys: Sequence[str], column: str, name: str
) -> DataFrame:
    """Compute the exact median of each group's non-null values, for groups too large for Spark's ``median``.

    For an even count, the two middle values are averaged. Groups with only nulls are omitted.
    """
    value_counts_df = (
        df.filter(isnotnull(column))
        .groupBy(*keys, column)
        .agg(count("*").alias("copies"))
    )
    cumulative_df = OrderedGroups(value_counts_df, keys, [column]).with_totals(
        col("copies")
    )
    middle_df = cumulative_df.filter(
        "group_total BETWEEN 2 * (running_total - copies) AND 2 * running_total"
    )
    return middle_df.groupBy(*keys).agg(avg(column).alias(name))


def _find_skewed_buckets(
    df: DataFrame, bucket: Column, num_partitions: int
) -> list[int]:
    """Return the hash buckets larger than both ``SMALL_GROUP_ROWS`` and the average partition.

    There are always fewer than ``num_partitions`` of them. A bucket's size is an upper bound on the
    size of its groups, and counting by bucket shuffles very little data.
    """
    bucket_counts_df = df.groupBy(bucket.alias("bucket")).count()
    large_bucket = when(col("count") > SMALL_GROUP_ROWS, struct("bucket", "count"))
    total_rows, candidates = bucket_counts_df.agg(
        F.sum("count"), collect_list(large_bucket)
    ).first()
    return [
        bucket_id
        for bucket_id, row_count in candidates
        if row_count > total_rows / num_partitions
    ]


def _with_range_key(df: DataFrame, keys: Sequence[str], range_no: Column) -> DataFrame:
    return df.withColumn(
        "_piece", struct(struct(*keys).alias("group"), range_no.alias("range_no"))
    )


def _group_split_ranges(df: DataFrame) -> GroupedData:
    return df.filter(col("_piece.range_no") != _UNSPLIT_RANGE).groupBy("_piece")
