"""Assign consecutive row numbers in a given order without shuffling the table to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from wardhouse.sources.literals import create_local_dataframe
from wardhouse.sources.scratch import materialize

# Number of low bits that monotonically_increasing_id uses for a row's position within its partition.
POSITION_BITS = 33


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a 1-based row number as the first column. ``order`` must have no ties.

    A distributed sort range-partitions the table, and each task numbers its own rows. The result is
    materialized because recomputing it could change the partition boundaries. Each partition is then
    offset by the row count of those before it. Only one row per partition is collected and broadcast.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    if len(sorted_df.inputFiles()) == 1:
        return sorted_df.select(
            (col("_id") % 2**POSITION_BITS + 1).alias(output_column), *df.columns
        )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_id"), count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = [
        (partition_id, start - first_id)
        for (partition_id, first_id, _), start in zip(partition_stats, starts)
    ]
    joined = sorted_df.join(
        broadcast(
            create_local_dataframe(
                df.sparkSession, offsets, "_range int, _shift bigint"
            )
        ),
        "_range",
    )
    return joined.select((col("_id") + col("_shift")).alias(output_column), *df.columns)


def top_rows(
    df: DataFrame, order: Sequence[Column | str], limit: int, output_column: str
) -> DataFrame:
    """Return the first ``limit`` rows by ``order``, with a 1-based row number as the first column."""
    top_df = df.orderBy(*order).limit(limit)
    return top_df.select(
        row_number().over(Window.orderBy(*order)).alias(output_column), *df.columns
    )
