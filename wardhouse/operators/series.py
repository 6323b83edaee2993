"""Partition-local deduplication and outlier detection for data already partitioned by series."""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from wardhouse.operators.outliers import NORMAL_MAD, THRESHOLD
from wardhouse.session import tuned

OUTLIER_FLAG = "is_statistical_outlier"


def use_row_based_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches by row count only. Otherwise Spark recomputes the batch's byte size after every row."""
    return tuned(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(2**31 - 1))


def deduplicate_and_flag_outliers(
    df: DataFrame,
    series_keys: Sequence[str],
    date_column: str,
    order_column: str,
    value_column: str,
    count_column: str,
) -> DataFrame:
    """Deduplicate by series and date like ``keep_last``, then flag outliers like ``score_outliers``, in one Arrow pass.

    The input must be partitioned by series into partitions of bounded size, because each is loaded into memory.
    ``date_column`` must be non-null and ``order_column`` an integer. ``count_column`` is summed across duplicates.
    """

    def find_group_starts(keys: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])

    def factorize(values: pa.Array) -> np.ndarray:
        return (
            values.dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
            .astype(np.int64)
        )

    def compute_medians(values: np.ndarray, series_ids: np.ndarray) -> np.ndarray:
        """Return the median of each row's series. Nulls arrive as NaN, which sorts last."""
        starts = find_group_starts(series_ids)
        valid_counts = np.maximum(np.add.reduceat(~np.isnan(values), starts), 1)
        value_order = np.argsort(values)
        ranks = np.sort(series_ids[value_order] * len(values) + np.arange(len(values)))
        low, high = (
            values[value_order[ranks[starts + n // 2] % len(values)]]
            for n in (valid_counts - 1, valid_counts)
        )
        return np.where(low == high, low, low / 2 + high / 2)[series_ids]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (non_empty_batches := [batch for batch in batches if batch.num_rows]):
            return
        table = pa.Table.from_batches(non_empty_batches)
        series_ids = np.zeros(len(table), np.int64)
        for name in series_keys:
            series_ids = factorize(
                pa.array(
                    series_ids * len(table) + factorize(table[name].combine_chunks())
                )
            )
        dedup_keys = (series_ids << 32) + table[date_column].cast(pa.int32()).to_numpy()
        key_order = np.argsort(dedup_keys)
        starts = find_group_starts(dedup_keys[key_order])
        ranks = (
            table[order_column]
            .cast(pa.int64())
            .fill_null(np.iinfo(np.int64).min)
            .to_numpy()[key_order]
        )
        max_ranks = np.repeat(
            np.maximum.reduceat(ranks, starts), np.diff(starts, append=len(table))
        )
        latest_indices = np.maximum.reduceat(
            np.where(ranks == max_ranks, key_order, 0), starts
        )
        counts = np.add.reduceat(table[count_column].to_numpy()[key_order], starts)

        deduplicated = table.drop_columns(count_column).take(latest_indices)
        series_ids = series_ids[latest_indices]
        values = deduplicated[value_column].to_numpy()
        with np.errstate(all="ignore"):
            deviations = np.abs(values - compute_medians(values, series_ids))
            mads = compute_medians(deviations, series_ids)
            flags = (mads > 0) & (NORMAL_MAD * deviations / mads > THRESHOLD)
        result = deduplicated.append_column(
            count_column, pa.array(counts)
        ).append_column(OUTLIER_FLAG, pa.array(flags))
        yield from result.to_batches(non_empty_batches[0].num_rows)

    # As in an aggregation, a row with a null ordering value is counted but contributes no values.
    payload_columns = df.drop(
        *series_keys, date_column, order_column, count_column
    ).columns
    masked_df = df.withColumns(
        {name: when(isnotnull(order_column), col(name)) for name in payload_columns}
    )
    schema = masked_df.select(
        *df.drop(count_column).columns, count_column, lit(False).alias(OUTLIER_FLAG)
    ).schema
    return masked_df.mapInArrow(process_partition, schema)
