"""Prefilter a table to the rows that may have a duplicate key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    collect_set,
    count,
    lit,
    shiftright,
    size,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from wardhouse.operators.parallelism import prefilter_by_keys

# Number of rows sampled to choose the block layout. The choice affects run time, never which duplicates are found.
PROBE_ROWS = 2000

# With fewer rows per block, the second scan costs more than the smaller shuffle saves.
MIN_BLOCK_ROWS = 8


def find_duplicate_candidates(df: DataFrame, key: Sequence[Column]) -> DataFrame:
    """Return a superset of the rows with a duplicate key, treating nulls as equal. An exact check must follow.

    Counting nearly unique keys shuffles every row. Integer keys are often consecutive, so they are
    grouped into blocks of 64 adjacent values, with one bit per value. Only a block with more rows than
    set bits can contain a duplicate. If the keys are not dense integers, all rows are returned.
    """
    if not all(
        isinstance(field.dataType, IntegralType) for field in df.select(*key).schema
    ):
        return df
    long_keys = [column.cast("long") for column in key]
    layouts = [
        {
            f"_block{i}": shiftright(column, 6) if i == packed_index else column
            for i, column in enumerate(long_keys)
        }
        for packed_index in range(len(long_keys))
    ]
    block_count_exprs = (
        size(collect_set(xxhash64(*layout.values()))) for layout in layouts
    )
    sample_size, *block_counts = (
        df.limit(PROBE_ROWS).agg(count("*"), *block_count_exprs).first()
    )
    if sample_size < max(PROBE_ROWS, MIN_BLOCK_ROWS * min(block_counts)):
        return df

    packed_index = block_counts.index(min(block_counts))
    bit_mask = call_function(
        "shiftleft",
        lit(1).cast("long"),
        long_keys[packed_index].bitwiseAND(63).cast("int"),
    )
    is_candidate = count("*") > zeroifnull(bit_count(bit_or(bit_mask)))
    keyed_df = df.withColumns(layouts[packed_index])
    candidate_blocks_df = (
        keyed_df.groupBy(*layouts[packed_index])
        .agg(is_candidate.alias("_crowded"))
        .filter("_crowded")
        .drop("_crowded")
    )
    return prefilter_by_keys(keyed_df, candidate_blocks_df).drop(*layouts[packed_index])
