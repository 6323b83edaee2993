"""Partitioning and join helpers for tables with few input splits or skewed keys."""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    expr,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from wardhouse.session import tuned

# Broadcast the HEAVY_KEYS largest groups that have more than FEW_ROWS rows. Every remaining group
# then has at most FEW_ROWS rows or at most 0.01% of all rows.
FEW_ROWS = 500
HEAVY_KEYS = 10_000

SALTS_PER_TASK = 8

# Number of rows that one task can sort or aggregate in a few hundred MB of memory.
TASK_ROWS = 600_000

# Feeds and facts take 10 to 20 bytes per row on disk, and ten times that in a sort or a hash table.
SPLIT_BYTES = 32 * 2**20

# Size of the key prefilter bitmap in bits. It is broadcast as at most 524,288 rows.
BITMAP_BITS = 2**25

# Lets co-partitioned tables be joined on a superset of their partition key without another shuffle.
COPARTITIONED_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def repartition_if_needed(df: DataFrame, unique_column: str) -> DataFrame:
    """Repartition a scan across all cores before expensive work if its splits would leave most cores idle.

    This applies to small tables and tables stored in a few unsplittable files. A table with enough
    splits is returned unchanged. Predicate pushdown and column pruning still apply.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, unique_column)
        if 2 * df.rdd.getNumPartitions() < cores
        else df
    )


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Use smaller file splits for steps that sort or aggregate whole splits, unless the session sets a size."""
    return tuned(spark, "spark.sql.files.maxPartitionBytes", str(SPLIT_BYTES))


def gather(df: DataFrame, size: int, *key: str) -> DataFrame:
    """Repartition about ``size`` rows by a non-skewed key, scaling the partition count to bound the rows per task.

    Spark sizes partitions by compressed bytes, which greatly underestimates the memory needed for repetitive rows.
    """
    if size <= TASK_ROWS:
        return df.repartition(*key)
    return df.repartition(
        max(
            math.ceil(size / TASK_ROWS), df.sparkSession.sparkContext.defaultParallelism
        ),
        *key,
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return all rows that match ``keys_df``, plus some false positives, without shuffling ``df``.

    Only a bitmap of the key hashes is broadcast, regardless of the number of keys. The false positive
    rate rises as the bitmap fills, so callers must follow up with an exact match.
    """
    cast_keys = [col(name).cast(df.schema[name].dataType) for name in keys_df.columns]
    bit_index = pmod(xxhash64(*cast_keys), lit(BITMAP_BITS))
    word_index = shiftright(bit_index, 6)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return df.join(broadcast(bitmap_df), is_set, "left_semi")


def join_skewed_aggregate(
    df: DataFrame, aggregate_df: DataFrame, key: str
) -> DataFrame:
    """Left-join a DataFrame with a potentially skewed join key to an aggregate with one row per key.

    Spark only optimises a skewed join if both sides come directly from a shuffle, which an
    aggregate on the join key does not. Rebalancing the aggregate adds that shuffle.
    """
    return df.join(aggregate_df.hint("rebalance"), key, "left")


def salted_join(
    df: DataFrame, table: DataFrame, key: str, unique_column: str, how: str = "inner"
) -> DataFrame:
    """Join a DataFrame that may be skewed on a key or on nulls to a table of any size with one row per key.

    The table is broadcast if Spark estimates that it is small enough. Otherwise each of its rows is
    replicated once per salt that occurs with its key in ``df``. This spreads a hot key across all tasks,
    while a rare key gets no more replicas than it has rows.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if (
        int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    ):
        return df.join(broadcast(table), key, how)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn(
        "_salt", pmod(xxhash64(unique_column), lit(SALTS_PER_TASK * num_partitions))
    )
    replicated_df = salted_df.select(key, "_salt").distinct().join(table, key)
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def join_group_value(
    df: DataFrame,
    groups_df: DataFrame,
    key: Sequence[str],
    column: str,
    unique_column: str,
    is_long: bool = False,
) -> DataFrame:
    """Left-join each group's non-null ``column`` onto its rows. ``groups_df`` must also have a ``size`` column.

    Spark detects skew by byte size, so it misses duplicates, which compress to almost nothing. The
    largest groups are therefore resolved by a bounded broadcast join. Their rows, and rows with a null
    in the key, are salted in the join for the remaining groups. With ``is_long``, that join is never a
    broadcast join, however small the files behind ``groups_df`` are.
    """
    hot_groups_df = (
        groups_df.filter(col("size") > FEW_ROWS)
        .orderBy(desc("size"), *key)
        .limit(HEAVY_KEYS)
    )
    needs_no_join = expr(
        " OR ".join(["_served IS NOT NULL", *(f"{name} IS NULL" for name in key)])
    )
    # A literal 0 would be folded into a filter, and the salt would no longer be part of the shuffle key.
    unsalted_df = groups_df.select(
        *key, column, when(col("size") > 0, 0).alias("_salt")
    )
    return (
        df.join(
            broadcast(hot_groups_df.select(*key, col(column).alias("_served"))),
            list(key),
            "left",
        )
        .withColumn("_salt", when(needs_no_join, F.hash(unique_column)).otherwise(0))
        .join(
            unsalted_df.hint("merge") if is_long else unsalted_df,
            [*key, "_salt"],
            "left",
        )
        .select(*df.columns, coalesce("_served", column).alias(column))
    )
