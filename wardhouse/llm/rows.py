"""Shared helpers for document keys, isolating working columns from input columns, and skew-aware joins."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    sha2,
    struct,
    substring,
    to_json,
    transform,
    unhex,
    xxhash64,
)

from wardhouse.operators.parallelism import join_group_value
from wardhouse.session import default_settings
from wardhouse.sources.scratch import materialize

# Maximum row count for broadcasting an entire table of fixed-width rows.
BROADCAST_ROWS = 100_000

STORE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch folder and release its upstream shuffle files."""
    with default_settings(df.sparkSession, STORE_SETTINGS):
        return materialize(df)


def document_key(text_hash: Column | None = None) -> Column:
    """Build a non-null key that sorts by ``doc_id``, nulls last, and distinguishes texts with the same id."""
    doc_id = col("doc_id").cast("long")
    text_hash = xxhash64("text") if text_hash is None else text_hash
    return struct(
        doc_id.isNull().alias("unnumbered"),
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
    )


def row_no() -> Column:
    """Return a monotonically increasing id, unique even for duplicate rows. Materialize it before reusing it."""
    return monotonically_increasing_id().alias("row_no")


def group_key(*columns: Column | str) -> Column:
    """Hash the columns into a 16-byte composite key. Null is treated like any other value."""
    return substring(unhex(sha2(to_json(array(*columns)), 256)), 1, 16)


def pack_rows(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add working columns, avoiding name collisions."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in working_cols.items()),
    )


def unpack_rows(packed: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the input columns and append the result columns, which replace any with the same name."""
    names = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return packed.select(
        *(col("row")[name].alias(name) for name in names),
        *(column.alias(name) for name, column in result_cols.items()),
    )


def filter_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each of the distinct document ``keys``, breaking ties on the other columns.

    Rows are deduplicated before the join, so each task shuffles only one copy of a duplicate row.
    The keys are never broadcast: they grow with the corpus and take far more memory than their file size suggests.
    """
    non_text_json = to_json(struct("*").dropFields("text"))
    # Match the join key types exactly so that the join can reuse the window's shuffle.
    key = document_key().cast(keys.schema["key"].dataType)
    packed = pack_rows(docs, key=key, others=xxhash64(non_text_json))
    ranked = packed.withColumn(
        "number", row_number().over(Window.partitionBy("key").orderBy("others"))
    )
    return unpack_rows(ranked.filter("number = 1").join(keys.hint("merge"), "key"))


def skew_join_groups(
    df: DataFrame, groups: DataFrame, join_key: str, value_col: str, salt_col: str
) -> DataFrame:
    """Left join ``value_col`` from ``groups`` onto ``df``, handling skewed keys.

    ``groups`` must be materialized, with one row per ``join_key`` and the group's ``size``;
    ``join_key`` and ``value_col`` must be fixed-width. A small table is broadcast in full. Otherwise
    only the hot keys are broadcast, and their rows are salted by ``salt_col`` in the shuffle join
    that handles the remaining keys.
    """
    if groups.count() <= BROADCAST_ROWS:
        return df.join(broadcast(groups.select(join_key, value_col)), join_key, "left")
    return join_group_value(df, groups, [join_key], value_col, salt_col, is_long=True)


def skew_join_lookup(
    df: DataFrame, table: DataFrame, join_key: str, value_col: str, salt_col: str
) -> DataFrame:
    """Like ``skew_join_groups``, for a lookup table that has no group sizes and may be missing some keys."""
    key_counts = df.groupBy(join_key).agg(count("*").alias("size"))
    groups = store(
        key_counts.join(table, join_key, "left").select(
            join_key, "size", struct(value_col).alias(value_col)
        )
    )
    return skew_join_groups(df, groups, join_key, value_col, salt_col).withColumn(
        value_col, col(value_col)[value_col]
    )


def let(value: Column, body) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if a lambda in ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]
