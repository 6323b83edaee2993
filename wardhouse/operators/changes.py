"""Change data capture (inserts, updates and deletes) between snapshots of a table with a unique, non-null key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, isnull, lead, struct

DELETED = "_deleted"


def compute_changes(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows inserted or updated in ``new_df``, plus deleted keys flagged with ``DELETED``."""
    values = struct(*(name for name in new_df.columns if name not in key))
    joined = new_df.select(*key, values.alias("new")).join(
        old_df.select(*key, values.alias("old")), list(key), "full"
    )
    changed = joined.filter(~col("new").eqNullSafe(col("old")))
    return changed.select(*key, "new.*", isnull("new").alias(DELETED)).select(
        *new_df.columns, DELETED
    )


def apply_changes(df: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Apply upserts and deletes, expecting at most one per key. A small change set avoids shuffling ``df``."""
    unchanged = df.join(changes.select(*key), list(key), "left_anti")
    return unchanged.select(*df.columns).union(
        changes.filter(~col(DELETED)).select(*df.columns)
    )


def latest_changes(
    changes: DataFrame, key: Sequence[str], sequence_column: str
) -> DataFrame:
    """Return the latest change for each key. The window size is bounded by the number of change sets."""
    is_latest = (
        lead(sequence_column)
        .over(Window.partitionBy(*key).orderBy(sequence_column))
        .isNull()
    )
    return (
        changes.withColumn("_is_latest", is_latest)
        .filter("_is_latest")
        .drop("_is_latest", sequence_column)
    )
