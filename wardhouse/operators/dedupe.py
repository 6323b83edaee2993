"""Deduplicate by key, keeping the first or last row in a given order.

Both operators use aggregations rather than windows: partial aggregation runs before the
shuffle, so a key with millions of duplicates shuffles only one row per task. Unused columns
are pruned individually. If the input already has a ``count_as`` column from an earlier pass,
its values are summed instead of counting rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, struct


def keep_last(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Keep the last row per key. ``order`` must be unique within a key; ``count_as`` names a row count column.

    ``aggregates`` are additional expressions computed over all rows of each key.
    """
    return _deduplicate(max_by, F.max, df, key, order, count_as, **aggregates)


def keep_first(
    df: DataFrame, key: Sequence[str], order: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Keep the first row per key. ``order`` must be unique within a key; ``count_as`` names a row count column."""
    return _deduplicate(min_by, F.min, df, key, order, count_as)


def _deduplicate(
    min_or_max_by: Callable[[str, Column], Column],
    min_or_max: Callable[[str], Column],
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    count_as: str | None,
    **aggregates: Column,
) -> DataFrame:
    sort_key = col(order[0]) if len(order) == 1 else struct(*order)
    columns = [name for name in df.columns if name != count_as]
    value_columns = [name for name in columns if name not in key]
    # Use plain min/max for a sole ordering column to avoid shuffling it twice, as both value and sort key.
    value_exprs = [
        (
            min_or_max(name) if list(order) == [name] else min_or_max_by(name, sort_key)
        ).alias(name)
        for name in value_columns
    ]
    if count_as:
        aggregates[count_as] = F.sum(count_as) if count_as in df.columns else count("*")
    extra_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return (
        df.groupBy(*key).agg(*value_exprs, *extra_exprs).select(*columns, *aggregates)
    )
