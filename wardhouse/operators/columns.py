"""Control where expensive expressions are evaluated in the query plan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but stop downstream filters from re-evaluating expensive expressions.

    Predicate pushdown through a projection inlines the expression once per reference in the
    filter. Spark doesn't push down filters on a generator's output, so the values are passed
    through a single-row generator. Filters on other columns are still pushed down to the scan.
    """
    passthrough_columns = [name for name in df.columns if name not in columns]
    return df.withColumns(columns).select(
        *passthrough_columns, inline(array(struct(*columns)))
    )
