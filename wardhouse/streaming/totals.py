"""Running aggregates over the activity feed, maintained in a stored table.

The feed has nearly as many keys as rows, and most keys never recur. A state store would look up
and write each key individually. Instead, each batch is aggregated together with the stored rows
it may affect, with the number of tasks scaled to the row count.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, lit

from wardhouse.operators.parallelism import gather, prefilter_by_keys
from wardhouse.sources.store import Draft
from wardhouse.staging.activity import select_location_dates
from wardhouse.staging.volume import Step, Volume

IS_NEW = "_is_new"


def compute_updated_aggregates(
    draft: Draft,
    table: str,
    raw_df: DataFrame,
    volume: Volume,
    batch_df: DataFrame,
    aggregate: Callable[..., DataFrame],
    partition_key: Sequence[str],
    to_batch_schema: Step = lambda stored_df: stored_df,
) -> DataFrame:
    """Return updated aggregates for the keys in a batch, with ``IS_NEW`` set for keys not yet in the table.

    ``batch_df`` holds the rows of ``raw_df`` as partial aggregates, and ``to_batch_schema`` converts
    stored rows to the same schema. ``aggregate`` reduces these rows to one per key and adds any
    aggregates passed as keyword arguments. ``partition_key`` is a subset of the key for which the
    number of keys per group is bounded by the date range.
    """
    combined_df, row_count = (
        volume.thin(batch_df, aggregate).withColumn("_is_stored", lit(False)),
        volume.size,
    )
    if table in draft:
        row_count += draft.stored_rows(table)

        def select_affected_rows(stored_df: DataFrame) -> DataFrame:
            return gather(
                prefilter_by_keys(stored_df, select_location_dates(raw_df)),
                row_count,
                *partition_key
            )

        affected_df = to_batch_schema(draft.read(table, select_affected_rows)).select(
            *batch_df.columns
        )
        combined_df = affected_df.withColumn("_is_stored", lit(True)).unionByName(
            combined_df
        )
    flags = {IS_NEW: ~bool_or("_is_stored"), "_has_lines": ~bool_and("_is_stored")}
    return (
        aggregate(gather(combined_df, row_count, *partition_key), **flags)
        .filter("_has_lines")
        .select(*batch_df.columns, IS_NEW)
    )
