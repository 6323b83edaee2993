"""Ledger of each batch's latest record per observation, from which any fact can be recomputed.

Facts alone are insufficient as state: a record with a negative value produces no fact, but must
still supersede an older record that arrives late. Batches are append-only and affected observations
are deduplicated on read, so batches can safely arrive out of order or be replayed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, trunc

from wardhouse.functions.labels import label_attributes
from wardhouse.operators.parallelism import gather, prefilter_by_keys
from wardhouse.sources.store import Draft
from wardhouse.staging.activity import (
    OBSERVATION_KEY,
    SERIES_KEY,
    current_figures,
    partition_current_observations,
    filter_recognised_records,
)
from wardhouse.staging.volume import LOCATION_COLUMN, Volume

LEDGER = "ledger"

# Once this many batches have accumulated, the ledger is compacted to drop superseded records.
MAX_LOADS = 16

# Maximum number of affected keys to broadcast.
BROADCAST_KEYS = 100_000


def record_load(draft: Draft, raw: DataFrame) -> DataFrame:
    """Append a batch of feed records to the ledger and return the new entries."""
    if LEDGER in draft and len(draft.tables[LEDGER].folders) >= MAX_LOADS:
        entries = draft.read(LEDGER)
        draft.replace(
            LEDGER,
            _to_ledger_entries(
                current_figures(gather(entries, entries.count(), *SERIES_KEY))
            ),
        )
    return draft.append(
        LEDGER,
        _to_ledger_entries(
            partition_current_observations(
                filter_recognised_records(raw), Volume.of(raw)
            )
        ),
    )


def get_current_figures(
    entries: DataFrame, affected: DataFrame, size: int
) -> DataFrame:
    """Return the current observations among the ledger entries that match a key in ``affected``.

    Each observation has at most one entry per batch, so entries can be repartitioned by location directly,
    and that single shuffle is reused through to the facts. ``size`` is the number of entries.
    """
    return current_figures(filter_affected_rows(entries, affected, size))


def filter_affected_rows(df: DataFrame, affected: DataFrame, size: int) -> DataFrame:
    """Return the rows that match a key in the materialised table ``affected``, partitioned by location.

    A small key set is broadcast, so only matching rows are shuffled. For a large key set, a broadcast bitmap
    filters out most non-matching rows, and the remainder is semi-joined with the co-partitioned keys.
    """
    if affected.count() <= BROADCAST_KEYS:
        return gather(
            df.join(broadcast(affected), affected.columns, "left_semi"),
            size,
            LOCATION_COLUMN,
        )
    # Spark would replace two repartitions that feed directly into a join with its own. distinct() prevents that.
    keys = gather(affected, size, LOCATION_COLUMN).distinct().hint("shuffle_hash")
    return gather(prefilter_by_keys(df, affected), size, LOCATION_COLUMN).join(
        keys, affected.columns, "left_semi"
    )


def _to_ledger_entries(observations: DataFrame) -> DataFrame:
    """Project observations to the ledger schema, sorted by month to enable data skipping on month filters."""
    return observations.select(
        *OBSERVATION_KEY,
        "meaning_no",
        "line_no",
        "metric_value",
        label_attributes(col("meaning_no"))["base_indicator_code"].alias(
            "base_indicator_code"
        ),
        trunc("event_date", "month").alias("month"),
    ).sortWithinPartitions("month")
