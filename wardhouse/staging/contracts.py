"""Data contracts that each main feed must satisfy before it can replace the staged tables."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from wardhouse.errors import ConfigurationError, ContractError, MissingTableError
from wardhouse.sources.tables import read_table


class FeedContract(NamedTuple):
    """A feed's required columns, beyond those that staging reads, and its minimum row count."""

    expected_columns: Sequence[str] = ()
    min_rows: int = 0


def load_contracts(spark: SparkSession, data_dir: str) -> dict[str, FeedContract]:
    """Load the contracts from the optional ``feed_contracts`` table, keyed by feed."""
    try:
        contract_rows = read_table(spark, data_dir, "feed_contracts").collect()
    except MissingTableError:
        return {}
    return {
        row.feed: FeedContract(row.expected_columns or (), row.min_rows or 0)
        for row in contract_rows
    }


def check_contracts(
    contracts: Mapping[str, FeedContract],
    feed_stats: Mapping[str, tuple[Sequence[str], int]],
) -> None:
    """Validate each feed's columns and row count, raising a ``ContractError`` that lists all violations."""
    violations = []
    for feed, contract in contracts.items():
        if feed not in feed_stats:
            raise ConfigurationError(
                f"a contract is declared for {feed}, which is none of {', '.join(feed_stats)}"
            )
        columns, row_count = feed_stats[feed]
        if missing := [
            name for name in contract.expected_columns if name and name not in columns
        ]:
            violations.append(
                f"{feed} lacks the expected columns: {', '.join(missing)}"
            )
        if row_count < contract.min_rows:
            violations.append(
                f"{feed} has {row_count:,} lines, fewer than its floor of {contract.min_rows:,}"
            )
    if violations:
        raise ContractError("; ".join(violations))
