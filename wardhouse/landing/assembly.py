"""Assemble landed files into the four raw feed tables, and trace fact lineage back to those files.

A record's ``line_no`` packs its file's rank into the upper 32 bits and its record number into the
lower 32. It therefore orders records across files and identifies their origin without a lookup.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, shiftleft, shiftright, when

from wardhouse.functions.text import normalize_headers
from wardhouse.landing.payloads import read_records
from wardhouse.models.dimensions import UNKNOWN, UNKNOWN_KEY
from wardhouse.models.facts import FACT_KEY
from wardhouse.operators.numbering import with_row_number
from wardhouse.operators.parallelism import repartition_if_needed
from wardhouse.sources.scratch import materialize
from wardhouse.sources.tables import EXPECTED_COLUMNS

# Maps each feed to the raw table built from its files.
RAW_TABLES = {
    "activity": "hospital_activity",
    "countries": "country_codes",
    "population": "population_estimates",
    "overrides": "location_overrides",
}

RECORD_BITS = 32


def rank_files(receipts: DataFrame) -> DataFrame:
    """Return source metadata for each available file, with a ``file_no`` assigned in ``file_id`` order."""
    file_metadata = receipts.filter(isnotnull("file_id")).select(
        "source_name", "file_id", "url", "sha256"
    )
    return with_row_number(file_metadata, ["file_id"], "file_no")


def build_raw_tables(
    files: DataFrame, file_metadata: DataFrame
) -> dict[str, DataFrame]:
    """Parse files with ``headings`` into raw tables, keyed by table name. Columns are matched by snake-case name."""
    ranked = files.join(file_metadata.select("file_id", "file_no"), "file_id")
    normalized = materialize(
        ranked.select(
            "feed",
            "file_no",
            "content",
            normalize_headers(col("headings")).alias("headings"),
        )
    )
    line_no = (shiftleft("file_no", RECORD_BITS) + col("record_no")).alias("line_no")

    def build_table(feed: str, columns: list[str]) -> DataFrame:
        feed_files = repartition_if_needed(
            normalized.filter(col("feed") == feed), "file_no"
        )
        return read_records(feed_files, columns, ["file_no"]).select(line_no, *columns)

    return {
        name: build_table(feed, EXPECTED_COLUMNS[name][1:])
        for feed, name in RAW_TABLES.items()
    }


def with_fact_lineage(
    facts: DataFrame,
    valid_observations: DataFrame,
    locations_by_code: DataFrame,
    file_metadata: DataFrame,
) -> DataFrame:
    """Add each fact's region, and the source file and record number of its latest valid observation."""
    lineage = valid_observations.groupBy(
        *FACT_KEY[:2], col("base_indicator_code").alias("indicator_code")
    ).agg(
        shiftright(F.max("line_no"), RECORD_BITS).alias("file_no"),
        (F.max("line_no") % 2**RECORD_BITS).alias("record_no"),
    )
    return (
        facts.join(lineage, FACT_KEY)
        .join(
            locations_by_code.select("source_location_code", "region"),
            "source_location_code",
            "left",
        )
        .join(file_metadata, "file_no")
        .select(
            *FACT_KEY,
            "location_key",
            when(col("location_key") == UNKNOWN_KEY, UNKNOWN)
            .otherwise(col("region"))
            .alias("region"),
            "reported_value",
            "reported_per_million",
            "population",
            "rate_variance_pct",
            "is_statistical_outlier",
            *file_metadata.drop("file_no").columns,
            "record_no",
        )
    )
