"""Header variations across publishers, and schema drift and record changes between fetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_union,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    nullifzero,
    struct,
    when,
)

from wardhouse.functions.text import normalize_headers
from wardhouse.landing.ingest import FETCH_ORDER, checksum, has_content
from wardhouse.landing.payloads import (
    FEED_RENAMES,
    read_records,
    with_headers,
    with_contract_validation,
)
from wardhouse.operators.sequences import OrderedGroups
from wardhouse.sources.literals import create_local_dataframe
from wardhouse.sources.scratch import materialize

_RECORD_KEY = ["iso_code", "date", "indicator"]


def get_header_mappings(files: DataFrame) -> DataFrame:
    """Map each feed's raw headers to their snake-case names and staged column names."""
    headers = with_headers(files.filter(isnotnull("feed"))).select(
        "feed", explode(array_distinct("headings")).alias("heading")
    )
    normalized = (
        headers.groupBy("feed", "heading")
        .agg(count("*").alias("file_count"))
        .withColumn("snake_name", normalize_headers(array("heading"))[0])
    )
    renames = create_local_dataframe(
        files.sparkSession,
        [
            (feed, *rename)
            for feed, mapping in FEED_RENAMES.items()
            for rename in mapping.items()
        ],
        "feed string, snake_name string, renamed string",
    )
    return normalized.join(broadcast(renames), ["feed", "snake_name"], "left").select(
        *normalized.columns, coalesce("renamed", "snake_name").alias("staged_name")
    )


def detect_header_changes(files: DataFrame) -> DataFrame:
    """Return the headers that were added, removed or moved since the source's previous file."""
    headers = materialize(
        with_headers(files.filter(has_content())).select(
            "source_name", *FETCH_ORDER, "headings"
        )
    )
    file_pairs = OrderedGroups(headers, ["source_name"], FETCH_ORDER).with_neighbours(
        "file_id", "headings"
    )
    candidates = file_pairs.filter(
        col("headings") != col("previous.headings")
    ).withColumn("heading", explode(array_union("previous.headings", "headings")))
    old_position, new_position = (
        nullifzero(array_position(header_column, col("heading"))).cast("int")
        for header_column in ("previous.headings", "headings")
    )
    return candidates.filter(~old_position.eqNullSafe(new_position)).select(
        "source_name",
        "file_id",
        col("previous.file_id").alias("previous_file_id"),
        "heading",
        when(old_position.isNull(), "added")
        .when(new_position.isNull(), "removed")
        .otherwise("moved")
        .alias("change"),
        old_position.alias("old_position"),
        new_position.alias("new_position"),
    )


def detect_record_changes(files: DataFrame) -> DataFrame:
    """Return the records inserted, updated and deleted between consecutive valid activity files.

    Most files are identical to the previous one, so only pairs with different checksums are
    parsed. The two files of each pair are then compared in a single aggregation.
    """
    valid_files = with_contract_validation(files).filter(col("verdict") == "ok")
    versions = materialize(
        valid_files.select("source_name", *FETCH_ORDER, checksum().alias("sha256"))
    )
    file_pairs = (
        OrderedGroups(versions, ["source_name"], FETCH_ORDER)
        .with_neighbours("file_id", "sha256")
        .filter(col("sha256") != col("previous.sha256"))
        .select(
            "source_name", "file_id", col("previous.file_id").alias("previous_file_id")
        )
    )
    snapshots = file_pairs.withColumn(
        "side_id", explode(array("previous_file_id", "file_id"))
    ).join(files.select(col("file_id").alias("side_id"), "feed", "content"), "side_id")
    records = read_records(
        with_headers(snapshots),
        [*_RECORD_KEY, "value"],
        [*file_pairs.columns, "side_id"],
    )
    latest_by_side = {
        side: F.max(
            when(col("side_id") == col(id_column), struct("record_no", "value"))
        ).alias(side)
        for side, id_column in (("old", "previous_file_id"), ("new", "file_id"))
    }
    compared = (
        records.dropna(subset=_RECORD_KEY)
        .groupBy(*file_pairs.columns, *_RECORD_KEY)
        .agg(*latest_by_side.values())
    )
    change_type = (
        when(isnull("old"), "insert")
        .when(isnull("new"), "delete")
        .when(~col("old.value").eqNullSafe(col("new.value")), "update")
    )
    return compared.filter(change_type.isNotNull()).select(
        *file_pairs.columns,
        *_RECORD_KEY,
        change_type.alias("change"),
        col("old.value").alias("old_value"),
        col("new.value").alias("new_value"),
    )
