"""Ingest fetched payloads into the landing zone, recording size, checksum and provenance.

The landing zone is a table with one payload per source rather than a file per source, so it scales
to any number of sources and each run's payloads become visible to readers atomically.
"""

import time
import uuid
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)

from wardhouse.functions.periods import timestamp_literal
from wardhouse.landing.provenance import Manifest, get_latest_checksums
from wardhouse.operators.parallelism import salted_join
from wardhouse.operators.sequences import OrderedGroups
from wardhouse.session import map_concurrently, run_concurrently
from wardhouse.sources.scratch import materialize
from wardhouse.sources.store import Store

PAYLOADS = "payloads"
RECEIPTS = "receipts"
FETCH_ORDER = ["fetched_at", "file_id"]


def has_content() -> Column:
    """Return whether ``content`` is non-empty, or null if it is null."""
    return col("content") != ""


def checksum() -> Column:
    """Return the SHA-256 of the unmodified ``content`` bytes."""
    return sha2("content", 256)


def new_run_metadata() -> dict[str, Column]:
    """Return a new run ID and the current UTC timestamp as columns for a run's manifest entries."""
    return {
        "run_id": lit(str(uuid.uuid4())),
        "fetched_at_utc": timestamp_literal(datetime.now(UTC).replace(tzinfo=None)),
    }


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return each source's latest non-empty file. A semi join on ``file_id`` avoids sorting payloads."""
    latest_fetches = (
        files.filter(has_content())
        .groupBy("source_name")
        .agg(F.max(struct(*FETCH_ORDER)).alias("newest"))
    )
    return files.join(latest_fetches.select("newest.file_id"), "file_id", "left_semi")


def with_landed_files(files: DataFrame, store: Store) -> DataFrame:
    """Union the fetched files with any previously landed payloads that are no longer among them."""
    release = store.current()
    if PAYLOADS not in release:
        return files
    return files.unionByName(
        release.read(PAYLOADS).join(files, "file_id", "left_anti"),
        allowMissingColumns=True,
    )


def receipts(files: DataFrame, registry: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each fetched file's ingestion status and whether it differs from the source's previous file.

    Payloads are reduced to checksums at scan time and never shuffled. The last logged checksum
    is prepended to each source's history, so the first file needs no special handling.
    """
    file_metadata = files.select(
        "file_id",
        "run_id",
        "source_name",
        "fetched_at",
        "landing_path",
        octet_length("content").cast("long").alias("bytes_downloaded"),
        checksum().alias("sha256"),
    )
    enabled_sources = registry.filter("enabled").select("source_name", "url", "enabled")
    status = (
        when(isnull("enabled"), "skipped")
        .when(col("bytes_downloaded") > 0, "landed")
        .otherwise("empty")
    )
    joined = salted_join(
        file_metadata, enabled_sources, "source_name", "file_id", "left"
    )
    file_statuses, latest_checksums = map_concurrently(
        files.sparkSession,
        materialize,
        [
            joined.withColumn("status", status).drop("enabled"),
            get_latest_checksums(runs),
        ],
    )

    is_landed = col("status") == "landed"
    history = file_statuses.filter(is_landed).unionByName(
        latest_checksums, allowMissingColumns=True
    )
    landed = (
        OrderedGroups(history, ["source_name"], FETCH_ORDER)
        .with_neighbours("sha256")
        .filter(is_landed)
        .select(
            *file_statuses.columns,
            (~col("sha256").eqNullSafe(col("previous.sha256"))).alias("content_changed")
        )
    )
    return landed.unionByName(
        file_statuses.filter(~is_landed).drop("bytes_downloaded", "sha256"),
        allowMissingColumns=True,
    )


def land_files(
    store: Store, manifest: Manifest, files: DataFrame, registry: DataFrame
) -> DataFrame:
    """Upsert each enabled source's latest payload, log every landed file, and return the receipts.

    This is idempotent: a rerun, even after a crash, returns the same receipts and logs no file twice.
    """
    draft = store.draft()
    latest_files = get_latest_files(files).join(
        registry.filter("enabled"), "source_name", "left_semi"
    )
    if PAYLOADS in draft:
        existing = draft.read(PAYLOADS).select(
            "source_name", struct(*FETCH_ORDER).alias("held")
        )
        is_newer = isnull("held") | (struct(*FETCH_ORDER) > col("held"))
        latest_files = (
            latest_files.join(existing, "source_name", "left")
            .filter(is_newer)
            .drop("held")
        )
    results, _ = run_concurrently(
        store.spark,
        lambda: draft.replace(
            RECEIPTS, receipts(files, registry, manifest.runs(without_files=files))
        ),
        lambda: draft.merge(PAYLOADS, latest_files, ["source_name"]),
    )
    draft.publish(status="ok")
    fetch_metadata = {
        "fetched_at_utc": col("fetched_at"),
        "attempts": lit(1),
        "from_cache": lit(False),
    }
    new_entries = results.filter("status = 'landed'").join(
        manifest.landed_files(), "file_id", "left_anti"
    )
    manifest.append(new_entries.withColumns(fetch_metadata))
    return results


def reuse_files(
    store: Store, manifest: Manifest, files: DataFrame, registry: DataFrame
) -> DataFrame:
    """Log each enabled source's latest cached file without fetching, splitting the run duration evenly across files."""
    start_time = time.perf_counter()
    files_with_metadata = files.withColumns(
        {"bytes_downloaded": octet_length("content").cast("long"), "sha256": checksum()}
    )
    latest_checksums = get_latest_checksums(manifest.runs()).withColumnRenamed(
        "sha256", "last_sha256"
    )
    is_cached = isnotnull("file_id")
    draft = store.draft()
    results = draft.replace(
        RECEIPTS,
        registry.filter("enabled")
        .join(get_latest_files(files_with_metadata), "source_name", "left")
        .join(latest_checksums, "source_name", "left")
        .select(
            "source_name",
            coalesce("url", lit("")).alias("url"),
            when(is_cached, "cached").otherwise("missing").alias("status"),
            "file_id",
            "landing_path",
            "bytes_downloaded",
            "sha256",
            when(is_cached, ~col("sha256").eqNullSafe(col("last_sha256"))).alias(
                "content_changed"
            ),
        ),
    )
    cached_count, missing_count = results.agg(
        count_if(is_cached), count_if(~is_cached)
    ).first()
    draft.publish(
        status="failed" if missing_count else "ok", missing_sources=missing_count
    )
    seconds_per_file = lit((time.perf_counter() - start_time) / max(cached_count, 1))
    fetch_metadata = {
        **new_run_metadata(),
        "attempts": lit(0),
        "from_cache": lit(True),
        "duration_seconds": seconds_per_file,
    }
    manifest.append(results.filter(is_cached).withColumns(fetch_metadata))
    return results
