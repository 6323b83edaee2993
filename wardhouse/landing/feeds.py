"""Land the four main feeds as folders of CSV files, since each is too large for a single payload."""

import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wardhouse.errors import ContractError, MissingTableError
from wardhouse.landing.provenance import Manifest
from wardhouse.session import map_concurrently, run_concurrently
from wardhouse.sources import csv_files
from wardhouse.sources.folder import Folder
from wardhouse.sources.store import Draft, Release
from wardhouse.sources.tables import fingerprint_tables, open_table, require_columns
from wardhouse.sources.workspace import Workspace
from wardhouse.staging.contracts import FeedContract, check_contracts
from wardhouse.staging.run import STAGED_TABLES, WAREHOUSE_INPUTS, stage_feeds

FEED_FILES = "feed_files"


def land_feeds(
    workspace: Workspace,
    data_dir: str,
    offline: bool = False,
    tables: Mapping[str, str] | None = None,
) -> dict[str, dict]:
    """Land all feeds atomically, append one manifest entry per feed, and return each feed's metadata.

    ``tables`` overrides a feed's source table, which defaults to the feed name. For a single CSV
    file small enough for one task, size and checksum are computed from the original bytes. Otherwise
    they are computed from the records, so a different file layout never counts as a change.

    In offline mode, nothing is read from ``data_dir``; the last landed files are verified by checksum.
    """
    spark = workspace.spark
    draft = workspace.landing.draft()
    manifest = Manifest(workspace, data_dir)
    tables = {name: name for name in WAREHOUSE_INPUTS} | dict(tables or {})
    feeds, input_fingerprints, (last_line_no, latest_checksums) = run_concurrently(
        spark,
        lambda: (
            _verify_landed_feeds(draft)
            if offline
            else _land_feed_files(draft, data_dir, tables)
        ),
        lambda: (
            draft.notes.get("inputs")
            if offline
            else fingerprint_tables(spark, data_dir, tables.values())
        ),
        lambda: manifest.latest(STAGED_TABLES),
    )
    for feed, metadata in feeds.items():
        metadata.update(attempts=int(not offline), from_cache=offline)
        metadata.update(
            source_name=feed,
            content_changed=metadata["sha256"] != latest_checksums[feed],
        )
    draft.publish(feeds=feeds, inputs=input_fingerprints)
    manifest.append_run(feeds.values(), last_line_no)
    return feeds


def stage_landed_feeds(
    workspace: Workspace, contracts: Mapping[str, FeedContract], strict: bool = False
) -> Release:
    """Validate all of the most recently landed feeds against their contracts, then stage them."""
    store = workspace.landing
    release = store.current()
    landed_feeds = _get_landed_feeds(release)
    check_contracts(
        contracts,
        {
            feed: (metadata["columns"], metadata["records"])
            for feed, metadata in landed_feeds.items()
        },
    )

    def read_feed(feed: str) -> DataFrame:
        raw = csv_files.read_csv(
            workspace.spark,
            store.folder.path(landed_feeds[feed]["folder"]),
            landed_feeds[feed]["columns"],
        )
        return require_columns(raw, feed, ["line_no"]).withColumn(
            "line_no", col("line_no").cast("long")
        )

    feeds = {feed: read_feed(feed) for feed in landed_feeds}
    return stage_feeds(
        workspace.staged, feeds, strict, floors={}, inputs=release.notes["inputs"]
    )


def _land_feed_files(
    draft: Draft, data_dir: str, tables: Mapping[str, str]
) -> dict[str, dict]:
    spark = draft.store.spark
    source = Folder(draft.store.spark, data_dir)

    def land_feed(feed: str) -> dict:
        start_time = time.perf_counter()
        df = open_table(spark, data_dir, tables[feed])
        folder = f"files/{feed}/{uuid.uuid4().hex}"
        record_count, size_bytes, _, sha256 = csv_files.write_csv(
            df, draft.store.folder.path(folder)
        )
        file_name = source.last_name(f"{tables[feed]}.{{csv,parquet}}")
        if file_name.endswith(".csv") and source.is_file_within(
            file_name, csv_files.MAX_FILE_BYTES
        ):
            _, size_bytes, sha256 = csv_files.fingerprint_files(
                spark, source.path(file_name)
            ).first()
        return {
            "folder": folder,
            "columns": df.columns,
            "records": record_count,
            "url": source.path(file_name),
            "landing_path": draft.store.folder.path(folder),
            "bytes_downloaded": size_bytes,
            "sha256": sha256,
            "duration_seconds": time.perf_counter() - start_time,
        }

    feeds = dict(zip(STAGED_TABLES, map_concurrently(spark, land_feed, STAGED_TABLES)))
    draft.replace(FEED_FILES, _compute_fingerprints(draft, feeds))
    return feeds


def _verify_landed_feeds(draft: Draft) -> dict[str, dict]:
    start_time = time.perf_counter()
    feeds = _get_landed_feeds(draft)
    actual = _compute_fingerprints(draft, feeds).select("sha256")
    expected = draft.read(FEED_FILES).select("sha256")
    count_diffs = (
        actual.withColumn("sign", lit(1))
        .union(expected.withColumn("sign", lit(-1)))
        .groupBy("sha256")
        .sum("sign")
    )
    if not count_diffs.filter("`sum(sign)` != 0").isEmpty():
        raise ContractError(
            "landed files were changed or lost; run the ingest step online"
        )
    seconds_per_feed = (time.perf_counter() - start_time) / len(feeds)
    return {
        feed: metadata | {"duration_seconds": seconds_per_feed}
        for feed, metadata in feeds.items()
    }


def _compute_fingerprints(draft: Draft, feeds: Mapping[str, dict]) -> DataFrame:
    store = draft.store
    return csv_files.fingerprint_files(
        store.spark,
        *(store.folder.path(metadata["folder"]) for metadata in feeds.values()),
    )


def _get_landed_feeds(release: Release) -> dict[str, dict]:
    if "feeds" not in release.notes:
        raise MissingTableError("no feeds have landed; run the ingest step first")
    return release.notes["feeds"]
