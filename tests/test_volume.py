"""Tests that large feeds are split into bounded partitions and give the same results as the small-feed path."""

from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, lit, spark_partition_id, when

from tests import tables
from tests.comparison import assert_same_table
from wardhouse import catalog
from wardhouse.functions.labels import LABEL_ATTRIBUTES
from wardhouse.incremental import ledger
from wardhouse.operators import parallelism
from wardhouse.plans.star import Star
from wardhouse.session import tuned
from wardhouse.sources import csv_files
from wardhouse.sources.store import Draft
from wardhouse.sources.tables import read_table
from wardhouse.sources.workspace import Workspace
from wardhouse.staging import volume
from wardhouse.staging.run import store_activity


@pytest.fixture
def as_if_large(spark, outputs, folders, monkeypatch):
    """Run a job on the large-feed path with one skewed location. Check its output and return its physical plan."""

    def run(job, dataset="awkward"):
        expected = outputs.table(job, dataset)
        monkeypatch.setattr(
            parallelism,
            "TASK_ROWS",
            len(tables.read(folders[dataset], "hospital_activity")) // 8,
        )
        monkeypatch.setattr(volume, "FEW_LINES", 0)
        monkeypatch.setattr(volume, "BUSY_PLACES", 1)
        result_df = catalog.jobs()[job](spark, folders[dataset])
        assert expected.num_rows
        assert_same_table(result_df.toArrow(), expected)
        return result_df._jdf.queryExecution().executedPlan().toString()

    return run


@pytest.fixture
def resent(tmp_path, monkeypatch):
    """Write a skewed feed: 1,000 locations send a record twice and one sends it 2,000 times. Use 50 rows per task."""
    monkeypatch.setattr(parallelism, "TASK_ROWS", 50)
    monkeypatch.setattr(volume, "FEW_LINES", 10)
    records = [tables.line(n, "2021-03-01", n) for n in range(4000)]
    records = [
        (n, name, f"P{min(n // 2, 1000)}", *rest) for n, name, _, *rest in records
    ]
    return tables.write(tmp_path / "feeds", hospital_activity=records)


def rows_in_largest_file(df) -> int:
    return df.groupBy(input_file_name()).count().agg(F.max("count")).first()[0]


def test_landed_files_are_compressed(spark, resent, tmp_path):
    landed = csv_files.write_csv(
        read_table(spark, resent, "hospital_activity"), str(tmp_path / "landed")
    )
    assert (
        sum(file.stat().st_size for file in Path(tmp_path, "landed").glob("part-*"))
        < landed.n_bytes / 4
    )


def test_staging_bounds_partition_size_and_counts_every_record(spark, resent, tmp_path):
    raw_df = read_table(spark, resent, "hospital_activity")
    draft = Workspace(spark, str(tmp_path / "out")).staged.draft()
    assert volume.Volume.of(raw_df) == volume.Volume(4000, ["P1000"])
    store_activity(draft, raw_df)
    staged_df = draft.read("staged_activity")
    expected = [*((n, 2) for n in range(1, 2000, 2)), (3999, 2000)]
    assert sorted(staged_df.select("line_no", "times_sent").collect()) == expected
    assert rows_in_largest_file(staged_df) <= 50


def test_large_feed_staging_matches_small_feed_staging(as_if_large):
    as_if_large("stage_hospital_activity")


def test_activity_rejects_with_skewed_locations(as_if_large):
    as_if_large("activity_rejects")


def test_staged_records_are_pivoted_in_bounded_partitions(spark, resent, tmp_path):
    draft = Workspace(spark, str(tmp_path / "out")).staged.draft()
    store_activity(
        draft, read_table(spark, resent, "hospital_activity").filter("line_no < 2000")
    )
    partition_sizes_df = (
        Star(spark, [draft]).readings.groupBy(spark_partition_id()).count()
    )
    total_rows, max_partition_rows = partition_sizes_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 1000 and max_partition_rows <= 100


def test_incremental_merge_above_broadcast_threshold(as_if_large, monkeypatch):
    monkeypatch.setattr(ledger, "BROADCAST_KEYS", -1)
    as_if_large("merge_fact_increments")


def test_monthly_refresh_above_broadcast_threshold(as_if_large, monkeypatch):
    monkeypatch.setattr(ledger, "BROADCAST_KEYS", -1)
    as_if_large("refresh_changed_months")


def test_release_comparison_on_large_feed(as_if_large):
    as_if_large("compare_releases")


def test_nowcast_on_large_feed(as_if_large):
    as_if_large("nowcast_recent_totals", "sample")


def test_outlier_list_sizes_partitions_by_row_count(as_if_large):
    assert "REPARTITION_BY_COL" not in as_if_large("outlier_review_list")


def test_reporting_delay_processes_skewed_locations_separately(as_if_large):
    assert "Union" in as_if_large("reporting_delay")


def test_daily_trend_sizes_partitions_by_row_count(as_if_large):
    assert "REPARTITION_BY_COL" not in as_if_large("filled_daily_trend", "sample")


def test_streaming_monthly_activity_from_large_batches(as_if_large):
    as_if_large("stream_monthly_activity")


def test_star_schema_invariants_match_on_large_feed(as_if_large):
    as_if_large("star_invariants")


def shuffled_bytes(df) -> int:
    """Execute the query and return the uncompressed size of its last shuffle, in bytes."""
    df.collect()
    node = df._jdf.queryExecution().executedPlan().executedPlan().plan()
    while node.nodeName() != "ShuffleQueryStage":
        node = node.children().head()
    return node.plan().metrics().apply("dataSize").value()


@pytest.fixture
def wordy(tmp_path, monkeypatch):
    """Write a synthetic large feed: 400 locations share one long label, and one of them also uses two others."""
    monkeypatch.setattr(parallelism, "TASK_ROWS", 100)
    monkeypatch.setattr(volume, "FEW_LINES", 10)
    labels = [f"{tables.BEDS} {'x' * 1000}"] * 400 + [
        tables.BEDS,
        "Daily ventilator use",
    ]
    records = [
        tables.line(n, "2021-03-01", n, label, code=f"P{min(n, 399)}")
        for n, label in enumerate(labels)
    ]
    return tables.write(tmp_path / "feeds", hospital_activity=records), labels


def test_staging_avoids_shuffling_common_labels_and_preserves_label_text(
    spark, wordy, tmp_path, monkeypatch
):
    (feed_dir, labels), written_dfs, original_replace_split = (
        wordy,
        [],
        Draft.replace_split,
    )
    monkeypatch.setattr(
        Draft,
        "replace_split",
        lambda *args: written_dfs.append(args[2]) or original_replace_split(*args),
    )
    draft = Workspace(spark, str(tmp_path / "out")).staged.draft()
    store_activity(draft, read_table(spark, feed_dir, "hospital_activity"))
    activity_df = draft.read("staged_activity").union(
        draft.read("unrecognised_activity")
    )
    assert sorted(
        activity_df.select("line_no", "source_indicator_label").collect()
    ) == list(enumerate(labels))
    assert shuffled_bytes(written_dfs[0]) < 200 * len(labels)


def test_padded_common_label_is_trimmed_before_deduplication(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(parallelism, "TASK_ROWS", 2)
    monkeypatch.setattr(volume, "FEW_LINES", 0)
    labels = [
        tables.BEDS,
        tables.BEDS,
        f" {tables.BEDS}\t",
        tables.BEDS.upper(),
        "",
        " ",
        None,
    ]
    records = [tables.line(n, "2021-03-01", n, label) for n, label in enumerate(labels)]
    raw_df = read_table(
        spark,
        tables.write(tmp_path / "feeds", hospital_activity=records),
        "hospital_activity",
    )
    draft = Workspace(spark, str(tmp_path / "out")).staged.draft()
    store_activity(draft, raw_df)
    staged_df = draft.read("staged_activity").select(
        "line_no", "source_indicator_label", "times_sent"
    )
    assert sorted(staged_df.collect()) == [
        (2, tables.BEDS, 3),
        (3, tables.BEDS.upper(), 1),
    ]
    assert draft.read("unrecognised_activity").isEmpty()


def test_streaming_latest_values_from_large_batches(as_if_large):
    as_if_large("stream_latest_values")


def test_bitmap_prefilter_keeps_all_matches_with_few_false_positives(
    spark, monkeypatch
):
    df = spark.range(10_000)
    keys_df = spark.range(0, 10_000, 100).selectExpr("int(id) AS id")
    monkeypatch.setattr(parallelism, "BITMAP_BITS", 4096)
    candidate_ids = {
        row.id for row in parallelism.prefilter_by_keys(df, keys_df).collect()
    }
    assert candidate_ids > set(range(0, 10_000, 100)) and len(candidate_ids) < 500


def test_upserted_folders_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("wardhouse.sources.store.MAX_CHANGE_SETS", 2)
    draft = Workspace(spark, str(tmp_path / "out")).staged.draft()
    for row_id in range(3):
        draft.upsert(
            "t",
            spark.range(row_id, row_id + 1).withColumn("is_new", lit(True)),
            ["id"],
            "is_new",
        )
    assert sorted(draft.read("t").collect()) == [(0,), (1,), (2,)]
    assert len(draft.tables["t"].folders) == 1


def test_replace_split_allows_a_concurrent_writer_per_table(
    session_with, tmp_path, monkeypatch
):
    spark = session_with({})
    writer_limits = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        writer_limits.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    draft = Workspace(spark, str(tmp_path / "out")).staged.draft()
    draft.replace_split(
        ["even", "odd"],
        spark.range(101),
        when(col("id") % 2 == 0, "even").otherwise("odd"),
    )
    assert writer_limits == [3]
    assert draft.row_counts(["even", "odd"]) == {"even": 51, "odd": 50}


def test_tuned_config_lasts_until_last_context_exits_and_respects_session_value(
    session_with,
):
    config_key = "spark.sql.files.openCostInBytes"
    spark = session_with({})
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(tuned(spark, config_key, "1m"))
        second.enter_context(tuned(spark, config_key, "1m"))
        first.close()
        assert spark.conf.get(config_key) == "1m"
    assert spark.conf.get(config_key, None) is None
    spark.conf.set(config_key, "2m")
    with tuned(spark, config_key, "1m"):
        assert spark.conf.get(config_key) == "2m"
    assert spark.conf.get(config_key) == "2m"


def test_unaffected_ledger_entries_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(ledger, "BROADCAST_KEYS", -1)
    ledger_df = spark.range(10_000).select(
        col("id").cast("string").alias(volume.LOCATION_COLUMN), "id"
    )
    affected_keys_df = spark.range(100).select(
        col("id").cast("string").alias(volume.LOCATION_COLUMN)
    )
    affected_df = ledger.filter_affected_rows(ledger_df, affected_keys_df, 10_000)
    assert sorted(row.id for row in affected_df.collect()) == list(range(100))
    assert shuffled_bytes(affected_df) < 10_000


def test_large_feed_is_staged_without_windows_or_stored_label_attributes(
    spark, wordy, tmp_path, monkeypatch
):
    (feed_dir, _), written_dfs, original_replace_split = wordy, [], Draft.replace_split
    monkeypatch.setattr(
        Draft,
        "replace_split",
        lambda *args: written_dfs.append(args[2]) or original_replace_split(*args),
    )
    store = Workspace(spark, str(tmp_path / "out")).staged
    draft = store.draft()
    store_activity(draft, read_table(spark, feed_dir, "hospital_activity"))
    [table_dir] = draft.publish().tables["staged_activity"].folders
    assert (
        "Window" not in written_dfs[0]._jdf.queryExecution().optimizedPlan().toString()
    )
    assert set(LABEL_ATTRIBUTES).isdisjoint(
        spark.read.parquet(store.folder.path(table_dir)).columns
    )
    recognised_df = written_dfs[0].filter("indicator_code IS NOT NULL")
    assert sorted(store.read("staged_activity").collect()) == sorted(
        recognised_df.collect()
    )


def test_staged_table_with_stored_label_attributes_gives_same_readings(
    spark, folders, tmp_path
):
    draft = Workspace(spark, str(tmp_path / "out")).staged.draft()
    store_activity(draft, read_table(spark, folders["awkward"], "hospital_activity"))
    expected = Star(spark, [draft]).readings.toArrow()
    draft.replace("staged_activity", draft.read("staged_activity").drop("meaning_no"))
    assert_same_table(Star(spark, [draft]).readings.toArrow(), expected)
