"""Test physical plans with automatic broadcast joins disabled to simulate large tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    input_file_name,
    lit,
    spark_partition_id,
)

from tests import tables
from tests.comparison import assert_same_table
from wardhouse import catalog
from wardhouse.incremental.revisions import build_version_history
from wardhouse.landing.ingest import get_latest_files
from wardhouse.operators import parallelism, sequences
from wardhouse.operators.parallelism import (
    join_group_value,
    join_skewed_aggregate,
    salted_join,
)
from wardhouse.plans.star import Star
from wardhouse.sources.tables import read_table
from wardhouse.sources.workspace import Workspace
from wardhouse.staging.activity import read_raw_activity, usable_lines
from wardhouse.staging.run import UNRECOGNISED_TABLE, store_activity


@pytest.fixture
def large_scale(session_with):
    return session_with(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.maxMetadataStringLength": "100000",
        }
    )


@pytest.fixture
def executed_plan(capsys):
    def capture_plan(df):
        df.collect()
        df.explain()
        # AQE prints the initial plan after the final plan; keep only the final plan.
        return re.sub(
            r"== Initial Plan ==.*", "", capsys.readouterr().out, flags=re.DOTALL
        )

    return capture_plan


def shuffle_keys(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+)#", keys))
        for keys in re.findall(r"- Exchange hashpartitioning\((.*?), \d+\)", plan)
    ]


@pytest.mark.parametrize(
    "job",
    [
        "mart_monthly_activity",
        "mart_peak_pressure",
        "mart_rate_reconciliation",
        "pressure_episodes",
        "icu_lag_correlation",
        "rates_with_latest_population",
        "forecast_occupancy",
    ],
)
def test_feed_is_scanned_once_and_facts_are_shuffled_once(
    large_scale, executed_plan, folders, job
):
    plan = executed_plan(catalog.jobs()[job](large_scale, folders["sample"]))
    [scanned_columns] = re.findall(r"FileScan parquet \[([^]]*iso_code[^]]*)\]", plan)
    assert "entity" not in scanned_columns and "fetched_at" not in scanned_columns
    assert sum("event_date" in keys for keys in shuffle_keys(plan)) == 1
    assert plan.count("REPARTITION_BY_COL") == 1
    assert len(shuffle_keys(plan[: plan.index("REPARTITION_BY_COL")])) <= 3
    assert not re.search("Cartesian|NestedLoop|EvalPython", plan)


def test_unused_flags_and_lookups_are_not_computed(large_scale, executed_plan, folders):
    plan = executed_plan(
        catalog.jobs()["period_rollups"](large_scale, folders["sample"])
    )
    assert "percentile" not in plan and "population_estimates" not in plan


def test_location_filter_is_pushed_down_to_scan(large_scale, executed_plan, folders):
    plan = executed_plan(
        catalog.jobs()["report_focus_series"](large_scale, folders["sample"])
    )
    assert (
        "XAV"
        in re.search(
            r"FileScan parquet \[line_no#\d+L,iso_code.*?Format:", plan, re.DOTALL
        ).group()
    )


@pytest.mark.parametrize(
    "job",
    [
        "activity_rejects",
        "dim_location",
        "ingest_landing_files",
        "ingestion_health",
        "landing_schema_drift",
        "landing_snapshot_diff",
        "quality_failure_streaks",
        "revision_history",
    ],
)
def test_skew_handling_does_not_change_results(
    large_scale, outputs, folders, monkeypatch, job
):
    expected = outputs.table(job, "awkward")
    monkeypatch.setattr(sequences, "SMALL_GROUP_ROWS", 0)
    monkeypatch.setattr(parallelism, "FEW_ROWS", 0)
    monkeypatch.setattr(parallelism, "HEAVY_KEYS", 3)
    assert_same_table(
        catalog.jobs()[job](large_scale, folders["awkward"]).toArrow(), expected
    )


def test_aggregate_join_splits_skewed_partition(large_scale, executed_plan):
    large_scale.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    large_scale.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = large_scale.range(20_000, numPartitions=8).withColumn(
        "key", greatest("id", lit(19_000))
    )
    assert "skew=true" in executed_plan(
        join_skewed_aggregate(df, df.groupBy("key").count(), "key")
    )


def test_duplicate_and_null_keys_are_distributed_across_tasks(large_scale, monkeypatch):
    monkeypatch.setattr(parallelism, "HEAVY_KEYS", 2)
    df = large_scale.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    agg_df = (
        df.dropna()
        .groupBy("key")
        .agg(F.max("id").alias("last"), count("*").alias("size"))
    )
    joined_rows = (
        join_group_value(df, agg_df, ["key"], "last", "id")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted((row.id, row.last) for row in joined_rows) == [
        (n, [8997, n, None][n % 3]) for n in range(9000)
    ]
    assert max(sum(row.task == task for row in joined_rows) for task in range(8)) < 1500


def max_partition_fraction(df, partition_fn=spark_partition_id) -> float:
    sizes = [size for _, size in df.groupBy(partition_fn()).count().collect()]
    return max(sizes) / sum(sizes)


def test_salted_join_distributes_hot_and_null_keys(large_scale):
    df = large_scale.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    joined_df = salted_join(
        df,
        large_scale.range(100).selectExpr("id AS key", "-id AS value"),
        "key",
        "id",
        "left",
    )
    assert joined_df.agg(count("*"), count_if(col("value") == -col("key"))).first() == (
        9000,
        3033,
    )
    assert max_partition_fraction(joined_df.filter("value IS NULL OR id >= 0")) < 0.25


def test_location_with_many_labels_is_distributed_across_tasks(large_scale, tmp_path):
    records = [
        tables.line(n, "2021-03-01", n, f"{tables.BEDS if n % 2 else 'Other'} {n}")
        for n in range(200_000)
    ]
    feeds_dir = tables.write(tmp_path / "feeds", hospital_activity=records)
    draft = Workspace(large_scale, str(tmp_path / "workspace")).staged.draft()
    store_activity(draft, read_table(large_scale, feeds_dir, "hospital_activity"))
    assert all(
        max_partition_fraction(draft.read(name), input_file_name) < 0.2
        for name in ("staged_activity", UNRECOGNISED_TABLE)
    )
    readings_df = Star.open(large_scale, feeds_dir).readings
    assert {"source_location_code"} not in shuffle_keys(
        readings_df._jdf.queryExecution().executedPlan().toString()
    )


def test_get_latest_files_does_not_aggregate_payload_content(
    large_scale, executed_plan, folders
):
    plan = executed_plan(
        get_latest_files(read_table(large_scale, folders["sample"], "landing_files"))
    )
    assert not re.search(r"Aggregate.*content", plan)


def test_peak_ranking_avoids_global_sort(large_scale, capsys, folders):
    catalog.jobs()["report_peak_ranking"](large_scale, folders["sample"]).explain()
    plan = capsys.readouterr().out
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_version_history_does_not_reparse_feed(large_scale, executed_plan, folders):
    assert "iso_code" not in executed_plan(
        build_version_history(
            usable_lines(read_raw_activity(large_scale, folders["sample"]))
        )
    )
