"""Test the generic operators against brute-force results on skewed data with one hot key."""

import random
import statistics
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from wardhouse.operators import sequences
from wardhouse.operators.changes import apply_changes, compute_changes
from wardhouse.operators.clustering import with_clusters
from wardhouse.operators.dedupe import keep_first, keep_last
from wardhouse.operators.hierarchy import resolve_ancestors
from wardhouse.operators.numbering import with_row_number
from wardhouse.operators.outliers import score_outliers, remove_outliers_iteratively
from wardhouse.operators.parallelism import repartition_if_needed
from wardhouse.operators.sequences import OrderedGroups, exact_medians
from wardhouse.sources.literals import create_local_dataframe

RNG = random.Random(3)
SKEWED_ROWS = [
    (RNG.choice(["hot"] * 6 + ["a", "z", None]), position, RNG.choice([1, 1, 2, None]))
    for position in range(400)
]


@pytest.fixture(params=[10_000, 0], ids=["whole groups", "cut groups"])
def skewed(request, spark, monkeypatch):
    monkeypatch.setattr(sequences, "SMALL_GROUP_ROWS", request.param)
    return create_local_dataframe(
        spark, SKEWED_ROWS[::-1], "key string, position int, value int"
    )


def group_skewed_rows():
    return [
        [row for row in SKEWED_ROWS if row[0] == key]
        for key in {row[0] for row in SKEWED_ROWS}
    ]


def test_deduplication_does_not_fill_nulls_from_other_rows(spark):
    df = create_local_dataframe(
        spark,
        [("a", 1, None), ("a", 2, "x"), ("a", 3, None), (None, 4, "y")],
        "key string, n int, v string",
    )
    assert set(keep_last(df, ["key"], ["n"], count_as="rows").collect()) == {
        ("a", 3, None, 3),
        (None, 4, "y", 1),
    }
    assert set(keep_first(df, ["key"], ["n"]).collect()) == {
        ("a", 1, None),
        (None, 4, "y"),
    }


@pytest.mark.parametrize("size", [0, 3, 5000])
def test_row_numbers_are_consecutive_across_range_partitions(session_with, size):
    session = session_with({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = with_row_number(session.range(size), [desc("id")], "n")
    assert sorted(numbered_df.collect()) == [(n, size - n) for n in range(1, size + 1)]


def test_lag_lead_and_run_numbers(skewed):
    runs_df = OrderedGroups(skewed, ["key"], ["position"]).with_runs(
        "value", "position"
    )
    expected = set()
    for group in group_skewed_rows():
        positions = [row[1] for row in group]
        run_numbers = [
            run_no
            for run_no, (_, run) in enumerate(groupby(row[2] for row in group), 1)
            for _ in run
        ]
        expected |= set(
            zip(positions, [None, *positions], [*positions[1:], None], run_numbers)
        )
    actual = runs_df.select(
        "position", "previous.position", "following.position", "run_no"
    ).collect()
    assert len(actual) == len(SKEWED_ROWS) and set(actual) == expected


def test_running_and_group_totals(skewed):
    totals_df = OrderedGroups(skewed, ["key"], ["position"]).with_totals(
        col("position")
    )
    expected = set()
    for group in group_skewed_rows():
        running_totals = list(accumulate(row[1] for row in group))
        expected |= {
            (*row, total, running_totals[-1])
            for row, total in zip(group, running_totals)
        }
    assert set(totals_df.collect()) == expected


@pytest.mark.parametrize("column", [1, 2])
def test_exact_medians(skewed, column):
    medians_df = exact_medians(skewed, ["key"], skewed.columns[column], "median")
    expected = {
        rows[0][0]: statistics.median(r[column] for r in rows if r[column] is not None)
        for rows in group_skewed_rows()
    }
    assert dict(medians_df.collect()) == expected


def test_skewed_group_is_split_across_tasks(session_with, monkeypatch):
    monkeypatch.setattr(sequences, "SMALL_GROUP_ROWS", 0)
    session = session_with({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = session.range(4000).withColumn("key", lit("hot"))
    lag_lead_df = OrderedGroups(df, ["key"], ["id"]).with_neighbours("id")
    task_counts = (
        lag_lead_df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(F.count("previous"))
        .collect()
    )
    assert max(count for _, count in task_counts) < 2500


def test_outliers_are_scored_per_series(spark):
    series = {
        "spiky": [*range(9), 9000],
        "high": range(9000, 9010),
        "flat": [5, 5, 5, 5, 9000],
    }
    df = create_local_dataframe(
        spark,
        [(name, value) for name, values in series.items() for value in values],
        "s string, v double",
    )
    outliers_df = score_outliers(df, ["s"], "v").filter("is_statistical_outlier")
    assert outliers_df.select("s", "v").collect() == [("spiky", 9000)]


def test_second_iteration_removes_masked_outliers(spark):
    df = create_local_dataframe(
        spark,
        [("s", value) for value in (1, 2, 3, 4, 5, 40, 5000, 6000, 7000)],
        "s string, v double",
    )
    assert remove_outliers_iteratively(df, ["s"], "v").collect() == [
        ("s", 9, 2, 3, 4, 3.0, 1.0, 5.0)
    ]


def test_resolves_ancestors_at_any_depth(spark):
    edges = [(n, n - 1) for n in range(1, 301)] + [
        (-1, -2),
        (-2, -3),
        (-3, -2),
        (-4, None),
        (-5, -4),
    ]
    ancestors = {
        row.node: row
        for row in resolve_ancestors(
            create_local_dataframe(spark, edges, "node int, parent int")
        ).collect()
    }
    assert all(ancestors[n] == (n, 0, n, True) for n in range(1, 301))
    assert ancestors[-5] == (-5, None, 2, True)
    assert not any(ancestors[n].has_ended for n in (-1, -2, -3))


def test_applying_computed_changes_reproduces_new_snapshot(spark):
    old_df = create_local_dataframe(
        spark, [(None, 1), ("same", 2), ("gone", 3), (None, 5)], "v string, k int"
    )
    new_df = create_local_dataframe(
        spark, [("filled", 1), ("same", 2), (None, 4), (None, 5)], "v string, k int"
    )
    changes_df = compute_changes(old_df, new_df, ["k"])
    assert set(changes_df.collect()) == {
        ("filled", 1, False),
        (None, 3, True),
        (None, 4, False),
    }
    assert set(apply_changes(old_df, changes_df, ["k"]).collect()) == set(
        new_df.collect()
    )


@pytest.mark.parametrize("distinct", [0, 1, 3, 4])
def test_cluster_count_matches_distinct_points_up_to_k(spark, distinct):
    points = [(0.1, 0.1), (0.1001, 0.1), (0.1002, 0.1), (9.0, 9.0)][:distinct]
    clustered_df = with_clusters(
        create_local_dataframe(spark, points * 30, "x double, y double"),
        ["x", "y"],
        4,
        "group",
    )
    assert set(clustered_df.collect()) == {
        (*point, cluster_id) for cluster_id, point in enumerate(points, 1)
    }


def test_skips_repartition_when_input_has_enough_partitions(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert repartition_if_needed(df, "id") is df
