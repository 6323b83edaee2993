"""Tests that marts and quality checks process stored fact rows efficiently."""

from pyspark.sql.functions import col, lit

from wardhouse.functions.labels import ICU_OCCUPANCY
from wardhouse.models import marts
from wardhouse.operators import parallelism
from wardhouse.plans.star import Star
from wardhouse.quality.declarations import Check
from wardhouse.quality.runner import run_checks
from wardhouse.quality.subjects import Subjects
from wardhouse.sources.literals import create_local_dataframe
from wardhouse.sources.scratch import materialize


def test_exact_medians_avoid_percentile_aggregate(spark, folders):
    series = [
        [(1.0, 8.0), (7.0, 2.0), (6.0, 8.0), (None, 5.0)],
        [(None, 1.0), (None, 2.0), (None, 8.0)],
        [(4.0, 4.0)],
    ]
    rows = [
        (key, 10 * n, *pair)
        for key, observations in enumerate(series, 1)
        for n, pair in enumerate(observations, 1)
    ]
    facts_df = create_local_dataframe(
        spark,
        rows,
        "location_key int, population bigint, reported_value double, rate double",
    )
    rate_cols = dict.fromkeys(
        ["reported_per_million", "rate_variance_pct"], col("rate")
    )
    literal_cols = {
        "indicator_key": lit(1),
        "indicator_code": lit(ICU_OCCUPANCY),
        "source_location_code": lit("XAV"),
    }
    reconciliation_df = marts.rate_reconciliation(
        facts_df.withColumns(rate_cols | literal_cols),
        Star.open(spark, folders["sample"]).places,
    )
    median_cols = [
        "median_variance_pct",
        "publisher_implied_population",
        "reference_population",
    ]
    actual_df = reconciliation_df.select("location_key", *median_cols)
    assert sorted(actual_df.collect()) == [
        (1, 6.5, 750_000, 25),
        (2, 2, None, 20),
        (3, 4, 10**6, 10),
    ]
    assert (
        "percentile"
        not in reconciliation_df._jdf.queryExecution().optimizedPlan().toString()
    )


def test_checks_read_small_splits(session_with, monkeypatch):
    spark = session_with({})
    monkeypatch.setattr(parallelism, "SPLIT_BYTES", 10_000)
    subjects = Subjects(spark).with_table(
        "numbers", materialize(spark.range(20_000, numPartitions=1))
    )
    query = "SELECT id FROM numbers WHERE input_file_block_length() <> 10000"
    [result] = run_checks([Check("short_splits", "sql", sql_text=query)], subjects)
    assert result.failing_rows == 0
