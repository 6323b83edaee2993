"""Tests that uniqueness checks aggregate only candidate duplicate keys."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from wardhouse.operators.repeats import find_duplicate_candidates
from wardhouse.quality.declarations import Check
from wardhouse.quality.runner import find_violations
from wardhouse.quality.subjects import Subjects

SCHEMA = "place int, day bigint"
CONSECUTIVE_KEYS = [(place, day) for place in (1, 2) for day in range(-2000, 2000)]
EDGE_CASE_KEYS = [(None, 5), (1, None), (None, None), (1, -(2**63)), (1, 2**63 - 1)]
DUPLICATE_KEYS = [(1, -1), (1, -64), (2, 63), (2, 63), *EDGE_CASE_KEYS, *EDGE_CASE_KEYS]


@pytest.mark.parametrize("added", [[], DUPLICATE_KEYS])
def test_grain_check_finds_all_duplicates_from_small_candidate_set(spark, added):
    keys = [*CONSECUTIVE_KEYS, (2, None), (None, 6), *added]
    df = spark.createDataFrame(keys, SCHEMA)
    check = Check(
        "grain", "unique_combination", model="facts", column_names=["place", "day"]
    )
    violations_df = find_violations(check, Subjects(spark).with_table("facts", df))
    assert {row[:2]: row.occurrences for row in violations_df.collect()} == {
        k: n for k, n in Counter(keys).items() if n > 1
    }
    assert "bit_or" in violations_df._jdf.queryExecution().optimizedPlan().toString()
    assert (
        find_duplicate_candidates(df, [col("place"), col("day")]).count()
        <= 3 * 64 + len(added) + 2
    )


def test_sparse_and_string_keys_are_not_scanned_twice(spark):
    df = spark.range(5000).select(
        (col("id") * 1000).alias("number"), col("id").cast("string").alias("text")
    )
    assert all(find_duplicate_candidates(df, [col(name)]) is df for name in df.columns)
