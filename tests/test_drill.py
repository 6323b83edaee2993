"""Tests for selecting the target row for defect injection."""

from wardhouse.quality import drill
from wardhouse.sources.literals import create_local_dataframe

KEY = ["place", "day"]
SCHEMA = "place int, day int"


def test_target_selection_sorts_only_rows_with_min_leading_key(spark, monkeypatch):
    input_df = create_local_dataframe(spark, [(2, 1), (1, 9), (1, 3), (3, 0)], SCHEMA)
    sort_input_counts = []
    original_order_by = type(input_df).orderBy

    def spy_order_by(df, *sort_keys):
        sort_input_counts.append(df.count())
        return original_order_by(df, *sort_keys)

    # Spy only on DataFrames with this test's columns, as other tests' jobs may be running concurrently.
    monkeypatch.setattr(
        type(input_df),
        "orderBy",
        lambda df, *sort_keys: (
            spy_order_by if df.columns == KEY else original_order_by
        )(df, *sort_keys),
    )
    assert input_df.filter(drill._has_min_key(input_df, KEY)).collect() == [(1, 3)]
    assert sort_input_counts == [2]


def test_empty_model_has_no_target_row(spark):
    input_df = create_local_dataframe(spark, [(1, 1)], SCHEMA)
    assert input_df.filter(drill._has_min_key(input_df.limit(0), KEY)).isEmpty()
