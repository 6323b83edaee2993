"""Tests that single-pass deduplication and outlier flagging match the aggregation and window implementation."""

import random
from datetime import date, timedelta

from tests.comparison import assert_same_table
from wardhouse.operators.dedupe import keep_last
from wardhouse.operators.outliers import score_outliers
from wardhouse.operators.series import OUTLIER_FLAG, deduplicate_and_flag_outliers
from wardhouse.sources.literals import create_local_dataframe


def test_deduplicate_and_flag_outliers_matches_aggregation_and_windows(session_with):
    spark = session_with({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    choice = random.Random(1).choice
    values = {
        "spiky": [1.0, 2.0, 2.5, 3.0, 900.0],
        "flat": [5.0] * 9 + [80.0],
        None: [1e308, -1e308, 0.0],
        "": [1.0],
    }
    days = [date(1969, 12, 20) + timedelta(n) for n in range(25)]
    rows = [
        (
            place,
            choice([0, 1, None]),
            choice(days),
            n * 37 % 601 - 300 if n % 9 else None,
            choice(values[place]),
            str(n),
            2,
        )
        for n, place in enumerate(list(values) * 150)
    ]
    df = create_local_dataframe(
        spark,
        rows,
        "place string, kind int, day date, no bigint, v double, name string, sent bigint",
    )
    series_keys = ["place", "kind"]
    actual_df = deduplicate_and_flag_outliers(
        df.repartition(9, "place"), series_keys, "day", "no", "v", "sent"
    )
    expected_df = score_outliers(
        keep_last(df, [*series_keys, "day"], ["no"], "sent"), series_keys, "v"
    )
    actual_table = actual_df.toArrow()
    assert any(actual_table[OUTLIER_FLAG].to_pylist())
    assert_same_table(actual_table, expected_df.select(*actual_df.columns).toArrow())
