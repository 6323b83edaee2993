"""Fault injection to verify that data quality checks fail on bad data.

Each defect is a lazy transformation of one stored model, so no data is copied or written.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from wardhouse.plans.star import Star
from wardhouse.quality.declarations import Check
from wardhouse.quality.runner import run_checks
from wardhouse.quality.subjects import Subjects
from wardhouse.session import map_concurrently
from wardhouse.sources.literals import create_local_dataframe


@dataclass(frozen=True)
class Defect:
    """A model with one injected defect, and the name of the check expected to detect it."""

    test_name: str
    model: str
    damaged: DataFrame


@dataclass(frozen=True)
class _TargetRow:
    """The model row to duplicate, delete or modify when injecting a defect."""

    model: str
    table: DataFrame
    is_target: Column

    def repeated(self, test_name: str) -> Defect:
        return Defect(
            test_name, self.model, self.table.union(self.table.filter(self.is_target))
        )

    def deleted(self, test_name: str) -> Defect:
        return Defect(test_name, self.model, self.table.filter(~self.is_target))

    def changed(self, test_name: str, column: str, value) -> Defect:
        updated_column = when(self.is_target, value).otherwise(col(column))
        return Defect(
            test_name, self.model, self.table.withColumn(column, updated_column)
        )


def standard_defects(star: Star) -> list[Defect]:
    """Build one defect for each failure mode that the warehouse suite should detect."""

    def make_target_row(model: str, is_target: Column) -> _TargetRow:
        return _TargetRow(model, star[model], is_target)

    valid_facts_df = star.fct_hospital_activity.filter(
        "location_key > 0 AND reported_per_million > 0 AND year(event_date) BETWEEN 2020 AND 2023"
    )
    activity_row = make_target_row(
        "fct_hospital_activity",
        _has_min_key(valid_facts_df, ["location_key", "date_key", "indicator_key"]),
    )
    population_row = make_target_row(
        "fct_population_annual",
        _has_min_key(star.fct_population_annual, ["location_key", "calendar_year"]),
    )
    location_row = make_target_row("dim_location", col("location_key") == 1)
    indicator_row = make_target_row("dim_indicator", col("indicator_key") == 1)
    date_row = make_target_row("dim_date", col("date_key") == 20210301)
    return [
        activity_row.repeated("activity_grain"),
        activity_row.changed("counts_from_zero", "reported_value", -1.0),
        activity_row.changed("activity_finds_location", "location_key", -2),
        activity_row.changed("nothing_unmatched", "location_key", -1),
        activity_row.changed(
            "rate_scales_agree", "reported_per_100k", col("reported_per_100k") * 2
        ),
        activity_row.changed("dates_in_range", "event_date", date(2099, 1, 1)),
        location_row.repeated("one_row_per_place_key"),
        location_row.changed("place_type_listed", "location_type", "Planet"),
        indicator_row.changed("stock_or_flow", "measure_semantics", "Neither"),
        date_row.deleted("calendar_has_no_holes"),
        population_row.repeated("population_grain"),
    ]


def run_drill(
    defects: Sequence[Defect], suite: Sequence[Check], subjects: Subjects
) -> DataFrame:
    """Run each defect's check before and after injection. A check missing from the suite is treated as invalid."""
    checks_by_name = {check.test_name: check for check in reversed(suite)}
    checks = [
        checks_by_name.get(defect.test_name, Check(defect.test_name, None))
        for defect in defects
    ]

    def count_failures_with_defect(test_case: tuple[Defect, Check]) -> int:
        defect, check = test_case
        return run_checks([check], subjects.with_table(defect.model, defect.damaged))[
            0
        ].failing_rows

    failures_before = [result.failing_rows for result in run_checks(checks, subjects)]
    failures_after = map_concurrently(
        subjects.spark, count_failures_with_defect, zip(defects, checks)
    )
    return create_local_dataframe(
        subjects.spark,
        [
            (defect.test_name, before, after, after > before)
            for defect, before, after in zip(defects, failures_before, failures_after)
        ],
        "test_name string, failing_before bigint, failing_after bigint, is_detected boolean",
    )


def _has_min_key(df: DataFrame, key_columns: Sequence[str]) -> Column:
    """Return a predicate matching the smallest composite key. Key columns must not contain nulls.

    Filters on the first column's minimum before sorting, since aggregating is cheaper than ranking.
    """
    min_value = df.agg(F.min(key_columns[0])).first()[0]
    min_row = (
        df.filter(col(key_columns[0]) == min_value)
        .select(*key_columns)
        .orderBy(*key_columns)
        .first()
    )
    return (
        lit(False)
        if min_row is None
        else reduce(and_, (col(name) == min_row[name] for name in key_columns))
    )
