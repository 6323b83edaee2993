"""Test dimensions, marts and reports on a small warehouse with boundary values for every grade threshold."""

import pytest

from tests import tables
from tests.by_hand import (
    activity,
    countries,
    make_district_overrides,
    population,
    shown,
)
from tests.tables import ADMISSIONS, BEDS, ICU_BEDS
from wardhouse import catalog
from wardhouse.reports import page

SERIES_COLUMNS = "location_key indicator_key"

# Every population estimate is one million, so a count equals its derived per-million rate.
FEEDS = {
    "country_codes": countries(
        ("XBR", "Brython", "Meridath", None),
        ("XAV", "Avrelune", "Meridath", None),
        ("XCL", "Calder", None, None),
        ("XDM", "Dunmar", "Quellmar", None),
        ("XEE", "Eyre", "Unknown", None),
        ("XFF", "Fenwick", "Quellmar", None),
    ),
    "location_overrides": make_district_overrides(
        ("PUB_A", "XBR"), ("XFF", "XBR"), (None, None)
    ),
    "population_estimates": population(
        *((code, 2021, 10**6) for code in ("XAV", "XBR", "XCL", "XDM"))
    ),
    "hospital_activity": activity(
        ("XAV", ICU_BEDS, {day: (102, 100) for day in range(1, 21) if day != 10}),
        ("XBR", ICU_BEDS, {day: (110, 100) for day in (1, 2, 3, 4, 5, 6, 10)}),
        ("XCL", ICU_BEDS, {1: (101, 100), 3: (105, 100)}),
        ("XDM", ICU_BEDS, {1: (400, 500)}),
        ("XZZ", ICU_BEDS, {1: (7, 30)}),
        ("XZY", ICU_BEDS.lower(), {1: 10, 2: (1, 50)}),
        ("XAV", BEDS, {1: 40, 2: 60}),
        ("XEE", BEDS, {1: (None, 20)}),
        ("XFF", BEDS, {"2023-01-01": -1}),
        ("PUB_A", BEDS, {"2019-12-31": 5}),
        ("XAV", ADMISSIONS, {14: (10, 10), 21: (20, 20), "2021-04-07": 25}),
        ("XBR", ADMISSIONS, {day: (30, 20) for day in (1, 8, 26)}),
    ),
}


@pytest.fixture(scope="module")
def job(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("by_hand")
    catalog.jobs()["build_warehouse"](
        spark, tables.write(base_dir / "feeds", **FEEDS), str(base_dir / "built")
    )
    return lambda name: catalog.jobs()[name](spark, str(base_dir / "built"))


def test_dim_date(job):
    dates_df = job("dim_date")
    assert dates_df.count() == 365 + 366 + 365 + 1
    edge_cases_df = dates_df.filter("date_key IN (-1, 20191231, 20200229, 20210103)")
    assert shown(
        edge_cases_df,
        "date_key quarter_label iso_week_label week_start_date day_name is_weekend is_month_end",
    ) == [
        (-1, "Unknown", "Unknown", None, "Unknown", None, None),
        (20191231, "2019-Q4", "2020-W01", "2019-12-30", "Tuesday", False, True),
        (20200229, "2020-Q1", "2020-W09", "2020-02-24", "Saturday", True, True),
        (20210103, "2021-Q1", "2020-W53", "2020-12-28", "Sunday", True, False),
    ]


def test_dim_location(job):
    columns = "location_key source_location_code location_type region reports_hospital_activity"
    assert shown(job("dim_location"), columns) == [
        (-1, "UNKNOWN", "Unknown", "Unknown", False),
        (1, "PUB_A", "Sub-national", None, True),
        (2, "XAV", "Country", "Meridath", True),
        (3, "XBR", "Country", "Meridath", True),
        (4, "XCL", "Country", "Unclassified", True),
        (5, "XDM", "Country", "Quellmar", True),
        (6, "XEE", "Country", "Unknown", True),
        (7, "XFF", "Country", "Quellmar", False),
        (8, "XFF", "Sub-national", None, False),
        (9, None, "Sub-national", None, False),
    ]


def test_dim_indicator(job):
    assert shown(
        job("dim_indicator"),
        "indicator_key indicator_name default_time_aggregation source_count_label",
    ) == [
        (-1, "Unknown", "avg", None),
        (1, "Daily All hospital Occupancy", "avg", BEDS),
        (2, "Daily Intensive care Occupancy", "avg", "daily icu bed occupancy"),
        (3, "Weekly All hospital New admissions", "sum", ADMISSIONS),
    ]


def test_monthly_activity_sums_admissions_and_averages_occupancy(job):
    monthly_df = job("mart_monthly_activity").filter("location_key IN (-1, 2, 6)")
    columns = f"{SERIES_COLUMNS} year_month days_observed total_value monthly_value monthly_per_100k"
    assert shown(monthly_df, columns) == [
        (-1, 2, "2021-03", 3, None, 6, 4),
        (2, 1, "2021-03", 2, None, 50, None),
        (2, 2, "2021-03", 19, None, 102, 10),
        (2, 3, "2021-03", 2, 30, 30, 3),
        (2, 3, "2021-04", 1, 25, 25, None),
        (6, 1, "2021-03", 1, None, None, 2),
    ]


def test_peaks_use_earliest_date_for_ties_and_all_null_series(job):
    peaks_df = job("mart_peak_pressure").filter(
        "location_key IN (-1, 2, 4, 6) AND indicator_key < 3"
    )
    columns = f"{SERIES_COLUMNS} peak_value peak_value_date peak_per_100k peak_per_100k_date peak_derived_per_100k"
    assert shown(peaks_df, columns) == [
        (-1, 2, 10, "2021-03-01", 5, "2021-03-02", None),
        (2, 1, 60, "2021-03-02", None, "2021-03-01", 4),
        (2, 2, 102, "2021-03-01", 10, "2021-03-01", 10.2),
        (4, 2, 105, "2021-03-03", 10, "2021-03-01", 10.1),
        (6, 1, None, "2021-03-01", 2, "2021-03-01", None),
    ]


def test_coverage_grades_at_12_70_and_95_percent(job):
    coverage_df = job("mart_location_coverage").filter("indicator_key > 1")
    columns = "indicator_key location_key reporting_completeness_pct coverage_grade days_behind_dataset"
    assert shown(coverage_df, columns) == [
        (2, -1, 100, "Complete", 36),
        (2, 2, 95, "Complete", 18),
        (2, 3, 70, "Partial", 28),
        (2, 4, 66.67, "Sparse", 35),
        (2, 5, 100, "Complete", 37),
        (3, 2, 12, "Complete", 0),
        (3, 3, 11.54, "Sparse", 12),
    ]


def test_rate_reconciliation_at_2_5_and_10_percent(job):
    columns = f"{SERIES_COLUMNS} median_variance_pct rows_over_5pct publisher_implied_population denominator_agreement"
    assert shown(job("mart_rate_reconciliation"), columns) == [
        (2, 2, 2, 0, 1_020_000, "Aligned"),
        (2, 3, 0, 0, 1_000_000, "Aligned"),
        (3, 2, 10, 7, 1_100_000, "Vintage difference"),
        (3, 3, 50, 3, 1_500_000, "Definitional mismatch"),
        (4, 2, 3, 0, 1_030_000, "Vintage difference"),
        (5, 2, -20, 1, 800_000, "Definitional mismatch"),
    ]


def test_each_quality_rule_flags_expected_fact_rows(job):
    assert shown(
        job("failing_fact_rows").groupBy("rule", "source_location_code").count(), "*"
    ) == [
        ("count_missing", "XEE", 1),
        ("country_without_population", "XEE", 1),
        ("implausible_date", "PUB_A", 1),
        ("place_without_region", "PUB_A", 1),
        ("place_without_region", "XEE", 1),
        ("rate_off", "XBR", 10),
        ("rate_off", "XDM", 1),
        ("unknown_member", "XZY", 2),
        ("unknown_member", "XZZ", 1),
    ]


def test_headline(job):
    assert shown(job("report_headline"), "*") == [
        ("XAV", "Avrelune", "Meridath", 42, 7, 3, "2019-12-31", "2021-04-07"),
        ("XZZ", "XZZ", None, 42, 7, 3, "2019-12-31", "2021-04-07"),
    ]


def test_focus_series_and_peaks(job):
    assert shown(job("report_focus_series"), "*") == [
        ("daily_all_hospital_occupancy", 1, "2021-03", None, None, 50, 2, 0),
        ("daily_intensive_care_occupancy", 1, "2021-03", 10, 10, 102, 19, 10),
    ]
    assert shown(
        job("report_focus_peaks"), "days_observed peak_value peak_per_100k"
    ) == [(2, 60, None), (3, 25, 2), (19, 102, 10)]


def test_ranking_breaks_ties_by_code_and_includes_focus_location_at_any_rank(job):
    columns = "peak_rank source_location_code ranked_total is_focus"
    assert shown(job("report_peak_ranking"), columns) == [
        (1, "XDM", 5, False),
        (2, "XAV", 5, True),
        (3, "XBR", 5, False),
        (4, "XCL", 5, False),
        (5, "UNKNOWN", 5, False),
    ]
    icu_peaks_df = page.icu_peaks_with_rates(job("mart_peak_pressure"))
    assert shown(page.peak_ranking(icu_peaks_df, "XCL", 1), columns) == [
        (1, "XDM", 5, False),
        (4, "XCL", 5, True),
    ]
    assert shown(page.peak_ranking(icu_peaks_df, "XEE", 1), columns) == [
        (1, "XDM", 5, False)
    ]


def test_variance_band_upper_bounds_are_inclusive(job):
    assert shown(job("report_variance_bands"), "*") == [
        (1, "Within 1%", 3, 8.82),
        (2, "1% to 5%", 20, 58.82),
        (3, "5% to 10%", 7, 20.59),
        (4, "Over 10%", 4, 11.76),
    ]


def test_denominator_gaps(job):
    assert shown(job("report_denominator_gaps"), "*") == [
        (1, "Brython", "Definitional mismatch", 1_500_000, 10**6, 50, 3),
        (2, "Dunmar", "Definitional mismatch", 800_000, 10**6, -20, 1),
        (3, "Brython", "Vintage difference", 1_100_000, 10**6, 10, 7),
        (4, "Calder", "Vintage difference", 1_030_000, 10**6, 3, 2),
    ]


def test_selectors(job):
    selectors_df = job("explorer_selectors")
    assert shown(
        selectors_df.filter("kind = 'measure'"), "position member_key aggregation"
    ) == [(1, 1, "avg"), (2, 2, "avg"), (3, 3, "sum")]
    location_names = [
        "Avrelune",
        "Brython",
        "Calder",
        "District",
        "Dunmar",
        "Eyre",
        "Unknown",
    ]
    assert shown(selectors_df.filter("kind = 'place'"), "position label") == list(
        enumerate(location_names, 1)
    )


def test_monthly_trend(job):
    assert shown(
        job("explorer_monthly_trend"),
        "scale source_location_code month_start_date trend_value",
    ) == [
        ("absolute", "XAV", "2021-03-01", 30),
        ("absolute", "XAV", "2021-04-01", 25),
        ("absolute", "XBR", "2021-03-01", 90),
        ("per_100k", "XAV", "2021-03-01", 3),
        ("per_100k", "XAV", "2021-04-01", None),
        ("per_100k", "XBR", "2021-03-01", 6),
    ]


def test_selected_location_with_null_rate_ranks_last(job):
    assert shown(
        job("explorer_peaks"),
        "position source_location_code is_selected peak_per_100k peak_value",
    ) == [(1, "XEE", False, 2, None), (2, "XAV", True, None, 60)]


def test_rate_exceptions_do_not_flag_known_mismatches_as_new(job):
    assert shown(
        job("explorer_rate_exceptions"),
        "position location_name median_variance_pct is_new_mismatch",
    ) == [
        (1, "Brython", 50, True),
        (2, "Dunmar", -20, False),
        (3, "Brython", 10, False),
        (4, "Calder", 3, False),
    ]


def test_coverage_table(job):
    assert shown(job("explorer_coverage"), "position location_name days_reported") == [
        (1, "Unknown", 2),
        (2, "Dunmar", 1),
        (3, "Avrelune", 19),
        (4, "Brython", 7),
        (5, "Calder", 2),
    ]
