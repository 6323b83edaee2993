"""Tests that compare each exact analytics job with hand-calculated results on small inputs."""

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
from wardhouse.analytics import jobs

GEOGRAPHY = {
    "country_codes": countries(
        ("XAV", "Avrelune", "Meridath", "Inner"),
        ("XBR", "Brython", "Meridath", "Outer"),
        ("XCL", "Calder", "Quellmar", "Deep"),
    ),
    "location_overrides": make_district_overrides(
        ("NORTH", "XAV"),
        ("SOUTH", "XAV"),
        ("TOWN", "NORTH"),
        ("LOST", "GONE"),
        ("RING", "RING"),
        ("INTO", "RING"),
    ),
    "population_estimates": population(
        ("XAV", 2021, 10**6),
        ("XBR", 2021, 3 * 10**6),
        ("XCL", 2018, 500_000),
        ("XCL", 2022, 9),
        ("WLD", 2021, 10**9),
    ),
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, *series: job(
        spark, tables.write(tmp_path, hospital_activity=activity(*series), **GEOGRAPHY)
    )


def test_period_rollups(run):
    rollups_df = run(
        jobs.period_rollups,
        ("XAV", BEDS, {"2021-06-30": 10, "2021-07-01": 20}),
        ("XZZ", ADMISSIONS, {"2021-01-03": 1}),
        ("XZY", ADMISSIONS, {"2021-01-03": 2}),
    )
    assert shown(
        rollups_df.filter("location_key > 0"),
        "period_label period_start days_observed period_value",
    ) == [
        ("2020-21", "2020-07-01", 1, 10),
        ("2021-22", "2021-07-01", 1, 20),
        ("2021-Q2", "2021-04-01", 1, 10),
        ("2021-Q3", "2021-07-01", 1, 20),
        ("2021-W26", "2021-06-28", 2, 15),
    ]
    assert shown(
        rollups_df.filter("location_key = -1"), "period_label period_value"
    ) == [("2020-21", 3), ("2020-W53", 3), ("2021-Q1", 3)]


def test_reporting_gaps(run):
    gaps_df = run(
        jobs.reporting_gaps,
        ("XAV", BEDS, {1: 1, 2: 2, 4: (None, 9)}),
        ("XZZ", ADMISSIONS, {1: 1, 8: 2, 16: 3, 30: 4}),
    )
    assert shown(
        gaps_df,
        "cadence_days last_report_date gap_days missed_reports value_before value_after",
    ) == [
        (1, "2021-03-02", 2, 1, 2, None),
        (7, "2021-03-08", 8, 1, 2, 3),
        (7, "2021-03-16", 14, 1, 3, 4),
    ]


def test_filled_daily_trend(run):
    trend = shown(run(jobs.filled_daily_trend, ("XAV", BEDS, {1: 10, 9: 40})), "*")
    assert [row[3:] for row in trend] == [
        *((days, 10, 10, None) for days in range(7)),
        (7, None, 10, 1),
        (0, 40, 15, 1.5),
    ]


def test_pressure_episodes(run):
    baseline = {day: 10 for day in range(40, 50)}
    episodes_df = run(
        jobs.pressure_episodes,
        ("XAV", BEDS, {1: 15, 2: 20, 3: 35, 10: 35, 18: 50, 19: 50} | baseline),
    )
    assert [row[2:] for row in shown(episodes_df, "*")] == [
        ("2021-03-02", "2021-03-10", 3, 15, 35, "2021-03-03", 30)
    ]


def test_weekday_reporting_profile(run):
    profile_df = run(
        jobs.weekday_reporting_profile,
        ("XAV", BEDS, {5: 4, 7: (None, 1), 8: 6}),
        ("XAV", ADMISSIONS, {7: 1}),
    )
    assert [row[2:] for row in shown(profile_df, "*")] == [
        (1, False, 1, 1, 100, 6),
        *((day, False, 0, 0, None, None) for day in (2, 3, 4)),
        (5, False, 1, 1, 100, 4),
        (6, True, 1, 0, 0, None),
        (7, True, 1, 1, 100, None),
    ]


def test_region_monthly_activity(run):
    reports = {
        "XAV": (10, 10),
        "XBR": (150, 50),
        "XCL": (7, 900),
        "NORTH": (5, 5),
        "XZZ": (5, 5),
    }
    regions_df = run(
        jobs.region_monthly_activity,
        *((code, BEDS, {1: report}) for code, report in reports.items()),
    )
    assert shown(
        regions_df,
        "region sub_region geo_level countries total_value covered_population weighted_per_100k",
    ) == [
        ("All", "All", "world", 3, 167, 4 * 10**6, 4),
        ("Meridath", "All", "region", 2, 160, 4 * 10**6, 4),
        ("Meridath", "Inner", "sub_region", 1, 10, 10**6, 1),
        ("Meridath", "Outer", "sub_region", 1, 150, 3 * 10**6, 5),
        ("Quellmar", "All", "region", 1, 7, None, None),
        ("Quellmar", "Deep", "sub_region", 1, 7, None, None),
    ]


def test_population_by_region(run):
    assert shown(
        run(jobs.population_by_region, ("XAV", BEDS, {1: 1}), ("XCL", BEDS, {1: 1})),
        "*",
    ) == [
        ("Meridath", 2021, 2, 4 * 10**6, 1, 10**6, 25),
        ("Quellmar", 2018, 1, 500_000, 0, 0, 0),
        ("Quellmar", 2022, 1, 9, 0, 0, 0),
    ]


def test_subnational_reconciliation(run):
    reports = {
        "XAV": {1: 10, 2: 0},
        "NORTH": {1: 4, 2: 1, 3: 2},
        "SOUTH": {1: 6},
        "TOWN": {1: 5},
    }
    reconciliation_df = run(
        jobs.subnational_reconciliation,
        *((code, BEDS, daily_values) for code, daily_values in reports.items()),
    )
    assert shown(reconciliation_df.drop("indicator_code"), "*") == [
        ("NORTH", "2021-03-01", 1, 5, 4, 125, "exceeds_parent"),
        ("XAV", "2021-03-01", 2, 10, 10, 100, "within_parent"),
        ("XAV", "2021-03-02", 1, 1, 0, None, "exceeds_parent"),
        ("XAV", "2021-03-03", 1, 2, None, None, "no_parent_value"),
    ]


def test_location_roots(run):
    assert shown(run(jobs.location_roots), "source_code status root_code depth") == [
        ("INTO", "cycle", None, None),
        ("LOST", "dangling", None, None),
        ("NORTH", "resolved", "XAV", 1),
        ("RING", "cycle", None, None),
        ("SOUTH", "resolved", "XAV", 1),
        ("TOWN", "resolved", "XAV", 2),
    ]


def test_rates_with_latest_population(run):
    series = [
        ("XCL", BEDS, {1: (55, 100)}),
        ("XAV", BEDS, {1: (1, 1), "2020-05-01": (1, 1)}),
        ("NORTH", BEDS, {1: (1, 1)}),
    ]
    assert shown(
        run(jobs.rates_with_latest_population, *series).drop("indicator_code"), "*"
    ) == [
        ("XAV", "2020-05-01", None, None, None, None, None),
        ("XCL", "2021-03-01", 2018, 500_000, 3, 110, 10),
    ]


def test_denominator_rebases(run):
    counts = {
        "2021-01-01": 100,
        "2021-02-01": 102,
        "2021-05-01": 50,
        "2021-05-02": 52,
        "2021-06-01": 0,
    }
    rebases_df = run(
        jobs.denominator_rebases,
        ("XZZ", BEDS, {day: (count, 10**6) for day, count in counts.items()}),
    )
    assert shown(rebases_df, "*") == [("XZZ", "2021-05", "2021-02", 51, 102, -50, 2)]


def test_icu_share_monthly(run):
    series = [
        ("XAV", BEDS, {1: 95, 2: 5, 3: 70}),
        ("XAV", ICU_BEDS, {1: 14, 2: 6}),
        ("XBR", BEDS, {1: 0}),
        ("XBR", ICU_BEDS, {1: 0}),
    ]
    assert shown(run(jobs.icu_share_monthly, *series), "*") == [
        ("XAV", "2021-03", 2, 10, 50, 20, 1),
        ("XBR", "2021-03", 1, 0, 0, None, 0),
    ]


def test_icu_lag_correlation(run):
    hospital_beds = {day: 100 + 4 * (day % 7) for day in range(1, 31)}
    lagged_icu_beds = {day + 3: beds / 4 for day, beds in hospital_beds.items()}
    series = [
        ("XAV", BEDS, hospital_beds),
        ("XAV", ICU_BEDS, lagged_icu_beds),
        ("XBR", BEDS, hospital_beds),
        ("XBR", ICU_BEDS, dict.fromkeys(hospital_beds, 5)),
    ]
    assert shown(run(jobs.icu_lag_correlation, *series), "*") == [
        ("XAV", 3, 30, 1, 0.25)
    ]


def test_places_like_focus(run):
    rates = {
        "XAV": [100] * 31,
        "XBR": [80, 120] * 15,
        "XCL": [100] * 29,
        "NORTH": [120] * 31,
        "XZZ": [100] * 31,
    }
    series = (
        (code, BEDS, {day: (None, rate) for day, rate in enumerate(daily_rates, 1)})
        for code, daily_rates in rates.items()
    )
    columns = "position source_location_code common_days mean_abs_gap mean_per_100k"
    assert shown(run(jobs.places_like_focus, *series), columns) == [
        (1, "NORTH", 31, 2, 12),
        (2, "XBR", 30, 2, 10),
    ]
