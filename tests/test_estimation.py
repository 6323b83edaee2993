"""Tests for the estimation jobs: held-out accuracy, data leakage and robustness to edge-case series."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests import tables
from tests.comparison import run_reference_sql
from tests.tables import ADMISSIONS, line
from wardhouse.estimation import forecast, imputation, jobs
from wardhouse.functions.labels import HOSPITAL_OCCUPANCY, ICU_OCCUPANCY
from wardhouse.operators.clustering import with_clusters
from wardhouse.sources.literals import create_local_dataframe

PLACE_DAY = ["source_location_code", "event_date"]
START = date(2021, 1, 4)


def load_reported_rates(folder, indicator_code):
    facts = run_reference_sql("fct_hospital_activity", folder).to_pandas()
    indicator_facts = facts[
        (facts.indicator_code == indicator_code) & (facts.location_key != -1)
    ]
    return indicator_facts.set_index(PLACE_DAY).reported_per_100k.dropna().sort_index()


def test_holds_out_last_14_days_of_series_with_enough_history(
    outputs, folders, dataset
):
    expected = {}
    for code, series in load_reported_rates(
        folders[dataset], HOSPITAL_OCCUPANCY
    ).groupby(level=0):
        rates = series[code]
        history = rates[rates.index < rates.index[-1] - timedelta(13)]
        if len(history) >= 28:
            baseline = history.tail(28).mean()
            expected |= {
                (code, day): pytest.approx((rate, baseline))
                for day, rate in rates.iloc[len(history) :].items()
            }
    assert {
        row[:2]: row[2:4] for row in outputs.tuples("forecast_occupancy", dataset)
    } == expected


@pytest.mark.parametrize("dataset", ["sample", "larger"])
def test_forecast_outperforms_mean_baseline(outputs, dataset):
    rows = outputs.table("forecast_occupancy", dataset).to_pandas()
    error, baseline_error = (
        (rows[name] - rows.actual_per_100k).abs().median()
        for name in ("forecast_per_100k", "baseline_per_100k")
    )
    assert error <= 0.8 * baseline_error


def test_forecasts_are_finite_and_independent_of_held_out_rates(spark):
    rate_fns = {
        "zero": lambda n: 0.0,
        "wild": lambda n: 10.0 ** (n % 7 * 40),
        "falling": lambda n: max(30.0 - n, 0),
    }
    rate_fns["vast"] = lambda n: 1.7e308 * 0.7 ** max(30 - n, 0)
    rows = [
        (code, START + timedelta(n), rate_fn(n))
        for code, rate_fn in rate_fns.items()
        for n in range(45)
    ]
    rates_df = create_local_dataframe(
        spark, rows, "source_location_code string, event_date date, rate double"
    )
    altered_df = rates_df.withColumn(
        "rate",
        when(col("event_date") > START + timedelta(30), 7.0).otherwise(col("rate")),
    )
    forecasts, altered_forecasts = (
        sorted(forecast.backtest(df).drop("actual_per_100k").collect())
        for df in (rates_df, altered_df)
    )
    assert forecasts == altered_forecasts and len(forecasts) == len(rate_fns) * 14
    assert all(0 <= row.forecast_per_100k < np.inf for row in forecasts)


def test_icu_estimates_outperform_global_ratio_baseline(outputs, folders):
    rows = (
        outputs.table("estimate_missing_icu", "larger")
        .to_pandas()
        .set_index(PLACE_DAY)
        .sort_index()
    )
    hospital_rates = load_reported_rates(folders["larger"], HOSPITAL_OCCUPANCY)
    assert rows.hospital_per_100k.equals(hospital_rates[hospital_rates > 0])
    assert rows.actual_icu_per_100k.equals(
        load_reported_rates(folders["larger"], ICU_OCCUPANCY).reindex(rows.index)
    )
    assert (rows.split == "missing").equals(rows.actual_icu_per_100k.isna())
    assert rows.estimated_icu_per_100k.between(0, np.inf, inclusive="left").all()

    train = rows[rows.split == "train"]
    test = rows[rows.split == "test"]
    assert {day.month for _, day in test.index} == {3, 6, 9, 12}
    baseline = (
        test.hospital_per_100k
        * (train.actual_icu_per_100k / train.hospital_per_100k).median()
    )
    error, baseline_error = (
        (predictions - test.actual_icu_per_100k).abs().median()
        for predictions in (test.estimated_icu_per_100k, baseline)
    )
    assert error <= 0.85 * baseline_error


def test_icu_ratios_use_location_then_region_then_global_training_rows(spark):
    march = date(2021, 3, 1)
    rows = [
        ("trained", "north", START, 10.0, 1.0),
        ("trained", "north", march, 20.0, 999.0),
        ("neighbour", "north", march, 50.0, 999.0),
        ("southern", "south", START, 10.0, 4.0),
        ("stranger", None, START, 10.0, None),
    ]
    schema = "source_location_code string, region string, event_date date, hospital double, icu double"
    estimates = {
        row[:2]: row[-1]
        for row in imputation.estimate_icu(
            create_local_dataframe(spark, rows, schema)
        ).collect()
    }
    assert [estimates[code, day] for code, _, day, *_ in rows] == pytest.approx(
        [1, 2, 5, 4, 2]
    )


def test_peer_groups_are_compact_ordered_and_deterministic(spark, outputs):
    table = outputs.table("cluster_pressure_profiles", "larger")
    rows = table.to_pandas()
    features = ["log_mean", "log_peak"]
    points = rows[features].to_numpy()
    centroids = rows.groupby("peer_group")[features].mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids.log_mean.is_monotonic_increasing
    )
    distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[rows.index, rows.peer_group - 1]
    assert (assigned_distances <= distances.min(axis=1)).all()
    assert assigned_distances.sum() <= 0.4 * ((points - points.mean(axis=0)) ** 2).sum()

    reclustered_df = with_clusters(
        spark.createDataFrame(table).repartition(5), features, 4, "again"
    )
    assert reclustered_df.where("again <> peer_group").isEmpty()


def test_nowcast_corrects_for_late_arriving_reports(spark, tmp_path):
    # One country reports immediately; the other reports half as much with a three-week lag.
    sundays = [START + timedelta(weeks=week, days=6) for week in range(60)]
    reports = [
        (str(day), share * (100 + week), ADMISSIONS, code, str(day + timedelta(delay)))
        for week, day in enumerate(sundays)
        for code, share, delay in (("XAV", 2, 0), ("XBR", 1, 21))
    ]
    folder = tables.write(
        tmp_path,
        hospital_activity=[
            line(number, *report) for number, report in enumerate(reports)
        ],
        country_codes=tables.add_line_numbers(
            (code, None, code, None, "Meridath", None, None) for code in ("XAV", "XBR")
        ),
    )
    rows = sorted(
        jobs.nowcast_recent_totals(spark, folder, as_of=sundays[-1]).collect(),
        key=lambda row: row.age_weeks,
    )
    assert [row.reported_total for row in rows[:4]] == [
        2 * 159,
        2 * 158,
        2 * 157,
        3 * 156,
    ]
    assert [row.estimated_total for row in rows] == [
        3 * (159 - age) for age in range(8)
    ]


def test_nowcast_includes_due_but_unreported_week(spark, tmp_path):
    sundays = [str(START + timedelta(weeks=week, days=6)) for week in range(40)]
    folder = tables.write(
        tmp_path,
        hospital_activity=[
            line(number, day, 70, ADMISSIONS, fetched=day)
            for number, day in enumerate(sundays)
        ],
        country_codes=tables.clean()["country_codes"],
    )
    monday = START + timedelta(weeks=40)
    latest_week = (
        jobs.nowcast_recent_totals(spark, folder, as_of=monday + timedelta(2))
        .orderBy("age_weeks")
        .first()
    )
    assert (
        latest_week.week_start,
        latest_week.reported_total,
        latest_week.estimated_total,
    ) == (monday, 0, 70)
    default_latest_week = (
        jobs.nowcast_recent_totals(spark, folder).orderBy("age_weeks").first()
    )
    assert (default_latest_week.age_weeks, default_latest_week.week_start) == (
        0,
        monday - timedelta(7),
    )


@pytest.fixture(scope="module")
def finals(folders):
    facts = run_reference_sql("fct_hospital_activity", folders["larger"]).to_pandas()
    countries = (
        run_reference_sql("dim_location", folders["larger"])
        .to_pandas()
        .dropna(subset="iso_alpha_3")
    )
    facts = facts.merge(countries[["location_key", "region"]])
    facts["week_start"] = facts.event_date.map(
        lambda day: day - timedelta(day.weekday())
    )
    facts["final"] = facts.reported_value / np.where(
        facts.indicator_code.isin([HOSPITAL_OCCUPANCY, ICU_OCCUPANCY]), 7, 1
    )
    return facts.groupby(
        ["region", "indicator_code", "week_start"], as_index=False
    ).final.sum()


def test_backtested_nowcast_intervals_cover_final_totals(spark, folders, finals):
    rows = (
        jobs.nowcast_recent_totals(spark, folders["larger"], as_of=date(2022, 6, 15))
        .toPandas()
        .merge(finals)
    )
    assert len(rows) > 100
    assert (
        rows.final.between(rows.low_total * 0.9999, rows.high_total * 1.0001).mean()
        >= 0.85
    )
    error, baseline_error = (
        ((rows[name] - rows.final).abs() / rows.final).mean()
        for name in ("estimated_total", "reported_total")
    )
    assert error <= 0.8 * baseline_error


@pytest.mark.parametrize(
    "as_of", ["2021-11-09", "2022-10-21", "2023-01-23", "2023-04-06", "2023-12-17"]
)
def test_nowcast_reduces_absolute_error_on_held_out_dates(
    spark, folders, finals, as_of
):
    estimates = jobs.nowcast_recent_totals(
        spark, folders["larger"], date.fromisoformat(as_of)
    ).toPandas()
    rows = estimates.merge(finals, how="left").fillna({"final": 0})
    assert (
        rows.final.between(rows.low_total * 0.9999, rows.high_total * 1.0001).mean()
        >= 0.85
    )
    error, baseline_error = (
        (rows[name] - rows.final).abs().sum()
        for name in ("estimated_total", "reported_total")
    )
    assert error <= 0.8 * baseline_error
