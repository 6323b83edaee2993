"""Tests that approximate jobs stay within their stated error bounds."""

import math

from pyspark.sql.functions import col

from tests.comparison import run_reference_sql
from wardhouse.analytics.sketches import PERCENTILES, estimate_feed_cardinality


def is_near_quantile(estimate, values, quantile, rank_tolerance):
    sorted_values = sorted(values)
    min_rank = max(math.floor((quantile - rank_tolerance) * len(sorted_values)), 1)
    max_rank = min(
        math.ceil((quantile + rank_tolerance) * len(sorted_values)) + 1,
        len(sorted_values),
    )
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approximate_medians(outputs, folders, dataset):
    facts = (
        run_reference_sql("fct_hospital_activity", folders[dataset])
        .to_pandas()
        .dropna(subset="rate_variance_pct")
    )
    facts_by_location = facts.groupby("location_key")
    rows = outputs.rows("approx_reconciliation", dataset)
    assert len(rows) == facts_by_location.ngroups
    for row in rows:
        location_facts = facts_by_location.get_group(row["location_key"])
        implied_populations = location_facts.reported_value / (
            location_facts.reported_per_million / 1e6
        )
        assert row["rows_compared"] == len(location_facts)
        assert is_near_quantile(
            row["median_variance_pct"], location_facts.rate_variance_pct, 0.5, 0.01
        )
        assert is_near_quantile(
            row["implied_population"], implied_populations, 0.5, 0.01
        )
        assert (row["denominator_agreement"] == "Aligned") == (
            abs(row["median_variance_pct"]) <= 2
        )


def test_approximate_percentiles(outputs, folders, dataset):
    facts = (
        run_reference_sql("fct_hospital_activity", folders[dataset])
        .to_pandas()
        .dropna(subset="reported_per_100k")
    )
    regions = (
        run_reference_sql("dim_location", folders[dataset])
        .to_pandas()
        .set_index("location_key")
        .region.fillna("Unknown")
    )
    years = facts.event_date.map(lambda day: day.year)
    groups = facts.reported_per_100k.groupby(
        [facts.indicator_code, facts.location_key.map(regions), years]
    )
    rows = outputs.rows("approx_rate_percentiles", dataset)
    assert len(rows) == groups.ngroups
    for row in rows:
        rates = groups.get_group(
            (row["indicator_code"], row["region"], row["calendar_year"])
        )
        assert (row["fact_rows"], row["max_per_100k"]) == (len(rates), rates.max())
        assert all(
            is_near_quantile(row[name], rates, quantile, 0.005)
            for name, quantile in PERCENTILES.items()
        )


def test_small_cardinalities_are_exact(outputs, folders, dataset):
    lines = (
        run_reference_sql("typed_activity_lines", folders[dataset])
        .to_pandas()
        .query("is_usable")
    )
    key_columns = ["source_location_code", "event_date", "source_indicator_label"]
    expected = [
        (
            period,
            len(group),
            group.source_location_code.nunique(),
            len(group.drop_duplicates(key_columns)),
        )
        for period_format in ("%Y-%m", "%Y", "all")
        for period, group in lines.groupby(lines.fetched_at.dt.strftime(period_format))
    ]
    assert sorted(outputs.tuples("approx_feed_cardinality", dataset)) == sorted(
        expected
    )


def test_large_cardinalities_are_within_tolerance_and_ignore_duplicates(spark):
    lines_df = spark.range(300_000).selectExpr(
        "string(id DIV 3) AS source_location_code",
        "DATE '2021-01-01' AS event_date",
        "string(id) AS source_indicator_label",
        "make_timestamp_ntz(2021, int(1 + id DIV 200000), 1, 0, 0, 0) AS fetched_at",
    )
    estimates = sorted(estimate_feed_cardinality(lines_df).drop("line_count").collect())
    duplicated_df = lines_df.union(
        lines_df.where(col("source_location_code") < "5")
    ).repartition(5)
    assert (
        sorted(estimate_feed_cardinality(duplicated_df).drop("line_count").collect())
        == estimates
    )
    assert math.isclose(estimates[-1].places, 100_000, rel_tol=0.03)
    assert math.isclose(estimates[-1].figures, 300_000, rel_tol=0.03)
