"""Forecasting, imputation, clustering and nowcasting jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, log1p, to_date

from wardhouse.analytics.occupancy import get_hospital_rates, pivot_occupancy
from wardhouse.analytics.regions import get_country_regions
from wardhouse.estimation import forecast, imputation, nowcast
from wardhouse.functions.labels import HOSPITAL_OCCUPANCY
from wardhouse.models.dimensions import UNKNOWN_KEY
from wardhouse.operators.clustering import with_clusters
from wardhouse.plans.star import Star
from wardhouse.sources.workspace import Workspace
from wardhouse.staging.activity import read_raw_activity, filter_recognised_records
from wardhouse.staging.volume import Volume


def forecast_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the hospital occupancy rate forecast against each known location's last 14 days of actuals."""
    star = Star.open(spark, data_dir)
    rates = get_hospital_rates(star.readings).join(
        star.places_by_code, "source_location_code", "left_semi"
    )
    return forecast.backtest(rates)


def estimate_missing_icu(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the ICU rate wherever a hospital rate is available, and store it separately from the facts."""
    star = Star.open(spark, data_dir)
    regions = star.places_by_code.select("source_location_code", "region")
    daily_rates = pivot_occupancy(star.readings, "reported_per_100k").join(
        regions, "source_location_code"
    )
    return (
        Workspace(spark, out_dir)
        .store("estimates")
        .replace("estimated_icu", imputation.estimate_icu(daily_rates))
    )


def cluster_pressure_profiles(
    spark: SparkSession, data_dir: str, num_clusters: int = 4
) -> DataFrame:
    """Cluster known locations into peer groups by mean and peak hospital occupancy rate."""
    peaks = Star.open(spark, data_dir).mart_peak_pressure.filter(
        col("indicator_code") == HOSPITAL_OCCUPANCY
    )
    profiles = peaks.filter(
        (col("location_key") != UNKNOWN_KEY) & isnotnull("peak_per_100k")
    ).select(
        "location_key",
        "source_location_code",
        log1p("mean_per_100k").alias("log_mean"),
        log1p("peak_per_100k").alias("log_peak"),
    )
    return with_clusters(profiles, ["log_mean", "log_peak"], num_clusters, "peer_group")


def nowcast_recent_totals(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Estimate final regional totals for the weeks up to ``as_of``, which defaults to the latest event date."""
    raw = read_raw_activity(spark, data_dir)
    records = filter_recognised_records(raw)
    cutoff = (
        as_of
        or records.filter(col("event_date") <= to_date("fetched_at"))
        .agg(F.max("event_date"))
        .first()[0]
    )
    regions = get_country_regions(Star.open(spark, data_dir).places_by_code)
    weekly_counts = nowcast.aggregate_weekly_by_place(records, cutoff, Volume.of(raw))
    return nowcast.nowcast(
        nowcast.aggregate_weekly_by_region(weekly_counts, regions, cutoff)
    )
