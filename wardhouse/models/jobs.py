"""Jobs that each return one model. ``data_dir`` contains either the raw feeds or a built workspace."""

from pyspark.sql import DataFrame, SparkSession

from wardhouse.landing.payloads import get_latest_files_with_config
from wardhouse.models import returns
from wardhouse.plans.build import write_model
from wardhouse.plans.star import Star
from wardhouse.sources.tables import read_table
from wardhouse.sources.workspace import Workspace


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension, covering every day of the years the activity spans."""
    return Star.open(spark, data_dir).dim_date


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all countries and manual location overrides, flagged by whether they report activity."""
    return Star.open(spark, data_dir).dim_location


def dim_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported indicators, flagged by whether they are additive over time."""
    return Star.open(spark, data_dir).dim_indicator


def fct_population_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population of each country for every year that has an estimate."""
    return Star.open(spark, data_dir).fct_population_annual


def fct_hospital_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the main fact table: count, published rate and derived rate per location, date and indicator."""
    star = Star.open(spark, data_dir)
    draft = Workspace(spark, out_dir).store("facts").draft()
    activity_facts = write_model(draft, star, "fct_hospital_activity")
    draft.publish()
    return activity_facts


def mart_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity by location, indicator and month, summing flow measures and averaging stock measures."""
    return Star.open(spark, data_dir).mart_monthly_activity


def mart_peak_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak day for each location and indicator."""
    return Star.open(spark, data_dir).mart_peak_pressure


def mart_location_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reporting completeness and freshness for each location and indicator."""
    return Star.open(spark, data_dir).mart_location_coverage


def mart_rate_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each publisher's rate denominator with the warehouse's reference population."""
    return Star.open(spark, data_dir).mart_rate_reconciliation


def add_yearly_returns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the landed yearly returns as a second fact table and compare their stays with weekly admissions."""
    star = Star.open(spark, data_dir)
    sources = read_table(spark, data_dir, "source_registry").filter(
        "enabled AND feed = 'returns'"
    )
    files = get_latest_files_with_config(
        read_table(spark, data_dir, "landing_files"), sources
    )
    store = Workspace(spark, out_dir).store("facts")
    returns_facts = store.replace(
        "fct_yearly_returns", returns.build_returns_facts(files, star.places)
    )
    return returns.compare_returns_to_admissions(returns_facts, star.readings)
