"""Yearly returns fact: hospital stays by financial year and peer group, on the conformed location dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    replace,
    substring,
    when,
)

from wardhouse.functions.labels import WEEKLY_ADMISSIONS
from wardhouse.functions.periods import financial_year
from wardhouse.functions.text import normalize_headers, trim_to_null
from wardhouse.landing.payloads import read_records, with_headers
from wardhouse.models.dimensions import UNKNOWN_KEY, build_location_key_lookup
from wardhouse.operators.columns import evaluate_once
from wardhouse.operators.dedupe import keep_last
from wardhouse.operators.parallelism import join_skewed_aggregate

_LOCATION_YEAR_KEY = ["source_location_code", "fy_start_year"]
_GRAIN = [*_LOCATION_YEAR_KEY, "peer_group"]


def build_returns_facts(files: DataFrame, locations: DataFrame) -> DataFrame:
    """Build one row per location, year and peer group.

    Footnote rows lack these keys and are dropped. Suppressed stay counts become null.
    """
    columns = ["area_territory", "financial_year", "peer_group", "stays_no"]
    normalized = evaluate_once(
        with_headers(files), headings=normalize_headers(col("headings"))
    )
    records = read_records(normalized, columns, ["file_id"])
    trimmed = evaluate_once(
        records, **{name: trim_to_null(col(name)) for name in columns}
    )
    year_text = col("financial_year")
    stays_text = replace("stays_no", lit(","))
    typed = trimmed.select(
        "file_id",
        "record_no",
        col("area_territory").alias("source_location_code"),
        when(
            year_text.rlike(r"\A\d{4}[-–]\d\d\z"),
            substring(year_text, 1, 4).try_cast("int"),
        ).alias("fy_start_year"),
        "peer_group",
        when(stays_text.rlike(r"\A\d{1,12}\z"), stays_text.try_cast("bigint")).alias(
            "stays"
        ),
    )
    latest = keep_last(typed.dropna(subset=_GRAIN), _GRAIN, ["file_id", "record_no"])
    return join_skewed_aggregate(
        latest, build_location_key_lookup(locations), "source_location_code"
    ).fillna(UNKNOWN_KEY, ["location_key"])


def compare_returns_to_admissions(returns: DataFrame, readings: DataFrame) -> DataFrame:
    """Compare stays with weekly admissions per location and financial year, aggregating each fact before the join."""
    stays = returns.groupBy(*_LOCATION_YEAR_KEY, "location_key").agg(
        count("*").alias("peer_groups"),
        count_if(isnull("stays")).alias("withheld_groups"),
        F.sum("stays").alias("stays"),
    )
    admissions = (
        readings.filter(col("indicator_code") == WEEKLY_ADMISSIONS)
        .groupBy(
            "source_location_code",
            financial_year(col("event_date")).alias("fy_start_year"),
        )
        .agg(F.sum("reported_value").alias("weekly_admissions"))
    )
    return stays.join(admissions, _LOCATION_YEAR_KEY, "left").select(
        "source_location_code",
        "location_key",
        "fy_start_year",
        "peer_groups",
        "withheld_groups",
        "stays",
        "weekly_admissions",
    )
