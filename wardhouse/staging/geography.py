"""Cleaning of the location reference feeds: countries, overrides and population."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from wardhouse.functions.parsing import as_year, parse_flag, parse_number
from wardhouse.functions.text import trim_to_null
from wardhouse.operators.columns import evaluate_once
from wardhouse.operators.dedupe import keep_first, keep_last

# Mappings from raw column names to staged column names.
COUNTRY_COLUMN_MAPPING = {"name": "country_name"}
POPULATION_COLUMN_MAPPING = {
    "country_code": "iso_alpha_3",
    "country_name": "location_name",
    "year": "calendar_year",
    "value": "population",
}

OVERRIDE_COLUMNS = [
    "source_code",
    "location_name",
    "location_type",
    "parent_iso_alpha_3",
    "region",
    "sub_region",
    "has_population_data",
]


def clean_countries(raw_df: DataFrame) -> DataFrame:
    """Trim the country records, drop those without an alpha-3 code and fill in missing regions."""
    columns = [
        "name",
        "alpha_2",
        "alpha_3",
        "region",
        "sub_region",
        "intermediate_region",
    ]
    trimmed_df = raw_df.select(
        "line_no",
        *(
            trim_to_null(col(name)).alias(COUNTRY_COLUMN_MAPPING.get(name, name))
            for name in columns
        )
    )
    return trimmed_df.filter(isnotnull("alpha_3")).fillna(
        "Unclassified", ["region", "sub_region"]
    )


def stage_countries(raw_df: DataFrame) -> DataFrame:
    """Clean and deduplicate countries, keeping the first record for each code."""
    return keep_first(clean_countries(raw_df), ["alpha_3"], ["line_no"])


def stage_overrides(raw_df: DataFrame) -> DataFrame:
    """Select the manual overrides and parse their flag. Invalid data is kept for the quality checks to report."""
    return raw_df.select("line_no", *OVERRIDE_COLUMNS).withColumn(
        "has_population_data", parse_flag(col("has_population_data"))
    )


def clean_estimates(raw_df: DataFrame) -> DataFrame:
    """Parse the population records and drop those without a code, year or population."""
    trimmed_df = raw_df.select(
        "line_no",
        *(
            trim_to_null(col(source)).alias(target)
            for source, target in POPULATION_COLUMN_MAPPING.items()
        )
    )
    parsed_df = evaluate_once(
        trimmed_df,
        **{name: parse_number(col(name)) for name in ("calendar_year", "population")}
    )
    typed_df = parsed_df.withColumn("calendar_year", as_year(col("calendar_year")))
    return typed_df.dropna(subset=["iso_alpha_3", "calendar_year", "population"])


def stage_estimates(raw_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Return the latest estimate per code and year, flagging codes that match no country as aggregates."""
    latest_df = keep_last(
        clean_estimates(raw_df), ["iso_alpha_3", "calendar_year"], ["line_no"]
    )
    joined_df = latest_df.join(
        countries_df.select("alpha_3"), col("iso_alpha_3") == col("alpha_3"), "left"
    )
    return joined_df.select(*latest_df.columns, isnull("alpha_3").alias("is_aggregate"))
