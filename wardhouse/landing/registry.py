"""Validation of the source registry before ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    isnull,
    lit,
    when,
    zeroifnull,
)

from wardhouse.landing.payloads import is_supported_feed


def audit(registry: DataFrame) -> DataFrame:
    """Return each source's first validation error (``problem``), if any, and its settings with defaults applied."""
    url = coalesce("url", lit(""))
    validation_error = (
        when(isnull("format"), "missing_format")
        .when(isnull("landing_file"), "missing_landing_file")
        .when(col("enabled") & (url == ""), "enabled_without_url")
    )
    return registry.select(
        "source_name",
        "enabled",
        validation_error.alias("problem"),
        registry.agg(count(validation_error) == 0).scalar().alias("registry_is_valid"),
        is_supported_feed().alias("has_handler"),
        url.startswith("file://").alias("is_local"),
        coalesce("publisher", lit("unknown")).alias("publisher"),
        zeroifnull("min_rows").alias("min_rows"),
        zeroifnull(array_size(array_compact("expected_columns"))).alias(
            "expected_column_count"
        ),
    )
