"""Parse landed CSV payloads and validate them against their source contracts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    coalesce,
    col,
    isnull,
    lit,
    posexplode,
    size,
    when,
    zeroifnull,
)

from wardhouse.landing.ingest import get_latest_files, has_content
from wardhouse.operators.columns import evaluate_once
from wardhouse.operators.parallelism import salted_join
from wardhouse.sources import csv_text
from wardhouse.staging import activity, geography

# Column rename mapping for each feed that staging supports.
FEED_RENAMES = {
    "activity": activity.STAGED_COLUMN_MAPPING,
    "countries": geography.COUNTRY_COLUMN_MAPPING,
    "population": geography.POPULATION_COLUMN_MAPPING,
    "overrides": {},
}
COMMENTED_FEED = "overrides"


def with_source_config(files: DataFrame, sources: DataFrame) -> DataFrame:
    """Inner join files to the given registry rows, adding each source's feed and contract."""
    return salted_join(files, _select_contracts(sources), "source_name", "file_id")


def get_latest_files_with_config(files: DataFrame, sources: DataFrame) -> DataFrame:
    """Like ``with_source_config``, but return only the latest file for each source."""
    return get_latest_files(files).join(_select_contracts(sources), "source_name")


def is_supported_feed() -> Column:
    """Return whether staging supports the source's feed."""
    return coalesce(col("feed").isin(*FEED_RENAMES), lit(False))


def with_headers(files: DataFrame) -> DataFrame:
    """Add each file's raw CSV headers as ``headings``."""
    return evaluate_once(
        files, headings=csv_text.headings(col("content"), _has_comments())
    )


def read_records(
    files: DataFrame, columns: Sequence[str], passthrough_columns: Sequence[str]
) -> DataFrame:
    """Parse files with ``headings`` into rows of ``passthrough_columns``, ``record_no`` and string ``columns``.

    Column positions are resolved once per file. Missing columns, short records and empty fields yield null.
    """
    positions = array(
        *(array_position("headings", name).cast("int") for name in columns)
    )
    records = files.withColumn("positions", positions).select(
        *passthrough_columns,
        "positions",
        posexplode(
            csv_text.extract_data_records(col("content"), _has_comments())
        ).alias("index", "record"),
    )
    return records.withColumn("fields", csv_text.fields(col("record"))).select(
        *passthrough_columns,
        (col("index") + 1).cast("long").alias("record_no"),
        *(
            csv_text.field_at(col("fields"), col("positions")[i]).alias(name)
            for i, name in enumerate(columns)
        ),
    )


def with_contract_validation(files: DataFrame) -> DataFrame:
    """Validate each file against its contract, adding ``headings``, ``record_count``, ``missing_columns`` and ``verdict``."""
    missing_columns = F.filter(
        "expected_columns", lambda name: ~array_contains("headings", name)
    )
    files_with_metrics = evaluate_once(
        with_headers(files),
        record_count=size(
            csv_text.extract_data_records(col("content"), _has_comments())
        ).cast("long"),
        min_rows=zeroifnull("min_rows"),
        missing=coalesce(missing_columns, array()),
    )
    validation_status = (
        when(~is_supported_feed(), "no_handler")
        .when(isnull("content") | ~has_content(), "empty")
        .when(size("missing") > 0, "missing_columns")
        .when(col("record_count") < col("min_rows"), "too_few_rows")
        .otherwise("ok")
    )
    return files_with_metrics.withColumns(
        {"missing_columns": array_join("missing", "|"), "verdict": validation_status}
    ).drop("missing")


def select_validation_results(validated: DataFrame) -> DataFrame:
    """Select the contract validation results, excluding the payloads."""
    return validated.select(
        "file_id",
        "source_name",
        "record_count",
        "min_rows",
        "missing_columns",
        "verdict",
    )


def stage_activity_files(files: DataFrame) -> DataFrame:
    """Stage each activity file as an independent feed. Requires the ``headings`` and ``sha256`` columns."""
    records = read_records(
        files,
        list(activity.STAGED_COLUMN_MAPPING),
        ["source_name", "file_id", "sha256"],
    )
    lineage_columns = ["file_id", "source_name", "sha256"]
    recognised_records = activity.filter_recognised_records(
        records.withColumnRenamed("record_no", "line_no")
    )
    return activity.score_observations(
        activity.current_figures(recognised_records, lineage_columns), ["file_id"]
    ).select(
        "source_name",
        "file_id",
        "sha256",
        col("line_no").alias("record_no"),
        *activity.OBSERVATION_KEY,
        "indicator_code",
        "metric_value",
        "is_statistical_outlier",
        "is_negative_value",
    )


def _select_contracts(sources: DataFrame) -> DataFrame:
    return sources.select("source_name", "feed", "expected_columns", "min_rows")


def _has_comments() -> Column:
    return col("feed") == COMMENTED_FEED
