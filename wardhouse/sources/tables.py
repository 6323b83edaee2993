"""Input table readers and required column validation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from wardhouse.errors import ContractError, MissingTableError
from wardhouse.sources.folder import Folder
from wardhouse.sources.published_csv import read_published_csv

# Required columns of each input table. Extra columns are allowed.
EXPECTED_COLUMNS = {
    "hospital_activity": [
        "line_no",
        "entity",
        "iso_code",
        "date",
        "indicator",
        "value",
    ],
    "republished_activity": [
        "line_no",
        "entity",
        "iso_code",
        "date",
        "indicator",
        "value",
    ],
    "country_codes": [
        "line_no",
        "name",
        "alpha_2",
        "alpha_3",
        "country_code",
        "region",
        "sub_region",
        "intermediate_region",
    ],
    "location_overrides": [
        "line_no",
        "source_code",
        "location_name",
        "location_type",
        "parent_iso_alpha_3",
        "region",
        "sub_region",
        "has_population_data",
    ],
    "population_estimates": [
        "line_no",
        "country_name",
        "country_code",
        "year",
        "value",
    ],
    "source_registry": [
        "source_name",
        "feed",
        "url",
        "enabled",
        "expected_columns",
        "min_rows",
    ],
    "landing_files": [
        "file_id",
        "run_id",
        "source_name",
        "fetched_at",
        "landing_path",
        "content",
    ],
    "ingestion_manifest": ["line_no", "line"],
    "feed_contracts": ["feed", "expected_columns", "min_rows"],
    "quality_checks": ["check_no", "suite", "test_name", "test_type"],
    "quality_history": [
        "result_no",
        "run_id",
        "executed_at",
        "test_name",
        "model",
        "test_type",
        "severity",
        "status",
        "failing_rows",
        "duration_seconds",
    ],
    "model_docs": ["doc_no", "model", "column_name", "layer", "description"],
}

# Full schemas of the manually maintained tables. Each may be supplied as a JSON array of objects.
MANUAL_TABLE_SCHEMAS = {
    "quality_checks": (
        "check_no bigint, suite string, test_name string, model string, test_type string, column_name string, "
        "column_names array<string>, accepted_values array<string>, to_model string, to_column string, "
        "min_rows bigint, max_rows bigint, expression string, where_clause string, sql_text string, "
        "severity string, requires_full_volume boolean, description string"
    ),
    "source_registry": (
        "source_name string, feed string, url string, enabled boolean, expected_columns array<string>, "
        "min_rows bigint, publisher string, format string, landing_file string"
    ),
    "feed_contracts": "feed string, expected_columns array<string>, min_rows bigint",
    "model_docs": "doc_no bigint, model string, column_name string, layer string, description string",
}


def table_names(spark: SparkSession, data_dir: str) -> list[str]:
    """List the names of the tables in ``data_dir``."""
    return [
        name.rsplit(".", 1)[0]
        for name in Folder(spark, data_dir).names("*.{parquet,csv,json}")
    ]


def fingerprint_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> str:
    """Hash the tables' file metadata to detect added, removed or rewritten files. File contents are not read."""
    folder = Folder(spark, data_dir)
    paths = [
        folder.path(filename)
        for filename in folder.names(f"{{{','.join(names)}}}.{{parquet,csv}}")
    ]
    if not paths:
        return "none"
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return str(
        files_df.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )


def open_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, a publisher's ``<name>.csv`` or a manual ``<name>.json``, as a file or a folder."""
    folder = Folder(spark, data_dir)
    if folder.exists(f"{name}.parquet"):
        return spark.read.parquet(folder.path(f"{name}.parquet"))
    if folder.exists(f"{name}.csv"):
        return read_published_csv(
            spark, folder.path(f"{name}.csv"), has_comments=name == "location_overrides"
        )
    if name in MANUAL_TABLE_SCHEMAS and folder.exists(f"{name}.json"):
        return spark.read.json(
            folder.path(f"{name}.json"),
            MANUAL_TABLE_SCHEMAS[name],
            multiLine=True,
            mode="FAILFAST",
        )
    raise MissingTableError(f"{data_dir} has no table {name}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and validate that it has the required columns."""
    return require_columns(
        open_table(spark, data_dir, name), name, EXPECTED_COLUMNS[name]
    )


def require_columns(
    df: DataFrame, name: str, expected_columns: Iterable[str]
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ContractError`` listing its missing columns."""
    missing = [column for column in expected_columns if column not in df.columns]
    if missing:
        raise ContractError(f"{name} lacks the expected columns: {', '.join(missing)}")
    return df
