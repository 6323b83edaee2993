"""Load and validate data quality checks declared in a table, one check per row."""

from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, when

from wardhouse.errors import ConfigurationError
from wardhouse.status import mark_failed

ERROR = "error"
WARN = "warn"

# Maps each check type to a SQL predicate that is true when a required setting is missing.
INCOMPLETE_WHEN = {
    "not_null": "column_name IS NULL",
    "unique": "column_name IS NULL",
    "unique_combination": "column_names IS NULL",
    "accepted_values": "column_name IS NULL OR accepted_values IS NULL",
    "relationships": "column_name IS NULL OR to_model IS NULL OR to_column IS NULL",
    "row_count": "min_rows IS NULL AND max_rows IS NULL",
    "expression": "expression IS NULL",
    "sql": "sql_text IS NULL",
}


@dataclass(frozen=True)
class Check:
    """A data quality check on a model. ``expression``, ``where_clause`` and ``sql_text`` are Spark SQL."""

    test_name: str | None = None
    test_type: str | None = None
    model: str | None = None
    column_name: str | None = None
    column_names: Sequence[str] | None = None
    accepted_values: Sequence[str] | None = None
    to_model: str | None = None
    to_column: str | None = None
    min_rows: int | None = None
    max_rows: int | None = None
    expression: str | None = None
    where_clause: str | None = None
    sql_text: str | None = None
    severity: str = ERROR
    requires_full_volume: bool = False
    description: str | None = None
    check_no: int | None = None
    problem: str | None = None


def validate_declarations(declarations_df: DataFrame) -> DataFrame:
    """Add ``problem`` (each declaration's first validation error, if any) and ``suite_is_valid`` columns."""
    test_type = col("test_type")
    first_check_no = F.min("check_no").over(Window.partitionBy("suite", "test_name"))
    is_incomplete = coalesce(
        *(when(test_type == name, expr(rule)) for name, rule in INCOMPLETE_WHEN.items())
    )
    validation_error = (
        when(isnull("test_name"), "missing_name")
        .when(test_type.isNull(), "missing_type")
        .when(col("check_no") > first_check_no, "duplicate_name")
        .when(isnull("model") & (test_type != "sql"), "missing_model")
        .when(~col("severity").isin(ERROR, WARN), "bad_severity")
        .when(~test_type.isin(*INCOMPLETE_WHEN), "unknown_type")
        .when(is_incomplete, "missing_setting")
    )
    return declarations_df.withColumn("problem", validation_error).withColumn(
        "suite_is_valid", count("problem").over(Window.partitionBy("suite")) == 0
    )


def load_suite(
    declarations_df: DataFrame,
    suite: str,
    full_volume: bool = True,
    strict: bool = False,
) -> list[Check]:
    """Load a suite's checks in declaration order.

    An empty suite, a malformed declaration or a SQL syntax error raises ``ConfigurationError`` in
    strict mode and otherwise marks the run as failed. If ``full_volume`` is false, checks
    whose thresholds assume the complete feeds are skipped.
    """
    rows = sorted(
        validate_declarations(declarations_df.filter(col("suite") == suite)).collect(),
        key=lambda row: row.check_no,
    )
    errors = {
        row.check_no: row.problem
        or _find_syntax_error(declarations_df.sparkSession, row)
        for row in rows
    }
    error_summary = ", ".join(
        f"check {check_no} ({error})" for check_no, error in errors.items() if error
    )
    if error_summary or not rows:
        message = (
            f"suite {suite} has malformed declarations: {error_summary}"
            if rows
            else f"suite {suite} has no checks"
        )
        if strict:
            raise ConfigurationError(message)
        mark_failed(message)
    field_names = {field.name for field in fields(Check)}
    checks = [
        Check(
            **{
                name: value
                for name, value in row.asDict().items()
                if name in field_names and value is not None
            }
        )
        for row in rows
    ]
    return [check for check in checks if full_volume or not check.requires_full_volume]


def _find_syntax_error(spark: SparkSession, declaration: Row) -> str | None:
    parser = spark._jsparkSession.sessionState().sqlParser()
    settings = declaration.asDict()
    try:
        for condition in filter(
            None, [settings.get("expression"), settings.get("where_clause")]
        ):
            parser.parseExpression(condition)
        if settings.get("sql_text"):
            parser.parseQuery(settings["sql_text"].strip().rstrip(";"))
    except ParseException:
        return "bad_sql"
    return None
