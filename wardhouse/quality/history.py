"""Record data quality check results and report on their history."""

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, min_by, struct

from wardhouse.operators.numbering import with_row_number
from wardhouse.operators.sequences import OrderedGroups
from wardhouse.quality.declarations import ERROR, WARN
from wardhouse.quality.runner import Result
from wardhouse.sources.folder import Folder
from wardhouse.sources.literals import create_local_dataframe
from wardhouse.sources.workspace import Workspace

HISTORY_TABLE = "quality_history"

_SCHEMA = (
    "result_no bigint, run_id string, executed_at string, test_name string, model string, test_type string, "
    "severity string, status string, failing_rows bigint, duration_seconds double, description string, message string"
)


def record_results(workspace: Workspace, results: Sequence[Result]) -> None:
    """Append the results to the workspace's history table as a single run, creating the table if needed."""
    spark = workspace.spark
    history_dir = Folder(spark, workspace.path(f"{HISTORY_TABLE}.parquet"))
    last_result_no = 0
    if history_dir.count("part-*"):
        last_result_no = (
            spark.read.schema(_SCHEMA)
            .parquet(history_dir.root)
            .agg(F.max("result_no"))
            .first()[0]
            or 0
        )
    run_metadata = (
        str(uuid.uuid4()),
        datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%S+00:00"),
    )
    rows = [
        (
            result_no,
            *run_metadata,
            r.check.test_name,
            r.model,
            r.check.test_type,
            r.check.severity,
        )
        + (r.status, r.failing_rows, r.seconds, r.check.description, r.message)
        for result_no, r in enumerate(results, last_result_no + 1)
    ]
    create_local_dataframe(spark, rows, _SCHEMA).coalesce(1).write.mode(
        "append"
    ).parquet(history_dir.root)


def latest_run(history_df: DataFrame) -> DataFrame:
    """Return the latest run's results, ranked failures first, with passed and total check counts on every row."""
    latest_run_id = history_df.agg(
        max_by("run_id", struct("executed_at", "result_no"))
    ).scalar()
    results_df = _deduplicate_results(
        history_df.filter(col("run_id") == latest_run_id),
        [
            "run_id",
            "test_name",
            "model",
            "test_type",
            "severity",
            "status",
            "failing_rows",
        ],
    )
    has_passed = col("status") == "pass"
    ranked_df = with_row_number(
        results_df, [has_passed, "test_name", "result_no"], "position"
    )
    totals_df = ranked_df.agg(
        struct(
            count_if(has_passed).alias("checks_passed"),
            count("*").alias("checks_total"),
        )
    )
    return ranked_df.withColumn("score", totals_df.scalar()).select(
        col("position").cast("int"), *results_df.columns, "score.*"
    )


def run_summaries(history_df: DataFrame) -> DataFrame:
    """Summarize each run with its result counts, exit code, total duration and slowest check."""
    has_failed = col("status") != "pass"
    blocking_count = count_if(has_failed & (col("severity") == ERROR))
    results_df = _deduplicate_results(
        history_df,
        [
            "run_id",
            "executed_at",
            "test_name",
            "severity",
            "status",
            "duration_seconds",
        ],
    )
    return results_df.groupBy("run_id").agg(
        F.min("executed_at").alias("started_at"),
        count("*").alias("total"),
        count_if(~has_failed).alias("passed"),
        count_if(has_failed).alias("failed"),
        count_if(has_failed & (col("severity") == WARN)).alias("warnings"),
        blocking_count.alias("blocking"),
        (blocking_count > 0).cast("int").alias("exit_code"),
        F.sum("duration_seconds").alias("total_seconds"),
        min_by("test_name", struct(-col("duration_seconds"), "result_no")).alias(
            "slowest_test"
        ),
    )


def failure_streaks(history_df: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive failures of a check, with its recovery time, if any."""
    results_df = _deduplicate_results(
        history_df, ["executed_at", "test_name", "status", "failing_rows"]
    )
    order_columns = ["executed_at", "result_no"]
    flagged_df = results_df.withColumn("has_failed", col("status") != "pass")
    streaks_df = OrderedGroups(flagged_df, ["test_name"], order_columns).with_runs(
        "has_failed", "executed_at"
    )
    return (
        streaks_df.filter("has_failed")
        .groupBy("test_name", "run_no")
        .agg(
            min_by("result_no", struct(*order_columns)).alias("first_result_no"),
            F.min("executed_at").alias("first_failed_at"),
            F.max("executed_at").alias("last_failed_at"),
            count("*").alias("failed_runs"),
            count_if(col("status") == "error").alias("error_runs"),
            F.max("failing_rows").alias("max_failing_rows"),
            max_by("following.executed_at", struct(*order_columns)).alias(
                "recovered_at"
            ),
        )
        .drop("run_no")
    )


def _deduplicate_results(history_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop duplicate results caused by retried appends."""
    return history_df.select("result_no", *columns).distinct()
