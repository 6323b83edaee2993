"""Data quality check runner. Only counts are collected to the driver, never data rows."""

import time
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, grouping_id, lit, zeroifnull

from wardhouse.errors import ConfigurationError, WardhouseError
from wardhouse.operators.parallelism import use_small_splits
from wardhouse.operators.repeats import find_duplicate_candidates
from wardhouse.quality.declarations import ERROR, WARN, Check
from wardhouse.quality.subjects import Subjects
from wardhouse.session import map_concurrently
from wardhouse.sources.literals import create_local_dataframe

EXECUTION_ERROR = -1

# Check types that need no shuffle. All such checks on one model share a single scan.
_SCANNING_TYPES = ("not_null", "expression", "row_count")

# Check types that validate distinct values. All such checks on one model share a single aggregation.
_GROUPING_TYPES = ("unique", "unique_combination", "accepted_values")


@dataclass(frozen=True)
class Result:
    """The result of one check. Elapsed time is split evenly across checks that shared a scan."""

    check: Check
    failing_rows: int
    seconds: float
    message: str

    @property
    def model(self) -> str:
        return "-" if self.check.model is None else self.check.model

    @property
    def status(self) -> str:
        return {0: "pass", EXECUTION_ERROR: "error"}.get(self.failing_rows, "fail")

    @property
    def is_blocking(self) -> bool:
        return self.status != "pass" and self.check.severity == ERROR


def run_checks(checks: Sequence[Check], subjects: Subjects) -> list[Result]:
    """Run checks concurrently and return results in input order. An error in one doesn't stop the others."""
    batches = defaultdict(list)
    for index, check in enumerate(checks):
        is_batchable = (
            not check.problem and check.test_type in _SCANNING_TYPES + _GROUPING_TYPES
        )
        batches[
            (check.model, check.test_type in _SCANNING_TYPES) if is_batchable else index
        ].append(index)
    batch_results = map_concurrently(
        subjects.spark,
        lambda batch: _run([checks[i] for i in batch], subjects),
        batches.values(),
    )
    results_by_index = {
        i: result
        for batch, results in zip(batches.values(), batch_results)
        for i, result in zip(batch, results)
    }
    return [results_by_index[index] for index in range(len(checks))]


def find_violations(check: Check, subjects: Subjects) -> DataFrame:
    """Return a check's violations for debugging.

    These are the failing rows or, for value-level checks, each failing value with its ``occurrences``.
    """
    test_type = check.test_type
    if test_type == "sql":
        return subjects.query(_require_setting(check, "sql_text"))
    if test_type == "row_count":
        return _query_model(
            subjects,
            check,
            "count(*) AS row_count",
            f"HAVING {_is_out_of_bounds(check)}",
        )
    if test_type in _SCANNING_TYPES:
        return _query_model(subjects, check, "*", f"WHERE {_is_violated(check)}")

    group_cols = [col(name) for name in _grouped_columns(check)]
    filtered_df = _query_model(subjects, check, "*", f"WHERE {_is_in_scope(check)}")
    occurrences = F.count("*").alias("occurrences")
    if test_type in ("unique", "unique_combination"):
        return (
            find_duplicate_candidates(filtered_df, group_cols)
            .groupBy(*group_cols)
            .agg(occurrences)
            .filter("occurrences > 1")
        )
    value_counts_df = (
        filtered_df.groupBy(*group_cols)
        .agg(occurrences)
        .filter(group_cols[0].isNotNull())
    )
    if test_type == "accepted_values":
        return value_counts_df.filter(_is_unaccepted_value(check))
    if test_type == "relationships":
        parent_key = col(_quote_identifier(_require_setting(check, "to_column"))).alias(
            "parent_key"
        )
        parent_keys_df = (
            subjects.table(_require_setting(check, "to_model"))
            .select(parent_key)
            .distinct()
        )
        return value_counts_df.join(
            parent_keys_df, group_cols[0] == parent_keys_df["parent_key"], "left_anti"
        )
    raise ConfigurationError(f"{test_type} is no type of check")


def summarise(results: Sequence[Result]) -> dict[str, int]:
    """Count checks by outcome. Only ``blocking`` failures prevent a release."""
    failed = [result for result in results if result.status != "pass"]
    return {
        "total": len(results),
        "passed": len(results) - len(failed),
        "failed": len(failed),
        "warnings": sum(result.check.severity == WARN for result in failed),
        "blocking": sum(result.is_blocking for result in failed),
    }


def results_frame(spark: SparkSession, results: Sequence[Result]) -> DataFrame:
    """Return a DataFrame with one row per check result."""
    return create_local_dataframe(
        spark,
        [
            (
                r.check.check_no,
                r.check.test_name,
                r.model,
                r.check.test_type,
                r.check.severity,
            )
            + (r.status, r.failing_rows, r.is_blocking)
            for r in results
        ],
        "check_no bigint, test_name string, model string, test_type string, severity string, "
        "status string, failing_rows bigint, is_blocking boolean",
    )


def _run(batch: Sequence[Check], subjects: Subjects) -> list[Result]:
    """Run a batch of checks in a shared scan. On error, retry each individually to isolate the cause."""
    start_time = time.perf_counter()
    try:
        # Aggregating unique values needs one hash table entry per row of the file split.
        with use_small_splits(subjects.spark):
            counts = _count_failures(batch, subjects)
    except (PySparkException, Py4JJavaError, WardhouseError) as error:
        if len(batch) > 1:
            return [result for check in batch for result in _run([check], subjects)]
        return [
            Result(
                batch[0],
                EXECUTION_ERROR,
                time.perf_counter() - start_time,
                str(error).strip().split("\n")[0],
            )
        ]
    seconds_per_check = (time.perf_counter() - start_time) / len(batch)
    return [
        Result(check, count, seconds_per_check, f"{count:,} failing" if count else "")
        for check, count in zip(batch, counts)
    ]


def _count_failures(batch: Sequence[Check], subjects: Subjects) -> Sequence[int]:
    first_check = batch[0]
    if first_check.problem:
        raise ConfigurationError(f"the declaration is malformed: {first_check.problem}")
    if first_check.test_type in _SCANNING_TYPES:
        count_exprs = (
            (
                f"int({_is_out_of_bounds(check)})"
                if check.test_type == "row_count"
                else f"count_if({_is_violated(check)})"
            )
            for check in batch
        )
        return _query_model(
            subjects, first_check, f"array({', '.join(count_exprs)})"
        ).first()[0]
    if first_check.test_type in _GROUPING_TYPES and len(batch) > 1:
        return _count_invalid_values(batch, subjects)
    weight = col("occurrences") if first_check.test_type == "relationships" else lit(1)
    return find_violations(first_check, subjects).agg(zeroifnull(F.sum(weight))).first()


def _count_invalid_values(batch: Sequence[Check], subjects: Subjects) -> Sequence[int]:
    """Count invalid values for several checks at once, using one grouping set per column combination."""
    column_sets = [
        tuple(sorted({name.lower() for name in _grouped_columns(check)}))
        for check in batch
    ]
    columns = sorted({name for column_set in column_sets for name in column_set})
    scope_exprs = ", ".join(
        f"{_is_in_scope(check)} AS _scope{i}" for i, check in enumerate(batch)
    )
    grouped = _query_model(subjects, batch[0], f"*, {scope_exprs}").groupingSets(
        sorted(set(column_sets)), *columns
    )
    in_scope_counts = [
        count_if(f"_scope{i}").alias(f"_rows{i}") for i in range(len(batch))
    ]
    value_counts_df = grouped.agg(grouping_id().alias("_set"), *in_scope_counts)
    count_exprs = []
    for i, (check, column_set) in enumerate(zip(batch, column_sets)):
        in_grouping_set = col("_set") == int(
            "".join("0" if name in column_set else "1" for name in columns), 2
        )
        row_count = col(f"_rows{i}")
        is_invalid = (
            (row_count > 0) & _is_unaccepted_value(check)
            if check.test_type == "accepted_values"
            else row_count > 1
        )
        count_exprs.append(count_if(in_grouping_set & is_invalid))
    return value_counts_df.agg(*count_exprs).first()


def _grouped_columns(check: Check) -> list[str]:
    is_combination = check.test_type == "unique_combination"
    columns = (
        _require_setting(check, "column_names")
        if is_combination
        else [_require_setting(check, "column_name")]
    )
    if not columns:
        raise ConfigurationError("column_names is empty")
    return [_quote_identifier(name) for name in columns]


def _is_unaccepted_value(check: Check) -> Column:
    value = col(_grouped_columns(check)[0])
    return value.isNotNull() & ~value.isin(
        [
            text
            for text in _require_setting(check, "accepted_values")
            if text is not None
        ]
    )


def _query_model(
    subjects: Subjects, check: Check, columns: str, clause: str = ""
) -> DataFrame:
    """Query the check's model with SQL so that its predicates can include subqueries on other models."""
    model = _require_setting(check, "model")
    subjects.table(model)
    return subjects.query(f"SELECT {columns} FROM {_quote_identifier(model)} {clause}")


def _is_in_scope(check: Check) -> str:
    return f"({check.where_clause}\n)" if check.where_clause else "true"


def _is_violated(check: Check) -> str:
    if check.test_type == "not_null":
        return f"{_is_in_scope(check)} AND {_quote_identifier(_require_setting(check, 'column_name'))} IS NULL"
    return f"{_is_in_scope(check)} AND ({_require_setting(check, 'expression')}\n) IS FALSE"


def _is_out_of_bounds(check: Check) -> str:
    if check.min_rows is None and check.max_rows is None:
        raise ConfigurationError("neither min_rows nor max_rows is declared")
    upper_bound = "count(*)" if check.max_rows is None else check.max_rows
    return f"count(*) NOT BETWEEN {check.min_rows or 0} AND {upper_bound}"


def _require_setting(check: Check, name: str):
    value = getattr(check, name)
    if value is None:
        raise ConfigurationError(f"{name} is not declared")
    return value


def _quote_identifier(identifier: str) -> str:
    return "`" + str(identifier).replace("`", "``") + "`"
