import duckdb
import pytest

from tests import tables
from tests.comparison import connect
from wardhouse import specifications
from wardhouse.errors import ConfigurationError
from wardhouse.plans.build import get_or_build_workspace
from wardhouse.plans.star import TABLES, Star
from wardhouse.quality import audits, gate, jobs
from wardhouse.quality.declarations import Check, load_suite
from wardhouse.quality.runner import find_violations, run_checks, summarise
from wardhouse.quality.subjects import Subjects
from wardhouse.sources.literals import create_local_dataframe
from wardhouse.sources.tables import read_table
from wardhouse.sources.workspace import Workspace

LIVE_MODELS = [*TABLES, "meta_ingestion_runs"]

# SQL template for each check type, selecting the violations among the rows in scope.
VIOLATION_QUERIES = {
    "not_null": "FROM scoped WHERE {column_name} IS NULL",
    "unique": "FROM scoped QUALIFY row_number() OVER (PARTITION BY {column_name}) = 2",
    "unique_combination": "FROM scoped QUALIFY row_number() OVER (PARTITION BY {combination}) = 2",
    "accepted_values": "SELECT {column_name} FROM scoped EXCEPT SELECT unnest(list_append($values, NULL))",
    "relationships": "FROM scoped s ANTI JOIN {to_model} t ON s.{column_name} = t.{to_column} "
    "WHERE s.{column_name} IS NOT NULL",
    "row_count": "SELECT 1 FROM {model} HAVING count(*) < {min_rows} OR count(*) > {max_rows}",
    "expression": "FROM scoped WHERE ({expression}) = false",
    "sql": "{sql_text}",
}


def build_reference_warehouse(folder: str) -> duckdb.DuckDBPyConnection:
    connection = connect(folder)
    for name in LIVE_MODELS:
        connection.execute(
            f"CREATE TABLE {name} AS {specifications.build_standalone_query(name)}"
        )
    return connection


def reference_check_result(connection: duckdb.DuckDBPyConnection, check: dict) -> tuple:
    settings = {
        name: "NULL" if value is None else value for name, value in check.items()
    }
    scoped_sql = f"(FROM {check['model']} WHERE {check['where_clause'] or 'true'})"
    try:
        query = VIOLATION_QUERIES[check["test_type"]].format(
            **settings, combination=", ".join(check["column_names"] or [])
        )
        params = {"values": check["accepted_values"]} if "$values" in query else {}
        failing_rows = len(
            connection.execute(query.replace("scoped", scoped_sql), params).fetchall()
        )
    except (KeyError, duckdb.Error):
        failing_rows = -1
    status = {0: "pass", -1: "error"}.get(failing_rows, "fail")
    severity = check["severity"] or "error"
    id_fields = (
        check["check_no"],
        check["test_name"],
        check["model"] or "-",
        check["test_type"],
    )
    return (
        *id_fields,
        severity,
        status,
        failing_rows,
        failing_rows != 0 and severity == "error",
    )


@pytest.fixture(scope="module")
def subjects(spark):
    wards = [
        (1, "it's", 1),
        (1, None, 2),
        (2, None, 9),
        (3, "", 9),
        (None, "{x}", None),
    ]
    return (
        Subjects(spark)
        .with_table(
            "wards",
            create_local_dataframe(spark, wards, "id int, name string, site int"),
        )
        .with_table("sites", spark.range(3))
    )


def test_each_check_type_counts_failing_rows(subjects):
    cases = [
        (Check("a", "not_null", "wards", "name"), 2),
        (
            Check(
                "b",
                "not_null",
                "wards",
                "name",
                where_clause="id = 1 -- the first ward",
            ),
            1,
        ),
        (Check("c", "unique", "wards", "name"), 1),
        (Check("d", "unique_combination", "wards", column_names=["id", "site"]), 0),
        (
            Check(
                "e", "accepted_values", "wards", "name", accepted_values=["it's", None]
            ),
            2,
        ),
        (Check("f", "accepted_values", "wards", "site", accepted_values=[]), 3),
        (
            Check(
                "g", "relationships", "wards", "site", to_model="sites", to_column="id"
            ),
            2,
        ),
        (
            Check(
                "h", "relationships", "wards", "id", to_model="wards", to_column="site"
            ),
            1,
        ),
        (
            Check(
                "i", "row_count", "wards", min_rows=5, max_rows=5, where_clause="false"
            ),
            0,
        ),
        (Check("j", "row_count", "wards", max_rows=0), 1),
        (Check("k", "expression", "wards", expression="id < 2"), 2),
        (
            Check(
                "l",
                "expression",
                "wards",
                expression="wards.site <= (SELECT max(id) FROM sites)",
            ),
            2,
        ),
        (
            Check(
                "m",
                "sql",
                sql_text="WITH odd AS (SELECT * FROM Wards WHERE name = '{x}') SELECT * FROM odd;",
            ),
            1,
        ),
    ]
    checks, expected_counts = zip(*cases)
    assert (
        tuple(result.failing_rows for result in run_checks(checks, subjects))
        == expected_counts
    )
    assert find_violations(checks[6], subjects).collect() == [(9, 2)]


def test_check_error_does_not_stop_other_checks(spark, subjects):
    invalid_checks = [
        Check("no column", "not_null", "wards", "floor"),
        Check("no model", "row_count", "floors", min_rows=1, severity="warn"),
        Check(
            "fails on the data",
            "expression",
            "wards",
            expression="assert_true(id < 3) IS NULL",
        ),
        Check("no syntax", "expression", "wards", expression="id >"),
        Check("no type", None, "wards", "id"),
        Check("no query", "sql", sql_text="CREATE TEMP VIEW intruder AS SELECT 1"),
    ]
    results = run_checks(
        [*invalid_checks, Check("sound", "row_count", "wards", min_rows=1)], subjects
    )
    assert [result.status for result in results] == ["error"] * len(invalid_checks) + [
        "pass"
    ]
    assert all(result.message for result in results[:-1])
    assert summarise(results) == {
        "total": 7,
        "passed": 1,
        "failed": 6,
        "warnings": 1,
        "blocking": 5,
    }
    assert not spark.catalog.dropTempView("intruder")


def test_malformed_declarations_are_reported_before_running(spark, folders, caplog):
    declarations_df = read_table(spark, folders["sample"], "quality_checks")
    with pytest.raises(ConfigurationError, match="duplicate_name"):
        load_suite(declarations_df, "draft", strict=True)
    assert load_suite(declarations_df, "draft") and "unknown_type" in caplog.text


@pytest.mark.parametrize(
    ("job", "suite"), [("run_quality_suite", "warehouse"), ("run_feed_checks", "feeds")]
)
def test_declared_suites_match_reference(outputs, folders, dataset, job, suite):
    checks = [
        check
        for check in tables.read(folders[dataset], "quality_checks")
        if check["suite"] == suite
    ]
    enabled_checks = [
        check
        for check in checks
        if suite == "warehouse" or not check["requires_full_volume"]
    ]
    with build_reference_warehouse(folders[dataset]) as connection:
        assert sorted(outputs.tuples(job, dataset)) == sorted(
            reference_check_result(connection, check) for check in enabled_checks
        )


def test_quality_gate_allows_warnings_and_logs_blocked_releases(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    checks = [
        Check("enough", "row_count", "t", min_rows=2),
        Check("few", "row_count", "t", max_rows=2, severity="warn"),
    ]
    published_stats = []
    for release_no, row_count in enumerate([1, 3, 0], 1):
        gate.write_audit_publish(
            workspace, "t", spark.range(row_count), checks, release_no
        )
        published_stats.append(gate.get_published_release_stats(workspace, "t"))
    assert published_stats == [(None, None), (2, 3), (2, 3)]
    summaries_df = jobs.quality_run_summaries(spark, workspace.root)
    assert sorted(summaries_df.select("total", "warnings", "exit_code").collect()) == [
        (2, 0, 1),
        (2, 0, 1),
        (2, 1, 0),
    ]


def test_each_injected_defect_adds_one_failing_row(outputs):
    drill_results = outputs.rows("quality_defect_drill", "sample")
    baseline = {
        row["test_name"]: row["failing_rows"]
        for row in outputs.rows("run_quality_suite", "sample")
    }
    assert len(drill_results) == 11
    for row in drill_results:
        assert (
            row["is_detected"]
            and row["failing_after"] - 1
            == row["failing_before"]
            == baseline[row["test_name"]]
        )


def test_audits_reuse_existing_warehouse_without_modifying_it(spark, folders, tmp_path):
    input_dir = tables.write(
        tmp_path / "in",
        **tables.clean(),
        **tables.load_metadata_tables(folders["sample"]),
    )
    workspace = get_or_build_workspace(spark, input_dir, str(tmp_path / "out"))
    assert all(
        row.is_detected
        for row in jobs.quality_defect_drill(spark, input_dir, workspace.root).collect()
    )
    jobs.data_dictionary(spark, input_dir, workspace.root)
    assert workspace.audit.current().notes["dictionary_status"] == "failed"
    assert workspace.warehouse.current().version == 1
    assert all(
        row.holds for row in jobs.star_invariants(spark, workspace.root).collect()
    )


def test_invariants_detect_corrupted_star_schema(spark, tmp_path):
    star = Star.published(
        get_or_build_workspace(spark, tables.write(tmp_path, **tables.clean()))
    )
    assert all(row.holds for row in audits.evaluate_invariants(star).collect())
    star.dim_date = star.dim_date.filter("date_key NOT IN (-1, 20210302, 20210601)")
    star.mart_monthly_activity = star.mart_monthly_activity.fillna(
        1.0, ["total_value"]
    ).replace(10, 9, "days_observed")
    star.mart_peak_pressure = star.mart_peak_pressure.replace(20.0, None, "peak_value")
    assert {
        row.invariant: row.actual
        for row in audits.evaluate_invariants(star).collect()
        if not row.holds
    } == {
        "star_join": 9,
        "unknown_members": 2,
        "calendar_steps": 2,
        "monthly_days": 9,
        "stock_totals": 1,
        "peaks_match": 1,
    }


def test_data_dictionary_and_documentation_drift_match_reference(outputs, folders):
    docs = sorted(
        tables.read(folders["sample"], "model_docs"), key=lambda entry: entry["doc_no"]
    )
    entries = {(entry["model"], entry["column_name"]): entry for entry in docs}
    spark_types = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
    expected_dictionary, expected_drift = set(), set()
    with build_reference_warehouse(folders["sample"]) as connection:
        for model in LIVE_MODELS:
            if (model, None) not in entries:
                expected_drift.add((model, "", "model_undocumented"))
                continue
            layer = entries[model, None]["layer"]
            needs_column_docs = layer in ("Dimension", "Fact")
            columns = {
                row[0]: row[1]
                for row in connection.execute(f"DESCRIBE {model}").fetchall()
            }
            [(row_count,)] = connection.execute(
                f"SELECT count(*) FROM {model}"
            ).fetchall()
            for name, dtype in columns.items():
                description = " ".join(
                    (entries.get((model, name), {}).get("description") or "").split()
                )
                expected_dictionary.add(
                    (
                        model,
                        name,
                        layer,
                        spark_types.get(dtype, dtype.lower()),
                        row_count,
                        description if needs_column_docs else None,
                    )
                )
            documented_columns = {
                name
                for doc_model, name in entries
                if doc_model == model and name is not None
            }
            for name in documented_columns ^ set(columns) if needs_column_docs else []:
                expected_drift.add(
                    (
                        model,
                        name,
                        "column_undocumented" if name in columns else "column_gone",
                    )
                )
    assert sorted(outputs.tuples("data_dictionary", "sample")) == sorted(
        expected_dictionary
    )
    assert sorted(outputs.tuples("documentation_drift", "sample")) == sorted(
        expected_drift
    )
