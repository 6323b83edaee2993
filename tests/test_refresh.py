"""End-to-end tests for the refresh pipeline, from the CLI to the published report."""

import json

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests import tables
from tests.comparison import assert_matches_sql, run_reference_sql
from tests.tables import ICU_BEDS, line
from wardhouse import catalog
from wardhouse.cli import main
from wardhouse.errors import ContractError, MissingTableError
from wardhouse.plans import jobs
from wardhouse.plans.build import WarehouseBuild
from wardhouse.plans.refresh import STEPS, RefreshPipeline
from wardhouse.plans.star import BUILD_TIMESTAMP_COLUMN, DIMENSIONS, FACTS, TABLES, Star
from wardhouse.sources.tables import MANUAL_TABLE_SCHEMAS
from wardhouse.sources.workspace import Workspace
from wardhouse.staging.run import read_feeds, stage_feeds
from wardhouse.status import Status


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def write_inputs(tmp_path, folders):
    metadata_tables = tables.load_metadata_tables(folders["sample"])
    return lambda name, **overrides: tables.write(
        tmp_path / name, **(tables.clean() | metadata_tables | overrides)
    )


def test_valid_feeds_publish_and_invalid_feeds_keep_previous_report(
    workspace, write_inputs
):
    options = ["--workspace", workspace.root, "--skip-volume-checks", "--data"]
    clean_dir = write_inputs("clean")
    assert [main(["refresh", step, *options, clean_dir]) for step in STEPS] == [
        0
    ] * len(STEPS)
    assert workspace.report.read("report_headline").first().fact_rows == 10
    assert (
        workspace.warehouse.read("fct_hospital_activity").first()[
            BUILD_TIMESTAMP_COLUMN
        ]
        is not None
    )
    assert (
        workspace.report.current().notes[BUILD_TIMESTAMP_COLUMN]
        == workspace.warehouse.current().notes["built_at"]
    )

    rows_with_unknown_code = [
        *tables.clean()["hospital_activity"],
        line(99, "2021-03-01", 5, code="XZZ"),
    ]
    assert (
        main(
            [
                "refresh",
                *options,
                write_inputs("stray", hospital_activity=rows_with_unknown_code),
            ]
        )
        == 1
    )
    assert workspace.warehouse.read("fct_hospital_activity").count() == 11
    assert workspace.report.read("report_headline").first().fact_rows == 10

    runs_df = catalog.jobs()["quality_run_summaries"](workspace.spark, workspace.root)
    assert sorted(row.exit_code for row in runs_df.collect()) == [0, 1]
    second_ingestion = (
        workspace.warehouse.read("meta_ingestion_runs").where("line_no > 4").collect()
    )
    assert len(second_ingestion) == 4
    assert [row.source_name for row in second_ingestion if row.content_changed] == [
        "hospital_activity"
    ]


def test_refresh_requires_only_source_files_and_check_declarations(workspace, tmp_path):
    check = {
        "check_no": 1,
        "suite": "warehouse",
        "test_name": "rates_agree",
        "model": "fct_hospital_activity",
    }
    files = {
        "hospital_activity.csv": f"entity,iso_code,date,indicator,value\nA,XAV,2021-03-01,{ICU_BEDS},1\n"
        f"A,XAV,2021-03-01,{ICU_BEDS} per million,600\nA,XAV,2021-03-01,{ICU_BEDS},1200\n",
        "country_codes.csv": "name,alpha-2,alpha-3,country-code,region,sub-region,intermediate-region\nA,NA,XAV,001,,,",
        "population_estimates.csv": "Country Name,Country Code,Year,Value\nA,XAV,2021,2000000\n",
        "location_overrides.csv": "# none yet\n"
        + ",".join(tables.COLUMNS["location_overrides"].split()[1:]),
        "quality_checks.json": json.dumps(
            [check | {"test_type": "expression", "expression": "rate_variance_pct = 0"}]
        ),
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    outcome = RefreshPipeline(workspace, str(tmp_path)).run()
    assert (outcome.status, outcome.figures["quality"]["passed"]) == (Status.FINE, 1)
    assert (
        workspace.report.read("report_cells").where("cell = 'peak_value'").first().shown
        == "1,200"
    )


@pytest.mark.parametrize("step", STEPS[1:])
def test_step_fails_when_run_out_of_order(workspace, write_inputs, step):
    outcome = RefreshPipeline(workspace, write_inputs("clean")).run(step)
    assert outcome.status == Status.BROKEN and isinstance(
        outcome.error, MissingTableError
    )


def test_feed_with_renamed_column_is_ingested_but_not_staged(workspace, write_inputs):
    renamed = tables.as_arrow(
        "hospital_activity", tables.clean()["hospital_activity"]
    ).rename_columns({"value": "obs"})
    outcome = RefreshPipeline(
        workspace, write_inputs("renamed", hospital_activity=renamed)
    ).run()
    assert outcome.status == Status.BROKEN and isinstance(outcome.error, ContractError)
    assert list(outcome.figures) == ["ingest"]


def test_offline_ingestion_reuses_landed_feeds(workspace, write_inputs, tmp_path):
    offline = RefreshPipeline(workspace, str(tmp_path / "nowhere"), offline=True)
    assert offline.run("ingest").status == Status.BROKEN
    assert (
        RefreshPipeline(workspace, write_inputs("clean")).run("ingest").figures
        == offline.run("ingest").figures
    )
    cached_runs = (
        workspace.spark.read.json(workspace.path("manifest"))
        .where("from_cache")
        .collect()
    )
    assert [(row.content_changed, row.attempts) for row in cached_runs] == [
        (False, 0)
    ] * 4


def test_full_refresh_through_csv_landing_matches_reference(
    workspace, outputs, folders
):
    folder = folders["awkward"]
    metrics = {
        (row.step, row.item): row.figure
        for row in jobs.full_refresh(workspace.spark, folder, workspace.root).collect()
    }
    assert len(metrics) == 23
    for feed in run_reference_sql("stage_all_feeds", folder).to_pylist():
        assert (metrics["ingest", feed["feed"]], metrics["stage", feed["feed"]]) == (
            feed["rows_in"],
            feed["rows_out"],
        )
    for name in TABLES:
        published_table = Star.published(workspace)[name].toArrow()
        assert_matches_sql(published_table, name, folder)
        assert metrics["transform", name] == published_table.num_rows
    check_results = outputs.rows("run_quality_suite", "awkward")
    assert metrics["quality", "blocking"] == sum(
        row["is_blocking"] for row in check_results
    )
    assert (
        metrics["publish", "exit_code"] == 1 and workspace.report.current().version == 0
    )

    for name in (
        "report_focus_series",
        "explorer_coverage",
        "region_monthly_activity",
        "failing_fact_rows",
    ):
        assert_matches_sql(
            catalog.jobs()[name](workspace.spark, workspace.root).toArrow(),
            name,
            folder,
        )


def test_restarted_build_reuses_completed_models(workspace, write_inputs):
    stage_feeds(workspace.staged, read_feeds(workspace.spark, write_inputs("clean")))
    WarehouseBuild(workspace).store_star()
    assert workspace.warehouse.current().version == 0

    restarted_build = WarehouseBuild(workspace)
    restarted_build.finish()
    assert sorted(restarted_build.resumed) == sorted(DIMENSIONS + FACTS)
    row_counts = workspace.warehouse.current().row_counts(TABLES)

    fresh_build = WarehouseBuild(workspace)
    fresh_build.finish()
    assert (
        fresh_build.resumed == []
        and workspace.warehouse.current().row_counts(TABLES) == row_counts
    )


def test_readers_see_previous_warehouse_while_build_is_interrupted(
    outputs, folders, tmp_path
):
    inputs = tables.awkward()
    inputs["hospital_activity"] = [
        row for row in inputs["hospital_activity"] if row[-1].year < 2022
    ]
    before, after = (
        {
            row["model"]: row["row_count"]
            for row in run_reference_sql("build_warehouse", folder).to_pylist()
        }
        for folder in (tables.write(tmp_path, **inputs), folders["awkward"])
    )
    assert outputs.tuples("resume_stopped_build", "awkward") == [
        (m, before[m], before[m], after[m]) for m in TABLES
    ]


def test_cli_runs_and_lists_jobs(spark, write_inputs, tmp_path, capsys):
    command = [
        "run",
        "stage_country_codes",
        "--data",
        write_inputs("clean"),
        "--output",
        str(tmp_path / "result"),
    ]
    assert main(command) == 0
    assert spark.read.parquet(str(tmp_path / "result")).first().alpha_3 == "XAV"
    assert main(command) == 2, "an existing output folder is never overwritten"
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(catalog.jobs())


def suite(**overrides):
    check = {
        "check_no": 1,
        "suite": "warehouse",
        "test_name": "never",
        "model": "dim_date",
        "test_type": "expression",
    }
    check |= {"expression": "true", **overrides}
    schema = to_arrow_schema(StructType.fromDDL(MANUAL_TABLE_SCHEMAS["quality_checks"]))
    return pa.Table.from_pylist([check], schema)


@pytest.mark.parametrize(
    "flaw", [{"suite": "other"}, {"severity": "Error"}, {"expression": "1 +* 2"}]
)
def test_invalid_suite_fails_refresh_before_ingestion(workspace, write_inputs, flaw):
    assert (
        main(
            [
                "refresh",
                "--workspace",
                workspace.root,
                "--data",
                write_inputs("a", quality_checks=suite(**flaw)),
            ]
        )
        == 2
    )
    assert (
        workspace.landing.current().version == workspace.report.current().version == 0
    )


def test_malformed_check_errors_and_blocks_report(workspace, write_inputs):
    folder = write_inputs("misspelt", quality_checks=suite(severity="Error"))
    assert jobs.full_refresh(workspace.spark, folder, workspace.root).count() == 23
    assert workspace.report.current().version == 0
    result = catalog.jobs()["run_quality_suite"](
        workspace.spark, folder, workspace.root
    ).first()
    assert (
        result.status,
        result.failing_rows,
        workspace.warehouse.current().version,
    ) == ("error", -1, 1)
    assert (
        main(
            [
                "run",
                "run_quality_suite",
                "--data",
                folder,
                "--workspace",
                workspace.root,
            ]
        )
        == 1
    )


def test_workspace_is_reused_only_when_input_files_are_unchanged(
    workspace, write_inputs
):
    def get_warehouse_stats(folder):
        entries = catalog.jobs()["data_dictionary"](
            workspace.spark, folder, workspace.root
        ).collect()
        counts = {row.model: row.row_count for row in entries}
        return (
            counts["fct_hospital_activity"],
            counts["meta_ingestion_runs"],
            workspace.warehouse.current().version,
        )

    folder = write_inputs("feeds", ingestion_manifest=[(1, "{}")])
    catalog.jobs()["star_invariants"](workspace.spark, folder, workspace.root)
    assert get_warehouse_stats(folder) == (10, 1, 1)
    assert get_warehouse_stats(
        write_inputs("feeds", hospital_activity=[line(1, "2021-03-01", 5)])
    ) == (1, 0, 2)
    assert (
        main(
            ["run", "data_dictionary", "--data", folder, "--workspace", workspace.root]
        )
        == 1
    )
