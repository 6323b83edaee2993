"""Data quality jobs.

Jobs that check the stored warehouse build it first, unless ``out_dir`` has a build from the same input files.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardhouse import defaults
from wardhouse.models.dimensions import UNKNOWN_KEY
from wardhouse.plans.build import get_or_build_workspace, write_model
from wardhouse.plans.star import BUILD_TIMESTAMP_COLUMN, Star
from wardhouse.quality import audits, documentation, drill, gate, history, releases
from wardhouse.quality.declarations import Check, load_suite, validate_declarations
from wardhouse.quality.runner import results_frame, run_checks
from wardhouse.quality.subjects import Subjects
from wardhouse.session import map_concurrently
from wardhouse.sources.literals import create_local_dataframe
from wardhouse.sources.store import Release
from wardhouse.sources.tables import read_table
from wardhouse.sources.workspace import Workspace
from wardhouse.status import mark_failed


def validate_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the check declarations without running the checks."""
    validated_df = validate_declarations(read_table(spark, data_dir, "quality_checks"))
    return validated_df.select(
        "check_no", "suite", "test_name", "problem", "suite_is_valid"
    )


def run_quality_suite(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    full_volume: bool = True,
) -> DataFrame:
    """Run the ``warehouse`` suite on the built models and append the results to the history."""
    checks = load_suite(
        read_table(spark, data_dir, "quality_checks"), "warehouse", full_volume
    )
    workspace = get_or_build_workspace(spark, data_dir, out_dir)
    subjects = (
        Subjects(spark).with_folder(data_dir).with_star(Star.published(workspace))
    )
    return _run_and_record(workspace, checks, subjects)


def run_feed_checks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    full_volume: bool = False,
) -> DataFrame:
    """Run the ``feeds`` suite on the raw tables and append the results to the history."""
    checks = load_suite(
        read_table(spark, data_dir, "quality_checks"), "feeds", full_volume
    )
    return _run_and_record(
        Workspace(spark, out_dir), checks, Subjects(spark).with_folder(data_dir)
    )


def gated_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = defaults.RUN_DATE,
) -> DataFrame:
    """Run write-audit-publish on two candidates and report the release visible to readers after each.

    The first contains only facts with a matched location and a plausible date; the second contains all facts.
    """
    model = "fct_hospital_activity"
    workspace = Workspace(spark, out_dir)
    facts_df = Star.open(spark, data_dir).pin(model)[model]
    has_plausible_date = col("event_date").between(
        defaults.FIRST_PLAUSIBLE_DATE, run_date
    )
    candidates = [
        facts_df.filter((col("location_key") != UNKNOWN_KEY) & has_plausible_date),
        facts_df,
    ]
    checks = gate.release_checks(model, run_date)
    rows = []
    for release_no, candidate_df in enumerate(candidates, 1):
        decision = gate.write_audit_publish(
            workspace, model, candidate_df, checks, release_no
        )
        failure_counts = [result.failing_rows for result in decision.results]
        published_stats = gate.get_published_release_stats(workspace, model)
        rows.append(
            (
                release_no,
                decision.candidate_rows,
                *failure_counts,
                decision.is_published,
                *published_stats,
            )
        )
    counts_schema = ", ".join(f"{check.test_name} bigint" for check in checks)
    return create_local_dataframe(
        spark,
        rows,
        f"release_no int, candidate_rows bigint, {counts_schema}, "
        "is_published boolean, visible_release int, visible_rows bigint",
    )


def compare_releases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    old: Release | str = "hospital_activity",
    new: Release | str = "republished_activity",
) -> DataFrame:
    """Report added, removed and restated facts per series. Dropped or shortened series block the new release.

    ``old`` and ``new`` each accept a stored release or the name of an activity table to build and store one from.
    """
    workspace = Workspace(spark, out_dir)
    base_star = Star(spark, data_dir=data_dir)
    releases_by_side = {"old": old, "new": new}
    stars = {
        side: base_star.with_activity(table)
        for side, table in releases_by_side.items()
        if isinstance(table, str)
    }

    def build_release(side: str) -> Release:
        draft = workspace.store(f"compared/{side}").draft()
        write_model(draft, stars[side], releases.FACT_TABLE)
        return draft.publish()

    releases_by_side.update(zip(stars, map_concurrently(spark, build_release, stars)))
    return releases.audit_release(
        releases_by_side["old"], releases_by_side["new"], workspace.audit
    )


def failing_fact_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = defaults.RUN_DATE,
) -> DataFrame:
    """Write facts that violate row-level rules to an audit table so they can be fixed at the source."""
    star = Star.open(spark, data_dir)
    violations_df = audits.find_fact_violations(
        star.fct_hospital_activity, star.places_by_code, run_date
    )
    return Workspace(spark, out_dir).audit.replace("failing_fact_rows", violations_df)


def unmatched_location_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the activity feed's unmatched location codes, which need an override."""
    star = Star.open(spark, data_dir)
    return audits.find_unmatched_codes(star.stg_hospital_activity, star.places)


def star_invariants(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Audit the stored warehouse for join fan-out, missing rows, date gaps and semi-additive measures summed over time."""
    return audits.evaluate_invariants(
        Star.published(get_or_build_workspace(spark, data_dir, out_dir))
    )


def quality_defect_drill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report whether the declared checks detect injected defects, without modifying the stored warehouse."""
    suite = load_suite(read_table(spark, data_dir, "quality_checks"), "warehouse")
    star = Star.published(get_or_build_workspace(spark, data_dir, out_dir))
    return drill.run_drill(
        drill.standard_defects(star), suite, Subjects(spark).with_star(star)
    )


def data_dictionary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the data dictionary and mark the run as failed if the documentation has drifted."""
    docs_df = read_table(spark, data_dir, "model_docs")
    workspace = get_or_build_workspace(spark, data_dir, out_dir)
    models = _live_models(workspace)
    draft = workspace.audit.draft()
    dictionary_df = draft.replace(
        "data_dictionary", documentation.dictionary(models, docs_df)
    )
    drift_count = draft.replace(
        "documentation_drift", documentation.find_documentation_drift(models, docs_df)
    ).count()
    if drift_count:
        mark_failed(
            f"the documentation differs from the warehouse in {drift_count:,} places"
        )
    draft.publish(dictionary_status="failed" if drift_count else "ok")
    return dictionary_df


def documentation_drift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find mismatches between the warehouse schema and its documentation."""
    models = _live_models(get_or_build_workspace(spark, data_dir, out_dir))
    return documentation.find_documentation_drift(
        models, read_table(spark, data_dir, "model_docs")
    )


def latest_quality_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the latest run in the quality history, ranked failures first."""
    return history.latest_run(read_table(spark, data_dir, history.HISTORY_TABLE))


def quality_run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize passed checks, warnings and blocking failures for each recorded run."""
    return history.run_summaries(read_table(spark, data_dir, history.HISTORY_TABLE))


def quality_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive check failures into incidents with start and recovery times."""
    return history.failure_streaks(read_table(spark, data_dir, history.HISTORY_TABLE))


def _run_and_record(
    workspace: Workspace, checks: Sequence[Check], subjects: Subjects
) -> DataFrame:
    results = run_checks(checks, subjects)
    history.record_results(workspace, results)
    return results_frame(workspace.spark, results)


def _live_models(workspace: Workspace) -> dict[str, DataFrame]:
    release = workspace.warehouse.current()
    return {
        name: release.read(name).drop(BUILD_TIMESTAMP_COLUMN) for name in release.tables
    }
