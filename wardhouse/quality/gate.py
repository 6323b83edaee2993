"""Write-audit-publish quality gate: a table is published only if no blocking check fails."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from wardhouse import defaults
from wardhouse.models.dimensions import UNKNOWN_KEY
from wardhouse.models.facts import DIMENSION_KEYS
from wardhouse.quality.declarations import WARN, Check
from wardhouse.quality.history import record_results
from wardhouse.quality.runner import Result, run_checks
from wardhouse.quality.subjects import Subjects
from wardhouse.sources.workspace import Workspace

PUBLISHED = "published"


@dataclass(frozen=True)
class GateDecision:
    """A release candidate's row count, check results and publication status."""

    candidate_rows: int
    results: Sequence[Result]
    is_published: bool


def release_checks(model: str, run_date: date) -> list[Check]:
    """Return the blocking checks for a release of the activity facts, plus a rate variance warning."""
    date_range_expr = f"event_date BETWEEN DATE '{defaults.FIRST_PLAUSIBLE_DATE}' AND DATE '{run_date}'"
    return [
        Check(
            "repeated_keys", "unique_combination", model, column_names=DIMENSION_KEYS
        ),
        Check(
            "unknown_rows",
            "expression",
            model,
            expression=f"{UNKNOWN_KEY} NOT IN ({', '.join(DIMENSION_KEYS)})",
        ),
        Check("implausible_rows", "expression", model, expression=date_range_expr),
        Check(
            "warning_rows",
            "expression",
            model,
            expression="abs(rate_variance_pct) <= 10",
            severity=WARN,
        ),
    ]


def write_audit_publish(
    workspace: Workspace,
    model: str,
    candidate_df: DataFrame,
    checks: Sequence[Check],
    release_no: int,
) -> GateDecision:
    """Write a candidate to a draft, check the stored data, record the results, and publish unless a check blocks it."""
    draft = workspace.store(PUBLISHED).draft()
    stored_df = draft.replace(model, candidate_df)
    results = run_checks(checks, Subjects(workspace.spark).with_table(model, stored_df))
    record_results(workspace, results)
    can_publish = not any(result.is_blocking for result in results)
    if can_publish:
        draft.publish(release_no=release_no)
    return GateDecision(stored_df.count(), results, can_publish)


def get_published_release_stats(
    workspace: Workspace, model: str
) -> tuple[int | None, int | None]:
    """Return the model's current release number and row count, or ``(None, None)`` if it is not yet published."""
    release = workspace.store(PUBLISHED).current()
    return (
        (release.notes["release_no"], release.read(model).count())
        if model in release
        else (None, None)
    )
