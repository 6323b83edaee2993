"""Refresh a warehouse or run a single job. Exit codes: 0 success, 1 data quality failure, 2 runtime error."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from wardhouse import catalog, defaults
from wardhouse.plans.refresh import ALL_STEPS, STEPS, RefreshPipeline
from wardhouse.session import build_session
from wardhouse.sources.workspace import Workspace
from wardhouse.status import Status, watch_failures

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wardhouse").setLevel(logging.INFO)
    try:
        return options.command(options)
    except Exception:
        log.exception("the run broke")
        return Status.BROKEN


def _run_refresh(options: argparse.Namespace) -> Status:
    pipeline = RefreshPipeline(
        Workspace(build_session(), options.workspace),
        options.data,
        focus=options.focus,
        strict=options.strict,
        full_volume=not options.skip_volume_checks,
        offline=options.offline,
    )
    return pipeline.run(options.step).status


def _run(options: argparse.Namespace) -> Status:
    job = catalog.jobs()[options.job]
    writes_tables = "out_dir" in inspect.signature(job).parameters
    with watch_failures() as failures:
        result = job(
            build_session(),
            options.data,
            **({"out_dir": options.workspace} if writes_tables else {}),
        )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)
    return Status.BLOCKED if failures else Status.FINE


def _list_jobs(_: argparse.Namespace) -> Status:
    for name, job in catalog.jobs().items():
        print(f"{name:<30}{inspect.getdoc(job).splitlines()[0]}")
    return Status.FINE


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    refresh = subparsers.add_parser(
        "refresh", help="land, stage, build, check and publish"
    )
    refresh.add_argument(
        "step", nargs="?", default=ALL_STEPS, choices=[*STEPS, ALL_STEPS]
    )
    refresh.add_argument("--data", required=True, help="folder of input tables")
    refresh.add_argument(
        "--workspace", required=True, help="folder that the refresh writes to"
    )
    refresh.add_argument(
        "--focus",
        default=defaults.FOCUS_PLACE,
        help="code of the place that the report leads with",
    )
    refresh.add_argument(
        "--strict",
        action="store_true",
        help="also stop on unknown labels and built-in row floors",
    )
    refresh.add_argument(
        "--offline", action="store_true", help="reuse the feeds that landed last"
    )
    refresh.add_argument(
        "--skip-volume-checks",
        action="store_true",
        help="leave out checks that assume the full feeds",
    )
    refresh.set_defaults(command=_run_refresh)

    run = subparsers.add_parser("run", help="run one job")
    run.add_argument("job", choices=catalog.jobs(), metavar="job")
    run.add_argument(
        "--data", required=True, help="folder of input tables, or a built workspace"
    )
    run.add_argument(
        "--workspace", help="folder for the tables that the job stores, if any"
    )
    run.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, the first rows are shown",
    )
    run.set_defaults(command=_run)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)
    return parser
