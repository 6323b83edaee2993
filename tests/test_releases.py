"""Tests for the checks that protect the warehouse from truncated or republished downloads."""

import hashlib
import json

import pyarrow.parquet as pq
import pytest

from tests import tables
from tests.by_hand import activity, shown
from tests.tables import BEDS
from wardhouse.errors import ContractError
from wardhouse.landing.feeds import land_feeds
from wardhouse.landing.provenance import Manifest
from wardhouse.plans.jobs import enforce_feed_contracts
from wardhouse.plans.refresh import RefreshPipeline
from wardhouse.quality.jobs import compare_releases
from wardhouse.sources import csv_files
from wardhouse.sources.workspace import Workspace
from wardhouse.status import Status, watch_failures

FEED = "hospital_activity"


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


def test_compare_releases_classifies_each_change_type(spark, workspace, tmp_path):
    baseline = {1: 1, 2: (2, 5), 3: 3}
    republished = {
        "NEW": {9: 1},
        "SHORT": {2: (2, 5), 3: 4, 4: 4},
        "THIN": {1: 1, 2: (-1, -1), 3: 3},
        "RATED": baseline | {1: (1, 0)},
        "LONG": baseline | {4: 4},
        "XAV": baseline | {1: "1.0e0"},
    }
    old_rows = activity(
        *((code, BEDS, baseline) for code in ["GONE", *list(republished)[1:]])
    )
    new_rows = activity(
        *((code, BEDS, reports) for code, reports in republished.items())
    )
    folder = tables.write(
        tmp_path / "feeds",
        **tables.clean() | {FEED: old_rows, "republished_activity": new_rows},
    )
    with watch_failures() as failures:
        changes_df = compare_releases(spark, folder, workspace.root)
    columns = "source_location_code old_facts new_facts new_first_date added_facts lost_facts restated_facts status"
    assert shown(changes_df, columns) == [
        ("GONE", 3, 0, None, 0, 3, 0, "dropped"),
        ("LONG", 3, 4, "2021-03-01", 1, 0, 0, "extended"),
        ("NEW", 0, 1, "2021-03-09", 1, 0, 0, "new"),
        ("RATED", 3, 3, "2021-03-01", 0, 0, 1, "restated"),
        ("SHORT", 3, 3, "2021-03-02", 1, 1, 1, "shortened"),
        ("THIN", 3, 2, "2021-03-01", 0, 1, 0, "thinned"),
        ("XAV", 3, 3, "2021-03-01", 0, 0, 0, "unchanged"),
    ]
    assert (
        "2 series" in failures[0]
        and workspace.audit.current().notes["comparison"]["is_blocked"]
    )

    release = workspace.store("compared/old").current()
    assert (
        shown(
            compare_releases(spark, folder, workspace.root, release, release), "status"
        )
        == [("unchanged",)] * 6
    )
    assert not workspace.audit.current().notes["comparison"]["is_blocked"]


def test_truncated_download_is_logged_as_changed_but_not_staged(spark, tmp_path):
    folder = tables.write(
        tmp_path, **tables.clean(), republished_activity=tables.clean()[FEED][:19]
    )
    runs_df = enforce_feed_contracts(spark, folder, floors={FEED: 20})
    assert shown(runs_df.filter(f"feed = '{FEED}'").drop("feed"), "*") == [
        (1, 20, 20, True, True, 0, 20),
        (2, 19, 20, False, True, 2, 20),
        (3, 19, 0, True, False, 0, 19),
    ]
    assert shown(runs_df.filter("feed = 'country_codes'").drop("feed"), "*") == [
        (1, 1, 0, True, True, 0, 1),
        (2, 1, 1, True, False, 2, 1),
        (3, 1, 0, True, False, 0, 1),
    ]


def test_declared_contracts_are_enforced_without_strict_mode(workspace, tmp_path):
    folder = tables.write(tmp_path, **tables.clean())
    contracts = [
        {"feed": FEED, "min_rows": 21},
        {"feed": "country_codes", "expected_columns": ["flag"]},
    ]
    (tmp_path / "feed_contracts.json").write_text(json.dumps(contracts))
    outcome = RefreshPipeline(workspace, folder).run("ingest", "stage")
    assert outcome.status == Status.BROKEN and workspace.staged.current().version == 0
    assert (
        str(outcome.error)
        == f"{FEED} has 20 lines, fewer than its floor of 21; country_codes lacks the expected columns: flag"
    )


def test_provenance_is_independent_of_file_partitioning(
    workspace, tmp_path, monkeypatch
):
    rows = tables.clean()[FEED]

    def land_and_count_files(name, parts, file_bytes):
        folder = tmp_path / name
        tables.write(folder, **tables.clean())
        (folder / "parts.parquet").mkdir()
        for index, part in enumerate(parts):
            pq.write_table(
                tables.as_arrow(FEED, part),
                folder / "parts.parquet" / f"{index}.parquet",
            )
        monkeypatch.setattr(csv_files, "USUAL_FILE_BYTES", file_bytes)
        landed = land_feeds(workspace, str(folder), tables={FEED: "parts"})[FEED]
        return workspace.landing.folder.count(f"{landed['folder']}/part-*")

    assert land_and_count_files("whole", [rows], 10**6) == 1
    assert land_and_count_files("pieces", [rows[10:], rows[:10]], 300) > 3
    land_and_count_files("shortened", [rows[:10]], 300)
    runs_df = Manifest(workspace, str(tmp_path)).runs()
    assert shown(runs_df.filter("duration_seconds > 0"), "line_no") == [
        (line_no,) for line_no in range(1, 13)
    ]
    single_file, multi_file, truncated = (
        runs_df.filter(f"source_name = '{FEED}'").orderBy("line_no").collect()
    )
    assert [run.content_changed for run in (single_file, multi_file, truncated)] == [
        True,
        False,
        True,
    ]
    assert (
        single_file.bytes_downloaded
        == multi_file.bytes_downloaded
        > truncated.bytes_downloaded
    )


def test_single_file_checksum_uses_raw_bytes_and_tampering_is_detected(
    workspace, tmp_path
):
    content = f"Entity,ISO code,date,indicator,value\r\nA,XAV,2021-03-01,{BEDS},1\r\n".encode()
    (tmp_path / "download.csv").write_bytes(content)
    landed = land_feeds(workspace, tables.write(tmp_path), tables={FEED: "download"})[
        FEED
    ]
    assert (landed["bytes_downloaded"], landed["sha256"]) == (
        len(content),
        hashlib.sha256(content).hexdigest(),
    )
    workspace.landing.folder.create_text(
        f"{landed['folder']}/stray.csv", "line_no\n1\n"
    )
    with pytest.raises(ContractError, match="changed or lost"):
        land_feeds(workspace, str(tmp_path), offline=True)
