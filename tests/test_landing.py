"""Test the landing jobs against a reference implementation that parses payloads with Python's csv module."""

import csv
import io
import re
import unicodedata
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import date, datetime
from hashlib import sha256
from itertools import pairwise

import pytest

from tests import tables
from tests.comparison import run_reference_sql
from tests.tables import ACTIVITY_HEADERS
from wardhouse.cli import main
from wardhouse.errors import ContractError
from wardhouse.landing import jobs
from wardhouse.landing.assembly import RAW_TABLES
from wardhouse.landing.ingest import PAYLOADS
from wardhouse.landing.provenance import Manifest, parse_manifest
from wardhouse.plans.jobs import rebuild_from_landing
from wardhouse.sources.workspace import Workspace


@dataclass
class Payload:
    file_id: int
    source: dict
    content: str | None
    headings: list[str]
    records: list[list[str]]

    @property
    def name(self) -> str:
        return self.source["source_name"]

    @property
    def missing(self) -> list[str]:
        return [
            name
            for name in self.source["expected_columns"] or []
            if name is not None and name not in self.headings
        ]

    @property
    def verdict(self) -> str:
        violations = {
            "no_handler": self.source["feed"]
            not in ("activity", "countries", "population", "overrides"),
            "empty": not self.content,
            "missing_columns": self.missing,
            "too_few_rows": len(self.records) < (self.source["min_rows"] or 0),
        }
        return next(
            (violation for violation, applies in violations.items() if applies), "ok"
        )

    def cells(self, columns, normalize_header=str) -> list[tuple]:
        """Return each record's 1-based number followed by its values for the given columns."""
        rows = [
            dict(reversed(list(zip(map(normalize_header, self.headings), record))))
            for record in self.records
        ]
        return [
            (record_no, *(row.get(name) or None for name in columns))
            for record_no, row in enumerate(rows, 1)
        ]


def split_records(content: str | None, has_comments: bool) -> list[list[str]]:
    csv_lines, in_quotes = [], False
    for line in io.StringIO((content or "").removeprefix("\ufeff"), newline="\n"):
        if in_quotes or not (has_comments and line.startswith("#")):
            csv_lines.append(line)
            in_quotes ^= line.count('"') % 2 == 1
    return [record for record in csv.reader(csv_lines) if record]


def payloads(folder: str, **filters) -> list[Payload]:
    """Return the payloads of registered sources matching the filters, ordered by source and fetch time."""
    sources = {
        row["source_name"]: row
        for row in tables.read(folder, "source_registry")
        if row | filters == row
    }
    matched_payloads = []
    files = tables.read(folder, "landing_files")
    for file in sorted(
        files, key=lambda row: (row["source_name"], row["fetched_at"], row["file_id"])
    ):
        if source := sources.get(file["source_name"]):
            headers, *records = split_records(
                file["content"], source["feed"] == "overrides"
            ) or [[]]
            matched_payloads.append(
                Payload(file["file_id"], source, file["content"], headers, records)
            )
    return matched_payloads


def current(files: list[Payload]) -> list[Payload]:
    return list({file.name: file for file in files if file.content}.values())


def get_consecutive_file_pairs(files: list[Payload]) -> list[tuple[Payload, Payload]]:
    return [(old, new) for old, new in pairwise(files) if old.name == new.name]


def snake(heading: str) -> str:
    ascii_text = "".join(filter(str.isascii, unicodedata.normalize("NFKD", heading)))
    return "_".join(re.findall("[a-z0-9]+", ascii_text.lower()))


@pytest.fixture(params=["larger", "awkward"])
def dataset(request):
    return request.param


@pytest.fixture
def folder(folders, dataset):
    return folders[dataset]


@pytest.fixture
def returned(outputs, dataset):
    return lambda job: Counter(outputs.tuples(job, dataset))


def test_read_activity_csv(returned, folder):
    files = payloads(folder, feed="activity")
    expected = [
        (file.file_id, file.name, *fields)
        for file in files
        for fields in file.cells(ACTIVITY_HEADERS)
    ]
    assert returned("read_activity_csv") == Counter(expected)


def test_read_commented_csv(returned, folder):
    expected = [
        (file.file_id, *fields, (flag or "").strip().lower() == "true")
        for file in payloads(folder, feed="overrides")
        for *fields, flag in file.cells(
            tables.COLUMNS["location_overrides"].split()[1:]
        )
    ]
    assert returned("read_commented_csv") == Counter(expected)


def test_contract_validation_results(returned, folder):
    expected = [
        (
            file.file_id,
            file.name,
            len(file.records),
            file.source["min_rows"] or 0,
            "|".join(file.missing),
            file.verdict,
        )
        for file in payloads(folder, enabled=True)
    ]
    assert returned("landing_contract_check") == Counter(expected)


def test_header_normalization(returned, folder):
    files = [file for file in payloads(folder, enabled=True) if file.source["feed"]]
    header_counts = Counter(
        (file.source["feed"], header) for file in files for header in set(file.headings)
    )
    rows = returned("normalise_headings")
    assert sorted(row[:4] for row in rows) == sorted(
        (*key, count, snake(key[1])) for key, count in header_counts.items()
    )
    staged_names = {row[:2]: row[4] for row in rows}
    assert staged_names["activity", "VALUE"] == "metric_value"
    assert staged_names["returns", "Stays (№)"] == "stays_no"


def test_schema_drift(returned, folder):
    expected = []
    for old, new in get_consecutive_file_pairs(
        [file for file in payloads(folder, enabled=True) if file.content]
    ):
        for header in {*old.headings, *new.headings}:
            old_pos, new_pos = (
                file.headings.index(header) + 1 if header in file.headings else None
                for file in (old, new)
            )
            if old_pos != new_pos:
                change_type = (
                    "added"
                    if old_pos is None
                    else "removed" if new_pos is None else "moved"
                )
                expected.append(
                    (
                        new.name,
                        new.file_id,
                        old.file_id,
                        header,
                        change_type,
                        old_pos,
                        new_pos,
                    )
                )
    assert returned("landing_schema_drift") == Counter(expected)


def test_snapshot_diff(returned, folder):
    expected = []
    for old, new in get_consecutive_file_pairs(
        [
            f
            for f in payloads(folder, enabled=True, feed="activity")
            if f.verdict == "ok"
        ]
    ):
        before, after = (
            {row[2:5]: row[5] for row in file.cells(ACTIVITY_HEADERS) if all(row[2:5])}
            for file in (old, new)
        )
        for key in dict(before.items() ^ after.items()):
            change_type = (
                "insert"
                if key not in before
                else "delete" if key not in after else "update"
            )
            expected.append(
                (
                    new.name,
                    new.file_id,
                    old.file_id,
                    *key,
                    change_type,
                    before.get(key),
                    after.get(key),
                )
            )
    assert returned("landing_snapshot_diff") == Counter(expected)


def test_latest_file_per_source_is_staged_independently(spark, folders, tmp_path):
    staged_df = jobs.stage_landing_zone(
        spark, folders["awkward"], str(tmp_path / "out")
    )
    files = current(payloads(folders["awkward"], enabled=True, feed="activity"))
    expected = []
    for file in (file for file in files if file.verdict == "ok"):
        single_file_dir = tables.write(
            tmp_path / file.name,
            hospital_activity=[(*row, None) for row in file.cells(ACTIVITY_HEADERS)],
        )
        lineage = (file.name, file.file_id, sha256(file.content.encode()).hexdigest())
        rows = run_reference_sql("stage_hospital_activity", single_file_dir).select(
            ["line_no", *staged_df.columns[4:]]
        )
        expected += [(*lineage, *row.values()) for row in rows.to_pylist()]
    assert expected and sorted(staged_df.collect()) == sorted(expected)
    rejected_df = (
        Workspace(spark, str(tmp_path / "out"))
        .staged.read("refused_files")
        .select("source_name", "verdict")
    )
    assert dict(rejected_df.collect()) == {
        "shrunk": "too_few_rows",
        "renamed": "missing_columns",
    }


def test_yearly_returns(returned, folder):
    stays = defaultdict(dict)
    for file in sorted(
        current(payloads(folder, enabled=True, feed="returns")),
        key=lambda file: file.file_id,
    ):
        for _, *fields in file.cells(
            ["area_territory", "financial_year", "peer_group", "stays_no"], snake
        ):
            code, year, group, raw_count = ((field or "").strip() for field in fields)
            digits = raw_count.replace(",", "")
            if code and group and re.fullmatch(r"\d{4}[-–]\d\d", year):
                stays[code, int(year[:4])][group] = (
                    int(digits) if re.fullmatch("[0-9]{1,12}", digits) else None
                )
    location_keys = {
        row["source_location_code"]: row["location_key"]
        for row in run_reference_sql("place_keys", folder).to_pylist()
    }
    admissions = defaultdict(float)
    for fact in run_reference_sql("activity_readings", folder).to_pylist():
        if (
            fact["indicator_code"] == "weekly_all_hospital_new_admissions"
            and fact["reported_value"] is not None
        ):
            day = fact["event_date"]
            admissions[
                fact["source_location_code"], day.year - (day < date(day.year, 7, 1))
            ] += fact["reported_value"]
    expected = []
    for (code, year), groups in stays.items():
        counts = [count for count in groups.values() if count is not None]
        metrics = (
            len(groups),
            len(groups) - len(counts),
            sum(counts) if counts else None,
            admissions.get((code, year)),
        )
        expected.append((code, location_keys.get(code, -1), year, *metrics))
    assert returned("add_yearly_returns") == Counter(expected)


def test_only_newer_non_empty_payload_replaces_stored_payload(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path / "out"))
    fetches = [(10, "a", "a"), (11, "", "a"), (9, "old", "a"), (12, "old", "old")]
    for file_id, (day, content, expected_content) in enumerate(fetches):
        folder = tables.write(
            tmp_path / str(file_id),
            source_registry=[
                ("s", "activity", "https://s.example", True, [], 0, None, None, None)
            ],
            landing_files=[
                (
                    file_id,
                    f"run-{file_id}",
                    "s",
                    datetime(2024, 7, day),
                    "raw/s.csv",
                    content,
                )
            ],
        )
        jobs.ingest_landing_files(spark, folder, workspace.root)
        assert [row.content for row in workspace.landing.read(PAYLOADS).collect()] == [
            expected_content
        ]
    manifest_df = parse_manifest(Manifest(workspace, folder).lines())
    entries_df = manifest_df.select(
        "line_no", "run_id", "fetched_at_utc", "bytes_downloaded", "content_changed"
    )
    assert sorted(entries_df.collect()) == [
        (1, "run-0", datetime(2024, 7, 10), 1, True),
        (2, "run-2", datetime(2024, 7, 9), 3, True),
        (3, "run-3", datetime(2024, 7, 12), 3, False),
    ]


def test_offline_run_logs_cached_sources_and_fails_on_missing_sources(
    spark, folders, tmp_path
):
    workspace = Workspace(spark, str(tmp_path))
    ingest_results = jobs.ingest_offline(
        spark, folders["awkward"], workspace.root
    ).collect()
    manifest_rows = spark.read.json(workspace.path("manifest")).collect()
    assert {row.source_name for row in manifest_rows} == {
        row.source_name for row in ingest_results
    } - {"unfetched"}
    assert len({row.run_id for row in manifest_rows}) == 1
    assert {
        (row.from_cache, row.attempts, row.http_status) for row in manifest_rows
    } == {(True, 0, None)}
    assert workspace.landing.current().notes["status"] == "failed"
    assert PAYLOADS not in workspace.landing.current()


def test_ingestion_is_idempotent(spark, folders, tmp_path):
    manifest = Manifest(Workspace(spark, str(tmp_path)), folders["awkward"])
    first_run, second_run = (
        (
            sorted(
                jobs.ingest_landing_files(
                    spark, folders["awkward"], str(tmp_path)
                ).collect()
            ),
            manifest.lines().count(),
        )
        for _ in range(2)
    )
    assert first_run == second_run


def test_offline_jobs_reuse_previously_ingested_payloads(
    spark, outputs, folders, tmp_path
):
    workspace_dir = str(tmp_path / "workspace")
    jobs.ingest_landing_files(spark, folders["awkward"], workspace_dir)
    registry_only_dir = tables.write(
        tmp_path / "later", source_registry=tables.awkward()["source_registry"]
    )
    for name in ("ingest_offline", "stage_landing_zone"):
        actual, expected = getattr(jobs, name)(
            spark, registry_only_dir, workspace_dir
        ).collect(), outputs.rows(name, "awkward")
        assert Counter(row.sha256 for row in actual) == Counter(
            row["sha256"] for row in expected
        )


@pytest.mark.parametrize("name", ["ingest_offline", "validate_source_registry"])
def test_failed_run_writes_output_and_exits_with_code_1(spark, folders, tmp_path, name):
    assert (
        main(
            [
                "run",
                name,
                "--data",
                folders["awkward"],
                "--output",
                str(tmp_path / "rows"),
            ]
        )
        == 1
    )
    assert spark.read.parquet(str(tmp_path / "rows")).count() > 0


def test_rebuild_from_landing_matches_build_from_raw_records(spark, folder, tmp_path):
    files = sorted(
        (file for file in current(payloads(folder, enabled=True))),
        key=lambda file: file.file_id,
    )
    feeds = {name: [] for name in RAW_TABLES.values()}
    lineage = []
    for file in (file for file in files if file.verdict == "ok"):
        name, headers = RAW_TABLES[file.source["feed"]], [
            snake(header) for header in file.headings
        ]
        for record_no, record in enumerate(file.records, 1):
            fields = dict(reversed([*zip(headers, record + [""] * len(headers))]))
            feeds[name].append(
                (
                    len(lineage),
                    *(
                        fields.get(column) or None
                        for column in tables.COLUMNS[name].split()[1:]
                    ),
                )
            )
            lineage.append(
                {
                    "file_id": file.file_id,
                    "source_name": file.name,
                    "record_no": record_no,
                }
            )
    raw_dir = tables.write(tmp_path / "raw", **feeds)
    key_columns = ["source_location_code", "event_date", "indicator_code"]
    staged_rows = sorted(
        run_reference_sql("stage_hospital_activity", raw_dir).to_pylist(),
        key=lambda row: row["line_no"],
    )
    latest_line_by_key = {
        (row[key_columns[0]], row[key_columns[1]], row["base_indicator_code"]): row[
            "line_no"
        ]
        for row in staged_rows
        if row["metric_value"] >= 0
    }
    regions = {
        row["location_key"]: row["region"]
        for row in run_reference_sql("dim_location", raw_dir).to_pylist()
    }

    workspace = Workspace(spark, str(tmp_path / "workspace"))
    rebuilt_facts = {
        row[:3]: row.asDict()
        for row in rebuild_from_landing(spark, folder, workspace.root).collect()
    }
    assert rebuilt_facts and rebuilt_facts.keys() == latest_line_by_key.keys()
    for fact in run_reference_sql("fct_hospital_activity", raw_dir).to_pylist():
        key = tuple(fact[name] for name in key_columns)
        actual, expected = rebuilt_facts[key], fact | lineage[
            latest_line_by_key[key]
        ] | {"region": regions[fact["location_key"]]}
        assert actual == pytest.approx(
            {name: expected.get(name, value) for name, value in actual.items()}
        )
    manifest_df = spark.read.json(workspace.path("manifest")).filter(
        "duration_seconds > 0"
    )
    assert sorted(row.file_id for row in manifest_df.collect()) == [
        file.file_id for file in files
    ]


def test_rebuild_can_fail_fast_on_rejected_sources(spark, folders, tmp_path):
    with pytest.raises(ContractError, match="refused_sources"):
        rebuild_from_landing(
            spark, folders["awkward"], str(tmp_path), stop_on_refusals=True
        )
    workspace = Workspace(spark, str(tmp_path))
    reasons = {
        row.source_name: row.verdict
        for row in workspace.audit.read("refused_sources").collect()
    }
    assert (
        reasons.items()
        >= {
            "unfetched": "missing",
            "shrunk": "too_few_rows",
            "renamed": "missing_columns",
        }.items()
    )
    assert workspace.staged.current().version == 0
