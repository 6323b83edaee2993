"""Tests for the streaming flows, one micro-batch at a time. Each delivery restarts from the checkpoint."""

import os
from dataclasses import replace
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import tables
from tests.tables import BEDS, line
from wardhouse.errors import ConflictError
from wardhouse.sources.literals import create_local_dataframe
from wardhouse.sources.store import Store
from wardhouse.sources.tables import read_table
from wardhouse.streaming import flows, jobs, runner

DAY = "2021-01-01"
RATE_LABEL = f"{BEDS} per million"


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def deliver(spark, store, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def run(flow, *records):
        pq.write_table(
            tables.as_arrow("hospital_activity", records),
            inbox / f"{records[0][0]}.parquet",
        )
        runner.process_available_records(
            flow, runner.read_inbox(spark, flow, str(inbox), 1), store
        )
        return store.read(flow.table).collect()

    return run


def test_replay_runs_multiple_batches_and_requires_empty_store(spark, store, folders):
    manifest_df = read_table(spark, folders["sample"], "ingestion_manifest")
    runner.replay(flows.source_state(), manifest_df, store)
    assert store.current().notes["batch_id"] >= 2
    with pytest.raises(ConflictError):
        runner.replay(flows.source_state(), manifest_df, store)


def test_running_query_picks_up_new_inbox_files(spark, store, tmp_path):
    flow = flows.monthly_activity()
    inbox = tmp_path / "live"
    inbox.mkdir()
    [query] = runner.start(
        flow,
        runner.read_inbox(spark, flow, str(inbox), 10),
        store,
        processingTime="1 second",
    )
    try:
        for line_no, value in enumerate([500, 5]):
            pending_path = tmp_path / "pending.parquet"
            pq.write_table(
                tables.as_arrow("hospital_activity", [line(line_no, DAY, value)]),
                pending_path,
            )
            pending_path.rename(inbox / f"{line_no}.parquet")
            while store.current().notes.get("batch_id") != line_no:
                query.processAllAvailable()
            assert store.read(flow.table).first().peak_value == value
    finally:
        query.stop()


@pytest.mark.parametrize("was_published", [False, True])
def test_failed_batch_is_applied_exactly_once(spark, deliver, was_published):
    flow = flows.feed_health(
        create_local_dataframe(spark, [("XAV",)], "source_location_code string")
    )

    def process_then_fail(draft, batch_df):
        flow.absorb(draft, batch_df)
        if was_published:
            draft.publish(batch_id=0)
        raise OSError("the machine went away")

    with pytest.raises(StreamingQueryException, match="went away"):
        deliver(replace(flow, absorb=process_then_fail), line(1, DAY, 5))
    [weekly_health] = deliver(flow, line(2, DAY, 5, code="XZZ"))
    assert (weekly_health.line_count, weekly_health.unmatched_lines) == (2, 1)


def test_rejects_checkpoint_that_does_not_match_table(deliver, store):
    store.draft().publish(batch_id=7)
    with pytest.raises(StreamingQueryException, match="the table at batch 7"):
        deliver(flows.monthly_activity(), line(1, DAY, 5))


def test_late_record_is_counted_but_does_not_overwrite_latest(deliver, store):
    deliver(flows.latest_values(), line(5, DAY, 50), line(6, DAY, "NA"))
    [latest] = deliver(
        flows.latest_values(), line(1, DAY, 10), line(7, DAY, 1, "Daily ventilator use")
    )
    assert (latest.line_no, latest.metric_value, latest.times_sent) == (5, 50, 2)
    assert dict(
        runner.read_quarantine(store).select("line_no", "reason").collect()
    ) == {6: "unusable", 7: "unknown_label"}


def test_alert_requires_count_and_rate_and_tracks_corrections(spark, deliver):
    population_df = create_local_dataframe(
        spark,
        [("XAV", 2021, 10**6)],
        "source_location_code string, calendar_year int, population bigint",
    )
    flow = flows.rate_alerts(population_df)
    assert deliver(flow, line(1, DAY, 10)) == []
    assert [
        alert.rate_variance_pct for alert in deliver(flow, line(2, DAY, 5, RATE_LABEL))
    ] == [100]
    assert len(deliver(flow, line(3, DAY, 10, RATE_LABEL, fetched="2021-07-01"))) == 1
    assert deliver(flow, line(4, DAY, 10, RATE_LABEL)) == []


def test_late_record_merges_sessions_exactly_ten_days_away(deliver):
    flow = flows.delivery_spells()
    timestamps = ["2021-06-01", "2021-06-21", "2021-07-01T00:00:00.000001"]
    assert (
        len(
            deliver(
                flow,
                *(
                    line(line_no, DAY, 5, fetched=ts)
                    for line_no, ts in enumerate(timestamps)
                ),
            )
        )
        == 3
    )
    merged_session, _ = sorted(deliver(flow, line(9, DAY, "NA", fetched="2021-06-11")))
    assert merged_session == ("XAV", datetime(2021, 6, 1), datetime(2021, 6, 21), 3)


def test_batch_writes_only_changed_sessions(spark, deliver, store):
    flow = flows.delivery_spells()
    deliver(flow, *(line(line_no, DAY, 5, code=f"P{line_no}") for line_no in range(50)))
    assert len(deliver(flow, line(50, DAY, 5, code="P7"))) == 50
    [change_set] = store.current().tables[flow.table].changes
    assert spark.read.parquet(store.folder.path(change_set)).count() == 1


def test_change_set_contains_only_corrected_records(spark, deliver, store):
    flow = flows.latest_values()
    deliver(flow, line(1, DAY, 1), line(2, "2021-01-02", 2))
    deliver(
        flow, line(3, DAY, 3), line(4, "2021-01-03", 4), line(5, DAY, 5, code="XZZ")
    )
    [change_set] = store.current().tables[flow.table].changes
    assert [
        row.line_no
        for row in spark.read.parquet(store.folder.path(change_set)).collect()
    ] == [3]
    latest_rows = deliver(
        flow, line(6, f" {DAY} ", 6, code=" XAV"), line(0, "2021-01-03", 0)
    )
    assert sorted((row.line_no, row.times_sent) for row in latest_rows) == [
        (2, 1),
        (4, 2),
        (5, 1),
        (6, 3),
    ]
    assert not store.folder.exists(f"checkpoints/{flow.table}/state")


@pytest.fixture
def alerts(spark):
    schema = "source_location_code string, calendar_year int, population bigint"
    return flows.rate_alerts(
        create_local_dataframe(spark, [("XAV", 2021, 10**6)], schema)
    )


def test_alert_inputs_are_compacted_and_only_affected_alerts_are_written(
    deliver, store, alerts, monkeypatch
):
    monkeypatch.setattr(flows, "MAX_CHANGE_SETS", 1, raising=False)
    next_day = "2021-01-02"
    deliver(
        alerts,
        line(5, DAY, 10),
        line(6, next_day, 30),
        line(7, next_day, 10, RATE_LABEL),
    )
    assert not store.folder.exists(f"checkpoints/{alerts.table}/state")
    alert_rows = deliver(alerts, line(1, DAY, 5), line(2, DAY, 5, RATE_LABEL))
    assert sorted(alert.rate_variance_pct for alert in alert_rows) == [100, 200]
    assert store.current().stored_rows(alerts.table) == 2
    assert sorted(
        row.line_no for row in store.read(flows.REPORT_LINES_TABLE).collect()
    ) == [2, 5, 6, 7]
    assert [alert.rate_variance_pct for alert in deliver(alerts, line(8, DAY, -1))] == [
        200
    ]


def test_alert_flow_cannot_resume_without_report_lines_table(
    spark, deliver, store, alerts
):
    store.replace(alerts.table, spark.range(1))
    with pytest.raises(StreamingQueryException, match="alerts without their lines"):
        deliver(alerts, line(1, DAY, 5))


def write_log(spark, log_dir, make_table) -> int:
    """Write log files with glob characters in their names, each a month older than the last. Return the file count."""
    log_dir.mkdir()
    num_files = 4 * spark.sparkContext.defaultParallelism
    for index in range(num_files):
        path = log_dir / f"{index:04d},(a)^.parquet"
        pq.write_table(make_table(index), path)
        os.utime(path, (0, (num_files - index) * 30 * 86400))
    return num_files


@pytest.mark.parametrize(("line_type", "copies"), [(pa.int64(), 0), (pa.int32(), 1)])
def test_multi_file_log_is_copied_only_when_types_need_casting(
    spark, tmp_path, monkeypatch, line_type, copies
):
    def make_manifest_entry(line_no):
        return pa.table(
            {
                "line_no": pa.array([line_no], line_type),
                "line": ['{"source_name": "beds"}'],
            }
        )

    num_files = write_log(
        spark, tmp_path / "ingestion_manifest.parquet", make_manifest_entry
    )
    monkeypatch.setattr(runner, "scratch_path", lambda _: str(tmp_path / "copy"))
    [state] = jobs.stream_source_state(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect()
    assert (state.line_count, state.last_line_no) == (num_files, num_files - 1)
    assert (
        Store(spark, str(tmp_path / "out/streams/source_state"))
        .current()
        .notes["batch_id"]
        == 3
    )
    assert len(list(tmp_path.glob("copy"))) == copies


def test_in_place_replay_pairs_count_and_rate_across_restart(
    spark, store, alerts, tmp_path
):
    def make_count_or_rate(index):
        return tables.as_arrow(
            "hospital_activity",
            [line(index, DAY, index, RATE_LABEL) if index else line(0, DAY, 0)],
        )

    log_dir = tmp_path / "log"
    num_files = write_log(spark, log_dir, make_count_or_rate)
    [alert] = runner.replay(
        alerts, spark.read.parquet(str(log_dir)), store, str(log_dir)
    ).collect()
    assert (
        alert.reported_value,
        alert.reported_per_million,
        alert.rate_variance_pct,
    ) == (0, num_files - 1, -100)
    assert sorted(
        row.line_no for row in store.read(flows.REPORT_LINES_TABLE).collect()
    ) == list(range(num_files))
