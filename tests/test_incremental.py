import random

import pytest
from pyspark.sql.functions import lit

from tests import tables
from tests.comparison import assert_matches_sql
from tests.tables import line
from wardhouse.errors import ConflictError
from wardhouse.incremental import ledger, maintenance
from wardhouse.incremental.maintenance import FACTS, MONTHS, PLACES
from wardhouse.sources.literals import create_local_dataframe
from wardhouse.sources.store import Store


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def load(store, apply_batch, records):
    draft = store.draft()
    apply_batch(
        draft,
        store.spark.createDataFrame(tables.as_arrow("hospital_activity", records)),
    )
    return draft


def read_latest_changes(store, table_name):
    return store.spark.read.parquet(
        store.folder.path(store.current().tables[table_name].changes[-1])
    )


def test_out_of_order_incremental_loads_match_full_build(store, folders, monkeypatch):
    monkeypatch.setattr(ledger, "MAX_LOADS", 2)
    records = tables.awkward()["hospital_activity"]
    random.Random(1).shuffle(records)
    for offset in range(3):
        load(store, maintenance.merge_facts, records[offset::3]).publish()
    assert len(store.current().tables[ledger.LEDGER].folders) == 2
    assert_matches_sql(
        store.read(FACTS).toArrow(), "activity_readings", folders["awkward"]
    )

    load(store, maintenance.merge_facts, records[::3]).publish()
    assert read_latest_changes(store, FACTS).isEmpty()


def test_delete_supersedes_late_arriving_older_record(store):
    load(store, maintenance.merge_facts, [line(1, "2021-01-01", 5)]).publish()
    pending_draft = load(store, maintenance.merge_facts, [line(9, "2021-01-01", -1)])
    assert store.read(FACTS).count() == 1
    pending_draft.publish()
    load(
        store,
        maintenance.merge_facts,
        [line(4, "2021-01-01", 6), line(10, "2021-01-01", "NA")],
    ).publish()
    assert store.read(FACTS).isEmpty()


def test_refresh_writes_only_affected_months(store):
    load(
        store,
        maintenance.refresh_months,
        [line(month, f"2021-0{month}-01", 50) for month in (1, 2, 3)],
    ).publish()
    for _ in range(2):
        load(
            store,
            maintenance.refresh_months,
            [line(4, "2021-02-01", 7), line(5, "2021-03-01", -1)],
        ).publish()
        assert sorted(
            row.year_month for row in read_latest_changes(store, MONTHS).collect()
        ) == ["2021-02", "2021-03"]
        monthly_df = store.read(MONTHS).select(
            "year_month", "peak_value", "was_refreshed"
        )
        assert sorted(monthly_df.collect()) == [
            ("2021-01", 50, False),
            ("2021-02", 7, True),
        ]


def test_location_upsert_preserves_surrogate_keys(outputs, folders, dataset):
    overrides = sorted(
        tables.read(folders[dataset], "location_overrides"),
        key=lambda row: -row["line_no"],
    )
    expected = {
        o["source_code"]: (o["location_name"], o["location_type"], o["region"], "kept")
        for o in overrides
    }
    expected.pop(None, None)
    for country in outputs.rows("stage_country_codes", dataset):
        action = "updated" if country["alpha_3"] in expected else "inserted"
        expected[country["alpha_3"]] = (
            country["country_name"],
            "Country",
            country["region"],
            action,
        )

    rows = outputs.tuples("upsert_locations", dataset)
    assert {row[0]: row[3:] for row in rows} == expected
    assert len({row[1] for row in rows if row[1] >= 0}) == len(rows)
    assert all(
        initial_key == (None if action == "inserted" else key)
        for _, key, initial_key, *_, action in rows
    )


def test_surrogate_key_depends_only_on_location_code(outputs):
    sample_keys, edge_case_keys = (
        {row[0]: row[1] for row in outputs.tuples("upsert_locations", name)}
        for name in ("sample", "awkward")
    )
    assert sample_keys["XAV"] == edge_case_keys["XAV"]


def test_surrogate_key_collision_raises_conflict_error(spark, store):
    location_df = create_local_dataframe(
        spark, [("XAV",)], "source_location_code string"
    )
    colliding_key_columns = {
        "location_key": maintenance.place_key(lit("XBR")),
        "written_in": lit(1),
    }
    store.replace(PLACES, location_df.withColumns(colliding_key_columns))
    with pytest.raises(ConflictError, match="2 codes share the key"):
        maintenance.upsert_places(store.draft(), location_df.replace("XAV", "XBR"))
    assert store.read(PLACES).count() == 1
