from collections import defaultdict
from statistics import median

import pytest

from tests import tables
from tests.comparison import run_reference_sql
from tests.tables import line
from wardhouse.errors import ContractError
from wardhouse.sources.workspace import Workspace
from wardhouse.staging import jobs
from wardhouse.staging.run import UNRECOGNISED_TABLE, read_feeds, stage_feeds


@pytest.fixture
def store(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "out")).staged


@pytest.fixture
def feeds(spark, tmp_path):
    lines = [line(1, "2021-01-01", 5), line(2, "2021-01-01", 6, "Daily ventilator use")]
    return read_feeds(spark, tables.write(tmp_path / "in", hospital_activity=lines))


def test_unrecognised_labels_are_quarantined_and_reported(store, feeds, caplog):
    release = stage_feeds(store, feeds)
    assert [row.line_no for row in release.read("staged_activity").collect()] == [1]
    assert [row.line_no for row in release.read(UNRECOGNISED_TABLE).collect()] == [2]
    assert "Daily ventilator use" in caplog.text


@pytest.mark.parametrize(
    ("floors", "complaint"),
    [
        ({"hospital_activity": 2}, "ventilator"),
        ({"hospital_activity": 3}, "floor of 3"),
    ],
)
def test_strict_mode_raises_without_publishing(store, feeds, floors, complaint):
    with pytest.raises(ContractError, match=complaint):
        stage_feeds(store, feeds, strict=True, floors=floors)
    assert store.current().version == 0


def test_contract_error_lists_missing_columns(store, feeds):
    with pytest.raises(
        ContractError,
        match="population_estimates lacks the expected columns: year, value",
    ):
        stage_feeds(
            store,
            {
                **feeds,
                "population_estimates": feeds["population_estimates"].drop(
                    "year", "value"
                ),
            },
        )


def test_every_line_is_either_accepted_or_rejected(outputs, folders, dataset):
    accepted = [
        row["line_no"]
        for row in outputs.rows("stage_hospital_activity", dataset)
        if not row["is_negative_value"]
    ]
    rejected = [row["line_no"] for row in outputs.rows("activity_rejects", dataset)]
    source_line_numbers = [
        row["line_no"] for row in tables.read(folders[dataset], "hospital_activity")
    ]
    assert sorted(accepted + rejected) == sorted(source_line_numbers)


@pytest.mark.parametrize("threshold", [10.0, 2.0])
def test_iterative_outlier_removal_matches_reference(
    spark, folders, dataset, threshold
):
    series = defaultdict(list)
    for row in run_reference_sql(
        "stage_hospital_activity", folders[dataset]
    ).to_pylist():
        series[row["source_location_code"], row["source_indicator_label"]].append(
            row["metric_value"]
        )

    def compute_expected_stats(values):
        counts = []
        while not counts or len(values) < counts[-1]:
            counts.append(len(values))
            median_value = median(values)
            mad = median(abs(value - median_value) for value in values)
            values = [
                value
                for value in values
                if mad == 0 or 0.6745 * abs(value - median_value) / mad <= threshold
            ]
        return (
            counts[0],
            len(counts) - 1,
            counts[0] - counts[:2][-1],
            counts[0] - counts[-1],
            median_value,
            mad,
            max(values),
        )

    actual = jobs.repeated_outlier_screen(spark, folders[dataset], threshold).collect()
    assert sorted(actual) == sorted(
        (*key, *compute_expected_stats(values)) for key, values in series.items()
    )
