from itertools import product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, when

from wardhouse.errors import (
    ConfigurationError,
    ConflictError,
    ContractError,
    MissingTableError,
)
from wardhouse.operators.changes import DELETED
from wardhouse.sources import csv_files
from wardhouse.sources.literals import create_local_dataframe
from wardhouse.sources.scratch import materialize, get_checkpoint_dir
from wardhouse.sources.store import MAX_CHANGE_SETS, Store
from wardhouse.sources.tables import open_table, read_table


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def test_draft_is_invisible_until_published(spark, store):
    store.replace("a", spark.range(1))
    snapshot = store.current()
    draft = store.draft()
    draft.replace("a", spark.range(2))
    draft.replace("b", spark.range(3))
    assert store.read("a").count() == 1
    with pytest.raises(MissingTableError):
        store.read("b")
    draft.publish()
    assert store.current().row_counts(["a", "b"]) == {"a": 2, "b": 3}
    assert snapshot.read("a").count() == 1


def test_failed_write_leaves_table_unchanged(spark, store):
    store.replace("a", spark.range(5))
    with pytest.raises(Exception, match="halfway"):
        store.replace(
            "a",
            spark.range(100).select(
                when(col("id") < 50, 1).otherwise(raise_error("halfway"))
            ),
        )
    assert store.read("a").count() == 5


def test_publishing_second_concurrent_draft_raises_conflict(store):
    first, second = store.draft(), store.draft()
    first.publish()
    with pytest.raises(ConflictError):
        second.publish()


def test_merges_apply_in_order_and_are_compacted(spark, store):
    expected = {}
    for step in range(MAX_CHANGE_SETS + 2):
        changes = [(step % 4, step, False), ((step + 2) % 4, None, True)]
        draft = store.draft()
        draft.merge(
            "t",
            create_local_dataframe(spark, changes, f"k int, v int, {DELETED} boolean"),
            ["k"],
        )
        expected[step % 4] = step
        expected.pop((step + 2) % 4, None)
        assert sorted(draft.publish().read("t").collect()) == sorted(expected.items())
    assert len(store.current().tables["t"].changes) == 1


def test_unused_folders_exclude_those_referenced_by_retained_releases(spark, store):
    old_df = store.replace("a", spark.range(1))
    unpublished_df = store.draft().replace("a", spark.range(2))
    draft = store.draft()
    draft.replace_split(["a", "b"], spark.range(3), lit("a"))
    draft.merge("a", spark.range(5), ["id"])
    assert draft.publish().row_counts(["a", "b"]) == {"a": 5, "b": 0}

    def get_data_dir(df):
        return str(Path(urlparse(df.inputFiles()[0]).path).parent)

    assert store.unused_folders(oldest_kept=1) == [get_data_dir(unpublished_df)]
    assert set(store.unused_folders(oldest_kept=9)) == {
        get_data_dir(old_df),
        get_data_dir(unpublished_df),
    }


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Build synthetic strings from tokens that CSV dialects handle differently.
    tokens = [
        "",
        " ",
        "\t",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "#",
        "\0",
        "\ufeff",
        "NA",
        "島",
    ]
    texts = [None, "x" * 50_000, *map("".join, product(tokens, repeat=3))]
    rows = [(text, str(index), text) for index, text in enumerate(texts)]
    path = str(tmp_path / "landed")
    assert csv_files.write_csv(
        create_local_dataframe(spark, rows, "first string, n string, last string"), path
    ).records == len(rows)
    assert (
        sorted(
            csv_files.read_csv(spark, path, ["first", "n", "last"]).collect(),
            key=lambda row: int(row.n),
        )
        == rows
    )


def test_source_csv_rows_are_numbered_in_file_order(spark, tmp_path):
    folder = tmp_path / "population_estimates.csv"
    folder.mkdir()
    header = "Country Name,Country Code,Year,Value\r\n"
    (folder / "a.csv").write_text(
        f'\ufeff{header}"Avrelune, North",NA,2020,007\r\n', "utf-8"
    )
    (folder / "b.csv").write_text(
        header + "".join(f"B,XBR,2020,{n}\r\n" for n in range(50)), "utf-8"
    )
    df = read_table(spark, str(tmp_path), "population_estimates")
    assert df.columns == ["line_no", "country_name", "country_code", "year", "value"]
    second_file_rows = [(n + 2, "B", "XBR", "2020", str(n)) for n in range(50)]
    assert sorted(df.collect()) == [
        (1, "Avrelune, North", "NA", "2020", "007"),
        *second_file_rows,
    ]


def test_overrides_file_allows_comments(spark, tmp_path):
    (tmp_path / "location_overrides.csv").write_text(
        "# kept by hand\nsource_code,region\n# note\nPUB_A,Ward #1\n"
    )
    assert open_table(spark, str(tmp_path), "location_overrides").collect() == [
        (1, "PUB_A", "Ward #1")
    ]
    with pytest.raises(ContractError, match="location_name, location_type"):
        read_table(spark, str(tmp_path), "location_overrides")
    with pytest.raises(MissingTableError):
        read_table(spark, str(tmp_path), "country_codes")


@pytest.mark.parametrize("line_break", [" ", "\n", "\r\n"])
def test_single_csv_file_is_read_in_multiple_partitions(
    session_with, tmp_path, line_break
):
    # Synthetic fields: quoted values, one spanning several input splits, and a literal quote in an unquoted field.
    raw_to_parsed = {
        '"a, ""b""\n# c"': 'a, "b"\n# c',
        '"\n\n"': "\n\n",
        '5" pipe': '5" pipe',
        '""': None,
        "plain": "plain",
    }
    fields = [*raw_to_parsed.items()] * 600
    fields[1500] = ('"' + "x,y\n" * 4000 + '"', "x,y\n" * 4000)
    records = "".join(
        f'{n},{raw.replace(chr(10), line_break)}\r\n# a,"note\n'
        for n, (raw, _) in enumerate(fields)
    )
    (tmp_path / "location_overrides.csv").write_bytes(f"n,text\n{records}".encode())
    spark = session_with(
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = open_table(spark, str(tmp_path), "location_overrides")
    expected = [
        (n + 1, str(n), text and text.replace("\n", line_break))
        for n, (_, text) in enumerate(fields)
    ]
    assert sorted(df.collect()) == expected
    assert (
        max(
            row_count
            for _, row_count in df.groupBy(spark_partition_id()).count().collect()
        )
        < len(fields) / 3
    )


def test_rejects_truncated_csv_and_mismatched_headers(spark, tmp_path):
    (tmp_path / "cut.csv").write_text('a,b\n1,"open\n')
    (tmp_path / "mixed.csv").mkdir()
    for name in ("a", "b"):
        (tmp_path / "mixed.csv" / name).write_text(f"{name}\n1\n")
    for name, expected_error in (
        ("cut", "inside a quoted field"),
        ("mixed", "other headings"),
    ):
        with pytest.raises(ContractError, match=expected_error):
            open_table(spark, str(tmp_path), name)
