import random
import zlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import rows, tuples
from wardhouse.errors import ConfigurationError
from wardhouse.llm import jobs
from wardhouse.llm.flow import plan_transfers
from wardhouse.llm.sharding import Shards, reshard

SHARD_SIZE_LISTS = st.lists(st.integers(0, 30), min_size=1, max_size=9)


def write_shards(folder: Path, shards, **extra_columns) -> str:
    folder.mkdir()
    for shard_id, docs in enumerate(shards):
        ids = pa.array([doc[0] for doc in docs], pa.int64())
        texts = pa.array([doc[1] for doc in docs], pa.string())
        extra_arrays = {
            name: pa.array([value] * len(docs), pa.string())
            for name, value in extra_columns.items()
        }
        pq.write_table(
            pa.table({"doc_id": ids, "text": texts, **extra_arrays}),
            folder / f"part {shard_id}.parquet",
        )
    return str(folder)


def get_validated_shard_sizes(sharded_rows):
    """Return each shard's size in bytes, asserting that its slots are contiguous from 0."""
    sizes = Counter()
    for shard in {row["shard"] for row in sharded_rows}:
        rows_in_shard = [row for row in sharded_rows if row["shard"] == shard]
        assert sorted(row["slot"] for row in rows_in_shard) == list(
            range(len(rows_in_shard))
        )
        sizes[shard] = sum(
            row["size"] if "law" in row else len((row["text"] or "").encode()) + 8
            for row in rows_in_shard
        )
    return sizes


@settings(database=None, deadline=None, max_examples=300)
@given(SHARD_SIZE_LISTS, SHARD_SIZE_LISTS)
def test_plan_minimizes_bytes_moved_then_cross_zone_traffic(sizes, capacities):
    assume(sum(sizes) <= sum(capacities))
    transfers = plan_transfers(sizes, capacities, lambda shard: shard % 3)
    assert [
        sum(n for source, _, n in transfers if source == shard)
        for shard in range(len(sizes))
    ] == sizes
    assert all(
        sum(n for _, target, n in transfers if target == shard) <= capacity
        for shard, capacity in enumerate(capacities)
    )
    excess_bytes = sum(
        max(size - capacity, 0) for size, capacity in zip(sizes, capacities + [0] * 9)
    )
    assert sum(n for source, target, n in transfers if source != target) == excess_bytes
    cross_zone_bytes = sum(
        max(sum(sizes[zone::3]) - sum(capacities[zone::3]), 0) for zone in range(3)
    )
    assert (
        sum(n for source, target, n in transfers if (source - target) % 3)
        == cross_zone_bytes
    )


def test_transfer_count_is_bounded_by_shard_count():
    rng = random.Random(0)
    assert (
        len(
            plan_transfers(
                [rng.randrange(10**9) for _ in range(10_000)], [4 * 10**8] * 15_000
            )
        )
        < 25_000
    )


def test_rejects_insufficient_capacity():
    with pytest.raises(ConfigurationError):
        plan_transfers([5, 5], [9])


def test_only_shards_that_lose_documents_are_rewritten(spark, tmp_path):
    docs = [(n, "x" * 92) for n in range(3000)]
    old_shards = Shards.open(
        spark,
        write_shards(tmp_path / "old", [docs[:1000], docs[1000:2600], docs[2600:]]),
    )
    new_shards, transfers = reshard(old_shards, 3, str(tmp_path / "new"))
    assert transfers == [
        (0, 0, 100_000),
        (1, 1, 100_000),
        (1, 2, 60_000),
        (2, 2, 40_000),
    ]
    assert [file for file in new_shards.files if not file.has_slots] == [
        old_shards.files[0],
        old_shards.files[2],
    ]
    expected_order = [*range(2000), *range(2600, 3000), *range(2000, 2600)]
    reopened_shards = Shards.open(spark, str(tmp_path / "new"))
    assert tuples(reopened_shards.rows(), "shard", "slot", "doc_id") == [
        (*divmod(n, 1000), doc_id) for n, doc_id in enumerate(expected_order)
    ]

    assert (
        reshard(reopened_shards, 3, str(tmp_path / "same"))[0].files
        == reopened_shards.files
    )
    merged_shards, _ = reshard(
        reopened_shards, [250_000, 50_000], str(tmp_path / "fewer")
    )
    assert get_validated_shard_sizes(rows(merged_shards.rows())) == {
        0: 250_000,
        1: 50_000,
    }
    assert (
        tuples(merged_shards.rows(), "doc_id", "text")
        == tuples(old_shards.rows(), "doc_id", "text")
        == docs
    )


def test_handles_edge_case_rows(spark, tmp_path):
    docs = [(1, None), (2, ""), (3, "é"), (3, "é"), (4, "long " * 300_000), (None, "a")]
    conflicting_columns = dict.fromkeys(
        ["shard", "slot", "size", "row", "file", "_metadata"], "mine"
    )
    old_shards = Shards.open(
        spark,
        write_shards(tmp_path / "old", [docs[:4], [], docs[4:]], **conflicting_columns),
    )
    new_shards, _ = reshard(old_shards, 8, str(tmp_path / "new"))
    assert tuples(new_shards.rows(), "doc_id", "text", "size") == [
        (*doc, "mine") for doc in docs
    ]
    assert (
        get_validated_shard_sizes(rows(new_shards.rows())).total() == 1_500_005 + 6 * 8
    )
    empty_shards, _ = reshard(
        Shards.open(spark, write_shards(tmp_path / "none", [[]])),
        3,
        str(tmp_path / "empty"),
    )
    assert empty_shards.rows().count() == 0


def test_job_produces_24_balanced_shards(spark, folders):
    sharded_rows = rows(jobs.balanced_shards(spark, folders["larger"]))
    text_by_id = {
        row["doc_id"]: row["text"].encode()
        for row in pq.read_table(f"{folders['larger']}/documents.parquet").to_pylist()
    }
    actual = sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in sharded_rows
    )
    assert actual == [
        (doc_id, len(text) + 8, zlib.crc32(text))
        for doc_id, text in sorted(text_by_id.items())
    ]
    sizes = get_validated_shard_sizes(sharded_rows)
    assert sorted(sizes) == list(range(24))
    assert all(
        abs(size - sizes.total() / 24) <= max(row["size"] for row in sharded_rows)
        for size in sizes.values()
    )
