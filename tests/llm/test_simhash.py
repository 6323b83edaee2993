import random
import string
from itertools import combinations

import pyarrow.parquet as pq
import pytest
import xxhash

from tests.llm.corpus import (
    documents,
    plan,
    generate_words,
    tuples,
    with_conflicting_columns,
    words,
)
from wardhouse.llm import jobs, rows
from wardhouse.llm.components import connected_components
from wardhouse.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_fingerprint_pairs,
)
from wardhouse.sources.literals import create_local_dataframe


def fingerprint(text):
    tokens = words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    shingles = (
        [
            " ".join(tokens[start : start + 3])
            for start in range(max(len(tokens) - 2, 1))
        ]
        if tokens
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(
    ("max_distance", "crowd"),
    [(0, 64), (1, 64), (2, 1000), (2, 2), (3, 1000), (3, 20), (4, 1000)],
)
def test_similar_pairs_match_brute_force(spark, max_distance, crowd):
    rng = random.Random(max_distance)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(500):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    values = {value - 2**63 for value in values} | {
        rng.getrandbits(12) for _ in range(150)
    }
    pairs_df = find_similar_fingerprint_pairs(
        create_local_dataframe(spark, zip(values), "fingerprint long"),
        max_distance,
        crowd,
    )
    expected = {
        frozenset(pair)
        for pair in combinations(values, 2)
        if hamming_distance(*pair) <= max_distance
    }
    assert set(map(frozenset, tuples(pairs_df))) == expected


def test_connected_components_of_path_star_and_random_graphs(spark, either_join):
    rng = random.Random(0)
    path_nodes = rng.sample(range(100), 100)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((5000, n) for n in range(1000, 2000)),
        (7, 7),
    ]
    edges += [(-rng.randrange(1, 200), -rng.randrange(1, 200)) for _ in range(120)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(
        create_local_dataframe(spark, edges, "one long, other long")
    )
    assert tuples(result_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def reference_near_duplicates(docs):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in sorted(docs)}
    edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*map(fingerprints.get, pair)) <= 2
    )
    roots = reference_connected_components(fingerprints, edges)
    return [
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in fingerprints.items()
    ]


def test_near_duplicates_are_grouped_transitively(spark):
    passage = generate_words(700, 0)
    texts = [
        " ".join(passage[start : start + 500])
        for start in random.Random(0).sample(range(200), 150)
    ]
    expected = reference_near_duplicates(enumerate(texts))
    assert any(
        hamming_distance(int(fingerprint_hex, 16), int(expected[root][1], 16)) > 2
        for _, fingerprint_hex, root in expected
    )
    assert tuples(find_near_duplicates(documents(spark, texts))) == expected


def test_job_matches_brute_force(spark, folders):
    table = pq.read_table(f"{folders['larger']}/documents.parquet").to_pydict()
    assert tuples(
        jobs.near_copies(spark, folders["larger"])
    ) == reference_near_duplicates(zip(table["doc_id"], table["text"]))


def test_handles_edge_case_rows(spark):
    long_text = " ".join(generate_words(100_000, 0))
    docs = [
        (1, None),
        (2, " "),
        (3, "Ä B"),
        (3, "Ä B"),
        (4, "Ä\nb"),
        (5, "ä b"),
        (None, "ä b"),
        (None, "c"),
        (7, long_text),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*docs, (6, long_text + " end")]),
        "fingerprint",
        "leader",
        "first",
    )
    result_df = find_near_duplicates(docs)
    assert tuples(result_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (3, 3),
        (4, 3),
        (5, 5),
        (6, 6),
        (7, 6),
        (None, 5),
        (None, None),
    ]
    assert tuples(result_df.filter("doc_id IN (1, 4)"), "fingerprint") == [
        ("0" * 16,),
        (f"{fingerprint('Ä b'):016x}",),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert tuples(deduplicated_df, "doc_id") == [(1,), (3,), (5,), (6,), (None,)]
    assert find_near_duplicates(documents(spark, [])).count() == 0


@pytest.fixture
def stored_plans(monkeypatch):
    plans, original_materialize = [], rows.materialize
    monkeypatch.setattr(
        rows,
        "materialize",
        lambda df: plans.append(plan(df)) or original_materialize(df),
    )
    return plans


def test_deduplication_does_not_broadcast_variants_or_retained_keys(
    spark, stored_plans
):
    deduplicated_df = drop_near_duplicates(
        documents(spark, [" ".join(generate_words(30, seed)) for seed in range(20)])
    )
    join_plans = [
        query_plan
        for query_plan in stored_plans
        if "wildcard" in query_plan or "partner" in query_plan
    ]
    assert len(join_plans) == 2
    assert not any(
        "BroadcastExchange" in query_plan
        for query_plan in [*join_plans, plan(deduplicated_df)]
    )
    assert deduplicated_df.count() == 20


def test_fingerprints_in_oversized_buckets_are_paired_without_broadcast(
    spark, stored_plans
):
    fingerprints_df = rows.store(spark.range(32).toDF("fingerprint"))
    pairs_df = find_similar_fingerprint_pairs(fingerprints_df, crowd=2)
    assert set(tuples(pairs_df)) == {
        pair for pair in combinations(range(32), 2) if hamming_distance(*pair) <= 2
    }
    assert "halfway" in stored_plans[-1]
    assert not any("BroadcastExchange" in query_plan for query_plan in stored_plans)


def test_uses_sort_merge_join_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(rows, "BROADCAST_ROWS", 5)
    texts = [" ".join(generate_words(30, seed % 15)) for seed in range(20)]
    result_df = find_near_duplicates(documents(spark, texts))
    assert "SortMergeJoin" in plan(result_df)
    assert tuples(result_df) == reference_near_duplicates(enumerate(texts))
