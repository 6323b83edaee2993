import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    rows,
    tuples,
    with_conflicting_columns,
)
from wardhouse.errors import ConfigurationError
from wardhouse.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from wardhouse.sources.literals import create_local_dataframe


def reference_poisson_quantile(probability, mean):
    count, cdf = 0, math.exp(-mean)
    while cdf < probability:
        count += 1
        cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
    return count


@pytest.fixture
def lopsided(spark):
    source_expr = "CASE WHEN id % 10 < 7 THEN 'web' WHEN id % 10 = 7 THEN 'books' WHEN id % 10 = 8 THEN 'spam' END"
    return spark.range(20_000).selectExpr(
        "id AS doc_id", "repeat('é', id % 10 + 1) AS text", f"{source_expr} AS source"
    )


def test_poisson_quantiles_match_reference(spark):
    cases = [
        (p, mean)
        for p in (1e-12, 0.01, 0.37, 0.5, 0.9, 0.999999)
        for mean in (0.0, 1e-3, 0.4, 1.0, 7.5, 90.0, 5e3)
    ]
    result_df = create_local_dataframe(spark, cases, "p double, mean double").select(
        "*", poisson_quantile(col("p"), col("mean"))
    )
    assert tuples(result_df) == [
        (*case, reference_poisson_quantile(*case)) for case in cases
    ]


def test_bytes_per_source_match_weights(lopsided, either_join, assert_native):
    mixed_df = mix_sources(
        lopsided, {"web": 1, "books": 2, None: 1, "absent": 9}, epochs=2
    )
    bytes_by_source = dict(
        tuples(mixed_df.groupBy("source").agg(F.sum(octet_length("text") + 1)))
    )
    assert bytes_by_source == pytest.approx(
        {"web": 120_000, "books": 240_000, None: 120_000}, rel=0.04
    )
    assert_native(mixed_df)


def test_copy_counts_follow_poisson_distribution(lopsided):
    counts_df = (
        mix_sources(lopsided, temperature=1)
        .groupBy("doc_id")
        .agg((F.max("copy_no") + 1).alias("copies"))
    )
    for copies, doc_count in tuples(
        counts_df.groupBy("copies").count().filter("copies < 4")
    ):
        assert doc_count == pytest.approx(
            20_000 / math.e / math.factorial(copies), rel=0.08
        )


def test_row_order_is_shuffled_and_depends_only_on_seed(lopsided):
    def get_shuffled_ids(docs, seed):
        return [row["doc_id"] for row in rows(mix_sources(docs, seed=seed))]

    doc_ids = get_shuffled_ids(lopsided, 1)
    assert (
        doc_ids
        == get_shuffled_ids(lopsided.repartition(5), 1)
        != get_shuffled_ids(lopsided, 2)
    )
    assert sum(a < b for a, b in zip(doc_ids, doc_ids[1:])) / len(
        doc_ids
    ) == pytest.approx(0.5, abs=0.02)
    assert sum(a == b for a, b in zip(doc_ids, doc_ids[1:])) < 10


def test_default_weights_are_proportional_to_square_root_of_size(spark):
    rates_df = compute_sampling_rates(
        documents(spark, [(1, "x" * 8, "en", "large"), (2, None, "en", "small")])
    )
    assert tuples(rates_df) == [
        ("large", 1, 9, 0.75, pytest.approx(7.5 / 9)),
        ("small", 1, 1, 0.25, 2.5),
    ]


def test_handles_edge_case_rows(spark):
    docs = [
        (1, None),
        (2, ""),
        (None, "a", None, None),
        (3, "b"),
        (3, "b"),
        (4, "long " * 200_000),
    ]
    mixed_df = mix_sources(
        with_conflicting_columns(documents(spark, docs), "copies", "copy_no"),
        temperature=1,
        epochs=20,
    )
    assert {doc_id for doc_id, in tuples(mixed_df, "doc_id")} == {1, 2, 3, 4, None}
    assert tuples(
        mixed_df.filter("doc_id = 3")
        .groupBy("copy_no")
        .count()
        .select("count")
        .distinct()
    ) == [(2,)]
    assert all(
        mixed_df.first()[name] == "mine" for name in [*CONFLICTING_COLUMNS, "copies"]
    )
    assert (
        mix_sources(documents(spark, [])).count()
        == mix_sources(documents(spark, ["a"]), {}).count()
        == 0
    )
    with pytest.raises(ConfigurationError):
        mix_sources(documents(spark, []), {"web": -1})
