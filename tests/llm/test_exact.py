import hashlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, length

from tests.comparison import assert_same_table, connect
from tests.llm.corpus import documents, plan, tuples, with_conflicting_columns
from wardhouse.llm import exact, jobs, specifications
from wardhouse.llm.exact import drop_exact_duplicates, find_exact_duplicates

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def test_keeps_longest_duplicate_and_breaks_ties_by_smallest_id(
    spark, either_join, assert_native
):
    result_df = find_exact_duplicates(
        documents(spark, ["ab", "a \x0bb", "\ta\nb", "a\xa0b", "Ab", "😀 ", "😀\r\n"])
    )
    assert tuples(result_df, *RESULT_COLUMNS) == [
        (0, 1, 3, False),
        (1, 1, 3, True),
        (2, 1, 3, False),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 6, 2, False),
        (6, 6, 2, True),
    ]
    assert (
        result_df.filter("doc_id = 2").first().text_sha256
        == hashlib.sha256(b"ab").hexdigest()
    )
    assert_native(result_df)


@pytest.mark.parametrize("salted_digests", [0, 10])
def test_hash_collisions_do_not_merge_distinct_texts(
    spark, monkeypatch, salted_digests
):
    monkeypatch.setattr(exact, "HEAVY_KEYS", salted_digests)
    result_df = find_exact_duplicates(
        documents(spark, ["aa", "bb", "cc"] * 50), salts=4, digest=length
    )
    assert tuples(result_df, *RESULT_COLUMNS) == [
        (n, n % 3, 50, n < 3) for n in range(150)
    ]


def test_handles_skewed_duplicate_group(spark, either_join):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'same', string(id)) AS text"
    )
    group_stats_df = (
        find_exact_duplicates(docs)
        .groupBy("group_size")
        .agg(count("*"), count_if("kept"), F.min("keep_id"))
    )
    assert tuples(group_stats_df) == [(1, 20_000, 20_000, 0), (10_000, 10_000, 1, 1)]


def test_handles_edge_case_rows(spark):
    long_text = "word " * 400_000
    docs = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "a"),
        (4, "a", None, None),
        (None, "a"),
        (None, "b"),
        (5, long_text),
        (5, "c"),
    ]
    docs = with_conflicting_columns(documents(spark, docs), "content", "kept", "others")
    assert tuples(find_exact_duplicates(docs), *RESULT_COLUMNS) == [
        (1, 3, 3, False),
        (2, 3, 3, False),
        (3, 3, 3, True),
        (4, 4, 3, False),
        (4, 4, 3, True),
        (5, 5, 1, True),
        (5, 5, 1, True),
        (None, 4, 3, False),
        (None, None, 1, True),
    ]
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert tuples(deduplicated_df, "doc_id", "text") == [
        (3, " "),
        (4, "a"),
        (5, "c"),
        (5, long_text),
        (None, "b"),
    ]
    assert find_exact_duplicates(documents(spark, [])).count() == 0


def test_job_matches_reference_sql(spark, folders):
    expected = (
        connect(folders["larger"]).sql(specifications.EXACT_COPIES_SQL).to_arrow_table()
    )
    assert_same_table(jobs.exact_copies(spark, folders["larger"]).toArrow(), expected)


def test_deduplication_shuffles_text_only_once(session_with):
    no_broadcast_session = session_with({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        plan(drop_exact_duplicates(documents(no_broadcast_session, ["a", "a"]))).count(
            "Exchange hashpartitioning"
        )
        == 2
    )


def test_handles_skew_from_identical_rows(spark, either_join):
    docs = spark.range(9000).selectExpr(
        "if(id % 3 = 1, NULL, id) AS doc_id", "if(id % 3 = 1, '', string(id)) AS text"
    )
    result_df = find_exact_duplicates(docs)
    deduplicated_df = drop_exact_duplicates(docs)
    group_stats_df = result_df.groupBy("group_size").agg(count("*"), count_if("kept"))
    assert tuples(group_stats_df) == [(1, 6000, 6000), (3000, 3000, 1)]
    assert deduplicated_df.count() == 6001
    assert "Window" not in plan(result_df) and "row_number(), 1, Partial" in plan(
        deduplicated_df
    )
