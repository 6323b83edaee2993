import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_table, connect
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    generate_words,
    rows,
    tuples,
    with_conflicting_columns,
    words,
)
from wardhouse.llm import jobs, specifications, substrings
from wardhouse.llm.rows import document_key
from wardhouse.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages
from wardhouse.llm.words import BATCH_SETTING


def reference_substring_dedup(texts, window):
    seen, deduplicated = set(), []
    for tokens in map(words, texts):
        ngrams = [
            tuple(tokens[start : start + window])
            for start in range(len(tokens) - window + 1)
        ]
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        deduplicated.append(
            " ".join(
                word for position, word in enumerate(tokens) if position not in removed
            )
        )
        seen.update(ngrams)
    return deduplicated


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


def test_removes_50_word_but_not_49_word_duplicates_at_all_offsets(spark):
    texts, expected = [], []
    for case in range(2 * 31 * 31):
        passage = generate_words(49 + case % 2, case)
        for copy, offset in enumerate(divmod(case // 2, 31)):
            padding = [f"{case}-{copy}-{n}" for n in range(offset + case % 3)]
            texts.append(" ".join(padding[:offset] + passage + padding[offset:]))
            expected.append(
                (len(expected), [[offset, offset + 50]] if copy and case % 2 else [])
            )
    assert (
        tuples(
            remove_repeated_passages(documents(spark, texts, 8)),
            "doc_id",
            "removed_spans",
        )
        == expected
    )


@pytest.mark.parametrize(
    ("window", "preview_every"),
    [(1, 128), (5, 128), (12, 128), (50, 128), (12, 1), (50, 3)],
)
def test_overlapping_duplicates_match_brute_force(
    spark, monkeypatch, window, preview_every
):
    monkeypatch.setattr(substrings, "PREVIEW_EVERY", preview_every)
    rng = random.Random(window)
    texts = [rng.choices("ab", k=200), ["a"] * 120, generate_words(300, 1)]
    for _ in range(80):
        parts = [
            rng.choice(texts)[rng.randrange(60) :][: rng.randrange(130)]
            for _ in range(3)
        ]
        texts.append(
            [word if rng.random() < 0.99 else "x" for part in parts for word in part]
        )
    rng.shuffle(texts)
    texts = [
        "".join(word + rng.choice([" ", " ", "\n", "\t\x0b "]) for word in text)
        for text in texts
    ]
    deduplicated_df = remove_repeated_passages(
        documents(spark, texts, 8), window, keep_layout=False
    )
    assert tuples(deduplicated_df, "doc_id", "kept_text") == list(
        enumerate(reference_substring_dedup(texts, window))
    )


def test_preserves_whitespace_of_remaining_words(spark):
    deduplicated_df = remove_repeated_passages(
        documents(spark, [" a b\tc ", "x\n\ny a  b c\nz\xa0z"]), window=3
    )
    assert tuples(deduplicated_df, "doc_id", "n_words", "n_removed", "kept_text") == [
        (0, 3, 0, " a b\tc "),
        (1, 6, 3, "x\n\ny\nz\xa0z"),
    ]


def test_handles_edge_case_rows(spark):
    text, other_text, long_text = (
        " ".join(generate_words(count, count)) for count in (60, 70, 200_000)
    )
    docs = [
        (1, text),
        (1, text),
        (2, text),
        (2, text),
        (2, other_text),
        (None, text),
        (3, None),
        (4, " "),
        (5, long_text),
        (-6, long_text),
    ]
    deduplicated_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, docs), "n_words", "positions", "cut")
    )
    assert tuples(deduplicated_df, "doc_id", "n_words", "n_removed") == [
        (-6, 200_000, 0),
        (1, 60, 0),
        (1, 60, 0),
        (2, 60, 60),
        (2, 60, 60),
        (2, 70, 0),
        (3, 0, 0),
        (4, 0, 0),
        (5, 200_000, 200_000),
        (None, 60, 0),
    ]
    assert all(
        row[name] == "mine"
        for row in rows(deduplicated_df)
        for name in CONFLICTING_COLUMNS
    )
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_hot_passage_emits_one_fingerprint_row_per_batch(spark):
    docs_df = documents(
        spark, [" ".join(generate_words(20, 0))] * 3000, partitions=4
    ).select(document_key().alias("key"), "text")
    anchors_df = substrings._fingerprint_windows(
        docs_df, lambda count: substrings._cover_positions(count, 31), 20
    )
    assert anchors_df.groupBy("low").count().agg(
        F.max("count"), F.sum("count")
    ).first() == (4, 3000)


def test_passage_in_every_batch_does_not_cause_skew(session_with, monkeypatch):
    monkeypatch.setattr(substrings, "PREVIEW_EVERY", 8)
    single_row_batch_session = session_with(
        {"spark.sql.execution.arrow.maxRecordsPerBatch": "1", BATCH_SETTING: "1"}
    )
    docs_df = documents(single_row_batch_session, [f"{n} a b c" for n in range(600)])
    fingerprints_df = substrings._fingerprint_windows(
        docs_df.select(document_key().alias("key"), "text"), np.arange, 3
    )
    assert fingerprints_df.groupBy("low").count().agg(F.max("count")).first()[0] < 40
    deduplicated_df = remove_repeated_passages(docs_df, window=3, keep_layout=False)
    assert tuples(deduplicated_df, "doc_id", "kept_text") == [
        (0, "0 a b c"),
        *((n, str(n)) for n in range(1, 600)),
    ]


def test_job_matches_reference_sql(spark, folders):
    expected = (
        connect(folders["larger"])
        .sql(specifications.REPEATED_PASSAGES_SQL)
        .to_arrow_table()
    )
    assert_same_table(
        jobs.repeated_passages(spark, folders["larger"]).toArrow(), expected
    )
