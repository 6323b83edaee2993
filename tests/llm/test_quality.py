import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col, expr, lit

from tests.llm.corpus import (
    documents,
    generate_words,
    tuples,
    with_conflicting_columns,
    words,
)
from wardhouse.llm import jobs, quality
from wardhouse.llm.quality import drop_low_quality, evaluate_quality

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum((text or "").count(symbol) for symbol in "#*$%&|<>")
    base_failed = len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def generate_text(seed, suffix=""):
    return " ".join(word + suffix for word in generate_words(60, seed))


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "a ", "😀#\n", "\r\n", "\x0b", "a\xa0 "], k=size))
        for size in range(120)
    ]
    passage = generate_words(12, 1)
    texts += [
        " ".join(passage + generate_words(count, 2) + passage) for count in (55, 56)
    ] + [" ".join(generate_words(20, 3))]
    actual = tuples(evaluate_quality(documents(spark, texts)), *BASE_COLUMNS)
    assert actual == [
        (n, *reference_quality_metrics(text)) for n, text in enumerate(texts)
    ]
    assert [row[-1] for row in actual[-3:]] == [True, False, False]


def test_thresholds_adapt_to_language_and_source(spark, either_join, assert_native):
    baseline_profiles = 4 * [("en", "web", "")] + [
        ("en", "code", "&"),
        ("fi", "web", "ssaankaan"),
    ]
    docs = [
        (100 + n, generate_text(n, suffix), lang, source)
        for n, (lang, source, suffix) in enumerate(baseline_profiles * 60)
    ]
    docs += [
        (1, generate_text(1, "&"), "en", "web"),
        (2, generate_text(2, "ssaankaan"), "en", "web"),
        (3, generate_text(3), "fi", "web"),
        (4, generate_text(4).upper(), "en", "web"),
        (5, generate_text(5, "ssaankaan"), "fi", "tiny source"),
        (6, generate_text(6, "ssaankaan"), "tiny language", "web"),
        (7, generate_text(7), None, None),
    ]
    evaluated_df = evaluate_quality(documents(spark, docs))
    assert tuples(evaluated_df.filter("NOT kept"), "doc_id", "failed_signals") == [
        (1, "symbols"),
        (2, "word_length"),
        (3, "word_length"),
        (4, "capitals"),
        (6, "word_length"),
    ]
    assert_native(evaluated_df)


def test_merged_sketches_estimate_quartiles_within_error_bound(spark):
    constant_counts = {name: lit(100) for name in quality.COUNT_COLUMNS}
    counts_df = spark.range(1, 5000).withColumns(
        {**constant_counts, "word_chars": expr("id * id"), "part": expr("id % 7")}
    )
    thresholds = (
        quality.compute_thresholds(
            quality.build_signal_sketches(counts_df, ["part"]), [], reach=0
        )
        .first()
        .limits[0]
    )
    exact_quartiles = np.quantile(np.arange(1, 5000) ** 2 / 100, [0.25, 0.75])
    assert [thresholds.low, thresholds.high] == pytest.approx(
        exact_quartiles, rel=quality.SKETCH_ERROR
    )


def test_handles_edge_case_rows(spark):
    long_text = " ".join(generate_words(150_000, 0) + generate_words(8, 0))
    docs = [
        (1, None),
        (2, ""),
        (3, generate_text(3)),
        (3, generate_text(3)),
        (4, long_text),
        (None, generate_text(5), None, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, docs), "kept", "limits", "language"
    )
    assert tuples(evaluate_quality(docs), "doc_id", "n_repeat_words", "kept") == [
        (1, 0, False),
        (2, 0, False),
        (3, 0, True),
        (3, 0, True),
        (4, 16, True),
        (None, 0, True),
    ]
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert tuples(filtered_df, "doc_id") == [(3,), (3,), (4,), (None,)]
    assert evaluate_quality(documents(spark, [])).count() == 0
    assert tuples(evaluate_quality(documents(spark, ["too short"])), "kept") == [
        (False,)
    ]


def test_job_matches_reference_metrics_and_labels(spark, folders):
    evaluated_df = jobs.quality_verdicts(spark, folders["larger"])
    input_rows = pq.read_table(f"{folders['larger']}/documents.parquet").to_pylist()
    assert tuples(evaluated_df, *BASE_COLUMNS) == sorted(
        (row["doc_id"], *reference_quality_metrics(row["text"])) for row in input_rows
    )
    labelled_df = evaluated_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{folders['larger']}/labels.parquet"), "doc_id"
    )
    pass_rate_by_label = dict(
        tuples(labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert pass_rate_by_label[1] > 0.97 and pass_rate_by_label[0] < 0.35
