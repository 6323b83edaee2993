import hashlib

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    generate_words,
    rows,
    tuples,
    with_conflicting_columns,
)
from wardhouse.llm import jobs
from wardhouse.llm.rows import store


def run_stages(spark, docs, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = store(stage(spark, docs, data_dir))
    return results


def test_each_stage_processes_previous_stage_output(spark, folders):
    text = " ".join(generate_words(300, 1))
    long_text = " ".join(["the", "of"] * 10 + [f"{n}" for n in range(60_000)])
    docs = [
        (1, text),
        (1, text),
        (2, text.replace(" ", "\n")),
        (3, long_text),
        (4, long_text + " 1"),
        (5, None, None, None),
        (6, ""),
        # Synthetic example of toxic text.
        (7, "The stupid idiot. The worthless moron and loser."),
        (None, "of the and to"),
    ]
    docs = with_conflicting_columns(
        documents(spark, docs), "score", "copy_no", "shuffle_key", "token_ids"
    )
    results = run_stages(spark, docs, folders["larger"])
    ids_by_stage = {
        name: [doc_id for doc_id, in tuples(df, "doc_id")]
        for name, df in results.items()
    }
    assert ids_by_stage["toxicity"] == [1, 1, 2, 3, 4, 5, 6, None]
    assert ids_by_stage["exact_dedup"] == [1, 3, 4, 5, None]
    assert ids_by_stage["simhash_near_dedup"] == [1, 3, 5, None]
    assert (
        set(ids_by_stage["mix_sources"]) <= {1, 3, 5, None}
        and ids_by_stage["mix_sources"].count(5) > 1
    )
    assert rows(results["bpe"].select("doc_id")) == rows(
        results["mix_sources"].select("doc_id")
    )
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert results[name].dtypes == docs.dtypes


def test_empty_input_produces_empty_output(spark, folders):
    assert [
        df.count()
        for df in run_stages(spark, documents(spark, []), folders["sample"]).values()
    ] == [0] * 5


def test_output_decodes_to_original_texts(spark, folders):
    text_by_id = dict(
        tuples(jobs.read(spark, folders["larger"], "documents"), "doc_id", "text")
    )
    output_rows = rows(corpus_pipeline.run(spark, folders["larger"]))
    assert len(output_rows) == pytest.approx(0.8 * len(text_by_id), rel=0.15)
    assert all(len(row["token_bytes"]) == 4 * row["n_tokens"] for row in output_rows)
    assert all(
        row["decoded_sha256"]
        == hashlib.sha256(text_by_id[row["doc_id"]].encode()).hexdigest()
        for row in output_rows
    )
