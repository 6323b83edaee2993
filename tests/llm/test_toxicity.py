import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpus import (
    documents,
    generate_words,
    rows,
    tuples,
    with_conflicting_columns,
)
from wardhouse.llm import jobs, subsequences
from wardhouse.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    toxicity,
    train,
    sample_training_data,
)
from wardhouse.sources.literals import create_local_dataframe

# Mild insults to insert into synthetic test sentences.
INSULTS = ["blockhead", "nincompoop", "dimwit", "numbskull"]
NEUTRAL_WORDS = [
    "you",
    "are",
    "a",
    "the",
    "what",
    "block",
    "head",
    "skull",
    "number",
    "with",
    *generate_words(300, 0),
]


def sentence(seed, *extra):
    rng = random.Random(seed)
    tokens = [*rng.choices(NEUTRAL_WORDS, k=rng.randint(3, 12)), *extra]
    return " ".join(rng.sample(tokens, len(tokens))) + "."


def make_labelled_data(spark, toxic, clean):
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic) + len(clean))]
    return documents(spark, [*toxic, *clean]), create_local_dataframe(
        spark, labels, "doc_id long, toxic int"
    )


def scores(spark, model, texts):
    return [
        score
        for _, score in tuples(
            documents(spark, texts), "doc_id", toxicity(col("text"), model)
        )
    ]


@pytest.fixture(scope="module")
def examples(spark):
    return make_labelled_data(
        spark,
        [sentence(n, INSULTS[n % 4]) for n in range(400)],
        [sentence(-n) for n in range(1, 1200)],
    )


@pytest.fixture(scope="module")
def model(examples):
    return train(*examples)


def test_kernel_matches_brute_force_subsequence_counts():
    def vectorize(word):
        padded, weights = f"^{word}$", Counter()
        for i, j, k in combinations(range(len(padded)), 3):
            if k - i - 2 <= subsequences.MAX_SKIPPED:
                weights[padded[i] + padded[j] + padded[k]] += subsequences.DECAY ** (
                    k - i - 2
                )
        return weights

    def dot_product(left, right):
        return sum(
            weight * vectorize(right)[subsequence]
            for subsequence, weight in vectorize(left).items()
        )

    words = ["a", "cat", "cart", "banana", "bananas", "aaaaaa", "größe", "語語"]
    cosines = [
        [
            dot_product(a, b) / (dot_product(a, a) * dot_product(b, b)) ** 0.5
            for b in words
        ]
        for a in words
    ]
    actual = np.vstack(
        [*subsequences.LandmarkIndex(pa.array(words)).kernel(pa.array(words))]
    )
    assert actual == pytest.approx(np.array(cosines) ** subsequences.DEGREE, abs=1e-5)


def test_flags_obfuscated_insults_but_not_benign_substrings(spark, model):
    obfuscated = [
        "DIMWIT",
        "d.i.m.w.i.t",
        "d i m w i t",
        "dim*wit",
        "dimmwit",
        "blockxhead",
        "ninncompooop",
        "numb5skqull",
    ]
    assert (
        min(scores(spark, model, [f"You are the {word}!" for word in obfuscated]))
        >= THRESHOLD
    )
    benign = [
        "The block with a head.",
        "What number skull?",
        "A dim light.",
        *map(sentence, range(5000, 5200)),
    ]
    assert max(scores(spark, model, benign)) < THRESHOLD


def test_document_labels_propagate_to_sentences(spark):
    def make_document(seed, *insults):
        return " ".join(
            sentence(10 * seed + n, *(insults if n == seed % 10 else ()))
            for n in range(10)
        )

    trained_model = train(
        *make_labelled_data(
            spark,
            [make_document(n, INSULTS[n % 4]) for n in range(80)],
            [*map(make_document, range(80, 400))],
        )
    )
    actual_scores = scores(
        spark,
        trained_model,
        [make_document(n, *INSULTS[n % 8 : n % 8 + 1]) for n in range(800, 880)],
    )
    assert [score >= THRESHOLD for score in actual_scores] == [
        n % 8 < 4 for n in range(80)
    ]


def test_model_does_not_depend_on_partitioning(examples, model):
    retrained = train(*(df.repartition(7) for df in examples))
    assert (
        retrained.landmarks == model.landmarks
        and retrained.coefficients == pytest.approx(model.coefficients)
    )


def test_training_sample_respects_size_limits(examples):
    assert tuples(
        sample_training_data(*examples, 20, 30, 10**6).groupBy("toxic").count()
    ) == [(False, 30), (True, 20)]
    assert (
        800
        < sum(
            len(row["text"])
            for row in rows(sample_training_data(*examples, 999, 999, 1000))
        )
        <= 1000
    )


def test_handles_edge_case_rows(spark, model):
    long_text = " ".join(map(sentence, range(20_000)))
    docs = [
        (1, None),
        (2, ""),
        (3, "the"),
        (3, "the"),
        (3, "dimwit"),
        (None, "…"),
        (4, long_text),
        (5, long_text + " You dimwit."),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*docs, (6, "x" * 300_000)]), "score"
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert tuples(filtered_df, "doc_id") == [
        (1,),
        (2,),
        (3,),
        (3,),
        (4,),
        (6,),
        (None,),
    ]
    assert drop_toxic(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    ("toxic", "clean"), [([], []), (["dimwit"], []), ([None, ""], ["the block"])]
)
def test_scores_are_zero_when_training_data_lacks_a_class(spark, toxic, clean):
    assert scores(
        spark, train(*make_labelled_data(spark, toxic, clean)), ["dimwit", None]
    ) == [0, 0]


def test_held_out_labels_do_not_leak_into_training(spark, folders, tmp_path):
    jobs.read(spark, folders["sample"], "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = when(jobs.is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    jobs.read(spark, folders["sample"], "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert tuples(jobs.toxicity_scores(spark, str(tmp_path))) == tuples(
        jobs.toxicity_scores(spark, folders["sample"])
    )


def test_held_out_accuracy(spark, folders):
    scored_df = jobs.toxicity_scores(spark, folders["largest"]).filter("held_out")
    labelled_rows = rows(
        scored_df.join(jobs.read(spark, folders["largest"], "labels"), "doc_id")
    )
    confusion_matrix = Counter(
        (row["toxic"], row["predicted"]) for row in labelled_rows
    )
    assert confusion_matrix[1, 1] > 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    )
