"""Toxicity scoring with a subsequence-kernel support vector machine that is robust to obfuscated spellings."""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from wardhouse.llm import svm
from wardhouse.llm.rows import pack_rows, store, unpack_rows
from wardhouse.llm.subsequences import LandmarkIndex
from wardhouse.llm.svm import ToxicityModel
from wardhouse.llm.words import limit_arrow_batch_bytes, iter_batch_slices
from wardhouse.operators.columns import evaluate_once
from wardhouse.sources.literals import create_local_dataframe

THRESHOLD = 0.3

MODEL_SCHEMA = pa.schema(
    {
        "landmarks": pa.list_(pa.string()),
        "coefficients": pa.list_(pa.float64()),
        "bias": pa.float64(),
        "curve": pa.list_(pa.float64()),
    }
)


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_toxic: int = 1500,
    max_clean: int = 4500,
    max_bytes: int = 24 << 20,
    landmark_count: int = 384,
) -> ToxicityModel:
    """Train a model on sentences or whole documents, using the ``toxic`` flag per ``doc_id`` in ``labels``.

    The SVM is fitted on one executor, using a sample selected by id hash: at most ``max_toxic`` toxic
    and ``max_clean`` clean texts, untruncated and totalling at most ``max_bytes``. Rows with a null id,
    label or text are ignored. Identical texts are deduplicated and labelled toxic if any copy is. If
    either class is missing from the sample, the model is untrained and scores every text as 0.
    """
    limit_arrow_batch_bytes(docs.sparkSession)
    grouped_sample = sample_training_data(
        docs, labels, max_toxic, max_clean, max_bytes
    ).groupBy()
    model_rows = grouped_sample.applyInArrow(
        lambda table: _fit(table, landmark_count), from_arrow_schema(MODEL_SCHEMA)
    ).collect()
    if not model_rows:
        return svm.untrained_model()
    landmarks, coefficients, bias, curve = model_rows[0]
    return ToxicityModel(
        pa.array(landmarks, pa.string()), np.array(coefficients), bias, np.array(curve)
    )


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_toxic: int, max_clean: int, max_bytes: int
) -> DataFrame:
    """Sample distinct labelled texts within the limits, returning ``text``, ``toxic`` and the hash sort key ``draw``."""
    valid_labels_df = labels.select(
        "doc_id", col("toxic").cast("boolean").alias("toxic")
    ).dropna()
    toxic_df, clean_df = (
        valid_labels_df.where(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(limit)
        for label, limit in ((True, max_toxic), (False, max_clean))
    )
    labelled_df = docs.select("doc_id", "text").join(
        broadcast(toxic_df.union(clean_df)), "doc_id"
    )
    sample_df = store(
        labelled_df.where(octet_length("text") <= max_bytes)
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("draw", xxhash64("text"))
    )
    sizes = sorted(sample_df.select("draw", octet_length("text")).collect())
    cumulative_bytes = accumulate(size for _, size in sizes)
    selected_hashes = [
        (text_hash,)
        for (text_hash, _), total in zip(sizes, cumulative_bytes)
        if total <= max_bytes
    ]
    return sample_df.join(
        broadcast(
            create_local_dataframe(docs.sparkSession, selected_hashes, "draw long")
        ),
        "draw",
        "left_semi",
    )


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Return the probability that a whole text is toxic. Null is treated as empty and gets the minimum score."""

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = LandmarkIndex(model.landmarks)
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [
                        model.scores(texts[batch_slice], index)
                        for batch_slice in iter_batch_slices(texts)
                    ]
                )
            )

    return score(text)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return rows scoring below ``threshold``, preserving all columns. Each row is scored on its text alone."""
    scored_df = evaluate_once(pack_rows(docs), score=toxicity(col("row.text"), model))
    return unpack_rows(scored_df.where(col("score") < threshold))


def _fit(sample: pa.Table, landmark_count: int) -> pa.Table:
    sorted_sample = sample.sort_by("draw")
    model = svm.fit(
        sorted_sample["text"].combine_chunks(),
        sorted_sample["toxic"].to_numpy(),
        landmark_count,
    )
    return pa.Table.from_pylist(
        [vars(model) | {"landmarks": model.landmarks.to_pylist()}], MODEL_SCHEMA
    )
