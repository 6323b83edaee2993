"""Pipeline that turns raw documents into a tokenised training mixture.

Each stage takes a SparkSession, the previous stage's output and the input data directory.
All stages except the last preserve the input columns. See each stage's underlying operator for how
it handles nulls, empty texts, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from wardhouse.llm import exact, jobs, mixing, simhash, toxicity
from wardhouse.llm.rows import pack_rows, store, unpack_rows
from wardhouse.sources.scratch import delete_materialized


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    return toxicity.drop_toxic(docs, jobs.train_toxicity_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace. Null and blank texts count as duplicates of each other."""
    return exact.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each connected component.

    Documents are connected when their SimHash fingerprints (three-word shingles) are within Hamming distance 2.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents, weighting each source by the square root of its size. Ids may repeat."""
    return unpack_rows(
        mixing.mix_sources(
            pack_rows(
                docs, **{name: docs[name] for name in ("doc_id", "text", "source")}
            )
        )
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed token ids, plus digests of the ids and the decoded text, for every row including duplicates.

    The mixture's shuffled row order is preserved. A null text produces no tokens.
    """
    return jobs.round_trip_tokenize(docs, keep_order=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = jobs.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = store(stage(spark, docs, sf_dir))
        delete_materialized(previous_docs)
    return docs
