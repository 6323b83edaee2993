"""Corpus processing jobs for a directory containing the ``documents``, ``labels`` and ``pages`` tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2

from wardhouse.llm import (
    bpe,
    exact,
    mixing,
    quality,
    sharding,
    simhash,
    substrings,
    toxicity,
    urls,
)
from wardhouse.llm.svm import ToxicityModel
from wardhouse.llm.urls import ALLOW, BLOCK, Rule
from wardhouse.operators.parallelism import repartition_if_needed
from wardhouse.sources.scratch import scratch_path
from wardhouse.sources.tables import open_table, require_columns

# Required columns for each input table. Extra columns are allowed.
EXPECTED_COLUMNS = {
    "documents": ["doc_id", "text", "lang", "source"],
    "labels": ["doc_id", "toxic"],
    "pages": ["page_id", "url", "html"],
}

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages seen in earlier documents, and hash the remaining text."""
    docs = repartition_if_needed(read(spark, data_dir, "documents"), "doc_id").select(
        "doc_id", "text"
    )
    deduped_docs = substrings.remove_repeated_passages(docs, keep_layout=False)
    return deduped_docs.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 24, out_dir: str | None = None
) -> DataFrame:
    """Reshard the document files into shards of nearly equal byte size and return each document's assignment."""
    old_shards = sharding.Shards.open(spark, f"{data_dir}/documents.parquet")
    new_shards, _ = sharding.reshard(
        old_shards, num_shards, out_dir or scratch_path(spark)
    )
    return new_shards.rows().select(
        "doc_id",
        sharding.document_size(col("text")).alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the group's canonical document."""
    return exact.find_exact_duplicates(read(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained without the 25% holdout set."""
    docs = repartition_if_needed(read(spark, data_dir, "documents"), "doc_id")
    score = toxicity.toxicity(col("text"), train_toxicity_model(spark, data_dir))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch, sampling each source in proportion to the square root of its size."""
    return mixing.mix_sources(read(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether they are typical for its language and source."""
    return quality.evaluate_quality(read(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.find_near_duplicates(
        repartition_if_needed(read(spark, data_dir, "documents"), "doc_id")
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return round_trip_tokenize(
        repartition_if_needed(read(spark, data_dir, "documents"), "doc_id"),
        tokenizer_path,
        keep_tokens=False,
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] = URL_RULES
) -> DataFrame:
    """Determine whether each page's URL is allowed using ``rules``, falling back to the host link graph."""
    return classify_pages(read(spark, data_dir, "pages"), rules=rules)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table and validate that it has the required columns."""
    return require_columns(
        open_table(spark, data_dir, table_name),
        table_name,
        EXPECTED_COLUMNS[table_name],
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the deterministic 25% holdout set used to measure accuracy."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the holdout set."""
    return toxicity.train(
        read(spark, data_dir, "documents"),
        read(spark, data_dir, "labels").filter(~is_held_out()),
    )


def classify_pages(
    pages: DataFrame, links: DataFrame | None = None, rules: Sequence[Rule] = URL_RULES
) -> DataFrame:
    """Return each page's URL verdict with the matched rule and trust scores, omitting the page content."""
    classified_pages = urls.classify_urls(pages, rules, links)
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def round_trip_tokenize(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    keep_tokens: bool = True,
    keep_order: bool = False,
) -> DataFrame:
    """Encode and decode each row, returning ``doc_id``, ``n_tokens``, ``ids_sha256``, ``token_bytes``, ``decoded_sha256``."""
    tokenizer = bpe.load_tokenizer(tokenizer_path)
    encoded = bpe.encode(
        docs.select("doc_id", "text"), tokenizer, keep_order=keep_order
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(token_bytes, 256) AS ids_sha256",
        "* EXCEPT (doc_id)",
    )
    decoded = bpe.decode(
        encoded if keep_tokens else encoded.drop("token_bytes"), tokenizer
    )
    return decoded.withColumn("decoded_sha256", sha2("text", 256)).drop("text")
