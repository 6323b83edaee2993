"""Exact deduplication using a three-stage salted aggregation, so that no task ever holds a large group."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    length,
    lit,
    pmod,
    regexp_replace,
    sha2,
    struct,
    when,
    xxhash64,
)

from wardhouse.llm.rows import (
    document_key,
    skew_join_groups,
    filter_documents_by_key,
    row_no,
    store,
)
from wardhouse.llm.words import SPACE
from wardhouse.operators.parallelism import HEAVY_KEYS
from wardhouse.sources.scratch import delete_materialized

Digest = Callable[[Column], Column]

NUM_SALTS = 64


def find_exact_duplicates(
    docs: DataFrame, salts: int = NUM_SALTS, digest: Digest = xxhash64
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input row.

    Texts are duplicates if they match after removing ASCII whitespace; ``text_sha256`` is the hash of
    that normalized text, with null treated as empty. Each group keeps the row with the most code points,
    breaking ties by smallest id, nulls last. Among identical rows, only one is kept. Other columns are
    ignored. ``digest`` only affects partitioning, so hash collisions never merge different texts.
    """
    members, groups = _group_duplicates(docs, salts, digest)
    first_rows = members.groupBy(col("key").alias("winner"), "text_sha256").agg(
        F.min("row_no").alias("row_no")
    )
    group_struct = struct("winner.doc_id", "row_no", "size").alias("group")
    canonical_rows = store(
        groups.join(first_rows, ["winner", "text_sha256"]).select(
            "text_sha256", "size", group_struct
        )
    )
    delete_materialized(groups)
    return skew_join_groups(
        members, canonical_rows, "text_sha256", "group", "row_no"
    ).select(
        col("key.doc_id"),
        col("group.doc_id").alias("keep_id"),
        col("group.size").alias("group_size"),
        (col("row_no") == col("group.row_no")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, salts: int = NUM_SALTS, digest: Digest = xxhash64
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their columns."""
    _, groups = _group_duplicates(docs, salts, digest)
    return filter_documents_by_key(docs, groups.select(col("winner").alias("key")))


def _group_duplicates(
    docs: DataFrame, salts: int, digest: Digest
) -> tuple[DataFrame, DataFrame]:
    """Return each row's digests, and each duplicate group's canonical document key (``winner``) and size.

    The full content is a grouping key in all three stages: a partial aggregation within each
    task, an aggregation by digest and salt, and a final aggregation by digest across salts.
    Only the most frequent digests are salted. The other groups are complete after the second
    stage, so their content is not shuffled again.
    """
    text = coalesce("text", lit(""))
    normalized_docs = docs.select(
        document_key().alias("key"),
        length(text).alias("length"),
        regexp_replace(text, SPACE, "").alias("content"),
    ).withColumn("digest", digest(col("content")))
    sha256 = sha2("content", 256).alias("text_sha256")
    members = store(normalized_docs.select("key", "digest", sha256, row_no()))

    duplicate_digests = members.groupBy("digest").count().filter("count > 1")
    hot_digests = duplicate_digests.orderBy(desc("count"), "digest").limit(HEAVY_KEYS)
    salt = when(col("count").isNotNull(), pmod(xxhash64("key"), lit(salts)))
    salted_groups = (
        normalized_docs.join(broadcast(hot_digests), "digest", "left")
        .groupBy("digest", salt.alias("salt"), "content")
        .agg(
            F.min(struct(-col("length"), "key")).alias("best"), count("*").alias("size")
        )
    )
    groups = salted_groups.groupBy(
        "digest", sha256, when(col("salt").isNotNull(), col("content"))
    ).agg(F.min("best")["key"].alias("winner"), F.sum("size").alias("size"))
    return members, store(groups.select("text_sha256", "winner", "size"))
