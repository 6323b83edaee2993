"""Near-duplicate detection with SimHash fingerprints and deletion-variant signatures.

Fingerprints are split into k // 2 + 1 segments, so any pair within Hamming distance k has a segment
that differs in at most one bit. Two segment values differ in one bit if and only if they become equal
when that bit is replaced by a wildcard, so an equi-join on these variants finds all candidates.

Spark estimates the size of exploded rows from their source table, and would collect millions of
variants on the driver to broadcast them. Every join between tables that grow with the corpus
therefore uses a sort-merge join.
"""

from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    lit,
    lower,
    lpad,
    posexplode,
)

from wardhouse.errors import ConfigurationError
from wardhouse.llm.components import connected_components
from wardhouse.llm.rows import (
    document_key,
    skew_join_groups,
    filter_documents_by_key,
    row_no,
    store,
)
from wardhouse.llm.words import Words, iter_utf8_bytes
from wardhouse.sources.scratch import delete_materialized

FINGERPRINT_BITS = 64
SEED = 42

# A segment value shared by more than this many fingerprints is a hot bucket.
HOT_BUCKET_THRESHOLD = 64


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, the hex ``fingerprint`` and ``component_id`` for every row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the smallest id in the connected component, and is null only if no row in
    the component has an id. A text shorter than a shingle counts as one shingle. Null or blank
    text has fingerprint zero and is matched like any other. Duplicate rows are each returned.
    Other columns are ignored.
    """
    doc_fingerprints, clusters = _cluster_fingerprints(
        docs, shingle_words, max_distance
    )
    return skew_join_groups(
        doc_fingerprints, clusters, "fingerprint", "leader", "row_no"
    ).select(
        col("key.doc_id"),
        lpad(lower(F.hex("fingerprint")), FINGERPRINT_BITS // 4, "0").alias(
            "fingerprint"
        ),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row with the smallest id per ``find_near_duplicates`` component, with all its columns."""
    _, clusters = _cluster_fingerprints(docs, shingle_words, max_distance)
    return filter_documents_by_key(
        docs, clusters.filter("first = leader").select(col("leader").alias("key"))
    )


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: the bits set in over half of its shingles' XXH64 hashes, after lowercasing A-Z."""

    def compute_fingerprint(content: bytes) -> bytes:
        words = Words(content.lower())
        length = min(shingle_words, len(words))
        shingles = (
            words.windows(np.arange(len(words) - length + 1), length) if length else []
        )
        hashes = np.frombuffer(
            b"".join([xxhash.xxh64_digest(shingle, SEED) for shingle in shingles]),
            np.uint8,
        )
        bit_counts = (
            np.unpackbits(hashes)
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(shingles) // 2).tobytes()

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(map(compute_fingerprint, iter_utf8_bytes(texts))), ">i8"
            ).astype(np.int64)
        )

    return simhash_udf(text)


def find_similar_fingerprint_pairs(
    fingerprints: DataFrame, max_distance: int = 2, crowd: int = HOT_BUCKET_THRESHOLD
) -> DataFrame:
    """Return every fingerprint pair (``one``, ``other``) within ``max_distance`` bits, at least once.

    ``fingerprints`` must be a materialized table of distinct fingerprints.

    Variants are generated from distinct segment values, so each matches at most one other.
    Fingerprints with matching values are compared pairwise, except in hot buckets (values shared by
    more than ``crowd`` fingerprints). Those are matched on variants of the whole fingerprint
    instead, which finds the same pairs in linear time.
    """
    n_segments = max_distance // 2 + 1
    spans = list(
        pairwise(
            FINGERPRINT_BITS * segment // n_segments
            for segment in range(n_segments + 1)
        )
    )
    segment_values = array(
        *(col("fingerprint").bitwiseAND(_bitmask(range(*span))) for span in spans)
    )
    segments = fingerprints.select(
        "fingerprint", posexplode(segment_values).alias("segment", "value")
    )
    bucket_sizes = store(
        segments.groupBy("segment", "value").agg(F.count("*").alias("size"))
    )
    matches = store(_match_segment_values(bucket_sizes, spans))

    candidates = (
        matches.filter(col("size") <= crowd)
        .join(
            segments.toDF("one", "segment", "value").hint("merge"), ["segment", "value"]
        )
        .join(
            segments.toDF("other", "segment", "partner").hint("merge"),
            ["segment", "partner"],
        )
        .filter("value != partner OR one < other")
    )
    verified = candidates.filter(
        bit_count(col("one").bitwiseXOR(col("other"))) <= max_distance
    )
    pairs = verified.select("one", "other")
    hot_buckets = matches.filter(col("size") > crowd).selectExpr(
        "segment", "explode(array(value, partner)) AS value"
    )
    if not hot_buckets.isEmpty():
        hot_segments = segments.join(
            hot_buckets.distinct().hint("rebalance").hint("merge"),
            ["segment", "value"],
            "left_semi",
        )
        pairs = pairs.union(
            _find_pairs_by_bit_flips(
                hot_segments.select("fingerprint").distinct(), max_distance
            )
        )
    pairs = store(pairs)
    delete_materialized(bucket_sizes, matches)
    return pairs


def _match_segment_values(
    bucket_sizes: DataFrame, spans: list[tuple[int, int]]
) -> DataFrame:
    """Return each segment's (``value``, ``partner``) pairs within one bit, with the larger bucket's ``size``."""
    wildcards = array(
        *(array(*(_bitmask([bit]) for bit in range(*span))) for span in spans)
    )
    variants = bucket_sizes.withColumn(
        "wildcard", explode(wildcards[col("segment")])
    ).withColumn("variant", col("value").bitwiseOR(col("wildcard")))
    join_keys = ["wildcard", "variant"]
    bit_unset = variants.filter("value != variant").select(
        *join_keys, "segment", "size"
    )
    bit_set = variants.filter("value = variant").select(
        *join_keys, col("size").alias("partner_size")
    )
    one_bit_pairs = bit_unset.join(bit_set.hint("merge"), join_keys).selectExpr(
        "segment",
        "variant ^ wildcard AS value",
        "variant AS partner",
        "greatest(size, partner_size) AS size",
    )
    return one_bit_pairs.union(
        bucket_sizes.filter("size > 1").select("segment", "value", "value", "size")
    )


def _find_pairs_by_bit_flips(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find pairs with a meet-in-the-middle join, splitting the allowed bit flips between the two sides."""

    def expand_variants(radius: int, alias: str) -> DataFrame:
        masks = array(
            *(
                _bitmask(bits)
                for count in range(radius + 1)
                for bits in combinations(range(FINGERPRINT_BITS), count)
            )
        )
        with_masks = fingerprints.withColumn("flip", explode(masks))
        return with_masks.selectExpr(
            "fingerprint ^ flip AS halfway", f"fingerprint AS {alias}"
        )

    pairs = expand_variants(max_distance // 2, "one").join(
        expand_variants((max_distance + 1) // 2, "other").hint("merge"), "halfway"
    )
    return pairs.filter("one < other").select("one", "other")


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint and each distinct fingerprint's cluster assignment.

    ``first`` is the smallest document key with that fingerprint, and ``leader`` the smallest in its cluster.
    """
    if shingle_words < 1 or not 0 <= max_distance <= 4:
        raise ConfigurationError(
            "a shingle has at least one word, and the distance is 0 to 4 bits"
        )
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    doc_fingerprints = store(
        docs.select(document_key().alias("key"), fingerprint, row_no())
    )
    vertices = store(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("key").alias("first"), F.count("*").alias("size")
        )
    )
    edges = find_similar_fingerprint_pairs(vertices, max_distance)
    roots = connected_components(edges).toDF("fingerprint", "root").hint("merge")
    components = store(
        vertices.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    representatives = store(
        components.groupBy("root").agg(
            F.min("first").alias("leader"), F.count("*").alias("size")
        )
    )
    clusters = store(
        skew_join_groups(components, representatives, "root", "leader", "fingerprint")
    )
    delete_materialized(vertices, edges, components, representatives)
    return doc_fingerprints, clusters


def _bitmask(bits) -> Column:
    unsigned = sum(1 << bit for bit in bits)
    return lit(
        unsigned - (unsigned >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)
    ).cast("long")
