"""Cross-document substring deduplication using difference-cover anchors.

A difference cover is a set of residues such that every residue is the difference of two of them.
For any two copies of a window, some common offset of less than one period therefore aligns both
with cover positions. It is thus enough to hash a shorter n-gram (an anchor) at those positions:
6 of every 31 for 50-word windows. Anchors shared by two documents are then expanded to the full
windows containing them, and only those candidates are compared, using 128-bit fingerprints.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    desc,
    lit,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from wardhouse.errors import ConfigurationError
from wardhouse.llm.rows import document_key, pack_rows, store, unpack_rows
from wardhouse.llm.words import Words, iter_utf8_bytes, iter_batch_slices
from wardhouse.operators.parallelism import HEAVY_KEYS
from wardhouse.sources.scratch import delete_materialized

# Perfect difference sets (minimal difference covers), keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

# Skew detection samples one in PREVIEW_EVERY documents; a fingerprint is hot if its count in the
# sample reaches the threshold. Both settings affect only partitioning, never the result.
PREVIEW_EVERY = 128
HOT_FINGERPRINT_THRESHOLD = 4

OCCURRENCE_SCHEMA = "low long, high long, doc_id long, text_hash long, position int, shared boolean, later boolean"
REMOVAL_RESULT_SCHEMA = (
    "n_words long, n_removed long, removed_spans array<array<long>>, kept_text string"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, keep_layout: bool = True
) -> DataFrame:
    """Remove every sequence of ``window`` words that also appears in a document with a smaller id.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (half-open ranges of word positions) and
    ``kept_text``, overwriting existing columns with those names. With ``keep_layout`` each remaining
    word retains its leading whitespace; otherwise words are joined by single spaces.

    All input rows are returned. Null text is treated as empty. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching.
    """
    duplicates_df = find_repeated_windows(docs, window)
    joined_df = pack_rows(docs, key=document_key()).join(duplicates_df, "key", "left")

    @arrow_udf(REMOVAL_RESULT_SCHEMA)
    def remove_windows_udf(texts: pa.Array, positions: pa.Array) -> pa.Array:
        results = [
            _remove_windows(text, starts.values, window, keep_layout)
            for text, starts in zip(iter_utf8_bytes(texts), positions)
        ]
        types = [pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int64())), pa.string()]
        return pa.array(
            results,
            pa.struct(
                zip(["n_words", "n_removed", "removed_spans", "kept_text"], types)
            ),
        )

    result_df = joined_df.withColumn("cut", remove_windows_udf("row.text", "positions"))
    return unpack_rows(
        result_df,
        **{name: col("cut")[name] for name in result_df.schema["cut"].dataType.names},
    )


def find_repeated_windows(docs: DataFrame, window: int = 50) -> DataFrame:
    """Return the ``positions`` of windows that also appear in an earlier document, per affected document ``key``."""
    if window < 1:
        raise ConfigurationError("a window has at least one word")
    period = max(
        period
        for period in DIFFERENCE_COVERS
        if period == 1 or 3 * period <= 2 * window
    )
    anchor_length = window - period + 1
    texts_df = docs.filter(col("doc_id").isNotNull()).select(
        document_key().alias("key"), "text"
    )

    by_fingerprint = Window.partitionBy("low")
    anchors_df = _fingerprint_windows(
        texts_df, partial(_cover_positions, period=period), anchor_length
    )
    is_shared = col("shared") | (
        F.min("doc_id").over(by_fingerprint) < F.max("doc_id").over(by_fingerprint)
    )
    candidates_df = store(
        texts_df.join(_collect_positions(anchors_df, is_shared), "key")
    )

    by_fingerprint = Window.partitionBy("low", "high")
    windows_df = _fingerprint_windows(
        candidates_df, partial(_window_starts_for_anchors, period=period), window
    )
    duplicates_df = store(
        _collect_positions(
            windows_df,
            col("later") | (F.min("doc_id").over(by_fingerprint) < col("doc_id")),
        )
    )
    delete_materialized(candidates_df)
    return duplicates_df


def _cover_positions(count: int, period: int) -> np.ndarray:
    positions = np.add.outer(
        np.arange(0, count, period), DIFFERENCE_COVERS[period]
    ).ravel()
    return positions[positions < count]


def _window_starts_for_anchors(
    count: int, anchors: pa.ListScalar, period: int
) -> np.ndarray:
    """Return the start positions of windows that contain at least one anchor."""
    return np.flatnonzero(
        _coverage_mask(count, anchors.values.to_numpy() - (period - 1), period)
    )


def _coverage_mask(count: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of size ``count`` marking positions inside any range ``[start, start + length)``."""
    start_counts, end_counts = (
        np.bincount(bounds.clip(0, count), minlength=count + 1)
        for bounds in (starts, starts + length)
    )
    return np.cumsum(start_counts - end_counts)[:count] > 0


def _fingerprint_windows(
    texts_df: DataFrame, select_positions: Callable[..., np.ndarray], length: int
) -> DataFrame:
    """Fingerprint the ``length``-word windows starting at ``select_positions(window_count, *extra_column_values)``."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                keys, texts, *extra_columns = batch[batch_slice].columns
                doc_positions, digests = [], []
                for text, *extra_values in zip(iter_utf8_bytes(texts), *extra_columns):
                    words = Words(text)
                    doc_positions.append(
                        select_positions(max(len(words) - length + 1, 0), *extra_values)
                    )
                    digests.append(
                        b"".join(
                            map(
                                xxhash.xxh3_128_digest,
                                words.windows(doc_positions[-1], length),
                            )
                        )
                    )
                doc_keys = keys.take(
                    np.repeat(
                        np.arange(len(keys)),
                        [len(positions) for positions in doc_positions],
                    )
                )
                if len(doc_keys):
                    hash_halves = np.frombuffer(b"".join(digests), np.int64).reshape(
                        -1, 2
                    )
                    yield _preaggregate_occurrences(
                        hash_halves[:, 0],
                        hash_halves[:, 1],
                        doc_keys,
                        np.concatenate(doc_positions),
                    )

    sample_df = texts_df.filter(pmod(xxhash64("key.doc_id"), lit(PREVIEW_EVERY)) == 0)
    return _salt_known_duplicates(
        texts_df.mapInArrow(fingerprint_batches, OCCURRENCE_SCHEMA),
        sample_df.mapInArrow(fingerprint_batches, OCCURRENCE_SCHEMA),
    )


def _salt_known_duplicates(
    occurrences_df: DataFrame, sample_df: DataFrame
) -> DataFrame:
    """Re-key known duplicates (``later``) by document id instead of fingerprint to reduce shuffle skew.

    Known duplicates need not be co-located with any other row. For a hot fingerprint, every occurrence
    with an id above the smallest sampled one is a duplicate. However frequent the fingerprint is, only
    about ``PREVIEW_EVERY`` documents' occurrences therefore remain in one task. The top ``HEAVY_KEYS``
    fingerprints are broadcast; all occurrences of the others are compared after the shuffle.
    """
    hot_keys_df = (
        sample_df.groupBy("low", "high")
        .agg(
            F.min("doc_id").alias("witness"),
            F.max("doc_id").alias("last"),
            F.count("*").alias("size"),
        )
        .filter(f"witness < last AND size >= {HOT_FINGERPRINT_THRESHOLD}")
        .orderBy(desc("size"), "low", "high")
        .limit(HEAVY_KEYS)
    )
    is_duplicate = col("later") | (col("witness") < col("doc_id")).eqNullSafe(True)
    return occurrences_df.join(
        broadcast(hot_keys_df.select("low", "high", "witness")), ["low", "high"], "left"
    ).withColumns(
        {
            "low": when(is_duplicate, col("doc_id")).otherwise(col("low")),
            "high": when(is_duplicate, 0).otherwise(col("high")),
            "shared": col("shared") | col("witness").isNotNull(),
            "later": is_duplicate,
        }
    )


def _preaggregate_occurrences(
    low: np.ndarray, high: np.ndarray, doc_keys: pa.StructArray, positions: np.ndarray
) -> pa.RecordBatch:
    """Flag occurrences within one batch as ``shared`` across documents and as ``later`` duplicates."""
    doc_ids = doc_keys.field("doc_id").to_numpy()
    order = np.argsort(low)
    is_group_start = np.concatenate(
        ([True], (np.diff(low[order]) != 0) | (np.diff(high[order]) != 0))
    )
    group_ids = np.empty_like(order)
    group_ids[order] = np.cumsum(is_group_start) - 1
    min_ids, max_ids = (
        ufunc.reduceat(doc_ids[order], np.flatnonzero(is_group_start))[group_ids]
        for ufunc in (np.minimum, np.maximum)
    )
    return pa.record_batch(
        {
            "low": low,
            "high": high,
            "doc_id": doc_ids,
            "text_hash": doc_keys.field("text_hash"),
            "position": positions.astype(np.int32),
            "shared": min_ids < max_ids,
            "later": doc_ids > min_ids,
        }
    )


def _collect_positions(occurrences_df: DataFrame, condition) -> DataFrame:
    matched_df = occurrences_df.select(
        "doc_id", "text_hash", "position", condition.alias("found")
    ).filter("found")
    grouped_df = matched_df.groupBy("doc_id", "text_hash").agg(
        collect_list("position").alias("positions")
    )
    return grouped_df.select(
        document_key(col("text_hash")).alias("key"),
        sort_array("positions").alias("positions"),
    )


def _remove_windows(
    text: bytes, starts: pa.Array | None, window: int, keep_layout: bool
) -> tuple[int, int, list, bytes]:
    words = text.split()
    if starts is None:
        return len(words), 0, [], text if keep_layout else b" ".join(words)
    is_removed = _coverage_mask(len(words), starts.to_numpy(), window)
    spans = (
        np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )
    tokens, separator = (
        (re.findall(rb"\s*\S+", text.rstrip()), b"") if keep_layout else (words, b" ")
    )
    kept_text = separator.join(
        [tokens[position] for position in np.flatnonzero(~is_removed).tolist()]
    )
    return len(words), int(is_removed.sum()), spans, kept_text
