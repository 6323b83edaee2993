"""Byte-level BPE tokenization using a lookup table of the corpus's distinct words.

Merges never cross a word boundary, so each distinct word is encoded once, and a text's token ids
are the concatenation of its words' ids. A corpus has far fewer distinct words than total words.
"""

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    floor,
    get,
    lit,
    log2,
    octet_length,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wardhouse.errors import ConfigurationError
from wardhouse.llm.rows import document_key, pack_rows, row_no, store, unpack_rows
from wardhouse.llm.words import (
    iter_utf8_bytes,
    limit_arrow_batch_bytes,
    iter_batch_slices,
)
from wardhouse.sources.literals import create_local_dataframe
from wardhouse.sources.scratch import delete_materialized

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Size limit for the broadcast part of the word table, which holds the most frequent words.
COMMON_BYTES = 24 << 20

# Consecutive token ids joined per row when decoding, since per-row overhead far exceeds the cost of a lookup.
IDS_PER_ROW = 8

# The characters with Unicode's White_Space property.
ASCII_SPACES = "\t\n\x0b\x0c\r "
OTHER_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]

# Bytes that map to their own code point in a byte-level vocabulary. The rest map sequentially from U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load and validate a byte-level BPE tokenizer, by default from the ``TOKENIZER_DIR`` directory."""
    tokenizer = Tokenizer.from_file(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    has_cross_word_tokens = any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or re.search(r"[\s.,]", token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    if (
        not is_plain_byte_level
        or has_cross_word_tokens
        or tokenizer.normalizer
        or getattr(tokenizer.model, "dropout", None)
    ):
        raise ConfigurationError(
            "only a plain byte-level BPE tokenizer can encode a text word by word"
        )
    return tokenizer


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    common_bytes: int = COMMON_BYTES,
    keep_order: bool = False,
) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``token_bytes`` (the ids as little-endian 32-bit integers).

    Common words would be hot join keys, so they are looked up in a broadcast subset of the word table
    of at most ``common_bytes``. Rare words are joined to the rest of the table and regrouped by
    document in position order. Texts are compressed for their single shuffle, which co-locates
    duplicate documents. With ``keep_order``, a second shuffle restores the input row order, which
    must be deterministic across reads, as it is for a materialized table.

    All rows are preserved, including duplicates and null ids. Output columns overwrite existing columns
    of the same name. Null text yields no tokens. A special token's literal text is encoded as that token.
    """
    limit_arrow_batch_bytes(docs.sparkSession)
    word_table = store(build_word_table(docs, tokenizer))
    is_common = col("size") >= _min_common_word_frequency(word_table, common_bytes)
    common_bc = docs.sparkSession.sparkContext.broadcast(
        word_table.filter(is_common).drop("size").toArrow().combine_chunks()
    )
    pa.default_memory_pool().release_unused()

    def lookup_common_indices(words: pa.ListArray) -> np.ndarray:
        """Return each word's index in the broadcast table, or -1. The hash table holds only this batch's words."""
        pa.default_memory_pool().release_unused()
        batch_words = words.values.dictionary_encode()
        indices = np.full(len(batch_words.dictionary) + 1, -1, np.int32)
        indices[
            pc.index_in(common_bc.value["word"], batch_words.dictionary)
            .fill_null(-1)
            .to_numpy()
        ] = np.arange(len(common_bc.value))
        return indices[batch_words.indices.to_numpy()]

    @arrow_udf("array<string>")
    def extract_rare_words(texts: pa.Array) -> pa.Array:
        chunks = []
        for words in (
            split_words(texts[row_slice]) for row_slice in iter_batch_slices(texts)
        ):
            rare_indices = np.flatnonzero(lookup_common_indices(words) < 0)
            offsets = np.searchsorted(rare_indices, words.offsets.to_numpy())
            chunks.append(
                pa.ListArray.from_arrays(offsets, words.values.take(rare_indices))
            )
        return pa.concat_arrays(chunks)

    @arrow_udf("binary")
    def compress_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(zstandard.ZstdCompressor().compress, iter_utf8_bytes(texts)),
            pa.binary(),
            size=len(texts),
        )

    def assemble_token_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["packed_text"], 1 << 20)
        ):
            words = split_words(
                pa.array(
                    [decompress(text) for text in iter_utf8_bytes(rows["packed_text"])],
                    pa.binary(),
                )
            )
            id_lookup = pa.concat_arrays(
                [*common_bc.value["ids"].chunks, rows["rare_ids"].flatten()]
            )
            indices = lookup_common_indices(words)
            indices[indices < 0] = np.arange(len(common_bc.value), len(id_lookup))
            ids = id_lookup.take(indices)
            offsets = ids.offsets.take(words.offsets).to_numpy()
            buffers = [
                None,
                pa.py_buffer(4 * offsets),
                pa.py_buffer(ids.values.to_numpy().astype("<u4")),
            ]
            yield pa.record_batch(
                {
                    "row": rows["row"],
                    "token_ids": pa.ListArray.from_arrays(offsets, ids.values),
                    "token_bytes": pa.Array.from_buffers(
                        pa.binary(), len(rows), buffers
                    ),
                }
            )

    rare_words = docs.select(
        document_key().alias("key"),
        posexplode_outer(extract_rare_words("text")).alias("position", "word"),
    )
    rare_ids = store(
        rare_words.join(word_table.filter(~is_common), "word")
        .groupBy("key")
        .agg(
            sort_array(collect_set(struct("position", "ids")))["ids"].alias("rare_ids")
        )
    )
    delete_materialized(word_table)
    rows = pack_rows(
        docs, key=document_key(), packed_text=compress_texts("text"), row_no=row_no()
    )
    rows = rows.withColumn("row", col("row").dropFields("text")).join(
        rare_ids.hint("merge"), "key", "left"
    )
    if keep_order:
        rows = rows.orderBy("row_no")
    token_schema = StructType.fromDDL("token_ids array<int>, token_bytes binary")
    encoded = rows.drop("key", "row_no").mapInArrow(
        assemble_token_ids, StructType([rows.schema["row"], *token_schema])
    )
    return unpack_rows(encoded, **{name: col(name) for name in token_schema.names})


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace ``token_ids`` with the decoded ``text``, including special tokens.

    The ids are broadcast-joined to the fixed-size vocabulary. This preserves partitioning and row
    order, so each text's pieces are concatenated in a single pass without a shuffle.

    A null or empty array decodes to an empty string. Null and unknown ids are skipped, and invalid
    UTF-8 is replaced with U+FFFD.
    """
    limit_arrow_batch_bytes(encoded.sparkSession)
    vocabulary = store(build_vocab_table(encoded.sparkSession, tokenizer))
    last_chunk_start = expr(
        f"greatest(size(token_ids) - 1, 0) DIV {IDS_PER_ROW} * {IDS_PER_ROW}"
    ).cast("int")
    rows = pack_rows(encoded, ids=col("token_ids"), last=last_chunk_start)
    chunks = rows.withColumn(
        "start", explode(sequence(lit(0), "last", lit(IDS_PER_ROW)))
    ).select(
        when(
            col("start") == col("last"), col("row").withField("token_ids", lit(True))
        ).alias("row"),
        *(get("ids", col("start") + n).alias(f"id{n}") for n in range(IDS_PER_ROW)),
    )
    for n in range(IDS_PER_ROW):
        chunks = chunks.join(
            broadcast(vocabulary.toDF(f"id{n}", f"piece{n}")), f"id{n}", "left"
        )
    chunk_bytes = concat(*(coalesce(f"piece{n}", lit(b"")) for n in range(IDS_PER_ROW)))
    pieces = chunks.select("row", chunk_bytes.alias("piece"))
    texts = pieces.mapInArrow(
        _concat_pieces,
        StructType([pieces.schema["row"], *StructType.fromDDL("text string")]),
    )
    return unpack_rows(texts, text=col("text")).drop("token_ids")


def build_word_table(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each distinct ``word`` in the corpus with its frequency (``size``) and token ``ids``."""
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            batch["text"][row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"])
        ):
            yield pa.record_batch(
                split_words(texts).values.value_counts().flatten(),
                names=["word", "size"],
            )

    @arrow_udf("array<int>")
    def encode_words(words: pa.Array) -> pa.Array:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = tokenizer_bc.value.encode_batch_fast(
            words.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    partial_counts = docs.select(col("text").alias("text")).mapInArrow(
        count_words, "word string, size long"
    )
    return (
        partial_counts.groupBy("word")
        .agg(F.sum("size").alias("size"))
        .withColumn("ids", encode_words("word"))
    )


def build_vocab_table(spark: SparkSession, tokenizer: Tokenizer) -> DataFrame:
    """Return a lookup table from token ``id`` to its bytes (``piece``)."""
    non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
        chr(256 + n): byte for n, byte in enumerate(non_printable)
    }
    pieces = [
        (
            token_id,
            (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            ),
        )
        for token, token_id in tokenizer.get_vocab().items()
    ]
    return create_local_dataframe(spark, pieces, "id int, piece binary")


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split texts losslessly at boundaries where the tokenizer always splits, regardless of wider context.

    These are the start of a whitespace run, and a full stop or comma that follows an ASCII letter.
    """
    offsets, content = _get_bytes_and_offsets(texts)
    prev_bytes, next_bytes = content[:-1], content[1:]
    is_boundary = _byte_membership_mask(
        next_bytes, ASCII_SPACES
    ) & ~_byte_membership_mask(prev_bytes, ASCII_SPACES)
    is_boundary |= _byte_membership_mask(next_bytes, ".,") & _byte_membership_mask(
        prev_bytes | 0x20, "abcdefghijklmnopqrstuvwxyz"
    )
    multibyte_ends = np.flatnonzero(is_boundary & (prev_bytes >= 0x80))
    space_suffixes = [
        int.from_bytes(chr(space).encode()[-2:]) for space in OTHER_SPACES
    ]
    is_boundary[
        multibyte_ends[
            np.isin(
                content[multibyte_ends - 1].astype(np.int32) << 8
                | content[multibyte_ends],
                space_suffixes,
            )
        ]
    ] = False
    is_start = np.zeros(len(content) + 1, bool)
    is_start[1:-1], is_start[offsets] = is_boundary, True
    starts = np.flatnonzero(is_start).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(content)
    )
    return pa.ListArray.from_arrays(np.searchsorted(starts, offsets), words)


def _byte_membership_mask(content: np.ndarray, characters: str) -> np.ndarray:
    translation_table = bytes(byte in characters.encode() for byte in range(256))
    return np.frombuffer(content.tobytes().translate(translation_table), bool)


def _get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the value offsets and the concatenated bytes of an Arrow array. Nulls are treated as empty."""
    values = values.cast(pa.binary()).fill_null(b"")
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _min_common_word_frequency(word_table: DataFrame, common_bytes: int) -> int:
    """Return the frequency threshold at which common words fit in ``common_bytes``, using at most 512 histogram bins."""
    n_bytes = octet_length("word") + 4 * size("ids") + 8
    bins = (
        word_table.groupBy(floor(8 * log2("size")))
        .agg(F.max("size"), F.sum(n_bytes))
        .collect()
    )
    for _, max_frequency, bin_bytes in sorted(bins, reverse=True):
        common_bytes -= bin_bytes
        if common_bytes < 0:
            return max_frequency + 1
    return 1


def _concat_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive pieces into texts. A non-null ``row`` marks the last piece of a text."""
    pa.default_memory_pool().release_unused()
    buffer = bytearray()
    for batch in batches:
        offsets, content = _get_bytes_and_offsets(batch["piece"])
        end_indices = pc.indices_nonzero(batch["row"].is_valid())
        *segments, remainder = np.split(content, offsets[1:][end_indices.to_numpy()])
        texts = []
        for segment in segments:
            buffer.extend(segment)
            texts.append(buffer.decode(errors="replace"))
            buffer.clear()
        buffer.extend(remainder)
        if texts:
            yield pa.record_batch(
                {
                    "row": batch["row"].take(end_indices),
                    "text": pa.array(texts, pa.string()),
                }
            )
