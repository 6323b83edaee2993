import hashlib
import os
import random
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    plan,
    generate_words,
    rows,
    tuples,
    with_conflicting_columns,
)
from wardhouse.errors import ConfigurationError
from wardhouse.llm import bpe, jobs
from wardhouse.sources.literals import create_local_dataframe

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0 ​　 .,'sAé²7\0😀語",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.load_tokenizer()


def get_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    for text, words in zip(
        texts, bpe.split_words(pa.array(texts, pa.string())).to_pylist(), strict=True
    ):
        assert "".join(words) == (text or "")
        assert [
            token for word in words for token in get_token_ids(tokenizer, word)
        ] == get_token_ids(tokenizer, text)


@pytest.mark.parametrize("common_bytes", [0, 2000, bpe.COMMON_BYTES])
def test_token_ids_are_independent_of_broadcast_size(spark, tokenizer, common_bytes):
    rng = random.Random(0)
    texts = ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=size)) for size in range(200)]
    encoded_df = bpe.encode(documents(spark, texts), tokenizer, common_bytes)
    assert tuples(encoded_df, "doc_id", "token_ids") == [
        (n, get_token_ids(tokenizer, text)) for n, text in enumerate(texts)
    ]
    assert tuples(bpe.decode(encoded_df, tokenizer), "doc_id", "text") == list(
        enumerate(texts)
    )


def test_word_table_has_one_row_per_word(spark, tokenizer):
    words_df = bpe.build_word_table(
        documents(spark, ["the cat, the cat", "the cat"]), tokenizer
    )
    expected_counts = [(" cat", 3), (" the", 1), (",", 1), ("the", 2)]
    assert tuples(words_df) == [
        (word, count, get_token_ids(tokenizer, word)) for word, count in expected_counts
    ]


def test_decoding_arbitrary_ids_matches_tokenizer_without_shuffle(spark, tokenizer):
    rng = random.Random(0)
    id_lists = [
        rng.choices([*range(90, 260), 50256, 60000], k=size) for size in range(100)
    ] + [[*range(50257)]]
    encoded_df = create_local_dataframe(
        spark,
        enumerate([*id_lists, None, [64, None]]),
        "doc_id long, token_ids array<int>",
    )
    decoded_df = bpe.decode(encoded_df, tokenizer)
    expected = [*tokenizer.decode_batch(id_lists, skip_special_tokens=False), "", "a"]
    assert tuples(decoded_df) == list(enumerate(expected))
    assert "BroadcastHashJoin" in plan(decoded_df) and "hashpartitioning" not in plan(
        decoded_df
    )


def test_handles_edge_case_rows(spark, tokenizer):
    docs = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (3, "c"),
        (4, " ".join(generate_words(100_000, 0))),
        (None, "z" * 50_000),
    ]
    encoded_df = bpe.encode(
        with_conflicting_columns(documents(spark, docs), "token_ids", "id", "piece"),
        tokenizer,
        common_bytes=0,
    )
    assert tuples(encoded_df, "doc_id", "token_ids") == [
        (doc_id, get_token_ids(tokenizer, text)) for doc_id, text in docs
    ]
    decoded_df = bpe.decode(encoded_df, tokenizer)
    assert tuples(decoded_df, "doc_id", "text") == [
        (doc_id, text or "") for doc_id, text in docs
    ]
    assert all(
        row[name] == "mine"
        for row in rows(decoded_df)
        for name in [*CONFLICTING_COLUMNS, "id", "piece"]
    )
    assert jobs.round_trip_tokenize(documents(spark, [])).count() == 0


def test_rejects_lossy_tokenizer():
    with pytest.raises(ConfigurationError):
        bpe.load_tokenizer(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_job_digests_match_tokenizer(spark, folders, tokenizer):
    expected = []
    for row in pq.read_table(f"{folders['sample']}/documents.parquet").to_pylist():
        ids = get_token_ids(tokenizer, row["text"])
        payloads = [
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        ]
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert tuples(jobs.token_digests(spark, folders["sample"])) == sorted(expected)


def test_keep_order_preserves_row_order(spark, tokenizer):
    doc_ids = random.Random(0).choices(range(40), k=300)
    docs = create_local_dataframe(
        spark,
        [(n, " ".join(generate_words(5, n))) for n in doc_ids],
        "doc_id long, text string",
    )
    encoded_df = bpe.encode(docs, tokenizer, common_bytes=0, keep_order=True)
    assert rows(bpe.decode(encoded_df, tokenizer).select("doc_id", "text")) == rows(
        docs
    )
