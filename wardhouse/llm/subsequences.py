"""Gap-weighted subsequence kernel (Lodhi et al., 2002) for words, and tokenisation of sentences into word sets."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardhouse.llm.words import iter_batch_slices

# Word features are three-character subsequences, including the boundary markers. Each skipped character
# multiplies the weight by DECAY; subsequences with more than MAX_SKIPPED skips are dropped as negligible.
DECAY = 0.7
MAX_SKIPPED = 2
FEATURE_BITS = 22

# Exponent applied to the normalised kernel to suppress coincidental overlaps.
DEGREE = 4

MAX_SENTENCE_WORDS = 24

# Batch limits bound memory usage and do not affect results.
MAX_BATCH_BYTES = 2 << 20
WORD_BATCH_SIZE = 2048


class SentenceBatch(NamedTuple):
    """Tokenised texts: distinct (``sentence``, ``word``) id pairs in sentence order, and each sentence's ``text`` id."""

    vocabulary: pa.Array
    word: np.ndarray
    sentence: np.ndarray
    text: np.ndarray

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.sentence, word_values[self.word], len(self.text))


def split_sentences(texts: pa.Array) -> SentenceBatch:
    """Split texts into sentences at newlines, at terminal punctuation and after ``MAX_SENTENCE_WORDS`` words.

    Words are lower-cased and stripped of non-letters, and runs of single letters are merged into one
    word. Digits, symbols and spaces inserted into a word therefore incur no gap penalty.
    """
    chunks, empty = [], np.zeros(0, np.int32)
    word_offset = sentence_offset = 0
    for batch_slice in iter_batch_slices(texts, MAX_BATCH_BYTES):
        vocabulary, word_ids, sentence_ids, text_ids = _split(texts[batch_slice])
        id_arrays = (
            word_ids + word_offset,
            sentence_ids + sentence_offset,
            text_ids + batch_slice.start,
        )
        chunks.append((vocabulary, *(ids.astype(np.int32) for ids in id_arrays)))
        word_offset = word_offset + len(vocabulary)
        sentence_offset = sentence_offset + len(text_ids)
    vocabularies, *id_arrays = zip((texts[:0], empty, empty, empty), *chunks)
    word_ids, sentence_ids, text_ids = map(np.concatenate, id_arrays)
    merged = pa.concat_arrays(vocabularies).dictionary_encode()
    return SentenceBatch(
        merged.dictionary, merged.indices.to_numpy()[word_ids], sentence_ids, text_ids
    )


def _split(texts: pa.Array) -> SentenceBatch:
    tokens = pc.utf8_split_whitespace(
        pc.replace_substring(texts.fill_null(""), "\n", " . ")
    )
    text_ids = tokens.value_parent_indices().to_numpy()
    encoded_tokens = tokens.flatten().dictionary_encode()
    token_ids = encoded_tokens.indices.to_numpy()
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(encoded_tokens.dictionary), r"\PL+", ""
    ).dictionary_encode()
    vocabulary, word_ids = _join_single_letters(
        normalised.dictionary, normalised.indices.to_numpy()[token_ids], text_ids
    )

    is_end = pc.match_substring_regex(encoded_tokens.dictionary, "[.!?]$").to_numpy(
        zero_copy_only=False
    )[token_ids]
    is_start = np.diff(text_ids, prepend=-1) > 0
    is_start[1:] |= is_end[:-1]
    positions = np.arange(len(word_ids))
    is_start = (
        positions - np.maximum.accumulate(positions * is_start)
    ) % MAX_SENTENCE_WORDS == 0
    pairs = (np.cumsum(is_start) - 1 << 32 | word_ids)[
        pc.binary_length(vocabulary).to_numpy()[word_ids] > 0
    ]
    pairs.sort()
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return SentenceBatch(
        vocabulary, pairs & 0xFFFFFFFF, pairs >> 32, text_ids[is_start]
    )


class LandmarkIndex:
    """Inverted index from hashed subsequences to the landmark words that contain them."""

    def __init__(self, words: pa.Array):
        word_ids, features, weights = _unit_vectors(words)
        order = np.argsort(features)
        self.size = len(words)
        self._owner = word_ids[order]
        self._weight = weights[order]
        self._count = np.bincount(features, minlength=1 << FEATURE_BITS).astype(
            np.int16
        )
        self._end = np.cumsum(self._count, dtype=np.int32)

    def kernel(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the word-by-landmark kernel matrix in blocks of rows."""
        for start in range(0, len(words), WORD_BATCH_SIZE):
            block = words[start : start + WORD_BATCH_SIZE]
            word_ids, features, weights = _unit_vectors(block)
            matched = np.flatnonzero(self._count[features])
            counts = self._count[features[matched]]
            postings = np.repeat(
                self._end[features[matched]] - np.cumsum(counts), counts
            ) + np.arange(counts.sum())
            flat_indices = (
                np.repeat(word_ids[matched] * self.size, counts) + self._owner[postings]
            )
            products = np.repeat(weights[matched], counts) * self._weight[postings]
            cosines = np.bincount(
                flat_indices, products, len(block) * self.size
            ).astype(np.float32)
            yield (np.square(cosines) ** (DEGREE // 2)).reshape(len(block), self.size)

    def weigh(self, words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Return the weighted sum of landmark kernel values for each word."""
        return np.concatenate(
            [np.zeros(0), *(block @ coefficients for block in self.kernel(words))]
        )


def _unit_vectors(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's L2-normalised hashed subsequence features in sparse COO form (rows, columns, values)."""
    code_points = np.frombuffer(
        "".join([f"^{word}$" for word in words.to_pylist()]).encode("utf-32-le"),
        np.uint32,
    )
    word_ids = np.repeat(np.arange(len(words)), pc.utf8_length(words).to_numpy() + 2)
    hashes = [
        code_points * np.uint32(factor)
        for factor in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
    ]
    entries = []
    for skipped in range(MAX_SKIPPED + 1):
        span = skipped + 2
        starts = np.flatnonzero(word_ids[:-span] == word_ids[span:])
        endpoint_hashes = hashes[0][starts] + hashes[2][starts + span]
        tags = word_ids[starts] << FEATURE_BITS + 2 | skipped
        for middle in range(1, span):
            entries.append(
                tags
                | (endpoint_hashes + hashes[1][starts + middle])
                >> 32 - FEATURE_BITS
                << 2
            )
    entries = np.sort(np.concatenate(entries))
    is_group_start = np.diff(entries >> 2, prepend=-1) > 0
    weights = np.bincount(
        np.cumsum(is_group_start) - 1, (DECAY ** np.arange(4))[entries & 3]
    )
    flat_indices = entries[is_group_start] >> 2
    word_ids = flat_indices >> FEATURE_BITS
    features = flat_indices & (1 << FEATURE_BITS) - 1
    return (
        word_ids,
        features,
        weights / np.sqrt(np.bincount(word_ids, weights * weights))[word_ids],
    )


def _join_single_letters(
    vocabulary: pa.Array, word_ids: np.ndarray, text_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Replace each token in a run of three or more single letters with the word the run spells."""
    is_single = pc.utf8_length(vocabulary).to_numpy()[word_ids] == 1
    continues_run = is_single[1:] & is_single[:-1] & (text_ids[1:] == text_ids[:-1])
    runs = np.flatnonzero(np.diff(continues_run, prepend=False, append=False)).reshape(
        -1, 2
    ) + [0, 1]
    joined_words = []
    for start, stop in runs[runs[:, 1] - runs[:, 0] >= 3]:
        joined_words.append("".join(vocabulary.take(word_ids[start:stop]).to_pylist()))
        word_ids[start:stop] = len(vocabulary) + len(joined_words) - 1
    merged = pa.concat_arrays(
        [vocabulary, pa.array(joined_words, vocabulary.type)]
    ).dictionary_encode()
    return merged.dictionary, merged.indices.to_numpy()[word_ids]
