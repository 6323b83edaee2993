"""Sentence-level support vector machine using a Nystroem approximation of the subsequence kernel.

The kernel between two sentences is the sum of their pairwise word kernels. With single words as
landmarks, a sentence's margin therefore reduces to a bias plus a sum of per-word scores.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardhouse.llm.subsequences import LandmarkIndex, SentenceBatch, split_sentences

STEM_LENGTH = 5
TEXT_BATCH_SIZE = 500
MINING_PASSES = 2
NEGATIVES_PER_PASS = 4000
REGULARISATION = 0.1
AUGMENTED_SAMPLE_WEIGHT = 0.1

# L2 penalty per calibration feature. The most toxic sentence dominates unless the labels support other features.
CALIBRATION_PENALTIES = np.array([0.05, 0.05, 1.0, 1.0])


@dataclass(frozen=True)
class ToxicityModel:
    """Landmark words, their coefficients, and a logistic calibration curve mapping margins to a probability."""

    landmarks: pa.Array
    coefficients: np.ndarray
    bias: float
    curve: np.ndarray

    def scores(self, texts: pa.Array, index: LandmarkIndex) -> np.ndarray:
        """Return the probability that each text is toxic. ``index`` must be built from this model's landmarks."""
        sentences = split_sentences(texts)
        margins = (
            sentences.sums(index.weigh(sentences.vocabulary, self.coefficients))
            + self.bias
        )
        return _logistic(
            _calibration_features(sentences, margins, len(texts)) @ self.curve
        ).round(6)


def untrained_model() -> ToxicityModel:
    """Return a fallback model that scores every text as 0."""
    return ToxicityModel(
        pa.array([], pa.string()), np.zeros(0), -1.0, np.array([-50.0, 0, 0, 0])
    )


def fit(texts: pa.Array, is_toxic: np.ndarray, landmark_count: int) -> ToxicityModel:
    """Train on labelled sentences, or on longer texts whose labels are first propagated to sentences.

    Half the landmarks are the words most associated with toxic texts; the rest are the clean words
    most similar to them. Clean sentences are added to the training set by hard negative mining.
    """
    sentences = split_sentences(texts)
    pa.default_memory_pool().release_unused()
    vocabulary = sentences.vocabulary
    is_clean = ~is_toxic[sentences.text]
    positives, toxic_word_ids = _select_toxic_sentences(sentences, is_toxic)
    if not len(positives) or not is_clean.any():
        return untrained_model()

    toxic_counts = np.bincount(toxic_word_ids, minlength=len(vocabulary))
    toxic_landmarks = _top_positive_indices(toxic_counts, (landmark_count + 1) // 2)
    similarity = LandmarkIndex(vocabulary.take(toxic_landmarks)).weigh(
        vocabulary, np.ones(len(toxic_landmarks))
    )
    clean_counts = np.bincount(
        sentences.word, is_clean[sentences.sentence], len(vocabulary)
    )
    clean_landmarks = _top_positive_indices(
        similarity * similarity * clean_counts * (toxic_counts == 0),
        landmark_count - len(toxic_landmarks),
    )
    landmarks = vocabulary.take(np.concatenate([toxic_landmarks, clean_landmarks]))
    index = LandmarkIndex(landmarks)
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.vstack([*index.kernel(landmarks)]).astype(float)
    )
    whitening = (eigenvectors / np.sqrt(eigenvalues.clip(1e-4))).astype(np.float32)

    rng = np.random.default_rng(0)
    features = _augment_with_misspellings(
        _sentence_kernels(sentences, positives, index),
        vocabulary.take(toxic_word_ids),
        index,
        rng,
    )
    features = features @ whitening
    weights = np.repeat([1.0, AUGMENTED_SAMPLE_WEIGHT], len(positives))
    labels = np.ones(len(features))

    margins = sentences.sums(similarity)
    is_candidate = is_clean.copy()
    for _ in range(MINING_PASSES):
        hard_negatives = _top_positive_indices(
            (margins - margins.min() + 1) * is_candidate, NEGATIVES_PER_PASS // 2
        )
        negatives = np.union1d(
            hard_negatives,
            _top_positive_indices(
                rng.random(len(is_candidate)) * is_candidate, NEGATIVES_PER_PASS // 2
            ),
        )
        is_candidate[negatives] = False
        features = np.vstack(
            [features, _sentence_kernels(sentences, negatives, index) @ whitening]
        )
        labels = np.append(labels, -np.ones(len(negatives)))
        weights = np.append(weights, np.ones(len(negatives)))
        svm_coefficients, bias = _fit_linear_svm(features, labels, weights)
        model = ToxicityModel(
            landmarks, whitening @ svm_coefficients, bias, np.zeros(4)
        )
        margins = sentences.sums(index.weigh(vocabulary, model.coefficients)) + bias
    return replace(
        model,
        curve=_fit_platt_scaling(
            _calibration_features(sentences, margins, len(texts)), is_toxic
        ),
    )


def _select_toxic_sentences(
    sentences: SentenceBatch, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of the positive training sentences and of the highest-scoring word in each.

    A sentence in a toxic text is selected if it is the only one, or if it contains a word that is
    significantly associated with toxic texts and scores close to the text's maximum.
    """
    text_ids = sentences.text[sentences.sentence]
    stem_ids = (
        pc.utf8_slice_codeunits(sentences.vocabulary, 0, STEM_LENGTH)
        .dictionary_encode()
        .indices.to_numpy()
    )
    word_scores = np.maximum(
        *(
            _toxic_rate_lower_bound(term_ids, text_ids, is_toxic)
            for term_ids in (sentences.word, stem_ids[sentences.word])
        )
    )
    sentence_max = np.full(len(sentences.text), -1, np.float32)
    np.maximum.at(sentence_max, sentences.sentence, word_scores)
    top_indices = np.flatnonzero(word_scores == sentence_max[sentences.sentence])
    top_indices = top_indices[np.diff(sentences.sentence[top_indices], prepend=-1) > 0]
    text_ids, word_scores = text_ids[top_indices], word_scores[top_indices]
    text_max = np.zeros(len(is_toxic))
    np.maximum.at(text_max, text_ids, word_scores)
    is_significant = (word_scores > is_toxic.sum() / max(len(is_toxic), 1)) & (
        word_scores >= 0.8 * text_max[text_ids]
    )
    selected = top_indices[
        is_toxic[text_ids] & (is_significant | (np.bincount(text_ids)[text_ids] == 1))
    ]
    return sentences.sentence[selected], sentences.word[selected]


def _toxic_rate_lower_bound(
    term_ids: np.ndarray, text_ids: np.ndarray, is_toxic: np.ndarray, z: float = 3.0
) -> np.ndarray:
    """Return, for each term occurrence, the Wilson lower bound on the toxic rate of texts containing the term."""
    toxic, total = np.zeros((2, term_ids.max(initial=0) + 1))
    for start in range(0, len(is_toxic), TEXT_BATCH_SIZE):
        batch_slice = slice(
            *np.searchsorted(
                text_ids, np.array([start, start + TEXT_BATCH_SIZE], text_ids.dtype)
            )
        )
        pairs = np.sort(
            term_ids[batch_slice].astype(np.int64) << 32 | text_ids[batch_slice]
        )
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        toxic += np.bincount(pairs >> 32, is_toxic[pairs & 0xFFFFFFFF], len(toxic))
        total += np.bincount(pairs >> 32, minlength=len(total))
    lower_bound = (
        toxic + z * z / 2 - z * np.sqrt(toxic * (1 - toxic / total.clip(1)) + z * z / 4)
    ) / (total + z * z)
    return lower_bound.astype(np.float32)[term_ids]


def _sentence_kernels(
    sentences: SentenceBatch, sentence_ids: np.ndarray, index: LandmarkIndex
) -> np.ndarray:
    """Return the sentence-by-landmark kernel matrix for ``sentence_ids``, which must be in ascending order."""
    is_selected = np.isin(sentences.sentence, sentence_ids)
    rows = np.searchsorted(sentence_ids, sentences.sentence[is_selected])
    offset = 0
    kernels = np.zeros((len(sentence_ids), index.size), np.float32)
    for block in index.kernel(sentences.vocabulary.take(sentences.word[is_selected])):
        unique_rows, starts = np.unique(
            rows[offset : offset + len(block)], return_index=True
        )
        kernels[unique_rows] += np.add.reduceat(block, starts)
        offset += len(block)
    return kernels


def _augment_with_misspellings(
    kernels: np.ndarray, words: pa.Array, index: LandmarkIndex, rng: np.random.Generator
) -> np.ndarray:
    """Append a variant of each sentence's kernel row, with a doubled or random letter inserted into its given word."""
    misspellings = []
    for word in words.to_pylist():
        position = rng.integers(len(word))
        letter = (
            word[position]
            if rng.random() < 0.5
            else chr(rng.integers(ord("a"), ord("z") + 1))
        )
        misspellings.append(word[:position] + letter + word[position:])
    delta = np.vstack(
        [
            new - old
            for new, old in zip(
                index.kernel(pa.array(misspellings)), index.kernel(words)
            )
        ]
    )
    return np.vstack([kernels, kernels + delta])


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Minimise the squared hinge loss by Newton's method (Keerthi and DeCoste, 2005)."""
    signed_features = np.column_stack([features, np.ones(len(labels), np.float32)])
    signed_features *= labels[:, None]
    params, ridge = np.zeros(signed_features.shape[1]), REGULARISATION * np.eye(
        signed_features.shape[1]
    )

    def loss(candidate: np.ndarray) -> float:
        return (
            REGULARISATION * candidate @ candidate
            + weights @ (1 - signed_features @ np.float32(candidate)).clip(0) ** 2
        )

    while True:
        active_weights = weights * (signed_features @ np.float32(params) < 1)
        support_batches = np.array_split(np.flatnonzero(active_weights), 8)
        hessian = sum(
            (signed_features[rows].T * active_weights[rows]) @ signed_features[rows]
            for rows in support_batches
        )
        step = (
            np.linalg.solve(
                hessian + ridge, np.float32(active_weights) @ signed_features
            )
            - params
        )
        next_params = min(
            (params + step / 2**halvings for halvings in range(6)), key=loss
        )
        if loss(next_params) > 0.999 * loss(params):
            return next_params[:-1], float(next_params[-1])
        params = next_params


def _calibration_features(
    sentences: SentenceBatch, margins: np.ndarray, text_count: int
) -> np.ndarray:
    """Return per-text features: intercept, maximum sentence score, and log-scaled total score and score density."""
    sentence_scores = (margins + 0.5).clip(0, 1)
    max_scores = np.zeros(text_count)
    np.maximum.at(max_scores, sentences.text, sentence_scores)
    total_scores = np.bincount(sentences.text, sentence_scores, text_count)
    word_counts = np.bincount(sentences.text[sentences.sentence], minlength=text_count)
    return np.column_stack(
        [
            np.ones(text_count),
            max_scores,
            np.log1p(total_scores),
            np.log1p(300 * total_scores / (word_counts + 30)),
        ]
    )


def _fit_platt_scaling(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit Platt scaling with non-negative slopes, so that increasing a feature never lowers the score."""
    target = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    params = np.zeros(features.shape[1])
    is_free = np.ones(features.shape[1], bool)
    while True:
        free_features = features[:, is_free]
        penalties = CALIBRATION_PENALTIES[is_free]
        for _ in range(30):
            probs = _logistic(features @ params)
            hessian = (
                free_features.T * (probs * (1 - probs))
            ) @ free_features + np.diag(penalties)
            params[is_free] += np.linalg.solve(
                hessian,
                free_features.T @ (target - probs) - penalties * params[is_free],
            )
        if params[1:].min() >= 0:
            return params
        is_free[1 + params[1:].argmin()], params[:] = False, 0


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _top_positive_indices(values: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the ``count`` largest positive values."""
    indices = np.argsort(-values, kind="stable")[:count]
    return indices[values[indices] > 0]
