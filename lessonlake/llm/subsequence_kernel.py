"""A support vector machine over the gap-weighted subsequence kernel (Lodhi et al., JMLR 2002).

The kernel compares two words by their shared three-character subsequences, each down-weighted by the number of
characters it skips. This makes it robust to inserted, repeated or substituted characters.

Training uses Nystroem features from a few hundred landmark words. A sentence's score is that of its most toxic
word, as in a multiple-instance SVM (Andrews et al., NIPS 2002). For inference, the landmarks are collapsed into one
weight per subsequence, which gives the same margins at a cost independent of the number of landmarks.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lessonlake.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_lists,
    find_runs,
)
from lessonlake.llm.texts import Texts

DECAY = 0.6
MAX_SPAN = 6
MAX_WORD_CHARS = 32

# Subsequences are hashed to this many bits. Those spanning more than MAX_SPAN characters are ignored.
_FEATURE_BITS = 22
_PATTERNS = list(combinations(range(1, MAX_SPAN), 2))
_PART_BYTES = 16 << 10
_MAX_WITNESSES = 2_000
_CLEAN_WORDS_PER_PASS = 1_000
_PASSES = 4

# Maps leetspeak digits to the letters they resemble.
_LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"013457", b"oieast"), np.uint8)


@dataclass(frozen=True)
class BagsOfWords:
    """Dictionary-encoded bags of words: text `i` contains the `words` at indices `codes[offsets[i]:offsets[i + 1]]`."""

    words: Texts
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> BagsOfWords:
        """Tokenize texts into lower-case alphanumeric words. Spaced-out letters are merged into one word."""
        words, offsets = texts.words()
        is_single_char = (
            words.sizes
            == np.searchsorted(
                [0x80, 0xE0, 0xF0], words.data[words.offsets[:-1]], "right"
            )
            + 1
        )
        is_word_start = np.ones(len(words) + 1, bool)
        is_word_start[1:-1] = ~(is_single_char[1:] & is_single_char[:-1])
        is_word_start[offsets] = True
        raw_vocab, raw_codes = (
            Texts(words.data, words.offsets[is_word_start]).lower().distinct()
        )

        vocab = pc.utf8_lower(
            _normalize_leetspeak(raw_vocab).to_arrow().view(pa.large_string())
        )
        vocab, codes = Texts.of(
            pc.replace_substring_regex(vocab, r"[^\pL\pM\pN]+", "")
        ).distinct()
        return cls(
            vocab, codes[raw_codes], np.cumsum(is_word_start)[offsets] - 1
        )._with_long_words_cut()

    def _with_long_words_cut(self) -> BagsOfWords:
        """Split each very long word, such as a line in a language written without spaces, into overlapping chunks."""
        long_word_ids = np.flatnonzero(self.words.sizes > 2 * MAX_WORD_CHARS)
        if not len(long_word_ids):
            return self
        chunks = [[word] for word in self.words.to_arrow().to_pylist()]
        stride = MAX_WORD_CHARS // 2
        for word_id in long_word_ids:
            word = chunks[word_id][0].decode()
            chunks[word_id] = [
                word[start : start + MAX_WORD_CHARS].encode()
                for start in range(0, len(word) - stride, stride)
            ]
        counts = np.array([len(word_chunks) for word_chunks in chunks])
        codes = concat_ranges(sizes_to_offsets(counts)[self.codes], counts[self.codes])
        return BagsOfWords(
            Texts.of(pa.array(chunks).flatten()),
            codes,
            sizes_to_offsets(counts[self.codes])[self.offsets],
        )

    def take(self, indices: np.ndarray) -> Texts:
        """Return the words at the given vocabulary indices."""
        return Texts.of(self.words.to_arrow().take(indices))

    def highest(self, margins: np.ndarray) -> np.ndarray:
        """Return each text's maximum word margin, or negative infinity if it has no words."""
        return reduce_lists(np.maximum, margins[self.codes], self.offsets, -np.inf)


def features(words: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized feature vectors of the space-padded words, as sparse `(word, feature, value)` arrays."""
    space = pa.scalar(b" ", pa.large_binary())
    padded = pc.binary_join_element_wise(space, space, words.to_arrow())
    chars = np.frombuffer(
        Texts.of(padded).data.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(padded.view(pa.large_string())).to_numpy()
    word_ids = parent_indices(lengths).view(np.uint64)
    char_hashes = mix64(chars)
    chars_left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(chars))
    keys = []
    for second, third in _PATTERNS:
        positions = np.flatnonzero(chars_left > third)
        feature_ids = (
            (char_hashes[positions] * GOLDEN_RATIO_64 + char_hashes[second:][positions])
            * GOLDEN_RATIO_64
            + char_hashes[third:][positions]
        ) >> 64 - _FEATURE_BITS
        keys.append(
            (word_ids[positions] << _FEATURE_BITS | feature_ids) << 3 | third - 2
        )
    keys = np.sort(np.concatenate(keys)).view(np.int64)
    starts, sizes = find_runs(keys >> 3)
    values = np.bincount(parent_indices(sizes), (DECAY ** np.arange(8))[keys & 7])
    word_ids = keys[starts] >> 3 + _FEATURE_BITS
    feature_ids = keys[starts] >> 3 & (1 << _FEATURE_BITS) - 1
    return (
        word_ids,
        feature_ids,
        values / np.sqrt(np.bincount(word_ids, values * values))[word_ids],
    )


def kernel(words: Texts, landmarks: Texts) -> np.ndarray:
    """Compute the normalized kernel matrix between words and landmarks."""
    landmark_ids, feature_ids, values = features(landmarks)
    landmark_features, feature_idx = np.unique(feature_ids, return_inverse=True)
    landmark_matrix = np.zeros((len(landmark_features), len(landmarks)), np.float32)
    landmark_matrix[feature_idx, landmark_ids] = values
    word_ids, feature_ids, values = features(words)
    is_shared = np.isin(feature_ids, landmark_features)
    feature_idx, values = np.searchsorted(
        landmark_features, feature_ids[is_shared]
    ), values[is_shared].astype(np.float32)
    offsets = np.searchsorted(word_ids[is_shared], np.arange(len(words) + 1))
    rows = [
        values[start:end] @ landmark_matrix[feature_idx[start:end]]
        for start, end in zip(offsets, offsets[1:], strict=False)
    ]
    return np.array(rows, np.float64).reshape(len(words), len(landmarks))


@dataclass(frozen=True)
class KernelSvm:
    """A trained SVM. A word's margin is `bias` plus its kernel values with `landmarks`, weighted by `coefficients`."""

    landmarks: Texts
    coefficients: np.ndarray
    bias: float

    def margins(self, words: Texts) -> np.ndarray:
        """Return each word's margin; positive means toxic. Empty words get negative infinity."""
        landmark_ids, feature_ids, values = features(self.landmarks)
        weights = np.zeros(1 << _FEATURE_BITS, np.float32)
        np.add.at(
            weights, feature_ids, np.float32(values * self.coefficients[landmark_ids])
        )
        scores = [np.zeros(0)]
        for chunk in words.parts(_PART_BYTES):
            word_ids, feature_ids, values = features(chunk)
            scores.append(
                np.bincount(word_ids, values * weights[feature_ids], len(chunk))
            )
        return np.where(words.sizes > 0, np.concatenate(scores) + self.bias, -np.inf)


def train(
    sentences: BagsOfWords, is_toxic: np.ndarray, num_landmarks: int, cost: float
) -> KernelSvm:
    """Fit an SVM to labelled sentences. If only one class has words, the model always predicts that class.

    Each pass takes the top-scoring word of every toxic sentence as its witness (positive instance), adds the
    previous pass's top-scoring clean words as hard negatives, selects landmarks from both, and refits the SVM.
    """
    sentence_ids = parent_indices(np.diff(sentences.offsets))
    is_nonempty = sentences.words.sizes > 0
    toxic_counts = (
        np.bincount(sentences.codes[is_toxic[sentence_ids]], minlength=len(is_nonempty))
        * is_nonempty
    )
    clean_counts = (
        np.bincount(
            sentences.codes[~is_toxic[sentence_ids]], minlength=len(is_nonempty)
        )
        * is_nonempty
    )
    # To tolerate label noise, a word counts as clean unless it is far more frequent in toxic sentences.
    clean_ids = np.flatnonzero(
        (clean_counts > 0)
        & (
            toxic_counts
            <= 5 * clean_counts * max(1, is_toxic.sum() / max(1, (~is_toxic).sum()))
        )
    )
    if not toxic_counts.any() or not len(clean_ids):
        return KernelSvm(
            sentences.take(clean_ids[:0]),
            np.zeros(0),
            1.0 if toxic_counts.any() else -1.0,
        )

    margins = _initial_word_scores(sentences.words, toxic_counts, clean_counts)
    negatives = clean_ids[
        np.argsort(-clean_counts[clean_ids], kind="stable")[:_CLEAN_WORDS_PER_PASS]
    ]
    for _ in range(_PASSES):
        hard_negatives = clean_ids[
            np.argsort(-margins[clean_ids], kind="stable")[:_CLEAN_WORDS_PER_PASS]
        ]
        negatives = np.union1d(negatives, hard_negatives)
        is_witness = is_toxic[sentence_ids] & (
            margins[sentences.codes] == sentences.highest(margins)[sentence_ids]
        )
        witness_counts = (
            np.bincount(sentences.codes[is_witness], minlength=len(is_nonempty))
            * is_nonempty
        )
        positives = np.argsort(-witness_counts, kind="stable")[
            : min(_MAX_WITNESSES, np.count_nonzero(witness_counts))
        ]

        landmarks = positives[: num_landmarks // 2]
        landmarks = sentences.take(
            np.union1d(landmarks, hard_negatives[: num_landmarks - len(landmarks)])
        )
        labels = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
        sample_weights = cost * np.sqrt(
            np.concatenate([witness_counts[positives], clean_counts[negatives]])
        )
        model = _fit_svm(
            sentences.take(np.concatenate([positives, negatives])),
            labels,
            sample_weights,
            landmarks,
        )
        margins = model.margins(sentences.words)
    return model


def _normalize_leetspeak(words: Texts) -> Texts:
    """Replace each leetspeak digit between two letters with the letter it resembles. Expects lower-case words."""
    is_letter = (words.data >= ord("a")) & (words.data <= ord("z"))
    is_between_letters = np.append(
        np.roll(is_letter, 1) & np.roll(is_letter, -1), False
    )
    is_between_letters[words.offsets] = is_between_letters[words.offsets - 1] = False
    return Texts(
        np.where(is_between_letters[:-1], _LEETSPEAK_TABLE[words.data], words.data),
        words.offsets,
    )


def _initial_word_scores(
    words: Texts, toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    """Score words for the first pass by how strongly they and their subsequences are associated with toxic sentences."""
    toxic_feature_counts, clean_feature_counts = np.zeros(
        (2, 1 << _FEATURE_BITS), np.float32
    )
    chunks = list(words.parts(_PART_BYTES))
    chunk_offsets = sizes_to_offsets([len(chunk) for chunk in chunks])
    for offset, chunk in zip(chunk_offsets, chunks, strict=False):
        word_ids, feature_ids, _ = features(chunk)
        np.add.at(
            toxic_feature_counts,
            feature_ids,
            np.float32(toxic_counts[offset + word_ids]),
        )
        np.add.at(
            clean_feature_counts,
            feature_ids,
            np.float32(clean_counts[offset + word_ids]),
        )
    scores = []
    for chunk in chunks:
        word_ids, feature_ids, values = features(chunk)
        toxic_ratio = toxic_feature_counts[feature_ids] / (
            toxic_feature_counts[feature_ids] + clean_feature_counts[feature_ids] + 2
        )
        scores.append(np.bincount(word_ids, values * values * toxic_ratio, len(chunk)))
    return np.concatenate(scores) + toxic_counts / (toxic_counts + clean_counts + 2)


def _fit_svm(
    words: Texts, labels: np.ndarray, sample_weights: np.ndarray, landmarks: Texts
) -> KernelSvm:
    """Minimize the squared hinge loss over the words' Nystroem features, using Newton's method with line search."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel(landmarks, landmarks))
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    signed_features = labels[:, None] * np.column_stack(
        [kernel(words, landmarks) @ whitening, np.ones(len(words))]
    )

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + sample_weights @ np.maximum(0, 1 - signed_features @ weights) ** 2
        )

    weights = np.zeros(signed_features.shape[1])
    while True:
        violates_margin = signed_features @ weights < 1
        weighted_features = (
            signed_features[violates_margin].T * sample_weights[violates_margin]
        )
        step = (
            np.linalg.solve(
                weighted_features @ signed_features[violates_margin]
                + np.eye(len(weights)),
                weighted_features.sum(axis=1),
            )
            - weights
        )
        new_weights = min(
            (weights + step / 2**halvings for halvings in range(10)), key=loss
        )
        if loss(new_weights) >= loss(weights) * (1 - 1e-6):
            return KernelSvm(landmarks, whitening @ weights[:-1], float(weights[-1]))
        weights = new_weights
