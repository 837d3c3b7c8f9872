"""A linear classifier over averaged embeddings of hashed subwords (Joulin et al., "Bag of Tricks", 2017)."""

from __future__ import annotations

import functools
import itertools
import sys
import unicodedata
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from tidemark.llm.arrays import RaggedArray, lengths_to_offsets

BUCKET_BITS = 18
MAX_SUBWORD_LENGTH = 4

_OTHER, _MARK, _LETTER = range(3)
# The 32-bit golden ratio constant, used for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BATCH_SIZE = 16


def hash_subwords(texts: pa.Array) -> RaggedArray:
    """Return the hash bucket of every character 1- to 4-gram in each lower-cased word, including word boundaries.

    Words consist of letters and their combining marks. A text with no letters has no subwords.
    """
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    offsets = lengths_to_offsets([len(text) for text in padded])
    code_points = np.frombuffer(
        ("".join(padded) + " " * MAX_SUBWORD_LENGTH).encode("utf-32-le"), "<u4"
    )
    char_classes = _build_char_class_table().take(code_points)
    size = offsets[-1]
    in_word = char_classes != _OTHER
    in_word[:size] &= np.repeat(
        np.maximum.reduceat(char_classes, offsets[:-1]) == _LETTER, np.diff(offsets)
    )
    code_points = code_points * in_word

    hashes = np.zeros(size, np.uint32)
    buckets = np.empty((size, MAX_SUBWORD_LENGTH), np.int32)
    valid = np.empty((size, MAX_SUBWORD_LENGTH), bool)
    for shift in range(MAX_SUBWORD_LENGTH):
        hashes = (
            (hashes ^ hashes >> 15) + code_points[shift : shift + size] + 1
        ) * _HASH_MULTIPLIER
        buckets[:, shift] = hashes >> 32 - BUCKET_BITS
        if shift < 2:
            valid[:, shift] = in_word[:size] | in_word[shift : shift + size]
        else:
            valid[:, shift] = (
                valid[:, shift - 1] & in_word[shift - 1 : shift - 1 + size]
            )
    counts = [
        np.count_nonzero(valid[start:stop])
        for start, stop in itertools.pairwise(offsets)
    ]
    return RaggedArray(
        buckets.ravel().compress(valid.ravel()), lengths_to_offsets(counts)
    )


@dataclass(frozen=True)
class LanguageModel:
    """Per-bucket embeddings, a softmax layer over languages, and calibration parameters.

    sharpness, half_evidence: the logits of a text with n subwords are scaled by sharpness * n / (n +
        half_evidence), because the mean of only a few embeddings gives overconfident predictions.
    min_score: predictions with a lower probability are rejected.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 0.0
    min_score: float = 0.0

    def probabilities(self, features: RaggedArray) -> np.ndarray:
        """Return probabilities of shape (texts, languages). Every text must have at least one subword."""
        return _softmax(self._scaled(self._logits(features), features.lengths))

    def calibrated(
        self,
        subwords: np.ndarray,
        sizes: np.ndarray,
        labels: np.ndarray,
        precision: float,
    ) -> LanguageModel:
        """Return a copy with the logit scaling and score threshold fitted on held-out texts.

        Each text is also evaluated on progressively smaller subsamples of its subwords, so that short texts are
        calibrated even if the sample has none. The threshold is set so that accepted predictions reach ``precision``.
        """
        strides = [1 << power for power in range(subwords.shape[1].bit_length() - 2)]
        subsamples = [subwords[:, ::stride] for stride in strides]
        logits = np.concatenate(
            [self._logits(_as_ragged(subsample)) for subsample in subsamples]
        )
        sizes = np.concatenate(
            [np.minimum(sizes, subsample.shape[1]) for subsample in subsamples]
        )
        labels = np.tile(labels, len(subsamples))

        def log_loss(model: LanguageModel) -> float:
            return -np.log(
                _softmax(model._scaled(logits, sizes))[np.arange(len(labels)), labels]
                + 1e-12
            ).mean()

        grid = itertools.product(
            np.geomspace(0.25, 8, 11), (0, 4, 8, 16, 32, 64, 128, 256)
        )
        best = min(
            (replace(self, sharpness=float(a), half_evidence=b) for a, b in grid),
            key=log_loss,
        )
        scores = _softmax(best._scaled(logits, sizes)).max(axis=1)
        desc_order = np.argsort(-scores)
        precision_at_k = np.cumsum(
            (logits.argmax(axis=1) == labels)[desc_order]
        ) / np.arange(1, len(labels) + 1)
        return replace(
            best,
            min_score=float(
                scores[desc_order][precision_at_k >= precision].min(initial=np.inf)
            ),
        )

    def _logits(self, features: RaggedArray) -> np.ndarray:
        # Averaging commutes with the linear layer, so average whichever of the two tables is narrower.
        buckets, (table, projection) = (
            features.values.astype(np.intp),
            self._narrow_factors,
        )
        sums = np.stack(
            [
                np.add.reduceat(column.take(buckets), features.offsets[:-1])
                for column in table
            ],
            axis=1,
        )
        return sums @ projection / features.lengths[:, None]

    @functools.cached_property
    def _narrow_factors(self) -> tuple[np.ndarray, np.ndarray]:
        if len(self.languages) < len(self.weights):
            return np.ascontiguousarray((self.embeddings @ self.weights).T), np.eye(
                len(self.languages)
            )
        return np.ascontiguousarray(self.embeddings.T), self.weights

    def _scaled(self, logits: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return logits * (self.sharpness * sizes / (sizes + self.half_evidence))[:, None]


def fit_sgd(
    languages: tuple[str, ...],
    subwords: np.ndarray,
    labels: np.ndarray,
    width: int,
    steps: int,
    lr: float,
    seed: int,
) -> LanguageModel:
    """Train a model by stochastic gradient descent on cross-entropy, given a row of sampled ``subwords`` per text.

    Each step uses a random number of each text's subwords, which simulates short texts and acts as dropout.
    """
    rng = np.random.default_rng(seed)
    # Initialize embeddings to zero, so that subwords unseen in training favour no language.
    embeddings = np.zeros((1 << BUCKET_BITS, width), np.float32)
    weights = rng.standard_normal((width, len(languages)), np.float32)
    for step in range(steps):
        batch_indices = rng.integers(len(subwords), size=_BATCH_SIZE)
        n_subwords = 8 << rng.integers(5)
        buckets = subwords[
            batch_indices[:, None],
            rng.integers(subwords.shape[1], size=(_BATCH_SIZE, n_subwords)),
        ]
        hidden = embeddings[buckets].mean(axis=1)
        error = _softmax(hidden @ weights)
        error[np.arange(_BATCH_SIZE), labels[batch_indices]] -= 1
        error *= lr * (1 - step / steps)
        flat_indices = buckets[:, :, None] * width + np.arange(width)
        update = np.broadcast_to(
            (error @ weights.T / n_subwords)[:, None], flat_indices.shape
        )
        np.subtract.at(embeddings.ravel(), flat_indices.ravel(), update.ravel())
        weights -= hidden.T @ error
    return LanguageModel(languages, embeddings, weights)


def _as_ragged(matrix: np.ndarray) -> RaggedArray:
    return RaggedArray(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@functools.cache
def _build_char_class_table() -> np.ndarray:
    char_classes = {"L": _LETTER, "M": _MARK}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter(
        (char_classes.get(category[0], _OTHER) for category in categories), np.uint8
    )
