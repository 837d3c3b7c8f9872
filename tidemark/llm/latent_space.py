"""Latent semantic analysis of passages, using TF-IDF vectors and a distributed randomised SVD.

Each text is split into cells of 16 words, and every two adjacent cells form a passage. Words are hashed to
terms, which are weighted by IDF, and signed feature hashing maps terms to the columns of a matrix A with
one row per passage. A is never materialized. Each task computes its rows' contribution to A'A times a random
matrix, the partial products are summed, and the top right singular vectors are derived from that small sketch
(Halko, Martinsson and Tropp, "Finding Structure with Randomness", 2011).
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tidemark.llm.arrays import RaggedArray, hash_words, lengths_to_offsets, ranges
from tidemark.llm.tasks import (
    SLICE_BYTES,
    Columns,
    lean_execution,
    map_batches,
    rebatch_by_text_size,
)

CELL_WORDS = 16
PASSAGE_WORDS = 2 * CELL_WORDS
NUM_TERMS = 1 << 20
NUM_COLUMNS = 1 << 13

_NONZEROS_PER_ROW = 4
# The transposed product loops over every column, so use batches large enough to amortize that cost.
_PRODUCT_SLICE_BYTES = 4 << 20
_SUM_CHUNKS = 32
_SUM_FAN_IN = 1024


class Passages:
    """The passages of a batch of texts. Every text has at least one, and term 0 is reserved for padding."""

    def __init__(self, texts: pa.Array):
        self.words = hash_words(texts, drop_punctuation=True)
        n_cells = np.maximum(-(-self.words.lengths // CELL_WORDS), 2)
        terms = RaggedArray(
            np.maximum(self.words.values & (NUM_TERMS - 1), 1).astype(np.int32),
            self.words.offsets,
        )
        padded = terms.padded(n_cells * CELL_WORDS)
        # Deduplicate terms within each cell, so that a heavily repeated word does not dominate.
        self.terms = np.sort(padded.values.reshape(-1, CELL_WORDS), axis=1)
        self.terms[:, 1:][self.terms[:, 1:] == self.terms[:, :-1]] = 0
        self.first_cell = ranges(padded.offsets[:-1] // CELL_WORDS, n_cells - 1)
        self.first_word = CELL_WORDS * ranges(0, n_cells - 1)
        self.text = np.repeat(np.arange(len(n_cells)), n_cells - 1)

    def terms_of(self, passage_indices: np.ndarray) -> np.ndarray:
        cells = self.first_cell[passage_indices]
        return np.hstack([self.terms[cells], self.terms[cells + 1]])


class SparseSignMatrix:
    """A random matrix with `NUM_COLUMNS` rows and a few +1 or -1 entries per row.

    It works about as well as a dense test matrix for randomised range finding.
    See section 9.2 of Martinsson and Tropp, "Randomized Numerical Linear Algebra" (2020).
    """

    def __init__(self, width: int, seed: int):
        rng = np.random.default_rng(seed)
        shape = (_NONZEROS_PER_ROW, NUM_COLUMNS)
        self.width = width
        self.places = rng.integers(width, size=shape)
        self.signs = rng.choice(np.float32([-1, 1]), shape)

    def dense(self) -> np.ndarray:
        matrix = np.zeros((NUM_COLUMNS, self.width), np.float32)
        np.add.at(matrix, (np.arange(NUM_COLUMNS), self.places), self.signs)
        return matrix


class TfIdf:
    """The rows of A for a batch of passages, normalized to approximately unit length."""

    def __init__(self, passages: Passages, idf: np.ndarray):
        self._cells = passages.first_cell
        self._columns = (passages.terms & (NUM_COLUMNS - 1)).astype(np.uint16)
        signs = 1 - (passages.terms & NUM_COLUMNS).astype(np.float32) * (
            2 / NUM_COLUMNS
        )
        self._weights = signs * idf.take(passages.terms)
        sq_norms = np.einsum("ij,ij->i", self._weights, self._weights)
        self._scale = (
            1
            / np.sqrt(
                np.maximum(sq_norms[self._cells] + sq_norms[self._cells + 1], 1e-12)
            )[:, None]
        )

    def times(self, dense: np.ndarray) -> np.ndarray:
        return self._by_passage(_weighted_sums(self._weights, self._columns, dense))

    def times_sparse(self, matrix: SparseSignMatrix) -> np.ndarray:
        """Multiply by a sparse matrix. Like `times`, but costs a few additions per word instead of a full row."""
        by_cell = np.zeros((len(self._weights), matrix.width), np.float32)
        offsets = matrix.width * np.arange(len(by_cell))[:, None]
        columns = self._columns.astype(np.intp)
        for indices, signs in zip(matrix.places, matrix.signs, strict=True):
            np.add.at(
                by_cell.ravel(),
                (offsets + indices[columns]).ravel(),
                (self._weights * signs[columns]).ravel(),
            )
        return self._by_passage(by_cell)

    def _by_passage(self, by_cell: np.ndarray) -> np.ndarray:
        sums = (by_cell[:-1] + by_cell[1:]).take(self._cells, axis=0)
        sums *= self._scale
        return sums

    def add_transposed_times(self, dense: np.ndarray, acc: np.ndarray) -> None:
        # A cell belongs to both the passage that ends with it and the one that starts with it.
        by_end_cell = np.zeros((len(self._weights) + 1, dense.shape[1]), np.float32)
        by_end_cell[self._cells + 1] = dense * self._scale
        by_cell = by_end_cell[:-1] + by_end_cell[1:]
        nonzero = np.flatnonzero(self._weights != 0)
        columns = self._columns.take(nonzero)
        nonzero = nonzero[np.argsort(columns, kind="stable")]
        weights = self._weights.take(nonzero)
        cells = nonzero // CELL_WORDS
        bounds = itertools.pairwise(
            lengths_to_offsets(np.bincount(columns, minlength=NUM_COLUMNS)).tolist()
        )
        acc += np.array(
            [
                weights[start:stop].dot(by_cell.take(cells[start:stop], 0))
                for start, stop in bounds
            ]
        )


@dataclass(frozen=True)
class LatentSpace:
    """The IDF of each term, and a basis whose columns are the top right singular vectors of A."""

    idf: np.ndarray
    basis: np.ndarray
    singular_values: np.ndarray

    def embed(self, passages: Passages) -> np.ndarray:
        """Return a unit vector per passage, or a zero vector for a passage with no words."""
        vectors = TfIdf(passages, self.idf).times(self.basis)
        vectors *= (
            1
            / np.sqrt(np.maximum(np.einsum("ij,ij->i", vectors, vectors), 1e-20))[
                :, None
            ]
        )
        return vectors


def fit_latent_space(
    texts: DataFrame, n_parts: int, rank: int, passes: int = 1, seed: int = 0
) -> LatentSpace:
    """Fit a latent space on all passages in the ``text`` column.

    ``part``, from 0 to ``n_parts`` - 1, identifies the collection a text belongs to. Collections are weighted
    equally in the decomposition, so a small one is represented however large the others are. Each pass after
    the first is a power iteration, which refines the basis at the cost of another scan of the texts.
    """

    def accumulate_counts(batch: pa.RecordBatch, acc: np.ndarray) -> None:
        passages = Passages(batch["text"])
        np.add.at(acc, passages.terms.ravel(), np.float32(1))
        acc[NUM_TERMS:] += np.bincount(
            batch["part"].to_numpy()[passages.text], minlength=n_parts
        )

    counts = _tree_aggregate(
        texts, accumulate_counts, (NUM_TERMS + n_parts,), SLICE_BYTES
    )
    idf = np.log(
        (counts[:NUM_TERMS].sum() / CELL_WORDS + 2) / (counts[:NUM_TERMS] + 1)
    ).astype(np.float32)
    idf[0] = 0
    part_weights = (1 / np.maximum(counts[NUM_TERMS:], 1)).astype(np.float32)
    sign_matrix = SparseSignMatrix(rank + 16, seed)

    def multiply_gram[Matrix](
        matrix: Matrix, matmul: Callable[[TfIdf, Matrix], np.ndarray]
    ) -> np.ndarray:
        broadcast = texts.sparkSession.sparkContext.broadcast((idf, matrix))

        def accumulate_product(batch: pa.RecordBatch, acc: np.ndarray) -> None:
            passages = Passages(batch["text"])
            tfidf = TfIdf(passages, broadcast.value[0])
            weights = part_weights[batch["part"].to_numpy()[passages.text], None]
            tfidf.add_transposed_times(matmul(tfidf, broadcast.value[1]) * weights, acc)

        return _tree_aggregate(
            texts,
            accumulate_product,
            (NUM_COLUMNS, sign_matrix.width),
            _PRODUCT_SLICE_BYTES,
        )

    test_matrix = sign_matrix.dense()
    sketch = multiply_gram(sign_matrix, TfIdf.times_sparse)
    for _ in range(passes - 1):
        test_matrix = np.ascontiguousarray(np.linalg.qr(sketch).Q, np.float32)
        sketch = multiply_gram(test_matrix, TfIdf.times)
    # Nyström approximation: A'A is approximately Y (P'Y)^-1 Y' for the test matrix P and its sketch Y.
    eigenvalues, eigenvectors = np.linalg.eigh(test_matrix.T @ sketch)
    significant = eigenvalues > 1e-6 * eigenvalues.max()
    gram_factor = sketch @ (
        eigenvectors[:, significant] / np.sqrt(eigenvalues[significant])
    )
    basis, singular_values, _ = np.linalg.svd(gram_factor, full_matrices=False)
    return LatentSpace(
        idf, np.ascontiguousarray(basis[:, :rank], np.float32), singular_values[:rank]
    )


def _weighted_sums(
    weights: np.ndarray, indices: np.ndarray, dense: np.ndarray
) -> np.ndarray:
    """For each row of ``indices``, compute the weighted sum of those rows of ``dense``, in cache-sized chunks."""
    sums = np.empty((len(weights), 1, dense.shape[1]), np.float32)
    for start in range(0, len(weights), 64):
        chunk = slice(start, start + 64)
        np.matmul(
            weights[chunk, None], dense.take(indices[chunk], axis=0), out=sums[chunk]
        )
    return sums[:, 0]


def _tree_aggregate(
    texts: DataFrame,
    seq_op: Callable[[pa.RecordBatch, np.ndarray], None],
    shape: tuple[int, ...],
    slice_bytes: int,
) -> np.ndarray:
    """Accumulate each partition into an array with ``seq_op``, then sum the arrays by chunk in a two-level tree."""
    schema = "piece INT, team INT, numbers BINARY"

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        acc = np.zeros(shape, np.float32)
        for batch in rebatch_by_text_size(batches, slice_bytes):
            seq_op(batch, acc)
        if acc.any():
            group_ids = [TaskContext.get().partitionId() // _SUM_FAN_IN] * _SUM_CHUNKS
            yield range(_SUM_CHUNKS), group_ids, [
                chunk.tobytes() for chunk in np.array_split(acc.ravel(), _SUM_CHUNKS)
            ]

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = defaultdict(float)
        for row in (row for batch in batches for row in batch.to_pylist()):
            totals[row["piece"]] += np.frombuffer(row["numbers"], np.float32).astype(
                np.float64
            )
        for chunk_id, total in totals.items():
            yield [chunk_id], [0], [total.astype(np.float32).tobytes()]

    partials = map_batches(
        map_batches(texts, aggregate_partition, schema).repartition("piece", "team"),
        combine,
        schema,
    )
    with lean_execution(texts.sparkSession):
        chunks = sorted(
            map_batches(partials.repartition("piece"), combine, schema).collect()
        )
    total = np.frombuffer(b"".join(chunk.numbers for chunk in chunks), np.float32)
    return total.reshape(shape).astype(np.float64) if chunks else np.zeros(shape)
