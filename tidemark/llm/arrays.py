"""Ragged arrays stored as flat numpy arrays: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_NOT_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
_NOT_SPACE_OR_PUNCTUATION = bytes(
    chr(byte) not in string.whitespace + string.punctuation for byte in range(256)
)


class RaggedArray(NamedTuple):
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        """Return a view of an Arrow list column, which must not contain nulls."""
        offsets = lists.offsets.to_numpy().astype(np.int64)
        return cls(lists.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0])

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Return a view of the bytes of an Arrow string or binary column, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def padded(self, lengths: np.ndarray, left_pad: int = 0) -> RaggedArray:
        """Zero-pad the rows to ``lengths``, placing ``left_pad`` of the zeros at the start of each row."""
        offsets = lengths_to_offsets(lengths)
        values = np.zeros(offsets[-1], self.values.dtype)
        values[ranges(offsets[:-1] + left_pad, self.lengths)] = self.values
        return RaggedArray(values, offsets)

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list column. Spark has no unsigned types, so hashes are reinterpreted as signed."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(values)
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: the first position, and any that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def uint64_windows(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read the eight bytes starting at each position of ``data`` as one integer, zero-padding past the end."""
    return np.ndarray(
        len(data),
        f"{byte_order}u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def hash_words(texts: pa.Array, drop_punctuation: bool = False) -> RaggedArray:
    """Return a 64-bit hash of every lowercased word in each text, splitting on ASCII whitespace."""
    data, text_offsets = RaggedArray.of_bytes(pc.utf8_lower(texts))
    in_word = np.frombuffer(
        bytearray(data).translate(
            _NOT_SPACE_OR_PUNCTUATION if drop_punctuation else _NOT_SPACE
        ),
        bool,
    )
    if drop_punctuation:
        # Also drop the Latin-1 symbols (U+0080 to U+00BF) and the dashes and quotes (U+2000 to U+203F).
        symbols = np.flatnonzero(data == 0xC2)
        quotes = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
        in_word[
            np.concatenate([symbols, symbols + 1, quotes, quotes + 1, quotes + 2])
        ] = False
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    # A word's hash is the sum of its 8-byte chunk hashes. Most words have one chunk, so first chunks take a fast path.
    windows = uint64_windows(data)
    lengths = ends - starts
    hashes = _hash_chunks(windows[starts], lengths, GOLDEN_GAMMA)
    long_words = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_words] - 1) >> 3
    word_idx = np.repeat(long_words, extra_chunk_counts)
    chunk_idx = ranges(1, extra_chunk_counts)
    chunk_starts = starts[word_idx] + 8 * chunk_idx
    chunk_hashes = _hash_chunks(
        windows[chunk_starts],
        ends[word_idx] - chunk_starts,
        (chunk_idx.view(np.uint64) + 1) * GOLDEN_GAMMA,
    )
    np.add.at(hashes, word_idx, chunk_hashes)
    return RaggedArray(hashes, np.searchsorted(starts, text_offsets))


def _hash_chunks(
    chunks: np.ndarray, lengths: np.ndarray, salt: np.ndarray | np.uint64
) -> np.ndarray:
    """Hash the first ``lengths`` bytes (at most eight) of each chunk."""
    return mix64((chunks & _PREFIX_MASKS.take(lengths, mode="clip")) + salt)


def hash_ngrams(words: RaggedArray, n: int) -> RaggedArray:
    """Hash every n-gram of ``n`` consecutive words within each row."""
    counts = np.maximum(words.lengths - n + 1, 0)
    hashes = np.zeros(max(len(words.values) - n + 1, 0), np.uint64)
    for shift in range(n):
        hashes *= GOLDEN_GAMMA
        hashes += words.values[shift : shift + len(hashes)]
    return RaggedArray(
        mix64(hashes[ranges(words.offsets[:-1], counts)]), lengths_to_offsets(counts)
    )
