"""Turning texts into arrays of token ids inside tasks, with a tokenizer of the `tokenizers` library."""

from __future__ import annotations

import functools
import itertools
import os
import struct
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tidemark.llm.arrays import RaggedArray

# A worker remembers the ids of this many words, about 100 MB. Frequent words arrive early and stay.
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 40

_WORDS_PER_CALL = 128
_LOWER_CASE_BIT = 0x20
_SEPARATOR = " ^ "
_SPACING_PROBE = " It's  2 o'clock,\n\nÜber\tall. "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's definition, and how its ids are serialized."""

    definition: str
    end_id: int
    id_bytes: int
    by_word: bool
    bare_words: bool

    @classmethod
    def from_file(
        cls, path: str, end_id: int, by_word: bool = False, bare_words: bool = False
    ) -> Vocabulary:
        """Read a tokenizer's JSON file. Executors get it from here and need no copy of their own.

        end_id: is appended to every document.
        by_word: promises that the tokenizer drops white space and never looks across it. Each distinct word
            is then encoded only once, which gives the same ids several times faster.
        bare_words: promises also that it ignores case, and never joins a letter to a full stop or comma after
            it. "Word", "word" and "word," are then one word to encode, which about halves the work again.
        """
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = _load(definition)
        if by_word:
            texts = [_SPACING_PROBE, *_SPACING_PROBE.split()]
            whole, *words = (
                tokenizer.encode(text, add_special_tokens=False).ids for text in texts
            )
            if whole != [token for word in words for token in word]:
                raise ValueError(
                    f"{path} encodes white space, so it cannot be applied word by word"
                )
        if bare_words:
            texts = [
                _SPACING_PROBE,
                _normalize_words(pa.array([_SPACING_PROBE]))[0].as_py(),
            ]
            whole, bare = (
                tokenizer.encode(text, add_special_tokens=False).ids for text in texts
            )
            if whole != bare:
                raise ValueError(
                    f"{path} encodes case or the space before punctuation, so words must stay as they are"
                )
        greatest = max(end_id, *tokenizer.get_vocab().values())
        return cls(
            definition, end_id, 2 if greatest < 2**16 else 4, by_word, bare_words
        )

    def serialize(self, texts: pa.Array) -> list[bytes]:
        """The ids of each whole text and the end id, as little-endian unsigned integers."""
        encoder = _get_worker_encoder(self)
        texts = _normalize_words(texts) if self.bare_words else texts
        encoded = (
            encoder.encode_by_word(texts)
            if self.by_word
            else encoder.encode(texts.to_pylist())
        )
        end = encoder.packed([self.end_id])
        return [ids + end for ids in encoded]


class _Encoder:
    """A loaded tokenizer, and the ids of the words that it has seen."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = _load(vocabulary.definition)
        self._id_bytes = vocabulary.id_bytes
        self._known: dict[str, bytes] = {}
        (self._divider,) = self.encode([_SEPARATOR])

    def packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self._id_bytes == 2 else 'I'}", *ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [self.packed(encoding.ids) for encoding in encodings]

    def encode_by_word(self, texts: pa.Array) -> list[bytes]:
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        ids = list(map(self._known.get, distinct))
        missing = [index for index, found in enumerate(ids) if found is None]
        for indexes in map(list, itertools.batched(missing, _WORDS_PER_CALL)):
            new_words = distinct[indexes].tolist()
            for index, word, encoded in zip(
                indexes, new_words, self._encode_words(new_words), strict=True
            ):
                ids[index] = encoded
                if (
                    len(self._known) < _MAX_CACHED_WORDS
                    and len(word) <= _MAX_CACHED_WORD_LENGTH
                ):
                    self._known[word] = encoded
        pieces = pa.ListArray.from_arrays(
            words.offsets, pa.array(ids, pa.binary()).take(coded.indices)
        )
        return pc.binary_join(pieces, b"").to_pylist()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Every text costs the tokenizer as much again as a word, so words go in as one text and are cut apart.

        A word that encodes like the divider gives too many parts, and then they are encoded one by one.
        """
        (joined,) = self.encode([_SEPARATOR.join(words)])
        parts = joined.split(self._divider) if self._divider else []
        is_clean_cut = len(parts) == len(words) and not any(
            len(part) % self._id_bytes for part in parts
        )
        return parts if is_clean_cut else self.encode(words)


def _normalize_words(texts: pa.Array) -> pa.Array:
    """The texts with ASCII initials in lower case, and a space between an ASCII letter and a full stop or comma."""
    data, bounds = RaggedArray.of_bytes(texts)
    data = data.copy()
    capitals = 1 + np.flatnonzero((data[1:-1] >= ord("A")) & (data[1:-1] <= ord("Z")))
    # An accent that follows may combine with only one of a letter's two cases.
    data[
        capitals[(data[capitals - 1] <= ord(" ")) & (data[capitals + 1] < 0x80)]
    ] |= _LOWER_CASE_BIT
    marks = 1 + np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    before = data[marks - 1] | _LOWER_CASE_BIT
    cuts = marks[(before >= ord("a")) & (before <= ord("z"))]
    spaced = np.insert(data, cuts, ord(" "))
    bounds = bounds + np.searchsorted(cuts, bounds)
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(bounds), pa.py_buffer(spaced)
    ).cast(texts.type)


def _load(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@functools.lru_cache(maxsize=1)
def _get_worker_encoder(vocabulary: Vocabulary) -> _Encoder:
    """Kept from one task of a Python worker to the next."""
    # A task has one core, so the library's own threads would only compete with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _Encoder(vocabulary)
