"""Detect documents that quote or paraphrase benchmark items.

Corpus and benchmark passages are embedded in a shared latent semantic space. The benchmark is broadcast in blocks
and compared with every corpus passage by cosine similarity, so the corpus is never shuffled. Each candidate is
verified using the word-level longest common subsequence (LCS) of its surrounding text and the full item, which
tolerates the insertions, deletions and substitutions of a paraphrase. A weaker match still counts if it contains
the item's answer or quotes a long n-gram from it. Items too short for fuzzy matching require an exact match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, make_valid_utf8, pmod, xxhash64

from tidemark.llm.arrays import RaggedArray, hash_ngrams, hash_words, ranges
from tidemark.llm.latent_space import (
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    fit_latent_space,
)
from tidemark.llm.tasks import DOC_ID_EXPR, TEXT, Columns, map_texts, written
from tidemark.operators.joins import lookup

_LEAK_SCHEMA = (
    "doc_id BIGINT, text_hash BIGINT, item_id BIGINT, "
    "cosine DOUBLE, lcs_share DOUBLE, has_answer BOOLEAN, has_quote BOOLEAN, is_short BOOLEAN"
)
_TILE_SIZE = 512
_COMPARISON_CACHE_SIZE = 4096
# Number of hash buckets used to record a passage's terms. Must be a power of two.
# Collisions can let extra candidates through but never cause false negatives.
_TERM_BUCKETS = 2048


@dataclass(frozen=True)
class LeakRules:
    """Thresholds and search parameters for leak detection.

    min_lcs_share: a document leaks an item if it contains this fraction of the item's words, in order, within a
        window 1.5 times the item's length.
    min_lcs_share_with_answer: the threshold used instead when the answer appears verbatim after or near the match.
    min_quote_words: this many consecutive words from an item count as a leak, regardless of the item's length.
        Quotes much shorter than the default cover too little of a passage to be detected reliably.
    closing_words: number of trailing words used as the answer when an item has none.
    min_item_words: shorter items must match in full and verbatim, because fuzzy matches would occur by chance.
    rank, passes: parameters of the randomised SVD.
    min_cosine: minimum cosine similarity in the latent space for a passage pair to be a candidate.
    min_shared_weight: minimum fraction of an item passage's TF-IDF weight that a candidate must contain.
    block_bytes: bytes of benchmark text per broadcast block. Each block requires one scan of the corpus.
    """

    min_lcs_share: float = 0.7
    min_lcs_share_with_answer: float = 0.5
    min_quote_words: int = 24
    closing_words: int = 4
    min_item_words: int = 8
    rank: int = 128
    passes: int = 1
    min_cosine: float = 0.4
    min_shared_weight: float = 0.25
    block_bytes: int = 2 << 20


DEFAULT_LEAK_RULES = LeakRules()


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = DEFAULT_LEAK_RULES,
    answer_column: str | None = None,
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) that it leaks.

    Each row has ``doc_id``, ``text_hash``, ``item_id`` and the evidence: ``cosine``, ``lcs_share``, ``has_answer``
    and ``has_quote``. ``is_short`` flags exact matches of items under ``min_item_words``, which have a null cosine.
    Matching ignores case and punctuation, and texts are never truncated. Null or empty texts and empty tables on
    either side produce no matches. Ids are not used for matching, so they may be null or duplicated. Duplicate
    items count once. Share thresholds are inclusive. Other columns are ignored.
    """
    texts_df = docs.selectExpr(DOC_ID_EXPR, "xxhash64(text) AS text_hash", TEXT)
    answer = (
        make_valid_utf8(coalesce(benchmark[answer_column], lit("")))
        if answer_column
        else lit("")
    )
    items_df = benchmark.select(
        expr("bigint(item_id) AS item_id"), expr(TEXT), answer.alias("answer")
    ).distinct()
    items_df = written(items_df)
    combined_df = texts_df.selectExpr("0 AS part", "text").union(
        items_df.selectExpr("1 AS part", "text")
    )
    space = fit_latent_space(combined_df, 2, rules.rank, rules.passes)

    def search_block(block_df: DataFrame) -> DataFrame:
        index_broadcast = docs.sparkSession.sparkContext.broadcast(
            _ItemIndex(block_df.toArrow(), space, rules)
        )
        leaks_df = written(
            map_texts(
                texts_df,
                lambda batch: index_broadcast.value.leaks_in(batch),
                _LEAK_SCHEMA,
            )
        )
        index_broadcast.destroy()
        return leaks_df

    item_bytes = (
        items_df.selectExpr(
            "sum(octet_length(text) + octet_length(answer) + 128)"
        ).first()[0]
        or 1
    )
    num_blocks = math.ceil(item_bytes / rules.block_bytes)
    block_id = pmod(xxhash64("item_id", "text", "answer"), lit(num_blocks))
    return reduce(
        DataFrame.union,
        (
            search_block(items_df.filter(block_id == block))
            for block in range(num_blocks)
        ),
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = DEFAULT_LEAK_RULES,
    answer_column: str | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best match from `find_leaks` for each input row.

    Matches are ranked by ``lcs_share``, then ``has_answer``, then ``has_quote``. Ties go to the highest ``item_id``.
    """
    leaks_df = find_leaks(docs, benchmark, rules, answer_column).dropDuplicates(
        ["doc_id", "text_hash", "item_id"]
    )
    best_match_df = leaks_df.groupBy("doc_id", "text_hash").agg(
        expr("count(*) AS n_items"),
        expr(
            "max(struct(lcs_share, has_answer, has_quote, item_id, cosine, is_short)) AS best"
        ),
    )
    joined_df = lookup(
        docs.selectExpr(DOC_ID_EXPR, "xxhash64(text) AS text_hash"),
        best_match_df,
        ["doc_id", "text_hash"],
        "left",
    )
    return joined_df.selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "zeroifnull(n_items) AS n_items",
        "best.*",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = DEFAULT_LEAK_RULES,
    answer_column: str | None = None,
) -> DataFrame:
    """Drop the rows of ``docs`` matched by `find_leaks` and return the rest unchanged."""
    leaks_df = written(
        find_leaks(docs, benchmark, rules, answer_column)
        .select("doc_id", "text_hash")
        .distinct()
    )
    join_condition = docs["doc_id"].eqNullSafe(leaks_df["doc_id"]) & (
        xxhash64(docs["text"]) == leaks_df["text_hash"]
    )
    return docs.join(leaks_df, join_condition, "left_anti")


def lcs_length(
    position_masks: dict[int, int], length: int, words: Sequence[int]
) -> int:
    """Return the LCS length of ``words`` and a reference text of ``length`` words.

    ``position_masks`` maps each reference word to a bitmask of its positions. This is the bit-parallel form of the
    dynamic programming algorithm (Crochemore et al., 2001): a zero bit marks where the current row increments.
    """
    row = all_ones = (1 << length) - 1
    for matches in filter(None, map(position_masks.get, words)):
        matches &= row
        row = ((row + matches) | (row - matches)) & all_ones
    return length - row.bit_count()


def has_common_ngram(
    position_masks: dict[int, int], words: Sequence[int], length: int
) -> bool:
    """Return whether ``words`` shares an n-gram of ``length`` words with the text encoded by ``position_masks``."""
    # For each word, a bitmask of the reference positions that match the `ngram_size` words starting at that word.
    start_masks, ngram_size = [position_masks.get(word, 0) for word in words], 1
    while ngram_size < length:
        step = min(ngram_size, length - ngram_size)
        start_masks = [
            mask & (next_mask >> step)
            for mask, next_mask in zip(start_masks, start_masks[step:], strict=False)
        ]
        ngram_size += step
    return any(start_masks)


class _LeakEvidence(NamedTuple):
    """Evidence that a document leaks an item. Stronger evidence compares greater."""

    lcs_share: float
    has_answer: bool
    has_quote: bool


class _ShortItemIndex:
    """Exact-match index of items shorter than ``min_item_words``, keyed by word count and the hash of all words."""

    def __init__(self, items: RaggedArray, min_item_words: int):
        self._by_length = {}
        for length in sorted(
            set(items.lengths.tolist()) & set(range(1, min_item_words))
        ):
            ngrams = hash_ngrams(items, length)
            item_indices = np.flatnonzero(items.lengths == length)
            hashes = ngrams.values[ngrams.offsets[item_indices]]
            self._by_length[length] = np.sort(hashes), item_indices[np.argsort(hashes)]

    def found_in(self, texts: RaggedArray) -> set[tuple[int, int]]:
        """Return the (text, item) index pairs where the text contains the item's words consecutively."""
        matches = set()
        for length, (hashes, item_indices) in self._by_length.items():
            ngrams = hash_ngrams(texts, length)
            hits = np.flatnonzero(
                hashes.take(np.searchsorted(hashes, ngrams.values), mode="clip")
                == ngrams.values
            )
            start, stop = (
                np.searchsorted(hashes, ngrams.values[hits], side)
                for side in ("left", "right")
            )
            text_indices = np.repeat(
                np.searchsorted(ngrams.offsets, hits, "right") - 1, stop - start
            )
            matches.update(
                zip(
                    text_indices.tolist(),
                    item_indices[ranges(start, stop - start)].tolist(),
                    strict=True,
                )
            )
        return matches


class _ItemIndex:
    """Search index over one block of embedded benchmark items."""

    def __init__(self, items: pa.Table, space: LatentSpace, rules: LeakRules):
        self._space = space
        self._rules = rules
        self._ids = items["item_id"].combine_chunks()
        self._items = Passages(items["text"].combine_chunks())
        self._answers = hash_words(
            items["answer"].combine_chunks(), drop_punctuation=True
        )
        self._searched = np.flatnonzero(
            self._items.words.lengths[self._items.text] >= max(rules.min_item_words, 1)
        )
        self._vectors, terms = space.embed(self._items)[
            self._searched
        ], self._items.terms_of(self._searched)
        self._slots = terms % _TERM_BUCKETS
        self._shares = space.idf[terms] / space.idf[terms].sum(axis=1, keepdims=True)
        self._least_share = min(rules.min_lcs_share, rules.min_lcs_share_with_answer)
        self._short = _ShortItemIndex(self._items.words, rules.min_item_words)

    def leaks_in(self, batch: pa.RecordBatch) -> Columns:
        passages = Passages(batch["text"])
        best_matches = {}

        # Cache comparisons because all passages of a long quote map to the same few start offsets.
        @lru_cache(_COMPARISON_CACHE_SIZE)
        def compare_cached(
            doc_idx: int, item_idx: int, start: int
        ) -> _LeakEvidence | None:
            return self._compare(passages.words.row(doc_idx), start, item_idx)

        for doc_passage, item_passage, cosine in self._candidates(passages):
            pair = int(passages.text[doc_passage]), int(self._items.text[item_passage])
            if best_matches.get(pair, ())[:2] != (1.0, True):
                start = int(
                    passages.first_word[doc_passage]
                    - self._items.first_word[item_passage]
                )
                if evidence := compare_cached(*pair, start):
                    best_matches[pair] = max(
                        best_matches.get(pair, ()), (*evidence, cosine)
                    )
        for pair in self._short.found_in(passages.words):
            best_matches[pair] = (
                *_LeakEvidence(lcs_share=1.0, has_answer=False, has_quote=False),
                None,
            )
        doc_indices, item_indices = (
            pa.array([pair[side] for pair in best_matches], pa.int64())
            for side in (0, 1)
        )
        *evidence_cols, cosines = (
            [match[i] for match in best_matches.values()]
            for i in range(len(_LeakEvidence._fields) + 1)
        )
        key_cols = (
            batch["doc_id"].take(doc_indices),
            batch["text_hash"].take(doc_indices),
            self._ids.take(item_indices),
        )
        return (
            *key_cols,
            cosines,
            *evidence_cols,
            [cosine is None for cosine in cosines],
        )

    def _candidates(self, passages: Passages) -> Iterator[tuple[int, int, float]]:
        """Yield (document passage, item passage, cosine) for pairs that meet the cosine and shared-weight thresholds."""
        vectors = self._space.embed(passages)
        rules = self._rules
        for doc_start in range(0, len(vectors), _TILE_SIZE):
            doc_passages = np.arange(
                doc_start, min(doc_start + _TILE_SIZE, len(vectors))
            )
            has_term = np.zeros((len(doc_passages), _TERM_BUCKETS), bool)
            buckets = passages.terms_of(doc_passages) & (_TERM_BUCKETS - 1)
            has_term.ravel()[
                buckets + _TERM_BUCKETS * np.arange(len(doc_passages))[:, None]
            ] = True
            for item_start in range(0, len(self._vectors), _TILE_SIZE):
                cosines = (
                    vectors[doc_start : doc_start + _TILE_SIZE]
                    @ self._vectors[item_start : item_start + _TILE_SIZE].T
                )
                hits = np.flatnonzero(cosines >= rules.min_cosine)
                tile_rows = hits // cosines.shape[1]
                item_rows = item_start + hits % cosines.shape[1]
                is_shared = has_term.take(
                    self._slots.take(item_rows, axis=0)
                    + _TERM_BUCKETS * tile_rows[:, None]
                )
                shared_weight = np.einsum(
                    "ij,ij->i", self._shares.take(item_rows, axis=0), is_shared
                )
                pairs = (
                    doc_passages[tile_rows],
                    self._searched[item_rows],
                    cosines.ravel()[hits],
                )
                yield from zip(
                    *(
                        column[shared_weight >= rules.min_shared_weight].tolist()
                        for column in pairs
                    ),
                    strict=True,
                )

    def _compare(
        self, document: np.ndarray, start: int, item_idx: int
    ) -> _LeakEvidence | None:
        """Return evidence that the document leaks the item near word offset ``start``, or None if it does not."""
        words = self._items.words.row(item_idx)
        answer = self._answers.row(item_idx)
        answer = answer if len(answer) else words[-self._rules.closing_words :]
        margin = PASSAGE_WORDS + len(words) // 2
        context = document[
            max(start - margin, 0) : start + len(words) + len(answer) + margin
        ]
        position_masks = {}
        item_words = words.tolist()
        context_words = context.tolist()
        window_size = len(words) * 3 // 2
        # Check unordered word overlap first: it is much cheaper than LCS and rejects most candidates.
        overlap = sum(map(set(context_words).__contains__, item_words))
        min_quote_words = self._rules.min_quote_words
        if overlap < min(math.floor(self._least_share * len(words)), min_quote_words):
            return None
        for position, word in enumerate(item_words):
            position_masks[word] = position_masks.get(word, 0) | 1 << position

        has_answer = answer.tobytes() in context.tobytes()
        min_share = (
            self._rules.min_lcs_share_with_answer
            if has_answer
            else self._rules.min_lcs_share
        )
        min_lcs = math.ceil(round(min_share * len(words), 6))
        context_lcs = lcs_length(position_masks, len(words), context_words)
        best_lcs = min_lcs - 1
        window_start = 0
        while best_lcs < context_lcs and window_start < len(context_words) - best_lcs:
            window_lcs = lcs_length(
                position_masks,
                len(words),
                context_words[window_start : window_start + window_size],
            )
            best_lcs = max(best_lcs, window_lcs)
            # Sliding by one word increases the LCS by at most one, so skip windows that cannot beat the best.
            window_start += best_lcs - window_lcs + 1
        has_quote = context_lcs >= min_quote_words and has_common_ngram(
            position_masks, context_words, min_quote_words
        )
        if best_lcs < min_lcs:
            if not has_quote:
                return None
            # No window meets the threshold for a partial quote, so score the window at the item's expected position.
            window_start = max(start - len(words) // 4, 0)
            best_lcs = max(
                lcs_length(
                    position_masks,
                    len(words),
                    document[window_start : window_start + window_size].tolist(),
                ),
                min_quote_words,
            )
        return _LeakEvidence(best_lcs / len(words), has_answer, has_quote)
