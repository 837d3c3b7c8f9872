"""Stupid Backoff scoring (Brants et al., 2007), implemented as joins against hash-partitioned n-gram counts.

A word scores count(n-gram) / count(its first n - 1 words) for the longest observed n-gram ending in it,
multiplied by a constant for each backoff to a shorter n-gram. No task ever holds the full model:

1. Documents are stored as blocks of hashed words.
2. For each n, every block is exploded into its distinct n-grams, which are shuffled to shards by hash.
   A frequent n-gram is therefore sent once per block, not once per occurrence. If that is still too much for
   one task, groups of blocks pre-aggregate their counts in a tree aggregation with as many levels as needed.
3. Each shard aggregates its partition of the count table and joins it to the requested n-grams.
4. The counts are sent back along the same path to their blocks, where the scores are summed per document.

The n-grams that one block sends to one shard are packed into a single row as two parallel arrays, and only the
counts are returned. This takes a third of the bytes of a row per n-gram, and only one order is on disk at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, monotonically_increasing_id

from tidemark.llm.arrays import (
    RaggedArray,
    changes,
    hash_ngrams,
    hash_words,
    lengths_to_offsets,
    ranges,
)
from tidemark.llm.tasks import (
    DOC_ID_EXPR,
    TEXT,
    Columns,
    map_batches,
    map_groups,
    map_texts,
    rebatch_by_text_size,
    written,
)

_BLOCK_SCHEMA = "doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>, vocabulary BINARY, codes BINARY, n_words BIGINT"
_SHARD_SCHEMA = "shard BIGINT, block BIGINT, ngrams ARRAY<BIGINT>, counts ARRAY<BIGINT>"
_RESPONSE_SCHEMA = "block BIGINT, shard BIGINT, counts ARRAY<BIGINT>"
_SCORE_SCHEMA = "doc_id BIGINT, n_words BIGINT, log10_score DOUBLE, n_backed_off BIGINT"

BLOCK_BYTES = 6 << 20
SHARD_NGRAMS = 1_000_000
# Approximate cap on the blocks or groups that send an n-gram to one task. Like the sizes above, it never affects results.
FAN_IN = 250_000


def count_ngrams(
    docs: DataFrame,
    order: int = 3,
    block_bytes: int = BLOCK_BYTES,
    shard_ngrams: int = SHARD_NGRAMS,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Count every n-gram of up to ``order`` words, without pruning, to be stored and passed to `backoff_scores`.

    Each row is one shard for one length ``n``, holding the sorted 64-bit hashes in ``ngrams`` and their ``counts``.
    """
    blocks, total_words = _build_word_blocks(docs, block_bytes)
    groups_per_level = _groups_per_level(blocks.count(), fan_in)

    def count_order(n: int) -> DataFrame:
        shard_counts = _explode_ngrams(
            blocks, n, total_words // shard_ngrams + 1, counted=True
        )
        for num_groups in (*groups_per_level, 1):
            shard_counts = map_groups(
                _assign_groups(shard_counts, num_groups),
                "cell",
                _sum_group_counts,
                _SHARD_SCHEMA,
            )
        return written(shard_counts.selectExpr(f"{n} AS n", "ngrams", "counts"))

    return reduce(DataFrame.union, map(count_order, range(1, order + 1)))


def backoff_scores(
    docs: DataFrame,
    counts: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
    shard_ngrams: int = SHARD_NGRAMS,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log10_score``, ``n_backed_off`` and ``perplexity`` for each input row.

    ``counts`` is the output of `count_ngrams` on a trusted corpus. If omitted, each document is scored against
    the counts of all the others (leave-one-out), since its own n-grams would make any text look likely.

    Words are lowercased and split on whitespace. The first words of a text start from the longest n-gram
    available. An out-of-vocabulary word backs off once more, to 1 / (N + 1) for a corpus of N words. Texts are
    never truncated. A null or empty text scores 0 and has a null perplexity. IDs do not affect scoring: rows with a
    null or duplicate ID are scored like any other. Other columns are ignored, and an empty input returns no rows.
    """
    blocks, total_words = _build_word_blocks(docs, block_bytes)
    known_words = total_words
    if counts is not None:
        known_words = (
            counts.filter("n = 1")
            .selectExpr("explode(counts) AS one")
            .agg(F.sum("one"))
            .first()[0]
            or 0
        )
    num_shards = max(total_words, known_words) // shard_ngrams + 1
    groups_per_level = _groups_per_level(blocks.count(), fan_in)

    scoring_input = blocks
    # The highest order needs the most disk space, so process it first, while disk usage is lowest.
    for n in range(order, 0, -1):
        stored_counts = (
            None
            if counts is None
            else _reshard_counts(counts.filter(f"n = {n}"), num_shards)
        )
        responses = _lookup_counts(
            _explode_ngrams(blocks, n, num_shards, counted=counts is None),
            stored_counts,
            groups_per_level,
        )
        scoring_input = scoring_input.unionByName(
            responses.withColumn("n", lit(n)), allowMissingColumns=True
        )

    score_fn = partial(
        _score_block,
        order=order,
        backoff=backoff,
        known_words=known_words,
        own_counted=counts is None,
    )
    scores = written(
        map_groups(
            scoring_input, "block", score_fn, _SCORE_SCHEMA, order=["n", "shard"]
        )
    )
    return scores.withColumn(
        "perplexity", expr("pow(10, -try_divide(log10_score, n_words))")
    )


def _build_word_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return a row per ``block`` of documents and the total word count. Materialized so retries see the same blocks."""

    def encode_block(rows: pa.RecordBatch) -> Columns:
        word_hashes = [
            hash_words(batch["text"]) for batch in rebatch_by_text_size([rows])
        ]
        encoded = pa.array(
            np.concatenate([part.values for part in word_hashes])
        ).dictionary_encode()
        # Split the dictionary codes into byte planes, which compress better than interleaved bytes.
        byte_planes = (
            encoded.indices.to_numpy()
            .astype("<u4")
            .view(np.uint8)
            .reshape(-1, 4)
            .T.tobytes()
        )
        doc_ids = pa.ListArray.from_arrays([0, len(rows)], rows["doc_id"])
        lengths = np.concatenate([part.lengths for part in word_hashes])
        return (
            doc_ids,
            [lengths],
            [encoded.dictionary.to_numpy().tobytes()],
            [zstandard.compress(byte_planes, 1)],
            [len(encoded)],
        )

    encoded_blocks = map_texts(
        docs.selectExpr(DOC_ID_EXPR, TEXT), encode_block, _BLOCK_SCHEMA, block_bytes
    )
    blocks = written(encoded_blocks.withColumn("block", monotonically_increasing_id()))
    return blocks, blocks.agg(F.sum("n_words")).first()[0] or 0


def _decode_block(block: pa.RecordBatch) -> RaggedArray:
    byte_planes = np.frombuffer(
        zstandard.decompress(block["codes"][0].as_py()), np.uint8
    )
    codes = np.ascontiguousarray(byte_planes.reshape(4, -1).T).view("<u4").ravel()
    vocabulary = np.frombuffer(block["vocabulary"][0].as_py(), np.uint64)
    return RaggedArray(
        vocabulary[codes], lengths_to_offsets(block["lengths"][0].values.to_numpy())
    )


def _explode_ngrams(
    blocks: DataFrame, n: int, num_shards: int, counted: bool
) -> DataFrame:
    """Split each block's distinct n-grams by shard. Unless ``counted``, they are lookups only, with zero counts."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            ngrams, counts = np.unique(
                hash_ngrams(_decode_block(block), n).values, return_counts=True
            )
            yield _split_by_shard(
                block["block"][0].as_py(), ngrams, counts * counted, num_shards
            )

    return map_batches(blocks.drop("doc_ids"), explode, _SHARD_SCHEMA)


def _reshard_counts(counts: DataFrame, num_shards: int) -> DataFrame:
    """Split stored counts by shard. Their ``block`` is null, so they produce no lookup response."""

    def reshard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            ngrams = RaggedArray.of_lists(batch["ngrams"])
            totals = RaggedArray.of_lists(batch["counts"])
            for row in range(len(batch)):
                yield _split_by_shard(
                    None, ngrams.row(row).view(np.uint64), totals.row(row), num_shards
                )

    return map_batches(counts.select("ngrams", "counts"), reshard, _SHARD_SCHEMA)


def _groups_per_level(num_blocks: int, fan_in: int) -> list[int]:
    """Return the number of groups at each level of the aggregation tree between the blocks and the shards."""
    if fan_in < 2:
        raise ValueError("fan_in must be 2 or more")
    num_groups = math.ceil(num_blocks / fan_in)
    return (
        [num_groups, *_groups_per_level(num_groups, fan_in)] if num_groups > 1 else []
    )


def _assign_groups(requests: DataFrame, num_groups: int) -> DataFrame:
    """Add each block's group ID (``team``) and a grouping key for each shard and group pair (``cell``)."""
    group_expr = f"pmod(xxhash64(block), {num_groups})"
    return requests.selectExpr(
        "*", f"{group_expr} AS team", f"shard * {num_groups} + {group_expr} AS cell"
    )


def _lookup_counts(
    requests: DataFrame,
    stored_counts: DataFrame | None,
    groups_per_level: Sequence[int],
) -> DataFrame:
    """Look up the total n-gram counts for each row of ``requests``. Each group acts as one block at the next level."""
    if not groups_per_level:
        shard_input = (
            requests if stored_counts is None else requests.union(stored_counts)
        )
        return written(map_groups(shard_input, "shard", _join_shard, _RESPONSE_SCHEMA))
    num_groups, *upper_levels = groups_per_level
    members = _assign_groups(requests, num_groups)
    responses = _lookup_counts(
        written(map_groups(members, "cell", _sum_group_counts, _SHARD_SCHEMA)),
        stored_counts,
        upper_levels,
    )
    responses = responses.selectExpr(f"shard * {num_groups} + block AS cell", "counts")
    scatter_input = members.unionByName(responses, allowMissingColumns=True)
    return written(
        map_groups(
            scatter_input,
            "cell",
            _scatter_group_response,
            _RESPONSE_SCHEMA,
            order=["block"],
        )
    )


def _split_by_shard(
    block_id: int | None, ngrams: np.ndarray, counts: np.ndarray, num_shards: int
) -> Columns:
    """Range-partition sorted n-grams by hash, so that they stay in order when the responses are concatenated."""
    shard_ids = ((ngrams >> 32) * np.uint64(num_shards) >> 32).view(np.int64)
    starts = np.flatnonzero(changes(shard_ids))
    offsets = np.append(starts, len(shard_ids))
    return (
        shard_ids[starts],
        [block_id] * len(starts),
        RaggedArray(ngrams, offsets).to_arrow(),
        RaggedArray(counts, offsets).to_arrow(),
    )


def _aggregate_counts(
    rows: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, RaggedArray]:
    """Return a shard's sorted distinct n-grams, their total counts, and each input n-gram's index into them."""
    input_ngrams = RaggedArray.of_lists(rows["ngrams"])
    ngrams, inverse = np.unique(
        input_ngrams.values.view(np.uint64), return_inverse=True
    )
    totals = np.zeros(len(ngrams), np.int64)
    np.add.at(totals, inverse, RaggedArray.of_lists(rows["counts"]).values)
    return ngrams, totals, RaggedArray(inverse, input_ngrams.offsets)


def _sum_group_counts(rows: pa.RecordBatch) -> Columns:
    ngrams, totals, _ = _aggregate_counts(rows)
    offsets = np.array([0, len(ngrams)])
    return (
        rows["shard"][:1],
        rows["team"][:1],
        RaggedArray(ngrams, offsets).to_arrow(),
        RaggedArray(totals, offsets).to_arrow(),
    )


def _scatter_group_response(rows: pa.RecordBatch) -> Columns:
    """Scatter a group's response (the first of ``rows``) to its members (the remaining rows)."""
    totals = rows["counts"][0].values.to_numpy()
    members = rows[1:]
    _, _, inverse = _aggregate_counts(members)
    return (
        members["block"],
        members["shard"],
        RaggedArray(totals[inverse.values], inverse.offsets).to_arrow(),
    )


def _join_shard(rows: pa.RecordBatch) -> Columns:
    _, totals, inverse = _aggregate_counts(rows)
    responses = (
        rows["block"],
        rows["shard"],
        RaggedArray(totals[inverse.values], inverse.offsets).to_arrow(),
    )
    return [column.filter(rows["block"].is_valid()) for column in responses]


def _score_block(
    rows: pa.RecordBatch,
    order: int,
    backoff: float,
    known_words: int,
    own_counted: bool,
) -> Columns:
    """Score a block (the first of ``rows``) using its lookup responses (the remaining rows)."""
    words, responses = _decode_block(rows), rows[1:]
    counts = RaggedArray.of_lists(responses["counts"])
    lengths = words.lengths
    penalty = math.log10(backoff)
    order_offsets = counts.offsets[
        np.searchsorted(responses["n"].to_numpy(), np.arange(1, order + 2))
    ]

    # The count of each word's context (the preceding n - 1 words). For unigrams, this is the total word count.
    context_counts = np.repeat(known_words - lengths * own_counted, lengths)
    scores = penalty - np.log10(context_counts + 1.0)
    backed_off = np.zeros(len(context_counts), bool)
    for n in range(1, order + 1):
        ngram_counts = _counts_per_occurrence(
            hash_ngrams(words, n),
            counts.values[order_offsets[n - 1] : order_offsets[n]],
            own_counted,
        )
        last_word_idx = ranges(
            words.offsets[:-1] + n - 1, np.maximum(lengths - n + 1, 0)
        )
        seen = ngram_counts > 0
        scores[last_word_idx[seen]] = np.log10(
            ngram_counts[seen]
            / np.maximum(context_counts[last_word_idx[seen]], ngram_counts[seen])
        )
        scores[last_word_idx[~seen]] += penalty * (n > 1)
        backed_off[last_word_idx] = ~seen
        context_counts = np.zeros(len(scores) + 1, np.int64)
        context_counts[last_word_idx + 1] = ngram_counts
    doc_totals = [
        np.bincount(words.owners, values, len(lengths))
        for values in (scores, backed_off)
    ]
    return (
        rows["doc_ids"][0].values,
        lengths,
        doc_totals[0].astype(np.float64),
        doc_totals[1].astype(np.int64),
    )


def _counts_per_occurrence(
    ngrams: RaggedArray, totals: np.ndarray, leave_one_out: bool
) -> np.ndarray:
    """Map the sorted distinct n-grams' ``totals`` to each occurrence, optionally excluding its own document's counts."""
    sort_idx = np.argsort(ngrams.values, kind="stable")
    is_run_start = changes(ngrams.values[sort_idx])
    sorted_counts = totals[np.cumsum(is_run_start) - 1]
    if leave_one_out:
        in_doc_counts = np.diff(
            np.flatnonzero(is_run_start | changes(ngrams.owners[sort_idx])),
            append=len(sort_idx),
        )
        sorted_counts -= np.repeat(in_doc_counts, in_doc_counts)
    counts = np.empty_like(sorted_counts)
    counts[sort_idx] = sorted_counts
    return counts
