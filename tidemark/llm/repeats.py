"""Exact substring deduplication: remove every long byte string that occurs more than once in a corpus.

A suffix array over the whole corpus does not fit on one machine. Instead, the corpus is partitioned so that
identical *windows* (substrings of the minimum length) land in the same shard, and each shard is indexed with a
Burrows-Wheeler transform:

1. A window's *anchor* (minimizer) is its short substring with the smallest hash, so identical windows have the
   same anchor. Adjacent windows usually share an anchor, and a window with a unique anchor cannot repeat.
2. All windows with the same anchor get the same partition key, ``route``. A rare anchor is keyed by one of the
   regions it occurs in, so duplicated text is shuffled in long spans. Identical spans are counted and deduplicated.
3. Within each shard, a breadth-first backward search finds common prefixes up to the minimum length.
4. If an anchor is skewed, with too many distinct contexts for one shard, its spans are reprocessed with wider
   anchors that include some of that context. Each round halves the part of a window outside its anchor, and with
   it the spans that can still be skewed, so an occurrence costs a few rows rather than one per window.

Anchor hashes only control partitioning; matching compares bytes. Texts and spans are keyed by 128 bits of their SHA-256.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tidemark.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    changes,
    uint64_windows,
    lengths_to_offsets,
    ranges,
)
from tidemark.llm.burrows_wheeler import find_repeated_windows
from tidemark.llm.tasks import DOC_ID_EXPR, Columns, map_groups, map_texts, written
from tidemark.operators.joins import lookup

# Long enough that phrases which recur by chance rarely share an anchor.
_ANCHOR_BYTES = 64
# Anchors with at most _RARE_THRESHOLD occurrences are partitioned by a region of _REGION_BYTES bytes.
_RARE_THRESHOLD = 16
_REGION_BYTES = 2048
# Full-window anchors are partitioned by region at any frequency, since a region this small has few distinct spans.
_WINDOW_REGION_BYTES = 64
# Periodic text selects the same anchor repeatedly at any width. Such runs are merged up to about this many
# windows, which is small enough that the spans have few distinct lengths and are mostly deduplicated.
_PERIODIC_WINDOWS = 128
_SLICE_BYTES = 128 << 10

_TEXT_DIGEST_EXPR = "unhex(left(sha2(text, 256), 32))"
_RUNS_TYPE = "ARRAY<STRUCT<start: INT, stop: INT>>"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs at another position in the corpus.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as half-open byte
    ranges, and the ``kept`` bytes. A span boundary may split a UTF-8 character. All occurrences are removed,
    including overlapping ones within a text, and matches never cross document boundaries. ``shard_bytes`` bounds
    the input of one transform, which needs about 100 times that much memory; it does not affect the result.

    Null text is treated as empty, and texts are never truncated. Ids are not used for matching and may be null.
    A duplicate row counts as another occurrence of its text. Other columns are ignored, and empty input returns no rows.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be 8 or more")
    texts = docs.selectExpr(
        DOC_ID_EXPR, "binary(coalesce(text, '')) AS text"
    ).selectExpr("*", f"{_TEXT_DIGEST_EXPR} AS piece")
    segments = texts.selectExpr("piece", "text", "1L AS copies")
    repeated_runs = _find_repeated_runs(
        segments, min_bytes, min(_ANCHOR_BYTES, min_bytes), shard_bytes
    )

    # A run of window start positions covers min_bytes - 1 additional bytes, so it may overlap the next run.
    tail_bytes = min_bytes - 1
    starts_expr = f"filter(runs, (run, i) -> i = 0 OR run.start > runs[i - 1].stop + {tail_bytes})"
    stops_expr = f"filter(runs, (run, i) -> i = size(runs) - 1 OR runs[i + 1].start > run.stop + {tail_bytes})"
    spans_expr = f"zip_with({starts_expr}, {stops_expr}, (one, other) -> struct(one.start AS start, other.stop + {tail_bytes} AS stop))"
    with_spans = lookup(texts, repeated_runs, ["piece"], "left").selectExpr(
        "*", f"coalesce({spans_expr}, array()) AS spans"
    )
    substring_lambda = "(start, stop) -> string(substr(text, start + 1, stop - start))"
    kept_expr = f"binary(array_join(zip_with(array(0) || spans.stop, spans.start || array(length(text)), {substring_lambda}), ''))"
    return with_spans.selectExpr(
        "doc_id", "bigint(length(text)) AS n_bytes", "spans", f"{kept_expr} AS kept"
    )


def _find_repeated_runs(
    segments: DataFrame, length: int, anchor_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return the sorted ``runs`` of repeated-window start positions for each distinct ``piece`` that has any."""
    candidate_spans = _find_candidate_spans(segments, length, anchor_bytes)
    distinct_spans = candidate_spans.groupBy("route", "text").agg(
        F.sum("copies").alias("copies")
    )
    distinct_spans = written(
        distinct_spans.selectExpr(
            "*", f"{_TEXT_DIGEST_EXPR} AS piece", "length(text) AS size"
        )
    )

    def search_shards(spans_df: DataFrame) -> DataFrame:
        search_fn = partial(_search_shard, length=length)
        schema = f"piece BINARY, runs {_RUNS_TYPE}"
        return written(
            map_groups(
                spans_df, "route", search_fn, schema, pool_bytes=shard_bytes // 4
            ).filter("size(runs) > 0")
        )

    skewed_keys = written(
        distinct_spans.groupBy("route")
        .agg(F.sum("size").alias("load"))
        .filter(f"load > {shard_bytes}")
    )
    if anchor_bytes == length or skewed_keys.isEmpty():
        matches = search_shards(distinct_spans)
    else:
        skewed_spans = written(
            lookup(distinct_spans, skewed_keys, ["route"], "left_semi").select(
                "piece", "text", "copies"
            )
        )
        matches = search_shards(
            lookup(distinct_spans, skewed_keys, ["route"], "left_anti")
        )
        matches = matches.union(
            _find_repeated_runs(
                skewed_spans, length, (anchor_bytes + length + 1) // 2, shard_bytes
            )
        )

    span_offsets = candidate_spans.selectExpr("piece", "start AS shift", "stretch")
    runs = lookup(
        span_offsets, matches.withColumnRenamed("piece", "stretch"), ["stretch"]
    ).selectExpr("*", "inline(runs)")
    shifted_runs_expr = "sort_array(collect_set(struct(start + shift AS start, stop + shift AS stop))) AS runs"
    return written(runs.groupBy("piece").agg(expr(shifted_runs_expr)))


def _find_candidate_spans(
    segments: DataFrame, length: int, anchor_bytes: int
) -> DataFrame:
    """Return the spans of windows whose anchor is not unique, with their ``text``, ``start`` and ``route``."""
    schema = "piece BINARY, start INT, stop INT, anchor BIGINT, occurrences BIGINT"
    runs = written(
        map_texts(
            segments,
            partial(_find_anchor_runs, length=length, width=anchor_bytes),
            schema,
            _SLICE_BYTES,
        )
    )
    use_region_expr, region_bytes = (
        ("true", _WINDOW_REGION_BYTES)
        if anchor_bytes == length
        else (f"total <= {_RARE_THRESHOLD}", _REGION_BYTES)
    )
    anchor_stats = runs.groupBy("anchor").agg(
        expr("sum(occurrences) AS total"),
        expr(f"min(xxhash64(piece, start DIV {region_bytes})) AS region"),
    )
    # Partition keys are odd for regions and even for frequent anchors.
    route_expr = f"IF({use_region_expr}, region | 1, anchor & ~1) AS route"
    routes = written(anchor_stats.filter("total > 1").selectExpr("anchor", route_expr))
    routed_runs = lookup(runs.drop("occurrences"), routes, ["anchor"]).groupBy("piece")
    routed_runs = written(
        routed_runs.agg(
            expr("sort_array(collect_set(struct(start, stop, route))) AS runs")
        )
    )
    schema = "piece BINARY, start INT, route BIGINT, copies BIGINT, text BINARY"
    extract_fn = partial(_extract_spans, length=length)
    spans_df = map_texts(
        lookup(segments, routed_runs, ["piece"]), extract_fn, schema, _SLICE_BYTES
    )
    return written(spans_df.selectExpr("*", f"{_TEXT_DIGEST_EXPR} AS stretch"))


def _find_anchor_runs(rows: pa.RecordBatch, length: int, width: int) -> Columns:
    """Return the runs of adjacent windows that share an anchor of ``width`` bytes."""
    texts = RaggedArray.of_bytes(rows["text"])
    hashes = _expand_rolling_aggregate(
        uint64_windows(texts.values) * GOLDEN_GAMMA,
        8,
        width,
        lambda left, right: ((left ^ left >> 29) + right) * GOLDEN_GAMMA,
    )
    # Pack the position into the low bits so the minimum also gives the argmin, with ties going to the leftmost.
    packed_hashes = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    window_counts = np.maximum(texts.lengths - length + 1, 0)
    minimizers = _expand_rolling_aggregate(
        packed_hashes, 1, length - width + 1, np.minimum
    )[ranges(texts.offsets[:-1], window_counts)]

    run_starts = np.flatnonzero(changes(minimizers))
    window_offsets = lengths_to_offsets(window_counts)
    anchors = hashes[minimizers[run_starts] & 0xFFFFFFFF]
    row_indices = np.searchsorted(window_offsets, run_starts, "right") - 1
    starts = run_starts - window_offsets[row_indices]
    merged_indices = np.flatnonzero(
        changes(anchors, row_indices, starts // _PERIODIC_WINDOWS)
    )
    row_indices = row_indices[merged_indices]
    starts = starts[merged_indices]
    stops = starts + np.diff(run_starts[merged_indices], append=len(minimizers))
    occurrences = (
        np.diff(merged_indices, append=len(run_starts))
        * rows["copies"].to_numpy()[row_indices]
    )
    return (
        rows["piece"].take(row_indices),
        starts,
        stops,
        anchors[merged_indices].view(np.int64),
        occurrences,
    )


def _expand_rolling_aggregate(
    values: np.ndarray, current_width: int, target_width: int, combine
) -> np.ndarray:
    """Widen a rolling aggregate from ``current_width`` to ``target_width`` positions by repeated doubling."""
    while current_width < target_width:
        step = min(current_width, target_width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _extract_spans(rows: pa.RecordBatch, length: int) -> Columns:
    """Merge adjacent runs routed to the same region, and extract the bytes their windows cover."""
    starts, stops, routes = (
        field.to_numpy() for field in rows["runs"].flatten().flatten()
    )
    row_indices = np.repeat(
        np.arange(len(rows)), rows["runs"].value_lengths().to_numpy()
    )
    is_span_start = (
        changes(routes, row_indices) | (starts != np.roll(stops, 1)) | (routes % 2 == 0)
    )
    row_indices, starts, stops = (
        row_indices[is_span_start],
        starts[is_span_start],
        stops[np.roll(is_span_start, -1)] + length - 1,
    )
    texts = rows["text"].to_pylist()
    span_texts = [
        texts[row_index][start:stop]
        for row_index, start, stop in np.stack([row_indices, starts, stops], 1).tolist()
    ]
    return (
        rows["piece"].take(row_indices),
        starts,
        routes[is_span_start],
        rows["copies"].take(row_indices),
        span_texts,
    )


def _search_shard(rows: pa.RecordBatch, length: int) -> Columns:
    texts = RaggedArray.of_bytes(rows["text"])
    is_repeated = find_repeated_windows(texts, rows["copies"].to_numpy(), length)
    starts, stops = (
        np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    run_offsets = np.searchsorted(starts, texts.offsets)
    text_starts = np.repeat(texts.offsets[:-1], np.diff(run_offsets))
    runs = pa.StructArray.from_arrays(
        [starts - text_starts, stops - text_starts], ["start", "stop"]
    )
    return rows["piece"], pa.ListArray.from_arrays(
        pa.array(run_offsets, pa.int32()), runs
    )
