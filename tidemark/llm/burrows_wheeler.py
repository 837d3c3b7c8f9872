"""Longest common prefix (LCP) arrays over the rotations of a text, computed from its Burrows-Wheeler transform (BWT)."""

from __future__ import annotations

import numpy as np

from tidemark.llm.arrays import RaggedArray, changes, uint64_windows, ranges


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of a circular text, sorted by at least the first ``depth`` bytes.

    Each pass packs the ranks of as many adjacent blocks as fit in a 64-bit key, then sorts the remaining ties.
    """
    keys = uint64_windows(np.resize(text, len(text) + 8), ">")[: len(text)].astype(
        np.uint64
    )
    suffix_array = np.argsort(keys)
    is_group_start = changes(keys[suffix_array])
    sorted_depth = 8
    rank_bits = len(text).bit_length()
    while sorted_depth < depth and not is_group_start.all():
        ranks = np.empty(len(text), np.uint64)
        ranks[suffix_array] = np.cumsum(is_group_start)
        keys = ranks
        num_blocks = min(64 // rank_bits, -(-depth // sorted_depth))
        for block in range(1, num_blocks):
            keys = keys << rank_bits | np.roll(ranks, -block * sorted_depth)
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        keys = keys[suffix_array[tied]]
        tie_order = np.argsort(keys, kind="stable")
        suffix_array[tied], is_group_start[tied] = suffix_array[tied][
            tie_order
        ], changes(keys[tie_order])
        sorted_depth *= num_blocks
    return suffix_array


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the length in bytes of each BWT row's common prefix with the previous row, capped at ``max_lcp``.

    Uses the algorithm of Beller, Gog, Ohlebusch and Schnattinger (2013). The rows that share a prefix form an
    interval, and backward search gives the intervals of all one-byte left extensions of that prefix. In a
    breadth-first traversal, a row boundary first appears as the end of an interval when the prefix length exceeds
    the LCP of the two adjacent rows, so values are found in increasing order. Only intervals with a new end are
    extended. Boundaries not reached after ``max_lcp`` levels do not need an exact value.
    """
    size = len(bwt)
    byte_order = np.argsort(bwt, kind="stable").astype(np.int32)
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[byte_order] = np.arange(size)
    # For each row, find the previous and next rows that end in the same byte.
    same_byte = ~changes(bwt[byte_order])[1:]
    prev_row = np.full(size, -1, np.int32)
    next_row = np.full(size, size, np.int32)
    prev_row[byte_order[1:][same_byte]], next_row[byte_order[:-1][same_byte]] = (
        byte_order[:-1][same_byte],
        byte_order[1:][same_byte],
    )

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[0] = 0
    starts = np.array([0], np.int32)
    stops = np.array([size], np.int32)
    for length in range(max_lcp):
        widths = stops - starts
        rows = ranges(starts, widths)
        # Intervals on the same level are disjoint, so sorting starts and stops separately pairs them up.
        starts = np.sort(lf_mapping[rows[prev_row[rows] < np.repeat(starts, widths)]])
        stops = (
            np.sort(lf_mapping[rows[next_row[rows] >= np.repeat(stops, widths)]]) + 1
        )
        is_new = lcp[stops] == max_lcp
        starts, stops = starts[is_new], stops[is_new]
        if not len(stops):
            break
        lcp[stops] = length
    return lcp[:size]


def find_repeated_windows(
    texts: RaggedArray, copy_counts: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask over the bytes of ``texts`` that marks the start of each duplicated ``length``-byte window.

    ``copy_counts`` gives the number of copies each text represents. Windows that cross the end of a text are
    included in the sort but never counted.
    """
    suffix_array = build_suffix_array(texts.values, length)
    group_ids = np.cumsum(
        build_lcp_array(texts.values[suffix_array - 1], length) < length
    )
    window_counts = np.maximum(texts.lengths - length + 1, 0)
    weights = np.zeros(len(suffix_array))
    weights[ranges(texts.offsets[:-1], window_counts)] = np.repeat(
        copy_counts, window_counts
    )
    is_repeated = np.empty(len(suffix_array), bool)
    is_repeated[suffix_array] = (
        np.bincount(group_ids, weights[suffix_array])[group_ids] > 1
    )
    return is_repeated & (weights > 0)
