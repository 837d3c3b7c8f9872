"""Bitmap filter that prunes candidate pairs of multisets using a few bits per element, with no false negatives.

Each element occurrence in a multiset (bag) toggles one bit of its *bitmap*. Shared occurrences toggle the same
bits, so the Hamming distance between two bitmaps is a lower bound on the size of the bags' symmetric difference
(Sandes, Teodoro and Melo, "Bitmap Filter: Speeding up Exact Set Similarity Joins with Bitwise Operations", 2020).
Shared occurrences cancel out regardless of their number, so the bound stays tight where a filter based on rare
elements does not, such as between pages generated from the same template.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tidemark.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    mix64,
    lengths_to_offsets,
    ranges,
)
from tidemark.llm.bagminhash import WeightedSets

# With fewer bits, collisions would cancel out too many differing occurrences for the filter to prune many pairs.
_BITS_PER_UNIT = 3
# Larger than any rounding error in a bound, so that pairs exactly at the threshold are kept.
_TOLERANCE = 1e-3


def parity_bitmaps(bags: WeightedSets) -> RaggedArray:
    """Return each bag's bitmap as 64-bit words. Widths are powers of two, so a bitmap XOR-folds to any smaller width."""
    sizes = bags.sizes
    widths = np.int64(1) << np.frexp(sizes * _BITS_PER_UNIT // 64)[1]
    offsets = lengths_to_offsets(widths)
    hashes = mix64(
        np.repeat(bags.elements.values, bags.weights)
        + ranges(0, bags.weights).view(np.uint64) * GOLDEN_GAMMA
    )
    word_indices = np.repeat(offsets[:-1], sizes) + (
        (hashes >> 6).view(np.int64) & np.repeat(widths - 1, sizes)
    )
    words = np.zeros(offsets[-1], np.uint64)
    np.bitwise_xor.at(words, word_indices, np.uint64(1) << (hashes & 63))
    return RaggedArray(words, offsets)


def find_candidate_pairs(
    bitmaps: RaggedArray, sizes: np.ndarray, classes: np.ndarray, threshold: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield bag indices, each with candidates from other classes whose weighted Jaccard may reach the threshold.

    Every cross-class pair that reaches the threshold is yielded exactly once, in either order.
    """
    bitmaps, widths = (
        bitmaps._replace(values=bitmaps.values.view(np.uint64)),
        bitmaps.lengths,
    )
    # Two bags reach the threshold if their symmetric difference is at most the sum of their budgets.
    diff_budgets = sizes * (1 - threshold) / (1 + threshold) + _TOLERANCE
    for width in np.unique(widths):
        eligible = np.flatnonzero(
            (widths >= width)
            & (threshold * sizes <= sizes[widths == width].max() + _TOLERANCE)
        )
        eligible = eligible[np.argsort(classes[eligible])]
        folded = np.stack(
            [
                np.bitwise_xor.reduce(bitmaps.row(bag).reshape(-1, width))
                for bag in eligible
            ],
            axis=1,
        )
        is_wider = widths[eligible] > width
        budgets = diff_budgets[eligible]
        next_class_starts = np.searchsorted(
            classes[eligible], classes[eligible], "right"
        )
        for probe, start in enumerate(
            next_class_starts[next_class_starts < len(eligible)]
        ):
            distances = np.bitwise_count(
                folded[:, start:] ^ folded[:, probe, None]
            ).sum(axis=0, dtype=np.uint32)
            candidates = start + np.flatnonzero(
                distances <= budgets[start:] + budgets[probe]
            )
            # Skip pairs where both bitmaps are wider: they are compared later, at the smaller of their widths.
            if len(candidates := candidates[~(is_wider[probe] & is_wider[candidates])]):
                yield eligible[probe], eligible[candidates]
