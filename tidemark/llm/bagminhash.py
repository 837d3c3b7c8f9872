"""BagMinHash (Ertl, 2018): signatures whose per-slot collision probability is the weighted Jaccard similarity.

Each unit of an element's weight has its own Poisson process of rate 1, and each point of the process maps
to one slot of the signature. A slot keeps its earliest point. That point is equally likely to come from any
unit in the union of two bags, so their signatures match in a slot with probability sum(min) / sum(max).

Two optimizations make it fast. First, the processes form a hierarchy: the units in each of (0, 1], (1, 2],
(2, 4], (4, 8] and so on share one process with their combined rate, whose points descend a binary tree to their
unit, so an element's cost is logarithmic in its weight. Second, a process stops early once it has passed the
latest point in the signature.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tidemark.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    changes,
    hash_ngrams,
    hash_words,
    mix64,
    ranges,
)


class WeightedSets(NamedTuple):
    """Rows of distinct ``elements``, each with a positive integer weight. Scale and round fractional weights first."""

    elements: RaggedArray
    weights: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(
            np.concatenate([[0], np.cumsum(self.weights)])[self.elements.offsets]
        )


def shingle_bags(texts: pa.Array, width: int) -> WeightedSets:
    """Count the shingles of ``width`` words in each text. A shorter text, even an empty one, yields one shingle."""
    words = hash_words(texts)
    shingles = hash_ngrams(words.padded(np.maximum(words.lengths, width)), width)
    for row in range(len(texts)):
        shingles.row(row).sort()
    run_starts = np.flatnonzero(changes(shingles.values, shingles.owners))
    distinct_shingles = RaggedArray(
        shingles.values[run_starts], np.searchsorted(run_starts, shingles.offsets)
    )
    return WeightedSets(
        distinct_shingles, np.diff(run_starts, append=len(shingles.values))
    )


def minhash_signatures(bags: WeightedSets, num_slots: int) -> np.ndarray:
    """Return one signature per bag, holding the hash of the earliest point in each slot."""
    num_bags = len(bags.elements.lengths)
    num_levels = np.ceil(np.log2(bags.weights)).astype(np.int64) + 1
    level = ranges(0, num_levels)
    rate = 1 << np.maximum(level - 1, 0)
    remaining_weight = np.repeat(bags.weights, num_levels) - np.where(
        level > 0, rate, 0
    )
    bag_idx = np.repeat(bags.elements.owners, num_levels)
    rng_state = mix64(
        mix64(np.repeat(bags.elements.values, num_levels)) + level.view(np.uint64)
    )
    current_time = np.zeros(len(rng_state))

    min_times = np.full(num_bags * num_slots, np.inf)
    signatures = np.zeros(num_bags * num_slots, np.uint64)
    while len(rng_state):
        # Small bags have few processes that each need many points, so advance them several steps per iteration.
        steps = np.arange(
            1,
            min(max(num_bags * num_slots // len(rng_state), 1), 4 * num_slots) + 1,
            dtype=np.uint64,
        )
        points = mix64(rng_state[:, None] + GOLDEN_GAMMA * steps)
        interarrival_times = np.log(((points >> 11) + 0.5) / 2**53) / -rate[:, None]
        interarrival_times[:, 0] += current_time
        times = np.cumsum(interarrival_times, axis=1)

        random_bits = mix64(points)
        slots = bag_idx[:, None] * num_slots + (
            (random_bits >> 32) * np.uint64(num_slots) >> 32
        ).view(np.int64)
        # The low bits encode the path down the binary tree to a unit, which may lie beyond the element's weight.
        accepted = (
            (random_bits.view(np.int64) & (rate[:, None] - 1))
            < remaining_weight[:, None]
        ) & (times < min_times[slots])
        slots = slots[accepted]
        accepted_times = times[accepted]
        np.minimum.at(min_times, slots, accepted_times)
        is_min = accepted_times == min_times[slots]
        signatures[slots[is_min]] = points[accepted][is_min]

        active = np.flatnonzero(
            times[:, -1] < min_times.reshape(num_bags, num_slots).max(axis=1)[bag_idx]
        )
        rng_state = rng_state[active] + (GOLDEN_GAMMA * steps)[-1]
        current_time = times[active, -1]
        bag_idx = bag_idx[active]
        rate = rate[active]
        remaining_weight = remaining_weight[active]
    return signatures.reshape(num_bags, num_slots)


def band_keys(bags: WeightedSets, num_bands: int, rows_per_band: int) -> np.ndarray:
    """Return an LSH key per bag and band. Two bags share a key if they match in all ``rows_per_band`` slots of the band."""
    salted_signatures = minhash_signatures(
        bags, num_bands * rows_per_band
    ) + GOLDEN_GAMMA * np.arange(num_bands * rows_per_band, dtype=np.uint64)
    return mix64(salted_signatures).reshape(-1, num_bands, rows_per_band).sum(axis=2)
