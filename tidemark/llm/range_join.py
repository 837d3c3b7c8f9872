"""Cluster near-duplicate embeddings with an exact range join that finds every pair at or above the threshold.

On the unit sphere, a cosine threshold is equivalent to a Euclidean *radius*. Each vector is assigned to its
nearest pivot, and the triangle inequality determines which other cells it must probe:

- Vectors within half a radius of their pivot form its *core* cell and are all linked without comparison, so a
  dense cluster of near duplicates has linear cost. Vectors within 1.5 radii of the pivot probe its core.
- The pivot's remaining vectors form its *outer* cell. Their distance to a vector x is at least half the
  difference between x's distances to that pivot and to its own. For each pair of outer cells, only one
  replicates its boundary vectors to the other.

Each pair is therefore compared in at most one cell. Cells are joined independently, and large ones are split
into tiles of bounded size. A tile emits link counts and connected components, never the individual pairs.
Pivots only affect partitioning. Replication grows as the data becomes more uniform and high-dimensional; in the
worst case, half of all vectors probe each outer cell and the cost matches a blocked all-pairs comparison.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.types import FloatType

from tidemark.llm.arrays import RaggedArray, lengths_to_offsets
from tidemark.llm.tasks import Columns, map_batches, map_groups, written
from tidemark.operators.groups import connected_groups
from tidemark.operators.joins import lookup

# Upper bound on the rounding error of a distance computed from the dot product of unit vectors.
_TOLERANCE = 1e-6
# For pivots closer than this, rounding could shift their bisecting hyperplane by more than _TOLERANCE.
_MIN_PIVOT_DISTANCE = 1e-3
# Number of vectors on each side of a single matrix multiplication.
_STRIDE = 1024
# Ratio of probe-side to build-side size in a tile. The probe side is larger because build rows are replicated per tile.
_PROBE_BLOCKS = 4
_SAMPLES_PER_PIVOT = 4


@dataclass(frozen=True)
class RangeJoinConfig:
    """Range join settings. Only ``threshold``, the minimum cosine similarity, affects the result.

    block_bytes: target size in bytes of the vectors assigned to a cell, or to each tile of a larger cell.
    min_pivots, max_pivots: bounds on the number of pivots, which are broadcast. They also bound the sample
        that pivots are selected from, which has four vectors per pivot.
    """

    threshold: float = 0.9
    block_bytes: int = 4 << 20
    min_pivots: int = 12
    max_pivots: int = 2048

    def __post_init__(self):
        if not -1 <= self.threshold <= 1:
            raise ValueError("the threshold must be a cosine")

    @property
    def radius(self) -> float:
        return math.sqrt(2 - 2 * self.threshold)


DEFAULT_JOIN_CONFIG = RangeJoinConfig()


def find_near_duplicate_vectors(
    embeddings: DataFrame, join: RangeJoinConfig = DEFAULT_JOIN_CONFIG
) -> DataFrame:
    """Link ``(vec_id, embedding)`` rows whose double-precision cosine similarity meets the threshold.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows it links to),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether the row has that id).

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked. All others
    link only to vectors of the same dimension. The threshold is inclusive. Duplicate rows count as separate
    vectors with the same id and get the same result. Rows with a null id are linked normally, but never supply
    a component id and are never kept. Other columns are ignored, and empty input returns no rows.
    """
    is_float32 = embeddings.schema["embedding"].dataType.elementType == FloatType()
    sql_type, dtype = (
        ("FLOAT", np.dtype("<f4")) if is_float32 else ("DOUBLE", np.dtype("<f8"))
    )
    typed_df = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", f"CAST(embedding AS ARRAY<{sql_type}>) AS embedding"
    )
    packed_df = written(
        map_batches(
            typed_df,
            lambda batches: map(_pack_vectors, batches),
            "vec_id BIGINT, vector BINARY",
        )
    )

    # Deduplicate identical vectors into one node, weighted by its row count.
    nodes = packed_df.filter("vector IS NOT NULL").groupBy("vector")
    nodes = nodes.agg(expr("count(*) AS weight"), expr("min(vec_id) AS first_id"))
    nodes = written(nodes.withColumn("node", monotonically_increasing_id()))
    placed = _assign_cells(nodes, dtype, join)
    links_df = written(
        _find_core_links(placed).union(_find_tile_links(placed, dtype, join))
    )

    components = connected_groups(
        nodes.select("node", "first_id"), "node", links_df.select("node", "root")
    )
    components = written(
        lookup(
            components,
            links_df.groupBy("node").agg(expr("sum(links) AS links")),
            ["node"],
            "left",
        )
    )
    component_ids = components.groupBy("group_key").agg(
        expr("min(first_id) AS component_id")
    )
    vector_stats = nodes.join(lookup(components, component_ids, ["group_key"]), "node")
    vector_stats = vector_stats.selectExpr(
        "vector", "weight - 1 + zeroifnull(links) AS n_links", "component_id"
    )
    return lookup(packed_df, vector_stats, ["vector"], "left").selectExpr(
        "vec_id",
        "zeroifnull(n_links) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "(vec_id = coalesce(component_id, vec_id)) IS TRUE AS kept",
    )


def _pack_vectors(rows: pa.RecordBatch) -> Columns:
    """Serialize each finite, nonzero vector to bytes, and return null for the rest."""
    vectors = RaggedArray.of_lists(rows["embedding"].fill_null([]))
    has_nonfinite, has_nonzero = (
        np.diff(lengths_to_offsets(mask)[vectors.offsets]) > 0
        for mask in (~np.isfinite(vectors.values), vectors.values != 0)
    )
    valid_mask = (has_nonzero & ~has_nonfinite).tolist()
    return rows["vec_id"], [
        vectors.row(i).tobytes() if is_valid else None
        for i, is_valid in enumerate(valid_mask)
    ]


def _iter_matrices(
    vectors: pa.Array, dtype: np.dtype
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and a float64 matrix per dimension, scaled by powers of two so squaring cannot overflow."""
    lengths = RaggedArray.of_bytes(vectors).lengths
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        matrix = (
            RaggedArray.of_bytes(vectors.take(indices))
            .values.view(dtype)
            .reshape(len(indices), -1)
            .astype(np.float64)
        )
        yield indices, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * left @ right.T, 0))


class Pivots:
    """Pivot unit vectors of one dimension. With n pivots, pivot i owns outer cell i and core cell n + i."""

    def __init__(self, sample: np.ndarray, max_pivots: int, radius: float):
        """Select pivots by descending density, more than a radius apart, so each dense cluster maps to one core."""
        chunks = (
            sample[start : start + _STRIDE] for start in range(0, len(sample), _STRIDE)
        )
        densities = np.concatenate(
            [
                (_pairwise_distances(chunk, sample) <= radius / 2).sum(axis=1)
                for chunk in chunks
            ]
        )
        is_eligible = np.ones(len(sample), bool)
        selected = []
        for candidate in np.argsort(-densities, kind="stable"):
            if is_eligible[candidate] and len(selected) < max_pivots:
                selected.append(candidate)
                is_eligible &= _pairwise_distances(sample[[candidate]], sample)[
                    0
                ] > max(radius, _MIN_PIVOT_DISTANCE)
        self.points = sample[selected]
        self._radius = radius

    def place(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's assigned cell and a boolean mask of the cells it must probe."""
        num_pivots = len(self.points)
        radius = self._radius
        distances = _pairwise_distances(points, self.points)
        nearest = distances.argmin(axis=1)
        min_distance = distances.min(axis=1, keepdims=True)
        own_pivot = nearest[:, None]
        other_pivot = np.arange(num_pivots)
        in_core = min_distance < radius / 2 - _TOLERANCE
        # Alternate which cell of a pair is the build side, to balance probe rows across cells.
        is_build_side = (other_pivot != own_pivot) & (
            (other_pivot > own_pivot) == ((own_pivot + other_pivot) % 2 == 0)
        )

        # In Euclidean space, the triangle inequality bound tightens to the distance from the pivots' bisecting hyperplane.
        pivot_distances = np.maximum(
            _pairwise_distances(self.points[nearest], self.points), _MIN_PIVOT_DISTANCE
        )
        lower_bound = (
            (distances - min_distance)
            / 2
            * ((distances + min_distance) / pivot_distances)
        )
        probes_outer = is_build_side & ~in_core & (lower_bound <= radius + _TOLERANCE)
        probes_core = (is_build_side | ~in_core) & (
            distances <= 1.5 * radius + _TOLERANCE
        )
        return nearest + num_pivots * in_core[:, 0], np.hstack(
            [probes_outer, probes_core]
        )


def _assign_cells(
    nodes: DataFrame, dtype: np.dtype, join: RangeJoinConfig
) -> DataFrame:
    """Return each node with its ``width`` in bytes, assigned ``cell``, ``is_core`` flag and cells to probe (``visits``)."""
    num_nodes, total_bytes = nodes.selectExpr(
        "count(*)", "zeroifnull(sum(length(vector)))"
    ).first()
    max_pivots = min(
        max(math.ceil(total_bytes / join.block_bytes), join.min_pivots), join.max_pivots
    )
    sample_size = max_pivots * _SAMPLES_PER_PIVOT
    vector_hash = xxhash64("vector")
    sampled_df = nodes.filter(
        pmod(vector_hash, lit(max(num_nodes // (2 * sample_size), 1))) == 0
    )
    sample = (
        sampled_df.orderBy(vector_hash)
        .limit(sample_size)
        .toArrow()["vector"]
        .combine_chunks()
    )
    pivots_by_dim = {
        matrix.shape[1]: Pivots(_l2_normalize(matrix), max_pivots, join.radius)
        for _, matrix in _iter_matrices(sample, dtype)
    }
    broadcast_pivots = nodes.sparkSession.sparkContext.broadcast(pivots_by_dim)

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows in (
            batch[start : start + _STRIDE]
            for batch in batches
            for start in range(0, len(batch), _STRIDE)
        ):
            for indices, matrix in _iter_matrices(rows["vector"], dtype):
                # Dimensions too rare to appear in the sample use the first basis vector as their only pivot.
                pivots = broadcast_pivots.value.get(matrix.shape[1]) or Pivots(
                    np.eye(1, matrix.shape[1]), 1, join.radius
                )
                cells, probe_mask = pivots.place(_l2_normalize(matrix))
                probe_cells = RaggedArray(
                    np.nonzero(probe_mask)[1].astype(np.int32),
                    lengths_to_offsets(probe_mask.sum(axis=1)),
                )
                yield *rows.take(indices).columns, cells, cells >= len(
                    pivots.points
                ), probe_cells.to_arrow()

    schema = "node BIGINT, weight BIGINT, vector BINARY, cell INT, is_core BOOLEAN, visits ARRAY<INT>"
    placed = map_batches(
        nodes.select("node", "weight", "vector"), assign_partition, schema
    )
    return written(placed.withColumn("width", F.length("vector")))


def _find_core_links(placed: DataFrame) -> DataFrame:
    core_nodes = placed.filter("is_core").select("width", "cell", "node", "weight")
    core_stats = core_nodes.groupBy("width", "cell").agg(
        expr("sum(weight) AS crowd"), expr("min(node) AS root")
    )
    return lookup(core_nodes, core_stats, ["width", "cell"]).selectExpr(
        "node", "crowd - weight AS links", "root"
    )


def _find_tile_links(
    placed: DataFrame, dtype: np.dtype, join: RangeJoinConfig
) -> DataFrame:
    """Return the weighted ``links`` count and component ``root`` of each linked ``node``, per tile."""
    schema = "node BIGINT, links BIGINT, root BIGINT"
    tiles = _tiles(placed, join)
    return map_groups(
        tiles,
        "tile",
        lambda rows: _join_tile(rows, dtype, join.threshold),
        schema,
        order=["is_guest"],
    )


def _tiles(placed: DataFrame, join: RangeJoinConfig) -> DataFrame:
    """Hash-partition each cell's build rows by ``block`` and its probe rows by ``lane``; each pair is one tile."""
    node_cells = placed.selectExpr(
        "* EXCEPT (cell, visits)", "posexplode(array(cell) || visits) AS (stay, cell)"
    )
    is_outer_member = "stay = 0 AND NOT is_core"
    cell_sizes = node_cells.groupBy("width", "cell").agg(
        expr(f"ceil(count_if(stay = 0) * width / {join.block_bytes}) AS blocks"),
        expr(
            f"ceil(count_if(stay > 0 OR {is_outer_member}) * width / {join.block_bytes * _PROBE_BLOCKS}) AS lanes"
        ),
    )
    bucketed_df = lookup(
        node_cells,
        written(cell_sizes.filter("blocks > 0 AND lanes > 0")),
        ["width", "cell"],
    ).selectExpr(
        "*",
        "pmod(xxhash64(node), blocks) AS own_block",
        "pmod(xxhash64(node, cell), lanes) AS own_lane",
    )
    build_tiles = "transform(sequence(0, lanes - 1), lane -> struct(own_block AS block, lane, false AS is_guest))"
    # Members of an outer cell also probe that cell's later blocks.
    probed_blocks = f"filter(sequence(0, blocks - 1), block -> stay > 0 OR {is_outer_member} AND block > own_block)"
    probe_tiles = f"transform({probed_blocks}, block -> struct(block, own_lane AS lane, true AS is_guest))"
    return bucketed_df.selectExpr(
        "*", f"inline(IF(stay = 0, {build_tiles}, array()) || {probe_tiles})"
    ).selectExpr(
        *(
            "xxhash64(width, cell, block, lane) AS tile",
            "node",
            "weight",
            "vector",
            "is_guest",
        ),
        "is_guest OR lane = 0 AND NOT is_core AS seeks",
    )


def _join_tile(rows: pa.RecordBatch, dtype: np.dtype, threshold: float) -> Columns:
    """Compare each probe row (``seeks``) with the build rows before it. Build rows must be sorted first."""
    ((_, vectors),) = _iter_matrices(rows["vector"], dtype)
    unit_vectors = _l2_normalize(vectors).astype(np.float32)
    weights = rows["weight"].to_numpy()
    is_probe_only, is_probe = (
        rows[name].to_numpy(zero_copy_only=False) for name in ("is_guest", "seeks")
    )
    probe_rows, build_rows = (
        np.flatnonzero(mask) for mask in (is_probe, ~is_probe_only)
    )
    link_counts = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    # Compare in float32, and recheck in float64 only the pairs within rounding error of the threshold.
    error_bound = (unit_vectors.shape[1] + 4) * float(np.finfo(np.float32).eps)

    for probe_start, build_start in itertools.product(
        range(0, len(probe_rows), _STRIDE), range(0, len(build_rows), _STRIDE)
    ):
        probe_idx = probe_rows[probe_start : probe_start + _STRIDE]
        build_idx = build_rows[build_start : build_start + _STRIDE]
        if build_idx[0] >= probe_idx[-1]:
            continue
        cosines = unit_vectors[probe_idx] @ unit_vectors[build_idx].T
        has_candidate = cosines.max(axis=1) >= threshold - error_bound
        probe_idx = probe_idx[has_candidate]
        cosines = cosines[has_candidate]
        is_linked = (cosines >= threshold - error_bound) & (
            build_idx < probe_idx[:, None]
        )
        needs_recheck = is_linked & (cosines < threshold + error_bound)
        for row in np.flatnonzero(needs_recheck.any(axis=1)):
            is_linked[row, needs_recheck[row]] = (
                _cosine_similarities(
                    vectors[probe_idx[row]], vectors[build_idx[needs_recheck[row]]]
                )
                >= threshold
            )
        link_counts[probe_idx] += is_linked @ weights[build_idx]
        link_counts[build_idx] += weights[probe_idx] @ is_linked
        merge_probe, merge_build = np.nonzero(
            is_linked & (roots[build_idx] != roots[probe_idx, None])
        )
        _union_components(roots, probe_idx[merge_probe], build_idx[merge_build])
    linked_rows = np.flatnonzero(link_counts)
    return (
        rows["node"].take(linked_rows),
        link_counts[linked_rows],
        rows["node"].take(roots[linked_rows]),
    )


def _cosine_similarities(query: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    return (candidates * query).sum(axis=1) / np.sqrt(
        (candidates * candidates).sum(axis=1) * (query * query).sum()
    )


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's components in place, compressing paths so every element points to its component's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
