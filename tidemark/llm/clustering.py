"""Exact k-means over integer vectors, using ns-bounds to skip distance computations.

Each vector stores the distance to its assigned centroid, the minimum distance to each group of other centroids,
and the step at which each was computed. Centroids from all steps are retained. In later steps, a stored bound is
loosened by the norm of the centroid's net displacement since then. This never exceeds the sum of its per-step
moves and is much smaller if the centroid changed direction (Newling and Fleuret, "Fast K-Means with Accurate
Bounds", 2016). While the loosened upper bound stays below the lower bounds, the vector keeps its cluster.
Otherwise the distance to its assigned centroid is recomputed, and if the bounds still overlap, the vector is
compared with every centroid. The result is identical to Lloyd's algorithm.

Vectors are never shuffled. Cluster sums are updated incrementally from reassigned vectors only, and only those
sums, one per centroid and component, are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidemark.llm.arrays import RaggedArray
from tidemark.llm.tasks import Columns, lean_execution, map_batches, written
from tidemark.runtime import ScratchTable

_STATE_SCHEMA = (
    "vec_id BIGINT, vector ARRAY<BIGINT>, left_cluster INT, "
    "cluster INT, upper DOUBLE, upper_at INT, lower ARRAY<DOUBLE>, lower_at INT"
)
_NO_CLUSTER = -1
# Bounds must differ by more than the rounding error, so that ties are always resolved on exact integer distances.
_ROUNDING_MARGIN = 1 + 1e-12
# Squaring a larger component would overflow a long.
_MAX_COMPONENT = 3_000_000_000
# Maximum number of distances a task holds in memory at once.
_MAX_DISTANCES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class KMeansConfig:
    """Parameters for k-means clustering.

    dimensions, scale: only vectors of this length are clustered. Each component x is quantized to floor(scale * x).
    clusters, seed: the initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``.
    iterations: maximum number of centroid updates. Centroids are broadcast with their displacements since each step.
    bound_groups: number of lower bounds stored per vector. Higher values skip more distance computations but do
        not change the result.
    """

    dimensions: int = 64
    scale: int = 256
    clusters: int = 40
    seed: int = 2
    iterations: int = 5
    bound_groups: int = 8

    def __post_init__(self):
        if (
            min(self.dimensions, self.clusters, self.bound_groups) < 1
            or self.iterations < 0
        ):
            raise ValueError(
                "dimensions, clusters and bound_groups must be 1 or more, and iterations 0 or more"
            )


class ClusteringResult(NamedTuple):
    """The result of `cluster_vectors`.

    assignments: ``vec_id``, ``cluster`` and the squared ``distance`` to that row of ``centroids``.
    rescanned: the number of vectors compared with every centroid in each assignment step.
    """

    assignments: DataFrame
    centroids: np.ndarray
    rescanned: list[int]


DEFAULT_KMEANS_CONFIG = KMeansConfig()


def cluster_vectors(
    embeddings: DataFrame, config: KMeansConfig = DEFAULT_KMEANS_CONFIG
) -> ClusteringResult:
    """Cluster rows of ``vec_id`` and ``embedding``. The result is independent of row order and partitioning.

    Each iteration assigns every vector to the nearest centroid, breaking ties by lowest index, and updates each
    centroid to the floored mean of its vectors. Empty clusters keep their centroid. A final assignment step follows.

    Vectors that are null, have the wrong length or contain a null or non-finite component are dropped. Duplicate
    rows count as separate vectors. Rows with a null id are clustered, but are chosen last as initial centroids. With
    fewer vectors than clusters, each vector gets a centroid, and empty input produces none. Other columns are
    ignored. Raises an error if vectors are so large that a squared distance overflows a long.
    """
    spark = embeddings.sparkSession
    state = ScratchTable(_quantize_vectors(embeddings, config))
    hash_order = expr(f"sha2('{config.seed}:' || vec_id, 256)").asc_nulls_last()
    seed_rows = (
        state.rows.orderBy(hash_order, "vector").limit(config.clusters).collect()
    )
    centroids = [
        np.array([row.vector for row in seed_rows], np.int64).reshape(
            len(seed_rows), config.dimensions
        )
    ]
    # Per-cluster vector sums, with the count as an extra component. Python integers are used to avoid overflow.
    sums = np.zeros((len(seed_rows), config.dimensions + 1), object)
    rescan_counts = []

    for step in range(config.iterations + 1 if seed_rows else 0):
        history_broadcast = spark.sparkContext.broadcast(
            CentroidHistory(np.stack(centroids), config.bound_groups)
        )
        with lean_execution(spark):
            prev_state, state = state, ScratchTable(
                _assign_clusters(state.rows, history_broadcast)
            )
        prev_state.remove()
        history_broadcast.destroy()
        rescan_counts.append(state.rows.filter(f"lower_at = {step}").count())
        if step == config.iterations:
            break
        for cluster, component, delta in _cluster_sum_deltas(
            state.rows, sums.shape
        ).collect():
            sums[cluster, component] += int(delta)
        sizes = sums[:, -1:]
        new_centroids = np.where(
            sizes > 0, sums[:, :-1] // np.maximum(sizes, 1), centroids[-1]
        ).astype(np.int64)
        if np.array_equal(new_centroids, centroids[-1]):
            break
        centroids.append(new_centroids)

    assignments = written(_compute_centroid_distances(state.rows, centroids[-1]))
    state.remove()
    return ClusteringResult(assignments, centroids[-1], rescan_counts)


class DistanceBounds(NamedTuple):
    """Per-vector cluster assignment and distance bounds.

    ``upper`` is the distance to the assigned centroid as of step ``upper_at``. ``lower`` is the minimum distance
    to each group of other centroids as of step ``lower_at``.
    """

    cluster: np.ndarray
    upper: np.ndarray
    upper_at: np.ndarray
    lower: np.ndarray
    lower_at: np.ndarray


class CentroidHistory:
    """The latest centroids and their net displacement since each earlier step."""

    def __init__(self, steps: np.ndarray, num_groups: int):
        self.step = len(steps) - 1
        self.centroids = steps[-1]
        self._group_starts = np.unique(
            np.arange(num_groups) * len(self.centroids) // num_groups
        )
        self._displacement = np.linalg.norm(
            (steps - steps[-1]).astype(np.float64), axis=2
        )
        self._group_displacement = np.maximum.reduceat(
            self._displacement, self._group_starts, axis=1
        )

    def scan(self, vectors: np.ndarray) -> DistanceBounds:
        """Compute assignments and bounds by comparing the vectors with every centroid."""
        vectors, centroids = _cast_to_exact_dtype(vectors, self.centroids)
        sq_distances = (
            (vectors**2).sum(axis=1)[:, None]
            - 2 * vectors @ centroids.T
            + (centroids**2).sum(axis=1)
        )
        cluster = sq_distances.argmin(axis=1)
        distances = np.sqrt(sq_distances.astype(np.float64))
        assigned_idx = (np.arange(len(vectors)), cluster)
        computed_at = np.full(len(vectors), self.step)
        upper, distances[assigned_idx] = distances[assigned_idx], np.inf
        return DistanceBounds(
            cluster,
            upper,
            computed_at,
            np.minimum.reduceat(distances, self._group_starts, axis=1),
            computed_at.copy(),
        )

    def update(
        self, vectors: np.ndarray, stored_bounds: DistanceBounds
    ) -> DistanceBounds:
        """Reassign vectors to their nearest centroids. Bounds that still prove an assignment are left unchanged."""
        bounds = DistanceBounds(*map(np.array, stored_bounds))
        recheck_idx = np.flatnonzero(~self._proves(bounds))
        sq_distances = _squared_distances(
            vectors[recheck_idx], self.centroids[bounds.cluster[recheck_idx]]
        )
        bounds.upper[recheck_idx], bounds.upper_at[recheck_idx] = (
            np.sqrt(sq_distances.astype(np.float64)),
            self.step,
        )
        rescan_idx = recheck_idx[
            ~self._proves(DistanceBounds(*(column[recheck_idx] for column in bounds)))
        ]
        for column, new_values in zip(
            bounds, self.scan(vectors[rescan_idx]), strict=True
        ):
            column[rescan_idx] = new_values
        return bounds

    def _proves(self, bounds: DistanceBounds) -> np.ndarray:
        upper = bounds.upper + self._displacement[bounds.upper_at, bounds.cluster]
        return (
            (upper[:, None] + self._group_displacement[bounds.lower_at])
            * _ROUNDING_MARGIN
            < bounds.lower
        ).all(axis=1)


def _cast_to_exact_dtype(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast two integer matrices to the fastest dtype that represents squared distances between their rows exactly."""
    max_sq_distance = (
        left.shape[1]
        * (int(np.abs(left).max(initial=0)) + int(np.abs(right).max(initial=0))) ** 2
    )
    dtype = (
        np.float64
        if max_sq_distance < 2**53
        else np.int64 if max_sq_distance < 2**63 else object
    )
    return left.astype(dtype), right.astype(dtype)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (np.subtract(*_cast_to_exact_dtype(left, right)) ** 2).sum(axis=1)


def _quantize_vectors(embeddings: DataFrame, config: KMeansConfig) -> DataFrame:
    is_finite = "x IS NOT NULL AND abs(double(x)) < double('inf')"
    valid_df = embeddings.filter(
        f"size(embedding) = {config.dimensions} AND forall(embedding, x -> {is_finite})"
    )
    scaled = f"{config.scale} * double(x)"
    quantized = f"IF(abs({scaled}) <= {_MAX_COMPONENT}, floor({scaled}), raise_error('a component is too large'))"
    return valid_df.selectExpr(
        "bigint(vec_id) AS vec_id", f"transform(embedding, x -> {quantized}) AS vector"
    )


def _to_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return RaggedArray(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_arrow()


def _assign_clusters(state_df: DataFrame, history_broadcast: Broadcast) -> DataFrame:
    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        history = history_broadcast.value
        chunk_size = max(_MAX_DISTANCES_PER_BATCH // len(history.centroids), 1)
        for chunk in (
            batch[i : i + chunk_size]
            for batch in batches
            for i in range(0, len(batch), chunk_size)
        ):
            if history.step == 0:
                prev_cluster = np.full(len(chunk), _NO_CLUSTER)
                bounds = history.scan(_to_matrix(chunk["vector"]))
            else:
                stored_bounds = DistanceBounds(
                    *(
                        _to_matrix(chunk[n]) if n == "lower" else chunk[n].to_numpy()
                        for n in DistanceBounds._fields
                    )
                )
                prev_cluster = stored_bounds.cluster
                bounds = history.update(_to_matrix(chunk["vector"]), stored_bounds)
            yield chunk["vec_id"], chunk["vector"], prev_cluster, *bounds._replace(
                lower=_to_list_array(bounds.lower)
            )

    return map_batches(state_df, assign_partition, _STATE_SCHEMA)


def _cluster_sum_deltas(state_df: DataFrame, shape: tuple[int, int]) -> DataFrame:
    """Compute the change in each component of each cluster's sum from the vectors reassigned in the last step."""

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        deltas = np.zeros(shape, np.int64)
        for batch in batches:
            vectors_with_count = np.pad(
                _to_matrix(batch["vector"]), ((0, 0), (0, 1)), constant_values=1
            )
            prev_cluster = batch["left_cluster"].to_numpy()
            np.add.at(deltas, batch["cluster"].to_numpy(), vectors_with_count)
            np.subtract.at(
                deltas,
                prev_cluster[prev_cluster != _NO_CLUSTER],
                vectors_with_count[prev_cluster != _NO_CLUSTER],
            )
        changed_clusters = np.flatnonzero(deltas.any(axis=1))
        yield changed_clusters, _to_list_array(deltas[changed_clusters])

    reassigned_df = state_df.filter("cluster != left_cluster").select(
        "vector", "cluster", "left_cluster"
    )
    partial_sums_df = map_batches(
        reassigned_df, aggregate_partition, "cluster INT, changes ARRAY<BIGINT>"
    )
    components_df = partial_sums_df.selectExpr(
        "cluster", "posexplode(changes) AS (component, change)"
    )
    return components_df.groupBy("cluster", "component").agg(
        expr("sum(CAST(change AS DECIMAL(20)))")
    )


def _compute_centroid_distances(
    state_df: DataFrame, centroids: np.ndarray
) -> DataFrame:
    def compute_distances(batch: pa.RecordBatch) -> Columns:
        sq_distances = _squared_distances(
            _to_matrix(batch["vector"]), centroids[batch["cluster"].to_numpy()]
        )
        return batch["vec_id"], batch["cluster"], sq_distances.astype(np.int64)

    return map_batches(
        state_df,
        lambda batches: map(compute_distances, batches),
        "vec_id BIGINT, cluster INT, distance BIGINT",
    )
