from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import embeddings, with_conflicting_columns
from tests.support import collect_rows
from tidemark.llm import queries
from tidemark.llm.clustering import CentroidHistory, KMeansConfig, cluster_vectors


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_kmeans(rows, config: KMeansConfig) -> tuple[list[tuple], list[list[int]]]:
    """Run Lloyd's algorithm with exact Python integers, computing every distance in every iteration."""
    valid_rows = [
        (vec_id, [math.floor(config.scale * x) for x in vector])
        for vec_id, vector in rows
        if vector
        and len(vector) == config.dimensions
        and None not in vector
        and all(map(math.isfinite, vector))
    ]
    sorted_by_hash = sorted(
        ("z" if vec_id is None else sha256(f"{config.seed}:{vec_id}"), vector)
        for vec_id, vector in valid_rows
    )
    centroids = [vector for _, vector in sorted_by_hash[: config.clusters]]

    def find_nearest_centroid(vector):
        return min(
            (sum((x - y) ** 2 for x, y in zip(vector, c, strict=True)), n)
            for n, c in enumerate(centroids)
        )

    for _ in range(config.iterations):
        assignments = [
            (find_nearest_centroid(vector)[1], vector) for _, vector in valid_rows
        ]
        for cluster in {cluster for cluster, _ in assignments}:
            members = [
                vector
                for assigned_cluster, vector in assignments
                if assigned_cluster == cluster
            ]
            centroids[cluster] = [
                sum(column) // len(members) for column in zip(*members, strict=True)
            ]
    return (
        collect_rows(
            (vec_id, *find_nearest_centroid(vector)[::-1])
            for vec_id, vector in valid_rows
        ),
        centroids,
    )


def assert_matches_reference_kmeans(spark, rows, config: KMeansConfig) -> list[int]:
    result = cluster_vectors(
        with_conflicting_columns(embeddings(spark, rows, "DOUBLE")), config
    )
    assert (
        collect_rows(result.assignments),
        result.centroids.tolist(),
    ) == reference_kmeans(rows, config)
    return result.rescanned


def test_bounds_loosen_by_net_displacement_not_path_length():
    vector = np.array([[0]])
    steps = [[[1], [10 + 4 * (step % 2)]] for step in range(9)]
    bounds = CentroidHistory(np.array(steps[:1]), 2).scan(vector)
    # The second centroid moves 32 in total, far more than the gap of 9, but its net displacement never exceeds 4.
    for step in range(1, len(steps)):
        bounds = CentroidHistory(np.array(steps[: step + 1]), 2).update(vector, bounds)
    assert (bounds.cluster[0], bounds.upper_at[0], bounds.lower_at[0]) == (0, 0, 0)
    bounds = CentroidHistory(np.array([*steps, [[1], [0]]]), 2).update(vector, bounds)
    assert (bounds.cluster[0], bounds.lower_at[0]) == (1, 9)


@pytest.mark.parametrize("groups", [1, 3, 50])
def test_bounds_never_prune_closer_or_tied_centroid(groups):
    rng = np.random.default_rng(groups)
    vectors = rng.integers(-12, 12, (3000, 2))
    steps = rng.integers(-12, 12, (7, 2)) + np.cumsum(
        rng.integers(-1, 2, (25, 7, 2)), axis=0
    )
    bounds = CentroidHistory(steps[:1], groups).scan(vectors)
    for step in range(1, len(steps)):
        bounds = CentroidHistory(steps[: step + 1], groups).update(vectors, bounds)
        assert (
            bounds.cluster
            == ((vectors[:, None] - steps[step]) ** 2).sum(axis=2).argmin(axis=1)
        ).all()
    assert (bounds.lower_at < len(steps) - 1).any()


def test_well_separated_clusters_match_lloyd_with_few_rescans(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6, 5))[rng.integers(6, size=900)] + rng.normal(
        0, 0.15, (900, 5)
    )
    rescan_counts = assert_matches_reference_kmeans(
        spark, list(enumerate(vectors.tolist())), KMeansConfig(dimensions=5, clusters=6)
    )
    assert rescan_counts[0] == 900 and rescan_counts[-1] < 300


def test_handles_edge_case_rows_ties_and_empty_clusters(spark):
    rows = (
        [(n, [float(n % 3), -(n % 2) / 3]) for n in range(20)]
        + [(3, [0.0, -1 / 3])] * 3
        + [(None, [0.5, 0.0])]
    )
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 30_000,
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows += [(50 + n, vector) for n, vector in enumerate(invalid_vectors)]
    assert_matches_reference_kmeans(
        spark, rows, KMeansConfig(dimensions=2, scale=2, clusters=9, iterations=2)
    )


@pytest.mark.parametrize("size", [2**29, 2_900_000_000])
def test_distances_are_exact_beyond_double_precision(spark, size):
    rows = [(n, [float(size - n * n), float(size - 3 * n)]) for n in range(40)]
    assert_matches_reference_kmeans(
        spark, rows, KMeansConfig(dimensions=2, scale=1, clusters=3, iterations=1)
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(None, [1.0]), (1, [2.0])]])
def test_handles_fewer_vectors_than_clusters(spark, rows):
    assert_matches_reference_kmeans(spark, rows, KMeansConfig(dimensions=1))


def test_rejects_component_whose_square_overflows(spark):
    with pytest.raises(Exception, match="too large"):
        cluster_vectors(embeddings(spark, [(1, [1e30])]), KMeansConfig(dimensions=1))


def test_sample_embeddings_match_lloyd(spark, data_dir, corpus_tables):
    assignments, centroids = reference_kmeans(
        corpus_tables.sql("SELECT vec_id, embedding FROM embeddings").fetchall(),
        KMeansConfig(),
    )
    inertias = Counter()
    for _, cluster, distance in assignments:
        inertias[cluster] += distance
    assert collect_rows(queries.embedding_clusters(spark, data_dir)) == [
        (
            *row,
            inertias[row[1]],
            inertias.total(),
            sha256(",".join(map(str, centroids[row[1]]))),
        )
        for row in assignments
    ]
