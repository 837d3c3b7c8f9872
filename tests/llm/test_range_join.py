from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.corpus import embeddings, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows
from tidemark.llm import queries, range_join
from tidemark.llm.range_join import Pivots, RangeJoinConfig, find_near_duplicate_vectors


def brute_force_range_join(rows, threshold: float = 0.9) -> list[tuple]:
    valid_indices = [
        n
        for n, (_, v) in enumerate(rows)
        if v and None not in v and all(map(math.isfinite, v)) and any(v)
    ]
    neighbours = {n: set() for n in range(len(rows))}
    for dimensions in {len(rows[n][1]) for n in valid_indices}:
        indices = [n for n in valid_indices if len(rows[n][1]) == dimensions]
        matrix = np.array([rows[n][1] for n in indices], np.float32).astype(np.float64)
        squared_norms = (matrix**2).sum(axis=1)
        for i, j in np.argwhere(
            matrix @ matrix.T / np.sqrt(np.outer(squared_norms, squared_norms))
            >= threshold
        ):
            neighbours[indices[i]] |= {indices[j]} - {indices[i]}
    result, components = [], {}
    for n, (vec_id, _) in enumerate(rows):
        if n not in components:
            visited = frontier = {n}
            while frontier := set().union(*map(neighbours.get, frontier)) - visited:
                visited = visited | frontier
            component_id = min(
                (rows[m][0] for m in visited if rows[m][0] is not None), default=None
            )
            components |= dict.fromkeys(visited, component_id)
        result.append(
            (
                vec_id,
                len(neighbours[n]),
                components[n],
                vec_id is not None and vec_id == components[n],
            )
        )
    return collect_rows(result)


def make_clustered_vectors(seed: int, dimensions: int, cluster_specs) -> np.ndarray:
    rng = np.random.default_rng(seed)
    shapes = [((size, dimensions), noise) for size, noise in cluster_specs]
    return np.vstack(
        [
            rng.normal(size=dimensions) + noise * rng.normal(size=shape)
            for shape, noise in shapes
        ]
    )


@pytest.mark.parametrize("dimensions", [2, 3, 8])
@pytest.mark.parametrize("radius", [0.05, 0.45, 1.2])
def test_pairs_within_radius_share_exactly_one_cell(dimensions, radius):
    points = make_clustered_vectors(
        dimensions, dimensions, [(500, 50), (100, 0.02), (200, 0.3)]
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    pivots = Pivots(points[::7], 20, radius)
    cells, replicas = pivots.place(points)
    is_close = np.linalg.norm(points[:, None] - points, axis=2) <= radius
    same_cell = cells[:, None] == cells
    replicated = replicas[:, cells].astype(int)
    assert ((same_cell + replicated + replicated.T)[is_close] == 1).all()
    assert is_close[same_cell & (cells >= len(pivots.points))].all()


@pytest.mark.parametrize(
    "join",
    [
        RangeJoinConfig(),
        RangeJoinConfig(block_bytes=600, max_pivots=3),
        RangeJoinConfig(threshold=0.98, block_bytes=1500),
    ],
    ids=["whole cells", "tiled cells", "narrow"],
)
def test_clusters_chains_and_outliers_match_brute_force(spark, join):
    vectors = make_clustered_vectors(
        1, 8, [(700, 50), (150, 0.02), (150, 0.3), (60, 0.1)]
    ).tolist()
    vectors += [[math.cos(step / 6), math.sin(step / 6), 0.0] for step in range(30)] + [
        vectors[3]
    ] * 40
    rows = list(
        zip(
            np.random.default_rng(2).permutation(len(vectors)).tolist(),
            vectors,
            strict=True,
        )
    )
    assert collect_rows(
        find_near_duplicate_vectors(embeddings(spark, rows), join)
    ) == brute_force_range_join(rows, join.threshold)


def test_tile_spanning_multiple_strides_matches_brute_force(spark):
    rows = list(enumerate(make_clustered_vectors(3, 10, [(5000, 50)]).tolist()))
    assert collect_rows(
        find_near_duplicate_vectors(
            embeddings(spark, rows), RangeJoinConfig(max_pivots=2)
        )
    ) == brute_force_range_join(rows)


def test_handles_edge_case_rows_and_cosine_equal_to_threshold(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0] * 4,
        [0.0] * 4,
        [-0.0] * 4,
        [1.0, None, 0, 0],
        [1.0, None, 0, 0],
    ]
    invalid_vectors += [[math.nan, 0, 0, 0], [math.inf, 0, 0, 0], [math.inf, 0, 0, 0]]
    rows = [(100 + n, vector) for n, vector in enumerate(invalid_vectors)]
    rows += [(1, [1.0, 0, 0, 0]), (2, [9.0, 3, 3, 1]), (3, [9.0, -3, -3, -1.000001])]
    rows += [(4, [1.0, 0, 0]), (5, [3e38, 0, 0])]
    rows += [
        (6, [0, 1e-44]),
        (6, [0, 1e-44]),
        (None, [0, 2.0]),
        (6, [5.0, 0]),
        (None, [-1.0]),
        (7, [1.0] * 20_000),
    ]
    actual = collect_rows(
        find_near_duplicate_vectors(with_conflicting_columns(embeddings(spark, rows)))
    )
    assert actual == brute_force_range_join(rows)
    assert {
        (2, 1, 1, False),
        (3, 0, 3, True),
        (None, 2, 6, False),
        (None, 0, None, False),
    } < set(actual)


def test_handles_extreme_doubles_and_dimensions_missing_from_sample(spark):
    rows = [(1, [1e300, 1e299]), (2, [1e-300, 0.0]), (3, [0.0, 1e-320])]
    rows += [(10 + n, vector) for n, vector in enumerate(np.eye(200).tolist())]
    result_df = find_near_duplicate_vectors(
        embeddings(spark, rows, "DOUBLE"), RangeJoinConfig(max_pivots=1)
    )
    assert collect_rows(result_df.filter("vec_id < 10 OR n_links > 0")) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_dense_near_duplicate_clusters_are_linked_without_tiling(spark, monkeypatch):
    tiles, plan_tiles = [], range_join._tiles
    monkeypatch.setattr(
        range_join, "_tiles", lambda *args: tiles.append(plan_tiles(*args)) or tiles[-1]
    )
    rows = list(
        enumerate(make_clustered_vectors(4, 32, [(4000, 0.05), (2000, 0.05)]).tolist())
    )
    result_df = find_near_duplicate_vectors(embeddings(spark, rows))
    assert collect_rows(result_df.groupBy("component_id", "n_links").count()) == [
        (0, 3999, 4000),
        (4000, 1999, 2000),
    ]
    assert tiles[0].count() == 0


@pytest.mark.parametrize("rows", [[], [(1, None), (2, [0.0])]])
def test_handles_table_without_valid_vectors(spark, rows):
    assert collect_rows(
        find_near_duplicate_vectors(embeddings(spark, rows))
    ) == brute_force_range_join(rows)


def test_sample_embeddings_match_brute_force_and_reference_sql(
    spark, data_dir, corpus_tables
):
    actual = collect_rows(queries.embedding_duplicates(spark, data_dir))
    assert actual == brute_force_range_join(
        corpus_tables.sql("SELECT vec_id, embedding FROM embeddings").fetchall()
    )
    assert_same_rows(
        actual, corpus_tables.sql(queries.LINKED_EMBEDDINGS_SQL).fetchall()
    )
