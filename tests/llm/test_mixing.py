from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import documents, with_conflicting_columns, split_words
from tests.support import make_df, collect_rows
from tidemark.llm import queries
from tidemark.llm.mixing import (
    MixtureConfig,
    mix_sources,
    plan_mix,
    compute_source_targets,
    pivotal_sample,
)
from tidemark.operators.timeline import HOT_KEY_ROWS_SETTING


def expected_targets(sizes: dict, weights: dict, max_epochs: int = 3) -> dict:
    """Allocate the total size by weight, redistributing the excess until no source exceeds ``max_epochs`` times its size."""
    capped = {}
    while True:
        remaining, uncapped = sum(sizes.values()) - sum(capped.values()), [
            source for source in sizes if source not in capped
        ]
        allocations = {
            source: remaining
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        if not (
            newly_capped := {
                s: max_epochs * sizes[s]
                for s in uncapped
                if allocations[s] > max_epochs * sizes[s]
            }
        ):
            return allocations | capped
        capped |= newly_capped


def assert_meets_targets(plan_df, rows, weights: dict) -> None:
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for (doc_id, text, source), plan_row in zip(
        sorted(rows), sorted(plan_df.collect()), strict=True
    ):
        assert (plan_row.doc_id, plan_row.size) == (doc_id, len(split_words(text)))
        sizes[source] += plan_row.size
        rows_by_source[source].append(plan_row)
    for source, target in expected_targets(sizes, weights).items():
        source_rows = rows_by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert all(
            abs(row.copies - target / max(sizes[source], 1)) < 1 for row in source_rows
        )


def test_pivotal_sample_preserves_total_and_inclusion_probabilities():
    rng = random.Random(1)
    sizes = [1, 9, 4, 0, 4, 30, 2]
    probabilities = [0.3, 0.5, 0.9, 0.25, 0.0, 0.1, 0.7]
    trials = np.array(
        [
            pivotal_sample([0] * 7, sizes, probabilities, [rng.random() for _ in sizes])
            for _ in range(20_000)
        ]
    )
    assert np.allclose(trials @ sizes, np.dot(probabilities, sizes))
    assert (((trials > 0) & (trials < 1)).sum(axis=1) <= 1).all()
    assert np.allclose(trials.mean(axis=0), probabilities, atol=0.015)


def test_redistributes_excess_from_capped_sources(spark):
    sizes = {"a": 10, "b": 130, "c": 800, "d": 60, None: 0}
    sources_df = make_df(spark, "source STRING, source_size BIGINT", sizes.items())
    targets_df = compute_source_targets(
        sources_df,
        MixtureConfig({"a": 1, "b": 1, "c": 1, "d": 0, None: 5, "absent": 9}),
    )
    assert collect_rows(targets_df, "source", "target") == [
        (None, 0),
        ("a", 30),
        ("b", 390),
        ("c", 580),
        ("d", 0),
    ]


def test_deep_sampling_tree_meets_targets_regardless_of_partitioning(spark):
    rng = random.Random(2)
    weights = {"hot": 1, "mid": 2, "rare": 3, "blank": 1, None: 1}
    sources = ["hot"] * 600 + ["mid"] * 200 + ["rare"] * 5 + [None] * 100
    rows = [
        (n, "w " * rng.randint(0, 30), source) for n, source in enumerate(sources)
    ] + [(-1, None, "blank")]
    doc_rows = [(n, text, None, source) for n, text, source in rows]
    config = MixtureConfig(weights, fan_in=9)
    plan_df = plan_mix(documents(spark, doc_rows), config)
    assert_meets_targets(plan_df, rows, weights)
    assert collect_rows(
        plan_mix(documents(spark, doc_rows[::-1], 7), config)
    ) == collect_rows(plan_df)


def test_edge_case_rows_are_upsampled_unchanged(spark):
    rows = [
        (None, "a b", "x", "up"),
        (1, "c", None, "up"),
        (1, "c", None, "up"),
        (2, None, None, "up"),
    ]
    rows += [(3, "w " * 300_000, None, None), (4, "gone", None, "unweighted")]
    docs = with_conflicting_columns(documents(spark, rows))
    mixed_df = mix_sources(docs, MixtureConfig({"up": 1, None: 1}))
    assert mixed_df.columns == docs.columns
    assert collect_rows(mixed_df, *docs.columns[:4], "copies") == collect_rows(
        (*row, "copies") for row in rows[:4] * 3 + rows[4:5]
    )


def test_duplicate_rows_are_sampled_to_within_one_row_of_target(
    spark, session_settings
):
    session_settings({HOT_KEY_ROWS_SETTING: "100"})
    rows = [(7, "w " * 10, None, "same")] * 1000 + [
        (n, "w " * 10, None, "other") for n in range(10, 410)
    ]
    docs = documents(spark, rows)
    config = MixtureConfig({"same": 1, "other": 2})
    assert_meets_targets(
        plan_mix(docs, config),
        [(n, text, source) for n, text, _, source in rows],
        config.weights,
    )
    assert collect_rows(mix_sources(docs, config).groupBy("source").count()) == [
        ("other", 933),
        ("same", 467),
    ]


def test_empty_table(spark):
    assert plan_mix(documents(spark, []), MixtureConfig({"a": 1})).count() == 0


def test_sample_corpus_meets_targets_with_round_robin_weights(
    spark, data_dir, corpus_tables
):
    rows = corpus_tables.sql("SELECT doc_id, text, source FROM documents").fetchall()
    sources = sorted(
        {row[2] for row in rows}, key=lambda source: (source is None, source)
    )
    assert_meets_targets(
        queries.source_mix(spark, data_dir),
        rows,
        {s: n % 3 + 1 for n, s in enumerate(sources)},
    )
