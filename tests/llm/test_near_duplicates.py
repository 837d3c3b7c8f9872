from __future__ import annotations

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    TextGenerator,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_rows
from tidemark.llm import near_duplicates, queries
from tidemark.llm.arrays import RaggedArray, lengths_to_offsets
from tidemark.llm.bagminhash import WeightedSets, minhash_signatures
from tidemark.llm.bitmap_filter import parity_bitmaps, find_candidate_pairs
from tidemark.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)


def brute_force_duplicates(rows) -> list[tuple[int, int, int, bool]]:
    """Compare all pairs of texts that share a shingle and cluster those with weighted Jaccard similarity of at least 0.8."""
    inverted_index = defaultdict(list)
    sizes = {}
    overlaps = Counter()
    for doc_id, text in rows:
        words = split_words((text or "").lower())
        shingle_counts = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
        sizes[doc_id] = shingle_counts.total()
        for shingle, count in shingle_counts.items():
            inverted_index[shingle].append((doc_id, count))
    for postings in inverted_index.values():
        for (left, left_count), (right, right_count) in itertools.combinations(
            postings, 2
        ):
            overlaps[left, right] += min(left_count, right_count)
    clusters = {doc_id: {doc_id} for doc_id in sizes}
    for (left, right), overlap in overlaps.items():
        if (
            5 * overlap >= 4 * (sizes[left] + sizes[right] - overlap)
            and clusters[left] is not clusters[right]
        ):
            clusters |= dict.fromkeys(
                merged := clusters[left] | clusters[right], merged
            )
    return sorted(
        (doc_id, min(members), len(members), doc_id == min(members))
        for doc_id, members in clusters.items()
    )


def make_bags(*rows: dict[int, int]) -> WeightedSets:
    elements = np.array([element for row in rows for element in row], np.uint64)
    weights = np.array([weight for row in rows for weight in row.values()])
    return WeightedSets(
        RaggedArray(elements, lengths_to_offsets([len(row) for row in rows])), weights
    )


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ({1: 1}, {1: 3}),
        ({1: 5, 2: 1}, {1: 7, 3: 2}),
        ({1: 1_000_000, 2: 300_000}, {1: 600_001, 2: 400_000}),
        (dict.fromkeys(range(900), 1), {n: 1 + n % 3 for n in range(100, 1000)}),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(one, other):
    jaccard = (Counter(one) & Counter(other)).total() / (
        Counter(one) | Counter(other)
    ).total()
    paired_bags = [
        {key + 10_000 * n: weight for key, weight in bag.items()}
        for n in range(200)
        for bag in (one, other)
    ]
    signatures = minhash_signatures(make_bags(*paired_bags), 160)
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert abs(match_rates.mean() - jaccard) < 0.01
    assert match_rates.var() == pytest.approx(jaccard * (1 - jaccard) / 160, rel=0.35)


def test_signature_is_independent_of_other_bags_in_batch():
    bag = {7: 2, 8: 1, 9: 40}
    large_bag = dict.fromkeys(range(5000), 1)
    assert (
        minhash_signatures(make_bags(bag), 64)[0]
        == minhash_signatures(make_bags(large_bag, bag, {1: 1}), 64)[1]
    ).all()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 5), st.lists(st.integers(1, 70), min_size=1, max_size=3)
        ),
        min_size=1,
    ),
    st.sampled_from([1, 5, 8, 10]),
)
def test_bitmap_filter_has_no_false_negatives(rows, threshold_tenths):
    cluster_ids = np.array([row[0] for row in rows])
    counts = [Counter(dict(enumerate(row[1]))) for row in rows]
    bags = make_bags(*counts)
    candidates = find_candidate_pairs(
        parity_bitmaps(bags), bags.sizes, cluster_ids, threshold_tenths / 10
    )
    candidate_pairs = [
        tuple(sorted((left, right)))
        for left, neighbors in candidates
        for right in neighbors
    ]
    cross_cluster_pairs = {
        pair
        for pair in itertools.combinations(range(len(rows)), 2)
        if cluster_ids[pair[0]] != cluster_ids[pair[1]]
    }
    union_sizes = {
        (left, right): (counts[left] | counts[right]).total()
        for left, right in cross_cluster_pairs
    }
    similar_pairs = {
        (a, b)
        for (a, b), union_size in union_sizes.items()
        if 10 * (counts[a] & counts[b]).total() >= threshold_tenths * union_size
    }
    assert similar_pairs <= set(candidate_pairs) <= cross_cluster_pairs and len(
        candidate_pairs
    ) == len(set(candidate_pairs))


def test_templated_pages_are_reshuffled_only_for_likely_matches(spark, monkeypatch):
    text_gen = TextGenerator(4)
    original_merges = near_duplicates._merges
    shuffled_counts = []
    template = text_gen.text(150)
    pages = [text_gen.edited(template, 3) for _ in range(300)]

    def spy_merges(candidates_df, config):
        shuffled_counts.append(candidates_df.count())
        return original_merges(candidates_df, config)

    monkeypatch.setattr(near_duplicates, "_merges", spy_merges)
    # This produces more than 40 blocks, and every pair of blocks shares a bucket.
    clusters_df = cluster_near_duplicates(
        documents(spark, pages), SimilarityConfig(block_load=2000)
    )
    assert collect_rows(clusters_df) == brute_force_duplicates(enumerate(pages))
    assert 0 < shuffled_counts[1] < 5 * len(pages)


@pytest.mark.parametrize("block_load", [250_000, 1500, 300])
def test_skewed_buckets_do_not_lose_matches(spark, block_load):
    text_gen = TextGenerator(1)
    base = text_gen.text(150)
    duplicate = text_gen.text(60)
    boilerplate = text_gen.text(80)
    chain = [text_gen.text(200)]
    for _ in range(25):
        chain.append(text_gen.edited(chain[-1], 3))
    outliers = [text_gen.edited(base, 7) for _ in range(15)]
    texts = [
        base,
        *(text_gen.edited(base, text_gen.randint(1, 6)) for _ in range(80)),
        *[duplicate] * 60,
        *chain,
        *outliers,
    ]
    texts += [text_gen.edited(text, 3) for text in outliers] + [
        text_gen.text(100) for _ in range(30)
    ]
    texts += [
        f"{boilerplate} {text_gen.text(text_gen.randint(3, 40))}" for _ in range(60)
    ]
    text_gen.shuffle(texts)
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), SimilarityConfig(block_load=block_load)
    )
    assert collect_rows(clusters_df) == brute_force_duplicates(enumerate(texts))


def test_threshold_is_inclusive_and_similarity_is_weighted_by_shingle_count(spark):
    words = [f"w{n}" for n in range(55)]
    phrase = "a b c d e f "
    texts = [
        " ".join(words[:44]),
        " ".join(words[:54]),
        " ".join(words[::-1][:44]),
        " ".join(words[::-1]),
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, [*texts, phrase * 10, phrase * 20, phrase * 22])
    )
    assert [row[1] for row in collect_rows(clusters_df)] == [0, 0, 2, 3, 4, 5, 5]


def test_handles_edge_case_rows(spark):
    text_gen = TextGenerator(2)
    long_text = text_gen.text(150_000)
    duplicate = text_gen.text(30)
    rows = [
        (1, None),
        (2, ""),
        (3, "Two words"),
        (4, "two\n words"),
        (5, "two"),
        (6, duplicate),
        (6, duplicate),
        (None, duplicate),
    ]
    rows += [
        (None, duplicate),
        (-7, long_text),
        (8, text_gen.edited(long_text, 50)),
        (9, f"{long_text[:500_000]} {text_gen.text(70_000)}"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_rows(deduplicated_df, "doc_id", "row") == [
        (doc_id, "row") for doc_id in (-7, 1, 3, 5, 6, 9)
    ]


def test_rows_are_clustered_by_text_regardless_of_id(spark):
    a, b, c, d, e = map(TextGenerator(3).text, [30] * 5)
    docs = documents(
        spark, [(1, a), (2, a), (2, b), (3, c), (3, d), (3, d), (None, e), (None, e)]
    )
    assert collect_rows(drop_near_duplicates(docs), "doc_id", "text") == collect_rows(
        [(1, a), (2, b), (3, c), (3, d), (None, e)]
    )
    canonical_rows = [
        (None, None, 2, True),
        (1, 1, 2, True),
        (2, 2, 1, True),
        (3, 3, 1, True),
        (3, 3, 2, True),
    ]
    duplicate_rows = [(None, None, 2, False), (2, 1, 2, False), (3, 3, 2, False)]
    assert collect_rows(cluster_near_duplicates(docs)) == collect_rows(
        canonical_rows + duplicate_rows
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force(spark, data_dir, corpus_tables):
    expected = brute_force_duplicates(
        corpus_tables.sql("SELECT doc_id, text FROM documents").fetchall()
    )
    assert collect_rows(queries.near_duplicates(spark, data_dir)) == expected
