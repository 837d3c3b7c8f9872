from __future__ import annotations

import re
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import TextGenerator, documents, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows
from tidemark.llm import queries
from tidemark.llm.divergence import (
    AuditConfig,
    ProbabilityLevels,
    SourceProfiles,
    audit_sources,
    terms_of,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def extract_terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE),
    )


def brute_force_audit(rows, config: AuditConfig) -> list[tuple]:
    counts_by_lang = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    result = []
    for _, text, lang, source in rows:
        counts_by_lang[lang or ""][source or ""].update(extract_terms(text))
        doc_freqs[lang or ""].update(set(extract_terms(text)))

    def compute_probabilities(counts, vocabulary):
        total = sum(counts[term] + config.smoothing for term in vocabulary)
        return {
            term: 1 + config.scale * (counts[term] + config.smoothing) // total
            for term in vocabulary
        }

    for lang, counts_by_source in counts_by_lang.items():
        vocabulary = [
            term
            for term, count in doc_freqs[lang].items()
            if count >= config.min_documents
        ]
        q = compute_probabilities(sum(counts_by_source.values(), Counter()), vocabulary)
        p = {
            source: compute_probabilities(counts, vocabulary)
            for source, counts in counts_by_source.items()
        }
        for source, probs in p.items():
            distances = {
                other: sum(abs(probs[t] - p[other][t]) for t in vocabulary)
                for other in counts_by_source
                if other != source
            }
            term_scores = {
                t: probs[t] - q[t]
                for t in vocabulary
                if counts_by_source[source][t] and probs[t] > q[t]
            }
            for row_type, values, limit in (
                ("pair", distances, None),
                ("term", term_scores, config.top_terms),
            ):
                ranked = sorted(
                    values.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )[:limit]
                result += [
                    (lang, source, row_type, *entry, rank)
                    for rank, entry in enumerate(ranked, 1)
                ]
    return collect_rows(result)


@settings(deadline=None, database=None)
@given(st.lists(st.text("aZ@[`{ 9\0\x7f\x80Éß—😀", max_size=12), max_size=6))
def test_terms_split_on_ascii_non_letters_and_text_boundaries(texts):
    terms, text_indices = terms_of(pa.array(texts, pa.string()))
    expected = [
        (term, index)
        for index, text in enumerate(texts)
        for term in extract_terms(text)
    ]
    assert list(zip(terms.to_pylist(), text_indices.tolist(), strict=True)) == expected


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 70)), max_size=200))
def test_bitmap_distance_matches_l1_distance_over_all_terms(counts):
    def build_levels(side: int) -> ProbabilityLevels:
        bitmaps = Counter()
        for term, pair in enumerate(counts):
            if pair[side]:
                bitmaps[term // 64, pair[side]] |= 1 << term % 64
        word_indices, level_counts = np.array(list(bitmaps), np.int64).reshape(-1, 2).T
        return ProbabilityLevels.completed(
            word_indices,
            np.array(list(bitmaps.values()), np.uint64),
            7 * level_counts + side,
            len(counts),
            side,
        )

    assert build_levels(0).distance(build_levels(1)) == sum(
        abs(7 * left - 7 * right - 1) for left, right in counts
    )


def test_matches_hand_computed_example(spark):
    rows = [(1, "a a b", "xx", "s"), (2, "B c", "xx", "t"), (3, "A", "xx", "t")]
    # Only a and b occur in two documents. Their scaled probabilities are 61 and 41 in s, 51 and 51 in t, 58 and 43 overall.
    config = AuditConfig(min_documents=2, smoothing=1, scale=100)
    assert collect_rows(audit_sources(documents(spark, rows), config)) == [
        ("xx", "s", "pair", "t", 20, 1),
        ("xx", "s", "term", "a", 3, 1),
        ("xx", "t", "pair", "s", 20, 1),
        ("xx", "t", "term", "b", 8, 1),
    ]
    bitmaps_df = SourceProfiles(documents(spark, rows), config).level_bitmaps()
    assert collect_rows(bitmaps_df, "source", "inline(levels)") == [
        ("s", 0, 1, 0b01),
        ("s", 0, 2, 0b10),
        ("t", 0, 1, 0b11),
    ]


@pytest.mark.parametrize("layout", [{}, {"block_terms": 70, "band_sources": 3}])
def test_edge_case_rows_match_brute_force_for_any_block_layout(spark, layout):
    text_gen = TextGenerator(1, vocabulary=900)
    rows = [
        (
            n,
            text_gen.text(60),
            "aa" if n % 4 else "bb",
            f"s{n % 11}" if n % 3 else "hot",
        )
        for n in range(200)
    ]
    rows += [
        (None, None, "aa", "no text"),
        (7, "", "aa", "empty"),
        (7, "1 2 3", "aa", "😀"),
        (7, "?", "aa", "￮"),
    ]
    rows += [(8, text_gen.text(90), None, None)] * 3 + [
        (9, text_gen.text(90).upper(), "", ""),
        (9, "Öl", None, "x"),
    ]
    rows += [
        (10, "rare", "no terms", "p"),
        (11, "words", "no terms", "q"),
        (12, "one one", "alone", "p"),
    ]
    rows.append((13, text_gen.text(200_000), "bb", "long"))
    config = AuditConfig(min_documents=3, top_terms=7, **layout)
    actual = collect_rows(
        audit_sources(with_conflicting_columns(documents(spark, rows)), config)
    )
    assert actual == brute_force_audit(rows, config)
    assert ("no terms", "p", "pair", "q", 0, 1) in actual


def test_probabilities_stay_exact_when_intermediate_values_exceed_long_range(spark):
    counts = [0, 9_223_372_030, 9_223_372_032, 7 * 10**14 + 1]
    counts_df = spark.createDataFrame(
        [(count, 10**15 + 3, 11) for count in counts],
        "n LONG, total LONG, n_terms LONG",
    )
    expected = [(count, 1 + 10**9 * (count + 5) // (10**15 + 58)) for count in counts]
    assert (
        collect_rows(counts_df, "n", AuditConfig().probability("n", "total"))
        == expected
    )


def test_empty_table(spark):
    assert audit_sources(documents(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force_and_reference_sql(
    spark, data_dir, corpus_tables
):
    actual = collect_rows(queries.source_divergence(spark, data_dir))
    rows = corpus_tables.sql(
        "SELECT doc_id, text, lang, source FROM documents"
    ).fetchall()
    assert actual == brute_force_audit(rows, AuditConfig())
    assert_same_rows(
        actual, corpus_tables.sql(queries.SOURCE_DIVERGENCE_SQL).fetchall()
    )
