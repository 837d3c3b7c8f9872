"""Tests for benchmark decontamination. The benchmark items and their paraphrases are synthetic."""

from __future__ import annotations

import re
import string

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import TextGenerator, documents, with_conflicting_columns
from tests.support import make_df, collect_rows
from tidemark.llm import queries
from tidemark.llm.decontamination import (
    LeakRules,
    lcs_length,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    has_common_ngram,
)
from tidemark.llm.latent_space import (
    NUM_COLUMNS,
    NUM_TERMS,
    Passages,
    SparseSignMatrix,
    TfIdf,
    fit_latent_space,
)

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"


def reference_lcs_lengths(item, windows) -> np.ndarray:
    """Return the LCS length of ``item`` and each row of ``windows``, using the standard dynamic programming algorithm."""
    dp_row = np.zeros((len(windows), windows.shape[1] + 1), int)
    for word in item:
        dp_row[:, 1:] = np.maximum.accumulate(
            np.maximum(dp_row[:, 1:], dp_row[:, :-1] + (windows == word)), axis=1
        )
    return dp_row[:, -1]


def max_lcs_share(item: str, text: str) -> float:
    item, words = [hash(word) for word in item.split()], np.array(
        [hash(word) for word in text.split()]
    )
    windows = np.lib.stride_tricks.sliding_window_view(
        words, min(len(item) * 3 // 2, len(words))
    )
    return reference_lcs_lengths(item, windows).max() / len(item)


def word_ngrams(words, length: int) -> set[tuple]:
    return {
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    }


def brute_force_leaks(texts, items) -> dict[tuple[int, int], float]:
    """Return the LCS share of each leaked (doc_id, item_id) pair by scanning every sliding window of every text."""
    token_ids, leaks = {}, {}
    word_pattern = re.compile(
        f"[^{re.escape(string.whitespace + string.punctuation)}\x80-\xbf\u2000-\u203f]+"
    )

    def encode(text: str | None) -> list[int]:
        return [
            token_ids.setdefault(token, len(token_ids) + 1)
            for token in word_pattern.findall((text or "").lower())
        ]

    items = [(item_id, encode(text)) for item_id, text in items]
    for doc_id, text in texts:
        words = encode(text)
        answer_ngrams = word_ngrams(words, 4)
        quote_ngrams = word_ngrams(words, 24)
        word_array = np.array(words, int)
        for item_id, item in items:
            window_size = len(item) * 3 // 2
            padded = np.pad(word_array, (0, window_size))
            # Skip windows that contain too few of the item's words to satisfy any rule.
            is_candidate = np.convolve(
                np.isin(padded, item), np.ones(window_size, int), "valid"
            ) >= min(len(item) / 2, 24)
            if is_candidate.any():
                windows = np.lib.stride_tricks.sliding_window_view(padded, window_size)[
                    is_candidate
                ]
                share = reference_lcs_lengths(item, windows).max() / len(item)
                if (
                    share >= (0.5 if tuple(item[-4:]) in answer_ngrams else 0.7)
                    or word_ngrams(item, 24) & quote_ngrams
                ):
                    leaks[doc_id, item_id] = share
    return leaks


def paraphrase(text_gen: TextGenerator, item: str, edit_rate: float) -> str:
    """Apply a random substitution, deletion or insertion to each word with probability ``edit_rate``."""
    words = []
    for word in item.split():
        replacement = text_gen.choice(
            [text_gen.words(1), [], [word, *text_gen.words(1)]]
        )
        words += replacement if text_gen.random() < edit_rate else [word]
    return " ".join(words)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), max_size=70),
    st.lists(st.integers(0, 4), min_size=1, max_size=70),
)
def test_bit_parallel_lcs_matches_dynamic_programming(item, words):
    position_masks = {
        word: sum(1 << i for i, other in enumerate(item) if other == word)
        for word in item
    }
    assert (
        lcs_length(position_masks, len(item), words)
        == reference_lcs_lengths(item, np.array([words]))[0]
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 1), max_size=70),
    st.lists(st.integers(0, 2), max_size=70),
    st.integers(1, 7),
)
def test_has_common_ngram_matches_set_intersection(item, words, length):
    position_masks = {
        word: sum(1 << i for i, other in enumerate(item) if other == word)
        for word in item
    }
    assert has_common_ngram(position_masks, words, length) == bool(
        word_ngrams(item, length) & word_ngrams(words, length)
    )


def test_sparse_sign_matrix_product_matches_dense_product():
    text_gen = TextGenerator(1)
    sign_matrix = SparseSignMatrix(width=20, seed=0)
    passages = Passages(
        pa.array([text_gen.text(num_words) for num_words in (0, 5, 32, 100)])
    )
    tfidf = TfIdf(passages, np.linspace(0, 9, NUM_TERMS, dtype=np.float32))
    assert np.allclose(
        tfidf.times_sparse(sign_matrix), tfidf.times(sign_matrix.dense()), atol=1e-5
    )


def test_distributed_svd_finds_leading_singular_vectors(spark):
    topics = [
        TextGenerator(seed, f"a{seed} b{seed} c{seed} d{seed}", 12 + 6 * seed)
        for seed in range(5)
    ]
    texts = [topic.text(64) for topic in topics for _ in range(12)]
    space = fit_latent_space(
        documents(spark, texts).selectExpr("0 AS part", "text"), 1, rank=5, passes=3
    )
    tfidf = TfIdf(Passages(pa.array(texts)), space.idf)
    matrix = np.hstack(
        [
            tfidf.times(np.eye(NUM_COLUMNS, 512, -k, np.float32))
            for k in range(0, NUM_COLUMNS, 512)
        ]
    )
    _, values, vectors = np.linalg.svd(
        matrix / np.sqrt(len(matrix)), full_matrices=False
    )
    assert np.allclose(space.singular_values, values[:5], rtol=0.01)
    assert np.allclose(np.linalg.norm(vectors[:5] @ space.basis, axis=1), 1, atol=0.01)


def test_recall_and_precision_against_brute_force(spark):
    text_gen = TextGenerator(3)
    items = [text_gen.text(text_gen.randint(15, 60)) for _ in range(300)]
    paraphrases = [
        paraphrase(text_gen, item, text_gen.choice([0, 0.1, 0.2, 0.3, 0.4, 0.8]))
        for item in items
    ]
    texts = [
        f"{text_gen.text(text_gen.randint(0, 90))} {text} {text_gen.text(text_gen.randint(0, 90))}"
        for text in paraphrases
    ]
    docs = documents(spark, texts + [text_gen.text(300) for _ in range(300)])
    rules = LeakRules(min_lcs_share_with_answer=0.7, block_bytes=60_000)
    actual = collect_rows(
        find_leaks(docs, make_df(spark, BENCHMARK_SCHEMA, enumerate(items)), rules),
        "doc_id",
        "item_id",
        "lcs_share",
    )

    shares = [
        max_lcs_share(item, text) for item, text in zip(items, texts, strict=True)
    ]
    expected = {(n, n, share) for n, share in enumerate(shares) if share >= 0.7}
    assert set(actual) <= expected and len(actual) >= 0.97 * len(expected) > 150
    assert {row for row in expected if row[2] >= 0.9} <= set(actual)


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    text_gen = TextGenerator(4)
    question = text_gen.text(40)
    loose_paraphrase = text_gen.edited(question, 16)
    docs = documents(
        spark,
        [
            f"{loose_paraphrase} So: Forty-Two!",
            f"{loose_paraphrase} so seven",
            f"{text_gen.text(50)} forty two",
        ],
    )
    benchmark = make_df(
        spark,
        f"{BENCHMARK_SCHEMA}, solution STRING",
        [(1, question, "forty two"), (2, text_gen.text(20), None)],
    )
    leaks_df = find_leaks(docs, benchmark, answer_column="solution")
    assert collect_rows(leaks_df, "doc_id", "item_id", "lcs_share", "has_answer") == [
        (0, 1, 0.6, True)
    ]


def test_excerpt_of_long_item_is_flagged_at_or_above_min_quote_words(spark):
    text_gen = TextGenerator(7)
    min_words = LeakRules().min_quote_words
    items = [text_gen.words(300) for _ in range(99)] + [text_gen.words(5000)]

    def make_text_with_quote(item: list[str], length: int) -> str:
        start = text_gen.randint(0, len(item) - length)
        prefix, suffix = (text_gen.text(text_gen.randint(0, 90)) for _ in range(2))
        return (
            f"{prefix} quote {' '.join(item[start : start + length])} unquote {suffix}"
        )

    texts = [
        make_text_with_quote(item, length)
        for length in (min_words, 2 * min_words, min_words - 1)
        for item in items
    ]
    benchmark = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)],
    )
    actual = collect_rows(
        find_leaks(documents(spark, texts), benchmark),
        "doc_id",
        "item_id",
        "has_quote",
        "lcs_share < 0.5",
    )
    assert set(actual) <= {(doc_id, doc_id % 100, True, True) for doc_id in range(200)}
    assert {row[0] for row in actual} >= set(range(100, 200)) and len(actual) >= 195


def test_handles_edge_case_rows(spark):
    text_gen = TextGenerator(5)
    item = text_gen.text(20)
    rows = [
        (1, None),
        (2, ""),
        (3, item.upper().replace(" ", ", ")),
        (3, "clean"),
        (None, item),
        (None, "clean"),
    ]
    rows += [
        (4, f"{text_gen.text(200_000)} {item}"),
        (5, item),
        (5, item),
        (6, "too short"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    items = [(7, item), (7, item), (None, None), (8, ""), (9, "too short")]
    benchmark = with_conflicting_columns(make_df(spark, BENCHMARK_SCHEMA, items))
    flags = collect_rows(flag_contaminated(docs, benchmark), "doc_id", "n_items")
    assert flags == [
        (None, 0),
        (None, 1),
        (1, 0),
        (2, 0),
        (3, 0),
        (3, 1),
        (4, 1),
        (5, 1),
        (5, 1),
        (6, 1),
    ]
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert collect_rows(clean_df, "doc_id", "text") == [
        (None, "clean"),
        (1, None),
        (2, ""),
        (3, "clean"),
    ]


def test_short_items_require_exact_match_and_are_marked_short(spark):
    text_gen = TextGenerator(8)
    items = [
        [f"item{item_id}word{position}" for position in range(1 + item_id % 7)]
        for item_id in range(70)
    ]
    texts = [
        f"{text_gen.text(item_id)} {', '.join(item).upper()}"
        for item_id, item in enumerate(items)
    ]
    texts += [
        " ".join([*item[:-1], "not", item[-1]]) for item in items if len(item) > 1
    ]
    texts += [" ".join(items[6][:3]), " ".join(items[6][3:])]
    benchmark = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)],
    )
    actual = collect_rows(
        find_leaks(documents(spark, texts, 1), benchmark),
        "doc_id",
        "item_id",
        "is_short",
        "cosine",
    )
    assert actual == [(item_id, item_id, True, None) for item_id in range(70)]


def test_best_match_tie_is_broken_by_highest_item_id(spark):
    item_a = TextGenerator(9).text(30)
    item_b = TextGenerator(10).text(30)
    flags_df = flag_contaminated(
        documents(spark, [f"{item_a} {item_b}"]),
        make_df(spark, BENCHMARK_SCHEMA, [(5, item_a), (4, item_b)]),
    )
    assert collect_rows(flags_df, "n_items", "item_id", "is_short") == [(2, 5, False)]


def test_empty_tables(spark):
    assert collect_rows(
        flag_contaminated(
            documents(spark, [None]), make_df(spark, BENCHMARK_SCHEMA, [])
        ),
        "contaminated",
    ) == [(False,)]
    assert (
        flag_contaminated(
            documents(spark, []),
            make_df(spark, BENCHMARK_SCHEMA, [(1, TextGenerator(6).text(20))]),
        ).count()
        == 0
    )


def test_flags_all_verbatim_leaks_in_sample_corpus(spark, data_dir, corpus_tables):
    flagged = collect_rows(
        queries.benchmark_contamination(spark, data_dir).filter("contaminated"),
        "doc_id",
        "item_id",
    )
    verbatim_leaks = corpus_tables.sql(
        "SELECT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    ).fetchall()
    assert verbatim_leaks and {row[0] for row in verbatim_leaks} <= {
        row[0] for row in flagged
    }
    assert len(flagged) <= 1.2 * len(verbatim_leaks)


def test_sample_corpus_matches_brute_force(spark, data_dir, corpus_tables):
    texts = corpus_tables.sql("SELECT doc_id, text FROM documents").fetchall()
    leaks = brute_force_leaks(
        texts, corpus_tables.sql("SELECT item_id, text FROM benchmark").fetchall()
    )
    shares_by_doc = {
        doc_id: [share for pair, share in leaks.items() if pair[0] == doc_id]
        for doc_id, _ in texts
    }
    expected = [
        (doc_id, bool(shares), len(shares), max(shares, default=None))
        for doc_id, shares in shares_by_doc.items()
    ]
    actual = collect_rows(
        queries.benchmark_contamination(spark, data_dir),
        "doc_id",
        "contaminated",
        "n_items",
        "lcs_share",
    )
    assert leaks and actual == sorted(expected)
