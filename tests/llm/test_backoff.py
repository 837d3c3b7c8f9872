from __future__ import annotations

import math
from collections import Counter

from tests.llm.corpus import (
    TextGenerator,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows
from tidemark.llm import queries
from tidemark.llm.backoff import backoff_scores, count_ngrams


def ngram_counts(texts, order: int) -> Counter:
    tokenized = [split_words((text or "").lower()) for text in texts]
    return Counter(
        tuple(w[i : i + n])
        for w in tokenized
        for n in range(order + 1)
        for i in range(len(w) - max(n - 1, 0))
    )


def brute_force_scores(rows, order: int = 3, trusted=None) -> list[tuple]:
    """Compute backoff scores from the recursive definition. The empty n-gram is counted once per word."""
    counts = ngram_counts(trusted or [text for _, text in rows], order)

    def score_ngram(ngram: tuple, held_out_counts: Counter) -> float:
        if not ngram:
            return 1 / (counts[()] - held_out_counts[()] + 1)
        if count := counts[ngram] - held_out_counts[ngram]:
            return count / (counts[ngram[:-1]] - held_out_counts[ngram[:-1]])
        return 0.4 * score_ngram(ngram[1:], held_out_counts)

    result = []
    for doc_id, text in rows:
        words, held_out_counts = split_words((text or "").lower()), ngram_counts(
            [] if trusted else [text], order
        )
        longest_ngrams = [
            tuple(words[max(i + 1 - order, 0) : i + 1]) for i in range(len(words))
        ]
        log10_score = sum(
            math.log10(score_ngram(ngram, held_out_counts)) for ngram in longest_ngrams
        )
        n_backed_off = sum(
            counts[ngram] == held_out_counts[ngram] for ngram in longest_ngrams
        )
        result.append(
            (
                doc_id,
                len(words),
                float(log10_score),
                n_backed_off,
                10 ** (-log10_score / len(words)) if words else None,
            )
        )
    return result


def test_score_matches_hand_computed_example(spark):
    counts_df = count_ngrams(documents(spark, ["a b c", "a b d"]))
    (row,) = backoff_scores(documents(spark, ["A b c b z"]), counts_df).collect()
    assert math.isclose(
        10**row.log10_score, 2 / 6 * 1 * 1 / 2 * (0.4**2 * 2 / 6) * (0.4**3 / 7)
    )
    assert row.n_backed_off == 2


def test_handles_edge_case_rows_across_blocks_and_shards(spark):
    generator = TextGenerator(1, vocabulary=60)
    duplicate_text = generator.text(30)
    rows = [(n, generator.text(generator.randint(1, 80))) for n in range(60)]
    rows += [
        (60, None),
        (61, ""),
        (62, " \n"),
        (None, "ba"),
        (63, duplicate_text),
        (63, duplicate_text),
        (64, "la " * 500),
    ]
    rows += [(65, generator.text(60_000))]
    scores_df = backoff_scores(
        with_conflicting_columns(documents(spark, rows)),
        order=4,
        block_bytes=3000,
        shard_ngrams=5000,
    )
    assert_same_rows(scores_df, brute_force_scores(rows, order=4))


def test_scores_another_corpus_with_stored_counts(spark, tmp_path):
    generator = TextGenerator(2, vocabulary=40)
    trusted = [generator.text(100) for _ in range(30)]
    rows = [(n, f"{generator.text(n)} unseen") for n in range(20)]
    counts_df = count_ngrams(
        documents(spark, trusted), block_bytes=2000, shard_ngrams=700
    )
    counts_df.write.parquet(str(tmp_path / "counts"))
    stored_counts_df = spark.read.parquet(str(tmp_path / "counts"))
    stored_rows = collect_rows(stored_counts_df, "n", "explode(counts)")
    assert stored_rows == sorted(
        (len(ngram), count)
        for ngram, count in ngram_counts(trusted, 3).items()
        if ngram
    )
    scores_df = backoff_scores(
        documents(spark, rows), stored_counts_df, block_bytes=1000, shard_ngrams=450
    )
    assert_same_rows(scores_df, brute_force_scores(rows, trusted=trusted))


def test_tree_aggregation_sums_ngram_present_in_every_block(spark):
    generator = TextGenerator(3, vocabulary=40)
    rows = [(n, f"the same start {generator.text(n)}") for n in range(24)] + [
        (24, None)
    ]
    docs = documents(spark, rows)
    options = {"order": 2, "block_bytes": 1, "shard_ngrams": 100, "fan_in": 4}
    assert_same_rows(backoff_scores(docs, **options), brute_force_scores(rows, order=2))
    scores_from_counts_df = backoff_scores(
        docs, count_ngrams(docs, **options), **options
    )
    assert_same_rows(
        scores_from_counts_df,
        brute_force_scores(rows, order=2, trusted=[text for _, text in rows]),
    )


def test_handles_empty_table_and_null_text(spark):
    assert backoff_scores(documents(spark, [])).count() == 0
    assert collect_rows(backoff_scores(documents(spark, [None]))) == [
        (0, 0, 0.0, 0, None)
    ]


def test_sample_corpus_matches_brute_force(spark, data_dir, corpus_tables):
    rows = corpus_tables.sql("SELECT doc_id, text FROM documents").fetchall()
    assert_same_rows(queries.trigram_scores(spark, data_dir), brute_force_scores(rows))
