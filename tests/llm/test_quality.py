"""Tests for quality filtering. The low-quality texts are synthetic."""

from __future__ import annotations

import itertools
import random
import unicodedata

import duckdb
import numpy as np
import pytest

from tests.llm.corpus import (
    TextGenerator,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, make_df, collect_rows
from tidemark.llm import quantile_sketch, queries
from tidemark.llm.quality import (
    SIGNALS,
    QualityRules,
    Signal,
    drop_low_quality,
    evaluate_quality,
    build_signal_sketches,
    compute_text_statistics,
    compute_thresholds,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_merged_sketches_match_single_sketch_and_are_accurate(spark):
    rng = random.Random(1)
    values = [0.0] * 300 + [rng.lognormvariate(0, 3) for _ in range(1700)]
    values_df = make_df(
        spark,
        "run INT, kind INT, value DOUBLE",
        [(n % 7, 1, v) for n, v in enumerate([*values, None])],
    )
    merged_df = quantile_sketch.merge(
        quantile_sketch.build_sketches(values_df, ["run", "kind"], "value"), ["kind"]
    )
    assert collect_rows(merged_df) == collect_rows(
        quantile_sketch.build_sketches(values_df, ["kind"], "value")
    )
    quantiles = {"low": 0.1, "middle": 0.5, "high": 0.99}
    ((_, count, *estimates),) = collect_rows(
        quantile_sketch.estimate_quantiles(merged_df, ["kind"], quantiles)
    )
    exact = np.quantile(values, list(quantiles.values()), method="inverted_cdf")
    assert count == 2000 and estimates == pytest.approx(
        exact, rel=quantile_sketch.RELATIVE_ERROR * 1.001
    )


def test_counts_for_edge_case_texts_match_reference_sql(spark):
    text_gen = TextGenerator(2)
    rng = random.Random(2)
    eight_words = "a b c d e f g h"
    texts = [
        None,
        "",
        " \n\x0b\x0c\r\t",
        "x " * 8,
        "x " * 9,
        f"{eight_words} - {eight_words}",
        f"{eight_words}\n{eight_words.upper()}",
    ]
    texts += [
        "a\n\n \na\na\r\n a\n",
        "😀é\xa0ß <#> $5 & 100% *|",
        f"{eight_words} {text_gen.text(100_000)} {eight_words}",
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n"], k=count)) for count in range(15, 75)
    ]
    docs = documents(spark, texts)
    with duckdb.connect() as connection:
        expected = (
            connection.register("documents", docs.toArrow())
            .sql(queries.TEXT_COUNTS_SQL)
            .fetchall()
        )
    assert_same_rows(evaluate_quality(docs).select(*BASE_COLUMNS), expected)
    assert [row[5] for row in sorted(expected)[3:7]] == [0, 9, 16, 0]


def test_thresholds_adapt_to_language_and_source(spark):
    text_gen = TextGenerator(3)

    def make_table_text() -> str:
        return " | ".join(text_gen.words(60))

    def make_compound_text() -> str:
        return " ".join("".join(text_gen.words(3)) for _ in range(60))

    text_factories = {
        ("en", "news"): lambda: text_gen.text(60),
        ("en", "tables"): make_table_text,
        ("fi", "news"): make_compound_text,
    }
    rows = [
        (100 + n, make_text(), *group)
        for n in range(60)
        for group, make_text in text_factories.items()
    ]
    rows += [(200 + n, text_gen.text(60), "en", "blogs") for n in range(200)]
    test_rows = [
        (1, make_table_text(), "en", "news"),
        (2, make_table_text(), "en", "tables"),
        (3, make_table_text(), "en", "tiny"),
    ]
    test_rows += [
        (4, make_compound_text(), "en", "news"),
        (5, make_compound_text(), "fi", "tiny"),
        (6, text_gen.text(60), "fi", "news"),
    ]
    uppercase_text = text_gen.text(60).upper()
    repeated_word_text = " ".join(f"{word} {word}" for word in text_gen.words(30))
    test_rows += [
        (7, uppercase_text, "en", "news"),
        (8, repeated_word_text, "en", "news"),
    ]
    expected = [
        ["symbols"],
        [],
        ["symbols"],
        ["word_length"],
        [],
        ["word_length"],
        ["capitals"],
        ["stutter"],
    ]

    evaluated_df = evaluate_quality(documents(spark, rows + test_rows))
    actual = collect_rows(
        evaluated_df.filter("doc_id < 100"), "doc_id", "outliers", "kept"
    )
    for reasons, (_, outliers, kept) in zip(expected, actual, strict=True):
        assert set(reasons) <= set(outliers) and kept == (not reasons)
    assert evaluated_df.filter("doc_id >= 100 AND NOT kept").count() == 0
    earlier_sketches = build_signal_sketches(
        compute_text_statistics(documents(spark, rows))
    )
    incremental_df = evaluate_quality(
        documents(spark, test_rows), earlier_sketches=earlier_sketches
    )
    assert collect_rows(incremental_df, "doc_id", "outliers", "kept") == actual


def test_similarly_sized_sources_get_similar_thresholds(spark):
    text_gen = TextGenerator(5)
    rows = [(n, text_gen.text(60), "en", "prose") for n in range(600)]
    rows += [
        (n, " | ".join(text_gen.words(30 + n)), "en", str(size))
        for size in (49, 50)
        for n in range(size)
    ]
    thresholds_df = compute_thresholds(
        build_signal_sketches(compute_text_statistics(documents(spark, rows)))
    )
    upper_bounds = dict(collect_rows(thresholds_df, "source", "bounds['symbols'].high"))
    assert (
        upper_bounds["49"] == pytest.approx(upper_bounds["50"], rel=0.02)
        and upper_bounds["prose"] < 0.5 < upper_bounds["49"]
    )


def test_signal_equal_to_outlier_threshold_passes(spark):
    text_gen = TextGenerator(6)
    rules = QualityRules(
        signals=[Signal("symbols", "n_symbols / n_words", 0.125)], fence=2
    )
    texts = [
        f"{text_gen.text(40)}{'#' * n_symbols}" for n_symbols in (10, 11, *[0] * 20)
    ]
    assert collect_rows(
        evaluate_quality(documents(spark, texts), rules).filter("NOT kept"), "doc_id"
    ) == [(1,)]


def expected_signals(
    text: str, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words
) -> list[float]:
    n_uppercase = sum(unicodedata.category(char) == "Lu" for char in text)
    n_adjacent_repeats = sum(
        word == next_word for word, next_word in itertools.pairwise(split_words(text))
    )
    n_lines = sum(bool(split_words(line)) for line in text.split("\n"))
    ratios = [
        (word_chars, n_words),
        (n_symbols, n_words),
        (n_uppercase, word_chars),
        (n_adjacent_repeats, n_words),
    ]
    return [
        numerator / denominator
        for numerator, denominator in [
            *ratios,
            (n_dup_lines, n_lines),
            (n_repeat_words, n_words),
        ]
    ]


def test_filter_results_match_exact_quartiles_outside_sketch_error_margin(
    spark, data_dir, corpus_tables
):
    counts = {
        row[0]: row[1:6]
        for row in corpus_tables.sql(queries.TEXT_COUNTS_SQL).fetchall()
        if not row[6]
    }
    rows = corpus_tables.sql(
        "SELECT doc_id, text, lang, source FROM documents"
    ).fetchall()
    ids, texts, langs, sources = np.array(
        [row for row in rows if row[0] in counts], object
    ).T
    values = np.array(
        [
            expected_signals(text, *counts[doc_id])
            for doc_id, text in zip(ids, texts, strict=True)
        ]
    )
    kept_by_id = dict(
        collect_rows(queries.quality_verdicts(spark, data_dir), "doc_id", "kept")
    )
    n_checked = 0
    for doc_id, lang, source, doc_values in zip(
        ids, langs, sources, values, strict=True
    ):
        lang_prior = np.quantile(
            values[langs == lang],
            (np.arange(50) + 0.5) / 50,
            axis=0,
            method="inverted_cdf",
        )
        group_values = np.vstack(
            [lang_prior, values[(langs == lang) & (sources == source)]]
        )
        q1, q3 = np.quantile(group_values, [0.25, 0.75], axis=0, method="inverted_cdf")
        margin = 3 * np.maximum(q3 - q1, [signal.least_spread for signal in SIGNALS])
        excess = (
            np.maximum(
                doc_values - q3,
                np.where([signal.two_sided for signal in SIGNALS], q1 - doc_values, 0),
            )
            - margin
        )
        if (abs(excess) > 8 * quantile_sketch.RELATIVE_ERROR * q3 + 1e-9).all():
            assert kept_by_id[doc_id] == (excess < 0).all()
            n_checked += 1
    assert n_checked >= 0.98 * len(ids)


def test_filter_keeps_valid_edge_case_rows_unchanged(spark):
    valid_text = TextGenerator(4).text(50)
    valid_rows = [
        (None, valid_text, None, None),
        (1, valid_text, "en", None),
        (1, valid_text, "en", None),
        (2, valid_text, None, "s"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*valid_rows, (None, None), (1, "short", "en"), (3, "")])
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert collect_rows(filtered_df, *docs.columns[:4], "kept") == [
        (*row, "kept") for row in valid_rows
    ]
    assert drop_low_quality(documents(spark, [])).count() == 0


def test_plan_has_no_python_udfs_and_prunes_unused_columns(spark, data_dir, capsys):
    build_signal_sketches(
        compute_text_statistics(queries.read_table(spark, data_dir, "documents"))
    ).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan and "n_chars" not in plan


def test_sample_corpus_matches_reference_sql_and_labels(spark, data_dir, corpus_tables):
    evaluated_df = queries.quality_verdicts(spark, data_dir)
    assert_same_rows(
        evaluated_df.select(*BASE_COLUMNS),
        corpus_tables.sql(queries.TEXT_COUNTS_SQL).fetchall(),
    )
    assert evaluated_df.filter("base_failed AND kept").count() == 0
    labelled_df = evaluated_df.filter("NOT base_failed").join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] >= 0.98 and pass_rates[0] <= 0.05
