"""Tests for language identification. The languages are synthetic."""

from __future__ import annotations

import zlib
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpus import TextGenerator, documents, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows
from tidemark.llm import queries
from tidemark.llm.language import (
    TrainingConfig,
    identify_language,
    train_language_model,
)
from tidemark.llm.language_model import hash_subwords

# The first two languages share most of their syllables, so texts of one or two words are often ambiguous.
SYLLABLES = {
    "aa": "ba ko mi tu ren sal",
    "bb": "ba ko mi tu ren vüd",
    "cc": "да ли но ски ра",
}
FAST_TRAINING = TrainingConfig(steps=1000)


def make_labelled_docs(seed: int, docs_per_lang: int, num_words: int) -> list[tuple]:
    generators = [
        (lang, TextGenerator(seed, syllables)) for lang, syllables in SYLLABLES.items()
    ] * docs_per_lang
    return [
        (n, " ".join(text_gen.sample(text_gen.vocabulary, num_words)), lang)
        for n, (lang, text_gen) in enumerate(generators)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(900, None, "dd"), (901, "123", "dd"), (902, "ba ko", None)]
    return train_language_model(
        with_conflicting_columns(
            documents(spark, make_labelled_docs(1, 200, 40) + invalid_rows)
        ),
        FAST_TRAINING,
    )


def test_subwords_do_not_cross_word_boundaries():
    subwords = hash_subwords(pa.array(["ab", "AB, 12 ab!", "", "4 \u0301 ?"]))
    # "ab" has eight subwords: a, b, <a, ab, b>, <ab, ab> and <ab>
    assert subwords.lengths.tolist() == [8, 16, 0, 0]
    assert sorted(subwords.row(1)) == sorted([*subwords.row(0)] * 2)


def test_identifies_unseen_texts_and_rejects_low_confidence_predictions(spark, model):
    def evaluate(num_words: int) -> list[tuple[bool, float, bool]]:
        rows = make_labelled_docs(2, 200, num_words)
        predictions = collect_rows(identify_language(documents(spark, rows), model))
        return [
            (lang == row[2], score, accepted)
            for row, (_, lang, score, accepted) in zip(rows, predictions, strict=True)
        ]

    assert all(correct and accepted for correct, _, accepted in evaluate(60))
    short_results = evaluate(1)
    accuracy = sum(row[0] for row in short_results) / len(short_results)
    accepted = [row[0] for row in short_results if row[2]]
    assert accuracy < 0.9 and sum(accepted) / len(accepted) > accuracy + 0.05
    assert sum(row[1] for row in short_results) / len(short_results) == pytest.approx(
        accuracy, abs=0.12
    )


def test_handles_edge_case_rows(spark, model):
    aa_gen = TextGenerator(3, SYLLABLES["aa"])
    cc_gen = TextGenerator(3, SYLLABLES["cc"])
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! ½"),
        (None, cc_gen.text(9)),
        (4, cc_gen.text(9), "aa"),
        (4, cc_gen.text(9), "aa"),
    ]
    rows.append((5, f"{aa_gen.text(5000)} {cc_gen.text(100_000)}"))
    predictions_df = identify_language(
        with_conflicting_columns(documents(spark, rows)), model
    )
    undetermined = [(doc_id, "und", False, False) for doc_id in (1, 2, 3)]
    identified = [(doc_id, "cc", True, True) for doc_id in (None, 4, 4, 5)]
    assert collect_rows(
        predictions_df, "doc_id", "lang_pred", "score > 0", "accepted"
    ) == collect_rows(undetermined + identified)


def test_tie_resolves_to_first_language_and_is_not_accepted(spark, model):
    # Force a tie by giving the last two languages the weights of the text's true language.
    tied_model = replace(model, weights=model.weights[:, [0, 2, 2]])
    predictions_df = identify_language(
        documents(spark, [TextGenerator(3, SYLLABLES["cc"]).text(200)]), tied_model
    )
    assert collect_rows(predictions_df, "lang_pred", "round(score, 2)", "accepted") == [
        ("bb", 0.5, False)
    ]


def test_training_sample_is_bounded_and_independent_of_row_order(spark):
    rows = make_labelled_docs(4, 100, 20)
    config = TrainingConfig(sample_rows=30, steps=50)
    baseline_model = train_language_model(documents(spark, rows, 1), config)
    reordered_model = train_language_model(documents(spark, rows[::-1], 5), config)
    assert (
        baseline_model.languages == ("aa", "bb", "cc")
        and (baseline_model.weights == reordered_model.weights).all()
    )
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(documents(spark, rows), TrainingConfig(max_languages=2))


def test_empty_and_duplicate_texts_do_not_evict_a_language_from_training_sample(spark):
    filler_df = spark.range(0, 90_000, 1, 3).selectExpr(
        "id", "elt(int(id % 3) + 1, '', '123', 'да')", "'cc'", "NULL"
    )
    base_df = documents(spark, [*make_labelled_docs(5, 5, 20), (0, "да", "cc")])
    config = TrainingConfig(sample_rows=30, steps=5)
    baseline_model, padded_model = (
        train_language_model(docs, config)
        for docs in (base_df, base_df.union(filler_df))
    )
    assert (
        padded_model.languages == ("aa", "bb", "cc")
        and (padded_model.weights == baseline_model.weights).all()
    )


def test_training_with_zero_or_one_label(spark):
    empty_model = train_language_model(documents(spark, []))
    assert collect_rows(identify_language(documents(spark, ["ba"]), empty_model)) == [
        (0, "und", 0.0, False)
    ]
    single_label_model = train_language_model(
        documents(spark, [(1, "ko", "aa")]), TrainingConfig(steps=5)
    )
    assert collect_rows(
        identify_language(documents(spark, ["ba"]), single_label_model)
    ) == [(0, "aa", 1.0, True)]
    assert identify_language(documents(spark, []), single_label_model).count() == 0


def test_held_out_accuracy_on_sample_corpus(spark, data_dir, tmp_path):
    docs = queries.read_table(spark, data_dir, "documents")
    predictions_df = queries.language_predictions(spark, data_dir)
    held_out_df = predictions_df.join(docs, "doc_id").filter(
        "held_out AND lang_pred != 'und'"
    )
    count, accuracy = held_out_df.selectExpr(
        "count(*)", "avg(int(lang_pred = lang))"
    ).first()
    assert count == pytest.approx(docs.count() / 4, rel=0.2) and accuracy >= 0.98

    held_out_ids = {
        doc_id
        for (doc_id,) in collect_rows(docs, "doc_id")
        if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert {
        doc_id
        for (doc_id,) in collect_rows(predictions_df.filter("held_out"), "doc_id")
    } == held_out_ids
    relabelled_df = docs.withColumn(
        "lang", when(col("doc_id").isin(held_out_ids), "wrong").otherwise(col("lang"))
    )
    relabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(queries.language_predictions(spark, str(tmp_path)), predictions_df)
