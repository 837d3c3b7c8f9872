from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import split_words
from tests.support import collect_rows
from tidemark.llm.arrays import hash_ngrams, hash_words
from tidemark.llm.tasks import lean_execution, map_groups, rebatch_by_text_size


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abAÉé語 \n\t\x0b\xa0", max_size=40), min_size=1, max_size=6),
    st.integers(1, 3),
)
def test_hashes_match_iff_ngrams_match(texts, n):
    hashes = hash_ngrams(hash_words(pa.array(["cut off", *texts])[1:]), n)
    expected = [
        [tuple(w[i : i + n]) for i in range(len(w) - n + 1)]
        for w in (split_words(t.lower()) for t in texts)
    ]
    assert hashes.lengths.tolist() == [len(row) for row in expected]
    pairs = set(
        zip(
            hashes.values.tolist(),
            (ngram for row in expected for ngram in row),
            strict=True,
        )
    )
    assert (
        len(pairs)
        == len({pair[0] for pair in pairs})
        == len({pair[1] for pair in pairs})
    )


def test_hash_words_can_drop_punctuation():
    words = hash_words(
        pa.array(["«Über» — it’s “so”, really!", "über it s so really"]),
        drop_punctuation=True,
    )
    assert words.row(0).tolist() == words.row(1).tolist()


def test_rebatch_preserves_row_order_and_limits_batch_size():
    texts = ["x" * size for size in (0, 5000, 10, 0, 700, 700, 700, 1, 3000, 2)]
    batches = [
        pa.record_batch({"text": texts[start : start + 3]})
        for start in range(0, len(texts), 3)
    ]
    rebatched = [
        batch["text"].to_pylist() for batch in rebatch_by_text_size(batches, 2000)
    ]
    assert [text for batch_texts in rebatched for text in batch_texts] == texts
    assert len(rebatched) > 2 and all(
        len("".join(batch_texts[:-1])) < 2000 for batch_texts in rebatched
    )


def test_map_groups_does_not_split_groups_across_batches(spark, session_settings):
    session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    df = spark.range(200).selectExpr("id % 10 AS key", "id")
    sizes_df = map_groups(
        df,
        "key",
        lambda group: [group["id"][:1], [len(group)]],
        "id BIGINT, n BIGINT",
        ["id"],
    )
    assert collect_rows(sizes_df) == [(key, 20) for key in range(10)]


def test_lean_execution_restores_session_settings(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)
    with lean_execution(spark), lean_execution(spark):
        assert spark.conf.get(config_key) != original_value
    assert spark.conf.get(config_key) == original_value
