from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import TextGenerator, documents, with_conflicting_columns
from tests.support import collect_rows
from tidemark.llm import queries, repeats
from tidemark.llm.burrows_wheeler import build_lcp_array, build_suffix_array
from tidemark.llm.repeats import remove_repeats


def brute_force_repeats(rows, length: int) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        hash(data[i : i + length])
        for _, data in encoded
        for i in range(len(data) - length + 1)
    )
    result = []
    for doc_id, data in encoded:
        repeat_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[hash(data[i : i + length])] > 1:
                repeat_mask[i : i + length] = b"\1" * length
        spans = [
            {"start": run.start(), "stop": run.end()}
            for run in re.finditer(b"\1+", repeat_mask)
        ]
        deduplicated = b"".join(
            data[run.start() : run.end()] for run in re.finditer(b"\0+", repeat_mask)
        )
        result.append((doc_id, len(data), spans, deduplicated))
    return collect_rows(result)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abaab" * 9]),
        min_size=1,
        max_size=25,
    ),
    st.integers(1, 90),
)
def test_lcp_array_matches_common_prefixes_of_sorted_rotations(chunks, limit):
    data = b"".join(chunks)
    text = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(text, limit)
    rotations = [(data * (limit + 1))[start : start + limit] for start in suffix_array]
    assert rotations == sorted(rotations)
    expected = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *rotations], rotations, strict=False)
    ]
    assert build_lcp_array(text[suffix_array - 1], limit).tolist() == expected


def test_handles_boundaries_and_edge_case_rows(spark):
    rng = random.Random(1)
    text_generator = TextGenerator(1)
    exact, short, split, first, second, duplicated = (
        rng.randbytes(100).hex() for _ in range(6)
    )
    texts = [
        None,
        "",
        f"<{exact}>",
        f"[{exact}]",
        f"<{short[1:]}>",
        f"[{short[1:]}]",
        split,
        split[:120],
        split[120:],
    ]
    texts += [
        f"{first}{second}",
        f"({first}|{second})",
        "z" * 200,
        "y" * 201,
        "wx" * 5000,
    ]
    texts += [f"ä{short[:199]}", f"Ĥ{short[:199]}"]
    texts.append(f"{exact}{text_generator.text(60_000)}{exact}")
    rows = [
        *enumerate(texts),
        (50, duplicated),
        (50, duplicated),
        (50, "other"),
        (None, exact),
    ]
    actual = collect_rows(
        remove_repeats(with_conflicting_columns(documents(spark, rows, 1)))
    )
    assert actual == brute_force_repeats(rows, 200)
    deduplicated_by_id = {row[0]: row[3] for row in actual}
    assert [deduplicated_by_id[n] for n in (2, 9, 10, 12, 14)] == [
        b"<>",
        b"",
        b"(|)",
        b"",
        b"\xc3",
    ]
    assert [len(deduplicated_by_id[n]) for n in (4, 6, 11)] == [201, 200, 200]


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(200, 1 << 20), (200, 3000), (40, 500), (8, 1 << 20)]
)
def test_shared_passages_and_skewed_anchors_match_brute_force(
    spark, length, shard_bytes
):
    generator = TextGenerator(2)
    passage = generator.text(70)
    line = generator.text(14)
    base = generator.text(500)
    texts = [
        f"{generator.text(n)} {passage} {generator.text(40)} {line} {generator.text(9)}"
        for n in range(40)
    ]
    texts += [generator.edited(base, generator.randint(0, 20)) for _ in range(30)] + [
        generator.text(60)
    ] * 20
    texts += [
        "".join(generator.choices(["ab", "a" * 30, "abc" * 20], k=40))
        for _ in range(10)
    ]
    result_df = remove_repeats(documents(spark, texts), length, shard_bytes)
    assert collect_rows(result_df) == brute_force_repeats(enumerate(texts), length)


@pytest.fixture
def routed(monkeypatch) -> list[int]:
    """Record the number of window runs joined to their anchors, with one count per anchor width."""
    counts, original_lookup = [], repeats.lookup

    def counting_lookup(df, lookup_df, on, *args):
        if on == ["anchor"]:
            counts.append(df.count())
        return original_lookup(df, lookup_df, on, *args)

    monkeypatch.setattr(repeats, "lookup", counting_lookup)
    return counts


def test_periodic_texts_of_varying_length_do_not_cause_anchor_skew(spark, routed):
    texts = ["tick tock " * count for count in range(30, 330)]
    result_df = remove_repeats(documents(spark, texts), shard_bytes=20_000)
    assert collect_rows(result_df) == brute_force_repeats(enumerate(texts), 200)
    assert len(routed) == 1 and routed[0] < sum(map(len, texts)) / 100


@pytest.mark.parametrize("line_bytes", [162, 400])
def test_common_line_joins_few_rows_per_occurrence(spark, routed, line_bytes):
    rng, num_docs = random.Random(3), 600
    line = rng.randbytes(line_bytes // 2).hex()
    texts = [
        f"{rng.randbytes(100).hex()}{line}{rng.randbytes(100).hex()}"
        for _ in range(num_docs)
    ]
    result_df = remove_repeats(documents(spark, texts), shard_bytes=20_000)
    assert collect_rows(result_df) == brute_force_repeats(enumerate(texts), 200)
    assert len(routed) > 1 and max(routed[1:]) < 15 * num_docs


def test_handles_empty_table(spark):
    assert remove_repeats(documents(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force(spark, data_dir, corpus_tables):
    expected = brute_force_repeats(
        corpus_tables.sql("SELECT doc_id, text FROM documents").fetchall(), 200
    )
    assert collect_rows(queries.repeated_passages(spark, data_dir)) == [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in expected
    ]
