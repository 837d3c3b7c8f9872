from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import TextGenerator, documents, with_conflicting_columns
from tests.support import make_df, collect_rows
from tidemark.llm.tasks import written


def write_tables(spark, output_dir, rows, benchmark_text: str) -> str:
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    make_df(spark, "item_id BIGINT, text STRING", [(0, benchmark_text)]).write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    generator = TextGenerator(1)
    benchmark_text = generator.text(30)
    clean = [(n, generator.text(100), "en", ("a", "b", None)[n % 3]) for n in range(59)]
    clean.append((None, generator.text(100), None, None))
    low_quality = [
        (100, None, "en", "a"),
        (101, "", None, "a"),
        (102, " ### ".join(generator.words(50)), "en", "a"),
    ]
    duplicates = [
        (200, clean[0][1], "en", "b"),
        (201, generator.edited(clean[1][1], 1), "en", "a"),
        clean[2],
    ]
    contaminated = [(300, f"{generator.text(50_000)} {benchmark_text}", "en", "a")]
    sf_dir = write_tables(
        spark, tmp_path, clean + low_quality + duplicates + contaminated, benchmark_text
    )

    docs, ids_by_stage = spark.read.parquet(f"{sf_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, written(stage(spark, docs, sf_dir))
        assert docs.dtypes == input_docs.dtypes
        ids_by_stage.append(Counter(row[0] for row in collect_rows(docs, "doc_id")))
    assert ids_by_stage[:3] == [
        Counter(row[0] for row in rows)
        for rows in (clean + duplicates + contaminated, clean + contaminated, clean)
    ]
    assert collect_rows(docs.groupBy("source").count()) == [
        (None, 30),
        ("a", 10),
        ("b", 20),
    ]

    output_rows = collect_rows(
        corpus_pipeline.run(spark, sf_dir), "start", "n_tokens", "doc_id"
    )
    assert Counter(row[2] for row in output_rows) == ids_by_stage[3]
    assert [row[0] for row in output_rows] == [
        0,
        *(start + count for start, count, _ in output_rows[:-1]),
    ]


def test_later_stages_handle_null_and_empty_texts(spark, tmp_path):
    sf_dir = write_tables(
        spark, tmp_path, [(1, None), (2, ""), (None, "a few words")], "unrelated"
    )
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    ids_by_stage = [
        [doc_id for (doc_id,) in collect_rows(stage(spark, docs, sf_dir), "doc_id")]
        for _, stage in corpus_pipeline.STAGES
    ]
    assert ids_by_stage == [[], [None, 1], [None, 1, 2], [None, 1, 2], [None, 1, 2]]


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], "nothing")).count()
        == 0
    )
