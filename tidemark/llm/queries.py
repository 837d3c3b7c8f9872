"""Queries that run each operator with production settings on a full table from a directory of Parquet tables."""

from __future__ import annotations

import hashlib
import os
from datetime import UTC, datetime
from importlib import resources

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, expr, get, lit, row_number

from tidemark.llm.backoff import backoff_scores
from tidemark.llm.clustering import KMeansConfig, cluster_vectors
from tidemark.llm.decontamination import flag_contaminated
from tidemark.llm.divergence import AuditConfig, audit_sources
from tidemark.llm.language import identify_language, train_language_model
from tidemark.llm.mixing import MixtureConfig, plan_mix
from tidemark.llm.near_duplicates import cluster_near_duplicates
from tidemark.llm.quality import evaluate_quality
from tidemark.llm.range_join import RangeJoinConfig, find_near_duplicate_vectors
from tidemark.llm.repeats import remove_repeats
from tidemark.llm.tasks import written
from tidemark.llm.token_files import read_token_files, write_token_files
from tidemark.llm.tokenizing import Vocabulary
from tidemark.llm.warc import PAGE_ID_FIELD, read_warc, resolve_revisits, write_warc
from tidemark.runtime import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

# DuckDB reference queries over the same tables, used to validate the operators' results.
_SQL = resources.files(__package__) / "sql"
ARCHIVED_PAGES_SQL = (_SQL / "archived_pages.sql").read_text(encoding="utf-8")
TEXT_COUNTS_SQL = (_SQL / "text_counts.sql").read_text(encoding="utf-8")
SOURCE_DIVERGENCE_SQL = (_SQL / "source_divergence.sql").read_text(encoding="utf-8")
LINKED_EMBEDDINGS_SQL = (_SQL / "linked_embeddings.sql").read_text(encoding="utf-8")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return the size and digest of each page's full payload."""
    output_dir = new_scratch_path(spark, "warc")
    pages = read_table(spark, data_dir, "pages").selectExpr(
        "page_id", "url", "html AS payload"
    )
    write_warc(pages, output_dir, captured_at=datetime.now(UTC))
    records = read_warc(spark, output_dir).selectExpr(
        f"bigint(headers['{PAGE_ID_FIELD.lower()}']) AS page_id",
        "bigint(length(payload)) AS payload_bytes",
        "payload_digest",
        "record_type",
        "record_id",
        "refers_to_id",
    )
    return resolve_revisits(
        written(records), "page_id", "payload_bytes", "payload_digest"
    ).selectExpr(
        "page_id",
        "IF(record_type = 'revisit', original.payload_bytes, payload_bytes) AS payload_bytes",
        "IF(record_type = 'revisit', original.payload_digest, payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that quote or paraphrase a benchmark item, with supporting evidence."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def trigram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a leave-one-out trigram model of the corpus."""
    return backoff_scores(read_table(spark, data_dir, "documents"), order=3)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as the cluster's representative."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the 25% marked ``held_out`` from model training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = expr("crc32(binary(string(doc_id))) % 4 <=> 2")
    predictions = identify_language(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def build_round_robin_mixture(docs: DataFrame) -> MixtureConfig:
    """Assign weights 1, 2, 3, 1, ... to sources in code point order (nulls last), targeting the input's word count."""
    source_rank = row_number().over(Window.orderBy(asc_nulls_last("source")))
    return MixtureConfig(
        docs.select("source")
        .distinct()
        .withColumn("weight", (source_rank - 1) % 3 + 1),
        max_epochs=3,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to the mixture from `build_round_robin_mixture`."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, build_round_robin_mixture(docs))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and its language/source thresholds."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        "array_join(outliers, ',') AS outliers",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by duplicate 200-byte substrings, and a digest of the remainder."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents as token files, then read them back and return a summary of each document.

    By default, the files are written to a new path in the shared scratch directory and the tokenizer is
    loaded from ``$TOKENIZER_DIR``.
    """
    output_dir = output_dir or new_scratch_path(docs.sparkSession, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(
        docs,
        output_dir,
        Vocabulary.from_file(
            tokenizer_path, END_OF_DOCUMENT_ID, by_word=True, bare_words=True
        ),
    )
    tokens_df = read_token_files(docs.sparkSession, output_dir, as_bytes=True)
    return tokens_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32", "stored_bytes"
    )


def token_files_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's start offset in the token files, its token count and a checksum of its token ids."""
    return export_tokens(read_table(spark, data_dir, "documents"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from every other source and its 50 most distinctive terms, per language."""
    config = AuditConfig(min_documents=30, smoothing=5, scale=10**9, top_terms=50)
    return audit_sources(read_table(spark, data_dir, "documents"), config)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbor count (cosine similarity >= 0.9), connected component and whether it is kept."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), RangeJoinConfig(threshold=0.9)
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's k-means cluster (k=40) and distance, with cluster and total inertia and a centroid digest."""
    config = KMeansConfig(dimensions=64, scale=256, clusters=40, seed=2, iterations=5)
    assignments, centroids, _ = cluster_vectors(
        read_table(spark, data_dir, "embeddings"), config
    )
    inertia_by_cluster = dict(assignments.groupBy("cluster").sum("distance").collect())
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids.tolist()
    ]
    inertias = [inertia_by_cluster.get(cluster, 0) for cluster in range(len(centroids))]
    return assignments.select(
        "*",
        get(lit(inertias).cast("array<long>"), "cluster").alias("cluster_inertia"),
        lit(sum(inertias)).cast("long").alias("inertia"),
        get(lit(digests).cast("array<string>"), "cluster").alias("centroid_sha256"),
    )
