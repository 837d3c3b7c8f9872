"""Corpus pipeline from raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Every stage takes (spark, docs, sf_dir). All but the last return rows of ``documents`` unchanged, including
any extra columns regardless of their names. Every stage processes texts without truncation, treats a null
language or source as a distinct value, keeps rows with a null id unless they are filtered on their text,
and returns an empty table for empty input. Duplicate rows are kept or dropped together, except that
`near_dedup` keeps only one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.decontamination import drop_contaminated
from tidemark.llm.mixing import mix_sources
from tidemark.llm.near_duplicates import drop_near_duplicates
from tidemark.llm.quality import drop_low_quality
from tidemark.llm.queries import export_tokens, read_table, build_round_robin_mixture
from tidemark.llm.tasks import written


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules (including null and empty texts) or are outliers in their group."""
    return drop_low_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of exact duplicates, near duplicates or duplicate rows."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote or paraphrase a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times so that every source, including null, meets its target weight."""
    return mix_sources(docs, build_round_robin_mixture(docs))


def token_output(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to the shared directory and return one row per document copy. Null text counts as empty."""
    return export_tokens(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
    ("token_output", token_output),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is materialized as Parquet and may be empty."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
