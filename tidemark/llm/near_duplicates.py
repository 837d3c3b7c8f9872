"""Cluster near-duplicate documents by the weighted Jaccard similarity of their shingle counts.

BagMinHash signatures are split into LSH bands, and documents that share a band's *bucket* are candidates.
Two candidates are linked if their exact multiset similarity reaches the threshold, and clusters are the
connected components of those links. Buckets are never capped and candidate pairs are never materialized. Instead,
documents are compared in *tiles* (partitions of bounded size), each of which emits only its cluster merges:

1. Each document is assigned to a tile with its likely duplicates, and to a second tile if it is in an oversized
   bucket. This merges a group of duplicates of any size at linear cost.
2. Buckets that still contain uncompared clusters are resolved exactly. A document that shares too few
   shingles with all other clusters combined cannot link to any of them, which prunes buckets caused by
   boilerplate. The rest are partitioned into *blocks*, and consecutive blocks form *bundles*. Two bundles are
   compared unless both belong to one cluster, using only bitmaps of a few bits per shingle, which filter out nearly
   all dissimilar pairs. Full text is then shuffled only to the blocks in which it still has a candidate match.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr

from tidemark.functions.nested import to_canonical_json
from tidemark.llm.arrays import RaggedArray, lengths_to_offsets, ranges
from tidemark.llm.bagminhash import WeightedSets, band_keys, shingle_bags
from tidemark.llm.bitmap_filter import parity_bitmaps, find_candidate_pairs
from tidemark.llm.tasks import (
    DOC_ID_EXPR,
    SLICE_BYTES,
    TEXT,
    Columns,
    map_groups,
    map_texts,
    written,
)
from tidemark.operators.groups import connected_groups
from tidemark.operators.joins import lookup
from tidemark.operators.timeline import get_max_row_per_group

# A document's contribution to block size: its shingle count, plus a fixed overhead that bounds blocks of tiny documents.
_LOAD_EXPR = "(size + 128)"
# Prevents rounding error from dropping pairs whose similarity is exactly the threshold.
_TOLERANCE = 1e-6
# The bitmaps of this many blocks use about as much memory as the texts of one block.
_BLOCKS_PER_BUNDLE = 16
# Small bitmap tiles are batched together, up to this size.
_BITMAP_POOL_BYTES = 32 << 10


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    bands, rows: a pair with similarity s is missed with probability (1 - s**rows)**bands; by default 3 in a
        million at the threshold, and 4 in 10**13 at 0.9.
    block_load: approximate number of shingles per block. Affects the execution plan but never the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 5
    block_load: int = 250_000

    @property
    def overlap_share(self) -> float:
        """Minimum overlap for two multisets to match, as a fraction of their combined size."""
        return self.threshold / (1 + self.threshold)


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the smallest id in the cluster), ``class_size`` and ``kept`` for each input row.

    Exactly one row per cluster is kept: the one with the smallest id (nulls last), with ties between different texts
    broken by smallest hash. Rows are linked by text only, so ids may be null or non-unique; a repeated row is a duplicate.

    Words are lowercased and texts are never truncated. A text shorter than one shingle matches only texts with the
    same words, so null and empty texts form one cluster. Other columns are ignored, and empty input returns no rows.
    """
    return _assign_clusters(_with_doc_key(docs), similarity).select(
        "doc_id", "class_id", "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return the rows of ``docs`` that `cluster_near_duplicates` marks as kept, unchanged."""
    keyed_df = _with_doc_key(docs)
    clusters = _assign_clusters(keyed_df, similarity)
    canonical_df = keyed_df.join(
        written(clusters.filter("NOT leads").select("key").distinct()),
        "key",
        "left_anti",
    )
    deduped_df = get_max_row_per_group(
        canonical_df.filter("is_ambiguous"),
        ["key"],
        [f"xxhash64({to_canonical_json('row')})"],
    )
    return (
        canonical_df.filter("is_ambiguous IS NULL")
        .unionByName(deduped_df)
        .select("row.*")
    )


def _with_doc_key(docs: DataFrame) -> DataFrame:
    """Pair each ``row`` with a document ``key``: its id, or a hash of id and text if the id is null or non-unique."""
    ambiguous_ids = (
        docs.groupBy(expr(DOC_ID_EXPR)).count().filter("count > 1 OR doc_id IS NULL")
    )
    rows = docs.selectExpr(DOC_ID_EXPR, "text", "struct(*) AS row")
    flagged_df = lookup(
        rows,
        written(ambiguous_ids.selectExpr("doc_id", "true AS is_ambiguous")),
        ["doc_id"],
        "left",
    )
    return flagged_df.selectExpr(
        "* EXCEPT (text)",
        "IF(is_ambiguous, xxhash64(doc_id, text), doc_id) AS key",
        TEXT,
    )


def _assign_clusters(keyed_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    edges = _find_similar_pairs(
        keyed_df.selectExpr("key AS doc_id", "text"), similarity
    )
    components = connected_groups(keyed_df.select("key", "doc_id"), "key", edges).drop(
        "group_size"
    )
    rank_expr = "struct(doc_id IS NULL AS is_unnamed, doc_id, key, monotonically_increasing_id() AS serial) AS rank"
    ranked_df = written(components.selectExpr("*", rank_expr))
    clusters = ranked_df.groupBy("group_key").agg(
        expr("min(rank) AS first"), expr("count(*) AS class_size")
    )
    return lookup(ranked_df, clusters, ["group_key"]).selectExpr(
        "key",
        "doc_id",
        "first.doc_id AS class_id",
        "class_size",
        "key = first.key AS leads",
        "rank = first AS kept",
    )


def _find_similar_pairs(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return enough edges to connect every cluster. Each ``doc_id`` must have a single distinct text."""
    members = _get_bucket_members(texts, similarity)
    candidates = written(
        lookup(texts, _assign_initial_tiles(members, similarity), ["doc_id"]).distinct()
    )
    tiled_docs = candidates.selectExpr(
        "explode(tiles) AS tile", "doc_id AS class_id", "buckets", "text"
    )
    edges = _merges(tiled_docs, similarity)

    primary_tiles = candidates.selectExpr(
        "doc_id", "tiles[0] AS home", "sha2(text, 256) AS content"
    )
    clusters = written(
        connected_groups(primary_tiles, "doc_id", edges).withColumnRenamed(
            "group_key", "class_id"
        )
    )
    edges = clusters.select("doc_id", "class_id")
    # Exact duplicates within a cluster have the same edges, so keep one representative from here on.
    representatives = get_max_row_per_group(
        clusters, ["class_id", "content"], ["doc_id"]
    ).drop("content")
    unresolved = _find_unresolved_members(lookup(members, representatives, ["doc_id"]))
    multisets = _build_shingle_multisets(unresolved, candidates, similarity)
    pending = _prune_candidates(unresolved, multisets, similarity)
    if not pending.filter("class_id != leader.class_id").isEmpty():
        bitmaps = _assign_bundle_tiles(pending, similarity).join(
            multisets.select("doc_id", "size", "bitmap"), "doc_id"
        )
        tiled_docs = _assign_block_tiles(bitmaps, similarity).join(candidates, "doc_id")
        edges = edges.union(
            _merges(
                tiled_docs.select("tile", "class_id", "buckets", "text"), similarity
            )
        )
    return edges


def _get_bucket_members(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the members of each ``bucket`` with two or more documents, with its ``load`` and a pseudorandom ``pivot``."""

    def compute_band_keys(batch: pa.RecordBatch) -> Columns:
        multisets = shingle_bags(batch["text"], similarity.shingle_words)
        keys = band_keys(multisets, similarity.bands, similarity.rows)
        return (
            batch["doc_id"],
            multisets.sizes,
            RaggedArray(
                keys.ravel(), np.arange(len(batch) + 1) * similarity.bands
            ).to_arrow(),
        )

    signatures = written(
        map_texts(
            texts,
            compute_band_keys,
            "doc_id BIGINT, size BIGINT, buckets ARRAY<BIGINT>",
        )
    )
    members = signatures.selectExpr("explode(buckets) AS bucket", "doc_id", "size")
    bucket_stats = members.groupBy("bucket").agg(
        expr(f"sum({_LOAD_EXPR}) AS load"),
        expr("min(xxhash64(doc_id)) AS pivot"),
        expr("count(*) > 1 AS shared"),
    )
    return written(
        lookup(members, bucket_stats.filter("shared").drop("shared"), ["bucket"])
    )


def _block_expr(
    group_col: str, load: str, similarity: SimilarityConfig, run: int = 1
) -> str:
    """Build SQL that hash-partitions a group's documents into blocks, or into ranges of ``run`` consecutive blocks."""
    return f"xxhash64({group_col}, pmod(xxhash64(doc_id, {group_col}), ceil({load} / {similarity.block_load})) DIV {run})"


def _with_blocks(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add the ``block`` of each document within its ``family``."""
    docs = written(docs)
    family_loads = docs.groupBy("family").agg(expr(f"sum({_LOAD_EXPR}) AS family_load"))
    return lookup(docs, family_loads, ["family"]).withColumn(
        "block", expr(_block_expr("family", "family_load", similarity))
    )


def _assign_initial_tiles(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each document's shared ``buckets`` and one or two ``tiles``. Secondary tiles span the primary ones."""
    docs = members.groupBy("doc_id").agg(
        expr("max(size) AS size"),
        expr("min(pivot) AS family"),
        expr("max(struct(load, bucket)) AS busiest"),
        expr("collect_set(bucket) AS buckets"),
    )
    secondary_tile = f"IF(busiest.load > {similarity.block_load}, {_block_expr('busiest.bucket', 'busiest.load', similarity)}, NULL)"
    tiles_expr = f"array_compact(array(block, {secondary_tile})) AS tiles"
    return _with_blocks(docs, similarity).selectExpr("doc_id", "buckets", tiles_expr)


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple clusters and tiles, with the largest cluster as ``leader``."""
    bucket_stats = members.groupBy("bucket").agg(
        expr("min(class_id) < max(class_id) AND min(home) < max(home) AS unsettled"),
        expr("max(struct(group_size, xxhash64(class_id) AS lot, class_id)) AS leader"),
        expr("min(size) AS smallest"),
    )
    unresolved = lookup(members, bucket_stats.filter("unsettled"), ["bucket"])
    return written(
        unresolved.select(
            "bucket", "doc_id", "size", "class_id", "group_size", "leader", "smallest"
        )
    )


def _build_shingle_multisets(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each member document's ``shingle`` and ``weight`` arrays, multiset ``size`` and ``bitmap``."""

    def count_shingles(batch: pa.RecordBatch) -> Columns:
        multisets = shingle_bags(batch["text"], similarity.shingle_words)
        array_columns = (
            multisets.elements,
            RaggedArray(multisets.weights, multisets.elements.offsets),
            parity_bitmaps(multisets),
        )
        return (
            batch["doc_id"],
            batch["class_id"],
            multisets.sizes,
            *(column.to_arrow() for column in array_columns),
        )

    texts = candidates.select("doc_id", "text").join(
        members.select("doc_id", "class_id").distinct(), "doc_id"
    )
    array_fields = "shingle ARRAY<BIGINT>, weight ARRAY<BIGINT>, bitmap ARRAY<BIGINT>"
    return written(
        map_texts(
            texts,
            count_shingles,
            f"doc_id BIGINT, class_id BIGINT, size BIGINT, {array_fields}",
        )
    )


def _prune_candidates(
    members: DataFrame, multisets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members that share enough shingles with other clusters to match the smallest viable candidate in their bucket."""
    shingles = multisets.selectExpr(
        "doc_id", "class_id", "inline(arrays_zip(shingle, weight))"
    )
    common_shingles = (
        shingles.groupBy("shingle")
        .agg(expr("min(class_id) < max(class_id) AS common"))
        .filter("common")
    )
    shared_weights = lookup(
        shingles.drop("class_id"), common_shingles, ["shingle"], "left_semi"
    )
    shared_weights = shared_weights.groupBy("doc_id").agg(expr("sum(weight) AS shared"))
    min_overlap = f"{similarity.overlap_share}D * (size + greatest(smallest, {similarity.threshold}D * size)) - {_TOLERANCE}"
    return written(
        members.join(shared_weights, "doc_id").filter(f"shared >= {min_overlap}")
    )


def _assign_bundle_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``block`` and a ``tile`` for each bundle pair that may contain a match in a bucket."""
    # Large clusters get dedicated blocks. Smaller ones are grouped by their largest leader, so they share a few blocks.
    is_large = f"bool_or(group_size * {_LOAD_EXPR} > {similarity.block_load})"
    docs = members.groupBy("doc_id").agg(
        expr("max(size) AS size"),
        expr(
            f"IF({is_large}, xxhash64(min(class_id)), xxhash64(max(leader))) AS family"
        ),
    )
    bundle_expr = f"{_block_expr('family', 'family_load', similarity, _BLOCKS_PER_BUNDLE)} AS bundle"
    assignments = members.join(
        _with_blocks(docs, similarity).selectExpr("doc_id", "block", bundle_expr),
        "doc_id",
    )
    bundle_keys = ["bucket", "bundle", "leads"]
    doc_cols = ["doc_id", "class_id", "block"]
    assignments = written(
        assignments.withColumn("leads", expr("class_id = leader.class_id")).select(
            *bundle_keys, *doc_cols
        )
    )
    bundles = assignments.select(bundle_keys).distinct()
    bundle_pairs = bundles.join(
        bundles.filter("NOT leads").selectExpr("bucket", "bundle AS other"), "bucket"
    )
    bundle_tiles = bundle_pairs.selectExpr(
        "bucket",
        "xxhash64(least(bundle, other), greatest(bundle, other)) AS tile",
        "stack(2, bundle, leads, other, false) AS (bundle, leads)",
    )
    # A document's buckets mostly map to the same tiles, so deduplicate the tiles before exploding them.
    member_tiles = lookup(
        assignments,
        bundle_tiles.groupBy(bundle_keys).agg(collect_set("tile").alias("tiles")),
        bundle_keys,
    )
    doc_tiles = member_tiles.groupBy(doc_cols).agg(
        expr("array_distinct(flatten(collect_set(tiles))) AS tiles")
    )
    return doc_tiles.selectExpr("explode(tiles) AS tile", *doc_cols)


def _assign_block_tiles(bitmaps: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and a ``tile`` for each block where a document has a candidate after bitmap filtering."""

    def find_candidate_blocks(batch: pa.RecordBatch) -> Columns:
        blocks, block_codes = np.unique(batch["block"].to_numpy(), return_inverse=True)
        has_candidate = np.zeros((len(batch), len(blocks)), bool)
        filter_inputs = (
            RaggedArray.of_lists(batch["bitmap"]),
            batch["size"].to_numpy(),
            batch["class_id"].to_numpy(),
        )
        for left, right in find_candidate_pairs(*filter_inputs, similarity.threshold):
            has_candidate[left, block_codes[right]] = has_candidate[
                right, block_codes[left]
            ] = True
        doc_idx, block_idx = np.nonzero(has_candidate)
        return (
            batch["doc_id"].take(doc_idx),
            batch["class_id"].take(doc_idx),
            blocks[block_codes[doc_idx]],
            blocks[block_idx],
        )

    schema = "doc_id BIGINT, class_id BIGINT, block BIGINT, other BIGINT"
    candidate_blocks = map_groups(
        bitmaps, "tile", find_candidate_blocks, schema, pool_bytes=_BITMAP_POOL_BYTES
    )
    tile_expr = "xxhash64(least(block, other), greatest(block, other)) AS tile"
    return written(
        candidate_blocks.selectExpr(tile_expr, "doc_id", "class_id").distinct()
    )


def _merges(visits: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Verify the candidates in each ``tile`` and return each merged ``class_id`` with the smaller id it merges into."""

    def verify_candidates(batch: pa.RecordBatch) -> Columns:
        old_ids = batch["class_id"].to_numpy()
        buckets = RaggedArray.of_lists(batch["buckets"])
        multisets = shingle_bags(batch["text"], similarity.shingle_words)
        new_ids = _merge_clusters(
            old_ids,
            multisets,
            WeightedSets(buckets, np.ones(len(buckets.values), np.int64)),
            similarity,
        )
        return list(
            np.unique(np.stack([old_ids, new_ids])[:, old_ids != new_ids], axis=1)
        )

    return written(
        map_groups(
            visits,
            "tile",
            verify_candidates,
            "class_id BIGINT, joins BIGINT",
            pool_bytes=SLICE_BYTES,
        )
    )


def _merge_clusters(
    labels: np.ndarray,
    multisets: WeightedSets,
    buckets: WeightedSets,
    similarity: SimilarityConfig,
) -> np.ndarray:
    labels, sizes = labels.copy(), multisets.sizes
    shingle_index = _OverlapIndex(multisets)
    bucket_index = _OverlapIndex(buckets)
    max_overlap = shingle_index.shared.sizes
    for doc_idx in np.flatnonzero(
        max_overlap >= similarity.threshold * sizes - _TOLERANCE
    ):
        min_overlap = similarity.overlap_share * (sizes + sizes[doc_idx]) - _TOLERANCE
        is_candidate = (labels != labels[doc_idx]) & (
            np.minimum(max_overlap, max_overlap[doc_idx]) >= min_overlap
        )
        candidates = doc_idx + np.flatnonzero(is_candidate[doc_idx:])
        if len(candidates) and len(
            candidates := candidates[bucket_index.between(doc_idx, candidates) > 0]
        ):
            matches = candidates[
                shingle_index.between(doc_idx, candidates) >= min_overlap[candidates]
            ]
            labels_to_merge = np.append(labels[matches], labels[doc_idx])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels


class _OverlapIndex:
    """Index for exact one-to-many multiset intersection sizes. Elements unique to one multiset are excluded."""

    def __init__(self, multisets: WeightedSets):
        _, codes, doc_freqs = np.unique(
            multisets.elements.values, return_inverse=True, return_counts=True
        )
        shared_idx = np.flatnonzero(doc_freqs[codes] > 1)
        self.shared = WeightedSets(
            RaggedArray(
                codes[shared_idx],
                np.searchsorted(shared_idx, multisets.elements.offsets),
            ),
            multisets.weights[shared_idx],
        )
        self._weight_in_one = np.zeros(len(doc_freqs), np.int64)

    def between(self, query_idx: int, candidates: np.ndarray) -> np.ndarray:
        (codes, offsets), weights = self.shared
        query_slice = slice(offsets[query_idx], offsets[query_idx + 1])
        lengths = offsets[candidates + 1] - offsets[candidates]
        candidate_positions = ranges(offsets[candidates], lengths)
        self._weight_in_one[codes[query_slice]] = weights[query_slice]
        overlaps = np.minimum(
            self._weight_in_one[codes[candidate_positions]],
            weights[candidate_positions],
        )
        self._weight_in_one[codes[query_slice]] = 0
        return np.diff(lengths_to_offsets(overlaps)[lengths_to_offsets(lengths)])
