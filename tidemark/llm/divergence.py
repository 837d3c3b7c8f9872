"""Pairwise vocabulary distances between the sources of a language, and each source's most distinctive terms.

Within one source a term's smoothed probability depends only on its count, so a source is stored as
*levels*: one bitmap per count, marking the terms with that count. For two sources, the popcount of the
bitwise AND of two levels is the number of terms with that pair of counts. Their L1 distance is the sum of
these joint counts, each weighted by the absolute difference of the two probabilities. Level zero is never
stored; it is the complement of the other levels.

A language's terms are hash-partitioned into blocks and its sources into bands. Each task compares two bands
over one block, so no single task has to hold a large source or vocabulary. All arithmetic uses integers.
"""

from __future__ import annotations

import itertools
import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tidemark.llm.arrays import RaggedArray, changes, lengths_to_offsets, ranges
from tidemark.llm.tasks import (
    TEXT,
    Columns,
    map_batches,
    map_groups,
    rebatch_by_text_size,
    written,
)
from tidemark.operators.joins import lookup

_GROUP_KEY_EXPRS = (
    "coalesce(string(lang), '') AS lang",
    "coalesce(string(source), '') AS source",
)
_IS_TERM_BYTE = bytes(
    byte > 0x7F or chr(byte) in string.ascii_letters for byte in range(256)
)
# Bytes of text per batch of partial counts. Larger batches emit fewer duplicate terms but use more memory.
_COUNT_BATCH_BYTES = 8 << 20
_RANK_EXPR = (
    "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank"
)


@dataclass(frozen=True)
class AuditConfig:
    """Settings for vocabulary selection and probability smoothing.

    min_documents: minimum document frequency for a term to be included in its language's vocabulary.
    smoothing, scale: a term with count c out of N, in a vocabulary of V terms, has the fixed-point probability
        1 + floor(scale * (c + smoothing) / (N + smoothing * V)).
    top_terms: number of terms reported per source.
    block_terms, band_sources: approximate terms per block and sources per band. They do not affect the result.
    """

    min_documents: int = 30
    smoothing: int = 5
    scale: int = 10**9
    top_terms: int = 50
    block_terms: int = 16_384
    band_sources: int = 32

    def __post_init__(self):
        if min(self.smoothing, self.scale, self.block_terms, self.band_sources) < 1:
            raise ValueError(
                "smoothing, scale, block_terms and band_sources must be 1 or more"
            )

    def probability(self, count: str, total: str) -> str:
        """Return the SQL expression for the smoothed probability. Requires an ``n_terms`` column.

        Decimal arithmetic is slow, so it is only used where a long would overflow.
        """
        numer = f"({count} + {self.smoothing}L)"
        denom = f"greatest({total} + {self.smoothing}L * n_terms, 1)"
        branches = (
            f"{value} * {self.scale}L DIV {denom}"
            for value in (numer, f"CAST({numer} AS DECIMAL(19))")
        )
        return f"(1 + IF({numer} < {2**63 // self.scale}, {', '.join(branches)}))"


DEFAULT_AUDIT_CONFIG = AuditConfig()


class SourceProfiles:
    """Term counts per language and source, computed in a single pass over the corpus text.

    A term is a run of ASCII letters and non-ASCII characters, with only A to Z lower-cased. A null text,
    language or source is treated as an empty string, and texts are never truncated. Sources without terms
    are still included. Ids are ignored, and duplicate rows count as separate documents. Other columns are
    ignored, and an empty input yields no sources.

    vocabulary: one row per ``lang`` and retained ``term``, with its ``lang_count`` and its id (``block``, ``bit``).
    counts: the same columns for each ``source`` containing the term, plus its ``count`` in that source.
    sources: one row per ``lang`` and ``source``, with its ``total`` and the language's ``lang_total`` and ``n_terms``.
    """

    def __init__(self, docs: DataFrame, config: AuditConfig = DEFAULT_AUDIT_CONFIG):
        self._audit = config
        schema = (
            "lang STRING, source STRING, term STRING, count BIGINT, documents BIGINT"
        )
        partial_counts = map_batches(
            docs.selectExpr(*_GROUP_KEY_EXPRS, TEXT), _count_terms, schema
        )
        sums = F.sum("count").alias("count"), F.sum("documents").alias("documents")
        term_counts = written(
            partial_counts.groupBy("lang", "source", "term").agg(*sums)
        )
        self.vocabulary = written(
            self._numbered(term_counts.groupBy("lang", "term").agg(*sums))
        )
        self.counts = written(
            lookup(term_counts.drop("documents"), self.vocabulary, ["lang", "term"])
        )

        all_counts = docs.selectExpr(*_GROUP_KEY_EXPRS, "0L AS count").union(
            self.counts.select("lang", "source", "count")
        )
        totals = written(
            all_counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
        )
        sources_and_terms = totals.selectExpr("lang", "total").union(
            self.vocabulary.selectExpr("lang", "NULL")
        )
        lang_stats = sources_and_terms.groupBy("lang").agg(
            expr("sum(total) AS lang_total"),
            expr("count(total) AS n_sources"),
            expr("count_if(total IS NULL) AS n_terms"),
        )
        self.sources = written(lookup(totals, lang_stats, ["lang"]))

    def level_bitmaps(self) -> DataFrame:
        """Return ``levels`` per ``lang``, ``source`` and ``block``: the non-zero 64-bit words of each count bitmap."""
        keys = ("lang", "source", "block")
        words = self.counts.repartition(*keys).groupBy(
            *keys, expr("shiftright(bit, 6) AS word"), "count"
        )
        words = words.agg(expr("bit_or(shiftleft(1L, bit % 64)) AS bits"))
        return words.groupBy(*keys).agg(
            expr("collect_list(struct(word, count, bits)) AS levels")
        )

    def distances(self) -> DataFrame:
        """Return the L1 distance (``value``) from each source to every other source (``item``) in its language.

        ``rank`` orders by descending distance, with ties broken by source name.
        """
        config = self._audit
        blocks = self.vocabulary.groupBy("lang", "block").agg(expr("count(*) AS width"))
        source_blocks = self.sources.selectExpr(
            "*", f"explode(sequence(0, {self._blocks} - 1)) AS block"
        )
        source_blocks = lookup(source_blocks, blocks, ["lang", "block"], "left")
        source_blocks = lookup(
            source_blocks, self.level_bitmaps(), ["lang", "source", "block"], "left"
        ).selectExpr(
            *("lang", "source", "block"),
            "zeroifnull(width) AS width",
            "coalesce(levels.word, array()) AS word",
            "coalesce(levels.bits, array()) AS bits",
            f"coalesce(transform(levels.count, count -> {config.probability('count', 'total')}), array()) AS p",
            f"{config.probability('0', 'total')} AS p_absent",
            f"ceil(n_sources / {config.band_sources}) AS bands",
            "pmod(xxhash64(source), bands) AS band",
        )
        tiled = source_blocks.selectExpr(
            "*", "explode(sequence(0, bands - 1)) AS partner"
        ).selectExpr(
            "*",
            "xxhash64(lang, block, least(band, partner), greatest(band, partner)) AS tile",
        )
        partials = map_groups(
            tiled,
            "tile",
            _compare_sources,
            "lang STRING, one STRING, other STRING, value BIGINT",
        )
        pair_totals = partials.groupBy("lang", "one", "other").agg(
            F.sum("value").alias("value")
        )
        symmetric = pair_totals.selectExpr(
            "lang", "stack(2, one, other, other, one) AS (source, item)", "value"
        )
        return symmetric.selectExpr("*", _RANK_EXPR)

    def telling_terms(self) -> DataFrame:
        """Return each source's most overrepresented terms (``item``) relative to its language.

        ``value`` is the difference in probability. Ties in ``rank`` are broken by the term's byte order.
        """
        config = self._audit
        excess = f"{config.probability('count', 'total')} - {config.probability('lang_count', 'lang_total')}"
        terms = lookup(self.counts, self.sources, ["lang", "source"])
        terms = terms.selectExpr(
            "lang", "source", "term AS item", f"{excess} AS value"
        ).filter("value > 0")
        return terms.selectExpr("*", _RANK_EXPR).filter(f"rank <= {config.top_terms}")

    @property
    def _blocks(self) -> str:
        return f"greatest(ceil(n_terms / {self._audit.block_terms}), 1)"

    def _numbered(self, terms: DataFrame) -> DataFrame:
        """Filter terms by document frequency and assign each a block and a bit position.

        Terms of similar frequency get adjacent bits, so that each bitmap word spans few levels.
        """
        frequent = written(terms.filter(f"documents >= {self._audit.min_documents}"))
        with_vocab_size = lookup(
            frequent,
            frequent.groupBy("lang").agg(expr("count(*) AS n_terms")),
            ["lang"],
        )
        with_block = with_vocab_size.selectExpr(
            "*", f"pmod(xxhash64(term), {self._blocks}) AS block"
        )
        bit_expr = "row_number() OVER (PARTITION BY lang, block ORDER BY count, term) - 1 AS bit"
        return with_block.selectExpr(
            "lang", "term", "count AS lang_count", "block", bit_expr
        )


def audit_sources(
    docs: DataFrame, config: AuditConfig = DEFAULT_AUDIT_CONFIG
) -> DataFrame:
    """Return the union of the `SourceProfiles` distances (``part`` is ``pair``) and distinctive terms (``term``)."""
    profiles = SourceProfiles(docs, config)
    pairs, terms = (
        df.select("lang", "source", lit(part).alias("part"), "item", "value", "rank")
        for part, df in (
            ("pair", profiles.distances()),
            ("term", profiles.telling_terms()),
        )
    )
    return written(pairs.union(terms))


def terms_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts, returning all terms in order and the index of the text each came from."""
    data, offsets = RaggedArray.of_bytes(pc.ascii_lower(texts))
    in_term = np.frombuffer(data.tobytes().translate(_IS_TERM_BYTE), bool)
    continues = np.zeros(len(data) + 1, bool)
    continues[1:-1] = in_term[1:] & in_term[:-1]
    continues[offsets] = False
    starts = np.flatnonzero(in_term & ~continues[:-1])
    ends = np.flatnonzero(in_term & ~continues[1:]) + 1
    buffers = pa.py_buffer(lengths_to_offsets(ends - starts)), pa.py_buffer(
        data[in_term]
    )
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    return pa.LargeStringArray.from_buffers(len(starts), *buffers), text_indices


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in rebatch_by_text_size(batches, _COUNT_BATCH_BYTES):
        rows = batch.sort_by([("lang", "ascending"), ("source", "ascending")])
        is_group_start = changes(
            *(
                rows[name].dictionary_encode().indices.to_numpy()
                for name in ("lang", "source")
            )
        )
        terms, text_indices = terms_of(rows["text"])
        if not len(terms):
            continue
        encoded = terms.dictionary_encode()
        # Sorting by term and then by text makes the occurrences of a term within one source contiguous.
        keys, counts = np.unique(
            encoded.indices.to_numpy().astype(np.int64) << 32 | text_indices,
            return_counts=True,
        )
        codes = keys >> 32
        text_indices = keys & 0xFFFFFFFF
        run_starts = np.flatnonzero(
            changes(codes, np.cumsum(is_group_start)[text_indices])
        )
        yield (
            rows["lang"].take(text_indices[run_starts]),
            rows["source"].take(text_indices[run_starts]),
            encoded.dictionary.take(codes[run_starts]).cast(pa.string()),
            np.add.reduceat(counts, run_starts),
            np.diff(run_starts, append=len(codes)),
        )


class ProbabilityLevels(NamedTuple):
    """The levels of one source in one block: each level's ``bits`` and probability ``p``, grouped by bitmap word."""

    bits: RaggedArray
    p: np.ndarray

    @classmethod
    def completed(
        cls,
        word: np.ndarray,
        bits: np.ndarray,
        p: np.ndarray,
        width: int,
        p_absent: int,
    ) -> ProbabilityLevels:
        """Build from the stored levels, adding level zero as their complement over the block's ``width`` terms."""
        absent = np.packbits(
            np.arange(-(-width // 64) * 64) < width, bitorder="little"
        ).view("<u8")
        np.bitwise_and.at(absent, word, ~bits)
        word = np.concatenate([word, np.arange(len(absent))])
        order = np.argsort(word)
        bits = np.concatenate([bits, absent])
        p = np.concatenate([p, np.full(len(absent), p_absent)])
        return cls(
            RaggedArray(bits[order], lengths_to_offsets(np.bincount(word))), p[order]
        )

    def distance(self, other: ProbabilityLevels) -> int:
        """Return the L1 distance between the two sources' probabilities over the block's terms."""
        words = self.bits.owners
        repeats = other.bits.lengths[words]
        other_indices = ranges(other.bits.offsets[words], repeats)
        joint_counts = np.bitwise_count(
            np.repeat(self.bits.values, repeats) & other.bits.values[other_indices]
        )
        return int(
            joint_counts @ np.abs(np.repeat(self.p, repeats) - other.p[other_indices])
        )


def _compare_sources(rows: pa.RecordBatch) -> Columns:
    words, bits, p = (
        RaggedArray.of_lists(rows[name]) for name in ("word", "bits", "p")
    )
    sources = rows.drop_columns(["word", "bits", "p"]).to_pylist()
    for i, row in enumerate(sources):
        stored_levels = words.row(i), bits.row(i).view(np.uint64), p.row(i)
        row["levels"] = ProbabilityLevels.completed(
            *stored_levels, row["width"], row["p_absent"]
        )
        row["is"], row["meets"] = (
            (row["lang"], row["block"], row[band_col])
            for band_col in ("band", "partner")
        )
    pairs = [
        (
            left["lang"],
            left["source"],
            right["source"],
            left["levels"].distance(right["levels"]),
        )
        for left, right in itertools.combinations(
            sorted(sources, key=lambda row: row["source"]), 2
        )
        if (left["meets"], right["meets"]) == (right["is"], left["is"])
    ]
    return [[pair[column] for pair in pairs] for column in range(4)]
