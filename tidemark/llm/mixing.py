"""Mix sources to target weights using pivotal sampling.

A source's target determines its sampling rate, the expected number of copies of each of its documents.
Bernoulli sampling on the fractional part of that rate would miss the target by many documents. The pivotal method
(Deville and Tillé, 1998) instead randomly transfers expected words between two undecided documents until one
has inclusion probability 0 or 1. Each step preserves both the total and each document's expectation, so a
source ends within half a document of its target.

Documents are hash-partitioned across the leaves of a tree. Each node samples its own documents and passes
the one left undecided to its parent, so a source of any size is distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    least,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from tidemark.llm.quality import WORD_PATTERN
from tidemark.llm.tasks import DOC_ID_EXPR, Columns, map_groups, written
from tidemark.operators.changes import ROW_TEXT_EXPR
from tidemark.operators.joins import lookup
from tidemark.operators.timeline import apply_keyed_window

# Rows with the same key form one sampling unit. Each unit gets an integer number of copies, split among its rows.
_UNIT_KEY = ("doc_id", "source", "text_hash")
_UNIT_KEY_EXPRS = (
    DOC_ID_EXPR,
    "string(source) AS source",
    "xxhash64(text) AS text_hash",
)
_PIVOTAL_SCHEMA = (
    "doc_id BIGINT, source STRING, text_hash BIGINT, "
    "n_rows BIGINT, mass BIGINT, whole BIGINT, node BIGINT, chance DOUBLE"
)


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and sampling settings for a mixture.

    weights: a mapping by source, or a DataFrame of ``source`` and ``weight``. Sources without a positive weight
        are excluded.
    total_share: word count of the output, as a multiple of the word count of the input.
    max_epochs: cap on a source's output, as a multiple of its word count. The excess is redistributed to the
        other sources by weight.
    fan_in: number of documents per node of the sampling tree.
    """

    weights: Mapping[str | None, float] | DataFrame
    total_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    fan_in: int = 4096

    def __post_init__(self):
        if self.fan_in < 2 or self.total_share < 0 or self.max_epochs < 0:
            raise ValueError(
                "fan_in must be 2 or more, and total_share and max_epochs must not be negative"
            )


def plan_mix(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute the number of copies of each document in the mixture.

    Returns one row per input row: ``doc_id``, ``source``, its ``size`` in words, the ``source_size`` and
    ``target`` of its source, its ``copies``, and the words ``taken``. The result is deterministic for given
    rows and seed, regardless of row order or partitioning.

    A null or empty text has size 0 and is sampled at its source's rate. Null sources and ids are treated as
    ordinary values. Rows with the same id, source and text split their copies as evenly as possible.
    Texts are never truncated. Other columns are ignored, and an empty input yields an empty plan.
    """
    sizes, targets, copies = _compute_allocation(docs, config)
    plan = lookup(_distribute_copies(sizes, copies), targets, ["source"])
    return plan.selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        "copies * size AS taken",
    )


def mix_sources(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the rows of ``docs`` unchanged, each repeated the number of times computed by `plan_mix`."""
    copies = _compute_allocation(docs, config)[2].filter("copies > 0")
    rows = docs.selectExpr(*_UNIT_KEY_EXPRS, "struct(*) AS row")
    return _distribute_copies(rows, copies).selectExpr(
        "inline(array_repeat(row, int(copies)))"
    )


def compute_source_targets(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add a ``target`` column to a DataFrame with one row per ``source`` and its ``source_size``.

    Uses water-filling: sources reach their caps in order of size divided by weight. Assuming that all sources
    before a given one are capped yields a candidate level in words per unit of weight; the maximum is the true level.
    """
    weights = config.weights
    if not isinstance(weights, DataFrame):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = sources.sparkSession.createDataFrame(
            weight_rows, "source STRING, weight DOUBLE"
        )
    weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(expr("double(sum(weight)) AS weight"))
    )
    cap = col("source_size") * config.max_epochs
    weight = col("weight")
    global_window = Window.partitionBy()
    cap_window = Window.orderBy(cap / weight, "source")
    capped_words = F.sum(when(weight.isNotNull(), cap)).over(
        cap_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    uncapped_weight = F.sum(weight).over(
        Window.orderBy((cap / weight).desc(), desc("source"))
    )
    remaining = config.total_share * F.sum("source_size").over(
        global_window
    ) - zeroifnull(capped_words)
    levels = lookup(sources, weights, ["source"], "left").withColumn(
        "level", remaining / uncapped_weight
    )
    target = least(
        cap.cast("double"), zeroifnull(weight * F.max("level").over(global_window))
    )
    return levels.select(*sources.columns, target.alias("target"))


def pivotal_sample(
    nodes: list[int], sizes: list[int], probs: list[float], uniforms: list[float]
) -> list[float]:
    """Apply sequential pivotal sampling to each run of equal ``nodes``.

    Returns the updated inclusion probabilities, of which at most one per run remains fractional.
    """
    probs, pivot = list(probs), None
    for i, (node, size, u) in enumerate(zip(nodes, sizes, uniforms, strict=True)):
        if size == 0:
            probs[i] = float(u < probs[i])
        elif pivot is None or nodes[pivot] != node:
            pivot = i
        else:
            expected = probs[pivot] * sizes[pivot] + probs[i] * size
            # Upper and lower bounds on the current document's expected words after the transfer.
            upper = min(expected, size)
            lower = max(expected - sizes[pivot], 0.0)
            current_wins = u * (upper - lower) < probs[i] * size - lower
            winner, loser = (i, pivot) if current_wins else (pivot, i)
            if expected >= sizes[winner]:
                probs[winner], probs[loser], pivot = (
                    1.0,
                    (expected - sizes[winner]) / sizes[loser],
                    loser,
                )
            else:
                probs[winner], probs[loser], pivot = (
                    expected / sizes[winner],
                    0.0,
                    winner,
                )
    return probs


def _compute_allocation(
    docs: DataFrame, config: MixtureConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the size of each row, the target of each source, and the number of copies of each sampling unit."""
    size_expr = f"bigint(regexp_count(coalesce(text, ''), {WORD_PATTERN})) AS size"
    sizes = written(docs.selectExpr(*_UNIT_KEY_EXPRS, size_expr))
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    targets = written(compute_source_targets(sources, config))

    expected_copies = "(n_rows * zeroifnull(try_divide(target, source_size)))"
    hash_args = f"{', '.join(_UNIT_KEY)}, {config.seed}"
    units = sizes.groupBy(*_UNIT_KEY).agg(
        count("*").alias("n_rows"), F.max("size").alias("mass")
    )
    undecided = lookup(units, targets, ["source"]).selectExpr(
        *_UNIT_KEY,
        "n_rows",
        "mass",
        f"floor({expected_copies}) AS whole",
        f"pmod(xxhash64({hash_args}), ceil(n_docs / {config.fan_in})) AS node",
        f"{expected_copies} % 1 AS chance",
    )
    max_docs = targets.agg(F.max("n_docs")).first()[0] or 0
    level = 1
    decided_dfs = []
    while True:
        keyed = undecided.selectExpr(
            "*",
            "xxhash64(source, node) AS place",
            f"xxhash64({hash_args}, {level}) AS lot",
        )
        sampled = written(
            map_groups(
                keyed,
                "place",
                _pivotal_sample_rows,
                _PIVOTAL_SCHEMA,
                order=["lot"],
                pool_bytes=1 << 20,
            )
        )
        if config.fan_in**level >= max_docs:
            break
        decided_dfs.append(sampled.filter("chance IN (0, 1)"))
        undecided = sampled.filter("chance NOT IN (0, 1)").withColumn(
            "node", expr(f"node DIV {config.fan_in}")
        )
        level += 1
    for decided_df in decided_dfs:
        sampled = sampled.union(decided_df)
    # The last undecided document at a root cannot be paired. Rounding it minimizes the deviation from the target.
    return (
        sizes,
        targets,
        sampled.selectExpr(
            *_UNIT_KEY, "n_rows", "whole + bigint(round(chance)) AS copies"
        ),
    )


def _distribute_copies(rows: DataFrame, units: DataFrame) -> DataFrame:
    """Join rows to their sampling units and split each unit's ``copies`` evenly among its rows."""
    unique_rows = lookup(rows, units.filter("n_rows = 1"), _UNIT_KEY)
    if (duplicate_units := units.filter("n_rows > 1")).isEmpty():
        return unique_rows
    # The serial is only a tiebreaker for identical rows, so that a very large unit can be numbered across tasks.
    duplicates = lookup(rows, duplicate_units, _UNIT_KEY).selectExpr(
        "*", f"xxhash64({ROW_TEXT_EXPR}) AS content"
    )
    duplicates = written(duplicates.withColumn("serial", monotonically_increasing_id()))
    numbered = apply_keyed_window(
        duplicates,
        _UNIT_KEY,
        ["content", "serial"],
        lambda df, window: window.number(df, "place"),
    )
    row_copies = expr("copies DIV n_rows + int(place <= copies % n_rows)")
    return unique_rows.union(
        numbered.withColumn("copies", row_copies).select(unique_rows.columns)
    )


def _pivotal_sample_rows(rows: pa.RecordBatch) -> Columns:
    # The high bits of the `lot` hash determine the sort order, so its low bits can serve as the uniform random draw.
    uniforms = (rows["lot"].to_numpy() & 0xFFFFFFFF) / 2**32
    probs = pivotal_sample(
        *(rows[name].to_numpy().tolist() for name in ("place", "mass", "chance")),
        uniforms.tolist(),
    )
    return [
        *(rows[name] for name in (*_UNIT_KEY, "n_rows", "mass", "whole", "node")),
        np.clip(probs, 0, 1),
    ]
