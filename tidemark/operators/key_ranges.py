"""Range partitioning of a table's keys, with contiguous ranges that split as the table grows.

Keys that change together tend to sort together: new ids are the highest, and a repository's rows share a
prefix. Unlike hash buckets, ranges keep those in few partitions, and one can be split without rewriting the others.
"""

from __future__ import annotations

import itertools
import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType

from tidemark.functions.nested import JSON_TIME_OPTIONS, to_canonical_json
from tidemark.functions.sql import bisect_right_expr, literal

_SAMPLES_PER_RANGE = 200
_SEED = 1


@dataclass(frozen=True)
class KeyRanges:
    """Key ranges, where ``names[i]`` covers the keys from ``cuts[i - 1]`` (inclusive) to ``cuts[i]`` (exclusive).

    Keys are structs and ``cuts`` are boundary keys as JSON. The outer ranges are unbounded, so every key is covered.
    """

    names: Sequence[str] = ("0",)
    cuts: Sequence[str] = ()

    def range_of(self, key_expr: str, key_type: DataType) -> str:
        """Build SQL for the name of a key's range, using binary search over the boundaries to avoid a shuffle."""
        bounds_expr = _from_json_expr(
            literal(f"[{','.join(self.cuts)}]"), ArrayType(key_type)
        )
        names_expr = _from_json_expr(
            literal(json.dumps(self.names)), ArrayType(StringType())
        )
        return f"get({names_expr}, {bisect_right_expr(bounds_expr, len(self.cuts), key_expr)})"

    def split(self, keys_df: DataFrame, num_ranges: int) -> KeyRanges:
        """Split the ranges with rows in ``keys_df`` (column ``key``) into about ``num_ranges`` balanced ones in total.

        Sampling only picks the boundaries. Equal keys are never separated, so a hot key ends up in its own range.
        """
        key_type = keys_df.schema["key"].dataType
        key_json = to_canonical_json("key")
        sample_df = keys_df.sample(
            min(1.0, num_ranges * _SAMPLES_PER_RANGE / max(keys_df.count(), 1)), _SEED
        )
        # A boundary that does not round-trip through JSON could fall into a neighbouring range.
        candidates_df = sample_df.filter(
            f"{_from_json_expr(key_json, key_type)} <=> key"
        )
        rank = "rank() OVER (PARTITION BY name ORDER BY key)"
        size = "count(*) OVER (PARTITION BY name)"
        bucketed_df = candidates_df.selectExpr(
            "key", f"{self.range_of('key', key_type)} AS name"
        ).selectExpr(
            "*",
            f"({rank} - 1) * greatest(2, bigint(round({size} / {_SAMPLES_PER_RANGE}))) DIV {size} AS piece",
        )
        bounds_df = (
            bucketed_df.filter("piece > 0")
            .groupBy("name", "piece")
            .agg(F.min("key").alias("key"))
        )
        split_points = defaultdict(list)
        for name, _, bound in sorted(
            bounds_df.selectExpr("name", "piece", key_json).collect()
        ):
            split_points[name].append(bound)

        new_names, lower_bounds = map(str, itertools.count(len(self.names))), []
        for name, bound in zip(self.names, [None, *self.cuts], strict=True):
            lower_bounds += [
                (name, bound),
                *((next(new_names), new_bound) for new_bound in split_points[name]),
            ]
        return KeyRanges(
            [name for name, _ in lower_bounds], [bound for _, bound in lower_bounds[1:]]
        )


def _from_json_expr(json_expr: str, data_type: DataType) -> str:
    return f"from_json({json_expr}, {literal(data_type.json())}, {JSON_TIME_OPTIONS})"
