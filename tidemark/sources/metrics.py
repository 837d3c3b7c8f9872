"""Tables for the cloud-metrics service.

A connection lists its series, requests each statistic of each series under a sequential query id, and
receives parallel arrays of timestamps and values per query id.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame

from tidemark.functions.faults import missing
from tidemark.functions.reshape import pairs_to_map
from tidemark.functions.sql import array_of, literal, regex_full_match
from tidemark.operators.conform import add_validation_errors
from tidemark.operators.series import STATISTICS, explode_series, has_dimensions
from tidemark.operators.timeline import apply_keyed_window
from tidemark.sources.landing import LandedFeed, Landing
from tidemark.sources.table import (
    ALL_SCOPES,
    LINEAGE,
    Mode,
    SourceTable,
    scope_condition,
)

SERIES = "metric_series"
RESULTS = "metric_results"
SERIES_KEY_COLUMNS = ("listing_id", "list_position")
ALL_STATISTICS = tuple(STATISTICS)
QUERY_KEY_COLUMNS = ["listing_id", "query_id"]

_DATA_POINT_COLUMNS = (
    "namespace",
    "metric_name",
    "timestamp",
    "value",
    "statistic",
    "unit",
    "dimensions",
    "region",
)


def read_listed_series(landing: Landing) -> DataFrame:
    """Read the listed series and normalize their dimensions into a map."""
    return landing.read(SERIES).selectExpr(
        "* EXCEPT (dimensions)", f"{pairs_to_map('dimensions')} AS dimensions"
    )


def filter_contiguous_series(series_df: DataFrame) -> DataFrame:
    """Keep each listing's series up to the first gap in ``list_position``."""
    listed_df = series_df.filter("list_position > 0")
    order_by = ["list_position"]
    numbered_df = apply_keyed_window(
        listed_df,
        ["listing_id"],
        order_by,
        lambda df, window: window.number(df, "_count"),
        order_by,
    )
    return numbered_df.filter("_count = list_position").drop("_count")


def plan_queries(
    series_df: DataFrame,
    namespace: str = ALL_SCOPES,
    dimensions: Mapping[str, str] | None = None,
    statistics: Sequence[str] = ALL_STATISTICS,
) -> DataFrame:
    """Return one query per statistic for each series that matches ``namespace`` and ``dimensions``.

    Within a listing, queries get the ids ``m1``, ``m2`` and so on, in series order. Without a filter, a
    series is ranked by its list position, so the ids do not depend on how much of the listing has landed.
    """
    if unknown_statistics := set(statistics) - STATISTICS.keys():
        raise ValueError(
            f"unknown statistics {sorted(unknown_statistics)}; choose from {list(STATISTICS)}"
        )
    if namespace == ALL_SCOPES and not dimensions:
        ranked_df = series_df.filter("list_position > 0").selectExpr(
            "*", "bigint(list_position) AS _rank"
        )
    else:
        namespace_df = series_df.filter(scope_condition("namespace", namespace))
        filtered_df = namespace_df.filter(
            has_dimensions("dimensions", dimensions or {})
        )
        ranked_df = apply_keyed_window(
            filtered_df,
            ["listing_id"],
            ["list_position"],
            lambda df, window: window.number(df, "_rank"),
        )
    exploded_df = ranked_df.selectExpr(
        "*", f"posexplode({array_of(map(literal, statistics))}) AS (_index, statistic)"
    )
    return exploded_df.selectExpr(
        "* EXCEPT (_rank, _index)",
        f"concat('m', (_rank - 1) * {len(statistics)} + _index + 1) AS query_id",
    )


def explode_data_points(results_df: DataFrame, queries_df: DataFrame) -> DataFrame:
    """Join results to their queries from `plan_queries` and explode them into one row per data point."""
    points_df = explode_series(
        results_df.join(queries_df, QUERY_KEY_COLUMNS).drop("query_id"),
        "point_times",
        "point_values",
    )
    return points_df.selectExpr(
        "* EXCEPT (fetched_at, result_id, position)",
        f"struct(fetched_at, result_id, position, listing_id) AS {LINEAGE}",
    )


def find_unmatched_results(results_df: DataFrame, queries_df: DataFrame) -> DataFrame:
    """Return results that match no query yet but could once more of their listing has landed."""
    return (
        results_df.filter(regex_full_match("query_id", r"m[1-9]\d*"))
        .join(queries_df, QUERY_KEY_COLUMNS, "left_anti")
        .select(results_df.columns)
    )


@dataclass(frozen=True, kw_only=True, eq=False)
class DataPointTable(SourceTable):
    """Metric results in long format. The fields describe the request, which determines what each query id refers to."""

    namespace: str = ALL_SCOPES
    dimensions: Mapping[str, str] = field(default_factory=dict)
    statistics: Sequence[str] = ALL_STATISTICS

    @property
    def landed_feeds(self) -> list[LandedFeed]:
        """The results and series feeds. Listings add no rows to the stream, but each new one triggers a batch."""
        return [LandedFeed(RESULTS), LandedFeed(SERIES, where="listing_id IS NULL")]

    def requested(
        self, options: Mapping[str, Any]
    ) -> tuple[DataPointTable, dict[str, Any]]:
        request_options = {
            name: options[name]
            for name in ("namespace", "dimensions", "statistics")
            if name in options
        }
        if isinstance(request_options.get("statistics"), str):
            request_options["statistics"] = [
                name.strip() for name in request_options["statistics"].split(",")
            ]
        return replace(self, **request_options), {
            name: value
            for name, value in options.items()
            if name not in request_options
        }

    def queries(self, landing: Landing) -> DataFrame:
        """Reconstruct the queries that the connections issued from the listings landed so far.

        With a filter, a query id depends on all earlier series in the listing, so the query is omitted until they land.
        """
        series_df = read_listed_series(landing)
        if self.namespace != ALL_SCOPES or self.dimensions:
            series_df = filter_contiguous_series(series_df)
        return plan_queries(series_df, self.namespace, self.dimensions, self.statistics)

    def checked(self, landing: Landing, streaming: bool = False) -> DataFrame:
        return self.check(landing.scan(RESULTS, streaming), self.queries(landing))

    def check(self, results_df: DataFrame, queries_df: DataFrame) -> DataFrame:
        """Return one row per data point, with any validation errors, for the results that match a query."""
        return add_validation_errors(
            explode_data_points(results_df, queries_df).selectExpr(
                *_DATA_POINT_COLUMNS, LINEAGE
            ),
            missing(["timestamp"]),
        )


METRICS = DataPointTable(
    service="metrics",
    name="metrics",
    mode=Mode.APPEND,
    keys=["region", "namespace", "metric_name", "dimensions", "statistic", "timestamp"],
    cursor="timestamp",
    scopes={
        "namespace": "namespace",
        "region": "region",
        "dimensions": "dimensions",
        "statistics": "statistic",
    },
)
