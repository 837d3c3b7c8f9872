"""A built-in fetch function for `extract_partitioned` that reads time slices from a Parquet archive."""

from __future__ import annotations

import math
from collections.abc import Container, Iterator, Mapping, Sequence
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
import pyarrow.dataset as ds

from tidemark.functions.times import SECONDS_PER_DAY
from tidemark.operators.slices import FetchFn


def make_archive_fetcher(
    days_by_uri: Mapping[str, Container[int]], time_column: str, columns: Sequence[str]
) -> FetchFn:
    """Build a fetch function that yields ``columns`` for a half-open time slice, like a service's export endpoint.

    ``days_by_uri`` maps each archive file to the UTC epoch days it may contain (see `RowCountIndex.spans`), so a
    slice only opens the files for its own days. Files are distributed across shards, or their row groups are if
    there are fewer files than shards. Row groups outside the slice are pruned using Parquet statistics, and the
    rest are streamed.
    """

    def fetch(time_slice: dict[str, Any]) -> Iterator[pa.RecordBatch]:
        start = time_slice["slice_start"]
        end = time_slice["slice_end"]
        shard_slice = slice(time_slice["shard"], None, time_slice["shards"])
        # Shard each day separately so that a row maps to the same shard regardless of the slice boundaries.
        for day in range(
            int(start.timestamp() // SECONDS_PER_DAY),
            math.ceil(end.timestamp() / SECONDS_PER_DAY),
        ):
            day_start, day_end = (
                datetime.fromtimestamp(epoch_day * SECONDS_PER_DAY, UTC)
                for epoch_day in (day, day + 1)
            )
            uris = sorted(uri for uri, days in days_by_uri.items() if day in days)
            shard_by_row_group = len(uris) < time_slice["shards"]
            for uri in uris if shard_by_row_group else uris[shard_slice]:
                (file,) = ds.dataset(uri, format="parquet").get_fragments()
                time_type = file.physical_schema.field(time_column).type
                lower, upper = (
                    pa.scalar(bound).cast(time_type)
                    for bound in (max(start, day_start), min(end, day_end))
                )
                time_filter = (ds.field(time_column) >= lower) & (
                    ds.field(time_column) < upper
                )
                for fragment in (
                    file.split_by_row_group()[shard_slice]
                    if shard_by_row_group
                    else [file]
                ):
                    yield from fragment.to_batches(
                        columns=list(columns), filter=time_filter, use_threads=False
                    )

    return fetch
