"""Stream landing tables in bounded batches, even when a single file exceeds the batch size.

Spark's file source discovers each table's new files and tracks them in its checkpoint, but it cannot split a file
across batches. Oversized micro-batches are therefore split into row index ranges. Each range is read directly from
its source file and committed together with the row offset reached, so an interrupted run can resume from there.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tidemark.files import Files, exact_path
from tidemark.functions.sql import array_of, bisect_right_expr, literal, quoted
from tidemark.sinks.destination import Destination
from tidemark.sources.landing import LandedFeed, Landing
from tidemark.streaming.feed import DEFAULT_FEED_NAME, catch_up

_ROW_INDEX_COLUMN = "_metadata.row_index"


class RowRange(NamedTuple):
    """A range of rows in a file, from ``first`` (inclusive) to ``stop`` (exclusive)."""

    file: str
    first: int
    stop: int
    is_whole: bool


class _BatchFiles:
    """A landing table's files in one micro-batch, treated as a single sequence of rows ordered by file name."""

    def __init__(
        self,
        landing: Landing,
        feed: LandedFeed,
        files: Sequence[tuple[str, int, int]],
        start_offset: int,
    ):
        self._landing = landing
        self._feed = feed
        self._done = start_offset
        self._schema = feed.schema or landing.schema(feed.name)
        self._lengths = {file: row_count for file, _, row_count in sorted(files)}
        self._rows = sum(self._lengths.values())
        self._bytes = sum(size for _, size, _ in files)
        self._id_spans: dict[str, dict[int, str]] = {}
        self.ends = [start_offset, self._rows]

    @property
    def batches_needed(self) -> int:
        remaining_rows = self._rows - self._done
        return min(
            remaining_rows,
            -(
                -self._bytes_of(remaining_rows)
                // self._landing.batch_limit(self._feed.name)
            ),
        )

    def cut(self, num_batches: int) -> None:
        """Split the remaining rows evenly. The last batch is the smallest, so a resumed run needs no extra batch."""
        self.ends = [
            self._rows - (self._rows - self._done) * batches_left // num_batches
            for batches_left in range(num_batches, -1, -1)
        ]

    def size(self, batch_index: int) -> int:
        return self._bytes_of(self.ends[batch_index + 1] - self.ends[batch_index])

    def ranges(self, batch_index: int) -> list[RowRange]:
        row_ranges = []
        file_offsets = itertools.accumulate(self._lengths.values(), initial=0)
        for (file, row_count), offset in zip(
            self._lengths.items(), file_offsets, strict=False
        ):
            first = max(self.ends[batch_index] - offset, 0)
            stop = min(self.ends[batch_index + 1] - offset, row_count)
            if first < stop:
                row_ranges.append(
                    RowRange(file, first, stop, stop - first == row_count)
                )
        return row_ranges

    def read(self, batch_index: int) -> DataFrame:
        ranges = self.ranges(batch_index)
        scans = [
            self._scan(file).filter(
                f"{_ROW_INDEX_COLUMN} >= {first} AND {_ROW_INDEX_COLUMN} < {stop} AND {self._id_span(file, first)}"
            )
            for file, first, stop, is_whole in ranges
            if not is_whole
        ]
        if (
            whole_files := [
                row_range.file for row_range in ranges if row_range.is_whole
            ]
        ) or not scans:
            scans.append(self._scan(*whole_files))
        return reduce(DataFrame.unionByName, scans).filter(self._feed.where)

    def _bytes_of(self, row_count: int) -> int:
        return self._bytes * row_count // max(self._rows, 1)

    def _scan(self, *files: str) -> DataFrame:
        spark = self._landing.spark
        table_path = self._landing.path(self._feed.name)
        read_options = (
            {}
            if Files(spark, table_path).is_file(table_path)
            else {"basePath": table_path}
        )
        return (
            spark.read.options(**read_options)
            .schema(self._schema)
            .parquet(*map(exact_path, files))
        )

    def _id_span(self, file: str, first: int) -> str:
        """Return a min/max predicate on the table's first column that holds for every row in a range.

        Parquet cannot skip data by row index, but this predicate can be pushed down. When IDs increase with the
        row index, as they do in landing order, the file is read once across all batches rather than once per batch.
        """
        if file not in self._id_spans:
            file_df, self._id_spans[file] = self._scan(file), {}
            if isinstance(file_df.schema[0].dataType, IntegralType):
                all_ranges = itertools.chain.from_iterable(
                    map(self.ranges, range(len(self.ends) - 1))
                )
                range_starts = [r.first for r in all_ranges if r.file == file]
                id_column = quoted(file_df.columns[0])
                bucket = bisect_right_expr(
                    array_of(f"{start}L" for start in range_starts),
                    len(range_starts),
                    _ROW_INDEX_COLUMN,
                )
                bucketed_df = file_df.selectExpr(
                    f"{bucket} AS place", f"{id_column} AS id"
                ).filter("place > 0 AND id IS NOT NULL")
                for bucket, min_id, max_id in (
                    bucketed_df.groupBy("place").agg(F.min("id"), F.max("id")).collect()
                ):
                    in_bounds = f"{id_column} >= {min_id} AND {id_column} <= {max_id}"
                    self._id_spans[file][
                        range_starts[bucket - 1]
                    ] = f"({id_column} IS NULL OR {in_bounds})"
        return self._id_spans[file].get(first, "true")


class LandedBatch(Landing):
    """A per-batch view of the landing zone: streamed tables return only the batch's rows; others are read in full."""

    def __init__(
        self, landing: Landing, files_by_feed: Mapping[str, _BatchFiles], number: int
    ):
        super().__init__(landing.spark, landing.root)
        self._deliveries = files_by_feed
        self._number = number

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        return (
            self._deliveries[name].read(self._number)
            if name in self._deliveries
            else super().read(name, schema)
        )

    def size(self, name: str) -> int:
        return (
            self._deliveries[name].size(self._number)
            if name in self._deliveries
            else super().size(name)
        )


def process_landed_batches(
    landing: Landing,
    feeds: Sequence[LandedFeed | str],
    destination: Destination,
    write_batch: Callable[[Landing, Mapping[str, int]], object],
    stream_name: str = DEFAULT_FEED_NAME,
) -> None:
    """Pass all data that has landed in ``feeds`` since the last run to ``write_batch``, one `LandedBatch` at a time.

    ``write_batch`` must commit the progress it receives together with the rows, as `Destination.apply` does. Each
    feed has its own source offsets and row offset, tracked under ``stream_name``.
    """
    feeds = [LandedFeed(feed) if isinstance(feed, str) else feed for feed in feeds]
    offset_keys = {feed.name: f"{stream_name} rows of {feed.name}" for feed in feeds}

    def stream_row_metadata(feed: LandedFeed) -> DataFrame:
        # Splitting on file boundaries would underfill each of the `min_batches`, and the remainder would cost an extra merge.
        stream = landing.undivided().stream(feed.name, feed.schema).filter(feed.where)
        return stream.selectExpr(
            f"{literal(feed.name)} AS feed",
            "_metadata.file_path",
            "_metadata.file_size",
            _ROW_INDEX_COLUMN,
        )

    def write_in_ranges(metadata_df: DataFrame, progress: Mapping[str, int]) -> None:
        files = (
            metadata_df.groupBy("feed", "file_path", "file_size")
            .agg(F.max("row_index") + 1)
            .coalesce(1)
            .collect()
        )
        committed_progress = destination.progress
        files_by_feed = {}
        for feed in feeds:
            feed_files = [file[1:] for file in files if file.feed == feed.name]
            files_by_feed[feed.name] = _BatchFiles(
                landing,
                feed,
                feed_files,
                committed_progress.get(offset_keys[feed.name], 0),
            )
        num_batches = max(
            1, *(batch_files.batches_needed for batch_files in files_by_feed.values())
        )
        for batch_files in files_by_feed.values():
            batch_files.cut(num_batches)
        # Leave the micro-batch uncommitted until its last range is written, so Spark replays its files on restart.
        for batch_index in range(num_batches - 1):
            row_offsets = {
                offset_keys[feed]: batch_files.ends[batch_index + 1]
                for feed, batch_files in files_by_feed.items()
            }
            write_batch(
                LandedBatch(landing, files_by_feed, batch_index),
                {stream_name: progress[stream_name] - 1, **row_offsets},
            )
        reset_offsets = {
            key: 0 for key in offset_keys.values() if key in destination.progress
        }
        write_batch(
            LandedBatch(landing, files_by_feed, num_batches - 1),
            {**progress, **reset_offsets},
        )

    catch_up(
        reduce(DataFrame.union, map(stream_row_metadata, feeds)),
        destination,
        stream_name,
        write_in_ranges,
    )


def apply_landed_batches(
    landing: Landing,
    feeds: Sequence[LandedFeed | str],
    destination: Destination,
    read_batch: Callable[[Landing], DataFrame],
    stream_name: str = DEFAULT_FEED_NAME,
) -> None:
    """Run `process_landed_batches`, applying the DataFrame that ``read_batch`` returns for each batch to the destination."""
    process_landed_batches(
        landing,
        feeds,
        destination,
        lambda batch, progress: destination.apply(read_batch(batch), progress),
        stream_name,
    )
