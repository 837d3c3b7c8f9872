"""Write streams to destinations with exactly-once semantics across restarts."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidemark.files import Files
from tidemark.sinks.destination import Destination, InconsistentProgressError

DEFAULT_FEED_NAME = "stream"

# Commits a micro-batch together with its progress markers.
BatchWriter = Callable[[DataFrame, Mapping[str, int]], object]


def start_foreach_batch(
    stream: DataFrame,
    destination: Destination,
    store: BatchWriter,
    feed_name: str = DEFAULT_FEED_NAME,
    every: str | None = None,
    stateful: bool = False,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``store``.

    The query stops once all available data is processed, unless ``every`` sets a trigger interval such as
    ``"1 minute"``. On restart Spark replays any uncommitted batch. The destination commits each batch ID
    under ``feed_name`` together with its rows, so batches that were already applied are skipped.
    A ``stateful`` stream runs in update mode and still evaluates skipped batches to keep its state up to date.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not destination.has_applied({feed_name: batch_id}):
            store(batch_df, {feed_name: batch_id})
        elif stateful:
            batch_df.write.format("noop").mode("append").save()

    destination.check_settings()
    checkpoint = destination.checkpoint(feed_name)
    # Without the checkpoint, batch IDs would restart at 0 and new batches would be skipped as replays.
    if feed_name in destination.progress and not Files(
        stream.sparkSession, checkpoint
    ).exists(checkpoint):
        raise InconsistentProgressError(
            f"the checkpoint {checkpoint} is gone; restore it or load from scratch"
        )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.outputMode(
        "update" if stateful else "append"
    ).foreachBatch(process_batch)
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_feed(
    stream: DataFrame,
    destination: Destination,
    feed_name: str = DEFAULT_FEED_NAME,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that applies a stream to a destination."""
    return start_foreach_batch(stream, destination, destination.apply, feed_name, every)


def catch_up(
    stream: DataFrame,
    destination: Destination,
    feed_name: str = DEFAULT_FEED_NAME,
    store: BatchWriter | None = None,
    stateful: bool = False,
) -> None:
    """Apply all data that has landed since the last run, with one commit per batch.

    ``store`` replaces the destination's `apply`, so batches can be preprocessed. Its exceptions are re-raised unwrapped.
    """
    store, errors = store or destination.apply, []

    def write_and_capture_error(
        batch_df: DataFrame, progress: Mapping[str, int]
    ) -> None:
        try:
            store(batch_df, progress)
        except Exception as error:
            errors.append(error)
            raise

    try:
        start_foreach_batch(
            stream, destination, write_and_capture_error, feed_name, stateful=stateful
        ).awaitTermination()
    except StreamingQueryException:
        if errors:
            raise errors[0] from None
        raise
    if not destination.is_loaded:
        # No data has landed yet. Write an empty batch to initialize the schema so the table can be read.
        store(empty_like(stream), {})


def empty_like(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([], df.schema).limit(0)
