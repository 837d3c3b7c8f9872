"""Streaming deduplication and aggregation that use Spark's keyed state store instead of reading the destination.

There is no watermark, so state is never evicted and rows can arrive arbitrarily late. State therefore grows by
one digest per distinct row and should be stored in RocksDB, as configured by `session_builder`. Each batch costs
one key lookup per row, regardless of how much data is stored. State is committed per micro-batch, so these streams
process whole files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidemark.functions.faults import IS_REJECTED, missing
from tidemark.functions.nested import to_canonical_json
from tidemark.functions.sql import tuple_of
from tidemark.operators.changes import ROW_TEXT_EXPR, ChangeRules
from tidemark.operators.conform import add_validation_errors
from tidemark.operators.series import (
    PERIOD_START,
    filter_valid_samples,
    summarize_periods,
    floor_to_minutes,
)
from tidemark.sinks.appends import AppendTable
from tidemark.sinks.changes import Scd1Table
from tidemark.sinks.statistics import SampleColumns
from tidemark.streaming.feed import catch_up


def append_deduplicated(
    stream: DataFrame, rules: ChangeRules, path: str
) -> AppendTable:
    """Deduplicate a change stream by key, sequence and payload, and append the result to a table.

    Rows missing a key or sequence are deduplicated on the full row and quarantined.
    """
    dedup_key = to_canonical_json(
        tuple_of(
            [
                *rules.key_values(stream.schema),
                rules.sequence,
                rules.payload(stream.schema),
            ]
        )
    )
    validated_df = add_validation_errors(
        stream, missing([*rules.keys, rules.sequence_by])
    )
    hashed_df = validated_df.withColumn(
        "_digest",
        expr(f"unhex(sha2(IF({IS_REJECTED}, {ROW_TEXT_EXPR}, {dedup_key}), 256))"),
    )
    table = AppendTable(stream.sparkSession, path, settings={"distinct_by": dedup_key})
    catch_up(
        hashed_df.dropDuplicates(["_digest"]).drop("_digest"), table, stateful=True
    )
    return table


def upsert_period_statistics(
    stream: DataFrame, columns: SampleColumns, period_seconds: int, path: str
) -> Scd1Table:
    """Deduplicate a stream of samples by ID, aggregate it with `summarize_periods` and upsert the results.

    Each batch emits only the periods it updates. The table key starts with the period, so upserts touch few parts.
    """
    samples = filter_valid_samples(stream, columns.time, columns.value).dropDuplicates(
        [columns.sample_id]
    )
    summaries = summarize_periods(
        samples, columns.series, columns.time, columns.value, period_seconds
    )
    # A period's sample count increases monotonically, so it serves as the sequence column.
    rules = ChangeRules(
        [PERIOD_START, *columns.series], "sample_count", tie_breakers=["total"]
    )
    table = Scd1Table(
        stream.sparkSession,
        path,
        rules,
        settings={"period": floor_to_minutes(period_seconds)},
    )
    catch_up(summaries, table, stateful=True)
    return table
