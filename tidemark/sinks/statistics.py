"""A destination that maintains per-period aggregates of metric samples."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.functions.faults import ERRORS_COLUMN, IS_VALID, ValidationCheck
from tidemark.functions.sql import quoted
from tidemark.functions.times import period_start, add_seconds, utc_date
from tidemark.operators.changes import ChangeRules
from tidemark.operators.conform import (
    add_validation_errors,
    nullify_columns,
    valid_rows,
)
from tidemark.operators.series import (
    PERIOD_START,
    combine_summaries,
    filter_valid_samples,
    summarize_periods,
    floor_to_minutes,
)
from tidemark.runtime import cached
from tidemark.sinks.appends import DeduplicatedTable
from tidemark.sinks.destination import ROWS


@dataclass(frozen=True)
class SampleColumns:
    """Column mapping for metric samples. Rows with the same ``sample_id`` are duplicates."""

    series: Sequence[str]
    sample_id: str
    time: str
    received: str
    value: str

    @property
    def rules(self) -> ChangeRules:
        return ChangeRules(
            [self.sample_id], self.received, tie_breakers=[self.sample_id]
        )


class PeriodStatisticsTable(DeduplicatedTable):
    """Incrementally maintains `summarize_periods` over the deduplicated samples of all batches.

    Only the ID and received time of an aggregated sample are retained.

    If ``lateness_seconds`` is set, samples received more than that long after their period ended are
    quarantined. Unlike a watermark, this depends only on the sample, so the result is independent of
    batch boundaries, the latest periods are emitted immediately, and late samples can be inspected.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: SampleColumns,
        period_seconds: int,
        lateness_seconds: int | None = None,
    ):
        self._columns = columns
        self._period = floor_to_minutes(period_seconds)
        self._lateness = lateness_seconds
        settings = {
            **asdict(columns),
            "period": self._period,
            "lateness": lateness_seconds,
        }
        super().__init__(spark, path, columns.rules, settings=settings)

    def read(self) -> DataFrame:
        return self.folder.read(ROWS)

    def _identity(self, schema: StructType) -> list[str]:
        return []

    def _screen(self, batch_df: DataFrame) -> DataFrame:
        columns, lateness_checks = self._columns, []
        if self._lateness is not None:
            deadline = add_seconds(
                period_start(quoted(columns.time), self._period),
                self._period + self._lateness,
            )
            lateness_checks.append(
                ValidationCheck(
                    columns.received, "late", f"{quoted(columns.received)} > {deadline}"
                )
            )
        return super()._screen(
            add_validation_errors(
                filter_valid_samples(batch_df, columns.time, columns.value),
                lateness_checks,
            )
        )

    def _store(self, validated_df: DataFrame) -> None:
        columns = self._columns
        store = self.folder
        day_expr = utc_date(PERIOD_START)
        existing_days = store.partitions(ROWS)
        first_new_part = len(store.paths(ROWS))
        with cached(validated_df):
            super()._store(
                nullify_columns(
                    validated_df,
                    IS_VALID,
                    keep=[columns.sample_id, columns.received, ERRORS_COLUMN],
                )
            )
            summary_df = summarize_periods(
                valid_rows(validated_df),
                columns.series,
                columns.time,
                columns.value,
                self._period,
            )
            store.append(ROWS, summary_df, day_expr)
        if days_to_merge := existing_days & store.partitions(
            ROWS, slice(first_new_part, None)
        ):
            store.replace(
                ROWS,
                combine_summaries(
                    store.read(ROWS, partitions=days_to_merge), columns.series
                ),
                day_expr,
                days_to_merge,
            )
