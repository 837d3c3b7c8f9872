"""Tests for streaming and polling across restarts."""

from __future__ import annotations

import os
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PythonException

from tests.support import make_arrow_table, at, make_df, collect_rows
from tidemark import LineTable, TableEntry, sync_tables
from tidemark.jobs import metrics
from tidemark.plans.polling import sync_by_polling
from tidemark.sinks.appends import AppendTable
from tidemark.sinks.destination import Destination
from tidemark.sources import code
from tidemark.sources.landing import LANDED_SCHEMAS, Landing
from tidemark.streaming.feed import catch_up, start_feed


def test_landing_stream_respects_min_batches(spark, zone):
    for key in range(6):
        zone.land("ticket_deletes", [{"ticket_id": key}])
    table = AppendTable(spark, zone.workspace)
    catch_up(Landing(spark, zone.root, min_batches=3).stream("ticket_deletes"), table)
    assert table.read().count() == 6 and table.part_count in (3, 4)


def test_pages_are_parsed_and_committed_per_batch_without_copying_raw_bodies(
    spark, zone, monkeypatch
):
    def apply_or_crash(self, batch, progress):
        if self.folder.version == 2 and not rows_by_restart:
            rows_by_restart.append([])
            raise RuntimeError("stopped after the second batch")
        for parsed_rows in rows_by_restart:
            parsed_rows += collect_rows(batch, "sha")
        original_apply(self, batch, progress)

    for i, sha in enumerate("abc"):
        zone.land_pages(zone.page("code.commits", [{"sha": sha}]))
        os.utime(max(Path(zone.path("api_pages")).iterdir()), (1e9 + i, 1e9 + i))
    original_apply = Destination.apply
    rows_by_restart = []
    landing = Landing(spark, zone.root, batch_bytes=1)
    monkeypatch.setattr(Destination, "apply", apply_or_crash)
    with pytest.raises(RuntimeError, match="stopped"):
        sync_tables(landing, [code.COMMITS], zone.workspace)
    commits = sync_tables(landing, [code.COMMITS], zone.workspace)["commits"]
    assert (commits.folder.version, rows_by_restart, commits.read().count()) == (
        3,
        [[("c",)]],
        3,
    )
    assert all(
        "body" not in pq.read_schema(file).names
        for file in Path(zone.workspace).rglob("*.parquet")
    )


def test_backlog_is_batched_by_size_and_old_files_are_not_skipped(spark, zone):
    table = AppendTable(spark, zone.workspace)
    landing = Landing(spark, zone.root, batch_bytes=1)
    for key in (1, 2):
        zone.land("ticket_deletes", [{"ticket_id": key}])
    catch_up(landing.stream("ticket_deletes"), table)
    zone.land("ticket_deletes", [{"ticket_id": 3}])
    os.utime(max(Path(zone.path("ticket_deletes")).iterdir()), (1e9, 1e9))
    catch_up(landing.stream("ticket_deletes"), table)
    assert (collect_rows(table.read(), "ticket_id"), table.part_count) == (
        [(1,), (2,), (3,)],
        3,
    )


def test_missing_landing_path_raises_instead_of_streaming_nothing(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        sync_tables(Landing(spark, tmp_path / "nowhere"), [code.COMMITS], str(tmp_path))


def test_feed_runs_with_processing_time_trigger(spark, zone):
    table = AppendTable(spark, zone.workspace)
    query = start_feed(zone.stream("ticket_deletes"), table, every="100 milliseconds")
    try:
        for key in (1, 2):
            zone.land("ticket_deletes", [{"ticket_id": key}])
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(table.read(), "ticket_id") == [(1,), (2,)]


def test_far_future_sample_does_not_drop_late_samples(spark, zone):
    def make_sample(sample_id, days):
        return (sample_id, "space", "cpu", [], at(days * 1440), at(days * 1440), 1.0)

    for samples in (
        [make_sample(1, 0), make_sample(2, 400)],
        [make_sample(3, -9), make_sample(1, 0)],
    ):
        zone.land("metric_samples", samples)
        distinct_df = metrics.stream_distinct_samples(spark, zone.root, zone.workspace)
        statistics_df = metrics.stream_windowed_statistics(
            spark, zone.root, zone.workspace
        )
    assert collect_rows(distinct_df, "sample_id") == [(1,), (2,), (3,)]
    assert collect_rows(statistics_df, "sample_count") == [(1,)] * 3


def test_supports_landing_partitioned_by_table(zone):
    pages = [
        zone.page("code.commits", [{"sha": "a"}], sync_no=4),
        zone.page("billing.plans", {"data": []}),
    ]
    arrow_table = make_arrow_table(LANDED_SCHEMAS["api_pages"], pages)
    pq.write_to_dataset(
        arrow_table,
        zone.path("api_pages"),
        partition_cols=["service", "source_table", "sync_no"],
    )
    commits = sync_tables(zone, [code.COMMITS], zone.workspace)["commits"]
    assert collect_rows(commits.read(), "sha", "_origin.sync_no") == [("a", 4)]


ORDERS = LineTable(
    service="shop",
    name="orders",
    mode="append",
    fields="id STRING NOT NULL, revision INT",
    landed="orders",
    text="payload",
    origin=["sync_no", "position"],
)


def test_polling_resumes_each_connection_from_its_own_offset(spark, tmp_path):
    def poll(record_counts):
        def read(connection, offset):
            shop = connection["shop"]
            start = offset.get("next", 0)
            if record_counts[shop] is None:
                raise ConnectionError("the source is down")
            end = min(start + 2, record_counts[shop])
            return ({"id": f"{shop}{i}"} for i in range(start, end)), {"next": end}

        table = sync_by_polling(
            make_df(spark, "shop STRING", zip(record_counts)),
            TableEntry(ORDERS),
            str(tmp_path),
            read,
        )
        return " ".join(key for (key,) in collect_rows(table.read(), "id"))

    assert poll({"a": 3, "b": 1}) == "a0 a1 a2 b0"
    with pytest.raises(PythonException):
        poll({"a": 4, "b": None})
    assert poll({"a": 4}) == "a0 a1 a2 a3 b0"
    assert poll({"a": 4, "b": 2, "c": 0}) == "a0 a1 a2 a3 b0 b1"


def test_polling_supports_delete_feed_and_source_without_offsets(spark, tmp_path):
    def make_reader(*keys):
        return lambda *_: ([{"id": key, "revision": 1} for key in keys], None)

    entry = TableEntry(
        replace(
            ORDERS, mode="cdc_with_deletes", cursor="revision", deletes="cancellations"
        )
    )
    with pytest.raises(ValueError, match="read_deletes"):
        sync_by_polling(spark.range(1), entry, str(tmp_path), make_reader("a", "b"))
    table = sync_by_polling(
        spark.range(1), entry, str(tmp_path), make_reader("a", "b"), make_reader("a")
    )
    assert collect_rows(table.read(), "id") == [("b",)]
