"""Check that stateful jobs match the result of a single full run when new data lands between runs.

The jobs share one workspace. Rows of every table are split randomly between the runs, so syncs, snapshots,
reads and metric listings all arrive in multiple batches and out of order.
"""

from __future__ import annotations

import inspect
import random
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    Stopped,
    all_jobs,
    at,
    plans_written,
    collect_rows,
    stop_at_commit,
)
from tests.test_sync import get_file_mtimes
from tidemark.jobs import across_services, collaborators, custom, tickets
from tidemark.sinks.appends import TimeSliceTable
from tidemark.sinks.changes import AuditedScd1Table
from tidemark.sinks.destination import RECEIVED, InconsistentProgressError
from tidemark.sinks.snapshots import RejectedSnapshotError, SnapshotScd2Table
from tidemark.sources.crm import PROPERTY_CATALOG
from tidemark.sources.landing import LANDED_SCHEMAS

STATEFUL_JOBS = [
    job for job in all_jobs() if "workspace" in inspect.signature(job).parameters
]


def land_subset(source_dir: Path, landing_dir: Path, is_late: bool) -> None:
    """Write the early or late subset of each table to the landing directory.

    The property catalog always lands early because it defines the schemas used to type records on arrival.
    """
    for name in LANDED_SCHEMAS:
        table, rng = pq.read_table(source_dir / f"{name}.parquet"), random.Random(name)
        mask = [
            (name != PROPERTY_CATALOG and rng.random() < 0.3) == is_late
            for _ in range(len(table))
        ]
        (landing_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_to_dataset(table.filter(mask), landing_dir / f"{name}.parquet")


@pytest.fixture(scope="module")
def resumed(request, spark, data_dir, tmp_path_factory):
    """Run each selected job twice and return the futures of both runs. Only the second run collects results."""
    root = tmp_path_factory.mktemp("growing")
    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if "resumed" in item.fixturenames
    ]

    def run_job(job, is_late: bool):
        result_df = job(spark, str(root / "landing"), str(root / "workspace"))
        return result_df.toArrow() if is_late else None

    runs = []
    for is_late in (False, True):
        land_subset(Path(data_dir), root / "landing", is_late)
        # Run each module's jobs serially: they may share destinations, which allow only one writer at a time.
        executors = {job.__module__: ThreadPoolExecutor(1) for job in jobs}
        runs.append(
            {
                job: executors[job.__module__].submit(run_job, job, is_late)
                for job in jobs
            }
        )
        for executor in executors.values():
            executor.shutdown()
    return runs


def test_catalog_job_resumes_after_crash_and_is_idempotent(spark, zone):
    def run_job():
        return collect_rows(
            across_services.sync_to_catalog(spark, zone.root, zone.workspace),
            "run_no",
            "record_key",
        )

    zone.land(PROPERTY_CATALOG, [("contacts", "email", "string")])
    zone.land_pages(
        *(
            zone.page("code.commits", [{"sha": str(sync_no)}], sync_no)
            for sync_no in (1, 3, 4)
        )
    )
    with stop_at_commit("tables/commits", 2), pytest.raises(Stopped):
        run_job()
    expected = [(1, "1"), (1, "3"), (2, "1"), (2, "3"), (2, "4")]
    assert run_job() == expected
    mtimes_before = get_file_mtimes(zone.workspace)
    assert run_job() == expected and get_file_mtimes(zone.workspace) == mtimes_before


def test_out_of_order_snapshot_is_rejected_unless_accept_older_is_set(spark, zone):
    def land_snapshot(sync_no, *user_ids):
        base_row = {
            "sync_no": sync_no,
            "repository_owner": "acme",
            "repository_name": "site",
        }
        zone.land(
            collaborators.SNAPSHOTS_TABLE,
            [
                {**base_row, "row_id": next(row_ids), "user_id": user_id}
                for user_id in user_ids
            ],
        )

    def run_job(**options):
        history_df = collaborators.snapshot_history(
            spark, zone.root, zone.workspace, **options
        )
        return collect_rows(history_df, "user_id", "valid_from", "valid_to")

    row_ids = iter(range(99))
    land_snapshot(1, 7, 8)
    land_snapshot(3, 7, None)
    assert run_job() == [(7, 1, None), (8, 1, 3)]
    land_snapshot(3, 8, 7)
    assert run_job() == [(7, 1, None), (8, 1, None)]
    land_snapshot(2, 7)
    with pytest.raises(RejectedSnapshotError, match="snapshot 2 is older"):
        run_job()
    assert (
        run_job(accept_older=True)
        == run_job()
        == [(7, 1, None), (8, 1, 2), (8, 3, None)]
    )
    table = SnapshotScd2Table(
        spark, f"{zone.workspace}/tables/collaborator_history", collaborators.RULES
    )
    assert collect_rows(table.quarantine(), "row_id", "_faults[0].reason") == [
        (2, "repeated_key"),
        (3, "missing"),
    ]


def test_late_sync_recomputes_only_reports_from_that_sync_onward(spark, zone):
    def land_and_merge(sync_no, ticket_id, status):
        change = {
            "delivery_id": sync_no,
            "ticket_id": ticket_id,
            "updated_at": at(sync_no),
            "status": status,
        }
        zone.land(tickets.CHANGES, [{**change, "sync_no": sync_no}])
        return collect_rows(tickets.cdc_merge_by_sync(spark, zone.root, zone.workspace))

    land_and_merge(1, 7, "new")
    assert land_and_merge(3, 8, "open") == [(1, 1, 0, 0, 1), (3, 1, 0, 0, 2)]
    assert land_and_merge(2, 8, "new") == [
        (1, 1, 0, 0, 1),
        (2, 1, 0, 0, 2),
        (3, 0, 1, 0, 2),
    ]
    table = AuditedScd1Table(
        spark, f"{zone.workspace}/tables/tickets_by_sync", tickets.RULES
    )
    assert collect_rows(table.read(), "ticket_id", "status") == [
        (7, "new"),
        (8, "open"),
    ]

    later_syncs_df = zone.read(tickets.CHANGES).filter("sync_no > 1")
    with pytest.raises(InconsistentProgressError, match="sync 1"):
        table.merge_syncs(later_syncs_df.union(later_syncs_df), "sync_no")


def test_sync_is_scanned_once_for_merge_and_counts_despite_duplicates_and_nulls(
    spark, zone
):
    columns = "sync_no", "delivery_id", "ticket_id", "updated_at", "status"
    first_sync = [
        (1, 1, 7, None, None),
        (1, 1, 7, None, None),
        (1, 2, 8, at(5), "new"),
        (1, 3, 9, at(1), "new"),
    ]
    null_key_sync = [(2, 4, None, at(2), "new")]
    third_sync = [
        (3, 5, 7, None, ""),
        (3, 6, 8, at(6), "open"),
        (3, 7, 8, at(7), "new"),
        (3, 8, 9, at(2), "open"),
    ]
    zone.land(
        tickets.CHANGES,
        [
            dict(zip(columns, row, strict=True))
            for row in first_sync + null_key_sync + third_sync
        ],
    )
    zone.land(
        tickets.DELETES,
        [
            {"sync_no": sync_no, "ticket_id": 9, "updated_at": at(2)}
            for sync_no in (3, 3, 4)
        ],
    )
    with plans_written() as plans:
        report_df = tickets.cdc_merge_by_sync(spark, zone.root, zone.workspace)
    assert collect_rows(report_df) == [
        (1, 3, 0, 0, 3),
        (2, 0, 0, 0, 3),
        (3, 0, 1, 1, 2),
        (4, 0, 0, 0, 2),
    ]
    third_sync_scans = re.findall(
        r"FileScan .* DataFilters: [^]]*\(sync_no#\d+ = 3\)", plans.getvalue()
    )
    assert len(third_sync_scans) == len([tickets.CHANGES, tickets.DELETES])


def test_backfill_fetches_only_days_with_new_rows(spark, zone):
    def land_and_backfill(*days):
        zone.land(
            custom.RECORDS.landed,
            [(next(record_ids), at(1440 * day), None) for day in days],
        )
        assert (
            custom.backfill_partitioned_extract(
                spark, zone.root, zone.workspace
            ).count()
            == zone.read(table_name).count()
        )
        return set(
            TimeSliceTable(spark, f"{zone.workspace}/landed/{table_name}").folder.paths(
                RECEIVED
            )
        )

    record_ids = iter(range(99))
    table_name = custom.RECORDS.landed
    paths_before = land_and_backfill(0, 1, 2)
    paths_after = land_and_backfill(2, 5)
    assert (len(paths_before & paths_after), len(paths_after - paths_before)) == (
        2,
        2,
    ) and land_and_backfill() == paths_after
