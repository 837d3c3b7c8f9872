"""Jobs for typed full snapshots of repository collaborators, one snapshot per sync."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.common import make_batched_landing, sync_single_table
from tidemark.operators.changes import INTERVAL, ChangeRules
from tidemark.operators.deletion_guard import guard_deletions
from tidemark.operators.snapshots import diff_snapshots
from tidemark.plans.spec import ScdType
from tidemark.runtime import new_scratch_path
from tidemark.sinks.census import RowCountIndex
from tidemark.sinks.snapshots import SnapshotScd2Table, SnapshotScd1Table
from tidemark.sources.code import REPOSITORY_COLUMNS
from tidemark.sources.landing import Landing
from tidemark.sources.table import Mode
from tidemark.sources.typed import TypedFeed

SNAPSHOTS_TABLE = "collaborator_snapshots"
RULES = ChangeRules(
    [*REPOSITORY_COLUMNS, "user_id"],
    "sync_no",
    tie_breakers=["row_id"],
    uncompared=["fetched_at"],
)
SNAPSHOT_FEED = TypedFeed(
    service="code",
    name=SNAPSHOTS_TABLE,
    mode=Mode.SNAPSHOT,
    keys=RULES.keys,
    tie_breakers=RULES.tie_breakers,
    uncompared=RULES.uncompared,
)

_PAYLOAD_COLUMNS = ("login", "user_type", "site_admin", "permissions")


def snapshot_apply_changes(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    allow_empty: bool = False,
) -> DataFrame:
    """Apply the latest snapshot to the target table and return each key's change from the previous snapshot."""
    snapshots_df = Landing(spark, data_dir).read(SNAPSHOTS_TABLE)
    workspace = workspace or new_scratch_path(spark)
    target = SnapshotScd1Table(
        spark, f"{workspace}/tables/collaborators", RULES, allow_empty=allow_empty
    )
    target.catch_up(
        snapshots_df,
        RowCountIndex(
            snapshots_df, "sync_no", f"{workspace}/census/collaborators"
        ).sizes(),
    )
    changes_df = (
        target.last_changes()
        if target.is_loaded
        else diff_snapshots(snapshots_df, snapshots_df, RULES)
    )
    return changes_df.selectExpr(*RULES.keys, "change", *_PAYLOAD_COLUMNS)


def snapshot_history(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    accept_older: bool = False,
) -> DataFrame:
    """Update the SCD Type 2 history from snapshots that are new or have gained rows; intervals are in sync numbers.

    Late-arriving rows of an applied snapshot correct the validity intervals of their keys. An entire snapshot that
    lands after a later one was applied is rejected, unless ``accept_older`` is set.
    """
    snapshots_df = Landing(spark, data_dir).read(SNAPSHOTS_TABLE)
    workspace = workspace or new_scratch_path(spark)
    target = SnapshotScd2Table(spark, f"{workspace}/tables/collaborator_history", RULES)
    target.catch_up(
        snapshots_df,
        accept_older,
        RowCountIndex(
            snapshots_df, "sync_no", f"{workspace}/census/collaborator_history"
        ),
    )
    return target.read().selectExpr(*RULES.keys, *INTERVAL, *_PAYLOAD_COLUMNS)


def stream_snapshot_state(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    max_deleted_share: float | None = None,
) -> DataFrame:
    """Stream the snapshots in bounded micro-batches, then apply the latest one to the target table.

    Readers never see a snapshot truncated at a batch boundary. The run fails if deletions would exceed
    ``max_deleted_share``, and succeeds when retried after the rest of the snapshot has landed.
    """
    landing, workspace = make_batched_landing(spark, data_dir, workspace)
    target = sync_single_table(
        landing, SNAPSHOT_FEED, workspace, max_deleted_share=max_deleted_share
    )
    return target.read().selectExpr(*RULES.keys, "sync_no", *_PAYLOAD_COLUMNS)


def stream_snapshot_history(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Build the same history as `snapshot_history` from a stream whose micro-batches may mix rows of any snapshots.

    Late-arriving rows correct the validity intervals of their keys using the destination's copy of the data, so
    landed files can safely expire.
    """
    landing, workspace = make_batched_landing(spark, data_dir, workspace)
    target = sync_single_table(
        landing, SNAPSHOT_FEED, workspace, scd_type=ScdType.HISTORY
    )
    return target.read().selectExpr(*RULES.keys, *INTERVAL, *_PAYLOAD_COLUMNS)


def snapshot_deletion_guard(
    spark: SparkSession, data_dir: str, max_deleted_share: float = 0.5
) -> DataFrame:
    """Accept or reject each repository's snapshot per sync, so a truncated one is not mistaken for deletions."""
    return guard_deletions(
        Landing(spark, data_dir).read(SNAPSHOTS_TABLE),
        REPOSITORY_COLUMNS,
        "user_id",
        "sync_no",
        max_deleted_share,
    )
