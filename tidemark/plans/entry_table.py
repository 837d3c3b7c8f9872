"""Run a table-driven specification in which each entry loads one repository with its own options.

The specification grows with the number of repositories, so entries are joined to the pages instead of
being collected or iterated over. Each source table is parsed once, regardless of how many entries read
it, into a single destination whose rows are tagged with ``entry_id``. An updated specification is diffed
against the loaded one, also as a DataFrame, and only the changed entries are removed or backfilled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tidemark.functions.faults import IS_REJECTED, ValidationCheck, missing
from tidemark.functions.spellings import EPOCH_RANGE
from tidemark.functions.sql import all_of, any_of, regex_full_match, is_in
from tidemark.functions.times import instant, add_seconds
from tidemark.operators.changes import ROW_TEXT_EXPR
from tidemark.operators.conform import add_validation_errors, valid_rows
from tidemark.operators.cursors import DEFAULT_LOOKBACK_SECONDS, NEXT_CURSOR
from tidemark.operators.joins import (
    IS_PARENT,
    ParentLink,
    lookup,
    build_pushdown_filter,
)
from tidemark.plans.spec import tombstone_out_of_scope, key_names
from tidemark.runtime import run_in_parallel, materialize
from tidemark.sinks.appends import AppendTable, ChildTable
from tidemark.sinks.changes import Scd1Table
from tidemark.sinks.cursors import CursorTable
from tidemark.sinks.destination import Destination
from tidemark.sources import code
from tidemark.sources.code import REPOSITORY_COLUMNS, get_latest_pull_requests
from tidemark.sources.landing import Landing
from tidemark.sources.pages import PAGES_TABLE, LinkedTable, PageTable
from tidemark.sources.table import ALL_SCOPES, LINEAGE, SEQUENCE
from tidemark.streaming.row_ranges import apply_landed_batches, process_landed_batches

ENTRY_ID = "entry_id"
TABLES = (code.ISSUES, code.PULL_REQUESTS, code.COMMENTS, code.COMMITS, code.REVIEWS)

# State stored alongside a destination's rows: the loaded entries, the entries being backfilled,
# and the pages that the backfill has processed ahead of the shared stream.
_LOADED = "entries"
_ADDED = "added"
_AHEAD = "ahead"


class EntryTableSync:
    """Loads the code tables from entries made up of ``entry_id``, ``source_table`` and string-valued options.

    owner, repo: identify the repository; both are required.
    start_date: keeps only records whose cursor is at or after this date. Ignored for reviews.
    state: keeps the issues or pull requests whose latest version has this state, along with their reviews.
    lookback_seconds: how far a change feed's saved cursor lags behind its latest change.

    ``primary_keys`` overrides a change feed's key per table, as a column name or a JSON list of names.
    """

    def __init__(
        self,
        landing: Landing,
        workspace: str,
        primary_keys: Mapping[str, str | Sequence[str]] | None = None,
    ):
        key_overrides = dict(primary_keys or {})
        self._landing = landing
        self._workspace = workspace
        self.tables = [
            replace(table, keys=key_names(key_overrides.pop(table.name, table.keys)))
            for table in TABLES
        ]
        if key_overrides:
            raise ValueError(
                f"primary_keys names unknown tables {sorted(key_overrides)}"
            )
        for table in self.tables:
            table.check_fields(landing)
        self.entries = Destination(landing.spark, f"{workspace}/entries")
        self.destinations = {table.name: self._open(table) for table in self.tables}

    def run(self, entries_df: DataFrame) -> None:
        """Load new data incrementally. Invalid entries go to the quarantine of `entries`.

        Entries added since the last run are backfilled from all landed pages of their repository. Removed entries
        have their rows and cursor deleted. Entries whose repository, state or start date changed are deleted and
        then backfilled. All other entries keep their rows, even if the source pages are no longer in the landing zone.
        """
        (fingerprint,) = entries_df.selectExpr(
            f"string(sum(CAST(xxhash64({ROW_TEXT_EXPR}) AS DECIMAL(19))))"
        ).first()
        if (
            not self.entries.is_loaded
            or self.entries.folder.notes.get("fingerprint") != fingerprint
        ):
            with self.entries.folder.commit():
                self.entries.reset()
                self.entries.apply(validate_entries(entries_df))
                self.entries.folder.notes["fingerprint"] = fingerprint
        run_in_parallel(self._landing.spark, self._load, self.tables)

    def preview(self, entries_df: DataFrame) -> DataFrame:
        """Report how `run` would affect each entry, without writing data or parsing pages (a dry run).

        Returns, per ``entry_id`` and ``source_table``: the ``change`` (added, removed, changed or unchanged), the
        ``pages_to_read`` for its backfill, the ``rows_to_drop`` beforehand, and ``rows_without_page``, the dropped
        rows that cannot be backfilled because their page is no longer in the landing zone. Invalid entries count as
        absent, and lookback changes are ignored. The result is materialized, so later runs do not affect it.
        """
        valid_entries_df = valid_rows(validate_entries(entries_df))
        return materialize(
            reduce(
                DataFrame.union,
                (self._preview(table, valid_entries_df) for table in self.tables),
            )
        )

    def cursors(self, table_name: str) -> CursorTable:
        """Return the cursors from which each entry of a table should resume fetching. Reviews have no cursors."""
        return CursorTable(
            self._landing.spark, f"{self._workspace}/cursors/{table_name}", ENTRY_ID
        )

    def _open(self, table: PageTable) -> Destination:
        spark = self._landing.spark
        path = f"{self._workspace}/tables/{table.name}"
        if isinstance(table, LinkedTable):
            return ChildTable(spark, path, _REVIEWS_BY_ENTRY)
        if not table.mode.is_change_feed:
            return AppendTable(spark, path)
        return Scd1Table(
            spark, path, replace(table.rules, keys=[ENTRY_ID, *table.keys])
        )

    def _preview(self, table: PageTable, entries_df: DataFrame) -> DataFrame:
        destination = self.destinations[table.name]
        desired_df = entries_df.filter(f"source_table = '{table.name}'")
        if destination.is_loaded:
            loaded_df = destination.folder.read(_LOADED)
            stored_df = destination.read().select(ENTRY_ID, f"{LINEAGE}.page_id")
        else:
            loaded_df = desired_df.limit(0)
            stored_df = desired_df.limit(0).selectExpr(ENTRY_ID, "0L AS page_id")
        pages_df = self._landing.read(PAGES_TABLE).filter(
            any_of(feed.where for feed in table.landed_feeds)
        )
        page_counts_df = pages_df.groupBy(*REPOSITORY_COLUMNS).agg(
            expr("count(*) AS pages")
        )
        rows_per_page_df = stored_df.groupBy(ENTRY_ID, "page_id").count()
        rows_per_page_df = lookup(
            rows_per_page_df,
            pages_df.selectExpr("page_id", "true AS is_landed"),
            ["page_id"],
            "left",
        )
        row_counts_df = rows_per_page_df.groupBy(ENTRY_ID).agg(
            expr("sum(count) AS held"),
            expr("sum(count) FILTER (WHERE is_landed IS NULL) AS without_page"),
        )
        changes_df = lookup(
            lookup(
                _diff_entries(loaded_df, desired_df),
                page_counts_df,
                REPOSITORY_COLUMNS,
                "left",
            ),
            row_counts_df,
            [ENTRY_ID],
            "left",
        )
        metric_aliases = {
            "pages": "pages_to_read",
            "held": "rows_to_drop",
            "without_page": "rows_without_page",
        }
        return changes_df.selectExpr(
            *(ENTRY_ID, f"'{table.name}' AS source_table", "change"),
            *(
                f"IF(change = 'unchanged', 0, zeroifnull({metric})) AS {alias}"
                for metric, alias in metric_aliases.items()
            ),
        )

    def _load(self, table: PageTable) -> None:
        destination = self.destinations[table.name]
        cursors = self.cursors(table.name)
        folder = destination.folder
        entries_df = (
            self.entries.read()
            .filter(f"source_table = '{table.name}'")
            .drop("source_table")
        )
        self._backfill(table)
        if folder.notes.get("revision") != self.entries.folder.version:
            self._revise(destination, cursors, entries_df.drop("_lookback"))
            self._backfill(table)

        def transform_batch(batch: Landing) -> DataFrame:
            df = _parse_pages_for_entries(
                batch.read(PAGES_TABLE), folder.read(_LOADED), table
            )
            if folder.paths(_AHEAD):
                df = lookup(
                    df,
                    folder.read(_AHEAD),
                    {ENTRY_ID: ENTRY_ID, "page_id": f"{LINEAGE}.page_id"},
                    "left_anti",
                )
            return _apply_entry_options(df, table, destination)

        apply_landed_batches(
            self._landing, table.landed_feeds, destination, transform_batch
        )
        with folder.commit():
            folder.drop(_AHEAD)
        if table.cursor and cursors.last_run != folder.version:
            cursors.save(
                _compute_next_cursors(destination.received(), entries_df, table),
                folder.version,
            )

    def _revise(
        self, destination: Destination, cursors: CursorTable, desired_df: DataFrame
    ) -> None:
        """Delete the rows of removed or changed entries and record the entries to backfill, in one commit."""
        folder = destination.folder
        with folder.commit():
            if destination.is_loaded:
                loaded_df = folder.read(_LOADED)
                stale_ids_df = materialize(
                    loaded_df.subtract(desired_df).select(ENTRY_ID)
                )
                if not stale_ids_df.isEmpty():
                    cursors.remove(stale_ids_df)
                    destination.remove(stale_ids_df)
                folder.replace(_ADDED, desired_df.subtract(loaded_df))
            folder.replace(_LOADED, desired_df)
            folder.notes["revision"] = self.entries.folder.version

    def _backfill(self, table: PageTable) -> None:
        """Replay the landing zone from the start for the added entries only, and record the processed pages.

        Some of these pages may have landed since the last run. The shared stream also reads those and must skip them.
        """
        destination = self.destinations[table.name]
        folder = destination.folder

        def write_batch(batch: Landing, progress: Mapping[str, int]) -> None:
            pages_df = batch.read(PAGES_TABLE)
            added_df = folder.read(_ADDED)
            with folder.commit():
                destination.apply(
                    _apply_entry_options(
                        _parse_pages_for_entries(pages_df, added_df, table),
                        table,
                        destination,
                    ),
                    progress,
                )
                folder.append(
                    _AHEAD,
                    pages_df.join(added_df, list(REPOSITORY_COLUMNS)).select(
                        ENTRY_ID, "page_id"
                    ),
                )

        if folder.paths(_ADDED):
            repository_filter = build_pushdown_filter(
                folder.read(_ADDED), REPOSITORY_COLUMNS
            )
            feeds = [
                feed._replace(where=all_of([feed.where, repository_filter]))
                for feed in table.landed_feeds
            ]
            process_landed_batches(
                self._landing,
                feeds,
                destination,
                write_batch,
                f"backfill-{folder.notes['revision']}",
            )
            with folder.commit():
                folder.drop(_ADDED)


def validate_entries(entries_df: DataFrame) -> DataFrame:
    """Parse each entry's options and attach validation errors. Null or empty options are treated as unset."""
    lookback_expr = "try_cast(lookback_seconds AS BIGINT)"
    parsed_df = entries_df.selectExpr(
        ENTRY_ID,
        "source_table",
        "nullif(owner, '') AS repository_owner",
        "nullif(repo, '') AS repository_name",
        f"IF(state IN ('', '{ALL_SCOPES}'), NULL, state) AS _state",
        f"{instant('start_date')} AS _start",
        f"bigint(IF({regex_full_match('lookback_seconds', r'\d+')}, {lookback_expr}, {DEFAULT_LOOKBACK_SECONDS})) AS _lookback",
        "start_date",
    )
    checks = [
        ValidationCheck(
            "source_table",
            "unknown",
            f"{is_in('source_table', (table.name for table in TABLES))} IS NOT TRUE",
        ),
        *missing(REPOSITORY_COLUMNS),
        ValidationCheck(
            "start_date", "unreadable", "start_date != '' AND _start IS NULL"
        ),
    ]
    return add_validation_errors(parsed_df, checks).drop("start_date")


def _diff_entries(loaded_df: DataFrame, desired_df: DataFrame) -> DataFrame:
    """Return the ``change`` type and desired repository of every entry in either input."""
    scope_expr = f"struct({', '.join(REPOSITORY_COLUMNS)}, _state, _start)"
    joined_df = loaded_df.selectExpr(ENTRY_ID, f"{scope_expr} AS old").join(
        desired_df.selectExpr(ENTRY_ID, f"{scope_expr} AS new"), ENTRY_ID, "full"
    )
    change_expr = (
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' "
        "WHEN old = new THEN 'unchanged' ELSE 'changed' END AS change"
    )
    return joined_df.selectExpr(
        ENTRY_ID, change_expr, *(f"new.{name}" for name in REPOSITORY_COLUMNS)
    )


def _parse_pages_for_entries(
    pages_df: DataFrame, entries_df: DataFrame, table: PageTable
) -> DataFrame:
    """Parse and validate pages, then join the rows to each entry of their repository. Unmatched pages are not parsed."""
    return table.check(
        pages_df.join(entries_df, list(REPOSITORY_COLUMNS), "left_semi")
    ).join(entries_df, list(REPOSITORY_COLUMNS))


def _apply_entry_options(
    df: DataFrame, table: PageTable, destination: Destination
) -> DataFrame:
    """Apply each entry's options to the validated rows joined to it."""
    if isinstance(table, LinkedTable):
        return df.filter(f"NOT ({IS_PARENT} AND {IS_REJECTED})").drop(
            "_start", "_lookback"
        )
    df = table.sequenced(df).filter(
        f"{IS_REJECTED} OR _start IS NULL OR {SEQUENCE} >= _start"
    )
    if "state" in table.scopes:
        df = tombstone_out_of_scope(
            df, "_state IS NULL OR state = _state", destination.rules
        )
    return df.drop("_state", "_start", "_lookback")


def _select_pull_requests(parents: DataFrame) -> DataFrame:
    return get_latest_pull_requests(parents, per=[ENTRY_ID]).filter(
        "_state IS NULL OR _pull.state = _state"
    )


_REVIEWS_BY_ENTRY = ParentLink(
    [ENTRY_ID, "pull_number"],
    choose=_select_pull_requests,
    chosen_by=["_pull", "_state"],
    parent_id=[ENTRY_ID, "_pull.id"],
)


def _compute_next_cursors(
    stored_df: DataFrame, entries_df: DataFrame, table: PageTable
) -> DataFrame:
    """Compute each entry's next cursor: its latest change minus its lookback, but no earlier than its start date.

    Falls back to the start date if the lookback would reach before year 1.
    """
    latest_df = stored_df.groupBy(ENTRY_ID).agg(F.max(SEQUENCE).alias("newest"))
    is_in_range = f"_lookback <= unix_seconds(newest) - ({EPOCH_RANGE[0]})"
    lookback_expr = f"IF({is_in_range}, {add_seconds('newest', '-_lookback')}, NULL)"
    cursor_expr = lookback_expr if table.mode.is_change_feed else "newest"
    return entries_df.join(latest_df, ENTRY_ID, "left").selectExpr(
        ENTRY_ID, f"greatest(_start, {cursor_expr}) AS {NEXT_CURSOR}"
    )
