"""Page-level checkpointing for a landing zone whose files are rewritten by page expiry or small-file compaction.

A streaming source tracks files by name and would reprocess a rewritten file. Instead, each destination stores its
processed page IDs in the same commit as their rows. New pages are detected by ID alone, without reading page bodies.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from tidemark.functions.sql import array_of
from tidemark.plans.spec import TableEntry
from tidemark.plans.sync import open_destinations, evolve_schema
from tidemark.runtime import run_in_parallel, materialize
from tidemark.sinks.destination import Destination
from tidemark.sources.landing import Landing
from tidemark.sources.pages import PAGES_TABLE, PageTable

_SEEN = "seen"


def sync_unseen_pages(
    landing: Landing,
    entries: Iterable[TableEntry],
    workspace: str,
    page_filter: str = "true",
    publish: bool = False,
) -> dict[str, Destination]:
    """Load each entry's unprocessed pages like `sync_tables`, regardless of which files now contain them.

    page_filter: a SQL predicate on pages, such as a retention period. Rows already loaded from pages that no longer
        match are retained.
    """
    entries = list(entries)
    if unsupported := [
        entry.name
        for entry in entries
        if not isinstance(entry.source, PageTable) or entry.batch_records
    ]:
        raise ValueError(
            f"{unsupported} cannot keep progress by page, since they are not loaded in whole pages"
        )
    destinations = open_destinations(
        landing, entries, workspace, publish=publish, progress_by="page"
    )
    load_entry = partial(_load, landing, landing.read(PAGES_TABLE).filter(page_filter))
    run_in_parallel(
        landing.spark,
        lambda entry: load_entry(entry, destinations[entry.name]),
        entries,
    )
    return destinations


def _load(
    landing: Landing, pages: DataFrame, entry: TableEntry, destination: Destination
) -> None:
    table = entry.source
    store = destination.folder
    initial_version = destination.folder.version
    table_pages = pages.filter(table.needs_page)
    new_ids = table_pages.select("page_id")
    if store.paths(_SEEN):
        new_ids = new_ids.join(store.read(_SEEN), "page_id", "left_anti")
    new_ids = materialize(new_ids)
    with destination.catching_up():
        for id_range in _id_spans(landing, new_ids):
            batch_ids = new_ids.filter(id_range)
            with store.commit():
                destination.apply(
                    entry.prepare(
                        table.check(
                            table_pages.filter(id_range).join(
                                batch_ids, "page_id", "left_semi"
                            )
                        )
                    )
                )
                store.append(_SEEN, batch_ids)
    if store.version == initial_version:
        evolve_schema(landing, entry, destination)


def _id_spans(landing: Landing, page_ids: DataFrame) -> list[str]:
    """Return range predicates that split the page IDs into roughly batch-sized groups and allow data skipping."""
    count, min_id, max_id = page_ids.selectExpr(
        "count(*)", "min(page_id)", "max(page_id)"
    ).first()
    if not count:
        return []
    boundaries = {min_id, max_id + 1}
    total_size = landing.size(PAGES_TABLE)
    batch_limit = landing.batch_limit(PAGES_TABLE)
    if total_size > batch_limit:
        num_batches = math.ceil(
            count / landing.read(PAGES_TABLE).count() * total_size / batch_limit
        )
        percentiles = array_of(
            f"{index / num_batches}D" for index in range(num_batches)
        )
        boundaries.update(
            page_ids.selectExpr(f"percentile_approx(page_id, {percentiles})").first()[0]
        )
    return [
        f"page_id >= {start} AND page_id < {stop}"
        for start, stop in itertools.pairwise(sorted(boundaries))
    ]
