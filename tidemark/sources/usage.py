"""Source tables for the product-usage service: exported events, user profiles, cohorts and cohort members."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tidemark.functions.json_text import JsonPath
from tidemark.functions.reshape import non_standard_properties, split_properties
from tidemark.functions.sql import literal, parse_canonical_int, quoted, struct_of
from tidemark.functions.times import utc_instant
from tidemark.operators.conform import Columns
from tidemark.operators.joins import ParentLink, join_to_parents
from tidemark.operators.snapshots import get_latest_snapshot, list_versions
from tidemark.sources.lines import LineTable
from tidemark.sources.pages import LinkedTable, PageTable, make_array_envelope
from tidemark.sources.table import SYNC_NO, Mode

# Standard event properties and their types. All others, including $insert_id, are custom properties.
EVENT_PROPERTIES = {
    "time": "BIGINT",
    "distinct_id": "STRING",
    "$browser": "STRING",
    "$browser_version": "BIGINT",
    "$city": "STRING",
    "$current_url": "STRING",
    "$device_id": "STRING",
    "$initial_referrer": "STRING",
    "$initial_referring_domain": "STRING",
    "$lib_version": "STRING",
    "$mp_api_endpoint": "STRING",
    "$mp_api_timestamp_ms": "BIGINT",
    "$os": "STRING",
    "$region": "STRING",
    "$screen_height": "BIGINT",
    "$screen_width": "BIGINT",
    "mp_country_code": "STRING",
    "mp_lib": "STRING",
    "mp_processing_time_ms": "BIGINT",
    "mp_sent_by_lib_version": "STRING",
}

# Standard profile properties, all strings.
PROFILE_PROPERTIES = (
    "$first_name",
    "$last_name",
    "$email",
    "$created",
    "$last_seen",
    "$name",
    "$phone",
    "$city",
    "$region",
    "$country_code",
    "$timezone",
    "$browser",
    "$os",
)

# Every table includes its fetch time in epoch milliseconds, which is excluded from change detection.
_TIMESTAMP_COLUMNS = {"generated_timestamp": "unix_millis(fetched_at)"}
_COMMON_KWARGS = {"service": "usage", "uncompared": tuple(_TIMESTAMP_COLUMNS)}


def _event(columns: Columns, source: JsonPath) -> Columns:
    typed_properties = columns["properties"]
    standard = {name: f"{typed_properties}.{quoted(name)}" for name in EVENT_PROPERTIES}
    properties = split_properties(standard, source["properties"])
    return {
        **columns,
        "$insert_id": f"{typed_properties}.`$insert_id`",
        "properties": properties,
        **_TIMESTAMP_COLUMNS,
    }


EVENTS = LineTable(
    **_COMMON_KWARGS,
    name="events",
    keys=["$insert_id"],
    cursor="properties.time",
    landed="export_lines",
    text="line_text",
    origin=["fetched_at", "line_id"],
    skip_blank=True,
    fields=f"""
        event STRING,
        properties STRUCT<
            `$insert_id`: STRING NOT NULL,
            {", ".join(f"{quoted(name)}: {data_type}" for name, data_type in EVENT_PROPERTIES.items())}> NOT NULL""",
    shape=_event,
    scopes={"event": "event"},
)


def _project_profile(columns: Columns, _: JsonPath) -> Columns:
    properties_map = columns["$properties"]
    standard = {
        name: f"try_element_at({properties_map}, {literal(name)})"
        for name in PROFILE_PROPERTIES
    }
    custom = f"coalesce({non_standard_properties(properties_map, PROFILE_PROPERTIES)}, map())"
    return {
        **columns,
        "$properties": struct_of({**standard, "custom_properties": custom}),
        **_TIMESTAMP_COLUMNS,
    }


PROFILES = PageTable(
    **_COMMON_KWARGS,
    name="engage",
    keys=["$distinct_id"],
    cursor="$properties.$last_seen",
    read_time=utc_instant,
    envelope=make_array_envelope("results"),
    fields="`$distinct_id` STRING NOT NULL, `$properties` MAP<STRING, STRING>",
    shape=_project_profile,
)

COHORTS = PageTable(
    **_COMMON_KWARGS,
    name="cohorts",
    mode=Mode.SNAPSHOT,
    envelope=lambda response: f"coalesce({response.items}, {response['cohorts'].items})",
    fields="id BIGINT NOT NULL, name STRING, count BIGINT, is_visible BOOLEAN, created STRING",
    shape=lambda columns, _: {**columns, **_TIMESTAMP_COLUMNS},
)


@dataclass(frozen=True, kw_only=True, eq=False)
class _CohortMembersTable(LinkedTable):
    """The bridge table between cohorts and users.

    Historical member snapshots are joined to the cohorts from the same sync. The latest member snapshot
    is joined to the latest cohort snapshot, so it remains available if either fetch fails in a sync.
    """

    def snapshot_versions(self, records: DataFrame) -> list[int]:
        return list_versions(self.link.children(records), SYNC_NO)

    def latest_snapshot(self, records: DataFrame) -> DataFrame:
        members = get_latest_snapshot(self.link.children(records), SYNC_NO)
        cohorts = get_latest_snapshot(self.link.parents(records), SYNC_NO)
        return self.link.finish(join_to_parents(members, cohorts, ["cohort_id"]))


def _member(columns: Columns, _: JsonPath) -> Columns:
    """Project the cohort member columns. A member with an empty ID gets a null ``cohort_id``."""
    other_columns = {
        name: expr for name, expr in columns.items() if name != "$distinct_id"
    }
    distinct_id = columns["$distinct_id"]
    cohort_id = f"IF({distinct_id} != '', {parse_canonical_int('parent')}, NULL)"
    return {
        "cohort_id": cohort_id,
        "distinct_id": distinct_id,
        **other_columns,
        **_TIMESTAMP_COLUMNS,
        "_sync_no": "sync_no",
    }


COHORT_MEMBERS = _CohortMembersTable(
    **_COMMON_KWARGS,
    name="cohort_members",
    mode=Mode.SNAPSHOT,
    keys=["cohort_id", "distinct_id"],
    envelope=make_array_envelope("results"),
    fields="`$distinct_id` STRING NOT NULL",
    shape=_member,
    parent=replace(
        COHORTS,
        shape=lambda columns, _: {
            "cohort_id": f"nullif({columns['id']}, 0)",
            "_sync_no": "sync_no",
        },
    ),
    link=ParentLink(on=["cohort_id", "_sync_no"]),
    scopes={"cohort_id": "cohort_id"},
)

DELIVERED = (PROFILES, COHORTS, COHORT_MEMBERS)
TABLES = (EVENTS, *DELIVERED)
