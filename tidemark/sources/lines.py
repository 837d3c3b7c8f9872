"""Tables landed as one JSON document per row: JSON Lines exports and custom connectors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField, StructType

from tidemark.functions.faults import ERRORS_COLUMN, IS_VALID
from tidemark.functions.json_text import JsonPath
from tidemark.functions.sql import regex_full_match, quoted, struct_of
from tidemark.operators.changes import union_feeds
from tidemark.operators.conform import Columns, nullify_columns, conform
from tidemark.sources.landing import LandedFeed, Landing, create_file_stream_reader
from tidemark.sources.table import LINEAGE, JsonTable, Mode


def is_blank(text: str) -> str:
    """Build a predicate that is true when a line is null or contains only whitespace."""
    return f"({text} IS NULL OR {regex_full_match(text, r'[ \t\r\n]*+')})"


@dataclass(frozen=True, kw_only=True, eq=False)
class LineTable(JsonTable):
    """A table parsed from the ``text`` column of a landed table. Declare one to add a custom source.

    landed, landed_schema: the landed table, and its DDL schema in case it has no files yet.
    origin: the lineage columns that define ingestion order, plus ``sync_no`` for a snapshot table.
    deletes: in ``cdc_with_deletes`` mode, a landed table of tombstones with the same layout. Tombstones
        have the same fields, but only the key and cursor are required.
    delete_origin: the lineage columns of the deletes table, if their names differ from ``origin``.
    """

    landed: str
    text: str
    origin: Sequence[str]
    landed_schema: str | None = None
    deletes: str | None = None
    delete_origin: Sequence[str] | None = None
    skip_blank: bool = False

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.mode is Mode.CDC_WITH_DELETES and not self.deletes:
            raise ValueError(
                f"{self.full_name} needs a landed table of deletes in mode {self.mode}"
            )
        if self.mode is Mode.SNAPSHOT and "sync_no" not in self.origin:
            raise ValueError(
                f"{self.full_name} needs sync_no among its origin columns in mode {self.mode}"
            )

    @property
    def landed_feeds(self) -> list[LandedFeed]:
        return [LandedFeed(name, self.landed_schema) for name in self.feeds]

    def checked(self, landing: Landing, streaming: bool = False) -> DataFrame:
        return self.check(
            *(self.lines(landing, streaming, name) for name in self.feeds)
        )

    @property
    def feeds(self) -> list[str]:
        """Names of the landed tables read in this table's mode."""
        return (
            [self.landed, self.deletes]
            if self.mode is Mode.CDC_WITH_DELETES
            else [self.landed]
        )

    def check(
        self, lines_df: DataFrame, delete_lines_df: DataFrame | None = None
    ) -> DataFrame:
        """Parse and validate the landed rows of each of the `feeds`, returning one row per record."""
        upserts_df = self._conform(lines_df, self.schema, self.origin)
        if delete_lines_df is None:
            return upserts_df
        required_columns = {
            path.partition(".")[0] for path in (*self.keys, self.cursor)
        }
        delete_fields = [
            StructField(f.name, f.dataType, f.name not in required_columns, f.metadata)
            for f in self.schema
        ]
        deletes_df = self._conform(
            delete_lines_df,
            StructType(delete_fields),
            self.delete_origin or self.origin,
        )
        return union_feeds(
            upserts_df,
            nullify_columns(
                deletes_df, IS_VALID, keep={*required_columns, LINEAGE, ERRORS_COLUMN}
            ),
        )

    def lines(
        self, landing: Landing, streaming: bool = False, name: str | None = None
    ) -> DataFrame:
        """Read the landed rows without parsing them."""
        name = name or self.landed
        return landing.spread(name, landing.scan(name, streaming, self.landed_schema))

    def _conform(
        self, lines_df: DataFrame, schema: StructType, origin_columns: Sequence[str]
    ) -> DataFrame:
        lineage = {
            LINEAGE: struct_of(
                dict(zip(self.origin, map(quoted, origin_columns), strict=True))
            )
        }
        if self.skip_blank:
            lines_df = lines_df.filter(f"NOT {is_blank(quoted(self.text))}")
        return conform(
            lines_df,
            self.text,
            schema,
            lambda columns, source: self.shape(columns, source) | lineage,
        )


def scan_jsonl(
    spark: SparkSession, directory: str, streaming: bool = False
) -> DataFrame:
    """Read a directory of JSON Lines files, optionally compressed, in the layout of a landed export.

    Each file is one chunk, with its path as ``chunk_id`` and its modification time as ``fetched_at``. Line
    numbers are unavailable, so ``line_id`` is a hash of the text, which is enough for deterministic tie-breaking.
    """
    reader = create_file_stream_reader(spark) if streaming else spark.read
    return reader.text(directory, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "xxhash64(value) AS line_id",
        "_metadata.file_path AS chunk_id",
        "_metadata.file_modification_time AS fetched_at",
        "value AS line_text",
    )


def compute_line_statistics(
    lines_df: DataFrame, group_column: str, text_column: str, schema: StructType | str
) -> DataFrame:
    """Count the lines in each group: total, blank, parsed as one JSON object, malformed, and valid against ``schema``."""

    def project_line_flags(_: Columns, source: JsonPath) -> Columns:
        return {
            group_column: quoted(group_column),
            "blank": is_blank(quoted(text_column)),
            "parsed": source.is_object,
        }

    return (
        conform(lines_df, text_column, schema, project_line_flags)
        .groupBy(group_column)
        .agg(
            expr("count(*) AS total_lines"),
            expr("count_if(blank) AS blank_lines"),
            expr("count_if(parsed) AS parsed_lines"),
            expr("count_if(NOT blank AND NOT parsed) AS malformed_lines"),
            expr(f"count_if({IS_VALID}) AS valid_records"),
        )
    )
