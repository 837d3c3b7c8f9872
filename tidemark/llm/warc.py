"""Write WARC archives and read them in parallel, with multiple tasks per file.

A task that starts in the middle of an archive cannot trust the first record it finds: a payload may
embed a record or be an entire archive itself. Only following record lengths from the start of the file
separates real records from false positives. Each task therefore first reports every candidate in its byte
range with the offset of its successor. Pointer jumping from offset 0 then finds the first real record in
each range, using a number of joins logarithmic in the ranges per file. Only records on that chain are read.
"""

from __future__ import annotations

import gzip
import itertools
import math
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, sha2, struct

from tidemark.files import Files
from tidemark.llm.task_files import create_file, open_file, require_empty_folder
from tidemark.llm.tasks import Columns, map_batches, written
from tidemark.llm.warc_records import (
    Archive,
    CorruptArchiveError,
    format_record,
    extract_payload,
    sha1_base32,
)
from tidemark.operators.joins import lookup

# Extension header field (allowed by the WARC spec) that holds the page's ID in its source table.
PAGE_ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = "path STRING, offset BIGINT, headers MAP<STRING, STRING>, payload BINARY, payload_digest STRING, damage STRING"
_LOCATION_COLUMNS = ["path", "length", "offset"]
_TASK_BYTES = 64 << 20
_BATCH_BYTES = 4 << 20


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    content_type: str = "text/html; charset=utf-8",
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 4,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``payload`` to a new ``output_dir``, one file per task.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID is a
    response and the others are revisits that refer to it. Each record is a separate gzip member, or is
    uncompressed if ``gzip_level`` is None. Returns each file's ``name`` and number of ``records``.

    A null payload is written as empty and a null URL as ``about:blank``. A page without an ID is always a response.
    Duplicate rows each get a record; rows with the same ID and payload share a record type and record ID.
    Payloads are never truncated. Other columns are ignored, and empty input produces no archive files.
    """
    spark = pages.sparkSession
    output_dir, warc_date = require_empty_folder(
        spark, output_dir
    ), captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(coalesce(url, 'about:blank')) AS url",
        "coalesce(binary(payload), X'') AS payload",
    ).withColumn("content", sha2("payload", 256))
    eligible = pages.filter(
        f"page_id IS NOT NULL AND length(payload) >= {min_revisit_bytes}"
    )
    captures = written(eligible.select("content", "page_id", "url"))
    originals = captures.groupBy("content").agg(
        expr("min(struct(page_id, url)) AS original")
    )
    revisits = lookup(captures, originals, ["content"]).filter(
        "page_id > original.page_id"
    )
    revisits = written(revisits.select("content", "page_id", "original").distinct())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        name = f"archive-{TaskContext.get().partitionId():05d}.warc" + ".gz" * (
            gzip_level is not None
        )
        count = 0
        with create_file(output_dir, name) as file:
            for batch in itertools.chain([first_batch], batches):
                for page in batch.to_pylist():
                    record = _format_page_record(page, warc_date, content_type)
                    file.write(
                        record
                        if gzip_level is None
                        else gzip.compress(record, gzip_level, mtime=0)
                    )
                count += len(batch)
        yield [name], [count]

    pages_with_originals = lookup(pages, revisits, ["content", "page_id"], "left")
    manifest = written(
        map_batches(
            pages_with_originals, write_partition, "name STRING, records BIGINT"
        )
    )
    Files(spark, output_dir).create_text(f"{output_dir}/_SUCCESS", "")
    return manifest


def read_warc(
    spark: SparkSession, path: str, range_bytes: int = 4 << 20, strict: bool = True
) -> DataFrame:
    """Read all records from the uncompressed or gzipped archives at ``path`` (a file, directory or glob).

    Returns ``path`` and ``offset``, ``record_type``, ``record_id``, ``url``, ``refers_to_id``, all ``headers``
    keyed by lowercase name, the ``payload`` without its HTTP header, and its base32 SHA-1 as ``payload_digest``.
    Files are scanned in splits of ``range_bytes``; a record may be longer than a split.

    If a file is truncated or corrupt, nothing after that offset can be verified. The read fails if ``strict``,
    and otherwise returns one row for that offset with the error in ``damage``. Empty files have no records.
    """
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    files = written(listing.filter("length > 0").select("path", "length"))
    max_file_bytes, total_bytes = files.selectExpr(
        "coalesce(max(length), 1)", "zeroifnull(sum(length))"
    ).first()
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / _TASK_BYTES)
    )

    byte_ranges = files.selectExpr(
        "*", f"explode(sequence(0L, length - 1, {range_bytes}L)) AS offset"
    )
    links = written(
        find_candidate_links(byte_ranges.repartition(num_partitions), range_bytes)
    )
    split_starts = _find_reachable_offsets(
        files.selectExpr("*", "0L AS offset"),
        links,
        math.ceil(max_file_bytes / range_bytes),
    )

    def read_split(split: dict) -> Iterator[tuple]:
        stop = min((split["offset"] // range_bytes + 1) * range_bytes, split["length"])
        with open_file(split["path"]) as file:
            archive = Archive(file, split["length"])
            try:
                for offset, (fields, block) in archive.records(split["offset"], stop):
                    payload = extract_payload(fields, block)
                    yield split["path"], offset, fields, payload, sha1_base32(
                        payload
                    ), None
            except CorruptArchiveError as error:
                if strict:
                    raise CorruptArchiveError(
                        f"{split['path']} at byte {archive.position}: {error}"
                    ) from None
                yield split["path"], archive.position, {}, None, None, str(error)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return _batch_records(
            row
            for batch in batches
            for split in batch.to_pylist()
            for row in read_split(split)
        )

    return map_batches(
        split_starts.repartition(num_partitions), read_partition, _RECORD_SCHEMA
    ).selectExpr(
        "path",
        "offset",
        "headers['warc-type'] AS record_type",
        "headers['warc-record-id'] AS record_id",
        "headers['warc-target-uri'] AS url",
        "headers['warc-refers-to'] AS refers_to_id",
        "* EXCEPT (path, offset)",
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with the given columns of the record each revisit refers to, if it exists."""
    originals = records.filter(
        "record_type != 'revisit' AND record_id IS NOT NULL"
    ).dropDuplicates(["record_id"])
    originals = originals.select("record_id", struct(*columns).alias("original"))
    is_revisit = expr("record_type <=> 'revisit'")
    resolved = lookup(
        records.filter(is_revisit), originals, {"record_id": "refers_to_id"}, "left"
    )
    return resolved.unionByName(records.filter(~is_revisit), allowMissingColumns=True)


def find_candidate_links(byte_ranges: DataFrame, range_bytes: int) -> DataFrame:
    """Return the ``offset`` and ``successor`` offset of every candidate record in each byte range.

    ``exit`` is the first offset past the range on the successor chain, or null if the chain hits an invalid record.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            stop = min(split["offset"] + range_bytes, split["length"])
            with open_file(split["path"]) as file:
                successors = Archive(file, split["length"]).candidates(
                    split["offset"], stop
                )
            exits = {}
            for offset, successor in reversed(successors.items()):
                exits[offset] = successor if successor >= stop else exits.get(successor)
            file_columns = [split["path"]] * len(exits), [split["length"]] * len(exits)
            yield *file_columns, list(exits), [
                successors[offset] for offset in exits
            ], list(exits.values())

    return map_batches(
        byte_ranges,
        scan_partition,
        "path STRING, length BIGINT, offset BIGINT, successor BIGINT, exit BIGINT",
    )


def _find_reachable_offsets(
    starts: DataFrame, links: DataFrame, max_ranges: int
) -> DataFrame:
    """Return the first offset in each byte range reachable from ``starts``. Each iteration doubles the jump length."""

    def select_targets(jumps: DataFrame) -> DataFrame:
        return jumps.selectExpr("path", "length", "exit AS offset")

    jumps = links.filter("exit < length").select(*_LOCATION_COLUMNS, "exit")
    jumps, reached = (
        jumps.join(
            starts.union(select_targets(jumps)).distinct(),
            _LOCATION_COLUMNS,
            "left_semi",
        ),
        starts,
    )
    for iteration in range((max_ranges - 1).bit_length()):
        if iteration:
            next_jumps = jumps.selectExpr(
                "path", "length", "offset AS exit", "exit AS onward"
            )
            jumps = written(
                jumps.join(next_jumps, ["path", "length", "exit"]).selectExpr(
                    *_LOCATION_COLUMNS, "onward AS exit"
                )
            )
        reached = reached.union(
            written(select_targets(jumps.join(reached, _LOCATION_COLUMNS)))
        )
    return reached


def _format_page_record(page: dict, warc_date: str, content_type: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_date}/{page_id}/{page["content"]}').urn}>"

    payload = page["payload"]
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original["page_id"]),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": warc_date,
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return format_record(fields, http_header if original else http_header + payload)


def _batch_records(records: Iterable[tuple]) -> Iterator[Columns]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += 512 + len(record[3] or b"")
        if batch_bytes >= _BATCH_BYTES:
            yield list(map(list, zip(*batch, strict=True)))
            batch, batch_bytes = [], 0
    if batch:
        yield list(map(list, zip(*batch, strict=True)))
