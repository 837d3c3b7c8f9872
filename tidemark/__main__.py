"""Command line: sync the tables of a specification file, say where their fetchers resume, or list the tables."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from tidemark.plans.resume import compute_request_cursors
from tidemark.plans.spec import entries_from_spec
from tidemark.plans.sync import build_sync_report, sync_tables
from tidemark.runtime import session_builder
from tidemark.sources.catalog import SourceCatalog
from tidemark.sources.landing import Landing


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tidemark").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    arguments.command(SourceCatalog(Landing(spark, arguments.landing)), arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    sync_parser = subparsers.add_parser(
        "sync", help="bring the destinations of a specification up to date"
    )
    sync_parser.add_argument("spec", type=Path, help="a JSON or YAML file")
    sync_parser.add_argument(
        "--workspace", required=True, help="the folder of destinations and progress"
    )
    sync_parser.add_argument(
        "--full-refresh",
        nargs="+",
        default=[],
        metavar="NAME",
        help="destinations to load from scratch",
    )
    sync_parser.add_argument(
        "--publish",
        action="store_true",
        help="give each destination its name in Spark's catalog",
    )
    sync_parser.set_defaults(command=_sync)

    cursors_parser = subparsers.add_parser(
        "cursors", help="write where the fetchers of a specification should resume"
    )
    cursors_parser.add_argument("spec", type=Path, help="a JSON or YAML file")
    cursors_parser.add_argument(
        "--output", required=True, help="a new folder for the cursors, as Parquet"
    )
    cursors_parser.set_defaults(command=_write_cursors)

    tables_parser = subparsers.add_parser(
        "tables", help="list the source tables with their default mode, key and cursor"
    )
    tables_parser.set_defaults(command=_list_tables)

    for subparser in (sync_parser, cursors_parser, tables_parser):
        subparser.add_argument(
            "--landing", required=True, help="the folder of landed tables"
        )
    return parser


def _sync(catalog: SourceCatalog, arguments: argparse.Namespace) -> None:
    entries = entries_from_spec(_load_spec(arguments.spec), catalog)
    destinations = sync_tables(
        catalog.landing,
        entries,
        arguments.workspace,
        arguments.full_refresh,
        arguments.publish,
    )
    build_sync_report(entries, destinations).show(len(entries), truncate=False)


def _write_cursors(catalog: SourceCatalog, arguments: argparse.Namespace) -> None:
    tables = [
        entry.source for entry in entries_from_spec(_load_spec(arguments.spec), catalog)
    ]
    compute_request_cursors(catalog.landing, tables).write.parquet(arguments.output)


def _list_tables(catalog: SourceCatalog, _: argparse.Namespace) -> None:
    for table in catalog.all_tables():
        print(
            table.full_name,
            table.mode,
            ",".join(table.keys),
            table.cursor or "",
            sep="\t",
        )


def _load_spec(path: Path) -> Any:
    text = path.read_text(encoding="utf-8")
    if path.suffix not in (".yaml", ".yml"):
        return json.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise SystemExit(
            "reading a YAML specification needs PyYAML; JSON works without it"
        ) from error
    return yaml.safe_load(text)


if __name__ == "__main__":
    main()
