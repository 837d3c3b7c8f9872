"""Incremental row counts per sync or day for a landing table, computed by reading only new files.

Jobs that process numbered syncs detect late rows by an increase in a sync's row count. Recounting the whole table on
every run would cost more than the incremental load, so counts are stored per file. Files are identified by path, size
and modification time, so rewritten files are recounted and deleted files are excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tidemark.files import exact_path
from tidemark.functions.sql import literal
from tidemark.operators.joins import lookup
from tidemark.operators.snapshots import count_rows_by_version
from tidemark.sinks.folder import TableFolder

_COUNTS = "counts"
_FILE_METADATA_COLUMNS = {
    name: f"_metadata.{name}"
    for name in ("file_path", "file_size", "file_modification_time")
}
_MIN_MODIFIED_TIME_EXPR = "unix_micros(min(file_modification_time))"


class RowCountIndex:
    """Row counts of a landing table grouped by an integer, such as the sync number. Refreshed on construction.

    landed: a plain file scan, optionally filtered. It must be the same scan on every run.
    number: the SQL expression to group rows by.
    path: where the counts are stored. If they are lost, all files are simply recounted.
    """

    def __init__(self, landed: DataFrame, number: str, path: str):
        self._landed = landed
        self._number = number
        self._folder = TableFolder(landed.sparkSession, path)
        with self._folder.commit():
            if self._folder.notes.get("number") == number:
                self._revise()
            else:
                self._folder.forget()
                self._folder.notes["number"] = number
                self._folder.append(_COUNTS, self._count(landed))

    @property
    def edition(self) -> list[str]:
        """A snapshot token for the files counted so far. Readers save it with their progress for `rows_since`."""
        return self._folder.paths(_COUNTS)

    def sizes(self) -> dict[int, int]:
        """Return the row count for each number, in ascending order of number. Rows with a null number are excluded."""
        return count_rows_by_version(self._counts(), "number", weight="size")

    def spans(self) -> dict[str, range]:
        """Map the URI of each file with numbered rows to the range from its minimum through its maximum number."""
        by_file = self._counts().filter("number IS NOT NULL").groupBy("file_path")
        return {
            uri: range(low, high + 1)
            for uri, low, high in by_file.agg(
                F.min("number"), F.max("number")
            ).collect()
        }

    def rows_since(self, snapshot_paths: list[str]) -> DataFrame:
        """Return the rows of files not counted in an earlier `edition`, or all rows if that snapshot has been lost."""
        counts_df = self._counts()
        previous_df = counts_df.sparkSession.read.schema(counts_df.schema).parquet(
            *filter(self._folder.exists, snapshot_paths)
        )
        return self._rows_in(
            counts_df.select(*_FILE_METADATA_COLUMNS).subtract(
                previous_df.select(*_FILE_METADATA_COLUMNS)
            )
        )

    def _counts(self) -> DataFrame:
        return self._folder.read(_COUNTS)

    def _count(self, df: DataFrame) -> DataFrame:
        numbered_df = df.selectExpr(
            *_FILE_METADATA_COLUMNS.values(), f"bigint({self._number}) AS number"
        )
        return numbered_df.groupBy(*_FILE_METADATA_COLUMNS, "number").agg(
            expr("count(*) AS size")
        )

    def _revise(self) -> None:
        current_files_df = self._listed()
        counted_files_df = self._counts().select(*_FILE_METADATA_COLUMNS)
        if (
            current_files_df.union(counted_files_df.distinct())
            .groupBy(*_FILE_METADATA_COLUMNS)
            .count()
            .filter("count = 1")
            .isEmpty()
        ):
            return
        new_files_df = current_files_df.subtract(counted_files_df)
        # Left join so that empty files get an entry too; otherwise they would be treated as new on every run.
        new_counts_df = new_files_df.join(
            self._count(self._not_older(new_files_df)),
            list(_FILE_METADATA_COLUMNS),
            "left",
        )
        self._folder.replace(
            _COUNTS,
            self._counts()
            .join(current_files_df, list(_FILE_METADATA_COLUMNS), "left_semi")
            .unionByName(new_counts_df),
        )

    def _listed(self) -> DataFrame:
        """Return the metadata of the scan's input files without opening them."""
        paths = list(map(exact_path, self._landed.inputFiles()))
        if not paths:
            return self._counts().select(*_FILE_METADATA_COLUMNS).limit(0)
        return (
            self._folder.spark.read.format("binaryFile")
            .load(paths)
            .select(*_FILE_METADATA_COLUMNS.values())
        )

    def _not_older(self, files_df: DataFrame) -> DataFrame:
        """Filter out files older than the oldest in ``files_df``. Spark prunes them from the scan at planning time."""
        (min_modified_time,) = files_df.selectExpr(_MIN_MODIFIED_TIME_EXPR).first()
        return self._landed.filter(
            f"_metadata.file_modification_time >= timestamp_micros(bigint({literal(min_modified_time)}))"
        )

    def _rows_in(self, files_df: DataFrame) -> DataFrame:
        candidates_df = self._not_older(files_df).selectExpr(
            "*", "_metadata.file_path AS _file"
        )
        return lookup(
            candidates_df,
            files_df.select("file_path"),
            {"file_path": "_file"},
            "left_semi",
        ).drop("_file")
