"""Binary file I/O from within Spark tasks, on any file system that Arrow supports."""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from tidemark.files import Files

_BUFFER_BYTES = 1 << 20


def require_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of ``folder``, raising ``FileExistsError`` if it is not empty."""
    fs = Files(spark, folder)
    if fs.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    return fs.qualified(folder)


def open_file(uri: str, buffer_bytes: int = _BUFFER_BYTES) -> io.BufferedReader:
    fs, path = _resolve_uri(uri)
    return io.BufferedReader(fs.open_input_file(path), buffer_bytes)


@contextmanager
def create_file(folder: str, name: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file and rename it to ``name`` on success.

    A failed task attempt leaves only its temporary file, and a retry overwrites the target with identical content.
    """
    fs, path = _resolve_uri(folder)
    fs.create_dir(path)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, f"{path}/{name}")


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a URI, adding the percent-encoding Arrow requires and Hadoop omits."""
    return FileSystem.from_uri(quote(uri, safe=":/@"))
