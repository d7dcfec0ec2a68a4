"""Load downloaded files from a table or a folder as rows of (file_path, modified_at, payload)."""

import io
import re
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import endswith, expr, lit

from geoconflate.sources.tables import Tables
from geoconflate.storage import files
from geoconflate.storage.scratch import materialize

PROBLEM_SCHEMA = "file_path string, problem string, detail string"
UNREADABLE_FILE = "unreadable_file"

_REQUEST_BYTES = 4 * 1024**2

# Matches the scheme and the bucket or host of a URI, up to the leading slash of its path.
_STORE_PREFIX_RE = re.compile("([^:/]+:)?(//[^/]*)?/?")

_file_system_cache: dict[str, tuple[FileSystem, str]] = {}


@dataclass(frozen=True)
class LoadResult:
    """The loaded `rows`, and the `problems` (file_path, problem, detail) found while loading them."""

    rows: DataFrame
    problems: DataFrame


def read_download_folder(
    spark: SparkSession, folder: str, ending: str = ""
) -> DataFrame:
    """Recursively read the files under `folder` whose names have the suffix `ending`.

    file_path is relative to the folder, and the extra column `location` is the full path.
    """
    files_df = spark.read.load(
        folder,
        format="binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter=f"*{ending}",
    )
    prefix = files.qualified(spark, folder).rstrip("/") + "/"
    return files_df.selectExpr(
        f"substr(path, {len(prefix) + 1}) AS file_path",
        "modificationTime AS modified_at",
        "content AS payload",
        "path AS location",
    )


def read_downloads(
    spark: SparkSession, data_dir: str, files_dir: str | None, ending: str = ""
) -> DataFrame:
    """Read the files under `files_dir` if it is set, otherwise the `downloads` table in `data_dir`."""
    return (
        read_download_folder(spark, files_dir, ending)
        if files_dir
        else Tables(spark, data_dir)["downloads"]
    )


def filter_by_suffix(downloads: DataFrame, ending: str) -> DataFrame:
    """Return the downloads whose path has the suffix `ending`."""
    return downloads.filter(endswith("file_path", lit(ending)))


def to_file_sources(downloads: DataFrame) -> DataFrame:
    """Select each download's file_path and a `source` column to pass to `open_source`.

    The location is preferred over the payload, so that files are read in chunks and never fully loaded into memory.
    """
    source_column = "location" if "location" in downloads.columns else "payload"
    return downloads.selectExpr("file_path", f"{source_column} AS source")


def open_source(source: bytes | str) -> pa.NativeFile:
    """Open a payload or a location as a seekable, readable file. Runs on executors."""
    if isinstance(source, bytes):
        return pa.BufferReader(source)
    file_system, path = _resolve_file_system(source)
    return file_system.open_input_file(path)


def is_supported_location(location: str) -> bool:
    """Return whether `open_source` supports the file system of a location."""
    try:
        return bool(_resolve_file_system(location))
    except (pa.ArrowInvalid, OSError):
        return False


class StorageError(Exception):
    """A read failed in the storage layer. This does not mean the file is corrupt, so the task fails and is retried."""


class ByteRangeReader(io.RawIOBase):
    """Reads a byte range of an open file, tracking its own position.

    I/O failures raise `StorageError`, which distinguishes them from errors caused by corrupt content.
    """

    def __init__(self, file: pa.NativeFile, start: int = 0, end: int | None = None):
        self._file = file
        self._start = start
        self._end = file.size() if end is None else min(end, file.size())
        self._at = start

    def as_text(self, encoding: str) -> io.TextIOWrapper:
        """Return a new text reader over the whole range, without newline translation."""
        return io.TextIOWrapper(
            ByteRangeReader(self._file, self._start, self._end).buffered(),
            encoding,
            newline="\n",
        )

    def buffered(self) -> io.BufferedReader:
        """Return a buffered reader, sized to amortize the cost of requests to remote storage."""
        return io.BufferedReader(
            self, min(_REQUEST_BYTES, max(self._end - self._start, 1))
        )

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = (self._start, self._at, self._end)[whence] + offset
        if position < self._start:
            raise OSError("seek before the start")
        self._at = position
        return position - self._start

    def readinto(self, buffer: memoryview) -> int:
        size = min(len(buffer), self._end - self._at)
        try:
            data = self._file.read_at(size, self._at) if size > 0 else b""
        except OSError as error:
            raise StorageError from error
        buffer[: len(data)] = data
        self._at += len(data)
        return len(data)


def _resolve_file_system(location: str) -> tuple[FileSystem, str]:
    """Return a location's file system and path. Connections cost time and memory, so they are cached per store."""
    store_prefix = _STORE_PREFIX_RE.match(location)[0]
    if store_prefix not in _file_system_cache:
        _file_system_cache[store_prefix] = FileSystem.from_uri(
            quote(re.sub("^s3a:", "s3:", store_prefix), safe="/:@")
        )
    file_system, root = _file_system_cache[store_prefix]
    return file_system, f"{root.rstrip('/')}/{location.removeprefix(store_prefix)}"


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row as a dict, converting one at a time because rows may be large. Runs on executors."""
    for batch in batches:
        for index in range(batch.num_rows):
            yield batch.slice(index, 1).to_pylist()[0]


def quarantine_unreadable_files(decoded_df: DataFrame) -> LoadResult:
    """Drop all rows of any file that has a row with an `error`, and report one problem per such file."""
    decoded_df = materialize(decoded_df)
    errors_by_file = decoded_df.filter("error IS NOT NULL").groupBy("file_path")
    problems_df = materialize(
        errors_by_file.agg(
            lit(UNREADABLE_FILE).alias("problem"), expr("min(error) AS detail")
        )
    )
    return LoadResult(
        decoded_df.join(problems_df, "file_path", "left_anti").drop("error"),
        problems_df,
    )
