"""Directory listing and marker file helpers built on Spark's Hadoop FileSystem API."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualified(spark: SparkSession, path: str) -> str:
    """Return `path` qualified with its scheme and authority, matching the file paths that Spark reports."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def count_input_files(df: DataFrame) -> int:
    """Count the input files of `df` without fetching their names, since there may be millions."""
    return len(df._jdf.inputFiles())


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of `df`, using Spark's existing file listing."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves().iterator()
    total_bytes = 0
    while leaves.hasNext():
        leaf = leaves.next()
        total_bytes += (
            leaf.relation().sizeInBytes() if leaf.nodeName() == "LogicalRelation" else 0
        )
    return total_bytes


def touch(spark: SparkSession, path: str) -> bool:
    """Create an empty file and its parent folders. Return False if the file already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = spark._jvm.org.apache.hadoop.fs.Path(
        hadoop_path.getParent(), f".draft-{uuid4().hex}"
    )
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        file_system.delete(temp_path, False)
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def names(spark: SparkSession, parent: str) -> list[str]:
    """List the entry names in `parent`, or return an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, parent)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return [status.getPath().getName() for status in statuses]


def get_subfolder_sizes(spark: SparkSession, parent: str) -> dict[str, int]:
    """Return the size in bytes of each subfolder of `parent`, keyed by name."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, parent)
    folders = [
        status.getPath()
        for status in file_system.listStatus(hadoop_path)
        if status.isDirectory()
    ]
    return {
        folder.getName(): file_system.getContentSummary(folder).getLength()
        for folder in folders
    }


def list_numbered_folders(spark: SparkSession, parent: str, *markers: str) -> list[int]:
    """Return the sorted numbers of the `parent/<number>` folders that contain a file matching any of `markers`."""
    file_system, pattern = _resolve_hadoop_path(
        spark, f"{parent}/[0-9]*/{{{','.join(markers)}}}"
    )
    return sorted(
        {
            int(status.getPath().getParent().getName())
            for status in file_system.globStatus(pattern) or []
        }
    )


class ManagedFiles:
    """Tracks the files and folders it creates. It is the only way to delete them, and never deletes anything else."""

    def __init__(self, spark: SparkSession):
        self._spark, self._made = spark, set()

    def new_folder(self, prefix: str) -> str:
        """Register and return a unique folder path starting with `prefix`."""
        self._made.add(path := f"{prefix}{uuid4().hex}")
        return path

    def write_text(self, path: str, text: str) -> None:
        """Create a small file with the module-level `write_text` and track it."""
        write_text(self._spark, path, text)
        self._made.add(path)

    def discard(self, path: str) -> None:
        """Delete `path` if it is tracked or is a direct child of a folder from `new_folder`.

        A tracked parent folder is also deleted once it has no subfolders left.
        """
        parent = path.rpartition("/")[0]
        if self._made.isdisjoint((path, parent)):
            return
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, path)
        file_system.delete(hadoop_path, True)
        self._made.discard(path)
        if parent in self._made and not get_subfolder_sizes(self._spark, parent):
            self.discard(parent)


def new_session_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in `parent` that is deleted when the Spark application exits."""
    file_system, hadoop_path = _create_folder(spark, parent)
    file_system.deleteOnExit(hadoop_path)
    return hadoop_path.toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder in `parent` that is deleted when the context exits."""
    file_system, hadoop_path = _create_folder(spark, parent)
    try:
        yield hadoop_path.toString()
    finally:
        file_system.delete(hadoop_path, True)


def _create_folder(spark: SparkSession, parent: str):
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{parent}/geoconflate-scratch-{uuid4().hex}"
    )
    file_system.mkdirs(hadoop_path)
    return file_system, hadoop_path
