"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from geoconflate.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_get_session_scratch_folder = cache(files.new_session_folder)
_temporary_scratch_folder: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="geoconflate-")
        spark.conf.set(SHARED_FOLDER_SETTING, folder)
    return folder.rstrip("/")


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized in this context when it exits, rather than when the application ends."""
    with files.temporary_folder(
        spark, _get_session_scratch_folder(spark, get_shared_folder(spark))
    ) as folder:
        with _use_scratch_folder(folder):
            yield


def application_scoped_scratch() -> AbstractContextManager:
    """Keep tables materialized in this context until the application ends, even within `short_lived_scratch`."""
    return _use_scratch_folder(None)


@contextmanager
def _use_scratch_folder(folder: str | None) -> Iterator[None]:
    token = _temporary_scratch_folder.set(folder)
    try:
        yield
    finally:
        _temporary_scratch_folder.reset(token)


def materialize(df: DataFrame, read_with: SparkSession | None = None) -> DataFrame:
    """Write `df` to a scratch table and read it back with `read_with`, which defaults to the session of `df`.

    The table survives executor loss and truncates the lineage. Unlike a checkpoint, it also gives the
    planner accurate size statistics, so it is broadcast only when small, and it supports column pruning.
    Joins against it start with a plain shuffle, so adaptive query execution can split skewed partitions.
    """
    spark = read_with or df.sparkSession
    return _write_and_reload(df, _new_table_path(spark), spark)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute`, then delete the intermediate scratch tables it created."""
    path = _new_table_path(spark)
    with short_lived_scratch(spark):
        return _write_and_reload(compute(), path, spark)


def _new_table_path(spark: SparkSession) -> str:
    return f"{_temporary_scratch_folder.get() or _get_session_scratch_folder(spark, get_shared_folder(spark))}/{uuid4().hex}"


def _write_and_reload(df: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
