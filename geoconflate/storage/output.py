"""Versioned output folders for jobs.

A job never overwrites an earlier result. Each run writes to a new `versions/<number>` folder and publishes it by
creating a single marker file. Publishing is therefore atomic, even on object stores, and readers of an older
version are unaffected. Old versions are retained until their owner deletes them.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from geoconflate.session import run_in_parallel
from geoconflate.storage import files
from geoconflate.storage.scratch import get_shared_folder, short_lived_scratch

VERSIONS_DIR = "versions"

_STARTED = "_STARTED"
_RESUMABLE = "_RESUMABLE"
_PUBLISHED = "_PUBLISHED"


class Output:
    """A folder of named results. `folder` defaults to a new subfolder of the cluster's shared folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            folder.rstrip("/")
            if folder
            else f"{get_shared_folder(spark)}/geoconflate-output-{uuid4().hex}"
        )

    def path(self, name: str) -> str:
        """Return the path of the result `name`."""
        return f"{self.folder}/{name}"

    def save(self, name: str, df: DataFrame, mode: str = "errorifexists") -> DataFrame:
        """Write `df` as the Parquet table `name`, and return the stored table."""
        df.write.parquet(self.path(name), mode=mode, compression="zstd")
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def save_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Save several tables in parallel."""
        return run_in_parallel(
            self.spark, *(partial(self.save, name, df) for name, df in tables.items())
        )


class PublishedSnapshot:
    """A point-in-time view of the results in a folder. Versions published later are not visible."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder.rstrip("/")
        self.versions = files.list_numbered_folders(
            spark, f"{self._folder}/{VERSIONS_DIR}", _PUBLISHED
        )

    def folder_of(self, name: str) -> str:
        """Return the latest version folder containing the result `name`, falling back to the root folder."""
        versions_dir = f"{self._folder}/{VERSIONS_DIR}"
        matching_versions = self.versions and set(self.versions).intersection(
            files.list_numbered_folders(self._spark, versions_dir, name)
        )
        return (
            f"{versions_dir}/{max(matching_versions)}"
            if matching_versions
            else self._folder
        )

    def path(self, name: str) -> str:
        """Return the path of the latest version of the result `name`."""
        return f"{self.folder_of(name)}/{name}"

    def superseded(self) -> list[str]:
        """Return the published version folders whose results are all superseded. Their owner may delete them."""
        newer_results, superseded_folders = set(), []
        for folder in (
            f"{self._folder}/{VERSIONS_DIR}/{number}"
            for number in reversed(self.versions)
        ):
            results = {
                name
                for name in files.names(self._spark, folder)
                if not name.startswith("_")
            }
            if results <= newer_results:
                superseded_folders.insert(0, folder)
            newer_results |= results
        return superseded_folders


@contextmanager
def new_version(spark: SparkSession, folder: str | None) -> Iterator[Output]:
    """Yield the next version of an output folder, and publish it if the context exits without an error.

    Scratch tables created in the context are deleted on exit, so any DataFrame used later must read stored results.
    """
    with _publish_on_success(_reserve_version(Output(spark, folder))) as version:
        yield version


class ResumableRun:
    """Writes a completion marker after each named step of a job, so completed steps are skipped after a restart.

    `rows_written` holds the row count of each table written since the last restart.
    """

    def __init__(self, output: Output):
        self.output = output
        self.rows_written: dict[str, int] = {}

    @classmethod
    @contextmanager
    def start(
        cls, spark: SparkSession, folder: str | None, resume: bool
    ) -> Iterator["ResumableRun"]:
        """Start a run as `new_version` does. With `resume`, continue the latest resumable version, if there is one."""
        root = Output(spark, folder)
        resumable_versions = (
            files.list_numbered_folders(spark, root.path(VERSIONS_DIR), _RESUMABLE)
            if resume
            else []
        )
        version = (
            Output(spark, root.path(f"{VERSIONS_DIR}/{resumable_versions[-1]}"))
            if resumable_versions
            else _reserve_version(root)
        )
        files.touch(spark, version.path(_RESUMABLE))
        with _publish_on_success(version):
            yield cls(version)

    def once(self, name: str, write: Callable[[str], object]) -> None:
        """Call `write` with the path of the result `name`, unless the step has already completed.

        The path may contain partial output from an interrupted attempt.
        """
        marker = self.output.path(f"_finished/{name}")
        if not files.exists(self.output.spark, marker):
            write(self.output.path(name))
            files.touch(self.output.spark, marker)

    def table(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored table `name`, computing and saving it first unless the step has already completed."""
        saved_dfs = []
        self.once(
            name, lambda _: saved_dfs.append(self._save_and_count(name, compute()))
        )
        return (
            saved_dfs[0]
            if saved_dfs
            else self.output.spark.read.parquet(self.output.path(name))
        )

    def _save_and_count(self, name: str, df: DataFrame) -> DataFrame:
        observation = Observation()
        saved_df = self.output.save(
            name,
            df.observe(observation, expr("count(*) AS row_count")),
            mode="overwrite",
        )
        self.rows_written[name] = observation.get["row_count"]
        return saved_df


def _reserve_version(root: Output) -> Output:
    """Reserve a version number not used by any other run, finished or not, and return its output folder."""
    number = 1 + max(
        map(
            int, filter(str.isdecimal, files.names(root.spark, root.path(VERSIONS_DIR)))
        ),
        default=0,
    )
    while not files.touch(root.spark, root.path(f"{VERSIONS_DIR}/{number}/{_STARTED}")):
        number += 1
    return Output(root.spark, root.path(f"{VERSIONS_DIR}/{number}"))


@contextmanager
def _publish_on_success(version: Output) -> Iterator[Output]:
    with short_lived_scratch(version.spark):
        yield version
    files.touch(version.spark, version.path(_PUBLISHED))
