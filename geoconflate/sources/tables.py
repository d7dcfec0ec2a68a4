"""Read the input tables, stored in a data folder as one Parquet file or directory per table."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from geoconflate import schemas
from geoconflate.storage import files
from geoconflate.storage.output import PublishedSnapshot

FOLDER_SEPARATOR = ";"

# Cap the micro-batch size so that a stream stopped while processing a backlog loses a bounded amount of work.
BYTES_PER_BATCH = 100 * 1024**3


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the table's declared schema. `limit(0)` lets the optimizer prune joins with it."""
    return spark.createDataFrame([], schemas.TABLE_SCHEMAS[name]).limit(0)


class Tables(Mapping[str, DataFrame]):
    """Reads `<folder>/<name>.parquet` with the schema declared for `name`.

    `folder` may list several folders separated by `FOLDER_SEPARATOR`; a table is read from the first that contains it.
    For a job's output folder, reads are pinned to the latest version published when the reader was created.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folders = [
            PublishedSnapshot(spark, path) for path in folder.split(FOLDER_SEPARATOR)
        ]

    def folder_of(self, name: str) -> str:
        """Return the folder that the table is read from."""
        *preferred, fallback = (
            snapshot.folder_of(f"{name}.parquet") for snapshot in self._folders
        )
        return next(
            (
                folder
                for folder in preferred
                if files.exists(self.spark, f"{folder}/{name}.parquet")
            ),
            fallback,
        )

    def __getitem__(self, name: str) -> DataFrame:
        df = self.spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
            f"{self.folder_of(name)}/{name}.parquet"
        )
        return (
            df.drop(schemas.TOWN_BUCKET_COLUMN) if name == "published_streets" else df
        )

    def or_empty(self, name: str) -> DataFrame:
        """Return the table, or an empty DataFrame if no folder contains it."""
        table_exists = files.exists(
            self.spark, f"{self.folder_of(name)}/{name}.parquet"
        )
        return self[name] if table_exists else empty_table(self.spark, name)

    def __iter__(self) -> Iterator[str]:
        return iter(schemas.TABLE_SCHEMAS)

    def __len__(self) -> int:
        return len(schemas.TABLE_SCHEMAS)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream. Files added later arrive in new micro-batches."""
        rate_limit = (
            {"maxFilesPerTrigger": files_per_batch}
            if files_per_batch
            else {"maxBytesPerTrigger": BYTES_PER_BATCH}
        )
        reader = self.spark.readStream.schema(self[name].schema).options(**rate_limit)
        # The streaming file source rejects a path to a single file, but accepts a glob that matches one.
        return reader.parquet(f"{self.folder_of(name)}/{{{name}.parquet}}")

    def check(self, *names: str) -> None:
        """Raise ValueError if any of the tables is missing a declared column or stores it with a different type."""
        mismatches = []
        for name in names:
            actual_types = dict(
                self.spark.read.parquet(f"{self.folder_of(name)}/{name}.parquet").dtypes
            )
            for column in StructType.fromDDL(schemas.TABLE_SCHEMAS[name]):
                expected_type = column.dataType.simpleString()
                actual_type = actual_types.get(column.name, "missing")
                if actual_type != expected_type:
                    mismatches.append(
                        f"{name}.{column.name} should be {expected_type} but is {actual_type}"
                    )
        if mismatches:
            raise ValueError("; ".join(mismatches))
