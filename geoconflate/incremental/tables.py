"""Append-only Parquet tables for incremental merges and streaming jobs.

Each batch is a numbered directory that becomes visible only once it has a commit marker. Readers
never see a partial batch, and rewriting a committed batch is a no-op, so an interrupted job can
be rerun without losing or duplicating rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from geoconflate.storage import files

# Write a custom marker because a cluster may disable the output committer's _SUCCESS file. Either one commits a batch.
_COMPLETE_MARKER = "_COMPLETE"
_COMMIT_MARKERS = (_COMPLETE_MARKER, "_SUCCESS")


class AppendTable:
    """An append-only table written in numbered batches."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch ids in ascending order."""
        committed_batches = files.list_numbered_folders(
            self.spark, self.path, *_COMMIT_MARKERS
        )
        return [
            batch for batch in committed_batches if before is None or batch < before
        ]

    def next_batch(self) -> int:
        """Return the id following the last committed batch."""
        return max(self.batches(), default=-1) + 1

    def append(self, df: DataFrame, batch: int) -> None:
        """Write `df` as the given batch, unless that batch is already committed."""
        batch_dir = f"{self.path}/{batch}"
        if not any(
            files.exists(self.spark, f"{batch_dir}/{marker}")
            for marker in _COMMIT_MARKERS
        ):
            df.write.parquet(batch_dir, mode="overwrite")
            files.touch(self.spark, f"{batch_dir}/{_COMPLETE_MARKER}")

    def read_batches(self, batches: Sequence[int]) -> DataFrame:
        """Read the rows of the given batches."""
        if not batches:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{batch}" for batch in batches)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or the snapshot preceding batch `before`."""
        return self.read_batches(self.batches(before))


class CompactedTable(AppendTable):
    """An `AppendTable` that avoids the small-files problem when it is read in full on every micro-batch.

    Every `fan_in` batches are also written as a single batch of a next-level table, which is compacted recursively.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, fan_in: int = 16):
        super().__init__(spark, path, schema)
        self._fan_in = fan_in

    @property
    def _coarser(self) -> "CompactedTable":
        return CompactedTable(
            self.spark, f"{self.path}/_compacted", self.schema, self._fan_in
        )

    def append(self, df: DataFrame, batch: int) -> None:
        super().append(df, batch)
        for group_id in range(self._coarser.next_batch(), (batch + 1) // self._fan_in):
            batch_ids = [
                batch_id
                for batch_id in self.batches()
                if batch_id // self._fan_in == group_id
            ]
            self._coarser.append(self.read_batches(batch_ids), group_id)

    def read(self, before: int | None = None) -> DataFrame:
        num_groups = len(
            self._coarser.batches(None if before is None else before // self._fan_in)
        )
        recent_df = self.read_batches(
            [
                batch
                for batch in self.batches(before)
                if batch >= num_groups * self._fan_in
            ]
        )
        return (
            recent_df.unionByName(self._coarser.read(num_groups))
            if num_groups
            else recent_df
        )
