"""Base class for streaming jobs, providing checkpointing and idempotent writes keyed by batch ID."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from geoconflate.incremental.keyed_table import SINGLE_BUCKET_EXPR, KeyedTable
from geoconflate.session import stream_state_settings
from geoconflate.storage.output import Output
from geoconflate.storage.scratch import materialize, short_lived_scratch

# Replaced files are retained for this many batches so that concurrent readers have time to finish.
RETAINED_BATCHES = 32


class StreamJob(ABC):
    """A streaming job that incrementally updates tables in an output folder.

    Offsets and state are checkpointed in the same folder. After a restart, Spark replays the unfinished batch
    with the same batch ID. Each table commits a batch ID only once, and a batch reads the tables as of the
    previous batch, so a replay writes exactly what the first attempt would have.
    """

    def __init__(self, output: Output):
        self.output = output

    def keyed_table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str],
        bucket: str = SINGLE_BUCKET_EXPR,
    ) -> KeyedTable:
        """Return a keyed table in the job's output folder. Its replaced files are cleaned up while the job runs."""
        return KeyedTable(
            self.output.spark,
            self.output.path(name),
            schema,
            keys,
            bucket,
            keep_batches=RETAINED_BATCHES,
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch: int) -> None:
        """Update the stored tables with one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(
        self, stream_df: DataFrame, backlog_bytes: int = 0, **trigger
    ) -> StreamingQuery:
        """Start or resume the job. `trigger` options are passed to Spark, e.g. processingTime="1 minute".

        On the first start, `backlog_bytes` (the size of the pending files) determines the number of state partitions.
        """
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        )
        writer = writer.option("checkpointLocation", self.output.path("checkpoint"))
        with stream_state_settings(stream_df.sparkSession, backlog_bytes):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame, backlog_bytes: int = 0) -> DataFrame:
        """Process everything that has arrived since the last run, then stop and return the result."""
        self.start(stream_df, backlog_bytes, availableNow=True).awaitTermination()
        return self.result()

    def evaluate(self, batch_df: DataFrame) -> DataFrame:
        """Materialize the batch exactly once, as stateful operators require, even if every table has committed it.

        It is read back in the job's own session, because the stream's session has adaptive query execution disabled.
        """
        return materialize(batch_df, read_with=self.output.spark)

    def _on_batch(self, batch_df: DataFrame, batch: int) -> None:
        with short_lived_scratch(self.output.spark):
            self.write_batch(self.evaluate(batch_df), batch)
