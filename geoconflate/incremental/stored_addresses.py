"""Incremental upserts of new deliveries into the stored address table."""

from pyspark.sql import DataFrame, SparkSession

from geoconflate import schemas
from geoconflate.incremental.keyed_table import KeyedTable
from geoconflate.operators.deliveries import (
    ARCHIVE_ORDER,
    HAS_KEY,
    RECORD_KEY,
    get_latest_archives,
)
from geoconflate.session import run_in_parallel
from geoconflate.storage.scratch import materialize

_SCHEMA = f"{schemas.ADDRESSES_SCHEMA}, file_path string, modified_at timestamp"


class AddressStore:
    """Stores the address `table`, keyed by city and id, and a `quarantine` table for delivered rows with no key.

    Delivered rows include the file_path and modified_at of their source archive.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self._spark = spark
        self.table = KeyedTable(spark, f"{base_path}/addresses", _SCHEMA, RECORD_KEY)
        self.quarantine = KeyedTable(
            spark, f"{base_path}/keyless_rows", _SCHEMA, ["file_path"]
        )

    def initialise(self, addresses_df: DataFrame) -> None:
        """Write the initial snapshot of the addresses, unless it already exists."""
        initial_df = addresses_df.selectExpr(
            "*", "string(NULL) AS file_path", "timestamp(NULL) AS modified_at"
        )
        self.table.upsert(initial_df, batch=0)

    def merge(self, delivery_df: DataFrame) -> None:
        """Upsert each record's deduplicated rows from the latest archive that contains it.

        A record is updated only if the archive is newer than its current source, so merges are idempotent and
        order-independent. Records missing from a delivery are not deleted.
        """
        invalid_df = delivery_df.filter(f"NOT ({HAS_KEY})")
        run_in_parallel(
            self._spark,
            lambda: self._replace_records(delivery_df),
            lambda: self.quarantine.upsert(invalid_df),
        )

    def _replace_records(self, delivery_df: DataFrame) -> None:
        existing_df = self.table.read().filter("file_path IS NOT NULL")
        applied_df = get_latest_archives(existing_df, RECORD_KEY).selectExpr(
            *RECORD_KEY, f"{ARCHIVE_ORDER} AS applied"
        )
        candidates_df = get_latest_archives(delivery_df, RECORD_KEY).join(
            applied_df, RECORD_KEY, "left"
        )
        updates_df = materialize(
            candidates_df.filter(f"applied IS NULL OR {ARCHIVE_ORDER} > applied")
        )
        if not updates_df.isEmpty():
            self.table.upsert(
                delivery_df.distinct().join(
                    updates_df, [*RECORD_KEY, "file_path"], "left_semi"
                )
            )
