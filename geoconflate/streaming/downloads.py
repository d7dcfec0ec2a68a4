"""Streaming job that ingests each downloaded file exactly once."""

from functools import partial

from pyspark.sql import DataFrame

from geoconflate import schemas
from geoconflate.incremental.tables import AppendTable
from geoconflate.session import run_in_parallel
from geoconflate.sources.archives import (
    ARCHIVE_SUFFIX,
    ARCHIVE_ROW_SCHEMA,
    read_address_archives,
)
from geoconflate.sources.downloads import PROBLEM_SCHEMA, UNREADABLE_FILE
from geoconflate.sources.map_extracts import (
    EXTRACT_SUFFIX,
    to_map_tables,
    read_map_extracts,
)
from geoconflate.storage.output import Output
from geoconflate.streaming.runner import StreamJob

_TABLE_SCHEMAS = {
    "addresses": ARCHIVE_ROW_SCHEMA,
    **{
        name: f"{schemas.TABLE_SCHEMAS[name]}, file_path string"
        for name in schemas.MAP_TABLES
    },
    "quarantine": PROBLEM_SCHEMA,
    "ledger": "file_path string, format string, status string, row_count bigint, byte_count bigint",
}


class DownloadIngestJob(StreamJob):
    """Appends archives and extracts to the address and map `tables`, and parse errors to the quarantine table.

    The result is an ingestion ledger of all files. It is written last, so any file it lists is fully processed.
    """

    def __init__(self, output: Output):
        super().__init__(output)
        self.tables = {
            name: AppendTable(output.spark, output.path(name), schema)
            for name, schema in _TABLE_SCHEMAS.items()
        }

    def evaluate(self, batch_df: DataFrame) -> DataFrame:
        """Skip materialization: the job is stateless, and the payloads are cheaper to re-read than to copy."""
        return batch_df

    def write_batch(self, batch_df: DataFrame, batch: int) -> None:
        spark = self.output.spark
        archives, extracts = run_in_parallel(
            spark,
            lambda: read_address_archives(batch_df),
            lambda: read_map_extracts(batch_df),
        )
        problems_df = archives.problems.unionByName(extracts.problems)
        dfs_by_table = {
            "addresses": archives.rows,
            **to_map_tables(extracts.rows),
            "quarantine": problems_df,
        }
        run_in_parallel(
            spark,
            *(
                partial(self.tables[name].append, df, batch)
                for name, df in dfs_by_table.items()
            ),
        )
        loaded_paths_df = archives.rows.select("file_path").union(
            extracts.rows.select("file_path")
        )
        self.tables["ledger"].append(
            _build_ledger(batch_df, loaded_paths_df, problems_df), batch
        )

    def result(self) -> DataFrame:
        return self.tables["ledger"].read()


def _build_ledger(
    downloads_df: DataFrame, loaded_paths_df: DataFrame, problems_df: DataFrame
) -> DataFrame:
    """Return one ledger row per download. `loaded_paths_df` holds the source file path of each loaded row."""
    files_df = downloads_df.selectExpr(
        "file_path",
        f"""CASE WHEN endswith(file_path, '{ARCHIVE_SUFFIX}') THEN 'addresses'
                 WHEN endswith(file_path, '{EXTRACT_SUFFIX}') THEN 'map' ELSE 'other' END AS format""",
        "bigint(length(payload)) AS byte_count",
    )
    unreadable_df = problems_df.filter(f"problem = '{UNREADABLE_FILE}'")
    status_expr = "CASE WHEN format = 'other' THEN 'skipped' WHEN problem IS NULL THEN 'loaded' ELSE 'unreadable' END"
    return (
        files_df.join(loaded_paths_df.groupBy("file_path").count(), "file_path", "left")
        .join(unreadable_df, "file_path", "left")
        .selectExpr(
            "file_path",
            "format",
            f"{status_expr} AS status",
            "coalesce(count, 0) AS row_count",
            "byte_count",
        )
    )
