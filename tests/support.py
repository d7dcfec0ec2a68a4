"""Test helpers for comparing results and building small input datasets."""

import math
import os
import time
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from geoconflate import schemas
from geoconflate.incremental.tables import AppendTable
from geoconflate.plans.sql import build_statement
from geoconflate.storage import files
from geoconflate.storage.output import PublishedSnapshot


def get_data_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def make_arrow_table(schema: str, records: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from dicts or tuples in column order. Omitted columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        record if isinstance(record, Mapping) else dict(zip(arrow_schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, records: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Build a DataFrame from records. `schema` is a DDL string or the name of an input table."""
    ddl = schemas.TABLE_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(ddl, records), ddl)


def write_tables(data_dir: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are written empty."""
    for name in schemas.TABLE_SCHEMAS:
        append_table_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def append_table_file(
    data_dir: Path | str, name: str, records: Iterable[Sequence | Mapping]
) -> None:
    """Add a Parquet file to a table to simulate new data. The rename is atomic, so a stream never reads a partial file."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    final_path = table_dir / f"{len(list(table_dir.iterdir())):04}.parquet"
    temp_path = table_dir / ".draft"
    pq.write_table(make_arrow_table(schemas.TABLE_SCHEMAS[name], records), temp_path)
    temp_path.rename(final_path)


def read_records(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def connect_duckdb(data_dir: str, **overrides: pa.Table) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB with a view for each table in `data_dir`. `overrides` replaces tables by name."""
    connection = duckdb.connect()
    for name in schemas.TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if name in overrides:
            connection.register(name, overrides[name])
        else:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def run_reference_query(data_dir: str, name: str, **overrides: pa.Table) -> pa.Table:
    """Run the named reference SQL query in DuckDB and return its result."""
    with connect_duckdb(data_dir, **overrides) as connection:
        return pa.table(connection.sql(build_statement(name)))


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, converting timestamps to naive UTC and nested values to tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(
        _normalize_value(row)
        for row in table.select(columns or table.column_names).to_pylist()
    )


def sort_rows(records: Iterable[Sequence]) -> list[tuple]:
    def sort_key(record: tuple) -> tuple:
        non_float_values = [value for value in record if not isinstance(value, float)]
        return repr(non_float_values), [
            value for value in record if isinstance(value, float)
        ]

    return sorted(map(_normalize_value, records), key=sort_key)


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: Iterable[Sequence], *columns: str
) -> None:
    """Assert that the rows match, including duplicates, in any order and within floating-point tolerance."""
    actual_rows = rows(result, *columns)
    expected_rows = sort_rows(expected)
    if len(actual_rows) != len(expected_rows) or not all(
        map(_close, actual_rows, expected_rows)
    ):
        unexpected = set(actual_rows) - set(expected_rows)
        missing = set(expected_rows) - set(actual_rows)
        raise AssertionError(
            f"{len(actual_rows)} rows for {len(expected_rows)}; surplus {sort_rows(unexpected)[:5]}; lacking {sort_rows(missing)[:5]}"
        )


def assert_matches_arrow_table(result: DataFrame, expected: pa.Table) -> None:
    assert sorted(result.columns) == sorted(expected.column_names)
    assert_rows_equal(result, rows(expected), *expected.column_names)


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopping_at(table: str, batch: int) -> Iterator[None]:
    """Inject a failure just before `batch` is committed to `table`, and assert that the enclosed job raises it."""
    original_append = AppendTable.append
    original_write_text = files.write_text

    def raise_if(condition: bool) -> None:
        if condition:
            raise InterruptedError("stopped by the test")

    def append_or_raise(self: AppendTable, df: DataFrame, batch_id: int) -> None:
        raise_if(self.path.endswith(table) and batch_id == batch)
        original_append(self, df, batch_id)

    def write_or_raise(spark: SparkSession, path: str, text: str) -> None:
        raise_if(path.endswith(f"{table}/{batch}.json"))
        original_write_text(spark, path, text)

    with (
        mock.patch.object(AppendTable, "append", append_or_raise),
        mock.patch.object(files, "write_text", write_or_raise),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield


def get_published_path(spark: SparkSession, out_dir: Path | str, name: str) -> str:
    """Return the path of the named output in the currently published snapshot of `out_dir`."""
    return PublishedSnapshot(spark, str(out_dir)).path(name)


def read_published_table(
    spark: SparkSession, out_dir: Path | str, name: str
) -> DataFrame:
    return spark.read.parquet(get_published_path(spark, out_dir, name))


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every query run inside the block. The yielded list is populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []
    start_time_ms = time.time() * 1000
    yield plans
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    newest_first = status_store.executionsList().reverseIterator()
    while (
        newest_first.hasNext()
        and (execution := newest_first.next()).submissionTime() >= start_time_ms
    ):
        plans.append(execution.physicalPlanDescription())


@contextmanager
def shuffles_run(spark: SparkSession) -> Iterator[list[tuple[int, int]]]:
    """Capture each stage's shuffle write (rows, bytes) with auto-broadcast suppressed. The list is populated on exit."""
    shuffle_metrics = []
    with _capture_stages(spark) as stages:
        yield shuffle_metrics
    shuffle_metrics.extend(
        (stage.shuffleWriteRecords(), stage.shuffleWriteBytes()) for stage in stages
    )


@contextmanager
def reads_run(spark: SparkSession) -> Iterator[list[int]]:
    """Capture each stage's input row count with auto-broadcast suppressed. The list is populated on exit."""
    input_row_counts = []
    with _capture_stages(spark) as stages:
        yield input_row_counts
    input_row_counts.extend(stage.inputRecords() for stage in stages)


@contextmanager
def _capture_stages(spark: SparkSession) -> Iterator[list]:
    sc = spark.sparkContext
    stages = []
    job_tag = uuid4().hex
    sc.addJobTag(job_tag)
    try:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
            yield stages
    finally:
        sc.removeJobTag(job_tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_ids = list(sc._jsc.sc().statusTracker().getJobIdsForTag(job_tag))
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages.extend(
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )
    if len(stages) < len(stage_ids):
        # In a long session the status store evicts stages, skipped ones first. Check that no completed stage was evicted.
        n_completed = sum(
            status_store.job(job_id).numCompletedStages() for job_id in job_ids
        )
        assert (
            sum(stage.status().name() == "COMPLETE" for stage in stages) == n_completed
        )


def rows_in(shuffle_metrics: Iterable[tuple[int, int]]) -> int:
    return sum(row_count for row_count, _ in shuffle_metrics)


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_close, a, b))
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
