from types import SimpleNamespace

import pytest

from geoconflate.incremental.tables import AppendTable, CompactedTable
from geoconflate.session import run_in_parallel
from geoconflate.storage import files
from geoconflate.storage.scratch import (
    materialize,
    materialize_and_clean_up,
    get_shared_folder,
    short_lived_scratch,
)
from tests.support import assert_rows_equal, make_df, settings

SCHEMA = "key string, value int"


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark).removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_short_lived_scratch_deletes_only_its_own_tables(spark):
    retained_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        (temp_df,) = run_in_parallel(spark, lambda: materialize(spark.range(3)))
    assert not any(files.exists(spark, file) for file in temp_df.inputFiles())
    assert retained_df.count() == 3


def test_materialize_and_clean_up_deletes_intermediate_tables(spark):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(materialize(spark.range(3)))
        return intermediate_dfs[0].filter("id > 0")

    assert_rows_equal(materialize_and_clean_up(spark, compute), [(1,), (2,)])
    assert not any(
        files.exists(spark, file) for file in intermediate_dfs[0].inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_master_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_uncommitted_batch_is_ignored_and_committed_batch_is_immutable(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert_rows_equal(table.read(), [])
    no_marker_writer = make_df(spark, SCHEMA, [("half", 0)]).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(f"{tmp_path}/0")
    assert table.next_batch() == 0
    for attempt in (1, 2):
        table.append(make_df(spark, SCHEMA, [("whole", attempt)]), 0)
    assert_rows_equal(table.read(), [("whole", 1)])


def test_append_commits_batch_when_success_markers_are_disabled(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    with settings(spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}):
        table.append(make_df(spark, SCHEMA, [("whole", 1)]), 0)
    assert not list(tmp_path.rglob("_SUCCESS"))
    assert_rows_equal(table.read(), [("whole", 1)])


def test_compacted_table_supports_time_travel_and_scans_few_directories(
    spark, tmp_path
):
    table = CompactedTable(spark, str(tmp_path), SCHEMA, fan_in=2)
    for batch in (0, 1, 1, 2, 3, 4, 5, 6):
        table.append(make_df(spark, SCHEMA, [("row", batch)]), batch)
    for before_batch in (0, 1, 3, 4, None):
        assert_rows_equal(
            table.read(before_batch),
            [("row", batch) for batch in range(7)[:before_batch]],
        )
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 3
