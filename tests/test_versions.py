"""Tests that output is published atomically and that published versions are immutable."""

from pathlib import Path
from unittest import mock

import pytest

from geoconflate.operators.street_index import StreetIndex
from geoconflate.plans import publishing, search
from geoconflate.storage.output import PublishedSnapshot, new_version
from geoconflate.storage.scratch import materialize
from tests import town
from tests.support import assert_rows_equal, read_published_table, write_tables


def test_each_table_resolves_to_latest_committed_version_containing_it(spark, tmp_path):
    def publish_version(**row_counts):
        with new_version(spark, str(tmp_path)) as output:
            return [
                output.save(name, spark.range(row_count))
                for name, row_count in row_counts.items()
            ]

    a_v1_df, _ = publish_version(a=1, b=1)
    v1_snapshot = PublishedSnapshot(spark, str(tmp_path))
    publish_version(a=2)
    with pytest.raises(ValueError):
        publish_version(a=3, b="no number")
    assert [read_published_table(spark, tmp_path, name).count() for name in "ab"] == [
        2,
        1,
    ]
    publish_version(a=4)
    assert PublishedSnapshot(spark, str(tmp_path)).versions == [1, 2, 4]
    assert PublishedSnapshot(spark, str(tmp_path)).superseded() == [
        f"{tmp_path}/versions/2"
    ]
    assert a_v1_df.count() == spark.read.parquet(v1_snapshot.path("a")).count() == 1


def test_search_reads_previous_version_until_rerun_commits(spark, tmp_path):
    scratch_dir = Path(
        materialize(spark.range(1)).inputFiles()[0].removeprefix("file:")
    ).parents[1]

    def list_scratch_files():
        return set(scratch_dir.rglob("*.parquet"))

    def search_street_keys():
        return search.search_streets(spark, f"{output_dir};{old_input}").select(
            "street_key"
        )

    output_dir = f"{tmp_path}/out"
    queries = [(1, "Town", "pine elm")]
    old_input = write_tables(tmp_path / "before", **town.TABLES, search_queries=queries)
    new_input = write_tables(
        tmp_path / "after",
        **{**town.TABLES, "addresses": [town.make_address("h", "Elm", "1", 1, 2)]},
    )
    initial_scratch_files = list_scratch_files()
    houses_df = publishing.publish_town_gazetteers(spark, old_input, output_dir)
    with mock.patch.object(
        StreetIndex, "read", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        publishing.publish_town_gazetteers(spark, new_input, output_dir)
    assert list(tmp_path.glob("out/versions/2/published_streets.parquet/*/*.parquet"))
    assert (
        list_scratch_files() == initial_scratch_files != set()
        and houses_df.count() == 13
    )
    assert_rows_equal(search_street_keys(), [("Pine вулиця",)])

    publishing.publish_town_gazetteers(spark, new_input, output_dir)
    assert_rows_equal(search_street_keys(), [("Elm вулиця",)])
