"""Tests for the persisted search index."""

import re

import pytest
from geoconflate.plans import publishing, search
from tests.support import (
    assert_rows_equal,
    plans_run,
    read_published_table,
    write_tables,
)


@pytest.fixture(scope="module")
def index_dir(spark, data_dir, tmp_path_factory):
    out_dir = str(tmp_path_factory.mktemp("index"))
    publishing.build_search_index(spark, data_dir, out_dir)
    return out_dir


def test_single_town_search_prunes_partitions_and_skips_street_tokenisation(
    spark, tmp_path
):
    entries = [
        (f"T{town}", "Oak Lane", {"name": "Oak Lane", "old_name": "oak"}, {})
        for town in range(40)
    ]
    entries.append(("T7", "bare"))
    input_dir = write_tables(
        tmp_path / "in", published_streets=entries, search_queries=[(1, "T7", "oak")]
    )
    tokens_df = publishing.build_search_index(
        spark, input_dir, f"{tmp_path}/out", buckets=8
    ).filter("town = 'T7'")
    assert_rows_equal(
        tokens_df,
        [("oak", ["name", "old_name"], 6), ("lane", ["name"], 4)],
        "token",
        "fields",
        "weight",
    )
    assert_rows_equal(
        read_published_table(spark, tmp_path / "out", "skipped_entries"),
        [("T7", "bare")],
    )

    (target_bucket,) = spark.sql("SELECT pmod(xxhash64('T7'), 8)").first()
    for file in tmp_path.glob("out/versions/1/*/town_bucket=*/*.parquet"):
        if file.parent.name != f"town_bucket={target_bucket}":
            file.write_text("made unreadable for the test")
    with plans_run(spark) as plans:
        assert_rows_equal(
            search.search_streets(spark, f"{tmp_path}/out;{input_dir}"),
            [(6000,)],
            "score",
        )
    assert set(
        re.findall(r"PartitionFilters: .*town_bucket#\d+ = (\d+)", "".join(plans))
    ) == {str(target_bucket)}
    assert not any("stack(4" in plan for plan in plans)


def test_empty_index_returns_no_results(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", search_queries=[(1, "T", "oak"), (2, None, None)]
    )
    assert_rows_equal(
        publishing.build_search_index(spark, input_dir, f"{tmp_path}/out"), []
    )
    assert_rows_equal(search.geocode_queries(spark, f"{tmp_path}/out;{input_dir}"), [])
