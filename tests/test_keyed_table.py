import random
from datetime import timedelta
from pathlib import Path

import pytest

from geoconflate.incremental.keyed_table import KeyedTable
from geoconflate.incremental.time_buckets import TimeBuckets
from geoconflate.storage import files
from tests.support import (
    assert_rows_equal,
    make_df,
    rows,
    rows_in,
    shuffles_run,
    stopping_at,
)

SCHEMA = "key string, value int"


@pytest.mark.parametrize(
    "layout", [{}, {"fan_in": 2}, {"fan_in": 2, "bucket": "pmod(hash(key), 3) - 1"}]
)
def test_upsert_replaces_or_deletes_all_rows_for_a_key(spark, tmp_path, layout):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], **layout)
    batches = [
        (
            [("a", 1), ("a", 1), ("b", 1), (None, 1)],
            [],
            [("a", 1), ("a", 1), ("b", 1), (None, 1)],
        ),
        ([("a", 2), ("c", 2)], ["b"], [("a", 2), ("c", 2), (None, 1)]),
        ([(None, 3), (None, 4)], ["c", None], [("a", 2), (None, 3), (None, 4)]),
        ([], [], [("a", 2), (None, 3), (None, 4)]),
        ([("b", 5)], [None], [("a", 2), ("b", 5)]),
    ]
    for upserted, deleted, _ in batches:
        table.upsert(
            make_df(spark, SCHEMA, upserted),
            deleted=make_df(spark, SCHEMA, [(key,) for key in deleted]),
        )
    for batch, (*_, expected) in enumerate(batches):
        assert_rows_equal(table.read(before=batch + 1), expected)


def test_tombstones_survive_compaction_that_skips_large_base_layer(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], fan_in=2)
    table.upsert(
        spark.range(20_000).selectExpr("string(id) AS key", "hash(id) AS value")
    )
    for deleted_key in "123":
        table.upsert(
            make_df(spark, SCHEMA, []), deleted=make_df(spark, SCHEMA, [(deleted_key,)])
        )
    assert table.read().count() == 19_997
    assert table.unused_layers() and not any(
        "/layers/0-" in layer_dir for layer_dir in table.unused_layers()
    )


def test_uncommitted_batch_rows_are_never_visible(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    with stopping_at("changes", batch=0):
        table.upsert(make_df(spark, SCHEMA, [("half", 0)]))
    for attempt in (1, 2):
        table.upsert(make_df(spark, SCHEMA, [("whole", attempt)]), batch=0)
    assert_rows_equal(table.read(), [("whole", 1)])
    with pytest.raises(ValueError, match="other buckets"):
        KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], "hash(key)").read()


def test_io_scales_with_upserted_keys_over_100_batches(spark, tmp_path):
    def make_range_df(start, end):
        return spark.range(start, end, numPartitions=1).selectExpr(
            "id", f"md5(string(id * {end})) AS value"
        )

    def get_file_sizes():
        return {file: file.stat().st_size for file in tmp_path.rglob("*.parquet")}

    layout = "id bigint, value string", ["id"], "id DIV 20000"
    KeyedTable(spark, str(tmp_path), *layout).upsert(make_range_df(0, 100_000))
    table = KeyedTable(spark, str(tmp_path), *layout, keep_batches=2)
    initial_sizes = get_file_sizes()
    bytes_written, bytes_read = {}, []
    for batch in range(1, 101):
        start = 100_000 + 500 * batch
        bytes_read.append(files.get_input_bytes(table.read(batch, {start // 20_000})))
        table.upsert(make_range_df(start - 100, start + 500), batch=batch)
        bytes_written |= {
            file: size
            for file, size in get_file_sizes().items()
            if file not in initial_sizes
        }

    bytes_per_key = sum(initial_sizes.values()) / 100_000
    assert sum(bytes_written.values()) < 4 * bytes_per_key * 600 * 100
    assert max(bytes_read[60:]) < 1.2 * max(bytes_read[:40])
    assert (
        initial_sizes.keys() <= get_file_sizes().keys() and len(get_file_sizes()) < 35
    )
    assert table.read().count() == 150_100
    with pytest.raises(ValueError, match="no longer kept"):
        table.read(before=90)


def test_cleanup_only_removes_files_from_current_run(spark, tmp_path):
    def run_upserts():
        table = KeyedTable(
            spark, str(tmp_path), SCHEMA, ["key"], fan_in=2, keep_batches=0
        )
        for _ in range(3):
            table.upsert(make_df(spark, SCHEMA, [("a", 1)]))
        return table

    assert not run_upserts().unused_layers()
    first_run_paths = set(tmp_path.rglob("*"))
    unused_layers = run_upserts().unused_layers()
    assert unused_layers and set(map(Path, unused_layers)) <= first_run_paths <= set(
        tmp_path.rglob("*")
    )


def test_time_bucket_pruning_keeps_all_overlapping_rows(spark):
    rng = random.Random(1)
    buckets = TimeBuckets("first", "last", timedelta(microseconds=10))
    starts = [rng.randint(-500, 500) for _ in range(400)]
    intervals = [(start, start + rng.choice([0, 3, 20, 700])) for start in starts]
    df = make_df(spark, "a bigint, b bigint", intervals).selectExpr(
        "*", "timestamp_micros(a) AS first", "timestamp_micros(b) AS last"
    )
    bucketed_rows = rows(df.selectExpr("a", "b", buckets.expression()))
    query_ranges = [(ts, ts + 4) for ts in starts[:50]]
    for first, last in query_ranges:
        assert {
            bucket for a, b, bucket in bucketed_rows if a <= last and b >= first
        } <= buckets.holding([(first, last)])
    overlapping = {
        (a, b)
        for a, b in intervals
        if any(a <= last and b >= first for first, last in query_ranges)
    }
    assert (
        overlapping
        <= set(rows(df.filter(buckets.overlapping(query_ranges)), "a", "b"))
        < set(intervals)
    )


def test_read_does_not_shuffle_unchanged_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, value int", ["id"])
    table.upsert(spark.range(20_000).selectExpr("id", "0 AS value"))
    table.upsert(spark.range(100).selectExpr("id", "1 AS value"))
    with shuffles_run(spark) as shuffles:
        assert_rows_equal(table.read(), [(n, int(n < 100)) for n in range(20_000)])
    assert rows_in(shuffles) < 2000
