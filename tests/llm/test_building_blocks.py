import random
from itertools import accumulate, pairwise
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, xxhash64

from geoconflate.llm import frames
from geoconflate.llm.batches import iter_text_slices
from geoconflate.llm.components import connected_components
from tests.llm.support import get_component_ids
from tests.support import assert_rows_equal, make_df, rows


@pytest.mark.parametrize("broadcast_nodes", [0, 1000])
def test_connected_components_handles_chains_hubs_self_loops_and_nulls(
    spark, broadcast_nodes
):
    chain = list(pairwise(random.Random(1).sample(range(1000), 120)))
    edges = (
        chain
        + [(2000, leaf) for leaf in range(1950, 2050)]
        + [(3000, 3001), (3001, 3000), (-(2**62), 2**62)]
    )
    expected = get_component_ids({node for edge in edges for node in edge}, edges)
    edges_df = make_df(
        spark, "a long, b long", [*edges, (5000, 5000), (None, 7), (None, None)]
    )
    result_df = connected_components(edges_df, broadcast_nodes)
    assert_rows_equal(
        result_df,
        [
            (node, component_id)
            for node, component_id in expected.items()
            if node != component_id
        ],
    )


def test_running_sums_carry_across_buckets_and_treat_null_as_a_group(spark):
    records = [(group, value) for group in ("a", None) for value in range(-10, 10)]
    df = make_df(spark, "team string, value int", records)
    result_df = frames.with_running_sums(
        df, ["team"], expr("floor(value / 3)"), ["value"], total=col("value")
    )
    totals = list(accumulate(range(-10, 10))) * 2
    assert_rows_equal(
        result_df, [(*record, total) for record, total in zip(records, totals)]
    )


@pytest.mark.parametrize("hot_keys", [1, 10])
def test_skew_aware_lookup_is_independent_of_hot_keys(spark, hot_keys):
    lookup_df = make_df(spark, "key string, n int", [("a", 2), (None, 1), ("b", 1)])
    probe_df = make_df(
        spark,
        "key string, n string",
        [(key, "stale") for key in ("a", "a", None, "b", "c")],
    )
    with mock.patch.object(frames, "HOT_KEYS", hot_keys):
        assert_rows_equal(
            frames.skew_aware_lookup(probe_df, lookup_df, "key", "n"),
            [("a", 2), ("a", 2), (None, 1), ("b", 1), ("c", None)],
        )


@pytest.mark.parametrize(
    ("filter_bits", "most_strangers"), [(1, 2000), (5000, 400), (2**25, 2)]
)
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, filter_bits, most_strangers
):
    key_rows = [(key,) for key in range(-1000, 1500, 5)]
    all_rows = [(key,) for key in (None, *range(-1000, 1500))]
    df = make_df(spark, "key long", all_rows)
    keys_df = make_df(spark, "key long", [*key_rows, *key_rows, (None,)])
    candidates_df, unmatched_df = frames.split_by_bloom_filter(
        df, keys_df, "key", filter_bits
    )
    candidates = set(rows(candidates_df))
    assert (
        set(key_rows) <= candidates
        and (None,) not in candidates
        and len(candidates) <= len(key_rows) + most_strangers
    )
    assert_rows_equal(unmatched_df, [row for row in all_rows if row not in candidates])


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        rows(frames.bounded_sample(spark.range(0, 5000, 1, n), 50, xxhash64("id")))
        for n in (1, 7)
    )
    assert len(first) == 50 and first == second


def test_text_slices_never_split_a_text():
    texts = ["a" * 25, None, "", "bb", "c" * 8, "d"]
    assert [
        text_slice.to_pylist() for text_slice in iter_text_slices(pa.array(texts), 10)
    ] == [texts[:1], texts[1:5], texts[5:]]
    assert not list(iter_text_slices(pa.array([], pa.string()), 10))
