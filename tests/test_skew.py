"""Tests for operators that must return exact results under data skew."""

import random
from unittest import mock

import pytest

from geoconflate.operators import joins
from geoconflate.operators.joins import (
    salted_block_join,
    add_bucketed_row_number,
    top_k_per_group,
)
from geoconflate.storage.scratch import materialize
from tests.support import assert_rows_equal, make_df, plans_run, rows, settings


def test_salts_skewed_block_without_losing_pairs(spark):
    left_rows = [(a, a % 3 and a) for a in range(30)]
    right_rows = [(b, b % 2 and b) for b in range(60)]
    with plans_run(spark) as plans:
        pairs_df = salted_block_join(
            make_df(spark, "a int, block int", left_rows),
            make_df(spark, "b int, block int", right_rows),
            4,
        )
        assert_rows_equal(
            pairs_df,
            [
                (a, b)
                for a, left_block in left_rows
                for b, right_block in right_rows
                if left_block == right_block
            ],
        )
    assert "slice" in plans[0]


def test_partition_count_scales_with_input_size(spark):
    small_df, large_df = (
        materialize(spark.range(size).selectExpr("xxhash64(id) AS key"))
        for size in (10, 50_000)
    )
    with mock.patch.object(joins, "INPUT_BYTES_PER_TASK", 40_000):
        assert [
            joins.spread(df, "key").rdd.getNumPartitions()
            for df in (small_df, large_df)
        ] == [3, 10]


def test_top_k_limits_groups_before_shuffle(spark):
    with plans_run(spark) as plans:
        top_k_df = top_k_per_group(
            spark.range(1000).selectExpr("id % 2 AS parity", "id"),
            "parity",
            "id DESC",
            2,
        )
        assert_rows_equal(
            top_k_df, [(0, 998, 1), (0, 996, 2), (1, 999, 1), (1, 997, 2)]
        )
    assert "row_number(), 2, Partial" in plans[0]


def test_row_numbers_are_consecutive_across_buckets(spark):
    values_df = spark.range(-50, 50).selectExpr("pmod(id, 2) AS parity", "id")
    numbered_df = add_bucketed_row_number(
        values_df, "parity", "floor(id / 7)", "id", "place"
    )
    assert_rows_equal(
        numbered_df,
        [(value, (value + 50) // 2 + 1) for value in range(-50, 50)],
        "id",
        "place",
    )
