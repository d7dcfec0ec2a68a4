import pytest

from geoconflate.operators import key_filter
from geoconflate.operators.joins import null_safe_join
from geoconflate.storage.scratch import materialize
from tests.support import assert_matches_arrow_table, make_df, settings


@pytest.mark.parametrize("most_words", [1, 2**20])
def test_bloom_filtered_joins_match_plain_joins_with_null_and_duplicate_keys(
    spark, monkeypatch, most_words
):
    monkeypatch.setattr(key_filter, "MOST_WORDS", most_words)
    keys = [
        (a, b) for a in (None, "", "x", "y") for b in (None, "x", *map(str, range(30)))
    ]
    left_df = make_df(
        spark,
        "a string, b string, n int",
        [(*key, n) for n, key in enumerate(keys)] * 2,
    )
    right_df = materialize(
        make_df(
            spark, "a string, b string, m int", [(*key, 1) for key in keys[::5] * 2]
        )
    )
    keys_df, on = right_df.drop("m"), ["a", "b"]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert key_filter.needs_bloom_filter(keys_df)
        for actual_df, expected_df in [
            (
                key_filter.semi_join(left_df, keys_df),
                left_df.join(keys_df, on, "left_semi"),
            ),
            (
                key_filter.anti_join(left_df, keys_df),
                left_df.join(keys_df, on, "left_anti"),
            ),
            (
                key_filter.anti_join(left_df, keys_df, reused=True),
                left_df.join(keys_df, on, "left_anti"),
            ),
            (
                key_filter.anti_join(left_df, keys_df, null_safe=True),
                null_safe_join(left_df, keys_df, on, "left_anti"),
            ),
            (
                key_filter.left_join(left_df, right_df, on),
                left_df.join(right_df, on, "left"),
            ),
        ]:
            assert actual_df.columns == expected_df.columns
            assert_matches_arrow_table(actual_df, expected_df.toArrow())
