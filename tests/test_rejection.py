from geoconflate.operators import quality
from geoconflate.storage.scratch import materialize
from tests.support import assert_rows_equal, shuffles_run


def test_shuffles_full_rows_only_for_duplicate_candidates(spark):
    houses_df = spark.range(20_100).selectExpr(
        "string(nullif(id, 500)) AS hash",
        "sha2(string(id % 20000), 512) AS street",
        "'1' number",
        "'W' district",
    )
    located_df = materialize(houses_df)
    with shuffles_run(spark) as shuffles:
        valid_df = quality.drop_rejected(
            located_df, materialize(quality.find_duplicate_addresses(located_df))
        )
        assert_rows_equal(
            valid_df,
            [(None if n == 500 else str(n),) for n in range(100, 20_000)],
            "hash",
        )
    assert sum(size for _, size in shuffles) < 40 * 20_000
