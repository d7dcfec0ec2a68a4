from geoconflate.operators import map_checks
from tests.support import assert_rows_equal, rows_in, shuffles_run


def test_addresses_far_from_every_mapped_house_are_not_shuffled(spark):
    addresses_df = spark.range(20_000).selectExpr(
        "id",
        "'Town' AS city",
        "'Long' AS street",
        "string(id) AS number",
        "id / 1000 AS lon",
        "50d AS lat",
    )
    houses_df = addresses_df.filter("id % 100 = 0").selectExpr(
        "number", "lon", "lat + if(id % 200 = 0, 4e-4, 5e-4) AS lat"
    )
    with shuffles_run(spark) as shuffles:
        assert_rows_equal(
            map_checks.count_missing_houses(addresses_df, houses_df),
            [("Town", "Long", 20_000, 19_900)],
        )
    assert rows_in(shuffles) < 8000
