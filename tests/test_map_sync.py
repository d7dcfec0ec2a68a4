from geoconflate.operators import map_sync
from geoconflate.storage.scratch import materialize
from tests.support import assert_rows_equal, rows_in, shuffles_run


def test_find_displaced_houses_only_shuffles_addresses_near_a_matching_house(spark):
    addresses_df = spark.range(20_000).selectExpr(
        "id",
        "'New' AS street",
        "'Old' AS source_street",
        "string(id) AS number",
        "id / 1000 AS lon",
        "50d AS lat",
    )
    houses_df = addresses_df.filter("id % 200 = 0").selectExpr(
        "'node' AS kind",
        "id",
        "'Old' AS map_name",
        "number",
        "lon",
        "lat + if(id % 400 = 0, 0.004d, 0.0001d) AS lat",
    )
    with shuffles_run(spark) as shuffles:
        displaced_df = map_sync._find_displaced_houses(
            materialize(houses_df), addresses_df.drop("id")
        )
        assert_rows_equal(
            displaced_df,
            [(n, "New", 50.0) for n in range(0, 20_000, 400)],
            "id",
            "street",
            "lat",
        )
    assert rows_in(shuffles) < 10_000
