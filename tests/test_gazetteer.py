import re

from geoconflate.operators import gazetteer
from tests.support import assert_rows_equal, plans_run, settings


def test_building_entries_shuffles_addresses_once(spark):
    updated_df = spark.range(20_000).selectExpr(
        "string(id % 10) AS street",
        "street AS source_street",
        "string(id DIV 20) AS number",
        "'h' AS hash",
        "string(NULL) AS district",
        "double(id) AS lat",
        "1d AS lon",
    )
    alias_exprs = (
        f"string(NULL) AS {alias}" for alias in ("name_ru", "name_en", "old_name")
    )
    dictionary_df = spark.range(10).selectExpr("string(id) AS street", *alias_exprs)
    expected = [
        (str(n % 10), str(n // 20), float(n)) for n in range(20_000) if n % 20 >= 10
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), plans_run(
        spark
    ) as plans:
        entries_df = gazetteer.nest_houses(
            gazetteer.build_gazetteer_houses(updated_df, dictionary_df)
        )
        assert_rows_equal(
            gazetteer.flatten_entries(entries_df),
            expected,
            "street_key",
            "number",
            "lat",
        )
    assert not any(re.search(r"hashpartitioning\(.*number#", plan) for plan in plans)
