"""Check approximate and ML jobs against their error bounds and held-out accuracy."""

import math
from collections import defaultdict
from statistics import mean

import pytest

from geoconflate.learning import street_matcher
from geoconflate.operators.profiles import approx_address_counts
from geoconflate.plans import addresses, maps, renames, search
from tests import town
from tests.brute_force import haversine_metres
from tests.support import (
    assert_rows_equal,
    run_reference_query,
    connect_duckdb,
    make_df,
    rows,
    write_tables,
)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_counts = connect_duckdb(data_dir).sql("""
        SELECT if(grouping(region) = 1, 'all', 'region'), region,
               count(*), count(DISTINCT street), count(DISTINCT (city, street, number))
        FROM addresses WHERE street IS NOT NULL AND number IS NOT NULL GROUP BY ROLLUP (region)
    """)
    expected = {
        row[:3]: pytest.approx(row[3:], rel=0.03, abs=2)
        for row in exact_counts.fetchall()
    }
    assert {
        row[:3]: row[3:]
        for row in rows(addresses.approx_address_counts(spark, data_dir))
    } == expected


def test_approx_counts_include_empty_strings_and_return_total_for_empty_input(spark):
    df = make_df(
        spark,
        "addresses",
        [{"street": "", "number": "", "city": city} for city in ("", None)],
    )
    assert_rows_equal(
        approx_address_counts(df), [("all", None, 2, 1, 2), ("region", None, 2, 1, 2)]
    )
    assert_rows_equal(
        approx_address_counts(df.filter("false")), [("all", None, 0, 0, 0)]
    )


def test_position_error_quantiles_are_within_rank_bounds(spark, data_dir):
    distances = defaultdict(list)
    for city, distance in rows(
        run_reference_query(data_dir, "address_position_error"), "city", "distance_m"
    ):
        distances[city].append(distance)
    profile = rows(maps.approx_position_error(spark, data_dir))
    assert {row[:3] for row in profile} == {
        (city, len(d), sum(m > 50 for m in d)) for city, d in distances.items()
    }
    for city, count, _, *estimates in profile:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            low = math.floor((quantile - 0.005) * count)
            high = math.ceil((quantile + 0.005) * count)
            assert (
                distances[city][max(low, 1) - 1] - 1e-3
                <= estimate
                <= distances[city][high - 1] + 1e-3
            )


def test_position_error_handles_edge_cases(spark, tmp_path):
    tags = {"addr:housenumber": "1", "addr:street": "A"}
    nodes = [
        town.make_entity(1, tags, 179.9999, 0),
        town.make_entity(2, tags, 10, 0.001),
        town.make_entity(3, tags, 20, 0.01),
    ]
    points = [
        (-179.9999, None),
        (-179.9999, None),
        (10, None),
        (10, "Z"),
        (10, "Y"),
        (20, "namesake"),
        (370, "off"),
    ]
    records = [
        {"lon": lon, "lat": 0, "street": "A", "number": "1", "city": city}
        for lon, city in points
    ]
    profile_df = maps.approx_position_error(
        spark, write_tables(tmp_path, map_nodes=nodes, addresses=records)
    )
    near_m = haversine_metres((179.9999, 0), (-179.9999, 0))
    far_m = haversine_metres((10, 0), (10, 0.001))
    assert_rows_equal(
        profile_df,
        [(None, 1, 0, near_m, near_m, near_m), ("Y", 1, 1, far_m, far_m, far_m)],
    )


def test_predicts_aliases_without_labels(spark, tmp_path):
    registers = [(1, "Town", town.NOON, town.register(Mid=[("John Smith", "Poet")]))]
    input_dir = write_tables(
        tmp_path, **{**town.TABLES, "curated_rules": [], "rename_registers": registers}
    )
    predictions_df = renames.predict_aliases(spark, input_dir)
    assert_rows_equal(
        predictions_df,
        [("John Smith вулиця", "Smith John вулиця")],
        "old_name",
        "street",
    )


def test_generates_candidates_for_name_with_only_frequent_tokens(spark):
    streets = [
        f"Франка Івана {suffix}"
        for suffix in ("вулиця", "провулок", "площа", "узвіз", "тупік", "проспект")
    ]
    streets_df = make_df(
        spark,
        "scope string, street string",
        [("", street) for street in [*streets, "Інша вулиця"]],
    )
    names_df = make_df(
        spark, "scope string, old_name string", [("", "Івана Франка вулиця")]
    )
    assert_rows_equal(
        street_matcher.candidates(names_df, streets_df),
        [(street,) for street in streets],
        "street",
    )


def test_predictions_are_limited_to_register_districts_and_likely_matches(
    spark, tmp_path
):
    lon_by_street = {
        "Jones Mary": 1,
        "Brown Anna": 5,
        "Ray Tom": 9,
        "Anna Lake Old Upper": 1,
        "John Gate Far Lower": 1,
    }
    addresses = [
        town.make_address(name, name, "1", lon, 1)
        for name, lon in lon_by_street.items()
    ]
    register = town.register(
        West=[("Mary Jones", "A"), ("Tom Ray", "B"), ("Anna Smithson", "C")],
        Mid=[("Anna Brown", "D")],
    )
    overrides = {
        "addresses": town.TABLES["addresses"] + addresses,
        "rename_registers": [(1, "Town", town.NOON, register)],
    }
    predictions_df = renames.predict_aliases(
        spark, write_tables(tmp_path, **{**town.TABLES, **overrides})
    )
    expected = [
        ("Mary Jones вулиця", "Jones Mary вулиця"),
        ("Anna Brown вулиця", "Brown Anna вулиця"),
    ]
    expected += [
        (f"{name} вулиця", None) for name in ("Tom Ray", "Anna Smithson", "Ghost")
    ]
    assert_rows_equal(predictions_df, expected, "old_name", "street")


def test_shared_token_generates_candidates_regardless_of_frequency(spark):
    target_street = "Франка Івана вулиця"
    streets = [
        target_street,
        "Письменника Гончара вулиця",
        *(f"Франка Івана {number} вулиця" for number in range(200)),
    ]
    candidates_df = street_matcher.candidates(
        make_df(
            spark,
            "scope string, old_name string",
            [("", "Письменника Івана Франка вулиця")],
        ),
        make_df(
            spark, "scope string, street string", [("", street) for street in streets]
        ),
    )
    assert_rows_equal(candidates_df, [(street,) for street in streets], "street")
