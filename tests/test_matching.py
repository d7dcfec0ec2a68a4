import random
from unittest import mock

import pytest

from geoconflate import schemas
from geoconflate.operators import match_reports, matching
from geoconflate.operators.renames import resolve_chains
from geoconflate.operators.rules import Rules
from geoconflate.operators.street_names import enrich_streets
from geoconflate.plans.conflation import Conflation
from tests import town
from tests.support import (
    assert_rows_equal,
    assert_matches_arrow_table,
    run_reference_query,
    make_df,
    write_tables,
)


@pytest.fixture(scope="module")
def crowded_town(tmp_path_factory):
    """Write a dataset of near-duplicate names where match passes, districts and rules conflict on most streets."""
    rng = random.Random(5)
    names = ["".join(rng.choices("abcd ", k=rng.randint(3, 6))) for _ in range(90)]
    full_names = [f"{name} вулиця" for name in names]
    districts = [town.WEST, town.MID, town.EAST, None]
    addresses = [
        town.make_address(
            str(index),
            rng.choice(names[:50]),
            str(rng.randint(1, 5)),
            rng.randint(0, 12),
            1,
        )
        for index in range(200)
    ]
    renames_by_area = {
        area: [(rng.choice(names[30:]), rng.choice(names)) for _ in range(40)]
        for area in ("West", "Mid", "East")
    }
    rules = [
        {
            "kind": rng.choice(
                ["alias", "alias", "exclude", "exclude", "override", "add", "fix"]
            ),
            **{
                column: rng.choice([*full_names, None, ""])
                for column in ("street", "old_name", "new_name", "fixed_name")
            },
            "district": rng.choice(districts),
            "district_ref": rng.choice(districts),
            "distance": rng.randint(0, 2),
        }
        for _ in range(300)
    ]
    registers = [(1, "Town", town.NOON, town.register(**renames_by_area))]
    tables = {
        **town.TABLES,
        "addresses": addresses,
        "rename_registers": registers,
        "curated_rules": rules,
    }
    return write_tables(tmp_path_factory.mktemp("crowded"), **tables)


@pytest.fixture(scope="module")
def build(spark, crowded_town):
    return Conflation.over(spark, crowded_town)


RESULT_GETTERS = {
    "match_cascade": lambda build: build.matches,
    "conflate_addresses": lambda build: build.updated,
    "street_dictionary": lambda build: build.dictionary,
    "build_gazetteer": lambda build: build.houses,
    "rename_coverage": lambda build: match_reports.rename_coverage(
        build.matches, build.renames
    ),
    "unapplied_renames": lambda build: match_reports.unapplied_renames(
        build.matches, build.renames
    ),
    "match_conflicts": lambda build: match_reports.match_conflicts(
        build.matches, build.keys
    ),
    "merged_streets": lambda build: match_reports.merged_streets(build.updated),
    "suggest_aliases": lambda build: match_reports.suggest_aliases(
        build.matches, build.renames, build.clean
    ),
}


@pytest.mark.parametrize("name", RESULT_GETTERS)
def test_results_for_conflicting_names_match_sequential_reference(
    build, crowded_town, name
):
    assert_matches_arrow_table(
        RESULT_GETTERS[name](build), run_reference_query(crowded_town, name)
    )


def test_join_size_is_linear_for_same_rename_in_many_districts(spark):
    districts = [f"D{index}" for index in range(2000)]
    renames_df = make_df(
        spark,
        schemas.RENAMES_SCHEMA,
        [(district, "John Smith", "Poet") for district in districts],
    )
    keys_df = make_df(
        spark,
        "street string, district string",
        [("Smith John", district) for district in districts],
    )
    rules = Rules(
        make_df(
            spark,
            "curated_rules",
            [{"kind": "alias", "old_name": "John Smith", "street": "Smith John"}],
        )
    )
    with mock.patch.object(
        matching, "many_to_many_join", wraps=matching.many_to_many_join
    ) as join_spy:
        matches_df = matching.match_cascade(renames_df, keys_df, rules)
    assert_rows_equal(
        matches_df,
        [
            (district, "Poet", "Smith John", "John Smith", "alias")
            for district in districts
        ],
    )
    assert sum(
        matching.many_to_many_join(*call.args).count()
        for call in join_spy.call_args_list
    ) == len(districts)


def test_enrich_streets_keeps_all_name_combinations_for_skewed_key(spark):
    renames_df = make_df(
        spark,
        schemas.RENAMES_SCHEMA,
        [("D", f"Old {index % 2}", "Peace") for index in range(3000)],
    )
    map_names_df = make_df(
        spark,
        "name string, name_ru string, name_en string, old_name string",
        [("Peace", "a"), ("Peace", "b")],
    )
    enriched_df = enrich_streets(
        make_df(spark, "street string", [("Peace",), ("Other",)]),
        map_names_df,
        renames_df,
    )
    expected = [
        (name_ru, f"Old {index}", 1500) for name_ru in "ab" for index in range(2)
    ] + [(None, None, 1)]
    assert_rows_equal(enriched_df.groupBy("name_ru", "old_name").count(), expected)


def test_classifies_rename_chains_as_resolved_ambiguous_or_cyclic(spark):
    long_chain = [("long", f"n{step}", f"n{step + 1}") for step in range(37)]
    edge_cases = [
        ("d", "into", "ping"),
        ("d", "ping", "pong"),
        ("d", "pong", "ping"),
        ("d", "before", "fork"),
        ("d", "before", "fork"),
        ("d", "fork", "left"),
        ("d", "fork", "before"),
        ("d", "same", "same"),
        (None, "no", "district"),
        ("other", "n1", "ping"),
    ]
    expected = [
        *(("long", f"n{step}", "resolved", "n37", 37 - step) for step in range(37)),
        *(("d", name, "cycle", None, None) for name in ("into", "ping", "pong")),
        *(("d", name, "ambiguous", None, None) for name in ("before", "fork")),
        ("other", "n1", "resolved", "ping", 1),
    ]
    assert_rows_equal(
        resolve_chains(make_df(spark, schemas.RENAMES_SCHEMA, long_chain + edge_cases)),
        expected,
    )
