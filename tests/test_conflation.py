import json
from pathlib import Path

import pytest

from geoconflate import schemas
from geoconflate.operators import (
    districts,
    homonyms,
    matching,
    quality,
    rules,
    street_names,
)
from geoconflate.plans import database, maps
from geoconflate.plans.conflation import Conflation
from tests import town
from tests.support import (
    assert_rows_equal,
    assert_matches_arrow_table,
    run_reference_query,
    make_df,
    plans_run,
    rows,
    settings,
    write_tables,
)
from tests.town import EAST, MID, WEST, make_address


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("town"), **town.TABLES)


@pytest.fixture(scope="module")
def build(spark, folder):
    return Conflation.over(spark, folder)


def read_lines(folder: Path, pattern: str, skip_lines: int = 0) -> list[str]:
    files = sorted(folder.glob(f"versions/1/{pattern}"))
    return [
        line for file in files for line in file.read_text().splitlines()[skip_lines:]
    ]


def test_validation_reports_each_polygon_error(build):
    report_df = districts.validate_districts(build.inputs["boundaries"])
    expected_errors = [
        (None, "unnamed"),
        ("Open", "open_ring"),
        ("Short", "short_ring"),
        ("Holey", "null_point"),
        ("Empty", "no_rings"),
    ]
    assert_rows_equal(
        report_df.filter("ring_count IS NULL"), expected_errors, "name", "status"
    )
    assert_rows_equal(
        report_df.filter(f"name = '{EAST}'"), [(EAST, "ok", 2, 10, 8.0, 0.0, 12.0, 4.0)]
    )


def test_border_point_matches_both_districts_and_point_in_hole_matches_none(build):
    located_df = build.located.filter("hash IN ('h09', 'h14', 'h15', 'h18')")
    assert_rows_equal(located_df, [("h09", WEST), ("h09", MID)], "hash", "district")


def test_rejects_all_copies_of_duplicate_address(build):
    assert_rows_equal(
        build.rejected,
        [("h04", "duplicate"), ("h05", "duplicate"), ("h13", "blocked")],
        "hash",
        "reason",
    )


def test_rejects_by_hash_and_keeps_null_hashes(spark, build):
    addresses = [
        make_address(None, "A", "1", 1, 1),
        make_address("x", "A", "1", 2, 2),
        make_address("x", "B", "", 9, 1),
        make_address("y", "", "", 1, 1),
    ]
    clean_df = build.derive(make_df(spark, "addresses", addresses)).clean
    assert_rows_equal(clean_df, [(None, "A вулиця"), ("y", "")], "hash", "street")


def test_each_address_has_exactly_one_outcome(build):
    outcomes_df = quality.count_address_outcomes(
        build.inputs["addresses"], build.districts, build.rejected
    )
    expected = {"kept": 12, "rejected": 3, "incomplete": 1, "outside": 1, "no_point": 1}
    assert_rows_equal(outcomes_df, expected.items(), "fate", "address_count")


def test_homonym_requires_repeated_house_number(build):
    assert_rows_equal(build.homonyms, [("Border вулиця",), ("Mill вулиця",)])
    report_df = homonyms.multi_district_report(build.clean, build.homonyms)
    assert_rows_equal(report_df, [("Mill вулиця", f"{EAST},{MID},{WEST}", 3)])


def test_only_homonyms_are_qualified_by_district(build):
    expected = [
        ("h06", WEST),
        ("h07", EAST),
        ("h08", WEST),
        ("h09", WEST),
        ("h09", MID),
    ]
    assert_rows_equal(
        build.qualified.filter("district IS NOT NULL"), expected, "hash", "district"
    )


def test_conflicting_overrides_duplicate_only_homonym_addresses(spark, build):
    conflicting_overrides = [
        (f"{name} вулиця", WEST, district_ref)
        for name in ("Mill", "Pine")
        for district_ref in (MID, EAST)
    ]
    overrides_df = make_df(
        spark,
        "street string, district string, district_ref string",
        conflicting_overrides,
    )
    qualified_df = homonyms.add_qualifying_district(
        build.clean,
        homonyms.build_street_labels(build.clean, build.homonyms, overrides_df),
    )
    expected = [("h06", MID), ("h06", EAST), ("h17", None)]
    assert_rows_equal(
        qualified_df.filter("hash IN ('h06', 'h17')"), expected, "hash", "district"
    )


def test_each_matching_pass_returns_expected_matches(build):
    expected = [
        (None, "Freedom вулиця", "Oak вулиця", "Oak вулиця", "exact"),
        (None, "Freedom вулиця", "Oak вулиця", "Oak вулиця", "exact"),
        (WEST, "River вулиця", "Mill вулиця", "Mill вулиця", "exact"),
        (None, "Port вулиця", "Harbor вулиця", "Harbour вулиця", "edit1"),
        (None, "Unity вулиця", "Centre вулиця", "Center вулиця", "edit2"),
        (None, "Poet вулиця", "Smith John вулиця", "John Smith вулиця", "alias"),
        (None, "Grape вулиця", None, "Vine вулиця", "unmatched"),
        (None, "Spirit вулиця", None, "Ghost вулиця", "unmatched"),
    ]
    assert_rows_equal(build.matches, expected)


def test_homonym_rename_is_district_scoped_and_duplicate_match_duplicates_address(
    build,
):
    renamed_df = build.updated.filter("hash IN ('h01', 'h06', 'h07')")
    expected = [
        ("h01", "Freedom вулиця"),
        ("h01", "Freedom вулиця"),
        ("h06", "River вулиця"),
        ("h07", "Mill вулиця"),
    ]
    assert_rows_equal(renamed_df, expected, "hash", "street")


def test_renames_are_not_transitive(spark):
    labels_df = make_df(
        spark, "street string, located_in string, district string", [("A", WEST, None)]
    )
    matches_df = make_df(
        spark,
        schemas.MATCHES_SCHEMA,
        [(None, "B", "A", "A", "exact"), (None, "C", "B", "B", "exact")],
    )
    assert_rows_equal(
        matching.rename_labels(labels_df, matches_df),
        [("B", "A")],
        "street",
        "source_street",
    )


def test_dictionary_picks_most_complete_name_row_and_requires_map_match(build):
    entries_df = build.dictionary.filter(
        "street IN ('Freedom вулиця', 'Pine вулиця', 'Port вулиця')"
    )
    expected = [
        ("Freedom вулиця", None, "Liberty Street", "Oak вулиця"),
        ("Pine вулиця", None, None, "Fir вулиця"),
        ("Port вулиця", None, None, None),
    ]
    assert_rows_equal(entries_df, expected)


def test_old_names_need_no_map_match_when_via_map_is_false(build):
    streets_df = street_names.enrich_streets(
        build.updated, build.map_names, build.renames, via_map=False
    )
    assert_rows_equal(
        streets_df.filter("street = 'Port вулиця'"), [("Harbour вулиця",)], "old_name"
    )


def test_audit_flags_duplicate_stale_and_invalid_rules(build):
    audit_df = rules.audit_rules(
        build.rules, build.inputs["addresses"], build.register, build.renames
    )
    expected = [
        ("alias", 2, "ok"),
        ("alias", 1, "no_target"),
        ("alias", 1, "stale"),
        ("shrug", 1, "invalid"),
    ]
    assert_rows_equal(
        audit_df.filter("status != 'ok' OR copies > 1"),
        expected,
        "kind",
        "copies",
        "status",
    )


def test_matches_reference_sql_with_broadcast_joins_disabled(spark, folder):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), plans_run(
        spark
    ) as plans:
        assert_matches_arrow_table(
            Conflation.over(spark, folder).houses,
            run_reference_query(folder, "build_gazetteer"),
        )
    assert not any("Broadcast" in plan for plan in plans)


def test_schema_mismatch_fails_rebuild_before_writing_output(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in")
    make_df(spark, "lon string", [("1",)]).write.parquet(
        f"{input_dir}/addresses.parquet", mode="overwrite"
    )
    with pytest.raises(
        ValueError, match="addresses.lon should be double but is string"
    ):
        database.rebuild_address_database(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_reports_renames_found_only_in_map_data(spark, tmp_path):
    roads = [
        ("Pine", "Grape", 1),
        ("Pine", "Grape", 2),
        ("Pine", "Ash", 1),
        ("Pine", "Pine", 1),
        ("Pine", "Lost", 99),
    ]
    roads += [
        ("Mill", "River", 1),
        ("Mill", "River", 2),
        ("Mill", "River", 3),
        ("Oak", "Other", 1),
    ]
    way_tags = [
        {"highway": None, "old_name": f"{old} вулиця", "name": f"{new} вулиця"}
        for old, new, _ in roads
    ]
    osm_tables = {
        "map_nodes": [
            town.make_entity(node_id, None, lon, 1)
            for node_id, lon in enumerate((1, 4, 9), 1)
        ],
        "map_ways": [
            town.make_entity(way_id, tags) for way_id, tags in enumerate(way_tags)
        ],
        "map_members": [
            (way_id, "way", seq, node_id, "node", "")
            for way_id, road in enumerate(roads)
            for seq, node_id in enumerate((98, road[2]))
        ],
    }
    input_dir = write_tables(tmp_path, **{**town.TABLES, **osm_tables})
    expected = [
        (WEST, "Pine вулиця", "Grape вулиця", 2, 1, True),
        (WEST, "Pine вулиця", "Ash вулиця", 1, 1, False),
        (EAST, "Mill вулиця", "River вулиця", 1, 1, False),
    ]
    assert_rows_equal(maps.missed_renames(spark, input_dir), expected)
    assert_rows_equal(run_reference_query(input_dir, "missed_renames"), expected)
