"""Tests for merging address deliveries and map extracts into stored tables."""

from collections import defaultdict
from datetime import timedelta

import pytest

from geoconflate import schemas
from geoconflate.incremental.keyed_table import KeyedTable
from geoconflate.incremental.stored_addresses import AddressStore
from geoconflate.incremental.stored_map import MapStore
from geoconflate.operators.gazetteer import flatten_entries
from geoconflate.plans import database, downloads
from tests import town
from tests.made_up_files import build_address_archive, build_way_extract
from tests.support import (
    append_table_file,
    assert_rows_equal,
    assert_matches_arrow_table,
    run_reference_query,
    read_records,
    rows,
    stopping_at,
    write_tables,
)
from tests.town import EAST, MID, NOON, WEST, make_entity


def make_existing_record(
    record_id: str | None, street: str, lon: float = 1, city: str | None = "T"
) -> dict:
    return {
        "city": city,
        "id": record_id,
        "street": street,
        "number": "1",
        "lon": lon,
        "lat": 2,
    }


def make_incoming_record(
    record_id: str | None, street: str, lon: float = 1, city: str | None = "T"
) -> tuple:
    return lon, 2, "1", street, city, record_id, None


ARCHIVES = [
    (
        "a.zip",
        NOON,
        build_address_archive(
            make_incoming_record("1", "older"),
            make_incoming_record("4", "inserted"),
            make_incoming_record(None, "no id"),
        ),
    ),
    (
        "b.zip",
        NOON + timedelta(1),
        build_address_archive(
            make_incoming_record("1", "newer"),
            make_incoming_record("1", "newer"),
            make_incoming_record("1", "flat"),
            make_incoming_record("2", "b"),
        ),
    ),
    (
        "c.zip",
        NOON + timedelta(1),
        build_address_archive(
            make_incoming_record("2", "c"),
            make_incoming_record("3", "no city", city=None),
        ),
    ),
]


@pytest.mark.parametrize(
    "arrivals",
    [[ARCHIVES, []], [ARCHIVES[2:], ARCHIVES[1:2], ARCHIVES[:1]]],
    ids=["twice", "reversed"],
)
def test_upsert_result_is_independent_of_delivery_order(spark, tmp_path, arrivals):
    addresses = [
        make_existing_record("1", "first"),
        make_existing_record("1", "first"),
        make_existing_record("3", "stays"),
        make_existing_record("3", "stays"),
        make_existing_record(None, "keyless"),
    ]
    for run_index, files in enumerate(arrivals):
        input_dir = write_tables(
            tmp_path / str(run_index), addresses=addresses, downloads=files
        )
        merged_df = downloads.upsert_address_deliveries(
            spark, input_dir, f"{tmp_path}/out"
        )
    expected = [
        ("1", "newer", "b.zip"),
        ("1", "flat", "b.zip"),
        ("2", "c", "c.zip"),
        *[("3", "stays", None)] * 2,
        ("4", "inserted", "a.zip"),
        (None, "keyless", None),
    ]
    assert_rows_equal(merged_df, expected, "id", "street", "file_path")
    assert_rows_equal(
        AddressStore(spark, f"{tmp_path}/out").quarantine.read(),
        [("no id",), ("no city",)],
        "street",
    )


def test_change_detection_uses_latest_archive_per_city(spark, tmp_path):
    before = [
        make_existing_record("same", "A"),
        make_existing_record("gone", "A"),
        make_existing_record("label", "A"),
        make_existing_record("point", "A"),
        make_existing_record(None, "A"),
    ]
    before += [
        make_existing_record("swap", "A", 1),
        make_existing_record("swap", "B", 5),
        make_existing_record("far", "A", city="Elsewhere"),
    ]
    after = [
        make_incoming_record("same", "A"),
        make_incoming_record("same", "A"),
        make_incoming_record("new", "A"),
        make_incoming_record("label", "B", 5),
        make_incoming_record("point", "A", 5),
    ]
    after += [
        make_incoming_record("point", "A"),
        make_incoming_record("swap", "A", 5),
        make_incoming_record("swap", "B", 1),
        make_incoming_record(None, "B"),
    ]
    files = [
        ("z.zip", NOON, build_address_archive(make_incoming_record("gone", "A"))),
        ("a.zip", NOON + timedelta(1), build_address_archive(*after)),
    ]
    changes_df = downloads.address_delivery_changes(
        spark, write_tables(tmp_path, addresses=before, downloads=files)
    )
    expected = {
        "gone": "removed",
        "new": "added",
        "label": "relabelled",
        "point": "moved",
    }
    assert_rows_equal(
        changes_df,
        [("T", record_id, change, "a.zip") for record_id, change in expected.items()],
    )


def test_interrupted_map_merge_can_be_rerun_and_overwrites_member_lists(
    spark, tmp_path
):
    extracts = {
        "newer": build_way_extract(1, 3, "three", [9]),
        "older": build_way_extract(1, 2, "two", [8, 8]),
        "tie with the stored one": build_way_extract(2, 1, "tied", []),
        "emptied": build_way_extract(3, 2, "emptied", []),
        "a": build_way_extract(4, None, "a", [1]),
        "b": build_way_extract(4, None, "b", [2, 2]),
    }
    input_dir = write_tables(
        tmp_path / "in",
        map_nodes=[make_entity(1, None, 5, 6)],
        map_ways=[
            make_entity(way_id, {"name": "stored", "highway": "road"})
            for way_id in (1, 2, 3)
        ],
        map_members=[
            (way_id, "way", seq, 7, "node", "")
            for way_id in (1, 2, 3)
            for seq in (0, 1, 2)
        ],
        downloads=[
            (f"{name}.osm.pbf", NOON, payload) for name, payload in extracts.items()
        ],
    )
    with stopping_at("map_ways/changes", batch=1):
        downloads.merge_map_updates(spark, input_dir, f"{tmp_path}/out")
    expected = [
        ("node", 1, 1, None, 0, 0, None),
        ("way", 1, 3, "three", 1, 1, "newer.osm.pbf"),
        ("way", 2, 1, "stored", 2, 3, None),
        ("way", 3, 2, "emptied", 1, 0, "emptied.osm.pbf"),
        ("way", 4, None, "b", 1, 2, "b.osm.pbf"),
    ]
    for _ in range(2):
        merged_df = downloads.merge_map_updates(spark, input_dir, f"{tmp_path}/out")
        assert_rows_equal(merged_df.drop("tstamp", "lon", "lat"), expected)
    assert_rows_equal(
        MapStore(spark, f"{tmp_path}/out").read().members.filter("parent_id = 1"),
        [(0, 9)],
        "seq",
        "member_id",
    )


def test_map_merge_keeps_highest_version_per_entity(spark, data_dir):
    versions_by_entity = defaultdict(list)
    for kind in ("node", "way", "relation"):
        for row in read_records(data_dir, f"map_{kind}s"):
            versions_by_entity[kind, row["id"]].append(
                (row["version"], True, None, row["version"])
            )
    for kind, entity_id, version, path in rows(
        downloads.load_map_extracts(spark, data_dir),
        "kind",
        "id",
        "version",
        "file_path",
    ):
        versions_by_entity[kind, entity_id].append(
            (-1 if version is None else version, False, path, version)
        )
    expected = [
        (*key, *max(versions)[2:]) for key, versions in versions_by_entity.items()
    ]
    assert_rows_equal(
        downloads.merge_map_updates(spark, data_dir),
        expected,
        "kind",
        "id",
        "file_path",
        "version",
    )


def test_incremental_refresh_propagates_indirect_changes_and_matches_full_rebuild(
    spark, tmp_path
):
    input_dir = write_tables(tmp_path / "in", **town.TABLES)
    output_dir = f"{tmp_path}/out"
    first_delivery = [
        (6.5, 1, "1", "Harbor вулиця", "Town", "makes a duplicate", "n1"),
        (9, 2, "1", "Pine вулиця", "Town", "makes a homonym", "n2"),
        (1.5, 1, "2", "Oak вулиця", "Town", "h01", "h01"),
        (
            7,
            3,
            "6",
            "Quarry вулиця",
            "Town",
            "blocked and shares the hash of 8 March",
            "h16",
        ),
    ]
    append_table_file(
        input_dir,
        "downloads",
        [("a.zip", NOON, build_address_archive(*first_delivery))],
    )
    expected = [
        ("Port вулиця", "1", "removed", 1.0, 6.0, None, None),
        ("Pine вулиця", "1", "removed", 3.0, 3.0, None, None),
        (f"Pine вулиця ({WEST})", "1", "added", None, None, 3.0, 3.0),
        (f"Pine вулиця ({EAST})", "1", "added", None, None, 2.0, 9.0),
        ("Freedom вулиця", "2", "moved", 1.0, 1.0, 1.0, 1.5),
        ("8 March вулиця", "1", "removed", 3.0, 9.0, None, None),
    ]
    assert_rows_equal(
        database.refresh_gazetteer(spark, input_dir, output_dir), expected
    )

    second_delivery = [
        (5, 2, "9", "Center вулиця", "Town", "displaces a fuzzy match", "n3"),
        (4.5, 2, "7", "Border вулиця", "Town", "h09", "h09"),
    ]
    append_table_file(
        input_dir,
        "downloads",
        [("b.zip", NOON, build_address_archive(*second_delivery))],
    )
    expected = [
        ("Unity вулиця", "1", "removed"),
        ("Unity вулиця", "9", "added"),
        ("Centre вулиця", "1", "added"),
        *((f"Border вулиця ({district})", "7", "removed") for district in (WEST, MID)),
        ("Border вулиця", "7", "added"),
    ]
    with stopping_at("gazetteer/changes", batch=2):
        database.refresh_gazetteer(spark, input_dir, output_dir)
    assert_rows_equal(
        database.refresh_gazetteer(spark, input_dir, output_dir),
        expected,
        "street_key",
        "number",
        "change",
    )

    gazetteer = KeyedTable(
        spark, f"{output_dir}/gazetteer", schemas.GAZETTEER_SCHEMA, ["street_key"]
    )
    next_batch_id = gazetteer.next_batch()
    assert database.refresh_gazetteer(spark, input_dir, output_dir).isEmpty()
    assert gazetteer.next_batch() == next_batch_id
    merged_addresses = downloads.upsert_address_deliveries(
        spark, input_dir, output_dir
    ).toArrow()
    assert_matches_arrow_table(
        flatten_entries(gazetteer.read()),
        run_reference_query(input_dir, "build_gazetteer", addresses=merged_addresses),
    )


def test_refresh_changes_match_diff_of_two_full_builds(spark, data_dir, tmp_path):
    changes_df = database.refresh_gazetteer(spark, data_dir, str(tmp_path))
    merged_addresses = AddressStore(spark, str(tmp_path)).table.read().toArrow()
    before, after = (
        {
            row[:2]: row[2:]
            for row in rows(
                run_reference_query(data_dir, "build_gazetteer", **overrides),
                "street_key",
                "number",
                "lat",
                "lon",
            )
        }
        for overrides in ({}, {"addresses": merged_addresses})
    )
    null_coords = (None, None)
    joined_rows = [
        (
            *house_key,
            *before.get(house_key, null_coords),
            *after.get(house_key, null_coords),
        )
        for house_key in before | after
    ]
    assert_rows_equal(
        changes_df.drop("change"), [row for row in joined_rows if row[2:4] != row[4:]]
    )
