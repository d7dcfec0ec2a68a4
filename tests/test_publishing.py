"""End-to-end tests from downloads to published street lists and tiles. All files and malformed records are synthetic."""

import json
import os
from itertools import product

import pytest

from geoconflate import cli, schemas
from geoconflate.conventions import Conventions
from geoconflate.operators import gazetteer
from geoconflate.plans import addresses, publishing
from geoconflate.sources.tables import Tables
from tests import town
from tests.made_up_files import (
    encode_data_block,
    build_address_archive,
    extract,
    encode_message,
    encode_packed_varints,
    encode_zigzag,
)
from tests.support import (
    append_table_file,
    assert_rows_equal,
    make_df,
    rows,
    read_published_table,
    write_tables,
)
from tests.town import make_bbox_ring


def build_road_extract(version: int, name: str, name_en: str) -> bytes:
    way = encode_message(
        (1, 1),
        (2, encode_packed_varints([1, 2, 4])),
        (3, encode_packed_varints([0, 3, 5])),
        (4, encode_message((1, version))),
    )
    return extract(
        encode_data_block(
            ["highway", "name", name, "name:en", name_en], encode_message((3, way))
        )
    )


def test_cli_builds_searchable_region_with_custom_conventions(spark, tmp_path):
    latest_archive = build_address_archive(
        (1, 2, "1", "Oak Road", "Ash", "1", "a"),
        (1, 3, "2", "Oak Road", "Ash", None, "b"),
    )
    files = {
        "z old.zip": build_address_archive(
            (3, 3, "1", "Oak Road", "Ash", "1", "a"), ("bad", 0, "", "", "", "", "")
        ),
        "new.zip": latest_archive,
        "new again.zip": latest_archive,
        "cut.zip": latest_archive[:-30],
        "a.osm.pbf": build_road_extract(2, "Freedom Road", "Liberty"),
        "b.osm.pbf": build_road_extract(1, "Freedom Road", "Outdated"),
    }
    raw_dir = tmp_path / "raw"
    out_dir = f"{tmp_path}/out"
    raw_dir.mkdir()
    for mtime, (name, content) in enumerate(files.items(), 1):
        (raw_dir / name).write_bytes(content)
        os.utime(raw_dir / name, (mtime, mtime))
    register = {
        "a": {
            "newAreaName": "North",
            "objects": [{"type": "road", "oldName": "Oak [N]", "newName": "Freedom"}],
        }
    }
    input_dir = write_tables(
        tmp_path / "in",
        boundaries=[
            ("North Ward", "9", [make_bbox_ring(0, 0, 4, 4)]),
            ("Ash", "8", [make_bbox_ring(0, 0, 9, 9)]),
        ],
        rename_registers=[(1, "Ash", town.NOON, json.dumps(register))],
        search_queries=[
            (1, "Ash", "oak 1"),
            (2, "Ash", "liberty"),
            (3, "Ash", "outdated"),
        ],
    )

    region_options = [
        "--district-level=9",
        "--town-level=8",
        "--district-suffix= Ward",
        "--locality= [N]",
        "--type-words=road=Road",
    ]
    cli.main(
        [
            "build_region_from_downloads",
            input_dir,
            f"--files-dir={raw_dir}",
            f"--out-dir={out_dir}",
            *region_options,
        ]
    )
    cli.main(
        ["geocode_queries", f"{out_dir};{input_dir}", f"--save-as={tmp_path}/found"]
    )

    expected = [(1, 1, "Freedom Road, 1", 2.0, 1.0), (2, 1, "Freedom Road", 2.0, 1.0)]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/found"), expected)
    expected_quarantine = {
        "z old.zip": "bad_record",
        "new.zip": "no_key",
        "new again.zip": "no_key",
        "cut.zip": "unreadable_file",
    }
    assert_rows_equal(
        read_published_table(spark, out_dir, "quarantine"),
        expected_quarantine.items(),
        "file_path",
        "problem",
    )


def test_warns_when_admin_level_has_no_districts(spark, tmp_path):
    with pytest.warns(UserWarning, match="admin_level '11'"):
        addresses.locate_addresses(
            spark,
            write_tables(tmp_path, **town.TABLES),
            Conventions(district_level="11"),
        )


def test_publishes_house_in_every_covering_town(spark, tmp_path):
    towns = [
        ("Left", "5", [make_bbox_ring(0, 0, 4, 4)]),
        ("Left", "5", [make_bbox_ring(0, 0, 4, 3)]),
        ("Right", "5", [make_bbox_ring(4, 0, 8, 4)]),
    ]
    input_dir = write_tables(
        tmp_path / "in",
        **{**town.TABLES, "boundaries": town.TABLES["boundaries"] + towns * 2},
    )
    out_dir = write_tables(tmp_path / "out", published_streets=[("Earlier", "run")])
    houses_df = publishing.publish_town_gazetteers(
        spark, input_dir, out_dir, Conventions(town_level="5")
    )

    selected_df = houses_df.filter(
        f"name IN ('Freedom вулиця', '8 March вулиця') OR street_key = 'Border вулиця ({town.MID})'"
    )
    expected = [
        ("Left", "2"),
        ("Left", "1a"),
        ("Right", "10"),
        ("Left", "7"),
        ("Right", "7"),
        (None, "1"),
    ]
    assert_rows_equal(selected_df, expected, "town", "number")
    assert_rows_equal(
        gazetteer.flatten_entries(Tables(spark, out_dir)["published_streets"]),
        rows(houses_df.dropna(subset="town")),
    )
    assert_rows_equal(
        read_published_table(spark, out_dir, "houses_in_no_town"),
        [("8 March вулиця",), ("Mill вулиця",)],
        "name",
    )


def test_streets_with_colliding_keys_share_names(spark):
    updated_addresses = [
        ("A (B)", "1", 1, 1, None, "x", "h"),
        ("A", "2", 2, 2, "B", "y", "h"),
        ("A", "1", 3, 3, "B", "y", "h"),
    ]
    names_df = make_df(
        spark,
        "street string, name_ru string, name_en string, old_name string",
        [("A", "a"), ("A (B)", "b")],
    )
    houses_df = gazetteer.build_gazetteer_houses(
        make_df(spark, schemas.TRACED_ADDRESS_EXPORT_SCHEMA, updated_addresses),
        names_df,
    )
    expected = [("1", "A (B)", "b", "B", 3.0), ("2", "A (B)", "b", "B", 2.0)]
    assert_rows_equal(
        houses_df, expected, "number", "name", "name_ru", "district", "lat"
    )


def test_splits_only_tiles_over_capacity(spark, tmp_path):
    alt = {"name": "Oak"}
    entries = [
        (
            "A",
            "spread",
            alt,
            {
                "1": [10, -90],
                "2": [10, 10],
                "3": [10, 100],
                "4": [80, 100],
                "5": [86, 0],
                "6": [1],
            },
        ),
        ("A", "no houses", alt, {}),
        ("A", "no names", None, {"1": [10, -90]}),
        (
            "B",
            "one spot",
            alt,
            dict.fromkeys("123", [-1e-6, -180.0]) | {"4": [0, 180], "5": None},
        ),
        ("C", "small", alt, {"1": [85, 0], "2": [-85, 0]}),
    ]
    input_dir = write_tables(tmp_path / "in", published_streets=entries)
    expected = [
        *(
            ("A", "spread", *tile, 1)
            for tile in ((1, 0, 0), (2, 2, 1), (2, 3, 1), (2, 3, 0))
        ),
        ("A", "spread", None, None, None, 2),
        ("A", "no houses", None, None, None, 0),
        ("B", "one spot", 18, 0, 2**17, 3),
        ("B", "one spot", None, None, None, 2),
        ("C", "small", 0, 0, 0, 2),
    ]
    assert_rows_equal(
        publishing.tile_street_lists(
            spark, input_dir, f"{tmp_path}/out", houses_per_tile=2
        ),
        expected,
    )

    version_dir = tmp_path / "out/versions/1"
    tiles, indexes = (
        [
            json.loads(line)
            for file in version_dir.glob(f"{name}/*.json")
            for line in file.read_text().splitlines()
        ]
        for name in ("tiles_json", "street_index_json")
    )
    assert (
        len(tiles) == 8
        and sum(len(tile["houses"]) for tile in tiles) == 13
        and len(indexes) == 3
    )
    small_street = {
        "street_key": "small",
        "alt": alt,
        "tiles": [{"zoom": 0, "x": 0, "y": 0, "house_count": 2}],
    }
    assert {"town": "C", "streets": [small_street]} in indexes


def test_build_uses_districts_from_updated_map(spark, tmp_path):
    district_tags = {
        "boundary": "administrative",
        "admin_level": "10",
        "name": town.WEST,
    }
    moved_node = encode_message(
        (1, encode_zigzag(2)),
        (4, encode_message((1, 2))),
        (8, 0),
        (9, encode_zigzag(8 * 10**7)),
    )
    files = {
        "map.osm.pbf": extract(encode_data_block([], encode_message((1, moved_node)))),
        "points.zip": build_address_archive(
            *((lon, 1, lon, "Oak вулиця", "Town", lon, lon) for lon in (1, 5, 9))
        ),
        "cut.zip": b"broken",
    }
    existing_tables = {
        "map_nodes": [
            town.make_entity(node, None, *point)
            for node, point in enumerate([(0, 0), (4, 0), (0, 4)], 1)
        ],
        "map_ways": [town.make_entity(1, district_tags), town.make_entity(2, None)],
        "map_relations": [town.make_entity(7, {**district_tags, "type": "boundary"})],
        "map_members": [
            *(
                (1, "way", seq, node, "node", "")
                for seq, node in enumerate([1, 2, 3, 1])
            ),
            *((2, "way", seq, node, "node", "") for seq, node in enumerate([1, 2])),
            (7, "relation", 0, 2, "way", "outer"),
        ],
        "rename_registers": town.TABLES["rename_registers"],
        "curated_rules": [],
    }
    for name, records in existing_tables.items():
        append_table_file(tmp_path / "in", name, records)
    for subdir, (name, content) in product("ab", files.items()):
        (tmp_path / "raw" / subdir).mkdir(parents=True, exist_ok=True)
        (tmp_path / "raw" / subdir / name).write_bytes(content)

    out_dir = f"{tmp_path}/out"
    options = [
        f"--files-dir={tmp_path}/raw",
        f"--out-dir={out_dir}",
        "--district-level=10",
        f"--save-as={tmp_path}/houses",
    ]
    cli.main(["build_with_map_districts", f"{tmp_path}/in", *options])
    houses_df = spark.read.parquet(f"{tmp_path}/houses")
    assert_rows_equal(
        houses_df,
        [("Freedom вулиця", "1"), ("Freedom вулиця", "5")],
        "street_key",
        "number",
    )
    assert_rows_equal(
        Tables(spark, out_dir)["boundaries"], [(town.WEST, "10")], "name", "admin_level"
    )
    assert_rows_equal(
        read_published_table(spark, out_dir, "skipped_boundaries"),
        [("relation", 7, "open_ring")],
    )
    assert_rows_equal(
        read_published_table(spark, out_dir, "quarantine"),
        [("a/cut.zip",), ("b/cut.zip",)],
        "file_path",
    )
