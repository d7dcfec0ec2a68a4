"""Tests for the source readers. All malformed and edge-case files in this module are synthetic."""

import csv
import io
import json
import zipfile
from datetime import datetime
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from geoconflate import schemas
from geoconflate.conventions import Conventions
from geoconflate.operators.renames import clean_renames, compose_names
from geoconflate.plans import downloads, renames
from geoconflate.sources.archives import read_address_archives
from geoconflate.sources.csv_files import read_csv, write_csv
from geoconflate.sources.map_extracts import read_map_extracts
from geoconflate.sources.places import read_layer_places, read_record_places
from geoconflate.sources.registers import parse_registers
from tests import town
from tests.made_up_files import (
    HEADER,
    build_archive,
    encode_data_block,
    build_address_archive,
    deltas,
    extract,
    encode_message,
    encode_packed_varints,
    build_way_extract,
    encode_zigzag,
)
from tests.support import (
    assert_rows_equal,
    make_df,
    read_records,
    stopping_at,
    read_published_table,
    write_tables,
)


def make_downloads_df(spark, files: dict):
    payloads = {
        path: body if isinstance(body, bytes) else json.dumps(body).encode()
        for path, body in files.items()
    }
    return make_df(
        spark,
        "downloads",
        [(path, town.NOON, payload) for path, payload in payloads.items()],
    )


TEXTS = (
    st.none()
    | st.text(',"\\\r\n \t#\0﻿я😀0', max_size=6)
    | st.text(max_size=6)
    | st.sampled_from(["null", "\\N"])
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    records=st.lists(
        st.tuples(TEXTS, st.none() | st.floats(allow_nan=False), TEXTS),
        min_size=60,
        max_size=60,
    )
)
def test_csv_round_trip_preserves_values(spark, tmp_path_factory, records):
    schema = "a string, b double, c string"
    path = str(tmp_path_factory.mktemp("csv") / "table")
    write_csv(make_df(spark, schema, records), path)
    assert sorted(
        map(repr, map(tuple, read_csv(spark, path, schema).collect()))
    ) == sorted(map(repr, records))


def test_csv_round_trip_preserves_special_character_sequences(spark, tmp_path):
    records = [
        ("".join(chars), "".join(chars))
        for length in range(5)
        for chars in product(',"\\\r\n \0a', repeat=length)
    ]
    write_csv(make_df(spark, "a string, b string", records), f"{tmp_path}/table")
    assert_rows_equal(
        read_csv(spark, f"{tmp_path}/table", "a string, b string"), records
    )


@pytest.mark.parametrize(
    "record", ["1,2,too few", "east,2,,,,,,,,,", "1,2,,,,,,,,,,too many"]
)
def test_read_csv_fails_on_malformed_record(spark, tmp_path, record):
    (tmp_path / "part.csv").write_text(HEADER + record)
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv(spark, str(tmp_path), schemas.ADDRESSES_SCHEMA).select("lon").collect()


def test_register_parsing_composes_names_and_skips_only_invalid_parts(spark):
    conventions = Conventions(
        {"street": "St", "avenue": "Ave"}, locality=" (Hill)", district_suffix=" ward"
    )
    item = {"type": "street", "oldName": "Old", "newName": "New"}
    items = [
        {**item, "newType": "avenue"},
        {**item, "newType": "park"},
        {**item, "newType": "", "oldName": ""},
        {
            **item,
            "newType": None,
            "oldName": "A (Hill) (Hill)",
            "newName": 'B, "b" (Hill) (Hill)',
        },
        {**item, "type": "Street"},
        {**item, "oldName": 7},
        None,
        [item],
    ]
    register = {
        "lastUpdated": {"objects": [item]},
        "a": {"newAreaName": "N", "objects": items},
        "b": 5,
        "c": {"objects": [item]},
    }
    text = json.dumps(
        {**register, "d": {"objects": {"type": "street"}}, "e": {"objects": []}}
    )
    bodies = [
        text,
        None,
        text[:-1],
        text + " x",
        f"[{text}]",
        text.replace('"', "'"),
        "{}",
    ]
    parsed = parse_registers(
        make_df(spark, "doc_id long, body string", enumerate(bodies)), conventions
    )

    empty_fixes_df = make_df(spark, "name string, fixed_name string", [])
    expected = [
        ("N ward", "Old St", "New Ave"),
        ("N ward", "Old St", "New"),
        ("N ward", " St", "New St"),
        ("N ward", "A St", 'B, "b" (Hill) St'),
        (" ward", "Old St", "New St"),
    ]
    assert_rows_equal(
        clean_renames(
            compose_names(parsed.entries, conventions), empty_fixes_df, conventions
        ),
        expected,
    )
    expected_problems = [
        *((0, "a", item_no, "unknown_type") for item_no in (4, 6, 7)),
        (0, "a", 5, "missing_name"),
        *((0, area, None, "area_without_objects") for area in "bd"),
        *((doc_id, None, None, "unreadable_document") for doc_id in range(1, 6)),
    ]
    assert_rows_equal(parsed.problems, expected_problems)


def test_register_problems_are_counted_per_publisher(spark, tmp_path):
    assert_rows_equal(
        renames.register_problems(spark, write_tables(tmp_path, **town.TABLES)),
        [("Town", "unreadable_document", 1)],
    )


def test_archive_reader_preserves_values_and_quarantines_bad_records(spark):
    bad_records = [
        "1,2,short",
        "n/a,2,,,,,,,,,",
        '"",2,,,,,,,,,',
        "NaN,2,,,,,,,,,",
        "1,2,,,,,,,,,,long",
        '1,2,,,,,,,,,"open',
    ]
    records = [
        ',-.5,"",, 5" pipe ,,,,007,,',
        '"1e1",2.,"a,""b""\r\n\nc",\\,"""",,,,,,last',
        ",,,,,,,,,,",
        ",,,,,,,,,,",
    ]
    valid_archive = build_archive(
        {
            "a.csv": "﻿" + HEADER + "\r\n".join(records + bad_records),
            "b.csv": HEADER,
            "notes.txt": HEADER * 2,
        }
    )
    valid_member = {"a.csv": HEADER + records[0]}
    files = {
        "good.zip": valid_archive,
        "cut.zip": valid_archive[:-30],
        "empty.zip": b"",
        "latin.zip": build_archive({**valid_member, "b.csv": b"header\n\xff"}),
        "flipped.zip": build_archive(
            {**valid_member, "notes.txt": "intact"}, zipfile.ZIP_STORED
        ).replace(b"intact", b"broken"),
        "other.tar": valid_archive,
    }
    loaded = read_address_archives(make_downloads_df(spark, files))
    expected = [
        (
            "good.zip",
            None,
            -0.5,
            "",
            None,
            ' 5" pipe ',
            None,
            None,
            None,
            "007",
            None,
            None,
        ),
        (
            "good.zip",
            10.0,
            2.0,
            'a,"b"\r\n\nc',
            "\\",
            '"',
            None,
            None,
            None,
            None,
            None,
            "last",
        ),
        *[("good.zip", *[None] * 11)] * 2,
    ]
    assert_rows_equal(loaded.rows, expected)
    assert_rows_equal(
        loaded.problems.filter("problem = 'bad_record'"),
        [("good.zip", record) for record in bad_records],
        "file_path",
        "detail",
    )
    unreadable_files = [
        (name,) for name in ("cut.zip", "empty.zip", "latin.zip", "flipped.zip")
    ]
    assert_rows_equal(
        loaded.problems.filter("problem = 'unreadable_file'"),
        unreadable_files,
        "file_path",
    )


def test_import_quarantines_bad_records_and_unreadable_files(spark, tmp_path):
    archive = build_address_archive(
        (1, 2, "1", "A", "T", "1", "h"), ("bad", 2, "", "", "", "", "")
    )
    files = [
        (path, town.NOON, content)
        for path, content in {
            "a.zip": archive,
            "b.zip": archive[:-30],
            "c.osm.pbf": b"?",
        }.items()
    ]
    with pytest.warns(UserWarning, match="no boundary"):
        counts_df = downloads.import_sources(
            spark, write_tables(tmp_path / "in", downloads=files), f"{tmp_path}/out"
        )
    assert_rows_equal(
        counts_df.filter("row_count > 0"), [("addresses", 1), ("quarantine", 3)]
    )
    expected = [
        ("a.zip", "bad_record"),
        ("b.zip", "unreadable_file"),
        ("c.osm.pbf", "unreadable_file"),
    ]
    assert_rows_equal(
        read_published_table(spark, tmp_path / "out", "quarantine.parquet"),
        expected,
        "file_path",
        "problem",
    )


def test_import_deduplicates_archive_downloaded_twice(spark, tmp_path):
    files = [
        (path, town.NOON, build_address_archive((1, 2, "1", "A", "T", "1", "h")))
        for path in ("a.zip", "a again.zip")
    ]
    with pytest.warns(UserWarning, match="no boundary"):
        counts_df = downloads.import_sources(
            spark, write_tables(tmp_path, downloads=files)
        )
    assert_rows_equal(counts_df.filter("row_count > 0"), [("addresses", 1)])


def test_archive_reader_matches_stdlib_csv(spark, data_dir):
    expected = []
    for file in read_records(data_dir, "downloads"):
        if zipfile.is_zipfile(io.BytesIO(file["payload"])):
            archive = zipfile.ZipFile(io.BytesIO(file["payload"]))
            for text in (
                archive.read(name).decode()
                for name in archive.namelist()
                if name.endswith(".csv")
            ):
                records = [
                    r
                    for r in list(csv.reader(io.StringIO(text, newline="")))[1:]
                    if len(r) == 11
                ]
                expected += [
                    (file["file_path"], *r[2:])
                    for r in records
                    if set(r[0] + r[1]) <= set("-.0123456789")
                ]
    assert_rows_equal(
        downloads.load_address_archives(spark, data_dir).drop("lon", "lat").fillna(""),
        expected,
    )


def test_loads_each_archive_exactly_once_across_restarts(spark, tmp_path):
    def load():
        return downloads.load_address_archives(
            spark, "unused", str(tmp_path / "out"), files_dir=str(tmp_path / "in")
        )

    (tmp_path / "in/deep down").mkdir(parents=True)
    (tmp_path / "in/deep down/a.zip").write_bytes(
        build_address_archive(
            (1, 2, "1", "A", "T", "1", "h"), ("bad", 2, "", "", "", "", "")
        )
    )
    with stopping_at("delivered", batch=0):
        load()
    (tmp_path / "in/b.zip").write_bytes(
        build_address_archive((1, 2, "1", "B", "T", "2", "h"))
    )
    for _ in range(2):
        assert_rows_equal(
            load(), [("deep down/a.zip", "A"), ("b.zip", "B")], "file_path", "street"
        )
    assert spark.read.parquet(f"{tmp_path}/out/quarantine/*").count() == 1


def test_extract_reader_decodes_all_pbf_encodings(spark):
    dense_info = encode_message(
        (1, encode_packed_varints([3, 1])), (2, deltas([200, 100]))
    )
    dense_nodes = encode_message(
        (1, deltas([7, -5])),
        (5, dense_info),
        (8, deltas([10, -10])),
        (9, deltas([20, 30])),
        (10, encode_packed_varints([1, 2, 3, 1, 0, 0])),
    )
    minimal_dense_nodes = encode_message(
        (1, deltas([8])), (8, deltas([1])), (9, deltas([2]))
    )
    plain_node = encode_message(
        (1, encode_zigzag(-9)),
        (2, 1),
        (3, 2),
        (4, encode_message((1, 2), (2, 60))),
        (8, encode_zigzag(-300000000)),
        (9, encode_zigzag(5)),
    )
    way = encode_message((1, 2**40), (8, deltas([7, -5, 7])))
    relation = encode_message(
        (1, -1),
        (8, encode_packed_varints([1, 0])),
        (9, deltas([2**40, -1])),
        (10, encode_packed_varints([1, 2])),
    )
    granularity_and_offsets = ((17, 1000), (18, 500), (19, -(10**9)), (20, 2 * 10**9))
    valid_extract = extract(
        encode_data_block(
            ["name", "Ім’я", "a"],
            encode_message((2, dense_nodes)),
            settings=granularity_and_offsets,
        ),
        encode_data_block(
            ["outer", ""],
            encode_message((2, minimal_dense_nodes)),
            encode_message((1, plain_node)),
            encode_message((3, way)),
            encode_message((4, relation)),
            raw=True,
        ),
    )
    files = {
        "good.osm.pbf": valid_extract,
        "cut.osm.pbf": valid_extract[:-1],
        "empty.osm.pbf": b"",
        "text.osm.pbf": b"<html>",
        "unknown string.osm.pbf": valid_extract
        + encode_data_block([], encode_message((1, plain_node))),
        "unknown feature.osm.pbf": extract(features=("Teleporting",)),
    }
    loaded = read_map_extracts(make_downloads_df(spark, files))
    expected = [
        (
            "node",
            7,
            3,
            datetime(1970, 1, 1, 0, 1, 40),
            2.00002,
            -0.99999,
            [("name", "Ім’я"), ("a", "name")],
            [],
        ),
        ("node", -5, 1, datetime(1970, 1, 1, 0, 0, 50), 2.00003, -1.00001, [], []),
        ("node", 8, None, None, 2e-7, 1e-7, [], []),
        ("node", -9, 2, datetime(1970, 1, 1, 0, 1), 5e-7, -30.0, [("outer", "")], []),
        (
            "way",
            2**40,
            None,
            None,
            None,
            None,
            [],
            [("node", 7, ""), ("node", -5, ""), ("node", 7, "")],
        ),
        (
            "relation",
            -1,
            None,
            None,
            None,
            None,
            [],
            [("way", 2**40, "outer"), ("relation", -1, "")],
        ),
    ]
    assert_rows_equal(
        loaded.rows.drop("position"), [("good.osm.pbf", *entity) for entity in expected]
    )
    assert_rows_equal(
        loaded.problems,
        [(path,) for path in files if path != "good.osm.pbf"],
        "file_path",
    )


def test_empty_tag_value_does_not_terminate_dense_node_tags(spark):
    id_and_coordinate_fields = (
        (field_number, deltas([1, 2, 3])) for field_number in (1, 8, 9)
    )
    dense_nodes = encode_message(
        *id_and_coordinate_fields,
        (10, encode_packed_varints([1, 0, 2, 0, 0, 0, 2, 1, 0])),
    )
    nodes_missing_lat = encode_message(
        (1, deltas([1, 2])), (8, deltas([1])), (9, deltas([1, 2]))
    )
    files = {
        f"{n}.osm.pbf": extract(
            encode_data_block(["a", "b"], encode_message((2, nodes)))
        )
        for n, nodes in enumerate((dense_nodes, nodes_missing_lat))
    }
    loaded = read_map_extracts(make_downloads_df(spark, files))
    assert_rows_equal(
        loaded.rows,
        [(1, [("a", ""), ("b", "")]), (2, []), (3, [("b", "a")])],
        "id",
        "tags",
    )
    assert_rows_equal(loaded.problems, [("1.osm.pbf",)], "file_path")


def test_loads_extract_directory_into_map_tables(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.osm.pbf").write_bytes(build_way_extract(1, 2, "Oak", [5, 6]))
    (tmp_path / "in/b.osm.pbf").write_bytes(b"broken")
    entities_df = downloads.load_map_extracts(
        spark, "unused", str(tmp_path / "out"), files_dir=str(tmp_path / "in")
    )
    assert_rows_equal(
        entities_df,
        [("a.osm.pbf", "way", 1, ["name=Oak"])],
        "file_path",
        "kind",
        "id",
        "tags",
    )
    expected_members = [
        (1, "way", seq, node, "node", "", "a.osm.pbf")
        for seq, node in enumerate([5, 6])
    ]
    assert_rows_equal(
        read_published_table(spark, tmp_path / "out", "map_members"), expected_members
    )
    assert_rows_equal(
        read_published_table(spark, tmp_path / "out", "extract_problems"),
        [("b.osm.pbf",)],
        "file_path",
    )


def test_reads_places_from_geojson_layers(spark):
    def make_feature(title, geometry_type="Point", coordinates=(1, 2)):
        return {
            "type": "Feature",
            "properties": {"title": title},
            "geometry": {"type": geometry_type, "coordinates": coordinates},
        }

    def make_collection(*features):
        return {"type": "FeatureCollection", "features": features}

    layer = make_collection(
        make_feature("twice"),
        make_collection(
            make_feature("twice", coordinates=[3, 4, 99]),
            make_collection(make_feature("too deep")),
        ),
        make_feature("twice", coordinates=[]),
        make_feature(
            "shape",
            "MultiPolygon",
            [[[[0, 0], [1e1, 0], [0, 1], [0, 0]]], [[[-2, -5.5], [0, 0]]]],
        ),
        make_feature(""),
        make_feature(None),
        {"properties": {"title": "nowhere"}, "geometry": None},
        None,
    )
    payload = json.dumps(layer, indent=1).encode()
    loaded = read_layer_places(
        make_downloads_df(
            spark,
            {
                "a.geojson": b"\xef\xbb\xbf" + payload,
                "b.geojson": payload[:-2],
                "c.geojson": b"\xff",
            },
        )
    )
    assert_rows_equal(
        loaded.rows,
        [
            ("a.geojson", "twice", "Point", 4.0, 3.0),
            ("a.geojson", "shape", "MultiPolygon", -2.25, 4.0),
        ],
    )
    assert_rows_equal(
        loaded.problems.groupBy("problem").count(),
        [("unreadable_file", 2), ("no_title", 4), ("no_location", 2)],
    )


def test_reads_places_from_configured_json_paths(spark):
    records = [
        {"the": {"name": "a"}},
        {"the": {"name": "a"}, "at": [1, 2.5]},
        7,
        {"the": {"name": "b"}, "at": [1, 2, 3], "it's at": {"y": 5, "x": -6e0}},
        {"the": {"name": "a"}, "at": [3, 4], "it's at": {"y": 5, "x": 6}},
        {"the": {"name": "c"}, "at": ["1", "2"]},
        {"the": "d", "at": [1, 2]},
    ]
    downloads_df = make_downloads_df(
        spark,
        {
            "a.json": records,
            "object.json": records[1],
            "cut.json": json.dumps(records).encode()[:-1],
        },
    )
    loaded = read_record_places(
        downloads_df, "the.name", "at", "it's at.y", "it's at.x"
    )
    assert_rows_equal(
        loaded.rows, [("a.json", "a", 2, 3.0, 4.0), ("a.json", "b", 4, 5.0, -6.0)]
    )


def test_json_encoded_string_is_not_parsed_as_object(spark):
    def make_object_and_json_string(make_record):
        return [make_record('{"genuine"}'), json.dumps(make_record("posing"))]

    items = make_object_and_json_string(
        lambda name: {"type": "street", "oldName": name, "newName": "New"}
    )
    body = json.dumps(
        {
            "a": {"objects": items},
            "b": json.dumps({"objects": items}),
            "c": {"objects": json.dumps(items)},
        }
    )
    assert_rows_equal(
        parse_registers(
            make_df(spark, "doc_id long, body string", [(1, body)])
        ).entries,
        [('{"genuine"}',)],
        "old_name",
    )

    features = make_object_and_json_string(
        lambda title: {
            "properties": {"title": title},
            "geometry": {"coordinates": [1, 2]},
        }
    )
    files = {
        "flat.geojson": {"features": features},
        "nested.geojson": {
            "features": [{"type": "FeatureCollection", "features": features}]
        },
        "posing.geojson": {"features": json.dumps(features)},
        "list.json": make_object_and_json_string(
            lambda title: {"name": title, "at": [1, 2]}
        ),
    }
    downloads_df = make_downloads_df(spark, files)
    assert_rows_equal(
        read_layer_places(downloads_df).rows, [('{"genuine"}',)] * 2, "title"
    )
    assert_rows_equal(
        read_record_places(downloads_df, "name", "at", "y", "x").rows,
        [('{"genuine"}',)],
        "title",
    )
