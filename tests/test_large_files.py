"""Files that are too large for one task or for memory. All of them, broken ones included, are made up for the tests."""

import csv
import io
import json
import random
import tracemalloc
import zipfile
from itertools import product
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from geoconflate.plans import downloads
from geoconflate.plans.region import RegionSources
from geoconflate.sources import archives, json_cursor, pbf, places
from geoconflate.sources.csv_files import read_csv, write_csv
from geoconflate.sources.csv_records import iter_record_blocks
from geoconflate.sources.downloads import StorageError, read_download_folder
from geoconflate.sources.json_cursor import JsonCursor
from tests import support
from tests.made_up_files import (
    HEADER,
    build_archive,
    encode_data_block,
    build_address_archive,
    deltas,
    extract,
    encode_message,
    encode_packed_varints,
)
from tests.support import assert_rows_equal, make_df, rows
from tests.test_sources import make_downloads_df

SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "997"}
DETERMINISTIC_SETTINGS = settings(
    deadline=None, database=None, derandomize=True, max_examples=300
)


def count_nonempty_partitions(table) -> int:
    return table.select(spark_partition_id()).distinct().count()


def read_record_blocks(
    text: str, fields: int, block_size: int
) -> list[tuple[str, bool]]:
    return list(
        iter_record_blocks(lambda: io.StringIO(text), fields, block_size=block_size)
    )


def test_one_csv_file_with_quoted_line_breaks_is_read_by_many_tasks(spark, tmp_path):
    runs = [
        "".join(run)
        for length in range(4)
        for run in product(',"\\\r\n \0я\ufeff', repeat=length)
    ]
    records = [(run, number / 7, run or None) for number, run in enumerate(runs)]
    records += [
        ("1,2,looks like a record\n" * 200, float("inf"), "x" * 3000),
        (None, None, None),
    ]
    schema = "a string, b double, c string"
    path = f"{tmp_path}/table"
    write_csv(make_df(spark, schema, records).coalesce(1), path)
    with support.settings(spark, SMALL_SPLIT_CONF):
        loaded = read_csv(spark, path, schema)
    assert_rows_equal(loaded, records)
    assert count_nonempty_partitions(loaded) > 20


def test_splits_read_stray_quotes_and_other_line_endings_as_whole_files_do(
    spark, tmp_path
):
    rng = random.Random(1)
    lines = rng.choices(['5" pipe,1', '"two\r\nlines",2', ",", '"",3', 'a""b,4'], k=900)
    (tmp_path / "a b.csv").write_bytes("\r\n".join(["\ufeffa,b", *lines]).encode())
    (tmp_path / "header only.csv").write_text("a,b\n")
    (tmp_path / "empty.csv").touch()
    with support.settings(spark, SMALL_SPLIT_CONF):
        split = read_csv(spark, str(tmp_path), "a string, b int")
    values = {
        "5": ('5" pipe', 1),
        '"t': ("two\r\nlines", 2),
        ",": (None, None),
        '""': ("", 3),
        "a": ('a""b', 4),
    }
    assert_rows_equal(
        split,
        [
            value
            for line in lines
            for start, value in values.items()
            if line.startswith(start)
        ],
    )


@pytest.mark.parametrize("record", ["too few", "a,no number", '"never closed,1'])
def test_a_malformed_record_in_any_split_fails_the_load(spark, tmp_path, record):
    (tmp_path / "part.csv").write_text(
        "a,b\n" + "fine,1\n" * 500 + f"{record}\nfine,2\n"
    )
    with support.settings(spark, SMALL_SPLIT_CONF), pytest.raises(
        Exception, match="MALFORMED_CSV_RECORD. In "
    ):
        read_csv(spark, str(tmp_path), "a string, b int").select("a").collect()


@pytest.mark.parametrize("in_folder", [False, True])
def test_members_are_inflated_by_several_tasks_and_a_corrupt_one_voids_its_archive(
    spark, tmp_path, in_folder
):
    members = {
        f"місто/{number}.csv": f"{HEADER}1,2,house {number},,,,,,,,\n"
        for number in range(32)
    }
    files = {
        "good.zip": build_archive(members),
        "bad.zip": build_archive(members, zipfile.ZIP_STORED).replace(
            b"se 17", b"se 71"
        ),
    }
    stored_size_at = files["good.zip"].index(b"PK\x01\x02") + 20
    files["overlapping.zip"] = (
        files["good.zip"][:stored_size_at]
        + b"\xff"
        + files["good.zip"][stored_size_at + 1 :]
    )
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    fetched = (
        read_download_folder(spark, str(tmp_path))
        if in_folder
        else make_downloads_df(spark, files)
    )
    assert (
        count_nonempty_partitions(
            archives.read_archive_blocks(fetched).filter("file_path = 'good.zip'")
        )
        == 3
    )
    loaded = archives.read_address_archives(fetched)
    assert_rows_equal(
        loaded.rows,
        [("good.zip", f"house {number}") for number in range(32)],
        "file_path",
        "number",
    )
    assert_rows_equal(
        loaded.problems, [("bad.zip",), ("overlapping.zip",)], "file_path"
    )


def test_a_valid_record_of_any_length_is_loaded(spark):
    unit = "line\n" * (18 * 1024**2 // 5)
    text = f'{HEADER}1,2,before,,,,,,,,\n1,2,long,,"{unit}",,,,,,\n1,2,after,,,,,,,,'
    loaded = archives.read_address_archives(
        make_downloads_df(spark, {"a.zip": build_archive({"a.csv": text})})
    )
    expected = [("before", None), ("long", len(unit)), ("after", None)]
    assert_rows_equal(loaded.rows.selectExpr("number", "length(unit)"), expected)


def test_an_unclosed_quote_is_quarantined_in_pieces_and_later_records_survive():
    runaway = '1,2,"open\n' + "3,4,swallowed\n" * 5000
    for tail in ("", 'closed",x\n5,6,next\n'):
        blocks = read_record_blocks(f"{HEADER}0,0,first\n{runaway}{tail}", 3, 100)
        assert max(len(text) for text, _ in blocks) <= 200
        assert (
            "".join(text for text, whole in blocks if whole)
            == "0,0,first\n" + tail[10:]
        )
        assert (
            "".join(text for text, whole in blocks if not whole) == runaway + tail[:10]
        )


@DETERMINISTIC_SETTINGS
@given(text=st.text('a,"\n', max_size=40), block_size=st.integers(1, 9))
def test_the_valid_records_do_not_depend_on_where_blocks_are_cut(text, block_size):
    def valid_records(size):
        whole_text = "".join(
            part for part, whole in read_record_blocks(text, 2, size) if whole
        )
        return [
            record for record in csv.reader(io.StringIO(whole_text)) if len(record) == 2
        ]

    assert valid_records(block_size) == valid_records(100)


def test_a_storage_failure_is_not_blamed_on_the_archive():
    file = mock.MagicMock(
        **{
            "size.return_value": len(build_address_archive()),
            "read_at.side_effect": OSError("connection reset"),
        }
    )
    file.__enter__.return_value = file
    with mock.patch.object(archives, "open_source", return_value=file), pytest.raises(
        StorageError
    ):
        list(
            archives._to_record_batches(
                "a.zip", archives._members("location"), pa.schema([])
            )
        )


def test_loading_a_region_for_its_names_decodes_no_node(spark, data_dir):
    files = spark.read.parquet(f"{data_dir}/downloads.parquet").filter(
        "file_path LIKE '%.pbf'"
    )
    whole = RegionSources.load(files).tables
    decode = pbf._entities

    def all_but_nodes(kind, *arguments):
        return None if kind == "node" else decode(kind, *arguments)

    with mock.patch.multiple(
        pbf, _dense_nodes=None, _members=None, _entities=all_but_nodes
    ):
        names = RegionSources.load(files, with_geometry=False).tables
    assert (
        whole["map_nodes"].count()
        and names["map_nodes"].isEmpty()
        and names["map_members"].isEmpty()
    )
    assert rows(whole["map_ways"]) == rows(names["map_ways"]) != []


def test_fields_may_come_in_any_order_repeated_or_unknown():
    fixed_width = b"\x79" + b"\xff" * 8 + b"\x7d" + b"\xff" * 4
    odd = (
        encode_message(
            (8, deltas([5])),
            (1, 1),
            (3, 2),
            (8, encode_packed_varints([2])),
            (2, 1),
            (1, 7),
        )
        + fixed_width
    )
    group = encode_message(
        (3, odd),
        (
            3,
            encode_message(
                (1, 8), (4, encode_message((1, 3))), (4, encode_message((2, 60)))
            ),
        ),
    )

    def decoded(content):
        file = pa.BufferReader(extract(encode_data_block(["k", "v"], content)))
        return pa.table(
            next(
                pbf.entity_columns(
                    pbf.read_range(file, *next(pbf.iter_data_block_ranges(file)))
                )
            )
        )

    expected = [
        (7, [("k", "v")], None, None, [("node", 5, ""), ("node", 6, "")]),
        (8, [], 3, 60 * 10**6, []),
    ]
    assert_rows_equal(
        decoded(group), expected, "id", "tags", "version", "tstamp", "members"
    )
    for broken in (odd[:-1], encode_message((2, 1), (3, 2)), b"\x08" + b"\xff" * 11):
        with pytest.raises(pbf.MALFORMED):
            decoded(encode_message((3, broken)) + group)


def parse_items_in_chunks(cut, content: bytes, chunk_bytes: int) -> list[tuple]:
    cursor = JsonCursor(pa.BufferReader(content), chunk_bytes)
    items = [(*position, text and json.loads(text)) for *position, text in cut(cursor)]
    cursor.finish()
    return items


SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(-1e30, 1e30)
    | st.text('a"\\]},я😀\n', max_size=30)
)
VALUES = st.recursive(
    SCALARS,
    lambda inner: st.lists(inner) | st.dictionaries(st.text("aя"), inner),
    max_leaves=8,
)


@DETERMINISTIC_SETTINGS
@given(
    values=st.lists(VALUES, max_size=5),
    chunk_bytes=st.integers(1, 40),
    plain=st.booleans(),
    cut=st.integers(0, 99),
)
def test_a_list_is_cut_as_the_json_module_reads_it(values, chunk_bytes, plain, cut):
    intact = json.dumps(
        values, ensure_ascii=plain, indent=1 if plain else None
    ).encode()
    for content in (intact, intact[:cut] + intact[cut + 1 :], intact + b" 1"):
        try:
            parsed = json.loads(content.decode())
            expected = [
                (at, 0, item if isinstance(item, dict) else None)
                for at, item in enumerate(parsed)
            ]
        except ValueError:
            with pytest.raises(json_cursor.MALFORMED):
                parse_items_in_chunks(places.listed_records, content, chunk_bytes)
        else:
            assert (
                parse_items_in_chunks(places.listed_records, content, chunk_bytes)
                == expected
            )


@pytest.mark.parametrize("chunk_bytes", [5, 10_000])
def test_a_nested_collection_is_known_even_if_its_type_comes_last(chunk_bytes):
    feature = {"geometry": {"coordinates": list(range(20))}, "type": "Feature"}
    posing = {"features": [feature], "type": "Feature"}
    nested = {"features": [feature, 7], "type": "FeatureCollection"}
    layer = {"bbox": [[0] * 30], "features": [nested, posing, [feature]]}
    expected = [(0, 0, feature), (0, 1, None), (1, 0, posing), (2, 0, None)]
    assert (
        parse_items_in_chunks(
            places.layer_features, json.dumps(layer).encode(), chunk_bytes
        )
        == expected
    )


def test_memory_does_not_grow_with_a_json_file(spark, tmp_path):
    def feature(number):
        return {
            "properties": {"title": f"p{number % 3}", "note": "x" * 900},
            "geometry": {"coordinates": [number, 1]},
        }

    nested = {
        "features": list(map(feature, range(20_000))),
        "type": "FeatureCollection",
    }
    (tmp_path / "large.geojson").write_text(json.dumps({"features": [nested]}))
    tracemalloc.start()
    with pa.OSFile(f"{tmp_path}/large.geojson") as file:
        assert sum(1 for _ in places.layer_features(JsonCursor(file))) == 20_000
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert peak < file.size() / 10
    found = downloads.layer_places(spark, "unused", files_dir=str(tmp_path))
    assert_rows_equal(
        found, [("p0", 19_998.0), ("p1", 19_999.0), ("p2", 19_997.0)], "title", "lon"
    )
