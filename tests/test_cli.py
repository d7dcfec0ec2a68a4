from geoconflate import cli
from tests import town
from tests.made_up_files import (
    encode_data_block,
    build_address_archive,
    deltas,
    extract,
    encode_message,
    encode_packed_varints,
)
from tests.support import assert_rows_equal, write_tables


def test_cli_options_are_derived_from_job_parameters():
    parse_args = cli.build_parser().parse_args
    assert parse_args(["suggestion_lists", "in", "--length", "-1"]).length == -1
    args = parse_args(
        ["rebuild_address_database", "in", "--out-dir", "out", "--resume"]
    )
    assert (args.data_dir, args.out_dir, args.resume) == ("in", "out", True)


def test_runs_job_from_command_line(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", **town.TABLES)
    cli.main(
        [
            "register_to_renames",
            input_dir,
            "--out-dir",
            f"{tmp_path}/out",
            "--save-as",
            f"{tmp_path}/result",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 7
    assert list(tmp_path.glob("out/versions/1/renames_csv/*.csv"))


def test_imports_raw_files_and_builds_gazetteer(spark, tmp_path):
    strings = [
        "type",
        "boundary",
        "administrative",
        "admin_level",
        "7",
        "name",
        town.WEST,
    ]
    vertices = [(0, 0), (4 * 10**7, 0), (0, 4 * 10**7)]
    nodes = encode_message(
        (1, deltas([1, 2, 3])), *zip((8, 9), map(deltas, zip(*vertices)))
    )
    way = encode_message((1, 1), (8, deltas([1, 2, 3, 1])))
    tags = (2, encode_packed_varints([1, 2, 4, 6])), (
        3,
        encode_packed_varints([2, 3, 5, 7]),
    )
    relation = encode_message(
        (1, 1),
        *tags,
        (8, encode_packed_varints([0])),
        (9, deltas([1])),
        (10, encode_packed_varints([1])),
    )
    groups = (
        encode_message((2, nodes)),
        encode_message((3, way)),
        encode_message((4, relation)),
    )
    files = {
        "map.osm.pbf": extract(encode_data_block(strings, *groups)),
        "points.zip": build_address_archive(
            *((1, 2, number, "Oak вулиця", "Town", number, number) for number in "12")
        ),
        "register.json": town.register(West=[("Oak", "Freedom")]).encode(),
        "rules.csv": "header,,,,,,,,\nblock,Oak вулиця,2,,,,,,\n".encode(),
    }
    raw_dir = tmp_path / "raw"
    tables_dir = f"{tmp_path}/tables"
    result_path = f"{tmp_path}/result"
    raw_dir.mkdir()
    for name, content in files.items():
        (raw_dir / name).write_bytes(content)

    source_args = [
        f"--files-dir={raw_dir}",
        f"--register-files={raw_dir}/*.json",
        f"--rules-csv={raw_dir}/rules.csv",
    ]
    cli.main(["import_sources", tables_dir, f"--out-dir={tables_dir}", *source_args])
    cli.main(["build_gazetteer", tables_dir, f"--save-as={result_path}"])
    assert_rows_equal(
        spark.read.parquet(result_path),
        [("Freedom вулиця", "1", 2.0, 1.0)],
        "street_key",
        "number",
        "lat",
        "lon",
    )
