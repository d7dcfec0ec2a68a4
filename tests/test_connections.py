"""Tests for how tasks connect to the file systems that store downloads. Buckets and files are synthetic."""

from unittest import mock
from urllib.parse import unquote, urlsplit

import pytest
from pyarrow import fs

from geoconflate.sources import downloads


def read_source_text(location: str) -> str:
    with downloads.open_source(location) as file:
        return file.read().decode()


def write_text(path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def test_reuses_one_connection_per_bucket(tmp_path):
    def fake_from_uri(uri):
        bucket, key = urlsplit(uri)[1:3]
        return fs.SubTreeFileSystem(
            f"{tmp_path}/{bucket}", fs.LocalFileSystem()
        ), unquote(bucket + key).rstrip("/")

    objects = [
        (bucket, f"maps/{town}/a.osm.pbf")
        for town in range(50)
        for bucket in ("east", "west")
    ]
    for bucket, key in objects:
        write_text(tmp_path / bucket / bucket / key, f"{bucket} {key}")
    with mock.patch.dict(downloads._file_system_cache, clear=True), mock.patch.object(
        downloads, "FileSystem"
    ) as mock_file_system:
        mock_file_system.from_uri.side_effect = fake_from_uri
        assert [
            read_source_text(f"s3a://{bucket}/{key}") for bucket, key in objects
        ] == list(map(" ".join, objects))
        assert len(downloads._file_system_cache) == 2
    assert mock_file_system.from_uri.call_args_list == [
        mock.call("s3://east/"),
        mock.call("s3://west/"),
    ]


@pytest.mark.parametrize("scheme", ["file:", "file://"])
def test_special_characters_in_location_are_treated_literally(tmp_path, scheme):
    for name in ("a b", "a%20b", "a+b", "a?b#c", "a:b@c", "місто"):
        write_text(tmp_path / name / name, name)
        assert read_source_text(f"{scheme}{tmp_path}/{name}/{name}") == name


def test_location_with_unknown_or_missing_scheme_is_unsupported():
    assert not downloads.is_supported_location("unknown://host/maps/a.osm.pbf")
    assert not downloads.is_supported_location("maps/a.osm.pbf")
