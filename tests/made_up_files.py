"""Builders for the synthetic zip archives and OSM PBF extracts used in tests."""

import io
import zipfile
import zlib
from collections.abc import Iterable
from itertools import pairwise

HEADER = "LON,LAT,NUMBER,STREET,UNIT,CITY,DISTRICT,REGION,POSTCODE,ID,HASH\n"


def build_archive(
    members: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as zip_file:
        for name, content in members.items():
            zip_file.writestr(name, content)
    return buffer.getvalue()


def build_address_archive(*records: tuple) -> bytes:
    """Build a zipped CSV from (lon, lat, number, street, city, id, hash) records, writing None as an empty field."""
    csv_rows = [
        (*record[:4], None, record[4], None, None, None, *record[5:])
        for record in records
    ]
    body = "".join(
        ",".join("" if value is None else str(value) for value in row) + "\n"
        for row in csv_rows
    )
    return build_archive({"points.csv": HEADER + body})


def varint(value: int) -> bytes:
    value &= 2**64 - 1
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + varint(value >> 7)
    )


def encode_zigzag(value: int) -> int:
    return 2 * value if value >= 0 else -2 * value - 1


def encode_packed_varints(values: Iterable[int]) -> bytes:
    return b"".join(map(varint, values))


def deltas(values: Iterable[int]) -> bytes:
    return encode_packed_varints(
        encode_zigzag(value - previous) for previous, value in pairwise([0, *values])
    )


def encode_message(*fields: tuple[int, int | bytes]) -> bytes:
    return b"".join(
        (
            varint(field_number << 3) + varint(value)
            if isinstance(value, int)
            else varint(field_number << 3 | 2) + varint(len(value)) + value
        )
        for field_number, value in fields
    )


def encode_file_block(block_type: str, content: bytes, raw: bool = False) -> bytes:
    blob = (
        encode_message((1, content))
        if raw
        else encode_message((2, len(content)), (3, zlib.compress(content)))
    )
    header = encode_message((1, block_type.encode()), (3, len(blob)))
    return len(header).to_bytes(4, "big") + header + blob


def encode_data_block(
    strings: list[str], *groups: bytes, settings: tuple = (), raw: bool = False
) -> bytes:
    string_table = encode_message(*((1, text.encode()) for text in ["", *strings]))
    return encode_file_block(
        "OSMData",
        encode_message((1, string_table), *((2, group) for group in groups), *settings),
        raw,
    )


def extract(
    *blocks: bytes, features: tuple[str, ...] = ("OsmSchema-V0.6", "DenseNodes")
) -> bytes:
    return encode_file_block(
        "OSMHeader", encode_message(*((4, name.encode()) for name in features))
    ) + b"".join(blocks)


def build_way_extract(
    way_id: int, version: int | None, name: str, node_ids: list[int]
) -> bytes:
    info_fields = [] if version is None else [(4, encode_message((1, version)))]
    way = encode_message(
        (1, way_id),
        (2, encode_packed_varints([1])),
        (3, encode_packed_varints([2])),
        *info_fields,
        (8, deltas(node_ids))
    )
    return extract(encode_data_block(["name", name], encode_message((3, way))))
