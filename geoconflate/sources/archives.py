"""Reader for zip archives of CSV files with the eleven address columns.

The first pass reads only each archive's central directory. Members are then distributed across the cluster,
decompressed and split into record-aligned blocks. The blocks are repartitioned for Spark to parse, validate and cast.
"""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from geoconflate import schemas
from geoconflate.operators.joins import spread
from geoconflate.sources.csv_records import (
    QUOTED_TEXT_PATTERN,
    RECORD_PATTERN,
    iter_record_blocks,
)
from geoconflate.sources.downloads import (
    ByteRangeReader,
    LoadResult,
    to_file_sources,
    iter_rows,
    open_source,
    quarantine_unreadable_files,
    filter_by_suffix,
)

ARCHIVE_SUFFIX = ".zip"
ARCHIVE_ROW_SCHEMA = f"file_path string, {schemas.ADDRESSES_SCHEMA}"

# A member is passed as inline bytes, or as a byte range if its archive has a location.
# `entry` holds its metadata from the central directory.
_ZIP_INFO_FIELDS = ("flag_bits", "compress_type", "compress_size", "file_size", "CRC")
_MEMBER_SCHEMA = (
    "file_path string, member_no int, name string, blob binary, location string, start bigint, end bigint, "
    f"entry struct<{', '.join(f'{field} bigint' for field in _ZIP_INFO_FIELDS)}>, error string"
)
_BLOCK_SCHEMA = "file_path string, text string, whole boolean, error string"

# Fields unpacked from the local file header: signature, flags, file name length and extra field length.
_LOCAL_HEADER = "<4s2xH18xHH"
_LOCAL_SIGNATURE = b"PK\x03\x04"
_ENCRYPTED_OR_PATCHED, _UTF8_NAME = 0x61, 0x800

_CORRUPT_DATA_ERRORS = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, struct.error)
_UNREADABLE_ARCHIVE_ERRORS = (
    *_CORRUPT_DATA_ERRORS,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
    OverflowError,
)

_FIELD_PATTERN = rf'{QUOTED_TEXT_PATTERN}"|(?!")[^,]*+'
_DECIMAL_FIELD_PATTERN = r'^("?)[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\1\z'


def read_address_archives(
    downloads: DataFrame, member_suffix: str = ".csv"
) -> LoadResult:
    """Load the zip archives in `downloads` as rows of file_path and the address columns.

    A valid record has exactly eleven fields, with lon and lat each empty or a decimal number. Invalid records
    are reported as problems, in chunks if they are very long. An archive with any member that cannot be fully
    read is reported as a single problem and produces no rows.
    """
    readable = quarantine_unreadable_files(
        _parse_records(
            _split_blocks(spread(read_archive_blocks(downloads, member_suffix)))
        )
    )
    bad_records = readable.rows.where("bad_record IS NOT NULL").selectExpr(
        "file_path", "'bad_record' AS problem", "bad_record AS detail"
    )
    return LoadResult(
        rows=readable.rows.where("bad_record IS NULL").drop("bad_record"),
        problems=readable.problems.unionByName(bad_records),
    )


def read_archive_blocks(downloads: DataFrame, member_suffix: str = ".csv") -> DataFrame:
    """Read CSV members with `iter_record_blocks` as (file_path, text, whole), plus an `error` row per failure."""
    member_schema, block_schema = (
        to_arrow_schema(StructType.fromDDL(ddl))
        for ddl in (_MEMBER_SCHEMA, _BLOCK_SCHEMA)
    )

    def list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in iter_rows(batches):
            yield from _to_record_batches(
                archive["file_path"], _members(archive["source"]), member_schema
            )

    def decompress_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for member in iter_rows(batches):
            blocks = (
                [member]
                if member["error"]
                else _iter_member_blocks(member, member_suffix)
            )
            yield from _to_record_batches(member["file_path"], blocks, block_schema)

    members = to_file_sources(filter_by_suffix(downloads, ARCHIVE_SUFFIX)).mapInArrow(
        list_members, _MEMBER_SCHEMA
    )
    return spread(members, "file_path", "member_no").mapInArrow(
        decompress_members, _BLOCK_SCHEMA
    )


def _split_blocks(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per record, without line endings. Blocks not marked `whole` pass through unsplit."""
    lines = blocks.selectExpr(
        "*",
        rf"explode(if(whole, regexp_extract_all(text, r'\G({RECORD_PATTERN})\n'), array(text))) AS line",
    )
    record_expr = r"if(whole AND endswith(line, '\r'), left(line, length(line) - 1), line) AS record"
    return lines.selectExpr("file_path", record_expr, "whole", "error")


def _parse_records(records: DataFrame) -> DataFrame:
    """Parse records into typed columns. `bad_record` holds the raw text of records that do not match the schema."""
    tokenized = records.withColumn(
        "fields",
        expr(rf"regexp_extract_all(concat(record, ','), r'\G({_FIELD_PATTERN}),')"),
    )
    is_valid_expr = f"""
        whole AND size(fields) = {len(schemas.ADDRESS_COLUMNS)} AND array_join(fields, ',') = record
        AND forall(slice(fields, 1, 2), degrees -> degrees = '' OR degrees RLIKE r'{_DECIMAL_FIELD_PATTERN}')
    """
    unquote_expr = """
        transform(fields, field -> if(
            startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), nullif(field, '')))
    """
    validated = tokenized.selectExpr(
        "*",
        f"if({is_valid_expr}, NULL, record) AS bad_record",
        f"{unquote_expr} AS texts",
    )
    typed_columns = [
        f"try_cast(get(texts, {position}) AS {column.dataType.simpleString()}) AS {column.name}"
        for position, column in enumerate(StructType.fromDDL(schemas.ADDRESSES_SCHEMA))
    ]
    return validated.selectExpr("file_path", *typed_columns, "bad_record", "error")


def _to_record_batches(
    path: str, rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per row, since rows can be large. If reading the archive fails, yield a final error row."""
    try:
        for row in rows:
            yield pa.RecordBatch.from_pylist([{**row, "file_path": path}], schema)
    except _UNREADABLE_ARCHIVE_ERRORS as error:
        yield pa.RecordBatch.from_pylist(
            [{"file_path": path, "error": f"{type(error).__name__}: {error}"}], schema
        )


def _members(source: bytes | str) -> Iterator[dict]:
    """Yield each central directory entry with its bytes or byte range, which extends to the next member."""
    with open_source(source) as file, zipfile.ZipFile(ByteRangeReader(file)) as archive:
        entries = sorted(archive.infolist(), key=lambda entry: entry.header_offset)
        offsets = [*(entry.header_offset for entry in entries), archive.start_dir]
    for member_no, (entry, start, end) in enumerate(zip(entries, offsets, offsets[1:])):
        if start < 0:
            raise zipfile.BadZipFile("the archive lacks its beginning")
        byte_range = {"location": source, "start": start, "end": end}
        source_fields = (
            byte_range if isinstance(source, str) else {"blob": source[start:end]}
        )
        metadata = {field: getattr(entry, field) for field in _ZIP_INFO_FIELDS}
        yield {
            "member_no": member_no,
            "name": entry.orig_filename,
            "entry": metadata,
            **source_fields,
        }


def _iter_member_blocks(member: dict, member_suffix: str) -> Iterator[dict]:
    """Yield the record blocks of a CSV member. Other members are read only to verify their checksum."""
    with open_source(member["location"] or member["blob"]) as file:

        def open_text() -> io.TextIOWrapper:
            return io.TextIOWrapper(
                _open_member(file, member), "utf-8-sig", newline="\n"
            )

        if member["name"].endswith(member_suffix):
            for text, is_complete in iter_record_blocks(
                open_text, len(schemas.ADDRESS_COLUMNS)
            ):
                yield {"text": text, "whole": is_complete}
        else:
            reader = _open_member(file, member)
            while reader.read(io.DEFAULT_BUFFER_SIZE):
                pass


def _open_member(file: pa.NativeFile, member: dict) -> zipfile.ZipExtFile:
    """Open a reader that decompresses the member and verifies it against the central directory's CRC."""
    start, end = (
        (member["start"], member["end"]) if member["location"] else (0, file.size())
    )
    reader = ByteRangeReader(file, start, end).buffered()
    entry = zipfile.ZipInfo(member["name"])
    for field, value in member["entry"].items():
        setattr(entry, field, value)
    signature, flags, name_size, extra_size = struct.unpack(
        _LOCAL_HEADER, reader.read(struct.calcsize(_LOCAL_HEADER))
    )
    name = reader.read(name_size + extra_size)[:name_size].decode(
        "utf-8" if flags & _UTF8_NAME else "cp437"
    )
    if (
        signature != _LOCAL_SIGNATURE
        or name != member["name"]
        or entry.flag_bits & _ENCRYPTED_OR_PATCHED
    ):
        raise zipfile.BadZipFile(
            f"member {member['name']!r} is encrypted, or not where the directory says"
        )
    if reader.tell() + entry.compress_size > end - start:
        raise zipfile.BadZipFile(
            f"member {member['name']!r} overlaps the next, as in a zip bomb"
        )
    return zipfile.ZipExtFile(reader, "r", entry)
