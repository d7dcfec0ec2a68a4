"""Read map extracts in the OpenStreetMap PBF format.

A file is a series of independently compressed blocks. A first pass reads only the block headers. The blocks
are then repartitioned across the cluster to be read and decoded, so a single large extract uses every core.
"""

from collections.abc import Callable, Collection, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from geoconflate.operators.joins import spread
from geoconflate.sources import pbf
from geoconflate.sources.downloads import (
    LoadResult,
    to_file_sources,
    iter_rows,
    open_source,
    quarantine_unreadable_files,
    filter_by_suffix,
)

EXTRACT_SUFFIX = ".osm.pbf"

# A block is shuffled as a reference to its file's location if there is one, and as raw bytes otherwise.
_BLOCK_SCHEMA = "file_path string, block_no bigint, blob binary, location string, offset bigint, size bigint, error string"
_ENTITY_SCHEMA = (
    "file_path string, kind string, id bigint, version int, tstamp timestamp, lon double, lat double, "
    "tags map<string,string>, members array<struct<member_type:string,member_id:bigint,member_role:string>>, "
    "position bigint, error string"
)


def read_map_extracts(
    downloads: DataFrame,
    kinds: Collection[str] = pbf.ENTITY_KINDS,
    with_members: bool = True,
) -> LoadResult:
    """Load the PBF extracts in `downloads`, one row per file and entity.

    The columns are file_path, kind (node, way or relation), id, version, tstamp, lon, lat, tags, members,
    and a position that increases in file order. A file with any unreadable part yields a problem and no rows.

    Only the given `kinds` are decoded, and member lists are empty unless `with_members` is set. Skipped data is
    validated only by the file's framing and block checksums.
    """
    decode_columns = partial(
        pbf.entity_columns, kinds=tuple(kinds), with_members=with_members
    )
    block_schema, entity_schema = (
        to_arrow_schema(StructType.fromDDL(ddl))
        for ddl in (_BLOCK_SCHEMA, _ENTITY_SCHEMA)
    )

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for extract in iter_rows(batches):
            for block in _blocks(extract["file_path"], extract["source"]):
                yield pa.RecordBatch.from_pylist([block], block_schema)

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            yield from _decode_block(block, decode_columns, entity_schema)

    blocks_df = to_file_sources(filter_by_suffix(downloads, EXTRACT_SUFFIX)).mapInArrow(
        split_files, _BLOCK_SCHEMA
    )
    return quarantine_unreadable_files(
        spread(blocks_df, "file_path", "block_no").mapInArrow(
            decode_blocks, _ENTITY_SCHEMA
        )
    )


def to_map_tables(entities_df: DataFrame) -> dict[str, DataFrame]:
    """Split entities into the four map tables, keyed by table name, each with an extra file_path column."""

    def select_kind(kind: str, *coordinate_columns: str) -> DataFrame:
        return entities_df.where(f"kind = '{kind}'").select(
            "id", "version", "tstamp", "tags", *coordinate_columns, "file_path"
        )

    members_df = entities_df.selectExpr(
        "*", "id AS parent_id", "kind AS parent_type", "posexplode(members) AS (seq, m)"
    )
    return {
        "map_nodes": select_kind("node", "lon", "lat"),
        "map_ways": select_kind("way"),
        "map_relations": select_kind("relation"),
        "map_members": members_df.select(
            "parent_id",
            "parent_type",
            "seq",
            "m.member_id",
            "m.member_type",
            "m.member_role",
            "file_path",
        ),
    }


def _blocks(path: str, source: bytes | str) -> Iterator[dict]:
    with open_source(source) as file:
        try:
            for block_no, (offset, size) in enumerate(pbf.iter_data_block_ranges(file)):
                content = (
                    {"location": source}
                    if isinstance(source, str)
                    else {"blob": source[offset : offset + size]}
                )
                yield {
                    "file_path": path,
                    "block_no": block_no,
                    "offset": offset,
                    "size": size,
                    **content,
                }
        except pbf.MALFORMED as error:
            yield {"file_path": path, "error": f"{type(error).__name__}: {error}"}


def _decode_block(
    block: dict, decode_columns: Callable[[bytes], Iterator[dict]], schema: pa.Schema
) -> list[pa.RecordBatch]:
    path = block["file_path"]
    blob = block["blob"]
    error_message = block["error"]
    if block["location"]:
        with open_source(block["location"]) as file:
            blob = pbf.read_range(file, block["offset"], block["size"])
    if error_message is None:
        try:
            return list(
                _iter_entity_batches(
                    path, decode_columns(blob), block["block_no"] << 32, schema
                )
            )
        except pbf.MALFORMED as error:
            error_message = f"{type(error).__name__}: {error}"
    return [
        pa.RecordBatch.from_pylist(
            [{"file_path": path, "error": error_message}], schema
        )
    ]


def _iter_entity_batches(
    path: str, entity_groups: Iterator[dict], position: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    defaults = {"file_path": path, "tags": [], "members": []}
    for columns in entity_groups:
        num_rows = len(columns["id"])
        columns["position"] = np.arange(position, position + num_rows)
        position += num_rows
        missing_fields = (field for field in schema if field.name not in columns)
        default_columns = {
            field.name: pa.repeat(
                pa.scalar(defaults.get(field.name), field.type), num_rows
            )
            for field in missing_fields
        }
        yield pa.record_batch(columns | default_columns, schema=schema)
