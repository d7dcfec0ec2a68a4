"""Read searchable places from GeoJSON layers and from arrays of nested JSON records.

Each file is streamed and split into items by one task, so files may be of any size. The items are then
repartitioned across the cluster, where Spark extracts their titles and locations.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_min, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from geoconflate.functions.json_text import (
    variant_path_sql,
    label_value,
    number_value,
    parse_json,
)
from geoconflate.operators.joins import spread
from geoconflate.sources.downloads import (
    LoadResult,
    to_file_sources,
    iter_rows,
    open_source,
    quarantine_unreadable_files,
    filter_by_suffix,
)
from geoconflate.sources.json_cursor import MALFORMED, JsonCursor, JsonValue

LAYER_SUFFIX = ".geojson"
RECORDS_SUFFIX = ".json"

FEATURE_SCHEMA = "properties variant, geometry struct<type:string,coordinates:string>"

_ITEM_SCHEMA = "file_path string, item_no int, inner_no int, text string, error string"
_BATCH_SIZE_CHARS = 1024**2

# (item index, index within a nested collection, JSON text or None if the item is not an object)
_Item = tuple[int, int, str | None]

# Captures the first two numbers of a GeoJSON position at any nesting depth.
_POSITION_PATTERN = r"\[\s*(-?[0-9][0-9.eE+-]*)\s*,\s*(-?[0-9][0-9.eE+-]*)"


def read_layer_places(downloads: DataFrame, title_path: str = "title") -> LoadResult:
    """Load one place per .geojson file and title, with columns file_path, title, geometry_type, lat, lon.

    The title is read from the dotted `title_path` within a feature's properties. The location is the centre of the
    geometry's bounding box. Duplicate titles keep the last feature, and nested collections are flattened.
    Unreadable files and features without a title or coordinates are reported as problems.
    """
    features_df = _read_json_items(downloads, LAYER_SUFFIX, layer_features)
    candidates_df = features_df.withColumn(
        "feature", parse_json("text", FEATURE_SCHEMA)
    ).select(
        "file_path",
        "error",
        expr("array(item_no, inner_no) AS position"),
        label_value(variant_path_sql("feature.properties", title_path)).alias("title"),
        expr("feature.geometry.type AS geometry_type"),
        _axis_midpoint("feature.geometry.coordinates", 1).alias("lon"),
        _axis_midpoint("feature.geometry.coordinates", 2).alias("lat"),
    )
    validated = _validate_candidates(candidates_df)
    last_feature = expr("max(struct(position, geometry_type, lat, lon)) AS last")
    places_df = validated.rows.groupBy("file_path", "title").agg(last_feature)
    return LoadResult(
        places_df.select(
            "file_path", "title", "last.geometry_type", "last.lat", "last.lon"
        ),
        validated.problems,
    )


def read_record_places(
    downloads: DataFrame, title_path: str, pair_path: str, lat_path: str, lon_path: str
) -> LoadResult:
    """Load one place per .json file and title, with columns file_path, title, position, lat, lon.

    All paths are dotted. The location is the [lat, lon] pair at `pair_path`, falling back to `lat_path` and
    `lon_path`. Duplicate titles keep the 1-based position of the first record and the location of the last.
    """
    records_df = _read_json_items(downloads, RECORDS_SUFFIX, listed_records).withColumn(
        "record", expr("try_parse_json(text)")
    )
    pair_sql = f"try_cast({variant_path_sql('record', pair_path)} AS array<variant>)"
    candidates_df = records_df.select(
        "file_path",
        "error",
        expr("item_no + 1 AS position"),
        label_value(variant_path_sql("record", title_path)).alias("title"),
        expr(f"size({pair_sql}) AS pair_size"),
        number_value(f"get({pair_sql}, 0)").alias("pair_lat"),
        number_value(f"get({pair_sql}, 1)").alias("pair_lon"),
        number_value(variant_path_sql("record", lat_path)).alias("lat"),
        number_value(variant_path_sql("record", lon_path)).alias("lon"),
    )
    has_pair = "pair_size = 2 AND pair_lat IS NOT NULL AND pair_lon IS NOT NULL"
    coordinate_columns = {
        axis: expr(f"if({has_pair}, pair_{axis}, {axis})") for axis in ("lat", "lon")
    }
    validated = _validate_candidates(
        candidates_df.withColumns(coordinate_columns).drop(
            "pair_size", "pair_lat", "pair_lon"
        )
    )
    places_df = validated.rows.groupBy("file_path", "title").agg(
        expr("min(position) AS position"),
        expr("max_by(lat, position) AS lat"),
        expr("max_by(lon, position) AS lon"),
    )
    return LoadResult(places_df, validated.problems)


def _axis_midpoint(coordinates: str, axis: int) -> Column:
    """Return the midpoint of the min and max value along `axis` (1 = lon, 2 = lat) in a JSON coordinates string."""
    values = expr(
        f"try_cast(regexp_extract_all({coordinates}, r'{_POSITION_PATTERN}', {axis}) AS array<double>)"
    )
    return (array_min(values) + array_max(values)) / 2


def listed_records(cursor: JsonCursor) -> Iterator[_Item]:
    """Yield the items of a top-level JSON array."""
    for item_no in cursor.items():
        yield item_no, 0, _get_object_text(cursor.value())


def layer_features(cursor: JsonCursor) -> Iterator[_Item]:
    """Yield the features of a top-level FeatureCollection, flattening one level of nested collections."""
    for item_no in _iter_feature_indexes(cursor, required=True):
        start = cursor.tell()
        item = cursor.value(if_small=True)
        if item is None:
            is_collection = _scan_for_type(cursor) == "FeatureCollection"
            cursor.seek(start)
        else:
            is_collection = (
                isinstance(item.outline, dict)
                and item.outline.get("type") == "FeatureCollection"
            )
        if is_collection:
            cursor.seek(start)
            yield from (
                (item_no, inner_no, _get_object_text(cursor.value()))
                for inner_no in _iter_feature_indexes(cursor)
            )
        else:
            yield item_no, 0, _get_object_text(item or cursor.value())


def _iter_feature_indexes(cursor: JsonCursor, required: bool = False) -> Iterator[int]:
    """Consume an object, yielding each index of its `features` array with the cursor at that item."""
    has_features = False
    for key in cursor.members():
        if key == "features" and not has_features and cursor.peek() == "[":
            has_features = True
            yield from cursor.items()
        else:
            cursor.skip()
    if required and not has_features:
        raise ValueError("the layer has no list of features")


def _scan_for_type(cursor: JsonCursor) -> str | None:
    """Return the `type` of an item too large to parse at once. The key may come after the item's features."""
    for key in cursor.members() if cursor.peek() == "{" else ():
        if key == "type":
            return cursor.value().outline
        cursor.skip()
    return None


def _get_object_text(item: JsonValue) -> str | None:
    return item.text if isinstance(item.outline, dict) else None


def _read_json_items(
    downloads: DataFrame,
    suffix: str,
    parse_items: Callable[[JsonCursor], Iterator[_Item]],
) -> DataFrame:
    """Split the files into `_ITEM_SCHEMA` rows and repartition them. A malformed file ends with an `error` row."""
    schema = to_arrow_schema(StructType.fromDDL(_ITEM_SCHEMA))

    def parse_file(download: dict) -> Iterator[tuple]:
        with open_source(download["source"]) as file:
            try:
                cursor = JsonCursor(file)
                yield from (
                    (download["file_path"], *item, None) for item in parse_items(cursor)
                )
                cursor.finish()
            except MALFORMED as error:
                yield download[
                    "file_path"
                ], None, None, None, f"{type(error).__name__}: {error}"

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _batch_by_size(
            row for download in iter_rows(batches) for row in parse_file(download)
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))

    items_df = to_file_sources(filter_by_suffix(downloads, suffix)).mapInArrow(
        split_files, _ITEM_SCHEMA
    )
    return spread(items_df, "file_path", "item_no", "inner_no")


def _batch_by_size(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += sum(len(value) for value in row if isinstance(value, str))
        if size > _BATCH_SIZE_CHARS:
            yield batch
            batch, size = [], 0
    yield batch


def _validate_candidates(candidates_df: DataFrame) -> LoadResult:
    """Split candidates into valid rows and problems. An invalid item's `detail` is its position in the file."""
    problem_sql = """
        CASE WHEN coalesce(title, '') = '' THEN 'no_title'
             WHEN lat IS NULL OR lon IS NULL THEN 'no_location' END AS problem
    """
    loaded = quarantine_unreadable_files(candidates_df.selectExpr("*", problem_sql))
    invalid_df = loaded.rows.where("problem IS NOT NULL").selectExpr(
        "file_path", "problem", "string(position) AS detail"
    )
    return LoadResult(
        loaded.rows.where("problem IS NULL"), loaded.problems.unionByName(invalid_df)
    )
