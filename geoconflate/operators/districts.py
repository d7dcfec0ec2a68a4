"""District polygon validation, address-to-district assignment, and detection of overlaps and coverage gaps."""

import warnings

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, flatten

from geoconflate.conventions import DEFAULT_CONVENTIONS
from geoconflate.functions.geometry import ON_EARTH
from geoconflate.operators.joins import repartition_if_small
from geoconflate.operators.polygons import (
    RING_STATUS_SQL,
    PolygonIndex,
    explode_polygon_edges,
)
from geoconflate.operators.segments import find_nearest_segment
from geoconflate.storage.scratch import materialize

DISTRICT_LEVEL = DEFAULT_CONVENTIONS.district_level
POSITION_ERROR_M = 50.0

_STATUS_EXPR = f"if(name IS NULL, 'unnamed', {RING_STATUS_SQL})"


def validate_districts(
    boundaries: DataFrame, admin_level: str = DISTRICT_LEVEL
) -> DataFrame:
    """Return the name and status of each polygon at `admin_level`, plus size and bounding box for valid ones."""
    with_status = _filter_by_admin_level(boundaries, admin_level).selectExpr(
        "name", f"{_STATUS_EXPR} AS status", "rings"
    )
    with_valid_rings = with_status.withColumn(
        "rings", expr("if(status = 'ok', rings, NULL)")
    )
    return with_valid_rings.withColumn("points", flatten("rings")).selectExpr(
        "name",
        "status",
        "array_size(rings) AS ring_count",
        "array_size(points) AS point_count",
        "array_min(points.lon) AS min_lon",
        "array_min(points.lat) AS min_lat",
        "array_max(points.lon) AS max_lon",
        "array_max(points.lat) AS max_lat",
    )


def select_districts(
    boundaries: DataFrame, admin_level: str = DISTRICT_LEVEL
) -> DataFrame:
    """Return the named polygons at `admin_level` that have valid rings, as (district, rings)."""
    return (
        _filter_by_admin_level(boundaries, admin_level)
        .filter(f"{_STATUS_EXPR} = 'ok'")
        .selectExpr("name AS district", "rings")
    )


def _filter_by_admin_level(boundaries: DataFrame, admin_level: str) -> DataFrame:
    return boundaries.filter(col("admin_level") == admin_level)


def build_district_index(
    boundaries: DataFrame, admin_level: str = DISTRICT_LEVEL
) -> PolygonIndex:
    """Build a spatial index of valid districts for labeling points with `district`. Warn if it is empty."""
    index = PolygonIndex(select_districts(boundaries, admin_level))
    if not index.polygon_count:
        warnings.warn(
            f"No usable boundary has admin_level {admin_level!r}, so no address can be placed.",
            stacklevel=2,
        )
    return index


def filter_complete_addresses(addresses: DataFrame) -> DataFrame:
    """Return (hash, street, number, lon, lat) where street and number are non-null. Empty strings are kept."""
    return addresses.select("hash", "street", "number", "lon", "lat").dropna(
        subset=["street", "number"]
    )


def assign_districts(addresses: DataFrame, district_index: PolygonIndex) -> DataFrame:
    """Return one row per complete address and covering district. A point on a border matches both districts."""
    complete_addresses = filter_complete_addresses(addresses)
    return district_index.cover(
        complete_addresses
        if complete_addresses.isStreaming
        else repartition_if_small(complete_addresses)
    )


def count_district_overlaps(assigned_addresses: DataFrame) -> DataFrame:
    """Count the addresses and streets shared by each pair of overlapping districts."""
    districts_by_address = assigned_addresses.groupBy(
        "street", "number", "lon", "lat"
    ).agg(expr("sort_array(collect_set(district)) AS districts"))
    overlap_counts = (
        districts_by_address.filter("size(districts) > 1")
        .groupBy("street", "districts")
        .count()
    )
    pairs = overlap_counts.selectExpr(
        "*", "posexplode(districts) AS (at, district_a)"
    ).selectExpr(
        "*", "explode(slice(districts, at + 2, size(districts))) AS district_b"
    )
    return pairs.groupBy("district_a", "district_b").agg(
        expr("sum(count) AS address_count"),
        expr("count(DISTINCT street) AS street_count"),
    )


def find_nearest_district(
    addresses: DataFrame, districts: DataFrame, radius_m: float = POSITION_ERROR_M
) -> DataFrame:
    """Return complete addresses outside all districts, with the nearest district within `radius_m` and distance_m.

    Addresses with no district in range are dropped.
    """
    uncovered = materialize(
        PolygonIndex(districts).uncovered(
            filter_complete_addresses(addresses).filter(ON_EARTH)
        )
    )
    nearest = find_nearest_segment(
        uncovered, explode_polygon_edges(districts), radius_m
    )
    return uncovered.join(nearest, ["lon", "lat"]).select(
        *uncovered.columns, "district", "distance_m"
    )
