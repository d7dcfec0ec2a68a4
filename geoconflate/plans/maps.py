"""Jobs that extract features from the map and compare them with the addresses."""

from pyspark.sql import DataFrame, SparkSession

from geoconflate.conventions import DEFAULT_CONVENTIONS, Conventions
from geoconflate.operators import (
    boundaries,
    districts,
    map_checks,
    map_features,
    map_sync,
)
from geoconflate.operators.map_features import MapTables
from geoconflate.operators.polygons import PolygonIndex
from geoconflate.plans.conflation import Conflation
from geoconflate.sources.tables import Tables
from geoconflate.storage.output import new_version
from geoconflate.storage.scratch import materialize


def assemble_boundaries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assemble the map's administrative polygons and write `polygons`, `boundaries` and `skipped_boundaries`."""
    with new_version(spark, out_dir) as output:
        assembled = boundaries.assemble_boundaries(
            MapTables.of(Tables(spark, data_dir))
        )
        polygons, _ = output.save_all(
            {"polygons": assembled.polygons, "skipped_boundaries": assembled.skipped}
        )
        output.save("boundaries", polygons.select("name", "admin_level", "rings"))
        return polygons


def locate_in_map_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially join every complete address to the map-derived administrative areas at each admin level."""
    tables = Tables(spark, data_dir)
    polygons = materialize(
        boundaries.assemble_boundaries(MapTables.of(tables)).polygons
    )
    return districts.assign_districts(
        tables["addresses"],
        PolygonIndex(polygons.selectExpr("admin_level", "name AS area", "rings")),
    )


def map_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract houses from the map, each with a street, house number and representative point."""
    return map_features.houses(MapTables.of(Tables(spark, data_dir)))


def connect_road_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the map's connected road segments into streets and compute their lengths."""
    return map_features.merge_connected_roads(MapTables.of(Tables(spark, data_dir)))


def houses_missing_on_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per street, the searchable addresses whose house number is missing from the map."""
    return map_checks.count_missing_houses(
        Tables(spark, data_dir)["addresses"], map_houses(spark, data_dir)
    )


def address_position_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between address points and the matching houses on the map."""
    return map_checks.compute_position_errors(
        Tables(spark, data_dir)["addresses"], map_houses(spark, data_dir)
    )


def approx_position_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of the distance between addresses and mapped houses, per city."""
    return map_checks.summarize_position_errors(address_position_error(spark, data_dir))


def nearest_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the named road nearest to each address, to validate its street name against the map."""
    tables = Tables(spark, data_dir)
    return map_checks.find_nearest_roads(
        tables["addresses"], map_features.build_road_segments(MapTables.of(tables))
    )


def reverse_geocode_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse geocode each venue on the map to its nearest street address."""
    tables = Tables(spark, data_dir)
    return map_checks.reverse_geocode(
        map_features.extract_venues(tables["map_nodes"]), tables["addresses"]
    )


def stale_map_names(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """List roads on the map that still use a name superseded in the rename registers."""
    build = Conflation.over(spark, data_dir, conventions)
    stale_roads = map_checks.find_stale_roads(
        MapTables.of(build.inputs), build.matches, build.districts
    )
    return stale_roads.select("way_id", "new_name", "map_name")


def missed_renames(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Find streets that are renamed on the map but keep their old name in the build.

    If `in_register` is true, the curator should add an alias; otherwise a register entry is needed.
    """
    build = Conflation.over(spark, data_dir, conventions)
    matches = build.matches
    return map_checks.missed_renames(
        MapTables.of(build.inputs),
        build.labels,
        matches,
        build.renames,
        build.districts,
    )


def sync_map_with_addresses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Propose edits that reconcile the map's roads and houses with the addresses, and write them to `map_edits`."""
    with new_version(spark, out_dir) as output:
        build = Conflation.over(spark, data_dir, conventions)
        edits = map_sync.propose_map_edits(
            MapTables.of(build.inputs), build.updated, build.matches, build.districts
        )
        return output.save("map_edits", edits)
