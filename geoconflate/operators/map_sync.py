"""Propose edits that sync the map with the conflated addresses."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from geoconflate.functions.geometry import ON_EARTH
from geoconflate.operators import map_features
from geoconflate.operators.districts import POSITION_ERROR_M
from geoconflate.operators.key_filter import anti_join
from geoconflate.operators.map_checks import (
    MAX_ADDRESS_MATCH_DISTANCE_M,
    filter_mapped_addresses,
    find_stale_names,
    find_stale_roads,
)
from geoconflate.operators.map_features import MapTables
from geoconflate.operators.polygons import PolygonIndex
from geoconflate.operators.proximity import close_pairs, possibly_near
from geoconflate.session import run_in_parallel
from geoconflate.storage.scratch import materialize

_HOUSE_LOCATION_COLUMNS = ["number", "lon", "lat"]


def propose_map_edits(
    osm: MapTables,
    updated_addresses: DataFrame,
    matches: DataFrame,
    district_index: PolygonIndex,
) -> DataFrame:
    """Return proposed edits as (action, kind, id, map_name, street, number, lon, lat, needs_review).

    `map_name` is the current name on the map; street, number, lon and lat are the proposed values.

    - rename_road, rename_house: the entity still has a name that a register has replaced.
    - name_house: the house has no street, and a nearby address has the same number.
    - move_house: the distance from the house to its address exceeds the position error of address points.
    - add_house: the map has no house for this address. The new node has no id yet.

    Deletions are never proposed. `needs_review` flags edits for manual review: when the registers conflict,
    in which case the minimum name is proposed; when the replaced name is also some street's new name, so the
    map may already be correct; and for every move, because either source may be wrong.
    """
    spark = updated_addresses.sparkSession
    valid_addresses = updated_addresses.filter(
        f"street != '' AND number != '' AND {ON_EARTH}"
    )
    houses, addresses = run_in_parallel(
        spark,
        lambda: materialize(
            map_features.houses(osm).withColumnRenamed("street", "map_name")
        ),
        lambda: materialize(
            valid_addresses.select("street", "source_street", *_HOUSE_LOCATION_COLUMNS)
        ),
    )
    candidate_addresses = materialize(
        possibly_near(addresses, houses, POSITION_ERROR_M, scope=["number"]).distinct()
    )
    stale_roads, displaced_houses, inferred_streets, mapped = run_in_parallel(
        spark,
        lambda: find_stale_roads(osm, matches, district_index).selectExpr(
            "*", "'way' AS kind", "way_id AS id"
        ),
        lambda: materialize(_find_displaced_houses(houses, addresses)),
        lambda: _infer_missing_streets(houses, candidate_addresses),
        lambda: materialize(
            filter_mapped_addresses(
                candidate_addresses.select(*_HOUSE_LOCATION_COLUMNS), houses
            )
        ),
    )
    unmapped = anti_join(
        addresses, mapped.unionByName(displaced_houses.select(*_HOUSE_LOCATION_COLUMNS))
    )
    edits_by_action = {
        "rename_road": _propose_rename_edits(stale_roads, matches),
        "rename_house": _propose_rename_edits(
            find_stale_names(houses, matches, district_index), matches
        ),
        "name_house": inferred_streets,
        "move_house": displaced_houses.selectExpr("*", "true AS needs_review"),
        "add_house": _deduplicate_proposals(
            unmapped.selectExpr("'node' AS kind", "street", *_HOUSE_LOCATION_COLUMNS)
        ),
    }
    edit_dfs = [
        df.selectExpr("*", f"'{action}' AS action")
        for action, df in edits_by_action.items()
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), edit_dfs
    ).select(
        "action",
        "kind",
        "id",
        "map_name",
        "street",
        "number",
        "lon",
        "lat",
        "needs_review",
    )


def _deduplicate_proposals(proposals: DataFrame) -> DataFrame:
    grouped = proposals.groupBy(
        *(column for column in proposals.columns if column != "street")
    )
    deduplicated = grouped.agg(
        expr("min(street) AS least_name"),
        expr("min(street) != max(street) AS needs_review"),
    )
    return deduplicated.withColumnRenamed("least_name", "street")


def _propose_rename_edits(stale_features: DataFrame, matches: DataFrame) -> DataFrame:
    new_names = (
        matches.filter("oa_name != new_name")
        .selectExpr("new_name AS map_name", "true AS is_new")
        .distinct()
    )
    proposals = _deduplicate_proposals(
        stale_features.withColumnRenamed("new_name", "street")
    )
    flagged = proposals.join(materialize(new_names), "map_name", "left")
    return flagged.withColumn(
        "needs_review", expr("needs_review OR is_new IS NOT NULL")
    )


def _infer_missing_streets(houses: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return houses that have no street, with the street of the nearest address that has the same number."""
    address_points = _deduplicate_proposals(
        addresses.select("street", *_HOUSE_LOCATION_COLUMNS)
    )
    pairs = close_pairs(
        houses.filter("map_name IS NULL"),
        address_points,
        POSITION_ERROR_M,
        scope=["number"],
    )
    nearest = pairs.groupBy(*houses.columns).agg(
        expr("min(struct(distance_m, street, needs_review)) AS nearest")
    )
    return nearest.select(*houses.columns, "nearest.street", "nearest.needs_review")


def _find_displaced_houses(houses: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return houses farther than `POSITION_ERROR_M` from their nearest matching address, with that address.

    Addresses match on house number and either the old or the new street name.
    """
    name_variants = addresses.selectExpr(
        "*", "explode(array_distinct(array(street, source_street))) AS map_name"
    )
    name_variants = possibly_near(
        name_variants,
        houses,
        MAX_ADDRESS_MATCH_DISTANCE_M,
        scope=["map_name", "number"],
    )
    address_points = name_variants.groupBy("map_name", *_HOUSE_LOCATION_COLUMNS).agg(
        expr("struct(min(street) AS street, lon, lat) AS address")
    )
    pairs = close_pairs(
        houses,
        address_points,
        MAX_ADDRESS_MATCH_DISTANCE_M,
        scope=["map_name", "number"],
    )
    house_key = ["kind", "id", "map_name", "number"]
    nearest = pairs.groupBy(*house_key).agg(
        expr("min(struct(distance_m, address)) AS nearest")
    )
    return nearest.filter(f"nearest.distance_m > {POSITION_ERROR_M}d").select(
        *house_key, "nearest.address.*"
    )
