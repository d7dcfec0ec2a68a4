"""Data quality checks that compare addresses with the map to find mismatches and missing records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from geoconflate.functions.geometry import ON_EARTH
from geoconflate.operators.districts import POSITION_ERROR_M
from geoconflate.operators.map_features import MapTables, extract_roads
from geoconflate.operators.matching import join_matches
from geoconflate.operators.polygons import PolygonIndex
from geoconflate.operators.proximity import close_pairs, possibly_near
from geoconflate.operators.segments import find_nearest_segment
from geoconflate.storage.scratch import materialize

MAX_ADDRESS_MATCH_DISTANCE_M = 500.0
VENUE_SEARCH_RADIUS_M = 200.0


def _filter_valid_addresses(addresses: DataFrame) -> DataFrame:
    return addresses.dropna(subset=["street", "number"]).filter(ON_EARTH)


def compute_position_errors(
    addresses: DataFrame,
    houses: DataFrame,
    tolerance_m: float = POSITION_ERROR_M,
    radius_m: float = MAX_ADDRESS_MATCH_DISTANCE_M,
) -> DataFrame:
    """For each mapped house, return the city and distance_m of the nearest address with the same street and number.

    Addresses beyond `radius_m` are treated as homonyms and ignored. `too_far` flags distances above `tolerance_m`.
    """
    address_points = (
        _filter_valid_addresses(addresses)
        .groupBy("street", "number", "lon", "lat")
        .agg(expr("min(city) AS city"))
    )
    pairs = close_pairs(houses, address_points, radius_m, scope=["street", "number"])
    nearest = pairs.groupBy("kind", "id", "street", "number").agg(
        expr("min(struct(distance_m, city IS NULL AS no_city, city)) AS nearest")
    )
    return nearest.selectExpr(
        "kind",
        "id",
        "street",
        "number",
        "nearest.city",
        "nearest.distance_m",
        f"nearest.distance_m > {tolerance_m}d AS too_far",
    )


def summarize_position_errors(errors: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Aggregate `compute_position_errors` output into counts and approximate p50, p90 and p99 distances per city.

    The relative rank error of the percentiles is at most 1/`accuracy`.
    """
    city_stats = errors.groupBy("city").agg(
        expr("count(*) AS house_count"),
        expr("count_if(too_far) AS too_far_count"),
        expr(
            f"percentile_approx(distance_m, array(0.5, 0.9, 0.99), {accuracy}) AS quantiles"
        ),
    )
    quantile_exprs = [
        f"quantiles[{i}] AS {name}"
        for i, name in enumerate(("p50_m", "p90_m", "p99_m"))
    ]
    return city_stats.selectExpr(
        "city", "house_count", "too_far_count", *quantile_exprs
    )


def filter_mapped_addresses(
    addresses: DataFrame, houses: DataFrame, radius_m: float = POSITION_ERROR_M
) -> DataFrame:
    """Return the distinct `addresses` that have a mapped house with the same number within `radius_m`.

    Street names are not compared, since either side may have been renamed.
    """
    house_points = houses.select("number", "lon", "lat").distinct()
    return (
        close_pairs(addresses, house_points, radius_m, scope=["number"])
        .select(*addresses.columns)
        .distinct()
    )


def count_missing_houses(
    addresses: DataFrame, houses: DataFrame, radius_m: float = POSITION_ERROR_M
) -> DataFrame:
    """Per city and street, count valid addresses (address_count) and those with no mapped house (missing_count)."""
    valid_addresses = _filter_valid_addresses(addresses)
    houses = materialize(houses.select("number", "lon", "lat"))
    candidates = possibly_near(valid_addresses, houses, radius_m, scope=["number"])
    mapped = filter_mapped_addresses(
        candidates.groupBy("city", "street", "number", "lon", "lat").count(),
        houses,
        radius_m,
    )
    counts = valid_addresses.selectExpr(
        "city", "street", "1L AS listed", "0L AS shown"
    ).unionByName(mapped.selectExpr("city", "street", "0L AS listed", "count AS shown"))
    return counts.groupBy("city", "street").agg(
        expr("sum(listed) AS address_count"),
        expr("sum(listed - shown) AS missing_count"),
    )


def find_nearest_roads(
    addresses: DataFrame, segments: DataFrame, radius_m: float = POSITION_ERROR_M
) -> DataFrame:
    """Left join addresses with valid coordinates to the nearest named road within `radius_m`, flagging name matches."""
    points = addresses.select("hash", "street", "number", "lon", "lat").filter(ON_EARTH)
    return points.join(
        find_nearest_segment(points, segments, radius_m), ["lon", "lat"], "left"
    ).selectExpr(
        *points.columns,
        "way_id",
        "name AS road_name",
        "distance_m",
        "(name = street) IS TRUE AS same_name",
    )


def reverse_geocode(
    venues: DataFrame, addresses: DataFrame, radius_m: float = VENUE_SEARCH_RADIUS_M
) -> DataFrame:
    """Return each venue with the street, number and distance_m of its nearest address within `radius_m`, if any."""
    address_points = (
        _filter_valid_addresses(addresses)
        .groupBy("lon", "lat")
        .agg(expr("min(struct(street, number)) AS address"))
    )
    pairs = close_pairs(
        venues.select("node_id", "lon", "lat"), address_points, radius_m
    )
    nearest = pairs.groupBy("node_id").agg(
        expr("min(struct(distance_m, address)) AS nearest")
    )
    return venues.join(nearest, "node_id", "left").select(
        "node_id", "name", "nearest.address.*", "nearest.distance_m"
    )


def find_stale_names(
    features: DataFrame, matches: DataFrame, district_index: PolygonIndex
) -> DataFrame:
    """Join `features` (map_name, lon, lat, ...) to each distinct `new_name` that replaces their name in `matches`.

    A match with a district applies only to features located in that district.
    """
    renames = (
        matches.filter("new_name != oa_name")
        .selectExpr("oa_name AS map_name", "district", "new_name")
        .distinct()
    )
    global_matches = features.join(renames.filter("district IS NULL"), "map_name")
    district_matches = district_index.cover(features).join(
        renames, ["map_name", "district"]
    )
    return global_matches.unionByName(district_matches).drop("district").distinct()


def find_stale_roads(
    osm: MapTables, matches: DataFrame, district_index: PolygonIndex
) -> DataFrame:
    """Return roads renamed by a register, located at their first node: (way_id, map_name, lon, lat, new_name)."""
    roads = extract_roads(osm.ways).withColumnRenamed("name", "map_name")
    candidates = roads.join(
        matches.selectExpr("oa_name AS map_name"), "map_name", "left_semi"
    )
    return find_stale_names(
        _with_first_node_coords(candidates, osm), matches, district_index
    )


def missed_renames(
    osm: MapTables,
    labels: DataFrame,
    matches: DataFrame,
    renames: DataFrame,
    district_index: PolygonIndex,
) -> DataFrame:
    """Find renames recorded in road tags where the district's addresses are unmatched and still use the old name.

    Returns one row per district, old_name and new_name, with road_count and address_count. `in_register` is true if
    the district's register contains the new name, meaning that an alias is missing rather than an entry.
    """
    roads = osm.ways.filter("map_contains_key(tags, 'highway')").selectExpr(
        "id AS way_id", "tags['old_name'] AS old_name", "tags['name'] AS new_name"
    )
    renamed_roads = _with_first_node_coords(
        roads.filter("old_name != '' AND new_name != '' AND old_name != new_name"), osm
    )
    district_roads = (
        district_index.cover(renamed_roads)
        .select("district", "old_name", "new_name", "way_id")
        .distinct()
    )
    map_renames = district_roads.groupBy("district", "old_name", "new_name").agg(
        count("*").alias("road_count")
    )

    join_keys = ["street", "located_in"]
    unmatched_labels = labels.join(
        join_matches(labels, matches, "left_semi"), join_keys, "left_anti"
    )
    unmatched_streets = unmatched_labels.selectExpr(
        "located_in AS district", "street AS old_name", "address_count"
    ).distinct()
    register_names = renames.selectExpr(
        "district", "name AS new_name", "true AS listed"
    ).distinct()
    missed_renames = map_renames.join(unmatched_streets, ["district", "old_name"]).join(
        register_names, ["district", "new_name"], "left"
    )
    return missed_renames.selectExpr(
        *map_renames.columns, "address_count", "listed IS NOT NULL AS in_register"
    )


def _with_first_node_coords(ways: DataFrame, osm: MapTables) -> DataFrame:
    """Add the lon and lat of each way's first existing node, if any, to `ways` (way_id, ...) and materialize it."""
    first_nodes = (
        osm.way_points(ways)
        .groupBy("way_id")
        .agg(expr("min_by(lon, seq) AS lon"), expr("min_by(lat, seq) AS lat"))
    )
    return materialize(ways.join(first_nodes, "way_id", "left"))
