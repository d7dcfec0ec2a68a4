"""Extract houses, roads and venues from tables in the OpenStreetMap data model."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from geoconflate import schemas
from geoconflate.functions.geometry import great_circle_m
from geoconflate.operators.graph import connected_components
from geoconflate.storage.scratch import materialize

NODES_PER_RUN = 50_000


@dataclass(frozen=True)
class MapTables:
    """OSM nodes, ways and relations with their tags, plus the `members` table of way nodes and relation members."""

    nodes: DataFrame
    ways: DataFrame
    relations: DataFrame
    members: DataFrame

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> "MapTables":
        """Create an instance from a mapping keyed by the table names in `schemas.MAP_TABLES`."""
        return cls(*(tables[name] for name in schemas.MAP_TABLES))

    def node_lists(self, ways: DataFrame) -> DataFrame:
        """Join `ways` (way_id, ...) to their node references, adding seq and node_id."""
        way_nodes = self.members.filter("parent_type = 'way' AND member_type = 'node'")
        return way_nodes.selectExpr(
            "parent_id AS way_id", "seq", "member_id AS node_id"
        ).join(ways, "way_id")

    def way_points(self, ways: DataFrame, how: str = "inner") -> DataFrame:
        """Return `node_lists` with each node's lon and lat. A left join keeps references to missing nodes."""
        return self.node_lists(ways).join(
            self.nodes.selectExpr("id AS node_id", "lon", "lat"), "node_id", how
        )

    def relation_members(self, relations: DataFrame) -> DataFrame:
        """Join `relations` (id, ...) to their members, adding member_id, member_type and member_role."""
        members = self.members.filter("parent_type = 'relation'").withColumnRenamed(
            "parent_id", "id"
        )
        return members.drop("parent_type", "seq").join(relations, "id")


def extract_roads(ways: DataFrame) -> DataFrame:
    """Return the ways with a highway tag, as (way_id, name)."""
    return ways.filter("map_contains_key(tags, 'highway')").selectExpr(
        "id AS way_id", "tags['name'] AS name"
    )


def extract_named_roads(ways: DataFrame) -> DataFrame:
    """Return the roads with a non-empty name."""
    return extract_roads(ways).filter("name != ''")


def extract_venues(nodes: DataFrame) -> DataFrame:
    """Return the nodes with an amenity tag, as (node_id, name, lon, lat)."""
    amenities = nodes.filter("map_contains_key(tags, 'amenity')")
    return amenities.selectExpr("id AS node_id", "tags['name'] AS name", "lon", "lat")


def houses(osm: MapTables) -> DataFrame:
    """Return the nodes and ways with a house number, as (kind, id, street, number, lon, lat).

    A way is located at the centre of its bounding box. A house without a street tag falls back to the minimum name
    among the associatedStreet relations it belongs to.
    """
    address_exprs = (
        "nullif(tags['addr:street'], '') AS street",
        "tags['addr:housenumber'] AS number",
    )
    node_houses = osm.nodes.selectExpr(
        "'node' AS kind", "id", *address_exprs, "lon", "lat"
    ).filter("number != ''")
    way_points = osm.way_points(
        osm.ways.selectExpr("id AS way_id", *address_exprs).filter("number != ''")
    )
    way_houses = way_points.groupBy(
        expr("'way' AS kind"), expr("way_id AS id"), "street", "number"
    ).agg(
        *(expr(f"(min({axis}) + max({axis})) / 2 AS {axis}") for axis in ("lon", "lat"))
    )
    street_relations = osm.relations.filter(
        "tags['type'] = 'associatedStreet' AND tags['name'] != ''"
    )
    street_by_member = (
        osm.relation_members(street_relations.selectExpr("id", "tags['name'] AS name"))
        .groupBy("member_type", "member_id")
        .agg(F.min("name"))
        .toDF("kind", "id", "relation_street")
    )
    all_houses = node_houses.unionByName(way_houses).join(
        street_by_member, ["kind", "id"], "left"
    )
    return all_houses.selectExpr(
        "kind",
        "id",
        "coalesce(street, relation_street) AS street",
        "number",
        "lon",
        "lat",
    )


def build_road_segments(osm: MapTables) -> DataFrame:
    """Return the segments between consecutive nodes of named roads, as (way_id, name, x1, y1, x2, y2).

    Segments with a missing node are dropped. Each way is sorted in bounded-size chunks that are then linked at
    their endpoints, so very long ways do not cause skew.
    """
    points = osm.way_points(extract_named_roads(osm.ways), "left").selectExpr(
        "*", f"floor(seq / {NODES_PER_RUN}) AS run"
    )
    chunk_window = "OVER (PARTITION BY way_id, run ORDER BY seq)"
    with_next_point = points.selectExpr(
        "*", f"lead(lon) {chunk_window} AS x2", f"lead(lat) {chunk_window} AS y2"
    )
    chunk_endpoints = with_next_point.groupBy("way_id", "run", "name").agg(
        expr("struct(min_by(lon, seq) AS lon, min_by(lat, seq) AS lat) AS first"),
        expr("struct(max_by(lon, seq) AS lon, max_by(lat, seq) AS lat) AS last"),
    )
    chunk_links = chunk_endpoints.selectExpr(
        "*", "lead(first) OVER (PARTITION BY way_id ORDER BY run) AS next"
    )
    segments = with_next_point.selectExpr(
        "way_id", "name", "lon AS x1", "lat AS y1", "x2", "y2"
    )
    return segments.union(
        chunk_links.select("way_id", "name", "last.*", "next.*")
    ).dropna(subset=["x1", "x2"])


def merge_connected_roads(osm: MapTables) -> DataFrame:
    """Merge same-name roads that share a node into streets: (first_way_id, name, way_count, length_m)."""
    roads = extract_named_roads(osm.ways)
    road_nodes = osm.node_lists(roads)
    # Link each road at a junction only to the minimum way_id, so the edge count is linear rather than quadratic.
    junctions = road_nodes.groupBy("name", "node_id").agg(
        expr("min(way_id) AS src"), expr("max(way_id) AS last")
    )
    edges = road_nodes.join(
        materialize(junctions.filter("src < last")), ["name", "node_id"]
    )
    components = connected_components(edges.selectExpr("src", "way_id AS dst")).toDF(
        "way_id", "component"
    )

    lengths = (
        build_road_segments(osm)
        .groupBy("way_id")
        .agg(F.sum(great_circle_m("x1", "y1", "x2", "y2")).alias("metres"))
    )
    enriched_roads = roads.join(lengths, "way_id", "left").join(
        components, "way_id", "left"
    )
    streets = enriched_roads.groupBy(expr("coalesce(component, way_id)"), "name").agg(
        expr("min(way_id) AS first_way_id"),
        expr("count(*) AS way_count"),
        expr("coalesce(sum(metres), 0) AS length_m"),
    )
    return streets.select("first_way_id", "name", "way_count", "length_m")
