"""Build administrative polygons from OSM closed ways and boundary relations.

Ways are validated and grouped into rings using joins and connected components. Ways are only collected
into one row per ring, which has to become a single value anyway.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pandas_udf

from geoconflate.functions.geometry import ring_area
from geoconflate.operators.graph import connected_components
from geoconflate.operators.map_features import MapTables
from geoconflate.operators.polygons import PolygonIndex
from geoconflate.storage.scratch import materialize

_SOURCE_KEY = ["kind", "id"]


@dataclass(frozen=True)
class AssembledBoundaries:
    """The result of boundary assembly.

    `polygons` (kind, id, first_node, name, admin_level, holes, area, rings) has one row per outer ring.
    `skipped` (kind, id, problem) lists the invalid sources, where `problem` is missing_part, open_ring or short_ring.
    """

    polygons: DataFrame
    skipped: DataFrame


def assemble_boundaries(osm: MapTables) -> AssembledBoundaries:
    """Build the polygons of all administrative ways and relations.

    A relation's ways may appear in any order and direction. The `inner` role marks a hole, which is assigned to
    the smallest enclosing outer ring. A source way or relation that fails any validation check is skipped entirely.
    """
    pieces = materialize(_pieces(osm))
    endpoints = pieces.selectExpr(
        *_SOURCE_KEY, "piece", "explode(array(start_node, end_node)) AS node_id"
    )
    junctions = endpoints.groupBy(*_SOURCE_KEY, "node_id").agg(
        expr("count(*) AS ends"), expr("min(piece) AS src"), expr("max(piece) AS dst")
    )
    invalid_sources = junctions.where("node_id IS NULL OR ends != 2").selectExpr(
        *_SOURCE_KEY, "if(node_id IS NULL, 'missing_part', 'open_ring') AS problem"
    )
    ring_ids = connected_components(junctions.where("node_id IS NOT NULL")).toDF(
        "piece", "ring_id"
    )
    rings = materialize(
        _assemble_rings(
            pieces.join(invalid_sources, _SOURCE_KEY, "left_anti").join(
                ring_ids, "piece", "left"
            )
        )
    )
    short_ring_sources = rings.where("size(ring) < 4").selectExpr(
        *_SOURCE_KEY, "'short_ring' AS problem"
    )
    return AssembledBoundaries(
        polygons=_build_polygons(
            rings.join(short_ring_sources, _SOURCE_KEY, "left_anti")
        ),
        skipped=invalid_sources.unionByName(short_ring_sources)
        .groupBy(*_SOURCE_KEY)
        .agg(expr("min(problem) AS problem")),
    )


def _pieces(osm: MapTables) -> DataFrame:
    """Return one row per source and distinct way, with the way's points.

    `start_node` and `end_node` are both null if the way or any of its nodes is missing.
    """
    tag_exprs = ("tags['name'] AS name", "tags['admin_level'] AS admin_level")
    is_administrative = "tags['boundary'] = 'administrative'"
    standalone_ways = osm.ways.where(is_administrative).selectExpr(
        "'way' AS kind", "id", *tag_exprs, "id AS way_id", "false AS is_hole"
    )
    relations = osm.relations.where(
        f"{is_administrative} AND tags['type'] IN ('boundary', 'multipolygon')"
    )
    member_ways = (
        osm.relation_members(
            relations.selectExpr("'relation' AS kind", "id", *tag_exprs)
        )
        .where("member_type = 'way'")
        .groupBy(*_SOURCE_KEY, "name", "admin_level", expr("member_id AS way_id"))
        .agg(expr("bool_or(member_role = 'inner') AS is_hole"))
    )
    boundary_ways = standalone_ways.unionByName(member_ways)
    existing_way_ids = osm.ways.selectExpr("id AS way_id").join(
        boundary_ways, "way_id", "left_semi"
    )
    linestrings = (
        osm.way_points(existing_way_ids, "left")
        .groupBy("way_id")
        .agg(expr("sort_array(collect_list(struct(seq, node_id, lon, lat))) AS points"))
        .where("forall(points, point -> point.lon IS NOT NULL)")
    )
    return boundary_ways.join(linestrings, "way_id", "left").selectExpr(
        "*",
        "concat_ws(' ', kind, id, way_id) AS piece",
        "points[0].node_id AS start_node",
        "element_at(points, -1).node_id AS end_node",
    )


def _assemble_rings(pieces: DataFrame) -> DataFrame:
    """Concatenate the ways of each ring in traversal order. A closed way has no ring_id and forms its own ring."""

    @pandas_udf("array<int>")
    def order_ways_udf(starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series(list(map(_order_ring_ways, starts, ends)), dtype=object)

    ways_by_ring = pieces.groupBy(
        *_SOURCE_KEY, "name", "admin_level", expr("coalesce(ring_id, piece) AS ring_id")
    ).agg(
        expr(
            "sort_array(collect_list(struct(way_id, start_node, end_node, points))) AS ways"
        ),
        expr("bool_and(is_hole) AS is_hole"),
    )
    # Skip the first traversed point of each way, since it duplicates the last point of the previous way.
    concat_points_sql = """
        flatten(transform(walk, step -> slice(
            if(step > 0, ways[step - 1].points, reverse(ways[-step - 1].points)), 2, size(ways[abs(step) - 1].points))))
    """
    ordered_ways = ways_by_ring.withColumn(
        "walk", order_ways_udf("ways.start_node", "ways.end_node")
    )
    closed_rings = ordered_ways.withColumn(
        "points", expr(f"array_prepend({concat_points_sql}, ways[0].points[0])")
    )
    rings = closed_rings.selectExpr(
        *_SOURCE_KEY,
        "name",
        "admin_level",
        "ring_id",
        "is_hole",
        "array_min(points.node_id) AS first_node",
        "transform(points, point -> struct(point.lon AS lon, point.lat AS lat)) AS ring",
    )
    return rings.withColumn("area", ring_area("ring"))


def _order_ring_ways(starts: np.ndarray, ends: np.ndarray) -> list[int]:
    """Return the 1-based indices of a ring's ways in traversal order, negated for ways traversed in reverse."""
    adjacency = defaultdict(list)
    for way_index, (start, end) in enumerate(zip(starts, ends), 1):
        adjacency[start].append((way_index, end))
        adjacency[end].append((-way_index, start))
    order, node = [1], ends[0]
    while len(order) < len(starts):
        signed_index, node = next(
            edge for edge in adjacency[node] if edge[0] != -order[-1]
        )
        order.append(signed_index)
    return order


def _build_polygons(rings: DataFrame) -> DataFrame:
    """Build polygons, assigning each hole to the smallest outer ring of the same source that covers all its vertices."""
    outer_rings = rings.where("NOT is_hole")
    holes = rings.where("is_hole")
    candidate_rings = outer_rings.join(holes, _SOURCE_KEY, "left_semi")
    index = PolygonIndex(
        candidate_rings.selectExpr(
            *_SOURCE_KEY, "ring_id", "area", "array(ring) AS rings"
        ),
        scope=_SOURCE_KEY,
    )
    hole_vertices = holes.selectExpr(
        *_SOURCE_KEY, "ring_id AS hole_id", "size(ring) AS corners", "inline(ring)"
    )
    hole_assignments = (
        index.cover(hole_vertices)
        .groupBy("hole_id", "corners", "ring_id", "area")
        .count()
        .where("count = corners")
        .groupBy("hole_id")
        .agg(expr("min(struct(area, ring_id)).ring_id AS ring_id"))
    )
    holes_by_ring = (
        hole_assignments.join(
            holes.selectExpr(
                "ring_id AS hole_id", "struct(first_node, area, ring) AS hole"
            ),
            "hole_id",
        )
        .groupBy("ring_id")
        .agg(expr("sort_array(collect_list(hole)) AS cut"))
    )
    return (
        outer_rings.join(holes_by_ring, "ring_id", "left")
        .withColumn("cut", expr("coalesce(cut, array())"))
        .selectExpr(
            *_SOURCE_KEY,
            "first_node",
            "name",
            "admin_level",
            "size(cut) AS holes",
            "aggregate(cut, area, (rest, hole) -> rest - hole.area) AS area",
            "array_prepend(cut.ring, ring) AS rings",
        )
    )
