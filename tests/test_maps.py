from collections import Counter
from itertools import count, pairwise

import pytest

from geoconflate.operators import map_features
from geoconflate.operators.map_features import MapTables
from geoconflate.plans import maps
from geoconflate.sources.tables import Tables
from tests import brute_force, town
from tests.support import (
    append_table_file,
    assert_rows_equal,
    read_records,
    rows,
    read_published_table,
    write_tables,
)
from tests.town import make_bbox_ring, make_entity

ADMIN_BOUNDARY_TAGS = {
    "boundary": "administrative",
    "type": "boundary",
    "admin_level": "9",
}


class MapBuilder:
    """Build synthetic OSM tables. Ways that pass through the same point share a node."""

    def __init__(self):
        self.tables = {
            "map_nodes": [],
            "map_ways": [],
            "map_relations": [],
            "map_members": [],
        }
        self._node_at, self._ids = {None: 0}, count(1)

    def node(self, point: tuple | None, tags: dict | None = None) -> int:
        """Get or create the node at a point and return its ID. Pass None to reference a missing node."""
        if point not in self._node_at:
            self._node_at[point] = next(self._ids)
            self.tables["map_nodes"].append(
                make_entity(self._node_at[point], tags, *point)
            )
        return self._node_at[point]

    def way(self, points: list, tags: dict | None = None) -> int:
        return self._add(
            "way", [(self.node(point), "node", "") for point in points], tags
        )

    def relation(self, members: list[tuple], tags: dict) -> int:
        return self._add("relation", members, tags)

    def area(self, name: str, outer: list[list], inner: list[list] = ()) -> int:
        members = [
            (self.way(points), "way", role)
            for role, ways in (("", outer), ("inner", inner))
            for points in ways
        ]
        return self.relation(
            [*members, *members[:1], (self.node((99, 9)), "node", "label")],
            {**ADMIN_BOUNDARY_TAGS, "name": name},
        )

    def _add(self, kind: str, members: list[tuple], tags: dict | None) -> int:
        parent_id = next(self._ids)
        self.tables[f"map_{kind}s"].append(make_entity(parent_id, tags))
        self.tables["map_members"] += [
            (parent_id, kind, 10 * seq, *member) for seq, member in enumerate(members)
        ][::-1]
        return parent_id


def test_assembles_nested_rings_and_skips_invalid_boundaries(spark, tmp_path):
    builder = MapBuilder()
    square = make_bbox_ring(0, 0, 10, 10)
    sides = [square[2:4], square[1::-1], square[:2:-1], square[1:3]]
    builder.area(
        "nested",
        [*sides, make_bbox_ring(3, 3, 7, 7)],
        inner=[
            make_bbox_ring(1, 1, 9, 9),
            make_bbox_ring(4, 4, 5, 5),
            make_bbox_ring(20, 20, 21, 21),
        ],
    )
    builder.way(make_bbox_ring(30, 0, 32, 1), {"boundary": "administrative"})
    builder.way(make_bbox_ring(40, 0, 42, 1), {"boundary": "postal_code"})
    expected_skipped = [
        (builder.area("gap", sides[:3]), "open_ring"),
        (builder.area("fork", [*sides, [square[0], (5, 5), square[2]]]), "open_ring"),
        (builder.way(square[:-1], ADMIN_BOUNDARY_TAGS), "open_ring"),
        (
            builder.area("lost node", [square], inner=[[(1, 1), None, (2, 2), (1, 1)]]),
            "missing_part",
        ),
        (
            builder.relation(
                [(builder.way(square), "way", "outer"), (-7, "way", "outer")],
                ADMIN_BOUNDARY_TAGS,
            ),
            "missing_part",
        ),
        (
            builder.area("sliver", [square, [(50, 0), (51, 1)], [(50, 0), (51, 1)]]),
            "short_ring",
        ),
    ]
    polygons_df = maps.assemble_boundaries(
        spark, write_tables(tmp_path / "in", **builder.tables), f"{tmp_path}/out"
    )

    expected = [
        ("relation", builder.node((10, 10)), "nested", "9", 1, 36.0),
        ("relation", builder.node((3, 3)), "nested", "9", 1, 15.0),
        ("way", builder.node((30, 0)), None, None, 0, 2.0),
    ]
    assert_rows_equal(polygons_df.drop("id", "rings"), expected)
    (((outer, hole),),) = rows(polygons_df.filter("area = 36"), "rings")
    assert set(map(frozenset, pairwise(outer))) == set(map(frozenset, pairwise(square)))
    assert list(hole) == make_bbox_ring(1, 1, 9, 9)
    assert_rows_equal(
        read_published_table(spark, tmp_path / "out", "skipped_boundaries"),
        expected_skipped,
        "id",
        "problem",
    )
    assert (
        read_published_table(spark, tmp_path / "out", "boundaries").dtypes
        == Tables(spark, f"{tmp_path}/in")["boundaries"].dtypes
    )


def test_boundaries_match_brute_force_reference(spark, data_dir):
    expected = brute_force.boundary_polygons(
        {name: read_records(data_dir, name) for name in MapBuilder().tables}
    )
    assert any(holes for *_, holes, _ in expected)
    assert_rows_equal(
        maps.assemble_boundaries(spark, data_dir),
        expected,
        "kind",
        "id",
        "first_node",
        "holes",
        "area",
    )


def test_locates_addresses_in_map_boundaries(spark, tmp_path):
    builder = MapBuilder()
    builder.area(
        "Ward", [make_bbox_ring(8, 0, 12, 4)], inner=[make_bbox_ring(10, 2, 11, 3)]
    )
    located_df = maps.locate_in_map_boundaries(
        spark, write_tables(tmp_path, **{**town.TABLES, **builder.tables})
    )
    assert_rows_equal(
        located_df,
        [("h07", "9", "Ward"), ("h16", "9", "Ward")],
        "hash",
        "admin_level",
        "area",
    )


@pytest.mark.parametrize("nodes_per_run", [1000, 15, 1])
def test_extracts_houses_and_merges_connected_roads(
    spark, tmp_path, monkeypatch, nodes_per_run
):
    monkeypatch.setattr(map_features, "NODES_PER_RUN", nodes_per_run)
    builder = MapBuilder()
    house_node_id = builder.node(
        (5, 5), {"addr:housenumber": "1", "addr:street": "Own"}
    )
    house_way_id = builder.way(
        [(0, 8), None, (2, 9), (1, 12)], {"addr:housenumber": "2", "addr:street": ""}
    )
    builder.way([None], {"addr:housenumber": "3"})
    for name, kind in (("B", "way"), ("C", "way"), ("", "way"), ("A", "node")):
        builder.relation(
            [(house_way_id, kind, ""), (house_node_id, "node", "house")],
            {"type": "associatedStreet", "name": name},
        )
    oak_tags = {"highway": "road", "name": "Oak"}
    elm_tags = {"highway": "road", "name": "Elm"}
    first_oak_id = builder.way([(0, 0), (1, 0), (2, 0)], oak_tags)
    builder.way([(1, 0), None, (7, 7)], oak_tags)
    builder.way([None], oak_tags)
    crossing_way_id = builder.way([(1, 0), (1, 1)], elm_tags)
    empty_way_id = builder.way([], elm_tags)

    osm = MapTables.of(Tables(spark, write_tables(tmp_path, **builder.tables)))
    metres_per_degree = brute_force.haversine_metres((0, 0), (1, 0))
    assert_rows_equal(
        map_features.houses(osm),
        [
            ("node", house_node_id, "Own", "1", 5.0, 5.0),
            ("way", house_way_id, "B", "2", 1.0, 10.0),
        ],
    )
    expected_streets = [
        (first_oak_id, "Oak", 3, 2 * metres_per_degree),
        (crossing_way_id, "Elm", 1, metres_per_degree),
        (empty_way_id, "Elm", 1, 0.0),
    ]
    assert_rows_equal(map_features.merge_connected_roads(osm), expected_streets)


def test_map_sync_generates_rename_name_move_and_add_edits(spark, tmp_path):
    builder = MapBuilder()
    mill_tags = {"highway": "road", "name": "Mill вулиця"}
    west_mill_id = builder.way([None, (1, 3.5), (9, 3.5)], mill_tags)
    builder.way([(9, 3.5), (1, 3.5)], mill_tags)
    renamed_house_id = builder.node(
        (1, 1.0001), {"addr:housenumber": "2", "addr:street": "Oak вулиця"}
    )
    streetless_house_id = builder.node((7, 1.0001), {"addr:housenumber": "4"})
    displaced_house_id = builder.node(
        (3, 3.001), {"addr:housenumber": "1", "addr:street": "Pine вулиця"}
    )
    input_dir = write_tables(tmp_path, **{**town.TABLES, **builder.tables})
    append_table_file(
        input_dir,
        "rename_registers",
        [(9, "Town", town.NOON, town.register(East=[("8 March", "Oak")]))],
    )
    edits_df = maps.sync_map_with_addresses(spark, input_dir)

    expected = [
        (
            "rename_road",
            "way",
            west_mill_id,
            "Mill вулиця",
            "River вулиця",
            None,
            1.0,
            3.5,
            False,
        ),
        (
            "rename_house",
            "node",
            renamed_house_id,
            "Oak вулиця",
            "Freedom вулиця",
            "2",
            1.0,
            1.0001,
            True,
        ),
        (
            "name_house",
            "node",
            streetless_house_id,
            None,
            "Poet вулиця",
            "4",
            7.0,
            1.0001,
            False,
        ),
        (
            "move_house",
            "node",
            displaced_house_id,
            "Pine вулиця",
            "Pine вулиця",
            "1",
            3.0,
            3.0,
            True,
        ),
    ]
    assert_rows_equal(edits_df.filter("action != 'add_house'"), expected)
    added_house_streets = [
        street.removesuffix(" вулиця")
        for (street,) in rows(edits_df.filter("action = 'add_house'"), "street")
    ]
    assert Counter(added_house_streets) == {
        "Freedom": 2,
        "River": 2,
        "Mill": 1,
        "Border": 1,
        "Port": 1,
        "Unity": 1,
        "Oak": 1,
    }
