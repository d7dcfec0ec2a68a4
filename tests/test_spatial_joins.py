import math
import random

import pytest

from geoconflate import schemas
from geoconflate.operators.polygons import PolygonIndex
from geoconflate.operators.segments import find_nearest_segment
from tests import brute_force
from tests.support import assert_rows_equal, make_df, rows
from tests.town import make_bbox_ring

POLYGONS_SCHEMA = f"name string, rings {schemas.RINGS_TYPE}"
POINTS_SCHEMA = "id int, lon double, lat double"

# The equator at the prime meridian, a mid-latitude point, the antimeridian and both poles.
EDGE_CASE_LOCATIONS = [
    (0.0, 0.0),
    (35.0, 48.0),
    (180.0, -20.0),
    (0.0, 90.0),
    (100.0, -89.999),
]


def generate_random_points(
    rng: random.Random, count: int, jitter_degrees: float, locations=EDGE_CASE_LOCATIONS
) -> list[tuple[float, float]]:
    points = []
    for lon, lat in rng.choices(locations, k=count):
        lon += (
            rng.uniform(-jitter_degrees, jitter_degrees)
            if abs(lat) < 89
            else rng.uniform(0, 360)
        )
        points.append(
            (
                (lon + 180) % 360 - 180,
                max(
                    -90.0, min(90.0, lat + rng.uniform(-jitter_degrees, jitter_degrees))
                ),
            )
        )
    return points


def test_point_in_polygon_matches_exact_arithmetic_for_arbitrary_polygons(spark):
    rng = random.Random(1)

    def random_lattice_ring(vertex_count: int, span: int) -> list[tuple]:
        ring = [
            (rng.randint(-span, span) / 2, rng.randint(-span, span) / 2)
            for _ in range(vertex_count)
        ]
        return [*ring, ring[0]]

    star = [
        (math.cos(i / 100) * (4 + i % 3), math.sin(i / 100) * (4 + i % 3))
        for i in range(628)
    ]
    polygons = [
        (
            f"tangle {i}",
            [random_lattice_ring(rng.randint(3, 12), 14) for _ in range(1 + i % 2)],
        )
        for i in range(24)
    ]
    polygons += [
        polygons[0],
        ("star", [[*star, star[0]], make_bbox_ring(-1, -1, 1, 1)]),
        ("world", [make_bbox_ring(-1e7, -1e7, 1e7, -3.25)]),
        ("speck", [make_bbox_ring(1, 1, 1 + 1e-7, 1 + 1e-7)]),
        ("dot", [[(2, 2)] * 4]),
        (
            "twice the same ring",
            [make_bbox_ring(0, 0, 3, 3), make_bbox_ring(0, 0, 3, 3)],
        ),
    ]
    points = [(x / 4, y / 4) for x in range(-30, 31, 2) for y in range(-30, 31)] + [
        (1e300, 0.0)
    ]
    invalid_points = [(None, 1.0), (math.nan, -4.0), (-math.inf, -4.0)]
    points_df = make_df(
        spark,
        POINTS_SCHEMA,
        [(i, *point) for i, point in enumerate(points + invalid_points)],
    )
    expected = [
        (i, name)
        for i, point in enumerate(points)
        for name, rings in polygons
        if brute_force.polygon_covers(rings, *point)
    ]

    index = PolygonIndex(
        make_df(
            spark,
            POLYGONS_SCHEMA,
            [*polygons, ("endless", [make_bbox_ring(0, 0, math.inf, 1)])],
        )
    )
    assert_rows_equal(index.cover(points_df), expected, "id", "name")
    uncovered_ids = set(range(len(points + invalid_points))) - {i for i, _ in expected}
    assert_rows_equal(index.uncovered(points_df), [(i,) for i in uncovered_ids], "id")


def test_empty_polygon_index_covers_no_points(spark):
    index = PolygonIndex(make_df(spark, POLYGONS_SCHEMA, []))
    points_df = make_df(spark, POINTS_SCHEMA, [(1, 0, 0)])
    assert (index.cover(points_df).count(), index.uncovered(points_df).count()) == (
        0,
        1,
    )


def test_nearest_segment_matches_brute_force_at_edge_case_locations(spark):
    rng = random.Random(2)
    points = set(generate_random_points(rng, 400, 0.003))
    segments = [
        (*a, *b)
        for location in EDGE_CASE_LOCATIONS
        for a, b in zip(
            *(generate_random_points(rng, 6, 0.003, [location]) for _ in "ab")
        )
    ]
    segments += [
        segments[0],
        (35.001, 48.001, 35.001, 48.001),
        (0, 0, 35, 48),
        (-1e9, -20.001, 1e9, -20.001),
    ]
    expected = []
    for point in points:
        candidates = [
            (way, d)
            for way, segment in enumerate(segments)
            if (d := brute_force.distance_to_segment_metres(*point, *segment)) <= 50
        ]
        nearest_ways = [
            way for way, d in candidates if d <= min(d for _, d in candidates) + 0.001
        ]
        expected += [(*point, min(nearest_ways))] if nearest_ways else []

    segments_df = make_df(
        spark,
        "way int, x1 double, y1 double, x2 double, y2 double",
        [(i, *segment) for i, segment in enumerate(segments)],
    )
    nearest_df = find_nearest_segment(
        make_df(spark, "lon double, lat double", points), segments_df, 50
    )
    assert len(expected) > 100
    assert_rows_equal(nearest_df, expected, "lon", "lat", "way")
