"""Point-in-polygon join implemented as an equi-join on grid cells.

Each polygon is split into the cells it touches. A cell stores only its local edges, plus a parity bit
that summarizes all edges further east. A point therefore joins to one small row per polygon, however
detailed the polygon is, and containment is evaluated in the join condition with no further aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from geoconflate.operators.joins import spread
from geoconflate.storage.scratch import materialize

RING_STATUS_SQL = """
    CASE WHEN rings IS NULL OR size(rings) = 0 THEN 'no_rings'
         WHEN exists(rings, ring -> ring IS NULL OR exists(ring, p -> p.lon IS NULL OR p.lat IS NULL))
             THEN 'null_point'
         WHEN exists(rings, ring -> size(ring) < 4) THEN 'short_ring'
         WHEN exists(rings, ring -> ring[0] != element_at(ring, -1)) THEN 'open_ring'
         ELSE 'ok' END
"""

# A cell at level n is 2^n degrees wide, so dividing a coordinate by the cell size is exact.
# Grids are spaced this many levels apart to limit their number, since every point is looked up in each grid.
_GRID_LEVEL_STEP = 4

_IS_FINITE_POINT_SQL = "abs(lon) + abs(lat) < double('Infinity')"
_CROSS_PRODUCT_SQL = "((e.x2 - e.x1) * (lat - e.y1) - (e.y2 - e.y1) * (lon - e.x1))"
_ON_EDGE_SQL = f"""
    lon BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
    AND lat BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2) AND {_CROSS_PRODUCT_SQL} = 0
"""
_CROSSES_RAY_SQL = (
    f"((e.y1 > lat) != (e.y2 > lat) AND ({_CROSS_PRODUCT_SQL} > 0) = (e.y2 > e.y1))"
)
# `odd_beyond` is the parity of the edges east of the cell that cross the top of its grid row. For a ray at the
# point's latitude, the parity flips at each vertex above the ray where a local edge connects to an eastern edge.
_COVERS_POINT_SQL = f"""
    aggregate(edges, odd_beyond, (odd, e) ->
        odd != ({_CROSSES_RAY_SQL} != ((e.handover1 > lat) != (e.handover2 > lat))))
    OR exists(edges, e -> {_ON_EDGE_SQL})
"""


def explode_polygon_edges(polygons: DataFrame) -> DataFrame:
    """Return one row per ring edge (x1, y1)-(x2, y2), keeping the polygon's other columns."""
    other_columns = [column for column in polygons.columns if column != "rings"]
    endpoints_sql = (
        "arrays_zip(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring) - 1))"
    )
    return (
        polygons.selectExpr(*other_columns, "explode(rings) AS ring")
        .selectExpr(*other_columns, f"inline({endpoints_sql}) AS (a, b)")
        .selectExpr(
            *other_columns, "a.lon AS x1", "a.lat AS y1", "b.lon AS x2", "b.lat AS y2"
        )
    )


class PolygonIndex:
    """Spatial grid index for joining polygons to batch or streaming points.

    `polygons` must have `rings` for which `RING_STATUS_SQL` is ok. Columns in `scope` are additional join
    keys; the remaining columns are labels added to the points the polygon covers. A polygon covers points
    on its boundary and points from which a ray crosses its edges an odd number of times (even-odd rule).
    """

    def __init__(self, polygons: DataFrame, scope: Sequence[str] = ()):
        self._scope = list(scope)
        self._labels = [
            column for column in polygons.columns if column not in ("rings", *scope)
        ]
        with_target_level = _with_target_grid_level(polygons)
        polygons_per_level = dict(with_target_level.groupBy("wanted").count().collect())
        self.polygon_count = sum(polygons_per_level.values())
        level_mapping = _choose_grid_levels(polygons_per_level)
        self._levels = sorted(set(level_mapping.values()))
        self._usual_level = _usual_level(polygons_per_level)
        when_clauses = " ".join(
            f"WHEN {target_level} THEN {grid_level}"
            for target_level, grid_level in level_mapping.items()
        )
        with_grid_level = with_target_level.withColumn(
            "level", expr(f"CASE wanted {when_clauses} END")
        ).drop("wanted")
        self._cells = materialize(
            _split_into_cells(with_grid_level, self._labels, self._scope)
        )

    def cover(self, points: DataFrame, with_misses: bool = False) -> DataFrame:
        """Join each row of `points` (lon, lat, ...) to every polygon row that covers it.

        `with_misses` adds a row with null labels for each point not covered at the most common grid level.
        These misses include all uncovered points, so those can be found without a second scan of `points`.
        """
        levels_sql = f"explode(array({', '.join(map(str, self._levels))}))"
        covered = self._join(points, levels_sql, "left" if with_misses else "inner")
        if with_misses:
            covered = covered.filter(
                f"copies IS NOT NULL OR point_level = {self._usual_level}"
            ).fillna(1, "copies")
        with_duplicates = covered.withColumn(
            "copy", expr("explode(sequence(1L, copies))")
        )
        return with_duplicates.select(*points.columns, *self._labels)

    def uncovered(self, points: DataFrame, are_misses: bool = False) -> DataFrame:
        """Return the rows of `points` that no polygon covers, including those with a missing coordinate.

        Set `are_misses` for misses returned by `cover` to skip the most common grid level, which is already checked.
        """
        for level in self._levels:
            if not (are_misses and level == self._usual_level):
                points = self._join(points, str(level), "left_anti").select(
                    *points.columns
                )
        return points

    def _join(self, points: DataFrame, level_sql: str, how: str) -> DataFrame:
        """Join points to the cells of their covering polygons at the grid level or levels given by `level_sql`."""
        probes = points.selectExpr("*", f"{level_sql} AS point_level").selectExpr(
            "*",
            f"if({_IS_FINITE_POINT_SQL}, floor(lat / pow(2, point_level)), NULL) AS point_grid_row",
            "floor(lon / pow(2, point_level)) AS point_grid_column",
        )
        cell_conditions = [
            f"point_{key} = {key}" for key in ("grid_row", "grid_column", "level")
        ]
        scope_conditions = [f"{key} = polygon_{key}" for key in self._scope]
        return probes.join(
            self._cells,
            expr(
                " AND ".join(
                    [*cell_conditions, *scope_conditions, f"({_COVERS_POINT_SQL})"]
                )
            ),
            how,
        )


def _with_target_grid_level(polygons: DataFrame) -> DataFrame:
    """Add the grid level at which each polygon spans a few cells, or more cells if it has many edges."""
    with_extent = polygons.selectExpr("*", "flatten(rings) AS points").selectExpr(
        "*",
        "greatest(array_max(points.lon) - array_min(points.lon),"
        " array_max(points.lat) - array_min(points.lat), 1e-9) AS extent",
    )
    target_level_sql = "cast(round(log2(extent / greatest(4, sqrt(size(points)) / 2))) AS int) AS wanted"
    return with_extent.filter("extent < double('Infinity')").selectExpr(
        *polygons.columns, target_level_sql
    )


def _usual_level(polygons_per_level: dict[int, int]) -> int:
    return max(sorted(polygons_per_level), key=polygons_per_level.get, default=0)


def _choose_grid_levels(polygons_per_level: dict[int, int]) -> dict[int, int]:
    """Map each target level to a nearby grid level. There are few target levels: one per power of two."""
    most_common_level = _usual_level(polygons_per_level)
    return {
        target_level: most_common_level
        + _GRID_LEVEL_STEP * int((target_level - most_common_level) / _GRID_LEVEL_STEP)
        for target_level in {most_common_level, *polygons_per_level}
    }


def _split_into_cells(
    polygons: DataFrame, label_columns: Sequence[str], scope: Sequence[str]
) -> DataFrame:
    """Return one row per distinct polygon and grid cell that contains part of it."""
    deduplicated = polygons.groupBy(*polygons.columns).agg(expr("count(*) AS copies"))
    shapes = deduplicated.selectExpr(
        "*", "xxhash64(rings) AS shape", "pow(2, level) AS size"
    )
    scanline_keys = [*label_columns, *scope, "shape", "copies", "level", "grid_row"]
    edges = explode_polygon_edges(shapes).selectExpr(
        "*", "explode(sequence(floor(y1 / size), floor(y2 / size))) AS grid_row"
    )
    edges = spread(edges, "shape", "grid_row").selectExpr(
        "*", "explode(sequence(floor(x1 / size), floor(x2 / size))) AS grid_column"
    )
    parity_flips_sql = ", ".join(
        f"if(floor(x{endpoint} / size) > grid_column AND floor(y{endpoint} / size) = grid_row,"
        f" y{endpoint}, double('-Infinity')) AS handover{endpoint}"
        for endpoint in (1, 2)
    )
    starts_in_column_sql = "grid_column = floor(least(x1, x2) / size)"
    crosses_top_sql = "floor(greatest(y1, y2) / size) > grid_row"
    boundary_cells = edges.groupBy(*scanline_keys, "grid_column").agg(
        expr(f"collect_list(struct(x1, y1, x2, y2, {parity_flips_sql})) AS edges"),
        expr(f"count_if({starts_in_column_sql} AND {crosses_top_sql}) AS crossings"),
    )
    east_to_west_window = (
        f"OVER (PARTITION BY {', '.join(scanline_keys)} ORDER BY grid_column DESC)"
    )
    with_parity = boundary_cells.selectExpr(
        "*",
        f"(sum(crossings) {east_to_west_window} - crossings) % 2 = 1 AS odd_beyond",
        f"lag(grid_column) {east_to_west_window} AS next_border",
    )
    # Scanline fill: where the parity is odd, all cells before the next boundary cell are fully inside the polygon.
    filled_cells = with_parity.selectExpr(
        "*",
        "explode(sequence(grid_column, if(odd_beyond, next_border - 1, grid_column))) AS filled_column",
    )
    return filled_cells.selectExpr(
        *(f"{key} AS polygon_{key}" for key in scope),
        "level",
        "grid_row",
        "filled_column AS grid_column",
        "if(filled_column = grid_column, edges, array()) AS edges",
        "odd_beyond",
        "copies",
        *label_columns,
    )
