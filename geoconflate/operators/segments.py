"""Nearest line segment search implemented as an equi-join on grid cells."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from geoconflate.functions.geometry import METRES_PER_DEGREE, segment_distance_m
from geoconflate.operators.joins import salted_block_join
from geoconflate.storage.scratch import materialize

TIE_TOLERANCE_M = 0.001

_ENDPOINT_COLUMNS = ("x1", "y1", "x2", "y2")


def find_nearest_segment(
    points: DataFrame, segments: DataFrame, max_distance_m: float
) -> DataFrame:
    """Return the nearest segment within `max_distance_m`, if any, for each distinct valid (lon, lat).

    `segments` has endpoints (x1, y1) and (x2, y2); its other columns are labels. The result has lon, lat, the
    labels and distance_m. Distances within 1 mm of the minimum are ties, broken by ascending label order.
    """
    label_columns_sql = ", ".join(
        column for column in segments.columns if column not in _ENDPOINT_COLUMNS
    )
    buffer_deg = 1.001 * max(max_distance_m, 1.0) / METRES_PER_DEGREE
    cell_height = 2 * buffer_deg
    # Grid columns widen towards the poles so that a cell's ground width is never less than its height.
    cell_width_sql = f"({cell_height}d / greatest(cos(radians((abs(grid_row + 0.5d) + 0.5d) * {cell_height}d)), 1e-12))"

    point_cells = (
        points.select("lon", "lat")
        .distinct()
        .selectExpr("*", f"floor(lat / {cell_height}d) AS grid_row")
    )
    point_cells = point_cells.selectExpr(
        "lon", "lat", f"xxhash64(grid_row, floor(lon / {cell_width_sql})) AS block"
    )
    distinct_segments = segments.groupBy(*_ENDPOINT_COLUMNS).agg(
        expr(f"min(struct({label_columns_sql})) AS label")
    )
    candidates = salted_block_join(
        point_cells,
        materialize(
            _explode_segments_to_cells(
                distinct_segments, buffer_deg, cell_height, cell_width_sql
            )
        ),
    )

    in_range = candidates.withColumn("distance_m", segment_distance_m()).filter(
        f"distance_m <= {max_distance_m}d"
    )
    with_min_distance = in_range.selectExpr(
        "*", "min(distance_m) OVER (PARTITION BY lon, lat) AS least_m"
    )
    ties_by_point = with_min_distance.filter(
        f"distance_m <= least_m + {TIE_TOLERANCE_M}d"
    ).groupBy("lon", "lat")
    nearest = ties_by_point.agg(expr("min(struct(label, distance_m)) AS best"))
    return materialize(nearest.select("lon", "lat", "best.label.*", "best.distance_m"))


def _explode_segments_to_cells(
    segments: DataFrame, buffer_deg: float, cell_height: float, cell_width_sql: str
) -> DataFrame:
    """Explode each segment to the cells within its buffer, one grid row at a time, so cost scales with its length."""
    finite_segments = segments.filter(
        "abs(x1) + abs(y1) + abs(x2) + abs(y2) < double('Infinity')"
    )
    min_row_sql = (
        f"floor({_clamp(f'least(y1, y2) - {buffer_deg}d', -90, 90)} / {cell_height}d)"
    )
    max_row_sql = f"floor({_clamp(f'greatest(y1, y2) + {buffer_deg}d', -90, 90)} / {cell_height}d)"
    grid_rows = finite_segments.selectExpr(
        "*", f"explode(sequence({min_row_sql}, {max_row_sql})) AS grid_row"
    )

    def interpolate_lon(lat_sql: str, horizontal_lon_sql: str) -> str:
        return f"if(y1 = y2, {horizontal_lon_sql}, x1 + (x2 - x1) * {_clamp(f'try_divide({lat_sql} - y1, y2 - y1)', 0, 1)})"

    lon_spans = grid_rows.selectExpr(
        "*",
        f"{interpolate_lon(f'grid_row * {cell_height}d - {buffer_deg}d', 'x1')} AS enters",
        f"{interpolate_lon(f'(grid_row + 1) * {cell_height}d + {buffer_deg}d', 'x2')} AS leaves",
        f"{cell_width_sql} AS width",
    )
    min_column_sql = (
        f"floor({_clamp('least(enters, leaves) - width / 2', -180, 180)} / width)"
    )
    max_column_sql = (
        f"floor({_clamp('greatest(enters, leaves) + width / 2', -180, 180)} / width)"
    )
    cells = lon_spans.selectExpr(
        "*", f"explode(sequence({min_column_sql}, {max_column_sql})) AS grid_column"
    )
    return cells.selectExpr(
        *_ENDPOINT_COLUMNS, "label", "xxhash64(grid_row, grid_column) AS block"
    )


def _clamp(value_sql: str, low: int, high: int) -> str:
    return f"least({high}d, greatest({low}d, {value_sql}))"
