"""Partition each town's houses into Web Mercator tiles small enough to load on a mobile client."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from geoconflate.operators.gazetteer import ENTRY_KEY, filter_searchable_entries
from geoconflate.storage.scratch import materialize

HOUSES_PER_TILE = 200
MAX_ZOOM = 18
TILE_KEY_COLUMNS = ["zoom", "x", "y"]

_CELL_KEY_COLUMNS = ["town", "cell_x", "cell_y"]


def assign_houses_to_tiles(
    entries: DataFrame, houses_per_tile: int = HOUSES_PER_TILE
) -> DataFrame:
    """Return one row per house of the searchable entries: (town, street_key, number, point, zoom, x, y).

    Each house is assigned to the coarsest tile with at most `houses_per_tile` of its town's points, falling back to
    its tile at `MAX_ZOOM`. The tile is null for missing or out-of-bounds points. Counts are pre-aggregated per cell
    (a tile at `MAX_ZOOM`), so the points of a hotspot or a large town are never collected in one task.
    """
    in_bounds_sql = "abs(lat) <= 85 AND lon >= -180 AND lon < 180"
    houses = filter_searchable_entries(entries).selectExpr(
        *ENTRY_KEY, "explode(h) AS (number, point)"
    )
    house_cells = houses.selectExpr(
        "*", "get(point, 0) AS lat", "get(point, 1) AS lon"
    ).selectExpr(
        *houses.columns,
        f"if({in_bounds_sql}, floor({2**MAX_ZOOM} * (lon + 180) / 360), NULL) AS cell_x",
        f"if({in_bounds_sql}, floor({2**MAX_ZOOM} * (1 - ln(tan(radians(lat)) + sec(radians(lat))) / pi()) / 2), NULL) cell_y",
    )
    cell_counts = materialize(
        house_cells.dropna(subset=_CELL_KEY_COLUMNS).groupBy(*_CELL_KEY_COLUMNS).count()
    )
    ancestor_tiles = _with_tile_coords(
        cell_counts.selectExpr("*", f"explode(sequence(0, {MAX_ZOOM - 1})) AS zoom")
    )
    oversized_tiles = (
        ancestor_tiles.groupBy("town", *TILE_KEY_COLUMNS)
        .agg(F.sum("count").alias("load"))
        .filter(col("load") > houses_per_tile)
    )
    cell_zooms = (
        ancestor_tiles.join(
            materialize(oversized_tiles), ["town", *TILE_KEY_COLUMNS], "left"
        )
        .groupBy(*_CELL_KEY_COLUMNS)
        .agg(expr("int(count(load)) zoom"))
    )
    return _with_tile_coords(
        house_cells.join(materialize(cell_zooms), _CELL_KEY_COLUMNS, "left")
    ).select(*houses.columns, *TILE_KEY_COLUMNS)


def _with_tile_coords(cells: DataFrame) -> DataFrame:
    return cells.selectExpr(
        "*",
        *(
            f"int(shiftright(cell_{axis}, {MAX_ZOOM} - zoom)) AS {axis}"
            for axis in "xy"
        ),
    )


def count_houses_per_street_tile(
    entries: DataFrame, tiled_houses: DataFrame
) -> DataFrame:
    """Count houses per searchable entry and tile. An entry without houses gets a null tile and a house_count of 0."""
    counts = tiled_houses.groupBy(*ENTRY_KEY, *TILE_KEY_COLUMNS).agg(
        count("*").alias("house_count")
    )
    return (
        filter_searchable_entries(entries)
        .select(*ENTRY_KEY)
        .join(counts, ENTRY_KEY, "left")
        .fillna({"house_count": 0})
    )


def build_tile_documents(tiled_houses: DataFrame) -> DataFrame:
    """Return one row per town and tile, with a sorted `houses` array."""
    return tiled_houses.groupBy("town", *TILE_KEY_COLUMNS).agg(
        expr("sort_array(collect_list(struct(street_key, number, point))) houses")
    )


def build_street_indexes(entries: DataFrame, street_tiles: DataFrame) -> DataFrame:
    """Return one row per town, with a `streets` array of names and per-tile house counts but no house records."""
    tiles_agg = expr(
        "sort_array(collect_list(if(house_count > 0, struct(zoom, x, y, house_count), NULL))) AS tiles"
    )
    streets = entries.join(street_tiles.groupBy(*ENTRY_KEY).agg(tiles_agg), ENTRY_KEY)
    return streets.groupBy("town").agg(
        expr("sort_array(collect_list(struct(street_key, alt, tiles))) AS streets")
    )
