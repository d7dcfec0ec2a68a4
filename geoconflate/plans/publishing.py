"""Jobs that publish a build as the street lists used by search."""

from pyspark.sql import DataFrame, SparkSession

from geoconflate.conventions import DEFAULT_CONVENTIONS, Conventions
from geoconflate.operators import gazetteer, tiles
from geoconflate.operators.street_index import StreetIndex
from geoconflate.plans import region
from geoconflate.plans.conflation import Conflation
from geoconflate.session import run_in_parallel
from geoconflate.sources.downloads import read_downloads
from geoconflate.sources.tables import Tables
from geoconflate.storage.output import new_version
from geoconflate.storage.scratch import materialize


def publish_town_gazetteers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Build the gazetteer, publish it per town as `published_streets.parquet`, and return its houses by town.

    The search index is also written, so search jobs can use `out_dir` as a data directory. A house on a border is
    published in both towns. Houses outside all towns are returned with a null town and written to `houses_in_no_town`.
    """
    with new_version(spark, out_dir) as output:
        build = Conflation.over(spark, data_dir, conventions)
        houses = region.write_gazetteer(build.gazetteer, output)
        return region.publish_towns(
            houses, build.inputs["boundaries"], conventions.town_level, output
        )


def build_search_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, buckets: int = 0
) -> DataFrame:
    """Precompute the search index for all towns, write it with the street lists, and return the stored street tokens.

    Search jobs with `out_dir` as their first data directory skip indexing and read only the queried towns' buckets.
    If `buckets` is 0, the bucket count is derived from the data. Unnamed entries are written to `skipped_entries`.
    """
    entries = Tables(spark, data_dir)["published_streets"]
    with new_version(spark, out_dir) as output:
        index, _ = run_in_parallel(
            spark,
            lambda: StreetIndex.of(entries).write(output.folder, buckets),
            lambda: output.save(
                "skipped_entries", gazetteer.get_unsearchable_keys(entries)
            ),
        )
        return index.tokens()


def build_region_from_downloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Build a region's exports and street lists from its archives and map extracts, and return the gazetteer's houses.

    Boundaries, registers and rules are read from `data_dir`. Load failures are written to `quarantine`.
    """
    with new_version(spark, out_dir) as output:
        files = read_downloads(spark, data_dir, files_dir)
        return region.build_region(files, Tables(spark, data_dir), output, conventions)


def build_with_map_districts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Build the gazetteer using district boundaries derived from the updated map, and return its houses.

    The downloads are merged into the address and map tables in `data_dir`, which may be empty or missing. No polygon
    table is required. Writes the exports plus `boundaries.parquet`, `skipped_boundaries` and `quarantine`.
    """
    with new_version(spark, out_dir) as output:
        files = read_downloads(spark, data_dir, files_dir)
        return region.build_with_map_boundaries(
            files, Tables(spark, data_dir), output, conventions
        )


def tile_street_lists(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    houses_per_tile: int = tiles.HOUSES_PER_TILE,
) -> DataFrame:
    """Split each town's street list into an index and small map tiles, and return house counts per street and tile.

    `street_index_json` has one JSON line per town, and `tiles_json` has one per town and tile.
    """
    entries = Tables(spark, data_dir)["published_streets"]
    with new_version(spark, out_dir) as output:
        tiled_houses = materialize(
            tiles.assign_houses_to_tiles(entries, houses_per_tile)
        )
        street_tiles = output.save(
            "street_tiles", tiles.count_houses_per_street_tile(entries, tiled_houses)
        )
        run_in_parallel(
            spark,
            lambda: tiles.build_tile_documents(tiled_houses).write.json(
                output.path("tiles_json")
            ),
            lambda: tiles.build_street_indexes(entries, street_tiles).write.json(
                output.path("street_index_json")
            ),
        )
        return street_tiles
