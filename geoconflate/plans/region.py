"""The first and last stages of a build: ingesting a region's downloads and publishing its gazetteer."""

from collections import ChainMap
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from geoconflate import schemas
from geoconflate.conventions import Conventions
from geoconflate.incremental.stored_map import merge_extracts
from geoconflate.operators import districts, gazetteer, street_names
from geoconflate.operators.boundaries import assemble_boundaries
from geoconflate.operators.deliveries import HAS_KEY, upsert_deliveries
from geoconflate.operators.map_features import MapTables
from geoconflate.operators.polygons import PolygonIndex
from geoconflate.operators.street_index import StreetIndex
from geoconflate.plans.conflation import Conflation
from geoconflate.session import run_in_parallel
from geoconflate.sources import archives, exports, map_extracts
from geoconflate.sources.tables import Tables, empty_table
from geoconflate.storage.output import Output
from geoconflate.storage.scratch import materialize

UPDATED_TABLES = ("addresses", *schemas.MAP_TABLES)


@dataclass(frozen=True)
class RegionSources:
    """The `UPDATED_TABLES` with the latest version of each address record and map entity, plus any load `problems`."""

    tables: dict[str, DataFrame]
    problems: DataFrame

    @classmethod
    def load(
        cls,
        files: DataFrame,
        existing_tables: Mapping[str, DataFrame] | None = None,
        with_geometry: bool = True,
    ) -> "RegionSources":
        """Merge downloaded archives and extracts into any `existing_tables`. File order and duplicates have no effect.

        If `with_geometry` is false, only way and relation tags are decoded, which is sufficient for street names.
        """
        spark = files.sparkSession
        existing_tables = existing_tables or {
            name: empty_table(spark, name) for name in UPDATED_TABLES
        }

        def load_addresses() -> tuple[dict[str, DataFrame], DataFrame]:
            loaded = archives.read_address_archives(files)
            delivered = loaded.rows.join(
                files.select("file_path", "modified_at"), "file_path"
            )
            missing_key_problems = loaded.rows.filter(f"NOT ({HAS_KEY})").selectExpr(
                "file_path",
                "'no_key' AS problem",
                f"to_json(struct({', '.join(schemas.ADDRESS_COLUMNS)})) AS detail",
            )
            addresses = materialize(
                upsert_deliveries(existing_tables["addresses"], delivered)
            )
            return {"addresses": addresses}, loaded.problems.unionByName(
                missing_key_problems
            )

        def load_map() -> tuple[dict[str, DataFrame], DataFrame]:
            read_options = (
                {}
                if with_geometry
                else {"kinds": ("way", "relation"), "with_members": False}
            )
            extracts = map_extracts.read_map_extracts(files, **read_options)
            return merge_extracts(existing_tables, extracts.rows), extracts.problems

        (addresses, address_problems), (map_tables, map_problems) = run_in_parallel(
            spark, load_addresses, load_map
        )
        return cls(addresses | map_tables, address_problems.unionByName(map_problems))


def export_gazetteer(build: Conflation, output: Output) -> DataFrame:
    """Export addresses and streets, combine the two exports into `gazetteer_json`, and return its houses as stored.

    The traced address export is used because its two extra columns are tie-breakers for conflicting addresses.
    Neither export is sorted, since combining them does not depend on row order.
    """
    spark = output.spark
    addresses_csv = output.path("traced_addresses_csv")
    streets_csv = output.path("streets_csv")

    def export_addresses() -> DataFrame:
        exports.write_address_export(
            build.updated, addresses_csv, traced=True, ordered=False
        )
        return exports.read_address_export(spark, addresses_csv, traced=True)

    def export_streets() -> DataFrame:
        exports.write_street_export(build.streets, streets_csv, ordered=False)
        return street_names.street_dictionary(
            exports.read_street_export(spark, streets_csv)
        )

    houses = gazetteer.build_gazetteer_houses(
        *run_in_parallel(spark, export_addresses, export_streets), build.conventions
    )
    return write_gazetteer(gazetteer.nest_houses(houses), output)


def write_gazetteer(entries: DataFrame, output: Output) -> DataFrame:
    """Write the entries to `gazetteer_json`, and return its houses as stored."""
    exports.write_gazetteer(entries, output.path("gazetteer_json"))
    return gazetteer.flatten_entries(
        exports.read_gazetteer(output.spark, output.path("gazetteer_json"))
    )


def publish_towns(
    houses: DataFrame, boundaries: DataFrame, town_level: str, output: Output
) -> DataFrame:
    """Write and index the street lists of the towns that cover the `houses`, and return the houses with their towns."""
    towns = PolygonIndex(
        districts.select_districts(boundaries, town_level).withColumnRenamed(
            "district", "town"
        )
    )
    # Repartition by entry key so that deduplication and nesting share a single shuffle.
    located_houses = towns.cover(houses, with_misses=True).repartition(
        *gazetteer.ENTRY_KEY
    )
    entries = materialize(gazetteer.nest_houses(located_houses.distinct()))
    unmatched_houses = gazetteer.flatten_entries(
        entries.filter("town IS NULL").drop("town")
    )
    index, uncovered_houses = run_in_parallel(
        output.spark,
        lambda: StreetIndex.of(entries.filter("town IS NOT NULL")).write(output.folder),
        lambda: output.save(
            "houses_in_no_town", towns.uncovered(unmatched_houses, are_misses=True)
        ),
    )
    return gazetteer.flatten_entries(index.entries).unionByName(
        uncovered_houses, allowMissingColumns=True
    )


def build_region(
    files: DataFrame,
    tables: Mapping[str, DataFrame],
    output: Output,
    conventions: Conventions,
) -> DataFrame:
    """Build and publish from downloaded `files` and the boundaries, registers and rules in `tables`. Return houses."""
    sources = RegionSources.load(files, with_geometry=False)
    output.save("quarantine", sources.problems)
    houses = export_gazetteer(
        Conflation(ChainMap(sources.tables, tables), conventions=conventions), output
    )
    publish_towns(houses, tables["boundaries"], conventions.town_level, output)
    return houses


def build_with_map_boundaries(
    files: DataFrame, tables: Tables, output: Output, conventions: Conventions
) -> DataFrame:
    """Merge the downloaded `files` into `tables`, build using map-derived districts, and return the houses."""
    sources = RegionSources.load(
        files, {name: tables.or_empty(name) for name in UPDATED_TABLES}
    )
    assembled = assemble_boundaries(MapTables.of(sources.tables))
    polygons = assembled.polygons.select("name", "admin_level", "rings")
    boundaries, *_ = output.save_all(
        {
            "boundaries.parquet": polygons,
            "skipped_boundaries": assembled.skipped,
            "quarantine": sources.problems,
        }
    )
    inputs = ChainMap({"boundaries": boundaries}, sources.tables, tables)
    return export_gazetteer(Conflation(inputs, conventions=conventions), output)
