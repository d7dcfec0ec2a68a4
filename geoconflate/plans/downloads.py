"""Jobs that ingest downloaded files and merge them into the stored tables.

The loaders read the `downloads` table in the data directory, or the files under `files_dir` if provided.
"""

import warnings

from pyspark.sql import DataFrame, SparkSession

from geoconflate import schemas
from geoconflate.incremental.stored_addresses import AddressStore
from geoconflate.incremental.stored_map import MapStore
from geoconflate.incremental.tables import AppendTable
from geoconflate.operators import deliveries
from geoconflate.operators.boundaries import assemble_boundaries
from geoconflate.operators.map_features import MapTables
from geoconflate.operators.profiles import count_table_rows
from geoconflate.plans.region import RegionSources
from geoconflate.session import run_in_parallel
from geoconflate.sources import archives, map_extracts, places
from geoconflate.sources.csv_files import read_csv
from geoconflate.sources.downloads import (
    PROBLEM_SCHEMA,
    read_downloads,
    filter_by_suffix,
)
from geoconflate.sources.registers import read_register_files
from geoconflate.sources.tables import Tables
from geoconflate.storage.output import Output, new_version
from geoconflate.storage.scratch import short_lived_scratch


def load_address_archives(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Append new archives to the `delivered` table and their load errors to `quarantine`.

    Each run first records the archives it will load in a manifest. If it is interrupted, the next run completes
    that batch before loading new archives, so each archive is loaded exactly once.
    """
    output = Output(spark, out_dir)
    manifest = AppendTable(spark, output.path("claimed_archives"), "file_path string")
    quarantine = AppendTable(spark, output.path("quarantine"), PROBLEM_SCHEMA)
    delivered = AppendTable(
        spark, output.path("delivered"), archives.ARCHIVE_ROW_SCHEMA
    )

    files = filter_by_suffix(
        read_downloads(spark, data_dir, files_dir, archives.ARCHIVE_SUFFIX),
        archives.ARCHIVE_SUFFIX,
    )
    new_files = files.select("file_path").join(
        manifest.read(), "file_path", "left_anti"
    )
    if not new_files.isEmpty():
        manifest.append(new_files, manifest.next_batch())
    for batch in range(delivered.next_batch(), manifest.next_batch()):
        with short_lived_scratch(spark):
            batch_files = files.join(
                manifest.read_batches([batch]), "file_path", "left_semi"
            )
            loaded = archives.read_address_archives(batch_files)
            quarantine.append(loaded.problems, batch)
            delivered.append(loaded.rows, batch)
    return delivered.read()


def load_map_extracts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Load PBF extracts into the four map tables and `extract_problems`, and return one row per entity."""
    loaded = map_extracts.read_map_extracts(
        read_downloads(spark, data_dir, files_dir, map_extracts.EXTRACT_SUFFIX)
    )
    with new_version(spark, out_dir) as output:
        output.save_all(
            {
                **map_extracts.to_map_tables(loaded.rows),
                "extract_problems": loaded.problems,
            }
        )
    tags_expr = "sort_array(transform(map_entries(tags), tag -> concat(tag.key, '=', tag.value))) AS tags"
    return loaded.rows.selectExpr(
        "file_path",
        "kind",
        "id",
        "version",
        "tstamp",
        "lon",
        "lat",
        tags_expr,
        "members",
    )


def layer_places(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Parse GeoJSON layers into searchable places, writing skipped files and features to `layer_problems`."""
    loaded = places.read_layer_places(
        read_downloads(spark, data_dir, files_dir, places.LAYER_SUFFIX)
    )
    with new_version(spark, out_dir) as output:
        output.save("layer_problems", loaded.problems)
    return loaded.rows


def record_places(
    spark: SparkSession,
    data_dir: str,
    files_dir: str | None = None,
    title_path: str = "info.label.title",
    pair_path: str = "loc",
    lat_path: str = "lat",
    lon_path: str = "lon",
) -> DataFrame:
    """Parse arrays of nested JSON records into searchable places, extracting title and location by dotted path."""
    files = read_downloads(spark, data_dir, files_dir, places.RECORDS_SUFFIX)
    return places.read_record_places(
        files, title_path, pair_path, lat_path, lon_path
    ).rows


def import_sources(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
    register_files: str | None = None,
    rules_csv: str | None = None,
) -> DataFrame:
    """Ingest raw downloads into an input data directory for the build, and return each table's row_count.

    Addresses come from the archives, and the map and its boundaries from the extracts. Records and entities are
    deduplicated to their latest version. Registers and rules are read from the given JSON and CSV files, falling
    back to the tables in `data_dir`. Load failures are written to `quarantine` and `skipped_boundaries`.
    """
    tables = Tables(spark, data_dir)
    registers = (
        read_register_files(spark, register_files)
        if register_files
        else tables["rename_registers"]
    )
    rules = (
        read_csv(spark, rules_csv, schemas.TABLE_SCHEMAS["curated_rules"])
        if rules_csv
        else tables["curated_rules"]
    )
    with new_version(spark, out_dir) as output:
        sources = RegionSources.load(read_downloads(spark, data_dir, files_dir))
        boundaries = assemble_boundaries(MapTables.of(sources.tables))
        imported = {
            **sources.tables,
            "boundaries": boundaries.polygons.select("name", "admin_level", "rings"),
            "rename_registers": registers,
            "curated_rules": rules,
            "quarantine": sources.problems,
            "skipped_boundaries": boundaries.skipped,
        }
        saved = dict(
            zip(
                imported,
                output.save_all(
                    {f"{name}.parquet": df for name, df in imported.items()}
                ),
            )
        )
    if saved["boundaries"].isEmpty():
        warnings.warn(
            "The extracts hold no boundary, so a build needs district polygons from elsewhere.",
            stacklevel=2,
        )
    return count_table_rows(saved, "table_name")


def _read_delivered_addresses(downloads: DataFrame) -> DataFrame:
    addresses = archives.read_address_archives(downloads).rows
    return addresses.join(downloads.select("file_path", "modified_at"), "file_path")


def address_delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the addresses added, removed, relabelled or moved by each city's latest delivery, before merging."""
    tables = Tables(spark, data_dir)
    return deliveries.diff_deliveries(
        tables["addresses"], _read_delivered_addresses(tables["downloads"])
    )


def upsert_address_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the deliveries into the stored `addresses` table, keyed by city and id, and return that table.

    Delivered rows with a missing key are written to `keyless_rows`.
    """
    tables = Tables(spark, data_dir)
    store = AddressStore(spark, Output(spark, out_dir).folder)
    with short_lived_scratch(spark):
        delivered, _ = run_in_parallel(
            spark,
            lambda: _read_delivered_addresses(tables["downloads"]),
            lambda: store.initialise(tables["addresses"]),
        )
        store.merge(delivered)
    return store.table.read().select(*schemas.ADDRESS_COLUMNS, "file_path")


def merge_map_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the extracts into stored copies of the map tables, and return a summary of every entity."""
    tables = Tables(spark, data_dir)
    store = MapStore(spark, Output(spark, out_dir).folder)
    with short_lived_scratch(spark):
        extracts, _ = run_in_parallel(
            spark,
            lambda: map_extracts.read_map_extracts(tables["downloads"]),
            lambda: store.initialise(MapTables.of(tables)),
        )
        store.merge(extracts.rows)
    return store.summary()
