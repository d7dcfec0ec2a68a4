"""Jobs that build the address database: the two exported tables and the gazetteer."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from geoconflate.conventions import DEFAULT_CONVENTIONS, Conventions
from geoconflate.incremental.stored_addresses import AddressStore
from geoconflate.operators import profiles, street_names
from geoconflate.plans.conflation import INPUT_TABLES, Conflation
from geoconflate.plans.downloads import upsert_address_deliveries
from geoconflate.plans.refresh import StoredGazetteer
from geoconflate.plans.region import export_gazetteer
from geoconflate.session import run_in_parallel
from geoconflate.sources import exports
from geoconflate.sources.tables import Tables
from geoconflate.storage.output import Output, ResumableRun, new_version
from geoconflate.storage.scratch import short_lived_scratch

STAGES = (
    "renames",
    "map_names",
    "located",
    "rejected",
    "homonyms",
    "qualified",
    "matches",
    "updated",
    "streets",
    "gazetteer",
)


def map_street_names(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Extract the distinct street names from the map, with their Russian, English and former names."""
    return Conflation.over(spark, data_dir, conventions).map_names


def conflate_addresses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Update every valid address to its current street name and export the result to `addresses_csv`.

    Also writes the `rejected`, `homonyms`, `matches` and `updated` tables.
    """
    with new_version(spark, out_dir) as output:
        build = Conflation.over(
            spark,
            data_dir,
            conventions,
            output,
            "rejected",
            "homonyms",
            "matches",
            "updated",
        )
        exports.write_address_export(build.updated, output.path("addresses_csv"))
        return build.updated


def export_street_names(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Export every current street and its alternate names to `streets_csv`, and return the streets."""
    with new_version(spark, out_dir) as output:
        streets = Conflation.over(
            spark, data_dir, conventions, output, "streets"
        ).streets
        exports.write_street_export(streets, output.path("streets_csv"))
        return streets


def street_dictionary(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Select one record of alternate names per street for use in the gazetteer."""
    return Conflation.over(spark, data_dir, conventions).dictionary


def lost_old_names(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Find renamed streets that are not searchable by their former name."""
    build = Conflation.over(spark, data_dir, conventions)
    return street_names.find_lost_old_names(
        build.matches, build.dictionary, build.map_names
    )


def build_gazetteer(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Export addresses and streets, combine the two exports into `gazetteer_json`, and return its houses."""
    with new_version(spark, out_dir) as output:
        return export_gazetteer(Conflation.over(spark, data_dir, conventions), output)


def rebuild_address_database(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    resume: bool = False,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Run the full build, write every stage and all three exports, and return each stage's row_count.

    Input schemas are validated before anything is written. With `resume`, steps completed by the latest run in
    `out_dir` are skipped. The previous output remains the current version until the build completes.
    """
    tables = Tables(spark, data_dir)
    tables.check(*INPUT_TABLES)
    with ResumableRun.start(spark, out_dir, resume) as run:
        build = Conflation(tables, run.table, conventions)
        writers = {
            "addresses_csv": lambda path: exports.write_address_export(
                build.updated, path, mode="overwrite"
            ),
            "streets_csv": lambda path: exports.write_street_export(
                build.streets, path, mode="overwrite"
            ),
            "gazetteer_json": lambda path: exports.write_gazetteer(
                build.gazetteer, path, mode="overwrite"
            ),
        }
        stage_tasks = [partial(getattr, build, name) for name in STAGES]
        run_in_parallel(
            spark,
            *stage_tasks,
            *(partial(run.once, name, write) for name, write in writers.items())
        )
        return profiles.count_table_rows(
            {name: getattr(build, name) for name in STAGES}, "stage", run.rows_written
        )


def refresh_gazetteer(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Upsert new deliveries, incrementally refresh the `gazetteer` table, and return the changed houses.

    The first run initialises the gazetteer from the pre-merge addresses. Only changed streets are written, and
    streets with no remaining houses are deleted. The job is idempotent.
    """
    output = Output(spark, out_dir)
    build = Conflation.over(spark, data_dir, conventions)
    store = StoredGazetteer(output, AddressStore(spark, output.folder).table, build)
    with short_lived_scratch(spark):
        run_in_parallel(
            spark,
            store.initialise,
            lambda: upsert_address_deliveries(spark, data_dir, output.folder),
        )
        return store.refresh()
