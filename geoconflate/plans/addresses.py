"""Jobs that assign input addresses to districts, validate them and group them."""

from pyspark.sql import DataFrame, SparkSession

from geoconflate import schemas
from geoconflate.conventions import DEFAULT_CONVENTIONS, Conventions
from geoconflate.operators import (
    districts,
    homonyms,
    profiles,
    quality,
    street_clusters,
)
from geoconflate.plans.conflation import Conflation
from geoconflate.sources.csv_files import read_csv, write_csv
from geoconflate.sources.tables import Tables
from geoconflate.storage.output import new_version


def validate_districts(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Report which district polygons are valid for locating addresses, and why the others are not."""
    return districts.validate_districts(
        Tables(spark, data_dir)["boundaries"], conventions.district_level
    )


def locate_addresses(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Assign every complete address to the districts that cover it."""
    pipeline = Conflation.over(spark, data_dir, conventions)
    return districts.assign_districts(pipeline.inputs["addresses"], pipeline.districts)


def district_overlaps(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Find districts that cover the same addresses, which makes their streets look like homonyms."""
    return districts.count_district_overlaps(
        locate_addresses(spark, data_dir, conventions)
    )


def nearest_district(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Match addresses outside every district to the nearest district within their position error."""
    tables = Tables(spark, data_dir)
    polygons = districts.select_districts(
        tables["boundaries"], conventions.district_level
    )
    return districts.find_nearest_district(tables["addresses"], polygons)


def duplicate_address_groups(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Find house numbers that occur more than once on a street within one district."""
    return quality.find_duplicate_groups(locate_addresses(spark, data_dir, conventions))


def rejected_addresses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Quarantine blocklisted addresses and every copy of a duplicated address in the `rejected` table."""
    with new_version(spark, out_dir) as output:
        return Conflation.over(
            spark, data_dir, conventions, output, "rejected"
        ).rejected


def clean_addresses(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """List the located addresses that were not rejected."""
    return Conflation.over(spark, data_dir, conventions).clean


def address_loss_report(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Count the input addresses per city by outcome: kept, or the reason they were dropped."""
    pipeline = Conflation.over(spark, data_dir, conventions)
    return quality.count_address_outcomes(
        pipeline.inputs["addresses"], pipeline.districts, pipeline.rejected
    )


def homonym_streets(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Find names shared by multiple streets."""
    return homonyms.find_homonym_streets(clean_addresses(spark, data_dir, conventions))


def multi_district_homonyms(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Report homonyms found in three or more districts, where an override is most likely needed."""
    pipeline = Conflation.over(spark, data_dir, conventions)
    return homonyms.multi_district_report(pipeline.clean, pipeline.homonyms)


def suggest_district_overrides(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Suggest override rules for same-named streets that continue across a district boundary."""
    pipeline = Conflation.over(spark, data_dir, conventions)
    return homonyms.suggest_overrides(
        pipeline.clean, pipeline.homonyms, pipeline.rules.overrides
    )


def qualify_addresses(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Disambiguate same-named streets by adding a qualifying district to their addresses."""
    return Conflation.over(spark, data_dir, conventions).qualified


def street_keys(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """List the distinct streets, by name and qualifying district, with their address counts."""
    return Conflation.over(spark, data_dir, conventions).keys


def similar_street_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of street names within a city that are likely spelling variants of the same street."""
    return street_clusters.similar_street_names(Tables(spark, data_dir)["addresses"])


def street_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling variant of a street within a city to the most frequent one."""
    return street_clusters.spelling_clusters(Tables(spark, data_dir)["addresses"])


def cluster_physical_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the houses of each street name into physical streets using only spatial proximity."""
    return street_clusters.physical_streets(Tables(spark, data_dir)["addresses"])


def approx_address_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct street and house counts per region and overall."""
    return profiles.approx_address_counts(Tables(spark, data_dir)["addresses"])


def address_csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the address table as CSV to `addresses_csv` and read it back."""
    with new_version(spark, out_dir) as output:
        write_csv(Tables(spark, data_dir)["addresses"], output.path("addresses_csv"))
        return read_csv(spark, output.path("addresses_csv"), schemas.ADDRESSES_SCHEMA)
