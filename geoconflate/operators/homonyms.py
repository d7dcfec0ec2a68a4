"""Detect homonyms (different streets that share a name) and disambiguate them by district."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from geoconflate.operators.key_filter import left_join
from geoconflate.operators.proximity import touching_groups
from geoconflate.storage.scratch import materialize


def find_homonym_streets(clean_addresses: DataFrame) -> DataFrame:
    """Return the streets on which at least one house number occurs in multiple districts."""
    # Hashing keeps the aggregation buffer fixed-width, which avoids sorting all addresses.
    in_multiple_districts = expr(
        "min(xxhash64(district)) != max(xxhash64(district)) AS in_several"
    )
    return (
        clean_addresses.groupBy("street", "number")
        .agg(in_multiple_districts)
        .filter("in_several")
        .select("street")
        .distinct()
    )


def multi_district_report(
    clean_addresses: DataFrame, homonyms: DataFrame, district_threshold: int = 2
) -> DataFrame:
    """Return homonyms found in more than `district_threshold` districts, with the sorted district list and count."""
    homonym_districts = count_addresses_by_street_district(clean_addresses).join(
        homonyms, "street", "left_semi"
    )
    report = homonym_districts.groupBy("street").agg(
        expr("array_join(sort_array(collect_list(district)), ',') AS districts"),
        expr("count(*) AS district_count"),
    )
    return report.filter(f"district_count > {district_threshold}")


def count_addresses_by_street_district(clean_addresses: DataFrame) -> DataFrame:
    """Count addresses per street and district: (street, district, address_count)."""
    return clean_addresses.groupBy("street", "district").agg(
        expr("count(*) AS address_count")
    )


def build_street_labels(
    clean_addresses: DataFrame, homonyms: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Return the qualifying district per street and containing district: (street, located_in, district, address_count).

    `district` is null unless the street is a homonym, so a street's values are either all null or all non-null. An
    override replaces the containing district with another one; conflicting overrides produce one row each.
    """
    flagged = count_addresses_by_street_district(clean_addresses).join(
        homonyms.selectExpr("street", "true AS is_homonym"), "street", "left"
    )
    homonym_overrides = overrides.selectExpr("*", "true AS is_homonym")
    return flagged.join(
        homonym_overrides, ["street", "district", "is_homonym"], "left"
    ).selectExpr(
        "street",
        "district AS located_in",
        "if(is_homonym, coalesce(district_ref, district), NULL) AS district",
        "address_count",
    )


def get_street_keys(labels: DataFrame) -> DataFrame:
    """Return each distinct street name and qualifying district with its total address_count."""
    return labels.groupBy("street", "district").agg(
        expr("sum(address_count) AS address_count")
    )


def add_qualifying_district(clean_addresses: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each address's district with its qualifying district from `labels`.

    The join key includes the containing district to reduce skew from common street names. Most labels have no
    qualifying district, so their addresses do not need the join.
    """
    addresses = clean_addresses.withColumnRenamed("district", "located_in")
    return left_join(
        addresses, labels.filter("district IS NOT NULL"), ["street", "located_in"]
    ).select(*clean_addresses.columns)


def suggest_overrides(
    clean_addresses: DataFrame,
    homonyms: DataFrame,
    overrides: DataFrame,
    radius_m: float = 100.0,
) -> DataFrame:
    """Propose an override wherever a homonym continues into an adjacent district that has more of its addresses.

    Two districts are adjacent on a street if two of its addresses, one in each, are within `radius_m`. A district
    maps to its largest neighbour, with ties broken by minimum name. `has_rule` flags proposals already in `overrides`.
    """
    homonym_addresses = clean_addresses.join(homonyms, "street", "left_semi")
    address_counts = materialize(count_addresses_by_street_district(homonym_addresses))
    neighbours = touching_groups(
        homonym_addresses, radius_m, "street", "district"
    ).selectExpr(
        "street",
        "stack(2, group_a, group_b, group_b, group_a) AS (district, district_ref)",
    )
    largest_neighbours = (
        neighbours.join(
            address_counts.toDF("street", "district_ref", "ref_count"),
            ["street", "district_ref"],
        )
        .groupBy("street", "district")
        .agg(
            expr(
                "min(struct(-ref_count AS by_size, district_ref, ref_count)) AS largest"
            )
        )
        .select("street", "district", "largest.district_ref", "largest.ref_count")
    )
    proposals = largest_neighbours.join(address_counts, ["street", "district"]).filter(
        "ref_count > address_count OR (ref_count = address_count AND district_ref < district)"
    )
    flagged = proposals.join(
        overrides.selectExpr("*", "true AS ruled"), overrides.columns, "left"
    )
    return flagged.selectExpr(
        "street",
        "district",
        "district_ref",
        "address_count",
        "ref_count",
        "ruled IS NOT NULL AS has_rule",
    )
