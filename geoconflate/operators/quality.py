"""Data quality checks that reject unreliable addresses and account for every dropped row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from geoconflate.operators.districts import filter_complete_addresses
from geoconflate.operators.key_filter import (
    BloomKeyFilter,
    anti_join,
    needs_bloom_filter,
)
from geoconflate.operators.polygons import PolygonIndex
from geoconflate.storage.scratch import materialize

HOUSE_KEY_COLUMNS = ["street", "number", "district"]


def find_duplicate_groups(located_addresses: DataFrame) -> DataFrame:
    """Return (street, number, district) keys that occur more than once, with row_count and hash_count."""
    key_counts = located_addresses.groupBy(*HOUSE_KEY_COLUMNS).agg(
        expr("count(*) AS row_count"), expr("count(DISTINCT hash) AS hash_count")
    )
    return key_counts.filter("row_count > 1")


def find_duplicate_addresses(located_addresses: DataFrame) -> DataFrame:
    """Return all rows with a duplicate house key, since there is no way to tell which location is correct.

    Large tables are prefiltered to rows with a repeated key hash before the full keys are compared.
    """
    if needs_bloom_filter(located_addresses):
        hashed = located_addresses.withColumn("house", xxhash64(*HOUSE_KEY_COLUMNS))
        duplicate_hashes = materialize(
            hashed.groupBy("house").count().filter("count > 1").select("house")
        )
        located_addresses = materialize(
            BloomKeyFilter(duplicate_hashes).passed(hashed).drop("house")
        )
    duplicate_keys = materialize(
        located_addresses.groupBy(*HOUSE_KEY_COLUMNS).count().filter("count > 1")
    )
    return located_addresses.join(
        duplicate_keys, HOUSE_KEY_COLUMNS, "left_semi"
    ).select(*located_addresses.columns)


def find_blocked_addresses(addresses: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return blocklisted addresses regardless of location, each with the district from its block rule."""
    complete_addresses = filter_complete_addresses(addresses)
    return complete_addresses.join(blocklist, ["street", "number"]).select(
        *complete_addresses.columns, "district"
    )


def find_rejected_addresses(
    located_addresses: DataFrame, addresses: DataFrame, blocklist: DataFrame
) -> DataFrame:
    """Return duplicate and blocked addresses, tagged with a rejection `reason`."""
    duplicates = find_duplicate_addresses(located_addresses).selectExpr(
        "*", "'duplicate' AS reason"
    )
    return duplicates.unionByName(
        find_blocked_addresses(addresses, blocklist).selectExpr(
            "*", "'blocked' AS reason"
        )
    )


def drop_rejected(located_addresses: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop addresses whose hash appears in `rejected`. Rows with a null hash are always kept."""
    return anti_join(located_addresses, rejected.select("hash"), reused=True)


def count_address_outcomes(
    addresses: DataFrame, district_index: PolygonIndex, rejected: DataFrame
) -> DataFrame:
    """Count input rows per city and outcome (`fate`): incomplete, no_point, outside, rejected or kept.

    Every row is first counted as if it were inside a district; the few outside are then reclassified with
    -1/+1 adjustments. This needs no row IDs and counts each row once, even if several districts cover it.
    """
    rejected_hashes = materialize(rejected.select("hash").distinct()).selectExpr(
        "hash", "true AS is_rejected"
    )
    classified = addresses.join(rejected_hashes, "hash", "left").selectExpr(
        "city",
        "lon",
        "lat",
        """CASE WHEN street IS NULL OR number IS NULL THEN 'incomplete'
                WHEN lon IS NULL OR lat IS NULL THEN 'no_point'
                WHEN is_rejected THEN 'rejected'
                ELSE 'kept' END AS fate""",
    )
    outside = district_index.uncovered(
        classified.filter("fate IN ('rejected', 'kept')")
    )
    adjustments = outside.selectExpr(
        "city", "stack(2, fate, -1, 'outside', 1) AS (fate, weight)"
    )
    grouped = (
        classified.selectExpr("city", "fate", "1 AS weight")
        .unionByName(adjustments)
        .groupBy("city", "fate")
    )
    return grouped.agg(expr("sum(weight) AS address_count")).filter("address_count > 0")
