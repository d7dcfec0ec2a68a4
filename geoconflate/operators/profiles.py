"""Lightweight table profiling: row counts and approximate distinct counts."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# 2^15 buckets give a standard error of about 0.6 percent.
_HLL_PRECISION_BITS = 15


def count_table_rows(
    tables: Mapping[str, DataFrame],
    name_column: str,
    known_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return the name and row_count of each table. Tables listed in `known_counts` are not scanned."""
    known_counts = known_counts or {}
    counts = [
        table.selectExpr(f"'{name}' AS {name_column}", "count(*) AS row_count")
        for name, table in tables.items()
        if name not in known_counts
    ]
    if values_sql := ", ".join(
        f"('{name}', {known_counts[name]}L)" for name in tables if name in known_counts
    ):
        spark = next(iter(tables.values())).sparkSession
        counts.append(spark.sql(f"VALUES {values_sql}").toDF(name_column, "row_count"))
    return reduce(DataFrame.unionByName, counts)


def approx_address_counts(addresses: DataFrame) -> DataFrame:
    """Count complete addresses and estimate their distinct streets and houses, per region and overall.

    The table is scanned once: the overall row merges the per-region HyperLogLog sketches.
    """
    region_sketches = (
        addresses.dropna(subset=["street", "number"])
        .groupBy("region")
        .agg(
            expr("count(*) AS row_count"),
            expr(f"hll_sketch_agg(xxhash64(street), {_HLL_PRECISION_BITS}) AS streets"),
            expr(
                f"hll_sketch_agg(xxhash64(city, street, number), {_HLL_PRECISION_BITS}) AS houses"
            ),
        )
    )
    overall_sketches = region_sketches.selectExpr(
        "string(NULL) AS region",
        "coalesce(sum(row_count), 0) AS row_count",
        "hll_union_agg(streets) AS streets",
        "hll_union_agg(houses) AS houses",
        "'all' AS scope",
    )
    return overall_sketches.unionByName(
        region_sketches.selectExpr("*", "'region' AS scope")
    ).selectExpr(
        "scope",
        "region",
        "row_count",
        "hll_sketch_estimate(streets) AS street_estimate",
        "hll_sketch_estimate(houses) AS house_estimate",
    )
