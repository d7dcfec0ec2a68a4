"""Build the gazetteer: one entry per street, with its names in `alt` and its houses' [lat, lon] in `h`.

Joins and comparisons use the flat form, which has one row per house. Entries are nested only for publishing.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, nullif, when

from geoconflate.conventions import DEFAULT_CONVENTIONS, Conventions
from geoconflate.functions.text import (
    display_key,
    first_house_number,
    repair_garbled_letter,
    place_title,
)
from geoconflate.storage.scratch import materialize

ENTRY_KEY = ["town", "street_key"]

_ALT_NAMES_EXPR = "struct(name, name_ru, name_en, old_name, district)"
_HOUSE_MAP_EXPR = "map_from_entries(sort_array(collect_list(struct(number, point))))"


def with_street_key(
    df: DataFrame, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Drop rows with a null or empty street, repair garbled district names and add `street_key`."""
    district = nullif(
        repair_garbled_letter("district", conventions.lost_letter), lit("")
    )
    repaired = df.filter("street != ''").withColumn("district", district)
    return repaired.withColumn("street_key", display_key("street", "district"))


def build_gazetteer_houses(
    updated_addresses: DataFrame,
    dictionary: DataFrame,
    conventions: Conventions = DEFAULT_CONVENTIONS,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Return one row per street_key and number, with the street's names and the house's coordinates.

    Duplicate addresses for a house are resolved by the maximum (source_street, hash, lat, lon). If several streets
    produce the same key, the name comes from the minimum source_street and the district from the maximum.
    Pass `labels` with the addresses' (source_street, street, district) to avoid a second scan of the addresses.

    Addresses are shuffled once, by street_key. The join with the names and `nest_houses` reuse that partitioning.
    """
    keyed_addresses = with_street_key(updated_addresses, conventions).repartition(
        "street_key"
    )
    keyed_labels = with_street_key(
        updated_addresses if labels is None else labels, conventions
    )
    deduplicated = keyed_addresses.groupBy("street_key", "number").agg(
        expr("max(struct(source_street, hash, lat, lon)) AS winner")
    )
    streets = (
        keyed_labels.select("street_key", "source_street", "street", "district")
        .distinct()
        .groupBy("street_key")
        .agg(
            expr("min(struct(source_street, street)).street AS street"),
            expr(
                "max(if(district IS NULL, NULL, struct(source_street, district))).district AS district"
            ),
        )
    )
    names = materialize(streets.join(dictionary, "street"))
    return (
        deduplicated.select("street_key", "number", "winner.*")
        .join(names, "street_key")
        .selectExpr(
            "street_key",
            "number",
            "street AS name",
            "name_ru",
            "name_en",
            "old_name",
            "district",
            "lat",
            "lon",
        )
    )


def nest_houses(houses: DataFrame) -> DataFrame:
    """Aggregate the flat gazetteer into entries (street_key, alt, h), also grouping by town if present.

    House numbers must be unique within an entry.
    """
    return (
        houses.withColumn("point", expr("array(lat, lon)"))
        .groupBy(*(column for column in ENTRY_KEY if column in houses.columns))
        .agg(expr(f"max({_ALT_NAMES_EXPR}) AS alt"), expr(f"{_HOUSE_MAP_EXPR} AS h"))
    )


def flatten_entries(entries: DataFrame) -> DataFrame:
    """Explode nested entries into one row per house. Missing coordinates become null."""
    keys = [column for column in ENTRY_KEY if column in entries.columns]
    houses = entries.selectExpr(*keys, "alt", "explode(h) AS (number, point)")
    return houses.selectExpr(
        *keys, "number", "alt.*", "get(point, 0) AS lat", "get(point, 1) AS lon"
    )


def filter_searchable_entries(entries: DataFrame) -> DataFrame:
    """Return the entries that have searchable names (non-null `alt`)."""
    return entries.filter("alt IS NOT NULL")


def get_unsearchable_keys(entries: DataFrame) -> DataFrame:
    """Return the town and street_key of entries whose `alt` is null."""
    return entries.filter("alt IS NULL").select(*ENTRY_KEY)


def get_street_points(entries: DataFrame) -> DataFrame:
    """Return each searchable entry's first house: the smallest plain integer, or else the minimum number string."""
    with_first_number = filter_searchable_entries(entries).withColumn(
        "number", first_house_number("map_keys(h)")
    )
    return with_first_number.selectExpr(
        *ENTRY_KEY, "number", "get(h[number], 0) AS lat", "get(h[number], 1) AS lon"
    )


def build_places(entries: DataFrame) -> DataFrame:
    """Return every searchable title with its location: one row per street and one per house."""
    streets = get_street_points(entries).withColumn("number", expr("string(NULL)"))
    places = streets.unionByName(
        flatten_entries(filter_searchable_entries(entries)).select(*streets.columns)
    )
    return places.select(
        *ENTRY_KEY,
        "number",
        place_title("street_key", "number").alias("title"),
        "lat",
        "lon",
    )


def repair_street_keys(
    entries: DataFrame, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Repair garbled district names and merge entries that share a key as a result.

    Adds entry_count and repaired_count: how many input entries were merged into each row, and how many of those
    were repaired. On conflict, entries that needed no repair take precedence, then the minimum original key.
    """
    repaired = entries.withColumn(
        "district", repair_garbled_letter("alt.district", conventions.lost_letter)
    )
    flagged = repaired.selectExpr(
        "*",
        "district IS DISTINCT FROM alt.district AS repaired",
        "street_key AS former_key",
    )
    new_key = when(expr("repaired"), display_key("alt.name", "district"))
    rekeyed = flagged.withColumns(
        {
            "street_key": coalesce(new_key, "street_key"),
            "alt": col("alt").withField("district", col("district")),
        }
    )
    streets = rekeyed.groupBy(*ENTRY_KEY).agg(
        expr("min_by(alt, struct(repaired, former_key)) AS alt"),
        expr("count(*) AS entry_count"),
        expr("count_if(repaired) AS repaired_count"),
        expr("if(count(h) > 0, map(), NULL) AS no_houses"),
    )
    houses = (
        rekeyed.selectExpr("*", "explode(h) AS (number, point)")
        .groupBy(*ENTRY_KEY, "number")
        .agg(expr("min_by(point, struct(repaired, former_key)) AS point"))
        .groupBy(*ENTRY_KEY)
        .agg(expr(f"{_HOUSE_MAP_EXPR} AS h"))
    )
    return streets.join(houses, ENTRY_KEY, "left").selectExpr(
        *ENTRY_KEY,
        "alt",
        "coalesce(h, no_houses) AS h",
        "entry_count",
        "repaired_count",
    )


def diff_houses(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the houses added, removed or moved between two flat gazetteers, with old and new coordinates."""
    old = before.selectExpr(
        "street_key", "number", "lat AS old_lat", "lon AS old_lon", "true AS was_there"
    )
    new = after.selectExpr(
        "street_key", "number", "lat AS new_lat", "lon AS new_lon", "true AS is_there"
    )
    change_expr = """
        CASE WHEN was_there IS NULL THEN 'added'
             WHEN is_there IS NULL THEN 'removed'
             WHEN old_lat != new_lat OR old_lon != new_lon THEN 'moved' END AS change
    """
    compared = old.join(new, ["street_key", "number"], "full").selectExpr(
        "street_key", "number", change_expr, "old_lat", "old_lon", "new_lat", "new_lon"
    )
    return compared.filter("change IS NOT NULL")
