"""The Russian, English and former names of each street, from the map and the registers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from geoconflate.operators.joins import many_to_many_join
from geoconflate.operators.matching import UNMATCHED

ALIAS_COLUMNS = ("name_ru", "name_en", "old_name")

# The map tags that hold a street's names.
NAME_TAGS = {
    "name": "name",
    "name_ru": "name:ru",
    "name_en": "name:en",
    "old_name": "old_name",
}


def extract_map_street_names(ways: DataFrame, relations: DataFrame) -> DataFrame:
    """The distinct combinations of names on the map's roads and street relations."""
    roads = ways.filter("map_contains_key(tags, 'highway')").select("tags")
    streets = relations.filter("tags['type'] = 'associatedStreet'").select("tags")
    names = [f"tags['{tag}'] AS {column}" for column, tag in NAME_TAGS.items()]
    return roads.unionByName(streets).selectExpr(*names).distinct()


def enrich_streets(
    current: DataFrame, map_names: DataFrame, renames: DataFrame, via_map: bool = True
) -> DataFrame:
    """Each current street with every combination of its names on the map and its old names in the registers.

    The register's old name beats the map's. By default it is used only for streets that the map already
    knows under their new name; `via_map=False` lifts that condition.
    """
    mapped = (
        current.select("street")
        .distinct()
        .join(map_names, expr("street = name"), "left")
    )
    mapped = mapped.withColumn("new_name", col("name" if via_map else "street"))
    registered = renames.withColumnsRenamed(
        {"name": "new_name", "old_name": "registered_name"}
    )
    unregistered = mapped.join(
        registered.select("new_name").distinct(), "new_name", "left_anti"
    )
    combined = many_to_many_join(mapped, registered, "new_name").unionByName(
        unregistered, allowMissingColumns=True
    )
    return combined.selectExpr(
        "street",
        "street AS name",
        "name_ru",
        "name_en",
        "coalesce(registered_name, old_name) AS old_name",
    )


def street_dictionary(streets: DataFrame) -> DataFrame:
    """One whole row of aliases per street: the fullest, then the greatest. Empty aliases count as absent."""
    pruned = streets.selectExpr(
        "street", *(f"nullif({alias}, '') AS {alias}" for alias in ALIAS_COLUMNS)
    )
    filled = " + ".join(f"int({alias} IS NOT NULL)" for alias in ALIAS_COLUMNS)
    best = pruned.groupBy("street").agg(
        expr(f"max(struct({filled} AS filled, {', '.join(ALIAS_COLUMNS)})) AS best")
    )
    return best.select("street", *(f"best.{alias}" for alias in ALIAS_COLUMNS))


def select_best_names(
    current: DataFrame, map_names: DataFrame, renames: DataFrame
) -> DataFrame:
    """The `street_dictionary` of `enrich_streets`. Only a name's greatest old name can win, so only that is joined."""
    greatest = renames.groupBy("name").agg(expr("max(old_name) AS old_name"))
    return street_dictionary(enrich_streets(current, map_names, greatest))


def find_lost_old_names(
    matches: DataFrame, dictionary: DataFrame, map_names: DataFrame
) -> DataFrame:
    """Former names under which search cannot find a renamed street, with the name kept instead and the reason."""
    renamed = (
        matches.filter(f"method != '{UNMATCHED}'")
        .selectExpr("new_name AS street", "old_name")
        .distinct()
    )
    lost = renamed.join(
        dictionary.selectExpr("street", "old_name AS kept_old_name"), "street", "left"
    ).filter("old_name IS DISTINCT FROM kept_old_name")
    mapped = map_names.selectExpr("name AS street", "true AS on_map").distinct()
    return lost.join(mapped, "street", "left").selectExpr(
        "street",
        "old_name",
        "kept_old_name",
        "if(on_map, 'other_name_kept', 'not_on_map') AS reason",
    )
