"""Linking register entries to address streets, and giving addresses their new names.

A street key with a null district stands for the only street of that name, and accepts a renaming from
any district. Joining on the name and testing the district afterwards would pair every renaming of a
common name with every street of that name. So each renaming is offered twice instead, under its own
district and under null, and all joins are equi-joins on name and district.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from geoconflate.operators.joins import many_to_many_join, null_safe_join
from geoconflate.operators.key_filter import left_join
from geoconflate.operators.rules import Rules
from geoconflate.operators.similarity import edit_distance_join, materialize_signatures
from geoconflate.storage.scratch import materialize

MATCH_METHODS = ("exact", "edit1", "edit2", "alias")
UNMATCHED = "unmatched"
MAX_EDIT_DISTANCE = 2

_METHODS_ARRAY_SQL = f"array{MATCH_METHODS}"
PASS_TO_METHOD_SQL = f"get({_METHODS_ARRAY_SQL}, pass_no)"
METHOD_TO_PASS_SQL = f"cast(array_position({_METHODS_ARRAY_SQL}, method) - 1 AS int)"


def build_street_signatures(keys: DataFrame) -> DataFrame:
    """The streets keyed for the fuzzy passes, for a job that runs `match_cascade` against them again and again."""
    return materialize_signatures(keys.select("street").distinct(), MAX_EDIT_DISTANCE)


def match_cascade(
    renames: DataFrame,
    keys: DataFrame,
    rules: Rules,
    signatures: DataFrame | None = None,
) -> DataFrame:
    """Match renamings to street keys in the order of `METHODS`: (district, new_name, oa_name, old_name, method).

    `oa_name` is the addresses' spelling and `district` the key's. A later pass loses to an earlier one that
    has placed the old name in the same district or regardless of district. Ties and repeated renamings all
    stay. Renamings whose old name found no street come last, as unmatched.
    """
    offers = renames.selectExpr(
        "old_name",
        "name AS new_name",
        "explode(array_distinct(array(NULL, district))) AS district",
    )
    spelt = find_spelling_links(offers, keys, rules.exclusions, signatures)
    links = keep_earliest_pass_links(
        spelt.unionByName(find_alias_links(keys, rules.aliases))
    )
    linked = links.selectExpr(
        "old_name", "district", "street AS oa_name", f"{PASS_TO_METHOD_SQL} AS method"
    )
    by_spelling = null_safe_join(
        linked.filter("method != 'alias'"), offers, ["old_name", "district"]
    )
    new_names = renames.selectExpr("old_name", "name AS new_name").distinct()
    by_alias = many_to_many_join(
        linked.filter("method = 'alias'"), new_names, "old_name"
    )
    matches = by_spelling.unionByName(by_alias).unionByName(
        find_unmatched_renames(renames, links), allowMissingColumns=True
    )
    return matches.select("district", "new_name", "oa_name", "old_name", "method")


def find_spelling_links(
    offers: DataFrame,
    keys: DataFrame,
    exclusions: DataFrame,
    signatures: DataFrame | None = None,
) -> DataFrame:
    """Old names and the keys they equal or are one or two edits from: (old_name, street, district, pass_no).

    `offers` holds the districts, null among them, under which each old name is offered.
    """
    spellings = offers.selectExpr(
        "old_name AS name", "true AS is_old", "false AS is_sole"
    ).unionByName(
        keys.selectExpr(
            "street AS name", "false AS is_old", "district IS NULL AS is_sole"
        )
    )
    names = materialize(
        spellings.groupBy("name").agg(
            expr("bool_or(is_old) AS is_old"),
            expr("bool_or(NOT is_old) AS is_street"),
            expr("bool_or(is_sole) AS is_sole"),
        )
    )
    # An old name that equals the sole street of that name has won everywhere, and needs no fuzzy join.
    near = edit_distance_join(
        names.filter("is_old AND NOT is_sole").selectExpr("name AS old_name"),
        (
            names.filter("is_street").selectExpr("name AS street")
            if signatures is None
            else signatures
        ),
        MAX_EDIT_DISTANCE,
    )
    equal = names.filter("is_old AND is_street").selectExpr(
        "name AS old_name", "name AS street", "0 AS distance"
    )
    pairs = equal.unionByName(
        near.join(exclusions, ["old_name", "distance"], "left_anti")
    )
    offered = many_to_many_join(
        pairs, offers.select("old_name", "district").distinct(), "old_name"
    )
    return null_safe_join(
        offered, keys, ["street", "district"], "left_semi"
    ).withColumnRenamed("distance", "pass_no")


def find_alias_links(keys: DataFrame, aliases: DataFrame) -> DataFrame:
    """Old names and the keys that a curated alias ties them to, in whatever district."""
    tied = keys.join(aliases, "street")
    return tied.selectExpr(
        "old_name", "street", "district", f"{MATCH_METHODS.index('alias')} AS pass_no"
    )


def keep_earliest_pass_links(links: DataFrame) -> DataFrame:
    """Drop links whose old name an earlier pass has placed in the same district or regardless of district.

    An earlier link that was itself dropped lost to a still earlier one that beats the later link too. So
    comparing with the first pass of each name and district equals running the passes one after another.
    The ranking is over one name's close spellings within one district, so its groups stay small.
    """
    ranked = links.selectExpr(
        "*", "rank() OVER (PARTITION BY old_name, district ORDER BY pass_no) AS place"
    )
    leading = materialize(ranked.filter("place = 1").drop("place"))
    everywhere = leading.filter("district IS NULL").selectExpr(
        "old_name AS placed_name", "pass_no AS placed_in"
    )
    return leading.join(
        everywhere.distinct(),
        expr("old_name = placed_name AND placed_in < pass_no"),
        "left_anti",
    )


def find_unmatched_renames(renames: DataFrame, links: DataFrame) -> DataFrame:
    """The renamings whose old name is linked to no street in any district."""
    leftovers = renames.join(links, "old_name", "left_anti")
    return leftovers.selectExpr(
        "name AS new_name", "old_name", f"'{UNMATCHED}' AS method"
    )


def join_matches(
    streets: DataFrame, matches: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add old_name, new_name and method of each match that applies to a row's (street, district).

    `matches` must have been made against the keys of these same qualified streets.
    """
    found = matches.filter(f"method != '{UNMATCHED}'").withColumnRenamed(
        "oa_name", "street"
    )
    return null_safe_join(streets, found, ["street", "district"], how)


def rename_labels(labels: DataFrame, matches: DataFrame) -> DataFrame:
    """One row per street label and match that applies, or just one without: `street` is the name after one step."""
    return join_matches(labels, matches, "left").selectExpr(
        "coalesce(new_name, street) AS street",
        "district",
        "street AS source_street",
        "located_in",
    )


def apply_renames(clean: DataFrame, renamed_labels: DataFrame) -> DataFrame:
    """Qualify and rename the addresses in a single join, as all the deciding has been done street by street.

    A stretch whose only label neither renames nor qualifies it takes no part in the join.
    """
    placed = clean.withColumnsRenamed(
        {"street": "source_street", "district": "located_in"}
    )
    counted = renamed_labels.selectExpr(
        "*", "count(*) OVER (PARTITION BY source_street, located_in) AS labels"
    )
    changing = counted.filter(
        "labels > 1 OR district IS NOT NULL OR street != source_street"
    )
    return left_join(placed, changing, ["source_street", "located_in"]).selectExpr(
        "coalesce(street, source_street) AS street",
        "number",
        "lat",
        "lon",
        "district",
        "source_street",
        "hash",
    )


def renamed_streets(matches: DataFrame) -> DataFrame:
    """Each street key's distinct new names, with the earliest method that gave them."""
    found = matches.filter(f"method != '{UNMATCHED}'").groupBy(
        "oa_name", "district", "new_name"
    )
    return found.agg(expr(f"min({METHOD_TO_PASS_SQL}) AS pass_no")).selectExpr(
        "oa_name AS street", "district", "new_name", f"{PASS_TO_METHOD_SQL} AS method"
    )
