"""What the curator reads to check the matches and to write new rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from geoconflate.functions.text import name_words
from geoconflate.operators.joins import salted_block_join, null_safe_join
from geoconflate.operators.matching import (
    MATCH_METHODS,
    METHOD_TO_PASS_SQL,
    UNMATCHED,
    join_matches,
)
from geoconflate.operators.similarity import edit_distance_join, trigram_join
from geoconflate.storage.scratch import materialize


def find_edit_distance_candidates(
    renames: DataFrame, addresses: DataFrame, exclusions: DataFrame
) -> DataFrame:
    """Old names and address streets one or two edits apart; `excluded` if a rule forbids that match."""
    pairs = edit_distance_join(
        _distinct_old_names(renames), materialize(_streets(addresses)), max_distance=2
    )
    ruled = pairs.join(
        exclusions.selectExpr("*", "true AS ruled"), ["old_name", "distance"], "left"
    )
    return ruled.selectExpr(
        "old_name", "street", "distance", "ruled IS NOT NULL AS excluded"
    )


def find_trigram_candidates(
    renames: DataFrame, addresses: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Old names and address streets that share most of their trigrams, whatever the order of their words."""
    return trigram_join(_distinct_old_names(renames), _streets(addresses), threshold)


def _distinct_old_names(renames: DataFrame) -> DataFrame:
    return renames.select("old_name").distinct()


def _streets(addresses: DataFrame) -> DataFrame:
    return addresses.select("street").dropna().distinct()


def compute_rename_outcomes(matches: DataFrame, renames: DataFrame) -> DataFrame:
    """Each distinct renaming with `pass_no`, the first pass that applied it in its own district, or null."""
    found = matches.filter(f"method != '{UNMATCHED}'").withColumnRenamed(
        "new_name", "name"
    )
    first = found.groupBy("district", "old_name", "name").agg(
        expr(f"min({METHOD_TO_PASS_SQL}) AS local_pass")
    )
    everywhere = first.filter("district IS NULL").selectExpr(
        "old_name", "name", "local_pass AS general_pass"
    )
    return (
        renames.distinct()
        .join(first, ["district", "old_name", "name"], "left")
        .join(everywhere, ["old_name", "name"], "left")
        .selectExpr(
            "district", "old_name", "name", "least(local_pass, general_pass) AS pass_no"
        )
    )


def unapplied_renames(matches: DataFrame, renames: DataFrame) -> DataFrame:
    """Renamings that changed nothing in their own district, because of no_street or a match elsewhere."""
    placed = (
        matches.filter(f"method != '{UNMATCHED}'")
        .selectExpr("old_name", "true AS placed")
        .distinct()
    )
    unapplied = (
        compute_rename_outcomes(matches, renames)
        .filter("pass_no IS NULL")
        .join(placed, "old_name", "left")
    )
    return unapplied.selectExpr(
        "district",
        "old_name",
        "name",
        "if(placed, 'matched_elsewhere', 'no_street') AS reason",
    )


def rename_coverage(matches: DataFrame, renames: DataFrame) -> DataFrame:
    """Per district, how many distinct renamings each pass applied, how many none did, and the applied share."""
    by_method = [
        expr(f"count_if(pass_no = {number}) AS {method}_count")
        for number, method in enumerate(MATCH_METHODS)
    ]
    counts = (
        compute_rename_outcomes(matches, renames)
        .groupBy("district")
        .agg(
            expr("count(*) AS entries"),
            *by_method,
            expr("count_if(pass_no IS NULL) AS unapplied_count"),
        )
    )
    return counts.selectExpr("*", "1 - unapplied_count / entries AS applied_share")


def match_conflicts(matches: DataFrame, keys: DataFrame) -> DataFrame:
    """Street keys that several different new names claim, with the names and methods involved."""
    claims = (
        join_matches(keys, matches)
        .groupBy("street", "district")
        .agg(
            expr("sort_array(collect_set(new_name)) AS new_names"),
            expr("sort_array(collect_set(old_name)) AS old_names"),
            expr("sort_array(collect_set(method)) AS methods"),
            expr("max(address_count) AS address_count"),
        )
    )
    return claims.filter("size(new_names) > 1")


def merged_streets(updated: DataFrame) -> DataFrame:
    """Streets into which renaming has merged several, and how many of their house numbers now collide."""
    sources = updated.groupBy("street", "district").agg(
        expr("count(DISTINCT source_street) AS source_count")
    )
    merged = null_safe_join(
        updated, materialize(sources.filter("source_count > 1")), ["street", "district"]
    )
    numbers = merged.groupBy("street", "district", "source_count", "number").agg(
        expr("count(DISTINCT source_street) AS sources")
    )
    return numbers.groupBy("street", "district", "source_count").agg(
        expr("count(*) AS number_count"),
        expr("count_if(sources > 1) AS clashing_numbers"),
    )


def suggest_aliases(
    matches: DataFrame, renames: DataFrame, clean: DataFrame
) -> DataFrame:
    """For unmatched old names, the streets of their districts that only add, drop or reorder words.

    Both names need two words, and one must hold all words of the other. It then holds that one's rarest
    word too, which is the join key: a type word alone never brings two names together.
    """
    unmatched = renames.join(
        matches.filter(f"method = '{UNMATCHED}'"), "old_name", "left_semi"
    )
    names = unmatched.selectExpr(
        "district", "old_name AS name", "true AS is_old"
    ).unionByName(clean.selectExpr("district", "street AS name", "false AS is_old"))
    worded = (
        names.distinct()
        .withColumn("words", name_words("name"))
        .filter("size(words) > 1")
    )
    postings = materialize(worded.selectExpr("*", "explode(words) AS word"))
    rarest = (
        postings.join(
            materialize(postings.groupBy("district", "word").count()),
            ["district", "word"],
        )
        .groupBy("district", "name", "is_old", "words")
        .agg(expr("min(struct(count, word)).word AS word"))
    )
    pairs = salted_block_join(
        postings.selectExpr(
            "name",
            "is_old",
            "words",
            "struct(district, word, NOT is_old AS is_old) AS block",
        ),
        rarest.selectExpr(
            "name AS part",
            "words AS part_words",
            "struct(district, word, is_old) AS block",
        ),
    )
    contained = pairs.filter("size(array_except(part_words, words)) = 0").selectExpr(
        "if(is_old, name, part) AS old_name",
        "if(is_old, part, name) AS street",
        "size(part_words) AS shared_words",
        "size(words) - size(part_words) AS extra_words",
    )
    return contained.distinct().selectExpr(
        "*",
        "row_number() OVER (PARTITION BY old_name ORDER BY extra_words, street) AS rank",
    )
