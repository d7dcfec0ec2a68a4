"""Normalize register entries into renames (district, old_name, name) that can be matched to addresses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat_ws,
    create_map,
    expr,
    lit,
    replace,
    try_element_at,
)

from geoconflate.conventions import DEFAULT_CONVENTIONS, Conventions
from geoconflate.functions.text import replace_first
from geoconflate.operators.graph import follow_chains
from geoconflate.operators.rules import Rules
from geoconflate.storage.scratch import materialize


def compose_names(
    entries: DataFrame, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Build each entry's full old and new names by removing the first locality and appending the street type word.

    The new name falls back to the old type if it has none. An unknown new type adds no word.
    """
    type_words = create_map(
        *(lit(text) for pair in conventions.type_words.items() for text in pair)
    )

    def build_full_name(name_column: str, type_code_sql: str) -> Column:
        type_word = try_element_at(type_words, expr(type_code_sql))
        return concat_ws(
            " ", replace_first(name_column, conventions.locality, ""), type_word
        )

    return entries.select(
        expr("area AS district"),
        build_full_name("old_name", "type").alias("old_name"),
        build_full_name("new_name", "coalesce(nullif(new_type, ''), type)").alias(
            "name"
        ),
    )


def clean_renames(
    register: DataFrame,
    fixes: DataFrame,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Append the district suffix, strip the locality from old names and correct misspelled new names."""
    return register.join(fixes, "name", "left").select(
        concat_ws("", "district", lit(conventions.district_suffix)).alias("district"),
        replace("old_name", lit(conventions.locality)).alias("old_name"),
        expr("coalesce(fixed_name, name) AS name"),
    )


def prepare_renames(
    register: DataFrame, rules: Rules, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Clean the register and union it with the curated additions, which are used as is."""
    return clean_renames(register, rules.fixes, conventions).unionByName(
        rules.additions
    )


def resolve_chains(renames: DataFrame) -> DataFrame:
    """Resolve rename chains within each district, returning (district, old_name, status, final_name, hops).

    The status is resolved, ambiguous (the chain reaches a name with multiple successors) or cycle.
    """
    edges = renames.filter("district IS NOT NULL AND name != old_name").distinct()
    successors = materialize(
        edges.groupBy("district", "old_name").agg(
            expr("if(count(*) = 1, min(name), NULL) AS successor")
        )
    )
    # A name with multiple successors points to a sentinel node with a null name, so every chain through it ends there.
    chain_ends = follow_chains(
        successors.selectExpr(
            "struct(district, old_name AS name) AS node",
            "struct(district, successor AS name) AS target",
        )
    )
    return chain_ends.selectExpr(
        "node.district",
        "node.name AS old_name",
        "CASE WHEN last IS NULL THEN 'cycle' WHEN last.name IS NULL THEN 'ambiguous' ELSE 'resolved' END AS status",
        "last.name AS final_name",
        "if(last.name IS NOT NULL, cast(hops AS int), NULL) AS hops",
    )
