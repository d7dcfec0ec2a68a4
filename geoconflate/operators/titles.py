"""Literal title search: exact, prefix and substring matching."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, expr, lower, translate

from geoconflate.operators.joins import salted_block_join, spread
from geoconflate.operators.key_filter import semi_join
from geoconflate.storage.scratch import materialize

# The title filter strips these characters from the query text.
REGEX_METACHARACTERS = ".*+?^${}()|[]\\"

_NGRAM_SIZES_SQL = "array(0, 1, 2, 4)"
_PREFIX_SIZES_SQL = "array(0, 1, 2, 4, 8, 16, 32, 64)"

# Any n-gram of a needle retrieves all its matching titles, so sampled frequencies are enough to choose a rare one.
_SAMPLE_FRACTION = 0.05


def lookup_titles(queries: DataFrame, places: DataFrame) -> DataFrame:
    """Look up exact title matches in each query's town: (query_id, found, lat, lon). Ties go to the max street_key."""
    matched = places.filter("title != ''").withColumnRenamed("title", "text")
    matched = matched.join(
        queries.select("town", "text").distinct(), ["town", "text"], "left_semi"
    )
    deduplicated = materialize(
        matched.groupBy("town", "text").agg(
            expr("max(struct(street_key, lat, lon)) AS place")
        )
    )
    return queries.join(deduplicated, ["town", "text"], "left").selectExpr(
        "query_id", "place IS NOT NULL AS found", "place.lat", "place.lon"
    )


def search_substring(queries: DataFrame, entries: DataFrame) -> DataFrame:
    """Find the streets in each query's town whose key contains the text, ignoring case: (query_id, street_key)."""
    needles = queries.selectExpr("query_id", "town", "upper(text) AS needle")
    haystacks = entries.selectExpr(
        "town", "upper(street_key) AS haystack", "street_key"
    )
    return containment_join(needles, haystacks, anywhere=True).select(
        "query_id", "street_key"
    )


def filter_titles(
    queries: DataFrame,
    places: DataFrame,
    anywhere: bool = False,
    case_sensitive: bool = False,
) -> DataFrame:
    """Find the places in each query's town whose title starts with the text, or contains it if `anywhere` is set.

    `REGEX_METACHARACTERS` are stripped from the text first; if the result is empty, it matches nothing.
    """
    needle = translate("text", REGEX_METACHARACTERS, "")
    haystack = col("title")
    if not case_sensitive:
        needle = lower(needle)
        haystack = lower(haystack)
    needles = queries.select("query_id", "town", needle.alias("needle")).filter(
        "needle != ''"
    )
    haystacks = places.select("town", haystack.alias("haystack"), "title", "lat", "lon")
    return containment_join(needles, haystacks, anywhere).select(
        "query_id", "title", "lat", "lon"
    )


def containment_join(
    needles: DataFrame, haystacks: DataFrame, anywhere: bool
) -> DataFrame:
    """Join rows in the same `town` where `haystack` starts with `needle`, or contains it if `anywhere` is set.

    Each distinct needle gets one blocking key: a prefix or a rare n-gram. Each haystack emits its id with keys of
    only the sizes used by the needles in its town. Candidate pairs that share a key are then compared in full.
    """
    key_size_sql = f"array_max(filter({_NGRAM_SIZES_SQL if anywhere else _PREFIX_SIZES_SQL}, n -> n <= length(needle)))"
    distinct_needles = materialize(
        needles.select("town", "needle")
        .dropna()
        .distinct()
        .selectExpr("*", f"{key_size_sql} AS size")
    )
    with_key_sizes = haystacks.join(
        distinct_needles.groupBy("town").agg(collect_set("size").alias("sizes")), "town"
    )
    titles = materialize(
        spread(with_key_sizes, "town", "haystack").selectExpr(
            "*", "xxhash64(town, haystack) AS title_id"
        )
    )

    needle_keys = distinct_needles.select("town", "needle", _keys("needle", anywhere))
    if anywhere:
        key_counts = (
            _explode_title_keys(titles.sample(_SAMPLE_FRACTION, seed=0), anywhere)
            .groupBy("block")
            .count()
        )
        with_counts = needle_keys.join(key_counts.hint("merge"), "block", "left")
        needle_keys = materialize(
            with_counts.groupBy("town", "needle").agg(
                expr("min(struct(count, block)).block AS block")
            )
        )
    title_keys = semi_join(
        _explode_title_keys(titles, anywhere),
        materialize(needle_keys.select("block").distinct()),
    )
    candidates = titles.join(
        salted_block_join(title_keys, needle_keys).distinct(), ["town", "title_id"]
    )
    matches = candidates.filter(
        f"{'contains' if anywhere else 'startswith'}(haystack, needle)"
    )
    return needles.join(matches.drop("sizes", "title_id"), ["town", "needle"])


def _explode_title_keys(titles: DataFrame, anywhere: bool) -> DataFrame:
    return titles.selectExpr("*", "explode(sizes) AS size").select(
        "title_id", _keys("haystack", anywhere)
    )


def _keys(text_column: str, anywhere: bool) -> Column:
    """Generate a `block` key for the text's prefix of length `size`, or for each distinct n-gram if `anywhere` is set."""
    last_start_sql = (
        f"if(size = 0, 1, greatest(length({text_column}) - size + 1, 1))"
        if anywhere
        else "1"
    )
    hashes_sql = f"transform(sequence(1, {last_start_sql}), start -> xxhash64(town, size, substr({text_column}, start, size)))"
    return expr(f"explode(array_distinct({hashes_sql})) AS block")
