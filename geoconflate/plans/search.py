"""Jobs that search the published street lists and report on search activity.

If the street lists were stored with an index, per-town searches use it to read only the required buckets.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from geoconflate.conventions import DEFAULT_CONVENTIONS, Conventions
from geoconflate.learning import search_ranking
from geoconflate.operators import (
    gazetteer,
    search_reports,
    suggestions,
    titles,
    wide_search,
)
from geoconflate.operators.geocoding import Geocoder, SearchSettings
from geoconflate.operators.street_index import StreetIndex
from geoconflate.plans.conflation import Conflation
from geoconflate.plans.downloads import layer_places, record_places
from geoconflate.session import run_in_parallel
from geoconflate.sources import exports
from geoconflate.sources.street_lists import read_streets
from geoconflate.sources.tables import Tables
from geoconflate.storage.output import new_version
from geoconflate.storage.scratch import materialize


def _read_published_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["published_streets"]


def _read_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["search_queries"]


def _streets(spark: SparkSession, data_dir: str) -> StreetIndex | DataFrame:
    return read_streets(Tables(spark, data_dir))


def _read_pruned_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the street entries, pruning buckets that no query needs if the table is bucketed."""
    streets = _streets(spark, data_dir)
    return (
        streets.within(_read_queries(spark, data_dir)).entries
        if isinstance(streets, StreetIndex)
        else streets
    )


def _with_empty_town(df: DataFrame, text: str) -> DataFrame:
    """Set `town` to the empty string.

    The value is derived from the `text` column because the optimizer would constant-fold a literal join key.
    """
    return df.withColumn("town", expr(f"substr({text}, 1, 0)"))


def _read_country_wide_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_empty_town(
        _read_queries(spark, data_dir).filter("town IS NULL"), "text"
    )


def _build_geocoder(spark: SparkSession, data_dir: str) -> Geocoder:
    return Geocoder(_read_queries(spark, data_dir), _streets(spark, data_dir))


def street_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one point per published street, using the location of its first house."""
    return gazetteer.get_street_points(_read_published_streets(spark, data_dir))


def gazetteer_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every title that a search can return, with its location."""
    return gazetteer.build_places(_read_published_streets(spark, data_dir))


def repair_gazetteer_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair garbled district names, save the merged entries as `published_streets`, and return counts per entry."""
    repaired = materialize(
        gazetteer.repair_street_keys(_read_published_streets(spark, data_dir))
    )
    with new_version(spark, out_dir) as output:
        output.save(
            "published_streets", repaired.select("town", "street_key", "alt", "h")
        )
    house_count_expr = "bigint(coalesce(array_size(map_keys(h)), 0)) AS house_count"
    return repaired.selectExpr(
        "town", "street_key", "entry_count", "repaired_count", house_count_expr
    )


def search_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten streets per query by weighted fuzzy search over current, foreign and former names."""
    return (
        _build_geocoder(spark, data_dir)
        .streets()
        .select("query_id", "rank", "street_key", "score", "fields")
    )


def classify_query_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the query intent for each street hit: the street itself or a house on it."""
    return (
        _build_geocoder(spark, data_dir)
        .streets()
        .select("query_id", "rank", "street_key", "query_runs", "name_runs", "intent")
    )


def search_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three house numbers for each street hit with house intent."""
    return _build_geocoder(spark, data_dir).houses()


def geocode_queries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Geocode the queries to ranked titles and locations, and save them as `results`.

    Entries without names are not searchable and are listed in `skipped_entries`.
    """
    with new_version(spark, out_dir) as output:
        results, _ = run_in_parallel(
            spark,
            lambda: output.save("results", _build_geocoder(spark, data_dir).results()),
            lambda: output.save(
                "skipped_entries",
                gazetteer.get_unsearchable_keys(_read_pruned_entries(spark, data_dir)),
            ),
        )
        return results


def geocode_on_rebuilt_gazetteer(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Build `gazetteer_json` from the raw sources, then geocode queries without a town against the full gazetteer.

    Street type words and short fragments are not selective enough country-wide, so neither produces a hit alone.
    The output is saved as `results`.
    """
    settings = SearchSettings(
        min_anchor_length=4, stop_tokens=tuple(conventions.type_words.values())
    )
    with new_version(spark, out_dir) as output:
        exports.write_gazetteer(
            Conflation.over(spark, data_dir, conventions).gazetteer,
            output.path("gazetteer_json"),
        )
        entries = _with_empty_town(
            exports.read_gazetteer(spark, output.path("gazetteer_json")), "street_key"
        )
        return output.save(
            "results",
            Geocoder(
                _read_country_wide_queries(spark, data_dir), entries, settings
            ).results(),
        )


def search_all_towns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every query against all published towns."""
    return wide_search.search_all_towns(
        _read_queries(spark, data_dir), _read_published_streets(spark, data_dir)
    )


def search_rank_fusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search each query token separately and combine the results by rank fusion."""
    return suggestions.rank_fusion(
        _read_queries(spark, data_dir), _streets(spark, data_dir)
    )


def suggestion_lists(spark: SparkSession, data_dir: str, length: int = 5) -> DataFrame:
    """Build drop-down suggestions from search results, deduplicated by title and limited to `length` (-1 keeps all)."""
    return suggestions.suggestion_lists(
        _build_geocoder(spark, data_dir).results(), length
    )


def autocomplete_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocomplete each query to its top result if the query is a prefix of that result."""
    return suggestions.autocomplete(
        _read_queries(spark, data_dir), _build_geocoder(spark, data_dir).results()
    )


def lookup_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up locations by exact title match, marking unmatched queries as not found."""
    return titles.lookup_titles(
        _read_queries(spark, data_dir),
        gazetteer.build_places(_read_pruned_entries(spark, data_dir)),
    )


def search_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every street in the query's town whose display key contains the query, ignoring case."""
    return titles.search_substring(
        _read_queries(spark, data_dir), _read_pruned_entries(spark, data_dir)
    )


def filter_titles(
    spark: SparkSession,
    data_dir: str,
    anywhere: bool = False,
    case_sensitive: bool = False,
) -> DataFrame:
    """List the street and house titles that start with the query text, or contain it if `anywhere` is set."""
    places = gazetteer.build_places(_read_pruned_entries(spark, data_dir))
    return titles.filter_titles(
        _read_queries(spark, data_dir), places, anywhere, case_sensitive
    )


def filter_titles_anywhere(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the street and house titles that contain the query text."""
    return filter_titles(spark, data_dir, anywhere=True)


def search_downloaded_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix-match queries without a town against the places in all downloaded layers and lists."""
    layers, records = run_in_parallel(
        spark,
        lambda: layer_places(spark, data_dir),
        lambda: record_places(spark, data_dir),
    )
    places = layers.unionByName(records, allowMissingColumns=True)
    return titles.filter_titles(
        _read_country_wide_queries(spark, data_dir), _with_empty_town(places, "title")
    )


def failed_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the queries with no street hits per town, to identify missing streets and aliases."""
    hits = _build_geocoder(spark, data_dir).streets()
    return search_reports.failed_searches(
        _read_queries(spark, data_dir), hits, _read_published_streets(spark, data_dir)
    )


def search_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ranking quality per town, based on the rank of the street each user selected."""
    return search_reports.search_quality(
        _read_queries(spark, data_dir), _build_geocoder(spark, data_dir).streets()
    )


def old_name_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the renamed streets that users still search for by their former name."""
    return search_reports.old_name_searches(
        _build_geocoder(spark, data_dir).streets(),
        _read_published_streets(spark, data_dir),
    )


def frequent_search_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent query tokens, as candidates for stop tokens."""
    return search_reports.frequent_tokens(_read_queries(spark, data_dir))


def learn_search_ranking(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a search ranking model on the streets users selected, and return the held-out ranking.

    Saves `model`, trained on all selections, and `report`, which compares held-out quality with the
    fixed-weight baseline.
    """
    with new_version(spark, out_dir) as output:
        return search_ranking.train(
            _read_queries(spark, data_dir), _read_published_streets(spark, data_dir)
        ).save(output)
