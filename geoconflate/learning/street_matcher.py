"""Match register street names to address streets with a model trained on curated aliases."""

from collections.abc import Collection

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from geoconflate.conventions import STREET_TYPE_WORDS
from geoconflate.functions.text import (
    ngram_bitsets,
    missing_ngrams_lower_bound,
    letter_bitsets,
    edit_distance_lower_bound,
    name_trigrams,
    name_words,
)
from geoconflate.learning.cross_fitting import (
    Training,
    cross_fit,
    fit_model,
    fold_of,
    with_probability,
)
from geoconflate.operators.joins import salted_block_join, spread
from geoconflate.operators.similarity import edit_distance_join
from geoconflate.storage.scratch import materialize

PRIOR = {
    "name_covered": (0.2, 0.8),
    "street_covered": (0.2, 1.0),
    "words_shared": (0.3, 1.0),
    "same_type": (0.0, 1.0),
    "edit_share": (0.7, 0.3),
}

TYPE_WORDS = tuple(STREET_TYPE_WORDS.values())

_SKETCH_WORDS = 8
_SLICES_PER_CORE = 4
_FIRST_PASS_FILTER = "pmod(hash(street), 32) = 0"


def train(
    aliases: DataFrame, addresses: DataFrame, type_words: Collection[str] = TYPE_WORDS
) -> Training:
    """Train and cross-validate on the `aliases` (old_name, street) whose street occurs in `addresses`.

    The held-out rows are (old_name, fold, street, confidence, correct). The report contains their count and
    accuracy, and the accuracy of a baseline that picks the street with the minimum edit distance.
    """
    streets = _streets(addresses)
    labels, examples = _labelled_candidates(aliases, streets, type_words)
    model, scored = cross_fit(examples, PRIOR)
    predictions = _select_best_match(labels, scored).join(
        labels, ["old_name", "street"], "left"
    )
    held_out = materialize(
        predictions.withColumn("fold", fold_of("old_name")).selectExpr(
            "old_name", "fold", "street", "confidence", "label IS NOT NULL AS correct"
        )
    )
    report = held_out.join(
        _find_edit_distance_errors(labels, streets), "old_name", "left"
    ).selectExpr(
        "count(*) AS names",
        "avg(int(correct)) AS accuracy",
        "avg(int(misled IS NULL)) AS edit_distance_accuracy",
    )
    return Training(model, held_out, report)


def fit(
    aliases: DataFrame, addresses: DataFrame, type_words: Collection[str] = TYPE_WORDS
) -> PipelineModel:
    """Fit the same model as `train`, skipping evaluation."""
    _, examples = _labelled_candidates(aliases, _streets(addresses), type_words)
    return fit_model(examples, PRIOR)


def predict(
    model: PipelineModel,
    names: DataFrame,
    addresses: DataFrame,
    scope_col: str | None = None,
    type_words: Collection[str] = TYPE_WORDS,
) -> DataFrame:
    """Return the most likely street for each distinct old_name as (old_name, street, confidence).

    Names without a candidate get a null street and confidence 0. If `scope_col` names a column in both tables,
    such as the district, a street must share a value of that column with the name.
    """
    scoped_names = names.select(_scope(scope_col), "old_name").distinct()
    return _select_best_match(
        names,
        with_probability(
            candidates(scoped_names, _streets(addresses, scope_col), type_words), model
        ),
    )


def candidates(
    names: DataFrame, streets: DataFrame, type_words: Collection[str] = TYPE_WORDS
) -> DataFrame:
    """Return pairs of `names` (scope, old_name) and `streets` (scope, street) that share a word, with features.

    Every word is a blocking key regardless of its frequency, except a name's trailing street type word.
    Words missing from the scope's street vocabulary are fuzzy-matched within an edit distance of 1.
    """
    streets = materialize(_add_name_tokens(spread(streets), "street", "street"))
    street_postings = streets.selectExpr("*", "explode(street_words) AS word")
    vocabulary = materialize(street_postings.select("scope", "word").distinct())
    name_postings = _add_name_tokens(names, "old_name", "name").selectExpr(
        "*", "posexplode(name_words) AS (at, typed)"
    )
    is_type_suffix = expr("at > 0 AND at = size(name_words) - 1") & col("typed").isin(
        *map(str.lower, type_words)
    )
    name_postings = name_postings.filter(~is_type_suffix)

    exact_matches = vocabulary.selectExpr("scope", "word AS typed", "word")
    unmatched_words = materialize(
        name_postings.select("scope", "typed")
        .distinct()
        .join(exact_matches, ["scope", "typed"], "left_anti")
    )
    fuzzy_matches = edit_distance_join(unmatched_words, vocabulary, 1, ["scope"]).drop(
        "distance"
    )
    resolved_postings = materialize(
        name_postings.join(exact_matches.unionByName(fuzzy_matches), ["scope", "typed"])
    )
    pairs = salted_block_join(
        street_postings.selectExpr(
            "street", "street_words", "street_grams", "struct(scope, word) AS block"
        ),
        resolved_postings.selectExpr(
            "old_name", "name_words", "name_grams", "struct(scope, word) AS block"
        ),
    )
    return _compute_pair_features(pairs.dropDuplicates(["old_name", "street"]))


def _add_name_tokens(df: DataFrame, name_col: str, prefix: str) -> DataFrame:
    tokenized = df.withColumn(f"{prefix}_words", name_words(name_col))
    return tokenized.withColumn(
        f"{prefix}_grams", name_trigrams(f"array_join({prefix}_words, ' ')")
    )


def _find_edit_distance_errors(labels: DataFrame, streets: DataFrame) -> DataFrame:
    """Return (old_name, misled) for names whose nearest street by edit distance is not a labelled one.

    Ties go to the street that sorts first. One street closer than the nearest labelled one is enough to flag a name.
    A name far from its label has many closer streets, so a first pass over a small sample usually finds one.
    Only the remaining names are compared with the rest of the streets.
    """
    nearest = expr(
        "min(struct(levenshtein(old_name, street) AS bound, street AS labelled)) AS nearest"
    )
    names = _add_text_sketches(
        labels.groupBy("old_name").agg(nearest).select("old_name", "nearest.*"),
        "old_name",
    )
    streets = _add_text_sketches(spread(streets.select("street")), "street")
    first_pass = materialize(
        _find_names_with_closer_street(names, streets.filter(_FIRST_PASS_FILTER))
    )
    second_pass = _find_names_with_closer_street(
        names.join(first_pass, "old_name", "left_anti"),
        streets.filter(f"NOT ({_FIRST_PASS_FILTER})"),
    )
    return first_pass.union(second_pass).selectExpr("old_name", "true AS misled")


def _add_text_sketches(df: DataFrame, text_col: str) -> DataFrame:
    """Add the length of `text_col` and bitsets of its letters and character bigrams."""
    bigrams_expr = f"transform(sequence(1, length({text_col}) + 1), at -> substr(concat(' ', {text_col}, ' '), at, 2)) AS pairs"
    features = df.selectExpr(
        "*", f"length({text_col}) AS {text_col}_size", bigrams_expr
    ).select("*", letter_bitsets(text_col))
    return materialize(
        features.select(
            "*", *ngram_bitsets("pairs", f"{text_col}_pairs", _SKETCH_WORDS)
        ).drop("pairs")
    )


def _find_names_with_closer_street(names: DataFrame, streets: DataFrame) -> DataFrame:
    """Return the names for which some street is closer than the labelled one, or ties with it and sorts first.

    Each name is replicated to every bucket of streets. Lower bounds from lengths, letters and bigrams prune streets
    that cannot be closer, and the edit distance computation is capped at the labelled street's distance.
    The semi join stops scanning a bucket at the name's first match.
    """

    def is_within_bound(text_col: str, other_col: str) -> Column:
        # An edit changes at most one letter and two bigrams of `text_col`; an insertion, no letter and one bigram.
        min_insertions = expr(f"greatest({other_col}_size - {text_col}_size, 0)")
        missing_bigrams = missing_ngrams_lower_bound(
            f"{text_col}_pairs", f"{other_col}_pairs", _SKETCH_WORDS
        )
        return (
            edit_distance_lower_bound(text_col, other_col) + min_insertions
            <= col("bound")
        ) & (missing_bigrams + min_insertions <= 2 * col("bound"))

    n_buckets = _SLICES_PER_CORE * names.sparkSession.sparkContext.defaultParallelism
    replicated_names = names.selectExpr(
        "*", f"explode(sequence(0L, {n_buckets - 1})) AS visited"
    ).repartition(n_buckets, "visited")
    bucketed_streets = streets.selectExpr(
        "*", f"pmod(xxhash64(street), {n_buckets}) AS slice"
    ).repartition(n_buckets, "slice")
    is_closer = expr(
        "levenshtein(old_name, street, bound) BETWEEN 0 AND bound - int(street >= labelled)"
    )
    join_condition = (
        is_within_bound("old_name", "street")
        & is_within_bound("street", "old_name")
        & is_closer
    )
    matched_names = replicated_names.join(
        bucketed_streets.hint("merge"),
        expr("visited = slice") & join_condition,
        "left_semi",
    )
    return matched_names.select("old_name").distinct()


def _labelled_candidates(
    aliases: DataFrame, streets: DataFrame, type_words: Collection[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the valid aliases and their candidate pairs with `label` and `fold` columns."""
    labels = materialize(
        aliases.filter("old_name != ''")
        .join(streets, "street")
        .selectExpr("*", "1d AS label")
    )
    names = labels.select("scope", "old_name").distinct()
    examples = (
        candidates(names, streets, type_words)
        .join(labels, ["old_name", "street"], "left")
        .fillna({"label": 0})
    )
    return labels, materialize(examples.withColumn("fold", fold_of("old_name")))


def _compute_pair_features(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "old_name",
        "street",
        "size(array_intersect(name_grams, street_grams)) / size(name_grams) AS name_covered",
        "size(array_intersect(name_grams, street_grams)) / size(street_grams) AS street_covered",
        "size(array_intersect(name_words, street_words)) / size(street_words) AS words_shared",
        "double(array_contains(name_words, element_at(street_words, -1))) AS same_type",
        "levenshtein(old_name, street) AS edits",
        "edits / greatest(length(old_name), length(street)) AS edit_share",
    )


def _scope(scope_col: str | None) -> Column:
    return (col(scope_col) if scope_col else lit("")).alias("scope")


def _streets(addresses: DataFrame, scope_col: str | None = None) -> DataFrame:
    return materialize(
        addresses.filter("street != ''").select(_scope(scope_col), "street").distinct()
    )


def _select_best_match(names: DataFrame, scored: DataFrame) -> DataFrame:
    best_matches = scored.groupBy("old_name").agg(
        expr("min_by(street, struct(-probability, street)) AS street"),
        expr("max(probability) AS confidence"),
    )
    return (
        names.select("old_name")
        .distinct()
        .join(best_matches, "old_name", "left")
        .fillna({"confidence": 0})
    )
