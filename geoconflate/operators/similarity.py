"""Exact string similarity joins, implemented as equi-joins on signatures that similar names must share."""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, least

from geoconflate.functions.text import (
    ngram_bitsets,
    missing_ngrams_lower_bound,
    name_trigrams,
)
from geoconflate.operators.joins import salted_block_join, spread
from geoconflate.storage.scratch import materialize

SEGMENTS_PER_NAME = 8
_MAX_TRIGRAMS_FOR_PAIR_KEYS = 100
_SKETCH_WORDS = 2


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    max_distance: int,
    scope: Sequence[str] = (),
    pieces: int = SEGMENTS_PER_NAME,
) -> DataFrame:
    """Return all pairs of left and right names that are 1 to `max_distance` edits apart, with their `distance`.

    Each input has distinct rows of one name column and the `scope` columns, which are additional join keys.
    `max_distance` must be 1 or 2. `right` may also be the output of `materialize_signatures`.

    Each right name is split into `pieces` segments. The edits affect at most `max_distance` segments, so the
    remaining ones match exactly and together form the blocking key. A key covers most of the name, so a shared
    street type word or suffix alone does not produce candidates, and the number of keys does not grow with
    name length. More segments mean more keys and fewer false positives, without changing the result.
    """
    return _find_edit_distance_pairs(
        left, right, max_distance, list(scope), pieces, longer_left_only=False
    )


def materialize_signatures(
    names: DataFrame,
    max_distance: int,
    scope: Sequence[str] = (),
    pieces: int = SEGMENTS_PER_NAME,
) -> DataFrame:
    """Precompute the right side's blocking keys for reuse across `edit_distance_join` calls with the same arguments."""
    return materialize(_signatures(names, max_distance, list(scope), pieces))


def _signatures(
    names: DataFrame, max_distance: int, scope: list[str], pieces: int
) -> DataFrame:
    return _build_segment_blocking_keys(
        spread(names, *names.columns), scope, [(0,) * max_distance], pieces
    )


def edit_distance_self_join(
    names: DataFrame,
    max_distance: int,
    scope: Sequence[str] = (),
    pieces: int = SEGMENTS_PER_NAME,
) -> DataFrame:
    """Run `edit_distance_join` as a self-join, returning the scope columns, name_a < name_b and distance."""
    name_column = _get_name_column(names, scope)
    left = names.withColumnRenamed(name_column, "longer")
    right = names.withColumnRenamed(name_column, "shorter")
    pairs = _find_edit_distance_pairs(
        left, right, max_distance, list(scope), pieces, longer_left_only=True
    )
    unique_pairs = pairs.filter("length(longer) > length(shorter) OR longer < shorter")
    return unique_pairs.selectExpr(
        *scope,
        "least(longer, shorter) AS name_a",
        "greatest(longer, shorter) AS name_b",
        "distance",
    )


def _get_name_column(names: DataFrame, scope: Sequence[str]) -> str:
    (name_column,) = (
        column for column in names.columns if column not in (*scope, "block")
    )
    return name_column


def _find_edit_distance_pairs(
    left: DataFrame,
    right: DataFrame,
    max_distance: int,
    scope: list[str],
    pieces: int,
    longer_left_only: bool,
) -> DataFrame:
    if max_distance not in (1, 2):
        raise ValueError("max_distance must be 1 or 2")
    left_column = _get_name_column(left, scope)
    right_column = _get_name_column(right, scope)
    length_deltas = [
        deltas
        for deltas in product(
            range(-max_distance, max_distance + 1), repeat=max_distance
        )
        if sum(map(abs, deltas)) <= max_distance
        and not (longer_left_only and sum(deltas) < 0)
    ]
    is_precomputed = "block" in right.columns
    right_keys = (
        right if is_precomputed else _signatures(right, max_distance, scope, pieces)
    )
    right_keys = right_keys.withColumnsRenamed(
        {column: f"right_{column}" for column in scope}
    )
    left_keys = _build_segment_blocking_keys(
        spread(left, *left.columns), scope, length_deltas, pieces
    )
    candidates = (
        salted_block_join(right_keys, left_keys)
        if is_precomputed
        else salted_block_join(left_keys, right_keys)
    )
    filter_sql = " AND ".join(
        [
            f"{left_column} != {right_column}",
            *(f"{column} = right_{column}" for column in scope),
        ]
    )
    scored = candidates.filter(filter_sql).selectExpr(
        *scope,
        left_column,
        right_column,
        f"levenshtein({left_column}, {right_column}, {max_distance}) AS distance",
    )
    return scored.filter("distance > 0").distinct()


def _build_segment_blocking_keys(
    names: DataFrame,
    scope: list[str],
    length_deltas: list[tuple[int, ...]],
    pieces: int,
) -> DataFrame:
    """Return one `block` key per name, combination of edited segments and possible change in their lengths."""
    name_column = _get_name_column(names, scope)
    edit_indices = range(len(length_deltas[0]))
    variants = _explode_constants(
        names, length_deltas, [f"growth{i}" for i in edit_indices]
    )
    variants = variants.selectExpr(
        "*",
        f"length({name_column}) - {' - '.join(f'growth{i}' for i in edit_indices)} AS size",
    )
    segment_combinations = list(combinations(range(pieces), len(edit_indices)))
    variants = _explode_constants(
        variants.filter("size >= 0"),
        segment_combinations,
        [f"piece{i}" for i in edit_indices],
    )

    key_parts, start_sql, offset_sql = [], "0", "0"
    for i in edit_indices:
        end_sql = f"(piece{i} * size DIV {pieces} + {offset_sql})"
        key_parts += [
            f"piece{i}",
            f"substr({name_column}, {start_sql} + 1, {end_sql} - {start_sql})",
        ]
        offset_sql = f"{offset_sql} + growth{i}"
        start_sql = f"((piece{i} + 1) * size DIV {pieces} + {offset_sql})"
    signature_sql = ", ".join(
        [*scope, "size", *key_parts, f"substr({name_column}, {start_sql} + 1)"]
    )
    return variants.selectExpr(*names.columns, f"xxhash64({signature_sql}) AS block")


def _explode_constants(
    df: DataFrame, constants: list[tuple[int, ...]], columns: list[str]
) -> DataFrame:
    structs_sql = ", ".join(
        f"struct({', '.join(map(str, values))})" for values in constants
    )
    return df.selectExpr("*", f"inline(array({structs_sql})) AS ({', '.join(columns)})")


def trigram_join(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs of different names whose trigram sets have a Jaccard `similarity` of at least `threshold`.

    Each input is a single column of distinct names. Uses prefix filtering: with trigrams sorted by ascending
    frequency, two sufficiently similar sets must share two trigrams in their prefixes (Wang, Li and Feng, 2012).
    Pairs of prefix trigrams are the blocking keys, so common street type trigrams do not produce candidates.

    False positives within a block still grow quadratically with the number of names. Each name therefore carries
    a small bitset of its trigrams, and pairs that differ in too many bits are pruned within the join task.
    """
    (left_column,), (right_column,) = left.columns, right.columns
    names = left.selectExpr(f"{left_column} AS name", "true AS is_left").unionByName(
        right.selectExpr(f"{right_column} AS name", "false AS is_left")
    )
    trigrams = materialize(
        spread(names, "name").select("*", explode(name_trigrams("name")).alias("gram"))
    )
    frequencies = materialize(trigrams.groupBy("gram").count())
    trigram_sets = materialize(
        spread(trigrams.join(frequencies, "gram"), "name")
        .groupBy("name", "is_left")
        .agg(expr("sort_array(collect_list(struct(count, gram))).gram AS grams"))
        .select("*", *ngram_bitsets("grams", "bits", _SKETCH_WORDS))
    )
    blocking_keys = _build_prefix_filter_keys(trigram_sets, threshold)

    def select_join_side(df: DataFrame, name_column: str, side: str) -> DataFrame:
        bitset_columns = (f"bits{i} AS {side}_bits{i}" for i in range(_SKETCH_WORDS))
        return df.selectExpr(
            f"name AS {name_column}", f"size AS {side}_size", *bitset_columns, "block"
        )

    block_pairs = salted_block_join(
        select_join_side(blocking_keys.filter("NOT is_left"), right_column, "right"),
        select_join_side(blocking_keys.filter("is_left"), left_column, "left"),
    )
    max_overlap = least(
        col("left_size")
        - missing_ngrams_lower_bound("left_bits", "right_bits", _SKETCH_WORDS),
        col("right_size")
        - missing_ngrams_lower_bound("right_bits", "left_bits", _SKETCH_WORDS),
    )
    candidates = block_pairs.filter(
        max_overlap / (expr("left_size + right_size") - max_overlap) >= threshold
    )
    overlaps = (
        candidates.filter(f"{left_column} != {right_column}")
        .select(left_column, right_column, "left_size", "right_size")
        .distinct()
        .join(
            trigram_sets.filter("is_left").selectExpr(
                f"name AS {left_column}", "grams AS left_grams"
            ),
            left_column,
        )
        .join(
            trigram_sets.filter("NOT is_left").selectExpr(
                f"name AS {right_column}", "grams AS right_grams"
            ),
            right_column,
        )
        .selectExpr("*", "size(array_intersect(left_grams, right_grams)) AS shared")
    )
    scored = overlaps.selectExpr(
        left_column,
        right_column,
        "shared / (left_size + right_size - shared) AS similarity",
    )
    return scored.filter(f"similarity >= {threshold}d")


def _build_prefix_filter_keys(trigram_sets: DataFrame, threshold: float) -> DataFrame:
    """Build blocking keys from pairs of each set's rarest trigrams.

    Single-trigram keys are used for sets small enough to match on one shared trigram, for sets large
    enough to generate too many pairs, and for any set that could match one of those.
    """
    with_min_overlap = trigram_sets.selectExpr(
        "*", "size(grams) AS size", f"ceil(size(grams) * {threshold}d - 1e-9) AS needed"
    )
    columns = (*trigram_sets.drop("grams").columns, "size")
    prefixes = with_min_overlap.selectExpr(
        *columns, "needed", "slice(grams, 1, size - needed + 2) AS rare"
    )
    prefix_trigrams = prefixes.selectExpr("*", "posexplode(rare) AS (at, gram)")
    single_trigrams = prefix_trigrams.filter(
        f"needed < 2 OR size >= {threshold * _MAX_TRIGRAMS_FOR_PAIR_KEYS}d"
    )
    trigram_pairs = prefix_trigrams.filter(
        f"size <= {_MAX_TRIGRAMS_FOR_PAIR_KEYS}"
    ).selectExpr("*", "explode(slice(rare, at + 2, size)) AS second")
    return single_trigrams.selectExpr(*columns, "xxhash64(gram) AS block").unionByName(
        trigram_pairs.selectExpr(*columns, "xxhash64(gram, second) AS block")
    )
