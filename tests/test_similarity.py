import random
from itertools import combinations, product

import pytest

from geoconflate.operators.similarity import (
    edit_distance_join,
    edit_distance_self_join,
    trigram_join,
)
from tests.brute_force import levenshtein, trigrams
from tests.support import assert_rows_equal, make_df, rows, rows_in, shuffles_run

LETTERS = "аАіи’' 😀b"


def generate_misspellings(seed: int) -> list[str]:
    """Return synthetic names, from empty to very long, with variants up to two random edits away."""
    rng = random.Random(seed)
    names = {""}
    for length in (1, 2, 3, 5, 7, 8, 9, 15, 24, 70):
        original = rng.choices(LETTERS, k=length)
        for _ in range(12):
            name = list(original)
            for _ in range(rng.randint(0, 2)):
                pos = rng.randint(0, len(name))
                name[pos : pos + rng.randint(0, 1)] = rng.choices(
                    LETTERS, k=rng.randint(0, 1)
                )
            names.add("".join(name))
    return sorted(names)


@pytest.mark.parametrize(("max_distance", "pieces"), [(1, 8), (2, 8), (2, 3)])
def test_edit_distance_join_matches_brute_force(spark, max_distance, pieces):
    names = generate_misspellings(pieces + max_distance)
    left_df, right_df = (
        make_df(spark, f"{column} string", [(name,) for name in names])
        for column in ("a", "b")
    )
    expected = [
        (a, b, d)
        for a, b in product(names, names)
        if 0 < (d := levenshtein(a, b)) <= max_distance
    ]
    assert_rows_equal(
        edit_distance_join(left_df, right_df, max_distance, pieces=pieces), expected
    )


def test_self_join_returns_unique_pairs_within_scope(spark):
    names = [
        ("xy"[i % 3 == 0], name) for i, name in enumerate(generate_misspellings(0))
    ]
    expected = [
        (city, a, b, d)
        for (city, a), (other_city, b) in combinations(names, 2)
        if city == other_city and (d := levenshtein(a, b)) <= 2
    ]
    assert_rows_equal(
        edit_distance_self_join(
            make_df(spark, "city string, name string", names), 2, ["city"]
        ),
        expected,
    )


def test_edit_distance_join_rejects_max_distance_above_two(spark):
    with pytest.raises(ValueError, match="1 or 2"):
        edit_distance_join(
            make_df(spark, "a string", []), make_df(spark, "b string", []), 3
        )


@pytest.mark.parametrize("threshold", [0.5, 0.7])
def test_trigram_join_matches_brute_force(spark, threshold):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghік", k=rng.randint(1, 9))) for _ in range(30)]
    names = {"", " ", "a", "A", "a  A", "a b"}
    for size in [1, 2, 3, 4, 14, 18, 22, 28] * 10:
        names.add(" ".join(rng.sample(words[: size + 2], size)))
    trigram_sets = {name: trigrams(name) for name in names if trigrams(name)}
    jaccard_scores = [
        (
            a,
            b,
            len(trigram_sets[a] & trigram_sets[b])
            / len(trigram_sets[a] | trigram_sets[b]),
        )
        for a, b in product(trigram_sets, trigram_sets)
        if a != b
    ]
    left_df, right_df = (
        make_df(spark, f"{column} string", [(name,) for name in names])
        for column in ("a", "b")
    )
    assert_rows_equal(
        trigram_join(left_df, right_df, threshold),
        [pair for pair in jaccard_scores if pair[2] >= threshold],
    )


def test_trigram_join_does_not_shuffle_false_candidate_pairs(spark):
    def count_shuffled_rows(name_count):
        rng = random.Random(name_count)
        names = [
            (name,)
            for name in {
                "".join(rng.choices("abcdefg", k=20)) for _ in range(name_count)
            }
        ]
        with shuffles_run(spark) as shuffles:
            rows(
                trigram_join(
                    make_df(spark, "a string", names),
                    make_df(spark, "b string", names),
                    0.7,
                )
            )
        return rows_in(shuffles)

    assert count_shuffled_rows(4000) < 4.5 * count_shuffled_rows(1000)
