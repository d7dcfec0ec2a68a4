import random
from unittest import mock

import pytest

from geoconflate.llm import jobs, minhash
from geoconflate.llm.minhash import (
    MinHashSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from geoconflate.llm.shared_shingles import shared_shingle_bounds
from tests.llm.support import (
    ALL_PAIRS_OPERATORS,
    documents,
    exact_near_duplicates,
    generate_text,
    shingle_set,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, plans_run, read_records


def make_numbered_tokens(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, end))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{rng.random()}"
    return " ".join(tokens)


@pytest.mark.parametrize(
    "settings", [MinHashSettings(), MinHashSettings(crowded_bucket=2, slice_size=700)]
)
def test_groups_near_threshold_match_brute_force(spark, settings):
    rng = random.Random(3)
    original = generate_text(rng, 150)
    passage = generate_text(rng, 80)
    texts = [
        *(apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(90)),
        *(f"{passage} {generate_text(rng, rng.randint(5, 40))}" for _ in range(60)),
        *(
            make_numbered_tokens("chain", start, start + 104)
            for start in range(0, 200, 10)
        ),
        *(make_numbered_tokens("edge", 0, end) for end in (104, 79)),
        *(make_numbered_tokens("short", 0, end) for end in (104, 78)),
        *[original] * 30,
    ]
    rng.shuffle(texts)
    result_df = find_near_duplicates(documents(spark, enumerate(texts)), settings)
    assert_rows_equal(result_df, exact_near_duplicates(dict(enumerate(texts))))


def test_large_groups_and_common_passages_scale_linearly(spark):
    rng = random.Random(4)
    original = generate_text(rng, 200)
    passage = generate_text(rng, 100)
    texts = [apply_random_edits(rng, original, 1) for _ in range(500)] + [
        f"{passage} {generate_text(rng, 25)}" for _ in range(500)
    ]
    tile_row_counts = []
    original_tile_links = minhash._ComponentFinder._tile_links

    def spy_tile_links(finder, tiles):
        tile_row_counts.append(tiles.count())
        return original_tile_links(finder, tiles)

    with mock.patch.object(minhash._ComponentFinder, "_tile_links", spy_tile_links):
        result_df = find_near_duplicates(
            documents(spark, enumerate(texts)),
            MinHashSettings(crowded_bucket=4, slice_size=2000),
        )
    assert_rows_equal(
        result_df,
        [(doc_id, doc_id * (doc_id >= 500)) for doc_id in range(1000)],
        "doc_id",
        "component_id",
    )
    assert sum(tile_row_counts) < len(texts)


def test_shared_shingles_are_counted_within_and_across_partitions(spark):
    rng = random.Random(21)
    texts = [generate_text(rng, 30, "a") for _ in range(60)]
    shingle_sets = list(map(shingle_set, texts))
    expected = [
        (
            n,
            len(
                shingles & frozenset().union(*shingle_sets[:n], *shingle_sets[n + 1 :])
            ),
        )
        for n, shingles in enumerate(shingle_sets)
    ]
    df = (
        documents(spark, enumerate(texts))
        .selectExpr("doc_id AS id", "doc_id AS component", "text")
        .repartition(4)
    )
    assert_rows_equal(shared_shingle_bounds(df, 5, total_shingles=10**7), expected)


def test_edge_case_texts_match_brute_force(spark):
    long_text = make_numbered_tokens("w", 0, 60_000)
    texts = [
        None,
        "",
        " \t\n",
        "",
        "One",
        "one ",
        "É",
        "é",
        "a b c",
        "A\x0bb\rC",
        "a\xa0b c",
        "a " * 9,
        "a " * 5,
        "a " * 4,
    ]
    texts += [
        long_text,
        f"{long_text} end",
        make_numbered_tokens("w", 0, 30_000) + make_numbered_tokens(" v", 0, 30_000),
    ]
    df = with_clashing_columns(
        documents(spark, enumerate(texts, -3)), "id", "sketch", "component", "kept"
    )
    assert_rows_equal(
        find_near_duplicates(df), exact_near_duplicates(dict(enumerate(texts, -3)))
    )


@pytest.mark.parametrize(
    "settings", [MinHashSettings(), MinHashSettings(id_filter_bits=1)]
)
def test_keeps_one_row_per_group_and_preserves_columns(spark, settings):
    records = [
        (2, "same text"),
        (1, "same text"),
        (1, "same text"),
        (None, "same text"),
        (3, None),
        (4, None),
    ]
    df = with_clashing_columns(documents(spark, records), "rank", "kept")
    deduplicated_df = drop_near_duplicates(df, settings)
    assert deduplicated_df.columns == df.columns
    assert_rows_equal(
        deduplicated_df,
        [(doc_id, "extra") for doc_id in (1, None, 3, 4)],
        "doc_id",
        "kept",
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(find_near_duplicates(documents(spark, [])), [])


def test_corpus_matches_brute_force(spark, data_dir):
    texts = {row["doc_id"]: row["text"] for row in read_records(data_dir, "documents")}
    with plans_run(spark) as plans:
        assert_rows_equal(
            jobs.minhash_dedup(spark, data_dir), exact_near_duplicates(texts)
        )
    assert not any(map(ALL_PAIRS_OPERATORS.search, plans))
