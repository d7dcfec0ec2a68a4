import numpy as np
import pytest

from geoconflate.llm import jobs
from geoconflate.llm.corpus import SCHEMAS
from geoconflate.llm.embedding_dedup import find_near_duplicate_vectors
from geoconflate.llm.pivots import Pivots, PivotSettings
from tests.llm.support import (
    ALL_PAIRS_OPERATORS,
    get_component_ids,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, make_df, plans_run, read_records, rows


def rotate_randomly(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    """Return randomly rotated unit vectors with the given cosine similarity to the originals."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    noise = rng.normal(size=vectors.shape)
    noise -= (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * noise / np.linalg.norm(
        noise, axis=1, keepdims=True
    )


def add_shared_component(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Return unit vectors with an extra dimension that gives orthogonal inputs the given cosine similarity."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.column_stack(
        [
            np.sqrt(1 - cosine) * unit_vectors,
            np.full(len(unit_vectors), np.sqrt(cosine)),
        ]
    )


def exact_duplicate_groups(vectors: np.ndarray) -> list[tuple]:
    rounded = vectors.astype(np.float32).astype(np.float64)
    unit_vectors = rounded / np.linalg.norm(rounded, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    component_ids = get_component_ids(
        range(len(unit_vectors)),
        map(tuple, np.argwhere(np.triu(adjacency, 1)).tolist()),
    )
    return [
        (i, int(adjacency[i].sum()) - 1, component_ids[i], component_ids[i] == i)
        for i in sorted(component_ids)
    ]


def make_embeddings_df(spark, vectors: np.ndarray):
    return make_df(spark, SCHEMAS["embeddings"], enumerate(vectors.tolist()))


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(15)
    base = rng.normal(size=(4000, 64))
    vectors = np.concatenate(
        [
            base,
            rotate_randomly(rng, base[:1000], 0.901),
            rotate_randomly(rng, base[1000:2000], 0.899),
        ]
    )
    actual = sorted(
        rows(find_near_duplicate_vectors(make_embeddings_df(spark, vectors)))
    )
    exact = exact_duplicate_groups(vectors)
    assert all(
        row == exact_row or row[1:] == (0, row[0], True)
        for row, exact_row in zip(actual, exact, strict=True)
    )
    assert sum(row[1] for row in actual) >= 0.97 * sum(row[1] for row in exact)


def test_high_recall_near_threshold_for_anisotropic_vectors(spark):
    rng = np.random.default_rng(18)
    base = rng.normal(size=(2000, 256))
    near_duplicates = rotate_randomly(rng, base[:800], (0.901 - 0.82) / (1 - 0.82))
    vectors = add_shared_component(np.concatenate([base, near_duplicates]), 0.82)
    actual = sorted(
        rows(find_near_duplicate_vectors(make_embeddings_df(spark, vectors)))
    )
    exact = exact_duplicate_groups(vectors)
    assert all(
        row == exact_row or row[1:] == (0, row[0], True)
        for row, exact_row in zip(actual, exact, strict=True)
    )
    assert sum(row[1] for row in actual) >= 0.9 * sum(row[1] for row in exact) > 0


def test_inverted_lists_become_more_selective_with_more_anisotropic_vectors():
    candidate_ratios = []
    for count in (4000, 16_000):
        vectors = add_shared_component(
            np.random.default_rng(19).normal(size=(count, 256)), 0.8
        )
        pivots = Pivots(vectors[: 8 * int(count**0.5)], PivotSettings())
        list_sizes = np.bincount(pivots.prefixes(vectors)[:, : pivots.lists].ravel())
        assert list_sizes.max() < count / 10
        candidate_ratios.append((list_sizes**2).sum() / count**2)
    assert candidate_ratios[1] < candidate_ratios[0] < 0.6


def test_uses_separate_pivots_per_dimensionality(spark):
    rng = np.random.default_rng(17)
    high_dim = rng.normal(size=(600, 128)) * np.repeat([0.05, 1], 64)
    vectors = [
        *high_dim.tolist(),
        *rotate_randomly(rng, high_dim, 0.95).tolist(),
        *rng.normal(size=(3000, 64)).tolist(),
    ]
    result_df = find_near_duplicate_vectors(
        make_df(spark, SCHEMAS["embeddings"], enumerate(vectors))
    )
    assert result_df.filter("component_id = vec_id - 600").count() >= 0.98 * 600


def test_cosine_threshold_is_inclusive(spark):
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, np.array([[1.0, 0, 0, 0], [1, 1, 1, 1]])),
        PivotSettings(0.5),
    )
    assert_rows_equal(result_df, [(0, 1, 0, True), (1, 1, 0, False)])


@pytest.mark.parametrize("tile_side", [32, 1024])
def test_links_in_tight_and_loose_clusters_are_counted_once(spark, tile_side):
    rng = np.random.default_rng(16)
    base = rng.normal(size=(200, 32))
    clusters = [
        rotate_randomly(rng, base[[centre] * size], cosine)
        for centre, size, cosine in ((0, 200, 0.995), (0, 40, 0.95), (1, 60, 1))
    ]
    vectors = rng.permutation(np.concatenate([base, *clusters]))
    assert_rows_equal(
        find_near_duplicate_vectors(
            make_embeddings_df(spark, vectors), PivotSettings(tile_side=tile_side)
        ),
        exact_duplicate_groups(vectors),
    )


def test_transitive_matches_form_one_component(spark):
    angles = np.arange(12) * 0.4
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    assert_rows_equal(
        find_near_duplicate_vectors(make_embeddings_df(spark, vectors)),
        exact_duplicate_groups(vectors),
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    valid_records = [
        (1, [1e30, 1e30]),
        (1, [1e30, 1e30]),
        (2, [1e-30, 1e-30]),
        (3, [1.0, 1.0, 0.0]),
        (None, [1.0, 1.0]),
    ]
    records = [
        *valid_records,
        (4, [1.0] * 5000),
        (5, [2.0] * 5000),
        *enumerate(invalid_vectors, 10),
    ]
    df = with_clashing_columns(
        make_df(spark, SCHEMAS["embeddings"], records), "id", "vector", "links", "kept"
    )
    expected = [
        (1, 1, 1, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
        (4, 1, 4, True),
        (5, 1, 4, False),
    ]
    assert_rows_equal(
        find_near_duplicate_vectors(df),
        [*expected, *((n, 0, n, True) for n in (3, None, *range(10, 22)))],
    )


@pytest.mark.parametrize("records", [[], [(1, None)]])
def test_handles_input_without_valid_vectors(spark, records):
    result_df = find_near_duplicate_vectors(
        make_df(spark, SCHEMAS["embeddings"], records)
    )
    assert_rows_equal(result_df, [(vec_id, 0, vec_id, True) for vec_id, _ in records])


def test_corpus_matches_brute_force(spark, data_dir):
    records = sorted(
        read_records(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    exact = exact_duplicate_groups(np.array([row["embedding"] for row in records]))
    expected = [
        (records[i]["vec_id"], n_links, records[root]["vec_id"], is_kept)
        for i, n_links, root, is_kept in exact
    ]
    with plans_run(spark) as plans:
        assert_rows_equal(jobs.embedding_dedup(spark, data_dir), expected)
    assert not any(map(ALL_PAIRS_OPERATORS.search, plans))
