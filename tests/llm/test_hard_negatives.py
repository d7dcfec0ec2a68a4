import math
import random
from itertools import chain, count, islice

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from geoconflate.llm import jobs
from geoconflate.llm.corpus import SCHEMAS
from geoconflate.llm.hard_negatives import (
    MiningSettings,
    mine_hard_negatives,
    pack_key,
    stream_triplets,
)
from tests.llm.support import ALL_PAIRS_OPERATORS, with_clashing_columns, write_corpus
from tests.support import assert_rows_equal, make_df, plans_run
from tests.test_lost_workers import simulate_shuffle_output_loss


def brute_force_triplets(
    records: list[tuple], anchor_stride: int, config: MiningSettings = MiningSettings()
) -> list[tuple]:
    vectors = {
        vec_id: ([math.floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in records
    }
    triplets = []
    for anchor, (vector, label) in vectors.items():
        scored = [
            (sum(a * b for a, b in zip(vector, other)), other_id, other_label)
            for other_id, (other, other_label) in vectors.items()
        ]
        scored.sort(key=lambda entry: (-entry[0], entry[1]))
        positives = [
            (score, other_id)
            for score, other_id, other_label in scored
            if other_label == label and other_id != anchor
        ]
        for positive_score, positive_id in positives[
            : config.positives * (anchor % anchor_stride == 0)
        ]:
            hard_negatives = [
                (other_id, score)
                for score, other_id, other_label in scored
                if other_label != label
                and config.floor_percent * positive_score
                <= 100 * score
                <= config.ceiling_percent * positive_score
            ]
            ranked = enumerate(hard_negatives[: config.negatives], 1)
            triplets += [
                (anchor, positive_id, rank, negative_id, positive_score, score)
                for rank, (negative_id, score) in ranked
            ]
    return triplets


def generate_quantized_vectors(seed: int, size: int) -> list[tuple]:
    """Generate coarsely quantized vectors so that ties are common. Most rows share one label."""
    rng = random.Random(seed)
    return [
        (
            vec_id,
            [rng.randint(-4, 4) / 4 for _ in range(rng.choice([3, 3, 3, 2, 5]))],
            rng.choice([0, 0, 0, 1, 2]),
        )
        for vec_id in range(-size // 2, size // 2)
    ]


@pytest.mark.parametrize(
    "chosen", [MiningSettings(), MiningSettings(2, 4, 0, 100, 3, tile_components=400)]
)
def test_triplets_match_brute_force_regardless_of_tiling(spark, chosen):
    records = generate_quantized_vectors(1, 300)
    records += [
        (900, [0.0, 0.0], 1),
        (903, [], 2),
        (906, [1.0], 7),
        (907, [-1.0], 7),
        (909, [1], 8),
    ]
    with plans_run(spark) as plans:
        triplets_df = mine_hard_negatives(
            make_df(spark, SCHEMAS["embeddings"], records),
            col("vec_id") % 3 == 0,
            chosen,
        )
        simulate_shuffle_output_loss(spark)
        expected = brute_force_triplets(records, 3, chosen)
        assert_rows_equal(triplets_df, expected)
    assert any(row[4] == 0 and row[3] < row[1] for row in expected) and not any(
        map(ALL_PAIRS_OPERATORS.search, plans)
    )


def test_ignores_invalid_rows_and_keeps_large_scores_exact(spark):
    tiny, huge = 1 / 256, 2.0**22
    valid_records = [
        (0, [huge, tiny], 0),
        (1, [huge, tiny], 0),
        *((n, [0.75 * huge, n * tiny], 1) for n in (2, 3, 4, 5)),
    ]
    invalid_records = [
        (None, [huge], 1),
        (6, None, 1),
        (7, [0.9 * huge], None),
        (8, [1e30, 0], 0),
        valid_records[1],
        (1, [0], 5),
    ]
    invalid_records += [
        (9 + n, [0.9 * huge, bad_value], 1)
        for n, bad_value in enumerate((None, math.nan, math.inf))
    ]
    df = with_clashing_columns(
        make_df(spark, SCHEMAS["embeddings"], valid_records + invalid_records),
        "id",
        "score",
        "vector",
        "x",
    )
    expected = brute_force_triplets(valid_records, 50)
    assert [row[3] for row in expected] == [5, 4, 3]
    assert_rows_equal(mine_hard_negatives(df, col("vec_id") == 0), expected)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(
        mine_hard_negatives(make_df(spark, SCHEMAS["embeddings"], []), lit(True)), []
    )


def test_job_uses_every_fiftieth_id_as_anchor(spark, tmp_path):
    records = generate_quantized_vectors(2, 400)
    triplets_df = jobs.mine_hard_negatives(
        spark, write_corpus(tmp_path, embeddings=records)
    )
    assert_rows_equal(triplets_df, brute_force_triplets(records, 50))


LONGS = st.integers(-(2**63), 2**63 - 1) | st.integers(-1, 1)


@settings(deadline=None, database=None, derandomize=True)
@given(pairs=st.lists(st.tuples(LONGS, LONGS, st.integers(0, 1), LONGS)))
def test_packed_keys_sort_by_anchor_descending_score_and_id(pairs):
    assert sorted(pairs, key=lambda pair: pack_key(*pair)) == sorted(
        pairs, key=lambda p: (p[0], -p[1], *p[2:])
    )


def test_stream_triplets_emits_negatives_lazily():
    infinite_keys = chain(
        [pack_key(7, 100, 0, 1), pack_key(7, 96, 1, 2)],
        (pack_key(7, 95, 1, vec_id) for vec_id in count(3)),
    )
    expected = [(7, 1, rank, rank + 2, 100, 95) for rank in (1, 2, 3)]
    assert list(islice(stream_triplets(infinite_keys, MiningSettings()), 3)) == expected


def test_rejects_ceiling_above_100_percent():
    with pytest.raises(ValueError, match="percentages"):
        MiningSettings(ceiling_percent=101)
