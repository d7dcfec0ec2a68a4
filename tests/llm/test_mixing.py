import math
import random
from collections import Counter, defaultdict

import pytest

from geoconflate.llm import jobs
from geoconflate.llm.mixing import Mix, MixSettings, assign_cyclic_weights
from tests.llm.support import PYTHON_OPERATORS, documents, with_clashing_columns, words
from tests.support import (
    assert_rows_equal,
    make_df,
    plans_run,
    read_records,
    rows,
    settings,
)

SIZES_SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"
SMALL_BLOCK_SETTINGS = MixSettings(block_size=10, blocks_per_shard=40)


def compute_capped_targets(sizes: dict, weights: dict) -> dict:
    """Cap each source's target at twice its size, redistributing the excess until no target exceeds its cap."""
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 2.0 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


@pytest.fixture(scope="module")
def records():
    rng = random.Random(2)
    sources = ["hot"] * 90 + ["b"] * 25 + ["c"] * 25 + [None] * 4
    return [
        (doc_id, source, rng.choice([0, 1, 7, 30, 90]))
        for doc_id, source in enumerate(sources)
    ]


def make_mix(spark, records, mix_settings=SMALL_BLOCK_SETTINGS):
    return Mix(
        make_df(spark, SIZES_SCHEMA, records),
        make_df(spark, WEIGHTS_SCHEMA, [("hot", 4), ("b", 1), ("c", 1), (None, 3)]),
        mix_settings,
    )


@pytest.fixture(scope="module")
def mix(spark, records):
    return make_mix(spark, records)


def test_quotas_match_sequential_sainte_lague_apportionment(mix):
    sources = {
        source: (size, target)
        for source, size, target in rows(mix.sources, "source", "source_size", "target")
    }
    allocated, quotas = Counter(), Counter()
    for slot in range(
        sum(math.ceil(int(target + 0.5) / 10) for _, target in sources.values())
    ):
        eligible = [
            source
            for source, (_, target) in sources.items()
            if allocated[source] * 10 < int(target + 0.5)
        ]
        selected = min(
            eligible,
            key=lambda source: (
                -sources[source][1] / (2 * allocated[source] + 1),
                source is None,
                source,
            ),
        )
        allocated[selected] += 1
        quotas[slot // 40, selected] += 1
    assert_rows_equal(
        mix.quotas,
        [(*key, quota) for key, quota in quotas.items()],
        "shard",
        "source",
        "quota",
    )
    assert_rows_equal(
        mix.blocks.groupBy("shard", "source").count(),
        [(*key, quota) for key, quota in quotas.items()],
    )


def test_spans_fill_fixed_size_blocks_and_sum_to_sampled_counts(mix, records):
    block_lengths = Counter()
    token_counts = defaultdict(Counter)
    for _, source, block, doc_id, _, start, end in rows(mix.spans()):
        assert 0 <= start < end <= records[doc_id][2]
        block_lengths[source, block] += end - start
        token_counts[doc_id].update(range(start, end))
    target_lengths = {
        source: int(target + 0.5)
        for source, target in rows(mix.sources, "source", "target")
    }
    assert all(
        length == min(10, target_lengths[source] - 10 * block)
        for (source, block), length in block_lengths.items()
    )
    assert max(max(counts.values()) for counts in token_counts.values()) == 2
    assert_rows_equal(
        mix.documents(),
        [(doc_id, token_counts[doc_id].total()) for doc_id, *_ in records],
        "doc_id",
        "taken",
    )


def test_long_tail_sources_smaller_than_a_block_meet_targets(spark):
    sizes_df = make_df(
        spark, SIZES_SCHEMA, [(i, f"s{i}", 300 if i % 2 else 30) for i in range(300)]
    )
    actual = rows(
        Mix(sizes_df, assign_cyclic_weights(sizes_df, (5, 2, 1))).documents(),
        "target",
        "taken",
    )
    assert len(actual) == 300 and all(
        0 < sampled_words == pytest.approx(target, abs=0.5)
        for target, sampled_words in actual
    )


def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(
    spark, mix, records
):
    with settings(spark, {"spark.sql.shuffle.partitions": "17"}):
        assert rows(make_mix(spark, records[::-1]).spans()) == rows(mix.spans())
    assert rows(
        make_mix(spark, records, MixSettings(block_size=10, seed=1)).documents()
    ) != rows(mix.documents())


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a10", "a2", "é", "￿", "😀", None]
    sizes_df = make_df(
        spark, SIZES_SCHEMA, [(0, source, 1) for source in sources[::-1] * 2]
    )
    assert_rows_equal(
        assign_cyclic_weights(sizes_df, (5, 2, 1)), zip(sources, [5.0, 2.0, 1.0] * 3)
    )


def test_returns_one_result_per_edge_case_row(spark):
    records = [
        (1, "a", 20),
        (1, "a", 20),
        (None, "a", 10),
        (2, "a", None),
        (3, "empty", 0),
        (4, "unweighted", 10**6),
    ]
    mix = Mix(
        make_df(spark, SIZES_SCHEMA, records),
        make_df(spark, WEIGHTS_SCHEMA, [("a", 1), ("a", 1), ("empty", 1)]),
        SMALL_BLOCK_SETTINGS,
    )
    expected = [
        (1, 100.0, 40),
        (1, 100.0, 40),
        (None, 100.0, 20),
        (2, 100.0, 0),
        (3, 0.0, 0),
        (4, 0.0, 0),
    ]
    assert_rows_equal(mix.documents(), expected, "doc_id", "target", "taken")


def test_resample_repeats_whole_rows_and_preserves_columns(spark):
    records = [
        (1, "w " * 400, None, "a"),
        (2, None, None, "a"),
        (None, "w " * 100_000, None, None),
    ]
    df = with_clashing_columns(documents(spark, records), "size", "copies", "taken")
    resampled_df = jobs.build_weighted_mix(df).resample(df)
    assert resampled_df.columns == df.columns
    assert_rows_equal(
        resampled_df, [(1, "extra"), (1, "extra"), (None, "extra")], "doc_id", "copies"
    )


def test_empty_input_returns_empty_mix(spark):
    assert_rows_equal(jobs.build_weighted_mix(documents(spark, [])).documents(), [])


def test_corpus_mix_meets_targets_without_python_udfs(spark, data_dir):
    with plans_run(spark) as plans:
        actual = rows(jobs.mix_sources(spark, data_dir))
    assert not any(map(PYTHON_OPERATORS.search, plans))
    corpus = read_records(data_dir, "documents")
    sizes = Counter()
    sampled_by_source = Counter()
    for document in corpus:
        sizes[document["source"]] += len(words(document["text"]))
    targets = compute_capped_targets(
        sizes,
        {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted(sizes))},
    )
    assert sorted(row[:2] for row in actual) == sorted(
        (row["doc_id"], len(words(row["text"]))) for row in corpus
    )
    for _, size, source_size, target, sampled_words, source in actual:
        assert (
            0 <= sampled_words <= 2 * size
            and source_size == sizes[source]
            and target == pytest.approx(targets[source])
        )
        sampled_by_source[source] += sampled_words
    assert sampled_by_source == pytest.approx(targets, abs=0.5)
