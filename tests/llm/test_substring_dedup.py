import random
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from geoconflate.llm import jobs, reference_sql, relative_lz, seeds, substring_dedup
from geoconflate.llm.relative_lz import Block, ReferenceIndex
from geoconflate.llm.substring_dedup import RepeatedPassages, SubstringSettings
from tests.llm.support import (
    ALL_PAIRS_OPERATORS,
    documents,
    generate_text,
    with_clashing_columns,
    words,
)
from tests.support import assert_rows_equal, assert_matches_arrow_table, plans_run, rows
from tests.test_lost_workers import simulate_shuffle_output_loss


def brute_force_deduplicate(
    texts: dict[int, str | None], window_size: int
) -> dict[int, list[str]]:
    """Return each document's tokens, minus those in any window already seen in (doc_id, position) order."""
    seen_windows, tokens_by_doc = set(), {}
    for doc_id in sorted(texts):
        tokens, removed_positions = words(texts[doc_id]), set()
        for start in range(len(tokens) - window_size + 1):
            if (window := tuple(tokens[start : start + window_size])) in seen_windows:
                removed_positions.update(range(start, start + window_size))
            seen_windows.add(window)
        tokens_by_doc[doc_id] = [
            token
            for position, token in enumerate(tokens)
            if position not in removed_positions
        ]
    return tokens_by_doc


def assert_matches_brute_force(
    spark, texts: dict[int, str | None], config: SubstringSettings
) -> None:
    passages = RepeatedPassages(documents(spark, texts.items()).repartition(3), config)
    actual = {
        doc_id: (words(text), n_removed)
        for doc_id, text, n_removed in rows(
            passages.remove(), "doc_id", "text", "n_removed"
        )
    }
    expected = brute_force_deduplicate(texts, config.window)
    assert actual == {
        doc_id: (tokens, len(words(texts[doc_id])) - len(tokens))
        for doc_id, tokens in expected.items()
    }
    tokens_by_doc = {doc_id: words(text) for doc_id, text in texts.items()}
    for doc_id, start, end, source_id, source_start in rows(passages.spans()):
        assert end - start >= config.window and (source_id, source_start) < (
            doc_id,
            start,
        )
        assert (
            tokens_by_doc[doc_id][start:end]
            == tokens_by_doc[source_id][source_start : source_start + end - start]
        )


def generate_binary_vocabulary_texts(seed: int) -> dict[int, str]:
    """Generate texts from a two-word vocabulary. Partial matches are common, so most repeats cross an LZ factor boundary."""
    rng = random.Random(seed)
    return {
        doc_id: " ".join(rng.choices("ab", k=rng.randint(0, 70)))
        for doc_id in rng.sample(range(-99, 99), 60)
    }


@pytest.mark.parametrize(
    "chosen", [SubstringSettings(11, 4, 3, 16), SubstringSettings(10, 10, 50, 1000)]
)
def test_removes_exactly_the_duplicate_windows(spark, chosen):
    with mock.patch.object(substring_dedup, "_SLICE_BYTES", 500):
        assert_matches_brute_force(spark, generate_binary_vocabulary_texts(1), chosen)


def test_seed_hash_collisions_do_not_affect_result(spark):
    with mock.patch.object(
        seeds,
        "_word_hashes",
        lambda utf8, starts, ends: np.ones(len(starts), np.uint64),
    ):
        assert_matches_brute_force(
            spark, generate_binary_vocabulary_texts(2), SubstringSettings(11, 4)
        )


def test_handles_long_texts_duplicates_and_frequent_passage(spark):
    rng = random.Random(3)
    long_text = generate_text(rng, 30_000)
    passage = generate_text(rng, 55)
    texts = {
        doc_id: f"{generate_text(rng, rng.randint(0, 40))} {passage} {generate_text(rng, doc_id % 7)}"
        for doc_id in range(9, 300)
    }
    edited_text = " ".join(
        "x" if position % 97 == 0 else word
        for position, word in enumerate(long_text.split())
    )
    texts |= {0: None, 1: "", 2: " \n", 3: long_text, 4: edited_text, 5: edited_text}
    texts |= {6: "ha " * 9000, 7: passage.upper(), 8: "ho " * 20}
    assert_matches_brute_force(spark, texts, SubstringSettings())


def test_exact_copy_is_single_factor_found_without_boundary_check(spark):
    text = generate_text(random.Random(4), 300)
    with mock.patch.object(
        RepeatedPassages, "_repeats_at_boundaries"
    ) as mock_boundary_check:
        mock_boundary_check.side_effect = lambda parsed_df: parsed_df.selectExpr(
            "doc_id", "edition", "inline(factors)"
        ).limit(0)
        assert_rows_equal(
            RepeatedPassages(documents(spark, [(2, f"a b {text}"), (1, text)])).spans(),
            [(2, 2, 302, 1, 0)],
        )


def test_finds_window_split_by_greedy_parse():
    references = [Block(1, 0, 0, 0, 0, b"a b c"), Block(2, 0, 0, 0, 0, b"b c d e")]
    factors, unresolved_windows = relative_lz.parse(
        [Block(3, 0, 0, 0, 4, b"a b c d e f")], references, 4, 2
    )
    assert factors == [(1, 5, 2, 0)] and [
        window.start for window in unresolved_windows
    ] == [0, 2]


@settings(deadline=None, database=None, derandomize=True)
@given(text=st.text("abc", min_size=1, max_size=40))
def test_index_returns_first_occurrence_of_longest_previous_match(text):
    tokens = [letter.encode() for letter in text]
    index = ReferenceIndex([Block(1, 0, 0, 0, 0, b" ".join(tokens))])
    for start in range(len(text)):
        end = max(
            end
            for end in range(start, len(text) + 1)
            if end == start or text.find(text[start:end]) < start
        )
        source = (1, text.find(text[start:end])) if end > start else (None, None)
        assert index.longest_match(tokens, start, len(text), (1, 0, start)) == (
            start,
            end,
            *source,
        )


def test_edge_case_rows_preserve_whitespace_and_columns_after_executor_loss(spark):
    source_text = "один 😀 три"
    overlapping_text = "keep\tthis\n\nодин\x0b😀  три\r\nand\xa0this "
    records = [
        (1, source_text),
        (1, source_text),
        (2, overlapping_text),
        (2, overlapping_text),
        (2, "other words here"),
        (None, source_text),
        (3, None),
    ]
    input_df = with_clashing_columns(
        documents(spark, records), "N_REMOVED", "edition", "bounds", "start"
    )
    deduplicated_df = RepeatedPassages(input_df, SubstringSettings(3, 2)).remove()
    simulate_shuffle_output_loss(spark)
    expected = [
        (
            (*row, 0)
            if row[1] != overlapping_text
            else (2, "keep\tthis\n\nand\xa0this ", 3)
        )
        for row in records
    ]
    columns = "doc_id", "text", "n_removed", "edition", "odd. name"
    assert_rows_equal(
        deduplicated_df, [(*row, "extra", "extra") for row in expected], *columns
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(RepeatedPassages(documents(spark, [])).remove(), [])


def test_rejects_seed_longer_than_window():
    with pytest.raises(ValueError, match="seed"):
        SubstringSettings(window=5)


def test_corpus_result_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection, plans_run(spark) as plans:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = pa.table(connection.sql(reference_sql.SUBSTRING_DEDUP_SQL))
        assert_matches_arrow_table(jobs.substring_dedup(spark, data_dir), expected)
    assert any(expected["n_removed"].to_pylist()) and not any(
        map(ALL_PAIRS_OPERATORS.search, plans)
    )
