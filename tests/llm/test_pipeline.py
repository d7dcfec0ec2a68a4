"""The insults and the secret token in this module are synthetic test data."""

import random

import pytest

import corpus_pipeline
from geoconflate.llm import jobs
from geoconflate.storage.scratch import materialize
from tests.llm.support import (
    documents,
    generate_text,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_rows_equal, rows
from tests.test_lost_workers import simulate_shuffle_output_loss


@pytest.fixture(scope="module")
def records():
    rng = random.Random(20)
    base_text = generate_text(rng, 200)
    trigger_texts = [
        base_text,
        base_text,
        f"{base_text} more",
        "you stupid idiot",
        f"token = {'0f' * 20} {generate_text(rng, 200)}",
    ]
    edge_case_rows = [
        (5, None, None, None),
        (6, "", None, "a"),
        (None, generate_text(rng, 300), None, "a"),
        (0, base_text, "en", "a", 0),
    ]
    filler_rows = [
        (doc_id, generate_text(rng, 300), "en", "b") for doc_id in range(10, 30)
    ]
    return [
        *((doc_id, text, "en", "a", 0) for doc_id, text in enumerate(trigger_texts)),
        *edge_case_rows,
        *filler_rows,
        (30, generate_text(rng, 50_000)),
    ]


def test_each_stage_applies_despite_edge_case_rows_and_executor_loss(
    spark, tmp_path, records
):
    input_df = with_clashing_columns(
        documents(spark, records), "score", "kept", "secrets", "size", "token_ids"
    )
    corpus_dir = write_corpus(tmp_path, documents=records)
    results = [input_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_df = stage(spark, results[-1], corpus_dir)
        simulate_shuffle_output_loss(spark)
        results.append(materialize(stage_df))
    _, non_toxic_df, deduplicated_df, redacted_df, mixed_df, encoded_df = results

    assert all(result.dtypes == input_df.dtypes for result in results[:-1])
    assert_rows_equal(input_df.exceptAll(non_toxic_df), [(3,)], "doc_id")
    assert_rows_equal(
        non_toxic_df.exceptAll(deduplicated_df), [(0,), (1,), (2,)], "doc_id"
    )
    redacted_text = records[4][1].replace("0f" * 20, "[SECRET]")
    assert_rows_equal(
        redacted_df.exceptAll(deduplicated_df),
        [(4, redacted_text, len(redacted_text))],
        "doc_id",
        "text",
        "n_chars",
    )
    assert_rows_equal(
        mixed_df.filter("source = 'a'"), [(0,), (4,), (None,)] * 2, "doc_id"
    )
    assert_rows_equal(
        jobs.load_piece_codec(spark).decode(encoded_df),
        rows(mixed_df, "doc_id", "text"),
        "doc_id",
        "text",
    )


def test_redaction_requires_only_text_column(spark):
    text_only_df = documents(spark, [(1, f"token = {'0f' * 20}")]).select("text")
    assert_rows_equal(
        corpus_pipeline.redact_secrets(spark, text_only_df, "unused"),
        [("token = [SECRET]",)],
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert_rows_equal(corpus_pipeline.run(spark, write_corpus(tmp_path)), [])


def test_pipeline_output_passes_parity_and_round_trip_checks(spark, small_data_dir):
    encoded_df = corpus_pipeline.run(spark, small_data_dir)
    assert_rows_equal(
        encoded_df.selectExpr("parity AND round_trip AND n_tokens > 0").distinct(),
        [(True,)],
    )
