import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, count_if

from geoconflate.llm import jobs
from geoconflate.llm.quality import extract_domain, fit_prior, assess_document_quality
from tests.llm.support import (
    PYTHON_OPERATORS,
    documents,
    generate_text,
    with_clashing_columns,
    words,
)
from tests.support import assert_rows_equal, make_df, plans_run, read_records, rows

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def exact_statistics(doc_id: int | None, text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_edge_case_statistics_match_brute_force(spark):
    rng = random.Random(5)
    nine_words = "a b c d e f g h i "
    filler = " ".join(map(str, range(42)))
    texts = [
        None,
        "",
        "\n \n\n",
        "😀 é\xa0x",
        "x\nx\r\nx\n\n\n x",
        "w " * 8,
        "w " * 9,
        "#*$%&|<>!",
        nine_words * 2 + filler,
    ]
    texts += ["".join(rng.choices("aab \n", k=200)) for _ in range(20)] + [
        generate_text(rng, 90, "a") for _ in range(20)
    ]
    texts += [generate_text(rng, 100_000) + f" {nine_words}" * 2, "again " * 100_000]
    records = [*enumerate(texts), (None, "no id"), (0, None)]
    input_df = with_clashing_columns(
        documents(spark, records), "n_words", "host", "KEPT", "host_documents"
    )
    assert_rows_equal(
        assess_document_quality(input_df),
        [exact_statistics(*record) for record in records],
        *BASE_COLUMNS,
    )


def test_blocking_a_host_requires_sufficient_sample_size(spark):
    rng = random.Random(6)
    counts_by_host = {
        "spam": (40, 10),
        "unlucky": (2, 1),
        None: (40, 2),
        **{f"fine{n}": (n % 3, 30) for n in range(12)},
    }
    records = [
        (0, text, None, host)
        for host, (n_bad, n_good) in counts_by_host.items()
        for text in ["short"] * n_bad + [generate_text(rng, 40) for _ in range(n_good)]
    ]
    kept_counts_df = (
        assess_document_quality(documents(spark, records))
        .groupBy("host")
        .agg(count_if("kept"))
    )
    assert_rows_equal(
        kept_counts_df,
        [
            (host, 0 if host == "spam" else n_good)
            for host, (_, n_good) in counts_by_host.items()
        ],
    )


def test_fit_prior_recovers_beta_parameters(spark):
    rng = random.Random(7)
    host_sizes = [rng.choice([1, 5, 200]) for _ in range(6000)]
    host_stats = [
        (size, rng.binomialvariate(size, rng.betavariate(2, 8))) for size in host_sizes
    ]
    prior = fit_prior(
        make_df(spark, "host_documents long, host_failures long", host_stats), (1, 1000)
    )
    assert (prior.alpha, prior.beta) == pytest.approx((2, 8), rel=0.2)


def test_extracts_host_from_url(spark):
    pages_df = make_df(
        spark,
        "url string, text string",
        [("https://WWW.Example.org/a?b", ""), ("no url", ""), (None, "")],
    )
    assert_rows_equal(
        assess_document_quality(pages_df, extract_domain(col("url"))),
        [("example.org",), (None,), (None,)],
        "host",
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(assess_document_quality(documents(spark, [])), [])


def test_keeps_clean_corpus_documents_without_python_udfs(spark, data_dir):
    with plans_run(spark) as plans:
        result = jobs.host_quality(spark, data_dir).toArrow()
    assert not any(map(PYTHON_OPERATORS.search, plans))
    corpus = read_records(data_dir, "documents")
    assert_rows_equal(
        result,
        [exact_statistics(row["doc_id"], row["text"]) for row in corpus],
        *BASE_COLUMNS,
    )
    clean_ids = {
        label["doc_id"]
        for label in read_records(data_dir, "labels")
        if label["quality"]
    }
    for doc_id, base_failed, kept in rows(result, "doc_id", "base_failed", "kept"):
        assert not kept if base_failed else kept or doc_id not in clean_ids
