import math
import random
import zlib
from collections import Counter
from statistics import mean

import pytest

from geoconflate.llm import jobs
from geoconflate.llm.language import CentroidTrainer
from tests.llm.support import (
    documents,
    generate_text,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_rows_equal, read_records, rows

# Synthetic languages. The second uses two scripts, so it needs more than one centroid.
NORTH = "skar vin tho rek ul"
SOUTH = "ma li so ne pa"
SOUTH_CYRILLIC = "ма ли со не па"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(11)
    variants = [("north", NORTH), ("south", SOUTH), ("south", SOUTH_CYRILLIC)] * 30
    examples = [
        (0, generate_text(rng, 60, syllables), lang) for lang, syllables in variants
    ]
    return CentroidTrainer().fit(
        documents(
            spark, [*examples, (1, None, "void"), (2, "123", "digits"), (3, "x", None)]
        )
    )


def test_fits_centroid_per_script_and_rejects_unknown_languages(spark, model):
    rng = random.Random(12)
    texts = [
        generate_text(rng, 40, syllables).upper()
        for syllables in (NORTH, SOUTH, SOUTH_CYRILLIC, "δα φυ ξο")
    ]
    predictions_df = model.identify(documents(spark, enumerate(texts)))
    assert_rows_equal(
        predictions_df,
        enumerate(["north", "south", "south", "und"]),
        "doc_id",
        "lang_accepted",
    )
    assert [score > 0.8 for _, score in rows(predictions_df, "doc_id", "score")] == [
        True,
        True,
        True,
        False,
    ]
    assert (
        {lang for (lang,) in rows(predictions_df, "lang_pred")}
        == set(model.languages)
        == {"north", "south"}
    )


def test_handles_edge_case_rows_and_does_not_truncate_long_text(spark, model):
    rng = random.Random(13)
    non_alpha_records = [(None, None), (1, ""), (1, ""), (2, "12 ?! 😀")]
    long_record = (
        3,
        f"{generate_text(rng, 3000, NORTH)} {generate_text(rng, 200_000, SOUTH)}",
    )
    predictions_df = model.identify(
        with_clashing_columns(
            documents(spark, [*non_alpha_records, long_record]), "Score", "lang_pred"
        )
    )
    assert_rows_equal(
        predictions_df,
        [*((doc_id, "und") for doc_id, _ in non_alpha_records), (3, "south")],
        "doc_id",
        "lang_pred",
    )
    assert_rows_equal(
        predictions_df.filter("lang_pred = 'und'").select("score").distinct(), [(0.0,)]
    )
    assert_rows_equal(model.identify(documents(spark, [])), [])


def test_scores_match_tf_idf_cosine_and_ties_break_alphabetically(spark):
    examples = {"b": "skar vin", "a": "skar vin", "c": "mali sone mali"}

    def count_ngrams(text):
        return Counter(
            f" {text} "[i : i + n]
            for n in range(1, 5)
            for i in range(len(text) + 3 - n)
        )

    def vectorize(text):
        doc_freq = {
            ngram: sum(ngram in count_ngrams(example) for example in examples.values())
            for ngram in count_ngrams(text)
        }
        weights = {
            ngram: count**0.5 * (1 + math.log(4 / (1 + doc_freq[ngram])))
            for ngram, count in count_ngrams(text).items()
        }
        return {
            ngram: weight / math.hypot(*weights.values())
            for ngram, weight in weights.items()
        }

    def cosine(text, lang):
        return sum(
            weight * vectorize(examples[lang]).get(ngram, 0)
            for ngram, weight in vectorize(text).items()
        )

    model = CentroidTrainer().fit(
        documents(spark, [(0, text, lang) for lang, text in examples.items()])
    )
    predictions = rows(
        model.identify(documents(spark, enumerate(["soli", "vin kar"]))),
        "text",
        "lang_pred",
        "score",
    )
    assert [lang for _, lang, _ in predictions] == ["c", "a"]
    assert all(
        score == pytest.approx(cosine(text, lang), abs=1e-5)
        for text, lang, score in predictions
    )


def test_empty_training_set_predicts_undetermined(spark):
    model = CentroidTrainer().fit(documents(spark, []))
    assert_rows_equal(
        model.identify(documents(spark, [(1, "text")])),
        [("und", 0.0)],
        "lang_pred",
        "score",
    )


def test_rejects_too_many_labels(spark):
    with pytest.raises(ValueError, match="max_languages"):
        CentroidTrainer(max_languages=2).fit(
            documents(spark, [(0, "text", lang) for lang in "abc"])
        )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    records = [
        (n, f"text {'x' * n}", "learned" if zlib.crc32(b"%d" % n) % 5 else "leaked")
        for n in range(30)
    ]
    predictions_df = jobs.identify_languages(
        spark, write_corpus(tmp_path, documents=records)
    )
    assert_rows_equal(
        predictions_df,
        [(n, lang == "leaked", "learned") for n, _, lang in records],
        "doc_id",
        "held_out",
        "lang_pred",
    )


def test_held_out_accuracy_on_corpus(spark, data_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_records(data_dir, "documents")}
    predictions = rows(
        jobs.identify_languages(spark, data_dir),
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
    )
    assert len(predictions) == len(labels) and all(
        0 <= score <= 1 for *_, score in predictions
    )
    assert (
        mean(
            lang == labels[doc_id]
            for doc_id, held_out, lang, _ in predictions
            if held_out
        )
        > 0.98
    )
