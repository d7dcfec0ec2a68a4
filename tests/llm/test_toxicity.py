"""The insults and obfuscated spellings in this module are synthetic test data."""

import random
import time
import zlib
from statistics import mean

from pyspark.sql.functions import col

from geoconflate.llm import jobs
from geoconflate.llm.corpus import SCHEMAS
from geoconflate.llm.lexicon import TextNormaliser, Lexicon
from geoconflate.llm.toxicity import LexiconTrainer, ToxicityModel
from tests.llm.support import (
    documents,
    generate_text,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_rows_equal, make_df, read_records, rows


def test_lexicon_handles_obfuscation_word_boundaries_stems_and_exceptions(spark):
    lexicon = Lexicon(
        {"slob": 1, "twit*": 10, "twits": 20, "bad egg": 100, "": 5},
        ("twitter*", "a slob of butter"),
    )
    expected_weights = {
        "SLOB!!! slob, (slob)": 3,
        "5l0b s1o8 $lob s|ob": 4,
        "ѕlоb ｓｌｏｂ 𝐬𝐥𝐨𝐛 sl\N{ZERO WIDTH SPACE}ob": 4,
        "slobber aslob slob$$$ @slob": 2,
        "tw!t twitty twits": 40,
        "twittering about a slob of butter, you slob": 1,
        "bad \n egg, bad eggs": 100,
    }
    input_df = make_df(spark, "text string", [(text,) for text in expected_weights])
    assert_rows_equal(
        input_df.select("text", lexicon.match(col("text"))["weight"]),
        [(t, float(w)) for t, w in expected_weights.items()],
    )
    assert_rows_equal(
        input_df.select(Lexicon({}).match(col("text"))["n_hits"]).distinct(), [(0,)]
    )


def test_detects_terms_with_accents_ligatures_or_leading_symbol(spark):
    obfuscated_terms = [
        "ídíot",
        "stüpid",
        "@sshole",
        "@$$hole",
        "\N{LATIN SMALL LIGATURE ST}upid",
        "@idiot",
    ]
    assert_rows_equal(
        ToxicityModel().score(documents(spark, enumerate(obfuscated_terms))),
        [(1,)] * len(obfuscated_terms),
        "n_hits",
    )


def test_automaton_matches_brute_force_scan(spark):
    rng = random.Random(21)
    lexicon = Lexicon(
        {"ab": 1, "ab*": 2, "b ab": 4, "bb*": 8, "a a a": 16}, ("ab b", "bba*")
    )
    texts = [
        " ".join("".join(rng.choices("ab", k=rng.randint(1, 3))) for _ in range(12))
        for _ in range(300)
    ]

    def find_spans(phrase, text):
        pattern = f" {phrase[:-1]}" if phrase.endswith("*") else f" {phrase} "
        return [
            (start, start + len(pattern))
            for start in range(len(text))
            if f" {text} ".startswith(pattern, start)
        ]

    def brute_force_match(text):
        exception_spans = [
            span for phrase in lexicon.exceptions for span in find_spans(phrase, text)
        ]
        max_weight_by_start = {}
        for phrase, weight in lexicon.weights.items():
            for start, end in find_spans(phrase, text):
                if not any(
                    span_start <= start and end <= span_end
                    for span_start, span_end in exception_spans
                ):
                    max_weight_by_start[start] = max(
                        weight, max_weight_by_start.get(start, 0)
                    )
        return 12, len(max_weight_by_start), float(sum(max_weight_by_start.values()))

    matched_df = documents(spark, enumerate(texts)).select(
        "doc_id", lexicon.match(col("text"))
    )
    assert_rows_equal(matched_df, enumerate(map(brute_force_match, texts)))


def test_normaliser_strips_long_combining_mark_runs_within_time_limit():
    combining_marks = (
        "\N{COMBINING ACUTE ACCENT}\N{COMBINING GRAVE ACCENT BELOW}" * 200_000
    )
    start_time = time.process_time()
    assert TextNormaliser()(f"t{combining_marks}wit") == " twit "
    assert time.process_time() - start_time < 10
    assert (
        TextNormaliser()("cafe\N{COMBINING ACUTE ACCENT} " * 5000)
        == " " + "cafe " * 5000
    )


def test_score_reflects_term_density_over_full_text(spark):
    filler = "word " * 100_000
    records = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, "you stupid idiot"),
        (3, f"idiot {filler}"),
        (4, filler + "idiot " * 3000),
    ]
    input_df = with_clashing_columns(
        documents(spark, records), "SCORE", "predicted", "row"
    )
    expected = [(None, 0), (1, 0), (1, 0), (2, 1), (3, 0), (4, 1)]
    assert_rows_equal(
        ToxicityModel().score(input_df).filter("score BETWEEN 0 AND 1"),
        expected,
        "doc_id",
        "predicted",
    )
    non_toxic_df = ToxicityModel().drop_toxic(input_df)
    assert non_toxic_df.columns == input_df.columns
    assert_rows_equal(
        non_toxic_df,
        [(doc_id, "extra") for doc_id, is_toxic in expected if not is_toxic],
        "doc_id",
        "predicted",
    )
    assert_rows_equal(ToxicityModel().score(documents(spark, [])), [])


def test_trainer_learns_terms_and_exceptions_without_bias_from_duplicates(spark):
    rng = random.Random(19)
    clean_texts = [
        generate_text(rng, 60) + " grubstake" * (n < 3) + " jerk" * (n % 2)
        for n in range(300)
    ]
    toxic_texts = [
        f"{generate_text(rng, 60)} grub{generate_text(rng, 1)} grub{generate_text(rng, 1)}"
        for _ in range(60)
    ]
    texts = clean_texts + toxic_texts + ["grubba grubde meadow meadow"] * 200
    labels = [(doc_id, None, int(doc_id >= 300)) for doc_id in range(len(texts))] + [
        (None, 1, 1),
        (0, 1, None),
    ]
    model = LexiconTrainer().fit(
        documents(spark, enumerate(texts)), make_df(spark, SCHEMAS["labels"], labels)
    )
    expected_by_suffix = {
        "grubzz GRU8YY": 1,
        "moron idiot": 1,
        "grubstake grubstake": 0,
        "jerk jerk": 0,
        "meadow meadow": 0,
    }
    unseen_df = documents(
        spark,
        enumerate(
            f"{generate_text(rng, 60)} {suffix}" for suffix in expected_by_suffix
        ),
    )
    assert_rows_equal(
        model.score(unseen_df),
        enumerate(expected_by_suffix.values()),
        "doc_id",
        "predicted",
    )


def test_trainer_learns_stem_only_when_variants_span_multiple_documents(spark):
    rng = random.Random(20)
    variants_per_doc = [[f"grub{a}{b}" for b in "cfhj"] for a in "wxy"] + [
        [f"snag{a}{b}" for a in "wxy" for b in "cfhj"]
    ]
    toxic_texts = [
        f"{generate_text(rng, 60)} {' '.join(words)}"
        for words in variants_per_doc + [["idiot", "moron"]] * 36
    ]
    texts = toxic_texts + [generate_text(rng, 60) for _ in range(200)]
    labels_df = make_df(
        spark,
        SCHEMAS["labels"],
        [
            (doc_id, None, int(doc_id < len(toxic_texts)))
            for doc_id in range(len(texts))
        ],
    )
    terms = (
        LexiconTrainer()
        .fit(documents(spark, enumerate(texts)), labels_df)
        .lexicon.weights
    )
    assert "grub*" in terms and "snag*" not in terms


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_mask = [zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in range(200)]
    texts = [
        (doc_id, f"text {doc_id}" + " grub" * is_toxic)
        for doc_id, is_toxic in enumerate(held_out_mask)
    ]
    labels = [
        (doc_id, 1, int(is_toxic)) for doc_id, is_toxic in enumerate(held_out_mask)
    ]
    scored_df = jobs.score_toxicity(
        spark, write_corpus(tmp_path, documents=texts, labels=labels)
    )
    assert_rows_equal(
        scored_df,
        [(doc_id, is_held_out, 0) for doc_id, is_held_out in enumerate(held_out_mask)],
        "doc_id",
        "held_out",
        "predicted",
    )


def test_held_out_recall_and_false_positive_rate_on_corpus(spark, data_dir):
    true_labels = {
        label["doc_id"]: label["toxic"] for label in read_records(data_dir, "labels")
    }
    predictions = rows(
        jobs.score_toxicity(spark, data_dir).filter("held_out"), "doc_id", "predicted"
    )
    assert (
        mean(
            predicted
            for doc_id, predicted in predictions
            if true_labels.get(doc_id) == 1
        )
        > 0.8
    )
    assert (
        mean(
            predicted
            for doc_id, predicted in predictions
            if true_labels.get(doc_id) == 0
        )
        < 0.02
    )
