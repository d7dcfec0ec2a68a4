import hashlib
import json
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import expr
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from geoconflate.llm import alignment, jobs
from geoconflate.llm.alignment import LinkStatistics
from geoconflate.llm.vocabularies import BytePairVocabulary
from tests.llm.support import documents, generate_text, with_clashing_columns
from tests.support import assert_rows_equal, read_records
from tests.test_lost_workers import simulate_shuffle_output_loss

COLUMNS = "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "a ",
    " a  b   ",
    "tab\t and\r\n line\n \n",
    "<|endoftext|> <s> <0x41>",
    "😀 𝔘 漢字 \0",
    "it 's",
    "has ▁ marker",
    "x" * 3000,
    " " * 37 + "x",
    "a\xa0 \xa0b\u2003 \u3000 \x85 \n",
]


def brute_force_alignment(records: list[tuple]) -> tuple[list[tuple], Counter]:
    """The `COLUMNS` and groups of each record, and the counts of id pairs, found byte by byte."""
    folder = Path(os.environ["TOKENIZER_DIR"])
    a = Tokenizer.from_file(str(folder / jobs.BYTE_PAIR_FILE))
    b = SentencePieceProcessor(str(folder / jobs.PIECE_MODEL_FILE))
    a.encode_special_tokens = True

    def piece_bytes(token: int) -> bytes:
        piece = b.id_to_piece(token)
        return (
            bytes([int(piece[1:-1], 16)])
            if b.is_byte(token)
            else piece.replace("▁", " ").encode()
        )

    aligned = []
    for doc_id, text in records:
        a_ids, b_ids = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(
            text or ""
        )
        if b"".join(map(piece_bytes, b_ids)) != f" {text}".encode():
            a_ids, b_ids = [], []
        sizes = [len(a.id_to_token(token)) for token in a_ids], [
            len(piece_bytes(token)) for token in b_ids
        ]
        owners = (
            [place for place, size in enumerate(side) for _ in range(size)]
            for side in sizes
        )
        links = [(a_ids[left], b_ids[right]) for left, right in set(zip(*owners))]
        cuts = set(accumulate(sizes[0])) & set(accumulate(sizes[1]))
        halves = (
            "".join(
                f"{token}{' ' if end in cuts else ','}"
                for token, end in zip(ids, accumulate(side))
            ).split()
            for ids, side in zip((a_ids, b_ids), sizes)
        )
        aligned.append(
            (
                doc_id,
                len(a_ids),
                len(b_ids),
                len(cuts),
                links,
                ";".join(map("|".join, zip(*halves))),
            )
        )

    counts = Counter(pair for *_, links, _ in aligned for pair in set(links))
    highest = defaultdict(int)
    for (a_id, _), count in counts.items():
        highest[a_id] = max(highest[a_id], count)
    best = {pair for pair, count in counts.items() if count == highest[pair[0]]}
    rated = [
        (
            *head,
            len(links),
            sum(link in best for link in links),
            sum(map(counts.get, links)),
            groups,
        )
        for *head, links, groups in aligned
    ]
    return rated, counts


@pytest.fixture(scope="module")
def aligner():
    return jobs.load_token_aligner()


@pytest.mark.parametrize("frequent_pairs", [alignment.MAX_FREQUENT_PAIRS, 20, 0])
def test_odd_and_long_texts_align_as_they_do_byte_by_byte(
    spark, aligner, frequent_pairs
):
    rng = random.Random(5)
    scrambled = [
        "".join(rng.choices("ab's  \n\t-é1\xa0 \x1cяぁ", k=25)) for _ in range(300)
    ]
    records = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(rng, 6000), *scrambled]),
        (3, "a"),
        (None, "no id"),
    ]
    table = with_clashing_columns(
        documents(spark, records), "N_A", "groups", "pairs", "row", "row_id", "n_best"
    )
    with mock.patch.multiple(alignment, _ALIGNED_WORDS=400, _PAIRS_PER_SLICE=1000):
        statistics = LinkStatistics(aligner.align(table))
        simulate_shuffle_output_loss(spark)
        rated = statistics.documents(frequent_pairs)
    expected, counts = brute_force_alignment(records)
    assert_rows_equal(
        rated,
        [(*row, "extra", "extra") for row in expected],
        *COLUMNS,
        "groups",
        "row_id",
        "odd. name",
    )
    assert_rows_equal(
        statistics.pair_counts().drop("is_best"),
        [(*pair, count) for pair, count in counts.items()],
    )


def test_a_text_that_is_not_utf8_has_no_tokens(spark, aligner):
    # The broken text is made up for the test.
    broken = spark.range(1).select(expr("string(x'61ff') AS text"))
    assert_rows_equal(
        LinkStatistics(aligner.align(broken)).documents(), [(0, 0, 0, 0, "", 0, 0)]
    )


def test_no_documents_give_no_rows(spark, aligner):
    assert_rows_equal(
        LinkStatistics(aligner.align(documents(spark, []))).documents(), []
    )


def test_a_tokenizer_that_changes_the_text_is_refused():
    definition = {
        "normalizer": {"type": "Lowercase"},
        "pre_tokenizer": {"type": "ByteLevel"},
        "added_tokens": [],
    }
    with pytest.raises(ValueError, match="byte-level"):
        BytePairVocabulary(json.dumps(definition))


def test_the_corpus_aligns_as_it_does_byte_by_byte(spark, small_data_dir):
    expected, _ = brute_force_alignment(
        [
            (row["doc_id"], row["text"])
            for row in read_records(small_data_dir, "documents")
        ]
    )
    digested = [
        (*counts, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *counts, groups in expected
    ]
    assert_rows_equal(
        jobs.align_tokenizers(spark, small_data_dir),
        digested,
        *COLUMNS,
        "groups_sha256",
    )
