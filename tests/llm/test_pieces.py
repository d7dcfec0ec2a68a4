import os
import random
import struct
from pathlib import Path

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from geoconflate.llm import jobs
from geoconflate.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    PieceModel,
)
from geoconflate.llm.pieces import PieceCodec
from tests.llm.support import documents, generate_text, with_clashing_columns
from tests.made_up_files import encode_message
from tests.support import assert_rows_equal, make_df, read_records

EDGE_CASE_TEXTS = [
    "",
    " ",
    "a",
    " a  b   ",
    "tab\tand\r\nline",
    "<s> </s> <unk>",
    "😀 𝔘 漢字 \0",
    " " * 37 + "x",
    "=" * 41,
]


@pytest.fixture(scope="module")
def model_path():
    return str(Path(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def codec(spark, model_path):
    return PieceCodec.load(spark, model_path)


@pytest.fixture(scope="module")
def original(model_path):
    return SentencePieceProcessor(model_file=model_path)


def build_unigram_model(byte_fallback: bool, normaliser_spec: bytes = b"") -> bytes:
    """Build a serialised SentencePiece unigram model from a synthetic vocabulary, without training."""
    rng = random.Random(8)
    pieces = [("<unk>", 0, UNKNOWN), ("<s>", 0, CONTROL), ("</s>", 0, CONTROL)]
    pieces += [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * byte_fallback)]
    pieces += [
        (text, -rng.uniform(2, 9), NORMAL)
        for text in "▁ a b c ab bc abc ca ▁a ▁ab ▁c cab".split()
    ]
    encoded_pieces = [
        encode_message((1, text.encode()), (3, piece_type))
        + b"\x15"
        + struct.pack("<f", score)
        for text, score, piece_type in pieces
    ]
    return encode_message(
        *((1, piece) for piece in encoded_pieces),
        (2, encode_message((3, UNIGRAM), (35, int(byte_fallback)))),
        (3, normaliser_spec),
    )


def test_edge_case_texts_match_sentencepiece_ids_and_round_trip(spark, codec, original):
    rng = random.Random(9)
    texts = [
        *EDGE_CASE_TEXTS,
        "a",
        generate_text(rng, 150_000),
        "x" * 50_000,
        *("".join(rng.choices("ab  \n-é", k=30)) for _ in range(200)),
    ]
    input_df = with_clashing_columns(
        documents(spark, [*enumerate(texts), (None, None)]),
        "token_ids",
        "N_TOKENS",
        "words",
    )
    encoded_df = codec.encode(input_df)
    expected = [
        (doc_id, ids, len(ids), True, True)
        for doc_id, ids in enumerate(original.encode(texts))
    ]
    assert_rows_equal(
        encoded_df,
        [*expected, (None, None, 0, True, True)],
        "doc_id",
        "token_ids",
        "n_tokens",
        "parity",
        "round_trip",
    )
    assert_rows_equal(
        codec.decode(encoded_df), [*enumerate(texts), (None, None)], "doc_id", "text"
    )


def test_text_containing_whitespace_marker_fails_round_trip_check(
    spark, codec, original
):
    encoded_df = codec.encode(make_df(spark, "text string", [("a▁ b",)]))
    assert_rows_equal(
        encoded_df,
        [(original.encode("a▁ b"), True, False)],
        "token_ids",
        "parity",
        "round_trip",
    )


def test_decode_skips_control_null_and_out_of_range_ids(spark, codec, original):
    ids = [1, *original.encode("hi there"), None, -1, 10**6, 2]
    assert_rows_equal(
        codec.decode(make_df(spark, "token_ids array<int>", [(ids,), ([],)])),
        [("hi there",), ("",)],
        "text",
    )


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("rule", ["identity", "nmt_nfkc"])
def test_converted_unigram_tokenizer_matches_sentencepiece(byte_fallback, rule):
    options = dict.fromkeys(
        ("add_dummy_prefix", "escape_whitespaces", "remove_extra_whitespaces"), True
    )
    model_proto = build_unigram_model(
        byte_fallback,
        SentencePieceNormalizer(rule_name=rule, **options).serialized_normalizer_spec(),
    )
    model = PieceModel.parse(model_proto)
    processor = SentencePieceProcessor(model_proto=model_proto)
    tokenizer = model.tokenizer()
    rng = random.Random(10)
    for text in [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices("aabbcc  Ａé", k=25)) for _ in range(300)),
    ]:
        ids = tokenizer.encode(text).ids
        assert ids == processor.encode(text) and model.surface(
            tokenizer.decode(ids)
        ) == processor.decode(ids)


def test_parity_mismatch_is_flagged_and_uses_sentencepiece_ids(spark):
    model_proto = build_unigram_model(byte_fallback=True)
    texts = ["abc cab", "abc <0x41>", f"a{chr(0xFFFF)}b c"]
    processor = SentencePieceProcessor(model_proto=model_proto)
    encoded_df = PieceCodec(model_proto).encode(documents(spark, enumerate(texts)))
    assert_rows_equal(
        encoded_df,
        zip(processor.encode(texts), (True, False, False)),
        "token_ids",
        "parity",
    )


def test_rejects_unsupported_model_type():
    with pytest.raises(ValueError, match="unigram and BPE"):
        PieceCodec(encode_message((2, encode_message((3, 4)))))


def test_empty_input_returns_no_rows(spark, codec):
    assert_rows_equal(codec.decode(codec.encode(documents(spark, []))), [])


def test_corpus_token_ids_match_sentencepiece(spark, data_dir, original):
    expected = [
        (row["doc_id"], original.encode(row["text"]), True, True)
        for row in read_records(data_dir, "documents")
    ]
    assert_rows_equal(
        jobs.encode_pieces(spark, data_dir),
        expected,
        "doc_id",
        "token_ids",
        "parity",
        "round_trip",
    )
