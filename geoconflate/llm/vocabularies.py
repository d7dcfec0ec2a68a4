"""Tokenizer adapters for alignment, exposing the bytes of each token id and the token ids of each word."""

import json
from itertools import chain
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from geoconflate.llm.batches import to_space_prefixed_bytes, iter_text_slices
from geoconflate.llm.piece_model import BYTE, SPACE_MARKER, PieceModel

_BYTES_PER_CALL = 64 * 1024


class Vocabulary(Protocol):
    """A tokenizer whose tokens never cross the word boundaries produced by `split_space_prefixed_words`."""

    token_bytes: pa.BinaryArray

    def encode(self, words: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each word. No special tokens are added, and their strings are encoded as plain text."""


def split_space_prefixed_words(texts: pa.Array) -> pa.ListArray:
    """Prefix each text with a space and split it before every space that follows a visible character.

    A trailing space stays attached to the last word. Null or empty text yields the single word " ".
    """
    utf8, text_offsets = to_space_prefixed_bytes(texts)
    space_positions = np.flatnonzero(utf8 == ord(" "))
    prev1, prev2, prev3 = (
        utf8[np.maximum(space_positions - lag, 0)] for lag in (1, 2, 3)
    )
    # In UTF-8, all non-ASCII whitespace and the SentencePiece word marker start with byte C2, E1, E2 or E3.
    follows_visible = (
        (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    is_boundary = np.zeros(len(utf8) + 1, bool)
    is_boundary[space_positions[follows_visible]] = True
    is_boundary[text_offsets[1:] - 1] = False
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(utf8)
    )
    return pa.ListArray.from_arrays(np.searchsorted(word_offsets, text_offsets), words)


class BytePairVocabulary:
    """A byte-level BPE tokenizer, loaded from a JSON string in the `tokenizers` library format."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_plain = not config["normalizer"] and all(
            token["special"] for token in config["added_tokens"]
        )
        if (
            not is_plain
            or pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True)
        ):
            raise ValueError(
                "Only byte-level tokenizers that split at words and change no text are supported."
            )
        # Byte-level BPE maps printable Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
        printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        codepoint_to_byte = dict(
            enumerate(sorted(set(range(0x100)) - set(printable_bytes)), 0x100)
        )
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        decoded_tokens = (
            id_to_token.get(token_id, "").translate(codepoint_to_byte)
            for token_id in range(max(id_to_token) + 1)
        )
        self.token_bytes = pa.array(
            [token.encode("latin-1", "replace") for token in decoded_tokens],
            pa.binary(),
        )
        self._definition = tokenizer_json

    def encode(self, words: pa.StringArray) -> pa.ListArray:
        """Encode words in batches. Every byte belongs to a token, so byte lengths locate each word's last token."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_batch(batch: pa.StringArray) -> np.ndarray:
            texts = [batch.to_numpy(zero_copy_only=False).tolist()]
            (encoding,) = tokenizer.encode_batch_fast(
                texts, is_pretokenized=True, add_special_tokens=False
            )
            return np.array(encoding.ids, np.int32)

        token_ids = np.concatenate(
            list(map(encode_batch, iter_text_slices(words, _BYTES_PER_CALL)))
        )
        token_ends = np.cumsum(pc.binary_length(self.token_bytes).to_numpy()[token_ids])
        last_token_indices = np.searchsorted(
            token_ends, np.cumsum(pc.binary_length(words).to_numpy())
        )
        return pa.ListArray.from_arrays(np.r_[0, last_token_indices + 1], token_ids)


class SentencePieceVocabulary:
    """A SentencePiece tokenizer, loaded from the bytes of its model file."""

    def __init__(self, serialised_model: bytes):
        model = PieceModel.parse(serialised_model)
        if not model.encodes_word_by_word:
            raise ValueError(
                "Only models that put a space in front, and whose pieces span no words, are supported."
            )
        piece_bytes = (
            (
                bytes.fromhex(piece.text[3:5])
                if piece.type == BYTE
                else piece.text.replace(SPACE_MARKER, " ").encode()
            )
            for piece in model.pieces
        )
        self.token_bytes = pa.array(piece_bytes, pa.binary())
        self._serialised = serialised_model

    def encode(self, words: pa.StringArray) -> pa.ListArray:
        """Encode words in batches, dropping each word's leading space because the model adds its own."""
        processor = SentencePieceProcessor(model_proto=self._serialised, num_threads=1)

        def encode_batch(batch: pa.StringArray) -> pa.ListArray:
            id_lists = processor.encode(
                pc.utf8_slice_codeunits(batch, 1)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            offsets = np.cumsum([0, *map(len, id_lists)])
            return pa.ListArray.from_arrays(
                offsets,
                np.fromiter(chain.from_iterable(id_lists), np.int32, offsets[-1]),
            )

        return pa.concat_arrays(
            list(map(encode_batch, iter_text_slices(words, _BYTES_PER_CALL)))
        )
