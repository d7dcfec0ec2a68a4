"""SentencePiece encoding and decoding with the `tokenizers` library, validated against SentencePiece itself."""

import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken

from geoconflate.llm.batches import iter_slices, to_space_prefixed_bytes
from geoconflate.llm.frames import struct_excluding
from geoconflate.llm.piece_model import CONTROL, SPACE_MARKER, PieceModel

_ENCODED_SCHEMA = (
    "token_ids array<int>, n_tokens bigint, parity boolean, round_trip boolean"
)
_ID_LIST_TYPE = pa.list_(pa.int32())
_SLICE_BYTES = 2 * 1024**2
_WORDS_PER_RUN, _RUNS_PER_CALL = 256, 32
_IDS_PER_CALL = 50_000
_WORDS_PER_CHUNK = 16_384

# Unicode noncharacter that terminates each word in a run. A word containing it fails the parity check and
# falls back to the SentencePiece ids.
_WORD_END = chr(0xFFFF)


class PieceCodec:
    """Encodes and decodes text with a serialized SentencePiece model, using `threads` threads per task."""

    def __init__(self, serialized_model: bytes, threads: int = 2):
        pieces = PieceModel.parse(serialized_model).pieces
        self._size = len(pieces)
        self._control = [i for i, piece in enumerate(pieces) if piece.type == CONTROL]
        self._serialised = serialized_model
        self._threads = threads

    @classmethod
    def load(cls, spark: SparkSession, path: str, threads: int = 2) -> "PieceCodec":
        """Load the model from any file system Spark can read. The model bytes are shipped to the executors."""
        return cls(
            bytes(spark.read.format("binaryFile").load(path).first().content), threads
        )

    def encode(self, documents: DataFrame) -> DataFrame:
        """Tokenize the full `text` of each row and replace it with token_ids, n_tokens, parity and round_trip.

        Existing columns with those names are overwritten. `parity` is true if SentencePiece produced the same
        ids for the entire text; on a mismatch, the SentencePiece ids are returned. `round_trip` is true if the
        ids decode to exactly the input, which fails if the model normalizes the text or the text contains the
        space marker. An empty text has no ids; a null text has null ids and 0 tokens. Rows are processed
        independently, so duplicate rows and empty tables pass through. Unless pieces span words, a very long
        text is processed in chunks and needs about ten times its size in memory.
        """
        encoded_schema = StructType.fromDDL(_ENCODED_SCHEMA)
        passthrough = struct_excluding(documents, "text", *encoded_schema.names)
        packed_df = documents.select(
            passthrough.alias("row"), make_valid_utf8("text").alias("text")
        )
        schema = StructType([packed_df.schema["row"], *encoded_schema])

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            backend = _TokenizerBackend(self._serialised, self._threads)
            for batch in batches:
                for chunk in iter_slices(
                    batch, pc.binary_length(batch["text"]), _SLICE_BYTES
                ):
                    yield pa.record_batch(
                        [chunk["row"], *backend.encode(chunk["text"])], schema.names
                    )

        return packed_df.mapInArrow(encode_batches, schema).select(
            "row.*", *encoded_schema.names
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode `token_ids` into `text`. A null array gives null text; control, null and unknown ids are skipped."""

        @arrow_udf("string")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(
                _TokenizerBackend(self._serialised, self._threads).decode, batches
            )

        valid_ids = F.filter(
            "token_ids",
            lambda token: token.between(0, self._size - 1) & ~token.isin(self._control),
        )
        return encoded_df.withColumn("text", decode_ids(valid_ids))


class _TokenizerBackend:
    """Per-task wrapper around the converted tokenizer and the reference SentencePiece processor."""

    def __init__(self, serialized_model: bytes, threads: int):
        os.environ.update(
            TOKENIZERS_PARALLELISM=str(threads > 1).lower(),
            RAYON_NUM_THREADS=str(threads),
        )
        self._model = PieceModel.parse(serialized_model)
        self._tokenizer = self._model.tokenizer()
        self._tokenizer.add_tokens([AddedToken(_WORD_END, normalized=False)])
        self._word_by_word = self._model.encodes_word_by_word
        self._original = SentencePieceProcessor(
            model_proto=serialized_model, num_threads=1
        )

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """Return the `_ENCODED_SCHEMA` columns.

        If no piece spans words, each distinct word is encoded and validated only once.
        """
        words, word_offsets = _split_words(texts, self._word_by_word)
        dict_array = words.dictionary_encode()
        word_ids, is_mismatch = self._checked_ids(
            pc.utf8_slice_codeunits(dict_array.dictionary, 1)
        )
        ids = word_ids.take(dict_array.indices)
        id_offsets = ids.offsets.to_numpy()[word_offsets]
        token_ids = pa.ListArray.from_arrays(
            id_offsets, ids.values, mask=texts.is_null()
        )
        mismatches = np.diff(
            np.searchsorted(
                np.flatnonzero(is_mismatch[dict_array.indices.to_numpy()]), word_offsets
            )
        )
        round_trip = self._round_trips(words, ids, word_offsets)
        return [
            token_ids,
            pa.array(np.diff(id_offsets), pa.int64()),
            pa.array(mismatches == 0),
            pa.array(round_trip),
        ]

    def _round_trips(
        self, words: pa.Array, ids: pa.ListArray, word_offsets: np.ndarray
    ) -> np.ndarray:
        """Check whether each text's ids decode back to it. Long texts are compared in word-aligned chunks."""
        chunk_offsets = np.union1d(
            word_offsets, np.arange(0, len(words), _WORDS_PER_CHUNK)
        )
        chunks = pc.utf8_slice_codeunits(
            pc.binary_join(pa.ListArray.from_arrays(chunk_offsets, words), ""), 1
        )
        decoded = self.decode(
            pa.ListArray.from_arrays(ids.offsets.to_numpy()[chunk_offsets], ids.values)
        )
        is_equal = pc.equal(decoded, chunks).to_numpy(zero_copy_only=False)
        return np.logical_and.reduceat(
            is_equal, np.searchsorted(chunk_offsets, word_offsets[:-1])
        )

    def _checked_ids(self, words: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return each word's ids and a mask of the words on which the two libraries disagree."""
        ids = []
        is_mismatch = np.zeros(len(words), bool)
        batch_size = _WORDS_PER_RUN * _RUNS_PER_CALL
        for start in range(0, len(words), batch_size):
            batch = (
                words[start : start + batch_size]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            actual, expected = self._ids(batch), pa.array(
                self._original.encode(batch), _ID_LIST_TYPE
            )
            if not actual.equals(expected):
                is_mismatch[start : start + batch_size] = [
                    left != right for left, right in zip(actual, expected)
                ]
                actual = expected
            ids.append(actual)
        return pa.concat_arrays(ids), is_mismatch

    def _ids(self, words: list[str]) -> pa.ListArray:
        """Tokenize words in concatenated runs across threads, which is much cheaper than encoding each separately."""
        terminated = [word.replace(_WORD_END, "") + _WORD_END for word in words]
        runs = [
            "".join(terminated[i : i + _WORDS_PER_RUN])
            for i in range(0, len(words), _WORDS_PER_RUN)
        ]
        ids = np.concatenate(
            [
                run.ids
                for run in self._tokenizer.encode_batch_fast(
                    runs, add_special_tokens=False
                )
            ]
        )
        ends = np.flatnonzero(ids == self._tokenizer.token_to_id(_WORD_END))
        return pa.ListArray.from_arrays(
            np.r_[0, ends - np.arange(len(ends))], np.delete(ids, ends).astype(np.int32)
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        texts = []
        for chunk in iter_slices(
            token_ids, pc.list_value_length(token_ids), _IDS_PER_CALL
        ):
            ids = chunk.values.to_numpy()
            id_lists = [
                ids[start:end].tolist()
                for start, end in pairwise(chunk.offsets.to_numpy())
            ]
            texts += map(
                self._model.surface,
                self._tokenizer.decode_batch(id_lists, skip_special_tokens=False),
            )
        return pa.array(
            texts, pa.string(), mask=token_ids.is_null().to_numpy(zero_copy_only=False)
        )


def _split_words(texts: pa.Array, split_on_spaces: bool) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of space-prefixed words and the offsets of each text within it.

    Texts are split only on single spaces not preceded by the space marker, and only if `split_on_spaces` is set.
    """
    data, starts = to_space_prefixed_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if split_on_spaces:
        is_space = data == ord(" ")
        is_boundary[1:-2] = (
            is_space[1:-1]
            & ~is_space[:-2]
            & ~is_space[2:]
            & (data[:-2] != SPACE_MARKER.encode()[-1])
        )
    is_boundary[starts] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(offsets, starts)
