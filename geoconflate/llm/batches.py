"""Helpers for processing Arrow batches of text inside Spark tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_SPACE, _UNSEEN, _DROPPED = 32, 0, 1
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "4m"


def use_small_batches(spark: SparkSession) -> None:
    """Configure the session to send small Arrow batches to Python, unless a batch size is already set.

    The executor and its Python worker copy each batch several times off-heap, and both retain that memory.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)


def iter_slices(values: pa.Array, sizes: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of `values` whose `sizes` sum to about `limit`, to bound memory use per slice."""
    starts = np.cumsum(np.r_[0, sizes.fill_null(0).to_numpy()])[:-1]
    boundaries = [*np.flatnonzero(np.diff(starts // limit, prepend=-1)), len(values)]
    yield from (values[start:end] for start, end in pairwise(boundaries))
    # Python workers are reused across tasks, and the Arrow and system allocators would otherwise retain freed memory.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_text_slices(texts: pa.Array, limit_bytes: int) -> Iterator[pa.Array]:
    """Yield slices of about `limit_bytes` each, without splitting any text."""
    return iter_slices(texts, pc.binary_length(texts), limit_bytes)


def to_space_prefixed_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Prefix each text with a space and return the concatenated bytes and start offsets, including the end offset."""
    _, offsets, content = pc.binary_join_element_wise(
        "", texts.cast(pa.string()).fill_null(""), " "
    ).buffers()
    starts = np.frombuffer(offsets, np.int32, len(texts) + 1)
    return np.frombuffer(content, np.uint8, starts[-1]), starts


def iter_texts(texts: pa.Array) -> Iterator[str]:
    """Yield each text as a string, treating null as empty and replacing invalid UTF-8."""
    return (
        (text.as_py() or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary())
    )


class CharacterMap:
    """Translates text with a function that maps a character to one character or none, cached per code point."""

    def __init__(self, map_char: Callable[[str], str]):
        self._rule = map_char
        self._table = np.zeros(0x110000, np.uint32)

    def code_points(self, text: str) -> np.ndarray:
        """Return the translated code points, with exactly one space before, between and after words."""
        input_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
        mapped = self._table.take(input_points)
        if mapped.min() <= _DROPPED:
            for code_point in np.unique(input_points[mapped == _UNSEEN]):
                self._table[code_point] = ord(
                    self._rule(chr(code_point)) or chr(_DROPPED)
                )
            mapped = self._table.take(input_points)
            mapped = mapped[mapped != _DROPPED]
        in_word = mapped != _SPACE
        return mapped[in_word | np.concatenate(([True], in_word[:-1]))]

    def text(self, text: str) -> str:
        """Return the result of `code_points` as a string."""
        return self.code_points(text).tobytes().decode("utf-32-le")
