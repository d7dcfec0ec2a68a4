"""Seed selection: sample word n-grams so that any two texts with a window in common share a seed.

The seeds are the n-grams with the minimum hash in each window of words (winnowing; Schleimer, Wilkerson and Aiken,
2003). Seeds only identify candidate matches, so a hash collision adds work but never changes the result.
"""

from functools import reduce

import numpy as np
import pyarrow as pa

from geoconflate.llm.batches import to_space_prefixed_bytes

SEED_SCHEMA = "seed bigint, doc_id bigint, edition bigint, at int, leader struct<doc_id bigint, edition bigint, at int>"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_bounds(utf8: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of words delimited by ASCII whitespace."""
    in_word = (utf8 != 0x20) & ((utf8 < 0x09) | (utf8 > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]


def find_seeds(texts: pa.RecordBatch, window: int, seed_words: int) -> pa.RecordBatch:
    """Return one `SEED_SCHEMA` row per seed in `texts` (doc_id, edition, text).

    `at` is the position of the seed's first word. `leader` is the first occurrence of the same seed in this
    batch, or null if this row is the first occurrence.
    """
    texts = texts.sort_by([("doc_id", "ascending"), ("edition", "ascending")])
    utf8, text_starts = to_space_prefixed_bytes(texts["text"])
    starts, ends = word_bounds(utf8)
    word_offsets = np.searchsorted(starts, text_starts)
    word_to_row = np.repeat(
        np.arange(len(texts), dtype=np.int32), np.diff(word_offsets)
    )
    hashes = reduce(
        lambda acc, word_hash: acc * _HASH_MULTIPLIER + word_hash,
        _shifted_views(_word_hashes(utf8, starts, ends), seed_words),
    )
    positions = _find_minimizers(hashes | np.uint64(1), word_to_row, window, seed_words)

    seed_rows = word_to_row[positions]
    seeds = texts.select(["doc_id", "edition"]).take(seed_rows)
    seeds = seeds.append_column(
        "at", pa.array(positions - word_offsets[seed_rows], pa.int32())
    )
    _, first, inverse = np.unique(
        hashes[positions], return_index=True, return_inverse=True
    )
    leaders = seeds.to_struct_array().take(
        pa.array(first[inverse], mask=first[inverse] == np.arange(len(positions)))
    )
    return seeds.add_column(
        0, "seed", pa.array(hashes[positions].view(np.int64))
    ).append_column("leader", leaders)


def _word_hashes(utf8: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word from its length and its first and last eight bytes."""
    uint64_view = np.ndarray(len(utf8), "<u8", np.pad(utf8, (0, 8)), strides=(1,))
    lengths = (ends - starts).astype(np.uint64)
    excess_bits = 64 - 8 * np.minimum(lengths, 8)
    hashes = lengths
    for offsets in (starts, np.maximum(starts, ends - 8)):
        hashes = (hashes + (uint64_view[offsets] << excess_bits)) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


def _find_minimizers(
    hashes: np.ndarray, word_to_row: np.ndarray, window: int, seed_words: int
) -> np.ndarray:
    """Return the positions of the minimum hash, including ties, in each window that lies within a single text.

    All `hashes` must be positive.
    """
    if len(word_to_row) < window:
        return np.zeros(0, np.int64)
    n_candidates = window - seed_words + 1
    minima = reduce(np.minimum, _shifted_views(hashes, n_candidates)) * (
        word_to_row[window - 1 :] == _shifted_views(word_to_row, window)[0]
    )
    return np.flatnonzero(
        reduce(
            np.maximum, _shifted_views(np.pad(minima, n_candidates - 1), n_candidates)
        )
        == hashes
    )


def _shifted_views(values: np.ndarray, width: int) -> list[np.ndarray]:
    """Return `width` views of `values`, where view i holds element i of every sliding window of that width."""
    n_windows = max(len(values) - width + 1, 0)
    return [values[start : start + n_windows] for start in range(width)]
