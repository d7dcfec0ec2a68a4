"""Compute and compare word shingles and their MinHash signatures."""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from geoconflate.llm.batches import iter_text_slices

BYTES_PER_MINHASH = 2

_SLICE_BYTES = 2 * 1024**2
_SHINGLES_PER_BATCH = 512
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def minhash_sketch(
    text: Column, shingle_size: int, num_hashes: int, seed: int
) -> Column:
    """Return a struct column with the MinHash sketch of the text's shingle set.

    `n_shingles` is the set size, `fingerprint` is a 128-bit hash of the whole set, and `signature` holds the
    low 16 bits of the minimum under each of `num_hashes` multiply-add hash functions. `fingerprint` and
    `signature` are null for an empty set.
    """
    multipliers, offsets = np.random.default_rng(seed).integers(
        2**32, size=(2, num_hashes), dtype=np.uint32
    )
    multipliers |= 1

    def compute_sketch(shingles: np.ndarray) -> tuple:
        if not len(shingles):
            return 0, None, None
        keys = shingles.astype(np.uint32)
        min_hashes = np.full(num_hashes, 2**32 - 1, np.uint32)
        for start in range(0, len(keys), _SHINGLES_PER_BATCH):
            hashes = keys[start : start + _SHINGLES_PER_BATCH, None] * multipliers
            hashes += offsets
            np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles),
            min_hashes.astype("<u2").tobytes(),
        )

    @arrow_udf("n_shingles bigint, fingerprint binary, signature binary")
    def minhash(texts: pa.Array) -> pa.Array:
        fields = {
            "n_shingles": pa.int64(),
            "fingerprint": pa.binary(),
            "signature": pa.binary(),
        }
        return pa.array(
            [
                compute_sketch(shingles)
                for shingles in hash_shingle_sets(texts, shingle_size)
            ],
            pa.struct(fields),
        )

    return minhash(text)


def count_signature_matches(left_signature: Column, right_signature: Column) -> Column:
    """Count the positions at which two MinHash signatures are equal."""

    @arrow_udf("bigint")
    def count_equal(left: pa.Array, right: pa.Array) -> pa.Array:
        left_hashes, right_hashes = (
            np.frombuffer(b"".join(side.to_pylist()), "<u2") for side in (left, right)
        )
        return pa.array(
            (left_hashes == right_hashes).reshape(len(left), -1).sum(axis=1)
        )

    return count_equal(left_signature, right_signature)


def meets_jaccard_threshold(
    left_text: Column, right_text: Column, shingle_size: int, threshold_pct: int
) -> Column:
    """Check whether the Jaccard similarity of two texts' shingle sets is at least `threshold_pct` percent.

    The comparison is exact: it uses the words themselves rather than their hashes.
    """

    def is_similar(left: pa.Scalar, right: pa.Scalar) -> bool:
        left_set = _exact_shingle_set(left.as_py(), shingle_size)
        right_set = _exact_shingle_set(right.as_py(), shingle_size)
        n_shared = len(left_set & right_set)
        return (
            100 * n_shared
            >= threshold_pct * (len(left_set) + len(right_set) - n_shared)
            > 0
        )

    @arrow_udf("boolean")
    def compare_sets(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(
                is_similar, left.cast(pa.large_binary()), right.cast(pa.large_binary())
            ),
            pa.bool_(),
        )

    return compare_sets(left_text, right_text)


def find_component_links(
    tile: list[dict], min_matches: int, shingle_size: int, threshold_pct: int
) -> Iterator[tuple[int, int]]:
    """Yield one edge for each merge of two components that contain similar texts. Runs within a single task.

    `tile` holds the members (slice, component, signature, UTF-8 text) of one slice, or of two slices in order.
    Each member is verified against all its candidates at once, first by signature and then by exact Jaccard similarity.
    """
    signatures = np.frombuffer(
        b"".join(member["signature"] for member in tile), "<u2"
    ).reshape(len(tile), -1)
    components = np.array([member["component"] for member in tile])
    first_slice_size = sum(member["slice"] == tile[0]["slice"] for member in tile)
    shingle_ids: dict[tuple, int] = {}

    @cache
    def encode_shingles(idx: int) -> np.ndarray:
        return np.array(
            [
                shingle_ids.setdefault(shingle, len(shingle_ids))
                for shingle in _exact_shingle_set(tile[idx]["text"], shingle_size)
            ]
        )

    for idx in range(first_slice_size):
        start = idx + 1 if first_slice_size == len(tile) else first_slice_size
        candidates = start + np.flatnonzero(components[start:] != components[idx])
        candidates = candidates[
            (signatures[candidates] == signatures[idx]).sum(axis=1) >= min_matches
        ]
        if len(candidates):
            member_set = encode_shingles(idx)
            candidate_sets = list(map(encode_shingles, candidates.tolist()))
            sizes = np.array(list(map(len, candidate_sets)))
            n_shared = np.add.reduceat(
                np.isin(np.concatenate(candidate_sets), member_set, kind="table"),
                np.cumsum(sizes) - sizes,
            )
            matched_components = np.unique(
                components[
                    candidates[
                        100 * n_shared
                        >= threshold_pct * (len(member_set) + sizes - n_shared)
                    ]
                ]
            )
            yield from ((components[idx], other) for other in matched_components)
            components[np.isin(components, matched_components)] = components[idx]


def _exact_shingle_set(utf8: bytes, shingle_size: int) -> set[tuple[bytes, ...]]:
    tokens = utf8.lower().split()
    return set(
        zip(*(tokens[start:] for start in range(min(shingle_size, len(tokens)))))
    )


def hash_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text. Fewer than `shingle_size` words form a single shingle."""
    for word_hashes in _hash_words(texts):
        effective_size = min(shingle_size, len(word_hashes))
        n_shingles = len(word_hashes) - effective_size + 1
        shingles = word_hashes[:n_shingles].copy()
        for start in range(1, effective_size):
            shingles *= _HASH_MULTIPLIER
            shingles += word_hashes[start : start + n_shingles]
        shingles.sort()
        yield np.concatenate(
            (shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
        )


def _hash_words(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the word hashes of each text in order. Only ASCII letters are lowercased."""
    empty_word_hash = np.uint64(xxhash.xxh3_64_intdigest(b""))
    for text_slice in iter_text_slices(texts, _SLICE_BYTES):
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(text_slice.fill_null("")))
        encoded = word_lists.flatten().dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            encoded.indices.to_numpy()
        ]
        for word_hashes in np.split(hashes, word_lists.offsets.to_numpy()[1:-1]):
            yield word_hashes[word_hashes != empty_word_hash]
