"""Bloom filter joins between a large table and a selective key set that is too large to broadcast.

A bounded-size Bloom filter is broadcast instead of the keys, and only rows that pass it are shuffled and joined.
A more saturated filter lets more false positives reach the exact join, but never changes the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from geoconflate.operators.joins import null_safe_join
from geoconflate.storage import files
from geoconflate.storage.scratch import materialize

MOST_WORDS = 2**20

_KEYS_PER_WORD = 6
_BITS_PER_KEY = 3


class BloomKeyFilter:
    """A Bloom filter over the rows of `keys`, held in 64-bit words.

    Probed rows must contain the key columns with the same names and types. The filter is rebuilt for each query
    unless `stored` is set, which materializes it in a scratch table.
    """

    def __init__(self, keys: DataFrame, stored: bool = False):
        num_words = min(keys.count() // _KEYS_PER_WORD + 1, MOST_WORDS)
        key_hash = f"xxhash64({', '.join(keys.columns)})"
        word_index = f"pmod(shiftright({key_hash}, {6 * _BITS_PER_KEY}), {num_words})"
        bit_mask = " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {6 * i}) & 63))"
            for i in range(_BITS_PER_KEY)
        )
        words = keys.groupBy(expr(f"{word_index} AS _word")).agg(
            expr(f"bit_or({bit_mask}) AS _bits")
        )
        self._words = broadcast(materialize(words) if stored else words)
        self._is_set = f"{word_index} = _word AND (({bit_mask}) & ~_bits) = 0"

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return the rows that may match a key, including false positives."""
        return rows.join(self._words, expr(self._is_set), "left_semi")

    def stopped(self, rows: DataFrame) -> DataFrame:
        """Return the rows rejected by the filter, which are guaranteed not to match any key."""
        return rows.join(self._words, expr(self._is_set), "left_anti")


def needs_bloom_filter(keys: DataFrame) -> bool:
    """Return whether auto-broadcast is enabled and the input files of `keys` exceed its threshold."""
    return (
        0
        < keys.sparkSession._jconf.autoBroadcastJoinThreshold()
        < files.get_input_bytes(keys)
    )


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return a superset of the `rows` that match `keys`. Follow it with an exact join."""
    return BloomKeyFilter(keys).passed(rows) if needs_bloom_filter(keys) else rows


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi join `rows` with `keys` on all columns of `keys`."""
    return prefilter_by_keys(rows, keys).join(keys, keys.columns, "left_semi")


def anti_join(
    rows: DataFrame, keys: DataFrame, null_safe: bool = False, reused: bool = False
) -> DataFrame:
    """Left anti join `rows` with `keys` on all columns of `keys`. Nulls compare equal only if `null_safe` is set.

    If `reused` is set, the Bloom filter and its false positives are materialized. Each use of the result then costs
    one scan of `rows` with no shuffle, instead of two scans and the exact join.
    """

    def exact_anti_join(df: DataFrame) -> DataFrame:
        if null_safe:
            return null_safe_join(df, keys, keys.columns, "left_anti")
        return df.join(keys, keys.columns, "left_anti")

    if not needs_bloom_filter(keys):
        return exact_anti_join(rows)
    key_filter = BloomKeyFilter(keys, stored=reused)
    false_positives = exact_anti_join(key_filter.passed(rows))
    return (materialize(false_positives) if reused else false_positives).unionByName(
        key_filter.stopped(rows)
    )


def left_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join `rows` with `lookup` on `keys`, avoiding a shuffle for most unmatched rows.

    A `lookup` backed by large files is materialized first, because the filter and the join read it three times. If
    it is then small enough to broadcast, `rows` is scanned once instead of twice.
    """
    lookup = materialize(lookup) if needs_bloom_filter(lookup) else lookup
    if not needs_bloom_filter(lookup):
        return rows.join(lookup, list(keys), "left")
    key_filter = BloomKeyFilter(lookup.select(*keys))
    joined = key_filter.passed(rows).join(lookup, list(keys), "left")
    return joined.unionByName(key_filter.stopped(rows), allowMissingColumns=True)
