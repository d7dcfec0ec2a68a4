"""Generate fuzzy match candidates from a large vocabulary by trie traversal with an edit budget.

A token is split into k + 1 segments. If it is within k edits of a text, then starting from some segment, the first
has no edits, the first two have at most one, and so on (Kärkkäinen and Na, 2007). A search pattern therefore starts
at each segment, and its budget grows by one edit per additional segment. Words with a common substring share those
traversal steps, and a branch is pruned as soon as it exceeds the budget, so a token is never compared with most of
the words that share a segment with it.

Patterns are matched right to left, so the shortest one checks the token's prefix, which is more selective than its
suffix. The trie contains every prefix of every word, reversed. It is partitioned by the leading characters, which a
pattern must match exactly, so each pattern searches only one subtree. Traversal is depth-first in bounded batches,
so a task's memory use depends neither on how many words share a suffix nor on how many of them match.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from geoconflate.operators.joins import spread, tile_skewed_blocks

ROWS_PER_TRIE = 200_000

# A pattern checks at most this many characters of a token. Candidates are verified in full afterwards.
_MAX_PATTERN_LENGTH = 12
_MAX_TRIE_DEPTH = 18
_ROOT_PREFIX_LENGTH = 2
_PATTERNS_PER_BATCH = 2048
_NODES_PER_BATCH = 32_768


def find_candidate_words(tokens: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return (scope, token, word, moved) for each pattern of `tokens` (scope, token, n, k) matched within its budget.

    `vocabulary` is (scope, word). `moved` is the pattern's offset in the word minus its offset in the token.
    """
    tiled = tile_skewed_blocks(
        _build_search_patterns(tokens), _build_trie_entries(vocabulary), ROWS_PER_TRIE
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_rows(batches, ROWS_PER_TRIE):
            yield from _search_trie(rows)

    sorted_df = spread(tiled, "tile").sortWithinPartitions(
        "tile", "is_right", "letters"
    )
    output_schema = tiled.selectExpr(
        "scope", "text AS token", "text AS word", "at AS moved"
    ).schema.toNullable()
    return sorted_df.mapInArrow(search_partition, output_schema)


def _build_search_patterns(tokens: DataFrame) -> DataFrame:
    """Return one pattern per token segment, ending at offset `at`. The leftmost segment is twice as long as the rest."""
    segments = tokens.selectExpr("*", "explode(sequence(0, k)) AS piece").selectExpr(
        "*",
        "int(n - bigint(piece) * n DIV (k + 2)) AS at",
        "if(piece = k, 0, n - (piece + 1L) * n DIV (k + 2)) AS piece_start",
    )
    return _extract_reversed_substrings(
        segments,
        "token",
        f"least({_ROOT_PREFIX_LENGTH}, int(at - piece_start))",
        _MAX_PATTERN_LENGTH,
        "k",
    )


def _build_trie_entries(vocabulary: DataFrame) -> DataFrame:
    prefixes = vocabulary.selectExpr("*", "explode(sequence(1, length(word))) AS at")
    with_root_lengths = prefixes.selectExpr(
        "*", f"explode(sequence(1, least({_ROOT_PREFIX_LENGTH}, at))) AS root"
    )
    return _extract_reversed_substrings(
        with_root_lengths, "word", "root", _MAX_TRIE_DEPTH, "0"
    )


def _extract_reversed_substrings(
    rows: DataFrame, text: str, root: str, max_length: int, k: str
) -> DataFrame:
    reversed_sql = f"reverse(substr({text}, greatest(at - {max_length}, 0) + 1, least(at, {max_length})))"
    substrings = rows.selectExpr(
        "scope",
        f"{text} AS text",
        "at",
        f"{k} AS k",
        f"{reversed_sql} AS letters",
        f"{root} AS root",
    )
    return substrings.selectExpr(
        "scope",
        "text",
        "at",
        "k",
        "letters",
        "xxhash64(scope, left(letters, root)) AS block",
    )


def _rebatch_rows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Yield tables of about `size` rows. A tile's patterns come first and are repeated in each table the tile spans."""
    buffer, new_row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        new_row_count += len(batch)
        if new_row_count >= size:
            rows = pa.Table.from_batches(buffer).combine_chunks()
            yield rows
            carryover_mask = pc.and_not(
                pc.equal(rows["tile"], rows["tile"][-1]), rows["is_right"]
            )
            buffer = rows.filter(carryover_mask).to_batches()
            new_row_count = 0
    if new_row_count:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _search_trie(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    patterns = rows.filter(pc.invert(rows["is_right"]))
    entries = rows.filter(
        pc.and_(
            rows["is_right"], pc.is_in(rows["tile"], patterns["tile"].combine_chunks())
        )
    )
    if not len(entries):
        return
    trie = _Trie(
        entries["tile"].to_numpy(),
        _to_code_point_matrix(entries["letters"], _MAX_TRIE_DEPTH),
    )
    words = entries.select(["text", "at"])
    for start in range(0, len(patterns), _PATTERNS_PER_BATCH):
        batch = patterns.slice(start, _PATTERNS_PER_BATCH)
        automata = _LevenshteinAutomata(
            _to_code_point_matrix(batch["letters"], _MAX_PATTERN_LENGTH),
            _compute_edit_budgets(batch),
        )
        for pattern_ids, row_ids in trie.walk(batch["tile"].to_numpy(), automata):
            token_rows = batch.select(["scope", "text", "at"]).take(pattern_ids)
            word_rows = words.take(row_ids)
            columns = [
                token_rows["scope"],
                token_rows["text"],
                word_rows["text"],
                pc.subtract(word_rows["at"], token_rows["at"]),
            ]
            yield from pa.table(
                columns, ["scope", "token", "word", "moved"]
            ).to_batches()


def _to_code_point_matrix(texts: pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a zero-padded matrix of code points with one column per text."""
    return np.ascontiguousarray(
        texts.to_numpy().astype(f"U{width}").view(np.uint32).reshape(-1, width).T
    )


def _compute_edit_budgets(patterns: pa.Table) -> np.ndarray:
    """Return the edit budget per pattern character: the number of preceding segments, or -1 past the token's end."""
    n, at, k = (
        np.array(column, np.int64)
        for column in (pc.utf8_length(patterns["text"]), patterns["at"], patterns["k"])
    )
    offset_from_right = n - at + np.arange(_MAX_PATTERN_LENGTH)[:, None]
    segment = np.minimum(k, ((offset_from_right + 1) * (k + 2) - 1) // n)
    return np.where(offset_from_right < n, segment - segment[0], -1).astype(np.int8)


class _LevenshteinAutomata:
    """Bit-parallel Levenshtein automata for a batch of patterns (Wu and Manber, 1992).

    A state is a column of bitsets. Bit i in row d is set if the pattern's first i characters are at most d edits
    from the text consumed so far, and within their edit budget.
    """

    def __init__(self, patterns: np.ndarray, budgets: np.ndarray):
        bits = (2 << np.arange(len(patterns))).astype(np.uint16)
        pattern_ids = np.arange(patterns.shape[1])
        alphabet = np.unique(patterns)
        self._codes = np.zeros(int(alphabet[-1]) + 2, np.intp)
        self._codes[alphabet] = np.arange(1, len(alphabet) + 1)
        self._places = np.zeros((len(pattern_ids), len(alphabet) + 1), np.uint16)
        for bit, letters in zip(bits, patterns):
            self._places[pattern_ids, self._codes[letters]] |= bit
        self._allowed = np.array(
            [bits @ (budgets >= edits) for edits in range(budgets.max() + 1)], np.uint16
        )
        self.start = np.ones_like(self._allowed)
        self.goal = bits[(budgets >= 0).sum(axis=0) - 1]

    def step(
        self, pattern_ids: np.ndarray, before: np.ndarray, letters: np.ndarray
    ) -> np.ndarray:
        """Advance each pattern's state in `before` by one character and return the new states."""
        match_masks = self._places.take(
            pattern_ids * self._places.shape[1] + self._codes.take(letters, mode="clip")
        )
        states = (before << 1) & match_masks
        states[0] &= self._allowed[0].take(pattern_ids)
        for edits in range(1, len(states)):
            new_prev_row = states[edits - 1]
            old_prev_row = before[edits - 1]
            states[edits] = (
                states[edits] | old_prev_row | (old_prev_row | new_prev_row) << 1
            ) & self._allowed[edits].take(pattern_ids) | new_prev_row
        return states


class _Trie:
    """Array-backed trie over sorted texts, one per root. A node is a range of rows with a common prefix."""

    def __init__(self, roots: np.ndarray, letters: np.ndarray):
        self._roots = roots
        is_boundary = np.logical_or.accumulate(letters[:, 1:] != letters[:, :-1]) | (
            roots[1:] != roots[:-1]
        )
        self._node_bounds = [
            np.r_[0, np.flatnonzero(level) + 1, len(roots)] for level in is_boundary
        ]
        self._node_letters = [
            level[bounds[:-1]] for level, bounds in zip(letters, self._node_bounds)
        ]
        self._child_bounds = [
            np.searchsorted(next_bounds, bounds)
            for bounds, next_bounds in pairwise(self._node_bounds)
        ]

    def walk(
        self, roots: np.ndarray, automata: _LevenshteinAutomata
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (pattern, row) indices for rows whose prefix matches a pattern within its budgets."""

        def descend(
            depth: int,
            pattern_ids: np.ndarray,
            states: np.ndarray,
            starts: np.ndarray,
            ends: np.ndarray,
        ) -> Iterator:
            bounds = self._node_bounds[depth]
            for parents, nodes in _expand_ranges(starts, ends):
                batch_ids = pattern_ids[parents]
                next_states = automata.step(
                    batch_ids,
                    states.take(parents, axis=1),
                    self._node_letters[depth][nodes],
                )
                is_active = next_states[-1] != 0
                is_accepted = (
                    is_active
                    if depth + 1 == _MAX_TRIE_DEPTH
                    else (next_states[-1] & automata.goal[batch_ids]) != 0
                )
                accepted_ids = batch_ids[is_accepted]
                subtrees = nodes[is_accepted]
                for range_ids, row_ids in _expand_ranges(
                    bounds[subtrees], bounds[subtrees + 1]
                ):
                    yield accepted_ids[range_ids], row_ids
                if len(pending := np.flatnonzero(is_active & ~is_accepted)):
                    child_ranges = (
                        self._child_bounds[depth][nodes[pending] + side]
                        for side in (0, 1)
                    )
                    yield from descend(
                        depth + 1,
                        batch_ids[pending],
                        next_states.take(pending, axis=1),
                        *child_ranges,
                    )

        row_ranges = (
            np.searchsorted(self._roots, roots, side) for side in ("left", "right")
        )
        top_nodes = (np.searchsorted(self._node_bounds[0], rows) for rows in row_ranges)
        return descend(0, np.arange(len(roots)), automata.start, *top_nodes)


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (range index, value) for every value in each half-open range, in batches of `_NODES_PER_BATCH`."""
    cumulative_sizes = np.cumsum(ends - starts)
    offsets = ends - cumulative_sizes
    total = cumulative_sizes[-1] if len(cumulative_sizes) else 0
    for batch_start in range(0, total, _NODES_PER_BATCH):
        batch_end = min(batch_start + _NODES_PER_BATCH, total)
        first, last = np.searchsorted(
            cumulative_sizes, [batch_start, batch_end - 1], "right"
        )
        sizes = np.diff(
            np.minimum(cumulative_sizes[first : last + 1], batch_end),
            prepend=batch_start,
        )
        range_ids = np.repeat(np.arange(first, last + 1), sizes)
        yield range_ids, np.arange(batch_start, batch_end) + offsets[range_ids]
