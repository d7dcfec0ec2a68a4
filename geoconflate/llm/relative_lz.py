"""Word-level relative Lempel-Ziv parsing of a document segment (Kuruppu, Puglisi and Zobel, 2010)."""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import xxhash


class Block(NamedTuple):
    """Consecutive words of a document, fetched for the seeds at word positions `first_seed` to `last_seed`."""

    doc_id: int
    edition: int
    start: int
    first_seed: int
    last_seed: int
    text: bytes


class Factor(NamedTuple):
    """A word range [`start`, `end`) that duplicates document `source_id` starting at `source_start`."""

    start: int
    end: int
    source_id: int | None
    source_start: int | None


class UnmatchedWindow(NamedTuple):
    """A window not found in any reference block, with a 128-bit digest of its words."""

    start: int
    digest: bytes


class ReferenceIndex:
    """A suffix automaton (Blumer et al., 1985) over reference blocks, which must be sorted in corpus order."""

    def __init__(self, blocks: Iterable[Block]):
        self._places: list[tuple[int, int, int]] = []
        words: list[bytes] = []
        for block in blocks:
            if self._places and self._places[-1] != (
                block.doc_id,
                block.edition,
                block.start - 1,
            ):
                # Real words are never empty, so this sentinel stops matches from spanning non-contiguous blocks.
                words.append(b"")
                self._places.append(self._places[-1])
            block_words = block.text.split()
            words += block_words
            self._places += [
                (block.doc_id, block.edition, block.start + i)
                for i in range(len(block_words))
            ]
        self._moves, self._first_end = _build_suffix_automaton(words)

    def longest_match(
        self,
        words: Sequence[bytes | None],
        pos: int,
        stop: int,
        location: tuple[int, int, int],
    ) -> Factor:
        """Return the longest prefix of `words[pos:stop]` with a match starting before `location`. It may be empty."""
        transitions = self._moves
        first_end = self._first_end
        n_preceding = bisect_left(self._places, location)
        state = length = 0
        while pos + length < stop:
            next_state = transitions[state].get(words[pos + length])
            if next_state is None or first_end[next_state] - length > n_preceding:
                break
            state, length = next_state, length + 1
        source_id, _, source_start = (
            self._places[first_end[state] - length] if length else (None, None, None)
        )
        return Factor(location[2], location[2] + length, source_id, source_start)


def _build_suffix_automaton(words: Sequence[bytes]) -> tuple[list[dict], list[int]]:
    """Return each state's transitions and the end position of the first occurrence of its substrings."""
    transitions = [{}]
    first_end = [0]
    links = [-1]
    lengths = [0]
    last = 0
    for end, word in enumerate(words, 1):
        state, last = last, len(transitions)
        transitions.append({})
        first_end.append(end)
        lengths.append(end)
        while state >= 0 and word not in transitions[state]:
            transitions[state][word] = last
            state = links[state]
        target = transitions[state][word] if state >= 0 else 0
        links.append(target)
        if state >= 0 and lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            first_end.append(first_end[target])
            lengths.append(lengths[state] + 1)
            links.append(links[target])
            links[target] = links[last] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = links[state]
    return transitions, first_end


def parse(
    target_blocks: Sequence[Block],
    references: Sequence[Block],
    window: int,
    seed_words: int,
) -> tuple[list[Factor], list[UnmatchedWindow]]:
    """Factorize the words around the seeds in one document's `target_blocks`, keeping factors of `window`+ words.

    A greedy parse can split a duplicate window in two, so each window that crosses the end of a factor is
    looked up separately. Those not found are returned as unmatched, since another block may contain them.
    """
    index, (doc_id, edition, offset, *_) = ReferenceIndex(references), target_blocks[0]
    words: list[bytes | None] = []
    for block in filter(lambda block: block.text, target_blocks):
        words += [None] * (block.start - offset - len(words)) + block.text.split()

    def find_match(start: int, stop: int) -> Factor:
        return index.longest_match(
            words, start - offset, stop - offset, (doc_id, edition, start)
        )

    factors, unmatched_windows = [], []
    for pos, stop in merge_ranges(
        (max(block.first_seed + seed_words - window, 0), block.last_seed + window)
        for block in target_blocks
    ):
        stop = min(stop, offset + len(words))
        while pos + window <= stop:
            factor = find_match(pos, stop)
            end = max(factor.end, pos + 1)
            if factor.end - pos >= window:
                factors.append(factor)
            for start in range(
                max(pos, factor.end - window + 1), min(end, stop - window + 1)
            ):
                boundary_match = find_match(start, start + window)
                if boundary_match.end == start + window:
                    factors.append(boundary_match)
                else:
                    text = b" ".join(words[start - offset : start - offset + window])
                    unmatched_windows.append(
                        UnmatchedWindow(start, xxhash.xxh3_128_digest(text))
                    )
            pos = end
    return factors, unmatched_windows


def merge_ranges(ranges: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Merge overlapping or adjacent (start, end) ranges."""
    current = None
    for start, end in sorted(ranges):
        if current and start > current[1]:
            yield current
            current = None
        current = (current[0], max(current[1], end)) if current else (start, end)
    if current:
        yield current
