"""Inverted index for fuzzy word search, which compares a query token only with plausible candidate words.

A token of n characters matches a word if it is at most (n - 1) div 3 edits from the word or from one of its
n-character substrings. At edit distance d the similarity is 1000 * (n - d) div n.

If a token is split into k + 1 segments, at least one is unchanged after k edits, so segments can serve as join keys
for a small vocabulary. For a large one they would produce too many false positives, so `word_trie` generates the
candidates instead. Both strategies are exact.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, length

from geoconflate.functions.text import (
    letter_bitsets,
    edit_distance_lower_bound,
    search_tokens,
)
from geoconflate.operators import word_trie
from geoconflate.operators.joins import salted_block_join, spread
from geoconflate.storage.scratch import materialize

CHARS_PER_EDIT = 3

# Use trie search if any scope has more words than this, including duplicates.
LARGE_SCOPE = 10_000

_LENGTH_AND_MAX_EDITS_EXPRS = (
    "length(token) AS n",
    f"int((n - 1) DIV {CHARS_PER_EDIT}) AS k",
)


@dataclass(frozen=True)
class WordIndex:
    """Inverted index with postings (scope, doc, field, word) in `words` and distinct words per scope in `vocabulary`."""

    words: DataFrame
    vocabulary: DataFrame
    longest_word: int
    largest_scope: int

    @classmethod
    def of(cls, documents: DataFrame, fields: Iterable[str]) -> "WordIndex":
        """Index `documents` (scope, doc, one text column per field)."""
        stack_args = [f"'{field}', {field}" for field in fields]
        texts = documents.selectExpr(
            "scope",
            "doc",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (field, text)",
        )
        words = materialize(
            texts.select(
                "scope", "doc", "field", explode(search_tokens("text")).alias("word")
            )
        )
        scope_stats = words.groupBy("scope").agg(
            expr("max(length(word)) AS longest"), expr("count(*) AS size")
        )
        longest_word, largest_scope = scope_stats.selectExpr(
            "max(longest)", "max(size)"
        ).first()
        return cls(
            words,
            words.select("scope", "word").distinct(),
            longest_word or 0,
            largest_scope or 0,
        )

    def candidates(self, tokens: DataFrame) -> DataFrame:
        """Return candidate words and alignment offsets for the distinct `tokens` (scope, token) within their scope."""
        # Drop tokens too long to match any word, such as pasted text: they would be duplicated for every segment.
        matchable_tokens = tokens.selectExpr("*", *_LENGTH_AND_MAX_EDITS_EXPRS).filter(
            f"n - k <= {self.longest_word}"
        )
        match_words = (
            _match_words_by_trie
            if self.largest_scope > LARGE_SCOPE
            else _match_words_by_segment
        )
        return match_words(matchable_tokens, spread(self.vocabulary, "word"))

    def similar_words(self, tokens: DataFrame) -> DataFrame:
        """Return the words that each distinct token matches in its scope: (scope, token, word, similarity)."""
        return _compute_edit_distances(self.candidates(tokens))


def _match_words_by_trie(tokens: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Find candidates by trie search. They are scored in the task that finds them, so only true matches are shuffled."""
    return _filter_by_edit_budget(
        word_trie.find_candidate_words(tokens, vocabulary).selectExpr(
            "*", *_LENGTH_AND_MAX_EDITS_EXPRS, "length(word) AS size"
        )
    )


def _match_words_by_segment(tokens: DataFrame, vocabulary: DataFrame) -> DataFrame:
    pairs = salted_block_join(
        _build_word_substring_keys(vocabulary).drop("scope"),
        _build_token_segment_keys(tokens.select("*", letter_bitsets("token"))),
    )
    candidates = pairs.filter(edit_distance_lower_bound("token", "word") <= col("k"))
    return spread(
        _filter_by_edit_budget(
            candidates.selectExpr("*", "gram_at - piece_at AS moved")
        ),
        "token",
        "word",
    )


def _filter_by_edit_budget(pairs: DataFrame) -> DataFrame:
    """Drop pairs whose segment shift is over budget. Each position shifted beyond the word's extra length costs an edit."""
    alignments = pairs.selectExpr(
        "scope", "token", "word", "n", "k", "moved", "size - n AS spare"
    )
    return alignments.filter(
        "abs(moved) + abs(spare - moved) <= k + greatest(spare, 0)"
    )


def _build_token_segment_keys(tokens: DataFrame) -> DataFrame:
    """Explode each token into its k + 1 segments, with each segment's offset and `block` key."""
    return (
        tokens.selectExpr("*", "explode(sequence(0, k)) AS piece")
        .selectExpr(
            "*",
            "int(piece * n DIV (k + 1)) AS piece_at",
            "int((piece + 1) * n DIV (k + 1)) AS piece_end",
        )
        .selectExpr(
            *tokens.columns,
            "piece_at",
            "xxhash64(scope, substr(token, piece_at + 1, piece_end - piece_at)) block",
        )
    )


def _build_word_substring_keys(words: DataFrame) -> DataFrame:
    """Explode each word into the n-grams that could equal a token segment, with each one's offset and `block` key."""
    word_features = words.select(
        "*", length("word").alias("size"), letter_bitsets("word")
    )
    offsets = word_features.selectExpr("*", "explode(sequence(0, size - 1)) AS gram_at")
    ngrams = offsets.selectExpr(
        "*",
        f"explode(sequence(1, least({CHARS_PER_EDIT}, size - gram_at))) AS gram_size",
    )
    return ngrams.selectExpr(
        *offsets.columns,
        "xxhash64(scope, substr(word, gram_at + 1, gram_size)) AS block",
    )


def _compute_edit_distances(pairs: DataFrame) -> DataFrame:
    """Score each token against the whole word and the substrings aligned with the shared segment, keeping the best.

    A substring has the same length as the token, so shifting it by one character costs two edits.
    """
    start_offsets = pairs.selectExpr(
        "*",
        "explode(array_append(sequence(moved - k DIV 2, moved + k DIV 2), NULL)) AS start",
    )
    targets = start_offsets.filter(
        "if(start IS NULL, spare <= k, spare > 0 AND start BETWEEN 0 AND spare)"
    )
    distances = targets.selectExpr(
        "*",
        "levenshtein(token, if(start IS NULL, word, substr(word, start + 1, n)), k) AS edits",
    )
    matches = distances.filter("edits >= 0").groupBy("scope", "token", "word")
    return matches.agg(expr("max(1000L * (n - edits) DIV n) AS similarity"))
