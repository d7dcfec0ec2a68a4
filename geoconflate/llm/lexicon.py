"""A weighted lexicon with exception phrases, matched with Aho-Corasick on text normalised to undo obfuscation."""

import re
import unicodedata
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from geoconflate.llm.batches import CharacterMap, iter_texts

# Maps Latin letters to their leetspeak digits and Cyrillic and Greek homoglyphs. `1` can represent
# either `i` or `l`, so both letters are normalised to `i`.
HOMOGLYPHS = {
    "a": "4аα",
    "b": "8вβ",
    "c": "сϲ",
    "d": "ԁ",
    "e": "3еε",
    "g": "9ɡ",
    "h": "нһ",
    "i": "1lıіӏι",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "пην",
    "o": "0оο",
    "p": "рρ",
    "s": "5ѕ",
    "t": "7тτ",
    "u": "υ",
    "w": "ԝω",
    "x": "хχ",
    "y": "у",
}
_HOMOGLYPH_TO_LETTER = {
    homoglyph: letter
    for letter, homoglyphs in HOMOGLYPHS.items()
    for homoglyph in homoglyphs
}

# Symbols map to letters only inside a word (`$` also at the start of one); elsewhere they are punctuation.
_SYMBOL_TO_LETTER = {"$": "s", "@": "a", "!": "i", "|": "i"}
_SYMBOL_IN_WORD = re.compile(r"[$@!|](?=\$?\w)(?:(?<=\$)|(?<=\w.))")
# A leading `@` can be either the letter `a` or a mention, so both variants of the word are emitted.
_AT_BEFORE_WORD = re.compile(r"@(\w+)")
# Unicode normalisation is quadratic in a run of combining marks, so use bounded chunks that end at a word boundary.
_TEXT_CHUNK = re.compile(r"(?s).{1,1000}\S{0,100}")


def _normalise_character(character: str) -> str:
    category = unicodedata.category(character)
    if category == "Cf" or 0x300 <= ord(character) < 0x370:
        return ""
    lowered = character.lower()[0]
    return (
        _HOMOGLYPH_TO_LETTER.get(lowered, lowered)
        if lowered.isalnum() or category.startswith("M")
        else " "
    )


class TextNormaliser:
    """Normalises text to lowercase words delimited by single spaces, without accents, homoglyphs or invisible marks."""

    def __init__(self) -> None:
        self._characters = CharacterMap(_normalise_character)

    def __call__(self, text: str) -> str:
        decomposed = "".join(
            unicodedata.normalize("NFKD", chunk) for chunk in _TEXT_CHUNK.findall(text)
        )
        substituted = _SYMBOL_IN_WORD.sub(
            lambda match: _SYMBOL_TO_LETTER[match[0]], decomposed
        )
        return self._characters.text(_AT_BEFORE_WORD.sub(r"a\1 \1", substituted))


def normalise_text(text: Column) -> Column:
    """Apply the normalisation used for lexicon matching and trim the result. Null becomes an empty string."""

    @arrow_udf("string")
    def normalise_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        normaliser = TextNormaliser()
        for texts in batches:
            yield pa.array(
                (normaliser(text).strip() for text in iter_texts(texts)), pa.string()
            )

    return normalise_texts(text)


@dataclass(frozen=True)
class Lexicon:
    """Weighted words or phrases. A trailing `*` is a wildcard that matches any suffix.

    Matches contained in one of the `exceptions` are ignored.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()

    def match(self, text: Column) -> Column:
        """Return a struct (n_words, n_hits, weight) for the full text.

        When several terms match at the same start offset, only the one with the highest weight is counted.
        """

        @arrow_udf("n_words bigint, n_hits bigint, weight double")
        def match_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matcher = _LexiconMatcher(self)
            result_type = pa.struct(
                {"n_words": pa.int64(), "n_hits": pa.int64(), "weight": pa.float64()}
            )
            for texts in batches:
                yield pa.array(map(matcher, iter_texts(texts)), result_type)

        return match_texts(text)


class _LexiconMatcher:
    """Matches terms and exceptions with a single automaton. Keys include surrounding spaces as word boundaries."""

    def __init__(self, lexicon: Lexicon):
        self._fold = TextNormaliser()
        self._automaton = ahocorasick.Automaton()
        terms = sorted(lexicon.weights.items(), key=lambda entry: entry[1])
        for phrase, weight in (
            *terms,
            *((exception, None) for exception in lexicon.exceptions),
        ):
            key = (
                self._fold(phrase).rstrip()
                if phrase.endswith("*")
                else self._fold(phrase)
            )
            if key.strip():
                self._automaton.add_word(key, (len(key), weight))
        self._automaton.make_automaton()

    def __call__(self, text: str) -> tuple[int, int, float]:
        text = self._fold(text)
        hits, exception_ends = [], {}
        for end, (length, weight) in (
            self._automaton.iter(text) if len(self._automaton) else ()
        ):
            start = end - length + 1
            if weight is None:
                exception_ends.update(dict.fromkeys(range(start, end), end))
            else:
                hits.append((weight, start, end))
        hit_weights = {
            start: weight
            for weight, start, end in sorted(hits)
            if end > exception_ends.get(start, -1)
        }
        return text.count(" ") - 1, len(hit_weights), float(sum(hit_weights.values()))
