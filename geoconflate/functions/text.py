"""Column expressions for street names, house numbers and search queries."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, instr, lit, overlay, when

GARBLED_LETTER = "\N{REPLACEMENT CHARACTER}" * 2


def search_tokens(text: str) -> Column:
    """Lowercase `text` and tokenize it on whitespace, commas and hyphens, preserving token order."""
    return expr(rf"array_remove(split(lower({text}), r'[\s,-]+'), '')")


def name_words(name: str) -> Column:
    """Return the distinct lowercase words of a street name, with apostrophes normalized."""
    return expr(
        rf"array_distinct(array_remove(split(replace(lower({name}), '’', '\''), ' '), ''))"
    )


def name_trigrams(name: str) -> Column:
    """Return the distinct character trigrams of a name's lowercase words, padding each word with a space per side."""
    return expr(f"""
        array_distinct(flatten(transform(
            array_remove(split(lower({name}), ' '), ''),
            word -> transform(sequence(1, length(word)), at -> substr(concat(' ', word, ' '), at, 3)))))
    """)


def letter_bitsets(text: str) -> Column:
    """Hash the characters of `text` into two 64-bit bitset columns, `<text>_letters` and `<text>_repeats`."""
    return expr(f"""
        inline(array(aggregate(
            transform(split({text}, ''), letter -> shiftleft(1L, ascii(letter))),
            struct(0L AS letters, 0L AS repeats),
            (seen, bit) -> struct(seen.letters | bit AS letters, seen.repeats | (seen.letters & bit) AS repeats))))
    """).alias(f"{text}_letters", f"{text}_repeats")


def edit_distance_lower_bound(text: str, other: str) -> Column:
    """Compute a lower bound on edit distance from `letter_bitsets`: each letter missing from `other` costs an edit."""
    return expr(
        f"bit_count({text}_letters & ~{other}_letters) + bit_count({text}_repeats & ~{other}_repeats)"
    )


def ngram_bitsets(ngrams: str, prefix: str, num_words: int) -> list[Column]:
    """Hash the `ngrams` array into a bitset of `num_words` 64-bit columns named `<prefix>0`, `<prefix>1` and so on."""
    word_index = f"pmod(shiftright(hash(gram), 6), {num_words})"
    bit_mask = "shiftleft(1L, hash(gram))"
    return [
        expr(
            f"aggregate({ngrams}, 0L, (bits, gram) -> if({word_index} = {i}, bits | {bit_mask}, bits)) AS {prefix}{i}"
        )
        for i in range(num_words)
    ]


def missing_ngrams_lower_bound(
    prefix: str, other_prefix: str, num_words: int
) -> Column:
    """Compute a lower bound from `ngram_bitsets` on the number of n-grams in the first text but not the second."""
    return expr(
        " + ".join(
            f"bit_count({prefix}{i} & ~{other_prefix}{i})" for i in range(num_words)
        )
    )


def count_digit_runs(text: str) -> Column:
    """Count the runs of consecutive ASCII digits in `text`. Return 0 for null."""
    return expr(f"coalesce(regexp_count({text}, '[0-9]+'), 0)")


def first_house_number(numbers: str) -> Column:
    """Return the smallest plain integer in an array of house numbers, falling back to the lexicographic minimum.

    A plain integer has no sign and no leading zero, and is below 2^32 - 1.
    """
    sentinel = 2**32 - 1
    int_value = (
        r"if(number RLIKE r'^(0|[1-9][0-9]*)\z', try_cast(number AS bigint), NULL)"
    )
    return expr(
        f"array_min(transform({numbers}, number -> struct(least({int_value}, {sentinel}), number))).number"
    )


def replace_first(text: str, old: str, new: str) -> Column:
    """Replace the first occurrence of the literal `old` in `text`, if any, with `new`."""
    text_col = expr(text)
    position = instr(text_col, old)
    return when(
        position > 0, overlay(text_col, lit(new), position, len(old))
    ).otherwise(text_col)


def repair_garbled_letter(text: str, letter: str) -> Column:
    """Replace the first U+FFFD pair, left by an incorrectly decoded two-byte character, with `letter`."""
    return replace_first(text, GARBLED_LETTER, letter)


def display_key(name: str, district: str) -> Column:
    """Format a street for search results: its name, followed by the district in parentheses if present."""
    return expr(f"if({district} != '', concat({name}, ' (', {district}, ')'), {name})")


def place_title(street_key: str, house_number: str) -> Column:
    """Format a place for search results: the street key, followed by the house number if present."""
    return expr(f"concat_ws(', ', {street_key}, {house_number})")
