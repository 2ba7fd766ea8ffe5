"""Tokenizers: column expressions that convert text to an array of tokens.

All tokenizers preserve order and duplicates, and return an empty array for null input. Any function
with the same signature can be used instead. ``letter`` is a regular expression matching a single
token character; all other characters are delimiters.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyloom.functions.arrays import let

Tokenizer = Callable[[Column | str], Column]

LETTER = r"[\p{L}\p{N}]"


def words(text: Column | str, letter: str = LETTER) -> Column:
    """Split text into lowercase words: 'Red, big box' gives red, big, box."""
    return _extract_matches(F.lower(text), f"({letter}+)")


def chars(text: Column | str, letter: str = LETTER) -> Column:
    """Split text into single characters, preserving case: 'Ab.c' gives A, b, c."""
    return F.array_remove(
        F.split(F.array_join(_extract_matches(text, f"({letter}+)"), ""), ""), ""
    )


def char_ngrams(text: Column | str, longest: int = 4, letter: str = LETTER) -> Column:
    """Extract character n-grams of length 1 to ``longest``, longest first at each position.

    Case is preserved: 'abc.de' gives abc, ab, a, bc, b, c, de, d, e. Runtime is linear in the
    length of the text.
    """
    if longest < 1:
        raise ValueError("n-grams need a length of at least 1")

    def get_prefixes(window: Column) -> Column:
        lengths = F.sequence(F.length(window), F.lit(1), F.lit(-1))
        return F.transform(lengths, lambda length: F.substring(window, 1, length))

    return F.flatten(
        F.transform(
            _extract_matches(text, f"(?=({letter}{{1,{longest}}}))"), get_prefixes
        )
    )


def add_token_pairs(tokens: Column | str, canonical: bool = False) -> Column:
    """Emit each token followed by its concatenation with every later token in the array.

    With ``canonical``, the greater token comes first, making each pair independent of word order.
    """

    def concat_pair(first: Column, second: Column) -> Column:
        if canonical:
            return F.concat(F.greatest(first, second), F.least(first, second))
        return F.concat(first, second)

    def expand_tokens(token_array: Column) -> Column:
        def expand_token(token: Column, position: Column) -> Column:
            later_tokens = F.slice(token_array, position + 2, F.size(token_array))
            return F.concat(
                F.array(token),
                F.transform(later_tokens, lambda other: concat_pair(token, other)),
            )

        return F.flatten(F.transform(token_array, expand_token))

    return let(tokens, expand_tokens)


def word_pairs(
    text: Column | str, canonical: bool = False, letter: str = LETTER
) -> Column:
    """Extract words and ordered pairs: 'red big box' gives red, redbig, redbox, big, bigbox, box."""
    return add_token_pairs(words(text, letter), canonical)


def tokenize_fields(fields: Column | str, tokenizer: Tokenizer) -> Column:
    """Tokenize an array of texts and flatten the result in order. No token spans two fields."""
    return F.flatten(F.transform(fields, lambda field: tokenizer(field)))


def _extract_matches(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 1)


TOKENIZERS: dict[str, Tokenizer] = {
    "words": words,
    "chars": chars,
    "char_ngrams": char_ngrams,
    "word_pairs": word_pairs,
}
