"""Language-agnostic, document-level text statistics."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm.batches import (
    TokenizedWords,
    get_data_and_offsets,
    iter_byte_chunks,
    split_words,
)
from keyloom.llm.corpus import select_id_and_text

_SIZE_STATISTICS = ("words", "bytes_per_word", "words_per_line")
_CHARACTER_CLASSES = (
    "spaces",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "beyond_ascii",
)
_RATIO_STATISTICS = (
    "short_words",
    "commonest_word",
    "repeated_words",
    "repeated_triples",
    "repeated_lines",
)
# Sizes are scaled as ``log(1 + size)`` and ratios by square root, which spreads out small values.
STATISTIC_NAMES = (*_SIZE_STATISTICS, *_CHARACTER_CLASSES, *_RATIO_STATISTICS)

_SHORT_WORD_BYTES = 3
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > ord(" ") else 0 for byte in range(256)
).lower()
_LINE_TRANSLATION_TABLE = bytes(0 if byte in b"\r\n" else byte for byte in range(256))


def _classify_byte(byte: int) -> list[bool]:
    """Return whether a byte starts a UTF-8 character, followed by one flag per character class."""
    char = bytes([byte])
    is_punctuation = byte in b".,;:?'\"()-"
    is_symbol = ord(" ") < byte < 0x80 and not char.isalnum() and not is_punctuation
    class_flags = (
        byte <= ord(" "),
        char.isupper(),
        char.isdigit(),
        is_punctuation,
        is_symbol,
        byte >= 0xC0,
    )
    return [not 0x80 <= byte < 0xC0, *class_flags]


_BYTE_CLASS_TABLE = np.array([_classify_byte(byte) for byte in range(256)], float)


def compute_text_statistics(documents: DataFrame) -> DataFrame:
    """Return ``(doc_id, statistics)`` for every row, with values in ``STATISTIC_NAMES`` order.

    All statistics are zero for a null or empty text. Long texts are not truncated.
    """

    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        matrix = np.concatenate(
            [_compute_statistics_matrix(chunk) for chunk in iter_byte_chunks(texts)]
        )
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(STATISTIC_NAMES)
        return pa.ListArray.from_arrays(offsets, matrix.ravel())

    return select_id_and_text(documents).select(
        "doc_id", statistics("text").alias("statistics")
    )


def _compute_statistics_matrix(texts: pa.LargeBinaryArray) -> np.ndarray:
    data, offsets = get_data_and_offsets(texts)
    byte_counts = [
        np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])
    ]
    n_characters, *class_counts = (byte_counts @ _BYTE_CLASS_TABLE).T

    def sum_per_text(rows: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(rows, weights, len(texts))

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    words = split_words(texts, _WORD_TRANSLATION_TABLE)
    lines = split_words(texts, _LINE_TRANSLATION_TABLE)
    n_words = sum_per_text(words.rows)
    n_lines = sum_per_text(lines.rows)
    word_lengths = pc.binary_length(words.vocabulary).to_numpy()[words.codes]
    distinct_word_rows, _, frequencies = words.tallies()
    max_frequencies = np.zeros(len(texts), np.int64)
    np.maximum.at(max_frequencies, distinct_word_rows, frequencies)

    sizes = (
        n_words,
        safe_divide(sum_per_text(words.rows, word_lengths), n_words),
        safe_divide(n_words, n_lines),
    )
    ratios = (
        *(safe_divide(class_count, n_characters) for class_count in class_counts),
        safe_divide(
            sum_per_text(words.rows, word_lengths <= _SHORT_WORD_BYTES), n_words
        ),
        safe_divide(max_frequencies, n_words),
        safe_divide(n_words - sum_per_text(distinct_word_rows), n_words),
        safe_divide(sum_per_text(_find_repeated_trigrams(words)), n_words),
        safe_divide(n_lines - sum_per_text(lines.tallies()[0]), n_lines),
    )
    return np.vstack([np.log1p(sizes), np.sqrt(ratios)]).T


def _find_repeated_trigrams(words: TokenizedWords) -> np.ndarray:
    """Return the row index of each word trigram that already occurred in the same text."""
    rows, codes = words.rows, words.codes
    ngram_ids = rows[:-2]
    for next_codes in (codes[:-2], codes[1:-1], codes[2:]):
        ngram_ids = (
            pa.array(ngram_ids * len(words.vocabulary) + next_codes)
            .dictionary_encode()
            .indices
        )
        ngram_ids = ngram_ids.to_numpy().astype(np.int64)
    # Ids are assigned in order of first occurrence, so a repeat never raises the running maximum.
    in_same_text = rows[:-2] == rows[2:]
    return rows[:-2][in_same_text][1:][
        np.diff(np.maximum.accumulate(ngram_ids[in_same_text])) == 0
    ]
