"""Detect benchmark questions and answers in a corpus using an Aho-Corasick automaton.

The corpus and benchmark are normalised to lowercase words, and each word is encoded as two symbols.
Every n-gram of ``window_words`` words in a benchmark item is a pattern, and one automaton matches
all patterns in a single pass over each text. Matches are mapped back to offsets in the original
text. Matching does not require a shuffle of the corpus.
"""

from collections.abc import Iterator
from itertools import chain, repeat
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from keyloom.llm.batches import iter_text_bytes, find_true_runs
from keyloom.llm.corpus import (
    wrap_rows,
    repartition_if_small,
    select_id_and_text,
    unwrap_rows,
)
from keyloom.operators.lookup import row_bytes
from keyloom.storage import checkpoint_with_metrics

# The automaton uses up to 300 times the benchmark's size in memory in each Python worker.
MAX_BENCHMARK_BYTES = 8 << 20
# The automaton searches a state's transitions linearly, so keep the alphabet small at each position.
_SECOND_SYMBOL_COUNT = 255
_UNKNOWN_WORD_CODE = "\0\0"

_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("first_word", "n_words", "start", "end")]
)
_MATCH_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("item_ids", pa.list_(pa.string())),
        ("spans", pa.list_(_SPAN_TYPE)),
    ]
)
_SPACE = ord(" ")
# Digits, letters and all non-ASCII bytes are word characters; every other byte is a delimiter.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)
).lower()


class _PatternIndex(NamedTuple):
    """An automaton that yields pattern ids, with the word count and item ids of each pattern.

    ``codes`` maps each benchmark word to its two-symbol code.
    """

    codes: dict[bytes, str]
    automaton: ahocorasick.Automaton
    n_words: np.ndarray
    item_ids: list[list[str | None]]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Report benchmark overlap as ``(doc_id, n_words, n_hit, item_ids, spans)`` for every row.

    ``benchmark`` has ``item_id`` and ``text`` columns; a question and its answer may be separate
    rows with the same id. An item shorter than ``window_words`` words is a single window. Words are
    runs of ASCII letters, digits and non-ASCII characters. Matching ignores case for A-Z only.

    ``n_hit`` counts the words covered by any matching window, and ``item_ids`` lists the matching
    items as sorted strings. ``spans`` holds the maximal runs of matched words, each with its
    ``first_word``, ``n_words`` and character offsets ``start`` and ``end``. Positions are 0-based.

    Null and empty texts have no words in either input. An item with a null id still matches but is
    omitted from ``item_ids``. Duplicate documents each produce a row; duplicate items count once.
    Texts are never truncated. An empty corpus returns no rows, and an empty benchmark produces no
    matches. A benchmark larger than ``benchmark_bytes`` raises ``ValueError``; increase the limit
    if the workers have enough memory.
    """
    match_col = _match_benchmark(benchmark, window_words, benchmark_bytes)
    matches_df = select_id_and_text(documents).withColumn("found", match_col)
    n_hit_expr = (
        "aggregate(found.spans, 0L, (total, span) -> total + span.n_words) AS n_hit"
    )
    return matches_df.selectExpr(
        "doc_id", "found.n_words", n_hit_expr, "found.item_ids", "found.spans"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Drop rows in which ``find_contamination`` finds a match, preserving all columns."""
    wrapped_df = wrap_rows(repartition_if_small(documents), F.col("text"))
    match_col = _match_benchmark(benchmark, window_words, benchmark_bytes)
    return unwrap_rows(wrapped_df.where(F.size(match_col["spans"]) == 0))


def _match_benchmark(benchmark: DataFrame, window_words: int, max_bytes: int) -> Column:
    """Build a column expression that matches ``text`` against the benchmark's n-grams."""
    patterns = tuple(_build_pattern_index(benchmark, window_words, max_bytes))
    broadcast_patterns = benchmark.sparkSession.sparkContext.broadcast(patterns)

    @F.arrow_udf(from_arrow_type(_MATCH_RESULT_TYPE))
    def scan_for_windows(texts: pa.Array) -> pa.Array:
        index = _PatternIndex(*broadcast_patterns.value)
        return pa.array(
            [_match_text(index, text) for text in iter_text_bytes(texts)],
            _MATCH_RESULT_TYPE,
        )

    return scan_for_windows("text")


def _build_pattern_index(
    benchmark: DataFrame, window_words: int, max_bytes: int
) -> _PatternIndex:
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    items_df = (
        benchmark.selectExpr("string(item_id)", "binary(text)")
        .dropna(subset="text")
        .distinct()
    )
    items_df, metrics = checkpoint_with_metrics(
        items_df, size=F.zeroifnull(F.sum(row_bytes(items_df)))
    )
    if metrics["size"] > max_bytes:
        raise ValueError(
            f"the benchmark has {metrics['size']} bytes, but the limit is {max_bytes}"
        )

    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    codes, n_words, item_ids = {}, [], []
    for item_id, text in items_df.collect():
        word_codes = [
            codes.setdefault(word, _encode_word_id(len(codes)))
            for word in _tokenize(bytes(text))
        ]
        for window in _iter_windows(word_codes, window_words):
            pattern_id = automaton.get(window, len(n_words))
            if pattern_id == len(n_words):
                automaton.add_word(window, pattern_id)
                n_words.append(len(window) // 2)
                item_ids.append([])
            item_ids[pattern_id].append(item_id)
    automaton.make_automaton()
    return _PatternIndex(codes, automaton, np.array(n_words, np.int64), item_ids)


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _encode_word_id(word_id: int) -> str:
    """Encode a word id as two symbols from disjoint ranges, so patterns match only whole words."""
    high, low = divmod(word_id, _SECOND_SYMBOL_COUNT)
    return chr(1 + _SECOND_SYMBOL_COUNT + high) + chr(1 + low)


def _iter_windows(word_codes: list[str], window_words: int) -> Iterator[str]:
    starts = range(max(len(word_codes) - window_words, 0) + 1) if word_codes else ()
    return ("".join(word_codes[start : start + window_words]) for start in starts)


def _match_text(index: _PatternIndex, text: bytes) -> dict:
    words = _tokenize(text)
    encoded_text = "".join(map(index.codes.get, words, repeat(_UNKNOWN_WORD_CODE)))
    matches = index.automaton.iter(encoded_text) if index.codes else ()
    match_ends, pattern_ids = (
        np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
    )
    last_word_indices = match_ends // 2
    if not len(last_word_indices):
        return {"n_words": len(words), "item_ids": [], "spans": []}

    start_counts = np.bincount(
        last_word_indices + 1 - index.n_words[pattern_ids], minlength=len(words) + 1
    )
    hit_mask = (
        np.cumsum(
            start_counts - np.bincount(last_word_indices + 1, minlength=len(words) + 1)
        )
        > 0
    )
    item_ids = set().union(
        *(index.item_ids[pattern_id] for pattern_id in np.unique(pattern_ids))
    ) - {None}
    return {
        "n_words": len(words),
        "item_ids": sorted(item_ids),
        "spans": _find_hit_spans(text, hit_mask),
    }


def _find_hit_spans(text: bytes, hit_mask: np.ndarray) -> list[tuple]:
    """Return the runs of matched words with their character offsets in the original text."""
    normalized = np.frombuffer(text.translate(_NORMALIZATION_TABLE), np.uint8)
    word_starts, word_ends = find_true_runs(normalized != _SPACE)
    run_starts, run_stops = find_true_runs(hit_mask)
    char_byte_offsets = np.flatnonzero(normalized & 0xC0 != 0x80)
    starts, ends = np.searchsorted(
        char_byte_offsets, [word_starts[run_starts], word_ends[run_stops - 1]]
    )
    return list(
        zip(
            *(
                column.tolist()
                for column in (run_starts, run_stops - run_starts, starts, ends)
            )
        )
    )
