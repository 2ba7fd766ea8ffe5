"""Deduplicate lines, paragraphs and passages, keeping the first occurrence of each.

Texts are split into units, and only the digest and offsets of each unit are shuffled. An
aggregation finds the first occurrence of every digest, and later occurrences are removed.

A passage pasted into the middle of a line shares no complete line with its source. Long lines are
therefore chunked into shorter units before hashing, by winnowing (Schleimer et al., 2003): a line
is split at the word with the minimum hash in every window of ``wrap_words`` words. These boundaries
depend only on nearby words, so both copies of a passage are chunked the same way.
"""

import re
import zlib
from typing import Literal

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.llm.batches import to_code_points, iter_text_bytes, find_true_runs
from keyloom.llm.corpus import document_key, repartition_if_small
from keyloom.llm.notes import get_origin_columns, attach_annotations
from keyloom.operators.lookup import find_skewed_keys
from keyloom.storage import ScratchTable

_UNIT_SEPARATORS = {
    "line": re.compile(r"[\n\r]"),
    "paragraph": re.compile(r"\n[^\S\n]*\n"),
}
_WORD_PATTERN = re.compile(r"\S+")
_DIGEST_COLUMNS = ["high", "low"]
_MAX_HASH = 2**32 - 1
_UNITS_TYPE = (
    "array<struct<high: bigint, low: bigint, line: int, start: int, end: int>>"
)
_SPANS_TYPE = "array<struct<start: int, end: int>>"
# There is no whitespace above U+3000, so the last entry covers all higher code points.
_IS_WORD_CHAR = np.array(
    [not chr(code_point).isspace() for code_point in range(0x3002)]
)


def remove_duplicate_units(
    documents: DataFrame,
    unit: Literal["line", "paragraph"] = "line",
    min_words: int = 8,
    wrap_words: int | None = 18,
    rank: Column | None = None,
    span_words: int = 16,
) -> DataFrame:
    """Return ``(doc_id, text, removed, n_removed)`` for every row, with duplicate units removed.

    Units are compared by their words, ignoring case and spacing. The first occurrence is kept,
    ordered by ascending ``rank`` if given, then id, then offset, with nulls last. ``removed`` lists
    the removed spans as zero-based character offsets ``(start, end)`` into the original text, and
    ``n_removed`` is their total length. A unit is removed with its trailing whitespace, except that
    a partially removed line keeps its line break.

    A duplicate line or paragraph is removed regardless of length, but repetition within a single
    one is ignored. Part of a line or paragraph is removed only within a span of at least
    ``span_words`` consecutive duplicate words, so coincidental phrase matches are kept. A fragment
    shorter than ``min_words`` is compared together with its surrounding words. A passage of
    ``2 * wrap_words + span_words - 1`` words (51 by default) is long enough to be detected, with
    fewer than ``wrap_words + min_words`` words missed at either end. With ``wrap_words=None``, only
    whole lines or paragraphs are compared.

    Null and empty texts are unchanged, and long texts are processed in full. Rows with the same id
    and text are treated as one document and get the same result. Empty input returns no rows.
    """
    if min(min_words, span_words) < 1 or (wrap_words is not None and wrap_words < 1):
        raise ValueError("word counts must be positive")
    rank = F.lit(0 if rank is None else rank).alias("rank")
    keyed_docs = repartition_if_small(documents).select(
        F.col("doc_id").cast("bigint"),
        "text",
        document_key(),
        rank,
        *get_origin_columns(documents),
    )
    with_units = keyed_docs.withColumn(
        "units", _extract_units("text", _UNIT_SEPARATORS[unit], min_words, wrap_words)
    )
    doc_units = ScratchTable(with_units.drop("doc_id", "text"), "units").rows
    spans = _find_duplicate_spans(
        doc_units.select("rank", "identity.*", F.inline("units"))
    )
    annotated = attach_annotations(
        keyed_docs.drop("rank"), spans, doc_units
    ).withColumnRenamed("note", "spans")
    text_to_edit = F.when(F.col("spans").isNotNull(), F.col("text"))
    edited = annotated.withColumn(
        "edit", _remove_spans(text_to_edit, "spans", _UNIT_SEPARATORS[unit], span_words)
    )
    return edited.selectExpr(
        "doc_id",
        "if(spans IS NULL, text, edit.text) AS text",
        "edit.removed",
        "aggregate(edit.removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
    )


def _find_duplicate_spans(units: DataFrame) -> DataFrame:
    """Return ``(identity, note)``: each document's merged spans of units seen in an earlier line.

    Units are shuffled once. Skewed digests are salted by document, and their first occurrences
    come from a separate aggregation, whose result is bounded in size and is broadcast.
    """
    position = F.struct(
        F.isnull("rank").alias("unranked"), "rank", "id", "content", "line"
    )
    skewed_keys = F.broadcast(find_skewed_keys(units, _DIGEST_COLUMNS))
    skewed_units = units.join(
        skewed_keys, F.xxhash64(*_DIGEST_COLUMNS) == F.col("_key"), "left_semi"
    )
    first_occurrences = skewed_units.groupBy(*_DIGEST_COLUMNS).agg(
        F.min(position).alias("first")
    )
    digest_window = Window.partitionBy(
        *_DIGEST_COLUMNS, F.expr("nvl2(first, xxhash64(id, content), NULL)")
    )
    duplicates = (
        units.join(F.broadcast(first_occurrences), _DIGEST_COLUMNS, "left")
        .withColumn("first", F.coalesce("first", F.min(position).over(digest_window)))
        .where(position > F.col("first"))
    )
    by_document = duplicates.groupBy(F.struct("id", "content").alias("identity"))
    boundaries = by_document.agg(
        F.expr("collect_set(start) starts"), F.expr("collect_set(end) ends")
    )
    return boundaries.selectExpr(
        "identity",
        "sort_array(array_except(starts, ends)) AS start",
        "sort_array(array_except(ends, starts)) AS end",
    ).selectExpr("identity", "arrays_zip(start, end) AS note")


def _extract_units(
    text_col: str, separator: re.Pattern, min_words: int, wrap_words: int | None
) -> Column:
    @F.arrow_udf(_UNITS_TYPE)
    def hash_units(texts: pa.Array) -> pa.Array:
        decoded = (text.decode(errors="replace") for text in iter_text_bytes(texts))
        hashed = (
            _hash_units(text, separator, min_words, wrap_words) for text in decoded
        )
        digests, bounds, line_numbers = zip(*hashed)
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        starts = np.concatenate(
            [doc_bounds[:-1] for doc_bounds in bounds], dtype=np.int32
        )
        ends = np.concatenate([doc_bounds[1:] for doc_bounds in bounds], dtype=np.int32)
        fields = [high, low, np.concatenate(line_numbers, dtype=np.int32), starts, ends]
        units = pa.StructArray.from_arrays(
            fields, [*_DIGEST_COLUMNS, "line", "start", "end"]
        )
        offsets = np.cumsum(
            [0, *(len(doc_bounds) - 1 for doc_bounds in bounds)], dtype=np.int32
        )
        return pa.ListArray.from_arrays(offsets, units)

    return hash_units(text_col)


def _hash_units(
    text: str, separator: re.Pattern, min_words: int, wrap_words: int | None
) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return the 16-byte digests, boundary character offsets and line numbers of a text's units."""
    words = " ".join(text.casefold().split()).encode().split()
    if not words:
        return b"", np.zeros(1, np.int64), np.zeros(0, np.int64)
    word_offsets, _ = find_true_runs(
        _IS_WORD_CHAR.take(to_code_points(text), mode="clip")
    )
    line_ends = [0, *(match.start() for match in separator.finditer(text)), len(text)]
    line_bounds = np.unique(np.searchsorted(word_offsets, line_ends))
    unit_bounds, starts = _chunk_lines(words, line_bounds, min_words, wrap_words)
    stops = unit_bounds[1:]

    # Hash short fragments with context from the same line only, so a whole line is hashed alone.
    line_numbers = np.searchsorted(line_bounds, starts, "right")
    context_starts = np.clip(
        line_bounds[line_numbers] - min_words, line_bounds[line_numbers - 1], starts
    )
    context_stops = np.clip(
        context_starts + min_words, stops, line_bounds[line_numbers]
    )
    # Encode the fragment's position in its context as padding. Used as a hash seed instead, it
    # could cancel out a difference in the text and cause a collision.
    pad_lengths = (starts - context_starts) * min_words + context_stops - stops
    digests = b"".join(
        xxhash.xxh3_128_digest(b" ".join(words[start:stop]) + b" " * pad_length)
        for start, stop, pad_length in zip(
            context_starts.tolist(), context_stops.tolist(), pad_lengths.tolist()
        )
    )
    return digests, np.append(word_offsets[unit_bounds[:-1]], len(text)), line_numbers


def _chunk_lines(
    words: list[bytes], line_bounds: np.ndarray, min_words: int, wrap_words: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Chunk lines into units, returning the word indices of their boundaries and comparison starts.

    A line is split at the word with the minimum hash in each window of ``wrap_words`` words. In a
    run of one repeated word that would be every word, so a run is split every ``wrap_words`` words
    from its start instead. Its last chunk is compared as a full-length chunk, so runs of different
    lengths still match.
    """
    if wrap_words is None or np.diff(line_bounds).max() < wrap_words:
        return line_bounds, line_bounds[:-1]
    positions = np.arange(len(words))
    window_starts = np.flatnonzero(
        positions + wrap_words <= np.repeat(line_bounds[1:], np.diff(line_bounds))
    )
    hashes = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    is_repeat = np.append(False, hashes[1:] == hashes[:-1])
    is_repeat[line_bounds[:-1]] = False
    hashes[is_repeat] = _MAX_HASH
    hash_splits = (
        window_starts
        + sliding_window_view(hashes, wrap_words).argmin(axis=1)[window_starts]
    )
    run_offsets = positions - np.maximum.accumulate(np.where(is_repeat, 0, positions))
    run_splits = np.flatnonzero(is_repeat & (run_offsets % wrap_words == 0))
    unit_bounds = np.unique(
        np.concatenate([line_bounds, hash_splits[~is_repeat[hash_splits]], run_splits])
    )
    starts, stops = unit_bounds[:-1], unit_bounds[1:]
    return unit_bounds, np.clip(
        stops - max(wrap_words, min_words), starts - run_offsets[starts], starts
    )


def _remove_spans(
    text_col: Column, spans_col: str, separator: re.Pattern, span_words: int
) -> Column:
    @F.arrow_udf(f"struct<text: string, removed: {_SPANS_TYPE}>")
    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        edits = (
            _remove_spans_from_text(
                text.decode(errors="replace"),
                spans.as_py() or [],
                separator,
                span_words,
            )
            for text, spans in zip(iter_text_bytes(texts), span_lists)
        )
        return pa.array(
            edits, pa.struct([("text", texts.type), ("removed", span_lists.type)])
        )

    return remove_spans(text_col, spans_col)


def _remove_spans_from_text(
    text: str, spans: list[dict], separator: re.Pattern, span_words: int
) -> tuple[str, list[tuple]]:
    """Return the edited text and the removed spans. Short spans are trimmed to whole lines."""
    kept_parts, removed_spans, position = [], [], 0
    for start, end in map(dict.values, spans):
        if len(text[start:end].split(maxsplit=span_words)) < span_words:
            word_bounds = [
                *(word.start() for word in _WORD_PATTERN.finditer(text, start, end)),
                end,
            ]
            line_bounds = [
                offset
                for offset in word_bounds
                if _is_line_boundary(text, offset, separator)
            ]
            if len(line_bounds) < 2:
                continue
            start, *_, end = line_bounds
        kept_parts.append(text[position:start])
        last_word_end = start + len(text[start:end].rstrip())
        starts_mid_line = not _is_line_boundary(text, start, separator)
        position = (
            last_word_end
            if starts_mid_line and separator.search(text, last_word_end, end)
            else end
        )
        removed_spans.append((start, position))
    return "".join([*kept_parts, text[position:]]), removed_spans


def _is_line_boundary(text: str, offset: int, separator: re.Pattern) -> bool:
    """Return whether ``offset`` is the end of the text or the start of a line's first word."""
    whitespace_start = offset
    while whitespace_start and text[whitespace_start - 1].isspace():
        whitespace_start -= 1
    return (
        whitespace_start == 0
        or offset == len(text)
        or separator.search(text, whitespace_start, offset) is not None
    )
