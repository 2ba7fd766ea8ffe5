"""Helpers for processing Arrow batches in bounded-size chunks inside a task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_CHUNK_BYTES = 1 << 20


def to_binary_array(texts: pa.Array) -> pa.LargeBinaryArray:
    """Convert texts to UTF-8 bytes, replacing nulls with empty values."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def get_data_and_offsets(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their ``len(values) + 1`` offsets."""
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_byte_chunks(
    texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.LargeBinaryArray]:
    """Yield consecutive binary chunks of about ``chunk_bytes`` bytes, never splitting a text."""
    if not len(texts):
        return
    values = to_binary_array(texts)
    _, offsets = get_data_and_offsets(values)
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + chunk_bytes, "right")) - 1,
        )
        yield values[start:stop]
        start = stop


def iter_text_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, or empty bytes for a null."""
    for chunk in iter_byte_chunks(texts):
        yield from chunk.to_pylist()


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and stop (exclusive) indices of each run of true values."""
    padded = np.zeros(len(mask) + 2, bool)
    padded[1:-1] = mask
    boundaries = np.flatnonzero(padded[1:] != padded[:-1])
    return boundaries[::2], boundaries[1::2]


class TokenizedWords(NamedTuple):
    """Dictionary-encoded words in text order, each with a row index and a ``vocabulary`` index."""

    rows: np.ndarray
    codes: np.ndarray
    vocabulary: pa.LargeBinaryArray

    def tallies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, code and occurrence count of each distinct ``(row, code)`` pair."""
        packed_pairs, counts = np.unique_counts(self.rows << 32 | self.codes)
        return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF, counts


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedWords:
    """Normalise texts with ``translation_table`` and split them on bytes that map to 0."""
    normalized, starts, stops, counts = _find_word_boundaries(texts, translation_table)
    offsets = np.append(0, np.cumsum(stops - starts))
    word_bytes = normalized[normalized != 0]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    return TokenizedWords(
        np.arange(len(texts)).repeat(counts),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def count_words(texts: pa.Array, translation_table: bytes) -> np.ndarray:
    """Count the words in each text, using the same tokenization as ``split_words``."""
    return _find_word_boundaries(texts, translation_table)[-1]


def _find_word_boundaries(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, ...]:
    data, offsets = get_data_and_offsets(to_binary_array(texts))
    normalized = np.insert(
        np.frombuffer(data.tobytes().translate(translation_table), np.uint8),
        offsets[1:],
        0,
    )
    starts, stops = find_true_runs(normalized != 0)
    return (
        normalized,
        starts,
        stops,
        np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets)))),
    )
