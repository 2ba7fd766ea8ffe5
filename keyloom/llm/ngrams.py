"""Hashed character n-grams of full texts, generated in chunks of bounded size.

Texts are lower-cased and split into words on whitespace and ASCII punctuation. An n-gram never
spans words but may include the boundary at either end, so 'Hi' has the trigrams '_hi' and 'hi_'.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from keyloom.llm.batches import to_code_points, iter_byte_chunks

_CHARACTERS_PER_BATCH = 1 << 16
# An odd number near 2^64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# There is no whitespace above U+3000, so the last entry covers all higher code points.
_IS_WORD_CHAR = np.array(
    [
        chr(n).isalnum() or not (chr(n).isascii() or chr(n).isspace())
        for n in range(0x3002)
    ]
)


class NgramHasher(NamedTuple):
    """Hashes n-grams of ``shortest`` to ``longest`` characters into ``2**bits`` buckets."""

    shortest: int
    longest: int
    bits: int

    @property
    def n_buckets(self) -> int:
        return 1 << self.bits

    def occurrences(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(row_indices, buckets)`` chunks that together cover every n-gram of every text.

        Row indices are in ascending order within each chunk. A null text has no n-grams.
        """
        row_offset = 0
        for chunk in iter_byte_chunks(texts, _CHARACTERS_PER_BATCH):
            padded = [
                f" {text.decode(errors='replace').lower()} "
                for text in chunk.to_pylist()
            ]
            code_points = to_code_points("".join(padded))
            text_indices = np.arange(
                row_offset, row_offset + len(padded), dtype=np.int32
            )
            row_indices = np.repeat(text_indices, [len(text) for text in padded])
            for start in range(0, len(code_points), _CHARACTERS_PER_BATCH):
                window = slice(start, start + _CHARACTERS_PER_BATCH + self.longest - 1)
                yield from self._hashed(code_points[window], row_indices[window])
            row_offset += len(padded)

    def _hashed(
        self, code_points: np.ndarray, row_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Hash the n-grams that start in this batch, extending each up to its word boundary."""
        word_chars = np.zeros(len(code_points) + 1, np.uint64)
        word_chars[:-1] = np.where(
            _IS_WORD_CHAR.take(code_points, mode="clip"), code_points, 0
        )
        starts = np.flatnonzero(
            (word_chars[:-1] | word_chars[1:])[:_CHARACTERS_PER_BATCH]
        )
        hashes = np.ones(len(starts), np.uint64)
        for length in range(1, self.longest + 1):
            last_chars = word_chars[length - 1 :].take(starts)
            hashes = ((hashes ^ hashes >> 32) + last_chars) * _HASH_MULTIPLIER
            if length >= self.shortest and len(starts):
                yield row_indices.take(starts), (hashes >> 64 - self.bits).view(
                    np.int64
                )
            if length > 1:
                extendable = np.flatnonzero(last_chars != 0)
                starts = starts.take(extendable)
                hashes = hashes.take(extendable)
