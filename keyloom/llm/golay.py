"""Fuzzy blocking keys for 64-bit fingerprints, based on the perfect binary Golay code (23, 12, 7).

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords. Decoding a word
and its 23 one-bit neighbours yields one or six codewords. Two words within Hamming distance 2 have
such a neighbour in common, and therefore share a codeword (Berkovich and El-Qawasmeh, 2000).

Each fingerprint is split into two 23-bit words and two short segments. Any distribution of three
differing bits across these four segments is tolerated by at least one of ``LAYOUTS``, so the two
fingerprints share a key for that layout. Keys have 35 to 41 bits, or 33 when both words are fuzzy.
A fingerprint has 69 keys on average.
"""

from collections.abc import Callable
from itertools import combinations

import numpy as np

MAX_DISTANCE = 3

WORD_BITS = 23
INDEX_BITS = 12
_CHECK_BITS = WORD_BITS - INDEX_BITS
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101

# The bit offset and width of each segment.
SEGMENTS = ((0, 23), (23, 23), (46, 9), (55, 9))
# Segment match modes, expressed as the number of differing bits tolerated in the segment.
EXACT, FUZZY, IGNORED = 0, 2, MAX_DISTANCE
LAYOUTS = (
    (FUZZY, FUZZY, EXACT, IGNORED),
    (FUZZY, FUZZY, IGNORED, EXACT),
    (FUZZY, EXACT, IGNORED, IGNORED),
    (EXACT, FUZZY, IGNORED, IGNORED),
    (IGNORED, EXACT, EXACT, EXACT),
    (EXACT, IGNORED, EXACT, EXACT),
)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    remainders = words.copy()
    for shift in reversed(range(INDEX_BITS)):
        remainders ^= (remainders >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return remainders


def _build_correction_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build syndrome-indexed tables of XOR masks for the nearest codeword and the nearby ones."""
    error_positions = (
        bits for weight in range(4) for bits in combinations(range(WORD_BITS), weight)
    )
    error_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in error_positions], np.int32
    )
    nearest_masks = error_masks[np.argsort(_compute_syndromes(error_masks))]
    flip_masks = error_masks[: WORD_BITS + 1]
    nearby_masks = (
        flip_masks
        ^ nearest_masks[
            np.arange(len(nearest_masks))[:, None] ^ _compute_syndromes(flip_masks)
        ]
    )
    return nearest_masks[:, None], np.array(
        [np.resize(np.unique(row), 6) for row in nearby_masks]
    )


_TO_NEAREST, _TO_NEARBY = _build_correction_tables()


def nearest_codeword(words: np.ndarray) -> np.ndarray:
    """Decode each 23-bit word to the index of its nearest codeword, as an ``(n, 1)`` array."""
    return (words[:, None] ^ _TO_NEAREST[_compute_syndromes(words)]) >> _CHECK_BITS


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Decode each word and its one-bit neighbours to six codeword indices, possibly all equal."""
    return (words[:, None] ^ _TO_NEARBY[_compute_syndromes(words)]) >> _CHECK_BITS


def generate_blocking_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of keys and their fingerprints, deduplicated per fingerprint."""
    keys = np.sort(_build_key_matrix(fingerprints, nearby_codewords), axis=1)
    is_first_occurrence = np.diff(keys, axis=1, prepend=-1) != 0
    return keys[is_first_occurrence], np.repeat(
        fingerprints, is_first_occurrence.sum(axis=1)
    )


def select_canonical_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Deterministically select one shared key for each pair of near-duplicate fingerprints."""
    midpoints = np.minimum(left, right)
    distances = []
    for offset, width in SEGMENTS:
        diff_bits = _extract_segment(left ^ right, offset, width)
        midpoints ^= (diff_bits & -diff_bits) << offset
        distances.append(np.bitwise_count(diff_bits))
    within_tolerance = (
        np.stack(distances, axis=1)[:, None, :] <= np.array(LAYOUTS)
    ).all(axis=2)
    return _build_key_matrix(midpoints, nearest_codeword)[
        np.arange(len(left)), within_tolerance.argmax(axis=1)
    ]


def _build_key_matrix(
    fingerprints: np.ndarray, decode: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Build one row of keys per fingerprint: every combination of segment codes for each layout."""
    segments = [
        _extract_segment(fingerprints, offset, width) for offset, width in SEGMENTS
    ]
    columns = []
    for layout_index, layout in enumerate(LAYOUTS):
        keys = np.zeros((len(fingerprints), 1), np.int64)
        for segment, (_, width), tolerance in zip(segments, SEGMENTS, layout):
            if tolerance == EXACT:
                keys = keys << width | segment[:, None]
            elif tolerance == FUZZY:
                keys = np.hstack(
                    [keys << INDEX_BITS | code[:, None] for code in decode(segment).T]
                )
        columns.append(keys * len(LAYOUTS) + layout_index)
    return np.hstack(columns)


def _extract_segment(fingerprints: np.ndarray, offset: int, width: int) -> np.ndarray:
    return fingerprints >> offset & (1 << width) - 1
