"""Batch tokenization with a word-level cache, so each distinct word is tokenized only once."""

import os
from array import array
from codecs import charmap_decode
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from keyloom.llm.batches import get_data_and_offsets, iter_byte_chunks

TOKEN_ID_DTYPE = np.dtype("<u4")

# The cache is cleared once its words exceed this total length, which takes about 100 MB of memory.
_MAX_CACHE_BYTES = 6 << 20

_BYTES = np.arange(256)
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_ASCII_NON_LETTER = (_BYTES < 0x80) & ~_IS_ASCII_LETTER
_IS_ASCII_VISIBLE = (_BYTES > 0x20) & (_BYTES < 0x80)
# UTF-8 whitespace sequences start with an ASCII byte or with one of these four lead bytes.
_IS_VISIBLE_START_BYTE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
# Common Latin, Greek and Cyrillic letters, which are classified as letters in every Unicode version.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ſΑ-ΡΣ-ώЀ-џ]+$"


def _build_byte_to_unicode() -> str:
    """Build the byte-level alphabet: visible bytes map to themselves, the rest to U+0100 onward."""
    replacements = map(chr, count(0x100))
    visible_flags = (byte != 0x20 and chr(byte).isprintable() for byte in range(256))
    return "".join(
        chr(byte) if is_visible else next(replacements)
        for byte, is_visible in enumerate(visible_flags)
    )


_BYTE_TO_UNICODE = _build_byte_to_unicode()


class Encoder:
    """Caching equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, never truncated.

    A byte-level tokenizer pre-tokenizes text with a fixed regex and encodes each piece
    independently. Texts are therefore split where that regex is guaranteed to split, and the token
    ids of the resulting words are cached. For other tokenizers, each text is treated as one word.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._added_tokens = [token.content for token in added_tokens.values()]
        self._splits_by_pattern = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(token.strip().isalpha() for token in self._added_tokens)
        )
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text in order. A null text yields an empty array."""
        for chunk in iter_byte_chunks(texts):
            data, text_offsets = get_data_and_offsets(chunk)
            word_offsets = self._cuts(chunk, data, text_offsets)
            buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
            words = pa.Array.from_buffers(
                chunk.type, len(word_offsets) - 1, buffers
            ).dictionary_encode()
            encoded = self._word_ids(words.dictionary).take(words.indices)
            ids, id_offsets = get_data_and_offsets(encoded)
            text_starts = (
                id_offsets[np.searchsorted(word_offsets, text_offsets[1:-1])]
                // TOKEN_ID_DTYPE.itemsize
            )
            yield from np.split(ids.view(np.uint32), text_starts)

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the byte offsets of word boundaries, including all text boundaries."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits_by_pattern:
            is_boundary[text_offsets] = True
            is_next_visible = _IS_VISIBLE_START_BYTE.take(data[1:]) & ~is_boundary[1:-1]
            is_boundary[1:-1] |= _IS_ASCII_LETTER.take(
                data[:-1]
            ) & _IS_ASCII_NON_LETTER.take(data[1:])
            is_boundary[:-2] |= (data[:-1] == ord(" ")) & is_next_visible
            newlines = 1 + np.flatnonzero(data[1:-1] == ord("\n"))
            is_boundary[newlines + 1] |= (
                _IS_ASCII_VISIBLE[data[newlines - 1]] & is_next_visible[newlines]
            )
            for token in self._added_tokens:
                for row in pc.indices_nonzero(
                    pc.match_substring(texts, token)
                ).to_pylist():
                    is_boundary[text_offsets[row] : text_offsets[row + 1]] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _word_ids(self, distinct_words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        if self._known_bytes > _MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        words = distinct_words.to_numpy(zero_copy_only=False)
        token_ids = np.fromiter(map(self._known.get, words), object, len(words))
        cache_misses = np.flatnonzero(np.equal(token_ids, None))
        token_ids[cache_misses] = new_ids = self._encode_words(
            distinct_words.take(cache_misses)
        )
        self._known.update(zip(words[cache_misses], new_ids))
        self._known_bytes += sum(map(len, words[cache_misses]))
        return pa.array(token_ids, pa.large_binary())

    def _encode_words(self, words: pa.LargeBinaryArray) -> np.ndarray:
        """Encode words, skipping pre-tokenization for runs of letters, which it never splits."""
        is_plain = pc.match_substring_regex(
            words.view(pa.large_string()), _PLAIN_WORD_PATTERN
        )
        fast_path_mask = (
            is_plain.to_numpy(zero_copy_only=False) & self._splits_by_pattern
        )
        tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode_batch_fast

        def encode_word(word: bytes, use_fast_path: bool) -> bytes:
            if use_fast_path:
                token_ids = [
                    token.id
                    for token in tokenize(
                        charmap_decode(word, "strict", _BYTE_TO_UNICODE)[0]
                    )
                ]
            else:
                token_ids = encode(
                    [word.decode(errors="replace")], add_special_tokens=False
                )[0].ids
            return array("I", token_ids).tobytes()

        word_bytes = words.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(encode_word, word_bytes, fast_path_mask.tolist()), object, len(words)
        )
