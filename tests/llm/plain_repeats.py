"""Pure-Python reference for span deduplication: one sequential scan that compares words, not digests."""

import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple


class Word(NamedTuple):
    start: int
    end: int
    line: range
    is_repeat: bool


def find_removed_spans(
    texts: Iterable[str], min_words: int = 8, wrap_words: int = 18, span_words: int = 16
) -> Iterator[list[tuple[int, int]]]:
    """Yield the character spans to remove from each text as duplicates of earlier content."""
    seen = set()
    for text in texts:
        words = []
        for line in re.finditer(r"[^\n\r]+", text):
            matches = list(re.compile(r"\S+").finditer(text, *line.span()))
            line_range = range(len(words), len(words) + len(matches))
            fragments = list(
                iter_fragments(
                    [match[0].casefold() for match in matches], min_words, wrap_words
                )
            )
            for start, stop, key in fragments:
                words += [
                    Word(*match.span(), line_range, key in seen)
                    for match in matches[start:stop]
                ]
            seen.update(key for *_, key in fragments)
        yield list(iter_removal_spans(text, words, span_words))


def iter_fragments(
    words: list[str], min_words: int, wrap_words: int
) -> Iterator[tuple[int, int, tuple]]:
    """Yield each line fragment's bounds and deduplication key: the words before, in and after it."""
    run_offsets = [n for _, run in groupby(words) for n, _ in enumerate(run)]
    hashes = [zlib.crc32(word.encode()) for word in words]
    boundaries = {0, len(words)} | {
        i for i, n in enumerate(run_offsets) if n and n % wrap_words == 0
    }
    for window_start in range(len(words) - wrap_words + 1):
        run_starts = (
            i
            for i in range(window_start, window_start + wrap_words)
            if not run_offsets[i]
        )
        boundaries.add(min(run_starts, key=hashes.__getitem__, default=0))
    for start, stop in pairwise(sorted(boundaries)):
        extended_start = start
        while run_offsets[extended_start] and stop - extended_start < max(
            wrap_words, min_words
        ):
            extended_start -= 1
        context_stop = max(stop, min(extended_start + min_words, len(words)))
        context_start = max(0, min(extended_start, context_stop - min_words))
        yield start, stop, tuple(
            tuple(words[a:b])
            for a, b in pairwise([context_start, extended_start, stop, context_stop])
        )


def iter_removal_spans(
    text: str, words: list[Word], span_words: int
) -> Iterator[tuple[int, int]]:
    for is_repeat, run in groupby(range(len(words)), lambda i: words[i].is_repeat):
        to_remove = list(run) if is_repeat else []
        if len(to_remove) < span_words:
            to_remove = [
                i
                for i in to_remove
                if {words[i].line[0], words[i].line[-1]} <= set(to_remove)
            ]
        if to_remove:
            first = words[to_remove[0]]
            last = words[to_remove[-1]]
            end = (
                words[to_remove[-1] + 1].start
                if to_remove[-1] + 1 < len(words)
                else len(text)
            )
            keep_line_break = to_remove[0] != first.line[0] and re.search(
                r"[\n\r]", text[last.end : end]
            )
            yield first.start, last.end if keep_line_break else end
