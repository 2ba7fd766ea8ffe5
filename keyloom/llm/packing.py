"""Pack tokenized documents into sequences with sum-of-squares bin packing (Csirik et al., 2006).

A histogram counts the open windows (bins) at each fill level. Each incoming piece is placed so as
to minimise the sum of the squared counts, which keeps gaps of every size available for later
pieces. Each partition is tokenized and packed in one pass, so texts and tokens are never shuffled.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from keyloom.llm.corpus import select_id_and_text
from keyloom.llm.tokens import TOKEN_ID_DTYPE, Encoder

_INT_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECES_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INT_COLUMNS), ("token_ids", pa.binary())]
)
_SEQUENCES_PER_PARTITION = 1 << 32
_TOKENS_PER_BATCH = 1 << 18
# At four bytes per token, this limits a task's open windows to 64 MiB.
MAX_OPEN_TOKENS = 1 << 24


class Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, start: int, stop: int) -> "Piece":
        return Piece(
            self.doc_id,
            self.doc_tokens,
            self.start + start,
            self.ids[start:stop].copy(),
        )


@dataclass
class Window:
    pieces: list[Piece] = field(default_factory=list)
    fill: int = 0

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.fill += len(piece.ids)

    def take(self, max_tokens: int) -> Piece:
        """Remove and return the last piece, or only its last ``max_tokens`` tokens if longer."""
        piece = self.pieces.pop()
        self.fill -= len(piece.ids)
        split_at = max(len(piece.ids) - max_tokens, 0)
        if split_at:
            self.add(piece.part(0, split_at))
        return piece.part(split_at, len(piece.ids))


class Packer:
    """Online bin packer for documents. Completed windows accumulate in ``closed``."""

    def __init__(
        self, capacity: int, max_padding: float, open_tokens: int = MAX_OPEN_TOKENS
    ):
        self.closed: list[Window] = []
        self.levels = np.zeros(capacity + 1, np.int64)
        self._capacity = capacity
        self._max_padding = max_padding
        self._open_tokens = open_tokens
        self._open: list[list[Window]] = [[] for _ in range(capacity)]
        self._n_tokens = 0

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        document = Piece(doc_id, len(token_ids), 0, token_ids)
        for start in range(0, len(token_ids), self._capacity):
            self._place(document.part(start, start + self._capacity))
        self._n_tokens += len(token_ids)
        if self.levels.sum() * self._capacity >= self._open_tokens:
            self.settle()

    def settle(self) -> None:
        """Close all windows, redistributing the emptiest one while padding exceeds the limit."""
        windows = deque(window for level in self._open for window in level)
        padding = sum(self._capacity - window.fill for window in windows)
        while len(windows) > 1 and padding > self._max_padding * (
            self._n_tokens + padding
        ):
            emptiest = windows.popleft()
            while emptiest.fill and windows:
                windows[0].add(emptiest.take(self._capacity - windows[0].fill))
                if windows[0].fill == self._capacity:
                    self.closed.append(windows.popleft())
            if emptiest.fill:
                windows.append(emptiest)
            padding -= self._capacity
        self.closed.extend(windows)
        self._open = [[] for _ in range(self._capacity)]
        self.levels[:], self._n_tokens = 0, 0

    def _place(self, piece: Piece) -> None:
        level = self._best_level(len(piece.ids))
        window = self._open[level].pop() if level else Window()
        self.levels[level] -= level > 0
        window.add(piece)
        if window.fill == self._capacity:
            self.closed.append(window)
        else:
            self._open[window.fill].append(window)
            self.levels[window.fill] += 1

    def _best_level(self, size: int) -> int:
        """Return the fill level of the best window, or 0 for a new one. Ties go to the fullest."""
        max_level = self._capacity - size
        if max_level == 0:
            return 0
        source_counts = self.levels[: max_level + 1]
        target_counts = self.levels[size:]
        source_delta = np.where(source_counts > 0, 1 - 2 * source_counts, np.inf)
        target_delta = 2 * target_counts + 1
        source_delta[0] = target_delta[max_level] = 0
        return max_level - int((source_delta + target_delta)[::-1].argmin())


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 0,
    max_padding: float = 0.001,
    open_tokens: int = MAX_OPEN_TOKENS,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    The columns are ``(doc_id, start, length, doc_tokens, sequence_id, offset, token_ids)``. Each
    text is encoded with the ``tokenizers`` file at ``tokenizer_path`` and followed by ``end_id``.
    Every token belongs to exactly one piece. A piece holds ``length`` token ids from position
    ``start``, as little-endian 32-bit integers, and is placed at ``offset`` in a contiguous
    sequence of at most ``capacity`` tokens.

    Documents are split at multiples of ``capacity``. They are split further only to reduce the
    padding ratio to ``max_padding``, not counting one final window per partition; a value of 1
    disables these extra splits. To bound memory use, a task also flushes its open windows this way
    once their total capacity reaches ``open_tokens``.

    A null or empty text is encoded as just ``end_id``. Every row is packed, including duplicates
    and rows with a null id, and empty input gives empty output. Sequence ids are unique but not
    consecutive. Each partition is packed independently in a deterministic order, so a retried task
    produces the same sequences, while a different split size or core count produces different but
    equally valid ones.
    """
    if capacity < 1:
        raise ValueError("a sequence needs room for at least one token")
    sc = documents.sparkSession.sparkContext
    tokenizer_json = sc.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    end_token = np.array([end_id], TOKEN_ID_DTYPE)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        encoder = Encoder(tokenizer_json.value)
        packer = Packer(capacity, max_padding, open_tokens)
        next_id = first_batch["partition"][0].as_py() * _SEQUENCES_PER_PARTITION
        for batch in chain([first_batch], batches):
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                packer.add(
                    doc_id, np.concatenate([token_ids, end_token], dtype=TOKEN_ID_DTYPE)
                )
                if len(packer.closed) * capacity >= _TOKENS_PER_BATCH:
                    yield _build_piece_batch(packer.closed, next_id)
                    next_id, packer.closed = next_id + len(packer.closed), []
        packer.settle()
        if packer.closed:
            yield _build_piece_batch(packer.closed, next_id)

    sorted_df = select_id_and_text(documents).sortWithinPartitions("doc_id", "text")
    with_partition_id = sorted_df.withColumn("partition", F.spark_partition_id())
    return with_partition_id.mapInArrow(
        pack_partition, from_arrow_schema(_PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate and pad each sequence's pieces, returning ``(sequence_id, lengths, token_ids)``.

    ``lengths`` lists the piece lengths in order, as needed to build an attention mask.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    )
    concatenated = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    padded = F.rpad(concatenated, capacity * TOKEN_ID_DTYPE.itemsize, padding)
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.length").alias("lengths"),
            padded.alias("token_ids"),
        )
    )


def _build_piece_batch(windows: list[Window], first_id: int) -> pa.RecordBatch:
    rows = []
    for sequence_id, window in enumerate(windows, first_id):
        offset = 0
        for doc_id, doc_tokens, start, ids in window.pieces:
            rows.append(
                (
                    doc_id,
                    start,
                    len(ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                    ids.tobytes(),
                )
            )
            offset += len(ids)
    return pa.record_batch(
        [list(column) for column in zip(*rows)], schema=_PIECES_SCHEMA
    )
