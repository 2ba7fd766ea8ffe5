"""Write one line per key from text fragments, including lines too large for a task's memory.

Each task iterates over ordered fragments and ends the line when the key changes. Spark writes the
completed lines. Its writers only accept whole lines, so a line that exceeds both a batch and the
buffer is streamed to a separate file in the same directory using Arrow's filesystem API. Both
paths produce the same bytes, and no line is split across files.
"""

import hashlib
import re
import sys
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from keyloom.sources.lines import BYTE_ORDER_MARK, write_lines
from keyloom.storage import get_qualified_uri

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUFFER_BYTES_KEY = "spark.keyloom.lineBufferBytes"
DEFAULT_BUFFER_BYTES = 16 * 1024 * 1024


def write_keyed_lines(
    fragments_df: DataFrame,
    path: str,
    tab: str = "\t",
    file_prefix: str = "part",
    append: bool = False,
) -> None:
    """Write ``(key, text)`` rows as ``key<TAB>text text ...`` lines using ``write_lines``.

    Rows for a key must be contiguous and ordered within a single partition. Null texts are skipped.
    If ``tab`` is empty, a space separates the key from its first text.
    """
    spark = fragments_df.sparkSession
    max_bytes = int(spark.conf.get(BUFFER_BYTES_KEY, str(DEFAULT_BUFFER_BYTES)))
    output_uri = re.sub(r"\As3[an]:", "s3:", get_qualified_uri(spark, path))
    spill_prefix = f"{file_prefix}-long-{uuid.uuid4().hex}"

    def assemble_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line_buffer = None
        for keys, bodies in map(_concat_by_key, filter(len, batches)):
            if line_buffer and line_buffer.key == keys[0].as_py():
                line_buffer.add(bodies[0].as_py())
                keys, bodies = keys[1:], bodies[1:]
            if len(keys):
                separators = tab or pc.if_else(pc.equal(bodies[:-1], ""), "", " ")
                complete_lines = pc.binary_join_element_wise(
                    keys[:-1], bodies[:-1], separators
                )
                yield from line_buffer.close() if line_buffer else ()
                yield pa.record_batch({"line": complete_lines})
                line_buffer = LineBuffer(
                    keys[-1].as_py(), tab, max_bytes, output_uri, spill_prefix
                )
                line_buffer.add(bodies[-1].as_py())
        yield from line_buffer.close() if line_buffer else ()

    texts_df = fragments_df.selectExpr("string(key)", "text")
    lines_df = texts_df.mapInArrow(assemble_lines, "line string")
    write_lines(lines_df, "line", path, file_prefix=file_prefix, append=append)


def _concat_by_key(batch: pa.RecordBatch) -> tuple[pa.Array, pa.Array]:
    keys, texts = batch.columns
    group_starts = np.flatnonzero(np.append(True, pc.not_equal(keys[1:], keys[:-1])))
    non_null_offsets = np.append(0, np.cumsum(texts.is_valid())).astype(np.int32)
    grouped_texts = pa.ListArray.from_arrays(
        non_null_offsets[np.append(group_starts, len(keys))], texts.drop_null()
    )
    return keys.take(group_starts), pc.binary_join(grouped_texts, " ")


class LineBuffer:
    """Buffer for an incomplete line that spills to a file once it exceeds ``max_bytes``."""

    def __init__(
        self, key: str, tab: str, max_bytes: int, output_uri: str, prefix: str
    ):
        self.key = key
        self._limit = max_bytes
        self._address = output_uri
        self._prefix = prefix
        self._held = bytearray((key + tab).encode())
        self._separator = "" if tab else " "
        self._stream = None

    def add(self, text: str) -> None:
        if text:
            self._held += (self._separator + text).encode()
            self._separator = " "
        if len(self._held) > self._limit:
            self._stream = self._stream or self._open()
            self._stream.write(self._held)
            self._held = bytearray()

    def close(self) -> Iterator[pa.RecordBatch]:
        """Yield the buffered line, or commit its spill file. A task retry overwrites that file."""
        if self._stream is None:
            yield pa.record_batch({"line": [self._held.decode()]})
            return
        self._stream.write(self._held + b"\n")
        self._stream.close()
        file_name = (
            f"{self._prefix}-{hashlib.sha256(self.key.encode()).hexdigest()}.txt"
        )
        self._files.move(self._draft, f"{self._folder}/{file_name}")

    def _open(self) -> pa.NativeFile:
        """Open a spill file in ``_temporary``, which readers ignore and Spark deletes at job end."""
        self._files, self._folder = FileSystem.from_uri(self._address)
        self._files.create_dir(f"{self._folder}/_temporary")
        self._draft = f"{self._folder}/_temporary/line-{uuid.uuid4().hex}"
        stream = self._files.open_output_stream(self._draft)
        if self.key.startswith(BYTE_ORDER_MARK):
            stream.write(BYTE_ORDER_MARK.encode())
        return stream
