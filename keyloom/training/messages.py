"""Serialization of messages between training tasks. Each row holds a target node and a few arrays."""

import math
import struct
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The first ``key_bytes`` bytes of ``arrays`` form a valid keys-only message. The remainder is
# compressed, because most of a shard's features contribute nothing to any given class.
SCHEMA = pa.schema(
    {
        "node": pa.int32(),
        "sender": pa.int32(),
        "key_bytes": pa.int32(),
        "arrays": pa.binary(),
    }
)


class TreeMessage(NamedTuple):
    """A message between tree nodes, with one ``sums`` column for each of the sorted feature ``keys``.

    ``totals`` are not tied to a feature. They are sent down to one shard to avoid double counting.
    """

    node: int
    sender: int
    keys: np.ndarray
    sums: np.ndarray = np.zeros((0, 0))
    totals: np.ndarray = np.zeros(1)


def serialize_messages(messages: Iterable[TreeMessage]) -> list[tuple]:
    encoded = (
        (msg, encode(msg.keys), compress(encode(msg.sums, msg.totals)))
        for msg in messages
    )
    return [
        (msg.node, msg.sender, len(keys), keys + payload)
        for msg, keys, payload in encoded
    ]


def to_record_batches(messages: Iterable[TreeMessage]) -> Iterator[pa.RecordBatch]:
    """Yield one batch per message, so no downstream buffer has to hold more than one."""
    for message in messages:
        yield pa.RecordBatch.from_struct_array(
            pa.array(serialize_messages([message]), pa.struct(SCHEMA))
        )


def table(messages: Iterable[TreeMessage]) -> pa.Table:
    return pa.Table.from_batches(to_record_batches(messages), SCHEMA)


def stream(arriving: Iterable[pa.RecordBatch]) -> Iterator[TreeMessage]:
    for batch in arriving:
        header_cols = (
            batch[name].to_pylist() for name in ("node", "sender", "key_bytes")
        )
        for node, sender, key_bytes, blob in zip(*header_cols, batch["arrays"]):
            buffer = blob.as_buffer()
            payload = (
                decode(decompress(buffer[key_bytes:]))
                if len(buffer) > key_bytes
                else ()
            )
            yield TreeMessage(node, sender, *decode(buffer[:key_bytes]), *payload)


def read(rows: pa.Table) -> list[TreeMessage]:
    """Deserialize a table of messages, sorted by node and sender for a deterministic order."""
    return sorted(stream(rows.to_batches()), key=lambda message: message[:2])


def encode(*arrays: np.ndarray) -> bytes:
    """Serialize each array as int64 type code, ndim and shape, then values padded to 8 bytes."""
    parts = []
    for array in arrays:
        header = struct.pack(
            f"{2 + array.ndim}q", ord(array.dtype.char), array.ndim, *array.shape
        )
        parts += [header, np.ravel(array), bytes(-array.nbytes % 8)]
    return b"".join(parts)


def compress(encoded: bytes) -> bytes:
    """Compress with zstd and prefix the result with the uncompressed length as an int64."""
    return struct.pack("q", len(encoded)) + pa.compress(encoded, "zstd", asbytes=True)


def decompress(compressed: pa.Buffer) -> pa.Buffer:
    # Use the system allocator: Arrow's default pool retains freed memory, so NumPy cannot reuse it.
    (size,), pool = struct.unpack_from("q", compressed), pa.system_memory_pool()
    return pa.decompress(compressed[8:], size, codec="zstd", memory_pool=pool)


def decode(encoded: bytes | pa.Buffer) -> list[np.ndarray]:
    """Return zero-copy views of the arrays serialized by ``encode``."""
    arrays, offset = [], 0
    while offset < len(encoded):
        type_code, ndim = struct.unpack_from("2q", encoded, offset)
        shape = struct.unpack_from(f"{ndim}q", encoded, offset + 16)
        offset += 8 * (2 + ndim)
        arrays.append(
            np.frombuffer(encoded, chr(type_code), math.prod(shape), offset).reshape(
                shape
            )
        )
        offset += arrays[-1].nbytes + -arrays[-1].nbytes % 8
    return arrays
