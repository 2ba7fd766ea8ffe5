"""Sparse tree all-reduce: sum columns over all shards and send each shard the sums for its features.

Level 0 holds the shards. Each higher level merges ``fan_in`` *subtrees* of the level below, until
only one is left. A subtree's features are partitioned into as many *blocks* as their number
requires, with one node per block. A node therefore has at most ``fan_in`` senders and holds a
bounded number of weights, and the message count per sweep is linear in the number of shards.

Features are identified by a key, which is a reversible hash of their index. A block is a key range,
and therefore a contiguous slice of any array sorted by key.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from keyloom.training.messages import TreeMessage

# An odd number near 2^64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Sender ID for messages that do not come from a shard and need no reply.
EXTERNAL_NODE = -1
# A node merges its buffered messages once their sums reach this many bytes.
MAX_PENDING_BYTES = 8 << 20


def indices_to_keys(indices: np.ndarray) -> np.ndarray:
    return indices.astype(np.uint64) * np.uint64(_HASH_MULTIPLIER)


def keys_to_indices(keys: np.ndarray) -> np.ndarray:
    return (keys * np.uint64(pow(_HASH_MULTIPLIER, -1, 2**64))).astype(np.int64)


class Tree(NamedTuple):
    """One aggregation tree per group. Each subtree at a level has ``2**block_bits[level]`` blocks.

    A node's ID within its level is ``(subtree * n_blocks + block) * n_groups + group``.
    """

    n_shards: int
    n_groups: int
    fan_in: int
    block_bits: tuple[int, ...]

    @classmethod
    def over(
        cls,
        n_shards: int,
        n_groups: int,
        fan_in: int,
        shard_blocks: float,
        model_blocks: float,
    ) -> "Tree":
        """Build a tree given the maximum number of blocks per shard and for the whole model."""
        bits = [0]
        while len(bits) == 1 or fan_in ** (len(bits) - 1) < n_shards:
            n_blocks = min(model_blocks, shard_blocks * fan_in ** len(bits))
            bits.append(math.ceil(math.log2(max(n_blocks, 1))))
        return cls(n_shards, n_groups, fan_in, tuple(bits))

    @property
    def height(self) -> int:
        return len(self.block_bits) - 1

    def n_nodes(self, level: int) -> int:
        n_subtrees = math.ceil(self.n_shards / self.fan_in**level)
        return (n_subtrees << self.block_bits[level]) * self.n_groups

    def blocks(self, level: int, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(1)).astype(np.int64) >> 63 - self.block_bits[level]

    def send_up(
        self, level: int, node: int, keys: np.ndarray, sums: np.ndarray
    ) -> list[TreeMessage]:
        """Split a node's sums into one message per parent node that owns any of its features."""
        position, group = divmod(node, self.n_groups)
        subtree = (position >> self.block_bits[level]) // self.fan_in
        bits = self.block_bits[level + 1]
        blocks = self.blocks(level + 1, keys)
        bounds = [0, *np.flatnonzero(np.diff(blocks)) + 1, len(keys)]
        parents = (
            (subtree << bits | int(blocks[i])) * self.n_groups + group
            for i in bounds[:-1]
        )
        return [
            TreeMessage(parent, node, keys[start:stop], sums[:, start:stop])
            for parent, start, stop in zip(parents, bounds, bounds[1:])
        ]


def sum_by_key(messages: Sequence[TreeMessage]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys in a node's messages and the sums for each key."""
    keys = np.sort(
        np.concatenate([message.keys for message in messages]), kind="stable"
    )
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    sums = np.zeros((len(messages[0].sums), len(keys)), messages[0].sums.dtype)
    for message in messages:
        positions = np.searchsorted(keys, message.keys)
        for total, partial_sum in zip(sums, message.sums):
            np.add.at(total, positions, partial_sum)
    return keys, sums


class AggregatedMessages(NamedTuple):
    """The sums of a node's messages. ``requests`` holds those messages with keys but no sums."""

    node: int
    keys: np.ndarray
    sums: np.ndarray
    requests: list[TreeMessage]


def aggregate_messages(messages: Iterable[TreeMessage]) -> AggregatedMessages:
    """Sum a node's messages incrementally, with exactly the result of one ``sum_by_key`` call."""
    requests, pending, pending_bytes = [], [], 0
    for message in messages:
        if pending_bytes >= MAX_PENDING_BYTES:
            pending = [TreeMessage(message.node, EXTERNAL_NODE, *sum_by_key(pending))]
            pending_bytes = 0
        # Copy the keys, since a view would keep the whole message in memory.
        requests.append(TreeMessage(message.node, message.sender, message.keys.copy()))
        pending.append(message)
        pending_bytes += message.sums.nbytes
    return AggregatedMessages(requests[0].node, *sum_by_key(pending), requests)


def concat_messages(messages: Sequence[TreeMessage]) -> TreeMessage:
    """Concatenate messages for consecutive blocks into a single message."""
    _, _, keys, sums, totals = zip(*messages)
    return TreeMessage(
        *messages[0][:2], np.concatenate(keys), np.hstack(sums), sum(totals)
    )


def hand_down(
    requests: Sequence[TreeMessage],
    keys: np.ndarray,
    sums: np.ndarray,
    *totals: np.ndarray
) -> Iterator[TreeMessage]:
    """Reply to each request that a node received with the final ``sums`` for the requested keys."""
    for node, sender, requested_keys, *_ in requests:
        if sender != EXTERNAL_NODE:
            requested_sums = sums.take(
                np.searchsorted(keys, requested_keys), axis=1, mode="wrap"
            )
            yield TreeMessage(sender, node, requested_keys, requested_sums, *totals)
            totals = ()
