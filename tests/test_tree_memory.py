"""Tests that a tree node never holds all its messages in memory during aggregation or scatter."""

import tracemalloc
from functools import partial

import numpy as np
from pyspark.sql import functions as F

from keyloom.session import get_non_adaptive_session
from keyloom.training import consensus, messages, tree, visits
from keyloom.training.messages import TreeMessage
from keyloom.training.problem import FAN_IN
from keyloom.training.tree import Tree


def generate_messages(n_keys: int, n_sums: int):
    for sender in range(FAN_IN):
        keys = np.arange(sender, sender + n_keys, dtype=np.uint64)
        sums = np.random.default_rng(sender).random((n_sums, n_keys), np.float32)
        yield TreeMessage(0, sender, keys, sums)


def test_node_aggregates_messages_incrementally():
    tracemalloc.start()
    aggregated = tree.aggregate_messages(generate_messages(20_000, 75))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    all_messages = list(generate_messages(20_000, 75))
    keys, sums = tree.sum_by_key(all_messages)
    assert np.array_equal(aggregated.keys, keys) and np.array_equal(
        aggregated.sums, sums
    )
    assert peak_bytes < sum(message.sums.nbytes for message in all_messages) / 2


def test_node_emits_one_message_per_batch():
    assert [
        len(batch) for batch in messages.table(generate_messages(10, 3)).to_batches()
    ] == [1] * FAN_IN


def test_node_receives_messages_in_small_batches(spark, monkeypatch):
    original_stream = messages.stream

    def checked_stream(batches):
        for batch in batches:
            if batch.nbytes > 8e6:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from original_stream([batch])

    monkeypatch.setattr(messages, "stream", checked_stream)
    messages_df = get_non_adaptive_session(spark).createDataFrame(
        messages.table(generate_messages(5000, 60))
    )
    reply_fn = partial(visits.answer, lambda sums: (sums,))
    assert (
        consensus._reduce_at_nodes(
            messages_df.repartitionById(2, "node"), reply_fn
        ).count()
        == FAN_IN
    )


def test_scatter_rereads_only_message_keys(spark, monkeypatch):
    def count_sums(received, *_):
        for msg in received:
            yield TreeMessage(
                msg.sender, msg.node, msg.keys, np.array([[msg.sums.size]])
            )

    monkeypatch.setattr(consensus, "hand_down", count_sums)
    topology = Tree(2 * FAN_IN, 1, FAN_IN, (0, 0, 0))
    messages_df = get_non_adaptive_session(spark).createDataFrame(
        messages.table(generate_messages(10, 3))
    )
    states_df = messages_df.agg(
        F.expr("named_struct('outbox', collect_list(struct(*))) AS state")
    )
    reply_fn = partial(visits.answer, lambda sums: (sums,))
    inboxes_df = consensus._scatter_down_tree(
        consensus._aggregate_up_tree(states_df, topology), topology, reply_fn
    )

    replies = messages.read(inboxes_df.selectExpr("inline(inbox)").toArrow())
    assert [msg.keys.tolist() for msg in replies] == [
        msg.keys.tolist() for msg in generate_messages(10, 3)
    ]
    assert [msg.sums.item() for msg in replies] == [0] * FAN_IN


def test_sparse_sums_serialize_compactly_and_losslessly():
    sums = np.maximum(
        np.random.default_rng(0).random((18, 50_000), np.float32) - 0.8, 0
    )
    message = TreeMessage(
        3, 5, np.arange(50_000, dtype=np.uint64), sums, np.array([0.1, 7.0])
    )
    serialized = messages.table([message])
    [deserialized] = messages.read(serialized)
    assert all(map(np.array_equal, deserialized, message))
    assert serialized.nbytes < sums.nbytes / 2
