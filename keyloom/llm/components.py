"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join, so no task has to hold a whole component or adjacency list
in memory. The number of steps is O(log^2 n) for a component of n nodes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.operators.lookup import lookup_join
from keyloom.storage import checkpoint

EDGES_SCHEMA = "node bigint, peer bigint"

_EDGE_BYTES = 32


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Compute ``(node, root)`` for every non-root node in a graph of ``(node, peer)`` edges.

    ``root`` is the smallest node in the component. Self-loops, duplicates and nulls are ignored.
    """
    endpoint_cols = F.greatest("node", "peer").alias("node"), F.least(
        "node", "peer"
    ).alias("peer")
    canonical_edges = input_edges.select(*endpoint_cols).where("node > peer").distinct()
    edges = checkpoint(canonical_edges.mapInArrow(_contract_batches, EDGES_SCHEMA))
    while not _is_star_forest(edges):
        size_bytes = _EDGE_BYTES * edges.count()
        edges = checkpoint(
            _small_star(checkpoint(_large_star(edges, size_bytes)), size_bytes)
        )
    return edges.withColumnRenamed("peer", "root")


def build_star_edges(nodes: np.ndarray, peers: np.ndarray) -> pa.RecordBatch:
    """Reduce an edge list to one edge from each non-root node to its component's smallest node."""
    node_ids, endpoints = np.unique(np.concatenate([nodes, peers]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(node_ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
    roots = node_ids[parents]
    return pa.record_batch(
        {"node": node_ids[node_ids != roots], "peer": roots[node_ids != roots]}
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield build_star_edges(batch["node"].to_numpy(), batch["peer"].to_numpy())


def _large_star(edges: DataFrame, size_bytes: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_peers = edges.groupBy(F.col("node").alias("peer")).agg(
        F.min("peer").alias("lowest")
    )
    joined_df = lookup_join(edges, min_peers, ["peer"], "left", size_bytes)
    return joined_df.select("node", F.coalesce("lowest", "peer").alias("peer"))


def _small_star(edges: DataFrame, size_bytes: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_peers = edges.groupBy("node").agg(F.min("peer").alias("lowest"))
    joined_df = lookup_join(edges, min_peers, ["node"], size=size_bytes)
    return joined_df.selectExpr(
        "if(peer = lowest, node, peer) AS node", "lowest AS peer"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, peer, false) AS (name, upper)")
    degrees = endpoints.groupBy("name").agg(
        F.count("*").alias("degree"), F.max("upper").alias("upper")
    )
    return degrees.where("upper AND degree > 1").count() == 0
