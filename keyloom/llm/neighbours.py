"""Exact k-nearest-neighbour search using a block matrix join on int8-quantised vectors.

Queries and candidates are hash-partitioned into blocks of bounded size, and each pair of blocks is
a tile. Within a tile, dot products of int8 codes estimate every distance to within the two vectors'
quantisation errors. Only pairs whose lower bound could still place them in a query's top k are
recomputed from the original vectors, so the result matches a brute-force search. The sorted
per-tile results are combined with a heap merge.
"""

import heapq
import math
from itertools import islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

# Vector components per block (32 MB as doubles).
BLOCK_VALUES = 1 << 22
# Maximum number of neighbour lists merged at once for a single query.
FAN_IN = 256

_NEIGHBOURS_TYPE = pa.list_(
    pa.struct([("distance", pa.float64()), ("vec_id", pa.int64())])
)
_NEIGHBOUR_LISTS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("block", pa.int64()), ("nearest", _NEIGHBOURS_TYPE)]
)
_QUERIES_PER_BATCH = 256
_CANDIDATES_PER_BATCH = 2048
_VALUES_PER_BATCH = 1 << 20
_MAX_INT8_CODE = 127
# Upper bound on the rounding error of an estimated distance, relative to the vector's norm.
_ROUNDING_TOLERANCE = 1e-6


class Block(NamedTuple):
    """Vectors and their int8 codes. ``scales * codes`` is within ``errors`` of each vector."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    squares: np.ndarray
    errors: np.ndarray

    def parts(self, size: int) -> list["Block"]:
        starts = range(0, len(self.ids), size)
        return [
            Block(*(column[start : start + size] for column in self))
            for start in starts
        ]


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_values: int = BLOCK_VALUES,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return each query's ``k`` nearest candidates as ``(query_id, rank, vec_id, distance)``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Ranks start at 1. Distance is Euclidean,
    in double precision, and ties are broken by the smaller id. A query never matches its own id or
    a vector of a different dimension; it gets fewer rows, or none, if too few candidates remain.

    Rows are dropped if their id is null or their vector is null, empty, all zeros or has a null or
    non-finite component. Duplicate ids are deduplicated, keeping the same vector on every run.
    If either input is empty, the result is empty.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    spark = queries.sparkSession
    n_rows = _block_count(queries, block_values)
    min_cols = math.ceil(spark.sparkContext.defaultParallelism / n_rows)
    n_cols = max(_block_count(candidates, block_values), min_cols)
    n_tasks = min(n_rows * n_cols, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def group_by_tile(
        vectors: DataFrame, axis: str, n_blocks: int, other_axis: str, n_copies: int
    ) -> GroupedData:
        replicated = vectors.selectExpr(
            "*",
            f"pmod(xxhash64(id), {n_blocks}) AS {axis}",
            f"explode(sequence(0L, {n_copies - 1})) AS {other_axis}",
        )
        with_tile = replicated.selectExpr(f"i * {n_cols} + j AS tile", "id", "vector")
        with_task = with_tile.withColumn("task", F.expr(f"int(tile % {n_tasks})"))
        return with_task.repartitionById(n_tasks, "task").groupBy("task", "tile")

    def search_tile(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        return _search_tile(left, right, key[1].as_py() % n_cols, k)

    query_tiles = group_by_tile(queries, "i", n_rows, "j", n_cols)
    tiles = query_tiles.cogroup(group_by_tile(candidates, "j", n_cols, "i", n_rows))
    top_k = tiles.applyInArrow(search_tile, from_arrow_schema(_NEIGHBOUR_LISTS_SCHEMA))
    n_lists = n_cols
    while n_lists > 1:
        groups = top_k.groupBy("query_id", F.expr(f"block div {fan_in}").alias("block"))
        collected = groups.agg(F.collect_list("nearest").alias("lists"))
        top_k = collected.select(
            "query_id", "block", _merge_top_k("lists", k).alias("nearest")
        )
        n_lists = math.ceil(n_lists / fan_in)
    ranked = top_k.select("query_id", F.posexplode_outer("nearest")).where(
        "pos IS NOT NULL"
    )
    return ranked.selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_id", "col.distance"
    )


def quantise(ids: np.ndarray, vectors: np.ndarray) -> Block:
    """Quantise each vector to int8, mapping its largest absolute component to the maximum code."""
    scales = np.maximum(
        np.abs(vectors).max(axis=1) / _MAX_INT8_CODE, np.finfo(float).tiny
    )
    codes = np.rint(vectors / scales[:, None]).astype(np.int8)
    dequantised = codes * scales[:, None]
    squared_norms = np.square(dequantised).sum(axis=1)
    errors = np.linalg.norm(
        vectors - dequantised, axis=1
    ) + _ROUNDING_TOLERANCE * np.sqrt(squared_norms)
    return Block(ids, vectors, codes, scales, squared_norms, errors)


def distance_bounds(queries: Block, candidates: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on all distances, using the codes and triangle inequality."""
    # BLAS only multiplies floats, so use a float type that holds every dot product exactly.
    dtype = (
        np.float32
        if queries.codes.shape[1] * _MAX_INT8_CODE**2 < 1 << 24
        else np.float64
    )
    dot_products = queries.codes.astype(dtype) @ candidates.codes.astype(dtype).T
    squared_distances = dot_products * np.outer(-2 * queries.scales, candidates.scales)
    squared_distances += queries.squares[:, None] + candidates.squares
    estimates = np.sqrt(np.maximum(squared_distances, 0))
    max_error = queries.errors[:, None] + candidates.errors
    return estimates - max_error, estimates + max_error


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    renamed = vectors.selectExpr("bigint(vec_id) AS id", "embedding AS vector")
    return renamed.where(
        f"id IS NOT NULL AND exists(vector, x -> x != 0) AND {is_finite}"
    )


def _block_count(vectors: DataFrame, block_values: int) -> int:
    [(n_values,)] = vectors.selectExpr("sum(size(vector))").collect()
    return max(1, math.ceil((n_values or 0) / block_values))


def _search_tile(
    queries: pa.Table, candidates: pa.Table, block_id: int, k: int
) -> pa.Table:
    results = []
    for dim in pc.unique(pc.list_value_length(queries["vector"])).to_pylist():
        ids, vectors = _to_sorted_matrix(candidates, dim)
        # Among duplicate vectors only the k smallest ids can rank. Keep one extra in case the
        # query's own id is among them.
        is_first = np.r_[True, (vectors[1:] != vectors[:-1]).any(axis=1)][: len(ids)]
        is_eligible = (
            np.arange(len(ids)) - np.flatnonzero(is_first)[np.cumsum(is_first) - 1] <= k
        )
        candidate_batches = quantise(ids[is_eligible], vectors[is_eligible]).parts(
            _CANDIDATES_PER_BATCH
        )
        for batch in quantise(*_to_sorted_matrix(queries, dim)).parts(
            _QUERIES_PER_BATCH
        ):
            columns = [
                batch.ids,
                np.full(len(batch.ids), block_id),
                _search_top_k(batch, candidate_batches, k),
            ]
            results.append(pa.record_batch(columns, schema=_NEIGHBOUR_LISTS_SCHEMA))
    return pa.Table.from_batches(results, _NEIGHBOUR_LISTS_SCHEMA)


def _to_sorted_matrix(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and vectors of dimension ``dim``, with equal vectors adjacent in id order."""
    dims = pc.list_value_length(table["vector"])
    lower_dim_ids = table["id"].filter(pc.less(dims, dim))
    table = table.filter(
        pc.and_not(pc.equal(dims, dim), pc.is_in(table["id"], lower_dim_ids))
    )
    table = table.sort_by("id")
    vectors = pc.list_flatten(table["vector"]).to_numpy().astype(float).reshape(-1, dim)
    order = np.argsort(vectors.view(f"V{8 * dim}").ravel(), kind="stable")
    ids = table["id"].to_numpy()
    order = order[np.sort(np.unique(ids[order], return_index=True)[1])]
    return ids[order], vectors[order]


def _search_top_k(
    queries: Block, candidate_batches: list[Block], k: int
) -> pa.ListArray:
    """Return each query's ``k`` nearest candidates across all batches, sorted by distance."""
    query_idx = np.empty(0, np.int64)
    ids = np.empty(0, np.int64)
    distances = np.empty(0)
    thresholds = np.full(len(queries.ids), np.inf)
    for batch in candidate_batches:
        lower, upper = distance_bounds(queries, batch)
        is_self_match = queries.ids[:, None] == batch.ids
        if len(batch.ids) >= k and np.isinf(thresholds).any():
            upper[is_self_match] = np.inf
            thresholds = np.fmin(
                thresholds, np.partition(upper, k - 1, axis=1)[:, k - 1]
            )
        rows, columns = np.nonzero(~(is_self_match | (lower > thresholds[:, None])))
        query_idx = np.r_[query_idx, rows]
        ids = np.r_[ids, batch.ids[columns]]
        distances = np.r_[distances, _compute_distances(queries, rows, batch, columns)]
        order = np.lexsort((ids, distances, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        kth = order[ranks == k - 1]
        top_k = order[ranks < k]
        thresholds[query_idx[kth]] = distances[kth]
        query_idx = query_idx[top_k]
        ids = ids[top_k]
        distances = distances[top_k]
    offsets = np.searchsorted(query_idx, np.arange(len(queries.ids) + 1)).astype(
        np.int32
    )
    neighbours = pa.StructArray.from_arrays(
        [distances, ids], fields=list(_NEIGHBOURS_TYPE.value_type)
    )
    return pa.ListArray.from_arrays(offsets, neighbours)


def _compute_distances(
    left: Block, left_idx: np.ndarray, right: Block, right_idx: np.ndarray
) -> np.ndarray:
    distances = np.empty(len(left_idx))
    batch_size = math.ceil(_VALUES_PER_BATCH / left.vectors.shape[1])
    for start in range(0, len(left_idx), batch_size):
        batch = slice(start, start + batch_size)
        diffs = left.vectors[left_idx[batch]] - right.vectors[right_idx[batch]]
        distances[batch] = np.sqrt(np.square(diffs).sum(axis=1))
    return distances


def _merge_top_k(lists_col: str, k: int) -> Column:
    @F.arrow_udf(from_arrow_type(_NEIGHBOURS_TYPE))
    def merge_by_heap(groups: pa.Array) -> pa.Array:
        sort_key = itemgetter("distance", "vec_id")
        merged = (heapq.merge(*group.as_py(), key=sort_key) for group in groups)
        return pa.array(
            [list(islice(neighbours, k)) for neighbours in merged], _NEIGHBOURS_TYPE
        )

    return merge_by_heap(lists_col)
