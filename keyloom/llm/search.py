"""Ranked lexical search using integer BM25 scores over a K2-treap index.

Each input partition is split into index shards of bounded size, called *grids*. A grid is a
term-document matrix, with a column per document and a row per term, that holds impact scores. Texts
and postings are never shuffled, so no term, source or group of duplicates becomes a hot key.

Queries are grouped into blocks of bounded size, and each block is run against each grid. A task
carries its top-k scores from one grid to the next to prune document ranges. The result is exact.
"""

import math
import string
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from keyloom.bounded import create_small_df
from keyloom.llm.batches import count_words, iter_byte_chunks, split_words
from keyloom.llm.corpus import select_id_and_text
from keyloom.llm.k2treap import TopKSearch, Level, Treap, build_levels
from keyloom.operators.lookup import lookup_join, row_bytes
from keyloom.storage import (
    ScratchTable,
    list_data_files,
    is_write_complete,
    checkpoint_with_metrics,
)

# Building a grid needs about 20 times the size of its texts in memory.
GRID_BYTES = 8 << 20
GRID_DOCUMENTS = 8192
BLOCK_BYTES = 1 << 20
# Maximum cells per treap traversal, which holds at most one per document and query term.
CELLS_PER_BATCH = 1 << 22
_MAX_CACHED_BLOCKS = 64

# Terms consist of ASCII letters, digits and any non-ASCII characters.
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()

_HEADER_SCHEMA = "n_documents bigint"
_GRIDS_SCHEMA = pa.schema(
    {
        "doc_ids": pa.list_(pa.int64()),
        "terms": pa.list_(pa.binary()),
        "frequencies": pa.list_(pa.int32()),
        "impacts": pa.list_(pa.int32()),
        "levels": pa.list_(pa.struct(dict.fromkeys(Level._fields, pa.binary()))),
    }
)


class Bm25(NamedTuple):
    """Fixed-point BM25 parameters: k1 in tenths and b in hundredths."""

    k1_tenths: int = 20
    b_percent: int = 50

    def norms(
        self, doc_lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return ``1 - b + b * length / mean length`` in hundredths. Python ints avoid overflow."""
        relative_lengths = (
            self.b_percent * doc_lengths.astype(object) * n_documents // n_terms
        )
        return 100 - self.b_percent + relative_lengths.astype(np.int64)

    def impacts(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return ``tf / (tf + k1 * norm)`` in millionths."""
        return 10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)


class SearchIndex(NamedTuple):
    """A materialized table of ``grids`` and the number of documents with at least one term."""

    grids: DataFrame
    n_documents: int


def build_index(
    documents: DataFrame, bm25: Bm25 = Bm25(), grid_bytes: int = GRID_BYTES
) -> SearchIndex:
    """Build a reusable search index over every term of every text.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null and
    empty texts have no terms and do not count as documents. All other rows do, including duplicates
    and rows with a null id. A text larger than ``grid_bytes`` gets its own grid.
    """

    @F.arrow_udf("bigint")
    def count_terms(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    count_words(chunk, _NORMALIZATION_TABLE)
                    for chunk in iter_byte_chunks(texts)
                ]
            )
        )

    def build_grids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_grid_chunks(batches, grid_bytes):
            yield from _build_grid(chunk, bm25, n_documents, n_terms)

    texts = select_id_and_text(documents)
    doc_lengths = texts.select(count_terms("text").alias("n"))
    [(n_documents, n_terms)] = doc_lengths.selectExpr(
        "count_if(n > 0)", "sum(n)"
    ).collect()
    grids = texts.mapInArrow(build_grids, from_arrow_schema(_GRIDS_SCHEMA))
    return SearchIndex(ScratchTable(grids, "search-index").rows, n_documents)


def save_index(index: SearchIndex, path: str) -> None:
    """Write an index to a new directory for other applications. The header is written last."""
    index.grids.write.parquet(path)
    header = create_small_df(
        index.grids.sparkSession, [(index.n_documents,)], _HEADER_SCHEMA
    )
    header.write.parquet(f"{path}/_header")


def load_index(spark: SparkSession, path: str) -> SearchIndex:
    """Load an index written by ``save_index``. Raise ``FileNotFoundError`` if it is incomplete."""
    if not is_write_complete(spark, f"{path}/_header"):
        raise FileNotFoundError(f"no complete search index lies at {path}")
    header = (
        spark.read.schema(_HEADER_SCHEMA)
        .parquet(*list_data_files(spark, f"{path}/_header"))
        .first()
    )
    return SearchIndex(
        spark.read.schema(from_arrow_schema(_GRIDS_SCHEMA)).parquet(path), *header
    )


def search(
    index: SearchIndex, items: DataFrame, k: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``(item_id, rank, doc_id, score)`` for the top ``k`` matches of each item's ``text``.

    The score is the sum of impact times weight over the item's distinct terms, where the weight is
    1000 times the inverse document frequency, rounded down. Only positive scores are returned. Ties
    are broken by ascending ``doc_id``, with nulls last.

    Rows with the same ``item_id``, including null, form one item. Items can be of any length. An
    item with no indexed terms returns no rows, as does every item if the index is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _compute_term_weights(index, items)
    queries, metrics = checkpoint_with_metrics(
        queries, size=F.zeroifnull(F.sum(row_bytes(queries)))
    )
    n_blocks = max(math.ceil(metrics["size"] / block_bytes), 1)
    blocks = queries.groupBy(
        F.expr(f"pmod(xxhash64(item_id), {n_blocks}) AS block")
    ).agg(F.expr("collect_list(struct(item_id, terms)) AS items"))
    grids = index.grids.withColumn(
        "block", F.expr(f"explode(sequence(0L, {n_blocks - 1}))")
    )
    grid_block_pairs = lookup_join(
        grids.drop("frequencies"), blocks, ["block"], size=metrics["size"]
    )

    schema = (
        StructType([items.schema["item_id"]]).add("doc_id", "long").add("score", "long")
    )
    hits = grid_block_pairs.mapInArrow(partial(_search_grids, k), schema.toNullable())
    # Each task emits its local top k. Rank in two stages to keep each item's final task small.
    hits = hits.withColumn("heat", F.expr("spark_partition_id() div 1024"))
    for partition_cols in ("item_id, heat", "item_id"):
        rank_expr = f"row_number() OVER (PARTITION BY {partition_cols} ORDER BY score DESC, doc_id NULLS LAST)"
        hits = hits.withColumn("rank", F.expr(rank_expr)).where(F.col("rank") <= k)
    return hits.select("item_id", "rank", "doc_id", "score")


def _iter_grid_chunks(
    batches: Iterator[pa.RecordBatch], grid_bytes: int
) -> Iterator[pa.Table]:
    """Regroup a partition's rows into chunks that each fit in one grid."""
    buffer, n_bytes, n_rows = [], 0, 0
    for batch in batches:
        start = 0
        for i, length in enumerate(
            pc.binary_length(batch["text"]).fill_null(0).to_pylist()
        ):
            if n_rows == GRID_DOCUMENTS or n_rows and n_bytes + length > grid_bytes:
                yield pa.Table.from_batches([*buffer, batch[start:i]])
                buffer, n_bytes, n_rows, start = [], 0, 0, i
            n_bytes, n_rows = n_bytes + length, n_rows + 1
        buffer.append(batch[start:])
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _build_grid(
    chunk: pa.Table, bm25: Bm25, n_documents: int, n_terms: int
) -> Iterator[pa.RecordBatch]:
    """Build a grid with columns sorted by id and rows by descending document frequency.

    This order groups the rare terms together, so most of their cells are empty.
    """
    chunk = chunk.sort_by("doc_id")
    words = split_words(chunk["text"].combine_chunks(), _NORMALIZATION_TABLE)
    if not len(words.codes):
        return
    columns, term_ids, term_freqs = words.tallies()
    doc_freqs = np.bincount(term_ids)
    term_order = np.argsort(-doc_freqs, kind="stable")
    norms = bm25.norms(np.bincount(words.rows), n_documents, n_terms)
    impacts, impact_ranks = np.unique_inverse(bm25.impacts(term_freqs, norms[columns]))
    levels = build_levels(np.argsort(term_order)[term_ids], columns, impact_ranks)
    terms = words.vocabulary.take(term_order).cast(pa.binary())
    fields = (
        chunk["doc_id"].combine_chunks(),
        terms,
        doc_freqs[term_order],
        impacts,
        levels,
    )
    list_arrays = [
        pa.ListArray.from_arrays(
            [0, len(values)], pa.array(values, list_type.value_type)
        )
        for values, list_type in zip(fields, _GRIDS_SCHEMA.types)
    ]
    yield pa.record_batch(list_arrays, schema=_GRIDS_SCHEMA)


def _compute_term_weights(index: SearchIndex, items: DataFrame) -> DataFrame:
    """Return ``(item_id, terms)``: each item's distinct indexed terms with their IDF weights."""
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    terms = F.regexp_extract_all(lowercased, F.lit(_TERM_PATTERN), 0).cast(
        "array<binary>"
    )
    query_terms = items.select("item_id", F.explode(terms).alias("term")).distinct()
    query_terms, metrics = checkpoint_with_metrics(
        query_terms, size=F.zeroifnull(F.sum(row_bytes(query_terms)))
    )

    grid_terms = index.grids.selectExpr(
        "inline(arrays_zip(terms, frequencies)) AS (term, df)"
    )
    matched_terms = lookup_join(
        grid_terms,
        query_terms.select("term").distinct(),
        ["term"],
        "left_semi",
        metrics["size"],
    )
    weight_expr = (
        f"floor(1000 * ln({2 * index.n_documents + 2}D / (2 * sum(df) + 1))) AS weight"
    )
    weights = matched_terms.groupBy("term").agg(F.expr(weight_expr))
    weighted_terms = lookup_join(query_terms, weights, ["term"], size=metrics["size"])
    return weighted_terms.groupBy("item_id").agg(
        F.expr("collect_list(struct(term, weight)) AS terms")
    )


def _search_grids(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each grid-block pair, yield the documents that enter an item's task-local top ``k``."""
    top_scores_by_block = {}
    for batch in batches:
        for pair in batch.to_struct_array():
            block, (item_ids, terms) = (
                pair["block"].as_py(),
                pair["items"].values.flatten(),
            )
            if (
                block not in top_scores_by_block
                and len(top_scores_by_block) == _MAX_CACHED_BLOCKS
            ):
                top_scores_by_block.popitem()
            top_scores = top_scores_by_block.setdefault(
                block, np.zeros((len(item_ids), k), np.int64)
            )
            for queries, scores in _scores(pair, terms, top_scores):
                columns = np.argsort(-scores, kind="stable")[:, :k]
                scores = np.take_along_axis(scores, columns, axis=1)
                top_scores[queries] = np.sort(np.hstack([top_scores[queries], scores]))[
                    :, -k:
                ]
                in_top_k = scores >= np.maximum(top_scores[queries, :1], 1)
                hits = {
                    "item_id": item_ids.take(queries[np.nonzero(in_top_k)[0]]),
                    "doc_id": pair["doc_ids"].values.take(columns[in_top_k]),
                    "score": scores[in_top_k],
                }
                yield pa.record_batch(hits)


def _scores(
    grid: pa.StructScalar, terms: pa.ListArray, top_scores: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of query indices and scores, pruning documents that cannot reach the top k."""
    levels = [Level(**level) for level in grid["levels"].as_py()]
    n_columns = len(grid["doc_ids"])
    treap = Treap(levels, grid["impacts"].values.to_numpy())
    flat_terms, weights = terms.flatten().flatten()
    rows = pc.index_in(flat_terms, grid["terms"].values)
    query_indices = pc.list_parent_indices(terms).filter(rows.is_valid()).to_numpy()
    rows, weights = (
        rows.drop_null().to_numpy(),
        weights.filter(rows.is_valid()).to_numpy(),
    )
    query_lengths = np.bincount(query_indices, minlength=len(terms))
    query_starts = np.cumsum(query_lengths) - query_lengths
    max_terms = CELLS_PER_BATCH // n_columns

    def score_queries(
        queries: np.ndarray, positions: np.ndarray, scores_to_beat: np.ndarray
    ) -> np.ndarray:
        term_indices = np.minimum(
            query_starts[queries, None] + positions, len(rows) - 1
        )
        padded_weights = np.where(
            positions < query_lengths[queries, None], weights[term_indices], 0
        )
        return TopKSearch(
            treap, n_columns, rows[term_indices], padded_weights, scores_to_beat
        ).scores()

    pending = np.argsort(-query_lengths)[: np.count_nonzero(query_lengths)]
    while len(pending):
        positions = np.arange(query_lengths[pending[0]])
        queries, pending = np.split(pending, [max(max_terms // len(positions), 1)])
        if len(positions) <= max_terms:
            yield queries, score_queries(queries, positions, top_scores[queries])
        else:
            # Partial scores of a very long query cannot be used for pruning, so score all documents.
            chunks = np.split(positions, range(max_terms, len(positions), max_terms))
            yield queries, sum(
                score_queries(queries, chunk, np.zeros((1, n_columns), int))
                for chunk in chunks
            )
