"""Join annotations, such as what to remove, onto corpus rows without shuffling the texts.

Annotations that are too large to broadcast are written to the shared scratch directory, partitioned
by the *origin* of their rows: a chunk of consecutive rows in one Parquet file. The task that reads
a chunk then loads only that chunk's annotations. An origin depends only on a row's position in its
file, so it is stable across task retries and split sizes.
"""

import re
from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyloom.operators.lookup import can_broadcast, lookup_join, row_bytes
from keyloom.storage import get_qualified_uri, checkpoint_with_metrics, new_scratch_path

# A task holds the annotations for one chunk of this many rows, plus those for its current batch.
ROWS_PER_CHUNK = 1 << 16

# After any other plan node, such as a join or deduplication, a row may not have a stable origin.
_ROW_WISE_PLAN_NODES = ("Project", "Filter", "SubqueryAlias")


def get_origin_columns(documents: DataFrame) -> list[Column]:
    """Return ``[origin]`` if the rows are read directly from Parquet files, otherwise ``[]``."""
    node = documents._jdf.queryExecution().analyzed()
    while node.nodeName() in _ROW_WISE_PLAN_NODES:
        node = node.child()
    if node.nodeName() != "LogicalRelation":
        return []
    try:
        metadata = documents.metadataColumn("_metadata")
    except AnalysisException:
        return []
    if "row_index" not in documents.select(metadata).schema[0].dataType.names:
        return []
    return [
        F.xxhash64(
            metadata.file_path, F.floor(metadata.row_index / ROWS_PER_CHUNK)
        ).alias("origin")
    ]


def attach_annotations(
    df: DataFrame, annotations: DataFrame, row_origins: DataFrame
) -> DataFrame:
    """Left-join the ``note`` column of ``annotations`` onto ``df`` by ``identity``.

    ``row_origins`` must contain the ``identity`` and ``origin`` of every annotated row. ``df`` is
    shuffled only if the annotations are too large to broadcast and cannot be looked up by origin,
    either because ``df`` has no ``origin`` column or because PyArrow has no file system for the
    scratch directory. The result is the same in every case.
    """
    spark = df.sparkSession
    annotations, metrics = checkpoint_with_metrics(
        annotations, size=F.zeroifnull(F.sum(row_bytes(annotations)))
    )
    path = new_scratch_path(spark, "notes")
    uri = re.sub(r"\As3[an]:", "s3:", get_qualified_uri(spark, path))
    if (
        can_broadcast(spark, metrics["size"])
        or "origin" not in df.columns
        or not _is_path_accessible(uri)
    ):
        return lookup_join(df, annotations, ["identity"], "left", metrics["size"])

    key = F.col("identity").cast("string").alias("key")
    with_origin = (
        row_origins.select("identity", "origin")
        .distinct()
        .join(annotations.hint("merge"), "identity")
    )
    lookup_df = with_origin.select("origin", key, "note")
    lookup_df.repartition("origin").write.partitionBy("origin").parquet(path)
    return df.withColumn(
        "note",
        _lookup_annotations(key, uri, lookup_df.drop("origin").schema.toNullable()),
    )


def _is_path_accessible(uri: str) -> bool:
    try:
        FileSystem.from_uri(uri)
    except (pa.ArrowException, OSError):
        return False
    return True


def _lookup_annotations(key: Column, uri: str, schema: StructType) -> Column:
    arrow_schema = to_arrow_schema(schema)

    @F.arrow_udf(schema["note"].dataType)
    def fetch_annotations(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        read_chunk = lru_cache(maxsize=1)(
            partial(_read_chunk_annotations, *FileSystem.from_uri(uri), arrow_schema)
        )
        for origins, keys in batches:
            annotations = pa.concat_tables(
                map(read_chunk, origins.unique().to_pylist())
            )
            yield annotations["note"].take(
                pc.index_in(keys, annotations["key"])
            ).combine_chunks()

    # Mark the UDF nondeterministic so the optimiser does not re-run it for each use of the column.
    return fetch_annotations.asNondeterministic()("origin", key)


def _read_chunk_annotations(
    files: FileSystem, folder: str, layout: pa.Schema, origin: int
) -> pa.Table:
    """Read the annotations for one chunk.

    Raises if ``_SUCCESS`` is missing, so that a directory the executor cannot see is not mistaken
    for a chunk with no annotations.
    """
    success_marker, partition_dir = files.get_file_info(
        [f"{folder}/_SUCCESS", f"{folder}/origin={origin}"]
    )
    if success_marker.type == FileType.NotFound:
        raise FileNotFoundError(f"this executor finds no finished notes in {folder}")
    if partition_dir.type == FileType.NotFound:
        return layout.empty_table()
    return pq.read_table(
        partition_dir.path, schema=layout, filesystem=files, use_threads=False
    )
