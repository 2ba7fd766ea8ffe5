"""Near-duplicate detection with SimHash (Charikar, 2002) and Golay-code blocking keys.

Texts are read once and never shuffled. Fingerprints are deduplicated, each distinct fingerprint is
expanded into its blocking keys, and a sorted pass generates and verifies candidate pairs that share
a key. No pair within the distance is missed. Skewed buckets are split further using the pigeonhole
principle, so the work per task stays bounded regardless of the number of near-duplicates.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import chain, islice, repeat, tee

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm import golay
from keyloom.llm.batches import iter_text_bytes
from keyloom.llm.components import EDGES_SCHEMA, connected_components, build_star_edges
from keyloom.llm.corpus import wrap_rows, document_key, select_id_and_text, unwrap_rows
from keyloom.llm.golay import generate_blocking_keys, select_canonical_keys
from keyloom.llm.notes import get_origin_columns, attach_annotations
from keyloom.operators.lookup import lookup_join
from keyloom.storage import ScratchTable, checkpoint, checkpoint_with_metrics

SEED = 42
# Up to this size, comparing a bucket's fingerprints is cheaper than shuffling them again.
BUCKET_ROWS = 8192

_BUCKET_COLUMNS = ["key", "part"]
# Skew is detected on a sample, in which a bucket at the size limit has about this many rows.
_PROBE_SAMPLE_ROWS = 64
_HASHES_PER_BATCH = 1 << 15
_PAIRS_PER_BATCH = 1 << 18
_TEXT_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text as a signed integer.

    The text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes, duplicates included. A text shorter than one shingle
    is treated as a single shingle; a null text or one without words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        digests = b"".join(
            _simhash(text, shingle_words) for text in iter_text_bytes(texts)
        )
        return pa.array(np.frombuffer(digests, np.int64))

    return simhash(text)


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every input row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the row's connected component. Null and empty texts
    share fingerprint 0 and are matched like any other text. Duplicate rows are preserved. Null ids
    are skipped, so ``component_id`` is null only if every id in the component is null. Texts are
    never truncated, and empty input returns no rows.
    """
    components = _assign_components(documents, shingle_words, max_distance, bucket_rows)
    return components.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``find_near_duplicates`` component.

    The row with the smallest id is kept. Ties are broken by content, and exact duplicates are
    returned once. Empty input returns no rows.
    """
    origin_columns = get_origin_columns(documents)
    components = _assign_components(
        documents, shingle_words, max_distance, BUCKET_ROWS, *origin_columns
    )
    clustered = components.where("leader IS NOT NULL")
    duplicates = (
        clustered.groupBy("identity", "leader")
        .count()
        .where("identity != leader OR count > 1")
    )
    annotations, metrics = checkpoint_with_metrics(
        duplicates.selectExpr("identity", "identity = leader AS note"),
        n_repeated=F.count_if("note"),
    )
    annotated = attach_annotations(
        wrap_rows(documents, document_key(), *origin_columns), annotations, clustered
    )
    annotated = annotated.withColumnRenamed("note", "leads")
    deduplicated = annotated.where("leads IS NULL").select("row")
    if metrics["n_repeated"]:
        tied_leaders = annotated.where("leads").groupBy("identity")
        deduplicated = deduplicated.union(
            tied_leaders.agg(F.min_by("row", F.to_json("row")).alias("row")).select(
                "row"
            )
        )
    return unwrap_rows(deduplicated)


def find_similarity_edges(
    fingerprints: DataFrame, max_distance: int = 3, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return ``(node, peer)`` edges between distinct ``fingerprint`` values.

    The edges form the same connected components as the full set of pairs within ``max_distance``
    bits, using fewer rows.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"the distance must be from 0 to {golay.MAX_DISTANCE} bits")
    entries = _split_skewed_buckets(fingerprints, max_distance, bucket_rows)
    sorted_entries = entries.repartition(*_BUCKET_COLUMNS).sortWithinPartitions(
        *_BUCKET_COLUMNS
    )
    return sorted_entries.mapInArrow(
        partial(_verify_buckets, max_distance), EDGES_SCHEMA
    )


def _assign_components(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    bucket_rows: int,
    *extra_columns: Column,
) -> DataFrame:
    """Assign each row a component. ``leader`` is its minimum identity, or null for a singleton."""
    fingerprint_column = fingerprint("text", shingle_words).alias("fingerprint")
    hashed = select_id_and_text(documents).select(
        "doc_id", document_key(), fingerprint_column, *extra_columns
    )
    fingerprints = ScratchTable(hashed, "simhash").rows
    aggregated = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("component_id"),
        F.min("identity").alias("leader"),
        F.count("*").alias("copies"),
    )
    distinct_fingerprints = checkpoint(aggregated)
    roots = connected_components(
        find_similarity_edges(distinct_fingerprints, max_distance, bucket_rows)
    )
    members = roots.selectExpr(
        "explode(array(node, root)) AS fingerprint", "root"
    ).distinct()
    clustered = checkpoint(
        distinct_fingerprints.join(members, "fingerprint", "left")
        .where("copies > 1 OR root IS NOT NULL")
        .withColumn("root", F.coalesce("root", "fingerprint"))
    )
    leaders = clustered.groupBy("root").agg(
        F.min("component_id").alias("component_id"), F.min("leader").alias("leader")
    )
    labels = checkpoint(
        lookup_join(clustered.select("fingerprint", "root"), leaders, ["root"]).drop(
            "root"
        )
    )
    labeled = lookup_join(fingerprints, labels, ["fingerprint"], "left")
    return labeled.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = chain.from_iterable(
        chunk[0].lower().split() for chunk in _TEXT_CHUNK_PATTERN.finditer(text)
    )
    first_words = list(islice(words, shingle_words))
    word_iterators = tee(chain(first_words, words), len(first_words))
    shingles = zip(
        *(
            islice(iterator, offset, None)
            for offset, iterator in enumerate(word_iterators)
        )
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(hash_batch := np.fromiter(islice(hashes, _HASHES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hash_batch)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _split_skewed_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return ``(key, part, fingerprint)``, limiting each bucket to roughly ``bucket_rows`` rows.

    Sampling only determines which buckets are split and on which bits. Results remain exact.
    """
    sample_interval = max(1, bucket_rows // _PROBE_SAMPLE_ROWS)
    entries = _explode_blocking_keys(fingerprints)
    sample = _explode_blocking_keys(
        fingerprints.where(F.pmod(F.xxhash64("fingerprint"), sample_interval) == 0)
    )
    varying_bits = (
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying")
    )
    while True:
        bucket_sizes = sample.groupBy(*_BUCKET_COLUMNS).agg(
            F.count("*").alias("size"), varying_bits
        )
        skewed = bucket_sizes.where(
            F.col("size") > max(bucket_rows // sample_interval, 2**max_distance)
        )
        masks = checkpoint(
            skewed.select(
                *_BUCKET_COLUMNS, _split_bits_into_masks("varying", max_distance + 1)
            )
        )
        if masks.count() == 0:
            return entries
        entries = _split(lookup_join(entries, masks, _BUCKET_COLUMNS, "left"))
        sample = checkpoint(_split(lookup_join(sample, masks, _BUCKET_COLUMNS)))


def _explode_blocking_keys(fingerprints: DataFrame) -> DataFrame:
    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, source_fingerprints = generate_blocking_keys(
                batch["fingerprint"].to_numpy()
            )
            yield pa.record_batch({"key": keys, "fingerprint": source_fingerprints})

    schema = "key bigint, fingerprint bigint"
    entries = fingerprints.select("fingerprint").mapInArrow(explode_batches, schema)
    return entries.withColumn("part", F.lit(0).cast("bigint"))


def _split_bits_into_masks(bits_column: str, n_masks: int) -> Column:
    """Distribute a column's set bits round-robin into an array of disjoint ``masks``."""
    set_bits = f"filter(transform(sequence(0, 63), n -> {bits_column} & shiftleft(1L, n)), bit -> bit != 0)"
    assigned_bits = f"filter({set_bits}, (bit, turn) -> turn % {n_masks} = hand)"
    mask = f"aggregate({assigned_bits}, 0L, (mask, bit) -> mask | bit)"
    return F.expr(f"transform(sequence(0, {n_masks - 1}), hand -> {mask})").alias(
        "masks"
    )


def _split(entries: DataFrame) -> DataFrame:
    """Replicate entries into one sub-bucket per mask. Close pairs match under at least one mask."""
    parts = "transform(masks, mask -> xxhash64(part, mask, fingerprint & mask))"
    return entries.selectExpr(
        "key", "fingerprint", f"explode(nvl({parts}, array(part))) AS part"
    )


def _verify_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Self-join sorted entries within each bucket, keeping a pair only at its canonical key."""
    carryover = np.empty((3, 0), np.int64)
    for batch in batches:
        new_entries = np.stack(
            [batch[name].to_numpy() for name in (*_BUCKET_COLUMNS, "fingerprint")]
        )
        entries = np.hstack([carryover, new_entries])
        keys, _, fingerprints = entries
        is_bucket_start = np.r_[True, (entries[:2, 1:] != entries[:2, :-1]).any(axis=0)]
        bucket_starts = np.flatnonzero(is_bucket_start)[np.cumsum(is_bucket_start) - 1]
        for later, earlier in _find_close_pairs(
            fingerprints, bucket_starts, carryover.shape[1], max_distance
        ):
            is_canonical = (
                select_canonical_keys(fingerprints[later], fingerprints[earlier])
                == keys[later]
            )
            yield build_star_edges(
                fingerprints[later[is_canonical]], fingerprints[earlier[is_canonical]]
            )
        carryover = entries[:, bucket_starts[-1] :]


def _find_close_pairs(
    fingerprints: np.ndarray,
    bucket_starts: np.ndarray,
    first_new_index: int,
    max_distance: int,
) -> Iterator[np.ndarray]:
    """Yield index pairs of new entries and earlier same-bucket entries within ``max_distance``."""
    indices = np.arange(first_new_index, len(fingerprints))
    lag = 1
    pairs, n_pairs = [], 0
    while len(indices := indices[indices - lag >= bucket_starts[indices]]):
        differing_bits = (fingerprints[indices] ^ fingerprints[indices - lag]).view(
            np.uint64
        )
        matches = indices[np.bitwise_count(differing_bits) <= max_distance]
        pairs.append(np.stack([matches, matches - lag]))
        n_pairs, lag = n_pairs + len(matches), lag + 1
        if n_pairs >= _PAIRS_PER_BATCH:
            yield np.hstack(pairs)
            pairs, n_pairs = [], 0
    if n_pairs:
        yield np.hstack(pairs)
