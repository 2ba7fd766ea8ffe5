"""Test SimHash, Golay blocking keys and connected components against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
import regex
import xxhash

from keyloom.bounded import create_small_df
from keyloom.llm import golay, queries, simhash
from keyloom.llm.components import EDGES_SCHEMA, connected_components
from tests import brute_force
from tests.comparison import rows
from tests.llm.helpers import (
    components,
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
)


def plain_fingerprint(text: str | None) -> int:
    lowercase_text = regex.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = regex.findall(r"[^\x20\x09-\x0D]+", lowercase_text)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def brute_force_close_pairs(fingerprints: dict, max_distance: int = 3) -> list[tuple]:
    values = np.array([value % 2**64 for value in fingerprints.values()], np.uint64)
    pair_indices = np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    )
    return [tuple(pair) for pair in np.array(list(fingerprints))[pair_indices].tolist()]


def make_fingerprint_cluster(size: int, seed: int) -> list[int]:
    """Return distinct fingerprints that differ only within a fixed set of 18 bit positions."""
    rng = random.Random(seed)
    center = rng.getrandbits(64)
    variable_bits = [*rng.sample(range(63), 17), 63]
    bit_flips = (rng.sample(variable_bits, rng.randint(0, 9)) for _ in range(size))
    return sorted(
        {(center ^ sum(1 << bit for bit in bits)) - 2**63 for bits in bit_flips}
    )


def test_each_word_has_one_or_six_nearby_codewords():
    words = np.random.default_rng(0).integers(0, 2**23, 2000)
    flip_masks = [0, *(1 << bit for bit in range(23))]
    decoded = np.hstack([golay.nearest_codeword(words ^ mask) for mask in flip_masks])
    nearby = [set(row) for row in golay.nearby_codewords(words).tolist()]
    assert nearby == [set(row) for row in decoded.tolist()]
    assert {len(codewords) for codewords in nearby} == {1, 6}


def test_pairs_within_hamming_distance_three_share_canonical_blocking_key():
    error_patterns = (
        bits for weight in range(4) for bits in combinations(range(64), weight)
    )
    error_masks = np.uint64(
        [sum(1 << bit for bit in bits) for bits in error_patterns]
    ).view(np.int64)
    left = np.random.default_rng(1).integers(-(2**63), 2**63, len(error_masks))
    canonical_keys = golay.select_canonical_keys(left, left ^ error_masks)
    assert (
        canonical_keys == golay.select_canonical_keys(left ^ error_masks, left)
    ).all()
    for side in (left, left ^ error_masks):
        keys, fingerprints = golay.generate_blocking_keys(side)
        order = np.argsort(side)
        assert (
            keys == canonical_keys[order[np.searchsorted(side[order], fingerprints)]]
        ).sum() == len(error_masks)


@pytest.mark.parametrize(("distance", "bucket_rows"), [(3, 8192), (3, 40), (1, 40)])
def test_similarity_edges_yield_same_components_as_brute_force(
    spark, distance, bucket_rows
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "997")
    fingerprints = make_fingerprint_cluster(700, 1) + make_fingerprint_cluster(40, 2)
    fingerprints_df = create_small_df(
        session, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = simhash.find_similarity_edges(
        fingerprints_df, distance, bucket_rows
    ).collect()
    pairs = brute_force_close_pairs({value: value for value in fingerprints}, distance)
    assert components(edges) == components(pair for pair in pairs if pair[0] != pair[1])


def test_splits_skewed_buckets_to_within_row_limit(spark):
    fingerprints_df = create_small_df(
        spark,
        [(value,) for value in make_fingerprint_cluster(700, 1)],
        "fingerprint bigint",
    )

    def get_max_bucket_size(row_limit):
        sizes_df = (
            simhash._split_skewed_buckets(fingerprints_df, 3, row_limit)
            .groupBy("key", "part")
            .count()
        )
        return sizes_df.agg({"count": "max"}).first()[0]

    assert get_max_bucket_size(40) <= 40 < get_max_bucket_size(8192)


def test_connected_components_handles_long_chains_and_large_stars(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    chain = random.Random(0).sample(range(-50, 50), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(100, 300)),
        (901, 902),
    ]
    edges_df = create_small_df(
        session, [*edges, edges[0], (7, 7), (None, 5)], EDGES_SCHEMA
    )
    expected = sorted(
        (node, root) for node, root in components(edges).items() if node != root
    )
    assert rows(connected_components(edges_df)) == expected


def test_query_matches_brute_force(spark, data_dir):
    documents = brute_force.table(data_dir, "documents")
    fingerprints = {row["doc_id"]: plain_fingerprint(row["text"]) for row in documents}
    roots = components(brute_force_close_pairs(fingerprints))
    expected = [
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert rows(queries.simhash_components(spark, data_dir)) == sorted(expected)
    assert len(set(roots.values())) < len(roots)


def test_fingerprints_match_reference_for_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \t\v\n",
        "One",
        "É A",
        "a\u00a0b\x1cc\fd e",
        "x y " * 9,
        generate_text(70_000, 1),
    ]
    result_df = create_corpus_df(spark, enumerate(texts)).select(
        "doc_id", simhash.fingerprint("text")
    )
    assert [value % 2**64 for _, value in rows(result_df)] == list(
        map(plain_fingerprint, texts)
    )


def test_keeps_one_row_per_component_with_null_or_duplicate_ids(shuffling_spark):
    text = generate_text(3000, 1)
    other_text = generate_text(50, 2)
    null_id_text = generate_text(50, 3)
    documents = [
        (5, text),
        (3, f"{text} more"),
        (None, text),
        (8, None),
        (9, ""),
        (3, "alone"),
    ]
    documents += [(7, other_text)] * 3 + [(None, null_id_text)] * 2
    corpus_df = with_conflicting_columns(create_corpus_df(shuffling_spark, documents))
    deduplicated_df = simhash.drop_near_duplicates(corpus_df)
    assert deduplicated_df.dtypes == corpus_df.dtypes
    assert set(rows(deduplicated_df.select("doc_id", "text"))) == {
        documents[i] for i in (1, 3, 5, 6, 9)
    }
    assert deduplicated_df.count() == 5


def test_component_ids_ignore_null_doc_ids(spark):
    documents = [(None, "a"), (4, "A"), (4, "A"), (None, "b"), (2, None), (6, " ")]
    result_df = simhash.find_near_duplicates(create_corpus_df(spark, documents)).drop(
        "fingerprint"
    )
    assert rows(result_df) == [(None, None), (None, 4), (2, 2), (4, 4), (4, 4), (6, 2)]


def test_handles_empty_corpus_and_rejects_invalid_distance(spark):
    assert rows(simhash.find_near_duplicates(create_corpus_df(spark, []))) == []
    with pytest.raises(ValueError, match="distance"):
        simhash.find_similarity_edges(spark.range(1).toDF("fingerprint"), 4)
