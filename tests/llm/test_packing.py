"""Test token ids against the tokenizer, bin packing against brute force, and round trips."""

import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keyloom.llm import queries
from keyloom.llm.packing import Packer, assemble_sequences, pack_documents
from keyloom.llm.tokens import TOKEN_ID_DTYPE, Encoder
from tests import brute_force
from tests.comparison import rows
from tests.llm.helpers import create_corpus_df, generate_text, with_conflicting_columns

FRAGMENTS = [
    *"aZ7.,'s é北😀\n\t\r\x1c\x00\u00a0\u2003\u3000",
    "  ",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(
    max_size=9
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.get_tokenizer_path())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_encoders(request):
    tokenizer_json = (
        Path(queries.get_tokenizer_path()).with_name(request.param).read_text()
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=600, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXTS | st.none(), max_size=6))
def test_word_cache_does_not_change_token_ids(both_encoders, texts):
    encoder, tokenizer = both_encoders
    actual = [
        token_ids.tolist() for token_ids in encoder.encode(pa.array(texts, pa.string()))
    ]
    assert actual == [encode_text(tokenizer, text) for text in texts]


def test_each_placement_minimises_sum_of_squared_level_counts():
    packer = Packer(capacity=20, max_padding=1)
    for size in np.random.default_rng(0).integers(1, 21, 500):
        costs = []
        for level in [0, *np.flatnonzero(packer.levels[: 21 - size])]:
            level_counts = packer.levels.copy()
            level_counts[[level, level + size]] += [-1, 1]
            costs.append(np.square(level_counts[1:20]).sum())
        packer.add(1, np.zeros(size, TOKEN_ID_DTYPE))
        assert np.square(packer.levels).sum() == min(costs)


@pytest.mark.parametrize(
    ("max_padding", "n_windows", "n_pieces"), [(1, 50, 50), (0, 30, 70)]
)
def test_splits_documents_only_to_meet_padding_limit(max_padding, n_windows, n_pieces):
    packer = Packer(10, max_padding)
    for doc_id in range(50):
        packer.add(doc_id, np.zeros(6, TOKEN_ID_DTYPE))
    packer.settle()
    assert len(packer.closed) == n_windows
    assert sum(len(window.pieces) for window in packer.closed) == n_pieces


def test_query_packs_every_token_once_with_low_padding(spark, data_dir, tokenizer):
    documents = brute_force.table(data_dir, "documents")
    tokens_by_doc = {
        row["doc_id"]: np.uint32([*encode_text(tokenizer, row["text"]), 0])
        for row in documents
    }
    pieces = queries.packed_pieces(spark, data_dir).collect()
    packed_counts = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) <= 1024 and sum(
        sequence_lengths.values()
    ) > 0.99 * 1024 * len(sequence_lengths)


def test_edge_case_rows_round_trip_through_sequences(spark, tokenizer):
    documents = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (4, generate_text(30_000, 1)),
        (5, "x" * 20_000),
    ]
    corpus_df = with_conflicting_columns(
        create_corpus_df(spark, [*documents, (6, "twice"), (6, "twice")])
    )
    pieces_df = pack_documents(
        corpus_df, queries.get_tokenizer_path(), capacity=64, end_id=7
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces_df, 64, pad_id=9).collect()
    }
    restored = defaultdict(list)
    for doc_id, _, length, _, sequence_id, offset, _ in rows(pieces_df):
        _, lengths, token_bytes = sequences[sequence_id]
        token_ids = np.frombuffer(token_bytes, TOKEN_ID_DTYPE).tolist()
        assert token_ids[sum(lengths) :] == [9] * (64 - sum(lengths))
        restored[doc_id] += token_ids[offset : offset + length]
    expected = {
        doc_id: [*encode_text(tokenizer, text), 7] for doc_id, text in documents
    }
    assert restored == expected | {6: [*encode_text(tokenizer, "twice"), 7] * 2}
    assert rows(pack_documents(corpus_df.limit(0), queries.get_tokenizer_path())) == []


def test_packing_is_independent_of_input_order(spark):
    documents = [(doc_id, generate_text(doc_id % 17, doc_id)) for doc_id in range(60)]
    forward_rows, reversed_rows = (
        rows(
            pack_documents(
                create_corpus_df(spark, input_rows).coalesce(1),
                queries.get_tokenizer_path(),
                64,
            )
        )
        for input_rows in (documents, documents[::-1])
    )
    assert forward_rows == reversed_rows


def test_open_windows_stay_within_limit_without_dropping_tokens():
    packer = Packer(10, max_padding=0, open_tokens=50)
    for doc_id in range(100):
        packer.add(doc_id, np.zeros(6, TOKEN_ID_DTYPE))
        assert packer.levels.sum() < 5
    assert [window.fill for window in packer.closed] == [10] * 60


def test_single_open_window_limit_yields_one_sequence_per_document(spark):
    corpus_df = create_corpus_df(spark, enumerate(["some text"] * 9))
    pieces = pack_documents(
        corpus_df, queries.get_tokenizer_path(), 64, open_tokens=64
    ).collect()
    assert len({piece.sequence_id for piece in pieces}) == len(pieces) == 9
