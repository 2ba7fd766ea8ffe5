"""Test benchmark decontamination against SQL, a brute-force search and worked examples."""

import re

import pytest

from keyloom.bounded import create_small_df
from keyloom.llm import queries
from keyloom.llm.decontamination import drop_contaminated, find_contamination
from tests.comparison import assert_same_table, rows, run_sql
from tests.helpers import get_executed_plan
from tests.llm.helpers import create_corpus_df, generate_text, with_conflicting_columns

BENCHMARK_ITEMS = [
    (10, "What is one plus two?"),
    (9, "one plus two, Ève"),
    (9, "Three"),
    (None, "no id"),
]
BENCHMARK_ITEMS += [(4, None), (5, " ?! "), (10, "What is one plus two?")]


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_small_df(spark, items, "item_id bigint, text string")


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_sql(queries.BENCHMARK_CONTAMINATION_SQL, data_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(queries.benchmark_contamination(spark, data_dir), expected)


def test_automaton_matches_brute_force_search(spark):
    def tokenize(text: str) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())

    items = [(n % 25, generate_text(1 + n % 7, n, "aÉ")) for n in range(30)] + [
        (99, generate_text(70_000, 1))
    ]
    documents = [
        (n, generate_text(300, n % 20, "aAÉ-" if n % 3 else "aÉ")) for n in range(40)
    ]
    documents.append((40, items[-1][1][-100:]))
    item_ids_by_ngram = {}
    for item_id, item_words in ((item_id, tokenize(text)) for item_id, text in items):
        for i in range(max(len(item_words) - 2, 1)):
            item_ids_by_ngram.setdefault(tuple(item_words[i : i + 3]), set()).add(
                str(item_id)
            )

    result_df = find_contamination(
        create_corpus_df(spark, documents),
        create_benchmark_df(spark, items),
        window_words=3,
    )
    for (doc_id, text), row in zip(
        documents, rows(result_df.drop("spans")), strict=True
    ):
        words = tokenize(text)
        ngrams = [
            (i, tuple(words[i : i + n])) for i in range(len(words)) for n in (1, 2, 3)
        ]
        matched_positions = {
            i + n
            for i, ngram in ngrams
            if ngram in item_ids_by_ngram
            for n in range(len(ngram))
        }
        matched_item_ids = sorted(
            {
                item_id
                for _, ngram in ngrams
                for item_id in item_ids_by_ngram.get(ngram, ())
            }
        )
        assert row == (doc_id, len(words), len(matched_positions), matched_item_ids)


def test_rejects_oversized_benchmark_regardless_of_word_count(spark):
    with pytest.raises(ValueError, match="the limit is 1000"):
        find_contamination(
            create_corpus_df(spark, []),
            create_benchmark_df(spark, [(1, "字" * 400)]),
            10,
            1000,
        )


def test_match_offsets_refer_to_original_text(spark):
    text = "😀 -- WHAT is  one plus\ntwo? Ève threes; [three] no_id"
    documents = with_conflicting_columns(
        create_corpus_df(spark, [(1, text), (1, text), (2, "ève one plus")])
    )
    result_df = find_contamination(documents, create_benchmark_df(spark), 3)
    spans = [(1, 6, 5, 31), (8, 3, 41, 53)]
    assert rows(result_df) == [(1, 11, 9, ["10", "9"], spans)] * 2 + [(2, 3, 0, [], [])]
    assert (text[5:31], text[41:53]) == ("WHAT is  one plus\ntwo? Ève", "three] no_id")


def test_handles_null_empty_and_very_long_texts(spark):
    documents = [
        (None, None),
        (2, ""),
        (3, generate_text(200_000, 1, "abc") + " three"),
    ]
    result_df = find_contamination(
        create_corpus_df(spark, documents), create_benchmark_df(spark)
    ).drop("spans")
    assert rows(result_df) == [(None, 0, 0, []), (2, 0, 0, []), (3, 200_001, 1, ["9"])]


def test_handles_empty_tables(spark):
    assert (
        rows(
            find_contamination(create_corpus_df(spark, []), create_benchmark_df(spark))
        )
        == []
    )
    result_df = find_contamination(
        create_corpus_df(spark, [(1, "a")]), create_benchmark_df(spark, [])
    )
    assert rows(result_df) == [(1, 1, 0, [], [])]


def test_preserves_clean_rows_in_single_pass_without_shuffle(spark):
    documents = with_conflicting_columns(
        create_corpus_df(spark, [(1, "three"), (2, "four"), (None, None)])
    )
    clean_df = drop_contaminated(documents, create_benchmark_df(spark))
    assert clean_df.collect() == documents.collect()[1:]
    assert get_executed_plan(clean_df).count("ArrowEvalPython") == 1
    assert "Exchange" not in get_executed_plan(clean_df)
