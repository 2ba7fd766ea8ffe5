"""Test text unit deduplication with a sequential reference, injected duplicates and examples."""

import random
import re

import pytest
from pyspark.sql import functions as F

from keyloom.llm import queries
from keyloom.llm.repeats import _UNIT_SEPARATORS, _hash_units, remove_duplicate_units
from tests import brute_force
from tests.comparison import rows
from tests.llm.helpers import create_corpus_df, generate_text, with_conflicting_columns
from tests.llm.plain_repeats import find_removed_spans


def test_query_matches_sequential_reference_with_wrapping(spark, data_dir):
    documents = sorted(
        brute_force.table(data_dir, "documents"), key=lambda row: row["doc_id"]
    )
    expected = find_removed_spans(row["text"] for row in documents)
    actual = [
        spans for *_, spans in rows(queries.texts_without_repeats(spark, data_dir))
    ]
    assert actual == [
        ",".join(f"{start}-{end}" for start, end in spans) for spans in expected
    ]


def test_small_vocabulary_texts_match_sequential_reference(spark):
    rng = random.Random(0)
    tokens = ["a ", "B ", "b\t", "é ", "\n", " \r\n "]
    weights = [12, 3, 3, 4, 1, 1]
    texts = ["".join(rng.choices(tokens, weights, k=n % 90)) for n in range(400)]
    options = {"min_words": 3, "wrap_words": 5, "span_words": 9}
    actual = rows(
        remove_duplicate_units(create_corpus_df(spark, enumerate(texts)), **options)
    )
    assert [removed for _, _, removed, _ in actual] == list(
        find_removed_spans(texts, **options)
    )


def test_unique_lines_keep_internal_repeats_and_short_shared_phrases(spark):
    shared_phrase_texts = [
        f"{generate_text(20, n)} {generate_text(12, 0, 'XYZ')} {generate_text(20, 500 + n)}"
        for n in range(200)
    ]
    texts = [
        "matrix row:" + " 0" * 100,
        f"{generate_text(60, 999)} " * 3,
        *shared_phrase_texts,
    ]
    assert [
        row[1]
        for row in rows(
            remove_duplicate_units(create_corpus_df(spark, enumerate(texts)))
        )
    ] == texts


def test_detects_every_duplicate_passage_over_fifty_words(spark):
    passages = [generate_text(51, seed, "ABCDEFGH") for seed in range(1000)]
    texts = [
        f"{generate_text(25, n)} {passage} {generate_text(25, 5000 + n)}"
        for n, passage in enumerate(passages * 2)
    ]
    actual = rows(remove_duplicate_units(create_corpus_df(spark, enumerate(texts))))
    removed_word_counts = [101 - len(text.split()) for _, text, *_ in actual]
    assert (
        max(removed_word_counts[:1000]) == 0 and min(removed_word_counts[1000:]) >= 16
    )


def test_whole_line_deduplication_matches_sequential_reference(spark, data_dir):
    seen, expected = set(), []
    for row in sorted(
        brute_force.table(data_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        retained_words = []
        for line in row["text"].split("\n"):
            if (words := tuple(line.casefold().split())) not in seen:
                retained_words += line.split()
            seen.add(words)
        expected.append((row["doc_id"], retained_words))
    result_df = remove_duplicate_units(
        queries.load_table(spark, data_dir, "documents"), wrap_words=None
    )
    assert [(doc_id, text.split()) for doc_id, text, *_ in rows(result_df)] == expected


def test_query_removes_every_previously_seen_line(spark, data_dir):
    original_texts = {
        row["doc_id"]: row["text"] for row in brute_force.table(data_dir, "documents")
    }
    seen = set()
    for doc_id, *_, spans in rows(queries.texts_without_repeats(spark, data_dir)):
        masked_chars = list(original_texts[doc_id])
        for span in spans.split(",") if spans else ():
            start, end = map(int, span.split("-"))
            masked_chars[start:end] = " " * (end - start)
        for line in re.finditer(".+", original_texts[doc_id]):
            retained_words = "".join(masked_chars[line.start() : line.end()]).split()
            if (words := tuple(line[0].casefold().split())) in seen:
                assert retained_words == []
            elif len(words) < 8:
                assert retained_words == line[0].split()
            seen.add(words)


def test_query_removes_exactly_the_reported_spans_and_only_seen_words(spark, data_dir):
    original_texts = {
        row["doc_id"]: row["text"] for row in brute_force.table(data_dir, "documents")
    }
    actual = rows(queries.texts_without_repeats(spark, data_dir))
    assert [doc_id for doc_id, *_ in actual] == sorted(original_texts)
    assert any(spans for *_, spans in actual)
    retained_words = set()
    for doc_id, text, n_removed, spans in actual:
        remaining_text = original_texts[doc_id]
        retained_words.update(text.casefold().split())
        for span in reversed(spans.split(",")) if spans else ():
            start, end = map(int, span.split("-"))
            assert set(remaining_text[start:end].casefold().split()) <= retained_words
            remaining_text = remaining_text[:start] + remaining_text[end:]
        assert (text, n_removed) == (
            remaining_text,
            len(original_texts[doc_id]) - len(remaining_text),
        )


def test_removes_inline_duplicate_passages_and_keeps_surrounding_text(shuffling_spark):
    rng = random.Random(0)
    passages = [
        generate_text(rng.randint(51, 120), seed, "ABCDEFGH") for seed in range(40)
    ]
    contexts = [
        (
            generate_text(30 + n, 100 + n, "stuvwxyz"),
            generate_text(9, 200 + n, "stuvwxyz"),
        )
        for n in range(80)
    ]
    texts = [
        f" {passage} ".join(context) for passage, context in zip(passages * 2, contexts)
    ]
    actual = rows(
        remove_duplicate_units(create_corpus_df(shuffling_spark, enumerate(texts)))
    )
    assert [text for _, text, *_ in actual[:40]] == texts[:40]
    for (doc_id, _, [(start, end)], _), passage in zip(actual[40:], passages):
        assert texts[doc_id][start:end].strip() in passage
    assert sum(n_removed for *_, n_removed in actual) > 0.7 * sum(map(len, passages))


@pytest.mark.parametrize(
    ("unit", "kept", "removed"),
    [("line", "😀\nnew", [(2, 17)]), ("paragraph", "😀\nc d\n\nnew", [(7, 17)])],
)
def test_unit_comparison_ignores_case_and_whitespace(spark, unit, kept, removed):
    corpus_df = create_corpus_df(
        spark, [(1, "é b\nc d"), (2, "😀\nc d\n\nÉ  B\nc d\n\nnew")]
    )
    actual = rows(
        remove_duplicate_units(corpus_df, unit, min_words=1).drop("n_removed")
    )
    assert actual == [(1, "é b\nc d", []), (2, kept, removed)]


def test_removes_short_duplicate_lines_regardless_of_context(spark):
    menu = "Home\nAbout us\nProducts\nContact\n"
    texts = [f"{menu}first text", f"{menu}second story", "Home\nis where the heart is"]
    actual = rows(
        remove_duplicate_units(create_corpus_df(spark, enumerate(texts)), min_words=4)
    )
    assert [row[1] for row in actual] == [
        texts[0],
        "second story",
        "is where the heart is",
    ]


@pytest.mark.parametrize("unit", ["line", "paragraph"])
def test_removes_duplicate_short_texts(spark, unit):
    texts = ["thank you", "Thank  YOU", "thank you all", " \n", " \n"]
    actual = rows(
        remove_duplicate_units(create_corpus_df(spark, enumerate(texts)), unit)
    )
    assert [row[1] for row in actual] == [texts[0], "", *texts[2:]]


def test_short_fragments_use_context_from_same_line(spark):
    texts = ["a b c\nfirst", "second\na b c", "a b d"]
    actual = rows(
        remove_duplicate_units(create_corpus_df(spark, enumerate(texts)), wrap_words=1)
    )
    assert [row[1] for row in actual] == [texts[0], "second\n", texts[2]]


def test_repeated_word_runs_match_regardless_of_length(spark):
    run_lengths = [73, 20, 21, 51, 60, 79, 1146]
    texts = [f"before{n} {'la ' * n}after{n}" for n in run_lengths] + ["LA " * 95]
    actual = rows(remove_duplicate_units(create_corpus_df(spark, enumerate(texts))))
    deduplicated_texts = [f"before{n} after{n}" for n in run_lengths[1:]]
    assert [row[1] for row in actual] == [texts[0], *deduplicated_texts, ""]


def test_removes_duplicate_runs_of_different_lengths_and_keeps_unique_runs(spark):
    unique_runs = "fa " * 20 + "so " * 19
    texts = [
        "do " * 55 + "re " * 64 + "mi " * 99,
        "do " * 78 + "re " * 53 + "mi " * 61 + unique_runs,
    ]
    actual = rows(remove_duplicate_units(create_corpus_df(spark, enumerate(texts))))
    assert [row[1] for row in actual] == [texts[0], unique_runs]


def test_short_run_chunks_use_context_from_same_run(spark):
    texts = [f"{'la ' * n}{generate_text(10, 1)}" for n in (30, 31, 32)]
    actual = rows(
        remove_duplicate_units(create_corpus_df(spark, enumerate(texts)), wrap_words=3)
    )
    assert [row[1] for row in actual] == [texts[0], "", ""]


def test_splits_runs_into_fixed_size_chunks_from_run_start_in_each_line():
    text = "a " * 6 + "a\n" + "a " * 1010
    _, boundaries, _ = _hash_units(
        text, _UNIT_SEPARATORS["line"], min_words=8, wrap_words=20
    )
    assert boundaries.tolist() == [0, *range(14, len(text), 40), len(text)]


def test_rank_determines_which_document_keeps_duplicate_line(spark):
    corpus_df = create_corpus_df(spark, [(1, "same"), (2, "same"), (3, "same")])
    result_df = remove_duplicate_units(
        corpus_df, min_words=1, rank=F.expr("nullif(-doc_id, -3)")
    )
    assert rows(result_df.select("doc_id", "text")) == [(1, ""), (2, "same"), (3, "")]


def test_handles_edge_case_rows(spark):
    line = generate_text(10, 1)
    long_line = generate_text(100_000, 2)
    documents = [
        (1, None),
        (2, ""),
        (3, line),
        (3, line),
        (None, line),
        (4, f"{long_line}\n" * 2),
    ]
    corpus_df = with_conflicting_columns(create_corpus_df(spark, documents))
    assert rows(remove_duplicate_units(corpus_df).drop("removed")) == [
        (None, "", len(line)),
        (1, None, 0),
        (2, "", 0),
        (3, line, 0),
        (3, line, 0),
        (4, f"{long_line}\n", len(long_line) + 1),
    ]
    assert rows(remove_duplicate_units(corpus_df.limit(0))) == []


def test_keeps_only_first_occurrence_of_high_frequency_line(spark):
    text_expr = "concat('own ', id, if(id % 3 = 1, '\\nshared', '')) AS text"
    result_df = remove_duplicate_units(
        spark.range(6000).selectExpr("id AS doc_id", text_expr)
    )
    expected = [(doc_id, f"own {doc_id}\n") for doc_id in range(4, 6000, 3)]
    assert rows(result_df.where("n_removed > 0").select("doc_id", "text")) == expected
