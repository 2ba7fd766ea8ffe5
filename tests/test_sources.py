"""Round-trip tests for the file formats. The malformed lines used here are synthetic."""

import pytest

from keyloom.bounded import create_small_df
from keyloom.model import WEIGHTS_SCHEMA, LinearModel
from keyloom.sources import delimited, sparse_files
from keyloom.sources.delimited import read_delimited, write_delimited
from keyloom.sources.lines import read_lines, read_numbered_lines, write_lines
from keyloom.sources.model_files import (
    has_model,
    load_model,
    save_model,
    write_text_model,
)
from tests.comparison import rows
from tests.helpers import (
    create_examples_df,
    create_model,
    write_text_file,
    read_output_lines,
)

EXAMPLES = [
    (1, 3, {1: 0.1 + 0.2, 20: -5e-324}),
    (2, None, {}),
    (3, 0, {7: 0.0, 8: 1.7e308}),
]


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    line_counts = {
        "B": 3,
        "a": 400,
        "a b": 1,
        "a!": 0,
        "a+": 90,
        "aZ": 2,
        "a^": 2,
        "é": 150,
    }
    expected = []
    for name, n_lines in line_counts.items():
        lines = [
            f"{name} {number}" if number % 9 else "" for number in range(1, n_lines + 1)
        ]
        write_text_file(tmp_path / name, lines)
        expected += lines
    assert rows(read_numbered_lines(session, str(tmp_path))) == list(
        enumerate(expected, start=1)
    )


def test_strips_crlf_line_endings_and_byte_order_mark(spark, tmp_path):
    (tmp_path / "in").write_bytes(b"\xef\xbb\xbfa\r\nb")
    assert rows(read_numbered_lines(spark, str(tmp_path))) == [(1, "a"), (2, "b")]


def test_write_lines_preserves_order_across_files(spark, tmp_path):
    numbers_df = spark.range(2000).repartition(5).selectExpr("id", "string(id) AS line")
    write_lines(numbers_df, "line", str(tmp_path), order=["id"], n_files=12)
    assert len(list(tmp_path.glob("part-*"))) == 12
    assert read_output_lines(tmp_path) == [str(number) for number in range(2000)]


@pytest.mark.parametrize(
    ("layout", "record", "line"),
    [
        (delimited.DICTIONARY, (7, '"a\tb\\', 0.5), '7\t"a\tb\\\t0.5'),
        (delimited.TOKENS, (1, ["a", "null"]), "1\ta null"),
        (delimited.KEYWORD_TOKENS, ("", []), "\t"),
        (delimited.LABELED_TOKENS, (1, "a b", ["a", "b"], None), "1\ta b\ta|b\t"),
        (delimited.TITLE_TOKENS, ("k", [["a", "b"], [], ["c"]]), "k\ta\x11b\t\tc"),
        (delimited.LIFT, (2**40, 1.75), "1099511627776\t1.75"),
        (delimited.PREDICTIONS, (-1, 3, -0.25), "-1\t3 -0.25"),
    ],
)
def test_delimited_round_trip(spark, tmp_path, layout, record, line):
    write_delimited(
        create_small_df(spark, [record], layout.schema), layout, str(tmp_path)
    )
    assert read_output_lines(tmp_path) == [line]
    assert rows(read_delimited(spark, layout, str(tmp_path))) == [record]


@pytest.mark.parametrize("line", ["1", "1\tmuch", "1.5\t2"])
def test_read_delimited_raises_on_malformed_line(spark, tmp_path, line):
    with pytest.raises(Exception, match="malformed line"):
        read_delimited(
            spark, delimited.LIFT, write_text_file(tmp_path / "lift", [line])
        ).collect()


def test_sparse_formats_round_trip_losslessly(spark, tmp_path):
    examples_df = create_examples_df(spark, EXAMPLES)
    path = str(tmp_path)
    sparse_files.write_keyed(examples_df, path)
    assert "2\t-999" in read_output_lines(path)
    keyed_df = sparse_files.parse_keyed(read_lines(spark, path)).rows
    assert sorted(keyed_df.drop("position").collect()) == examples_df.collect()
    labels_df = sparse_files.parse_keyed_labels(read_lines(spark, path)).rows
    assert rows(labels_df.drop("position")) == [(1, 3), (2, None), (3, 0)]

    sparse_files.write_vectors(examples_df, path)
    unlabeled_df = sparse_files.parse_vectors(read_lines(spark, path)).rows
    assert (
        sorted(unlabeled_df.drop("position").collect())
        == examples_df.drop("label").collect()
    )

    sparse_files.write_libsvm(examples_df, path)
    libsvm_df = sparse_files.parse_libsvm(read_numbered_lines(spark, path)).rows
    assert sorted(libsvm_df.collect()) == examples_df.collect()


def test_text_model_has_one_line_per_class(spark, tmp_path):
    model = create_model(
        spark, [(10, 0, -1.5), (10, 2, 0.25), (2, 3, 0.00009), (-1, 1, 0.0001)]
    )
    write_text_model(model, str(tmp_path))
    assert read_output_lines(tmp_path) == [
        "3 3 1.000000",
        "-1\t1.0E-4 0 0 0 ",
        "2\t0 0 0 0 ",
        "10\t0 0.25 0 -1.5 ",
    ]
    assert load_model(spark, str(tmp_path)).labels == (-1, 2, 10)


@pytest.mark.parametrize(("n_dim", "bias"), [(8191, 1e-7), (8192, -1.0), (8192, 1.0)])
def test_text_model_round_trips_across_chunk_boundaries(spark, tmp_path, n_dim, bias):
    weights = [
        (1, idx, idx + 0.5) for idx in [0, 1, 4096, 4097, n_dim] if idx or bias > 0
    ]
    write_text_model(create_model(spark, weights, bias), str(tmp_path))
    model = load_model(spark, str(tmp_path))
    assert (rows(model.weights), model.n_dim, model.bias) == (weights, n_dim, bias)


def test_legacy_model_reads_bias_from_last_feature_index(spark, tmp_path):
    path = write_text_file(tmp_path / "model", ["2 1 1.0", "4\t0.5 -2 0 "])
    weights_df = load_model(spark, path, legacy_bias=True).weights
    assert rows(weights_df) == [(4, 0, -2.0), (4, 1, 0.5), (4, 2, -2.0)]


@pytest.mark.parametrize(
    "lines",
    [
        ["1\t0 0"],
        ["1 2 1.0", "1\t0 0"],
        ["1 2 1.0", "1\t0 0", "1\t0 0"],
        ["1 1 1.0", "1\t0"],
    ],
)
def test_load_model_rejects_missing_or_mismatched_header(spark, tmp_path, lines):
    with pytest.raises(ValueError, match="header"):
        load_model(spark, write_text_file(tmp_path / "model", lines))


def test_save_model_rejects_overwriting_its_input(spark, tmp_path):
    model = save_model(create_model(spark, [(1, 1, 2.0)]), str(tmp_path))
    with pytest.raises(ValueError, match="would replace the input"):
        save_model(model.pruned(), str(tmp_path))
    assert rows(load_model(spark, str(tmp_path)).weights) == [(1, 1, 2.0)]


def test_saved_model_preserves_classes_without_weights(spark, tmp_path):
    weights_df = create_small_df(spark, [(1, 5, 2.0), (2, 1, 1e-9)], WEIGHTS_SCHEMA)
    assert not has_model(spark, str(tmp_path))
    for _ in range(2):
        save_model(
            LinearModel(weights_df, (1, 2), 9, 0.5, "hinge").pruned(), str(tmp_path)
        )
    model = load_model(spark, str(tmp_path))
    assert (model.labels, model.n_dim, model.bias, model.loss) == (
        (1, 2),
        9,
        0.5,
        "hinge",
    )
    assert rows(model.weights) == [(1, 5, 2.0)]
