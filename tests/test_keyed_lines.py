"""Tests for streaming keyed lines from fragments, and for the sort that orders the fragments."""

import tracemalloc

import pytest

from keyloom.bounded import create_small_df
from keyloom.sources.keyed_lines import BUFFER_BYTES_KEY, LineBuffer
from keyloom.sources.lines import read_lines
from keyloom.sources.model_files import load_model, write_text_model
from keyloom.sources.sparse_files import write_entries
from tests.comparison import rows
from tests.helpers import create_model, read_output_lines


@pytest.fixture
def session(spark):
    """A session with several shuffle partitions, small Arrow batches and a small line buffer."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "10000")
    session.conf.set(BUFFER_BYTES_KEY, "1000")
    return session


def assert_files_end_with_newline(output_dir):
    assert not (output_dir / "_temporary").exists()
    assert {file.read_bytes()[-1:] for file in output_dir.glob("[!._]*")} <= {
        b"\n",
        b"",
    }


def test_long_line_uses_bounded_memory(tmp_path):
    fragment = "x" * 10_000
    buffer = LineBuffer("hot", "\t", 50_000, tmp_path.as_uri(), "part")
    tracemalloc.start()
    for _ in range(2000):
        buffer.add(fragment)
    assert list(buffer.close()) == []
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 500_000
    assert read_output_lines(tmp_path) == ["hot\t" + " ".join([fragment] * 2000)]


def test_line_is_written_once_after_aborted_and_retried_attempts(tmp_path):
    for should_close in (False, True, True):
        buffer = LineBuffer("hot", "\t", 5, tmp_path.as_uri(), "part")
        buffer.add("1:0.5 2:0.5")
        assert not should_close or not list(buffer.close())
    assert read_output_lines(tmp_path) == ["hot\t1:0.5 2:0.5"]


def test_long_short_and_empty_lines_are_written_in_same_format(session, tmp_path):
    hot_key = "\N{ZERO WIDTH NO-BREAK SPACE}hot"
    output_dir = tmp_path / "out é%20"
    entries = [(hot_key, idx, 0.5) for idx in range(9000, 0, -1)]
    entries += [(f"k{idx % 40}", idx, 1.0) for idx in range(400)]
    entries += [("", None, None), ("k0", None, None), (None, 1, 1.0)]
    entries_df = create_small_df(
        session, entries, "keyword string, idx bigint, value double"
    )
    for _ in range(2):
        write_entries(entries_df, str(output_dir), key="keyword")

    expected = [
        f"k{n}\t" + " ".join(f"{idx}:1.0" for idx in range(n, 400, 40))
        for n in range(40)
    ]
    expected += [
        "\t",
        f"{hot_key}\t" + " ".join(f"{idx}:0.5" for idx in range(1, 9001)),
    ]
    actual = [line for _, line in read_lines(session, str(output_dir)).collect()]
    assert sorted(actual) == sorted(expected)
    assert len(list(output_dir.glob("*-long-*"))) == 1
    assert_files_end_with_newline(output_dir)


@pytest.mark.parametrize("n_dim", [3, 9000])
def test_text_model_files_contain_only_complete_lines(session, tmp_path, n_dim):
    weights = [(label, idx, label + 0.5) for label in range(5) for idx in (0, n_dim)]
    write_text_model(create_model(session, weights), str(tmp_path))
    assert_files_end_with_newline(tmp_path)
    assert read_output_lines(tmp_path)[0] == f"{n_dim} 5 1.000000"
    assert rows(load_model(session, str(tmp_path)).weights) == weights
