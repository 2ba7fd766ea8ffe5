"""Tests that the output files written by a query match the result it returns."""

from pathlib import Path

import pytest

from keyloom.queries import dictionaries, files, vectors
from keyloom.storage import get_shared_dir
from tests import brute_force


@pytest.fixture
def run(spark, odd_dir):
    """Provide a query runner that returns the rows and any new directories matching a glob."""
    scratch_dir = Path(get_shared_dir(spark).removeprefix("file:"))

    def run_query(query, pattern):
        existing_dirs = set(scratch_dir.glob(pattern))
        result = query(spark, odd_dir).collect()
        return result, sorted(set(scratch_dir.glob(pattern)) - existing_dirs)

    return run_query


def test_compaction_considers_all_files_and_reduces_file_count(run, odd_dir):
    _, [restored_dir, merged_dir] = run(files.compact_files, "[em]*-*")
    file_names = {
        row["file_name"] for row in brute_force.table(odd_dir, "example_lines")
    }
    assert len(list(restored_dir.glob("name=*"))) == len(file_names)
    assert len(list(merged_dir.glob("merged-*"))) == 1
