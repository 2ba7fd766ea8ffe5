from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def larger_dir(data_dir) -> str:
    """Return the path of a dataset with enough labels and PII to compute metrics on."""
    return str(Path(data_dir).with_name("sf0.01"))
