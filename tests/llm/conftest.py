import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    """Return the directory containing the smallest sample tables."""
    return f"{data_root}/sf0.001"
