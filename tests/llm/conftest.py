import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    """Folder holding the public tokenizer files."""
    return os.environ["TOKENIZER_DIR"]
