import os

import pytest
from tokenizers import Tokenizer

from tidegauge.llm.tokens import vocabulary_path


@pytest.fixture(scope="session")
def data_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def ids_of():
    """Return a function that encodes text directly with ``tokenizers`` and appends the EOS token id (2)."""
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
