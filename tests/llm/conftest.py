import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from reelsift.llm.bpe import DEFAULT_TOKENIZER_FILE, Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    )
