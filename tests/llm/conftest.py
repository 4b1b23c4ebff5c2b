import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from vicinage.llm.vocabulary import load_vocabulary


@pytest.fixture(scope="session")
def samples() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="session")
def library(vocabulary):
    return Tokenizer.from_str(vocabulary.source)
