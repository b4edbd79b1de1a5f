from __future__ import annotations

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tapehouse.llm.subwords import DEFAULT_TOKENIZER, Vocabulary


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )


@pytest.fixture(scope="session")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary.load(spark)


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")
