import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tailback.llm.queries import BYTE_TOKENIZER
from tests.llm.corpus import EDGE_CASE_ROWS, table


@pytest.fixture(scope="session")
def odd_docs(spark):
    return table(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return table(spark, [])


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def library_ids(tokenizer_dir):
    """Return a reference encoder that gets token ids directly from the tokenizers library."""
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / BYTE_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
