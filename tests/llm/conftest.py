import os
from pathlib import Path

import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def odd(spark):
    return corpora.edge_case_documents(spark)


@pytest.fixture(scope="session")
def nothing(spark):
    return corpora.make_documents(spark, [])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> Path:
    return data_root / "sf0.001"


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder with the tokenizer files")
    return Path(os.environ["TOKENIZER_DIR"])
