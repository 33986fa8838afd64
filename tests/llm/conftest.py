"""Session-scoped fixtures for the edge-case corpus and the reference tokenizer."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from martwright.llm.tokenizer import DEFAULT_FILE
from tests.llm.support import make_edge_case_corpus


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus") / "documents.parquet")
    make_edge_case_corpus(spark).coalesce(2).write.parquet(folder)
    return spark.read.parquet(folder)


@pytest.fixture(scope="session")
def byte_bpe():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    )
    tokenizer.encode_special_tokens = True
    return tokenizer
