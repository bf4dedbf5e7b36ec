"""Fixtures for the edge-case corpus, tokenizers and DuckDB views over the corpus tables."""

import zlib
from pathlib import Path

import duckdb
import pytest

from flowtable.llm.byte_bpe import ByteBpe, resolve_tokenizer_path
from flowtable.llm.queries import BYTE_BPE_FILE
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_EMBEDDINGS,
    EDGE_CASE_PAGES,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        EDGE_CASE_DOCUMENTS,
        EDGE_CASE_EMBEDDINGS,
        EDGE_CASE_PAGES,
    )


@pytest.fixture(scope="session", params=["sample", "odd_corpus"])
def corpus(request) -> str:
    """Parametrize a test over the smallest sample tables and the edge-case corpus."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def corpus_database(corpus):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for table_name in ("documents", "embeddings"):
            connection.read_parquet(
                str(Path(corpus, f"{table_name}.parquet"))
            ).create_view(table_name)
        yield connection


@pytest.fixture(scope="session")
def bpe() -> ByteBpe:
    return ByteBpe.load(resolve_tokenizer_path(BYTE_BPE_FILE))
