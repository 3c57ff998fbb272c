import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from plyworks.llm.byte_pairs import BytePairCodec
from plyworks.llm.queries import BYTE_TOKENIZER_FILE, WORD_TOKENIZER_FILE
from plyworks.llm.tokenizing import DocumentEncoder
from plyworks.llm.vocabularies import resolve_tokenizer_path
from tests.llm.made_up import EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def corpus_dir(request, tmp_path_factory):
    """Return the path to the sample corpus with edge-case texts added, or to the tables selected by `--tables`."""
    data_root = Path(os.environ["TEST_DATA_DIR"])
    tables_option = request.config.getoption("--tables", None)
    if tables_option and tables_option != "empty":
        return str(data_root / tables_option)
    output_dir = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "labels", "embeddings"):
        table = pq.read_table(data_root / "sf0.01" / f"{name}.parquet")
        if name == "documents":
            edge_cases = [
                {"doc_id": 10**9 + i, "text": text}
                for i, text in enumerate(EDGE_CASE_TEXTS)
            ]
            table = pa.concat_tables(
                [table, pa.Table.from_pylist(edge_cases, table.schema)]
            )
        pq.write_table(
            table[:0] if tables_option else table, output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    return pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def texts(corpus):
    return {row["doc_id"]: row["text"] or "" for row in corpus}


@pytest.fixture(scope="session")
def word_tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER_FILE))


@pytest.fixture(scope="session")
def byte_tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER_FILE))


@pytest.fixture(scope="session")
def codec():
    return BytePairCodec(resolve_tokenizer_path(BYTE_TOKENIZER_FILE))


@pytest.fixture(scope="session")
def word_encoder():
    return DocumentEncoder.from_file(
        resolve_tokenizer_path(WORD_TOKENIZER_FILE), end_id=0, by_word=True
    )
