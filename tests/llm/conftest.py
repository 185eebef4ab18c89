import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus) -> list[tuple[int, str]]:
    table = pq.read_table(f"{corpus}/documents.parquet").sort_by("doc_id")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
