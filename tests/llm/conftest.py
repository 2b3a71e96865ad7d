import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import make_edge_case_documents_df
from tracklake.sources.scratch import materialize


@pytest.fixture(scope="session")
def odd(spark):
    return materialize(make_edge_case_documents_df(spark))


@pytest.fixture(scope="session")
def empty(odd):
    return materialize(odd.limit(0))


@pytest.fixture(scope="session")
def corpus(data_dir) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


@pytest.fixture(scope="session")
def labels(data_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }
