"""Check that corpus queries with a SQL equivalent return the same rows as DuckDB."""

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql
from tracklake.llm import queries, queries_sql

CASES = {
    "exact_duplicates": (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES),
    "rule_verdicts": (queries.rule_verdicts, queries_sql.RULE_VERDICTS),
}


@pytest.fixture(params=["corpus", "odd_rows"])
def folder(request, data_dir, odd, tmp_path):
    if request.param == "corpus":
        return data_dir
    pq.write_table(odd.toArrow(), tmp_path / "documents.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("name", CASES)
def test_query_matches_sql(spark, folder, name):
    query, sql = CASES[name]
    assert_matches_sql(query(spark, folder), folder, sql)
