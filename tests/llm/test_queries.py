"""Tests that compare SQL-expressible corpus queries with their reference SQL run in DuckDB."""

import duckdb
import pytest

from furrow.llm import queries
from furrow.specs import load_spec
from tests.llm.corpus import collect_rows, sort_rows


@pytest.mark.parametrize(
    "query",
    [queries.nearest_embeddings, queries.similar_documents, queries.archived_pages],
)
def test_query_matches_reference_sql(spark, medium_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{medium_dir}/{name}.parquet").create_view(name)
        reference = connection.sql(load_spec(query.__name__))
        expected = [dict(zip(reference.columns, row)) for row in reference.fetchall()]
    assert sort_rows(collect_rows(query(spark, medium_dir))) == sort_rows(expected)
