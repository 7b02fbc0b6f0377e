import pytest

from closebell.llm import queries
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize(
    "query",
    [queries.embedding_duplicates, queries.nearest_embeddings, queries.url_verdicts],
)
def test_query_matches_reference_sql_on_sample_data(spark, data_root, query):
    sf_dir = f"{data_root}/sf0.01"
    assert_matches_sql(
        query(spark, sf_dir), queries.load_sql_statement(query.__name__), sf_dir
    )
