"""Test the corpus queries that are expressible in SQL against their reference SQL."""

import pytest

from curbscore.llm import queries
from tests.support import assert_matches_sql


@pytest.mark.parametrize("query", [queries.near_duplicates, queries.similar_documents])
def test_query_matches_reference_sql(spark, sample, query):
    assert_matches_sql(query(spark, sample), query.__name__, sample)
