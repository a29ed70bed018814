"""Test the corpus queries against their reference SQL definitions."""

import pytest

from eventlake.llm import queries, sql
from tests.comparing import assert_same_table, run_sql


@pytest.mark.parametrize(
    "query, definition",
    [
        (queries.near_duplicates, sql.NEAR_DUPLICATES),
        (queries.url_verdicts, sql.URL_VERDICTS),
        (queries.contamination, sql.CONTAMINATION),
    ],
    ids=["near_duplicates", "url_verdicts", "contamination"],
)
def test_query_matches_sql_definition(spark, usual_snapshot, query, definition):
    assert_same_table(query(spark, usual_snapshot), run_sql(definition, usual_snapshot))
