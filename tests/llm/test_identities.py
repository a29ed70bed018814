"""Test that salting gives rows with duplicate ids unique hashes."""

from collections import Counter

from pyspark.sql.functions import create_map, xxhash64

from eventlake.llm.identities import salt_duplicate_ids
from tests.llm.corpora import EDGE_CASE_ROWS, collect_by_id, documents


def make_hashed_documents(spark, rows):
    return documents(spark, rows).withColumn("identity", xxhash64("doc_id"))


def test_hashes_are_unique_and_independent_of_row_order(spark):
    input_rows = [*EDGE_CASE_ROWS, *[(6, "again")] * 50]
    docs = make_hashed_documents(spark, input_rows)
    rows = salt_duplicate_ids(docs, "identity").collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(input_rows)
    assert len({row.identity for row in rows}) == len(input_rows)
    assert {row.identity for row in rows} > {row.identity for row in docs.collect()}
    assert set(rows) == set(
        salt_duplicate_ids(
            make_hashed_documents(spark, input_rows[::-1]), "identity"
        ).collect()
    )


def test_handles_unorderable_columns_and_empty_input(spark):
    docs = make_hashed_documents(spark, [(1, "a"), (1, "b")]).withColumn(
        "tags", create_map("text", "text")
    )
    assert collect_by_id(salt_duplicate_ids(docs, "identity"), "tags", "text") == {
        "a": {"a": "a"},
        "b": {"b": "b"},
    }
    assert (
        salt_duplicate_ids(make_hashed_documents(spark, []), "identity").collect() == []
    )
