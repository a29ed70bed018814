"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

import os
import re
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def snapshot_path(name: str) -> str:
    """Return the directory of the named test snapshot."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_sql(sql: str, snapshot: str) -> pa.Table:
    """Run a SQL query in DuckDB against the tables of a snapshot."""
    with duckdb.connect() as connection:
        for table_path in Path(snapshot).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Return rows as tuples in a deterministic order, with timestamps as naive UTC datetimes."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    columns = [
        [
            v.replace(tzinfo=None) if isinstance(v, datetime) else v
            for v in _cast_to_utc(c).to_pylist()
        ]
        for c in table.columns
    ]
    return sorted(
        zip(*columns), key=lambda row: [repr(v) for v in row if type(v) is not float]
    )


def assert_same_table(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floats are compared with a relative tolerance of 1e-9.
    """
    actual = actual.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual.column_names == expected.column_names
    assert [_cast_to_utc(c).type for c in actual.columns] == [
        _cast_to_utc(c).type for c in expected.columns
    ]
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        if actual_row != expected_row:
            approx_row = (
                pytest.approx(v, rel=1e-9) if type(v) is float else v
                for v in expected_row
            )
            assert actual_row == tuple(approx_row)
    assert actual.num_rows == expected.num_rows


def assert_scalable(df: DataFrame) -> None:
    """Assert that the physical plan has no operators that scale poorly.

    Rejects Cartesian and nested loop joins, row-at-a-time Python UDFs, global or per-tenant
    grouped map UDFs, and single-partition exchanges other than for a global aggregate.
    """
    plan = df._jdf.queryExecution().executedPlan().toString()
    single_partition_pattern = (
        r"Exchange SinglePartition.*\n(?!.*Aggregate\(keys?=\[\])"
    )
    assert not re.search(
        f"CartesianProduct|NestedLoopJoin|BatchEvalPython|{single_partition_pattern}",
        plan,
    )
    assert not re.search(r"FlatMapGroupsIn\w+ \[(tenant_id#\d+)?\]", plan)


def _cast_to_utc(column: pa.ChunkedArray) -> pa.ChunkedArray:
    is_timestamp = pa.types.is_timestamp(column.type)
    return column.cast(pa.timestamp("us", "UTC")) if is_timestamp else column
