"""Tests that the documentation stays in sync with the code."""

import re
from pathlib import Path

from eventlake.catalog import get_all_queries
from eventlake.defaults import RUN_DATE
from tests.lakes import LocalLake, record

PROJECT_ROOT = Path(__file__).parents[1]


def test_every_query_is_listed_with_its_description():
    markdown = (PROJECT_ROOT / "docs" / "queries.md").read_text()
    expected_rows = [
        f"| `{name}` | {query.__doc__.rstrip('.')} |"
        for name, query in get_all_queries().items()
    ]
    assert expected_rows == [
        line for line in markdown.splitlines() if line.startswith("| `")
    ]


def test_readme_example_runs(spark, tmp_path):
    lake = LocalLake(spark, f"{tmp_path}/lake")
    lake.put(RUN_DATE, "acme", record("acme", "e1", RUN_DATE, visitor="v1"))
    (example,) = re.findall(
        "```python\n(.*?)```", (PROJECT_ROOT / "README.md").read_text(), re.DOTALL
    )
    exec(example.replace("/data", str(tmp_path)), {})
    assert lake.feature_rows() == [(RUN_DATE, "acme", 1, 0, 0, 0.0)]
