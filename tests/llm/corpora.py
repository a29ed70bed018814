"""Small synthetic corpora for tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that collide with operator output or temporary columns, plus two that need quoting.
CLASHING_COLUMNS = [
    *"row key node copy shard slot place score host rule spans hits ids order count".split(),
    *"fingerprint terms n_bytes n_tokens word draw _block".split(),
    "a.b",
    "x y",
]


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random words, so texts with different seeds are unlikely to share a passage."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_table(
    spark: SparkSession, rows: list[tuple], **column_types: str
) -> DataFrame:
    """Create a DataFrame with the given column names and Arrow types."""
    columns = zip(*rows) if rows else [[]] * len(column_types)
    return spark.createDataFrame(
        pa.table(list(map(list, columns)), schema=pa.schema(column_types))
    )


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, adding a source of "web", "books" or null."""
    rows_with_source = [
        (doc_id, text, ["web", "books", None][(doc_id or 0) % 3])
        for doc_id, text in rows
    ]
    return make_table(
        spark, rows_with_source, doc_id="int64", text="string", source="string"
    )


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return documents(spark, list(enumerate(texts)))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each of the ``CLASHING_COLUMNS`` with the sentinel value "own"."""
    return df.select("*", *(lit("own").alias(name) for name in CLASHING_COLUMNS))


def get_preserved_columns(df: DataFrame) -> set[str]:
    """Return the ``CLASHING_COLUMNS`` that an operator left unchanged."""
    assert len(set(df.columns)) == len(df.columns)
    return {name for name, value in df.first().asDict().items() if value == "own"}


def collect_by_id(df: DataFrame, column: str, key: str = "doc_id") -> dict:
    """Collect ``column`` into a dict indexed by the ``key`` column."""
    return {row[key]: row[column] for row in df.select(key, column).collect()}


def has_python_stage(df: DataFrame) -> bool:
    """Return whether any part of the physical plan runs outside the JVM."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        marker in plan for marker in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )


LONG_TEXT = random_text(99, 300_000)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "One"),
    (5, "ÄRGER\u00a0und İstanbul \U0001f600 nul\x00byte\x1c  spaces\u2003 \n\nend "),
    (6, random_text(6, 60)),
    (6, random_text(6, 60)),
    (7, random_text(7, 60)),
    (7, random_text(8, 60)),
    (None, random_text(9, 60)),
    (None, None),
    (-(2**63), LONG_TEXT),
    (2**63 - 1, "x" * 200_000),
]
