"""Pipeline that turns raw documents into shuffled token files for training.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Intermediate results are materialized as
Parquet on shared storage, so losing an executor never triggers recomputation of earlier stages.

Every stage except the last preserves its input columns, regardless of their names. Text is never
truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventlake.llm.decontamination import drop_contaminated
from eventlake.llm.frames import packed
from eventlake.llm.mixing import mix_sources
from eventlake.llm.near_duplicates import drop_near_duplicates
from eventlake.llm.queries import (
    get_default_tokenizer,
    read_table,
    build_token_index,
    train_toxicity_model,
)
from eventlake.llm.token_files import TokenFiles, get_stored_order
from eventlake.sources.scratch import materialize, create_scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``labels``. Null text is treated as empty."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, and all rows without words."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Rows without words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, upsampling small sources.

    Repeated documents keep their id, and null is treated as a separate source.
    """
    required_cols = {name: col(name) for name in ("doc_id", "source", "text")}
    return mix_sources(packed(docs, **required_cols)).select("row.*")


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Tokenize and write all rows in their mixed order, then read the files back to index them.

    Null or empty text produces only the end token. ``output`` defaults to a scratch directory.
    """
    token_files = TokenFiles(
        spark, output or create_scratch_folder(spark, "token-files").path
    )
    token_files.write(docs, get_default_tokenizer(), order=get_stored_order(docs))
    return build_token_index(token_files)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, **output: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. ``output=`` is a new path for token files."""
    docs = read_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, final_stage) = STAGES
    for _, stage in preprocessing_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir, **output)
