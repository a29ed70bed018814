"""Queries that apply each corpus operator to a folder's full tables, one result per input row.

The folder contains ``documents``, ``pages``, ``labels`` and ``benchmark`` as ``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from eventlake.llm.decontamination import find_contamination
from eventlake.llm.language_model import LanguageModel
from eventlake.llm.main_text import extract_main_text
from eventlake.llm.min_max_hash import MinMaxHash
from eventlake.llm.mixing import mix_sources
from eventlake.llm.near_duplicates import find_near_duplicate_groups
from eventlake.llm.sharding import assign_shards, compute_shard_id
from eventlake.llm.token_files import TokenFiles
from eventlake.llm.toxicity import THRESHOLD, ToxicityModel
from eventlake.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rule_table
from eventlake.llm.word_counts import with_base_scores
from eventlake.sources.files import literal
from eventlake.sources.scratch import create_scratch_folder

URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]

# (held-out fold, number of folds) for each model.
TOXICITY_HELD_OUT = 2, 4
LANGUAGE_HELD_OUT = 1, 5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from the folder."""
    return spark.read.parquet(literal(f"{folder}/{name}.parquet"))


def get_default_tokenizer() -> str:
    """Return the path to the byte-level tokenizer in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def build_token_index(files: TokenFiles) -> DataFrame:
    """Decode the token files and return each document's offset, token count and checksum."""
    return files.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to the given fold. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model, holding out a quarter of the labels for evaluation."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return ToxicityModel.fit(docs, labels.filter(~in_fold(*TOXICITY_HELD_OUT)))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles."""
    docs = read_table(spark, folder, "documents")
    return find_near_duplicate_groups(docs, MinMaxHash(shingle_words=4))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked according to ``URL_RULES``."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return classify_urls(pages, create_rule_table(spark, URL_RULES)).drop("url")


def shard_plan(spark: SparkSession, folder: str, num_shards: int = 8) -> DataFrame:
    """Return each document's size, checksum, shard and slot, and its shard after adding a shard."""
    content = coalesce("text", lit("")).cast("binary")
    doc_metadata = read_table(spark, folder, "documents").select(
        "doc_id",
        (octet_length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assignments = assign_shards(doc_metadata, num_shards)
    return assignments.withColumn(
        "grown_shard", compute_shard_id("doc_id", num_shards + 1)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, contributing terms and nearest example."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = train_toxicity_model(spark, folder).score(docs)
    return scored.select(
        "doc_id",
        in_fold(*TOXICITY_HELD_OUT).alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        array_join("terms", " ").alias("terms"),
        get("neighbours", 0)["doc_id"].alias("nearest_example"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, folder, "documents"))


def token_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files in a scratch folder, then read them back to index them."""
    files = TokenFiles(spark, create_scratch_folder(spark, "token-files").path)
    files.write(read_table(spark, folder, "documents"), get_default_tokenizer())
    return build_token_index(files)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_repeated", "n_marked")


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under the word-count and context-mixing models."""
    held_out = in_fold(*LANGUAGE_HELD_OUT).alias("held_out")
    docs = read_table(spark, folder, "documents").select("doc_id", held_out, "text")
    train_docs = docs.filter(~col("held_out"))
    model = LanguageModel.fit(train_docs)
    base_scored = with_base_scores(docs, train_docs, model=model.look_up("text"))
    scored = model.with_scores(base_scored, "model")
    base_columns = ["n_tokens", "n_known", "train_tokens", "base_score"]
    return scored.select("doc_id", "held_out", *base_columns, "score", "bits_per_byte")


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
