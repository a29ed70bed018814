"""Baseline unigram language model, based on smoothed word frequencies in the training corpus."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from eventlake.llm.frames import make_temp_column_name, with_struct_fields
from eventlake.llm.text import (
    SLICE_BYTES,
    Words,
    map_text_batches,
    offsets_to_parent_indices,
    iter_slices,
    make_struct_array,
)
from eventlake.sources.scratch import materialize

MAX_BROADCAST_WORDS = 2**22

_MAX_BROADCAST_WORD_BYTES = 32


def count_words(docs: DataFrame) -> DataFrame:
    """Return each ``word`` and its ``count``, lowercasing A-Z and splitting on ASCII whitespace."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (texts,) in batches:
            for rows in iter_slices(texts, 2 * SLICE_BYTES):
                words = Words.of(texts[rows])
                yield pa.record_batch(
                    {"word": words.vocabulary, "count": np.bincount(words.ids)}
                )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def with_base_scores(
    docs: DataFrame,
    train_docs: DataFrame,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
    **other_scores: Column,
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    A text's tokens are its words plus an EOS token, so a null or empty text has one token. The
    score sums ``log10((c + 0.5) / (N + 0.5 * (V + 1)))`` over the tokens, where ``c`` is the
    token's count, ``N`` the total token count and ``V`` the vocabulary size in ``train_docs``. A
    token is known if ``c`` is not 0.

    All counts are exact. The most frequent words, up to ``max_broadcast_words``, are broadcast and
    looked up map-side, so hot keys cannot skew the join on the remaining words. Any
    ``other_scores`` of the text are computed in the same pass, by the same Python worker.
    """
    counts = materialize(count_words(train_docs))
    eos_count = train_docs.count()
    total_words, vocab_size = counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    is_short = octet_length("word") <= _MAX_BROADCAST_WORD_BYTES
    frequent = counts.filter(
        is_short & (col("count") > total_words / max_broadcast_words)
    ).toArrow()
    broadcast_gains = docs.sparkSession.sparkContext.broadcast(
        (
            frequent["word"].combine_chunks(),
            np.append(_compute_score_gain(frequent["count"].to_numpy()), 0),
        )
    )

    def score_frequent_words(texts: pa.Array) -> pa.StructArray:
        (vocabulary, gains), words = broadcast_gains.value, Words.of(texts)
        indices = words.places_in(vocabulary)
        rare_positions = np.flatnonzero(indices < 0)
        rare_offsets = np.searchsorted(rare_positions, words.offsets)
        return make_struct_array(
            n_words=np.diff(words.offsets),
            n_rare=np.diff(rare_offsets),
            gain=np.bincount(
                offsets_to_parent_indices(words.offsets), gains[indices], len(texts)
            ).astype(float),
            rare=pa.ListArray.from_arrays(
                rare_offsets, words.vocabulary.take(words.ids[rare_positions])
            ),
        )

    lookup_col = make_temp_column_name()
    row_id_col = make_temp_column_name()
    rare_col = make_temp_column_name()
    lookup = map_text_batches(
        "text",
        score_frequent_words,
        "n_words long, n_rare long, gain double, rare array<string>",
    )
    new_columns = {
        lookup_col: lookup,
        row_id_col: monotonically_increasing_id(),
        **other_scores,
    }
    staged = materialize(docs.withColumns(new_columns).drop("text"))

    rare_words = staged.select(
        row_id_col, explode(col(lookup_col)["rare"]).alias("word")
    ).join(counts, "word")
    rare_gain = F.sum(log10(2 * col("count") + 1))
    rare_stats = struct(count("*").alias("n_known"), rare_gain.alias("gain")).alias(
        rare_col
    )
    pruned = staged.withColumn(lookup_col, col(lookup_col).dropFields("rare"))
    joined = pruned.join(
        rare_words.groupBy(row_id_col).agg(rare_stats), row_id_col, "left"
    )

    n_tokens = col(lookup_col)["n_words"] + 1
    n_unknown = col(lookup_col)["n_rare"] - coalesce(col(rare_col)["n_known"], lit(0))
    gain = (
        col(lookup_col)["gain"]
        + coalesce(col(rare_col)["gain"], lit(0))
        + float(_compute_score_gain(eos_count))
    )
    unknown_score = math.log10(
        0.5 / (total_words + eos_count + 0.5 * (vocab_size + bool(eos_count) + 1))
    )
    scores = struct(
        n_tokens.alias("n_tokens"),
        (n_tokens - n_unknown - int(not eos_count)).alias("n_known"),
        lit(total_words + eos_count).cast("long").alias("train_tokens"),
        (n_tokens * unknown_score + gain).alias("base_score"),
    )
    return with_struct_fields(joined, scores).drop(lookup_col, row_id_col, rare_col)


def _compute_score_gain(counts: np.ndarray | int) -> np.ndarray:
    """Return the log10 probability gain over an unknown token for the given token counts."""
    return np.log10(2 * counts + 1)
