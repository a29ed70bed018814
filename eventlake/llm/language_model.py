"""Score documents by their encoding cost under a context-mixing language model of the corpus.

Training texts are hash-partitioned across learners, each of which trains online on its partition.
Their counts are summed and their mixers averaged (Zinkevich et al., "Parallelized stochastic
gradient descent", 2010). The model is independent of input partitioning.

Counts are exact for every context, so the model grows with the corpus. The most frequent contexts
are broadcast for map-side lookup. The rest stay in a DataFrame and are joined to the distinct
grams that need them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftright,
    size,
    struct,
    xxhash64,
)

from eventlake.llm.context_mixing import (
    GRAM_BYTES,
    ORDERS,
    ContextMixer,
    Grams,
    OnlineTrainer,
    Scorer,
    extract_ngrams,
)
from eventlake.llm.frames import make_temp_column_name, with_struct_fields
from eventlake.llm.identities import salt_duplicate_ids
from eventlake.llm.text import map_text_batches, make_struct_array
from eventlake.operators.joins import broadcast_if_small
from eventlake.sources.scratch import materialize

TABLE_BITS = 22
LEARNER_BYTES = 64 * 2**20

_BATCH_ROWS = 2**16
# Fixed-point unit for mixer parameters, so their sum does not depend on aggregation order.
_MIXER_UNIT = 2.0**-44


@dataclass(frozen=True)
class LanguageModel:
    """A trained, broadcast ``ContextMixer``, plus any rare contexts that did not fit in it."""

    tables: Broadcast
    rare_contexts: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        table_bits: int = TABLE_BITS,
        learner_bytes: int = LEARNER_BYTES,
    ) -> "LanguageModel":
        """Train on the full text of every document, including duplicates. Null counts as empty.

        At most ``2 ** table_bits`` counts (16 bytes each) are broadcast. The rest are joined, so
        this limit does not affect scores. With no documents, the model stays untrained and every
        byte costs eight bits.
        """
        texts = docs.select("doc_id", "text").fillna({"text": ""})
        total_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0]
        model = ContextMixer.untrained()
        rare_contexts = None
        if total_bytes:
            learner_outputs = _train_learners(
                texts, math.ceil(total_bytes / learner_bytes), total_bytes
            )
            totals = materialize(
                learner_outputs.groupBy("key").agg(F.sum("number").alias("number"))
            )
            frequent_counts, rare_contexts = _split_counts_by_frequency(
                totals.filter(col("key") >= 0), 2**table_bits
            )
            (ngrams, counts), (_, mixer_sums) = _collect_sorted_columns(
                frequent_counts
            ), _collect_sorted_columns(totals.filter(col("key") < 0))
            avg_params = np.split(
                (mixer_sums[:-1] / mixer_sums[-1]).astype(np.float32),
                [len(model.weights)],
            )
            model = ContextMixer(counts, ngrams, *avg_params)
        return cls(
            docs.sparkSession.sparkContext.broadcast(tuple(model)), rare_contexts
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``n_bytes``, ``bits_per_byte`` and ``score`` columns computed over the full text.

        The score is the log10 probability of the ASCII-lowercased words plus an end-of-text marker,
        so null or empty text counts as one byte. Scoring does not update the model: identical texts
        get the same score, and rows are scored independently.
        """
        lookup_col = make_temp_column_name()
        return self.with_scores(
            docs.withColumn(lookup_col, self.look_up("text")), lookup_col
        )

    def look_up(self, text: Column | str) -> Column:
        """Look up text in the broadcast model and return the struct that ``with_scores`` needs."""
        scorer = _TaskScorer(self.tables, self.rare_contexts is not None)
        return map_text_batches(
            text, scorer, "n_bytes long, bits double, rare array<long>", GRAM_BYTES
        )

    def with_scores(self, df: DataFrame, lookup_col: str) -> DataFrame:
        """Replace a ``look_up`` result column with the output columns described in ``score``."""
        lookup = col(lookup_col)

        def make_score_struct(bits: Column) -> Column:
            return struct(
                lookup["n_bytes"].alias("n_bytes"),
                (bits / lookup["n_bytes"]).alias("bits_per_byte"),
                (-bits * math.log10(2)).alias("score"),
            )

        if self.rare_contexts is None:
            return with_struct_fields(df, make_score_struct(lookup["bits"])).drop(
                lookup_col
            )

        row_id_col = make_temp_column_name()
        rare_bits_col = make_temp_column_name()
        df = materialize(df.withColumn(row_id_col, monotonically_increasing_id()))
        rare_grams = df.select(row_id_col, explode(lookup["rare"]).alias("gram"))
        gram_costs = _costs(
            rare_grams.select("gram").distinct(), self.tables, self.rare_contexts
        )
        scored_grams = rare_grams.join(materialize(gram_costs), "gram")
        row_totals = broadcast_if_small(
            scored_grams.groupBy(row_id_col).agg(F.sum("bits").alias(rare_bits_col))
        )
        joined = df.withColumn(lookup_col, lookup.dropFields("rare")).join(
            row_totals, row_id_col, "left"
        )
        bits = lookup["bits"] + coalesce(rare_bits_col, lit(0))
        return with_struct_fields(
            joined.orderBy(row_id_col), make_score_struct(bits)
        ).drop(lookup_col, row_id_col, rare_bits_col)


class _TaskScorer:
    """Scores text batches with one scorer per task and lists the rare grams that need a join."""

    def __init__(self, tables: Broadcast, has_rare_contexts: bool):
        self._tables = tables
        self._has_rare_contexts = has_rare_contexts

    @cached_property
    def _scorer(self) -> Scorer:
        return Scorer(ContextMixer(*self._tables.value))

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        grams = Grams.of(texts)
        rare_grams = pa.nulls(len(texts), pa.list_(pa.int64()))
        if self._has_rare_contexts:
            # Checking the longest context is enough: shorter ones are at least as frequent.
            is_broadcast = self._scorer.model.knows(
                extract_ngrams(grams.distinct, max(ORDERS)) >> 8
            )
            grams, rare_grams = (
                grams.only(is_broadcast),
                grams.only(~is_broadcast).by_text(),
            )
        return make_struct_array(
            n_bytes=grams.sizes, bits=self._scorer.bits(grams), rare=rare_grams
        )


def _train_learners(texts: DataFrame, num_learners: int, total_bytes: int) -> DataFrame:
    """Train one learner per partition and return each learner's counts, keyed by n-gram.

    Negative keys hold the learner's weighted mixer parameters and its averaging weight.
    """

    def make_batches(keys: np.ndarray, values: np.ndarray) -> list[pa.RecordBatch]:
        return pa.table({"key": keys, "number": values}).to_batches(_BATCH_ROWS)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = OnlineTrainer()
        for ngrams, counts in learner.learn(text_batch for (text_batch,) in batches):
            yield from make_batches(ngrams, counts)
        pa.default_memory_pool().release_unused()
        mixer_params = np.concatenate(
            [learner.model.weights, learner.model.corrections, [1]], dtype=float
        )
        weighted_params = np.rint(
            mixer_params * learner.bytes_seen / total_bytes / _MIXER_UNIT
        ).astype(np.int64)
        yield from make_batches(np.arange(-len(mixer_params), 0), weighted_params)

    return _shuffle_to_learners(texts, num_learners).mapInArrow(
        train_partition, "key long, number long"
    )


def _shuffle_to_learners(texts: DataFrame, num_learners: int) -> DataFrame:
    """Create one pseudorandomly ordered partition per learner, salting duplicates to avoid skew."""
    salted_df = salt_duplicate_ids(
        texts.select(xxhash64("doc_id", "text").alias("draw"), "text"), "draw"
    )
    partitioned_df = salted_df.repartitionById(
        num_learners, pmod("draw", lit(num_learners)).cast("int")
    )
    return partitioned_df.sortWithinPartitions("draw").select("text")


def _split_counts_by_frequency(
    counts: DataFrame, max_broadcast_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split into frequent-context counts and rare (``context``, ``followers``) rows, if any."""
    if counts.count() <= max_broadcast_rows:
        return counts, None
    contexts = counts.groupBy(shiftright("key", 8).alias("context")).agg(
        floor(4 * log2(F.sum("number"))).alias("level"),
        collect_list(struct("key", "number")).alias("followers"),
    )
    contexts = materialize(contexts)
    levels, sizes = _collect_sorted_columns(
        contexts.groupBy("level").agg(F.sum(size("followers")))
    )
    cumulative_sizes = np.cumsum(sizes[::-1])[::-1]
    is_frequent = col("level") > int(levels[cumulative_sizes > max_broadcast_rows][-1])
    return contexts.filter(is_frequent).select(inline("followers")), contexts.filter(
        ~is_frequent
    )


def _collect_sorted_columns(df: DataFrame) -> list[np.ndarray]:
    """Collect columns as NumPy arrays, sorted by the first. The data must fit on the driver."""
    return [column.to_numpy() for column in df.toArrow().sort_by(df.columns[0]).columns]


def _costs(grams: DataFrame, tables: Broadcast, rare_contexts: DataFrame) -> DataFrame:
    """Compute the cost in ``bits`` per ``gram``, joining only rare contexts to avoid hot keys."""

    def find_missing_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        broadcast_model = ContextMixer(*tables.value)
        for (gram_batch,) in batches:
            for order in ORDERS:
                contexts = extract_ngrams(gram_batch.to_numpy(), order) >> 8
                pairs = pa.record_batch({"gram": gram_batch, "context": contexts})
                yield pairs.filter(~broadcast_model.knows(contexts))

    def compute_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        broadcast_model = ContextMixer(*tables.value)
        for gram_batch, followers in batches:
            gram_batch = gram_batch.to_numpy()
            parts = [
                broadcast_model.followers(extract_ngrams(gram_batch, order) >> 8)
                for order in ORDERS
            ]
            parts.append([field.to_numpy() for field in followers.flatten().flatten()])
            ngrams, counts = map(np.concatenate, zip(*parts))
            ngrams, first_indices = np.unique(ngrams, return_index=True)
            model = broadcast_model._replace(
                counts=counts[first_indices], ngrams=ngrams
            )
            yield pa.record_batch({"gram": gram_batch, "bits": model.costs(gram_batch)})

    missing_contexts = grams.mapInArrow(
        find_missing_contexts, "gram long, context long"
    )
    contexts_by_gram = missing_contexts.join(rare_contexts, "context", "left").groupBy(
        "gram"
    )
    followers_by_gram = contexts_by_gram.agg(
        flatten(collect_list("followers")).alias("followers")
    )
    return followers_by_gram.mapInArrow(compute_costs, "gram long, bits double")
