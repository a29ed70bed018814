"""Score toxicity from a text's k nearest labelled examples by TF-IDF cosine similarity.

With the full vocabulary, similarity would be dominated by topic and language rather than by a
text's few toxic terms. Vectors are therefore restricted to terms associated with toxic labels, as
in Yang and Pedersen, "A comparative study on feature selection in text categorization" (1997).
The nearest-neighbour search in that feature space is exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    count_if,
    exp,
    lit,
    log,
    log1p,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

from eventlake.llm.block_max import BlockMaxIndex
from eventlake.llm.frames import packed, with_struct_fields
from eventlake.llm.terms import TermCounts, subtract_longer_term_counts
from eventlake.llm.text import (
    sizes_to_offsets,
    map_text_batches,
    hash_shingles,
    iter_slices,
    make_struct_array,
)
from eventlake.operators.joins import broadcast_if_small
from eventlake.sources.scratch import create_scratch_folder

THRESHOLD = 0.3

# Critical value of the likelihood-ratio test for term-label independence at p = 0.0001.
_SIGNIFICANCE_THRESHOLD = 15.1
# Prior calibration coefficients: the log-odds intercept, then the toxic and clean vote weights.
_PRIOR = (-2.0, 1.0, -1.0)
_FALLBACK_COEFFICIENTS = (-np.inf, 0.0, 0.0)
_NEIGHBOUR_TYPE = "struct<doc_id: long, toxic: boolean, cosine: double>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for training on a bounded sample of labelled documents, selected by id hash.

    The sample has at most ``max_examples`` documents and ``max_postings`` vector entries, which
    bounds the size of the broadcast index. A term must be at least ``min_lift`` times as common in
    toxic examples as in clean ones, and only the ``max_terms`` most significant terms are used.
    """

    neighbours: int = 15
    max_examples: int = 100_000
    max_postings: int = 4_000_000
    max_terms: int = 20_000
    min_lift: float = 10.0


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN classifier: an index of labelled examples and vote calibration coefficients."""

    neighbours: int
    tables: Broadcast
    calibration: tuple[float, float, float] = _FALLBACK_COEFFICIENTS

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> "ToxicityModel":
        """Fit on ``labels`` (doc_id, toxic: 0 or 1), with document frequencies from all ``docs``.

        Null labels and labels with no matching document are ignored. If an id has conflicting
        labels, toxic takes precedence. Exact duplicates and most near duplicates count once.
        Unless both classes have examples, every score is 0.
        """
        with create_scratch_folder(docs.sparkSession, "toxicity") as scratch:
            examples = scratch.store(
                _sample_examples(docs, labels, settings.max_examples), "examples"
            )
            n_toxic, n_clean = examples.agg(
                count_if("toxic"), count_if(~col("toxic"))
            ).first()
            vocabulary = _select_discriminative_terms(
                examples, n_toxic, n_clean, settings
            )
            idf = _compute_idf(docs, vocabulary)
            vectors = scratch.store(
                _vectorize_examples(examples, vocabulary, idf), "vectors"
            )
            index, indexed_examples = _build_index(
                vectors, len(vocabulary), settings.max_postings
            )

            tables = docs.sparkSession.sparkContext.broadcast(
                (vocabulary, idf, indexed_examples, *index)
            )
            model = cls(settings.neighbours, tables)
            return model._calibrated(examples) if n_toxic and n_clean else model

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the full text is toxic, and its supporting evidence.

        ``terms`` lists the text's discriminative terms and ``neighbours`` the examples that voted,
        each weighted by squared cosine similarity. Scores depend only on the text, so duplicates
        get the same score. Null and empty texts get the base rate for texts with no such terms.
        """
        with_evidence = with_struct_fields(docs, self._evidence(self.neighbours))
        intercept, toxic_weight, clean_weight = self.calibration
        toxic_votes, clean_votes = _compute_neighbour_votes(col("neighbours"))
        log_odds = intercept + toxic_weight * toxic_votes + clean_weight * clean_votes
        return with_evidence.withColumn("score", 1 / (1 + exp(-log_odds)))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the documents that score below the threshold, with their columns unchanged."""
        scored = self.score(packed(docs, text=col("text")))
        return scored.filter(col("score") < threshold).select("row.*")

    def _evidence(self, k: int) -> Column:
        tables = self.tables

        def find_neighbours(texts: pa.Array) -> pa.StructArray:
            vocabulary, idf, examples, *index_arrays = tables.value
            index = BlockMaxIndex(*index_arrays)
            term_counts = TermCounts.of(texts, vocabulary)
            offsets = term_counts.offsets(len(texts))
            weights = term_counts.unit_weights(idf)
            nearest = [(np.empty(0, np.int64), np.empty(0))] * len(texts)
            for text_idx in np.flatnonzero(np.diff(offsets)):
                entries = slice(offsets[text_idx], offsets[text_idx + 1])
                nearest[text_idx] = index.nearest(
                    term_counts.terms[entries], weights[entries], k
                )
            example_indices, cosines = map(np.concatenate, zip(*nearest))
            doc_ids, labels = examples.take(example_indices).flatten()
            return make_struct_array(
                terms=pa.ListArray.from_arrays(
                    offsets, vocabulary.take(term_counts.terms)
                ),
                neighbours=pa.ListArray.from_arrays(
                    sizes_to_offsets([len(indices) for indices, _ in nearest]),
                    make_struct_array(doc_id=doc_ids, toxic=labels, cosine=cosines),
                ),
            )

        return map_text_batches(
            _sanitize_text(),
            find_neighbours,
            f"terms array<string>, neighbours array<{_NEIGHBOUR_TYPE}>",
        )

    def _calibrated(self, examples: DataFrame) -> "ToxicityModel":
        """Return a copy calibrated on the examples' leave-one-out votes (Platt scaling)."""
        with_evidence = with_struct_fields(
            examples, self._evidence(self.neighbours + 1)
        )
        other_neighbours = F.filter(
            "neighbours", lambda x: x["doc_id"] != col("doc_id")
        )
        votes = _compute_neighbour_votes(F.slice(other_neighbours, 1, self.neighbours))
        train_df = with_evidence.select(lit(1.0), *votes, col("toxic").cast("double"))
        *feature_columns, labels = (
            train_df.toDF("one", "for", "against", "toxic").toArrow().columns
        )
        features = np.array(feature_columns)
        coefficients = np.array(_PRIOR)
        for _ in range(200):
            probabilities = 1 / (1 + np.exp(-coefficients @ features))
            hessian = features * (
                probabilities * (1 - probabilities)
            ) @ features.T + np.eye(3)
            gradient = features @ (labels.to_numpy() - probabilities) - (
                coefficients - _PRIOR
            )
            step = np.linalg.solve(hessian, gradient)
            coefficients += step / max(1, 2 * abs(step).max())
        return replace(self, calibration=tuple(coefficients.round(6).tolist()))


def _sanitize_text() -> Column:
    return make_valid_utf8(coalesce("text", lit("")))


def _compute_neighbour_votes(neighbours: Column) -> tuple[Column, Column]:
    """Return the log-scaled weighted votes of the toxic and the clean neighbours."""

    def sum_votes(is_toxic: bool) -> Column:
        matching = F.filter(
            neighbours, lambda neighbour: neighbour["toxic"] == is_toxic
        )
        return log1p(
            aggregate(matching, lit(0.0), lambda acc, x: acc + x["cosine"] ** 2)
        )

    return sum_votes(True), sum_votes(False)


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample labelled documents, keeping one per MinHash and label to drop likely duplicates."""

    def compute_minhash(texts: pa.Array) -> pa.Array:
        hashes, offsets = hash_shingles(texts, 3)
        min_hashes = np.append(hashes.view(np.int64), 0)[offsets[:-1]]
        return pa.array(min_hashes * (np.diff(offsets) > 0))

    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    valid_labels = doc_labels.dropna().join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sample = broadcast_if_small(valid_labels.orderBy(xxhash64("doc_id")).limit(limit))
    texts = docs.select("doc_id", "text").join(sample, "doc_id")
    unique_docs = texts.groupBy("doc_id", "toxic").agg(
        F.max(_sanitize_text()).alias("text")
    )
    hashed = unique_docs.withColumn(
        "sketch", map_text_batches("text", compute_minhash, "long")
    )
    first_doc = F.min(struct(col("doc_id").cast("long").alias("doc_id"), "text")).alias(
        "first"
    )
    return hashed.groupBy("sketch", "toxic").agg(first_doc).select("first.*", "toxic")


def _select_discriminative_terms(
    examples: DataFrame, n_toxic: int, n_clean: int, settings: ToxicitySettings
) -> pa.Array:
    """Select the terms overrepresented in toxic examples, using a likelihood-ratio test."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, labels in batches:
            for rows in iter_slices(texts):
                term_counts = TermCounts.of(texts[rows])
                is_toxic = labels[rows].to_numpy(zero_copy_only=False)[
                    term_counts.texts
                ]
                terms_by_class = (
                    term_counts.terms[is_toxic],
                    term_counts.terms[~is_toxic],
                )
                counts = (
                    np.bincount(terms, minlength=len(term_counts.vocabulary))
                    for terms in terms_by_class
                )
                yield pa.record_batch(
                    [term_counts.vocabulary, *counts], ["term", "toxic", "clean"]
                )

    def log_likelihood(n_pos: Column, n_neg: Column) -> Column:
        parts = (
            when(n > 0, n * log(n / (n_pos + n_neg))).otherwise(0)
            for n in (n_pos, n_neg)
        )
        return sum(parts)

    def has_min_lift(
        toxic_freq: Column | int, clean_freq: Column | int
    ) -> Column | bool:
        return toxic_freq * n_clean >= settings.min_lift * clean_freq * n_toxic

    labelled = examples.select("text", "toxic")
    partial_counts = labelled.mapInArrow(
        count_partition, "term string, toxic long, clean long"
    )
    totals = partial_counts.groupBy("term").sum().toDF(*partial_counts.columns)
    toxic_freq = col("toxic")
    clean_freq = col("clean")
    statistic = 2 * (
        log_likelihood(toxic_freq, clean_freq)
        + log_likelihood(n_toxic - toxic_freq, n_clean - clean_freq)
        - log_likelihood(lit(n_toxic), lit(n_clean))
    )
    candidates = totals.filter(
        has_min_lift(toxic_freq, clean_freq) & (statistic >= _SIGNIFICANCE_THRESHOLD)
    )
    top_terms = (
        candidates.orderBy(-statistic, "term").limit(settings.max_terms).collect()
    )
    # Drop stems whose lift comes from longer terms: they only add clean words with the same prefix.
    adjusted = subtract_longer_term_counts({term: freqs for term, *freqs in top_terms})
    return pa.array(
        [term for term, freqs in adjusted.items() if has_min_lift(*freqs)], pa.string()
    )


def _compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute each term's smoothed IDF. An extra sentinel term tracks the total document count."""
    size = len(vocabulary) + 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(size, np.int64)
        for (texts,) in batches:
            doc_freqs[-1] += len(texts)
            for rows in iter_slices(texts):
                doc_freqs += np.bincount(
                    TermCounts.of(texts[rows], vocabulary).terms, minlength=size
                )
        yield pa.record_batch({"term": np.arange(size), "holders": doc_freqs})

    partial_counts = docs.select(_sanitize_text().alias("text")).mapInArrow(
        count_partition, "term long, holders long"
    )
    terms, totals = partial_counts.groupBy("term").sum("holders").toArrow().columns
    doc_freqs = np.ones(size)
    doc_freqs[terms.to_numpy()] += totals.to_numpy()
    return 1 + np.log(doc_freqs[-1] / doc_freqs[:-1])


def _vectorize_examples(
    examples: DataFrame, vocabulary: pa.Array, idf: np.ndarray
) -> DataFrame:
    def vectorize(texts: pa.Array) -> pa.Array:
        term_counts = TermCounts.of(texts, vocabulary)
        entries = make_struct_array(
            weight=term_counts.unit_weights(idf), term=term_counts.terms
        )
        return pa.ListArray.from_arrays(term_counts.offsets(len(texts)), entries)

    vector = map_text_batches(
        "text", vectorize, "array<struct<weight: double, term: long>>"
    )
    return examples.select("doc_id", "toxic", vector.alias("vector")).filter(
        F.size("vector") > 0
    )


def _build_index(
    vectors: DataFrame, vocab_size: int, max_postings: int
) -> tuple[BlockMaxIndex, pa.StructArray]:
    """Return an index of the examples, clustered by top-weighted term, and their ids and labels."""
    sample_key = xxhash64("doc_id").alias("draw")
    sorted_keys, sizes = (
        vectors.select(sample_key, F.size("vector")).toArrow().sort_by("draw").columns
    )
    cutoff = np.searchsorted(np.cumsum(sizes), max_postings, "right")
    if cutoff < len(sorted_keys):
        vectors = vectors.filter(sample_key < sorted_keys[cutoff].as_py())

    table = vectors.select(
        "*", array_max("vector")["term"].alias("heaviest"), sample_key
    ).toArrow()
    table = table.sort_by([("heaviest", "ascending"), ("draw", "ascending")])
    doc_ids, labels, entries = (column.combine_chunks() for column in table.columns[:3])
    weights, terms = (field.to_numpy() for field in entries.flatten().flatten())
    index = BlockMaxIndex.of(
        sizes_to_offsets(entries.value_lengths()), terms, weights, vocab_size
    )
    return index, make_struct_array(doc_id=doc_ids, toxic=labels)
