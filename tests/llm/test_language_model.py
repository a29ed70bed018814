"""Test the language model on held-out text, and base scores against reference word counts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, spark_partition_id

from eventlake.llm import context_mixing, queries
from eventlake.llm.context_mixing import (
    ORDERS,
    ContextMixer,
    Grams,
    OnlineTrainer,
    Scorer,
)
from eventlake.llm.language_model import LanguageModel, _shuffle_to_learners
from eventlake.llm.word_counts import MAX_BROADCAST_WORDS, with_base_scores
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    make_documents,
    get_preserved_columns,
    random_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def trained(shared_session, usual_snapshot) -> tuple[ContextMixer, list[str]]:
    """Return a trained model and held-out texts."""
    docs = queries.read_table(shared_session, usual_snapshot, "documents")
    model = LanguageModel.fit(docs.filter(col("doc_id") >= 200))
    return ContextMixer(*model.tables.value), [
        r.text for r in docs.filter("doc_id < 200").collect()
    ]


def test_next_byte_probabilities_sum_to_one(trained):
    model, _ = trained
    for context in (b" the ", b"\n\n\n\n\n", b"\xff\x00qqq"):
        prediction = model.predict(int.from_bytes(context) * 256 + np.arange(256))
        bit_probs = 1 / (1 + np.exp(prediction.refined * (1 - 2 * prediction.bits)))
        assert bit_probs.prod(axis=0).sum() == pytest.approx(1)


def test_learned_weights_and_corrections_each_reduce_held_out_loss(trained):
    model, texts = trained
    grams = Grams.of(pa.array(texts))
    untrained = ContextMixer.untrained()
    without_corrections = model._replace(corrections=untrained.corrections)
    counts_only = without_corrections._replace(weights=untrained.weights)
    variants = [model, without_corrections, counts_only, untrained]
    losses = [
        Scorer(variant).bits(grams).sum() / grams.sizes.sum() for variant in variants
    ]
    assert (
        losses == sorted(losses) and losses[0] < 2.5 and losses[-1] == pytest.approx(8)
    )


def test_shuffled_text_has_higher_loss(trained):
    model, texts = trained
    # Shuffle the characters to produce synthetic corrupted text.
    shuffled = ["".join(random.Random(1).sample(text, len(text))) for text in texts]
    original_bits, shuffled_bits = (
        Scorer(model).bits(Grams.of(pa.array(corpus))) for corpus in (texts, shuffled)
    )
    assert (shuffled_bits > 1.3 * original_bits).mean() > 0.97


def test_distributed_training_preserves_counts_regardless_of_partitioning(spark):
    docs = make_documents(
        spark, [random_text(seed, 100, vocabulary=50) for seed in range(200)]
    )
    single_learner = LanguageModel.fit(docs, 16).tables.value
    multi_learner = LanguageModel.fit(docs, 16, learner_bytes=20_000).tables.value
    repartitioned = LanguageModel.fit(
        docs.repartition(3), 16, learner_bytes=20_000
    ).tables.value
    text_bytes = docs.agg(F.sum(length("text") + 1)).first()[0]
    assert multi_learner[0].sum() == text_bytes * len(ORDERS)
    assert np.array_equal(single_learner[0], multi_learner[0])
    assert all(map(np.array_equal, multi_learner, repartitioned))


def test_context_bit_counts_match_reference(spark):
    texts = [random_text(seed, 30) for seed in range(30)]

    def get_context_bits(gram: int) -> list[tuple[tuple[int, int, int], int]]:
        positions = [(order, shift) for order in ORDERS for shift in range(7, -1, -1)]
        return [
            ((order, shift, gram % 256 ** (order + 1) >> shift + 1), gram >> shift & 1)
            for order, shift in positions
        ]

    lines = [f"\n\n\n\n\n{text}\n".encode() for text in texts]
    grams = [
        [int.from_bytes(line[n : n + 6]) for n in range(len(line) - 5)]
        for line in lines
    ]
    counts = Counter(
        pair
        for doc_grams in grams[:-1]
        for gram in doc_grams
        for pair in get_context_bits(gram)
    )
    model = ContextMixer(
        *LanguageModel.fit(make_documents(spark, texts[:-1]), 16).tables.value
    )
    query_grams = grams[0] + grams[-1]
    odds = [
        [
            (counts[ctx, 1] + 0.3) / (counts[ctx, 0] + 0.3)
            for ctx, _ in get_context_bits(gram)
        ]
        for gram in query_grams
    ]
    inputs = model.predict(np.array(query_grams)).inputs.reshape(-1, len(query_grams))
    assert np.allclose(inputs.T, np.log(odds), atol=1e-5)


@pytest.mark.parametrize("table_bits", [0, 10])
def test_scores_are_independent_of_broadcast_table_size(spark, table_bits):
    texts = [random_text(seed, 60) for seed in range(60)]
    docs = make_documents(
        spark, texts + [text for _, text in EDGE_CASE_ROWS if len(text or "") < 1000]
    )
    docs, train_df = with_clashing_columns(docs), docs.filter("doc_id < 40")
    model = LanguageModel.fit(train_df, table_bits)
    assert (
        model.score(docs).collect() == LanguageModel.fit(train_df).score(docs).collect()
    )
    assert len(model.tables.value[0]) <= 2**table_bits
    assert model.score(make_documents(spark, [])).collect() == []


def test_trainer_flushes_full_table_without_losing_counts(monkeypatch):
    texts = pa.array([random_text(seed, 60) for seed in range(60)])
    (expected_counts,) = OnlineTrainer().learn([texts])
    monkeypatch.setattr(context_mixing, "_MAX_TABLE_GRAMS", 5000)
    partial_counts = [
        Counter(dict(zip(*chunk))) for chunk in OnlineTrainer().learn([texts])
    ]
    assert len(partial_counts) > 2 and sum(partial_counts, Counter()) == dict(
        zip(*expected_counts)
    )


def test_duplicate_rows_are_distributed_evenly_across_learners(spark):
    docs = documents(spark, [(1, "the same text")] * 4000).select("doc_id", "text")
    partition_counts = (
        _shuffle_to_learners(docs, 4).groupBy(spark_partition_id()).count().collect()
    )
    assert [num_rows for _, num_rows in partition_counts] == pytest.approx(
        [1000] * 4, rel=0.15
    )


@pytest.mark.parametrize("max_shared_words", [MAX_BROADCAST_WORDS, 20])
@pytest.mark.parametrize("learnt", [0, 40])
def test_base_scores_match_reference_unigram_model(spark, max_shared_words, learnt):
    texts = [f"The the {random_text(seed, seed, vocabulary=300)}" for seed in range(60)]
    texts[5:5] = [text for _, text in EDGE_CASE_ROWS if len(text or "") < 1000] + [
        "x" * 50
    ] * 2
    tokens = [[*(text or "").encode().lower().split(), "end"] for text in texts]
    counts = Counter(token for doc_tokens in tokens[:learnt] for token in doc_tokens)
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    docs = make_documents(spark, texts)
    result_df = with_base_scores(
        docs, docs.filter(col("doc_id") < learnt), max_shared_words
    )
    for row, doc_tokens in zip(
        result_df.orderBy("doc_id").collect(), tokens, strict=True
    ):
        num_known = sum(token in counts for token in doc_tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(doc_tokens),
            num_known,
            counts.total(),
        )
        expected = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in doc_tokens
        )
        assert row.base_score == pytest.approx(expected, rel=1e-9)


def test_handles_edge_cases_and_preserves_extra_columns(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    scored_df = LanguageModel.fit(docs, 16).score(docs)
    rows = scored_df.collect()
    expected_sizes = [
        len(b" ".join((text or "").encode().split())) + 1 for _, text in EDGE_CASE_ROWS
    ]
    assert [row.n_bytes for row in rows] == expected_sizes
    assert all(-math.inf < row.score < 0 for row in rows)
    assert (
        rows[0].score == rows[1].score == rows[2].score
        and rows[5].score == rows[6].score
    )
    result_df = with_base_scores(scored_df, docs)
    assert get_preserved_columns(result_df) == set(CLASHING_COLUMNS) - {
        "score",
        "n_bytes",
        "n_tokens",
    }
    assert result_df.count() == len(EDGE_CASE_ROWS)


def test_handles_empty_inputs(spark):
    empty_df = make_documents(spark, [])
    model = LanguageModel.fit(empty_df, 16)
    assert collect_by_id(
        model.score(make_documents(spark, ["a"])), "bits_per_byte"
    ) == {0: pytest.approx(8)}
    assert with_base_scores(model.score(empty_df), empty_df).collect() == []


def test_model_beats_unigram_baseline_on_held_out_text_without_leakage(
    spark, large_snapshot, tmp_path
):
    scores_df = queries.language_scores(spark, large_snapshot)
    model_score, base_score = (
        scores_df.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert model_score > base_score

    docs = queries.read_table(spark, large_snapshot, "documents")
    train_df = docs.filter(~queries.in_fold(*queries.LANGUAGE_HELD_OUT))
    train_df.write.parquet(f"{tmp_path}/documents.parquet")
    train_only_scores = collect_by_id(
        queries.language_scores(spark, str(tmp_path)), "score"
    )
    assert train_only_scores == collect_by_id(
        scores_df.filter(~col("held_out")), "score"
    )
