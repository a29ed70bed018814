"""Toxicity tests: nearest-neighbour search against brute force, and scores against held-out labels."""

import numpy as np
import pytest

from eventlake.llm import queries
from eventlake.llm.block_max import BlockMaxIndex
from eventlake.llm.text import sizes_to_offsets
from eventlake.llm.toxicity import ToxicityModel, ToxicitySettings
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    make_documents,
    get_preserved_columns,
    random_text,
    make_table,
    with_clashing_columns,
)

# Made-up insults, too short to be stemmed.
INSULTS = ["zug", "gak", "orb"]


def make_labels(spark, rows):
    return make_table(spark, rows, doc_id="int64", toxic="int32")


def make_labelled_corpus(spark):
    def make_text(n: int) -> str:
        insults = (
            [INSULTS[n % 3]] * (1 + n % 4) + [INSULTS[n % 7 % 3]] if n % 5 == 0 else []
        )
        return " ".join([random_text(n, 40), *insults])

    labels = make_labels(spark, [(n, int(n % 5 == 0)) for n in range(300)])
    return make_documents(spark, [make_text(n) for n in range(400)]), labels


def build_index(vectors: np.ndarray) -> BlockMaxIndex:
    rows, terms = np.nonzero(vectors)
    offsets = sizes_to_offsets(np.count_nonzero(vectors, axis=1))
    return BlockMaxIndex.of(offsets, terms, vectors[rows, terms], vectors.shape[1])


@pytest.mark.parametrize("count", [1, 15, 5000])
def test_index_returns_exact_top_k_with_stable_tie_breaking(count):
    rng = np.random.default_rng(1)
    vectors = rng.integers(1, 4, (2000, 60)) * (rng.random((2000, 60)) < 0.05) / 8
    index = build_index(vectors)
    for query in vectors[:100]:
        dot_products = vectors @ query
        expected = np.argsort(-dot_products, kind="stable")[
            : min(count, np.count_nonzero(dot_products))
        ]
        actual, scores = index.nearest(np.flatnonzero(query), query[query > 0], count)
        assert (actual.tolist(), scores.tolist()) == (
            expected.tolist(),
            dot_products[expected].tolist(),
        )


def test_index_prunes_blocks_with_low_upper_bound():
    index = build_index(np.linspace(1, 0.1, 10_000)[:, None])
    truncated_index = index._replace(weights=index.weights[:500])
    assert truncated_index.nearest(np.array([0]), np.ones(1), 3)[0].tolist() == [
        0,
        1,
        2,
    ]


def test_neighbours_have_highest_tf_idf_cosine_similarity(spark):
    docs, labels = make_labelled_corpus(spark)
    model = ToxicityModel.fit(docs, labels)
    rows = model.score(docs).orderBy("doc_id").collect()
    counts = np.array(
        [[row.text.split().count(word) for word in INSULTS] for row in rows]
    )
    idf = 1 + np.log(401 / (1 + np.count_nonzero(counts, axis=0)))
    vectors = (counts > 0) * (1 + np.log(np.maximum(counts, 1))) * idf
    vectors[::5] /= np.linalg.norm(vectors[::5], axis=1, keepdims=True)
    example_ids = model.tables.value[2].field("doc_id").to_numpy()
    for row in rows[::5]:
        cosines = vectors @ vectors[row.doc_id]
        actual = [neighbour.cosine for neighbour in row.neighbours]
        assert actual == pytest.approx(sorted(cosines[example_ids], reverse=True)[:15])
        assert actual == pytest.approx(
            [cosines[neighbour.doc_id] for neighbour in row.neighbours]
        )
        assert set(row.terms) == set(row.text.split()) & set(INSULTS)
    assert [row.score > 0.9 for row in rows] == [row.doc_id % 5 == 0 for row in rows]


def test_selects_stem_only_if_more_informative_than_its_words(spark):
    # One made-up insult shares a prefix with a benign word; the other has a unique suffix each time.
    extra_words = {n: f"orbital{n}" if n % 10 else "zugger" for n in range(0, 400, 5)}
    extra_words |= dict.fromkeys(range(1, 400, 50), "zugzwang")
    docs = make_documents(
        spark, [f"{random_text(n, 40)} {extra_words.get(n, '')}" for n in range(400)]
    )
    model = ToxicityModel.fit(
        docs, make_labels(spark, [(n, int(n % 5 == 0)) for n in range(400)])
    )
    rows = model.score(
        make_documents(spark, ["zugzwang", "zugger", "orbitalish"])
    ).collect()
    assert [(bool(row.terms), row.score > 0.9) for row in rows] == [
        (0, 0),
        (1, 1),
        (1, 1),
    ]


def test_precision_recall_and_calibration_on_held_out_documents(spark, large_snapshot):
    labels = queries.read_table(spark, large_snapshot, "labels")
    scores = queries.toxicity_scores(spark, large_snapshot)
    held_out = scores.filter("held_out").join(labels, "doc_id")
    score, predicted, toxic = np.array(
        held_out.select("score", "predicted", "toxic").collect()
    ).T
    assert toxic[predicted == 1].mean() > 0.88
    assert predicted[toxic == 1].mean() > 0.88
    assert score.mean() == pytest.approx(toxic.mean(), abs=0.015)
    assert ((score - toxic) ** 2).mean() < 0.025


def test_handles_edge_case_rows_and_labels_with_extra_columns(spark):
    docs, labels = make_labelled_corpus(spark)
    edge_case_docs = documents(
        spark, [*EDGE_CASE_ROWS, (1000, f"{LONG_TEXT} ZUG, gak!")]
    )
    edge_case_labels = make_labels(
        spark, [(None, 1), (1, None), (5, 0), (5, 1), (999, 1), (2**63 - 1, 0)]
    )
    model = ToxicityModel.fit(
        with_clashing_columns(docs.union(edge_case_docs)),
        with_clashing_columns(labels.union(edge_case_labels)),
    )
    scored = model.score(with_clashing_columns(edge_case_docs))
    assert get_preserved_columns(scored) == set(CLASHING_COLUMNS) - {"score", "terms"}
    *benign_scores, toxic_score = [row.score for row in scored.collect()]
    assert (
        len(set(benign_scores)) == 1
        and 0 < benign_scores[0] < 0.05
        and toxic_score > 0.9
    )
    filtered = model.drop_toxic(with_clashing_columns(edge_case_docs))
    assert (filtered.count(), get_preserved_columns(filtered)) == (
        len(EDGE_CASE_ROWS),
        set(CLASHING_COLUMNS),
    )


def test_training_sample_respects_limits_and_all_documents_are_scored(spark):
    docs, labels = make_labelled_corpus(spark)
    model = ToxicityModel.fit(
        docs, labels, ToxicitySettings(max_examples=200, max_postings=30)
    )
    assert 0 < len(model.tables.value[-1]) <= 30
    assert sorted(collect_by_id(model.drop_toxic(docs), "text")) == [
        n for n in range(400) if n % 5
    ]


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)]])
def test_scores_are_zero_unless_both_classes_are_labelled(spark, labels):
    docs = make_documents(spark, ["zug", "gak", None])
    model = ToxicityModel.fit(docs, make_labels(spark, labels))
    assert collect_by_id(model.score(docs), "score") == {0: 0, 1: 0, 2: 0}


def test_handles_empty_input(spark):
    docs = make_documents(spark, [])
    assert (
        ToxicityModel.fit(docs, make_labels(spark, [(0, 1)])).score(docs).collect()
        == []
    )
