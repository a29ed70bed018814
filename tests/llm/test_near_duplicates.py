"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from eventlake.llm import near_duplicates
from eventlake.llm.min_max_hash import MinMaxHash
from eventlake.llm.near_duplicates import (
    TILE_SHINGLES,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from eventlake.llm.text import splitmix64
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    replace_random_words,
    make_documents,
    random_text,
    with_clashing_columns,
)

VARIANTS = [
    replace_random_words(random_text(1, 150), seed, seed % 7) for seed in range(300)
]


def shingles(text: str) -> set[tuple[str, ...]]:
    words = text.split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def find_similar_pairs(texts: list[str]) -> set[tuple[int, int]]:
    pairs = combinations(enumerate(map(shingles, texts)), 2)
    return {(i, j) for (i, a), (j, b) in pairs if 100 * len(a & b) >= 80 * len(a | b)}


def find_components_brute_force(texts: list[str]) -> dict[int, int]:
    component = dict(enumerate(range(len(texts))))
    edges = find_similar_pairs(texts)
    while unmerged := [
        edge for edge in edges if component[edge[0]] != component[edge[1]]
    ]:
        for i, j in unmerged:
            component[i] = component[j] = min(component[i], component[j])
    return component


@pytest.mark.parametrize("tile_shingles", [TILE_SHINGLES, 20_000])
def test_groups_match_brute_force(spark, tile_shingles):
    words = random_text(2, 400).split()
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 8)]
    outlier_variants = [
        replace_random_words(text, 1000 + n, 1) for n, text in enumerate(VARIANTS[6::7])
    ]
    shared_prefix_texts = [
        f"{random_text(3, 80)} {random_text(100 + n, n)}" for n in range(5, 60)
    ]
    texts = [
        *chain,
        *VARIANTS,
        *outlier_variants,
        *shared_prefix_texts,
        *[random_text(4, 30)] * 200,
    ]
    docs = make_documents(spark, texts).repartition(5)
    groups = find_near_duplicate_groups(docs, tile_shingles=tile_shingles)
    assert collect_by_id(groups, "component_id") == find_components_brute_force(texts)


def test_finds_match_ranked_below_many_false_positive_candidates(spark, monkeypatch):
    def yield_unfiltered_candidates(self, sizes, components, parities):
        for node in range(len(sizes)):
            yield node, (node + np.flatnonzero(components[node:] != components[node]))[
                ::-1
            ]

    monkeypatch.setattr(MinMaxHash, "possible_links", yield_unfiltered_candidates)
    monkeypatch.setattr(near_duplicates, "FIRST_PARTNERS", 1)
    near_misses = [
        f"{random_text(3, 80)} {random_text(100 + n, 15 + n)}" for n in range(30)
    ]
    texts = [*near_misses, *(f"{text} more" for text in near_misses)]
    groups = find_near_duplicate_groups(
        make_documents(spark, texts), MinMaxHash(bands=2, band_rows=1)
    )
    assert collect_by_id(groups, "component_id") == find_components_brute_force(texts)


def test_large_group_needs_few_comparisons_per_document(spark, monkeypatch):
    pair_counts = []
    original_confirmed = near_duplicates._confirmed

    def confirmed_spy(pairs, *args):
        pair_counts.append(pairs.select("node", "other").distinct().count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", confirmed_spy)
    texts = [
        replace_random_words(random_text(1, 300), seed, 1) for seed in range(3000)
    ] + [random_text(1, 300)] * 3000
    assert (
        find_near_duplicate_groups(make_documents(spark, texts)).filter("kept").count()
        == 1
    )
    assert sum(pair_counts) < 5 * 3000


def test_similarity_threshold_is_inclusive(spark):
    at_threshold = random_text(1, 104).split()
    below_threshold = random_text(2, 104).split()
    texts = [
        " ".join(words)
        for words in (
            at_threshold,
            at_threshold[:84],
            below_threshold,
            below_threshold[:83],
        )
    ]
    groups = find_near_duplicate_groups(make_documents(spark, texts))
    assert collect_by_id(groups, "component_id") == {0: 0, 1: 0, 2: 2, 3: 3}


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    hash_sets = splitmix64(np.arange(4000 * 4)).reshape(-1, 4)
    hasher, starts = MinMaxHash(), np.arange(4000) * 3
    left, right = (
        hasher.signatures(side.ravel(), starts)
        for side in (hash_sets[:, :3], hash_sets[:, 1:])
    )
    estimates = (left == right).mean(axis=0)
    assert estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert estimates.var() < 0.8 * 0.5 * 0.5 / len(left)


def test_candidate_filter_has_full_recall_and_few_false_positives():
    texts, hasher = VARIANTS, MinMaxHash()
    sizes = np.full(len(texts), 146)
    parities = hasher.parities(pa.array(texts)).to_pylist()
    candidates = hasher.possible_links(sizes, np.arange(len(texts)), parities)
    candidate_pairs = {(i, j) for i, others in candidates for j in others}
    true_pairs = find_similar_pairs(texts)
    assert true_pairs <= candidate_pairs
    assert len(candidate_pairs) < 1.2 * len(true_pairs)


def test_handles_edge_case_rows(spark):
    extra_rows = [
        (8, "ONE\n"),
        (9, random_text(9, 60)),
        (10, f"{LONG_TEXT} more"),
        (11, ""),
    ]
    groups = find_near_duplicate_groups(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS + extra_rows))
    )
    canonical_ids = {8: 4, 10: -(2**63)}
    expected = [
        (doc_id, canonical_ids.get(doc_id, doc_id))
        for doc_id, _ in EDGE_CASE_ROWS + extra_rows
        if doc_id
    ]
    rows = groups.collect()
    assert Counter((row.doc_id, row.component_id) for row in rows) == Counter(
        [*expected, (None, 9), (None, None)]
    )
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)
    assert [
        collect_by_id(groups, "n_shingles")[doc_id] for doc_id in (1, 2, 3, 4, 6)
    ] == [0, 0, 0, 1, 56]


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    text = random_text(1, 100)
    rows = [
        (5, text),
        (5, text),
        (9, replace_random_words(text, 1, 1)),
        (None, text),
        (1, None),
        (2, None),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated.collect()) == [1, 2, 5]


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []
