"""Test MinHash fingerprints against exact Jaccard similarities and a reference implementation."""

from itertools import count

import numpy as np
import pyarrow as pa
import pytest

from eventlake.llm.fingerprints import Fingerprinter, with_fingerprints
from eventlake.llm.text import splitmix64, hash_shingles
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_documents,
    get_preserved_columns,
    random_text,
    make_table,
    with_clashing_columns,
)


def estimate_similarities(spark, pairs, fingerprinter=Fingerprinter()) -> np.ndarray:
    pairs_df = make_table(spark, pairs, left="string", right="string")
    fingerprints_df = pairs_df.select(
        *(fingerprinter.fingerprint(side).alias(side) for side in pairs_df.columns)
    )
    return np.array(
        fingerprints_df.select(fingerprinter.similarity("left", "right")).collect()
    ).ravel()


@pytest.mark.parametrize("bits", [1, 4])
@pytest.mark.parametrize("shingles", [6, 60, 3000])
def test_estimates_are_unbiased_for_sparse_and_full_bins(spark, shingles, bits):
    word_lists = [random_text(seed, shingles + 4).split() for seed in range(150)]
    pairs = [
        (" ".join(words), " ".join(words[: shingles // 2 + 4])) for words in word_lists
    ]
    estimates = estimate_similarities(spark, pairs, Fingerprinter(bits=bits))
    assert estimates.mean() == pytest.approx(0.5, abs=0.012)
    assert estimates.std() < 0.05


def test_fingerprint_matches_low_bits_of_densified_bins(spark):
    text, num_bins = random_text(1, 30), 64

    def hash_int(value: int) -> int:
        return int(splitmix64(np.array([value], np.uint64))[0])

    hashes = sorted(hash_shingles(pa.array([text]), 5)[0].tolist(), reverse=True)
    min_hashes = {value % num_bins: value // num_bins for value in hashes}

    def densify_bin(bin_index: int) -> int:
        probes = (
            hash_int(attempt * num_bins + bin_index) % num_bins for attempt in count(1)
        )
        return min_hashes[
            (
                bin_index
                if bin_index in min_hashes
                else next(probe for probe in probes if probe in min_hashes)
            )
        ]

    row = with_fingerprints(
        make_documents(spark, [text]), Fingerprinter(bins=num_bins, bits=8)
    ).first()
    expected = bytes(
        hash_int(densify_bin(n) ^ hash_int(n)) % 256 for n in range(num_bins)
    )
    assert row.fingerprint == expected


def test_similarity_of_equivalent_blank_and_unrelated_texts(spark):
    equivalent_pairs = [("A  b\nc", "a b c"), (None, " "), (LONG_TEXT, LONG_TEXT)]
    unrelated_pairs = [("", "a"), *((f"a{n}", f"b{n}") for n in range(200))]
    assert list(estimate_similarities(spark, equivalent_pairs)) == [1, 1, 1]
    assert estimate_similarities(spark, unrelated_pairs).max() < 0.06


def test_long_text_is_not_truncated(spark):
    estimates = estimate_similarities(
        spark, [(LONG_TEXT, f"{LONG_TEXT} {random_text(5, 300_000)}")]
    )
    assert estimates[0] == pytest.approx(0.5, abs=0.08)


def test_handles_edge_cases_extra_columns_and_empty_input(spark):
    result_df = with_fingerprints(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    )
    assert get_preserved_columns(result_df) == set(CLASHING_COLUMNS) - {"fingerprint"}
    fingerprints = [row.fingerprint for row in result_df.collect()]
    assert [len(fp) for fp in fingerprints] == [256] * len(EDGE_CASE_ROWS)
    assert [any(fp) for fp in fingerprints] == [
        bool((text or "").strip()) for _, text in EDGE_CASE_ROWS
    ]
    assert with_fingerprints(make_documents(spark, [])).collect() == []
