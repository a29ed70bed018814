"""Test benchmark contamination detection against a brute-force n-gram search."""

import random
import re

import numpy as np
import pytest

from eventlake.llm.decontamination import (
    PARTITION_BYTES,
    drop_contaminated,
    find_contamination,
)
from eventlake.llm.wu_manber import WuManber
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


def benchmark(spark, items):
    return make_table(spark, items, item_id="int64", text="string")


def find_overlaps_brute_force(
    text: str | None, items: list[tuple]
) -> tuple[int, list[int], list[str]]:
    def tokenize(value: str | None) -> list[bytes]:
        return re.findall(rb"[a-z0-9\x80-\xff]+", (value or "").encode().lower())

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        ngram_size = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words) if ngram_size else 0):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(map(str, matched_ids - {None}))


def assert_matches_brute_force(result_df, items) -> None:
    for row in result_df.collect():
        matched_positions = [
            position for start, end in row.spans for position in range(start, end)
        ]
        assert (
            row.n_words,
            matched_positions,
            row.item_ids,
        ) == find_overlaps_brute_force(row.text, items)
        assert (row.n_hit, row.contaminated) == (
            len(matched_positions),
            0 < len(matched_positions) >= row.n_words / 20,
        )


@pytest.mark.parametrize("part_bytes", [PARTITION_BYTES, 700])
def test_contamination_matches_brute_force_search(spark, part_bytes):
    rng = random.Random(1)
    items = [
        (n, random_text(n, size, vocabulary=4))
        for n, size in enumerate([*range(4, 30), 13, 13])
    ]
    items += [(30, "W7"), (31, "w8, w9!"), (100, items[20][1]), (31, "w9 w9 w9")]

    def make_text(seed: int) -> str:
        excerpt = rng.choice(items)[1].split()[rng.randrange(3) :]
        prefix = random_text(seed, seed % 40, 10)
        suffix = random_text(seed + 1, seed % 3, 4)
        return f"{prefix} {'-'.join(excerpt).upper()}. {suffix}"

    docs = make_documents(spark, [make_text(seed) for seed in range(1000, 1300)])
    result_df = find_contamination(docs, benchmark(spark, items), part_bytes=part_bytes)
    assert_matches_brute_force(result_df, items)
    assert result_df.count() == 300


def test_ngrams_do_not_span_documents_and_threshold_is_inclusive(spark):
    item = random_text(1, 13)
    halves = [" ".join(item.split()[:6]), " ".join(item.split()[6:])]
    docs = make_documents(
        spark,
        [*halves, f"{item} {random_text(2, 247)}", f"{item} {random_text(2, 248)}"],
    )
    clean_df = drop_contaminated(
        with_clashing_columns(docs).coalesce(1), benchmark(spark, [(1, item)])
    )
    assert sorted(collect_by_id(clean_df, "text")) == [0, 1, 3]
    assert get_preserved_columns(clean_df) == set(CLASHING_COLUMNS)


def test_shift_table_skips_most_positions():
    rng = np.random.default_rng(1)
    matcher, _ = WuManber.of(rng.integers(1, 1000, (500, 13)))
    tokens = np.append(rng.integers(1, 1000, 100_000), np.zeros(13, int))
    assert matcher.shifts.mean() > 10
    assert len(matcher.unskipped(tokens)) < 200


def test_handles_edge_cases_and_preserves_extra_columns(spark):
    items = [
        (1, None),
        (2, " ?! "),
        (None, "one"),
        (3, LONG_TEXT[-200:]),
        (4, "ÄRGER\u00a0UND"),
    ]
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    result_df = find_contamination(
        docs, with_clashing_columns(benchmark(spark, items * 2))
    )
    assert_matches_brute_force(result_df, items)
    assert result_df.count() == len(EDGE_CASE_ROWS)
    assert get_preserved_columns(result_df) == set(CLASHING_COLUMNS) - {"spans"}


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            make_documents(spark, []), benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )
    assert_matches_brute_force(
        find_contamination(make_documents(spark, ["a b"]), benchmark(spark, [])), []
    )
