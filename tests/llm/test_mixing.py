"""Tests for source mixing: source shares, Poisson sampling and shuffle order."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from eventlake.llm import queries
from eventlake.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    make_documents,
    get_preserved_columns,
    has_python_stage,
    make_table,
    with_clashing_columns,
)


def corpus(spark, **sizes: int):
    sources = [name if name != "none" else None for name in Counter(sizes).elements()]
    rows = [(doc_id, "text", source) for doc_id, source in enumerate(sources)]
    return make_table(spark, rows, doc_id="int64", text="string", source="string")


def poisson_pmf(count: int, mean: float) -> float:
    return math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))


def test_poisson_quantile_inverts_cdf(spark):
    cases = [
        (p, mean)
        for p in (0, 0.01, 0.3, 0.77, 0.999999)
        for mean in (0.001, 1.0, 9.5, 256.0)
    ]
    df = make_table(spark, cases, chance="double", mean="double")
    quantiles = df.select(poisson_quantile(col("chance"), col("mean"))).collect()
    for (probability, mean), (count,) in zip(cases, quantiles):
        cdf = np.cumsum([poisson_pmf(n, mean) for n in range(500)])
        assert count == np.searchsorted(cdf, probability, "right")


def test_source_shares_match_weights(spark):
    docs = corpus(spark, web=18_000, books=997, rare=3, none=500, spam=500)
    weights = {"web": 4, "books": 3, "rare": 2, None: 1, "absent": 5}
    source_counts = Counter(
        row.source for row in mix_sources(docs, weights, epochs=2).collect()
    )
    expected = {"web": 16_000, "books": 12_000, "rare": 8000, None: 4000}
    assert source_counts == pytest.approx(expected, rel=0.05)


def test_defaults_to_temperature_sampling_without_weights(spark):
    rates = compute_sampling_rates(corpus(spark, web=900, books=100))
    assert collect_by_id(rates, "share", "source") == pytest.approx(
        {"web": 0.75, "books": 0.25}
    )
    assert collect_by_id(rates, "rate", "source") == pytest.approx(
        {"web": 750 / 900, "books": 2.5}
    )


def test_caps_sampling_rate_of_tiny_source(spark):
    rates = compute_sampling_rates(corpus(spark, web=9999, stray=1))
    assert collect_by_id(rates, "rate", "source") == pytest.approx(
        {"web": 1, "stray": 10}, rel=0.01
    )


def test_shares_scale_with_sqrt_of_size_when_no_rate_is_capped(spark):
    sizes = {"web": 3400, "tiny": 2, **{f"site{n}": 90 for n in range(73)}}
    sqrt_sum = sum(map(math.sqrt, sizes.values()))
    shares = collect_by_id(
        compute_sampling_rates(corpus(spark, **sizes)), "share", "source"
    )
    assert shares == pytest.approx(
        {name: math.sqrt(size) / sqrt_sum for name, size in sizes.items()}
    )


def test_redistributes_excess_share_of_capped_sources(spark):
    # "edge" only hits the cap once the excess share of the single-document sources is redistributed.
    capped_sizes = {"edge": 30, **{f"stray{n}": 1 for n in range(70)}}
    rates = compute_sampling_rates(
        corpus(spark, web=8100, books=1600, **capped_sizes), epochs=2
    )
    scale = 2 * (9800 - 10 * 100) / (90 + 40)
    expected = {
        "web": scale / 90,
        "books": scale / 40,
        **dict.fromkeys(capped_sizes, 20),
    }
    assert collect_by_id(rates, "rate", "source") == pytest.approx(expected)


def test_copies_are_poisson_distributed_and_uniquely_numbered(spark):
    rows = mix_sources(corpus(spark, web=20_000), epochs=1.5).collect()
    assert len({(row.doc_id, row["copy"]) for row in rows}) == len(rows)
    docs_by_count = Counter(Counter(row.doc_id for row in rows).values())
    for count in range(1, 5):
        assert docs_by_count[count] == pytest.approx(
            20_000 * poisson_pmf(count, 1.5), rel=0.1
        )


def test_order_is_shuffled_and_depends_only_on_seed(spark):
    docs = corpus(spark, web=3000, books=1000)
    order = [row.doc_id for row in mix_sources(docs).collect()]
    assert abs(np.corrcoef(order, range(len(order)))[0, 1]) < 0.05
    assert np.count_nonzero(np.diff(order) == 0) < 8
    assert order == [row.doc_id for row in mix_sources(docs.repartition(5)).collect()]
    assert order != [row.doc_id for row in mix_sources(docs, seed=1).collect()]


@pytest.mark.parametrize(
    "repeated", [(7, "text"), (None, None)], ids=["one id", "no id"]
)
def test_hot_key_keeps_its_share_without_partition_skew(spark, repeated):
    rows = [(doc_id, "text", "web") for doc_id in range(6000)] + [
        (*repeated, "hot")
    ] * 6000
    docs = make_table(spark, rows, doc_id="int64", text="string", source="string")
    mixed = (
        mix_sources(docs, temperature=1)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    partition_counts = Counter(row.task for row in mixed if row.source == "hot")
    assert partition_counts.total() == pytest.approx(6000, rel=0.05)
    assert max(partition_counts.values()) < 1000


def test_partition_count_scales_with_size_without_changing_order(spark):
    docs = corpus(spark, web=4000)
    mixed = mix_sources(docs, epochs=2, part_bytes=1000)
    assert mixed.select(spark_partition_id()).distinct().count() == 40
    assert mixed.collect() == mix_sources(docs, epochs=2).collect()


def test_handles_edge_case_rows_extra_columns_and_empty_input(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    mixed = mix_sources(docs, temperature=1, epochs=12)
    assert get_preserved_columns(mixed) == set(CLASHING_COLUMNS) - {"copy"}
    assert set(mixed.select("doc_id", "text").distinct().collect()) == set(
        EDGE_CASE_ROWS
    )
    assert mix_sources(make_documents(spark, [])).collect() == []
    assert mix_sources(docs, {}).collect() == []
    with pytest.raises(ValueError):
        mix_sources(docs, {"web": -1})


def test_plan_has_no_python_stage(spark, usual_snapshot):
    assert not has_python_stage(queries.source_mix(spark, usual_snapshot))
