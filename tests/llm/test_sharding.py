"""Tests for sharding: jump consistent hashing, resharding and slot assignment."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from eventlake.llm import queries
from eventlake.llm.sharding import (
    assign_shards,
    jump_hash,
    find_moved_rows,
    write_shards,
)
from eventlake.llm.text import splitmix64
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    make_documents,
    get_preserved_columns,
    with_clashing_columns,
)


def assert_contiguous_slots(rows) -> None:
    shard_sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


@pytest.mark.parametrize("shards", [1, 8, 1000, 2**31 - 1])
def test_jump_hash_matches_scalar_reference(shards):
    def scalar_jump_hash(key: int) -> int:
        shard, next_shard = -1, 0
        while next_shard < shards:
            shard = next_shard
            key = (key * 2862933555777941757 + 1) % 2**64
            next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
        return shard

    keys = splitmix64(np.arange(2000))
    assert jump_hash(keys.view(np.int64), shards).tolist() == list(
        map(scalar_jump_hash, keys.tolist())
    )


def test_adding_shard_moves_rows_evenly_and_only_to_new_shard(spark):
    moved = find_moved_rows(spark.range(45_000).toDF("doc_id"), 8, 9).collect()
    assert {row.shard for row in moved} == {8}
    moved_counts = Counter(row.old_shard for row in moved)
    assert moved_counts == pytest.approx(
        dict.fromkeys(range(8), 45_000 / 9 / 8), rel=0.15
    )


def test_shards_and_slots_are_independent_of_input_partitioning(spark):
    docs = spark.range(5000).toDF("doc_id")
    rows = assign_shards(docs, 8).collect()
    assert_contiguous_slots(rows)
    assert sorted(rows) == sorted(assign_shards(docs.repartition(7), 8).collect())


def test_slot_assignment_spreads_hot_key_across_partitions(spark):
    docs = spark.range(400_000).select(
        col("id").alias("doc_id"), lit("web").alias("source")
    )
    by_partition = assign_shards(docs, 8, "source").groupBy(
        spark_partition_id(), "shard"
    )
    partition_stats = by_partition.agg(
        count("*").alias("rows"), F.max("slot").alias("last")
    ).collect()
    assert len({stats.shard for stats in partition_stats}) == 1
    assert max(stats.last for stats in partition_stats) == 399_999
    assert max(stats.rows for stats in partition_stats) < 200_000


def test_slot_assignment_spreads_null_ids_across_partitions(spark):
    docs = spark.range(400_000).withColumn("doc_id", lit(None).cast("long"))
    by_partition = assign_shards(docs, 8).groupBy(spark_partition_id())
    partition_stats = by_partition.agg(
        count("*").alias("rows"), F.sum("slot").alias("slots")
    ).collect()
    assert sum(stats.slots for stats in partition_stats) == sum(range(400_000))
    assert max(stats.rows for stats in partition_stats) < 200_000


def test_handles_edge_case_rows_extra_columns_and_empty_input(spark):
    assigned = assign_shards(with_clashing_columns(documents(spark, EDGE_CASE_ROWS)), 3)
    assert get_preserved_columns(assigned) == set(CLASHING_COLUMNS) - {"shard", "slot"}
    rows = assigned.collect()
    assert_contiguous_slots(rows)
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(EDGE_CASE_ROWS)
    assert len({(row.doc_id, row.shard) for row in rows}) == len(dict(EDGE_CASE_ROWS))
    assert assign_shards(make_documents(spark, []), 3).collect() == []


def test_writes_rows_to_assigned_shards(spark, tmp_path):
    docs = make_documents(spark, [f"text {n}" for n in range(100)])
    write_shards(docs, f"{tmp_path}/shards", 4)
    stored = spark.read.parquet(f"{tmp_path}/shards")
    assert collect_by_id(stored, "shard") == collect_by_id(
        assign_shards(docs, 4), "shard"
    )


def test_shard_plan_covers_every_document(spark, usual_snapshot):
    texts = collect_by_id(
        queries.read_table(spark, usual_snapshot, "documents"), "text"
    )
    rows = queries.shard_plan(spark, usual_snapshot).collect()
    assert_contiguous_slots(rows)
    assert all(row.grown_shard in (row.shard, 8) for row in rows)
    expected = {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == expected
