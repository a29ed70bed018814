"""Tests that the skew-safe operators match their built-in Spark equivalents."""

import random

import pandas as pd
import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    lit,
    row_number,
    spark_partition_id,
)

from eventlake.analytics import queries, sql
from eventlake.operators import joins, sequences
from eventlake.operators.joins import (
    explode_sequence,
    tiled_skew_join,
    except_all,
    with_group_totals,
)
from eventlake.operators.ranking import rank_in_groups, top_n_with_totals
from eventlake.session import session_settings
from eventlake.sources.snapshot import read_events
from eventlake.sources.writing import cluster_by_partition, writer_of
from tests.awkward import write_snapshot
from tests.comparing import assert_same_table, run_sql
from tests.lakes import MON, make_event


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame with 50% null keys, some null scores and many duplicate rows."""
    return spark.range(0, 600, numPartitions=4).selectExpr(
        "IF(id % 2 = 0, NULL, id % 50) AS key",
        "nullif(id % 7, 3) AS score",
        "id % 3 AS weight",
    )


@pytest.mark.parametrize("max_window_rows", [1, 20, 1000])
def test_ranks_do_not_depend_on_which_groups_are_split(spark, skewed, max_window_rows):
    order_by = [desc_nulls_last("score"), asc("weight")]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = rank_in_groups(
            skewed, ["key"], order_by, "rank", "size", max_window_rows
        )
    window = Window.partitionBy("key")
    rank = row_number().over(window.orderBy(*order_by)).cast("long")
    assert_same_table(
        ranked_df, skewed.withColumns({"rank": rank, "size": count("*").over(window)})
    )


def test_top_n_totals_include_all_rows_in_group(skewed):
    order_by = [desc("score"), desc("weight")]
    window = Window.partitionBy("key")
    reference_df = skewed.withColumns(
        {
            "total": F.sum("weight").over(window),
            "rank": row_number().over(window.orderBy(*order_by)),
        }
    )
    top_n_df = top_n_with_totals(skewed, ["key"], order_by, 20, "rank", total="weight")
    assert_same_table(top_n_df, reference_df.where("rank <= 20"))


def test_group_totals_include_null_key(skewed):
    expected_df = skewed.withColumn(
        "total", F.sum("weight").over(Window.partitionBy("key"))
    )
    assert_same_table(with_group_totals(skewed, ["key"], total="weight"), expected_df)


def test_except_all_respects_duplicate_counts(spark, skewed):
    null_rows_df = spark.range(25_000).select(
        *(lit(None).cast("long") for _ in skewed.columns)
    )
    left_df = skewed.union(null_rows_df)
    right_df = skewed.where("weight > 0").union(skewed.where("score = 1"))
    assert_same_table(except_all(left_df, right_df), left_df.exceptAll(right_df))


def count_write_tasks(df: DataFrame, keys: list[str], advisory_size: str) -> pd.Series:
    """Return the number of write tasks for each value of the last partition key."""
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": advisory_size}
    with session_settings(df.sparkSession, settings), writer_of(df):
        clustered_df = cluster_by_partition(df, keys).withColumn(
            "task", spark_partition_id()
        )
        return clustered_df.toArrow().to_pandas().groupby(keys[-1]).task.nunique()


def test_only_large_partitions_are_written_by_multiple_tasks(spark):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, -1, id % 40) AS key", "sha2(string(id), 256) AS text"
    )
    task_counts = count_write_tasks(df, ["key"], "300k")
    assert task_counts.pop(-1) >= 4
    assert (task_counts == 1).all()


def test_splitting_large_partition_does_not_split_small_partitions(spark):
    large_df = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "DATE '2026-03-06' AS dt",
        "'zelmora' AS tenant_id",
        "sha2(string(id), 256) AS text",
    )
    small_df = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "DATE '2026-02-19'",
        "IF(id % 5000 = 0, 'mirrowen', string(id % 5000))",
        "string(id)",
    )
    task_counts = count_write_tasks(
        large_df.union(small_df), ["dt", "tenant_id"], "100k"
    )
    assert task_counts.pop("zelmora") >= 4
    assert (task_counts == 1).all()


@pytest.mark.parametrize(
    "bound, broadcast", [(10**7, True), (10**5, False), (10, False)]
)
def test_broadcast_threshold_uses_uncompressed_size(
    spark, monkeypatch, bound, broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", bound)
    right_df = joins.broadcast_if_small(
        spark.range(1000).withColumn("text", lit("x" * 1000))
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = (
            spark.range(5000)
            .join(right_df, "id")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert ("Broadcast" in plan) == broadcast


def get_largest_task_share(df: DataFrame) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_skew_join_distributes_hot_key_across_tasks(spark):
    left_df = spark.range(400).selectExpr(
        "IF(id < 300, 0, id % 9) AS key", "id AS purchase"
    )
    right_df = spark.range(300).selectExpr(
        "IF(id < 200, 0, id % 7) AS key", "id AS click"
    )
    joined_df = tiled_skew_join(left_df, right_df, ["key"], tile_rows=30)
    assert_same_table(joined_df, left_df.join(right_df, "key"))
    assert get_largest_task_share(joined_df) < 0.3


def test_explode_sequence_distributes_large_sequence_across_tasks(spark):
    df = spark.range(1, 4).selectExpr("id", "IF(id = 3, 500001, id) AS size")
    exploded_df = explode_sequence(df, col("size"), "n")
    aggregates = count("n"), count_distinct("n"), F.min("n"), F.max("n")
    summary_df = exploded_df.groupBy("id").agg(*aggregates)
    assert sorted(summary_df.collect()) == [
        (key, n, n, 1, n) for key, n in df.collect()
    ]
    assert get_largest_task_share(exploded_df) < 0.3


@pytest.fixture
def burst_snapshot(tmp_path, monkeypatch) -> str:
    """Write a snapshot where most events share three timestamps and one visitor's all share one."""
    monkeypatch.setattr(sequences, "MAX_WINDOW_ROWS", 100)
    rng = random.Random(1)
    burst = [("A", "shared", "10:00")] * 600 + [
        (
            "B",
            f"v{rng.randrange(150)}",
            rng.choice(["09:50", "10:00", "10:01", "10:02", "10:20"]),
        )
        for _ in range(450)
    ]
    event_types = ["view", "click", "purchase", None]
    pages = ["/", "/a", "/b", None]
    rows = [
        make_event(
            tenant,
            f"e{n}",
            MON,
            event_time,
            rng.choice(event_types),
            visitor=visitor,
            page=rng.choice(pages),
        )
        for n, (tenant, visitor, event_time) in enumerate(burst)
    ]
    return write_snapshot(tmp_path, {"curated_events": rows})


def test_time_slicing_splits_burst_with_identical_timestamps(spark, burst_snapshot):
    sliced_df = sequences.assign_time_slices(read_events(spark, burst_snapshot))
    group_sizes_df = (
        sequences.visits(sliced_df).groupBy("slice", "tenant_id", "visitor").count()
    )
    assert group_sizes_df.where("count > 100").isEmpty()


@pytest.mark.parametrize(
    "name", ["conversion_funnel", "purchase_attribution", "page_transitions"]
)
def test_time_slicing_preserves_query_results(spark, burst_snapshot, name):
    expected = run_sql(getattr(sql, name.upper()), burst_snapshot)
    assert_same_table(getattr(queries, name)(spark, burst_snapshot), expected)
