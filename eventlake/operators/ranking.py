"""Skew-resistant ranking within groups that never sorts a whole large group in one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from eventlake.operators.joins import null_safe_join
from eventlake.sources.scratch import materialize

MAX_WINDOW_ROWS = 100_000
TOP_SHARDS = 64


def add_range_buckets(
    df: DataFrame,
    order_by: list[Column | str],
    bucket_col: str,
    max_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add a range bucket ID that increases with ``order_by``.

    Each bucket holds at most about half of ``max_rows``. A unique row ID breaks ties, so even
    identical rows can be split across buckets. Both the row IDs and the bucket IDs are
    materialized to keep them stable across task retries.
    """
    indexed_df = materialize(df.withColumn("_copy", monotonically_increasing_id()))
    min_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed_df = indexed_df.repartitionByRange(
        max(min_partitions, 2 * indexed_df.count() // max_rows), *order_by, "_copy"
    )
    return materialize(
        bucketed_df.select(*df.columns, spark_partition_id().alias(bucket_col))
    )


def add_row_numbers_by_block(
    df: DataFrame,
    keys: list[str],
    block: Column,
    order_by: list[Column],
    rank_col: str,
    size_col: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per group as ``rank_col``, ordered by ``block``, then ``order_by``.

    Each block is numbered independently and offset by the row count of the preceding blocks, so
    ``block`` determines the parallelism within a group. If given, ``size_col`` names an extra
    column for the group's row count.
    """
    block_keys = [*keys, "_block"]
    blocks_df = df.withColumn("_block", block)
    group_window = Window.partitionBy(*keys)
    block_counts_df = blocks_df.groupBy(*block_keys).agg(count("*").alias("_rows"))
    offset = F.sum("_rows").over(group_window.orderBy("_block")) - col("_rows")
    header = struct(
        offset.alias("before"), F.sum("_rows").over(group_window).alias("size")
    )

    # Prepend a header row with the offset and group size to each block to avoid a join.
    headers_df = block_counts_df.select(*block_keys, header.alias("_header"))
    combined_df = blocks_df.unionByName(headers_df, allowMissingColumns=True)
    block_window = Window.partitionBy(*block_keys).orderBy(
        col("_header").isNull(), *order_by
    )
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    numbered_df = combined_df.withColumns(
        {
            "_place": F.row_number().over(running_window) - 1,
            "_header": first("_header").over(running_window),
        }
    )
    return numbered_df.filter(col("_place") > 0).select(
        *df.columns,
        (col("_header.before") + col("_place")).alias(rank_col),
        *([col("_header.size").alias(size_col)] if size_col else []),
    )


def rank_in_groups(
    df: DataFrame,
    keys: list[str],
    order_by: list[Column],
    rank_col: str,
    size_col: str,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add a 1-based row number per group and the group size, for any ordering and skew.

    Groups are counted first. Those with up to ``max_window_rows`` rows use a regular window.
    Larger ones are range-partitioned by ``order_by`` and numbered bucket by bucket.
    """

    def rank_with_window(groups_df: DataFrame) -> DataFrame:
        ordered_window = Window.partitionBy(*keys).orderBy(*order_by)
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        row_number = F.row_number().over(ordered_window).cast("long")
        return groups_df.withColumns(
            {rank_col: row_number, size_col: count("*").over(full_window)}
        )

    group_counts_df = df.groupBy(*keys).agg(count("*").alias("_rows"))
    hot_keys_df = materialize(group_counts_df.filter(col("_rows") > max_window_rows))
    if hot_keys_df.isEmpty():
        return rank_with_window(df)

    bucketed_df = add_range_buckets(
        null_safe_join(df, hot_keys_df, keys, "left_semi"), [*keys, *order_by], "_range"
    )
    ranked_df = add_row_numbers_by_block(
        bucketed_df, keys, col("_range"), order_by, rank_col, size_col
    ).drop("_range")
    return rank_with_window(
        null_safe_join(df, hot_keys_df, keys, "left_anti")
    ).unionByName(ranked_df)


def top_n_with_totals(
    df: DataFrame,
    keys: list[str],
    order_by: list[Column],
    limit: int,
    rank_col: str,
    **totals: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with column sums over the entire group.

    Sums are specified as ``total_name="column"``. Each group is hashed into shards that emit their
    top rows and partial sums, so the final ranking sees at most ``limit * TOP_SHARDS`` rows per
    group.
    """

    def select_top_n(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        ordered_window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        sums = {name: F.sum(name).over(full_window) for name in totals}
        ranked_df = input_df.withColumns(
            {rank_col: F.row_number().over(ordered_window), **sums}
        )
        return ranked_df.filter(col(rank_col) <= limit)

    shard = pmod(xxhash64(*df.columns), lit(TOP_SHARDS))
    sharded_df = df.withColumns(
        {"_shard": shard, **{name: col(c) for name, c in totals.items()}}
    )
    partial_sums = {name: when(col(rank_col) == 1, col(name)) for name in totals}
    candidates_df = (
        select_top_n(sharded_df, *keys, "_shard")
        .withColumns(partial_sums)
        .drop("_shard")
    )
    return select_top_n(candidates_df, *keys)
