"""Null-safe and skew-resistant joins and row expansions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from eventlake.sources.files import get_size_bytes
from eventlake.sources.scratch import create_scratch_folder

MAX_BROADCAST_BYTES = 128 * 2**20
TILE_ROWS = 1000

_BYTES_PER_HASHED_ROW = 64
_NUMBERS_PER_CHUNK = 10_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its measured size is within the threshold.

    Broadcasting avoids shuffling the other side of a join. Above ``MAX_BROADCAST_BYTES`` the join
    is a regular one, and adaptive query execution (AQE) splits its skewed keys.
    """
    folder = create_scratch_folder(df.sparkSession, "step")
    materialized_df = folder.store(df)
    if get_size_bytes(df.sparkSession, folder.path) > MAX_BROADCAST_BYTES:
        return materialized_df
    uncompressed_row_bytes = (
        octet_length(struct("*").cast("string")) + _BYTES_PER_HASHED_ROW
    )
    (size_bytes,) = materialized_df.agg(F.sum(uncompressed_row_bytes)).first()
    return (
        broadcast(materialized_df)
        if (size_bytes or 0) <= MAX_BROADCAST_BYTES
        else materialized_df
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, but treat null join keys as equal.

    Spark shuffles both sides of a null-safe join, even a side that was just grouped by the same
    keys. AQE needs those shuffles to split a skewed key across tasks.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    joined_df = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how == "full":
        joined_df = joined_df.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined_df.drop(*right_aliases.values())


def tiled_skew_join(
    left: DataFrame, right: DataFrame, keys: list[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join with salting on both sides to distribute many-to-many hot keys across tasks.

    AQE detects skew by input size, so it misses keys with few input rows but many output rows.
    Each side of such a key is hashed into buckets of about ``tile_rows`` rows, and each pair of
    left and right buckets is joined as a separate tile.
    """
    sides = {"_left": left, "_right": right}
    left_buckets_df, right_buckets_df = (
        df.groupBy(*keys).agg(ceil(count("*") / tile_rows).alias(side))
        for side, df in sides.items()
    )
    hot_keys_df = broadcast_if_small(
        left_buckets_df.join(right_buckets_df, keys).filter(greatest(*sides) > 1)
    )
    if hot_keys_df.isEmpty():
        return left.join(right, keys)

    # An explicit partition count stops AQE from coalescing small partitions.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_replicate(side: str, other_side: str) -> DataFrame:
        df = sides[side]
        return (
            df.join(hot_keys_df, keys, "left")
            .fillna(1, list(sides))
            .withColumn(side, pmod(xxhash64(*df.columns), side))
            .withColumn(other_side, explode(sequence(lit(0), col(other_side) - 1)))
            .repartition(num_partitions, *keys, *sides)
        )

    return (
        salt_and_replicate("_left", "_right")
        .join(salt_and_replicate("_right", "_left"), [*keys, *sides])
        .drop(*sides)
    )


def explode_sequence(df: DataFrame, limit: Column, name: str) -> DataFrame:
    """Repeat each row ``limit`` times, numbering the copies from 1 in column ``name``.

    ``limit`` must be positive. Long sequences are split into chunks, which are repartitioned
    across tasks before they are exploded.
    """
    chunk_start = col(name)
    chunk_starts = explode(sequence(lit(1), limit, lit(_NUMBERS_PER_CHUNK)))
    chunk_values = explode(
        sequence(chunk_start, least(chunk_start + _NUMBERS_PER_CHUNK - 1, limit))
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks_df = df.withColumn(name, chunk_starts).repartition(
        num_partitions, *df.columns, name
    )
    return chunks_df.withColumn(name, chunk_values)


def except_all(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Compute ``df.exceptAll(other_df)`` without generating all duplicates of a row in one task."""
    signed_df = df.withColumn("_left", lit(1)).unionByName(
        other_df.withColumn("_left", lit(-1))
    )
    net_count = col("_left")
    remaining_df = (
        signed_df.groupBy(*df.columns)
        .agg(F.sum(net_count).alias("_left"))
        .filter(net_count > 0)
    )
    return explode_sequence(remaining_df, net_count, "_copy").select(*df.columns)


def with_group_totals(df: DataFrame, keys: list[str], **totals: str) -> DataFrame:
    """Add per-group column sums to each row, specified as ``total_name="column"``.

    A window would process each group in a single task. A groupBy partially aggregates before the
    shuffle, and AQE then either broadcasts the sums or splits the join for a skewed group.
    """
    totals_df = df.groupBy(*keys).agg(
        *(F.sum(column).alias(name) for name, column in totals.items())
    )
    return null_safe_join(df, totals_df, keys, "left")
