"""Shard documents with jump consistent hashing, so shards can be added without a full reshuffle.

See Lamping and Veach, "A fast, minimal memory, consistent hash algorithm" (2014).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, shiftright, xxhash64

from eventlake.llm.frames import packed, unpack_rows
from eventlake.llm.identities import salt_duplicate_ids
from eventlake.operators.ranking import add_row_numbers_by_block
from eventlake.sources.writing import writer_of

# The multiplier of the paper's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each 64-bit key to a shard id: its last jump target below ``num_shards``."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    states = keys.astype(np.uint64)
    while len(active_indices):
        states = states * _MULTIPLIER + 1
        target = (shard_ids[active_indices] + 1) * (2.0**31 / ((states >> 33) + 1))
        in_range = target < num_shards
        active_indices = active_indices[in_range]
        states = states[in_range]
        shard_ids[active_indices] = target[in_range]
    return shard_ids


def compute_shard_id(key: Column | str, num_shards: int) -> Column:
    """Return a key's zero-based shard id, determined only by its string value and ``num_shards``.

    Adding a shard moves an equal share of keys from every existing shard to the new one, and no
    other keys move. Null is treated as a regular key.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")

    @arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), num_shards))

    key = col(key) if isinstance(key, str) else key
    return jump_hash_udf(xxhash64(key.cast("string")))


def assign_shards(docs: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add a ``shard`` based on ``key`` and a contiguous, zero-based ``slot`` within the shard.

    Slots are ordered by a hash of ``doc_id``, so each shard is numbered in many independent blocks,
    even if keys or ids are heavily skewed. Every row is returned, and rows with duplicate or null
    ids each get their own slot. Null, empty and long texts get no special treatment.
    """
    sharded = packed(
        docs, shard=compute_shard_id(key, num_shards), place=xxhash64("doc_id")
    )
    salted = salt_duplicate_ids(sharded, "place")
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_id = shiftright(
        "place", 64 - (16 * num_partitions // num_shards + 1).bit_length()
    )
    numbered = add_row_numbers_by_block(
        salted, ["shard"], block_id, [col("place")], "slot"
    )
    return unpack_rows(numbered.withColumn("slot", col("slot") - 1), "shard", "slot")


def find_moved_rows(
    docs: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding, with their ``old_shard`` and new ``shard``."""
    shard_columns = {
        "old_shard": compute_shard_id(key, num_shards),
        "shard": compute_shard_id(key, new_num_shards),
    }
    return docs.withColumns(shard_columns).filter(col("old_shard") != col("shard"))


def write_shards(
    docs: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write Parquet partitioned by ``shard`` to a new path. Large shards are split across tasks."""
    sharded = docs.withColumn("shard", compute_shard_id(key, num_shards)).hint(
        "rebalance", "shard"
    )
    with writer_of(sharded) as writer:
        writer.partitionBy("shard").parquet(path)
