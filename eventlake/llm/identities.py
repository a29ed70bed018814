"""Unique per-row hashes for sampling, ordering and partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, to_json, when, xxhash64

from eventlake.operators.joins import broadcast_if_small
from eventlake.operators.ranking import rank_in_groups
from eventlake.sources.scratch import materialize


def salt_duplicate_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Salt duplicate 64-bit hashes in ``id_col`` to make them unique, barring hash collisions.

    Hash partitioning by id sends all rows with the same or a null id to one task, causing skew.
    Such rows are ranked by content, and all but the first are rehashed with their rank as the salt.
    The result is independent of input partitioning and task retries. For rows with unique ids,
    only the hashes are shuffled.
    """
    id_counts = df.groupBy(id_col).count()
    duplicate_ids = broadcast_if_small(
        id_counts.filter(col("count") > 1).select(id_col)
    )
    if duplicate_ids.isEmpty():
        return df

    content_hash = xxhash64(to_json(struct("*")))
    duplicates_df = df.withColumn("_content", content_hash).join(
        duplicate_ids, id_col, "left_semi"
    )
    ranked_df = rank_in_groups(
        duplicates_df, [id_col], [col("_content")], "_number", "_uses"
    )
    salted_id = when(col("_number") > 1, xxhash64(id_col, "_number")).otherwise(
        col(id_col)
    )
    salted_df = materialize(ranked_df.withColumn(id_col, salted_id).select(*df.columns))
    return (
        df.join(duplicate_ids, id_col, "left_anti").select(*df.columns).union(salted_df)
    )
