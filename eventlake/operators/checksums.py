"""Checksums for comparing groups of rows without shuffling the rows themselves."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, conv, count, explode, sha2, substring

# A chunk of 15 hex digits fits in a long, and the sum of the chunks fits in a decimal.
_CHUNK_HEX_DIGITS = 15


def compute_checksums(
    df: DataFrame,
    keys: list[str],
    content: Column,
    count_column: str,
    checksum_column: str,
) -> DataFrame:
    """Compute each group's row count and a checksum summing 240 bits of the SHA-256 of ``content``.

    The checksum is independent of row order and is partially aggregated before the shuffle.
    """
    # Wrap the digest in explode() so that it is evaluated once rather than once per chunk.
    digests = df.select(*keys, explode(array(sha2(content, 256))).alias("digest"))
    chunks = (
        substring("digest", 1 + n * _CHUNK_HEX_DIGITS, _CHUNK_HEX_DIGITS)
        for n in range(4)
    )
    sums = (
        F.sum(conv(chunk, 16, 10).cast("long").cast("decimal(28,0)"))
        for chunk in chunks
    )
    return digests.groupBy(*keys).agg(
        count("*").alias(count_column), array(*sums).alias(checksum_column)
    )
