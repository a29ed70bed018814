"""Mix sources to target weights by Poisson resampling, using only built-in Spark functions."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    least,
    lit,
    map_from_arrays,
    octet_length,
    posexplode,
    sequence,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from eventlake.llm.frames import packed, deterministic_uniform, unpack_rows
from eventlake.llm.identities import salt_duplicate_ids
from eventlake.operators.joins import broadcast_if_small, null_safe_join
from eventlake.sources.scratch import materialize

# Without this cap, a source with a single document would be repeated thousands of times.
MAX_UPSAMPLING_FACTOR = 10.0
PARTITION_BYTES = 256 * 2**20

# Higher rates are split into several draws, whose sum is still Poisson distributed. This prevents
# exp(-mean) from underflowing and spreads the copies of one document across tasks.
_MAX_POISSON_MEAN = 256


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return each ``source`` with its ``size``, target ``share`` and required sampling ``rate``.

    Shares are proportional to ``weights``. Unlisted sources get a share of zero, and the share of a
    listed source with no data is redistributed. Without weights, shares are proportional to
    ``size ** (1 / temperature)``, which upsamples small sources. In that case each share is capped
    at ``MAX_UPSAMPLING_FACTOR`` times the source's input share, and the excess is redistributed.

    The expected output size is ``epochs`` times the input size. ``size`` measures a document and
    defaults to its UTF-8 byte length plus one for the end of the document, so null and empty texts
    count too. A null source is treated as a regular source.
    """
    if temperature <= 0 or epochs < 0 or min((weights or {}).values(), default=0) < 0:
        raise ValueError(
            "the temperature must be positive, and weights and epochs not negative"
        )
    size = coalesce(octet_length("text"), lit(0)) + 1 if size is None else size
    sources = (
        docs.groupBy("source").agg(F.sum(size).alias("size")).filter(col("size") > 0)
    )
    sources = materialize(sources)
    total_size = float(sources.agg(F.sum("size")).first()[0] or 0)
    if weights is None:
        weight = col("size") * _compute_upsampling_factor(
            sources, total_size, temperature
        )
    else:
        weight = _get_source_weight(weights)
    weighted_sources = sources.withColumn("weight", weight)
    (total_weight,) = weighted_sources.agg(F.sum("weight")).first()
    share = col("weight") / (total_weight or 1)
    rate = share * epochs * total_size / col("size")
    return weighted_sources.select(
        "source", "size", share.alias("share"), rate.alias("rate")
    )


def resample_documents(
    docs: DataFrame, rates: DataFrame, seed: int = 0, min_partitions: int = 1
) -> DataFrame:
    """Repeat each document a Poisson(``rate``) number of times and return rows in random order.

    The added ``copy`` column distinguishes a document's copies. Draws and ordering are derived from
    hashes of the seed and ``doc_id`` (or the text if the id is null), so they do not depend on
    input partitioning or retries. Rows that share an id, including exact duplicates, are sampled
    independently. Sources without a rate are dropped. The result has the session's number of
    shuffle partitions or ``min_partitions``, whichever is greater.
    """
    num_partitions = max(
        min_partitions, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    rates = rates.filter(col("rate") > 0).select(
        "source", "rate", ceil(col("rate") / _MAX_POISSON_MEAN).alias("draws")
    )
    doc_hash = xxhash64(lit(seed), "doc_id", when(col("doc_id").isNull(), col("text")))
    rows = salt_duplicate_ids(
        packed(docs, source=col("source"), identity=doc_hash), "identity"
    )

    def explode_draws(source_rates: DataFrame) -> DataFrame:
        draw_index = explode(sequence(lit(0), col("draws") - 1))
        rows_with_rates = null_safe_join(
            rows, broadcast_if_small(source_rates), ["source"]
        )
        return rows_with_rates.withColumn("draw", draw_index)

    draws = explode_draws(rates.filter(col("draws") == 1))
    if not (high_rates := rates.filter(col("draws") > 1)).isEmpty():
        draws = draws.unionByName(
            _range_partition(
                explode_draws(high_rates),
                deterministic_uniform("draw", "identity"),
                num_partitions,
            )
        )

    num_copies = poisson_quantile(
        deterministic_uniform("identity", "draw"), col("rate") / col("draws")
    )
    exploded = draws.select("*", posexplode(array_repeat(lit(True), num_copies)))
    numbered = exploded.withColumn("copy", col("pos") * col("draws") + col("draw"))
    with_sort_key = numbered.select(
        "row", "copy", deterministic_uniform("copy", "identity").alias("place")
    )
    return unpack_rows(
        _range_partition(
            with_sort_key, col("place"), num_partitions
        ).sortWithinPartitions("place"),
        "copy",
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
    part_bytes: int = PARTITION_BYTES,
) -> DataFrame:
    """Resample documents to the target source shares given by ``compute_sampling_rates``.

    Each shuffle partition holds at most about ``part_bytes`` of text, regardless of output size.
    """
    rates = compute_sampling_rates(docs, weights, temperature, epochs)
    (expected_bytes,) = rates.agg(F.sum(col("size") * col("rate"))).first()
    return resample_documents(
        docs, rates, seed, math.ceil((expected_bytes or 0) / part_bytes)
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``."""

    def make_state(mass: Column, cumulative: Column, count: Column) -> Column:
        return struct(
            mass.alias("mass"), cumulative.alias("cumulative"), count.alias("count")
        )

    def update_state(acc: Column, k: Column) -> Column:
        cumulative = acc["cumulative"] + acc["mass"]
        count = acc["count"] + (cumulative <= probability).cast("int")
        return make_state(acc["mass"] * mean / k, cumulative, count)

    # The tail probability beyond this count is below double-precision machine epsilon.
    max_count = (mean + 10 * sqrt(mean) + 15).cast("int")
    initial_state = make_state(exp(-mean), lit(0.0), lit(0))
    return aggregate(sequence(lit(1), max_count), initial_state, update_state)["count"]


def _compute_upsampling_factor(
    sources: DataFrame, total_size: float, temperature: float
) -> Column:
    """Return the ratio of a source's temperature-scaled share to its input share.

    Redistributing the excess from sources capped at ``MAX_UPSAMPLING_FACTOR`` can push others to
    the cap, so this iterates until no more sources are capped.
    """
    size = col("size")
    raw_factor = F.pow(total_size / size, 1 - 1 / temperature)
    scale = 0.0
    while True:
        uncapped = sources.filter(scale * raw_factor < MAX_UPSAMPLING_FACTOR)
        uncapped_size, uncapped_weight = uncapped.agg(
            F.sum(size), F.sum(size * raw_factor)
        ).first()
        remaining = total_size - MAX_UPSAMPLING_FACTOR * (
            total_size - float(uncapped_size or 0)
        )
        if not uncapped_weight or remaining / uncapped_weight <= scale:
            return least(scale * raw_factor, lit(MAX_UPSAMPLING_FACTOR))
        scale = remaining / uncapped_weight


def _get_source_weight(weights: Mapping[str | None, float]) -> Column:
    lookup = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    sources = lit(list(lookup)).cast("array<string>")
    weight = try_element_at(
        map_from_arrays(sources, lit(list(lookup.values()))), "source"
    )
    fallback = when(col("source").isNull(), float(weights.get(None, 0))).otherwise(0.0)
    return coalesce(weight, fallback)


def _range_partition(
    df: DataFrame, uniform_key: Column, num_partitions: int
) -> DataFrame:
    """Range-partition by a uniform key in [0, 1), avoiding the sampling pass a sort needs."""
    return df.repartitionById(
        num_partitions, (uniform_key * num_partitions).cast("int")
    )
