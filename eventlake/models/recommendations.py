"""Recommend unseen products using cluster-based collaborative filtering.

No product-product or visitor-visitor pairs are generated: every step is linear in the number of
distinct (visitor, product) interactions.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    asc,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    posexplode,
    row_number,
    when,
)

from eventlake.operators.joins import explode_sequence, null_safe_join
from eventlake.operators.ranking import rank_in_groups
from eventlake.operators.sequences import visits
from eventlake.schemas import VISITOR_KEY
from eventlake.sources.scratch import materialize

NUM_CLUSTERS = 10

# Weight of an out-of-cluster visitor in a product's score. In-cluster visitors have weight 1.
OUT_OF_CLUSTER_WEIGHT = 0.03

_PRODUCT_KEY = ["tenant_id", "sku"]


def recommend(
    events: DataFrame, cutoff: date, top_k: int = 5, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Recommend up to ``top_k`` unseen products per visitor, based on events before ``cutoff``.

    Each cluster has one ranking of all the tenant's products. For a visitor who has seen n products,
    the first n + ``top_k`` include ``top_k`` unseen ones, so only those are candidates.
    """
    product_events = visits(events.filter(col("dt") < cutoff), "sku").filter(
        col("sku").isNotNull()
    )
    interactions = materialize(product_events.select(*VISITOR_KEY, "sku").distinct())
    visitor_clusters = materialize(_assign_visitor_clusters(interactions, num_clusters))

    rank_window = Window.partitionBy(*VISITOR_KEY).orderBy("rank")
    candidates = (
        explode_sequence(visitor_clusters, col("products_met") + top_k, "rank")
        .join(
            _rank_products(interactions, visitor_clusters, num_clusters),
            ["tenant_id", "taste", "rank"],
        )
        .join(interactions, [*VISITOR_KEY, "sku"], "left_anti")
        .withColumn("position", row_number().over(rank_window))
    )
    return candidates.filter(col("position") <= top_k).select(
        *VISITOR_KEY, "position", "sku", "score"
    )


def _assign_visitor_clusters(interactions: DataFrame, num_clusters: int) -> DataFrame:
    """Cluster visitors (``taste``) by the top product whose random walk most likely reaches them.

    Each walk follows product -> visitor -> product -> visitor. Nodes store their probability
    divided by their degree, so each step is an average over the node's neighbours.
    """
    walk_columns = [f"walk_{cluster_id}" for cluster_id in range(num_clusters)]
    popularity_window = Window.partitionBy("tenant_id").orderBy(desc("count"), "sku")
    products = (
        interactions.groupBy(*_PRODUCT_KEY)
        .count()
        .withColumn("place", row_number().over(popularity_window))
    )
    seed_probabilities = [
        when(col("place") == rank, 1 / col("count")).alias(name)
        for rank, name in enumerate(walk_columns, 1)
    ]
    probabilities = products.filter(col("place") <= num_clusters).select(
        *_PRODUCT_KEY, *seed_probabilities
    )

    averages = [avg(coalesce(name, lit(0.0))).alias(name) for name in walk_columns]
    path_keys = [_PRODUCT_KEY, VISITOR_KEY, _PRODUCT_KEY, VISITOR_KEY]
    for source_key, target_key in zip(path_keys, path_keys[1:]):
        by_target = null_safe_join(
            interactions, probabilities, source_key, "left"
        ).groupBy(*target_key)
        probabilities = by_target.agg(*averages, count("*").alias("edges"))

    cluster_id = (
        array_position(array(*walk_columns), array_max(array(*walk_columns))) - 1
    )
    return probabilities.select(
        *VISITOR_KEY, cluster_id.alias("taste"), col("edges").alias("products_met")
    )


def _rank_products(
    interactions: DataFrame, visitor_clusters: DataFrame, num_clusters: int
) -> DataFrame:
    """Compute each product's ``score`` and ``rank`` per tenant and cluster."""
    scores = [
        count_if(col("taste") == cluster_id)
        + OUT_OF_CLUSTER_WEIGHT * count_if(col("taste") != cluster_id)
        for cluster_id in range(num_clusters)
    ]
    scored = materialize(
        interactions.join(visitor_clusters, VISITOR_KEY)
        .groupBy(*_PRODUCT_KEY)
        .agg(array(*scores).alias("scores"))
        .select(*_PRODUCT_KEY, posexplode("scores").alias("taste", "score"))
    )
    sort_order = [desc("score"), asc("sku")]
    return rank_in_groups(
        scored, ["tenant_id", "taste"], sort_order, "rank", "products"
    )
