"""Behavioural segmentation of visitors, trained across all tenants."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, count, lit, log1p

from eventlake.analytics.visitors import aggregate_visitor_days
from eventlake.functions.metrics import sum_columns
from eventlake.schemas import VISITOR_KEY
from eventlake.sources.scratch import materialize

_COUNT_COLUMNS = ["event_count", "click_count", "purchase_count"]
_FEATURE_COLUMNS = [*_COUNT_COLUMNS, "active_days"]


def segment_visitors(
    events: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each visitor a k-means ``segment``, numbered from least to most active.

    Counts are log-transformed so that outliers do not get their own segments. Many visitors have
    identical counts, so the model is fitted to distinct feature vectors weighted by frequency.
    """
    visitors = materialize(
        aggregate_visitor_days(events)
        .groupBy(*VISITOR_KEY)
        .agg(*sum_columns(*_COUNT_COLUMNS), count("*").alias("active_days"))
    )
    if visitors.isEmpty():
        return visitors.withColumn("segment", lit(0))

    features = array_to_vector(array(*map(log1p, _FEATURE_COLUMNS))).alias("features")
    frequencies = visitors.groupBy(*_FEATURE_COLUMNS).count()
    training_data = frequencies.sortWithinPartitions(*_FEATURE_COLUMNS).select(
        features, "count"
    )
    model = KMeans(
        k=num_segments, weightCol="count", maxIter=100, tol=1e-3, seed=seed
    ).fit(training_data)

    sorted_centroids = sorted(
        enumerate(model.clusterCenters()), key=lambda item: item[1].sum()
    )
    activity_rank = array_position(
        lit([cluster_id for cluster_id, _ in sorted_centroids]), col("prediction")
    )
    predictions = model.transform(visitors.select("*", features))
    return predictions.select(
        *visitors.columns, (activity_rank - 1).cast("int").alias("segment")
    )
