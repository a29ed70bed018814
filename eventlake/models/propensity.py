"""Purchase propensity scoring for visitors."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    log,
    log1p,
    struct,
    when,
)

from eventlake.analytics.visitors import aggregate_visitor_days
from eventlake.schemas import VISITOR_KEY
from eventlake.sources.scratch import materialize

# Minimum training examples per class. Below this, every visitor is scored with the base rate.
MIN_EXAMPLES = 10

# Pseudocounts that smooth the purchase rate, avoiding extreme values for visitors with few events.
_PRIOR_PURCHASES, _PRIOR_EVENTS = 0.5, 10


def score_purchase_propensity(
    events: DataFrame, cutoff: date, horizon_days: int = 7
) -> DataFrame:
    """Predict each known visitor's purchase probability for the ``horizon_days`` from ``cutoff``.

    A logistic regression is trained on a snapshot taken one horizon earlier, whose labels are
    already known. ``purchased`` is the actual outcome, for evaluation only.
    """
    horizon = timedelta(days=horizon_days)
    training_cutoff = cutoff - horizon
    visitors = materialize(
        aggregate_visitor_days(events.filter(col("dt") < cutoff + horizon))
        .groupBy(*VISITOR_KEY)
        .agg(
            _build_labelled_snapshot(training_cutoff, horizon).alias("then"),
            _build_labelled_snapshot(cutoff, horizon).alias("now"),
        )
        .filter(col("now.active_days") > 0)
    )
    training_data = visitors.select("then.*").filter(col("active_days") > 0)
    total_count, buyer_count, first_day = training_data.agg(
        count("*"), count_if("purchased"), F.min("first_day")
    ).first()

    inference_data = visitors.select(*VISITOR_KEY, "now.*")
    if min(buyer_count, total_count - buyer_count) < MIN_EXAMPLES:
        scored = inference_data.withColumn(
            "score", lit((buyer_count + 1) / (total_count + 2))
        )
    else:
        label = col("purchased").cast("double").alias("label")
        classifier = LogisticRegression(regParam=1e-3, tol=1e-5)
        model = classifier.fit(
            training_data.select(_build_features(first_day, training_cutoff), label)
        )
        predictions = model.transform(
            inference_data.select("*", _build_features(first_day, cutoff))
        )
        scored = predictions.withColumn("score", vector_to_array("probability")[1])
    return scored.select(
        *VISITOR_KEY, "event_count", "purchase_count", "purchased", "score"
    )


def _build_labelled_snapshot(cutoff: date, horizon: timedelta) -> Column:
    """Aggregate a visitor's activity before ``cutoff``, with a purchase label for the horizon."""
    in_history = col("dt") < cutoff
    in_horizon = ~in_history & (col("dt") < cutoff + horizon)
    return struct(
        F.sum(when(in_history, col("event_count"))).alias("event_count"),
        F.sum(when(in_history, col("purchase_count"))).alias("purchase_count"),
        count_if(in_history).alias("active_days"),
        F.min(when(in_history, col("dt"))).alias("first_day"),
        F.max(when(in_history, col("dt"))).alias("last_day"),
        bool_or(in_horizon & (col("purchase_count") > 0)).alias("purchased"),
    )


def _build_features(first_day: date, cutoff: date) -> Column:
    """Build the feature vector, normalised by history length to be comparable across cutoffs."""
    history_days = (cutoff - first_day).days
    history_weeks = history_days / 7
    smoothed_rate = (col("purchase_count") + _PRIOR_PURCHASES) / (
        col("event_count") + _PRIOR_EVENTS
    )
    features = array(
        log1p(col("event_count") / history_weeks),
        log1p(col("active_days") / history_weeks),
        log(smoothed_rate),
        datediff(lit(cutoff), "last_day") / history_days,
        datediff(lit(cutoff), "first_day") / history_days,
    )
    return array_to_vector(features).alias("features")
