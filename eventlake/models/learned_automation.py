"""Supervised detection of crawlers and shared browsers from labelled visitors.

The fixed thresholds in ``eventlake.models.automation`` need no labels but catch only obvious cases.
"""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log1p,
    pmod,
    stddev,
    unix_millis,
    xxhash64,
)

from eventlake.functions.metrics import is_event_type
from eventlake.functions.time import HOUR, floor_time
from eventlake.models.propensity import MIN_EXAMPLES
from eventlake.operators.sequences import (
    SESSION_GAP,
    assign_time_slices,
    visits,
    with_next_event,
)
from eventlake.schemas import VISITOR_KEY
from eventlake.sources.scratch import materialize

FOLDS = 4

_CATEGORICAL_COLUMNS = ["page", "account", "screen", "channel"]
_EVENT_TYPES = ["view", "click", "purchase", "search", "add_to_cart"]


def compute_automation_scores(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Predict each visitor's probability of being automated using a random forest.

    A quarter of the visitors are ``held_out`` of training for evaluation against the ``automated``
    label. Null labels are ignored. Falls back to the base rate if either class is too small.
    """
    visitor_labels = labels.groupBy(*VISITOR_KEY).agg(
        F.max("automated").alias("automated")
    )
    is_held_out = pmod(xxhash64(*VISITOR_KEY), lit(FOLDS)) == 0
    visitors = materialize(
        _build_behaviour_features(events)
        .join(visitor_labels, VISITOR_KEY, "left")
        .withColumn("held_out", is_held_out)
    ).withColumn("features", array_to_vector(col("signals")))

    training_data = visitors.filter(~col("held_out") & col("automated").isNotNull())
    total_count, automated_count = training_data.agg(
        count("*"), count_if("automated")
    ).first()
    if min(automated_count, total_count - automated_count) < MIN_EXAMPLES:
        scored = visitors.withColumn(
            "score", lit((automated_count + 1) / (total_count + 2))
        )
    else:
        classifier = RandomForestClassifier(numTrees=60, maxDepth=8, seed=0)
        model = classifier.fit(
            training_data.withColumn("label", col("automated").cast("double"))
        )
        scored = model.transform(visitors).withColumn(
            "score", vector_to_array("probability")[1]
        )
    return scored.select(*VISITOR_KEY, "event_count", "held_out", "automated", "score")


def _build_behaviour_features(events: DataFrame) -> DataFrame:
    """Build each visitor's feature array (``signals``) from event volume, diversity and timing."""
    transitions = with_next_event(
        visits(assign_time_slices(events), *_CATEGORICAL_COLUMNS), ["page"], SESSION_GAP
    )
    log_gap = log1p(
        (unix_millis("next.event_ts_ts") - unix_millis("event_ts_ts")) / 1000
    )
    event_count = count("*")
    active_hours = count_distinct(floor_time("event_ts_ts", HOUR))
    active_days = count_distinct("dt")
    features = [
        *(
            event_count,
            active_days,
            event_count / active_hours,
            active_hours / active_days,
            count_distinct("page") / event_count,
        ),
        *(count_distinct(name) for name in _CATEGORICAL_COLUMNS),
        *(count(name) / event_count for name in _CATEGORICAL_COLUMNS),
        *(
            count_if(is_event_type(event_type)) / event_count
            for event_type in _EVENT_TYPES
        ),
        *(avg(log_gap), stddev(log_gap), count(log_gap) / event_count),
        count_if(col("next.page") == col("page")) / event_count,
    ]
    imputed_features = (
        coalesce(feature.cast("double"), lit(-1.0)) for feature in features
    )
    return transitions.groupBy(*VISITOR_KEY).agg(
        event_count.alias("event_count"), array(*imputed_features).alias("signals")
    )
