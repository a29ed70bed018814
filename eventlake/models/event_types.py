"""Event type classification based on payload keys."""

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count_if,
    element_at,
    json_object_keys,
    lit,
    posexplode,
    sort_array,
    when,
    zip_with,
)

from eventlake.schemas import EVENT_KEY
from eventlake.sources.scratch import materialize

OTHER = "other"
CLASSES = ["click", OTHER, "purchase", "view"]

_KEY_BUCKETS = 4096


def infer_event_types(events: DataFrame, cutoff: date) -> DataFrame:
    """Predict the type of unlabelled events and of all events on or after ``cutoff``.

    Labelled events before ``cutoff`` form the training set. Later events keep their
    ``known_type`` so that accuracy can be measured on held-out data.
    """
    event_type = col("event_type")
    prepared = events.withColumns(
        {
            "known_type": when(event_type.isin(CLASSES), event_type).when(
                event_type.isNotNull(), OTHER
            ),
            "keys": sort_array(coalesce(json_object_keys("payload_json"), array())),
        }
    )
    is_training = col("known_type").isNotNull() & (col("dt") < cutoff)
    class_counts = array(
        *(count_if(is_training & (col("known_type") == name)) for name in CLASSES)
    )
    key_sets = materialize(prepared.groupBy("keys").agg(class_counts.alias("seen")))

    max_probability = array_max("chances")
    predicted_type = element_at(
        lit(CLASSES), array_position("chances", max_probability).cast("int")
    )
    prediction_columns = predicted_type.alias("predicted_type"), max_probability.alias(
        "confidence"
    )
    predictions = materialize(
        _with_class_probabilities(key_sets).select("keys", *prediction_columns)
    )
    inference_data = prepared.filter(~is_training).select(
        *EVENT_KEY, "known_type", "keys"
    )
    return inference_data.join(predictions, "keys", "left").drop("keys")


def _with_class_probabilities(key_sets: DataFrame) -> DataFrame:
    """Add class probabilities (``chances``) from the ``seen`` counts, smoothed by one pseudocount.

    Naive Bayes over the individual keys distributes the pseudocount across classes. This prior
    determines the prediction for unseen key sets and has little effect on frequent ones.
    """
    if key_sets.isEmpty():
        return key_sets.withColumn("chances", col("seen").cast("array<double>"))
    hashing_tf = HashingTF(
        inputCol="keys", outputCol="features", numFeatures=_KEY_BUCKETS
    )
    hashed = hashing_tf.setBinary(True).transform(key_sets)
    # Add an epsilon weight so that classes with no training rows keep their index in the model.
    training_data = hashed.select(
        "features", posexplode("seen").alias("label", "weight")
    )
    training_data = training_data.withColumn("weight", col("weight") + 1e-12)
    predictions = NaiveBayes(weightCol="weight").fit(training_data).transform(hashed)

    total = aggregate("seen", lit(1.0), lambda acc, count: acc + count)
    priors = vector_to_array("probability")
    probabilities = zip_with(
        "seen", priors, lambda count, prior: (count + prior) / total
    )
    return predictions.withColumn("chances", probabilities)
