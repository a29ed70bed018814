"""Tests that compare the models with simple baselines on held-out dates."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from eventlake import defaults
from eventlake.functions.sql import EVENTS, VISITS, daily_features_sql
from eventlake.functions.time import utc_day
from eventlake.models import (
    automation,
    event_types,
    forecast,
    propensity,
    queries,
    recommendations,
)
from eventlake.schemas import EVENT_KEY, PARTITION_KEY, VISITOR_KEY
from eventlake.sources.snapshot import read_events
from tests.comparing import assert_same_table, run_sql, sorted_rows
from tests.lakes import MON, make_event, make_dataframe

KEY_SETS_SQL = f"""
SELECT dt, tenant_id, event_id, dt < '{defaults.TYPE_INFERENCE_CUTOFF}' AS trains,
    coalesce(list_sort(json_keys(doc)), [])::VARCHAR AS key_set,
    CASE WHEN event_type IN ('view', 'click', 'purchase') THEN event_type ELSE 'other' END AS kind
FROM {EVENTS} WHERE event_type NOTNULL
"""

INTERACTIONS_SQL = f"""
SELECT DISTINCT tenant_id, visitor, sku, dt < '{defaults.RECOMMENDATION_CUTOFF}' AS known
FROM {VISITS} WHERE sku NOTNULL
"""

LAST_WEEK_MEAN_SQL = f"""
SELECT tenant_id, count(*) / 168 AS level FROM {EVENTS}
WHERE event_ts_ts >= '{defaults.FORECAST_CUTOFF - timedelta(days=7)}'
    AND event_ts_ts < '{defaults.FORECAST_CUTOFF}'
GROUP BY ALL
"""

VISITOR_HISTORY_SQL = f"""
SELECT tenant_id, visitor, count(*) FILTER (ahead < 0) AS event_count,
    count(*) FILTER (ahead < 0 AND event_type = 'purchase') AS purchase_count,
    count(*) FILTER (ahead BETWEEN 0 AND 6 AND event_type = 'purchase') > 0 AS purchased
FROM (SELECT *, dt - DATE '{defaults.PROPENSITY_CUTOFF}' AS ahead FROM {VISITS})
GROUP BY ALL HAVING event_count > 0
"""


@pytest.fixture
def awkward_events(spark, awkward_snapshot) -> DataFrame:
    return read_events(spark, awkward_snapshot)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives


def test_propensity_auc_beats_count_baselines(spark, large_snapshot):
    visitors = to_pandas(queries.purchase_propensity(spark, large_snapshot))
    model_auc, *baseline_aucs = (
        compute_roc_auc(visitors[column], visitors.purchased)
        for column in ("score", "event_count", "purchase_count")
    )
    assert model_auc > max(baseline_aucs)
    assert visitors.score.between(0, 1).all()


def test_propensity_scores_every_visitor_with_history(spark, awkward_snapshot):
    scores_df = queries.purchase_propensity(spark, awkward_snapshot).where(
        "score BETWEEN 0 AND 1"
    )
    assert_same_table(
        scores_df.drop("score"), run_sql(VISITOR_HISTORY_SQL, awkward_snapshot)
    )


def test_propensity_does_not_leak_future_data(spark, usual_snapshot):
    cutoff = defaults.PROPENSITY_CUTOFF
    events_df = read_events(spark, usual_snapshot)
    with_future_df, without_future_df = (
        propensity.score_purchase_propensity(df, cutoff).drop("purchased")
        for df in (events_df, events_df.where(col("dt") < cutoff))
    )
    assert_same_table(with_future_df, without_future_df)


def test_forecast_beats_seasonal_naive_and_mean_baselines(spark, large_snapshot):
    tenant_means = run_sql(LAST_WEEK_MEAN_SQL, large_snapshot).to_pandas()
    forecasts = to_pandas(queries.forecast_tenant_volume(spark, large_snapshot))
    forecasts = forecasts.merge(tenant_means, how="left").fillna({"level": 0})
    model_sse, *baseline_sses = (
        ((forecasts[column] - forecasts.actual_count) ** 2).sum()
        for column in ("forecast", "week_ago_count", "level")
    )
    assert model_sse < min(baseline_sses)


def test_forecast_covers_sparse_tenants_without_leaking_future_data(
    spark, awkward_events
):
    cutoff = defaults.FORECAST_CUTOFF
    inactive_tenant_df = make_dataframe(
        spark, "curated_events", [make_event("long-silent", "e1")]
    )
    events_df = awkward_events.unionByName(inactive_tenant_df)
    history_df = events_df.where(
        (utc_day("event_ts_ts") < cutoff) & col("tenant_id").isNotNull()
    )
    with_future_df, without_future_df = (
        forecast.forecast_hourly_volume(df, cutoff).drop("actual_count")
        for df in (events_df, history_df)
    )
    assert_same_table(with_future_df, without_future_df)
    forecasts = to_pandas(with_future_df)
    assert len(forecasts) == 48 * history_df.select("tenant_id").distinct().count()
    assert forecasts.forecast.between(0, np.inf, inclusive="left").all()


def test_type_inference_accuracy_matches_key_set_majority_baseline(
    spark, large_snapshot
):
    labeled = run_sql(KEY_SETS_SQL, large_snapshot).to_pandas()
    training = labeled[labeled.trains]
    majority_class = training.groupby("key_set").kind.agg(
        lambda labels: labels.mode()[0]
    )
    held_out = to_pandas(queries.infer_missing_event_type(spark, large_snapshot)).merge(
        labeled
    )
    baseline = held_out.key_set.map(majority_class).fillna(training.kind.mode()[0])
    assert len(held_out) == (~labeled.trains).sum()
    assert (held_out.known_type == held_out.kind).all()
    accuracy = (held_out.predicted_type == held_out.kind).mean()
    assert accuracy >= (baseline == held_out.kind).mean() - 0.01


@pytest.mark.parametrize("cutoff", [defaults.TYPE_INFERENCE_CUTOFF, MON])
def test_type_inference_does_not_leak_held_out_labels(awkward_events, cutoff):
    altered_type = when(col("dt") >= cutoff, "purchase").otherwise(col("event_type"))
    predictions_df, altered_predictions_df = (
        event_types.infer_event_types(df, cutoff).drop("known_type")
        for df in (
            awkward_events,
            awkward_events.withColumn("event_type", altered_type),
        )
    )
    assert_same_table(predictions_df, altered_predictions_df)
    is_valid = col("predicted_type").isin(event_types.CLASSES) & col(
        "confidence"
    ).between(0, 1)
    to_predict_df = awkward_events.where(
        col("event_type").isNull() | (col("dt") >= cutoff)
    )
    assert_same_table(
        predictions_df.where(is_valid).select(EVENT_KEY),
        to_predict_df.select(EVENT_KEY),
    )


def rank_unseen_products(history: pd.DataFrame) -> pd.DataFrame:
    """Return the products each visitor has not interacted with, by descending visitor count."""
    popularity = history.groupby(["tenant_id", "sku"], as_index=False).size()
    candidates = (
        history[VISITOR_KEY]
        .drop_duplicates()
        .merge(popularity)
        .merge(history, how="left")
    )
    unseen = candidates[candidates.known.isna()].drop(columns="known")
    return unseen.sort_values(["size", "sku"], ascending=[False, True])


def test_recommendation_hit_rate_beats_popularity_baseline(spark, large_snapshot):
    interactions = run_sql(INTERACTIONS_SQL, large_snapshot).to_pandas()

    def count_hits(recommended: pd.DataFrame) -> int:
        return len(
            recommended.merge(interactions[~interactions.known]).drop_duplicates(
                VISITOR_KEY
            )
        )

    baseline = (
        rank_unseen_products(interactions[interactions.known])
        .groupby(VISITOR_KEY)
        .head(5)
    )
    assert count_hits(
        to_pandas(queries.recommend_skus(spark, large_snapshot))
    ) >= 1.1 * count_hits(baseline)


def test_recommends_up_to_five_unseen_products_per_visitor(
    awkward_events, awkward_snapshot
):
    cutoff = defaults.RECOMMENDATION_CUTOFF
    result_df = recommendations.recommend(awkward_events, cutoff)
    history_df = awkward_events.where(col("dt") < cutoff)
    assert_same_table(result_df, recommendations.recommend(history_df, cutoff))

    candidates = rank_unseen_products(
        run_sql(INTERACTIONS_SQL, awkward_snapshot).to_pandas().query("known")
    )
    recommended_by_visitor = (
        to_pandas(result_df).sort_values("position").groupby(VISITOR_KEY)
    )
    assert recommended_by_visitor.ngroups == candidates.groupby(VISITOR_KEY).ngroups
    for visitor, unseen in candidates.groupby(VISITOR_KEY):
        recommended = recommended_by_visitor.get_group(visitor)
        assert list(recommended.position) == list(range(1, min(5, len(unseen)) + 1))
        assert recommended.sku.is_unique and recommended.sku.isin(unseen.sku).all()
        assert recommended.score.is_monotonic_decreasing


@pytest.mark.parametrize("snapshot", ["large_snapshot", "awkward_snapshot"])
def test_segments_converge_to_compact_clusters(spark, request, snapshot):
    visitors = to_pandas(
        queries.visitor_segments(spark, request.getfixturevalue(snapshot))
    )
    points = np.log1p(
        visitors[["event_count", "click_count", "purchase_count", "active_days"]]
    )
    centroids = points.groupby(visitors.segment).mean()
    assert list(centroids.index) == list(range(5))
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(visitors)), visitors.segment]
    assert (assigned_distances == distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.35 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


def test_detects_each_automation_type_without_flagging_active_customer(spark):
    # All visitors are synthetic test data.
    event_specs_by_visitor = {
        "script": [{"kind": "click"}] * 601,
        "monitor": [{"clock": f"{hour:02}:00"} for hour in range(24)],
        "kiosk": [{"account": str(i)} for i in range(5)],
        "spider": [{"clock": f"{hour}:00"} for hour in (10, 11, 12)] * 50,
        "keen": [{"account": "own"}] * 150 + [{"kind": "purchase"}],
        **{f"casual-{i}": [{}] * 2 for i in range(10)},
        None: [{}] * 700,
    }
    rows = [
        make_event("A", f"{visitor}-{i}", visitor=visitor, **spec)
        for visitor, event_specs in event_specs_by_visitor.items()
        for i, spec in enumerate(event_specs)
    ]
    events_df = make_dataframe(
        spark, "curated_events", [*rows, make_event("B", "e1", visitor="script")]
    )
    assert sorted_rows(
        automation.automated_visitors(events_df).select(*VISITOR_KEY, "reason")
    ) == [
        ("A", "kiosk", "many_accounts"),
        ("A", "monitor", "always_on"),
        ("A", "script", "too_fast"),
        ("A", "spider", "crawler"),
    ]
    assert sorted_rows(automation.compute_human_features(events_df)) == [
        (MON, "A", 871, 1, 0, 1 / 871, 780, 601, 4, "script"),
        (MON, "B", 1, 0, 0, 0.0, 0, 0, 0, None),
    ]


def test_human_and_automated_counts_sum_to_daily_features(
    awkward_events, awkward_snapshot
):
    count_columns = ["event_count", "click_count"]
    total_exprs = [
        (col(name) + col(f"automated_{name}")).alias(name) for name in count_columns
    ]
    totals_df = automation.compute_human_features(awkward_events).select(
        *PARTITION_KEY, *total_exprs
    )
    features = run_sql(f"FROM {daily_features_sql('curated_events')}", awkward_snapshot)
    assert_same_table(totals_df, features.select(totals_df.columns))


def test_forecast_trains_on_full_history(spark):
    volumes = {
        MON - timedelta(days=age): 2 if age <= 56 else 20 for age in range(1, 141)
    }
    rows = [
        make_event("A", f"e{n}", day)
        for day, volume in volumes.items()
        for n in range(volume)
    ]
    forecast_df = forecast.forecast_hourly_volume(
        make_dataframe(spark, "curated_events", rows), MON
    )
    assert forecast_df.agg(F.sum("forecast")).first()[0] == pytest.approx(40)


def test_automation_classifier_precision_and_recall_on_held_out_visitors(
    spark, large_snapshot
):
    scores = to_pandas(queries.score_audited_visitors(spark, large_snapshot).dropna())
    is_automated = scores.automated[scores.held_out]
    is_flagged = scores.score[scores.held_out] >= 0.5
    assert is_automated[is_flagged].mean() > 0.8
    assert is_flagged[is_automated].mean() > 0.7
