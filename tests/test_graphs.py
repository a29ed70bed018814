"""Tests that graph algorithms match brute-force results regardless of partitioning or batching."""

import random

import numpy as np
import pytest

from eventlake.analytics import navigation, sql, visitors
from eventlake.functions.sql import VISITS
from eventlake.operators.graphs import EDGES_PER_TASK
from eventlake.session import session_settings
from eventlake.sources.snapshot import read_events
from tests.comparing import assert_same_table, run_sql, sorted_rows
from tests.lakes import make_event, make_dataframe

# Splits the edge-case snapshot across tasks, and its high-degree nodes across edge chunks.
SMALL_EDGE_LIMIT = 12
# With one edge per Arrow batch, each task sees only a small subgraph.
SINGLE_ROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}


def compute_exact_page_ranks(
    snapshot: str, damping: float = 0.85
) -> dict[tuple[str, str], float]:
    """Compute each tenant's random-walk stationary distribution from its full transition matrix."""
    pages_sql = f"SELECT tenant_id, list(DISTINCT page) FROM {VISITS} WHERE page NOTNULL GROUP BY ALL"
    transitions = sorted_rows(run_sql(sql.PAGE_TRANSITIONS, snapshot))
    ranks = {}
    for tenant, pages in sorted_rows(run_sql(pages_sql, snapshot)):
        num_pages = len(pages)
        counts = np.zeros((num_pages, num_pages))
        for _, source, target, count, *_ in (
            row for row in transitions if row[0] == tenant
        ):
            counts[pages.index(source), pages.index(target)] = count
        counts[counts.sum(axis=1) == 0] = 1
        damped_matrix = damping * counts / counts.sum(axis=1, keepdims=True)
        scores = np.linalg.solve(
            np.eye(num_pages) - damped_matrix.T,
            np.full(num_pages, (1 - damping) / num_pages),
        )
        ranks |= {(tenant, page): score for page, score in zip(pages, scores)}
    return ranks


@pytest.mark.parametrize(
    "snapshot, task_links",
    [
        ("usual_snapshot", EDGES_PER_TASK),
        ("awkward_snapshot", EDGES_PER_TASK),
        ("awkward_snapshot", SMALL_EDGE_LIMIT),
    ],
)
def test_page_rank_converges_to_stationary_distribution(
    spark, request, snapshot, task_links
):
    snapshot_path = request.getfixturevalue(snapshot)
    ranks_df = navigation.page_rank(
        read_events(spark, snapshot_path), task_links=task_links
    )
    actual = {(tenant, page): score for tenant, page, score in sorted_rows(ranks_df)}
    assert actual == pytest.approx(compute_exact_page_ranks(snapshot_path), abs=1e-9)


def test_conversion_probabilities_match_sql_on_large_graphs(spark, awkward_snapshot):
    events_df = read_events(spark, awkward_snapshot)
    probabilities_df = navigation.compute_conversion_probabilities(
        events_df, task_links=SMALL_EDGE_LIMIT
    )
    assert_same_table(
        probabilities_df, run_sql(sql.PAGE_CONVERSION_CHANCE, awkward_snapshot)
    )


def test_identity_resolution_matches_sql_on_large_graphs(spark, awkward_snapshot):
    with session_settings(spark, SINGLE_ROW_BATCH_CONF):
        identities_df = visitors.resolve_identities(
            read_events(spark, awkward_snapshot)
        )
    assert_same_table(identities_df, run_sql(sql.STITCH_IDENTITIES, awkward_snapshot))


def test_page_rank_spark_job_count_is_bounded(spark, usual_snapshot):
    spark.sparkContext.setJobGroup("ranks", "counting the jobs")
    navigation.page_rank(read_events(spark, usual_snapshot)).collect()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("ranks")) < 70


@pytest.mark.parametrize("settings", [SINGLE_ROW_BATCH_CONF, {}])
def test_long_login_chain_resolves_to_one_identity(spark, settings):
    visitor_chain = [
        f"v{number:03}" for number in random.Random(1).sample(range(500), 500)
    ]
    logins = [
        make_event("A", f"{visitor}-{account}", visitor=visitor, account=str(account))
        for index, visitor in enumerate(visitor_chain)
        for account in (index, index + 1)
    ]
    other_tenant_login = make_event("B", "e1", visitor="v001", account="1")
    events_df = make_dataframe(spark, "curated_events", [*logins, other_tenant_login])
    with session_settings(spark, settings):
        identities_df = visitors.resolve_identities(events_df).drop("visitor")
    assert sorted_rows(identities_df) == [("A", "v000", 500, 501)] * 500 + [
        ("B", "v001", 1, 1)
    ]
